"""Jobs: checks over the silver tables and the gold star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.jobs.common import open_warehouse
from cartlake.plans import gold
from cartlake.plans import silver_checks as checks
from cartlake.plans.silver import PUBLIC_COLUMNS, public


def latest_silver_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five silver sessions with the newest start time."""
    wh = open_warehouse(spark, data_dir)
    return checks.newest(public(wh.sessions, PUBLIC_COLUMNS["customer_sessions"]))


def latest_effect_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five effect summaries with the newest source load time."""
    wh = open_warehouse(spark, data_dir)
    return checks.newest_summaries(public(wh.summary, PUBLIC_COLUMNS["effects_summary"]))


def latest_discounted_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five sessions-with-discounts rows with the newest start time."""
    wh = open_warehouse(spark, data_dir)
    return checks.newest(public(wh.swd, PUBLIC_COLUMNS["sessions_with_discounts"]))


def silver_state_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver sessions per state and channel."""
    return checks.state_channel_mix(open_warehouse(spark, data_dir).sessions)


def silver_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date range, closed count and summed totals of silver sessions."""
    return checks.totals(open_warehouse(spark, data_dir).sessions)


def silver_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and negative-value counts of silver sessions."""
    return checks.null_profile(open_warehouse(spark, data_dir).sessions)


def discount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest twenty sessions with a negative or excessive discount."""
    wh = open_warehouse(spark, data_dir)
    return checks.discount_anomalies(public(wh.swd, PUBLIC_COLUMNS["sessions_with_discounts"]))


def net_revenue_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose stored net revenue disagrees with a recomputation."""
    return checks.net_revenue_mismatches(open_warehouse(spark, data_dir).swd)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session counts of the landed history and the silver tables."""
    wh = open_warehouse(spark, data_dir)
    return checks.layer_reconciliation(wh.sessions_raw, wh.sessions, wh.swd, wh.summary)


def silver_orphan_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarised effect sessions without a silver session."""
    wh = open_warehouse(spark, data_dir)
    return checks.orphan_summaries(wh.summary, wh.sessions)


def silver_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the silver tables against their declared contract."""
    wh = open_warehouse(spark, data_dir)
    return checks.silver_violations(wh.sessions, wh.summary, wh.swd)


def gold_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the order fact join cleanly to the date and store dimensions."""
    wh = open_warehouse(spark, data_dir)
    fact = wh.fact
    return checks.star_integrity(fact, gold.dim_date(spark), gold.dim_store(fact))
