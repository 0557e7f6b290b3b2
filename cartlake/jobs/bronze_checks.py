"""Jobs: checks over the landed session and effect records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.jobs.common import open_warehouse
from cartlake.plans import bronze_checks as checks


def bronze_session_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, closed and open records, and summed totals of the landed sessions."""
    return checks.session_profile(open_warehouse(spark, data_dir).sessions_raw)


def bronze_state_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records per raw state spelling."""
    return checks.state_mix(open_warehouse(spark, data_dir).sessions_raw)


def bronze_created_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest parsable landed start time."""
    return checks.created_range(open_warehouse(spark, data_dir).sessions_raw)


def bronze_effect_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed effect records and distinct sessions they reference."""
    return checks.effect_coverage(open_warehouse(spark, data_dir).effects_raw)


def top_effect_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent raw effect types."""
    return checks.top_effect_types(open_warehouse(spark, data_dir).effects_raw, 10)


def bronze_value_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect records with and without a usable amount."""
    return checks.value_quality(open_warehouse(spark, data_dir).effects_raw)


def bronze_orphan_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed effect records that reference no landed session."""
    wh = open_warehouse(spark, data_dir)
    return checks.orphan_effects(wh.effects_raw, wh.sessions_raw)


def bronze_duplicate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session ids landed more than once."""
    return checks.duplicate_sessions(open_warehouse(spark, data_dir).sessions_raw)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared type and width per landing column beside the longest value present."""
    wh = open_warehouse(spark, data_dir)
    return checks.column_profile(wh.sessions_raw, wh.effects_raw)


def latest_landed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most recently landed session records."""
    return checks.latest_rows(open_warehouse(spark, data_dir).sessions_raw, 5)


def latest_landed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most recently landed effect records."""
    return checks.latest_rows(open_warehouse(spark, data_dir).effects_raw, 5)
