"""Checks over the silver and gold tables, run after every silver load.

``S`` is the silver sessions table, ``E`` the effects summary, ``W`` sessions
with discounts and ``F`` the gold order fact. Single-row results are built from
aggregates combined by a union and one more aggregate, never by cross joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.text import match_key
from cartlake.operators.quality import contract_violations
from cartlake.operators.rules import is_closed
from cartlake.plans.bronze_checks import count_where
from cartlake.schemas import SILVER_CONTRACT


def combine_scalars(parts: dict[str, DataFrame]) -> DataFrame:
    """One row with a bigint column per name, from single-value DataFrames."""
    tagged = None
    for name, df in parts.items():
        part = df.select(F.lit(name).alias("metric"), F.col(df.columns[0]).cast("bigint").alias("v"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.agg(*[F.max(F.when(F.col("metric") == name, F.col("v"))).alias(name) for name in parts])


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def newest(df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the newest ``created_at`` (NULLs last), then ``session_id`` descending."""
    return df.orderBy(F.desc_nulls_last("created_at"), F.desc("session_id")).limit(n)


def newest_summaries(summary: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` summaries with the newest source load time, then ``session_id`` descending."""
    return summary.orderBy(F.desc_nulls_last("_src_load_ts"), F.desc("session_id")).limit(n)


def state_channel_mix(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("state", "channel").agg(F.count(F.lit(1)).alias("cnt"))


def totals(sessions: DataFrame) -> DataFrame:
    """Date range, closed count and summed totals (all states) of silver sessions."""
    return sessions.agg(
        F.min("created_at").alias("min_created"),
        F.max("created_at").alias("max_created"),
        count_where(is_closed("state")).alias("closed_cnt"),
        F.sum("total_usd").cast("decimal(28,2)").alias("sum_total_usd"),
    )


def null_profile(sessions: DataFrame) -> DataFrame:
    """NULL and negative counts; NULL in all four over an empty table."""
    return sessions.agg(
        count_where(F.col("created_at").isNull()).alias("null_created_at"),
        count_where(F.col("state").isNull()).alias("null_state"),
        count_where(F.col("total_usd").isNull()).alias("null_total_usd"),
        count_where(F.col("total_usd") < 0).alias("negative_total_usd"),
    )


def discount_anomalies(swd: DataFrame, n: int = 20) -> DataFrame:
    """Newest rows with a negative discount, or a closed session discounted above its total."""
    odd = (F.col("discount_amount_usd") < 0) | (
        is_closed("state") & (F.col("discount_amount_usd") > F.col("total_usd"))
    )
    return (
        swd.where(F.coalesce(odd, F.lit(False)))
        .orderBy(F.desc_nulls_last("created_at"), F.asc("session_id"))
        .limit(n)
    )


def net_revenue_mismatches(swd: DataFrame, tolerance: str = "0.005", n: int = 20) -> DataFrame:
    """Rows whose stored net revenue differs from total minus discount by more than ``tolerance``.

    Rows where the recomputation is NULL (not closed) never qualify.
    """
    calc = F.when(
        is_closed("state"),
        F.col("total_usd") - F.coalesce("discount_amount_usd", F.lit(0).cast("decimal(18,2)")),
    )
    stored = F.coalesce("net_revenue", F.lit(0).cast("decimal(19,2)"))
    return (
        swd.select("session_id", "state", "total_usd", "discount_amount_usd", "net_revenue",
                   calc.cast("decimal(19,2)").alias("calc"))
        .where(F.abs(F.col("calc") - stored) > F.lit(tolerance).cast("decimal(10,3)"))
        .orderBy("session_id")
        .limit(n)
    )


def layer_reconciliation(sessions_raw: DataFrame, sessions: DataFrame, swd: DataFrame,
                         summary: DataFrame) -> DataFrame:
    """Session counts per layer; the first three agree for a correct load."""
    return combine_scalars({
        "silver_sessions": count_rows(sessions),
        "bronze_deduped_sessions": sessions_raw.agg(F.count_distinct(match_key("session_id"))),
        "silver_swd": count_rows(swd),
        "silver_effects_sessions": count_rows(summary),
    })


def orphan_summaries(summary: DataFrame, sessions: DataFrame) -> DataFrame:
    """Summarised effect sessions with no silver session (match key)."""
    orphans = summary.select(match_key("session_id").alias("k")).join(
        sessions.select(match_key("session_id").alias("k")), "k", "left_anti"
    )
    return orphans.agg(F.count(F.lit(1)).alias("effects_without_session"))


def silver_violations(sessions: DataFrame, summary: DataFrame, swd: DataFrame) -> DataFrame:
    """Contract audit of the three silver tables, one row per check, zero counts included."""
    tables = {"customer_sessions": sessions, "effects_summary": summary, "sessions_with_discounts": swd}
    out = None
    for name, df in tables.items():
        spec = SILVER_CONTRACT[name]
        part = contract_violations(df, name, spec["not_null"], spec["max_width"], key="session_id")
        out = part if out is None else out.unionByName(part)
    return out


def star_integrity(fact: DataFrame, dim_date: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Fact rows, rows with a date outside the calendar, NULL store keys, unknown store keys.

    The calendar is one row per day of the period, so it is broadcast. Fact
    rows are counted per store key before meeting the store dimension, so the
    store check joins key against key.
    """
    dates = F.broadcast(dim_date.select("date_key", F.lit(True).alias("_known_date")))
    flagged = fact.join(dates, "date_key", "left")
    per_store = flagged.groupBy(match_key("store_integration_id").alias("k")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_known_date").isNull()).alias("missing"),
    )
    stores = dim_store.select(match_key("store_integration_id").alias("k"), F.lit(True).alias("_known"))
    matched = per_store.join(stores, "k", "left")
    return matched.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum("missing"), F.lit(0)).cast("bigint").alias("missing_date_keys"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("rows"))), F.lit(0))
        .cast("bigint").alias("null_store_keys"),
        F.coalesce(F.sum(F.when(F.col("k").isNotNull() & F.col("_known").isNull(), F.col("rows"))),
                   F.lit(0)).cast("bigint").alias("unknown_store_keys"),
    )
