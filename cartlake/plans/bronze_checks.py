"""Checks over the landed (bronze) tables, run after every landing.

All of them read every landed row, repeats included. Text equality follows the
warehouse rule: case and trailing spaces are ignored, leading spaces are not.
Counts of the form "rows where ..." use ``sum(when(..., 1) else 0)`` so an empty
table yields NULL rather than 0: "no rows" stays distinguishable from "none matched".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.parse import parse_amount, parse_timestamp
from cartlake.functions.text import match_key, utf16_length
from cartlake.operators.rules import DISCOUNT_TYPES
from cartlake.schemas import EFFECT_FILE_WIDTHS, FILE_NAME_WIDTH, SESSION_FILE_WIDTHS


def count_where(cond: F.Column) -> F.Column:
    """Rows meeting ``cond``; NULL over an empty input."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def session_profile(raw: DataFrame) -> DataFrame:
    """total_rows, orders_closed, sessions_open, sum_total_usd over landed session rows."""
    state = match_key("state")
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_where(state == F.lit("closed")).alias("orders_closed"),
        count_where(state == F.lit("open")).alias("sessions_open"),
        F.sum(parse_amount("total_usd")).cast("decimal(28,2)").alias("sum_total_usd"),
    )


def state_mix(raw: DataFrame) -> DataFrame:
    """Row count per raw state, lower-cased with trailing spaces removed; NULL is a group."""
    return raw.groupBy(match_key("state").alias("state")).agg(F.count(F.lit(1)).alias("cnt"))


def created_range(raw: DataFrame) -> DataFrame:
    """Earliest and latest parsable start time, to the microsecond (no rounding)."""
    created = parse_timestamp("created", round_to_ms=False)
    return raw.agg(F.min(created).alias("min_created"), F.max(created).alias("max_created"))


def effect_coverage(raw: DataFrame) -> DataFrame:
    """Landed effect rows and distinct sessions referenced (ids compared by match key)."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(match_key("session_fk")).alias("distinct_sessions_referenced"),
    )


def top_effect_types(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent effect types (match key; greatest spelling shown)."""
    counts = raw.groupBy(match_key("effect_type").alias("_k")).agg(
        F.max("effect_type").alias("effect_type"), F.count(F.lit(1)).alias("cnt")
    )
    return counts.orderBy(F.desc("cnt"), F.asc_nulls_first("effect_type")).limit(n).select(
        "effect_type", "cnt"
    )


def value_quality(raw: DataFrame) -> DataFrame:
    """Discount rows with a usable amount, and rows of any type without one."""
    amount = parse_amount("value")
    discount_type = match_key("effect_type").isin([t.lower() for t in DISCOUNT_TYPES])
    return raw.agg(
        count_where(discount_type & amount.isNotNull()).alias("discount_rows_numeric"),
        count_where(amount.isNull()).alias("non_numeric_value_rows"),
    )


def orphan_effects(effects_raw: DataFrame, sessions_raw: DataFrame) -> DataFrame:
    """Effect rows whose session id matches no landed session (a NULL id is unmatched).

    Effect rows are first counted per session key, combined map-side, so a
    session holding a large share of all effects costs one row per task in the
    shuffle; the anti join then runs key against key.
    """
    per_session = effects_raw.groupBy(match_key("session_fk").alias("k")).agg(
        F.count(F.lit(1)).alias("n")
    )
    landed = sessions_raw.select(match_key("session_id").alias("k")).distinct()
    orphans = per_session.join(landed, "k", "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("effects_without_matching_session")
    )


def duplicate_sessions(raw: DataFrame) -> DataFrame:
    """Session ids landed more than once (match key), with their record counts."""
    counts = raw.groupBy(match_key("session_id").alias("_k")).agg(
        F.max("session_id").alias("session_id"), F.count(F.lit(1)).alias("dup_count")
    )
    return counts.where(F.col("dup_count") > 1).select("session_id", "dup_count")


def _column_profile(raw: DataFrame, table_name: str, widths: dict[str, int]) -> DataFrame:
    declared = {**widths, "_file_name": FILE_NAME_WIDTH, "_load_ts": None}
    columns = list(declared)
    lengths = raw.agg(*[
        (F.max(utf16_length(c)) if declared[c] is not None else F.lit(None).cast("int")).alias(f"_{i}")
        for i, c in enumerate(columns)
    ])
    rows = F.stack(
        F.lit(len(columns)),
        *[x for i, c in enumerate(columns) for x in (
            F.lit(i + 1),
            F.lit(c),
            F.lit("timestamp" if c == "_load_ts" else "string"),
            F.lit(declared[c]).cast("int"),
            F.col(f"_{i}").cast("int"),
        )],
    ).alias("column_id", "column_name", "data_type", "declared_width", "max_length")
    return lengths.select(F.lit(table_name).alias("table_name"), rows)


def column_profile(sessions_raw: DataFrame, effects_raw: DataFrame) -> DataFrame:
    """Declared type and width per landing column beside the longest value present."""
    return _column_profile(sessions_raw, "session_landing", SESSION_FILE_WIDTHS).unionByName(
        _column_profile(effects_raw, "effect_landing", EFFECT_FILE_WIDTHS)
    ).select(
        "table_name", F.col("column_id").cast("int").alias("column_id"), "column_name",
        "data_type", "declared_width", "max_length",
    )


def latest_rows(raw: DataFrame, n: int = 5, by: str = "_load_ts") -> DataFrame:
    """The ``n`` newest rows by ``by``, ties broken by the other columns, all descending."""
    order = [by] + [c for c in raw.columns if c != by]
    return raw.orderBy(*[F.desc_nulls_last(c) for c in order]).limit(n)
