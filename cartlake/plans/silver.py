"""Silver layer: typed, de-duplicated sessions, per-session effect summary, and both joined.

Every plan here keeps a ``session_key`` column (the session id lower-cased with
trailing spaces removed). All three silver tables are grouped on it, so the
sessions/summary join reuses the hash partitioning of both aggregates and adds
no exchange of its own. Public outputs drop the key (see ``public``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.parse import parse_amount, parse_count, parse_timestamp
from cartlake.functions.text import blank_to_null, match_key, normalized_label
from cartlake.operators.latest import EFFECT_TIE_ORDER, SESSION_TIE_ORDER, keep_latest
from cartlake.operators.rules import classify_channel, discount_depth, is_discount_type, net_revenue
from cartlake.schemas import (
    EFFECTS_SUMMARY_COLUMNS,
    SESSIONS_WITH_DISCOUNTS_COLUMNS,
    SILVER_SESSIONS_COLUMNS,
)


def zero_money() -> F.Column:
    """A 0.00 money literal."""
    return F.lit(0).cast("decimal(18,2)")


def latest_session_records(session_landing: DataFrame) -> DataFrame:
    """The latest landed record of every session, raw text, with ``session_key``."""
    return keep_latest(
        session_landing,
        keys={"session_key": match_key("session_id")},
        order=SESSION_TIE_ORDER,
        payload=["customer_profile_fk"],
    )


def type_sessions(latest_records: DataFrame) -> DataFrame:
    """Typed silver columns of session records; keeps ``session_key``, the raw profile and both raw end times."""
    return latest_records.select(
        "session_key",
        F.col("session_id"),
        parse_timestamp("created").alias("created_at"),
        normalized_label("state").alias("state"),
        parse_amount("total_usd").alias("total_usd"),
        parse_count("number_of_cart_items").alias("number_of_cart_items"),
        blank_to_null("store_integration_id").alias("store_integration_id"),
        classify_channel("channel", "store_integration_id").alias("channel"),
        F.col("_load_ts").alias("_src_load_ts"),
        F.col("customer_profile_fk"),
        F.col("closedAt"),
        F.col("cancelledAt"),
    )


def customer_sessions(session_landing: DataFrame) -> DataFrame:
    """Silver sessions, one row per session, with ``session_key`` and raw ``customer_profile_fk``."""
    return type_sessions(latest_session_records(session_landing))


def _kept_effects(effect_landing: DataFrame, per: str) -> DataFrame:
    """Latest effect record per session and ``per`` (effect_type or effect_id)."""
    return keep_latest(
        effect_landing,
        keys={"session_key": match_key("session_fk"), "_per_key": match_key(per)},
        order=EFFECT_TIE_ORDER,
        extra_aggs=[F.max("session_fk").alias("_fk_spelling")],
    )


def discount_of(effect_type: str, value: str) -> F.Column:
    """Discount of one effect record; 0.00 for other types and unusable values."""
    return F.when(is_discount_type(effect_type), F.coalesce(parse_amount(value), zero_money())).otherwise(zero_money())


def summarize_kept_effects(kept: DataFrame) -> DataFrame:
    """Roll kept effect records up to one row per session (orphans included)."""
    trimmed_type = F.trim("effect_type")
    discount = discount_of("effect_type", "value")
    return kept.groupBy("session_key").agg(
        F.max("_fk_spelling").alias("session_id"),
        F.sum(discount).cast("decimal(18,2)").alias("discount_amount_usd"),
        F.max(F.struct(F.lower(trimmed_type).alias("k"), trimmed_type.alias("t")))["t"].alias(
            "representative_effect_type"
        ),
        F.max("_load_ts").alias("_src_load_ts"),
    )


def effects_summary(effect_landing: DataFrame) -> DataFrame:
    """Per-session discount summary, one kept record per session and raw effect type.

    Repeated discounts of one type count once (the latest); a type spelled with
    a leading space is another type and is added. Keeps ``session_key``.
    """
    return summarize_kept_effects(_kept_effects(effect_landing, "effect_type"))


def effects_summary_every_effect(effect_landing: DataFrame) -> DataFrame:
    """As ``effects_summary`` but one kept record per effect id: every effect counts once."""
    return summarize_kept_effects(_kept_effects(effect_landing, "effect_id"))


def sessions_with_discounts(sessions: DataFrame, summary: DataFrame) -> DataFrame:
    """Every session with its discount, net revenue and discount depth (keyed)."""
    matched = summary.select(
        "session_key",
        F.col("discount_amount_usd").alias("_e_discount"),
        F.col("_src_load_ts").alias("_e_src_load_ts"),
    )
    joined = sessions.join(matched, "session_key", "left")
    discount = F.coalesce(F.col("_e_discount"), zero_money())
    return joined.select(
        "session_key",
        "session_id",
        "created_at",
        "state",
        "number_of_cart_items",
        "store_integration_id",
        "channel",
        "total_usd",
        discount.alias("discount_amount_usd"),
        net_revenue("total_usd", discount).alias("net_revenue"),
        discount_depth("total_usd", discount).alias("discount_depth"),
        F.coalesce("_e_src_load_ts", "_src_load_ts").alias("_src_load_ts"),
        "customer_profile_fk",
    )


def with_session_key(df: DataFrame) -> DataFrame:
    """Re-derive ``session_key`` on a table read back with public columns only."""
    return df.withColumn("session_key", match_key("session_id"))


def public(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop internal columns, keeping the declared table columns in order."""
    return df.select(*columns)


def silver_tables(session_landing: DataFrame, effect_landing: DataFrame) -> dict[str, DataFrame]:
    """The three keyed silver plans built from the landed history."""
    sessions = customer_sessions(session_landing)
    summary = effects_summary(effect_landing)
    return {
        "customer_sessions": sessions,
        "effects_summary": summary,
        "sessions_with_discounts": sessions_with_discounts(sessions, summary),
    }


PUBLIC_COLUMNS = {
    "customer_sessions": SILVER_SESSIONS_COLUMNS,
    "effects_summary": EFFECTS_SUMMARY_COLUMNS,
    "sessions_with_discounts": SESSIONS_WITH_DISCOUNTS_COLUMNS,
}
