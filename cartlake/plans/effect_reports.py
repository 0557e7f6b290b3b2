"""Reports over the landed effect records: usage, coupons, loyalty, skew and redelivery.

Effects are heavily skewed (one session can hold a large share of all rows),
so every report counts per key with aggregates that combine map-side before
the shuffle, and joins to sessions only after reducing effects to one row per
session (or per code and session).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.calendar import is_real_time
from cartlake.functions.parse import parse_amount, parse_timestamp, parse_whole_number
from cartlake.functions.text import blank_to_null, match_key
from cartlake.operators.latest import keep_latest
from cartlake.operators.rules import is_closed
from cartlake.plans import silver

# Tie order of "latest record of one effect id".
EFFECT_ID_TIE_ORDER = ["_load_ts", "created_ts", "value", "effect_type", "session_fk"]


def latest_per_effect(effects: DataFrame) -> DataFrame:
    """The latest record of every effect id (match key), whole, with ``effect_key``."""
    return keep_latest(
        effects,
        keys={"effect_key": match_key("effect_id")},
        order=EFFECT_ID_TIE_ORDER,
        payload=["effect_id", "customer_profile_fk", "name"],
    )


def _type_is(effect_type: str) -> F.Column:
    return F.lower(F.trim("effect_type")) == F.lit(effect_type.lower())


def effect_type_usage(effects: DataFrame) -> DataFrame:
    """Per normalised effect type: distinct effects, sessions reached, summed usable amounts."""
    kept = latest_per_effect(effects)
    return kept.groupBy(F.lower(F.trim("effect_type")).alias("effect_type")).agg(
        F.count(F.lit(1)).alias("effects"),
        F.count_distinct(match_key("session_fk")).alias("sessions"),
        F.sum(parse_amount("value")).cast("decimal(28,2)").alias("value_sum"),
    )


def coupon_code_usage(effects: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per coupon code: uses, sessions, and sessions that closed.

    Coupon uses are first reduced to one row per code and session, then joined
    to the silver sessions key against key.
    """
    coupons = latest_per_effect(effects).where(_type_is("acceptCoupon") & F.col("value").isNotNull())
    per_session = coupons.groupBy(
        F.upper(F.trim("value")).alias("code"), match_key("session_fk").alias("session_key")
    ).agg(F.count(F.lit(1)).alias("uses"))
    states = sessions.select("session_key", "state")
    joined = per_session.join(states, "session_key", "left")
    return joined.groupBy("code").agg(
        F.sum("uses").cast("bigint").alias("uses"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(is_closed("state")).alias("closed_sessions"),
    )


def loyalty_points_by_profile(effects: DataFrame) -> DataFrame:
    """Loyalty grants and points per customer profile (case-insensitive, trimmed)."""
    kept = latest_per_effect(effects).where(_type_is("addLoyaltyPoints"))
    rows = kept.select(
        blank_to_null("customer_profile_fk").alias("_profile"),
        parse_whole_number("value").alias("_points"),
    ).where(F.col("_profile").isNotNull() & F.col("_points").isNotNull())
    return rows.groupBy(F.lower("_profile").alias("_k")).agg(
        F.max("_profile").alias("customer_profile_fk"),
        F.count(F.lit(1)).alias("grants"),
        F.sum("_points").cast("bigint").alias("points"),
    ).drop("_k")


def effects_per_session(effects: DataFrame) -> DataFrame:
    """Effect rows per session (match key), with the greatest spelling."""
    return effects.groupBy(match_key("session_fk").alias("session_key")).agg(
        F.max("session_fk").alias("session_fk"), F.count(F.lit(1)).alias("n")
    )


def effects_per_session_histogram(effects: DataFrame) -> DataFrame:
    """Number of sessions per count of effect rows."""
    return effects_per_session(effects).groupBy("n").agg(F.count(F.lit(1)).alias("sessions"))


def heavy_hitter_sessions(effects: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sessions holding at least ``min_share`` of all effect rows, with exact counts and share.

    Per-session counts combine map-side; the table total is a scalar subquery,
    so no row is paired with a global aggregate by a join.
    """
    total = effects.agg(F.count(F.lit(1))).scalar()
    counts = effects_per_session(effects)
    return counts.where(F.col("n") >= total * F.lit(min_share)).select(
        "session_fk", F.col("n").alias("effect_rows"), (F.col("n") / total).cast("double").alias("share")
    )


def redelivered_effect_changes(effects: DataFrame) -> DataFrame:
    """Effects landed with two or more distinct value texts (NULL counts as one)."""
    per_value = effects.groupBy(match_key("effect_id").alias("_k"), F.col("value")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("effect_id").alias("_spelling"),
        F.max(F.struct(*[F.col(c) for c in EFFECT_ID_TIE_ORDER])).alias("_latest"),
    )
    per_effect = per_value.groupBy("_k").agg(
        F.max("_spelling").alias("effect_id"),
        F.sum("_n").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.max("_latest").alias("_latest"),
    )
    return per_effect.where(F.col("distinct_values") >= 2).select(
        "effect_id", "records", "distinct_values", F.col("_latest.value").alias("latest_value")
    )


def discount_stacking_gap(effects: DataFrame) -> DataFrame:
    """Sessions where summing every effect differs from one discount per type."""
    kept = silver.effects_summary(effects).select(
        "session_key", "session_id", F.col("discount_amount_usd").alias("kept_discount")
    )
    every = silver.effects_summary_every_effect(effects).select(
        "session_key", F.col("discount_amount_usd").alias("all_discount")
    )
    joined = kept.join(every, "session_key")
    return joined.where(F.col("kept_discount") != F.col("all_discount")).select(
        "session_id", "kept_discount", "all_discount",
        (F.col("all_discount") - F.col("kept_discount")).cast("decimal(19,2)").alias("gap"),
    )


LATENCY_BANDS = [("0-5m", 5), ("5-60m", 60), ("1-24h", 1440)]


def effect_latency_profile(effects: DataFrame, sessions: DataFrame) -> DataFrame:
    """Effects per normalised type and delay band between session start and effect time.

    Effects are kept one per effect id (latest record); only effects with a
    real effect time whose session has a real start time count. Bands: '<0'
    (before the session started), '0-5m', '5-60m', '1-24h', '>=1d'. The join
    to sessions is key against key, so all effects of one session meet its start
    in one task, four short columns each.
    """
    kept = latest_per_effect(effects).select(
        match_key("session_fk").alias("session_key"),
        F.lower(F.trim("effect_type")).alias("effect_type"),
        parse_timestamp("created_ts").alias("_effect_time"),
    ).where(is_real_time("_effect_time"))
    starts = sessions.select("session_key", "created_at").where(is_real_time("created_at"))
    joined = kept.join(starts, "session_key")
    minutes = F.floor(
        (F.unix_micros(F.col("_effect_time").cast("timestamp"))
         - F.unix_micros(F.col("created_at").cast("timestamp"))) / F.lit(60_000_000)
    )
    band = F.when(minutes < 0, F.lit("<0"))
    for label, upper in LATENCY_BANDS:
        band = band.when(minutes < upper, F.lit(label))
    band = band.otherwise(F.lit(">=1d"))
    return joined.groupBy("effect_type", band.alias("band")).agg(
        F.count(F.lit(1)).alias("effects"),
        F.count_distinct("session_key").alias("sessions"),
    )
