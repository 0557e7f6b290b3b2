"""Analyses of the landed session history: state transitions and landing lateness.

Both reduce the records of a session with one aggregate (earliest and latest
record as ``min``/``max`` of an ordered struct), combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.calendar import is_real_time
from cartlake.functions.parse import parse_timestamp
from cartlake.functions.text import match_key, normalized_label
from cartlake.operators.latest import SESSION_TIE_ORDER
from cartlake.plans import silver
from cartlake.schemas import SESSION_COLUMNS


def session_state_transitions(sessions_raw: DataFrame) -> DataFrame:
    """Sessions per (first landed state, latest state), and how many were restated.

    A session is restated when it has several records that differ in at least
    one of the ten raw data columns (the least and greatest record differ).
    """
    ordered = F.struct(*[F.col(c) for c in SESSION_TIE_ORDER])
    data = F.struct(*[F.col(c) for c in SESSION_COLUMNS])
    per_session = sessions_raw.groupBy(match_key("session_id").alias("_k")).agg(
        F.min(ordered).alias("_first"),
        F.max(ordered).alias("_last"),
        F.min(data).alias("_lo"),
        F.max(data).alias("_hi"),
        F.count(F.lit(1)).alias("_n"),
    )
    restated = (F.col("_n") > 1) & ~F.col("_lo").eqNullSafe(F.col("_hi"))
    return per_session.groupBy(
        normalized_label(F.col("_first.state")).alias("from_state"),
        normalized_label(F.col("_last.state")).alias("to_state"),
    ).agg(F.count(F.lit(1)).alias("sessions"), F.count_if(restated).alias("restated"))


def landing_lateness_profile(sessions_raw: DataFrame) -> DataFrame:
    """Sessions per whole days between start date and first landing date."""
    ordered = F.struct(*[F.col(c) for c in SESSION_TIE_ORDER])
    per_session = sessions_raw.groupBy(match_key("session_id").alias("_k")).agg(
        F.max(ordered).alias("_last"), F.min("_load_ts").alias("_first_load")
    )
    created = parse_timestamp(F.col("_last.created"))
    rows = per_session.select(created.alias("_created"), "_first_load").where(is_real_time("_created"))
    lateness = F.datediff(F.to_date("_first_load"), F.to_date("_created")).cast("int")
    return rows.groupBy(lateness.alias("lateness_days")).agg(F.count(F.lit(1)).alias("sessions"))


DURATION_BANDS = [("<0", 0), ("0-5m", 5), ("5-15m", 15), ("15-60m", 60), ("1-24h", 1440)]


def session_duration_bands(sessions_raw: DataFrame) -> DataFrame:
    """Closed sessions per channel and time-to-close band, from each session's latest record.

    Duration is whole minutes from the silver start time to the record's close
    time (parsed by the same rules); sessions without a real start or a parsable
    close time are left out. Bands: '<0', '0-5m', '5-15m', '15-60m', '1-24h', '>=1d'.
    """
    sessions = silver.customer_sessions(sessions_raw)
    closed_at = parse_timestamp("closedAt")
    rows = sessions.where(
        (F.col("state") == "closed") & is_real_time("created_at") & is_real_time(closed_at)
    )
    minutes = F.floor(
        (F.unix_micros(closed_at.cast("timestamp")) - F.unix_micros(F.col("created_at").cast("timestamp")))
        / F.lit(60_000_000)
    )
    band = F.when(minutes < 0, F.lit("<0"))
    for label, upper in DURATION_BANDS[1:]:
        band = band.when(minutes < upper, F.lit(label))
    band = band.otherwise(F.lit(">=1d"))
    return rows.groupBy("channel", band.alias("band")).agg(F.count(F.lit(1)).alias("sessions"))
