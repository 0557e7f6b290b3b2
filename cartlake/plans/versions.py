"""What was known when: dated versions of every session, and the quarter headline after each landing day.

Landed records carry the time of their landing batch, so the tables as they
stood on any day can be told from the history alone. Both plans first reduce a
session's records to one per batch or day, which combines map-side; the windows
after that see a session's days, however many records it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.text import match_key
from cartlake.operators.latest import EFFECT_TIE_ORDER, SESSION_TIE_ORDER, keep_latest
from cartlake.operators.rules import QUARTER_END, QUARTER_START, in_period, is_closed, net_revenue
from cartlake.plans import silver

VERSIONED_COLUMNS = ["created_at", "state", "total_usd", "number_of_cart_items", "store_integration_id", "channel"]
VERSION_COLUMNS = ["session_id", "valid_from", "valid_to", *VERSIONED_COLUMNS]
MONEY_SUM = "decimal(28,2)"


def _records_per(sessions_raw: DataFrame, batch: Column) -> DataFrame:
    """The latest record of every session and ``batch``, typed as in silver, with ``session_key`` and ``batch``."""
    records = keep_latest(
        sessions_raw, keys={"session_key": match_key("session_id"), "batch": batch}, order=SESSION_TIE_ORDER,
        payload=["customer_profile_fk"],
    )
    typed = silver.type_sessions(records.withColumn("session_key", F.struct("session_key", "batch")))
    return typed.select("session_key.*", *[c for c in typed.columns if c != "session_key"])


def session_versions(sessions_raw: DataFrame) -> DataFrame:
    """Every version of each silver session, valid from its landing until the next version's.

    Neighbouring landings whose values agree are one version; a value that
    returns later starts another. The open version (``valid_to`` NULL) holds the
    session's silver values, and all versions show its silver spelling.
    """
    in_order = Window.partitionBy("session_key").orderBy("batch")
    values = F.struct(*VERSIONED_COLUMNS)
    records = _records_per(sessions_raw, F.col("_load_ts")).select("session_key", "batch", "session_id", values.alias("now"))
    before = records.select(
        "session_key", "batch", "now",
        F.lag(F.struct("now")).over(in_order).alias("before"),
        F.last("session_id").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("session_id"),
    )
    changes = before.where(F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before.now")))
    return changes.select(
        "session_id", F.col("batch").alias("valid_from"), F.lead("batch").over(in_order).alias("valid_to"), "now.*")


def sessions_as_of(versions: DataFrame, time: str) -> DataFrame:
    """The versions that were valid at ``time``: one per session landed by then."""
    at = F.lit(time).cast("timestamp_ntz")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def _discount_changes(effects_raw: DataFrame) -> DataFrame:
    """``session_key, day, discount``: by how much each day's effect records change a session's discount."""
    records = keep_latest(
        effects_raw,
        keys={"session_key": match_key("session_fk"), "type_key": match_key("effect_type"), "day": F.to_date("_load_ts")},
        order=EFFECT_TIE_ORDER,
    )
    # The latest record of a type replaces its earlier ones.
    by_type = Window.partitionBy("session_key", "type_key").orderBy("day")
    value = silver.discount_of("effect_type", "value")
    change = value - F.coalesce(F.lag(value).over(by_type), silver.zero_money())
    return records.select("session_key", "day", change.alias("change")).groupBy("session_key", "day").agg(
        F.sum("change").cast("decimal(18,2)").alias("discount"))


def quarter_restatements(sessions_raw: DataFrame, effects_raw: DataFrame, start: str = QUARTER_START,
                         end: str = QUARTER_END) -> DataFrame:
    """The headline of sessions created in ``[start, end)`` as it was known after every landing day.

    Each session adds to a day only what its records of that day change, so
    nothing is rebuilt per day: the changes are summed by day, then over the
    days. The last day's row equals the headline over the whole history.
    """
    sessions = _records_per(sessions_raw, F.to_date("_load_ts")).select(
        "session_key", F.col("batch").alias("day"), F.struct("created_at", "state", "total_usd").alias("record"),
        F.lit(None).cast("decimal(18,2)").alias("discount"))
    effects = _discount_changes(effects_raw).select(
        "session_key", "day", F.lit(None).cast(sessions.schema["record"].dataType).alias("record"), "discount")
    days = sessions.unionByName(effects).groupBy("session_key", "day").agg(
        F.max("record").alias("record"), F.sum("discount").alias("discount"))
    in_order = Window.partitionBy("session_key").orderBy("day")
    known = days.select(
        "session_key", "day", F.last("record", ignorenulls=True).over(in_order).alias("record"),
        F.coalesce(F.sum("discount").over(in_order).cast("decimal(18,2)"), silver.zero_money()).alias("discount"))
    counted = F.coalesce(in_period("record.created_at", start, end), F.lit(False))
    closed = counted & F.coalesce(is_closed("record.state"), F.lit(False))
    amounts = {
        "gmv_sql": F.when(closed, F.col("record.total_usd")),
        "discount_sql": F.when(counted, F.col("discount")),
        "net_sql": F.when(closed, net_revenue("record.total_usd", "discount", "record.state").cast("decimal(18,2)")),
    }
    # Beside each amount goes whether there is one: a sum of no amounts is NULL, not 0.
    measures = {"fact_rows": counted.cast("long"), "closed_orders": closed.cast("long"),
                **{name: F.coalesce(amount, silver.zero_money()) for name, amount in amounts.items()},
                **{f"{name}_n": amount.isNotNull().cast("long") for name, amount in amounts.items()}}
    states = known.select("session_key", "day", *[value.alias(name) for name, value in measures.items()])
    changes = states.select("day", *[
        (F.col(name) - F.coalesce(F.lag(name).over(in_order), F.lit(0))).alias(name) for name in measures])
    # One row per landing day from here on.
    per_day = changes.groupBy("day").agg(*[F.sum(name).alias(name) for name in measures])
    until = Window.orderBy("day")
    totals = per_day.select("day", *[F.sum(name).over(until).alias(name) for name in measures])
    return totals.select(
        F.col("day").alias("landing_date"), "fact_rows", "closed_orders",
        *[F.when(F.col(f"{name}_n") > 0, F.col(name)).cast(MONEY_SUM).alias(name) for name in amounts])
