"""Customers: scores for campaigns, shared profiles, abandoned baskets, and sessions in progress per store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.calendar import is_real_time
from cartlake.functions.parse import parse_optional_timestamp
from cartlake.functions.text import match_key
from cartlake.operators.ranking import share_of, share_starts
from cartlake.operators.rules import is_closed
from cartlake.plans.identity import profile_of

SCORES = 5
#: Widths of time cells in hours, each eight times the one before: from an hour to over three years.
CELL_HOURS = [8**k for k in range(6)]


def session_end() -> F.Column:
    """When a session was closed, or else cancelled; NULL without a readable time."""
    return F.coalesce(parse_optional_timestamp("closedAt"), parse_optional_timestamp("cancelledAt"))


def customer_rfm_scores(swd: DataFrame, as_of: str = "2025-04-26") -> DataFrame:
    """Per profile with closed sessions: days since the newest, their number and net revenue, each scored 1 to 5.

    The score says in which fifth of all profiles one lies, by the number of
    profiles strictly worse; equal values have equal scores. Profiles without
    any revenue value are the worst in revenue.
    """
    orders = swd.where(is_closed("state") & is_real_time("created_at")).select(
        profile_of("customer_profile_fk").alias("customer_profile_fk"), "created_at", "net_revenue").where("customer_profile_fk is not null")
    profiles = orders.groupBy("customer_profile_fk").agg(
        F.datediff(F.lit(as_of).cast("date"), F.to_date(F.max("created_at"))).alias("recency_days"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("net_revenue").cast("decimal(28,2)").alias("net_revenue"),
    )
    measured = profiles.withColumn("newness", -F.col("recency_days"))
    scores = {name: share_of(measure, share_starts(measured, measure, SCORES)) for name, measure in (
        ("recency_score", "newness"), ("frequency_score", "orders"), ("monetary_score", "net_revenue"))}
    return measured.withColumns(scores).drop("newness")


def _cell(time: str, hours: F.Column) -> F.Column:
    """Number of the time cell of a width that holds ``time``."""
    return F.floor(F.unix_micros(F.col(time).cast("timestamp")) / 3_600_000_000 / hours)


def shared_profile_alerts(sessions: DataFrame) -> DataFrame:
    """Pairs of overlapping sessions of one profile at different stores.

    Of two overlapping sessions, one is in progress when the other starts. So
    each session is joined as a span to others as starts, by profile and time
    cell. A span takes cells of the first width that isn't shorter than itself,
    at most two; a start stands in one cell of each width. That keeps long
    sessions from being copied into every hour they last, and spreads a busy
    profile over many tasks.
    """
    store = match_key("store_integration_id")
    spans = sessions.select(
        profile_of("customer_profile_fk").alias("profile"), "session_id", F.col("store_integration_id").alias("store"),
        store.alias("store_key"), F.col("created_at").alias("start"),
        session_end().alias("end"),
    ).where(is_real_time("start") & F.col("profile").isNotNull() & F.col("store").isNotNull() & (F.col("end") > F.col("start")))
    micros = F.unix_micros(F.col("end").cast("timestamp")) - F.unix_micros(F.col("start").cast("timestamp"))
    width = F.lit(CELL_HOURS[-1])
    for hours in reversed(CELL_HOURS[:-1]):
        width = F.when(micros <= hours * 3_600_000_000, hours).otherwise(width)
    running = spans.withColumn("width", width).withColumn(
        "cell", F.explode(F.sequence(_cell("start", F.col("width")), _cell("end", F.col("width")))))
    starting = spans.select("*", F.explode(F.array(*[F.lit(hours) for hours in CELL_HOURS])).alias("width"))
    starting = starting.withColumn("cell", _cell("start", F.col("width"))).select(
        "profile", "width", "cell", *[F.col(c).alias(f"other_{c}") for c in ("session_id", "store", "store_key", "start", "end")])
    # Of two that start together, the one of the smaller id counts as in progress.
    first = (F.col("start") < F.col("other_start")) | (
        (F.col("start") == F.col("other_start")) & (F.col("session_id") < F.col("other_session_id")))
    pairs = running.join(starting, ["profile", "width", "cell"]).where(
        first & (F.col("other_start") < F.col("end")) & (F.col("store_key") != F.col("other_store_key")))
    in_order = F.col("session_id") < F.col("other_session_id")

    def by_id(column: str, smaller: bool) -> F.Column:
        return F.when(in_order == F.lit(smaller), F.col(column)).otherwise(F.col(f"other_{column}"))

    return pairs.select(
        F.col("profile").alias("customer_profile_fk"),
        by_id("session_id", True).alias("session_a"), by_id("session_id", False).alias("session_b"),
        by_id("store", True).alias("store_a"), by_id("store", False).alias("store_b"),
        F.col("other_start").alias("overlap_from"), F.least("end", "other_end").alias("overlap_to"))


def abandoned_basket_recovery(sessions: DataFrame) -> DataFrame:
    """Baskets that weren't bought, by channel, and by channel and days of the customer's next purchase.

    The next purchase is looked for among the later sessions of the same day,
    then among the first purchases of later days. So no task holds more than a
    profile's day, or a row for each of its days, however busy it is.
    """
    purchase = F.when(F.coalesce(is_closed("state"), F.lit(False)), F.struct("created_at", "session_id", F.col("channel").alias("bought_channel")))
    rows = sessions.where(is_real_time("created_at")).select(
        profile_of("customer_profile_fk").alias("profile"), F.to_date("created_at").alias("day"),
        F.unix_micros(F.col("created_at").cast("timestamp")).alias("at"), "channel", "total_usd", purchase.alias("purchase"),
    ).where("profile is not null")
    # Times descend, so that what came before in the window is later in time.
    later = Window.partitionBy("profile", "day").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    baskets = rows.withColumn("same_day", F.min("purchase").over(later)).where("purchase is null")
    later_days = Window.partitionBy("profile").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("profile", "day").agg(F.min("purchase").alias("first")).select(
        "profile", "day", F.min("first").over(later_days).alias("other_day"))
    bought = F.coalesce("same_day", "other_day")
    return baskets.join(days, ["profile", "day"]).groupBy(
        "channel", bought["bought_channel"].alias("bought_channel"), F.datediff(F.to_date(bought["created_at"]), "day").alias("days"),
    ).agg(F.count(F.lit(1)).alias("baskets"), F.sum("total_usd").cast("decimal(28,2)").alias("basket_usd"))


def store_peak_sessions(sessions: DataFrame) -> DataFrame:
    """Per store and day, the most sessions in progress when one starts, and when that was first.

    Starts count up and ends count down. What a day begins with follows from
    the totals of earlier days, so a store's days are counted side by side.
    """
    spans = sessions.where((F.col("channel") == "Offline") & F.col("store_integration_id").isNotNull()).select(
        match_key("store_integration_id").alias("store"), "store_integration_id", F.col("created_at").alias("start"), session_end().alias("end"),
    ).where(is_real_time("start") & (F.col("end") > F.col("start")))
    starts = spans.select("store", "store_integration_id", F.col("start").alias("at"), F.lit(1).alias("change"))
    ends = spans.select("store", "store_integration_id", F.col("end").alias("at"), F.lit(-1).alias("change"))
    moments = starts.unionByName(ends).groupBy("store", F.to_date("at").alias("day"), "at").agg(
        F.sum("change").alias("change"), F.max(F.col("change") > 0).alias("starts"), F.max("store_integration_id").alias("spelling"))
    in_store = Window.partitionBy("store")
    before = in_store.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("store", "day").agg(F.sum("change").alias("change"), F.max("spelling").alias("spelling")).select(
        "store", "day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("open"),
        F.max("spelling").over(in_store).alias("store_integration_id"))
    counted = moments.withColumn("running", F.sum("change").over(Window.partitionBy("store", "day").orderBy("at"))).where("starts")
    peak = F.max(F.struct("running", (-F.unix_micros(F.col("at").cast("timestamp"))).alias("earlier"), "at"))
    return counted.groupBy("store", "day").agg(peak.alias("peak")).join(days, ["store", "day"]).select(
        "store_integration_id", F.col("day").alias("session_date"), (F.col("open") + F.col("peak.running")).alias("peak_sessions"),
        F.col("peak.at").alias("peak_at"))
