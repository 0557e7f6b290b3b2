"""Revenue, store, customer and session reports over the silver and gold tables.

``F`` (fact) reports are quarter views; ``W`` (sessions with discounts) and
``S`` (silver sessions) reports cover the whole history. Per-store time series
use windows partitioned by store over per-day rows, so a window partition is
bounded by the number of days, not by the number of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.calendar import date_of_key, is_real_time
from cartlake.functions.text import blank_to_null, match_key
from cartlake.operators.ranking import dense_rank_desc
from cartlake.operators.rules import is_closed, store_key

MONEY_SUM = "decimal(28,2)"


def month_of_key(c: str) -> Column:
    """Month number of a yyyymmdd key."""
    return (F.floor(F.col(c) / 100) % 100).cast("int")


def _sum_money(c: Column) -> Column:
    return F.sum(c).cast(MONEY_SUM)


def daily_channel_revenue(fact: DataFrame) -> DataFrame:
    """Per day and channel: orders, closed orders, gross value, discounts, net revenue."""
    closed = is_closed("state")
    return fact.groupBy("date_key", "channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(closed).alias("closed_orders"),
        _sum_money(F.when(closed, F.col("total_usd"))).alias("gmv"),
        _sum_money(F.col("discount_amount_usd")).alias("discount"),
        _sum_money(F.when(closed, F.col("net_revenue"))).alias("net"),
    )


def closed_store_orders(fact: DataFrame) -> DataFrame:
    """Closed fact rows with a store key, keyed by the store's match key ``_store``."""
    return fact.where(is_closed("state") & F.col("store_integration_id").isNotNull()).withColumn(
        "_store", match_key("store_integration_id")
    )


def store_net_revenue_rank(fact: DataFrame) -> DataFrame:
    """Stores by quarter net revenue of closed orders; dense rank 1 = highest, NULL last."""
    stores = closed_store_orders(fact).groupBy("_store").agg(
        F.max("store_integration_id").alias("store_integration_id"),
        F.count(F.lit(1)).alias("closed_orders"),
        _sum_money(F.col("net_revenue")).alias("net_revenue"),
    )
    return dense_rank_desc(stores, "net_revenue", "net_rank").select(
        "store_integration_id", "closed_orders", "net_revenue", "net_rank"
    )


def store_daily_net(fact: DataFrame) -> DataFrame:
    """Per store and day with closed orders: net revenue of the day (store shown by greatest spelling)."""
    daily = closed_store_orders(fact).groupBy("_store", "date_key").agg(
        F.max("store_integration_id").alias("_spelling"),
        _sum_money(F.col("net_revenue")).alias("net_day"),
    )
    per_store = Window.partitionBy("_store")
    return daily.withColumn("store_integration_id", F.max("_spelling").over(per_store)).drop("_spelling")


def store_trailing_week_net(fact: DataFrame) -> DataFrame:
    """Per store and day: net of the day and of the trailing seven calendar days."""
    daily = store_daily_net(fact).withColumn("_day", F.unix_date(date_of_key("date_key")))
    week = Window.partitionBy("_store").orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        "store_integration_id", "date_key", "net_day",
        F.sum("net_day").over(week).cast(MONEY_SUM).alias("net_7d"),
    )


def store_day_over_day(fact: DataFrame) -> DataFrame:
    """Per store and trading day: change in net revenue from the store's previous trading day."""
    daily = store_daily_net(fact)
    by_day = Window.partitionBy("_store").orderBy("date_key")
    return daily.select(
        "store_integration_id", "date_key", "net_day",
        F.lag("date_key").over(by_day).alias("prev_date_key"),
        F.lag("net_day").over(by_day).alias("prev_net_day"),
    ).withColumn("change", (F.col("net_day") - F.col("prev_net_day")).cast("decimal(29,2)"))


def month_channel_rollup(fact: DataFrame) -> DataFrame:
    """Orders, gross value and net revenue per month and channel, month subtotals and a total."""
    closed = is_closed("state")
    rolled = fact.withColumn("month", month_of_key("date_key")).rollup(
        "month", "channel"
    ).agg(
        F.grouping_id().alias("_level"),
        F.count(F.lit(1)).alias("orders"),
        _sum_money(F.when(closed, F.col("total_usd"))).alias("gmv"),
        _sum_money(F.when(closed, F.col("net_revenue"))).alias("net"),
    )
    level = (
        F.when(F.col("_level") == 0, F.lit("month_channel"))
        .when(F.col("_level") == 1, F.lit("month"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(level.alias("level"), "month", "channel", "orders", "gmv", "net")


def store_month_pivot(fact: DataFrame, months: tuple[int, int, int] = (1, 2, 3)) -> DataFrame:
    """Store by month net revenue of closed orders, one column per quarter month."""
    orders = closed_store_orders(fact).withColumn("_month", month_of_key("date_key"))
    names = ["net_jan", "net_feb", "net_mar"]
    return orders.groupBy("_store").agg(
        F.max("store_integration_id").alias("store_integration_id"),
        *[_sum_money(F.when(F.col("_month") == m, F.col("net_revenue"))).alias(n)
          for m, n in zip(months, names)],
    ).drop("_store")


def depth_band(depth: Column) -> Column:
    """Discount-depth band label: '<0', '0', '0-5%', '5-10%', '10-20%', '20-50%', '50-100%', '>=100%'."""
    return (
        F.when(depth < 0, F.lit("<0"))
        .when(depth == 0, F.lit("0"))
        .when(depth < F.lit(0.05).cast("decimal(3,2)"), F.lit("0-5%"))
        .when(depth < F.lit(0.10).cast("decimal(3,2)"), F.lit("5-10%"))
        .when(depth < F.lit(0.20).cast("decimal(3,2)"), F.lit("10-20%"))
        .when(depth < F.lit(0.50).cast("decimal(3,2)"), F.lit("20-50%"))
        .when(depth < 1, F.lit("50-100%"))
        .otherwise(F.lit(">=100%"))
    )


def discount_depth_bands(fact: DataFrame) -> DataFrame:
    """Closed orders and discounts per channel and discount-depth band."""
    rows = fact.where(is_closed("state") & F.col("discount_depth").isNotNull())
    return rows.groupBy("channel", depth_band(F.col("discount_depth")).alias("band")).agg(
        F.count(F.lit(1)).alias("orders"), _sum_money(F.col("discount_amount_usd")).alias("discount")
    )


def basket_size_revenue(swd: DataFrame) -> DataFrame:
    """Closed sessions per cart size: count, mean total, summed net revenue."""
    return swd.where(is_closed("state")).groupBy("number_of_cart_items").agg(
        F.count(F.lit(1)).alias("sessions"),
        (F.sum("total_usd").cast("double") / F.count("total_usd")).alias("avg_total_usd"),
        _sum_money(F.col("net_revenue")).alias("net"),
    )


def hourly_channel_profile(sessions: DataFrame) -> DataFrame:
    """Sessions and closed sessions per hour of day and channel (real start times only)."""
    return sessions.where(is_real_time("created_at")).groupBy(
        F.hour("created_at").cast("int").alias("hour"), "channel"
    ).agg(F.count(F.lit(1)).alias("sessions"), F.count_if(is_closed("state")).alias("closed"))


def cancellation_rate_by_store(swd: DataFrame) -> DataFrame:
    """Share of finished (closed or cancelled) sessions that were cancelled, per store key."""
    finished = swd.where(F.col("state").isin("closed", "cancelled")).withColumn(
        "_key", store_key("store_integration_id", "channel")
    ).where(F.col("_key").isNotNull())
    per_store = finished.groupBy(match_key("_key").alias("_k")).agg(
        F.max("_key").alias("store_key"),
        F.count_if(F.col("state") == "closed").alias("closed"),
        F.count_if(F.col("state") == "cancelled").alias("cancelled"),
    )
    return per_store.select(
        "store_key", "closed", "cancelled",
        (F.col("cancelled") / (F.col("closed") + F.col("cancelled"))).cast("double").alias("cancel_rate"),
    )


AGE_BUCKETS = [("0-1", 1), ("2-7", 7), ("8-30", 30), ("31-90", 90)]


def open_session_aging(sessions: DataFrame, as_of: str = "2025-04-26") -> DataFrame:
    """Open sessions per channel and age bucket, age in whole days up to ``as_of``."""
    age = F.datediff(F.lit(as_of).cast("date"), F.to_date("created_at"))
    bucket = F.when(age <= 1, F.lit("0-1"))
    for label, upper in AGE_BUCKETS[1:]:
        bucket = bucket.when(age <= upper, F.lit(label))
    bucket = bucket.otherwise(F.lit(">90"))
    rows = sessions.where((F.col("state") == "open") & is_real_time("created_at"))
    return rows.groupBy("channel", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("sessions"))


def store_key_spelling_conflicts(sessions: DataFrame) -> DataFrame:
    """Store ids seen under two or more spellings (compared by match key)."""
    spellings = sessions.where(F.col("store_integration_id").isNotNull()).groupBy(
        match_key("store_integration_id").alias("store_key"), F.col("store_integration_id")
    ).agg(F.count(F.lit(1)).alias("n"))
    per_key = spellings.groupBy("store_key").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("bigint").alias("sessions")
    )
    return per_key.where(F.col("spellings") >= 2)


def with_profile(swd: DataFrame) -> DataFrame:
    """Adds ``_profile`` (trimmed, blank NULL) and its case-insensitive key ``_profile_key``."""
    profile = blank_to_null("customer_profile_fk")
    return swd.withColumn("_profile", profile).withColumn("_profile_key", F.lower(F.col("_profile")))


def customer_profile_revenue(swd: DataFrame) -> DataFrame:
    """Per customer profile (guests as one NULL group): sessions, closed sessions, net revenue."""
    return with_profile(swd).groupBy("_profile_key").agg(
        F.max("_profile").alias("customer_profile_fk"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(is_closed("state")).alias("closed"),
        _sum_money(F.col("net_revenue")).alias("net"),
    ).drop("_profile_key")


def customer_monthly_cohorts(swd: DataFrame) -> DataFrame:
    """Monthly retention by month of first closed session: active profiles per month offset.

    Each profile's set of active months is bounded by the calendar span, so it
    is gathered per profile (combined map-side) and exploded back.
    """
    rows = with_profile(swd).where(
        is_closed("state") & is_real_time("created_at") & F.col("_profile_key").isNotNull()
    )
    months = rows.groupBy("_profile_key").agg(
        F.collect_set(F.trunc(F.to_date("created_at"), "month")).alias("_months")
    )
    active = months.select(
        F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("_month")
    ).withColumn(
        "month_offset",
        ((F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month"))
        .cast("int"),
    )
    counts = active.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("profiles"))
    cohort = Window.partitionBy("cohort_month")
    return counts.withColumn(
        "cohort_size", F.max(F.when(F.col("month_offset") == 0, F.col("profiles"))).over(cohort)
    )


def approx_distinct_profiles_per_store(swd: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Sessions and an HLL estimate of distinct profiles per store key (any state).

    The sketches merge map-side, so a store holding most sessions costs one
    sketch per task; with 2^14 buckets the error is well under 5%, and small
    counts are exact.
    """
    rows = with_profile(swd).withColumn("_key", store_key("store_integration_id", "channel")).where(
        F.col("_key").isNotNull()
    )
    per_store = rows.groupBy(match_key("_key").alias("_k")).agg(
        F.max("_key").alias("store_key"),
        F.count(F.lit(1)).alias("sessions"),
        F.hll_sketch_agg("_profile_key", lg_config_k).alias("_sketch"),
    )
    return per_store.select(
        "store_key", "sessions", F.hll_sketch_estimate("_sketch").cast("bigint").alias("approx_profiles")
    )


def approx_net_revenue_quantiles(swd: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per channel: closed sessions with net revenue, and approximate p50, p90, p99 of it."""
    rows = swd.where(is_closed("state") & F.col("net_revenue").isNotNull())
    q = F.percentile_approx("net_revenue", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("channel").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q")).select(
        "channel", "sessions",
        *[F.col("_q")[i].cast("decimal(19,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def stratified_sample(df: DataFrame, stratum: str, fractions: dict[str, float] | None = None,
                      default_fraction: float = 0.01, seed: int = 42, id_col: str = "session_id") -> DataFrame:
    """Bernoulli sample per stratum, drawn from a hash of the row id.

    Every row is kept independently with its stratum's probability; the draw
    depends only on the id and the seed, so reruns and repartitioning give the
    same sample.
    """
    fractions = fractions or {}
    rate = F.lit(default_fraction)
    for value, fraction in fractions.items():
        rate = F.when(F.col(stratum) == F.lit(value), F.lit(fraction)).otherwise(rate)
    draw = (F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1_000_000)) / F.lit(1_000_000.0))
    return df.where(draw < rate)


def basket_band(items: Column) -> Column:
    """Cart-size band: 'unknown' (NULL), '<0', '0', '1', '2-3', '4-6', '7+'."""
    return (
        F.when(items.isNull(), F.lit("unknown"))
        .when(items < 0, F.lit("<0"))
        .when(items == 0, F.lit("0"))
        .when(items == 1, F.lit("1"))
        .when(items <= 3, F.lit("2-3"))
        .when(items <= 6, F.lit("4-6"))
        .otherwise(F.lit("7+"))
    )


def store_basket_mix(swd: DataFrame) -> DataFrame:
    """Closed sessions and net revenue per store key, month and cart-size band.

    Store key as for cancellation rates (store id, else 'ONLINE' for online
    sessions; matched ignoring case and trailing spaces, greatest spelling).
    Only sessions with a real start time count. The store's spelling is taken
    over its per-month rows, so the window is bounded by months and bands.
    """
    rows = swd.where(is_closed("state") & is_real_time("created_at")).withColumn(
        "_key", store_key("store_integration_id", "channel")
    ).where(F.col("_key").isNotNull())
    mix = rows.groupBy(
        match_key("_key").alias("_store"),
        F.trunc(F.to_date("created_at"), "month").alias("month"),
        basket_band(F.col("number_of_cart_items")).alias("band"),
    ).agg(
        F.max("_key").alias("_spelling"),
        F.count(F.lit(1)).alias("sessions"),
        _sum_money(F.col("net_revenue")).alias("net"),
    )
    return mix.select(
        F.max("_spelling").over(Window.partitionBy("_store")).alias("store_key"),
        "month", "band", "sessions", "net",
    )
