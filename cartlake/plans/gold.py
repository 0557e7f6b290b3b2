"""Gold layer: the quarter star schema over silver, as lazy views.

``fact_orders`` recomputes its measures at report precision rather than trusting
the stored silver values. Its period filter is a plain range on ``created_at``
so it reaches the Parquet scan; when silver is laid out by month the month
predicate is added too, so whole month folders are skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.calendar import calendar_attributes, date_key
from cartlake.functions.text import match_key
from cartlake.operators.rules import (
    QUARTER_END,
    QUARTER_START,
    discount_depth,
    filter_period,
    is_closed,
    net_revenue,
    store_key,
)

GOLD_VIEWS = ("dim_date", "dim_store", "fact_orders")
MONTH_COLUMN = "created_month"


def month_bounds(start: str, end: str) -> tuple[int, int]:
    """First and last yyyyMM touched by the half-open day range ``[start, end)``."""
    first = dt.date.fromisoformat(start)
    last = dt.date.fromisoformat(end) - dt.timedelta(days=1)
    return first.year * 100 + first.month, last.year * 100 + last.month


def date_spine(spark: SparkSession, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    """One row per day in ``[start, end)`` as column ``day``."""
    days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days
    return spark.range(max(days, 0)).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("day")
    )


def dim_date(spark: SparkSession, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    """Calendar dimension of the period."""
    return date_spine(spark, start, end).select(*calendar_attributes("day"))


def fact_orders(swd: DataFrame, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    """One row per silver session created in ``[start, end)``, any state; no session id."""
    rows = filter_period(swd, "created_at", start, end)
    if MONTH_COLUMN in swd.columns:
        rows = rows.where(F.col(MONTH_COLUMN).between(*month_bounds(start, end)))
    return rows.select(
        date_key("created_at").alias("date_key"),
        store_key("store_integration_id", "channel").alias("store_integration_id"),
        "channel",
        "state",
        F.col("number_of_cart_items").alias("items"),
        "total_usd",
        "discount_amount_usd",
        net_revenue("total_usd", "discount_amount_usd").cast("decimal(18,2)").alias("net_revenue"),
        F.round(discount_depth("total_usd", "discount_amount_usd"), 6)
        .cast("decimal(18,6)")
        .alias("discount_depth"),
    )


def dim_store(fact: DataFrame) -> DataFrame:
    """Distinct non-NULL store keys of the fact; 'ONLINE' is the online pseudo-store."""
    stores = (
        fact.where(F.col("store_integration_id").isNotNull())
        .groupBy(match_key("store_integration_id").alias("_store_key"))
        .agg(F.max("store_integration_id").alias("store_integration_id"))
    )
    return stores.select(
        "store_integration_id",
        (F.col("store_integration_id") == F.lit("ONLINE")).alias("is_online"),
    )


def revenue_kpis(fact: DataFrame) -> DataFrame:
    """Gross value and net revenue of closed orders; discounts of all orders."""
    closed = is_closed("state")
    return fact.agg(
        F.sum(F.when(closed, F.col("total_usd"))).alias("gmv_sql"),
        F.sum("discount_amount_usd").alias("discount_sql"),
        F.sum(F.when(closed, F.col("net_revenue"))).alias("net_sql"),
    )


def order_counts(fact: DataFrame) -> DataFrame:
    """All fact orders and the closed ones."""
    return fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(is_closed("state")).alias("closed_orders"),
    )


def gold_views(spark: SparkSession, swd: DataFrame, start: str = QUARTER_START,
               end: str = QUARTER_END) -> dict[str, DataFrame]:
    """The three gold views over a sessions-with-discounts table."""
    fact = fact_orders(swd, start, end)
    return {
        "dim_date": dim_date(spark, start, end),
        "dim_store": dim_store(fact),
        "fact_orders": fact,
    }


def register_gold_views(spark: SparkSession, views: dict[str, DataFrame], prefix: str = "gold_") -> None:
    """(Re)register the gold views as temporary views; safe to repeat after each publish."""
    for name, df in views.items():
        df.createOrReplaceTempView(f"{prefix}{name}")
