"""A feed of the sessions that loads added or changed, for systems that keep their own copy.

Each entry of the feed covers the loads since the entry before, and is written
in one commit with the number of the last load it covers. So a stop leaves no
change out and gives none twice. Compact the maintained tables only after the
feed has caught up: a new base no longer shows what was there before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.operators.preselect import possible_matches
from cartlake.sources.tables import committed_runs, publish_together, read_accumulated
from cartlake.streaming.incremental import LOAD

CHANGES, COVERED = "changes", "covered_loads"
COMPARED = ["created_at", "state", "number_of_cart_items", "store_integration_id", "channel", "total_usd", "discount_amount_usd"]


def changed_sessions(rows: DataFrame, since: int) -> DataFrame:
    """Sessions whose newest row differs from that of load ``since``, with what they were before.

    ``rows`` has the row of every session and load that wrote it. Another load
    time or spelling of the id alone is no change.
    """
    written_since = rows.where(F.col(LOAD) > since).select("session_key")
    rows = possible_matches(rows, written_since, "session_key")
    row = F.struct(LOAD, "session_id", *COMPARED, "net_revenue")
    sessions = rows.groupBy("session_key").agg(
        F.max(F.when(F.col(LOAD) <= since, row)).alias("before"), F.max(F.when(F.col(LOAD) > since, row)).alias("after"))
    is_new = F.col("before").isNull()
    same = F.lit(True)
    for column in COMPARED:
        same = same & F.col(f"before.{column}").eqNullSafe(F.col(f"after.{column}"))
    return sessions.where(F.col("after").isNotNull() & (is_new | ~same)).select(
        "after.session_id", F.when(is_new, "insert").otherwise("update").alias("change"),
        *[F.col(f"after.{column}") for column in [*COMPARED, "net_revenue"]],
        F.col("before.state").alias("state_before"), F.col("before.net_revenue").alias("net_revenue_before"))


def write_changes(spark: SparkSession, root: str, feed_root: str) -> DataFrame:
    """Add what the tables below ``root`` changed since the last entry to the feed; returns the whole feed."""
    feed = read_accumulated(spark, feed_root)
    covered = feed[COVERED].agg(F.max("load")).first()[0] if feed else 0
    newest = len(committed_runs(spark, root)) - 1
    if newest > covered or not feed:
        changes = changed_sessions(read_accumulated(spark, root)["sessions_with_discounts"], covered)
        publish_together({CHANGES: changes, COVERED: spark.createDataFrame([(newest,)], "load int")}, feed_root, extends=True)
    return read_accumulated(spark, feed_root)[CHANGES]
