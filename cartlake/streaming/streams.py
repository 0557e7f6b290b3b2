"""Structured Streaming over the inbox folder of delivered files.

The inbox is a folder of Parquet files with the ``extract_files`` layout
(``file_name, file_kind, delivered_at, content``); a new delivery is a new file.
Each stream takes deliveries in arrival order, a few waiting ones each in a batch
of its own and a long backlog in a few batches. It keeps its progress (and any
aggregation state) in a checkpoint folder, and can be stopped and restarted at any point.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.calendar import is_real_time
from cartlake.functions.parse import parse_timestamp
from cartlake.functions.text import match_key
from cartlake.operators.rules import classify_channel
from cartlake.plans import silver
from cartlake.sources import inbox
from cartlake.streaming import incremental

INBOX_SCHEMA = "file_name string, file_kind string, delivered_at timestamp_ntz, content string"
# A batch has a fixed cost (state, commits), so the number of batches must not grow with the backlog.
MOST_BATCHES = 4
# State partitions of a small or still growing cluster.
LEAST_STATE_PARTITIONS = 8


def inbox_stream(spark: SparkSession, inbox_dir: str, most_batches: int = MOST_BATCHES) -> DataFrame:
    """Streaming DataFrame of delivered files, oldest first; those in the folder now take ``most_batches`` at most."""
    waiting = len(spark.read.schema(INBOX_SCHEMA).parquet(inbox_dir).inputFiles())
    files_per_trigger = max(-(-waiting // most_batches), 1)
    return (
        spark.readStream.schema(INBOX_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(inbox_dir)
    )


def _run(writer, checkpoint_dir: str) -> None:
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


@contextmanager
def _state_partitions(spark: SparkSession):
    """Streams started inside keep their state in about one partition per core.

    Each batch writes files for every state partition, changed or not, so their number
    must not follow the size of the tables. A stream keeps the number it first started with.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    cores = max(spark.sparkContext.defaultParallelism, LEAST_STATE_PARTITIONS)
    spark.conf.set(setting, min(int(before), cores))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def sessions_with_discounts_stream(spark: SparkSession, inbox_dir: str, state_root: str,
                                   checkpoint_dir: str, sessions_raw: DataFrame,
                                   effects_raw: DataFrame) -> DataFrame:
    """Keep sessions-with-discounts current as files arrive; returns the table after the last batch.

    Each micro-batch writes the records of its valid files and the new rows of all
    sessions they touch below ``state_root`` (see ``incremental``), where the table
    can be read after every batch. Files already recorded there are skipped, so a
    batch replayed after a restart changes nothing.
    """
    incremental.ensure_base(spark, state_root, sessions_raw, effects_raw)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        incremental.apply_pending(batch.sparkSession, state_root, batch)

    _run(inbox_stream(spark, inbox_dir).writeStream.foreachBatch(apply_batch), checkpoint_dir)
    table = incremental.current(spark, state_root)["sessions_with_discounts"]
    return table.select(*silver.PUBLIC_COLUMNS["sessions_with_discounts"])


def _versioned_sink(out_dir: str):
    """foreachBatch sink writing each complete result as its own ``batch=<id>`` folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))
    return write


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _latest_version(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The newest complete result written by ``_versioned_sink``."""
    versions = _read_or_empty(spark, out_dir, schema + ", batch bigint")
    newest = versions.agg(F.max("batch")).scalar()
    return versions.where(F.col("batch") == newest).drop("batch")


def effect_type_hourly_stream(spark: SparkSession, inbox_dir: str, checkpoint_dir: str,
                              out_dir: str) -> DataFrame:
    """Effects per hour of effect time and normalised type, as a running total.

    No watermark: a record is never dropped as late, so the totals after the
    last batch equal a batch count over all valid files. The aggregation state
    lives in the checkpoint; each batch writes the complete result as a new
    version, and the newest version is returned.
    """
    files = inbox_stream(spark, inbox_dir).where(F.col("file_kind") == "effects")
    rows = inbox.land_records(inbox.parse_files(files), "effects")
    event_time = parse_timestamp("created_ts", round_to_ms=False)
    counts = (
        rows.select(event_time.alias("_t"), F.lower(F.trim("effect_type")).alias("effect_type"))
        .where(is_real_time("_t"))
        .groupBy(F.date_trunc("hour", "_t").cast("timestamp_ntz").alias("hour_start"), "effect_type")
        .agg(F.count(F.lit(1)).alias("effects"))
    )
    with _state_partitions(spark):
        _run(counts.writeStream.outputMode("complete").foreachBatch(_versioned_sink(out_dir)), checkpoint_dir)
    return _latest_version(spark, out_dir, "hour_start timestamp_ntz, effect_type string, effects bigint")


def started_after_delivery(files: DataFrame) -> DataFrame:
    """``file_name, records``: session records per delivered file whose start time lies after the delivery."""
    rows = inbox.session_rows(files).where(parse_timestamp("created") > F.col("_load_ts"))
    return rows.groupBy(F.col("_file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("records"))


def late_session_window_stream(spark: SparkSession, inbox_dir: str, checkpoint_dir: str, out_dir: str,
                               window: str = "1 day", watermark: str = "7 days") -> DataFrame:
    """Sessions per channel and event-time window; records arriving too late are dropped.

    Event time is the session start. A record is too late when its delivery
    time is more than ``watermark`` after its event time; it is dropped before
    counting. (Spark's watermark alone only guarantees that records within the
    delay are counted; a late record for a window it never saw may still be
    counted, so the rule is stated explicitly.) A start time after the record's
    delivery is a clock error that would move the watermark past all real data, so
    such records stay out; ``started_after_delivery`` counts them. A session is
    counted once (repeats within the watermark are dropped). Each batch emits the windows it
    changed (update mode); the result holds every window's newest count, and the
    watermark lets the state of windows behind it be dropped.
    """
    files = inbox_stream(spark, inbox_dir).where(F.col("file_kind") == "customer_sessions")
    rows = inbox.land_records(inbox.parse_files(files), "customer_sessions")
    created = parse_timestamp("created")
    on_time = created.between(F.col("_load_ts") - F.expr(f"INTERVAL {watermark}"), F.col("_load_ts"))
    events = rows.select(
        match_key("session_id").alias("session_key"),
        created.cast("timestamp").alias("created_at"),
        classify_channel("channel", "store_integration_id").alias("channel"),
    ).where(is_real_time(created) & on_time)
    counts = (
        events.withWatermark("created_at", watermark)
        .dropDuplicatesWithinWatermark(["session_key"])
        .groupBy(F.window("created_at", window).alias("w"), "channel")
        .agg(F.count(F.lit(1)).alias("sessions"))
        .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                F.col("w.end").cast("timestamp_ntz").alias("window_end"), "channel", "sessions")
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(out_dir)

    with _state_partitions(spark):
        _run(counts.writeStream.outputMode("update").foreachBatch(append), checkpoint_dir)
    emitted = _read_or_empty(
        spark, out_dir,
        "window_start timestamp_ntz, window_end timestamp_ntz, channel string, sessions bigint, batch bigint",
    )
    return emitted.groupBy("window_start", "window_end", "channel").agg(
        F.max_by("sessions", "batch").alias("sessions")
    )
