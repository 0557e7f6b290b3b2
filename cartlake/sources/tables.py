"""Table writes: full refresh, time layout and all-or-nothing publish.

A published set of tables lives in its own run folder. The set becomes visible
only when a row naming the run is appended to the commit log, which happens
after every table is written and audited; Spark's file commit makes that append
atomic. Readers resolve the committed runs once and read every table of the
set from them, so they see all new tables or all old ones. One writer at a time
is assumed.

A run either replaces all earlier ones or extends them: tables that only grow are
read from the newest replacing run and those that extend it, so an addition
costs what it adds.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_LOG = "_commits"
COMMIT_SCHEMA = "run_id string, tables array<string>, extends boolean"
RUNS = "runs"
MONTH_COLUMN = "created_month"
# Ids are random hexadecimal text, which zstd halves and snappy leaves as it is.
COMPRESSION = "zstd"


def conform_to_schema(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Insert-by-column-list: ``schema``'s columns in order, cast to their types.

    A column ``df`` lacks takes its default from ``defaults`` (a value or a
    Column), else NULL; a column present with NULL values stays NULL.
    """
    defaults = defaults or {}
    present = set(df.columns)
    out = []
    for field in schema.fields:
        if field.name in present:
            value = F.col(field.name)
        else:
            default = defaults.get(field.name)
            value = default if isinstance(default, F.Column) else F.lit(default)
        out.append(value.cast(field.dataType).alias(field.name))
    return df.select(*out)


def full_refresh(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the table as read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def month_of(ts_col: str) -> F.Column:
    """yyyyMM of a time as an int; NULL for a NULL time (kept as its own partition)."""
    return (F.year(ts_col) * 100 + F.month(ts_col)).cast("int")


def write_time_layout(df: DataFrame, path: str, ts_col: str = "created_at",
                      sort_cols: tuple[str, ...] = ("state", "channel"),
                      tie_col: str = "session_id") -> None:
    """Write ``df`` partitioned by month of ``ts_col``, range-split and sorted inside.

    The range split leaves the partition count to adaptive execution, which
    sizes it from the data. Month folders let a period filter skip whole folders; range partitioning on
    the time keeps tasks even however the months are skewed, and sorting by
    state and channel inside each file gives Parquet row-group statistics that
    let state and channel filters skip row groups. NULL times are kept in the
    default partition. ``tie_col`` (when present) extends the range key so that
    rows sharing one time, NULL included, can still be split across tasks.
    """
    laid_out = df.withColumn(MONTH_COLUMN, month_of(ts_col))
    range_key = [F.col(MONTH_COLUMN), F.col(ts_col)]
    if tie_col in df.columns:
        range_key.append(F.col(tie_col))
    laid_out = laid_out.repartitionByRange(*range_key)
    laid_out = laid_out.sortWithinPartitions(MONTH_COLUMN, *sort_cols, ts_col)
    laid_out.write.mode("overwrite").partitionBy(MONTH_COLUMN).parquet(path, compression=COMPRESSION)


def new_run_id() -> str:
    """Sortable, unique run id: UTC time then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def publish_together(
    tables: dict[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]],
    root: str,
    layouts: dict[str, str] | None = None,
    audit: Callable[[dict[str, DataFrame]], None] | None = None,
    extends: bool = False,
) -> str:
    """Write ``tables`` as one run below ``root`` and commit it atomically; returns the run id.

    ``layouts`` names, per table, a time column to lay the table out by month.
    ``audit`` receives the tables as written and raises to abort; an aborted
    run is never committed, so readers keep seeing the previous one.
    With ``extends`` the rows are added to those of earlier runs (see
    ``read_accumulated``) instead of replacing them.
    A table may be given as a function of the tables already written in this
    run (in order), so a derived table reads its inputs back instead of
    recomputing their plans.
    """
    spark = next(t for t in tables.values() if isinstance(t, DataFrame)).sparkSession
    run_id = new_run_id()
    run_dir = os.path.join(root, RUNS, run_id)
    layouts = layouts or {}
    written: dict[str, DataFrame] = {}
    for name, table in tables.items():
        df = table if isinstance(table, DataFrame) else table(written)
        path = os.path.join(run_dir, name)
        if name in layouts:
            write_time_layout(df, path, layouts[name])
            written[name] = spark.read.parquet(path)
        else:
            df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
            written[name] = spark.read.schema(df.schema).parquet(path)
    if audit is not None:
        audit(written)
    commit = spark.createDataFrame([(run_id, sorted(tables), extends)], COMMIT_SCHEMA)
    commit = commit.withColumn("committed_at", F.current_timestamp())
    commit.coalesce(1).write.mode("append").json(os.path.join(root, COMMIT_LOG))
    return run_id


def committed_runs(spark: SparkSession, root: str) -> list[Row]:
    """``run_id, tables, extends`` of every committed run below ``root``, oldest first: one row per load."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(os.path.join(root, COMMIT_LOG)).orderBy("run_id").collect()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The newest committed run id below ``root``, or None before the first commit."""
    runs = committed_runs(spark, root)
    return runs[-1].run_id if runs else None


def read_published(spark: SparkSession, root: str, run_id: str | None = None) -> dict[str, DataFrame]:
    """All tables of one committed run (the newest by default), resolved once."""
    runs = committed_runs(spark, root)
    chosen = [run for run in runs if run.run_id == run_id] if run_id else runs[-1:]
    if not chosen:
        raise FileNotFoundError(f"no committed run {run_id or ''} below {root}")
    return _tables_of(spark, root, chosen)


def read_accumulated(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All tables below ``root`` with the rows of the newest replacing run and of all that extend it.

    Empty before the first commit.
    """
    runs = committed_runs(spark, root)
    return _tables_of(spark, root, runs[_first_current(runs):])


def superseded_runs(spark: SparkSession, root: str) -> list[str]:
    """Folders of committed runs that a later run replaced.

    Nothing here deletes them, as a reader may still be at work on one; remove
    them once no job that started before the replacing run is left.
    """
    runs = committed_runs(spark, root)
    return [os.path.join(root, RUNS, run.run_id) for run in runs[:_first_current(runs)]]


def remove_run(spark: SparkSession, root: str, run_id: str) -> None:
    """Delete the tables of a run that the caller published itself and has since replaced."""
    path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(root, RUNS, run_id))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _first_current(runs: list[Row]) -> int:
    return max((k for k, run in enumerate(runs) if not run.extends), default=0)


def _tables_of(spark: SparkSession, root: str, runs: list[Row]) -> dict[str, DataFrame]:
    paths: dict[str, list[str]] = {}
    for run in runs:
        for name in run.tables:
            paths.setdefault(name, []).append(os.path.join(root, RUNS, run.run_id, name))
    return {name: spark.read.parquet(*found) for name, found in paths.items()}
