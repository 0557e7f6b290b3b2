"""Export CSV files on storage: read with Spark's CSV reader, validate per file, land.

This is the path for exports that arrive as files rather than as inbox rows.
The reader gets the declared all-text schema (no inference), doubled-quote
escaping, multi-line records, CRLF, and a NULL marker no export uses, so an
empty unquoted field is NULL while a quoted empty field stays ''. Records with
the wrong number of fields are caught in a corrupt-record column instead of
failing the read, so each file is judged on its own: a file with any malformed
or over-wide record is quarantined whole, as for the inbox.

Validation counts per file with an aggregate that combines map-side, so a file
holding a large share of all records still costs one row per task. A
multi-line CSV file is read by a single task; large deliveries should come as
many files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlake.functions.text import over_width
from cartlake.schemas import FILE_KINDS

CORRUPT = "_corrupt_record"
NULL_MARKER = "\u0000cartlake-null\u0000"


def with_lineage(df: DataFrame, file_name: str | None = None,
                 load_ts: dt.datetime | None = None) -> DataFrame:
    """Append ``_file_name`` and ``_load_ts`` after the data columns, which are unchanged.

    ``_file_name`` is the given name, else an existing ``_file_name`` column,
    else the source file of each row (file scans only). ``_load_ts`` is one
    time shared by the whole batch: the given one, else the current UTC time,
    fixed once as a literal.
    """
    stamp = load_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if file_name is not None:
        name = F.lit(file_name)
    elif "_file_name" in df.columns:
        name = F.col("_file_name")
    else:
        name = F.col("_metadata.file_path")
    data = [c for c in df.columns if c not in ("_file_name", "_load_ts")]
    return df.select(*data, name.alias("_file_name"), F.lit(stamp).cast("timestamp_ntz").alias("_load_ts"))


def read_export_files(spark: SparkSession, path: str | list[str], kind: str) -> DataFrame:
    """Every record of the export files of ``kind`` at ``path``, with ``_file_name`` and ``_malformed``."""
    widths = FILE_KINDS[kind]
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in widths] + [T.StructField(CORRUPT, T.StringType())]
    )
    records = (
        spark.read.schema(schema)
        .options(header=True, quote='"', escape='"', multiLine=True, nullValue=NULL_MARKER,
                 mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT, enforceSchema=True)
        .csv(path)
    )
    return records.select(
        *widths,
        F.col("_metadata.file_path").alias("_file_name"),
        F.col(CORRUPT).isNotNull().alias("_malformed"),
    )


def file_checks(records: DataFrame, kind: str) -> DataFrame:
    """Per file: malformed record count and, per column, well-formed records over their width."""
    widths = FILE_KINDS[kind]
    well_formed = ~F.col("_malformed")
    return records.groupBy("_file_name").agg(
        F.count_if(F.col("_malformed")).alias("bad_field_count"),
        *[F.count_if(well_formed & F.coalesce(over_width(c, w), F.lit(False))).alias(f"wide_{c}")
          for c, w in widths.items()],
    )


def rejections(checks: DataFrame, kind: str) -> DataFrame:
    """Quarantine report rows (``file_name, file_kind, rule, column_name, violations``)."""
    entries = [F.struct(F.lit("field_count").alias("rule"), F.lit(None).cast("string").alias("column_name"),
                        F.col("bad_field_count").cast("bigint").alias("violations"))]
    entries += [F.struct(F.lit("max_width").alias("rule"), F.lit(c).alias("column_name"),
                         F.col(f"wide_{c}").cast("bigint").alias("violations")) for c in FILE_KINDS[kind]]
    rows = checks.select(F.col("_file_name").alias("file_name"), F.explode(F.array(*entries)).alias("r"))
    return rows.where(F.col("r.violations") > 0).select(
        "file_name", F.lit(kind).alias("file_kind"), "r.rule", "r.column_name", "r.violations"
    )


def land_export_files(spark: SparkSession, path: str | list[str], kind: str,
                      load_ts: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(landing rows of the valid files with lineage, quarantine report).

    All rows of one landing share ``load_ts`` as ``_load_ts``; ``_file_name`` is
    the file's path.
    """
    records = read_export_files(spark, path, kind)
    checks = file_checks(records, kind)
    report = rejections(checks, kind)
    rejected = report.select(F.col("file_name").alias("_file_name")).distinct()
    rows = records.where(~F.col("_malformed")).join(rejected, "_file_name", "left_anti")
    landed = with_lineage(rows.select(*FILE_KINDS[kind], "_file_name"), load_ts=load_ts)
    return landed, report
