"""Distributed global ranking.

A window without ``partitionBy`` moves every row into one task. Instead the
distinct values are range-partitioned, ranked inside each range, and shifted by
the number of values in all earlier ranges. Rows and ranges are written once, so
the input is computed once and all steps see the same ranges. The shift table has one row per
partition, so it is bounded by configuration, not by data.

Scores in equal shares need no rank of every row, only the values at which the
shares begin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.config import new_work_dir


def dense_rank_desc(df: DataFrame, value_col: str, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: dense rank of ``value_col`` descending (1 highest); NULLs rank last."""
    spark = df.sparkSession

    def written(rows: DataFrame) -> DataFrame:
        path = new_work_dir(spark, "ranking")
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    df = written(df)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = df.select(F.col(value_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    ranged = written(values.repartitionByRange(parts, F.desc("_v")).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(F.desc("_v")))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    ranks = local.join(F.broadcast(offsets), "_part").select(
        "_v", (F.col("_offset") + F.col("_local")).cast("int").alias(rank_col)
    )
    distinct_values = values.agg(F.count(F.lit(1))).scalar()
    ranked = df.join(ranks, df[value_col] == ranks["_v"], "left").drop("_v")
    return ranked.withColumn(
        rank_col, F.coalesce(F.col(rank_col), (distinct_values + 1).cast("int"))
    )


def share_starts(df: DataFrame, value_col: str, shares: int) -> list:
    """The ``shares - 1`` values at which the second and later of equal shares of the rows begin.

    The k-th is the least value with at least k / ``shares`` of all rows strictly
    below it, NULL being the lowest value; None where no value has so many. Equal
    values are thus in one share, however many rows have them.
    """
    spark = df.sparkSession
    counts = df.groupBy(F.col(value_col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    path = new_work_dir(spark, "ranking")
    counts.repartitionByRange("_v").withColumn("_part", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    earlier = (Window.unboundedPreceding, -1)
    # One row per range.
    sizes = ranged.groupBy("_part").agg(F.sum("_n").alias("_rows"))
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(*earlier)), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy()).alias("_all"))
    in_part = F.coalesce(F.sum("_n").over(Window.partitionBy("_part").orderBy("_v").rowsBetween(*earlier)), F.lit(0))
    below = ranged.select("_v", "_part", in_part.alias("_below")).join(F.broadcast(offsets), "_part")
    reached = [F.min(F.when(shares * (F.col("_offset") + F.col("_below")) >= k * F.col("_all"), F.col("_v"))) for k in range(1, shares)]
    return list(below.agg(*reached).first())


def share_of(value: str | Column, starts: list) -> Column:
    """The share a value falls in, from 1, given the values at which the later ones begin."""
    value = F.col(value) if isinstance(value, str) else value
    number = F.lit(1)
    for start in starts:
        number = number + F.when(value >= F.lit(start), 1).otherwise(0)
    return number.cast("int")
