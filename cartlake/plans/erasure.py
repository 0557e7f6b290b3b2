"""Erase customers who haven't been heard of for long from all landed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.plans.identity import profile_of
from cartlake.sources.tables import publish_together, read_published

PROFILE = "customer_profile_fk"
REPORT = "erasures"


def inactive_profiles(tables: dict[str, DataFrame], since: str) -> DataFrame:
    """``_profile``: profiles that no record of any table names from ``since`` on."""
    named = [df.groupBy(profile_of(PROFILE).alias("_profile")).agg(F.max("_load_ts").alias("_last")) for df in tables.values()]
    last = reduce(DataFrame.unionByName, named).where("_profile is not null").groupBy("_profile").agg(F.max("_last").alias("_last"))
    return last.where(F.col("_last") < F.lit(since).cast("timestamp_ntz")).select("_profile")


def erase_inactive(tables: dict[str, DataFrame], root: str, since: str) -> DataFrame:
    """Write all tables without their inactive profiles as one run below ``root``; returns the report of that run.

    Only ``customer_profile_fk`` of the records that name such a profile becomes
    NULL. The report has the records and profiles erased per table and export
    file. All tables and the report become visible together, or none does.
    """
    spark = next(iter(tables.values())).sparkSession
    gone = inactive_profiles(tables, since).withColumn("_gone", F.lit(True))
    # Records without a profile match nothing; a key of their own spreads them over the tasks of the join.
    spread = F.concat(F.lit(" "), F.xxhash64("_file_name", "_record").cast("string"))
    cleaned, reports = {}, []
    for name, df in tables.items():
        keyed = df.withColumn("_record", F.col(df.columns[0])).withColumn("_profile", F.coalesce(profile_of(PROFILE), spread))
        joined = keyed.join(gone, "_profile", "left")
        kept = F.when(F.col("_gone").isNull(), F.col(PROFILE)).alias(PROFILE)
        cleaned[name] = joined.select(*[kept if column == PROFILE else column for column in df.columns])
        reports.append(joined.where("_gone").groupBy(F.lit(name).alias("table_name"), F.col("_file_name").alias("file_name")).agg(
            F.count(F.lit(1)).alias("records"), F.count_distinct("_profile").alias("profiles")))
    run_id = publish_together({**cleaned, REPORT: reduce(DataFrame.unionByName, reports)}, root)
    return read_published(spark, root, run_id)[REPORT]
