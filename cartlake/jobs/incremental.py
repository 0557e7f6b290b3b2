"""Jobs: fold delivered files into the silver tables incrementally, each file exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.config import new_work_dir
from cartlake.jobs.common import open_warehouse
from cartlake.plans import silver
from cartlake.sources import landing
from cartlake.streaming import feed, incremental

FILE_KIND = {incremental.SESSIONS: "customer_sessions", incremental.EFFECTS: "effects"}


def _maintained(spark: SparkSession, data_dir: str, part: str) -> dict[str, DataFrame]:
    wh = open_warehouse(spark, data_dir)
    files = landing.extract_files(spark, data_dir).where(F.col("file_kind") == FILE_KIND[part])
    return incremental.maintain(spark, new_work_dir(spark, "incremental"), wh.sessions_raw, wh.effects_raw,
                                files, parts=(part,))


def incremental_session_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver sessions after upserting every delivered session file, in delivery order."""
    tables = _maintained(spark, data_dir, incremental.SESSIONS)
    return tables["customer_sessions"].select(*silver.PUBLIC_COLUMNS["customer_sessions"])


def incremental_effects_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effects summary after merging every delivered effects file, in delivery order."""
    tables = _maintained(spark, data_dir, incremental.EFFECTS)
    return tables["effects_summary"].select(*silver.PUBLIC_COLUMNS["effects_summary"])


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sessions that all delivered files together added or changed, as written to the change feed."""
    wh = open_warehouse(spark, data_dir)
    root = new_work_dir(spark, "incremental")
    incremental.ensure_base(spark, root, wh.sessions_raw, wh.effects_raw)
    incremental.apply_pending(spark, root, landing.extract_files(spark, data_dir))
    return feed.write_changes(spark, root, f"{root}/feed")
