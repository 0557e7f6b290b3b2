"""Reading the warehouse's input tables.

A data folder holds one Parquet table per name (``<dir>/<name>.parquet``): the
landed history ``session_landing``, ``effect_landing`` and ``coupon_landing``
(bronze) and the inbox ``extract_files`` of CSV deliveries not yet landed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartlake.schemas import COUPON_COLUMNS, EFFECT_COLUMNS, LINEAGE_COLUMNS, SESSION_COLUMNS

SESSION_LANDING = "session_landing"
EFFECT_LANDING = "effect_landing"
COUPON_LANDING = "coupon_landing"
EXTRACT_FILES = "extract_files"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def session_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed session records: ten raw text columns plus ``_file_name`` and ``_load_ts``."""
    return read_table(spark, data_dir, SESSION_LANDING).select(*SESSION_COLUMNS, *LINEAGE_COLUMNS)


def effect_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed effect records: seven raw text columns plus ``_file_name`` and ``_load_ts``."""
    return read_table(spark, data_dir, EFFECT_LANDING).select(*EFFECT_COLUMNS, *LINEAGE_COLUMNS)


def coupon_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed coupon redemptions: five raw text columns plus ``_file_name`` and ``_load_ts``."""
    return read_table(spark, data_dir, COUPON_LANDING).select(*COUPON_COLUMNS, *LINEAGE_COLUMNS)


def extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox deliveries: ``file_name, file_kind, delivered_at, content``."""
    return read_table(spark, data_dir, EXTRACT_FILES).select(
        "file_name", "file_kind", "delivered_at", "content"
    )
