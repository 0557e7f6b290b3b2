"""Session settings and the shared working folder.

The warehouse semantics depend on two session settings: wall-clock times are
UTC without a zone, and arithmetic overflow must raise (ANSI mode) rather than
wrap. Writes go below ``spark.checkpoint.dir``, the shared folder a cluster
names for lineage cuts; only when it is unset (a local run) is one created.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the warehouse rules rely on to ``spark``."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be set (``spark.checkpoint.dir`` on shared storage);
    only a local session gets a fresh temporary folder when it is unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="cartlake-checkpoint-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a folder not yet used, below the shared checkpoint root, for one run of ``purpose``.

    Spark's writers make it when they first write there.
    """
    return "/".join((checkpoint_root(spark).rstrip("/"), "cartlake", purpose, uuid.uuid4().hex))
