"""Helpers for functions that see a partition as a stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cartlake.config import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    It cuts the lineage: losing an executor later costs no recomputation.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, for steps whose work exceeds what their size suggests."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables in which no group is cut, with where each group starts (and the end of the last).

    The rows must arrive sorted by ``key``, a column of integers without NULLs.
    """
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1][key][-1].as_py() != keys[-1]):
            done = pa.concat_tables([*held, table.slice(0, cut)])
            yield done, _starts(done[key].to_numpy())
            held = []
        held.append(table.slice(cut))
    if held:
        done = pa.concat_tables(held)
        yield done, _starts(done[key].to_numpy())


def _starts(keys: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
