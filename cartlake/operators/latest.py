"""Keep the latest record per group.

"Latest" means greatest by an ordered list of columns, NULLs lowest: first the
landing time, then raw text columns as tie-breakers, so the pick never depends
on row order or partitioning.

It is written as an aggregate, ``max(struct(order..., payload...))``, not as a
``row_number`` window. An aggregate is combined map-side: each task reduces its
rows to one per group before the shuffle, so a hot group (one session holding a
large share of all rows) costs one row per task in the exchange instead of all
its rows in a single sorted window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SESSION_TIE_ORDER = [
    "_load_ts",
    "created",
    "closedAt",
    "cancelledAt",
    "state",
    "total_usd",
    "store_integration_id",
    "number_of_cart_items",
    "channel",
    "session_id",
]

EFFECT_TIE_ORDER = ["_load_ts", "created_ts", "effect_id", "value", "effect_type", "session_fk"]


def keep_latest(
    df: DataFrame,
    keys: dict[str, Column],
    order: Sequence[str],
    payload: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``keys``: the record greatest by ``order`` (NULLs lowest).

    Returns the key columns, the ``order`` and ``payload`` columns of the kept
    record, and any ``extra_aggs`` computed over the whole group.
    """
    carried = list(dict.fromkeys([*order, *payload]))
    latest = F.max(F.struct(*[F.col(c) for c in carried])).alias("_latest")
    grouped = df.groupBy(*[expr.alias(name) for name, expr in keys.items()]).agg(latest, *extra_aggs)
    return grouped.select(
        *keys.keys(),
        *[F.col(f"_latest.{c}").alias(c) for c in carried],
        *[c for c in grouped.columns if c not in keys and c != "_latest"],
    )
