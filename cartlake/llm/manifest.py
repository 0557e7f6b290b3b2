"""Hash trees over a dataset: one root that vouches for every record, and a proof for each record.

Records are the leaves of one tree per group, in a stated order; the groups'
roots are the leaves of the tree above. Two neighbouring nodes become the hash
of both, and an odd last one the hash of itself, until one node is left.

Only every ``SPACING``-th level is written. A proof needs the siblings on all
levels: each aligned subtree between two written levels is built again from the
nodes at its foot, gives the siblings of these, and is forgotten.

All hashes are SHA-256, written and hashed as lower-case hexadecimal text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.streams import stored

#: Levels between two written ones; a subtree has at most 2 to this power nodes at its foot.
SPACING = 10

_PATH = "array<struct<left: string, right: string>>"
_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])


def record_digest(columns: Sequence[str | Column]) -> Column:
    """Hash of a record's values: ``-`` for NULL, else the length in bytes, a colon and the value as UTF-8 text."""
    texts = [(F.col(column) if isinstance(column, str) else column).cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def folded_root(leaf: str | Column, path: str | Column) -> Column:
    """The root that follows from a leaf and its path; another leaf, or another path, gives another root."""
    path = F.col(path) if isinstance(path, str) else path
    empty = F.lit("")
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, step: F.sha2(
        F.concat(F.coalesce(step.left, empty), node, F.coalesce(step.right, empty)), 256))


def path_digest(path: str | Column) -> Column:
    """Hash of all siblings of a path, from leaf to root and from left to right."""
    path = F.col(path) if isinstance(path, str) else path
    empty = F.lit("")
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(
        F.coalesce(step.left, empty), F.coalesce(step.right, empty))), ""), 256)


def _levels(foot: list[str], count: int) -> list[list[str]]:
    """The nodes of ``count`` levels above ``foot``, which comes first."""
    levels = [foot]
    for _ in range(count):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[k: k + 2]).encode()).hexdigest() for k in range(0, len(below), 2)])
    return levels


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``tree, height, position, digest`` of the node above each subtree."""
    for batch in batches:
        digests = [_levels(nodes, levels)[-1][0]
                   for nodes, levels in zip(batch.column("digests").to_pylist(), batch.column("levels").to_pylist(), strict=True)]
        yield pa.record_batch([batch.column("tree"), batch.column("height"), batch.column("block"), pa.array(digests, pa.string())],
                              names=["tree", "height", "position", "digest"])


def _siblings(subtree: list[list[str]], position: int) -> list[tuple[str | None, str | None]]:
    """The left or right sibling on each level of a subtree, from the foot to below the top."""
    path: list[tuple[str | None, str | None]] = []
    for level in subtree[:-1]:
        if position & 1:
            path.append((level[position - 1], None))
        else:
            path.append((None, level[position + 1] if position + 1 < len(level) else None))
        position >>= 1
    return path


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``tree, block, carried, path, subroot, root`` of each node at the foot of a subtree.

    ``path`` arrives as that of the node on top, and ``block`` leaves as the node's own position.
    """
    for batch in batches:
        for row in range(batch.num_rows):
            tree, levels, above, subroot, root = (
                batch.column(name)[row].as_py() for name in ("tree", "levels", "path", "subroot", "root"))
            nodes = batch.column("nodes").slice(row, 1).flatten()
            subtree, size = _levels(batch.column("digests")[row].as_py(), levels), len(nodes)
            rest = [(step["left"], step["right"]) for step in above]
            paths = [_siblings(subtree, position) + rest for position in range(size)]
            yield pa.record_batch(
                [pa.array([tree] * size, pa.int64()), nodes.field("position"), nodes.field("carried"),
                 pa.array(paths, pa.list_(_STEP)), pa.array([subroot] * size), pa.array([root] * size)],
                names=["tree", "block", "carried", "path", "subroot", "root"])


def _numbered(leaves: DataFrame, order: str) -> DataFrame:
    """``tree, height, group, position, digest, carried``: each leaf's place in the tree of its group.

    Rows are split by range, so that no group lands whole in one task; small
    tables of one row per group and range then say where each range begins.
    """
    keys = ["group", order, "digest"]
    ranged = stored(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "group", "digest", "carried", F.monotonically_increasing_id().alias("row")), "manifest")
    part = F.shiftright("row", 33)
    counts = ranged.groupBy("group", part.alias("part")).agg(F.count("*").alias("size"), F.min("row").alias("first"))
    in_group = Window.partitionBy("group")
    earlier = F.coalesce(F.sum("size").over(in_group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = F.sum("size").over(in_group) - 1
    # As many levels as the last position has binary digits; the first row of a group numbers its tree.
    starts = counts.select(
        F.col("group").alias("_group"), F.col("part").alias("_part"), (earlier - F.col("first")).alias("shift"),
        F.when(last > 0, F.length(F.bin(last))).otherwise(0).alias("height"), F.min("first").over(in_group).alias("tree"))
    return stored(ranged.join(starts, F.col("group").eqNullSafe(F.col("_group")) & (part == F.col("_part"))).select(
        "tree", "height", "group", (F.col("row") + F.col("shift")).alias("position"), "digest", "carried"), "manifest")


def _subtrees(nodes: DataFrame, level: int, spacing: int, *others: str) -> DataFrame:
    """``tree, block, height, levels, digests`` of the subtrees on a written level, and ``nodes`` with the ``others``.

    A tree that has ended keeps its root on all higher levels, without further hashes.
    """
    foot = F.sort_array(F.collect_list(F.struct("position", "digest", *others)))
    levels = F.greatest(F.lit(0), F.least(F.lit(spacing), F.col("height") - level)).cast("int")
    return nodes.groupBy("tree", F.shiftright("position", spacing).alias("block")).agg(
        F.max("height").alias("height"), foot.alias("nodes")).select(
        "tree", "block", "height", levels.alias("levels"), F.col("nodes.digest").alias("digests"), *(["nodes"] if others else []))


def _proved(leaves: DataFrame, order: str, spacing: int, grouped: bool) -> DataFrame:
    """``carried, path, subroot, root`` of every leaf in ``leaves (group, <order>, digest, carried)``.

    Unless the leaves are ``grouped``, they are all of one tree, whose top is the root.
    """
    numbered = _numbered(leaves, order)
    height = numbered.agg(F.max("height")).first()[0] or 0
    feet = [numbered]
    for level in range(0, max(1, height), spacing):
        tops = _subtrees(feet[-1], level, spacing).mapInArrow(_tops, "tree long, height int, position long, digest string")
        feet.append(stored(tops.withColumn("carried", F.lit(None).cast("string")), "manifest"))
    roots = feet.pop()
    if grouped:
        names = numbered.where("position = 0").select("tree", F.col("group").alias("name"))
        above = _proved(roots.join(names, "tree").select(
            F.lit(0).alias("group"), "name", "digest", F.struct("tree", "digest").alias("carried")), "name", spacing, grouped=False)
        above = above.select("carried.tree", F.lit(0).cast("long").alias("block"), "path", F.col("carried.digest").alias("subroot"), "root")
    else:
        above = roots.select("tree", F.lit(0).cast("long").alias("block"), F.array().cast(_PATH).alias("path"),
                             F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    for number in reversed(range(len(feet))):
        kind = feet[number].schema["carried"].dataType.simpleString()
        above = _subtrees(feet[number], number * spacing, spacing, "carried").join(above, ["tree", "block"]).mapInArrow(
            _paths, f"tree long, block long, carried {kind}, path {_PATH}, subroot string, root string")
    return above.select("carried", "path", "subroot", "root")


def prove_records(records: DataFrame, group: str, order: str, digest: str, spacing: int = SPACING) -> DataFrame:
    """All columns of ``records`` with ``subroot``, ``root`` and ``path``, the proof that the record belongs to the root.

    ``digest`` names the column with each record's hash (see ``record_digest``).
    A group's leaves ascend by ``order``, then by hash, NULLs first; groups ascend
    by name, NULL being the first. ``path`` has the siblings ``left`` and ``right``
    of each node from the leaf up, NULL where there is none. Repeated rows are
    leaves of their own. No records give no rows.
    """
    names = records.columns
    carried = F.struct(*[F.col(name).alias(f"c{k}") for k, name in enumerate(names)])
    leaves = stored(records.select(F.col(group).alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"),
                                   carried.alias("carried")), "manifest")
    return _proved(leaves, "order", spacing, grouped=True).select(
        *[F.col(f"carried.c{k}").alias(name) for k, name in enumerate(names)], "subroot", "root", "path")
