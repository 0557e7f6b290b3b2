"""Fixity audit of web archives: find damaged records by comparing hash trees of two replicas.

The records of an archive are the leaves of its tree. Inner nodes cover aligned
ranges of offsets, wider from level to level, and hash their children in order
of offset; the root covers the archive. Replicas share offsets,
so equal ranges have equal hashes however many records are lost or changed
elsewhere. The audit compares roots and goes down only where they differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.streams import stored

#: Bits of the offset that a node at each level leaves out: ranges of 256 KB, of 16 MB, and the whole archive.
LEVELS = (18, 24, 62)


def warc_records(pages: DataFrame, archive: Column) -> DataFrame:
    """``archive, offset, page_id, record``: WARC response records of ``pages (page_id, url, html, ...)``.

    ``archive`` names each page's archive, in which records follow in the order of
    ``page_id``. NULL urls and pages are written as empty ones. Other columns are ignored.
    """
    body = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    ).cast("binary")
    rows = pages.select(
        archive.cast("string").alias("archive"), F.col("page_id").cast("long"),
        F.concat(head, body, F.lit("\r\n\r\n").cast("binary")).alias("record"),
    )
    before = Window.partitionBy("archive").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0))
    return rows.select("archive", offset.alias("offset"), "page_id", "record")


def _leaves(records: DataFrame) -> DataFrame:
    """One leaf per replica and offset; records that claim the same offset are hashed together."""
    digest = F.sha2(F.coalesce("record", F.lit(b"")), 256)
    return records.where("archive is not null and offset is not null").groupBy("replica", "archive", "offset").agg(
        F.min("page_id").alias("page_id"),
        F.sha2(F.array_join(F.array_sort(F.collect_list(digest)), ","), 256).alias("digest"),
    ).withColumnRenamed("offset", "start")


def _parents(nodes: DataFrame, bits: int) -> DataFrame:
    """Nodes over ranges of ``2 ** bits`` bytes; a range has few children, so groups stay small."""
    children = F.array_sort(F.collect_list(F.struct("start", "digest")))
    text = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["start"].cast("string"), c["digest"])), ",")
    return nodes.groupBy("replica", "archive", _range(bits).alias("start")).agg(F.sha2(text, 256).alias("digest"))


def _range(bits: int) -> Column:
    """Where the range that holds ``start`` begins."""
    return F.shiftleft(F.shiftright("start", bits), bits)


def _differing(nodes: DataFrame) -> DataFrame:
    """``archive, start`` of the nodes whose hashes differ or that one replica lacks."""
    return nodes.groupBy("archive", "start").agg(
        F.min("digest").alias("low"), F.max("digest").alias("high"), F.count(F.lit(1)).alias("replicas")
    ).where("low != high or replicas < 2").select("archive", "start")


def _below(nodes: DataFrame, parents: DataFrame, bits: int) -> DataFrame:
    """The nodes in the ranges of ``parents``."""
    above = parents.select("archive", F.col("start").alias("_above"))
    return nodes.withColumn("_above", _range(bits)).join(above, ["archive", "_above"], "left_semi").drop("_above")


def damaged_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """``archive, offset, page_id, status`` of every record in which two replicas differ.

    Both have ``archive, offset, page_id, record``. ``status`` is ``altered``,
    ``missing`` (not in the replica) or ``extra`` (only there). A NULL record
    counts as an empty one; rows without archive or offset belong to no archive and
    are ignored, as are other columns. Repeated rows count: a record held twice
    differs from one held once.
    """
    columns = ["archive", F.col("offset").cast("long").alias("offset"), "page_id", F.col("record").cast("binary").alias("record")]
    both = original.select(F.lit(0).alias("replica"), *columns).unionByName(replica.select(F.lit(1).alias("replica"), *columns))
    # Only hashes are stored, and each level is small beside the one below it.
    tree = [stored(_leaves(both), "hash-tree")]
    for bits in LEVELS:
        tree.append(stored(_parents(tree[-1], bits), "hash-tree"))
    suspects = _differing(tree[-1])
    for nodes, bits in zip(tree[-2:0:-1], LEVELS[:0:-1], strict=True):
        suspects = _differing(_below(nodes, suspects, bits))
    in_original, in_replica = (F.max(F.when(F.col("replica") == k, F.col("digest"))) for k in (0, 1))
    status = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("altered")
    return _below(tree[0], suspects, LEVELS[0]).groupBy("archive", F.col("start").alias("offset")).agg(
        F.min("page_id").alias("page_id"), in_original.alias("ours"), in_replica.alias("theirs"),
    ).where(~F.col("ours").eqNullSafe(F.col("theirs"))).select("archive", "offset", "page_id", status.alias("status"))
