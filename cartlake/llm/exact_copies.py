"""Exact copies of texts, owned by the smallest document id, by way of radix tries.

Texts are partitioned by length and content hash. Within a partition every pair
of length and hash has a Patricia trie of full texts: an edge carries all bytes
up to the next branch, and a text's terminal node holds the smallest id and the
number of rows seen. Two texts meet only if all their bytes agree, so a clash
of hashes never merges them.

Each task first builds tries of its own rows, so that a group holding a third
of the table reaches the shuffle as one entry per task. A task whose tries
exceed their memory hands on whole subtrees early, as further partial entries.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text a task keeps in its tries before it hands subtrees on.
TRIE_BYTES = 24 << 20

_OWNERS = "length long, content_hash long, text binary, least_id long, copies long"
_SPACES = b" \t\n\r\x0b\x0c"


def normalised(text: str | None) -> bytes:
    """UTF-8 text with every run of white space (tab to carriage return, space) as one space; NULL is empty."""
    data = text.encode("utf-8", "surrogatepass") if text else b""
    words = b" ".join(data.split())
    if not words:
        return b" " if data else b""
    return b" " * (data[:1] in _SPACES) + words + b" " * (data[-1:] in _SPACES)


class _Node:
    __slots__ = ("children", "copies", "edge", "least")

    def __init__(self, edge: bytes, least: int | None = None, copies: int = 0) -> None:
        self.edge, self.least, self.copies = edge, least, copies
        self.children: dict[int, _Node] = {}


def _common_prefix(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class CopyTries:
    """A trie of full texts for each pair of length and content hash."""

    def __init__(self) -> None:
        self._roots: dict[tuple[int, int], _Node] = {}
        self.size = 0

    def add(self, key: tuple[int, int], text: bytes, least: int | None, copies: int) -> None:
        root = self._roots.get(key)
        if root is None:
            root = self._roots[key] = _Node(b"")
        node, at = root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                node.children[text[at]] = _Node(text[at:], least, copies)
                self.size += len(text) - at + 200
                return
            if not text.startswith(child.edge, at):
                # Branch within the edge: an inner node takes the part both share.
                shared = _common_prefix(child.edge, text[at: at + len(child.edge)])
                inner = _Node(child.edge[:shared])
                child.edge = child.edge[shared:]
                inner.children[child.edge[0]] = child
                node.children[text[at]] = inner
                child = inner
            node, at = child, at + len(child.edge)
        if node.copies == 0 or (least is not None and (node.least is None or least < node.least)):
            node.least = least
        node.copies += copies

    def take(self, keep: tuple[int, int] | None = None) -> Iterator[tuple[int, int, bytes, int | None, int]]:
        """Remove and return the entries of all subtrees but that of ``keep``."""
        kept = self._roots.pop(keep, None) if keep else None
        for (length, content_hash), root in self._roots.items():
            open_nodes = [(root, b"")]
            while open_nodes:
                node, prefix = open_nodes.pop()
                text = prefix + node.edge
                if node.copies:
                    yield length, content_hash, text, node.least, node.copies
                open_nodes.extend((child, text) for child in node.children.values())
        self._roots = {keep: kept} if keep and kept else {}
        self.size = 0


def _batch(entries: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*entries, strict=True)) or [[]] * 5
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                           names=["length", "content_hash", "text", "least_id", "copies"])


def _partial_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry per distinct text of the task's rows, or more where memory ran out."""
    tries = CopyTries()
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            data = normalised(text.as_py())
            tries.add((len(data), zlib.crc32(data)), data, doc_id, 1)
            if tries.size > TRIE_BYTES:
                yield _batch(list(tries.take()))
    yield _batch(list(tries.take()))


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``text_hash, keep_id, group_size`` per distinct text; entries arrive sorted by length and content hash."""

    def finished(keep: tuple[int, int] | None) -> pa.RecordBatch:
        rows = [(hashlib.sha256(text).digest(), least, copies) for _, _, text, least, copies in tries.take(keep)]
        hashes, least, copies = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.record_batch([pa.array(hashes, pa.binary()), pa.array(least, pa.int64()), pa.array(copies, pa.int64())],
                               names=["text_hash", "keep_id", "group_size"])

    tries, key = CopyTries(), None
    for batch in batches:
        for length, content_hash, text, least, copies in zip(*(batch.column(i) for i in range(5)), strict=True):
            key = (length.as_py(), content_hash.as_py())
            tries.add(key, text.as_py(), least.as_py(), copies.as_py())
            if tries.size > TRIE_BYTES:
                yield finished(key)
    yield finished(None)


def _text_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [hashlib.sha256(normalised(text.as_py())).digest() for text in batch.column("text")]
        yield pa.record_batch([batch.column("doc_id"), pa.array(hashes, pa.binary())], names=["doc_id", "text_hash"])


def exact_copy_owners(documents: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``documents (doc_id, text, ...)``.

    Texts are equal when they agree after each run of white space is read as one
    space; NULL is an empty text, and all empty texts are copies of each other.
    ``keep_id`` is the smallest id among the equal texts, ``group_size`` the
    number of their rows, and ``kept`` marks the rows of that id: rows that
    repeat an id and its text are all marked. A row without id never owns
    others' text; where no copy has an id, ``keep_id`` is NULL and all are kept.
    Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    owners = (
        rows.mapInArrow(_partial_owners, _OWNERS)
        .repartition("length", "content_hash").sortWithinPartitions("length", "content_hash")
        .mapInArrow(_owners, "text_hash binary, keep_id long, group_size long")
    )
    hashed = rows.mapInArrow(_text_hashes, "doc_id long, text_hash binary")
    return hashed.join(owners, "text_hash").select(
        "doc_id", "keep_id", "group_size",
        F.when(F.col("keep_id").isNull(), True).otherwise(F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)))
        .alias("kept"),
        F.lower(F.hex("text_hash")).alias("text_sha256"),
    )
