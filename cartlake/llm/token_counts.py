"""Token counts of whole texts, with very long texts encoded in overlapping chunks on many machines.

A chunk's tokens are wrong near its ends, where it cuts words or what a
tokenizer sees as one. Two neighbouring chunks share a stretch of text, and
their tokens are joined inside it at a character where both start a word. A
tokenizer finds words from left to right and looks only at the text from where
it stands, so from such a character on both find the same words, and the joined
tokens are those of the whole text. Words that touch a chunk's end don't count
as found. Where a shared stretch has no common start of a word, the text is
encoded anew in larger chunks that share more, at last in one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.streams import shuffle_partitions, stored

#: Characters a chunk adds to the one before it; texts over twice this length are cut.
CHUNK = 16_384
#: Characters that neighbouring chunks share at first, and how much more they share after a failure.
OVERLAP, WIDER = 256, 8
#: Words whose counts a task remembers at most (twice), and the longest it remembers.
_REMEMBERED, _REMEMBERED_LENGTH = 300_000, 48

_CHUNKS = "key string, part int, start long, text string"
_SPLICES = "key string, part int, n_tokens long, before map<long, long>, after map<long, long>"


class WordCounts:
    """Token counts by a tokenizer that never joins what spaces or line feeds separate.

    Each distinct word is encoded once while it is remembered; words that come
    up again outlive those that don't.
    """

    def __init__(self, tokenizer_path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self._recent: dict[str, int] = {"": 0}
        self._older: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        words = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self._recent) > _REMEMBERED:
            self._recent, self._older = {"": 0}, self._recent
        unmet = set().union(*words).difference(self._recent)
        self._recent.update((word, self._older[word]) for word in unmet.intersection(self._older))
        new = list(unmet.difference(self._older))
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self._recent.update(zip(new, map(len, encoded), strict=True))
        counts = [sum(map(self._recent.__getitem__, text)) for text in words]
        for word in new:
            if len(word) > _REMEMBERED_LENGTH:
                del self._recent[word]
        return counts

    def chunk(self, text: str) -> tuple[int, np.ndarray, np.ndarray]:
        """Number of tokens of a chunk; start of every whole word in it, and the tokens before each.

        The first word and the last two are left out: a chunk's ends may have changed them.
        """
        encoded = self.tokenizer.encode_batch([text], add_special_tokens=False)[0]
        if not len(encoded):
            return 0, np.empty(0, np.int64), np.empty(0, np.int64)
        starts = np.array(encoded.offsets, dtype=np.int64)[:, 0]
        words = np.array([-1 if word is None else word for word in encoded.word_ids])
        first = np.flatnonzero(np.diff(words, prepend=-2) != 0)[1:-2]
        return len(starts), starts[first], first


_counters: dict[str, WordCounts] = {}


def _counter(tokenizer_path: str) -> WordCounts:
    """The counter of this worker process, which keeps its words from task to task."""
    if tokenizer_path not in _counters:
        _counters[tokenizer_path] = WordCounts(tokenizer_path)
    return _counters[tokenizer_path]


def _whole_counts(tokenizer_path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                counts = _counter(tokenizer_path).count([text or "" for text in part.column("text").to_pylist()])
                yield pa.record_batch([*part.columns[:2], pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    return count


def _cut(chunk: int, overlap: int):
    """Chunks of ``chunk`` characters, each with the next ``overlap`` ones as well."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, value in zip(*batch.columns, strict=True):
                text = value.as_py()
                for part, start in enumerate(range(0, max(1, len(text) - overlap), chunk)):
                    yield pa.record_batch([[key.as_py()], pa.array([part], pa.int32()), [start],
                                           [text[start: start + chunk + overlap]]], names=["key", "part", "start", "text"])

    return cut


def _splices(tokenizer_path: str, chunk: int, overlap: int):
    """Tokens of each chunk, and by start of a word in its shared ends the tokens before and from there on."""

    def splice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = pa.map_(pa.int64(), pa.int64())
        for batch in batches:
            rows = []
            for start, text in zip(batch.column("start").to_pylist(), batch.column("text"), strict=True):
                size, places, before = _counter(tokenizer_path).chunk(text.as_py())
                head, tail = places < overlap, places >= chunk
                rows.append((size, list(zip((places[head] + start).tolist(), before[head].tolist(), strict=True)),
                             list(zip((places[tail] + start).tolist(), (size - before[tail]).tolist(), strict=True))))
            sizes, heads, tails = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch([*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(heads, pairs), pa.array(tails, pairs)],
                                  names=["key", "part", "n_tokens", "before", "after"])

    return splice


def _long_counts(texts: DataFrame, tokenizer_path: str, chunk: int, overlap: int) -> DataFrame:
    """``key, n_tokens`` for every distinct key of ``texts (key, text)``."""
    tasks = shuffle_partitions(texts.sparkSession)
    in_text = Window.partitionBy("key").orderBy("part")
    counted = None
    while True:
        chunks = texts.mapInArrow(_cut(chunk, overlap), _CHUNKS).repartition(tasks, "key", "part")
        ends = chunks.mapInArrow(_splices(tokenizer_path, chunk, overlap), _SPLICES).dropDuplicates(["key", "part"])
        following = F.lead("before").over(in_text)
        joint = F.array_min(F.array_intersect(F.map_keys("after"), F.map_keys("following")))
        # Tokens that both chunks have or that a chunk's end made up; NULL without a common start of a word.
        surplus = F.when(F.col("last"), 0).otherwise(F.col("after")[joint] + F.col("following")[joint])
        spliced = stored(
            ends.select("*", following.alias("following"), F.lead("part").over(in_text).isNull().alias("last"))
            .select("key", "n_tokens", surplus.alias("surplus")).groupBy("key")
            .agg(F.when(F.count("surplus") == F.count("*"), F.sum("n_tokens") - F.sum("surplus")).alias("n_tokens")),
            "token-counts")
        found = spliced.where("n_tokens is not null")
        counted = found if counted is None else counted.unionByName(found)
        failed = spliced.where("n_tokens is null")
        if failed.isEmpty():
            return counted
        texts = texts.join(failed.select("key"), "key", "left_semi")
        overlap *= WIDER
        chunk = max(chunk, 4 * overlap)


def token_counts(documents: DataFrame, tokenizer_path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``documents (doc_id, text, ...)``, from its whole text.

    ``n_bytes`` is the length in UTF-8, and ``n_tokens`` what the tokenizer
    gives without added special tokens. NULL counts as an empty text, with 0 of
    both. Repeated rows are counted each; a NULL ``doc_id`` is passed on. Other
    columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    is_long = F.length("text") > 2 * chunk
    short = rows.where(~is_long).mapInArrow(_whole_counts(tokenizer_path), "doc_id long, n_bytes long, n_tokens long")
    # Rows that share id and text share their count; the id keeps many copies of a text apart.
    key = F.sha2(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(" "), F.col("text")), 256)
    keyed = rows.where(is_long).withColumn("key", key)
    counts = _long_counts(keyed.select("key", "text"), tokenizer_path, chunk, overlap)
    return short.unionByName(keyed.select("key", "doc_id", "n_bytes").join(counts, "key").drop("key"))
