"""Token ids of a corpus in binary shards, in document order, with exact positions.

A shard is one Parquet file whose rows are blocks of consecutive documents. A
block holds its documents' ids as Simple-8b words, and beside them the ids and
token counts of the documents, so that any document can be found and decoded
without reading other blocks. Shards follow each other in ascending ``doc_id``.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.llm.remembered import RememberedWords
from cartlake.llm.simple8b import pack, unpack

#: A block ends with the document that brings it to this many ids.
BLOCK_TOKENS = 1 << 16

_BLOCK = "shard int, block int, n_tokens long, doc_ids binary, lengths binary, words binary"
_SEPARATOR = "\x01"


class WordEncoder(RememberedWords):
    """Encodes texts with a tokenizer that never joins what spaces or line feeds separate.

    Such a text's ids are those of its words in order, so each distinct word
    passes through the tokenizer once and is remembered.
    """

    def __init__(self, tokenizer_path: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._separator_ids = self._ids_of(_SEPARATOR)

    def _ids_of(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, each text closed by ``end_id``, and the number of ids of each text."""
        ids, ends = self.encode_words([text.replace("\n", " ").split(" ") for text in texts])
        return np.insert(ids, ends, end_id), np.diff(ends, prepend=0) + 1

    def _encode_new(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        plain = [word for word in words if _SEPARATOR not in word]
        odd = [word for word in words if _SEPARATOR in word]
        if len(self._separator_ids) != 1:
            plain, odd = [], words
        found: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        for start in range(0, len(plain), 2000):
            # One call for many words: the separator's id shows where each ends.
            ids = self._ids_of(f" {_SEPARATOR} ".join([*plain[start: start + 2000], ""]))
            cuts = np.flatnonzero(ids == self._separator_ids[0])
            found.append(np.delete(ids, cuts))
            sizes.append(np.diff(cuts, prepend=-1) - 1)
        for word in odd:
            found.append(self._ids_of(word))
            sizes.append(np.array([len(found[-1])]))
        return [*plain, *odd], np.concatenate(found), np.concatenate(sizes)


_encoders: dict[str, WordEncoder] = {}


def _encoder(tokenizer_path: str) -> WordEncoder:
    """The encoder of this worker process, which keeps its words from task to task."""
    if tokenizer_path not in _encoders:
        _encoders[tokenizer_path] = WordEncoder(tokenizer_path)
    return _encoders[tokenizer_path]


def _block_writer(tokenizer_path: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        shard, block = TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            start = 0
            for ids, lengths in _encoded(encoder, batch.column("text"), end_id):
                yield pa.record_batch(
                    [[shard], [block], [len(ids)], [doc_ids[start: start + len(lengths)].astype("<i8").tobytes()],
                     [pack(lengths).astype("<u8").tobytes()], [pack(ids).astype("<u8").tobytes()]],
                    schema=pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("n_tokens", pa.int64()),
                                      ("doc_ids", pa.binary()), ("lengths", pa.binary()), ("words", pa.binary())]),
                )
                start, block = start + len(lengths), block + 1

    return write


def _encoded(encoder: WordEncoder, column: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and lengths of consecutive documents, about ``BLOCK_TOKENS`` ids at a time."""
    texts, size = [], 0
    for value in column:
        texts.append(value.as_py() or "")
        size += len(texts[-1])
        if size >= 3 * BLOCK_TOKENS:
            yield encoder.encode(texts, end_id)
            texts, size = [], 0
    if texts:
        yield encoder.encode(texts, end_id)


def write_token_shards(documents: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every text of ``documents (doc_id, text, ...)`` and write the shards to the new folder ``path``.

    NULL counts as an empty text, which has the end id alone. Rows that repeat a
    ``doc_id`` follow each other in the order of their texts. A row without
    ``doc_id`` has no place in the order and is an error. Other columns are ignored.
    """
    rows = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.raise_error(F.lit("a document has no doc_id"))).alias("doc_id"),
        F.col("text").cast("string"),
    )
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_block_writer(tokenizer_path, end_id), _BLOCK).write.parquet(path)


def _documents_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            shard, block, n_tokens, doc_ids, lengths, words = (column[row].as_py() for column in batch.columns)
            doc_ids = np.frombuffer(doc_ids, dtype="<i8")
            lengths = unpack(np.frombuffer(lengths, dtype="<u8"), len(doc_ids)).astype(np.int64)
            ids = unpack(np.frombuffer(words, dtype="<u8"), n_tokens).astype("<u4")
            ends = np.cumsum(lengths)
            size = len(doc_ids)
            yield pa.record_batch(
                [np.full(size, shard, np.int32), np.full(size, block, np.int32), doc_ids, ends - lengths, lengths,
                 pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids.astype(np.int64)))],
                names=["shard", "block", "doc_id", "block_start", "n_tokens", "ids"],
            )


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """``shard, block, doc_id, block_start, n_tokens, ids`` per document of the shards below ``path``."""
    return spark.read.schema(_BLOCK).parquet(path).mapInArrow(
        _documents_of_blocks, "shard int, block int, doc_id long, block_start long, n_tokens long, ids array<long>"
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _documents_of_blocks(batches):
        ids = batch.column("ids")
        data = memoryview(ids.values.to_numpy().astype("<u4").tobytes())
        ends = ids.offsets.to_numpy().astype(np.int64) * 4
        sums = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        yield pa.record_batch([*batch.columns[:5], pa.array(sums, pa.int64())], names=[*batch.schema.names[:5], "ids_crc32"])


def token_shard_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` per document, from the shards' content.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is the
    CRC-32 of its ids as little-endian unsigned 32-bit numbers.
    """
    blocks = spark.read.schema(_BLOCK).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    # One row per shard; then one per block within its shard.
    shard_starts = shards.select("shard", (
        F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col("shard_tokens")).alias("shard_start"))
    in_shard = Window.partitionBy("shard").orderBy("block")
    starts = blocks.select("shard", "block", "n_tokens").join(shard_starts, "shard").select(
        "shard", "block", (F.col("shard_start") + F.sum("n_tokens").over(in_shard) - F.col("n_tokens")).alias("start_of_block"))
    digests = blocks.mapInArrow(
        _digests, "shard int, block int, doc_id long, block_start long, n_tokens long, ids_crc32 long")
    return digests.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("start_of_block") + F.col("block_start")).alias("start"), "n_tokens", "ids_crc32")
