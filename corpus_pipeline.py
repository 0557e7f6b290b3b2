"""From raw documents to token ids: a corpus cleaned in five stages.

Each stage reads what the one before it kept. ``run`` writes every stage's result
to the shared checkpoint folder, so a lost executor never repeats earlier stages.

The first stage numbers the rows. Stages decide by these numbers, not by ``doc_id``,
which rows may share or lack: each row is kept or left out for its own text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.contamination import contaminated_documents
from cartlake.llm.exact_copies import exact_copy_owners
from cartlake.llm.near_duplicates import near_duplicate_groups
from cartlake.llm.piece_codec import PieceTable, decode_pieces, encode_pieces
from cartlake.llm.streams import stored
from cartlake.llm.toxicity import score_toxicity, train_toxicity

TOXIC_SCORE = 0.5
ROW_KEY = "_row_key"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` stored with a number of its own for every row, in the order of ``doc_id``; rows without id come last."""
    if ROW_KEY in docs.columns:
        return docs
    # The place in the input parts rows that share an id, or have none, so that no task gets them all.
    placed = docs.withColumn(ROW_KEY, F.monotonically_increasing_id())
    order = [F.col("doc_id").asc_nulls_last(), F.col(ROW_KEY)]
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ordered.withColumn(ROW_KEY, F.monotonically_increasing_id()), "numbered-documents")


def _by_row(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with the row's number as its id."""
    return docs.select(F.col(ROW_KEY).alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose number isn't among ``rejected (doc_id)``."""
    numbers = rejected.select(F.col("doc_id").alias(ROW_KEY)).distinct()
    return docs.join(numbers, ROW_KEY, "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the model, fitted on all labels, holds for toxic."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    docs = _numbered(docs)
    return _without(docs, score_toxicity(_by_row(docs), model).where(F.col("score") >= TOXIC_SCORE))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts keep one row, that with the smallest id."""
    docs = _numbered(docs)
    return _without(docs, exact_copy_owners(_by_row(docs)).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar texts keep one row, that with the smallest id."""
    docs = _numbered(docs)
    return _without(docs, near_duplicate_groups(_by_row(docs)).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold items of the benchmark."""
    docs = _numbered(docs)
    return _without(docs, contaminated_documents(_by_row(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, ids, text``: each document's SentencePiece ids and the text they decode to."""
    table = PieceTable(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return decode_pieces(encode_pieces(docs, table), table)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``; the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
