"""Runnable jobs over the tables of a data folder; each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.config import new_work_dir
from cartlake.llm.contamination import contaminated_documents
from cartlake.llm.exact_copies import exact_copy_owners
from cartlake.llm.licences import licence_statements, train_licences
from cartlake.llm.near_duplicates import near_duplicate_groups
from cartlake.llm.piece_codec import PieceTable, decode_pieces, encode_pieces
from cartlake.llm.quality import score_quality, train_quality
from cartlake.llm.surrogates import replace_personal_data
from cartlake.llm.token_counts import token_counts
from cartlake.llm.token_files import token_shard_index, write_token_shards
from cartlake.llm.toxicity import score_toxicity, train_toxicity
from cartlake.llm.training import in_fold


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, directly or through others."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), width=4, percent=80)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the smallest id among the exact copies of its text."""
    return exact_copy_owners(_table(spark, data_dir, "documents"))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions and checksums of all documents' token ids, read back from the shards they were written to."""
    path = new_work_dir(spark, "token-shards")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_shards(_table(spark, data_dir, "documents"), path, tokenizer_path, end_id=2)
    return token_shard_index(spark, path)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; the rest is marked as held out."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = train_toxicity(documents, labels.where(~in_fold("doc_id", 5, 0)))
    return _judged(score_toxicity(documents, model), in_fold("doc_id", 5, 0), 0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labels; the rest is marked as held out."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    network = train_quality(documents, labels.where(~in_fold("doc_id", 4, 2)))
    return _judged(score_quality(documents, network), in_fold("doc_id", 4, 2), 0.7)


def _judged(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return contaminated_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text they decode to."""
    documents = _table(spark, data_dir, "documents")
    table = PieceTable(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    decoded = decode_pieces(encode_pieces(documents, table), table)
    return decoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", F.length("text").alias("n_chars"), "text")


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    return replace_personal_data(_table(spark, data_dir, "documents"), key="documents").select("doc_id", "text", "n_entities")


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in all documents."""
    documents = _table(spark, data_dir, "documents")
    return licence_statements(documents, train_licences(documents))


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = token_counts(_table(spark, data_dir, "documents"), tokenizer_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)
