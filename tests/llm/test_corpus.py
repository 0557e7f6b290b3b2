from __future__ import annotations

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string"


def _kept(stage, spark, rows: list[tuple], folder: str = "") -> list[tuple]:
    found = stage(spark, spark.createDataFrame(rows, DOCUMENTS).repartition(3), folder).collect()
    return sorted(((row.doc_id, row.text) for row in found), key=str)


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_duplicates])
def test_one_row_of_each_text_stays(spark, stage):
    rows = [(3, "a", ""), (5, "a", ""), (5, "b", ""), (5, "b", ""), (None, "b", ""), (None, "c", ""), (None, "c", "")]
    assert _kept(stage, spark, rows) == [(3, "a"), (5, "b"), (None, "c")]


def test_leaks_are_left_out_row_by_row(spark, tmp_path):
    item = "which of these rivers is the longest one in the north. the second of them."
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"so {item}", ""), (1, "other words", ""), (None, item, ""), (None, "more words", "")]
    assert _kept(corpus_pipeline.drop_benchmark_leaks, spark, rows, str(tmp_path)) == [(1, "other words"), (None, "more words")]


def test_toxic_rows_are_left_out_row_by_row(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    # Stands in for a trained model: texts with the made-up insult are toxic.
    monkeypatch.setattr(corpus_pipeline, "train_toxicity", lambda docs, labels: None)
    monkeypatch.setattr(corpus_pipeline, "score_toxicity", lambda docs, model: docs.selectExpr(
        "doc_id", "double(contains(text, 'grobnitz')) as score"))
    rows = [(1, "you grobnitz", ""), (1, "other words", ""), (None, "grobnitz", ""), (None, "more words", "")]
    assert _kept(corpus_pipeline.drop_toxic, spark, rows, str(tmp_path)) == [(1, "other words"), (None, "more words")]
