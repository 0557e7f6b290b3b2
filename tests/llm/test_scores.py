from __future__ import annotations

import random
import zlib

import numpy as np

from cartlake.llm import jobs, licences
from cartlake.llm.contamination import contaminated_documents
from cartlake.llm.licences import TEMPLATES, licence_statements, train_licences
from cartlake.llm.quality import fit_quality, score_quality
from cartlake.llm.toxicity import fit_toxicity, score_toxicity

SYLLABLES = "ka lo mi ne ru sa to vi we zu ba di fo ge hu".split()
# Made-up insults, so that no real ones are needed.
INSULTS = ("grobnitz", "flumperly", "snarkwort")
ODD = "doc_id long, text string, score string"


def _prose(draw: random.Random, words: int) -> list[str]:
    return ["".join(draw.choices(SYLLABLES, k=draw.randrange(1, 5))) for _ in range(words)]


def _toxic_sample(seed: int, size: int) -> list[tuple[str, int]]:
    draw, rows = random.Random(seed), []
    for k in range(size):
        words = _prose(draw, 120)
        if k % 4 == 0:
            for _ in range(3):
                words[draw.randrange(len(words))] = draw.choice(INSULTS)
        rows.append((" ".join(words), int(k % 4 == 0)))
    return rows


def test_toxicity_finds_held_out_insults(spark):
    model = fit_toxicity(_toxic_sample(1, 800))
    held_out = _toxic_sample(2, 200)
    rows = [(k, text, "") for k, (text, _) in enumerate(held_out)] + [(900, None, ""), (None, "", ""), (901, "x" * 200_000, "")]
    scores = {row.doc_id: row.score for row in score_toxicity(spark.createDataFrame(rows, ODD), model).collect()}
    right = np.mean([(scores[k] >= 0.5) == bool(label) for k, (_, label) in enumerate(held_out)])
    assert right > 0.95
    assert len(scores) == 203 and scores[900] == scores[None] < 0.5


def test_short_insults_are_heard():
    # A made-up insult of three letters.
    sample = [(text.replace("grobnitz", "zqx").replace("flumperly", "zqx").replace("snarkwort", "zqx"), label)
              for text, label in _toxic_sample(3, 800)]
    scorer = fit_toxicity(sample).scorer()
    harmless = " ".join(_prose(random.Random(4), 120))
    plain, insulting = scorer.scores([harmless, f"{harmless} zqx"])
    assert plain < 0.5 < insulting


def test_equal_texts_have_equal_quality():
    draw = random.Random(5)
    texts = [" ".join(_prose(draw, draw.randrange(300))) for _ in range(40)]
    network = fit_quality([(text, k % 2) for k, text in enumerate(texts)])
    alone = [network.scores([text])[0] for text in texts]
    assert alone == network.scores(texts).tolist() == network.scores(texts[::-1]).tolist()[::-1]


def test_jobs_learn_from_other_folds_and_mark_these(spark, small_dir):
    for job, folds, fold, threshold in ((jobs.toxicity_scores, 5, 0, 0.5), (jobs.quality_scores, 4, 2, 0.7)):
        rows = job(spark, small_dir).collect()
        assert len(rows) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
        assert all(row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold) for row in rows)
        assert all(row.predicted == int(row.score >= threshold) for row in rows)


def test_models_without_examples_give_the_share(spark):
    rows = spark.createDataFrame([(1, "some text", "")], ODD)
    assert abs(score_toxicity(rows, fit_toxicity([("a", 0)] * 3 + [("b", 1)])).first().score - 0.25) < 1e-6
    assert abs(score_quality(rows, fit_quality([("a", 1)], share=0.8)).first().score - 0.8) < 1e-6
    assert 0 <= score_quality(rows, fit_quality([])).first().score <= 1


def test_quality_finds_held_out_junk(spark):
    def sample(seed: int, size: int) -> list[tuple[str, int]]:
        draw = random.Random(seed)
        return [(" ".join(w + "%%%" * (k % 3 == 0 and draw.random() < 0.5) for w in _prose(draw, 80)), int(k % 3 != 0))
                for k in range(size)]

    network, held_out = fit_quality(sample(1, 400)), sample(2, 100)
    rows = [(k, text, "") for k, (text, _) in enumerate(held_out)] + [(900, None, ""), (901, "", "")]
    scores = {row.doc_id: row.score for row in score_quality(spark.createDataFrame(rows, ODD), network).collect()}
    assert np.mean([(scores[k] >= 0.5) == bool(label) for k, (_, label) in enumerate(held_out)]) > 0.95
    assert scores[900] == scores[901]


def test_leaks_equal_plain_containment(spark):
    draw = random.Random(3)
    items = [(k, " ".join(_prose(draw, draw.randrange(6, 70))) + ". " + " ".join(_prose(draw, 4)) + ".", "") for k in range(60)]
    documents = []
    for k in range(80):
        words = _prose(draw, draw.randrange(0, 400))
        if k % 3 == 0:
            words.insert(draw.randrange(len(words) + 1), items[k % 60][1].upper() + "%%%")
        documents.append((k, " ".join(words), ""))
    documents += [(100, None, ""), (101, "", ""), (0, documents[0][1], "")]
    found = contaminated_documents(
        spark.createDataFrame(documents, ODD), spark.createDataFrame([*items, (99, None, ""), (98, " ", "")], "item_id long, text string, score string"))
    expected = sorted((doc_id, item_id) for doc_id, text, _ in documents for item_id, item, _ in items if item in (text or "").lower())
    assert sorted((row.doc_id, row.item_id) for row in found.collect()) == expected


def test_no_benchmark_means_no_leak(spark):
    documents = spark.createDataFrame([(1, "some text", "")], ODD)
    assert contaminated_documents(documents, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_licence_statements(spark):
    draw = random.Random(4)
    lines = [
        "Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "Licensed under CC BY-NC 4.0.",
        "This work is licensed under the GNU General Public License, version 3.", "My licence to drive was issued in May.",
    ]
    rows = [(k, " ".join(_prose(draw, 30)) + "\n" + " ".join(_prose(draw, 30)), "") for k in range(60)]
    rows += [(100 + k, f"{' '.join(_prose(draw, 20))}\n{line}", "") for k, line in enumerate(lines)] + [(200, None, ""), (201, "", "")]
    documents = spark.createDataFrame(rows, ODD)
    found = licence_statements(documents, train_licences(documents)).collect()
    assert sorted((row.doc_id, row.paragraph, row.family) for row in found) == [
        (100, 1, "mit"), (101, 1, "apache"), (102, 1, "creative commons"), (103, 1, "gpl")]


def test_reserved_rights_are_found_where_many_documents_state_them(spark):
    draw = random.Random(6)
    rows = [(k, " ".join(_prose(draw, 30)) + "\nAll rights reserved." * (k % 2), "") for k in range(80)]
    documents = spark.createDataFrame(rows, ODD)
    found = licence_statements(documents, train_licences(documents)).collect()
    assert sorted((row.doc_id, row.paragraph, row.family) for row in found) == [(k, 1, "reserved rights") for k in range(1, 80, 2)]


def test_paragraphs_without_needed_words_hold_no_statement(spark, monkeypatch):
    draw, rows = random.Random(7), []
    templates = [template for own in TEMPLATES.values() for template in own]
    for k in range(600):
        words = [word for word in draw.choice(templates).split() if draw.random() < 0.75] + _prose(draw, draw.randrange(4))
        rows.append((k, " ".join(words).replace("4.0", "3").replace("2.0", "2"), ""))
    documents = spark.createDataFrame([*rows, (None, None, ""), (None, "", "")], ODD)
    model = train_licences(spark.createDataFrame([(k, " ".join(_prose(draw, 30)), "") for k in range(200)], ODD))
    found = {tuple(row) for row in licence_statements(documents, model).collect()}
    monkeypatch.setattr(licences, "needed_words", lambda: [""])
    assert found == {tuple(row) for row in licence_statements(documents, model).collect()}
    assert 50 < len(found) < 600


def test_no_ordinary_paragraph_is_surer_than_the_threshold(spark):
    """Lines of any length count in training, however few documents hold them."""
    lines = ["reserved rights", "public version", "granted use", "software terms", "source of rights", "rights of use"]
    documents = spark.createDataFrame([(k, line) for k, line in enumerate(lines)], "doc_id long, text string")
    model = train_licences(documents)
    judged = licences._scored(licences._with_features(documents), model.regression).collect()
    assert max(row.probability for row in judged) <= model.threshold
