from __future__ import annotations

import hashlib
import os
import random
from itertools import groupby

import numpy as np
from pyspark.sql import functions as F

from cartlake.llm.manifest import folded_root, path_digest, prove_records, record_digest
from cartlake.llm.periodic_runs import collapse_runs, run_digests, tile_fragments
from cartlake.llm.token_counts import token_counts

ROWS = "doc_id long, text string, key string"
ODD = [None, "", " ", "\t\r\n ", "a", "Don't STOP ''supeŕ á \x1c\x01 　x", "<|endoftext|> <|startoftext|>a"]


def _words(draw: random.Random, size: int) -> str:
    parts = ["don't", "''super", "12345", "日本語日本語", "ẹ́", "<|endoftext|>", "Straße", "\n\n", "\t", "a" * 40, "…?!", "x"]
    return "".join(draw.choice(parts) + draw.choice(["", " ", " ", "  "]) for _ in range(size))


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, draw = Tokenizer.from_file(path), random.Random(5)
    # A text without white space shares no start of a word with its neighbours until one chunk holds it.
    texts = [*ODD, *[_words(draw, size) for size in (3, 40, 300, 900, 2500)], "日本語" * 900, "ab" * 2000, "word " * 3000]
    rows = [(k, text, "x") for k, text in enumerate(texts)] + [(None, texts[-1], "x"), (7, texts[-1], "x"), (7, texts[-1], "x")]
    found = token_counts(spark.createDataFrame(rows, ROWS), path, chunk=200, overlap=40).collect()
    expected = sorted((-1 if k is None else k, len((text or "").encode()), len(library.encode(text or "", add_special_tokens=False)))
                      for k, text, _ in rows)
    assert sorted((-1 if row.doc_id is None else row.doc_id, row.n_bytes, row.n_tokens) for row in found) == expected
    assert token_counts(spark.createDataFrame([], ROWS), path).count() == 0


def _runs(words: list) -> list[tuple[int, int, int]]:
    """Start, period and length of every run, by comparing all words at all distances."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        equal = [a == b for a, b in zip(words, words[period:], strict=False)]
        at = 0
        for same, stretch in groupby(equal):
            size = len(list(stretch))
            if same and size + period >= max(6, 4 * period):
                found.setdefault((at, size + period), period)
            at += size
    return sorted((start, period, length) for (start, length), period in found.items())


def _repeating(draw: random.Random, size: int) -> list[str]:
    words: list[str] = []
    while len(words) < size:
        block = [str(draw.randrange(draw.choice([1, 3, 500]))) for _ in range(draw.randint(1, draw.choice([3, 20, 150])))]
        words += (block * 7)[: draw.randint(1, 7 * len(block))] + [str(draw.randrange(900)) for _ in range(draw.choice([0, 3, 30]))]
    return words


def test_runs_equal_brute_force(spark):
    draw = random.Random(6)
    texts = [_repeating(draw, draw.choice([5, 60, 500, 1500])) for _ in range(120)]
    odd = [*ODD, "a a a a a a", "a a a a a", "A a A a A a", "a\tb\n\na  b a b a b "]
    rows = [(k, " ".join(words), "x") for k, words in enumerate(texts)] + [(1000 + k, text, "x") for k, text in enumerate(odd)]
    rows += [rows[0], (None, rows[0][1], "x")]
    documents = spark.createDataFrame(rows, ROWS)
    expected = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        runs = _runs(words)
        again = {k for start, period, length in runs for k in range(start + period, start + length)}
        kept = b" ".join(word for k, word in enumerate(words) if k not in again).decode()
        expected.append((-1 if doc_id is None else doc_id, runs, kept))
    for tile in (256, 1 << 16):  # with the smaller one, most texts are dealt out in tiles
        found = collapse_runs(documents, tile=tile).collect()
        assert sorted((-1 if row.doc_id is None else row.doc_id, [tuple(run) for run in row.runs], row.text)
                      for row in found) == sorted(expected)
    assert collapse_runs(documents.limit(0)).count() == 0


def test_one_word_for_a_whole_long_text():
    found = tile_fragments(np.zeros(100_000, dtype=np.int64), 1, 25_000)
    assert found == [(1, 0, 100_000)]


def test_run_digests(spark):
    texts = [(1, "x a a a a a a b c b c b c b c", ""), (2, "no run", "")]
    first, second = run_digests(collapse_runs(spark.createDataFrame(texts, ROWS))).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 7, 8, 2, 4000)
    assert first.runs_sha256 == hashlib.sha256(b"1,6,1\n7,8,2\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"x a b c").hexdigest()
    assert (second.n_runs, second.start, second.length, second.period, second.exponent_milli) == (0, None, None, None, None)
    assert second.runs_sha256 == hashlib.sha256(b"").hexdigest()


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and paths of a tree built whole in memory."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][k: k + 2])) for k in range(0, len(levels[-1]), 2)])
    paths = []
    for position in range(len(leaves)):
        path = []
        for depth, level in enumerate(levels[:-1]):
            at = position >> depth
            path.append(("".join(level[at - 1: at]) if at % 2 else "", "" if at % 2 else "".join(level[at + 1: at + 2])))
        paths.append(path)
    return levels[-1][0], paths


def test_proofs_equal_a_tree_built_in_memory(spark):
    groups = {None: 1, "": 2, "de": 37, "en": 64, "fr": 65, "é": 1}
    rows = [(7 * k % 101 - 5 if k else None, f"{group}{k}" if k % 5 else None, group) for group, size in groups.items() for k in range(size)]
    rows.append(rows[-1])  # a repeated row is a leaf of its own
    records = spark.createDataFrame(rows, "doc_id long, path string, key string").select(
        "*", record_digest(["doc_id", "path"]).alias("leaf"))
    leaves = {}
    for doc_id, text, group in rows:
        value = "".join("-" if part is None else f"{len(str(part).encode())}:{part}" for part in (doc_id, text))
        leaves.setdefault(group, []).append(((doc_id is not None, doc_id or 0), _hash(value)))
    names = sorted(leaves, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: _tree([leaf for _, leaf in sorted(leaves[name])]) for name in names}
    root, tops = _tree([trees[name][0] for name in names])
    expected = sorted(
        (leaf, trees[name][0], root, "".join(a + b for a, b in path + top))
        for name, top in zip(names, tops, strict=True)
        for (_, leaf), path in zip(sorted(leaves[name]), trees[name][1], strict=True))
    for spacing in (2, 10):
        proved = prove_records(records.withColumnRenamed("path", "tree"), "key", "doc_id", "leaf", spacing)
        rows_found = proved.select("leaf", "subroot", "root", path_digest("path").alias("proof"), folded_root("leaf", "path").alias("again"),
                                   folded_root(F.lit("other"), "path").alias("other")).collect()
        assert sorted((row.leaf, row.subroot, row.root, row.proof) for row in rows_found) == [
            (leaf, subroot, top, _hash(siblings)) for leaf, subroot, top, siblings in expected]
        assert all(row.again == row.root != row.other for row in rows_found)
    assert prove_records(records.limit(0), "key", "doc_id", "leaf").count() == 0
