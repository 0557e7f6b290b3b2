from __future__ import annotations

import random

import pytest

from cartlake.llm.exact_copies import CopyTries, exact_copy_owners, normalised
from cartlake.llm.near_duplicates import near_duplicate_groups

DOCUMENTS = "doc_id long, text string, kept string"


def _sets(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    if not words:
        return set()
    return {tuple(words[k: k + width]) for k in range(max(1, len(words) - width + 1))}


def _components(rows: list[tuple], width: int) -> dict[int, int]:
    """Every pair compared, as a plain statement of what the groups are."""
    sets = {doc_id: _sets(text, width) for doc_id, text, *_ in rows}
    group = {doc_id: doc_id for doc_id in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


@pytest.fixture(scope="module")
def varied_texts() -> list[tuple]:
    """Made-up texts: chains of edits, copies, common passages and odd rows."""
    draw = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)]
    rows, passage = [], draw.choices(vocabulary, k=40)
    for base in range(12):
        words = draw.choices(vocabulary, k=60) + passage
        for copy in range(8):
            rows.append((base * 10 + copy, " ".join(words).upper() if copy % 3 == 1 else "\n".join(words), "x"))
            for _ in range(draw.randrange(4)):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
    odd = [None, "", " \t\n", "one", "ONE", "two words", "Two  words", "a b c d", "long " * 30_000, "long " * 30_001]
    return rows + [(1000 + k, text, None) for k, text in enumerate(odd)]


def test_groups_equal_comparing_every_pair(spark, varied_texts):
    found = near_duplicate_groups(spark.createDataFrame(varied_texts, DOCUMENTS), width=4).collect()
    expected = _components(varied_texts, 4)
    assert {row.doc_id: row.component_id for row in found} == expected
    assert all(row.kept == (row.doc_id == row.component_id) for row in found)
    assert {row.doc_id: row.n_shingles for row in found} == {i: len(_sets(t, 4)) for i, t, _ in varied_texts}


def test_a_pair_at_the_threshold_with_unlike_signatures_is_linked(spark):
    # Of 100 shingles the texts share 80, yet half of their first 24 minimum hashes differ.
    words = [f"73w{k}" for k in range(103)]
    rows = [(1, " ".join(words[:83]), ""), (2, " ".join(words), "")]
    found = near_duplicate_groups(spark.createDataFrame(rows, DOCUMENTS), width=4).collect()
    assert sorted((row.doc_id, row.component_id) for row in found) == [(1, 1), (2, 1)]


def test_groups_of_missing_and_repeated_ids(spark):
    text = "these are the words of one text that others repeat"
    rows = [(None, text, ""), (5, text, ""), (5, text, ""), (3, text, ""), (5, "quite other words stand here in this row", ""),
            (2, "quite other words stand here in this row", "")]
    found = near_duplicate_groups(spark.createDataFrame(rows, DOCUMENTS)).collect()
    # Document 5 has both texts, so it joins their groups.
    assert sorted((row.doc_id or -1, row.component_id, row.kept) for row in found) == [
        (-1, None, True), (2, 2, True), (3, 2, False), (5, 2, False), (5, 2, False), (5, 2, False)]


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    assert near_duplicate_groups(empty).count() == 0
    assert exact_copy_owners(empty).count() == 0


def test_owners_of_exact_copies(spark):
    rows = [(4, "a  b", ""), (2, "a\n\tb", ""), (7, "a b ", ""), (9, None, ""), (8, "", ""), (None, "a b", ""), (None, "z", ""),
            (4, "a b", ""), (11, " a b", "")]
    found = exact_copy_owners(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert sorted((r.doc_id or -1, r.keep_id or -1, r.group_size, r.kept) for r in found) == [
        (-1, -1, 1, True), (-1, 2, 5 - 1, False), (2, 2, 4, True), (4, 2, 4, False), (4, 2, 4, False),
        (7, 7, 1, True), (8, 8, 2, True), (9, 8, 2, False), (11, 11, 1, True)]


def test_tries_keep_texts_apart_whose_length_and_hash_agree():
    tries, texts = CopyTries(), [b"abcd", b"abxy", b"abcx", b"zzzz", b"abcd", b"ab", b""]
    for doc_id, text in enumerate(texts):
        tries.add((4, 1), text, doc_id, 1)
    assert {text: (least, copies) for _, _, text, least, copies in tries.take()} == {
        b"abcd": (0, 2), b"abxy": (1, 1), b"abcx": (2, 1), b"zzzz": (3, 1), b"ab": (5, 1), b"": (6, 1)}


def test_white_space_becomes_one_space():
    assert [normalised(t) for t in (None, "", " ", "\t\na\r\n", "a\x0b\x0cb", "a\x1cb")] == [
        b"", b"", b" ", b" a ", b"a b", b"a\x1cb"]
