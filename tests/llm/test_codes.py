from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartlake.llm import remembered
from cartlake.llm.fixity import damaged_records, warc_records
from cartlake.llm.piece_codec import PieceDecoder, PieceEncoder, PieceTable, decode_pieces, encode_pieces
from cartlake.llm.simple8b import pack, unpack
from cartlake.llm.surrogates import assign_surrogates, replace_personal_data
from cartlake.llm.token_files import read_token_shards, token_shard_index, write_token_shards

TEXTS = [
    "Two  words\nand a line.", "", None, " ", "don't STOP...", "á é ﬁ 日本語 👍🏽 \x00\x01x", "x" * 5000, "word " * 3000,
    "<|endoftext|> <|startoftext|>a", " \t\r\n ", "▁a", "a b　c",
]
ROWS = "doc_id long, text string, ids string"


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=300))
def test_packed_numbers_come_back(values):
    numbers = np.array(values, dtype=np.uint64)
    assert unpack(pack(numbers), len(numbers)).tolist() == values


def test_pieces_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, table = SentencePieceProcessor(model_file=path), PieceTable(path)
    encoded = encode_pieces(spark.createDataFrame([(k, text, "") for k, text in enumerate(TEXTS)], ROWS), table)
    for row in decode_pieces(encoded, table).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == library.encode(text), text
        assert row.text == text.replace("▁", " ")


_piece_coders: list = []


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="abcdehinorst  \n.▁é日", max_size=60))
def test_any_text_has_the_library_pieces(text):
    from sentencepiece import SentencePieceProcessor

    if not _piece_coders:
        path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        table = PieceTable(path)
        _piece_coders.extend([SentencePieceProcessor(model_file=path), PieceEncoder(table), PieceDecoder(table)])
    library, encoder, decoder = _piece_coders
    ids = encoder.encode([text])[0].tolist()
    assert ids == library.encode(text)
    assert decoder.decode(ids) == text.replace("▁", " ")


def test_token_shards_hold_the_library_ids(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, shards = Tokenizer.from_file(path), str(tmp_path / "shards")
    rows = [(7 * k % 50 - 3, text, "") for k, text in enumerate(TEXTS)]
    write_token_shards(spark.createDataFrame(rows, ROWS), shards, path, end_id=2)
    ids = {row.doc_id: row.ids for row in read_token_shards(spark, shards).collect()}
    index = {row.doc_id: row for row in token_shard_index(spark, shards).collect()}
    start = 0
    for doc_id, text, _ in sorted(rows, key=lambda row: row[0]):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert ids[doc_id] == expected
        assert (index[doc_id].start, index[doc_id].n_tokens) == (start, len(expected))
        assert index[doc_id].ids_crc32 == zlib.crc32(np.array(expected, dtype="<u4").tobytes())
        start += len(expected)


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.range(400).select(
        F.col("id").alias("page_id"), F.lit("http://example.com").alias("url"), F.repeat(F.lit("page "), (F.col("id") * 37 % 900).cast("int")).alias("html"))
    records = warc_records(pages, F.floor(F.col("page_id") / 100).cast("string"))
    broken = F.when(F.col("page_id") == 17, F.lit(b"?")).when(F.col("page_id") == 18, F.lit(None)).otherwise(F.col("record"))
    replica = records.where("page_id not in (150, 399)").withColumn("record", broken)
    more = records.where("page_id = 5").withColumn("offset", F.lit(10**12))
    found = damaged_records(records, replica.unionByName(more)).collect()
    assert sorted((row.page_id, row.status) for row in found) == [
        (5, "extra"), (17, "altered"), (18, "altered"), (150, "missing"), (399, "missing")]
    assert damaged_records(records, records).count() == 0
    assert damaged_records(records.limit(0), records.limit(0)).count() == 0


def test_surrogates_keep_format_and_reference(spark):
    # All persons, numbers and addresses here are made up for the test.
    rows = [
        (1, "Mr. John Smith and Frau Anna Weber: +1 (402) 555-1234, +1 402 555 1234, JOE@mail.example.com", "a"),
        (2, "joe@mail.example.com at 10.1.2.3 with 4111-1111-1111-1111 or 4111111111111111. Господин Иван Петров", "b"),
        (3, None, "c"), (4, "", "d"), (None, "No data: 12 of 345.", "e"),
    ]
    found = {row.doc_id: row for row in replace_personal_data(spark.createDataFrame(rows, ROWS), "key").collect()}
    assert [found[k].n_entities for k in (1, 2, 3, 4, None)] == [5, 5, 0, 0, 0]
    assert (found[3].text, found[4].text, found[None].text, found[1].ids) == (None, "", "No data: 12 of 345.", "a")
    one = re.fullmatch(r"Mr\. ([A-Z][a-z]+ [A-Z][a-z]+) and Frau ([A-Z][a-z]+ [A-Z][a-z]+): \+1 \((\d{3})\) (\d{3})-(\d{4}), "
                       r"\+1 (\d{3}) (\d{3}) (\d{4}), (\S+)", found[1].text)
    assert one and one.groups()[2:5] == one.groups()[5:8] and "555-1234" not in found[1].text
    two = re.fullmatch(r"(\S+) at (\S+) with ([\d-]{19}) or (\d{16})\. Господин ([А-Я][а-я]+ [А-Я][а-я]+)", found[2].text)
    assert two and two[1] == one[9] and two[3].replace("-", "") == two[4]


def test_surrogates_follow_persons_through_a_text(spark):
    # All persons here are made up for the test.
    rows = [
        (1, "Mr. John Smith met Anna-Lena Weber. Mr. Smith left; John Smith and Weber wrote. Then Smith's Dr. Ute O'Hara came.", "a"),
        (2, "Frau Smith knows John Miller, not john or Johnson.", "b"), (3, "Анна Петрова и Госпожа Петрова", "c"),
    ]
    found = {row.doc_id: row for row in replace_personal_data(spark.createDataFrame(rows, ROWS), "key").collect()}
    name = "([A-Z][a-z]+)"
    one = re.fullmatch(
        rf"Mr\. {name} {name} met {name}-{name} {name}\. Mr\. {name} left; {name} {name} and {name} wrote\. Then {name}'s Dr\. {name} {name} came\.",
        found[1].text)
    john, smith, anna, lena, weber, *later = one.groups()
    assert later[:5] == [smith, john, smith, weber, smith] and len({john, smith, anna, lena, weber, *later[5:]}) == 7
    assert not {"John", "Smith", "Anna", "Lena", "Weber", "Ute", "Hara"} & set(re.findall(r"\w+", found[1].text))
    two = re.fullmatch(rf"Frau {name} knows {name} {name}, not john or Johnson\.", found[2].text)
    assert two.groups()[:2] == (smith, john) and two[3] not in (smith, weber, "Miller")
    three = re.fullmatch("([А-Я][а-я]+) ([А-Я][а-я]+(?:ва|на|ая)) и Госпожа ([А-Я][а-я]+)", found[3].text)
    assert three[2] == three[3] != "Петрова"
    assert [found[k].n_entities for k in (1, 2, 3)] == [7, 2, 2]


def test_surnames_without_number_get_names_of_their_own(spark):
    rows = [(k, f"Ms. Vera K{chr(97 + k // 26 % 26)}l{chr(97 + k % 26)}{'xyz'[k // 676]}", "") for k in range(2000)]
    texts = {row.text for row in replace_personal_data(spark.createDataFrame(rows, ROWS), "key").collect()}
    assert len(texts) == 2000 and all(re.fullmatch("Ms\\. [A-Z][a-z]+ [A-Z][a-z]+", text) for text in texts)


def test_only_cards_with_a_right_check_digit_are_replaced(spark):
    # Numbers made up for the test; the second fails the check.
    rows = [(1, "4111 1111 1111 1111, 4111111111111112, 300.1.2.3", "")]
    row = replace_personal_data(spark.createDataFrame(rows, ROWS), "key").first()
    card, rest = row.text.split(", ", 1)
    digits = [int(c) for c in card.replace(" ", "")][::-1]
    assert rest == "4111111111111112, 300.1.2.3" and row.n_entities == 1
    assert card != "4111 1111 1111 1111" and re.fullmatch(r"4\d{3}( \d{4}){3}", card)
    assert sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0


def test_surrogates_with_odd_tables(spark):
    # The address is made up for the test; the other columns bear names that the work might use itself.
    text = "joe@mail.example.com " + "word " * 100_000
    rows = [(1, text, 1, 2, 3, 4), (1, text, 1, 2, 3, 4), (None, None, 5, 6, 7, 8)]
    schema = "doc_id long, text string, row_key long, `new` long, _row long, `a.b` long"
    found = replace_personal_data(spark.createDataFrame(rows, schema), "key").orderBy("row_key").collect()
    assert [tuple(row)[2:] for row in found] == [(1, 2, 3, 4, 1), (1, 2, 3, 4, 1), (5, 6, 7, 8, 0)]
    assert found[0].text == found[1].text != text and found[0].text.endswith("word " * 100_000)
    assert replace_personal_data(spark.createDataFrame([], schema), "key").collect() == []


def test_hexadecimal_secrets_are_replaced_in_either_case(spark):
    # A token made up for the test.
    token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"
    rows = [(1, f"{token} {token.upper()} {token[:16].upper()}{token[16:]}", "")]
    found = replace_personal_data(spark.createDataFrame(rows, ROWS), "key").first()
    lower, upper, mixed = found.text.split(" ")
    assert found.n_entities == 3 and lower != token and len(lower) == 32
    assert lower == lower.lower() == upper.lower() == mixed.lower() and upper == lower.upper()


def test_surrogates_are_distinct_where_few_exist(spark):
    # Made-up telephone numbers of one format, each of which needs a number of its own.
    entities = spark.range(500).select(
        F.format_string("+1 20 %04d 00", "id").alias("entity"), F.lit("phone").alias("kind"), F.lit(None).cast("string").alias("gender"))
    found = assign_surrogates(entities, "key").collect()
    assert len({row.replacement for row in found}) == 500
    assert not {row.replacement for row in found} & {row.entity for row in found}


class _Letters(remembered.RememberedWords):
    """Encodes a word as its characters' codes, longer words first."""

    asked = 0

    def _encode_new(self, words):
        if "?" in words:
            raise ValueError("no ids for ?")
        self.asked += len(words)
        words = sorted(words, key=len, reverse=True)
        return words, np.array([ord(c) for word in words for c in word], dtype=np.int64), np.array([len(word) for word in words])


def test_words_keep_their_ids_through_clearings_and_failures(monkeypatch):
    monkeypatch.setattr(remembered, "CACHED_WORDS", 12)
    letters = _Letters()
    for k in range(30):
        texts = [["a", f"word{k}", "", "a"], [], ["long" * 20, "bc"]]
        if k == 20:
            with pytest.raises(ValueError):
                letters.encode_words([["new", "?"]])
        ids, ends = letters.encode_words(texts)
        joined = ["".join(text) for text in texts]
        assert "".join(map(chr, ids)) == "".join(joined)
        assert ends.tolist() == np.cumsum([len(text) for text in joined]).tolist()
    # Common words are asked for again only after the failure; long ones are never kept.
    assert letters.asked == 30 + 30 + 2 * 2
