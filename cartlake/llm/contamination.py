"""Find test items of a benchmark inside training documents with BM25 and block-max WAND.

The test items form an inverted index; every passage of every document is a
query. A term's weight in an item is its BM25 weight divided by the item's own
total, so a passage with all words of an item scores 1 for it. A passage is
looked up only if the largest weights of its words, over all items, can reach the
threshold, where frequent words together count no more than they do in any item.
Then only those blocks of items are looked into whose largest weights can reach
it, and only their postings are added up. No item above the threshold is missed.

An item that is retrieved counts only if its question and its answer, in their
order of words, both lie in the passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.words import WordHasher, distinct, mix, pieces

#: Test items are indexed this many at a time, which bounds what a task holds.
INDEX_ITEMS = 20_000
BLOCK_ITEMS = 8
#: Passages are looked up together while passages times items stay below this.
_CELLS = 1 << 21
_K1, _B = 1.2, 0.75
_RUN = 3
_LAST_SENTENCE = re.compile(r"(?<=[.!?:\n])\s+(?=\S[^.!?]*[.!?]?\s*$)")

_FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


#: Punctuation parts words like white space, so that marks stuck to a passage don't hide it.
_PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 0x20 for c in range(256))


def split_item(text: str) -> tuple[str, str]:
    """An item's question and answer: its last sentence is the answer; a single sentence is halved."""
    parts = _LAST_SENTENCE.split(text.strip(), maxsplit=1)
    if len(parts) == 2:
        return parts[0], parts[1]
    words = text.split()
    return " ".join(words[: len(words) // 2]), " ".join(words[len(words) // 2:])


def _runs(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of three words, by where they start; of the whole if there are fewer."""
    if len(words) < _RUN:
        return mix((words * np.arange(3, 3 + 2 * len(words), 2, dtype=np.uint64)).sum(keepdims=True)) if len(words) else words
    return mix(words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(5) + words[2:] * np.uint64(7))


class ItemIndex:
    """An inverted index of items whose longest has ``half`` words at most.

    Passages are two neighbouring stretches of ``half`` words, so every item lies
    whole in one of them, wherever a document holds it.
    """

    def __init__(self, items: list[tuple[int, np.ndarray, int]], half: int) -> None:
        items = sorted(items, key=lambda item: (len(item[1]), item[0]))
        self.half = half
        self.ids = np.array([item_id for item_id, _, _ in items])
        self.runs = [_runs(words) for _, words, _ in items]
        self.answer_starts = [min(max(1, question), len(runs) - 1) if len(runs) > 1 else 0
                              for (_, _, question), runs in zip(items, self.runs, strict=True)]
        lengths = np.array([len(words) for _, words, _ in items])
        owner = np.repeat(np.arange(len(items)), lengths)
        self.terms, term = np.unique(np.concatenate([words for _, words, _ in items]), return_inverse=True)
        posting, times = np.unique(term * len(items) + owner, return_counts=True)
        term, self.items = posting // len(items), posting % len(items)
        self.starts = np.searchsorted(term, np.arange(len(self.terms) + 1))
        held = np.diff(self.starts)
        rarity = np.log1p((len(items) - held + 0.5) / (held + 0.5))
        weight = rarity[term] * times * (_K1 + 1) / (times + _K1 * (1 - _B + _B * lengths[self.items] / lengths.mean()))
        self.weights = weight / np.bincount(self.items, weight, len(items))[self.items]
        blocks = -(-len(items) // BLOCK_ITEMS)
        cells, cell = np.unique(term * blocks + self.items // BLOCK_ITEMS, return_inverse=True)
        self.block_most = np.zeros(len(cells))
        np.maximum.at(self.block_most, cell, self.weights)
        self.block_of = cells % blocks
        self.block_starts = np.searchsorted(cells // blocks, np.arange(len(self.terms) + 1))
        self.blocks = blocks
        self.most = np.maximum.reduceat(self.weights, self.starts[:-1])
        self.frequent = held > max(2, len(items) // 20)
        self.frequent_most = np.bincount(self.items, self.weights * self.frequent[term], len(items)).max()

    def search(self, words: np.ndarray, firsts: np.ndarray, threshold: float) -> Iterator[tuple[int, int, float, np.ndarray]]:
        """``(text, item, score, the passage's words)`` for every passage and item at or above the threshold."""
        place = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        hits = np.flatnonzero(self.terms[place] == words)
        if not len(hits):
            return
        text = np.searchsorted(firsts, hits, side="right") - 1
        stretches = np.cumsum(np.concatenate(([0], np.diff(firsts) // self.half + 2)))  # one stays empty between texts
        stretch = stretches[text] + (hits - firsts[text]) // self.half
        pairs = distinct(stretch * len(self.terms) + place[hits])
        stretch, term = pairs // len(self.terms), pairs % len(self.terms)
        often = self.frequent[term]
        frequent, rare = (np.bincount(stretch, self.most[term] * part, int(stretches[-1]) + 1) for part in (often, ~often))
        bound = np.minimum(frequent[:-1] + frequent[1:], self.frequent_most) + rare[:-1] + rare[1:]
        cuts = np.searchsorted(stretch, np.arange(len(frequent) + 2))
        open_windows = np.flatnonzero((bound >= threshold - 1e-9) & (frequent[:-1] + rare[:-1] > 0))
        if not len(open_windows):
            return
        for some in np.array_split(open_windows, -(-len(open_windows) * len(self.ids) // _CELLS)):
            sizes = cuts[some + 2] - cuts[some]
            pairs = np.arange(int(sizes.sum())) + np.repeat(cuts[some] - np.cumsum(sizes) + sizes, sizes)
            # A passage's two stretches may both hold a term; it counts once.
            held = distinct(np.repeat(np.arange(len(some)), sizes) * len(self.terms) + term[pairs])
            rows, items, scores = self._retrieve(held // len(self.terms), held % len(self.terms), len(some), threshold)
            for k, item, score in zip(some[rows].tolist(), items.tolist(), scores.tolist(), strict=True):
                owner = int(np.searchsorted(stretches, k, side="right")) - 1
                start = firsts[owner] + (k - stretches[owner]) * self.half
                yield owner, item, score, words[start: min(start + 2 * self.half, firsts[owner + 1])]

    def _retrieve(
        self, row: np.ndarray, terms: np.ndarray, count: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(row, item, score)`` arrays of what reaches the threshold, for ``count`` rows of terms."""
        cells, owner = _ranges(self.block_starts, terms, row)
        bound = np.bincount(owner * self.blocks + self.block_of[cells], self.block_most[cells], count * self.blocks)
        alive = bound >= threshold - 1e-9
        looked_up = alive.reshape(count, self.blocks).any(axis=1)[row]
        postings, owner = _ranges(self.starts, terms[looked_up], row[looked_up])
        fits = alive[owner * self.blocks + self.items[postings] // BLOCK_ITEMS]
        postings, owner = postings[fits], owner[fits]
        scores = np.bincount(owner * len(self.ids) + self.items[postings], self.weights[postings])
        found = np.flatnonzero(scores >= threshold - 1e-9)
        return found // len(self.ids), found % len(self.ids), scores[found]

    def overlaps(self, item: int, passage: np.ndarray) -> tuple[float, float]:
        """Shares of the item's question and answer, as runs of three words, that the passage holds."""
        inside = np.isin(self.runs[item], _runs(passage))
        cut = self.answer_starts[item]
        return float(inside[:cut].mean()) if cut else float(inside.mean()), float(inside[cut:].mean())


def _ranges(starts: np.ndarray, chosen: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions from ``starts[i]`` to ``starts[i + 1]`` for the chosen ``i``, and the row each belongs to."""
    sizes = starts[chosen + 1] - starts[chosen]
    return np.arange(int(sizes.sum())) + np.repeat(starts[chosen] - np.cumsum(sizes) + sizes, sizes), np.repeat(row, sizes)


def build_indexes(items: list[tuple[int, str]]) -> list[ItemIndex]:
    """One index for each power of two that items' lengths reach; items without words are left out."""
    hasher = WordHasher()
    classes: dict[int, list] = {}
    for item_id, text in items:
        question, answer = (part.lower().encode("utf-8", "replace").translate(_PLAIN) for part in split_item(text))
        words, firsts = hasher.words([question, answer])
        if len(words):
            classes.setdefault(max(16, 1 << (len(words) - 1).bit_length()), []).append((item_id, words, int(firsts[1])))
    return [ItemIndex(own, half) for half, own in sorted(classes.items())]


def _scan(indexes: list[ItemIndex], threshold: float, overlap: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            doc_ids, best = batch.column("doc_id").to_pylist(), {}
            lowered = (text.as_py().lower() if text.is_valid else None for text in batch.column("text"))
            for start, texts in pieces(lowered):
                words, firsts = hasher.words([text.translate(_PLAIN) for text in texts])
                for index in indexes:
                    for text, item, score, passage in index.search(words, firsts, threshold):
                        question, answer = index.overlaps(item, passage)
                        if min(question, answer) >= overlap:
                            key = (start + text, int(index.ids[item]))
                            best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (min(score, 1.0), question, answer))
            yield pa.record_batch(
                [pa.array([doc_ids[row] for row, _ in best], pa.int64()), pa.array([item for _, item in best], pa.int64()),
                 *(pa.array([found[k] for found in best.values()], pa.float64()) for k in range(3))],
                names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return scan


def contaminated_documents(
    documents: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.6
) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap`` for every item found in a document.

    ``documents (doc_id, text, ...)`` are searched whole for ``items (item_id,
    text, ...)``. NULL and empty texts on either side match nothing. Rows that
    repeat a document give a row each; items that repeat a text are each found;
    an item without id is found under a NULL id of -1. Other columns are ignored.

    Items are indexed in sets of bounded size, and the documents are read once for each set.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = items.where(F.length(F.trim("text")) > 0).select(
        F.coalesce(F.col("item_id").cast("long"), F.lit(-1)).alias("item_id"), F.col("text").cast("string"))
    found, held = [], []
    for item in known.toLocalIterator():
        held.append((item.item_id, item.text))
        if len(held) == INDEX_ITEMS:
            found.append(rows.mapInArrow(_scan(build_indexes(held), threshold, overlap), _FOUND))
            held = []
    if held or not found:
        found.append(rows.mapInArrow(_scan(build_indexes(held), threshold, overlap), _FOUND))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
