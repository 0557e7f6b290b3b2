"""Encode text into SentencePiece ids, and decode it, by matching all pieces at once in a suffix array.

The distinct words of a batch are laid end to end and their suffixes sorted.
Binary search then finds, for every piece of the vocabulary, the range of
suffixes that start with it, which are all its occurrences. Each occurrence is an
edge between two positions; sorted by where they end, the edges are relaxed from
left to right.

The vocabulary is one of byte-pair merges, so an edge isn't judged by a sum of
scores but by whether merging would leave its piece and the one before it side by
side. A sequence of pieces is what merging makes exactly if each neighbouring pair
is stable, and only one edge into a position continues the text before it so.
Characters without a piece become byte pieces.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.remembered import RememberedWords

SPACE = "▁"
_WORD = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
_MEMO = 1 << 20
_NONE = -1


class PieceTable:
    """What coding needs of a model: pieces, merge order, and which two pieces each was merged from.

    Built once on Spark's driver; the tasks receive it with their code.
    """

    def __init__(self, model_path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        size = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        self.texts = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = np.array([i for i in range(size) if model.is_byte(i)])
        if len(self.byte_ids) != 256 or any(SPACE in text.lstrip(SPACE) for text in self.texts):
            raise ValueError("the model needs a piece for every byte, and spaces only at the start of pieces")
        if model.normalize(" a  ﬁ") != f"{SPACE}{SPACE}a {SPACE}ﬁ":
            raise ValueError("the model must leave characters as they are and mark the start of a text with a space")
        self.ids = {text: i for i, text in enumerate(self.texts) if not special[i]}
        self.scores = [model.get_score(i) for i in range(size)]
        # A piece's place in the order of merges; single characters come before all.
        order = np.unique([-s for s in self.scores], return_inverse=True)[1]
        self.rank = np.where([len(text) == 1 for text in self.texts], _NONE, order).astype(np.int64)
        self.left = np.full(size, _NONE, dtype=np.int64)
        self.right = np.full(size, _NONE, dtype=np.int64)
        pairs = []
        self.matched = np.zeros(size, dtype=bool)
        for text, i in self.ids.items():
            for cut in range(1, len(text)):
                a, b = self.ids.get(text[:cut]), self.ids.get(text[cut:])
                if a is not None and b is not None:
                    pairs.append((a * size + b, i))
            merged, last = self.merge(text)
            if len(merged) == 1:
                self.matched[i] = SPACE * 2 not in text
                self.left[i], self.right[i] = last
        pairs.sort()
        self.pair_keys, self.pair_ids = np.array(pairs, dtype=np.int64).reshape(-1, 2).T.copy()

    def merge(self, text: str) -> tuple[list[int | str], tuple[int, int]]:
        """Merge neighbours, best score first and leftmost among equals: the pieces, and the last pair merged.

        Characters without a piece stay as they are.
        """
        parts: list = [self.ids.get(c, c) for c in text]
        names = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        heap: list[tuple[float, int, str]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < len(parts):
                joined = names[at] + names[after[at]]
                if joined in self.ids:
                    heapq.heappush(heap, (-self.scores[self.ids[joined]], at, joined))

        for at in range(len(parts) - 1):
            offer(at)
        last = (_NONE, _NONE)
        while heap:
            _, at, joined = heapq.heappop(heap)
            if parts[at] is None or after[at] >= len(parts) or names[at] + names[after[at]] != joined:
                continue
            gone = after[at]
            last = (parts[at], parts[gone])
            parts[at], names[at], parts[gone], after[at] = self.ids[joined], joined, None, after[gone]
            if after[at] < len(parts):
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [part for part in parts if part is not None], last

    def stable(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the pieces ``a`` and ``b`` side by side.

        Goes back in time from the finished pair: whenever two parts met at the
        border, no piece of both may come before the merge that ended their meeting.
        """
        size = len(self.texts)
        good = np.ones(len(a), dtype=bool)
        rows = np.flatnonzero((a >= 0) & (b >= 0))
        x, y = a[rows], b[rows]
        limit = np.full(len(rows), np.iinfo(np.int64).max)
        while len(rows):
            key = x * size + y
            place = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            joined = (self.pair_keys[place] == key) & (self.rank[self.pair_ids[place]] < limit)
            good[rows[joined]] = False
            rank_x, rank_y = self.rank[x], self.rank[y]
            go_on = ~joined & ((rank_x >= 0) | (rank_y >= 0))
            undo_left = rank_x > rank_y
            # Among equal merges the leftmost comes first, so a tie at the border beats one on its right.
            limit = np.where(undo_left, rank_x, rank_y + 1)[go_on]
            x, y = np.where(undo_left, self.right[x], x)[go_on], np.where(undo_left, y, self.left[y])[go_on]
            rows = rows[go_on]
        return good


class PieceEncoder(RememberedWords):
    """Encodes texts with a ``PieceTable``."""

    def __init__(self, table: PieceTable) -> None:
        super().__init__()
        self._table = table
        matched = np.flatnonzero(table.matched)
        self._piece_ids = matched[np.argsort([-len(table.texts[i]) for i in matched], kind="stable")]
        texts = [table.texts[i] for i in self._piece_ids]
        self._lengths = np.array([len(t) for t in texts])
        self._letters = np.zeros((len(texts), self._lengths.max()), dtype=np.int32)
        for row, text in enumerate(texts):
            self._letters[row, : len(text)] = [ord(c) for c in text]
        self._memo_keys = np.full(_MEMO, _NONE, dtype=np.int64)
        self._memo = np.zeros(_MEMO, dtype=bool)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's ids end; NULL is an empty text, which has none."""
        return self.encode_words([_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts])

    def _encode_new(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        # Pieces of several spaces share one score, so their order shows only in merging itself.
        spaced = [word for word in words if SPACE * 2 in word]
        plain = [word for word in words if SPACE * 2 not in word]
        found, sizes = self._relax(plain) if plain else (np.empty(0, np.int64), np.empty(0, np.int64))
        more = [self._with_bytes(self._table.merge(word)[0]) for word in spaced]
        return [*plain, *spaced], np.concatenate([found, *more]), np.append(sizes, [len(m) for m in more]).astype(np.int64)

    def _with_bytes(self, parts: list[int | str]) -> np.ndarray:
        return np.concatenate([
            [part] if isinstance(part, int) else self._table.byte_ids[list(part.encode("utf-8", "replace"))] for part in parts
        ]).astype(np.int64)

    def _relax(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order and the number of each."""
        text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.int32)
        lengths = np.array([len(word) for word in words])
        starts = np.cumsum(lengths + 1) - lengths - 1
        begin = np.repeat(starts, lengths + 1)  # of each position's word
        froms, pieces = self._occurrences(text)
        ends = froms + self._lengths[pieces]
        pieces = self._piece_ids[pieces]
        # A character that is no piece is an edge of its own, which never merges.
        known = np.zeros(len(text), dtype=bool)
        known[froms[ends == froms + 1]] = True
        known[starts + lengths] = True
        others = np.flatnonzero(~known)
        froms, ends = np.concatenate((froms, others)), np.concatenate((ends, others + 1))
        pieces = np.concatenate((pieces, np.full(len(others), _NONE - 1)))
        depth = ends - begin[froms]
        order = np.argsort(depth.astype(np.uint16) if depth.max() < 1 << 16 else depth, kind="stable")
        froms, ends, pieces, depth = froms[order], ends[order], pieces[order], depth[order]
        first = begin[froms] == froms
        last = np.full(len(text) + 1, _NONE, dtype=np.int64)
        came = np.zeros(len(text) + 1, dtype=np.int64)
        cuts = np.flatnonzero(np.diff(depth, prepend=0, append=-1))
        for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            # All words advance together: the edges that end at the same distance from their starts.
            begun, piece = froms[low:high], pieces[low:high]
            fits = first[low:high] | self._stable(last[begun], piece)
            last[ends[low:high][fits]] = piece[fits]
            came[ends[low:high][fits]] = begun[fits]
        return self._trace(text, last, came, starts, lengths)

    def _trace(self, text, last, came, starts, lengths) -> tuple[np.ndarray, np.ndarray]:
        """Follow the chosen edges back from the end of every word."""
        ends = np.zeros(len(text) + 1, dtype=bool)
        at, begun = starts + lengths, starts
        while len(at):
            ends[at] = True
            at = came[at]
            going = at > begun
            at, begun = at[going], begun[going]
        chosen = np.flatnonzero(ends)
        ids = last[chosen]
        unknown = ids < 0
        word = np.searchsorted(starts, chosen, side="left") - 1
        if not unknown.any():
            return ids, np.bincount(word, minlength=len(starts))
        spelled = [chr(c).encode("utf-8", "replace") for c in text[chosen[unknown] - 1]]
        repeats = np.ones(len(ids), dtype=np.int64)
        repeats[unknown] = [len(s) for s in spelled]
        ids, unknown, word = np.repeat(ids, repeats), np.repeat(unknown, repeats), np.repeat(word, repeats)
        ids[unknown] = self._table.byte_ids[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
        return ids, np.bincount(word, minlength=len(starts))

    def _stable(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``PieceTable.stable`` for pieces, true beside an unknown character; recent answers are remembered."""
        good = (a < 0) | (b < 0)
        rows = np.flatnonzero(~good)
        key = a[rows] * len(self._table.texts) + b[rows]
        slot = (key * 0x9E3779B1 >> 12) & (_MEMO - 1)
        missing = np.flatnonzero(self._memo_keys[slot] != key)
        answers = self._memo[slot]
        if len(missing):
            answers[missing] = self._table.stable(a[rows[missing]], b[rows[missing]])
            # Keys that fall in one slot are written in turn; key and answer come from the same row.
            unique, row = np.unique(slot[missing], return_index=True)
            self._memo_keys[unique], self._memo[unique] = key[missing[row]], answers[missing[row]]
        good[rows] = answers
        # No piece ends where ``a`` is unset: such an edge continues nothing.
        return good & (a != _NONE)

    def _occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece (as a row of the piece list) of every occurrence of every piece."""
        suffixes = _suffix_array(text, self._letters.shape[1])
        padded = np.append(text, np.zeros(self._letters.shape[1], dtype=np.int32))
        low = np.zeros(len(self._lengths), dtype=np.int64)
        high = np.full(len(self._lengths), len(suffixes))
        for k in range(self._letters.shape[1]):
            # Longer pieces come first in the list.
            count = int(np.searchsorted(-self._lengths, -k, side="left"))
            live = np.flatnonzero(low[:count] < high[:count])
            letter = self._letters[live, k]
            low[live], high[live] = (
                _bisect(padded, suffixes, k, low[live], high[live], letter),
                _bisect(padded, suffixes, k, low[live], high[live], letter + 1))
        counts = high - low
        pieces = np.repeat(np.arange(len(counts)), counts)
        places = np.arange(len(pieces)) - np.repeat(np.cumsum(counts) - counts - low, counts)
        return suffixes[places], pieces


def _suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the ``depth`` characters or more that follow.

    As many characters as fit are packed in one number; then the compared length is doubled.
    """
    present = np.bincount(text) > 0
    letters = (np.cumsum(present) - 1)[text]
    bits = int(present.sum()).bit_length()
    length = min(63 // bits, depth)
    padded = np.append(letters, np.zeros(length, dtype=np.int64))
    key = letters
    for k in range(1, length):
        key = (key << bits) | padded[k: k + len(text)]
    while length < depth:
        rank = np.unique(key, return_inverse=True)[1] + 1
        following = np.append(rank[length:], np.full(min(length, len(rank)), 0))
        key = (rank << 32) | following
        length *= 2
    return np.argsort(key)


def _bisect(text, suffixes, k, low, high, letter) -> np.ndarray:
    """For each range of suffixes, the first whose character ``k`` isn't below ``letter``."""
    low, high = low.copy(), high.copy()
    while True:
        open_ranges = low < high
        if not open_ranges.any():
            return low
        middle = (low + high) >> 1
        below = open_ranges & (text[suffixes[np.minimum(middle, len(suffixes) - 1)] + k] < letter)
        low = np.where(below, middle + 1, low)
        high = np.where(open_ranges & ~below, middle, high)


class PieceDecoder:
    """Turns ids back into text."""

    def __init__(self, table: PieceTable) -> None:
        self._bytes = [text.replace(SPACE, " ").encode() for text in table.texts]
        for value, i in enumerate(table.byte_ids.tolist()):
            self._bytes[i] = bytes([value])
        hidden = set(range(len(table.texts))) - set(table.ids.values()) - set(table.byte_ids.tolist())
        for i in hidden:
            self._bytes[i] = b""

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that marks its start; ids of control pieces leave nothing."""
        data = b"".join(map(self._bytes.__getitem__, ids))
        return data[data[:1] == b" ":].decode("utf-8", "replace")


_encoders: dict[int, PieceEncoder] = {}


def encode_pieces(documents: DataFrame, table: PieceTable) -> DataFrame:
    """``doc_id, ids`` for every row of ``documents (doc_id, text, ...)``, from its whole text.

    NULL and empty texts have no ids. Repeated rows are encoded each, and a NULL
    ``doc_id`` is passed on. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.setdefault(hash(tuple(table.scores)) ^ hash(tuple(table.texts)), None) or PieceEncoder(table)
        _encoders[hash(tuple(table.scores)) ^ hash(tuple(table.texts))] = encoder
        for batch in batches:
            for start in range(0, batch.num_rows, 800):
                part = batch.slice(start, 800)
                ids, ends = encoder.encode(part.column("text").to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.record_batch([part.column("doc_id"), lists], names=["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, table: PieceTable) -> DataFrame:
    """``doc_id, ids, text`` for every row of ``encoded (doc_id, ids, ...)``; NULL ids are an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = PieceDecoder(table)
        for batch in batches:
            for start in range(0, batch.num_rows, 800):
                part = batch.slice(start, 800)
                texts = [decoder.decode(ids or []) for ids in part.column("ids").to_pylist()]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", F.col("ids").cast("array<int>")).mapInArrow(decode, "doc_id long, ids array<int>, text string")
