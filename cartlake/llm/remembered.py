"""Ids of distinct words, remembered between batches and laid end to end for whole texts."""

from __future__ import annotations

from collections import defaultdict
from itertools import chain, count, islice

import numpy as np

#: Encoded words a task remembers, and the longest it remembers, which bounds its memory.
CACHED_WORDS = 450_000
CACHED_LENGTH = 48


class RememberedWords:
    """Encodes texts given as lists of words; subclasses say how new words are encoded."""

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self._number([])
        self._ids = np.empty(0, dtype=np.uint32)
        self._starts = np.zeros(1, dtype=np.int64)
        self._sizes = np.zeros(1, dtype=np.int64)
        self._uses = np.zeros(1, dtype=np.int32)  # batches that held the word, since the last clearing

    def _number(self, words: list[str]) -> None:
        """Give ``words`` the numbers from 1; looking up a word not met before gives it the next one."""
        self._slots = defaultdict(count(len(words) + 1).__next__, zip(["", *words], range(len(words) + 1), strict=True))

    def _forget_rare(self) -> None:
        """Keep only words that several batches held; nothing if those are too many as well."""
        kept = [(word, slot) for word, slot in self._slots.items() if slot and self._uses[slot] > 1]
        ids, starts, sizes = self._ids, self._starts, self._sizes
        self._forget()
        if not kept or len(kept) > CACHED_WORDS // 2:
            return
        slots = np.array([0, *(slot for _, slot in kept)])
        self._number([word for word, _ in kept])
        self._sizes = sizes[slots]
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._ids = ids[np.arange(int(self._sizes.sum())) + np.repeat(starts[slots] - self._starts, self._sizes)]
        self._uses = np.zeros(len(slots), dtype=np.int32)

    def _encode_new(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The words in an order of choice, all their ids, and how many each has."""
        raise NotImplementedError

    def encode_words(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's ids end."""
        if len(self._slots) > CACHED_WORDS:
            self._forget_rare()
        known = len(self._slots)
        counts = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        slots = np.fromiter(map(self._slots.__getitem__, chain.from_iterable(texts)), dtype=np.int64, count=int(counts.sum()))
        new = list(islice(reversed(self._slots), len(self._slots) - known))
        if new:
            try:
                self._remember(*self._encode_new(new))
            except BaseException:
                self._forget()  # the new words have numbers but no ids
                raise
        self._uses[slots] += 1  # once a batch, however often a word occurs in it
        sizes = self._sizes[slots]
        ends = np.cumsum(sizes)
        # Position within the remembered ids of every id of every word.
        places = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(self._starts[slots] - ends + sizes, sizes)
        for word in new:
            if len(word) > CACHED_LENGTH:
                del self._slots[word]
        return self._ids[places], np.concatenate(([0], ends))[np.cumsum(counts)]

    def _remember(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        slots = np.fromiter(map(self._slots.__getitem__, words), dtype=np.int64, count=len(words)) - len(self._sizes)
        starts, ordered = np.empty_like(slots), np.empty_like(slots)
        starts[slots], ordered[slots] = len(self._ids) + np.cumsum(sizes) - sizes, sizes
        self._starts = np.concatenate((self._starts, starts))
        self._sizes = np.concatenate((self._sizes, ordered))
        self._ids = np.concatenate((self._ids, ids.astype(np.uint32)))
        self._uses = np.append(self._uses, np.zeros(len(words), dtype=np.int32))
