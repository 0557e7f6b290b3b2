"""Vectorised word and shingle hashing for batches of texts.

A word is a longest run of bytes other than space and the control characters
tab to carriage return, with A-Z read as a-z. A shingle is ``width``
consecutive words; a text with fewer words has its whole word sequence as one
shingle, and a text without words has none. Hashes are 64 bits wide and the
same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Texts are hashed in pieces of about this many bytes, so memory follows neither batch nor table size.
PIECE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUES[ord("A"): ord("Z") + 1] = _BYTE_VALUES[ord("a"): ord("z") + 1]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


class WordHasher:
    """Hashes the words of texts; keeps the power tables between calls."""

    def __init__(self) -> None:
        self._up = _powers(_BASE, PIECE_BYTES)
        self._down = _powers(_BASE_INVERSE, PIECE_BYTES)

    def words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word in order, and for each text the index of its first word (one more at the end)."""
        joined = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
        if len(joined) > len(self._up):
            self._up, self._down = _powers(_BASE, 2 * len(joined)), _powers(_BASE_INVERSE, 2 * len(joined))
        space = _IS_SPACE[joined]
        edges = np.flatnonzero(np.diff(space, prepend=True))
        starts, ends = edges[0::2], edges[1::2]
        sums = np.zeros(len(joined) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[joined] * self._up[: len(joined)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))
        text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
        return hashes, np.searchsorted(starts, text_starts)

    def shingles(self, texts: list[bytes], width: int) -> list[np.ndarray]:
        """The sorted distinct shingle hashes of each text."""
        hashes, first = self.words(texts)
        rolled = np.zeros(max(0, len(hashes) - width + 1), dtype=np.uint64)
        for k in range(width):
            rolled += hashes[k: k + len(rolled)] * np.uint64(2 * k + 3) ** np.uint64(9)
        rolled = mix(rolled)
        found = []
        for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if end - start >= width:
                found.append(distinct(rolled[start: end - width + 1]))
            elif end > start:
                factors = np.arange(3, 3 + 2 * (end - start), 2, dtype=np.uint64) ** np.uint64(9)
                found.append(mix(np.sum(hashes[start:end] * factors, keepdims=True) + np.uint64(end - start)))
            else:
                found.append(np.empty(0, dtype=np.uint64))
        return found


def pieces(texts: Iterable[str | None], size: int = PIECE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """UTF-8 texts in lists of about ``size`` bytes, each with the position of its first text; NULL is empty."""
    held: list[bytes] = []
    start = weight = 0
    for position, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if text else b""
        if held and weight + len(data) > size:
            yield start, held
            held, start, weight = [], position, 0
        held.append(data)
        weight += len(data)
    if held:
        yield start, held
