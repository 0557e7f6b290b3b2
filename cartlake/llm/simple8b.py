"""Simple-8b coding of whole numbers in 64-bit words.

The top four bits of a word select how many numbers share its other sixty bits,
from sixty numbers of one bit to one number of sixty. The last selector is an
escape: the next word then holds one number of up to 64 bits as it is. Packing
and unpacking work on whole arrays.
"""

from __future__ import annotations

import numpy as np

#: Numbers per word for selectors 0 to 13; each takes 60 // count bits.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
ESCAPE = 15


def pack(values: np.ndarray) -> np.ndarray:
    """The words that hold ``values``; the last may have room left, which is zero."""
    values = values.astype(np.uint64)
    size = len(values)
    if not size:
        return np.empty(0, dtype=np.uint64)
    # need: the first selector, counted from the narrowest, whose numbers are wide enough for each value.
    need = np.zeros(size + COUNTS[0], dtype=np.uint8)
    for count in COUNTS:
        need[:size] += values >= np.uint64(1 << (60 // count))
    selector = np.full(size, ESCAPE, dtype=np.uint8)
    widest = need[:size].copy()  # over the next ``covered`` values
    covered = 1
    for code in range(len(COUNTS) - 1, -1, -1):
        while covered < COUNTS[code]:
            np.maximum(widest, need[covered: covered + size], out=widest)
            covered += 1
        np.copyto(selector, np.uint8(code), where=widest <= code)
    steps = np.array([*COUNTS, 1, 1])[selector].tolist()
    heads, at = [], 0
    while at < size:
        heads.append(at)
        at += steps[at]
    heads = np.array(heads)
    chosen = selector[heads]
    slots = np.arange(len(heads)) + np.cumsum(chosen == ESCAPE) - (chosen == ESCAPE)
    words = np.zeros(len(heads) + int((chosen == ESCAPE).sum()), dtype=np.uint64)
    words[slots] = chosen.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate((values, np.zeros(60, dtype=np.uint64)))
    for code, count in enumerate(COUNTS):
        own = chosen == code
        if own.any():
            for k in range(count):
                words[slots[own]] |= padded[heads[own] + k] << np.uint64(k * (60 // count))
    words[slots[chosen == ESCAPE] + 1] = values[heads[chosen == ESCAPE]]
    return words


def unpack(words: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` numbers held by ``words``."""
    selector = (words >> np.uint64(60)).astype(np.uint8)
    verbatim = np.zeros(len(words), dtype=bool)
    for at in np.flatnonzero(selector == ESCAPE).tolist():  # a verbatim word may look like an escape itself
        if not verbatim[at]:
            verbatim[at + 1] = True
    counts = np.array([*COUNTS, 0, 0])[selector]
    counts[verbatim] = 1
    starts = np.cumsum(counts) - counts
    values = np.zeros(int(counts.sum()), dtype=np.uint64)
    for code, count in enumerate(COUNTS):
        own = np.flatnonzero((selector == code) & ~verbatim)
        mask = np.uint64((1 << (60 // count)) - 1)
        for k in range(count if len(own) else 0):
            values[starts[own] + k] = (words[own] >> np.uint64(k * (60 // count))) & mask
    values[starts[verbatim]] = words[verbatim]
    return values[:size]
