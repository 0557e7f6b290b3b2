"""Stretches of a text in which the same words come again and again, at any distance.

A run is a longest stretch of words that repeats with a smallest period: words
that far apart are equal. Texts are solved in overlapping tiles, and periods in
octaves. In an octave from b to 2b, every 2b-th word of a tile is a boundary,
and at least one lies so deep in each run that the run's next period still
follows. There the common prefixes and suffixes of the text with itself
(Z-functions to both sides) give the run's extent for all periods of the octave
at once, up to the next boundaries. These fragments are shuffled by document
and period and stitched where they overlap by a period or more.

A text of up to ``tile`` words is one tile for all octaves. A longer one is
dealt out to many tasks, in tiles that grow with the octave.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.streams import shuffle_partitions, stored
from cartlake.llm.words import pieces

#: A run has at least this many periods and words.
PERIODS, LEAST_WORDS = 4, 6
#: Words of a tile; longer texts are cut into several.
TILE_WORDS = 1 << 16
#: Shorter periods are compared word by word, without boundaries.
_FIRST_OCTAVE = 16
#: Equal words at a boundary that show a repeat: half the shortest period, as one side has at least half of it.
_SEED = _FIRST_OCTAVE // 2

_FRAGMENTS = "array<struct<period: long, first: long, end: long>>"
_FRAGMENT = pa.list_(pa.struct([("period", pa.int64()), ("first", pa.int64()), ("end", pa.int64())]))


def _common_prefixes(values: list[int]) -> list[int]:
    """For each position, how many values from there on equal those from the start on (the Z-function)."""
    size = len(values)
    found = [size] * min(size, 1) + [0] * (size - 1)
    left = right = 0
    for at in range(1, size):
        if at < right and found[at - left] < right - at:
            found[at] = found[at - left]
            continue
        equal = max(0, right - at)
        while at + equal < size and values[equal] == values[at + equal]:
            equal += 1
        found[at] = equal
        if equal:
            left, right = at, at + equal
    return found


def _factors(number: int) -> list[int]:
    """The distinct prime factors."""
    found, factor = [], 2
    while factor * factor <= number:
        if number % factor == 0:
            found.append(factor)
            while number % factor == 0:
                number //= factor
        factor += 1
    return found + [number] * (number > 1)


def _short_periods(words: np.ndarray, periods: range) -> Iterator[tuple[int, int, int]]:
    """``period, first, end`` of all runs of these periods."""
    for period in periods:
        equal = np.flatnonzero(words[period:] == words[:-period])
        if not len(equal):
            continue
        cuts = np.flatnonzero(np.diff(equal) != 1)
        firsts, lasts = equal[np.append(0, cuts + 1)], equal[np.append(cuts, len(equal) - 1)]
        long = lasts + 1 + period - firsts >= max(PERIODS * period, LEAST_WORDS)
        for first, last in zip(firsts[long].tolist(), lasts[long].tolist(), strict=True):
            block = words[first: first + period]
            if not any((block[period // f:] == block[: -(period // f)]).all() for f in _factors(period)):
                yield period, first, last + 1 + period


def _at_boundary(words: np.ndarray, boundary: int, octave: int) -> Iterator[tuple[int, int, int]]:
    """``period, first, end`` of the octave's fragments around a boundary, up to the next boundary's own reach."""
    low, high = max(0, boundary - 2 * octave), min(len(words), boundary + 4 * octave)
    top = min(high, boundary + 2 * octave)
    after = _common_prefixes(words[boundary:high].tolist())
    before = words[low:boundary][::-1].tolist()
    # No word is None, so common suffixes end at the boundary's side of it.
    suffixes = _common_prefixes([*before, None, *words[low:top][::-1].tolist()])[len(before) + 1:]
    for period in range(octave, top - boundary):
        back, ahead = suffixes[top - boundary - period], after[period]
        if back + ahead < period:
            continue
        first, end = boundary - back, boundary + period + ahead
        whole = (first > low or low == 0) and (end < high or high == len(words))
        if whole and end - first < PERIODS * period:
            continue
        if not any(after[period // f] >= period - period // f for f in _factors(period)):
            yield period, first, end


def tile_fragments(words: np.ndarray, shortest: int, longest: int, ends: np.ndarray | None = None) -> list[tuple[int, int, int]]:
    """``period, first, end`` of repeating stretches in numbered words, for periods from ``shortest`` to ``longest``.

    A run that the tile holds whole is covered by its fragments. Neighbouring
    ones overlap by a period or more. ``ends`` has where each text ends if the
    tile holds several; a number that occurs once must close each.
    """
    found = list(_short_periods(words, range(shortest, min(longest + 1, _FIRST_OCTAVE, len(words)))))
    ends = np.array([len(words)]) if ends is None else ends
    seeds = np.zeros(len(words) + _SEED, dtype=np.uint64)
    for k in range(_SEED):
        part = words[k:].astype(np.uint64)
        seeds[_SEED: _SEED + len(part)] += part * np.uint64(0x9E3779B97F4A7C15) ** np.uint64(2 * k + 1)
    octave = max(shortest, _FIRST_OCTAVE)
    while octave <= longest:
        step = 2 * octave
        flagged: set[int] = set()
        for shift in (0, _SEED):  # equal words before, then after a boundary
            rows = -(-(len(seeds) - shift) // step)
            table = np.zeros(rows * step, dtype=np.uint64)
            table[: len(seeds) - shift] = seeds[shift:]
            table = table.reshape(rows, step)
            hits = np.flatnonzero((table[:, octave:] == table[:, :1]).any(axis=1))
            if len(hits):
                # A period reaches at most to the end of the boundary's own text.
                room = ends[np.minimum(np.searchsorted(ends, hits * step, side="right"), len(ends) - 1)] - hits * step
                nearest = octave + (table[hits, octave:] == table[hits, :1]).argmax(axis=1)
                flagged.update((hits[nearest < room] * step).tolist())
        for boundary in sorted(flagged):
            found.extend(_at_boundary(words, boundary, octave))
        octave = step
    return found


def _numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word, equal for equal words, with one that occurs once after each text; where texts end."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    ends = np.cumsum([len(text) + 1 for text in texts])
    words = np.empty(int(ends[-1]), dtype=np.int64)
    for text, end in zip(texts, ends.tolist(), strict=True):
        words[end - 1 - len(text): end - 1] = np.fromiter(map(numbers.__getitem__, text), np.int64, len(text))
        words[end - 1] = -end
    return words, ends - 1


def _solve_texts(tile: int):
    """Each text with its words joined by spaces, and its fragments; NULL fragments if it has more words than a tile."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 33
        for batch in batches:
            for start, texts in pieces(batch.column("text").to_pylist()):
                split = [text.split() for text in texts]
                words, ends = _numbered([text if len(text) <= tile else [] for text in split])
                found: list[list | None] = [[] if len(text) <= tile else None for text in split]
                longest = max((len(text) for text in split if len(text) <= tile), default=0) // PERIODS
                for period, first, end in tile_fragments(words, 1, longest, ends):
                    text = int(np.searchsorted(ends, first, side="right"))
                    offset = int(ends[text - 1]) + 1 if text else 0
                    found[text].append((period, first - offset, end - offset))
                yield pa.record_batch(
                    [pa.array(range(key, key + len(split)), pa.int64()), batch.column("doc_id").slice(start, len(split)),
                     pa.array([b" ".join(text) for text in split], pa.binary()).cast(pa.string()),
                     pa.array([-1 if fragments is None else len(fragments) for fragments in found], pa.int32()),
                     pa.array(found, _FRAGMENT)],
                    names=["key", "doc_id", "text", "n_fragments", "fragments"])
                key += len(split)

    return solve


def _cut(tile: int):
    """Tiles of long texts: for each octave, or all that fit the smallest tile, stretches that overlap by half."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(*batch.columns, strict=True):
                words = _numbered([text.as_py().encode().split()])[0][:-1].astype("<i8")
                size, shortest, longest = tile, 1, tile // 8 - 1
                while shortest <= len(words) // PERIODS:
                    for first in range(0, max(1, len(words) - size // 2), size // 2):
                        yield pa.record_batch(
                            [[key.as_py()], [first], [shortest], [longest], [words[first: first + size].tobytes()]],
                            names=["key", "first", "shortest", "longest", "words"])
                    size, shortest, longest = 2 * size, longest + 1, 2 * longest + 1

    return cut


def _solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, first, shortest, longest, words in zip(*batch.columns, strict=True):
            offset = first.as_py()
            found = tile_fragments(np.frombuffer(words.as_py(), dtype="<i8"), shortest.as_py(), longest.as_py())
            moved = [(period, start + offset, end + offset) for period, start, end in found]
            yield pa.record_batch([[key.as_py()], pa.array([moved], _FRAGMENT)], names=["key", "fragments"])


def _stitched(fragments: DataFrame) -> DataFrame:
    """``key, runs`` from ``key, period, first, end``: overlapping fragments of a period joined, short ones left out."""
    by_start = Window.partitionBy("key", "period").orderBy("first", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("first") > reached - F.col("period"), F.lit(True))
    numbered = fragments.select("*", new.cast("int").alias("new")).select("*", F.sum("new").over(by_start).alias("run"))
    runs = numbered.groupBy("key", "period", "run").agg(F.min("first").alias("start"), F.max("end").alias("end"))
    length = F.col("end") - F.col("start")
    # Sorted by start, then period, as the fields stand in that order.
    ordered = F.sort_array(F.collect_list(F.struct("start", "period", length.alias("length"))))
    return runs.where(length >= F.greatest(PERIODS * F.col("period"), F.lit(LEAST_WORDS))).groupBy("key").agg(ordered.alias("runs"))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words that a run repeats."""
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
            words = text.split(" ")
            keep = np.ones(len(words), dtype=bool)
            for run in runs or []:
                keep[run["start"] + run["period"]: run["start"] + run["length"]] = False
            texts.append(" ".join([words[k] for k in np.flatnonzero(keep).tolist()]))
        yield pa.record_batch([batch.column("doc_id"), batch.column("runs"), pa.array(texts, pa.string())],
                              names=["doc_id", "runs", "text"])


def collapse_runs(documents: DataFrame, tile: int = TILE_WORDS) -> DataFrame:
    """``doc_id, runs, text`` for every row of ``documents (doc_id, text, ...)``.

    Words are what white space (tab to carriage return, space) separates, as
    they stand. ``runs`` has ``start`` (number of its first word, from 0),
    ``period`` and ``length`` in words of every run, by start, then period; it is
    empty where there is none. ``text`` has the words that remain when each run
    keeps its first period only, joined by single spaces. NULL is an empty text.
    Repeated rows are solved each; a NULL ``doc_id`` is passed on. Other columns
    are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    solved = stored(rows.mapInArrow(
        _solve_texts(tile), f"key long, doc_id long, text string, n_fragments int, fragments {_FRAGMENTS}"), "periodic-runs")
    tiles = solved.where("n_fragments = -1").select("key", "text").mapInArrow(
        _cut(tile), "key long, first long, shortest long, longest long, words binary")
    dealt = tiles.repartition(shuffle_partitions(spark), "key", "first", "shortest").mapInArrow(
        _solve_tiles, f"key long, fragments {_FRAGMENTS}")
    fragments = solved.where("n_fragments > 0").select("key", "fragments").unionByName(dealt)
    runs = _stitched(fragments.select("key", F.inline("fragments")))
    kind = "array<struct<start: long, period: long, length: long>>"
    repeating = solved.where("n_fragments <> 0").select("key", "doc_id", "text").join(runs, "key", "left").select(
        "doc_id", F.coalesce("runs", F.array().cast(kind)).alias("runs"), "text")
    collapsed = repeating.mapInArrow(_collapse, f"doc_id long, runs {kind}, text string")
    return solved.where("n_fragments = 0").select("doc_id", F.array().cast(kind).alias("runs"), "text").unionByName(collapsed)


def run_digests(collapsed: DataFrame) -> DataFrame:
    """One line per document for comparing two passes over a corpus: its longest run, and digests of runs and text.

    Of equally long runs the one that starts first counts, then the one of
    smaller period; ``exponent_milli`` is how often it repeats, in thousandths.
    Without a run the four are NULL. ``runs_sha256`` covers ``start,length,period``
    and a line feed for each run.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run.length.alias("length"), -run.start, -run.period)))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run.start, run.length, run.period))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return collapsed.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                            F.sha2(text, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("longest.col2")).alias("start"), "longest.length", (-F.col("longest.col3")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.col3")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
