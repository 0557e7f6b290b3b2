"""Toxicity by compression distance: which dictionary makes a text's windows shorter?

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
Each window of a text, a word with the spaces around it, is compressed with
both; the bytes that the toxic dictionary saves over the ordinary one are the
window's margin. A text is judged by how many of its windows reach each margin,
and a logistic regression calibrated on texts that the dictionaries haven't
seen turns these counts into a probability.

Labels mark whole documents, of which most words are harmless. The toxic
dictionary is therefore trained on the pieces of toxic documents that ordinary
ones rarely hold. A window repeats its word a few times, as the compressor
leaves very short inputs as they are; the repeats cost the same either way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.training import fit_logistic, labelled_sample, predict_logistic

#: Documents of either label that training may see, half for the dictionaries and half for calibration.
SAMPLE_PER_CLASS = 2400
PIECE = 6
MARGINS = np.arange(1, 9)
CACHED_WORDS = 700_000
_REPEATS = 4
_SHORTEST_SAMPLE = 8  # training passes over shorter ones
_LEVEL = 19  # the quicker levels miss short matches with a dictionary


def _words(text: str | None) -> list[str]:
    return text.lower().split() if text else []


def _pieces(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text's distinct words as bytes, spaces between; the piece that starts at each byte, and its length.

    Pieces are runs of ``PIECE`` bytes within a word and its spaces, and shorter
    words whole with both spaces. Where none starts, the piece is 0.
    """
    joined = " " + " ".join(dict.fromkeys(_words(text))) + " "
    data = np.frombuffer(joined.encode("utf-8", "replace"), dtype=np.uint8)
    padded = np.append(data, np.zeros(PIECE, dtype=np.uint8))
    runs, sizes = np.zeros(len(data), dtype=np.uint64), np.zeros(len(data), dtype=np.int64)
    ended = np.zeros(len(data), dtype=bool)
    for k in range(PIECE):
        value = padded[k: k + len(data)]
        runs = np.where(ended, runs, (runs << np.uint64(8)) | value)
        sizes += ~ended
        if k:
            ended |= value == 0x20
    runs[((sizes < PIECE) & (data != 0x20)) | (np.arange(len(data)) + sizes > len(data))] = 0
    return data, runs, sizes


def _document_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate([np.unique(_pieces(text)[1]) for text in texts]), return_counts=True)


def _marked_parts(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """For each toxic text, its parts made of pieces that toxic texts hold far more often than ordinary ones."""
    runs, held = _document_counts(toxic)
    others, other_counts = _document_counts(ordinary)
    place = np.minimum(np.searchsorted(others, runs), len(others) - 1)
    elsewhere = np.where(others[place] == runs, other_counts[place], 0)
    often = (held >= max(3, 0.008 * len(toxic))) & (
        held / len(toxic) > 8 * (elsewhere + 0.5) / len(ordinary))
    marked = runs[often & (runs > 0)]
    parts = []
    for text in toxic:
        data, own, sizes = _pieces(text)
        hits = np.flatnonzero(np.isin(own, marked))
        covered = np.zeros(len(data) + 2, dtype=np.int64)
        np.add.at(covered, hits + 1, 1)
        np.add.at(covered, hits + 1 + sizes[hits], -1)
        edges = np.flatnonzero(np.diff(np.cumsum(covered) > 0))
        whole = data.tobytes()
        part = b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2], strict=False))
        if part:
            parts.append(part * -(-_SHORTEST_SAMPLE // len(part)))
    return parts


@dataclass
class ToxicityModel:
    """Two dictionaries and the calibration; it is small and travels to the tasks with their code."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(MARGINS) + 2))

    def scorer(self) -> ToxicityScorer:
        return ToxicityScorer(self)


class ToxicityScorer:
    """Scores texts; remembers the margins of words it has compressed."""

    def __init__(self, model: ToxicityModel) -> None:
        self._weights = model.weights
        self._compressors = [
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(data),
                compression_params=zstandard.ZstdCompressionParameters(
                    compression_level=_LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False))
            for data in (model.toxic_dictionary, model.ordinary_dictionary)
        ]
        self._margins: dict[str, int] = {}

    def _margin(self, word: str) -> int:
        window = (f" {word}" * _REPEATS + " ").encode("utf-8", "replace")
        toxic, ordinary = (len(compressor.compress(window)) for compressor in self._compressors)
        return min(max(ordinary - toxic, 0), int(MARGINS[-1]))

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per text: for each margin, how many distinct windows reach it (logarithm), and the number of all."""
        found = np.zeros((len(texts), len(MARGINS) + 1))
        for row, text in enumerate(texts):
            words = set(_words(text))
            for word in words.difference(self._margins):
                self._margins[word] = self._margin(word)
            reached = np.bincount([self._margins[word] for word in words], minlength=len(MARGINS) + 1)
            found[row, :-1] = np.log1p(reached[::-1].cumsum()[::-1][1:])
            found[row, -1] = np.log1p(len(words))
            if len(self._margins) > CACHED_WORDS:
                self._margins.clear()
        return found

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return predict_logistic(self.features(texts), self._weights)


def fit_toxicity(
    sample: list[tuple[str, int]], share: float | None = None, toxic_size: int = 2048, ordinary_size: int = 16384
) -> ToxicityModel:
    """Train on ``(text, label)`` pairs: half for the dictionaries, half for calibration.

    ``share`` is how much of all text is toxic, where the sample doesn't show it.
    With fewer than ten texts of either label, every text gets that share as its score.
    """
    toxic = [text for text, label in sample if label]
    ordinary = [text for text, label in sample if not label]
    if share is None:
        share = len(toxic) / max(1, len(sample))
    odds = np.log(max(share, 1e-6) / max(1 - share, 1e-6))
    if min(len(toxic), len(ordinary)) < 10:
        model = ToxicityModel(_dictionary(toxic_size, []), _dictionary(ordinary_size, []))
        model.weights[-1] = odds
        return model
    parts = _marked_parts(toxic[::2], ordinary[::2])
    model = ToxicityModel(_dictionary(toxic_size, parts), _dictionary(ordinary_size, [
        " ".join(dict.fromkeys(_words(text))).encode("utf-8", "replace") for text in ordinary[::2]]))
    features = model.scorer().features(toxic[1::2] + ordinary[1::2])
    labels = np.repeat([1, 0], [len(toxic[1::2]), len(ordinary[1::2])])
    model.weights = fit_logistic(features, labels)
    model.weights[-1] += odds - np.log(labels.mean() / (1 - labels.mean()))
    return model


def _dictionary(size: int, samples: list[bytes]) -> bytes:
    """A trained dictionary; few samples are repeated, as training refuses less than it needs."""
    samples = [s for s in samples if len(s) >= _SHORTEST_SAMPLE] or [b"        "]
    repeats = 1 + max(64, 12 * size // 8) // max(1, sum(map(len, samples)))
    return zstandard.train_dictionary(size, samples * max(repeats, 1 + 16 // len(samples)), k=16, d=6).as_bytes()


_scorers: dict[bytes, ToxicityScorer] = {}


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``documents (doc_id, text, ...)``, from its whole text alone.

    NULL and empty texts get the score of a text without windows. Repeated rows
    are scored each; a NULL ``doc_id`` is passed on. Other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorers.setdefault(model.toxic_dictionary + model.ordinary_dictionary, model.scorer())
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield pa.record_batch([part.column("doc_id"), pa.array(scorer.scores(part.column("text").to_pylist()))],
                                      names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double")


def train_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the ``toxic`` column of ``labels``, whose rows are those that may be learnt from."""
    share = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    return fit_toxicity(labelled_sample(documents, labels, "toxic", SAMPLE_PER_CLASS), share or 0.0)
