"""Text quality by a small convolutional network over bytes.

A text is cut into overlapping chunks that cover all of it. Every byte has a
learnt vector, and learnt filters slide over the bytes of a chunk; each filter's
strongest answer in a chunk is kept. Their means and maxima over all chunks
enter one logistic unit. Network and training are plain numpy: training runs on
a bounded sample on Spark's driver, scoring in the tasks.

Learnt values are rounded so coarsely that every sum over a text is exact. So
equal texts get equal scores, whichever texts stand beside them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.training import labelled_sample

#: Documents of either label that training may see.
SAMPLE_PER_CLASS = 1500
CHUNK = 256
WIDTH = 6
#: Chunks overlap by this many bytes, so that every run of ``WIDTH`` bytes lies whole in some chunk.
OVERLAP = 16
#: In each of its passes, training learns from this many chunks of a text, drawn anew; scores use all chunks.
TRAIN_CHUNKS = 10
_VECTOR, _FILTERS = 6, 24
_BATCH, _EPOCHS, _RATE = 48, 8, 0.01
#: Vectors and filters are whole multiples of one part in ``_GRAIN``, up to ``_LARGEST``: a filter's
#: answer is then a multiple of one part in its square that fits the 24 bits of a float's fraction.
_GRAIN, _LARGEST = 64, 10


def _chunks(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all chunks, one per row and padded with zeros, and each text's first row; no text is without a chunk."""
    rows, firsts = [], [0]
    for text in texts:
        data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
        step = CHUNK - OVERLAP
        count = max(1, -(-(len(data) - OVERLAP) // step))
        padded = np.zeros(step * count + OVERLAP, dtype=np.uint8)
        padded[: len(data)] = data
        rows.append(np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step])
        firsts.append(firsts[-1] + count)
    return np.concatenate(rows), np.array(firsts)


@dataclass
class ByteNetwork:
    """The learnt parameters; ``prior_shift`` moves the last unit to the labels' natural shares."""

    vectors: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    last: np.ndarray
    prior_shift: float = 0.0

    def _answers(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest answer in each chunk and where it is."""
        spans = np.lib.stride_tricks.sliding_window_view(self.vectors[chunks], WIDTH, axis=1)
        flat = spans.transpose(0, 1, 3, 2).reshape(-1, WIDTH * _VECTOR)
        answers = (flat @ self.filters).reshape(len(chunks), -1, _FILTERS)
        where = answers.argmax(axis=1)
        return np.take_along_axis(answers, where[:, None], axis=1)[:, 0] + self.offsets, where

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for each text, from all its chunks."""
        chunks, firsts = _chunks(texts)
        strongest = np.concatenate([np.maximum(self._answers(chunks[k: k + 128])[0], 0) for k in range(0, len(chunks), 128)])
        strongest = strongest.astype(np.float64)
        means = np.add.reduceat(strongest, firsts[:-1]) / np.diff(firsts)[:, None]
        pooled = np.hstack([means, np.maximum.reduceat(strongest, firsts[:-1])])
        # Summed row by row: a matrix product may round rows differently by their place.
        return _chance((pooled * self.last[:-1]).sum(axis=1) + self.last[-1] + self.prior_shift)

    def rounded(self) -> ByteNetwork:
        """The same network with values so coarse that answers and their sums are exact."""
        vectors, filters = (np.clip(np.round(values * _GRAIN) / _GRAIN, -_LARGEST, _LARGEST) for values in (self.vectors, self.filters))
        return ByteNetwork(vectors, filters, np.round(self.offsets * _GRAIN**2) / np.float32(_GRAIN**2), self.last, self.prior_shift)


def _chance(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def fit_quality(sample: list[tuple[str, int]], share: float | None = None, seed: int = 7) -> ByteNetwork:
    """Train on ``(text, label)`` pairs; ``share`` is the natural share of label 1, else the sample's.

    Where one label is missing, every text gets that share as its score.
    """
    random = np.random.default_rng(seed)
    network = ByteNetwork(
        random.normal(0, 0.5, (256, _VECTOR)).astype(np.float32),
        random.normal(0, 0.25, (WIDTH * _VECTOR, _FILTERS)).astype(np.float32),
        np.zeros(_FILTERS, dtype=np.float32), np.zeros(2 * _FILTERS + 1, dtype=np.float32),
    )
    labels = np.array([label for _, label in sample], dtype=np.float32)
    own = float(labels.mean()) if len(labels) else 0.5
    odds = [np.log(max(p, 1e-6) / max(1 - p, 1e-6)) for p in (own if share is None else share, own)]
    if own in (0.0, 1.0) or not len(labels):
        network.prior_shift = float(odds[0])
        return network
    network.prior_shift = float(odds[0] - odds[1])
    network.last[:-1] = random.normal(0, 0.1, 2 * _FILTERS)
    chunks, firsts = _chunks([text for text, _ in sample])
    parameters = [network.vectors, network.filters, network.offsets, network.last]
    first = [np.zeros_like(p) for p in parameters]
    second = [np.zeros_like(p) for p in parameters]
    step, total = 0, _EPOCHS * -(-len(sample) // _BATCH)
    for _ in range(_EPOCHS):
        for batch in np.array_split(random.permutation(len(sample)), -(-len(sample) // _BATCH)):
            rows = [random.permutation(np.arange(firsts[i], firsts[i + 1]))[:TRAIN_CHUNKS] for i in batch]
            slopes = _slopes(network, chunks[np.concatenate(rows)], np.array([len(r) for r in rows]), labels[batch])
            step += 1
            rate = _RATE * (1 - step / (total + 1))
            for value, slope, mean, square in zip(parameters, slopes, first, second, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return network.rounded()


def _slopes(network: ByteNetwork, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log loss for vectors, filters, offsets and the last unit."""
    raw, where = network._answers(chunks)
    strongest = np.maximum(raw, 0)
    starts = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(counts)), counts)
    largest = np.maximum.reduceat(strongest, starts)
    pooled = np.hstack([np.add.reduceat(strongest, starts) / counts[:, None], largest])
    error = (_chance(pooled @ network.last[:-1] + network.last[-1]) - labels) / len(labels)
    last = np.append(error @ pooled, error.sum()) + 1e-4 * network.last
    back = error[text, None] * (network.last[:_FILTERS] / counts[text, None]
                                + network.last[_FILTERS:-1] * (strongest == largest[text]))
    back = (back * (raw > 0)).astype(np.float32)
    # Only the strongest place of each filter in each chunk passes the error on.
    places = where[:, :, None] + np.arange(WIDTH)
    seen = chunks[np.arange(len(chunks))[:, None, None], places]
    spans = network.vectors[seen].reshape(len(chunks), _FILTERS, -1)
    filters = np.einsum("nfk,nf->kf", spans, back)
    passed = (back[:, :, None] * network.filters.T).reshape(-1, _VECTOR)
    vectors = np.stack([np.bincount(seen.ravel(), passed[:, v], 256) for v in range(_VECTOR)], axis=1)
    return [vectors.astype(np.float32), filters, back.sum(axis=0), last.astype(np.float32)]


def score_quality(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id, score`` for every row of ``documents (doc_id, text, ...)``, from its whole text alone.

    NULL and empty texts are scored as a chunk of padding. Repeated rows are
    scored each; a NULL ``doc_id`` is passed on. Other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(network.scores(part.column("text").to_pylist()).astype(np.float64))],
                    names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double")


def train_quality(documents: DataFrame, labels: DataFrame) -> ByteNetwork:
    """A network from the ``quality`` column of ``labels``, whose rows are those that may be learnt from."""
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    return fit_quality(labelled_sample(documents, labels, "quality", SAMPLE_PER_CLASS), share)
