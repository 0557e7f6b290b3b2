"""Bounded samples of labelled documents and a small logistic regression, for models fitted on the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longer texts aren't taken into training samples, which bounds a sample's size; they are scored like all others.
SAMPLE_TEXT_CHARS = 30_000


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> list[tuple[str, int]]:
    """``(text, label)`` of up to ``per_class`` documents of either label, in an order that ids alone decide.

    ``labels`` holds only the rows that may be learnt from. Only the chosen ids
    are broadcast, two times ``per_class`` at most.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null")
    order = F.xxhash64("doc_id")
    chosen = known.where("label = 1").orderBy(order, "doc_id").limit(per_class).unionByName(
        known.where("label = 0").orderBy(order, "doc_id").limit(per_class))
    texts = documents.select("doc_id", F.col("text").cast("string")).where(
        F.length("text").between(1, SAMPLE_TEXT_CHARS))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").collect()
    return [(row.text, row.label) for row in sorted(rows, key=lambda row: (row.doc_id * 2654435761 % (1 << 32), row.text))]


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id as text leaves ``fold`` when divided by ``folds``; false without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton's method; classes weigh as they occur."""
    inputs = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(inputs.shape[1])
    ridge = np.full(inputs.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (labels - chance) - ridge * weights
        curve = (inputs * (chance * (1 - chance) + 1e-9)[:, None]).T @ inputs + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def predict_logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
