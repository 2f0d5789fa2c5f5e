"""Small pieces for fitting classifiers in NumPy on a bounded sample of labelled documents."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[list[str], np.ndarray]:
    """Texts and labels of at most ``most`` labelled documents, chosen by a hash of their ids."""
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "label").limit(most))
    rows = (docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
            .select("text", "label").toPandas())
    return rows["text"].fillna("").tolist(), rows["label"].to_numpy(np.float64)


def minimize(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 300, rate: float = 0.05) -> np.ndarray:
    """Adam with a step size that falls to zero."""
    x, mean, square = start.astype(np.float64), np.zeros(len(start)), np.zeros(len(start))
    for t in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x = x - rate * (1 - (t - 1) / steps) * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-9)
    return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def calibrate(margin: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Slope and offset that turn margins into probabilities of label 1."""
    if len(label) == 0:
        return np.array([1.0, 0.0])
    return minimize(lambda w: np.array([((e := sigmoid(w[0] * margin + w[1]) - label) * margin).mean() + 1e-4 * w[0], e.mean()]),
                    np.array([1.0, 0.0]), 400)
