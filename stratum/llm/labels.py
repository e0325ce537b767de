"""Labelled rows to learn from, and the folds kept out of learning."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum._shipping import ship_with_tasks

ship_with_tasks(__name__)


def fold(key: Column | str, folds: int) -> Column:
    """Fold of a row: crc32 of its key as text, modulo the number of folds (null keys: fold 0)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(folds)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str,
                    folds: int, held_out: int, most: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``most`` labelled rows outside the held-out fold.

    Rows are taken by a hash of their key, so the sample is the same on every
    run.  Only keys are sorted; texts are joined afterwards.
    """
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1) & (fold(key, folds) != held_out))
        .groupBy(F.col(key).alias("_key")).agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("_key"), "_key").limit(most)
    )
    return docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(chosen, "_key").select("text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> tuple[float, float]:
    """Slope and offset that turn one number into the probability of label 1.

    Newton steps; the small penalty keeps the slope finite where the labels part cleanly.
    """
    design, weights = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = sigmoid(design @ weights)
        curve = (design * (p * (1 - p))[:, None]).T @ design + penalty * np.eye(2)
        weights -= np.linalg.solve(curve, design.T @ (p - y) + penalty * weights)
    return float(weights[0]), float(weights[1])
