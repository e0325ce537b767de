"""Seeded synthetic regression rows, for trying estimators at any size."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def synthetic_regression(spark: SparkSession, n_rows: int, weights: list[float], intercept: float = 0.0,
                         seed: int = 9, partitions: int = 4, noise: float = 0.0,
                         as_vector: bool = True) -> DataFrame:
    """``(features, label)`` rows with uniform features and a linear label.

    Feature ``i`` is ``rand(seed + i)``; the label is
    ``intercept + sum weights[i] * x_i`` plus ``noise * randn(seed - 1)``.
    Values depend on ``partitions``, as Spark's ``rand`` does, so fix both
    to repeat a table.
    """
    base = spark.range(0, n_rows, 1, partitions)
    xs = [F.rand(seed + i) for i in range(len(weights))]
    feats = base.select(*[x.alias(f"x{i}") for i, x in enumerate(xs)], F.randn(seed - 1).alias("e"))
    label = F.lit(float(intercept))
    for i, w in enumerate(weights):
        label = label + F.lit(float(w)) * F.col(f"x{i}")
    label = label + F.lit(float(noise)) * F.col("e")
    arr = F.array(*[F.col(f"x{i}") for i in range(len(weights))])
    return feats.select((array_to_vector(arr) if as_vector else arr).alias("features"), label.alias("label"))
