"""Text quality by positive-unlabelled learning.

Trusted good texts are known, bad ones are not: the model sees good texts and
a mixture of unlabelled web text.  With the share of good texts in that
mixture (the class prior), the risk on bad texts can be written as the risk of
calling the mixture bad less what its good part adds.  That difference is kept
from going below zero, where it would only reward overfitting.

The model is additive: each text becomes a few shape measures, each measure is
cut into bins at its quantiles, and every bin has a weight.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum._shipping import ship_with_tasks
from stratum.llm.labels import fit_logistic, fold, labelled_sample, sigmoid
from stratum.llm.shared import Shared
from stratum.session import read_table

ship_with_tasks(__name__)

MEASURES = 12


def measure(text: str | None) -> list[float]:
    """Shape of a text, free of language and vocabulary; an empty text is all zeros."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * MEASURES
    packed = text.encode("utf-8", "replace")
    n, w = len(text), len(words)
    histogram = np.bincount(np.frombuffer(packed, "u1"), minlength=256)
    letters = int(histogram[65:91].sum() + histogram[97:123].sum() + histogram[128:].sum())
    signs = len(packed) - letters - int(histogram[48:58].sum() + histogram[[9, 10, 13, 32, 44, 46]].sum())
    lines = [line for line in text.split("\n") if line.strip()]
    common = Counter(words).most_common(1)[0][1]
    return [
        float(np.log1p(w)), n / w, letters / len(packed), signs / len(packed),
        float(histogram[65:91].sum()) / len(packed), float(histogram[48:58].sum()) / len(packed),
        float(histogram[44] + histogram[46]) / w, len(set(words)) / w ** 0.9, common / w,
        len(set(lines)) / len(lines), n / len(lines) / 100, len(zlib.compress(packed, 1)) / len(packed),
    ]


def _measure_column(texts: pa.Array) -> np.ndarray:
    return np.array([measure(t) for t in texts.to_pylist()], "f8").reshape(-1, MEASURES)


@dataclass
class QualityModel:
    """Quantile cuts of each measure and a weight for each bin."""

    cuts: np.ndarray
    weights: np.ndarray
    offset: float
    scale: tuple[float, float] = (1.0, 0.0)

    def bins(self, measures: np.ndarray) -> np.ndarray:
        """One column per measure: the position of its bin among all weights."""
        width = self.cuts.shape[1] + 1
        return np.stack([np.searchsorted(cut, measures[:, i], "right") + i * width for i, cut in enumerate(self.cuts)], axis=1)

    def margin(self, measures: np.ndarray) -> np.ndarray:
        return self.weights[self.bins(measures)].sum(axis=1) + self.offset

    def score(self, measures: np.ndarray) -> np.ndarray:
        return sigmoid(self.scale[0] * self.margin(measures) + self.scale[1])


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                            cuts: int = 24, steps: int = 600, rate: float = 0.05, penalty: float = 1e-4) -> QualityModel:
    """Minimise the non-negative risk with the logistic loss by Adam steps on the whole sample.

    ``prior`` is the share of good texts among the unlabelled.  Without rows
    on either side every text scores the prior.
    """
    model = QualityModel(np.zeros((MEASURES, cuts)), np.zeros(MEASURES * (cuts + 1)), float(np.log(prior / (1 - prior))))
    if not len(positive) or not len(unlabelled):
        return model
    model.cuts = np.quantile(unlabelled, np.linspace(0, 1, cuts + 2)[1:-1], axis=0).T.copy()
    size, good, mixed = len(model.weights), model.bins(positive), model.bins(unlabelled)
    parameters = np.r_[model.weights, model.offset]
    mean, square = np.zeros(size + 1), np.zeros(size + 1)

    def pull(bins: np.ndarray, slope: np.ndarray) -> np.ndarray:
        """Mean gradient for the parameters from each row's slope."""
        total = np.bincount(bins.ravel(), np.repeat(slope, bins.shape[1]), size)
        return np.r_[total, slope.sum()] / len(bins)

    for step in range(1, steps + 1):
        p = sigmoid(parameters[:-1][good].sum(axis=1) + parameters[-1])
        u = sigmoid(parameters[:-1][mixed].sum(axis=1) + parameters[-1])
        as_bad = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
        bad = pull(mixed, u) - prior * pull(good, p)
        gradient = (prior * pull(good, p - 1) + bad if as_bad >= 0 else -bad) + penalty * np.r_[parameters[:-1], 0]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        parameters -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    model.weights, model.offset = parameters[:-1], float(parameters[-1])
    return model


def measured(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Measures and labels of a bounded sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"m": pa.array(list(_measure_column(batch.column("text"))), pa.list_(pa.float64())),
                                   "label": batch.column("label")})

    rows = sample.mapInArrow(run, "m array<double>, label int").collect()
    return np.array([r.m for r in rows], "f8").reshape(-1, MEASURES), np.array([r.label for r in rows], "i8")


def score_quality(docs: DataFrame, key: str, text: str, model: QualityModel) -> DataFrame:
    """``key`` and ``score`` (likelihood of a good text) of every row, null and empty texts included."""
    shared = Shared(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"id": batch.column("id"), "score": pa.array(shared.value.score(_measure_column(batch.column("text"))))})

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", key)


#: Labelled rows the model is fitted on, at most.
TRAINING_ROWS = 30_000
#: Scores from here on count as good.
GOOD = 0.3


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all documents; fold 0 of 5 never takes part in learning.

    Half of the sampled rows serve as unlabelled text, with their labels put
    aside.  The good rows of the other half are the trusted ones; that half
    also gives the estimate of the prior and, once the model stands, the scale
    that turns its margins into probabilities.
    """
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    measures, good = measured(labelled_sample(docs, labels, "doc_id", "text", "quality", 5, 0, TRAINING_ROWS))
    trusted = np.arange(len(good)) % 2 == 0
    prior = float(np.clip((good[trusted].sum() + 1) / (trusted.sum() + 2), 0.01, 0.99))
    model = fit_positive_unlabelled(measures[trusted & (good == 1)], measures[~trusted], prior)
    if trusted.any():
        model.scale = fit_logistic(model.margin(measures[trusted]), good[trusted].astype("f8"))
    return score_quality(docs, "doc_id", "text", model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
