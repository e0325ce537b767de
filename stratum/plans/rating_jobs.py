"""Predicting guests' star ratings from what they write.

One job learns from older reviews and stores a vocabulary and a model below a
folder; another scores newer reviews with what is stored there.  New reviews
change neither, so the two jobs can run at different times.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.text import clean_text
from stratum.ml.estimator import GDRegression, GDRegressionModel
from stratum.operators import text as T
from stratum.plans.regression_jobs import descent_sql
from stratum.plans.text_jobs import MATRIX_SIZE
from stratum.session import materialize, new_work_path, read_table

NEW_SINCE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _with_features(reviews: DataFrame, terms: list[str]) -> DataFrame:
    """``(review_id, rating, features)`` of distinct reviews: per term 1 if the review has it, else 0.

    Texts are reduced to their features before copies of a review are dropped,
    so no text is shuffled.
    """
    found = F.array_intersect(F.split(clean_text(F.coalesce("review", F.lit(""))), " "), F.lit(terms))
    has = F.array(*[F.array_contains("_found", t).cast("double") for t in terms])
    return reviews.select("review_id", "rating", found.alias("_found")).dropDuplicates(["review_id"]).select(
        "review_id", "rating", has.alias("features"))


def learn_ratings(reviews: DataFrame, folder: str, n_terms: int = MATRIX_SIZE, iters: int = 1000, rate: float = 0.1) -> None:
    """Fit ratings to the terms found in most ``reviews``; store vocabulary and model below ``folder``."""
    vocab = T.vocabulary(T.text_frequencies(T.clean_documents(reviews, "review_id", "review"), "review"), n_terms)
    vocab.write.parquet(f"{folder}/vocabulary")
    rated = materialize(_with_features(reviews.where("rating is not null"), stored_terms(reviews.sparkSession, folder)))
    model = GDRegression(labelCol="rating", iters=iters, learningRate=rate).fit(rated)
    model.write().save(f"{folder}/model")


def stored_terms(spark: SparkSession, folder: str) -> list[str]:
    """The stored vocabulary, most frequent term first (bounded by its size)."""
    return [r["term"] for r in spark.read.parquet(f"{folder}/vocabulary").orderBy("rank").collect()]


def predict_ratings(reviews: DataFrame, folder: str) -> DataFrame:
    """``(review_id, rating, prediction)`` of every distinct review, from the stored vocabulary and model."""
    model = GDRegressionModel.load(f"{folder}/model")
    rows = _with_features(reviews, stored_terms(reviews.sparkSession, folder))
    return model.transform(rows).select("review_id", "rating", "prediction")


def review_rating_prediction(spark: SparkSession, tables_dir: str, since: datetime = NEW_SINCE, folder: str | None = None) -> DataFrame:
    """Learn from the reviews written before ``since``, predict the ratings of all others."""
    folder = folder or new_work_path(spark, "rating-model")
    reviews = read_table(spark, tables_dir, "reviews")
    learn_ratings(reviews.where(F.col("posted_at") < F.lit(since)), folder)
    return predict_ratings(reviews.where(F.col("posted_at") >= F.lit(since)), folder)


# Reference SQL (DuckDB): every descent step scans all older rated reviews.

_REVIEW_FEATURES = """
WITH docs AS (
    SELECT review_id, any_value(rating) AS rating, any_value(posted_at) < TIMESTAMPTZ '2024-01-01 00:00:00+00' AS old,
           string_split(regexp_replace(lower(coalesce(any_value(review), '')), '[^0-9a-zA-Z ]+', '', 'g'), ' ') AS terms
    FROM reviews GROUP BY review_id
), counts AS (
    SELECT term, count(*) AS n FROM (SELECT DISTINCT review_id, unnest(terms) AS term FROM docs WHERE old)
    WHERE term <> '' GROUP BY term ORDER BY n DESC, term LIMIT 20
), vocab AS (
    SELECT list(term ORDER BY n DESC, term) AS vocab FROM counts
)
SELECT review_id, rating, old, list_transform(vocab, lambda t: CAST(list_contains(terms, t) AS DOUBLE)) AS v FROM docs, vocab
"""

REVIEW_RATING_PREDICTION_SQL = descent_sql(
    f"SELECT v, CAST(rating AS DOUBLE) AS y FROM ({_REVIEW_FEATURES}) WHERE old AND rating IS NOT NULL", 20, 1001, 1.0, f"""
SELECT r.review_id, r.rating, list_dot_product(list_prepend(CAST(1.0 AS DOUBLE), r.v), s.w) AS prediction
FROM ({_REVIEW_FEATURES}) r, steps s WHERE s.k = 1001 AND NOT r.old
""", "0.1")
