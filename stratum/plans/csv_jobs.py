"""Jobs over CSV: ragged price lines, typed listing exports, CSV round trips
and the whole cross-validation job that writes its predictions as CSV."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.text import clean_text
from stratum.operators import moments as M
from stratum.operators import text as X
from stratum.plans.regression_jobs import STUDENT_KEY, cv_ensemble, student_features, student_rows
from stratum.plans.text_jobs import MATRIX_SIZE, term_named_matrix
from stratum.session import new_work_path, read_table, shared_dir
from stratum.sources import csv as C
from stratum.sources import exports
from stratum.sources import lines as L
from stratum.sources.tables import write_version

# The columns of a listing export, in file order, with their declared types.
LISTING_EXPORT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("host_id", T.LongType()),
    T.StructField("host_name", T.StringType()),
    T.StructField("neighbourhood_group", T.StringType()),
    T.StructField("neighbourhood", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("room_type", T.StringType()),
    T.StructField("price", T.LongType()),
    T.StructField("minimum_nights", T.LongType()),
    T.StructField("number_of_reviews", T.LongType()),
    T.StructField("last_review", T.StringType()),
    T.StructField("reviews_per_month", T.DoubleType()),
    T.StructField("availability_365", T.LongType()),
])


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_lines")


# ------------------------------------------------------------ ragged price column

def ragged_price_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, price)`` for every line that contributes a price."""
    vals = L.ragged_values(_lines(spark, tables_dir), "price")
    return vals.where(F.col("value").isNotNull()).select("line_id", F.col("value").alias("price"))


def price_partials(lines: DataFrame) -> DataFrame:
    """Mapper-side partials: ``(chunk_id, mean, var, count)`` of each chunk's prices."""
    return M.moments(L.ragged_values(lines, "price"), "value", ["chunk_id"])


def price_partials_by_chunk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One mergeable ``(mean, var, count)`` partial per CSV chunk."""
    return price_partials(_lines(spark, tables_dir))


def price_mean(lines: DataFrame) -> DataFrame:
    """``(mean, count)`` merged from per-chunk ``(mean, count)`` partials."""
    partials = M.mean_count(L.ragged_values(lines, "price"), "value", ["chunk_id"])
    return M.merge_means(partials, [])


def price_variance(lines: DataFrame) -> DataFrame:
    """``(mean, var, count)`` merged from per-chunk partials."""
    return M.merge_moments(price_partials(lines), [])


def listing_price_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole mean-price job over the ragged listing lines."""
    return price_mean(_lines(spark, tables_dir))


def listing_price_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole variance job over the ragged listing lines."""
    return price_variance(_lines(spark, tables_dir))


def price_moments_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(mean, var, count)`` of the price over a folder of CSV listing exports."""
    return M.moments(exports.ragged_file_values(spark, folder, "price"), "value")


# ------------------------------------------------------------ typed listing export

def parse_listing_exports(lines: DataFrame, table_root: str) -> tuple[str, str]:
    """Parse export lines with the declared schema; write valid and quarantined
    records as new versions of ``<root>/valid`` and ``<root>/quarantine``."""
    valid, bad = L.csv_records(lines, LISTING_EXPORT_SCHEMA)
    bad_path = write_version(bad, f"{table_root}/quarantine")
    valid_path = write_version(valid, f"{table_root}/valid")
    return valid_path, bad_path


def listing_csv_parse(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Typed listing records from the raw CSV exports; bad records are quarantined."""
    root = table_root or os.path.join(shared_dir(spark), "tables", "listing_exports")
    valid_path, _ = parse_listing_exports(_lines(spark, tables_dir), root)
    return spark.read.parquet(valid_path)


# ------------------------------------------------------------ CSV round trips

def review_csv_scan(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Reviews written as a CSV folder with a header and read back with inferred types."""
    path = folder or new_work_path(spark, "reviews-csv")
    reviews = read_table(spark, tables_dir, "reviews").select("review_id", "rating", "review")
    C.write_csv(reviews, path, quote_all=True, records_per_file=C.TEXTS_PER_FILE)
    back = C.read_csv(spark, path)
    return back.select(
        F.col("review_id").cast("bigint").alias("review_id"),
        F.col("rating").cast("int").alias("rating"),
        F.col("review").cast("string").alias("review"),
    )


def write_predictions(preds: DataFrame, path: str, key: str = "student_id", single_file: bool = True) -> str:
    """CSV with header ``true,pred``, rows in ``key`` order.

    A single file is sorted by the one task that writes it.  Otherwise the
    sort is spread over the cluster and the part files, taken in the order of
    their numbers, hold the rows in order.
    """
    if single_file:
        ordered = preds.select(key, "true", "pred").repartition(1).sortWithinPartitions(key)
    else:
        ordered = preds.orderBy(key)
    return C.write_csv(ordered.select("true", "pred"), path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """``(line, true, pred)``, ``line`` the 1-based data line number."""
    back = C.read_csv(spark, path, "true double, pred double", multi_line=False, mode="FAILFAST")
    return C.with_line_numbers(back, ["true", "pred"]).withColumn("line", F.col("line").cast("int"))


def cv_job(train: DataFrame, test: DataFrame, k: int, epochs: int, lr: float, out_csv: str) -> DataFrame:
    """The whole regression job on two student tables: folds, one model per
    fold with logged losses, the fold ensemble scored on the test table, and
    its predictions written as a ``true,pred`` CSV in student order."""
    preds, _ = cv_ensemble(student_rows(train), student_rows(test), STUDENT_KEY, k, epochs, lr,
                           width=len(student_features(train)))
    write_predictions(preds, out_csv)
    return preds


def cv_job_from_files(spark: SparkSession, train_csv: str, test_csv: str, k: int, epochs: int, lr: float, out_csv: str) -> DataFrame:
    """The whole regression job on two CSV files without a key: ``(line, true, pred)`` for the test file.

    The last column is the label.  Folds are cut in file order; the losses of
    every fold are logged while it is fitted and on the rows held out, and the
    predictions are written as a ``true,pred`` CSV in the order of the test
    file.  A missing or non-numeric value fails the job.
    """
    train, test = (
        C.read_labelled_csv(spark, path, "line").withColumnsRenamed({"features": "x", "label": "y"}) for path in (train_csv, test_csv))
    width = len(C.header_of(spark, train_csv)) - 1
    if len(C.header_of(spark, test_csv)) - 1 != width:
        raise ValueError("the training and the test file must have the same number of columns")
    preds, _ = cv_ensemble(train, test, "line", k, epochs, lr, width=width)
    write_predictions(preds, out_csv, "line", single_file=False)
    return preds


def run_cv_job(spark: SparkSession, tables_dir: str, k: int = 3, epochs: int = 100, lr: float = 1e-4,
               out_csv: str | None = None, train: str = "student_train", test: str = "student_test") -> DataFrame:
    """:func:`cv_job` on the student tables of ``tables_dir``."""
    return cv_job(read_table(spark, tables_dir, train), read_table(spark, tables_dir, test), k, epochs, lr,
                  out_csv or new_work_path(spark, "predictions"))


def predictions_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ensemble predictions written as one ``true,pred`` CSV and read back by line."""
    path = new_work_path(spark, "predictions")
    run_cv_job(spark, tables_dir, out_csv=path)
    return read_predictions(spark, path)


def csv_tf_idf_matrix(spark: SparkSession, csv_path: str, n_top: int = MATRIX_SIZE,
                      key: str = "review_id", text: str = "review") -> DataFrame:
    """Dense document-by-term matrix from a CSV of documents.

    Columns are ``key`` then ``t_<term>`` for the ``n_top`` terms of greatest
    document frequency (most frequent first); rows are documents having a
    vocabulary term, in key order; absent terms are 0.0.
    """
    return term_named_matrix(C.read_csv_typed(spark, csv_path, {key: T.LongType(), text: T.StringType()}), key, text, n_top)


def keyless_csv_tf_idf_matrix(spark: SparkSession, csv_path: str, n_top: int = MATRIX_SIZE, text: str = "Review") -> DataFrame:
    """The matrix of a CSV whose records have no key: every record is a document of its own.

    Columns are ``w01``, ``w02``, ... for the terms by rank.
    """
    docs = X.with_document_ids(C.read_csv_typed(spark, csv_path, {}).select(clean_text(F.col(text)).alias(text)))
    vocab = X.vocabulary(X.text_frequencies(docs, text), n_top)
    return X.rank_matrix(X.vocabulary_weights(docs, "doc_id", text, vocab, distinct=True), "doc_id", n_top).drop("doc_id")


# Reference SQL (DuckDB).

_RAGGED = """
WITH l AS (
    SELECT line_id, chunk_id, regexp_replace(line, '\\r$', '') AS text FROM listing_lines
), h AS (
    SELECT chunk_id, arg_min(text, line_id) AS header FROM l GROUP BY chunk_id
), k AS (
    SELECT chunk_id, header,
           len(string_split(header, ',')) - list_position(string_split(header, ','), 'price') + 1 AS k
    FROM h
), v AS (
    SELECT l.line_id, l.chunk_id,
           CASE WHEN l.text <> k.header AND len(string_split(l.text, ',')) > k.k
                THEN string_split(l.text, ',')[len(string_split(l.text, ',')) - k.k + 1] END AS raw
    FROM l JOIN k ON l.chunk_id = k.chunk_id
), p AS (
    SELECT line_id, chunk_id, CASE WHEN raw <> '' THEN CAST(raw AS BIGINT) END AS price FROM v
)"""

RAGGED_PRICE_VALUES_SQL = _RAGGED + "\nSELECT line_id, price FROM p WHERE price IS NOT NULL\n"
PRICE_PARTIALS_BY_CHUNK_SQL = _RAGGED + """
SELECT chunk_id, avg(CAST(price AS DOUBLE)) AS mean, var_pop(CAST(price AS DOUBLE)) AS var,
       CAST(count(price) AS BIGINT) AS count
FROM p GROUP BY chunk_id
"""
LISTING_PRICE_MEAN_SQL = _RAGGED + """
SELECT avg(CAST(price AS DOUBLE)) AS mean, CAST(count(price) AS BIGINT) AS count FROM p
"""
LISTING_PRICE_VARIANCE_SQL = _RAGGED + """
SELECT avg(CAST(price AS DOUBLE)) AS mean, var_pop(CAST(price AS DOUBLE)) AS var,
       CAST(count(price) AS BIGINT) AS count FROM p
"""

# The round trip gives back the projection itself (an empty review may read back as null).
REVIEW_CSV_SCAN_SQL = """
SELECT review_id, rating, CASE WHEN review = '' THEN NULL ELSE review END AS review FROM reviews
"""
