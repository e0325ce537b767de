"""Text jobs over guest reviews and the shared document corpus.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.  Reviews
arrive with redelivered exact copies, so they are deduplicated on
``review_id`` during the one shuffle that also groups their terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.text import distinct_tokens
from stratum.operators import sketches
from stratum.operators import text as T
from stratum.session import materialize, read_table

VOCABULARY_SIZE = 100
MATRIX_SIZE = 20


def review_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reviews ``(review_id, review)`` partitioned on ``review_id``."""
    return T.documents(read_table(spark, tables_dir, "reviews"), "review_id", "review")


def review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of each review: ``review_id, position, term``."""
    return T.tokenize(review_documents(spark, tables_dir), "review_id", "review")


def review_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw count of every term in every review."""
    return T.term_frequencies(review_documents(spark, tables_dir), "review_id", "review", distinct=True)


def document_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In how many distinct reviews each term occurs."""
    return T.document_frequencies(review_term_frequencies(spark, tables_dir), "review_id")


def review_vocabulary(spark: SparkSession, tables_dir: str, n_top: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``n_top`` terms found in most reviews, with document frequency and rank."""
    return T.vocabulary(document_frequencies(spark, tables_dir), n_top).select(
        "term", "doc_freq", "rank"
    )


def _weights(docs: DataFrame, key: str, text: str, n_top: int, distinct: bool = True) -> DataFrame:
    # Both looks at the texts read the same shuffled, cleaned documents.
    vocab = T.vocabulary(T.text_frequencies(docs, text), n_top)
    return T.vocabulary_weights(docs, key, text, vocab, distinct=distinct)


def _clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.clean_documents(read_table(spark, tables_dir, "reviews"), "review_id", "review")


def term_named_matrix(rows: DataFrame, key: str, text: str, n_top: int) -> DataFrame:
    """Dense document-by-term matrix with one column ``t_<term>`` per top term, most
    frequent first, zeros filled in, rows in key order.

    The bounded vocabulary is collected to name the columns; the cleaned texts
    are kept for the second job.
    """
    docs = materialize(T.clean_documents(rows, key, text))
    top = T.vocabulary(T.text_frequencies(docs, text), n_top).orderBy("rank").collect()
    vocab = rows.sparkSession.createDataFrame(top, "term string, doc_freq bigint, rank int")
    weights = T.vocabulary_weights(docs, key, text, vocab, distinct=True)
    return T.term_matrix(weights, [r["term"] for r in top], key).orderBy(key)


def review_tf_idf_long(spark: SparkSession, tables_dir: str, n_top: int = VOCABULARY_SIZE) -> DataFrame:
    """``term_freq / doc_freq`` (7 places) per review and vocabulary term."""
    return _weights(_clean_reviews(spark, tables_dir), "review_id", "review", n_top).select(
        "review_id", "term", "tf_idf"
    )


def review_tf_idf_rank_matrix(spark: SparkSession, tables_dir: str, n_top: int = MATRIX_SIZE) -> DataFrame:
    """Dense review-by-term matrix; column ``wNN`` is the term of rank NN."""
    weights = _weights(_clean_reviews(spark, tables_dir), "review_id", "review", n_top)
    return T.rank_matrix(weights, "review_id", n_top).orderBy("review_id")


def review_tf_idf_term_matrix(spark: SparkSession, tables_dir: str, n_top: int = MATRIX_SIZE) -> DataFrame:
    """Dense review-by-term matrix with one column ``t_<term>`` per top term,
    most frequent term first, zeros filled in, rows in review order."""
    return term_named_matrix(read_table(spark, tables_dir, "reviews"), "review_id", "review", n_top)


def documents_tf_idf_long(spark: SparkSession, tables_dir: str, n_top: int = VOCABULARY_SIZE) -> DataFrame:
    """The same weighting over the shared multilingual document corpus."""
    docs = T.clean_documents(read_table(spark, tables_dir, "documents"), "doc_id", "text", dedupe=False)
    return _weights(docs, "doc_id", "text", n_top, distinct=False).select("doc_id", "term", "tf_idf")


def approx_vocabulary(spark: SparkSession, tables_dir: str, n_top: int = VOCABULARY_SIZE,
                      eps: float = 0.001) -> DataFrame:
    """``n_top`` of the terms that most reviews contain, found with a sketch and counted exactly.

    Memory per task stays bounded however many distinct terms the corpus holds.
    """
    docs = review_documents(spark, tables_dir)
    top = sketches.approx_top_k(docs, distinct_tokens(F.col("review")), n_top, eps, name="term")
    return top.withColumnRenamed("count", "doc_freq")


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.

_REVIEW_TERMS = """
WITH docs AS (
    SELECT review_id, any_value(review) AS review FROM reviews GROUP BY review_id
), toks AS (
    SELECT review_id,
           list_filter(string_split(regexp_replace(lower(review), '[^0-9a-zA-Z ]+', '', 'g'), ' '),
                       lambda x: x <> '') AS terms
    FROM docs WHERE review IS NOT NULL
)"""

REVIEW_TOKENS_SQL = _REVIEW_TERMS + """
SELECT review_id, CAST(unnest(generate_series(1, len(terms))) AS INTEGER) AS position,
       unnest(terms) AS term
FROM toks
"""

REVIEW_TERM_FREQUENCIES_SQL = _REVIEW_TERMS + """
, t AS (SELECT review_id, unnest(terms) AS term FROM toks)
SELECT review_id, term, CAST(count(*) AS BIGINT) AS term_freq FROM t GROUP BY review_id, term
"""

DOCUMENT_FREQUENCIES_SQL = _REVIEW_TERMS + """
, t AS (SELECT DISTINCT review_id, unnest(terms) AS term FROM toks)
SELECT term, CAST(count(*) AS BIGINT) AS doc_freq FROM t GROUP BY term
"""

_REVIEW_WEIGHTS = _REVIEW_TERMS + """
, t AS (SELECT review_id, unnest(terms) AS term FROM toks),
tf AS (SELECT review_id, term, count(*) AS term_freq FROM t GROUP BY review_id, term),
df AS (SELECT term, count(*) AS doc_freq FROM tf GROUP BY term),
vocab AS (
    SELECT term, doc_freq, row_number() OVER (ORDER BY doc_freq DESC, term ASC) AS rank
    FROM df ORDER BY doc_freq DESC, term ASC LIMIT {n_top}
),
w AS (
    SELECT tf.review_id, tf.term, vocab.rank,
           round(CAST(tf.term_freq AS DOUBLE) / CAST(vocab.doc_freq AS DOUBLE), 7) AS tf_idf
    FROM tf JOIN vocab ON tf.term = vocab.term
)"""

REVIEW_VOCABULARY_SQL = _REVIEW_WEIGHTS.format(n_top=VOCABULARY_SIZE) + """
SELECT term, CAST(doc_freq AS BIGINT) AS doc_freq, CAST(rank AS INTEGER) AS rank FROM vocab
"""

REVIEW_TF_IDF_LONG_SQL = _REVIEW_WEIGHTS.format(n_top=VOCABULARY_SIZE) + """
SELECT review_id, term, tf_idf FROM w
"""

REVIEW_TF_IDF_RANK_MATRIX_SQL = _REVIEW_WEIGHTS.format(n_top=MATRIX_SIZE) + """
SELECT review_id,
""" + ",\n".join(
    f"       coalesce(max(CASE WHEN rank = {r} THEN tf_idf END), 0.0) AS w{r:02d}"
    for r in range(1, MATRIX_SIZE + 1)
) + """
FROM w GROUP BY review_id ORDER BY review_id
"""

DOCUMENTS_TF_IDF_LONG_SQL = """
WITH toks AS (
    SELECT doc_id,
           list_filter(string_split(regexp_replace(lower(text), '[^0-9a-zA-Z ]+', '', 'g'), ' '),
                       lambda x: x <> '') AS terms
    FROM documents WHERE text IS NOT NULL
), t AS (SELECT doc_id, unnest(terms) AS term FROM toks),
tf AS (SELECT doc_id, term, count(*) AS term_freq FROM t GROUP BY doc_id, term),
df AS (SELECT term, count(*) AS doc_freq FROM tf GROUP BY term),
vocab AS (SELECT term, doc_freq FROM df ORDER BY doc_freq DESC, term ASC LIMIT 100)
SELECT tf.doc_id, tf.term,
       round(CAST(tf.term_freq AS DOUBLE) / CAST(vocab.doc_freq AS DOUBLE), 7) AS tf_idf
FROM tf JOIN vocab ON tf.term = vocab.term
"""
