"""Searching guest reviews by the weights of their terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.text import term_counts, tokens
from stratum.operators import text as T
from stratum.session import materialize, read_table

PHRASES = ("Quiet room, close to the subway", "dirty bathroom, broken shower")
#: Terms found in most reviews, whose frequencies are broadcast.
COMMON_TERMS = 10_000


def search_texts(docs: DataFrame, key: str, text: str, phrases: tuple[str, ...], k: int = 10) -> DataFrame:
    """For each phrase the ``k`` documents most alike: ``phrase, rank``, the key and ``score``.

    A term weighs its count in a text over the number of documents with it;
    the score is the cosine of phrase and document over all terms, rounded to
    7 decimals.  ``docs`` are distinct, with cleaned texts; they are stored
    once for all looks at them.  Terms that many documents share meet their
    frequencies where they are; only occurrences of rarer ones shuffle by term,
    so no common word ends in one task.
    """
    spark = docs.sparkSession
    docs = materialize(docs)
    freq = materialize(T.text_frequencies(docs, text))
    asked = spark.createDataFrame([(i, p) for i, p in enumerate(phrases)], "i int, phrase string")
    asked = materialize(asked.select("i", F.explode(tokens(F.col("phrase"))).alias("term")).groupBy("i", "term").agg(
        F.count("*").alias("n")).join(freq, "term").select("i", "term", (F.col("n") / F.col("doc_freq")).alias("weight")))
    in_phrases = asked.groupBy("term").agg(F.map_from_entries(F.collect_list(F.struct("i", "weight"))).alias("asked"))
    lengths = asked.groupBy("i").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("phrase_length"))

    counts = docs.select(key, F.inline(term_counts(F.col(text))))
    common = T.vocabulary(freq, COMMON_TERMS).select("term", F.col("doc_freq").alias("common_freq"))
    looked_up = counts.join(F.broadcast(common), "term", "left")
    rare = looked_up.where("common_freq is null").join(freq, "term")
    weighed = looked_up.where("common_freq is not null").withColumn("doc_freq", F.col("common_freq")).unionByName(rare).select(
        key, "term", (F.col("term_freq") / F.col("doc_freq")).alias("weight"))
    products = [F.sum(F.col("weight") * F.coalesce(F.try_element_at("asked", F.lit(i)), F.lit(0.0))) for i in range(len(phrases))]
    scored = weighed.join(F.broadcast(in_phrases), "term", "left").groupBy(key).agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"), F.array(*products).alias("products"))
    pairs = scored.select(key, "length", F.posexplode("products").alias("i", "product")).where("product > 0").join(
        F.broadcast(lengths), "i").withColumn("score", F.round(F.col("product") / (F.col("length") * F.col("phrase_length")), 7))
    best = Window.partitionBy("i").orderBy(F.desc("score"), key)
    return pairs.where("score > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        F.element_at(F.lit(list(phrases)), F.col("i") + 1).alias("phrase"), "rank", key, "score")


def review_search(spark: SparkSession, tables_dir: str, phrases: tuple[str, ...] = PHRASES, k: int = 10) -> DataFrame:
    """The ``k`` guest reviews that match each search phrase best."""
    docs = T.clean_documents(read_table(spark, tables_dir, "reviews"), "review_id", "review")
    return search_texts(docs, "review_id", "review", phrases, k)


# Reference SQL (DuckDB).

REVIEW_SEARCH_SQL = """
WITH texts AS (
    SELECT '' AS phrase, review_id, any_value(review) AS body FROM reviews GROUP BY review_id
    UNION ALL SELECT p, NULL, p FROM (VALUES ('Quiet room, close to the subway'), ('dirty bathroom, broken shower')) v(p)
), terms AS (
    SELECT phrase, review_id, unnest(string_split(regexp_replace(lower(body), '[^0-9a-z ]+', '', 'g'), ' ')) AS term FROM texts
), tf AS (
    SELECT phrase, review_id, term, count(*) AS n FROM terms WHERE term <> '' GROUP BY ALL
), df AS (
    SELECT term, count(*) AS doc_freq FROM tf WHERE phrase = '' GROUP BY term
), w AS (
    SELECT phrase, review_id, term, n / doc_freq AS weight FROM tf JOIN df USING (term)
), size AS (
    SELECT phrase, review_id, sqrt(sum(weight * weight)) AS length FROM w GROUP BY ALL
), scores AS (
    SELECT q.phrase, d.review_id, round(sum(q.weight * d.weight) / any_value(ql.length * dl.length), 7) AS score
    FROM w q JOIN w d ON q.term = d.term AND q.phrase <> '' AND d.phrase = ''
    JOIN size ql ON ql.phrase = q.phrase JOIN size dl ON dl.phrase = '' AND dl.review_id = d.review_id GROUP BY ALL
), ranked AS (
    SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY score DESC, review_id) AS INTEGER) AS rank, review_id, score
    FROM scores WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 10
"""
