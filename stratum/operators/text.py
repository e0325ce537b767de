"""Term statistics over a document table: tokens, term and document
frequencies, the top-N vocabulary and ``tf / df`` weights.

Physical shape.  ``documents`` shuffles the raw rows once on the document key,
into so many partitions that a task sorts a bounded amount of text to drop the
copies of redelivered documents.  Terms are
counted text by text, so a task never holds the terms of all its documents;
only where a key may stand on several rows are their counts added up, inside
the same partitions.  Document frequencies shuffle on the term after a
map-side partial count, so a very common term costs one row per partition.
The vocabulary is a distributed top-N (``TakeOrderedAndProject``), and as it
holds at most ``n_top`` rows it is broadcast.  Weights are a second look at
the texts that drops all other terms before it counts, so the table of every
document's every term is never stored or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.text import DELETE_PATTERN, clean_text, term_counts, tokens as token_array, words
from stratum.session import new_work_path

#: Bytes of text in a partition, about, in which copies of documents are looked for.
PARTITION_BYTES = 64_000_000


def documents(df: DataFrame, key: str, text: str, dedupe: bool = True) -> DataFrame:
    """``(key, text)`` hash-partitioned on ``key``.

    With ``dedupe`` rows repeating a key are taken as copies of one document
    and kept once; the table must promise that rows sharing a key are equal.
    Finding copies sorts the texts of a partition, so texts are measured first
    and a large table gets more partitions.  Nothing is sorted before the shuffle.
    """
    return _documents(df, key, text, F.col(text), dedupe)


def clean_documents(df: DataFrame, key: str, text: str, dedupe: bool = True) -> DataFrame:
    """:func:`documents` with texts cleaned before the shuffle, for work that looks at them more than once."""
    return _documents(df, key, text, clean_text(F.col(text)), dedupe)


def _documents(df: DataFrame, key: str, text: str, value: Column, dedupe: bool) -> DataFrame:
    docs = df.select(key, value.alias(text))
    if not dedupe:
        return docs.repartition(key)
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    partitions = 1 + size // PARTITION_BYTES
    if partitions <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return docs.repartition(key).dropDuplicates([key])  # small ones are merged while the job runs
    return docs.repartition(partitions, key).dropDuplicates([key])


def with_document_ids(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows without a key, stored once with a 64-bit id each.

    Ids depend on how the rows were read, so they are fixed by writing them:
    every later job, and every task that runs again after a failure, sees the
    same ones.  Equal rows get different ids.
    """
    path = new_work_path(df.sparkSession, "documents")
    numbered = df.withColumn(key, F.monotonically_increasing_id())
    numbered.write.parquet(path)
    return df.sparkSession.read.schema(numbered.schema).parquet(path)


def tokenize(docs: DataFrame, key: str, text: str, term: str = "term",
             delete_pattern: str = DELETE_PATTERN) -> DataFrame:
    """One row per token: ``(key, position, term)``, position 1-based."""
    return docs.select(
        key, F.posexplode(token_array(F.col(text), delete_pattern)).alias("position", term)
    ).select(key, (F.col("position") + 1).cast("int").alias("position"), term)


def term_frequencies(docs: DataFrame, key: str, text: str,
                     delete_pattern: str = DELETE_PATTERN, distinct: bool = False) -> DataFrame:
    """``(key, term, term_freq)``: how often each term occurs in each document.

    ``distinct`` says that every key stands on one row of ``docs``, as after
    :func:`documents`.  Otherwise the counts of rows that share a key are added
    up, for which a task keeps a table of its documents' terms.
    """
    return _text_counts(docs.select(key, clean_text(F.col(text), delete_pattern).alias(text)), key, text, distinct)


def _text_counts(cleaned: DataFrame, key: str, text: str, distinct: bool, vocab: DataFrame | None = None) -> DataFrame:
    """``(key, term, term_freq)`` of cleaned texts; with ``vocab`` only its terms, with its other columns."""
    counts = cleaned.select(key, F.inline(term_counts(F.col(text))))
    if vocab is not None:
        counts = counts.join(F.broadcast(vocab), "term")
    if distinct:
        return counts
    return counts.groupBy(*(c for c in counts.columns if c != "term_freq")).agg(F.sum("term_freq").alias("term_freq"))


def document_frequencies(tf: DataFrame, key: str) -> DataFrame:
    """``(term, doc_freq)`` from a term-frequency table (one row per document and term)."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))


def text_frequencies(cleaned: DataFrame, text: str) -> DataFrame:
    """``(term, doc_freq)`` straight from cleaned texts, one row being one document."""
    terms = cleaned.select(F.explode(F.array_distinct(words(F.col(text)))).alias("term"))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))


def vocabulary_weights(cleaned: DataFrame, key: str, text: str, vocab: DataFrame, digits: int = 7,
                       distinct: bool = False) -> DataFrame:
    """:func:`tf_idf` straight from cleaned texts; ``distinct`` as for :func:`term_frequencies`."""
    counts = _text_counts(cleaned, key, text, distinct, vocab)
    return counts.select(key, "term", F.round(F.col("term_freq") / F.col("doc_freq"), digits).alias("tf_idf"), "rank")


def vocabulary(doc_freq: DataFrame, n_top: int) -> DataFrame:
    """The ``n_top`` terms of greatest document frequency, ties by term, with 1-based rank."""
    if n_top < 1:
        raise ValueError("n_top must be positive")
    top = doc_freq.orderBy(F.desc("doc_freq"), F.asc("term")).limit(n_top)
    # At most n_top rows, so a single-partition window is bounded.
    rank = F.row_number().over(Window.orderBy(F.desc("doc_freq"), F.asc("term")))
    return top.withColumn("rank", rank.cast("int"))


def tf_idf(tf: DataFrame, vocab: DataFrame, key: str, digits: int = 7) -> DataFrame:
    """``(key, term, tf_idf, rank)`` = ``round(term_freq / doc_freq, digits)``.

    No logarithm, corpus size or length scaling.  Documents without a
    vocabulary term give no rows.  The vocabulary is bounded by its ``n_top``
    and is broadcast, so the term-frequency side is never shuffled here.
    """
    joined = tf.join(F.broadcast(vocab.select("term", "doc_freq", "rank")), "term", "inner")
    weight = F.round(F.col("term_freq") / F.col("doc_freq"), digits)
    return joined.select(key, "term", weight.alias("tf_idf"), "rank")


def rank_matrix(weights: DataFrame, key: str, n_top: int, prefix: str = "w") -> DataFrame:
    """Dense document-by-term matrix from ``tf_idf`` output.

    Column ``<prefix>NN`` holds the weight of the term of rank NN, 0.0 where the
    document lacks it.  The grouping key matches the partitioning of the
    term-frequency table, so the pivot adds no shuffle.
    """
    width = max(2, len(str(n_top)))
    cols = [
        F.coalesce(F.max(F.when(F.col("rank") == r, F.col("tf_idf"))), F.lit(0.0)).alias(
            f"{prefix}{r:0{width}d}"
        )
        for r in range(1, n_top + 1)
    ]
    return weights.groupBy(key).agg(*cols)


def term_matrix(weights: DataFrame, vocab_terms: list[str], key: str, prefix: str = "t_") -> DataFrame:
    """Dense matrix with one column per vocabulary term, named ``<prefix><term>``.

    ``vocab_terms`` is the collected vocabulary (bounded by its ``n_top``) in
    column order, most frequent first.
    """
    cols = [
        F.coalesce(F.max(F.when(F.col("term") == t, F.col("tf_idf"))), F.lit(0.0)).alias(f"{prefix}{t}")
        for t in vocab_terms
    ]
    return weights.groupBy(key).agg(*cols)
