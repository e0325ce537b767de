"""From raw documents to token ids, stage by stage.

Each stage takes the documents its predecessor kept, written as Parquet and
read again, and all but the last return the same columns.  Rows with a null id
or text pass through, unless their text is rejected for what it says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import decontamination, ngram_join, repeated_text, subwords, toxicity
from stratum.llm.files import shared_path
from stratum.llm.rows import pick
from stratum.session import materialize, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject toxic documents; the lexicon is learned from the labelled ones among them."""
    return toxicity.drop_toxic(docs, "text", toxicity.corpus_lexicon(spark, sf_dir, docs), toxicity.TOXIC)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents, keep the one with the smallest id (one row, if the id repeats)."""
    groups = materialize(ngram_join.similar_texts(docs, "doc_id", "text"))
    extra = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = pick(docs, extra, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = pick(kept, repeated, "doc_id").dropDuplicates(["doc_id"]).select(docs.columns)
    return pick(kept, repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has; a document may end up empty but stays."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = repeated_text.cut_repeated_text(docs, "doc_id", "text", carry=others, readable=True)
    return cut.select("doc_id", F.col("kept").alias("text"), *(F.col(f"carried.`{c}`") for c in others)).withColumn(
        "n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that hold a benchmark item, copied or edited."""
    marked = docs.withColumn("_text", F.xxhash64("text"))  # finds rows without an id too
    leaks = decontamination.find_test_items(marked, read_table(spark, sf_dir, "benchmark"), "_text", "text", "item_id", "text")
    return pick(marked, leaks.select("_text").distinct(), "_text", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids and the text they decode to, for every document that is left."""
    coded = subwords.encode_decode(docs, "doc_id", "text", subwords.load_codec())
    return coded.withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", drop_similar),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{shared_path(spark, name.replace(' ', '-'))}/rows"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
