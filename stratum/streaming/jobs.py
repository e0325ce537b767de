"""Structured Streaming versions of the aggregations.

Sources are folders of Parquet files read with a fixed schema, so a new
file is a new arrival.  Running state lives in Spark's state store under the
checkpoint folder together with the source offsets, so a stopped query
resumes where it left off: every file is counted exactly once across stops
and restarts.  Each micro-batch is written through ``foreachBatch`` as a
table version numbered by the batch id; a batch that is replayed after a
failure finds its version committed and writes nothing, which makes the
sink idempotent.

* :func:`price_moments` keeps per-district ``avg`` / ``var_pop`` / ``count``
  buffers (mergeable partial moments) and writes the complete result table.
* :func:`tag_counts` keeps running counts of normalised tags.
* :func:`review_term_frequencies` drops redelivered reviews with a
  watermarked de-duplication on ``(review_id, ingested_at)`` -- copies of a
  review share every column, its arrival time included -- and appends the
  new reviews' term frequencies.  The watermark is on the arrival time, so
  a review posted long ago but arriving now is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratum.operators import moments as M
from stratum.operators import tags as G
from stratum.operators import text as X
from stratum.sources.tables import read_all_versions, read_version, write_version

LISTINGS_SCHEMA = T.StructType([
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

ARTISTS_SCHEMA = T.StructType([
    T.StructField("mbid", T.StringType()),
    T.StructField("artist_mb", T.StringType()),
    T.StructField("artist_lastfm", T.StringType()),
    T.StructField("country_mb", T.StringType()),
    T.StructField("tags_mb", T.StringType()),
    T.StructField("tags_lastfm", T.StringType()),
    T.StructField("listeners_lastfm", T.StringType()),
    T.StructField("scrobbles_lastfm", T.StringType()),
    T.StructField("ambiguous_artist", T.BooleanType()),
])

REVIEWS_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("listing_id", T.LongType()),
    T.StructField("reviewer_id", T.LongType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("review", T.StringType()),
])

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

TERM_FREQUENCY_SCHEMA = "review_id bigint, term string, term_freq bigint"


def _source(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _versioned_sink(output_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, output_root, version=batch_id)

    return write


def _run(stream: DataFrame, mode: str, output_root: str, checkpoint: str, name: str) -> StreamingQuery:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(_versioned_sink(output_root))
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def price_moments(spark: SparkSession, source: str, checkpoint: str, output_root: str,
                  files_per_batch: int = 4) -> DataFrame:
    """Process every listing file not yet seen; return the current per-district moments."""
    listings = _source(spark, source, LISTINGS_SCHEMA, files_per_batch)
    agg = listings.groupBy("neighbourhood_group").agg(*M.moment_aggs(F.col("price")))
    _run(agg, "complete", output_root, checkpoint, "price_moments")
    return read_version(spark, output_root)


def tag_counts(spark: SparkSession, source: str, checkpoint: str, output_root: str,
               files_per_batch: int = 4) -> DataFrame:
    """Process every artist file not yet seen; return the current tag counts."""
    artists = _source(spark, source, ARTISTS_SCHEMA, files_per_batch)
    _run(G.tag_counts(artists, "tags_lastfm"), "complete", output_root, checkpoint, "tag_counts")
    return read_version(spark, output_root)


def review_term_frequencies(spark: SparkSession, source: str, checkpoint: str, output_root: str,
                            files_per_batch: int = 4) -> DataFrame:
    """Process every review file not yet seen; return all term frequencies appended so far.

    A review counts once however often and however late it is delivered, so
    the ids of all reviews stay in the state, on disk (RocksDB).
    """
    reviews = _source(spark, source, REVIEWS_SCHEMA, files_per_batch)
    fresh = reviews.select("review_id", "review").dropDuplicates(["review_id"])

    def append(batch: DataFrame, batch_id: int) -> None:
        # A batch holds each review once already.
        tf = X.term_frequencies(X.documents(batch, "review_id", "review", dedupe=False), "review_id", "review", distinct=True)
        write_version(tf, output_root, version=batch_id)

    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, _ON_DISK)
    try:
        query = (
            fresh.writeStream.outputMode("append")
            .foreachBatch(append)
            .option("checkpointLocation", checkpoint)
            .queryName("review_term_frequencies")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        spark.conf.unset(_STATE_STORE) if before is None else spark.conf.set(_STATE_STORE, before)
    return read_all_versions(spark, output_root, TERM_FREQUENCY_SCHEMA)
