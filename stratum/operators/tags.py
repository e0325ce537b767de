"""Rankings over ``;``-joined tag lists.

Tags are normalised (trimmed of spaces, lower-cased) after the exact-blank
test, so a piece of spaces counts as the tag ``''``.  Counting is an
explode followed by a grouped count: the map side pre-aggregates, so a hot
tag ships one row per partition, whatever its share of the data.  Top-k
results use a global ``ORDER BY ... LIMIT`` (a distributed
``TakeOrderedAndProject``) with ties broken by the key, and per-group top-k
uses a ranking window whose ``rank <= k`` filter Spark pushes below the
shuffle as a per-partition group limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.tags import digits_to_bigint, kept_pieces, normalize_tag, tag_pieces


def tag_occurrences(df: DataFrame, tags: str, keep: list[str] | None = None) -> DataFrame:
    """One row per kept piece: ``keep`` columns, ``position`` (1-based, counting
    dropped pieces), ``raw`` piece and normalised ``tag``."""
    keep = keep or []
    exploded = df.select(*keep, F.posexplode(tag_pieces(F.col(tags))).alias("pos0", "raw"))
    return exploded.where(F.col("raw") != "").select(
        *keep,
        (F.col("pos0") + 1).cast("int").alias("position"),
        "raw",
        normalize_tag(F.col("raw")).alias("tag"),
    )


def tag_counts(df: DataFrame, tags: str, by: list[str] | None = None) -> DataFrame:
    """``(*by, tag, cnt)``: occurrences of each normalised tag, repeats counting."""
    by = by or []
    pieces = df.select(*by, F.explode(kept_pieces(F.col(tags))).alias("piece"))
    return pieces.groupBy(*by, normalize_tag(F.col("piece")).alias("tag")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def top_tags(df: DataFrame, tags: str, k: int) -> DataFrame:
    """The ``k`` most frequent tags, by count descending then tag."""
    return tag_counts(df, tags).orderBy(F.desc("cnt"), F.asc("tag")).limit(k)


def top_tags_per_group(df: DataFrame, tags: str, by: str, k: int) -> DataFrame:
    """``(by, rank, tag, cnt)``: each group's ``k`` most frequent tags.

    Counting is per ``(group, tag)`` with map-side partial counts; the
    ``row_number <= k`` filter becomes a group limit applied before the
    shuffle on the group, so a hot group ships at most ``k`` rows per
    partition to its final ranking task.
    """
    counts = tag_counts(df, tags, [by])
    w = Window.partitionBy(by).orderBy(F.desc("cnt"), F.asc("tag"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(by, "rank", "tag", "cnt")


def tag_pairs(df: DataFrame, tags: str) -> DataFrame:
    """``(a, b, cnt)``: on how many records tags ``a < b`` stand together, repeats within a record not counting.

    Pairs are formed inside each record, one tag after the other, so even a
    list of hundreds of tags is never held as all its pairs.  They are counted
    where they arise before anything is shuffled, and dealt out by both tags,
    so a tag that most records carry is spread over its partners.
    """
    sets = df.select(F.array_sort(F.array_distinct(F.transform(kept_pieces(F.col(tags)), normalize_tag))).alias("_tags"))
    first = sets.select("_tags", F.posexplode("_tags").alias("_at", "a"))
    later = F.slice("_tags", F.col("_at") + 2, F.size("_tags") - F.col("_at") - 1)
    return first.select("a", F.explode(later).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("cnt"))


def related_tags(df: DataFrame, tags: str, k: int) -> DataFrame:
    """``(tag, rank, related, cnt)``: the ``k`` other tags that stand on most records with each tag.

    Ties rank by the related tag.  The ``rank <= k`` filter is applied before
    the shuffle on the tag, so however many partners a tag has, each task
    sends ``k`` of them.
    """
    both = F.array(F.struct(F.col("a").alias("tag"), F.col("b").alias("related")), F.struct(F.col("b").alias("tag"), F.col("a").alias("related")))
    pairs = tag_pairs(df, tags).select(F.explode(both).alias("pair"), "cnt").select("pair.tag", "pair.related", "cnt")
    w = Window.partitionBy("tag").orderBy(F.desc("cnt"), F.asc("related"))
    ranked = pairs.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("tag", "rank", "related", "cnt")


def exploded_tags(df: DataFrame) -> DataFrame:
    """Long table of artist records and their tags, for later joins."""
    return tag_occurrences(df, "tags_lastfm", ["mbid", "artist_lastfm", "scrobbles_lastfm"]).select(
        "mbid", "position", "tag", "raw", "artist_lastfm",
        digits_to_bigint(F.col("scrobbles_lastfm")).alias("scrobbles"),
    )


def tagged_records(df: DataFrame) -> DataFrame:
    """Every piece of every record's tag list: the record's name and play count,
    the ``raw`` piece and its ``tag`` (null for an empty piece, which is no tag)."""
    pieces = df.select("artist_lastfm", "scrobbles_lastfm", F.explode(tag_pieces(F.col("tags_lastfm"))).alias("raw"))
    return pieces.withColumn("tag", F.when(F.col("raw") != "", normalize_tag(F.col("raw"))))


# SQL over catalog tables.  ``{t}`` is the table (or view) of artist records, or
# of :func:`tagged_records` where the text says so.

# Over tagged records.
TOP_TAG_SQL = """
SELECT tag, count(tag) AS cnt FROM {t}
GROUP BY tag HAVING cnt > 0 ORDER BY cnt DESC, tag LIMIT {k}
"""

TOP_ARTIST_SQL = """
SELECT best.name AS artist, best.score AS scrobbles FROM (
    SELECT max(named_struct(
               'score', CASE WHEN scrobbles_lastfm RLIKE '^[0-9]+$'
                             THEN try_cast(scrobbles_lastfm AS BIGINT) END,
               'name', artist_mb)) AS best
    FROM {t}
)
"""

# Over tagged records; ``{top}`` is a table of top tags.  A raw piece (not trimmed
# or lower-cased) must equal a top tag, so ' pop' or 'Rock' never match.
TOP_IN_TOP_TAGS_SQL = """
SELECT artist_lastfm AS artist, max(scrobbles_lastfm) AS scrobbles
FROM {t} WHERE raw IN (SELECT tag FROM {top})
GROUP BY artist_lastfm
ORDER BY CASE WHEN scrobbles RLIKE '^[0-9]+$' THEN try_cast(scrobbles AS BIGINT) END DESC NULLS LAST,
         artist NULLS FIRST
LIMIT {k}
"""

# Tag count per record is the number of pieces that are not exactly '';
# records sharing (name, play count) pool their tags.
MOST_TAGGED_SQL = """
SELECT artist_lastfm, scrobbles_lastfm, tag_cnt FROM (
    SELECT artist_lastfm, scrobbles_lastfm,
           CAST(sum(size(filter(coalesce(split(tags_lastfm, ';', -1), array()), x -> x <> ''))) AS BIGINT)
               AS tag_cnt
    FROM {t}
    GROUP BY artist_lastfm, scrobbles_lastfm
) WHERE tag_cnt > 0
ORDER BY tag_cnt DESC, scrobbles_lastfm DESC NULLS LAST, artist_lastfm ASC NULLS FIRST
LIMIT {k}
"""


def run_sql(spark: SparkSession, template: str, table: str, **params) -> DataFrame:
    return spark.sql(template.format(t=table, **params))
