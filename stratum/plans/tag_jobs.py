"""Tag and play-count rankings over matched artist records.

The artist records are registered as the catalog table ``artists`` and the
classic rankings run as SQL text over it; the rest use the DataFrame API.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators import sketches
from stratum.operators import tags as G
from stratum.session import read_table, shared_dir
from stratum.sources.tables import write_version

ARTISTS = "artists"


def register_artists(spark: SparkSession, tables_dir: str) -> str:
    """Expose the artist records as the session catalog table ``artists``."""
    read_table(spark, tables_dir, ARTISTS).createOrReplaceTempView(ARTISTS)
    return ARTISTS


def register_tagged_artists(spark: SparkSession, tables_dir: str) -> str:
    """Expose every artist record's tags, one row each, as the catalog table ``artist_tags``."""
    G.tagged_records(read_table(spark, tables_dir, ARTISTS)).createOrReplaceTempView("artist_tags")
    return "artist_tags"


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every normalised listening-site tag."""
    return G.tag_counts(read_table(spark, tables_dir, ARTISTS), "tags_lastfm")


def top_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single most frequent tag (ties to the smallest tag), as SQL."""
    return G.run_sql(spark, G.TOP_TAG_SQL, register_tagged_artists(spark, tables_dir), k=1)


def top_tags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tags with their counts."""
    return G.top_tags(read_table(spark, tables_dir, ARTISTS), "tags_lastfm", k)


def top_artist_by_scrobbles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue name and play count of the most-played record, as SQL."""
    return G.run_sql(spark, G.TOP_ARTIST_SQL, register_artists(spark, tables_dir))


def top_artists_in_top_tags(spark: SparkSession, tables_dir: str, n_tags: int = 10, k: int = 10) -> DataFrame:
    """Most-played artists among records carrying a top tag verbatim, as SQL."""
    top_tags(spark, tables_dir, n_tags).createOrReplaceTempView("top_artist_tags")
    return G.run_sql(spark, G.TOP_IN_TOP_TAGS_SQL, register_tagged_artists(spark, tables_dir), top="top_artist_tags", k=k)


def most_tagged_artists(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Records (pooled by name and play count) with the most tags, as SQL."""
    return G.run_sql(spark, G.MOST_TAGGED_SQL, register_artists(spark, tables_dir), k=k)


def top_tags_per_country(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each catalogue country's ``k`` most frequent tags."""
    return G.top_tags_per_group(read_table(spark, tables_dir, ARTISTS), "tags_lastfm", "country_mb", k)


def related_tags(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every listening-site tag, the ``k`` others found on most of the same records."""
    return G.related_tags(read_table(spark, tables_dir, ARTISTS), "tags_lastfm", k)


def artist_tags_exploded(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Write the long ``(record, tag)`` table as a new table version and read it back."""
    root = table_root or os.path.join(shared_dir(spark), "tables", "artist_tags_exploded")
    path = write_version(G.exploded_tags(read_table(spark, tables_dir, ARTISTS)), root)
    return spark.read.parquet(path)


def approx_distinct_tags(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct normalised tags."""
    occ = G.tag_occurrences(read_table(spark, tables_dir, ARTISTS), "tags_lastfm")
    return occ.agg(F.approx_count_distinct("tag", rsd).cast("bigint").alias("distinct_tags"))


def approx_top_tags(spark: SparkSession, tables_dir: str, k: int = 10, eps: float = 0.001) -> DataFrame:
    """``k`` of the most frequent tags, found with a sketch and counted exactly."""
    occ = G.tag_occurrences(read_table(spark, tables_dir, ARTISTS), "tags_lastfm")
    return sketches.approx_top_k(occ, F.array("tag"), k, eps, name="tag").withColumnRenamed("count", "cnt")


# Reference SQL (DuckDB) over a view named after each table.

_PIECES = """
WITH pieces AS (
    SELECT unnest(string_split(tags_lastfm, ';')) AS piece FROM artists WHERE tags_lastfm IS NOT NULL
), counts AS (
    SELECT lower(trim(piece, ' ')) AS tag, CAST(count(*) AS BIGINT) AS cnt
    FROM pieces WHERE piece <> '' GROUP BY 1
)"""

TAG_COUNTS_SQL = _PIECES + "\nSELECT tag, cnt FROM counts\n"

TOP_TAG_SQL = _PIECES + "\nSELECT tag, cnt FROM counts ORDER BY cnt DESC, tag ASC LIMIT 1\n"

TOP_TAGS_SQL = _PIECES + "\nSELECT tag, cnt FROM counts ORDER BY cnt DESC, tag ASC LIMIT 10\n"

TOP_ARTIST_BY_SCROBBLES_SQL = """
SELECT artist_mb AS artist,
       CASE WHEN regexp_full_match(scrobbles_lastfm, '[0-9]+') THEN TRY_CAST(scrobbles_lastfm AS BIGINT) END
           AS scrobbles
FROM artists
ORDER BY 2 DESC NULLS LAST, 1 DESC NULLS LAST
LIMIT 1
"""

TOP_ARTISTS_IN_TOP_TAGS_SQL = _PIECES + """
, top AS (SELECT tag FROM counts ORDER BY cnt DESC, tag ASC LIMIT 10),
raw AS (
    SELECT artist_lastfm, scrobbles_lastfm, unnest(string_split(tags_lastfm, ';')) AS piece
    FROM artists WHERE tags_lastfm IS NOT NULL
),
grp AS (
    SELECT artist_lastfm AS artist, max(scrobbles_lastfm) AS scrobbles
    FROM raw WHERE piece IN (SELECT tag FROM top) GROUP BY artist_lastfm
)
SELECT artist, scrobbles FROM grp
ORDER BY CASE WHEN regexp_full_match(scrobbles, '[0-9]+') THEN TRY_CAST(scrobbles AS BIGINT) END DESC NULLS LAST,
         artist ASC NULLS FIRST
LIMIT 10
"""

MOST_TAGGED_ARTISTS_SQL = """
WITH per_row AS (
    SELECT artist_lastfm, scrobbles_lastfm,
           CASE WHEN tags_lastfm IS NULL THEN 0
                ELSE len(list_filter(string_split(tags_lastfm, ';'), lambda x: x <> '')) END AS n
    FROM artists
), g AS (
    SELECT artist_lastfm, scrobbles_lastfm, CAST(sum(n) AS BIGINT) AS tag_cnt
    FROM per_row GROUP BY artist_lastfm, scrobbles_lastfm
)
SELECT artist_lastfm, scrobbles_lastfm, tag_cnt FROM g WHERE tag_cnt > 0
ORDER BY tag_cnt DESC, scrobbles_lastfm DESC NULLS LAST, artist_lastfm ASC NULLS FIRST
LIMIT 3
"""

TOP_TAGS_PER_COUNTRY_SQL = """
WITH pieces AS (
    SELECT country_mb, unnest(string_split(tags_lastfm, ';')) AS piece
    FROM artists WHERE tags_lastfm IS NOT NULL
), counts AS (
    SELECT country_mb, lower(trim(piece, ' ')) AS tag, CAST(count(*) AS BIGINT) AS cnt
    FROM pieces WHERE piece <> '' GROUP BY 1, 2
), ranked AS (
    SELECT country_mb, CAST(row_number() OVER (PARTITION BY country_mb ORDER BY cnt DESC, tag ASC) AS INTEGER)
               AS rank, tag, cnt
    FROM counts
)
SELECT country_mb, rank, tag, cnt FROM ranked WHERE rank <= 5
"""

RELATED_TAGS_SQL = """
WITH records AS (
    SELECT row_number() OVER () AS record, string_split(tags_lastfm, ';') AS pieces FROM artists WHERE tags_lastfm IS NOT NULL
), pieces AS (
    SELECT record, unnest(pieces) AS piece FROM records
), carried AS (
    SELECT DISTINCT record, lower(trim(piece, ' ')) AS tag FROM pieces WHERE piece <> ''
), pairs AS (
    SELECT a.tag, b.tag AS related, CAST(count(*) AS BIGINT) AS cnt
    FROM carried a JOIN carried b ON a.record = b.record AND a.tag <> b.tag GROUP BY ALL
), ranked AS (
    SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY cnt DESC, related ASC) AS INTEGER) AS rank, related, cnt FROM pairs
)
SELECT tag, rank, related, cnt FROM ranked WHERE rank <= 5
"""

ARTIST_TAGS_EXPLODED_SQL = """
WITH p AS (
    SELECT mbid, artist_lastfm, scrobbles_lastfm, string_split(tags_lastfm, ';') AS parts
    FROM artists WHERE tags_lastfm IS NOT NULL
), e AS (
    SELECT mbid, artist_lastfm, scrobbles_lastfm,
           unnest(generate_series(1, len(parts))) AS position, unnest(parts) AS raw
    FROM p
)
SELECT mbid, CAST(position AS INTEGER) AS position, lower(trim(raw, ' ')) AS tag, raw, artist_lastfm,
       CASE WHEN regexp_full_match(scrobbles_lastfm, '[0-9]+') THEN TRY_CAST(scrobbles_lastfm AS BIGINT) END
           AS scrobbles
FROM e WHERE raw <> ''
"""
