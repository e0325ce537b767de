"""Price and rating moments: direct, grouped, merged from partials and rolled up.

All groupings use Spark's partial aggregation, so a host or listing that
owns a large share of the rows costs one partial row per input partition
before the shuffle, never a single overloaded task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators import moments as M
from stratum.session import read_table


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


def listing_price_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, population variance and count of non-null nightly prices."""
    return M.moments(_listings(spark, tables_dir), "price")


def price_moments_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price moments per (district, room type)."""
    return M.moments(_listings(spark, tables_dir), "price", ["neighbourhood_group", "room_type"])


def host_price_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price moments per host; a few hosts own a large share of listings."""
    return M.moments(_listings(spark, tables_dir), "price", ["host_id"])


def lineitem_price_moments_by_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extended-price moments per return flag, NaN counted as missing."""
    lines = read_table(spark, tables_dir, "lineitem")
    return M.moments(lines, "l_extendedprice", ["l_returnflag"], drop_nan=True)


def review_rating_moments_by_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating moments per listing over distinct reviews.

    Redelivered copies are dropped on a three-column projection (a narrow
    shuffle on ``review_id``); the listing grouping then pre-aggregates per
    partition, so the listing holding a tenth of all reviews is no hot spot.
    """
    reviews = read_table(spark, tables_dir, "reviews").select("review_id", "listing_id", "rating")
    distinct = reviews.dropDuplicates(["review_id"])
    return M.moments(distinct, "rating", ["listing_id"])


def neighbourhood_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(neighbourhood_group, neighbourhood, mean, var, count)`` partials."""
    return M.moments(_listings(spark, tables_dir), "price", ["neighbourhood_group", "neighbourhood"])


def merge_price_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-district mean price merged from per-neighbourhood ``(mean, count)`` partials."""
    partials = M.mean_count(_listings(spark, tables_dir), "price", ["neighbourhood_group", "neighbourhood"])
    return M.merge_means(partials, ["neighbourhood_group"])


def merge_price_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-district price moments merged from per-neighbourhood partials."""
    return M.merge_moments(neighbourhood_partials(spark, tables_dir), ["neighbourhood_group"])


def price_moments_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moments per neighbourhood, per district (merged from neighbourhoods) and
    for the whole city (merged from districts)."""
    nb = neighbourhood_partials(spark, tables_dir)
    groups = M.merge_moments(nb, ["neighbourhood_group"])
    city = M.merge_moments(groups, [])
    cols = ["level", "neighbourhood_group", "neighbourhood", "mean", "var", "count"]
    return (
        nb.select(F.lit("neighbourhood").alias("level"), "neighbourhood_group", "neighbourhood",
                  "mean", "var", "count")
        .unionByName(groups.select(F.lit("group").alias("level"), "neighbourhood_group",
                                   F.lit(None).cast("string").alias("neighbourhood"), "mean", "var", "count"))
        .unionByName(city.select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("neighbourhood_group"),
                                 F.lit(None).cast("string").alias("neighbourhood"), "mean", "var", "count"))
        .select(*cols)
    )


# Reference SQL (DuckDB).

def _moments_sql(table: str, value: str, keys: list[str], where: str = "") -> str:
    k = ", ".join(keys)
    sel = (k + ", ") if keys else ""
    group = f" GROUP BY {k}" if keys else ""
    return (
        f"SELECT {sel}avg(CAST({value} AS DOUBLE)) AS mean, var_pop(CAST({value} AS DOUBLE)) AS var, "
        f"CAST(count({value}) AS BIGINT) AS count FROM {table}{where}{group}"
    )


LISTING_PRICE_MOMENTS_SQL = _moments_sql("listings", "price", [])
PRICE_MOMENTS_BY_GROUP_SQL = _moments_sql("listings", "price", ["neighbourhood_group", "room_type"])
HOST_PRICE_MOMENTS_SQL = _moments_sql("listings", "price", ["host_id"])
LINEITEM_PRICE_MOMENTS_BY_FLAG_SQL = _moments_sql(
    "(SELECT l_returnflag, CASE WHEN NOT isnan(l_extendedprice) THEN l_extendedprice END AS v FROM lineitem)",
    "v", ["l_returnflag"])
REVIEW_RATING_MOMENTS_BY_LISTING_SQL = _moments_sql(
    "(SELECT DISTINCT review_id, listing_id, rating FROM reviews)", "rating", ["listing_id"])
MERGE_PRICE_MEANS_SQL = """
SELECT neighbourhood_group, avg(CAST(price AS DOUBLE)) AS mean, CAST(count(price) AS BIGINT) AS count
FROM listings GROUP BY neighbourhood_group
"""
MERGE_PRICE_MOMENTS_SQL = _moments_sql("listings", "price", ["neighbourhood_group"])
PRICE_MOMENTS_ROLLUP_SQL = (
    "SELECT 'neighbourhood' AS level, neighbourhood_group, neighbourhood, mean, var, count FROM ("
    + _moments_sql("listings", "price", ["neighbourhood_group", "neighbourhood"]) + ")\nUNION ALL\n"
    + "SELECT 'group', neighbourhood_group, NULL, mean, var, count FROM ("
    + _moments_sql("listings", "price", ["neighbourhood_group"]) + ")\nUNION ALL\n"
    + "SELECT 'all', NULL, NULL, mean, var, count FROM (" + _moments_sql("listings", "price", []) + ")"
)
