"""Reports on hosts and prices over distinct listings.

Listings are scraped again and again, so each job first drops repeated ids on
the few columns that it needs.  All groupings add up partial rows before they
shuffle: a host, district or listing with a large share of the rows is no hot spot.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.ml.descent import Moments, check_finite, descend
from stratum.session import read_table

KIND = ["neighbourhood_group", "room_type"]


def _listings(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings").select("id", *columns).dropDuplicates(["id"])


def _of_same_kind(listings: DataFrame, kinds: DataFrame) -> DataFrame:
    """Listings with the columns of their district and room type, nulls being alike."""
    other = kinds.select(*[F.col(c).alias(f"_{c}") for c in KIND], *[c for c in kinds.columns if c not in KIND])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KIND]
    return listings.join(other, same[0] & same[1]).drop(*[f"_{c}" for c in KIND])


def host_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: listings, their mean price, and the number and mean rating of their reviews.

    Reviews are counted per listing first, so a listing's price counts once
    and only one row per reviewed listing meets the listings.
    """
    reviews = read_table(spark, tables_dir, "reviews").select("review_id", "listing_id", "rating").dropDuplicates(["review_id"])
    rated = reviews.groupBy(F.col("listing_id").alias("id")).agg(
        F.count("*").alias("n"), F.count("rating").alias("n_rated"), F.sum("rating").alias("stars"))
    return _listings(spark, tables_dir, "host_id", "price").join(rated, "id", "left").groupBy("host_id").agg(
        F.count("*").alias("listings"), F.avg("price").alias("mean_price"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("reviews"),
        F.try_divide(F.sum("stars"), F.sum("n_rated")).alias("mean_rating"))


def listing_price_outliers(spark: SparkSession, tables_dir: str, deviations: int = 3) -> DataFrame:
    """Listings priced more than ``deviations`` standard deviations from the mean of their district and room type.

    The comparison is made on whole numbers, ``(n p - s)^2 > d^2 (n q - s^2)``
    with the sums ``s`` of prices and ``q`` of their squares, so a price exactly
    on the border is never an outlier.
    """
    priced = _listings(spark, tables_dir, *KIND, "price").where("price is not null").withColumn("p", F.col("price").cast("decimal(19,0)"))
    sums = priced.groupBy(*KIND).agg(
        F.count("*").cast("decimal(19,0)").alias("n"), F.sum("p").cast("decimal(19,0)").alias("s"), F.sum(F.col("p") * F.col("p")).alias("q"))
    kinds = sums.withColumn("spread", F.expr("n * q - s * s"))  # n^2 times the variance
    far = F.expr("cast(n * p - s as decimal(19,0)) * cast(n * p - s as decimal(19,0))") > F.col("spread") * deviations**2
    return _of_same_kind(priced, kinds).where(far).select(
        "id", "price", (F.col("s").cast("double") / F.col("n").cast("double")).alias("mean"),
        (F.sqrt(F.col("spread").cast("double")) / F.col("n").cast("double")).alias("sd"))


def kind_moments(kinds: list, room_types: list[str], districts: list[str]) -> tuple[np.ndarray, Moments]:
    """One row ``(1, room types, districts)`` of zeros and ones per kind of listing, and the moments of all prices."""
    x = np.array([[1.0] + [float(k["room_type"] == r) for r in room_types] + [float(k["neighbourhood_group"] == d) for d in districts]
                  for k in kinds])
    n = np.array([k["n"] for k in kinds], "f8")
    return x, Moments(int(n.sum()), x.T @ (n[:, None] * x), x.T @ np.array([k["total"] or 0 for k in kinds], "f8"))


def listing_price_estimates(spark: SparkSession, tables_dir: str, iters: int = 1001, rate: float = 0.1) -> DataFrame:
    """Every listing's price beside an estimate learned from the room types and districts of priced listings.

    Listings of one kind (room type and district) have equal features, so
    counts and price sums per kind hold all that the descent needs; only they
    reach the Spark driver, and their number follows the map, not the data.
    """
    listings = _listings(spark, tables_dir, *KIND, "price")
    kinds = listings.groupBy(*KIND).agg(F.count("price").alias("n"), F.sum("price").alias("total")).collect()
    estimates = [None] * len(kinds)
    if any(k["n"] for k in kinds):
        names = [sorted({k[c] for k in kinds} - {None}) for c in ("room_type", "neighbourhood_group")]
        x, sums = kind_moments(kinds, *names)
        estimates = (x @ check_finite(descend(sums, rate, iters, "half_mse")[0])).tolist()
    table = spark.createDataFrame([(k[KIND[0]], k[KIND[1]], e) for k, e in zip(kinds, estimates)],
                                  f"{KIND[0]} string, {KIND[1]} string, estimate double")
    return _of_same_kind(listings, F.broadcast(table)).select("id", "price", "estimate")


# Reference SQL (DuckDB).

HOST_REPORT_SQL = """
WITH l AS (SELECT DISTINCT id, host_id, price FROM listings),
r AS (SELECT l.host_id, v.rating FROM (SELECT DISTINCT review_id, listing_id, rating FROM reviews) v JOIN l ON v.listing_id = l.id),
per_host AS (SELECT host_id, count(*) AS reviews, avg(rating) AS mean_rating FROM r GROUP BY host_id)
SELECT host_id, count(*) AS listings, avg(price) AS mean_price,
       coalesce(any_value(reviews), 0) AS reviews, any_value(mean_rating) AS mean_rating
FROM l LEFT JOIN per_host USING (host_id) GROUP BY host_id
"""

LISTING_PRICE_OUTLIERS_SQL = """
WITH l AS (SELECT DISTINCT id, neighbourhood_group, room_type, price FROM listings WHERE price IS NOT NULL),
g AS (SELECT *, count(*) OVER w AS n, sum(price) OVER w AS s, sum(CAST(price AS HUGEINT) * price) OVER w AS q
      FROM l WINDOW w AS (PARTITION BY neighbourhood_group, room_type))
SELECT id, price, s / n AS mean, sqrt(CAST(n * CAST(q AS HUGEINT) - CAST(s AS HUGEINT) * CAST(s AS HUGEINT) AS DOUBLE)) / n AS sd
FROM g WHERE (n * price - s) * (n * price - s) > 9 * (n * q - s * s)
"""
