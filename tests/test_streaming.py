"""Streams resume from their checkpoint without loss or double counting."""

import datetime as dt
import math

from pyspark.sql import functions as F

from stratum.operators import moments as M
from stratum.operators import text as X
from stratum.session import new_work_path
from stratum.streaming import jobs


def _listings(spark, rows):
    base = {f.name: None for f in jobs.LISTINGS_SCHEMA.fields}
    data = [dict(base, id=i, neighbourhood_group=g, price=p, host_id=1, neighbourhood="n", latitude=0.0,
                 longitude=0.0, room_type="r", minimum_nights=1, number_of_reviews=0, availability_365=0)
            for i, g, p in rows]
    return spark.createDataFrame(data, jobs.LISTINGS_SCHEMA)


def _as_dict(df):
    return {r["neighbourhood_group"]: (r["mean"], r["var"], r["count"]) for r in df.collect()}


def test_price_stream_restarts_without_double_counting(spark):
    src, ckpt, out = (new_work_path(spark, n) for n in ("src", "ckpt", "out"))
    first = _listings(spark, [(1, "a", 100), (2, "a", 300), (3, "b", None)])
    second = _listings(spark, [(4, "a", 200), (5, "c", 50), (2, "a", 300)])  # a repeated row counts again
    first.write.parquet(src)
    after_one = _as_dict(jobs.price_moments(spark, src, ckpt, out))
    assert after_one["a"][2] == 2 and after_one["b"] == (None, None, 0)
    again = _as_dict(jobs.price_moments(spark, src, ckpt, out))  # restart, nothing new
    assert again == after_one
    second.write.mode("append").parquet(src)
    final = _as_dict(jobs.price_moments(spark, src, ckpt, out))
    batch = _as_dict(M.moments(first.unionByName(second), "price", ["neighbourhood_group"]))
    assert set(final) == set(batch)
    for g, (m, v, n) in batch.items():
        assert final[g][2] == n
        if n:
            assert math.isclose(final[g][0], m) and math.isclose(final[g][1], v, abs_tol=1e-9)


def test_review_stream_drops_redeliveries_across_batches(spark):
    src, ckpt, out = (new_work_path(spark, n) for n in ("rsrc", "rckpt", "rout"))
    t0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    schema = jobs.REVIEWS_SCHEMA
    # Made-up reviews for the test; review 2 is delivered twice, once in each batch.
    a = [(1, 10, 7, t0, t0, 5, "Good room, good view!"), (2, 10, 8, t0, t0 + dt.timedelta(hours=1), 4, "Room OK")]
    b = [(2, 10, 8, t0, t0 + dt.timedelta(hours=1), 4, "Room OK"),
         (3, 11, 9, t0 - dt.timedelta(days=300), t0 + dt.timedelta(hours=2), None, "late but kept")]
    spark.createDataFrame(a, schema).write.parquet(src)
    jobs.review_term_frequencies(spark, src, ckpt, out)
    spark.createDataFrame(b, schema).write.mode("append").parquet(src)
    got = jobs.review_term_frequencies(spark, src, ckpt, out)
    all_rows = spark.createDataFrame(a + b, schema)
    expected = X.term_frequencies(X.documents(all_rows, "review_id", "review"), "review_id", "review")
    key = F.struct("review_id", "term", "term_freq")
    assert sorted(r[0] for r in got.select(key).collect()) == sorted(r[0] for r in expected.select(key).collect())
    assert got.where("review_id = 3").count() == 3


def test_review_stream_counts_reviews_that_arrive_days_out_of_order(spark):
    src, ckpt, out = (new_work_path(spark, n) for n in ("dsrc", "dckpt", "dout"))
    t0 = dt.datetime(2020, 1, 9, tzinfo=dt.timezone.utc)
    # Made-up reviews for the test; the second file was held up for three days.
    for i, at in ((1, t0), (2, t0 - dt.timedelta(days=3)), (1, t0)):
        spark.createDataFrame([(i, 10, 7, at, at, 5, "fine")], jobs.REVIEWS_SCHEMA).write.mode("append").parquet(src)
        got = jobs.review_term_frequencies(spark, src, ckpt, out)
    assert sorted(r["review_id"] for r in got.collect()) == [1, 2]
