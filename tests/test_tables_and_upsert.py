"""Versioned tables and the batch upsert of summaries."""

import math

from stratum.session import new_work_path
from stratum.sources.tables import committed_tags, committed_versions, read_version, write_version
from stratum.streaming import upsert

KEYS = ["neighbourhood_group", "room_type"]
SCHEMA = "neighbourhood_group string, room_type string, price bigint"


def test_versions_are_appended_and_replayed_once(spark):
    root = new_work_path(spark, "versions")
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    p0 = write_version(a, root)
    p1 = write_version(b, root)
    assert sorted(committed_versions(spark, root)) == [0, 1]
    assert write_version(a, root, version=1) == p1  # already committed: left as it is
    assert [r["x"] for r in read_version(spark, root).collect()] == [2]
    assert [r["x"] for r in read_version(spark, root, 0).collect()] == [1] and p0 != p1


def test_upsert_applies_each_batch_once_in_any_order(spark):
    rows = [("a", "x", 1), ("a", "x", 3), ("b", "y", None), ("a", "x", 1), ("c", "z", 10), ("a", "x", 3)]
    batches = [rows[:2], rows[2:4], rows[4:]]
    results = []
    for order in ([0, 1, 2], [2, 0, 1]):
        store = new_work_path(spark, "upsert")
        for i in order:
            upsert.apply_batch(spark, store, spark.createDataFrame(batches[i], SCHEMA), f"2024-06-0{i}", KEYS, "price")
        # A restart replays a batch: it is recognised by its id and skipped.
        assert not upsert.apply_batch(spark, store, spark.createDataFrame(batches[order[0]], SCHEMA),
                                      f"2024-06-0{order[0]}", KEYS, "price")
        assert committed_tags(spark, store) == {f"batch2024-06-0{i}" for i in range(3)}
        results.append({(r[0], r[1]): (r["mean"], r["var"], r["count"]) for r in upsert.read_store(spark, store).collect()})
    for got in results:
        assert got[("a", "x")][2] == 4 and math.isclose(got[("a", "x")][0], 2.0) and math.isclose(got[("a", "x")][1], 1.0)
        assert got[("b", "y")] == (None, None, 0)
        assert got[("c", "z")] == (10.0, 0.0, 1)
