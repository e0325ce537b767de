"""Hand-checked cases for tags, text and moments on small rows built here."""

import math
import re

import pytest
from pyspark.sql import functions as F

from stratum.operators import moments as M
from stratum.operators import tags as G
from stratum.operators import text as T


def _artists(spark):
    rows = [
        ("ann", "900", "rock; Pop;;"),
        ("ann", "1000", "rock"),
        ("bob", "1000", "Rock; pop; "),
        ("cy", None, "jazz"),
        ("dee", "95", "pop;jazz; POP"),
        ("eve", "5", ""),
        ("fay", "7", None),
    ]
    df = spark.createDataFrame(rows, "name string, score string, tags string")
    return df.select(
        F.col("name").alias("artist_mb"), F.col("name").alias("artist_lastfm"),
        F.col("score").alias("scrobbles_lastfm"), F.col("tags").alias("tags_lastfm"),
    )


def test_tag_counts_keep_space_pieces(spark):
    got = {r["tag"]: r["cnt"] for r in G.tag_counts(_artists(spark), "tags_lastfm").collect()}
    assert got == {"pop": 4, "rock": 3, "jazz": 2, "": 1}


def test_top_artist_tie_goes_to_greater_name(spark):
    _artists(spark).createOrReplaceTempView("edge_artists")
    row = G.run_sql(spark, G.TOP_ARTIST_SQL, "edge_artists").collect()[0]
    assert (row["artist"], row["scrobbles"]) == ("bob", 1000)


def test_top_in_top_tags_matches_raw_pieces(spark):
    G.tagged_records(_artists(spark)).createOrReplaceTempView("edge_tagged")
    G.top_tags(_artists(spark), "tags_lastfm", 2).createOrReplaceTempView("edge_top")
    got = [tuple(r) for r in G.run_sql(spark, G.TOP_IN_TOP_TAGS_SQL, "edge_tagged", top="edge_top", k=10).collect()]
    # 'bob' has only ' pop' and 'Rock'; '900' beats '1000' as text for ann.
    assert got == [("ann", "900"), ("dee", "95")]


def test_top_tag_counts_normalised_tags(spark):
    G.tagged_records(_artists(spark)).createOrReplaceTempView("edge_tagged")
    assert [tuple(r) for r in G.run_sql(spark, G.TOP_TAG_SQL, "edge_tagged", k=9).collect()] == [("pop", 4), ("rock", 3), ("jazz", 2), ("", 1)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_most_tagged_ignores_missing_lists(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = [("ann", "1", "rock;pop"), ("ann", "1", None)]
        spark.createDataFrame(rows, "artist_lastfm string, scrobbles_lastfm string, tags_lastfm string").createOrReplaceTempView("edge_missing")
        assert [tuple(r) for r in G.run_sql(spark, G.MOST_TAGGED_SQL, "edge_missing", k=3).collect()] == [("ann", "1", 2)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_most_tagged_counts_space_pieces(spark):
    _artists(spark).createOrReplaceTempView("edge_artists")
    got = [tuple(r) for r in G.run_sql(spark, G.MOST_TAGGED_SQL, "edge_artists", k=3).collect()]
    assert got == [("dee", "95", 3), ("bob", "1000", 3), ("ann", "900", 2)]


def test_tokens_delete_rather_than_space(spark):
    rows = [(1, "Good room, good view!"), (2, "Room was OK\nid 7"), (3, "Café id: good"),
            (4, "!!!"), (5, None), (6, "zzz")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    toks = T.tokenize(docs, "doc_id", "text").orderBy("doc_id", "position").collect()
    by_doc = {}
    for r in toks:
        by_doc.setdefault(r["doc_id"], []).append(r["term"])
    assert by_doc == {1: ["good", "room", "good", "view"], 2: ["room", "was", "okid", "7"],
                      3: ["caf", "id", "good"], 6: ["zzz"]}
    tf = T.term_frequencies(docs, "doc_id", "text")
    vocab = T.vocabulary(T.document_frequencies(tf, "doc_id"), 2)
    assert [r["term"] for r in vocab.orderBy("rank").collect()] == ["good", "room"]
    matrix = T.rank_matrix(T.tf_idf(tf, vocab, "doc_id"), "doc_id", 2).orderBy("doc_id").collect()
    assert [tuple(r) for r in matrix] == [(1, 1.0, 0.5), (2, 0.0, 0.5), (3, 0.5, 0.0)]


def test_terms_are_counted_text_by_text(spark):
    # Made-up texts for the test; the key 1 stands on two rows.
    docs = spark.createDataFrame([(1, "b a  B b"), (1, "a"), (2, None), (3, " !"), (None, "c")], "doc_id bigint, text string")
    rows = T.term_frequencies(docs, "doc_id", "text", distinct=True).collect()
    assert sorted(map(tuple, rows), key=str) == [(1, "a", 1), (1, "a", 1), (1, "b", 3), (None, "c", 1)]
    rows = T.term_frequencies(docs, "doc_id", "text").collect()
    assert sorted(map(tuple, rows), key=str) == [(1, "a", 2), (1, "b", 3), (None, "c", 1)]


def test_merge_of_partials(spark):
    partials = spark.createDataFrame([("a", 2.0, 1.0, 2), ("a", 7.0, 8.0 / 3, 3), ("b", None, None, 0)],
                                     "g string, mean double, var double, count bigint")
    got = {r["g"]: (r["mean"], r["var"], r["count"]) for r in M.merge_moments(partials, ["g"]).collect()}
    assert got["a"][2] == 5 and math.isclose(got["a"][0], 5.0) and math.isclose(got["a"][1], 8.0)
    assert got["b"] == (None, None, 0)


def test_partials_of_one_group_are_merged_in_shares(spark):
    # A million partials of two values each, 1e9 + i and 1e9 + i + 2.
    n = 1_000_000
    partials = spark.range(n).select((F.col("id") % 100 + 1e9 + 1).alias("mean"), F.lit(1.0).alias("var"), F.lit(2).cast("long").alias("count"), "id")
    merged = M.merge_moments(partials)
    row = merged.first()
    assert row["count"] == 2 * n and math.isclose(row["mean"], 1e9 + 50.5)
    assert math.isclose(row["var"], 1 + (100**2 - 1) / 12, rel_tol=1e-9)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\([^)]*__share__#", plan)


def test_variance_of_large_values(spark):
    df = spark.createDataFrame([(1e9 + 1,), (1e9 + 2,), (1e9 + 3,)], "x double")
    r = M.moments(df, "x").collect()[0]
    assert math.isclose(r["var"], 2 / 3, rel_tol=1e-9) and r["count"] == 3


def test_no_values_give_nulls(spark):
    df = spark.createDataFrame([(None,)], "x double")
    r = M.moments(df, "x").collect()[0]
    assert (r["mean"], r["var"], r["count"]) == (None, None, 0)
    empty = spark.createDataFrame([], "mean double, var double, count bigint")
    r = M.merge_moments(empty, []).collect()[0]
    assert (r["mean"], r["var"], r["count"]) == (None, None, 0)


def test_merge_is_independent_of_nesting(spark):
    values = spark.range(0, 1000).select((F.col("id") % 7).alias("g"), (F.col("id") * 1.5 + 1e9).alias("x"))
    direct = {r["g"]: r for r in M.moments(values, "x", ["g"]).collect()}
    fine = M.moments(values.withColumn("s", F.col("x") % 13), "x", ["g", "s"])
    merged = {r["g"]: r for r in M.merge_moments(fine, ["g"]).collect()}
    for g, r in direct.items():
        assert merged[g]["count"] == r["count"]
        assert math.isclose(merged[g]["mean"], r["mean"], rel_tol=1e-12)
        assert math.isclose(merged[g]["var"], r["var"], rel_tol=1e-9)


def test_null_group_keys_are_groups(spark):
    schema = "g string, mean double, var double, count bigint"
    a = spark.createDataFrame([(None, 2.0, 1.0, 2), ("x", 1.0, 0.0, 1), ("y", None, None, 0)], schema)
    b = spark.createDataFrame([(None, 7.0, 8.0 / 3, 3), ("z", 4.0, 0.0, 2), ("y", 3.0, 1.0, 2)], schema)
    merged = {r["g"]: (r["mean"], r["var"], r["count"]) for r in M.merge_moments(a.unionByName(b), ["g"]).collect()}
    combined = {r["g"]: (r["mean"], r["var"], r["count"]) for r in M.combine(a, b, ["g"]).collect()}
    for got in (merged, combined):
        assert set(got) == {None, "x", "y", "z"}
        assert got[None][2] == 5 and math.isclose(got[None][0], 5.0) and math.isclose(got[None][1], 8.0)
        assert got["y"] == (3.0, 1.0, 2)


def test_documents_without_a_key_get_ids(spark):
    docs = T.with_document_ids(spark.createDataFrame([("a b",), ("b",), ("a",)], "text string"))
    ids = [r["doc_id"] for r in docs.collect()]
    assert len(set(ids)) == 3
    tf = T.term_frequencies(docs, "doc_id", "text")
    df = {r["term"]: r["doc_freq"] for r in T.document_frequencies(tf, "doc_id").collect()}
    assert df == {"a": 2, "b": 2}
