"""Searches against brute force on small made-up rows, odd ones included."""

import math
import random
import re

import numpy as np

from stratum.llm import neighbours, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def ranking(docs, items, k):
    """Every document scored for every item, term by term."""
    counted = [(doc, terms(text)) for doc, text in docs]
    counted = [(doc, words) for doc, words in counted if words]
    n, total = len(counted), sum(len(words) for _, words in counted)
    out = []
    for item, text in items:
        scores = []
        for doc, words in counted:
            m, score = 50 + 50 * len(words) * n // total, 0
            for term in set(terms(text)):
                tf, df = words.count(term), sum(term in w for _, w in counted)
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 20 * m))
            if score and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_ranked_search_finds_what_scoring_every_text_finds(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "PIECE", 40)
    draw = random.Random(3)
    words = [f"{a}{b}" for a in ("the", "Été", "x9", "ß", "И") for b in range(12)]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, weights, k=draw.choice([1, 4, 20, 90])))) for i in range(300)]
    docs += [(400 + i, docs[7][1]) for i in range(20)]  # ties
    docs += [(500, None), (501, ""), (502, "-- !"), (503, "the0," * 5000), (None, docs[3][1]), (7, docs[7][1])]
    items = [(i, " ".join(draw.choices(words, k=draw.choice([1, 5, 80])))) for i in range(12)]
    items += [(20, docs[7][1]), (21, "unknown words"), (22, None), (23, "")]
    rows = spark.createDataFrame([(d, t, 1, "x") for d, t in docs], "doc_id long, text string, score int, item_id string").repartition(5)
    queries = spark.createDataFrame(items + items[:1] + [(None, "the0")], "item_id long, text string")
    got = ranked_search.best_texts(rows, queries, "doc_id", "text", "item_id", "text", k=10)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(ranking(docs, items, 10))
    assert ranked_search.best_texts(rows.limit(0), queries, "doc_id", "text", "item_id", "text", k=10).count() == 0
    assert ranked_search.best_texts(rows, queries.limit(0), "doc_id", "text", "item_id", "text", k=10).count() == 0


def test_lists_are_left_as_soon_as_the_ranking_is_final():
    import pyarrow as pa

    n = 5000
    part = pa.table({"id": pa.array(range(n), pa.int64()), "length": pa.array([10] * n, pa.int64()),
                     "terms": pa.array([[0, 1] if i < 3 else [0] for i in range(n)], pa.list_(pa.int32())),
                     "times": pa.array([[9, 9] if i < 3 else [1] for i in range(n)], pa.list_(pa.int64()))})
    lists = ranked_search.Lists(part, np.array([5, 9000]), n, 10 * n)
    ids, scores = lists.search(np.array([0, 1]), 2, 0)
    assert ids.tolist() == [0, 1] and scores[0] == scores[1] == 9005 * (9 * 10**9 // (9000 + 20 * 100))
    assert lists.search(np.array([0, 1]), 2, int(scores[0]) + 1)[0].size == 0


def test_neighbours_hold_nearly_all_true_ones_and_rank_copies_by_id(spark):
    draw = np.random.default_rng(5)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.standard_normal((1500, 24)))]
    rows += [(2000 + i, rows[0][1]) for i in range(300)]  # many copies of a query
    rows += [(3000 + i, (np.array(rows[50][1]) + draw.standard_normal(24) * 0.01).tolist()) for i in range(300)]
    odd = [(None, rows[0][1]), (4000, None), (4050, [0.0] * 24), (4100, [float("nan")] + [1.0] * 23), (4150, [None] + [1.0] * 23),
           (4200, []), (4250, [1.0, 2.0]), (4251, [2.0, 4.0]), (4300, [1e200] * 24)]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, score int, id string")
    got = neighbours.nearest_vectors(table.repartition(3), table.where("vec_id % 50 = 0"), "vec_id", "embedding", k=5)
    found = {}
    for row in got.orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row["rank"] == len(found[row.query_id])
    valid = [(i, np.array(v)) for i, v in rows] + [(4300, np.ones(24))]
    ids, unit = np.array([i for i, _ in valid]), np.array([v / np.linalg.norm(v) for _, v in valid])
    hits = 0
    queries = [i for i in ids.tolist() if i % 50 == 0]
    for query in queries:
        score = np.where(ids == query, -2, unit @ unit[ids.tolist().index(query)])
        true = np.lexsort((ids, -score.round(12)))[:5]
        hits += len(set(ids[true].tolist()) & {i for i, _ in found[query]})
        for near, cosine in found[query]:
            assert abs(score[ids.tolist().index(near)] - cosine) < 1e-12
    assert hits >= 0.9 * 5 * len(queries)
    assert [i for i, _ in found[0]] == [2000, 2001, 2002, 2003, 2004]
    assert [i for i, _ in found[2050]] == [0, 2000, 2001, 2002, 2003]
    assert [i for i, _ in found[4250]] == [4251]
    assert not {4000, 4050, 4100, 4150, 4200} & set(found)
    assert neighbours.nearest_vectors(table.limit(0), table, "vec_id", "embedding", k=5).count() == 0
    assert neighbours.nearest_vectors(table, table.limit(0), "vec_id", "embedding", k=5).count() == 0
