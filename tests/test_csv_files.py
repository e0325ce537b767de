"""Jobs on CSV files, read whole and cut into small splits, against Python's csv module and brute force."""

import csv
import gzip
import io
import logging
import re
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.operators import text as T
from stratum.plans import csv_jobs as C
from stratum.plans import text_jobs as X
from stratum.sources import csv as S
from stratum.sources import exports
from test_regression import brute_descent


@pytest.fixture(params=["whole files", "small splits"])
def splits(spark, request):
    """Files read in one piece each, or cut every few hundred bytes."""
    small = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in small}
    if request.param == "small splits":
        for name, value in small.items():
            spark.conf.set(name, value)
    yield request.param
    for name, value in before.items():
        spark.conf.set(name, value)


def write_exports(folder, prices):
    """Made-up exports: three layouts of header, awkward names, short lines and empty prices."""
    folder.mkdir()
    names = ['plain', '"comma, inside"', '"first half\nsecond, half"', "it's \\ 5\" wide", '"', "", " padded ", "\x01tab\t"]
    for file, (header, after) in enumerate([("id,name,price,nights,avail", ",2,30"), ("id,name,price,a,b,c", ",1,2,3"), ("id,name,price,avail\r", ",1\r")]):
        rows = [header]
        for i, price in enumerate(prices[file::3]):
            rows.append(f"{i},{names[i % len(names)]},{price}{after}")
            if i % 7 == 0:
                rows.append("cut,2")
                rows.append("")
        text = "\n".join(rows) + "\n"
        if file == 2:
            (folder / "last.csv.gz").write_bytes(gzip.compress(text.encode()))
        else:
            (folder / f"part {file}.csv").write_text(text)
    (folder / "other.csv").write_text("a,b\n1,2\n")
    (folder / "empty.csv").write_text("")


def test_prices_come_from_every_split_of_every_file(spark, tmp_path, splits):
    prices = [i * 37 % 1009 for i in range(600)]
    write_exports(tmp_path / "exports here", [p if p % 11 else "" for p in prices])
    kept = [p for p in prices if p % 11]
    row = C.price_moments_from_files(spark, str(tmp_path / "exports here")).collect()
    assert len(row) == 1 and row[0]["count"] == len(kept)
    assert row[0]["mean"] == pytest.approx(statistics.fmean(kept)) and row[0]["var"] == pytest.approx(statistics.pvariance(kept))
    values = exports.ragged_file_values(spark, str(tmp_path / "exports here"), "price")
    assert Counter(r["value"] for r in values.collect()) == Counter(kept)


def test_only_the_first_line_is_a_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,price\n1,1000000001\n2,1000000002\n3,1000000003\n")
    row = C.price_moments_from_files(spark, str(tmp_path)).first()
    assert row["var"] == pytest.approx(2 / 3) and row["count"] == 3
    (tmp_path / "b.csv").write_text("id,price\n1,5\nid,price\n")
    with pytest.raises(Exception, match="price is not an integer"):
        C.price_moments_from_files(spark, str(tmp_path)).collect()
    (tmp_path / "none").mkdir()
    (tmp_path / "none" / "c.csv").write_text("id,price\n")
    assert tuple(C.price_moments_from_files(spark, str(tmp_path / "none")).first()) == (None, None, 0)


def test_rows_are_numbered_in_file_order(spark, tmp_path, splits):
    numbers = np.random.default_rng(1).integers(0, 10**6, 2000).tolist()
    (tmp_path / "n.csv").write_text("n\n" + "\n".join(map(str, numbers)) + "\n")
    rows = S.with_line_numbers(S.read_csv(spark, str(tmp_path / "n.csv"), "n long", multi_line=False), ["n"])
    assert [r["n"] for r in rows.orderBy("line").collect()] == numbers
    assert [r["line"] for r in rows.select("line").orderBy("line").collect()] == list(range(1, 2001))
    assert splits == "whole files" or rows.rdd.getNumPartitions() > 1


def test_parts_are_numbered_in_the_order_of_the_sort(spark, tmp_path, splits):
    preds = spark.range(0, 3000, 1, 5).select((F.col("id") * 7919 % 3001).alias("line")).withColumns(
        {"true": F.col("line") / 3, "pred": F.col("line") * 1.5})
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        C.write_predictions(preds, str(tmp_path / "p"), "line", single_file=False)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(list((tmp_path / "p").glob("part-*"))) > 1
    back = C.read_predictions(spark, str(tmp_path / "p")).orderBy("line").collect()
    assert [r["pred"] for r in back] == [r["line"] * 1.5 for r in preds.orderBy("line").collect()]


def write_labelled(path, rows):
    path.write_text("a,b.c,y\n" + "".join(",".join(map(str, r)) + "\n" for r in rows))


def test_validation_job_on_two_csv_files(spark, tmp_path, splits, caplog):
    draw = np.random.default_rng(2)
    train, test = draw.integers(0, 9, (200, 3)), draw.integers(0, 9, (61, 3))
    write_labelled(tmp_path / "train.csv", train)
    write_labelled(tmp_path / "test.csv", test)
    with caplog.at_level(logging.INFO, "stratum.regression"):
        got = C.cv_job_from_files(spark, str(tmp_path / "train.csv"), str(tmp_path / "test.csv"), 3, 40, 1e-3, str(tmp_path / "out"))
    preds = []
    for fold in range(3):
        rest = np.array([p for p in range(198) if p // 66 != fold])
        w, _ = brute_descent(train[rest, :2], train[rest, 2], 1e-3, 40, 2)
        preds.append(w[0] + test[:, :2] @ w[1:])
    rows = got.orderBy("line").collect()
    assert [(r["line"], r["true"]) for r in rows] == [(i + 1, float(y)) for i, y in enumerate(test[:, 2])]
    assert np.allclose([r["pred"] for r in rows], np.mean(preds, axis=0), rtol=1e-12)
    assert len(re.findall("training loss", caplog.text)) == 12 and len(re.findall("validation loss", caplog.text)) == 3
    written = [line for part in sorted((tmp_path / "out").glob("part-*")) for line in part.read_text().splitlines()]
    assert written[0] == "true,pred"
    assert [tuple(map(float, line.split(","))) for line in written if line != "true,pred"] == [(r["true"], r["pred"]) for r in rows]


@pytest.mark.parametrize("value", ["x", ""])
def test_validation_job_refuses_bad_values(spark, tmp_path, value):
    write_labelled(tmp_path / "good.csv", [(1, 2, 3)] * 6)
    write_labelled(tmp_path / "bad.csv", [(1, 2, 3)] * 6 + [(1, value, 3)])
    with pytest.raises(Exception):
        C.cv_job_from_files(spark, str(tmp_path / "bad.csv"), str(tmp_path / "good.csv"), 2, 3, 1e-3, str(tmp_path / "out"))


# Made-up reviews: copies, line breaks, quotes, commas, nothing at all.
REVIEWS = ["Good room, good view", "Good room, good view", 'room "with"\na view, room', "", None, "!!!", "Café room", "view a", "zzz"]


def term_weights(texts, n_top):
    """Per text with a vocabulary term, its count of each top term over the texts that have the term."""
    words = [[w for w in re.sub("[^0-9a-zA-Z ]+", "", (t or "").lower()).split(" ") if w] for t in texts]
    frequency = Counter(w for ws in words for w in set(ws))
    top = sorted(frequency, key=lambda w: (-frequency[w], w))[:n_top]
    rows = [tuple(round(ws.count(w) / frequency[w], 7) for w in top) for ws in words]
    return top, [(i, row) for i, row in enumerate(rows) if any(row)]


def test_matrix_of_a_csv_without_a_key_keeps_equal_records_apart(spark, tmp_path):
    text = io.StringIO()
    writer = csv.writer(text, lineterminator="\n")
    writer.writerow(["Review", "Rating"])
    writer.writerows((r, i) for i, r in enumerate(REVIEWS))
    (tmp_path / "r.csv").write_text(text.getvalue())
    matrix = C.keyless_csv_tf_idf_matrix(spark, str(tmp_path / "r.csv"), 4)
    _, expected = term_weights(REVIEWS, 4)
    assert matrix.columns == ["w01", "w02", "w03", "w04"]
    assert sorted(map(tuple, matrix.collect())) == sorted(row for _, row in expected)


def test_matrix_named_by_terms_holds_their_weights(spark, tmp_path):
    rows = spark.createDataFrame([(i, r) for i, r in enumerate(REVIEWS)] * 2, "review_id long, review string")  # each delivered twice
    top, expected = term_weights(REVIEWS, 3)
    matrix = X.term_named_matrix(rows, "review_id", "review", 3)
    assert matrix.columns == ["review_id", *(f"t_{t}" for t in top)]
    assert [(r[0], tuple(r)[1:]) for r in matrix.collect()] == expected
    path = S.write_csv(rows.limit(len(REVIEWS)), str(tmp_path / "reviews"))
    assert C.csv_tf_idf_matrix(spark, path, 3).collect() == matrix.collect()


def test_ids_of_stored_documents_do_not_change(spark):
    docs = T.with_document_ids(spark.createDataFrame([("a",)] * 50, "text string").repartition(3))
    first = sorted(r["doc_id"] for r in docs.collect())
    assert len(set(first)) == 50 and first == sorted(r["doc_id"] for r in docs.repartition(2).collect())
