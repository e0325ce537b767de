"""CSV readers against Python's csv module, and the approximate summaries'
error guarantees against exact counts."""

import csv
import io
import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stratum.operators import sketches
from stratum.plans import csv_jobs as C
from stratum.plans import tag_jobs as G
from stratum.plans import text_jobs as X
from stratum.sources import csv as S
from stratum.sources import lines as L


def _lines(spark, text_by_chunk):
    rows, line_id = [], 0
    for chunk, text in text_by_chunk.items():
        for line in text.split("\n"):
            rows.append((line_id, chunk, line))
            line_id += 1
    return spark.createDataFrame(rows, "line_id bigint, chunk_id bigint, line string")


def test_ragged_price_by_offset_from_right(spark):
    # Made-up export for the test: quoted commas and a quoted line break.
    text = ('id,name,price,nights,avail\n1,plain,100,2,30\n2,"comma, inside",200,1,0\n'
            '3,"first half\nsecond half",300,5,10\n4,no price,,1,1\n400,1,1')
    vals = L.ragged_values(_lines(spark, {7: text}), "price").where("value IS NOT NULL")
    assert sorted(r["value"] for r in vals.collect()) == [100, 200, 300]
    r = C.price_variance(_lines(spark, {7: text})).first()
    assert (r["mean"], r["count"]) == (200.0, 3) and math.isclose(r["var"], 20000 / 3)


def test_ragged_price_fails_on_non_integer(spark):
    text = "id,name,price,nights,avail\n1,plain,12.5,2,30"
    with pytest.raises(Exception):
        L.ragged_values(_lines(spark, {1: text}), "price").collect()


def test_partials_are_independent_of_chunking(spark):
    head = "id,name,price,nights,avail"
    body = [f"{i},n{i},{i * 7 % 50 + 1000000000},1,1" for i in range(60)]
    one = C.price_variance(_lines(spark, {1: "\n".join([head] + body)})).first()
    many = C.price_variance(_lines(spark, {c: "\n".join([head] + body[c::4]) for c in range(4)})).first()
    assert one["count"] == many["count"] == 60
    # The exact population variance of these values is 215.5.
    assert math.isclose(one["var"], 215.5, rel_tol=1e-8) and math.isclose(many["var"], 215.5, rel_tol=1e-8)
    assert math.isclose(one["mean"], many["mean"], rel_tol=1e-15)


def _python_valid_records(lines: pd.DataFrame) -> dict:
    """``{first line_id: id}`` of valid records, by Python's csv reader and explicit type checks."""
    ints, floats = {0, 2, 9, 10, 11, 14}, {6, 7, 13}
    out = {}
    for _, chunk in lines.sort_values("line_id").groupby("chunk_id"):
        ids = chunk["line_id"].tolist()
        text = "\n".join(line[:-1] if line.endswith("\r") else line for line in chunk["line"])
        reader = csv.reader(io.StringIO(text, newline=""), strict=True)
        header = next(reader)
        while True:
            start = reader.line_num
            try:
                rec = next(reader)
            except StopIteration:
                break
            except csv.Error:
                continue
            if rec == header or len(rec) != 15:
                continue
            ok = True
            for i, v in enumerate(rec):
                if v == "":
                    continue
                if i in ints:
                    ok &= re.fullmatch(r"[+-]?[0-9]+", v) is not None
                elif i in floats:
                    try:
                        float(v)
                    except ValueError:
                        ok = False
            if ok:
                out[ids[start]] = int(rec[0]) if rec[0] else None
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_record_parse_matches_python_csv(spark, sf001, folder):
    path = os.path.join(os.path.dirname(sf001), folder, "listing_lines.parquet")
    lines = pd.read_parquet(path)
    expected = _python_valid_records(lines)
    valid, bad = L.csv_records(spark.createDataFrame(lines), C.LISTING_EXPORT_SCHEMA, block_lines=16)
    got = {r["line_id"]: r["id"] for r in valid.collect()}
    assert got == expected
    assert bad.count() > 0


def test_labelled_csv_reads_and_refuses_bad_values(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text("a,b,y\n1,2,3\n4,5,6\n1,2,3\n")
    rows = sorted((tuple(r["features"]), r["label"]) for r in S.read_labelled_csv(spark, str(good)).collect())
    assert rows == [((1.0, 2.0), 3.0), ((1.0, 2.0), 3.0), ((4.0, 5.0), 6.0)]
    for body in ("a,b,y\n1,x,3\n", "a,b,y\n1,,3\n"):
        bad = tmp_path / f"bad{len(body)}.csv"
        bad.write_text(body)
        with pytest.raises(Exception):
            S.read_labelled_csv(spark, str(bad)).collect()


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up texts for the test: quotes, commas, line breaks, padding, Unicode.
    rows = [(1, 5, 'say "hi", ok'), (2, None, "two\nlines"), (3, 1, "  padded  "), (4, 2, None), (5, 3, "Café ★")]
    df = spark.createDataFrame(rows, "review_id bigint, rating int, review string")
    path = S.write_csv(df, str(tmp_path / "out"))
    back = S.read_csv(spark, path).select("review_id", "rating", "review").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows, key=lambda r: r[0])


def test_texts_are_written_in_files_of_bounded_length(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "TEXTS_PER_FILE", 10)
    # Made-up reviews for the test, all in one part of the table.
    rows = [(i, i % 5, f'line, "{i}"\nand more') for i in range(35)]
    spark.createDataFrame(rows, "review_id bigint, rating int, review string").coalesce(1).write.parquet(str(tmp_path / "reviews.parquet"))
    back = C.review_csv_scan(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(map(tuple, back.collect())) == rows
    assert len(list((tmp_path / "out").glob("part-*.csv"))) == 4


def test_predictions_keep_file_order(spark, tmp_path):
    preds = spark.createDataFrame([(3, 1.0, 0.1), (1, 2.0, 0.2 + 1e-17), (2, 3.0, 1 / 3)],
                                  "student_id bigint, true double, pred double")
    path = C.write_predictions(preds, str(tmp_path / "p"))
    back = [tuple(r) for r in C.read_predictions(spark, path).orderBy("line").collect()]
    assert back == [(1, 2.0, 0.2), (2, 3.0, 1 / 3), (3, 1.0, 0.1)]


def test_long_fields_and_records_parse_and_an_unclosed_quote_is_quarantined(spark):
    # Made-up export lines for the test.
    header = ",".join(f.name for f in C.LISTING_EXPORT_SCHEMA.fields)
    rest = ',7,host,north,mid,1.5,2.5,room,90,1,0,,,5'
    many = ['5,"line 0', *(f'more ""{i}"", text' for i in range(1, 1200)), 'end"' + rest]
    wide = 'x ""y"", ' * 12_000
    lines = [header, f'4,"{wide}"{rest}', *many, f'6,plain{rest}', f'8,"never closed{rest}', "9,swallowed" + rest]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string").withColumn("chunk_id", F.lit(1).cast("long"))
    valid, bad = L.csv_records(df, C.LISTING_EXPORT_SCHEMA, block_lines=100)
    got = {r["id"]: r for r in valid.collect()}
    expected = {int(r[0]): r for r in csv.reader(io.StringIO("\n".join(lines[1:-2]), newline=""))}
    assert set(got) == set(expected) == {4, 5, 6}
    for i, row in expected.items():
        assert [None if v == "" else v for v in row] == [None if v is None else str(v) for v in list(got[i])[1:]]
    assert [(r["line_id"], r["reason"]) for r in bad.collect()] == [(len(lines) - 2, "a quote is never closed")]


def test_a_flat_list_still_gives_k_items(spark):
    flat = spark.range(0, 1_100_000, 1, 8).select(F.array(F.col("id").cast("string")).alias("items"))
    top = sketches.approx_top_k(flat, F.col("items"), 10).collect()
    assert len(top) == 10 and {r["count"] for r in top} == {1}


def test_frequent_items_bounds(spark):
    # A skewed stream of units with two items each.
    df = spark.range(0, 200000, 1, 8).select(
        F.array(F.floor(F.lit(1000) / (F.col("id") % 997 + 1)).cast("string"),
                (F.col("id") % 13).cast("string")).alias("items")
    )
    exact = {r["item"]: r["count"] for r in df.select(F.explode("items").alias("item")).groupBy("item")
             .count().collect()}
    eps, units = 0.001, 200000
    top = sketches.approx_top_k(df, F.col("items"), 40, eps).collect()
    assert len(top) == 40
    tenth = sorted(exact.values(), reverse=True)[39]
    for r in top:
        assert exact[r["item"]] <= r["count"] <= exact[r["item"]] + eps * units
        assert exact[r["item"]] >= tenth - 2 * eps * units
    chosen = {r["item"] for r in top}
    assert all(i in chosen for i, c in exact.items() if c > tenth + 2 * eps * units)


def test_approx_queries_meet_their_bounds(spark, sf001):
    exact_tags = {r["tag"]: r["cnt"] for r in G.tag_counts(spark, sf001).collect()}
    n = sum(exact_tags.values())
    top = G.approx_top_tags(spark, sf001).collect()
    assert len(top) == min(10, len(exact_tags))
    tenth = sorted(exact_tags.values(), reverse=True)[9]
    for r in top:
        assert exact_tags[r["tag"]] <= r["cnt"] <= exact_tags[r["tag"]] + 0.001 * n
        assert exact_tags[r["tag"]] >= tenth - 0.002 * n
    d = G.approx_distinct_tags(spark, sf001).first()["distinct_tags"]
    assert abs(d - len(exact_tags)) <= 0.05 * len(exact_tags)
    df = {r["term"]: r["doc_freq"] for r in X.document_frequencies(spark, sf001).collect()}
    reviews = pd.read_parquet(os.path.join(sf001, "reviews.parquet"))["review_id"].nunique()
    for r in X.approx_vocabulary(spark, sf001).collect():
        assert df[r["term"]] <= r["doc_freq"] <= df[r["term"]] + 0.001 * reviews
