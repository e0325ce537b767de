"""The physical plans have the shape the jobs are designed for."""

import re

import pytest

from stratum.operators import text
from stratum.plans import csv_jobs as C
from stratum.plans import regression_jobs as R
from stratum.plans import search_jobs
from stratum.plans import stats_jobs as S
from stratum.plans import tag_jobs as G
from stratum.plans import text_jobs as X


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _final(plan: str) -> str:
    """The adaptive plan's final part (the initial plan is printed after it)."""
    return plan.split("== Initial Plan ==")[0]


def test_weights_broadcast_the_bounded_vocabulary(spark, sf001):
    plan = _final(_plan(X.review_tf_idf_long(spark, sf001)))
    assert "BroadcastHashJoin" in plan and "TakeOrderedAndProject(limit=100" in plan
    assert "EvalPython" not in plan


def test_review_terms_need_one_shuffle_on_the_key(spark, sf001):
    plan = _final(_plan(X.review_term_frequencies(spark, sf001)))
    # Dedupe, tokenising and the (review_id, term) count share one exchange.
    assert len(re.findall(r"Exchange hashpartitioning\(review_id", plan)) == 1
    assert not re.search(r"Exchange hashpartitioning\(review_id#\d+L, term", plan)


@pytest.mark.parametrize("job", [
    search_jobs.review_search,
    X.review_term_frequencies,
    X.document_frequencies,
    X.review_tf_idf_long,
    X.review_vocabulary,
    X.review_tf_idf_term_matrix,
])
def test_no_task_keeps_the_terms_of_all_its_reviews(spark, sf001, job):
    assert not re.search(r"Aggregate\(keys=\[review_id#\d+L?, term#", _plan(job(spark, sf001)))


@pytest.mark.parametrize("job", [
    X.document_frequencies,
    X.review_vocabulary,
    X.review_tf_idf_term_matrix,
])
def test_texts_are_sorted_only_in_small_partitions(spark, sf001, monkeypatch, job):
    few = job(spark, sf001).collect()
    monkeypatch.setattr(text, "PARTITION_BYTES", 50_000)
    parts = []

    def partitioned(docs, *by):
        parts.append(by[0] if isinstance(by[0], int) else 0)
        return repartition(docs, *by)

    repartition = type(spark.range(1)).repartition
    monkeypatch.setattr(type(spark.range(1)), "repartition", partitioned)
    many = job(spark, sf001)
    assert parts and min(parts) > 20
    assert sorted(many.collect()) == sorted(few)


def test_no_text_is_sorted_before_the_shuffle(spark, sf001):
    plan = _final(_plan(X.document_frequencies(spark, sf001)))
    before = plan[plan.index("Exchange hashpartitioning(review_id"):]
    assert "Sort" not in before and "Aggregate" not in before


def test_matrix_of_a_csv_keeps_no_terms_of_all_its_documents(spark, tmp_path):
    # Made-up reviews for the test.
    (tmp_path / "r.csv").write_text("review_id,Review\n1,good room good view\n2,room\n")
    for matrix in (C.csv_tf_idf_matrix(spark, str(tmp_path / "r.csv"), 2, text="Review"),
                   C.keyless_csv_tf_idf_matrix(spark, str(tmp_path / "r.csv"), 2)):
        assert not re.search(r"Aggregate\(keys=\[\w+#\d+L?, term#", _plan(matrix))


def test_per_country_top_k_limits_before_the_shuffle(spark, sf001):
    plan = _final(_plan(G.top_tags_per_country(spark, sf001)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_tags_are_broadcast_into_the_raw_match(spark, sf001):
    plan = _final(_plan(G.top_artists_in_top_tags(spark, sf001)))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_moments_aggregate_map_side_and_prune_columns(spark, sf001):
    plan = _final(_plan(S.host_price_moments(spark, sf001)))
    assert "partial_avg" in plan and "partial_var_pop" in plan
    assert "ReadSchema: struct<host_id:bigint,price:bigint>" in plan
    assert "EvalPython" not in plan


def test_rating_moments_read_three_columns(spark, sf001):
    plan = _final(_plan(S.review_rating_moments_by_listing(spark, sf001)))
    assert "ReadSchema: struct<review_id:bigint,listing_id:bigint,rating:int>" in plan


def test_merge_shuffles_partials_once(spark, sf001):
    plan = _final(_plan(S.merge_price_moments(spark, sf001)))
    assert len(re.findall(r"Exchange hashpartitioning\(neighbourhood_group#\d+L?, \d+\), REPARTITION", plan)) == 1
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_stored_models_score_in_one_scan(spark, sf001):
    plan = _final(_plan(R.model_sql_scoring(spark, sf001)))
    assert plan.count("FileScan parquet") == 1 and "Generate explode" in plan
