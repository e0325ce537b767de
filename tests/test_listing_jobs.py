"""Price estimates against descent step by step, and outliers on the border, on made-up listings."""

import numpy as np
import pytest

from stratum.plans.listing_jobs import listing_price_estimates, listing_price_outliers

LISTINGS = "id long, neighbourhood_group string, room_type string, price long"


def _stored(spark, tmp_path, rows):
    spark.createDataFrame(rows, LISTINGS).write.parquet(str(tmp_path / "listings.parquet"))
    return str(tmp_path)


def test_estimates_equal_plain_descent(spark, tmp_path):
    draw = np.random.default_rng(3)
    rows = [(i, ["north", "south", "North "][draw.integers(3)], ["room", "flat"][draw.integers(2)],
             None if i % 7 == 0 else int(draw.integers(0, 300))) for i in range(80)]
    rows.append((80, "harbour", "boat", None))  # a kind without any price
    names = [sorted({r[2] for r in rows}), sorted({r[1] for r in rows})]
    x = np.array([[1.0] + [r[2] == n for n in names[0]] + [r[1] == n for n in names[1]] for r in rows])
    priced = np.array([r[3] is not None for r in rows])
    y, w = np.array([r[3] or 0 for r in rows], float), np.zeros(x.shape[1])
    for _ in range(1001):
        w -= 0.1 / priced.sum() * x[priced].T @ (x[priced] @ w - y[priced])
    got = {r.id: r for r in listing_price_estimates(spark, _stored(spark, tmp_path, rows + rows[:30])).collect()}
    assert {i: r.price for i, r in got.items()} == {r[0]: r[3] for r in rows}
    assert [got[r[0]].estimate for r in rows] == pytest.approx((x @ w).tolist(), rel=1e-9)


def test_estimates_without_prices_or_rows(spark, tmp_path):
    assert listing_price_estimates(spark, _stored(spark, tmp_path / "a", [(1, "n", "r", None)])).collect() == [(1, None, None)]
    assert listing_price_estimates(spark, _stored(spark, tmp_path / "b", [])).collect() == []


def test_a_price_on_the_border_is_no_outlier(spark, tmp_path):
    rows = [(i, "n", "r", 100) for i in range(9)] + [(9, "n", "r", 200)]  # exactly three deviations away
    rows += [(20 + i, "s", "r", 100) for i in range(10)] + [(30, "s", "r", 200), (31, "s", "r", None)]
    assert [r.id for r in listing_price_outliers(spark, _stored(spark, tmp_path, rows + rows)).collect()] == [30]
