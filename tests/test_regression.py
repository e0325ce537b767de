"""Descent, folds, validation and the estimator against brute-force NumPy loops."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from stratum.ml import descent
from stratum.ml.data import synthetic_regression
from stratum.ml.estimator import GDRegression, GDRegressionModel
from stratum.operators import positions
from stratum.plans import regression_jobs as R


def brute_descent(x, y, lr, steps, factor, snaps=()):
    """Explicit per-step gradient over all rows, as the method is stated."""
    x1 = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(x1.shape[1])
    taken = {}
    for s in range(steps):
        w = w - lr * factor / len(y) * (x1.T @ (x1 @ w - y))
        if s in snaps:
            taken[s] = w.copy()
    return w, taken


@pytest.fixture(scope="module")
def train_pdf(sf001):
    return pd.read_parquet(os.path.join(sf001, "student_train.parquet")).sort_values("student_id")


def _xy(pdf):
    feats = [c for c in pdf.columns if c not in ("student_id", "dalc")]
    return pdf[feats].to_numpy(float), pdf["dalc"].to_numpy(float)


def test_one_step_by_hand(spark):
    df = spark.createDataFrame([([1.0], 3.0), ([2.0], 5.0), ([3.0], 7.0)], "x array<double>, y double")
    m = descent.moments(df, F.col("x"), F.col("y"), 1)[None]
    half, _ = descent.descend(m, 0.1, 1, "half_mse")
    full, _ = descent.descend(m, 0.1, 1, "mse")
    assert np.allclose(half, [0.5, 17 / 15]) and np.allclose(full, [1.0, 34 / 15])


def test_wide_and_narrow_moments_agree(spark):
    rng = np.random.default_rng(3)
    rows = [(rng.normal(size=30).tolist(), float(rng.normal())) for _ in range(200)]
    df = spark.createDataFrame(rows, "x array<double>, y double").repartition(5)
    wide = descent.moments(df, F.col("x"), F.col("y"), 30)[None]
    narrow = descent._narrow(df, [F.col("x")[i] for i in range(30)], F.col("y"), None)[None]
    assert wide.n == narrow.n == 200
    assert np.allclose(wide.gram, narrow.gram) and np.allclose(wide.xty, narrow.xty)


def test_gd_fit_matches_brute_force(spark, sf001, train_pdf):
    got = R.student_gd_fit(spark, sf001).toPandas()
    x, y = _xy(train_pdf)
    w, _ = brute_descent(x, y, 1e-4, 100, 2)
    assert got["term"].tolist()[0] == "intercept" and len(got) == 18
    assert np.allclose(got["weight"].to_numpy(), w, rtol=1e-10, atol=1e-14)


def test_loss_curve_matches_brute_force(spark, sf001, train_pdf):
    got = R.student_loss_curve(spark, sf001).orderBy("epoch").toPandas()
    x, y = _xy(train_pdf)
    _, snaps = brute_descent(x, y, 1e-4, 100, 2, tuple(range(0, 100, 10)))
    x1 = np.hstack([np.ones((len(x), 1)), x])
    for row in got.itertuples():
        sse = float(np.sum((y - x1 @ snaps[row.epoch]) ** 2))
        assert math.isclose(row.root_l2, sse ** 0.25, rel_tol=1e-10)
        assert math.isclose(row.rmse, math.sqrt(sse / len(y)), rel_tol=1e-10)


def test_cv_losses_match_brute_force(spark, sf001, train_pdf):
    got = R.student_cv_losses(spark, sf001).orderBy("fold").toPandas()
    x, y = _xy(train_pdf)
    k, s = 3, len(y) // 3
    for f in range(k):
        valid = np.arange(f * s, (f + 1) * s)
        train = np.concatenate([np.arange(g * s, (g + 1) * s) for g in range(k) if g != f])
        w, _ = brute_descent(x[train], y[train], 1e-4, 100, 2)
        r = y[valid] - np.hstack([np.ones((len(valid), 1)), x[valid]]) @ w
        row = got.iloc[f]
        assert (row.n_train, row.n_valid) == (len(train), len(valid))
        assert math.isclose(row.root_l2, float(np.sum(r * r)) ** 0.25, rel_tol=1e-10)


def test_ensemble_is_mean_of_fold_models(spark, sf001, train_pdf):
    test = pd.read_parquet(os.path.join(sf001, "student_test.parquet"))
    got = R.ensemble_predictions(spark, sf001).toPandas().set_index("student_id").loc[test["student_id"]]
    x, y = _xy(train_pdf)
    xt, _ = _xy(test)
    k, s = 3, len(y) // 3
    preds = []
    for f in range(k):
        train = np.concatenate([np.arange(g * s, (g + 1) * s) for g in range(k) if g != f])
        w, _ = brute_descent(x[train], y[train], 1e-4, 100, 2)
        preds.append(np.hstack([np.ones((len(xt), 1)), xt]) @ w)
    assert np.allclose(got["pred"].to_numpy(), np.mean(preds, axis=0), rtol=1e-10)


def test_folds_drop_remainder_and_survive_repartitioning(spark):
    df = spark.range(0, 11).withColumnRenamed("id", "key").repartition(4)
    folded, n, size = positions.assign_folds(df, "key", 3)
    got = sorted((r["key"], r["fold"]) for r in folded.collect())
    assert (n, size) == (11, 3)
    assert got == [(i, i // 3) for i in range(9)]
    with pytest.raises(ValueError):
        positions.assign_folds(spark.range(0, 1).withColumnRenamed("id", "key"), "key", 2)


def test_folds_refuse_null_keys_and_equal_keys_at_a_boundary(spark):
    keys = spark.range(0, 100).select((F.col("id") % 99).alias("key"))  # key 0 appears twice
    folded, _, _ = positions.assign_folds(keys, "key", 2)
    assert sorted((r["fold"], r["n"]) for r in folded.groupBy("fold").agg(F.count("*").alias("n")).collect()) == [(0, 50), (1, 50)]
    with pytest.raises(ValueError):
        positions.assign_folds(keys, "key", 100)
    with pytest.raises(ValueError):
        positions.assign_folds(spark.createDataFrame([(1,), (None,), (3,)], "key bigint"), "key", 2)
    with pytest.raises(TypeError):
        positions.assign_folds(spark.createDataFrame([("a",), ("b",)], "key string"), "key", 2)


@pytest.mark.parametrize("spread", [1, 7919, 2**44])
def test_folds_follow_key_order_whatever_the_range_of_keys(spark, spread):
    keys = spark.range(0, 5003).select(((F.col("id") * 7919 % 5003 - 2500) * F.lit(spread)).alias("key")).repartition(7)
    folded, n, size = positions.assign_folds(keys, "key", 7)
    got = sorted((r["key"], r["fold"]) for r in folded.collect())
    assert (n, size) == (5003, 714)
    assert got == [((i - 2500) * spread, i // 714) for i in range(714 * 7)]


def test_losses_of_near_perfect_models_do_not_cancel(spark, tmp_path):
    draw = np.random.default_rng(4)
    x = draw.random((400, 3)) + 1e4
    w = np.array([2.0, 0.5, -1.0, 3.0])
    y = w[0] + x @ w[1:] + draw.standard_normal(400) * 1e-3
    spark.createDataFrame([(i, a.tolist(), float(b)) for i, (a, b) in enumerate(zip(x, y))], "point_id long, features array<double>, label double"
                          ).write.parquet(str(tmp_path / "labelled_points.parquet"))
    models = [("true", 2.0, w[1:].tolist()), ("near", 2.0, [0.5, -1.0, 3.0 + 1e-6]), ("none", None, [0.0, 0.0, 0.0]), ("wide", 1.0, [1.0] * 4)]
    spark.createDataFrame(models, "model_uid string, intercept double, coefficients array<double>").write.parquet(str(tmp_path / "saved_models.parquet"))
    got = {r["model_uid"]: r for r in R.residual_loss(spark, str(tmp_path)).collect()}
    assert set(got) == {"true", "near", "none"}
    for uid, b, c in models[:3]:
        sse = ((y - (b or 0.0) - x @ np.array(c)) ** 2).sum()
        assert math.isclose(got[uid]["rmse"], math.sqrt(sse / 400), rel_tol=1e-5) and got[uid]["n"] == 400
        assert math.isclose(got[uid]["root_l2"], sse**0.25, rel_tol=1e-5)


def test_scoring_by_functions_in_slices_gives_the_same_scores(spark, sf001):
    whole = {(r["model_uid"], r["student_id"]): r["prediction"] for r in R.model_transform(spark, sf001).collect()}
    sliced = {(r["model_uid"], r["student_id"]): r["prediction"] for r in R.model_sql_scoring(spark, sf001, at_once=2).collect()}
    assert len({uid for uid, _ in whole}) > 2 and set(sliced) == set(whole)
    assert all(math.isclose(sliced[k], whole[k], rel_tol=1e-12) for k in whole)


def test_folds_by_time(spark):
    days = spark.range(0, 10).select(F.date_add(F.lit("2024-02-25").cast("date"), F.col("id").cast("int")).alias("day"))
    for kind in ("date", "timestamp"):
        folded, _, _ = positions.assign_folds(days.select(F.col("day").cast(kind)), "day", 3)
        assert [r["fold"] for r in folded.orderBy("day").collect()] == [0, 0, 0, 1, 1, 1, 2, 2, 2]


def test_folds_neither_sort_nor_shuffle_rows(spark, sf001):
    folded, _, _ = positions.assign_folds(R.students(spark, sf001, "student_train"), "student_id", 3)
    plan = folded._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Sort" not in plan and "FileScan parquet" in plan


def test_estimator_recovers_planted_weights(spark):
    df = synthetic_regression(spark, 100_000, [1.5, 0.3, -0.7])
    model = GDRegression(iters=3000, learningRate=1.0).fit(df)
    assert abs(model.intercept) < 1e-4
    assert np.allclose(model.coefficients, [1.5, 0.3, -0.7], atol=1e-4)


def test_estimator_in_a_pipeline(spark):
    raw = synthetic_regression(spark, 5000, [2.0, -1.0], intercept=0.5, as_vector=False)
    raw = raw.select(F.col("features")[0].alias("a"), F.col("features")[1].alias("b"), "label")
    pipe = Pipeline(stages=[VectorAssembler(inputCols=["a", "b"], outputCol="features"),
                            GDRegression(iters=2000, learningRate=1.0)])
    fitted = pipe.fit(raw)
    out = fitted.transform(raw).select("label", "prediction").toPandas()
    assert np.sqrt(np.mean((out["label"] - out["prediction"]) ** 2)) < 1e-2


def test_estimator_takes_iters_plus_one_steps(spark):
    df = spark.createDataFrame([(Vectors.dense([1.0]), 3.0), (Vectors.dense([2.0]), 5.0),
                                (Vectors.dense([3.0]), 7.0)], ["features", "label"])
    model = GDRegression(iters=0, learningRate=0.1).fit(df)
    assert np.allclose([model.intercept, *model.coefficients], [0.5, 17 / 15])


def test_estimator_refuses_bad_rows(spark):
    bad = spark.createDataFrame([([1.0, 2.0], 1.0), ([1.0], 2.0)], "features array<double>, label double")
    with pytest.raises(Exception):
        GDRegression().fit(bad)
    nulls = spark.createDataFrame([([1.0], None), ([2.0], 2.0)], "features array<double>, label double")
    with pytest.raises(Exception):
        GDRegression().fit(nulls)
    with pytest.raises(FloatingPointError):
        big = spark.createDataFrame([([1e6], 1.0), ([2e6], 2.0)], "features array<double>, label double")
        GDRegression(iters=200, learningRate=1.0).fit(big)


@pytest.mark.parametrize("width", [3, 13, 64])
def test_one_nan_row_fails_the_fit(spark, width):
    rows = [([float((i * j) % 7) for j in range(1, width + 1)], float(i % 5)) for i in range(40)]
    rows[17] = ([float("nan")] + rows[17][0][1:], 1.0)
    with pytest.raises(FloatingPointError):
        GDRegression(iters=5, learningRate=1e-4).fit(spark.createDataFrame(rows, "features array<double>, label double").repartition(5))


def test_a_nan_residual_is_not_skipped(spark):
    rows = [([1.0], 2.0), ([float("nan")], 1.0), ([2.0], 9.0)]
    df = spark.createDataFrame(rows, "x array<double>, y double").repartition(3)
    assert math.isnan(descent.residual_sums(df, F.col("x"), F.col("y"), [np.zeros(2)])[0])


def test_transform_schema_checks_columns(spark):
    schema = spark.createDataFrame([([1.0], 1.0)], "features array<double>, label double").schema
    out = GDRegression().transformSchema(schema, fitting=True)
    assert out.names == ["features", "label", "prediction"]
    bad = spark.createDataFrame([("x", 1.0)], "features string, label double").schema
    with pytest.raises(TypeError):
        GDRegression().transformSchema(bad)
    with pytest.raises(ValueError):
        GDRegression(predictionCol="label").transformSchema(schema)


def test_fold_split_is_complementary(spark):
    folded, _, _ = positions.assign_folds(spark.range(0, 30).withColumnRenamed("id", "key"), "key", 3)
    train, valid = positions.fold_split(folded, 1)
    assert sorted(r["key"] for r in valid.collect()) == list(range(10, 20))
    assert sorted(r["key"] for r in train.collect()) == list(range(0, 10)) + list(range(20, 30))


def test_model_scores_with_intercept(spark):
    model = GDRegressionModel(1.0, [0.5, -0.1, 0.2])
    df = spark.createDataFrame([([1.0, 2.0, 3.0],)], "features array<double>")
    assert math.isclose(model.transform(df).first()["prediction"], 1.9)
    name = model.register_sql_function(spark, "edge-model")
    assert math.isclose(spark.sql(f"SELECT {name}(array(1D, 2D, 3D)) AS p").first()["p"], 1.9)


def test_save_and_load_keep_uid_params_and_predictions(spark, tmp_path):
    df = spark.createDataFrame([([1.0, 0.0], 1.0), ([0.0, 1.0], 2.0), ([1.0, 1.0], 3.2)],
                               "features array<double>, label double")
    est = GDRegression(iters=5, learningRate=0.3, predictionCol="yhat")
    model = est.fit(df)
    est.write().save(str(tmp_path / "est"))
    model.write().save(str(tmp_path / "model"))
    est2 = GDRegression.load(str(tmp_path / "est"))
    model2 = GDRegressionModel.load(str(tmp_path / "model"))
    assert est2.uid == est.uid and est2.extractParamMap() == est.extractParamMap()
    assert model2.uid == model.uid and model2.getPredictionCol() == "yhat"
    a = [r["yhat"] for r in model.transform(df).collect()]
    b = [r["yhat"] for r in model2.transform(df).collect()]
    assert a == b
    assert est2.fit(df).weights().tolist() == model.weights().tolist()


def test_params_check_passes(spark, sf001):
    rows = R.estimator_params_check(spark, sf001).collect()
    assert rows and all(r["passed"] for r in rows), [r for r in rows if not r["passed"]]
