"""Regression jobs: descent fits, loss curves, k-fold validation, ensembles,
stored-model scoring and the ML estimator on several tables.

Pattern: one scan for the moments (per fold where folds exist), the descent
on the Spark driver in O(d^2) per step, and one more scan for real
residuals.  Only weight vectors and per-fold sums reach the driver.
"""

from __future__ import annotations

import logging
from itertools import islice

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.ml import descent
from stratum.ml.estimator import GDRegression, GDRegressionModel, model_from_weights
from stratum.operators import positions
from stratum.session import new_work_path, read_table

log = logging.getLogger("stratum.regression")

STUDENT_KEY = "student_id"
STUDENT_LABEL = "dalc"
#: Stored models joined by broadcast at most (a few hundred bytes each).
BROADCAST_MODELS = 100_000
#: SQL functions called by one statement.
FUNCTIONS_AT_ONCE = 200


# ----------------------------------------------------------------- inputs

def student_features(df: DataFrame) -> list[str]:
    """The answer columns in table order: everything but the id and the label."""
    return [c for c in df.columns if c not in (STUDENT_KEY, STUDENT_LABEL)]


def student_rows(df: DataFrame) -> DataFrame:
    """``(student_id, x array<double>, y double)`` from a table of survey answers."""
    x = F.array(*[F.col(c).cast("double") for c in student_features(df)])
    return df.select(STUDENT_KEY, x.alias("x"), F.col(STUDENT_LABEL).cast("double").alias("y"))


def students(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """``(student_id, x array<double>, y double)`` of a student table."""
    return student_rows(read_table(spark, tables_dir, table))


def orders_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders viewed as regression samples with a planted linear label.

    ``%`` keeps the dividend's sign, as in SQL.  Rows with a null feature
    are left out.
    """
    o = read_table(spark, tables_dir, "orders")
    row_id = F.col("o_orderkey")
    x1 = F.col("o_totalprice") / F.lit(5e5)
    x2 = (F.col("o_custkey") % 100) / F.lit(1e2)
    x3 = F.month("o_orderdate") / F.lit(12.0)
    noise = ((row_id * 7919) % 101 - 50) / F.lit(1e3)
    y = F.lit(0.25) + F.lit(1.5) * x1 + F.lit(0.3) * x2 - F.lit(0.7) * x3 + noise
    s = o.select(row_id.alias("row_id"), x1.alias("x1"), x2.alias("x2"), x3.alias("x3"), y.alias("y"))
    s = s.where(F.col("x1").isNotNull() & F.col("x2").isNotNull() & F.col("x3").isNotNull())
    return s.select("row_id", F.array("x1", "x2", "x3").alias("x"), "y")


def _width(df: DataFrame, x: str = "x") -> int:
    """Feature width, read from one row (callers that know it pass it instead)."""
    return len(df.select(x).first()[0])


def student_width(spark: SparkSession, tables_dir: str, table: str = "student_train") -> int:
    """Number of answer columns, from the table's schema (no job)."""
    return len(student_features(read_table(spark, tables_dir, table)))


def stored_models(spark: SparkSession, tables_dir: str, width: int) -> DataFrame:
    """``(model_uid, w)`` of the stored models with exactly ``width`` coefficients, the intercept first (0 if missing)."""
    return read_table(spark, tables_dir, "saved_models").where(F.size("coefficients") == width).select(
        "model_uid", F.concat(F.array(F.coalesce("intercept", F.lit(0.0))), "coefficients").alias("w"))


# ----------------------------------------------------------------- helpers

def _fit(df: DataFrame, lr: float, epochs: int, d: int, objective: str = "mse",
         snapshots: tuple[int, ...] = ()) -> tuple[np.ndarray, dict]:
    m = descent.moments(df, F.col("x"), F.col("y"), d)[None]
    return descent.descend(m, lr, epochs, objective, snapshots)


def _sse(df: DataFrame, weights: dict, rules: dict | None = None) -> dict:
    """``{name: sum of squared residuals}`` for many weight vectors in one scan.

    ``rules[name]`` is ``('eq', f)`` or ``('ne', f)`` to restrict a vector to
    the rows of fold ``f`` or to the other folds.
    """
    names = list(weights)
    rules = rules or {}
    spec = [rules.get(n, ("all", None)) for n in names]
    group = F.col("fold") if any(m != "all" for m, _ in spec) else None
    sums = descent.residual_sums(df, F.col("x"), F.col("y"), [weights[n] for n in names], spec, group)
    return dict(zip(names, sums))


def _cv(folded: DataFrame, k: int, grid: list[float], epochs: int, d: int,
        objective: str = "mse", curve_every: int | None = None):
    """Fit one model per (rate, fold) on the other folds, from per-fold moments.

    Returns ``(weights[(lr, f)], n_valid[f], n_train[f], curves[(lr, f)])``.
    """
    per_fold = descent.moments(folded, F.col("x"), F.col("y"), d, by="fold")
    weights, curves = {}, {}
    snaps = tuple(range(0, epochs, curve_every)) if curve_every else ()
    for lr in grid:
        for f in range(k):
            train = _sum_moments([per_fold[g] for g in range(k) if g != f and g in per_fold])
            w, taken = descent.descend(train, lr, epochs, objective, snaps)
            weights[(lr, f)] = w
            curves[(lr, f)] = taken
    n_valid = {f: per_fold[f].n if f in per_fold else 0 for f in range(k)}
    n_train = {f: sum(n_valid[g] for g in range(k) if g != f) for f in range(k)}
    return weights, n_valid, n_train, curves


def _sum_moments(ms: list) -> descent.Moments:
    total = ms[0]
    for m in ms[1:]:
        total = total + m
    return total


def _validation(folded: DataFrame, weights: dict, key_fold) -> dict:
    """Held-out squared residual sums: model ``key`` on the rows of its fold."""
    return _sse(folded, weights, {key: ("eq", key_fold(key)) for key in weights})


# ----------------------------------------------------------------- students

def student_folds(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Contiguous folds of the training students in id order, remainder dropped."""
    folded, _, _ = positions.assign_folds(students(spark, tables_dir, "student_train"), STUDENT_KEY, k)
    return folded.select(STUDENT_KEY, "fold")


def student_fold_split(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Role of every student in every fold's split: 'valid' in its own fold, else 'train'."""
    folded, _, _ = positions.assign_folds(students(spark, tables_dir, "student_train"), STUDENT_KEY, k)
    return positions.fold_roles(folded, STUDENT_KEY, k)


def student_gd_fit(spark: SparkSession, tables_dir: str, lr: float = 1e-4, epochs: int = 100) -> DataFrame:
    """Weights of the descent fit on all training students, one row per term."""
    train = read_table(spark, tables_dir, "student_train")
    names = ["intercept", *student_features(train)]
    w, _ = _fit(students(spark, tables_dir, "student_train"), lr, epochs, len(names) - 1)
    descent.check_finite(w)
    return spark.createDataFrame([(n, float(v)) for n, v in zip(names, w)], "term string, weight double")


def student_loss_curve(spark: SparkSession, tables_dir: str, lr: float = 1e-4, epochs: int = 100,
                       every: int = 10) -> DataFrame:
    """Training loss right after the update of every ``every``-th epoch."""
    data = students(spark, tables_dir, "student_train")
    d = student_width(spark, tables_dir)
    snaps = tuple(range(0, epochs, every))
    _, taken = _fit(data, lr, epochs, d, snapshots=snaps)
    m = data.count()
    sse = _sse(data, {e: taken[e] for e in snaps})
    rows = [(e, *descent.losses(sse[e], m)) for e in snaps]
    return spark.createDataFrame(rows, "epoch int, root_l2 double, rmse double")


def student_predict(spark: SparkSession, tables_dir: str, lr: float = 1e-4, epochs: int = 100) -> DataFrame:
    """Test students scored by the single model fitted on all training students."""
    train = students(spark, tables_dir, "student_train")
    w, _ = _fit(train, lr, epochs, student_width(spark, tables_dir))
    descent.check_finite(w)
    test = students(spark, tables_dir, "student_test")
    return test.select(STUDENT_KEY, descent.prediction(F.col("x"), w).alias("prediction"))


def cv_losses(data: DataFrame, key: str, k: int, lr: float, epochs: int, width: int | None = None) -> DataFrame:
    """Per-fold ``(fold, n_train, n_valid, root_l2, rmse)`` of k-fold descent validation."""
    spark = data.sparkSession
    folded, _, _ = positions.assign_folds(data, key, k)
    d = width or _width(data)
    weights, n_valid, n_train, _ = _cv(folded, k, [lr], epochs, d)
    sse = _validation(folded, weights, lambda key_: key_[1])
    rows = [(f, n_train[f], n_valid[f], *descent.losses(sse[(lr, f)], n_valid[f])) for f in range(k)]
    return spark.createDataFrame(rows, "fold int, n_train bigint, n_valid bigint, root_l2 double, rmse double")


def student_cv_losses(spark: SparkSession, tables_dir: str, k: int = 3, lr: float = 1e-4,
                      epochs: int = 100) -> DataFrame:
    """k-fold validation losses of the descent fit on the training students."""
    return cv_losses(students(spark, tables_dir, "student_train"), STUDENT_KEY, k, lr, epochs,
                     student_width(spark, tables_dir))


def orders_samples_cv_losses(spark: SparkSession, tables_dir: str, k: int = 7, lr: float = 0.25,
                             epochs: int = 100) -> DataFrame:
    """The same validation at scale, on orders viewed as samples."""
    return cv_losses(orders_samples(spark, tables_dir), "row_id", k, lr, epochs, width=3)


LEARNING_RATES = (1e-5, 3e-5, 1e-4, 3e-4, 1e-3)


def cv_learning_rate_grid(spark: SparkSession, tables_dir: str, k: int = 3, epochs: int = 100,
                          rates: tuple[float, ...] = LEARNING_RATES) -> DataFrame:
    """Fold losses for every learning rate of a grid: one moment scan, one residual scan."""
    data = students(spark, tables_dir, "student_train")
    folded, _, _ = positions.assign_folds(data, STUDENT_KEY, k)
    weights, n_valid, _, _ = _cv(folded, k, list(rates), epochs, student_width(spark, tables_dir))
    sse = _validation(folded, weights, lambda key_: key_[1])
    rows = [(float(lr), f, *reversed(descent.losses(sse[(lr, f)], n_valid[f])))
            for lr in rates for f in range(k)]
    return spark.createDataFrame(rows, "lr double, fold int, rmse double, root_l2 double")


def cv_ensemble(train: DataFrame, test: DataFrame, key: str, k: int, epochs: int, lr: float,
                log_every: int = 10, width: int | None = None) -> tuple[DataFrame, list[tuple]]:
    """Fit one model per training fold and average their predictions on ``test``.

    The mean of k linear predictions equals the prediction of the mean
    weights, so the test table is scored once.  Returns the predictions
    ``(key, true, pred)`` and the loss log rows ``(fold, epoch, kind, root_l2, rmse)``.
    """
    folded, _, _ = positions.assign_folds(train, key, k)
    d = width or _width(train)
    weights, n_valid, n_train, curves = _cv(folded, k, [lr], epochs, d, curve_every=log_every)
    for w in weights.values():
        descent.check_finite(w)
    # Held-out and training losses of every fold come from one residual scan.
    curve_w = {(f, e): w for (lr_, f), taken in curves.items() for e, w in taken.items()}
    scans = {("valid", f): weights[(lr, f)] for f in range(k)}
    scans.update({("train", f, e): w for (f, e), w in curve_w.items()})
    rules = {("valid", f): ("eq", f) for f in range(k)}
    rules.update({("train", f, e): ("ne", f) for (f, e) in curve_w})
    sums = _sse(folded, scans, rules)
    valid = {(lr, f): sums[("valid", f)] for f in range(k)}
    train_sse = {(f, e): sums[("train", f, e)] for (f, e) in curve_w}
    loss_log = []
    for (f, e), sse in sorted(train_sse.items()):
        root_l2, rmse = descent.losses(sse, n_train[f])
        loss_log.append((f, e, "train", root_l2, rmse))
        log.info("fold %d epoch %d training loss %.6f (rmse %.6f)", f, e, root_l2, rmse)
    for f in range(k):
        root_l2, rmse = descent.losses(valid[(lr, f)], n_valid[f])
        loss_log.append((f, epochs, "valid", root_l2, rmse))
        log.info("fold %d validation loss %.6f (rmse %.6f)", f, root_l2, rmse)
    mean_w = np.mean([weights[(lr, f)] for f in range(k)], axis=0)
    preds = test.select(key, F.col("y").alias("true"), descent.prediction(F.col("x"), mean_w).alias("pred"))
    return preds, loss_log


def student_cv_ensemble(spark: SparkSession, tables_dir: str, k: int = 3, epochs: int = 100,
                        lr: float = 1e-4) -> DataFrame:
    """Fold-ensemble predictions for the test students; also written as CSV."""
    from stratum.plans.csv_jobs import run_cv_job

    return run_cv_job(spark, tables_dir, k=k, epochs=epochs, lr=lr)


def ensemble_predictions(spark: SparkSession, tables_dir: str, k: int = 3, epochs: int = 100,
                         lr: float = 1e-4) -> DataFrame:
    train = students(spark, tables_dir, "student_train")
    test = students(spark, tables_dir, "student_test")
    preds, _ = cv_ensemble(train, test, STUDENT_KEY, k, epochs, lr, width=student_width(spark, tables_dir))
    return preds


def student_cv_loss_log(spark: SparkSession, tables_dir: str, k: int = 3, epochs: int = 100,
                        lr: float = 1e-4) -> DataFrame:
    """The validation job's loss log as a table: every fold's training loss at
    every tenth epoch (after that epoch's update) and its held-out loss."""
    train = students(spark, tables_dir, "student_train")
    test = students(spark, tables_dir, "student_test")
    _, log_rows = cv_ensemble(train, test, STUDENT_KEY, k, epochs, lr, width=student_width(spark, tables_dir))
    return spark.createDataFrame(log_rows, "fold int, epoch int, kind string, root_l2 double, rmse double")


def ensemble_test_metrics(spark: SparkSession, tables_dir: str, k: int = 3, epochs: int = 100,
                          lr: float = 1e-4) -> DataFrame:
    """Test-set ``n``, root L2 loss and RMSE of the fold ensemble."""
    preds = ensemble_predictions(spark, tables_dir, k, epochs, lr)
    r = F.col("true") - F.col("pred")
    sums = preds.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(r * r), F.lit(0.0)).alias("sse"))
    return sums.select(
        F.col("n").cast("bigint").alias("n"),
        F.pow(F.col("sse"), 0.25).alias("root_l2"),
        F.sqrt(F.try_divide(F.col("sse"), F.col("n"))).alias("rmse"),
    )


# ----------------------------------------------------------------- estimator

def labelled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labelled_points")


def _weights_row(spark: SparkSession, model: GDRegressionModel) -> DataFrame:
    return spark.createDataFrame([(model.intercept, model.coefficients)], "intercept double, coefficients array<double>")


def estimator_fit_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimator fit (iters 300, rate 1.0) on the regression points."""
    model = GDRegression(iters=300, learningRate=1.0).fit(labelled_points(spark, tables_dir))
    return _weights_row(spark, model)


def estimator_fit_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers assembled into a vector, estimator fit (iters 100, rate 1e-3) on the score."""
    train = read_table(spark, tables_dir, "student_train")
    assembled = VectorAssembler(inputCols=student_features(train), outputCol="features").transform(train)
    model = GDRegression(labelCol=STUDENT_LABEL, iters=100, learningRate=1e-3).fit(assembled)
    return _weights_row(spark, model)


def embedding_label_regression(spark: SparkSession, tables_dir: str, width: int = 64) -> DataFrame:
    """Estimator fit (iters 100, rate 0.1) on 64-wide embeddings against their label."""
    emb = read_table(spark, tables_dir, "embeddings")
    usable = emb.where(
        F.col("label").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") == width)
        & ~F.exists("embedding", lambda e: e.isNull())
    )
    model = GDRegression(featuresCol="embedding", iters=100, learningRate=0.1).fit(usable)
    return _weights_row(spark, model)


def score_with_models(df: DataFrame, x: Column, width: int, models: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (model, input row): ``model_uid, *keep, prediction``.

    Both sides are tables: the input is scanned once, and neither the plan nor
    the Spark driver's memory grows with the number of models.
    """
    few = models.limit(BROADCAST_MODELS + 1).count() <= BROADCAST_MODELS
    pairs = df.select(*keep, x.alias("_x")).crossJoin(F.broadcast(models) if few else models)
    prediction = sum((F.col("w")[i + 1] * F.col("_x")[i] for i in range(width)), F.col("w")[0])
    return pairs.select("model_uid", *keep, prediction.alias("prediction"))


def model_transform(spark: SparkSession, tables_dir: str, width: int = 17) -> DataFrame:
    """Test students scored by every stored model of the right width."""
    test = students(spark, tables_dir, "student_test")
    return score_with_models(test, F.col("x"), width, stored_models(spark, tables_dir, width), [STUDENT_KEY])


def _score_by_functions(spark: SparkSession, models: list[GDRegressionModel], table: str, answers: str) -> DataFrame:
    """Students scored by SQL text that calls every model's function in one pass over them."""
    calls, structs = [], []
    for j, m in enumerate(models):
        calls.append(f"{m.register_sql_function(spark)}(x) AS p{j}")
        uid = m.uid.replace("\\", "\\\\").replace("'", "\\'")
        structs.append(f"named_struct('model_uid', '{uid}', 'prediction', p{j})")
    return spark.sql(f"""
        SELECT s.m.model_uid AS model_uid, s.student_id, s.m.prediction AS prediction
        FROM (SELECT student_id, explode(array({", ".join(structs)})) AS m
              FROM (SELECT student_id, {", ".join(calls)}
                    FROM (SELECT student_id, {answers} AS x FROM {table}))) s
    """)


def model_sql_scoring(spark: SparkSession, tables_dir: str, width: int = 17, at_once: int = FUNCTIONS_AT_ONCE) -> DataFrame:
    """Each stored model registered as a SQL function; students scored by SQL text.

    A statement calls a bounded number of functions.  If there are more models,
    the scores of each such slice are added to a stored table.
    """
    test = read_table(spark, tables_dir, "student_test")
    test.createOrReplaceTempView("student_test")
    answers = "array(" + ", ".join(f"CAST({c} AS DOUBLE)" for c in student_features(test)) + ")"
    models = (model_from_weights(r["model_uid"], r["w"][0], list(r["w"][1:])) for r in stored_models(spark, tables_dir, width).toLocalIterator())
    part, path = list(islice(models, at_once)), None
    while following := list(islice(models, at_once)):
        path = path or new_work_path(spark, "scores")
        _score_by_functions(spark, part, "student_test", answers).write.mode("append").parquet(path)
        part = following
    if not part:
        return spark.createDataFrame([], "model_uid string, student_id bigint, prediction double")
    last = _score_by_functions(spark, part, "student_test", answers)
    return spark.read.parquet(path).unionByName(last) if path else last


def model_save_load(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Save the estimator and fitted model, load both, score the points with the loaded model."""
    points = labelled_points(spark, tables_dir)
    est = GDRegression(iters=300, learningRate=1.0)
    model = est.fit(points)
    base = folder or new_work_path(spark, "models")
    est.write().save(f"{base}/estimator")
    model.write().save(f"{base}/model")
    est2 = GDRegression.load(f"{base}/estimator")
    model2 = GDRegressionModel.load(f"{base}/model")
    for a, b in ((est, est2), (model, model2)):
        if a.uid != b.uid or a.extractParamMap() != b.extractParamMap():
            raise AssertionError("loaded uid or params differ from the saved ones")
    if model2.weights().tolist() != model.weights().tolist():
        raise AssertionError("loaded weights differ from the saved ones")
    return model2.transform(points).select("point_id", "prediction")


def estimator_params_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Param handling: defaults, setters, copying with extra params, schema checks."""
    points = labelled_points(spark, tables_dir)
    checks = []
    est = GDRegression()
    checks.append(("default iters is 100", est.getIters() == 100))
    checks.append(("default learningRate is 0.1", est.getLearningRate() == 0.1))
    est.setFeaturesCol("f").setLabelCol("l").setPredictionCol("p")
    checks.append(("setters change column names",
                   (est.getFeaturesCol(), est.getLabelCol(), est.getPredictionCol()) == ("f", "l", "p")))
    copied = est.copy({est.iters: 7})
    checks.append(("copy applies extra params", copied.getIters() == 7 and est.getIters() == 100))
    checks.append(("copy keeps the uid", copied.uid == est.uid))
    model = GDRegression(iters=3).fit(points)
    mcopy = model.copy({model.predictionCol: "score"})
    checks.append(("model copy applies extra params and keeps weights",
                   mcopy.getPredictionCol() == "score" and mcopy.coefficients == model.coefficients))
    checks.append(("model scores with the new column",
                   "score" in mcopy.transform(points).columns))
    for name, bad in (("string label is refused", points.withColumn("label", F.lit("x"))),
                      ("string features are refused", points.withColumn("features", F.lit("x"))),
                      ("missing features column is refused", points.drop("features"))):
        try:
            GDRegression().fit(bad)
            checks.append((name, False))
        except (TypeError, ValueError):
            checks.append((name, True))
    short = points.withColumn("features", F.slice("features", 1, 2))
    try:
        model.transform(short).write.format("noop").mode("overwrite").save()
        checks.append(("wrong feature width fails at scoring", False))
    except Exception:  # the task failure surfaces as a Spark error
        checks.append(("wrong feature width fails at scoring", True))
    return spark.createDataFrame(checks, "check string, passed boolean")


# ----------------------------------------------------------------- stored models on points

def _dot(weights: np.ndarray, w: Column) -> Column:
    return sum((F.lit(float(v)) * w[i] for i, v in enumerate(weights)), F.lit(0.0))


def mean_gradient(spark: SparkSession, tables_dir: str, width: int = 3) -> DataFrame:
    """Mean squared-error gradient ``(1/n) sum (b + c.x - y)(1, x)`` at each stored model.

    The points are scanned once for their moments, from which every model's
    gradient follows in the table of models.
    """
    m = descent.moments(labelled_points(spark, tables_dir), F.col("features"), F.col("label"), width)[None]
    gradient = F.array(*[_dot(m.gram[i] / m.n, F.col("w")) - F.lit(float(m.xty[i] / m.n)) for i in range(width + 1)])
    return stored_models(spark, tables_dir, width).select("model_uid", gradient.alias("gradient"))


def residual_loss(spark: SparkSession, tables_dir: str, width: int = 3) -> DataFrame:
    """Root L2 loss and RMSE of every stored model on the regression points.

    Two scans serve any number of models: one for the moments, which give the
    best fit, one for the real residuals of that fit.  A model's squared
    residuals are those of the best fit plus what its distance from it adds;
    as nothing large cancels, this is exact for good models too.
    """
    points = labelled_points(spark, tables_dir)
    x, y = F.col("features"), F.col("label")
    m = descent.moments(points, x, y, width)[None]
    best = np.linalg.lstsq(m.gram, m.xty, rcond=None)[0]
    error = descent.prediction(x, best) - y.cast("double")
    least, *slope = points.agg(F.sum(error * error), *descent.gradient_sums(x, y, best)).first()
    off = F.transform(F.arrays_zip(F.col("w").alias("w"), F.lit(best.tolist()).alias("b")), lambda p: p["w"] - p["b"])
    rows = stored_models(spark, tables_dir, width).select("model_uid", off.alias("off"))
    added = sum((F.col("off")[i] * (_dot(m.gram[i], F.col("off")) + F.lit(2 * float(slope[i]))) for i in range(width + 1)), F.lit(0.0))
    sse = F.greatest(F.lit(float(least)) + added, F.lit(0.0))
    return rows.select("model_uid", F.lit(m.n).cast("bigint").alias("n"), F.pow(sse, 0.25).alias("root_l2"), F.sqrt(sse / m.n).alias("rmse"))


# ----------------------------------------------------------------- vector means

def vector_mean(df: DataFrame, vec: str, width: int, by: list[str] | None = None) -> DataFrame:
    """Element-wise mean of an array column: ``(*by, mean array<double>, count)``."""
    by = by or []
    v = F.col(vec)
    means = [F.avg(v[i].cast("double")) for i in range(width)]
    return df.groupBy(*by).agg(F.array(*means).alias("mean"), F.count(F.lit(1)).cast("bigint").alias("count"))


def mean_feature_vector(spark: SparkSession, tables_dir: str, width: int = 3) -> DataFrame:
    """Element-wise mean of the regression points' feature vectors."""
    return vector_mean(labelled_points(spark, tables_dir), "features", width)


def embedding_mean_vector(spark: SparkSession, tables_dir: str, width: int = 64) -> DataFrame:
    """Element-wise mean embedding per label, over complete 64-wide vectors."""
    emb = read_table(spark, tables_dir, "embeddings")
    usable = emb.where(
        F.col("embedding").isNotNull() & (F.size("embedding") == width)
        & ~F.exists("embedding", lambda e: e.isNull())
    )
    return vector_mean(usable, "embedding", width, ["label"])


# Reference SQL (DuckDB) over views named after the tables.

# The answer columns of the student tables, in table order.
ANSWER_COLUMNS = ("sex", "age", "famsize", "medu", "fedu", "traveltime", "studytime", "failures", "schoolsup",
                  "famsup", "higher", "internet", "romantic", "famrel", "freetime", "health", "absences")

MODEL_TRANSFORM_SQL = """
WITH m AS (
    SELECT model_uid, coalesce(intercept, 0.0) AS b, coefficients AS c FROM saved_models WHERE len(coefficients) = 17
)
SELECT m.model_uid, s.student_id,
       m.b + """ + " + ".join(f"m.c[{i + 1}] * CAST(s.{c} AS DOUBLE)" for i, c in enumerate(ANSWER_COLUMNS)) + """
           AS prediction
FROM m CROSS JOIN student_test s
"""

_POINT_ERRORS = """
WITH m AS (
    SELECT model_uid, coalesce(intercept, 0.0) AS b, coefficients AS c FROM saved_models WHERE len(coefficients) = 3
), e AS (
    SELECT m.model_uid, p.features AS f,
           m.b + m.c[1] * p.features[1] + m.c[2] * p.features[2] + m.c[3] * p.features[3] - p.label AS err
    FROM m CROSS JOIN labelled_points p
)"""

MEAN_GRADIENT_SQL = _POINT_ERRORS + """
SELECT model_uid, [avg(err), avg(err * f[1]), avg(err * f[2]), avg(err * f[3])] AS gradient
FROM e GROUP BY model_uid
"""

RESIDUAL_LOSS_SQL = _POINT_ERRORS + """
SELECT model_uid, CAST(count(*) AS BIGINT) AS n, pow(sum(err * err), 0.25) AS root_l2,
       sqrt(sum(err * err) / count(*)) AS rmse
FROM e GROUP BY model_uid
"""

MEAN_FEATURE_VECTOR_SQL = """
SELECT [avg(features[1]), avg(features[2]), avg(features[3])] AS mean, CAST(count(*) AS BIGINT) AS count
FROM labelled_points
"""

EMBEDDING_MEAN_VECTOR_SQL = """
SELECT label, [""" + ", ".join(f"avg(CAST(embedding[{i + 1}] AS DOUBLE))" for i in range(64)) + """] AS mean,
       CAST(count(*) AS BIGINT) AS count
FROM embeddings
WHERE embedding IS NOT NULL AND len(embedding) = 64 AND len(list_filter(embedding, lambda v: v IS NULL)) = 0
GROUP BY label
"""

_STUDENT_POSITIONS = """
WITH o AS (
    SELECT student_id, row_number() OVER (ORDER BY student_id) - 1 AS p, count(*) OVER () AS n FROM student_train
), f AS (
    SELECT student_id, CAST(floor(p / (n // 3)) AS INTEGER) AS fold FROM o
)"""

STUDENT_FOLDS_SQL = _STUDENT_POSITIONS + "\nSELECT student_id, fold FROM f WHERE fold < 3\n"

STUDENT_FOLD_SPLIT_SQL = _STUDENT_POSITIONS + """
SELECT CAST(g.k AS INTEGER) AS fold, f.student_id, CASE WHEN f.fold = g.k THEN 'valid' ELSE 'train' END AS role
FROM f CROSS JOIN (SELECT unnest([0, 1, 2]) AS k) g
WHERE f.fold < 3
"""


def descent_sql(rows: str, d: int, steps: int, factor: float, select: str, lr: str,
                 group: str = "0") -> str:
    """Reference SQL for descent, written as the method is stated: every step
    scans all rows of its group and moves ``w`` by ``lr * factor / n`` times
    the summed ``(w.x~ - y) x~``.  ``rows`` yields ``v`` (the d features as
    a list) and ``y``; ``group`` names the fit a row belongs to, and ``lr``
    may depend on it.  The recursion ``steps(grp, k, w)`` is visible to
    ``select``, as is ``xr`` (rows with the leading 1)."""
    dim = d + 1
    grad = ", ".join(f"sum(e * v[{i}])" for i in range(1, dim + 1))
    return f"""
WITH RECURSIVE xr AS (
    SELECT {group} AS grp, list_prepend(CAST(1.0 AS DOUBLE), v) AS v, y, * EXCLUDE (v, y) FROM ({rows})
), starts AS (
    SELECT DISTINCT grp FROM xr
), steps(grp, k, w) AS (
    SELECT grp, 0, list_transform(range(1, {dim + 1}), lambda i: CAST(0.0 AS DOUBLE)) FROM starts
    UNION ALL
    SELECT grp, k + 1,
           list_transform(range(1, {dim + 1}),
                          lambda i: w[i] - CAST({lr} AS DOUBLE) * CAST({factor!r} AS DOUBLE) / n * g[i])
    FROM (
        SELECT s.grp, s.k, s.w, CAST(count(*) AS DOUBLE) AS n, list_value({grad}) AS g
        FROM steps s JOIN xr x ON s.grp = x.grp, LATERAL (SELECT list_dot_product(x.v, s.w) - x.y AS e)
        WHERE s.k < {steps}
        GROUP BY s.grp, s.k, s.w
    )
)
{select}
"""


def _answers(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return "[" + ", ".join(f"CAST({p}{c} AS DOUBLE)" for c in ANSWER_COLUMNS) + "]"


_STUDENT_ROWS = f"SELECT {_answers()} AS v, CAST(dalc AS DOUBLE) AS y, student_id FROM student_train"

STUDENT_GD_FIT_SQL = descent_sql(_STUDENT_ROWS, 17, 100, 2.0, """
SELECT unnest(['intercept', """ + ", ".join(f"'{c}'" for c in ANSWER_COLUMNS) + """]) AS term, unnest(w) AS weight
FROM steps WHERE k = 100
""", "1e-4")

STUDENT_PREDICT_SQL = descent_sql(_STUDENT_ROWS, 17, 100, 2.0, f"""
SELECT t.student_id, list_dot_product(list_prepend(CAST(1.0 AS DOUBLE), {_answers("t")}), s.w) AS prediction
FROM student_test t, steps s WHERE s.k = 100
""", "1e-4")

STUDENT_LOSS_CURVE_SQL = descent_sql(_STUDENT_ROWS, 17, 100, 2.0, """
SELECT CAST(s.k - 1 AS INTEGER) AS epoch,
       pow(sum(pow(x.y - list_dot_product(x.v, s.w), 2)), 0.25) AS root_l2,
       sqrt(sum(pow(x.y - list_dot_product(x.v, s.w), 2)) / count(*)) AS rmse
FROM steps s, xr x WHERE s.k IN (1, 11, 21, 31, 41, 51, 61, 71, 81, 91)
GROUP BY s.k
""", "1e-4")

# Rows of each training set: fold f's model trains on every other fold.
_STUDENT_FOLDED = f"""
SELECT v, y, student_id, fold, f FROM (
    SELECT {_answers()} AS v, CAST(dalc AS DOUBLE) AS y, student_id,
           CAST(floor((row_number() OVER (ORDER BY student_id) - 1) / (count(*) OVER () // 3)) AS INTEGER)
               AS fold
    FROM student_train
), (SELECT unnest([0, 1, 2]) AS f) WHERE fold < 3 AND fold <> f
"""

_VALID = f"""
, valid AS (
    SELECT {_answers()} AS v, CAST(dalc AS DOUBLE) AS y,
           CAST(floor((row_number() OVER (ORDER BY student_id) - 1) / (count(*) OVER () // 3)) AS INTEGER)
               AS fold
    FROM student_train
)"""

STUDENT_CV_LOSSES_SQL = descent_sql(_STUDENT_FOLDED, 17, 100, 2.0, _VALID + """
SELECT CAST(s.grp AS INTEGER) AS fold,
       (SELECT CAST(count(*) AS BIGINT) FROM xr WHERE xr.grp = s.grp) AS n_train,
       CAST(count(*) AS BIGINT) AS n_valid,
       pow(sum(pow(a.y - list_dot_product(list_prepend(CAST(1.0 AS DOUBLE), a.v), s.w), 2)), 0.25) AS root_l2,
       sqrt(sum(pow(a.y - list_dot_product(list_prepend(CAST(1.0 AS DOUBLE), a.v), s.w), 2)) / count(*)) AS rmse
FROM steps s JOIN valid a ON a.fold = s.grp WHERE s.k = 100
GROUP BY s.grp
""", "1e-4", group="f")

_GRID = "[1e-5, 3e-5, 1e-4, 3e-4, 1e-3]"
_STUDENT_GRID = f"""
SELECT v, y, student_id, fold, f * 10 + r AS g FROM ({_STUDENT_FOLDED}), (SELECT unnest(range(1, 6)) AS r)
"""

CV_LEARNING_RATE_GRID_SQL = descent_sql(_STUDENT_GRID, 17, 100, 2.0, _VALID + f"""
SELECT CAST({_GRID}[CAST(s.grp % 10 AS INTEGER)] AS DOUBLE) AS lr, CAST(s.grp // 10 AS INTEGER) AS fold,
       sqrt(sum(pow(a.y - list_dot_product(list_prepend(CAST(1.0 AS DOUBLE), a.v), s.w), 2)) / count(*)) AS rmse,
       pow(sum(pow(a.y - list_dot_product(list_prepend(CAST(1.0 AS DOUBLE), a.v), s.w), 2)), 0.25) AS root_l2
FROM steps s JOIN valid a ON a.fold = s.grp // 10 WHERE s.k = 100
GROUP BY s.grp
""", f"{_GRID}[CAST(grp % 10 AS INTEGER)]", group="g")

STUDENT_CV_ENSEMBLE_SQL = descent_sql(_STUDENT_FOLDED, 17, 100, 2.0, f"""
SELECT t.student_id, CAST(t.dalc AS DOUBLE) AS true,
       avg(list_dot_product(list_prepend(CAST(1.0 AS DOUBLE), {_answers("t")}), s.w)) AS pred
FROM student_test t, steps s WHERE s.k = 100
GROUP BY t.student_id, t.dalc
""", "1e-4", group="f")

ENSEMBLE_TEST_METRICS_SQL = descent_sql(_STUDENT_FOLDED, 17, 100, 2.0, f"""
SELECT CAST(count(*) AS BIGINT) AS n, pow(sum(pow("true" - pred, 2)), 0.25) AS root_l2,
       sqrt(sum(pow("true" - pred, 2)) / count(*)) AS rmse
FROM (
    SELECT t.student_id, CAST(t.dalc AS DOUBLE) AS true,
           avg(list_dot_product(list_prepend(CAST(1.0 AS DOUBLE), {_answers("t")}), s.w)) AS pred
    FROM student_test t, steps s WHERE s.k = 100
    GROUP BY t.student_id, t.dalc
)
""", "1e-4", group="f")

PREDICTIONS_CSV_ROUNDTRIP_SQL = descent_sql(_STUDENT_FOLDED, 17, 100, 2.0, f"""
SELECT CAST(row_number() OVER (ORDER BY student_id) AS INTEGER) AS line, "true", pred FROM (
    SELECT t.student_id, CAST(t.dalc AS DOUBLE) AS true,
           avg(list_dot_product(list_prepend(CAST(1.0 AS DOUBLE), {_answers("t")}), s.w)) AS pred
    FROM student_test t, steps s WHERE s.k = 100
    GROUP BY t.student_id, t.dalc
)
""", "1e-4", group="f")

ESTIMATOR_FIT_POINTS_SQL = descent_sql(
    "SELECT features AS v, label AS y FROM labelled_points", 3, 301, 1.0,
    "SELECT w[1] AS intercept, w[2:] AS coefficients FROM steps WHERE k = 301", "1.0")

ESTIMATOR_FIT_STUDENTS_SQL = descent_sql(
    _STUDENT_ROWS, 17, 101, 1.0, "SELECT w[1] AS intercept, w[2:] AS coefficients FROM steps WHERE k = 101", "1e-3")

EMBEDDING_LABEL_REGRESSION_SQL = descent_sql(
    """SELECT CAST(embedding AS DOUBLE[]) AS v, CAST(label AS DOUBLE) AS y FROM embeddings
       WHERE label IS NOT NULL AND embedding IS NOT NULL AND len(embedding) = 64
         AND len(list_filter(embedding, lambda e: e IS NULL)) = 0""",
    64, 101, 1.0, "SELECT w[1] AS intercept, w[2:] AS coefficients FROM steps WHERE k = 101", "0.1")

_ORDERS_SAMPLES = """
SELECT row_id, [x1, x2, x3] AS v,
       0.25e0 + 1.5e0 * x1 + 0.3e0 * x2 - 0.7e0 * x3 + ((row_id * 7919) % 101 - 50) / 1e3 AS y
FROM (SELECT o_orderkey AS row_id, o_totalprice / 5e5 AS x1, (o_custkey % 100) / 1e2 AS x2,
             month(o_orderdate) / 12e0 AS x3
      FROM orders) AS t
WHERE x1 IS NOT NULL AND x2 IS NOT NULL AND x3 IS NOT NULL
"""

_ORDERS_POSITIONED = f"""
SELECT v, y, CAST(floor((row_number() OVER (ORDER BY row_id) - 1) / (count(*) OVER () // 7)) AS INTEGER) AS fold
FROM ({_ORDERS_SAMPLES})
"""

ORDERS_SAMPLES_CV_LOSSES_SQL = descent_sql(
    f"SELECT v, y, fold, f FROM ({_ORDERS_POSITIONED}), (SELECT unnest(range(0, 7)) AS f) "
    "WHERE fold < 7 AND fold <> f",
    3, 100, 2.0, f"""
, valid AS ({_ORDERS_POSITIONED})
SELECT CAST(s.grp AS INTEGER) AS fold,
       (SELECT CAST(count(*) AS BIGINT) FROM xr WHERE xr.grp = s.grp) AS n_train,
       CAST(count(*) AS BIGINT) AS n_valid,
       pow(sum(pow(a.y - list_dot_product(list_prepend(CAST(1.0 AS DOUBLE), a.v), s.w), 2)), 0.25) AS root_l2,
       sqrt(sum(pow(a.y - list_dot_product(list_prepend(CAST(1.0 AS DOUBLE), a.v), s.w), 2)) / count(*)) AS rmse
FROM steps s JOIN valid a ON a.fold = s.grp WHERE s.k = 100
GROUP BY s.grp
""", "0.25", group="f")

MODEL_SAVE_LOAD_SQL = descent_sql(
    "SELECT features AS v, label AS y FROM labelled_points", 3, 301, 1.0, """
SELECT p.point_id, list_dot_product(list_prepend(CAST(1.0 AS DOUBLE), p.features), s.w) AS prediction
FROM labelled_points p, steps s WHERE s.k = 301
""", "1.0")

STUDENT_CV_LOSS_LOG_SQL = descent_sql(_STUDENT_FOLDED, 17, 100, 2.0, _VALID + """
SELECT CAST(s.grp AS INTEGER) AS fold, CAST(s.k - 1 AS INTEGER) AS epoch, 'train' AS kind,
       pow(sum(pow(x.y - list_dot_product(x.v, s.w), 2)), 0.25) AS root_l2,
       sqrt(sum(pow(x.y - list_dot_product(x.v, s.w), 2)) / count(*)) AS rmse
FROM steps s JOIN xr x ON x.grp = s.grp WHERE s.k IN (1, 11, 21, 31, 41, 51, 61, 71, 81, 91)
GROUP BY s.grp, s.k
UNION ALL
SELECT CAST(s.grp AS INTEGER), 100, 'valid',
       pow(sum(pow(a.y - list_dot_product(list_prepend(CAST(1.0 AS DOUBLE), a.v), s.w), 2)), 0.25),
       sqrt(sum(pow(a.y - list_dot_product(list_prepend(CAST(1.0 AS DOUBLE), a.v), s.w), 2)) / count(*))
FROM steps s JOIN valid a ON a.fold = s.grp WHERE s.k = 100
GROUP BY s.grp
""", "1e-4", group="f")
