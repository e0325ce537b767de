"""Full-batch gradient descent for linear least squares, from moments.

The squared-error gradient at weights ``w`` (intercept first) is

    factor / n * (G w - h),   G = sum x~ x~^T,   h = sum x~ y,   x~ = (1, x)

with ``factor`` 2 for the mean squared error and 1 for half of it.  One
distributed aggregation yields ``G`` and ``h`` (per group if asked, e.g.
per fold); every descent step then costs O(d^2) on the Spark driver,
whatever the row count, instead of a full scan per step.  Losses are never
expanded from moments (that cancels badly near a perfect fit): they come
from a second scan over real residuals, for any number of weight vectors at
once.

Narrow inputs aggregate with native column sums (whole-stage code
generation, map-side partial sums).  Wide inputs, whose ``d^2 / 2`` sums
would make one enormous projection, build each partition's partial ``G``
and ``h`` with NumPy over Arrow batches and add the partials with a grouped
sum on ``(group, cell)``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum._shipping import ship_with_tasks

ship_with_tasks(__name__)

OBJECTIVE_FACTOR = {"mse": 2.0, "half_mse": 1.0}
# Above this width the NumPy partial sums beat one native sum per cell (measured
# at 17 features: 0.34 s against 0.7 s warm on 3,000 rows).
WIDE = 12


@dataclass
class Moments:
    """``n`` rows, ``gram`` = sum x~ x~^T and ``xty`` = sum x~ y, intercept first."""

    n: int
    gram: np.ndarray
    xty: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.n + other.n, self.gram + other.gram, self.xty + other.xty)


def _narrow(df: DataFrame, xs: list[Column], y: Column, by: str | None) -> dict:
    d = len(xs)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy")]
    for i in range(d):
        aggs.append(F.sum(xs[i]).alias(f"s{i}"))
        aggs.append(F.sum(xs[i] * y).alias(f"t{i}"))
        for j in range(i, d):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"g{i}_{j}"))
    grouped = df.groupBy(F.col(by).alias("_key")) if by else df.groupBy(F.lit(None).alias("_key"))
    out = {}
    for r in grouped.agg(*aggs).collect():
        if r["n"] == 0:
            continue
        g = np.zeros((d + 1, d + 1))
        h = np.zeros(d + 1)
        g[0, 0] = r["n"]
        h[0] = r["sy"]
        for i in range(d):
            g[0, i + 1] = g[i + 1, 0] = r[f"s{i}"]
            h[i + 1] = r[f"t{i}"]
            for j in range(i, d):
                g[i + 1, j + 1] = g[j + 1, i + 1] = r[f"g{i}_{j}"]
        out[r["_key"]] = Moments(int(r["n"]), g, h)
    return out


def _partial_moments(d: int):
    """Per-partition partial sums as long rows ``(key, cell, value)``.

    Cells ``0 .. (d+1)(d+2)-1`` hold ``[G | h]`` row by row; cell -1 the row count.
    """
    def build(batches):
        acc: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.hstack([np.ones((len(pdf), 1)), np.vstack(pdf["_x"].to_numpy()).astype(float)])
            y = pdf["_y"].to_numpy(dtype=float)
            for key, idx in pdf.groupby("_key", dropna=False).indices.items():
                xs, ys = x[idx], y[idx]
                part = np.concatenate([xs.T @ xs, (xs.T @ ys)[:, None]], axis=1).ravel()
                cells, n = acc.get(key, (0.0, 0))
                acc[key] = (cells + part, n + len(idx))
        frames = []
        for key, (cells, n) in acc.items():
            key = None if pd.isna(key) else str(key)
            frames.append(pd.DataFrame({
                "_key": pd.Series([key] * (len(cells) + 1), dtype=object),
                "cell": np.arange(-1, len(cells), dtype="int64"),
                "v": np.concatenate([[float(n)], cells]),
            }))
        if frames:
            yield pd.concat(frames, ignore_index=True)

    return build


def _wide(df: DataFrame, x: Column, y: Column, by: str | None, d: int) -> dict:
    key = F.col(by).cast("string") if by else F.lit(None).cast("string")
    src = df.select(key.alias("_key"), x.alias("_x"), y.alias("_y"))
    schema = "_key string, cell bigint, v double"
    parts = src.mapInPandas(_partial_moments(d), schema)
    # (d + 1) * (d + 2) + 1 cells per group: bounded by width and group count.
    # Arrow turns a NaN from pandas into a null, which a sum would skip.
    rows = parts.groupBy("_key", "cell").agg(F.sum(F.coalesce("v", F.lit(float("nan")))).alias("v")).collect()
    cells: dict = {}
    for r in rows:
        cells.setdefault(r["_key"], np.zeros((d + 1) * (d + 2) + 1))[r["cell"] + 1] = r["v"]
    result = {}
    for k, c in cells.items():
        m = c[1:].reshape(d + 1, d + 2)
        if by and k is not None and k.lstrip("-").isdigit():
            k = int(k)
        result[k] = Moments(int(round(c[0])), m[:, : d + 1], m[:, d + 1])
    return result


def moments(df: DataFrame, x: Column, y: Column, d: int, by: str | None = None) -> dict:
    """``{group: Moments}`` of features ``x`` (an array column of width ``d``) and label ``y``.

    Without ``by`` the single key is None.  Groups without rows are absent.
    """
    if d <= WIDE:
        return _narrow(df, [x[i].cast("double") for i in range(d)], y.cast("double"), by)
    return _wide(df, x.cast("array<double>"), y.cast("double"), by, d)


def descend(m: Moments, lr: float, steps: int, objective: str = "mse",
            snapshots: tuple[int, ...] = ()) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Run ``steps`` updates ``w -= lr * factor / n * (G w - h)`` from zero.

    Returns the final weights (intercept first) and the weights right after
    each step index listed in ``snapshots`` (0-based).
    """
    if objective not in OBJECTIVE_FACTOR:
        raise ValueError(f"objective must be one of {sorted(OBJECTIVE_FACTOR)}")
    if m.n <= 0:
        raise ValueError("cannot fit on zero rows")
    scale = lr * OBJECTIVE_FACTOR[objective] / m.n
    w = np.zeros(m.gram.shape[0])
    taken = {}
    wanted = set(snapshots)
    with np.errstate(over="ignore", invalid="ignore"):
        for step in range(steps):
            w = w - scale * (m.gram @ w - m.xty)
            if step in wanted:
                taken[step] = w.copy()
    return w, taken


def check_finite(w: np.ndarray) -> np.ndarray:
    if not np.all(np.isfinite(w)):
        raise FloatingPointError("gradient descent diverged: weights are not finite; lower the learning rate")
    return w


def prediction(x: Column, w: np.ndarray) -> Column:
    """``w[0] + sum w[i+1] * x[i]`` as a native column expression."""
    expr = F.lit(float(w[0]))
    for i, c in enumerate(w[1:]):
        expr = expr + F.lit(float(c)) * x[i].cast("double")
    return expr


def gradient_sums(x: Column, y: Column, w: np.ndarray) -> list[Column]:
    """Column sums of ``(pred - y) * (1, x)`` at weights ``w``."""
    err = prediction(x, w) - y.cast("double")
    return [F.sum(err)] + [F.sum(err * x[i].cast("double")) for i in range(len(w) - 1)]


def _residual_partials(weights: np.ndarray, rules: list[tuple[str, int | None]]):
    """Per-partition sums of squared residuals, one per weight vector (column of ``weights``)."""
    def build(batches):
        total = np.zeros(weights.shape[1])
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.hstack([np.ones((len(pdf), 1)), np.vstack(pdf["_x"].to_numpy()).astype(float)])
            r = pdf["_y"].to_numpy(dtype=float)[:, None] - x @ weights
            sq = r * r
            fold = pdf["_g"].to_numpy()
            for j, (mode, value) in enumerate(rules):
                if mode == "all":
                    total[j] += sq[:, j].sum()
                elif mode == "eq":
                    total[j] += sq[fold == value, j].sum()
                else:
                    total[j] += sq[fold != value, j].sum()
        yield pd.DataFrame({"j": np.arange(len(rules), dtype="int64"), "sse": total})

    return build


def residual_sums(df: DataFrame, x: Column, y: Column, weights: list[np.ndarray],
                  rules: list[tuple[str, int | None]] | None = None, group: Column | None = None) -> list[float]:
    """Sums of squared real residuals ``y - w.x~`` for many weight vectors in one scan.

    ``rules[j]`` restricts vector ``j`` to rows whose ``group`` is ('eq', v)
    or is not ('ne', v) a value, or takes ('all', None) rows.  The weights
    travel with the task and the maths runs on NumPy over Arrow batches, so
    a new set of weights needs no new generated code.
    """
    rules = rules or [("all", None)] * len(weights)
    w = np.column_stack(weights)
    src = df.select(x.cast("array<double>").alias("_x"), y.cast("double").alias("_y"),
                    (group if group is not None else F.lit(0)).cast("int").alias("_g"))
    parts = src.mapInPandas(_residual_partials(w, rules), "j bigint, sse double")
    sums = {r["j"]: r["sse"] for r in parts.groupBy("j").agg(
        F.sum(F.coalesce("sse", F.lit(float("nan")))).alias("sse")).collect()}
    return [float(sums.get(j, 0.0)) for j in range(len(rules))]


def losses(sse: float, n: int) -> tuple[float, float]:
    """``(root_l2, rmse)`` = ``(sse ** 0.25, sqrt(sse / n))``."""
    root_l2 = float(sse) ** 0.25
    rmse = (float(sse) / n) ** 0.5 if n else float("nan")
    return root_l2, rmse
