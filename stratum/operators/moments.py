"""Mergeable first and second moments: ``(mean, var, count)`` summaries.

``var`` is always the population variance (divide by count).  Direct
moments use Spark's ``avg`` / ``var_pop``, whose buffers merge partial
results with the centred (Chan et al.) update, so values near 1e9 with a
small spread keep their variance.  A summary with ``count = 0`` has null
mean and variance.

Partials merge with

    count = sum n,   m = sum(n * mean) / count,
    var   = sum(n * (var + (mean - m)^2)) / count

over partials with ``n > 0``.  The merge output has the input's shape, so
merges nest in any order, and :func:`merge_moments` makes use of that: the
partials of a group are first merged in many shares, then the shares, so no
task holds all partials of a group.  Within a merge the partials are
repartitioned on the key once; the grand mean is a window over that
partitioning and the final sums a grouping on the same key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ALL = "__all__"
_SHARE = "__share__"
#: Shares in which the partials of a group are merged first.
SHARES = 1024


def moment_aggs(value: Column) -> list[Column]:
    v = value.cast("double")
    return [
        F.avg(v).alias("mean"),
        F.var_pop(v).alias("var"),
        F.count(v).cast("bigint").alias("count"),
    ]


def moments(df: DataFrame, value: str | Column, by: list[str] | None = None, drop_nan: bool = False) -> DataFrame:
    """``(*by, mean, var, count)`` of a numeric column per group.

    Every group present in ``df`` appears, groups without values with
    ``null, null, 0``.  With ``drop_nan`` NaN values count as missing.
    """
    by = by or []
    v = F.col(value) if isinstance(value, str) else value
    if drop_nan:
        v = F.when(~F.isnan(v), v)
    return df.groupBy(*by).agg(*moment_aggs(v))


def mean_count(df: DataFrame, value: str, by: list[str] | None = None) -> DataFrame:
    """``(*by, mean, count)`` partials."""
    by = by or []
    v = F.col(value).cast("double")
    return df.groupBy(*by).agg(F.avg(v).alias("mean"), F.count(v).cast("bigint").alias("count"))


def _keyed(partials: DataFrame, by: list[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return partials, by
    return partials.withColumn(_ALL, F.lit(0)), [_ALL]


def merge_means(partials: DataFrame, by: list[str] | None = None,
                mean: str = "mean", count: str = "count") -> DataFrame:
    """Count-weighted merge of ``(mean, count)`` partials into one row per group."""
    by = by or []
    p, keys = _keyed(partials, by)
    live = F.col(count) > 0
    n = F.sum(F.when(live, F.col(count))).cast("bigint")
    weighted = F.sum(F.when(live, F.col(count) * F.col(mean)))
    out = p.groupBy(*keys).agg(
        F.try_divide(weighted, n).alias("mean"),
        F.coalesce(n, F.lit(0)).cast("bigint").alias("count"),
    )
    return out.select(*by, "mean", "count")


def _merge_once(p: DataFrame, keys: list[str], mean: str, var: str, count: str) -> DataFrame:
    """One row per distinct ``keys``; all partials with the same keys meet in one task."""
    p = p.repartition(*keys)
    live = F.col(count) > 0
    # The group's total count and weighted sum ride along as window columns
    # over the partitioning just made, so the grand mean needs no join and
    # null group keys stay groups of their own.  Partials with count 0 keep
    # their group visible (as null, null, 0) but contribute nothing.
    w = Window.partitionBy(*keys)
    n = F.sum(F.when(live, F.col(count))).over(w)
    m = F.try_divide(F.sum(F.when(live, F.col(count) * F.col(mean))).over(w), n)
    p = p.withColumn("_n", n).withColumn("_m", m)
    spread = F.when(live, F.col(count) * (F.col(var) + F.pow(F.col(mean) - F.col("_m"), 2)))
    return p.groupBy(*keys).agg(
        F.first("_m").alias("mean"),
        F.try_divide(F.sum(spread), F.first("_n")).alias("var"),
        F.coalesce(F.first("_n"), F.lit(0)).cast("bigint").alias("count"),
    )


def merge_moments(partials: DataFrame, by: list[str] | None = None,
                  mean: str = "mean", var: str = "var", count: str = "count") -> DataFrame:
    """Centred merge of ``(mean, var, count)`` partials into one row per group.

    Shares of a group are dealt by a hash of the whole rows of ``partials``.
    """
    by = by or []
    share = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in partials.columns)), F.lit(SHARES))
    p, keys = _keyed(partials.select(*by, mean, var, count, share.alias(_SHARE)), by)
    merged = _merge_once(_merge_once(p, [*keys, _SHARE], mean, var, count), keys, "mean", "var", "count")
    if not by:
        # An empty input still gives one row: null, null, 0.
        one = partials.sparkSession.range(1).select(F.lit(0).alias(_ALL))
        merged = one.join(merged, [_ALL], "left").select(
            _ALL, "mean", "var", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
        )
    return merged.select(*by, "mean", "var", "count")


def combine(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Merge two keyed summary tables row by row (full outer join on ``keys``).

    Keys present on one side keep that side's summary; a side with count 0
    changes nothing.
    """
    l_ = left.select(*[F.col(k).alias(f"lk_{k}") for k in keys], F.lit(True).alias("_in_left"),
                     *[F.col(c).alias(f"l_{c}") for c in ("mean", "var", "count")])
    r_ = right.select(*[F.col(k).alias(f"rk_{k}") for k in keys],
                      *[F.col(c).alias(f"r_{c}") for c in ("mean", "var", "count")])
    # Null-safe key equality: a null key is a key like any other.
    cond = None
    for k in keys:
        c = F.col(f"lk_{k}").eqNullSafe(F.col(f"rk_{k}"))
        cond = c if cond is None else cond & c
    j = l_.join(r_, cond, "full_outer")
    # The key comes from the left row when there is one, else from the right.
    side = F.col("_in_left").isNotNull()
    n1 = F.coalesce(F.col("l_count"), F.lit(0))
    n2 = F.coalesce(F.col("r_count"), F.lit(0))
    n = n1 + n2
    m = F.try_divide(
        F.coalesce(n1 * F.col("l_mean"), F.lit(0.0)) + F.coalesce(n2 * F.col("r_mean"), F.lit(0.0)), n
    )

    def part(nc, mc, vc):
        return F.when(nc > 0, nc * (F.col(vc) + F.pow(F.col(mc) - m, 2))).otherwise(F.lit(0.0))

    var = F.try_divide(part(n1, "l_mean", "l_var") + part(n2, "r_mean", "r_var"), n)
    key_cols = [F.when(side, F.col(f"lk_{k}")).otherwise(F.col(f"rk_{k}")).alias(k) for k in keys]
    return j.select(
        *key_cols,
        F.when(n > 0, m).alias("mean"),
        F.when(n > 0, var).alias("var"),
        n.cast("bigint").alias("count"),
    )
