"""Approximate most frequent items in bounded memory.

Spark's ``approx_top_k`` sketch names the items worth counting; those few are
then counted exactly in a second scan.  Where nothing is frequent enough for
the sketch to name ``k`` items, others fill the list: then every item's count is
within the allowed error of the k-th greatest, so any will do.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Items the sketch tracks for every 1/eps: its error stays below ``eps`` of all occurrences.
TRACKED = 3
MOST_TRACKED = 1_000_000


def approx_top_k(df: DataFrame, items: Column, k: int, eps: float = 0.001, name: str = "item") -> DataFrame:
    """``(name, count)`` of ``k`` frequent items of the array column ``items``.

    Counts are exact.  An item is left out only if its count is at most
    ``2 * eps * rows`` above the k-th greatest.  The sketch tracks a million
    items at most; an ``eps`` too small for that is refused.
    """
    per_row = df.agg(F.sum(F.size(items)) / F.count("*")).first()[0] or 1.0
    tracked = max(k, math.ceil(TRACKED * max(1.0, per_row) / eps))
    if tracked > MOST_TRACKED:
        raise ValueError(f"eps {eps} would need {tracked} tracked items; the sketch has {MOST_TRACKED} at most")
    occurrences = df.select(F.explode(items).alias("item"))
    frequent = occurrences.agg(F.expr(f"approx_top_k(item, {k}, {tracked})").alias("top")).select(F.explode("top.item").alias("item"))
    fill = occurrences.where("item is not null").distinct().limit(k)
    chosen = frequent.unionByName(fill).distinct()
    counts = occurrences.join(chosen, "item", "left_semi").groupBy("item").agg(F.count("*").alias("count"))
    return counts.orderBy(F.desc("count"), "item").limit(k).withColumnRenamed("item", name)
