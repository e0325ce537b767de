"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has a link; the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Links only
    ever get replaced by links to smaller nodes, so the table never grows,
    and chains shorten by half or more each round.  Self-links and links with
    a null end are ignored; each round is checkpointed.
    """
    current = materialize(
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"), F.col(a).alias("_a"), F.col(b).alias("_b"))
        .where("_a is not null and _b is not null and hi != lo").select("hi", "lo").distinct())
    before = _digest(current)
    while before[0]:
        both = current.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
            current.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
        smallest = both.groupBy("node").agg(F.min("other").alias("least"))
        up = both.where("other > node").join(smallest, "node").select(
            F.col("other").alias("hi"), F.least("node", "least").alias("lo")).distinct()
        smallest = up.groupBy("hi").agg(F.min("lo").alias("least"))
        down = up.join(smallest, "hi").select(F.explode(F.array(
            F.struct("hi", F.col("least").alias("lo")),
            F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")))).alias("link")).select("link.*")
        current = materialize(down.where("hi != lo").distinct())
        after = _digest(current)
        if after == before:
            break
        before = after
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        current.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())


def _digest(links: DataFrame) -> tuple:
    """Number of links and an order-free checksum of them."""
    row = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")).alias("h")).first()
    return row.n, row.h
