"""Place rows on shards by descending a weighted tree of regions, racks and shards.

At every level a row draws one number per child from a hash of the row's key
and the child's name, scaled by the child's weight, and follows the smallest.
A child's draw never depends on its siblings, so when weights change, a row
moves only if a subtree whose weight grew now wins (or the one it was in
shrank): everything else stays where it is.  A shard that arrives as a region
of its own therefore takes rows only into itself.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.session import materialize, read_table

#: region -> rack -> shard number -> weight
Topology = Mapping[str, Mapping[str, Mapping[int, float]]]

#: Eight equal shards: two regions of two racks of two shards.
EIGHT_SHARDS: Topology = {
    "region-0": {"rack-0": {0: 1.0, 1: 1.0}, "rack-1": {2: 1.0, 3: 1.0}},
    "region-1": {"rack-2": {4: 1.0, 5: 1.0}, "rack-3": {6: 1.0, 7: 1.0}},
}
#: The same tree after a ninth shard joined as a region of its own.
NINE_SHARDS: Topology = {**EIGHT_SHARDS, "region-2": {"rack-4": {8: 1.0}}}


def _draw(key: Column, names: list[str], weights: list[float]) -> Column:
    """Index of the child with the smallest exponential draw; ties go to the first child."""
    draws = []
    for i, (name, weight) in enumerate(zip(names, weights)):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(2**53))
        draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(i).alias("child")))
    return F.array_min(F.array(*draws))["child"] if len(draws) > 1 else F.lit(0)


def _descend(key: Column, path: str, tree: Mapping) -> tuple[Column, float]:
    """The shard a key reaches below ``tree`` and the total weight of the subtree."""
    below, weights, names = [], [], []
    for name, child in tree.items():
        if isinstance(child, Mapping):
            shard, weight = _descend(key, f"{path}/{name}", child)
        else:
            shard, weight = F.lit(int(name)), float(child)
        if weight > 0:
            below.append(shard)
            weights.append(weight)
            names.append(f"{path}/{name}")
    if not below:
        return F.lit(None).cast("int"), 0.0
    chosen = _draw(key, names, weights)
    shard = below[-1]
    for i in range(len(below) - 2, -1, -1):
        shard = F.when(chosen == i, below[i]).otherwise(shard)
    return shard, sum(weights)


def shard_of(key: Column, topology: Topology) -> Column:
    """Shard number of a key; subtrees of weight zero receive nothing.

    Equal keys share a shard; a null key is a key like any other.
    """
    shard, weight = _descend(key, "", topology)
    if weight <= 0:
        raise ValueError("the topology has no shard with a positive weight")
    return shard.cast("int")


def assign_shards(rows: DataFrame, key: str, topology: Topology, grown: Topology | None = None) -> DataFrame:
    """``rows`` with ``shard``, ``slot`` (gapless from 0 within the shard) and ``grown_shard``.

    Slots are numbered inside each part of the input and shifted by the
    number of rows that earlier parts hold for the shard, so that no shard
    passes through a single task.  Pass only the columns you need: the rows
    are checkpointed once to fix their parts.  ``grown_shard`` is the shard
    under the topology ``grown`` (null without one).  An empty input gives an
    empty result; columns of the input with the names of the new ones are
    replaced.
    """
    placed = rows.drop("shard", "slot", "grown_shard").withColumns({
        "shard": shard_of(F.col(key), topology),
        "grown_shard": shard_of(F.col(key), grown) if grown else F.lit(None).cast("int"),
        "_part": F.spark_partition_id(),
    })
    placed = materialize(placed)
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "_part").agg(F.count("*").alias("_rows")).select(
        "shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("shard", "_part").orderBy(key)
    return (
        placed.withColumn("_row", F.row_number().over(inside))
        .join(offsets, ["shard", "_part"])
        .withColumn("slot", (F.col("_before") + F.col("_row") - 1).cast("long"))
        .drop("_part", "_row", "_before")
    )


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents on eight shards, and where each would be with a ninth."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = assign_shards(docs, "doc_id", EIGHT_SHARDS, NINE_SHARDS)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
