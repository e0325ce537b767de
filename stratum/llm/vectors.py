"""Near-duplicate vectors by sorted random projections.

Each pass hashes every vector to a string of signs (which side of random
hyperplanes it lies on), sorts the vectors by that string within their label,
and compares those of a window of neighbours with each other.  Close vectors share
long prefixes in some passes.  How many passes bring nearly every close pair
together depends on how many vectors a label has and how much they point one way,
so both are measured first, label by label.  Every pair is verified by its cosine before it
counts, and the pairs of all passes are united into groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum._shipping import ship_with_tasks
from stratum.llm.components import connected_components
from stratum.llm.rows import pick
from stratum.session import materialize, read_table

ship_with_tasks(__name__)

#: Signs per sort key.
BITS = 48
#: All windows of a label are compared with each other if it would need more passes than this times their number.
DIRECT = 4
#: Vectors of a group compared with each other in one block.
TILE = 1024


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equal-length lists as a matrix of unit rows in double precision."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if len(array) == 0:
        return np.zeros((0, 1))
    rows = array.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(array), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def passes_needed(count: int, common: float, threshold: float, window: int, recall: float) -> float:
    """Passes after which a pair at ``threshold`` has met with a probability of about ``recall``.

    ``count`` vectors have a mean cosine of ``common`` with each other.  A pair
    meets if it shares the signs that leave about a quarter of a window
    together, and no border of windows parts it.  What all vectors have in
    common tells none apart, so the pair's angle counts without it.  Infinite
    if the pair is no closer than chance.
    """
    if count <= window:
        return 1
    cosine = 1 - (1 - threshold) / max(1e-9, 1 - max(common, 0.0))
    agree = 1 - math.acos(max(-1.0, cosine)) / math.pi
    meet = 7 / 8 * agree ** math.log2(4 * count / window)
    return math.ceil(math.log(1 - recall) / math.log1p(-meet)) if meet > 1e-12 else math.inf


def _sum_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and sum of the unit vectors of each label and length."""
    sums: dict[tuple[int, int], list] = {}
    for batch in batches:
        width = np.diff(batch.column("vec").offsets.to_numpy())
        for size in np.unique(width):
            part = batch.filter(pa.array(width == size))
            unit, label = _matrix(part.column("vec")), part.column("label").to_numpy()
            order = np.argsort(label, kind="stable")
            names, first, count = np.unique(label[order], return_index=True, return_counts=True)
            for name, n, total in zip(names.tolist(), count.tolist(), np.add.reduceat(unit[order], first)):
                known = sums.setdefault((name, int(size)), [0, 0.0])
                known[0] += n
                known[1] = known[1] + total
    for (label, size), (n, total) in sums.items():
        yield pa.record_batch({"label": pa.array([label], pa.int32()), "width": pa.array([size], pa.int32()),
                               "n": pa.array([n], pa.int64()), "total": pa.array([total.tolist()], pa.list_(pa.float64()))})


def _plan_label(threshold: float, window: int, recall: float):
    """Passes of a label, and its number of windows if comparing each with all others costs less than passes."""

    def run(rows: pa.Table) -> pa.Table:
        n = sum(rows.column("n").to_pylist())
        mean = np.sum(rows.column("total").to_pylist(), axis=0) / n
        passes, windows = passes_needed(n, float(mean @ mean), threshold, window, recall), math.ceil(n / window)
        direct = passes > DIRECT * windows
        return pa.table({"label": rows["label"][:1], "width": rows["width"][:1], "passes": pa.array([1 if direct else passes], pa.int32()),
                         "windows": pa.array([windows if direct else 1], pa.int32())})

    return run


def _sort_keys(seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = batch.column("width").to_numpy()
            for size in np.unique(width):  # vectors of different lengths never meet
                part = batch.filter(pa.array(width == size))
                unit, draw = _matrix(part.column("vec")), np.random.default_rng([seed, size])
                passes = part.column("passes").to_numpy()
                for p in range(passes.max()):
                    signs = unit @ draw.standard_normal((size, BITS)) > 0
                    keyed = part.select(["label", "width", "windows", "rep"]).append_column(
                        "key", pa.array(signs @ (1 << np.arange(BITS - 1, -1, -1, dtype="i8")))).append_column(
                        "pass", pa.array(np.full(len(part), p, "i4")))
                    yield keyed.filter(pa.array(passes > p))

    return run


def _unite(threshold: float):
    """Each vector of a window with the first one that links lead to; all links within the window count."""

    def run(rows: pa.Table) -> pa.Table:
        unit, rep = _matrix(rows.column("vec")), rows.column("rep").to_numpy()
        near = unit @ unit.T >= threshold
        linked = np.flatnonzero(near.sum(axis=1) > 1)
        near, rep = near[np.ix_(linked, linked)], rep[linked]
        first = np.arange(len(rep), dtype="i4")
        while len(rep):
            least = np.where(near, first, len(rep)).min(axis=1, initial=len(rep))
            least = np.minimum(first, least)
            least = least[least]
            if (least == first).all():
                break
            first = least
        return pa.table({"a": pa.array(rep, pa.int64()), "b": pa.array(rep[first], pa.int64())})

    return run


def _windows(distinct: DataFrame, window: int, seed: int) -> DataFrame:
    """Distinct vectors in windows of ``window`` neighbours, for each pass over each label.

    Only sort keys are sorted and numbered; the vectors join their windows
    afterwards.  Borders lie elsewhere in every pass.
    """
    group = ["pass", "label", "width"]
    ordered = materialize(
        distinct.mapInArrow(_sort_keys(seed), "label int, width int, windows int, rep long, key long, pass int")
        .repartitionByRange(*group, "key", "rep").sortWithinPartitions(*group, "key", "rep")
        .select(*group, "windows", "rep", F.monotonically_increasing_id().alias("at"))
    ).withColumn("part", F.shiftright("at", 33))
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    runs = ordered.groupBy(*group, "part").agg(F.count("*").alias("n"), F.min("at").alias("first")).select(
        *group, "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("base"))
    shift = F.pmod(F.col("pass") * int(window * 0.618), F.lit(window))
    own = F.floor((F.col("at") + F.col("base") + shift) / window).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("windows") - 1), lambda w: w != F.col("own"))
    pairs = F.when(F.col("windows") > 1, F.transform(others, lambda w: F.struct(F.least("own", w).alias("i"), F.greatest("own", w).alias("j")))
                   ).otherwise(F.array(F.struct(F.col("own").alias("i"), F.col("own").alias("j"))))
    return ordered.join(runs, [*group, "part"]).withColumn("own", own).join(
        distinct.select("label", "width", "rep", "vec"), ["label", "width", "rep"]).select(
        *group, "rep", "vec", F.explode(pairs).alias("at")).select(*group, "rep", "vec", "at.*")


def _count_tile(threshold: float):
    """For a block of a group's vectors: how many vectors each is linked to in the other block."""

    def run(rows: pa.Table) -> pa.Table:
        side = rows.column("side").to_numpy()
        left, right = rows.filter(pa.array(side == 0)), rows.filter(pa.array(side == 1))
        near = _matrix(left["vec"]) @ _matrix(right["vec"]).T >= threshold if len(left) and len(right) else np.zeros((len(left), 0))
        same = left["rep"].to_numpy()[:, None] == right["rep"].to_numpy()[None, :] if near.size else near
        counts = (near & ~same) @ right["copies"].to_numpy() if near.size else np.zeros(len(left), "i8")
        return pa.table({"rep": left["rep"], "links": pa.array(counts.astype("i8"))})

    return run


def near_duplicate_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    threshold: float = 0.93, window: int = 2048, seed: int = 7, recall: float = 0.9999,
) -> DataFrame:
    """One row per input row: key, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their labels are equal and not null and their
    cosine, in double precision, is at least ``threshold``.  Rows with a null
    key, label or vector, an all-zero vector, or a null or non-finite
    component are linked with nothing and form their own group.  Equal
    vectors are compared once, so any number of copies costs no more than
    one.  ``n_links`` counts all linked rows of the group: the groups come
    from the sorted passes, and inside a group every vector is compared with
    the others block by block.  A label gets as many passes as a pair at
    ``threshold`` that no other vector joins needs to be found with a
    probability of about ``recall``.  Where its vectors point so much one way
    that sorting hardly tells them apart, all its windows are compared with
    each other instead, which finds every pair.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label"),
                          F.col(vector).cast("array<float>").alias("vec"))
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = (F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vec").isNotNull()
              & finite & F.exists("vec", lambda x: x != 0))
    good = rows.where(usable)
    distinct = materialize(good.groupBy("label", "vec").agg(F.min("id").alias("rep"), F.count("*").alias("copies")))
    plan = materialize(
        distinct.select("label", "vec").mapInArrow(_sum_labels, "label int, width int, n long, total array<double>")
        .groupBy("label", "width").applyInArrow(_plan_label(threshold, window, recall), "label int, width int, passes int, windows int"))
    planned = pick(distinct.withColumn("width", F.size("vec")), plan, ["label", "width"], "inner")
    links = _windows(planned, window, seed).groupBy("pass", "label", "width", "i", "j").applyInArrow(
        _unite(threshold), "a long, b long")
    groups = materialize(connected_components(links))

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    members = distinct.join(groups, F.col("rep") == F.col("node")).join(sizes, "component").withColumn(
        "tile", F.pmod(F.xxhash64("rep"), "tiles").cast("int"))
    sides = F.explode(F.concat(
        F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(F.col("tile").alias("i"), t.alias("j"), F.lit(0).alias("side"))),
        F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(t.alias("i"), F.col("tile").alias("j"), F.lit(1).alias("side")))))
    counted = (
        members.select("component", "rep", "vec", "copies", sides.alias("at")).select("component", "rep", "vec", "copies", "at.*")
        .groupBy("component", "i", "j").applyInArrow(_count_tile(threshold), "rep long, links long")
        .groupBy("rep").agg(F.sum("links").alias("links"))
    )
    classes = distinct.join(counted, "rep", "left").join(groups.withColumnRenamed("node", "rep"), "rep", "left").select(
        "label", "vec", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"))
    linked = good.join(classes, ["label", "vec"]).select("id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("id").alias(key), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: links within a label at cosine 0.93 and up."""
    return near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))
