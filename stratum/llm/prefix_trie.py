"""A trie of conversations: which openings they share, and what storing each once saves.

A conversation's prefixes are named by running digests of its turns.  Most
belong to one conversation only, and a count-min sketch of all digests proves
that for nearly all of them: a count is never estimated too low, so an
estimate of one is exact.  Beyond its first such prefix a conversation is
alone, and those nodes are written where they are.  Only prefixes that may be
shared are shuffled and grouped.

Every number of a node is a sum over the conversations below it, so no level
waits for another.  Each node is represented by its smallest conversation: a
conversation represents its nodes from some depth on, its turns above that
depth are the ones a trie saves, and it stands for a leaf if it represents
the node where it ends.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum._shipping import ship_with_tasks
from stratum.llm.shared import Shared
from stratum.session import materialize

ship_with_tasks(__name__)

#: Cells of each of the sketch's two rows: at least, at most (one byte each), and for each prefix.
CELLS = (1 << 16, 1 << 25, 8)
#: Cells that tasks exchange as one row.
SLICE = 1 << 16
#: Nodes with a larger share of all prefixes than one in so many are joined by broadcast (so there are fewer than that).
HEAVY = 1000

PREFIXES = "conv long, depth int, node binary, words long, words_upto long, last boolean"


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All prefixes of each conversation, from the empty one on; rows come in the order of their turns."""
    conv, digest, rows = None, None, []
    depth = upto = 0

    def flush(ready: list) -> pa.RecordBatch:
        columns = zip(*ready) if ready else ((),) * 6
        kinds = (pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.bool_())
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                               names=["conv", "depth", "node", "words", "words_upto", "last"])

    for batch in batches:
        for next_conv, turn, words in zip(*(batch.column(c).to_pylist() for c in ("conv", "digest", "words"))):
            if next_conv != conv:
                conv, digest, depth, upto = next_conv, hashlib.sha256(), 0, 0
                rows.append((conv, 0, digest.digest()[:16], 0, 0, True))
            if turn is not None:
                rows[-1] = (*rows[-1][:5], False)
                digest.update(turn)
                depth, upto = depth + 1, upto + words
                rows.append((conv, depth, digest.digest()[:16], words, upto, True))
        yield flush(rows[:-1])
        rows = rows[-1:]  # whether it is the last one shows with the next turn
    yield flush(rows)


def _cells(nodes: pa.Array, size: int) -> np.ndarray:
    """The cell of each digest in both rows of the sketch."""
    halves = np.frombuffer(b"".join(nodes.to_pylist()), "u8").reshape(-1, 2)
    return (halves % np.uint64(size)).astype("i8") + np.array([0, size])


def _slices(cells: np.ndarray) -> pa.RecordBatch:
    parts = [(i, zlib.compress(part.tobytes(), 1)) for i, part in enumerate(cells.reshape(-1, SLICE)) if part.any()]
    numbers, packed = zip(*parts) if parts else ((), ())
    return pa.record_batch({"slice": pa.array(numbers, pa.int32()), "cells": pa.array(packed, pa.binary())})


def _sketch(size: int):
    """Counts of a task's digests, no higher than two."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(2 * size, "u1")
        for batch in batches:
            cell, count = np.unique(_cells(batch.column("node"), size), return_counts=True)
            cells[cell] = np.minimum(cells[cell] + count, 2)
        yield _slices(cells)

    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums, no higher than two, of the slices that tasks sent."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, packed in zip(*(c.to_pylist() for c in batch.columns)):
            cells = np.frombuffer(zlib.decompress(packed), "u1")
            total[number] = np.minimum(total[number] + cells, 2) if number in total else cells
    yield pa.record_batch({"slice": pa.array(list(total), pa.int32()),
                           "cells": pa.array([zlib.compress(c.tobytes(), 1) for c in total.values()], pa.binary())})


def _screen(shared: Shared, size: int):
    """``alone``: 0 for prefixes that may be shared, 1 for a conversation's first proven singleton, 2 below that."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch, conv, was_alone = shared.value, None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            single = sketch[_cells(batch.column("node"), size)].min(axis=1) == 1
            own = batch.column("conv").to_numpy()
            place = np.arange(len(own))
            begins = np.r_[own[0] != conv, own[1:] != own[:-1]]
            start = np.maximum.accumulate(np.where(begins, place, 0))
            carried = was_alone & (start == 0) & ~begins[0]
            before = np.r_[-1, np.maximum.accumulate(np.where(single, place, -1))[:-1]]
            below = carried | (before >= start)  # an earlier prefix was alone already
            conv, was_alone = own[-1], bool(below[-1] or single[-1])
            yield pa.record_batch([*batch.columns, pa.array(np.where(below, 2, single).astype("i4"))],
                                  names=[*batch.schema.names, "alone"])

    return run


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of sorted ids below one node as comma-joined text."""
    for batch in batches:
        runs: list[list] = []
        for node, conv in zip(*(batch.column(c).to_pylist() for c in ("node", "conv"))):
            if not runs or runs[-1][0] != node:
                runs.append([node, conv, []])
            runs[-1][2].append(str(conv))
        yield pa.record_batch({
            "node": pa.array([r[0] for r in runs], pa.binary()), "first": pa.array([r[1] for r in runs], pa.int64()),
            "ids": pa.array([",".join(r[2]) for r in runs], pa.string())})


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined ids, read run by run."""
    node, digest, done = None, None, []
    for batch in batches:
        for next_node, ids in zip(*(batch.column(c).to_pylist() for c in ("node", "ids"))):
            if next_node == node:
                digest.update(b"," + ids.encode())
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = next_node, hashlib.sha256(ids.encode())
    if node is not None:
        done.append((node, digest.hexdigest()))
    yield pa.record_batch({"node": pa.array([n for n, _ in done], pa.binary()), "ends_sha256": pa.array([d for _, d in done], pa.string())})


def _ends(shared: DataFrame) -> DataFrame:
    """``ends_sha256`` of the nodes where conversations end.

    Ids are sorted and joined in ranges, so that the one task that has to hash
    a node's ids in order gets them as text, piece by piece.
    """
    texts = shared.where("last").select("node", "conv").repartitionByRange("node", "conv").sortWithinPartitions(
        "node", "conv").mapInArrow(_join_ids, "node binary, first long, ids string")
    return texts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_hash_ids, "node binary, ends_sha256 string")


def _with_nodes(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rows with their node's columns; the few nodes that hold many rows are not shuffled for."""
    total = nodes.agg(F.sum("n")).first()[0] or 0
    heavy, others = nodes.where(F.col("n") * HEAVY > total), nodes.where(F.col("n") * HEAVY <= total)
    return rows.join(F.broadcast(heavy), "node").unionByName(
        rows.join(F.broadcast(heavy.select("node")), "node", "left_anti").join(others, "node"))


def conversation_trie(turns: DataFrame, conv: str, turn: str, role: str, text: str, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of a conversation's first turns (role and text), from the empty one on.

    ``conv_id`` is the smallest conversation that starts so and ``depth`` the
    number of turns; ``parent_conv_id`` belongs to the sequence without its
    last turn.  ``n_convs`` conversations start so, with ``n_children``
    different next turns; ``n_leaves`` sequences below (or this one) have no
    next turn.  ``saved_tokens`` are the words that need not be stored again
    if this node and each one below are stored once.  ``ends_sha256`` hashes
    the comma-joined ids of the conversations that end here.

    Turns are taken in the order of ``turn``, nulls first; a null role or text
    is an empty one, repeated rows are turns of their own, and turns with a
    null conversation are left out.  ``conversations`` may add ids (in the
    column ``conv``) that have no turns.  No conversation at all gives no rows.
    """
    spark = turns.sparkSession
    said = F.coalesce(turns[text], F.lit(""))
    by = F.coalesce(turns[role], F.lit(""))
    rows = turns.select(
        turns[conv].cast("long").alias("conv"), turns[turn].alias("turn"),
        F.unhex(F.sha2(F.concat(F.octet_length(by).cast("string"), F.lit(":"), by, said), 256)).alias("digest"),
        F.regexp_count(said, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conversations[conv].cast("long").alias("conv")), allowMissingColumns=True)
    prefixes = materialize(rows.where("conv is not null").repartition("conv").sortWithinPartitions(
        "conv", F.col("turn").asc_nulls_first(), "digest").mapInArrow(_prefixes, PREFIXES))

    least, most, each = CELLS
    size = min(most, max(least, 1 << (each * prefixes.count()).bit_length()))
    slices = prefixes.select("node").mapInArrow(_sketch(size), "slice int, cells binary").repartition("slice").mapInArrow(
        _merge, "slice int, cells binary")
    sketch = np.zeros((2 * size // SLICE, SLICE), "u1")
    for number, packed in slices.toLocalIterator():
        sketch[number] = np.frombuffer(zlib.decompress(packed), "u1")
    screened = prefixes.mapInArrow(_screen(Shared(spark, sketch.ravel()), size), f"{PREFIXES}, alone int")

    # Exact grouping of what may be shared; a conversation's first singleton comes along to tell its parent of a child.
    near = materialize(screened.where("alone < 2"))
    shared = near.where("alone = 0")
    nodes = materialize(shared.groupBy("node").agg(
        F.min("conv").alias("owner"), F.max(~F.col("last")).alias("goes_on"), F.count("*").alias("n")))
    known = _with_nodes(shared, nodes).unionByName(
        near.where("alone = 1").withColumns({"owner": F.col("conv"), "goes_on": ~F.col("last"), "n": F.lit(1).cast("long")}))
    path = Window.partitionBy("conv")
    owned = F.col("owner") == F.col("conv")
    leaf = (F.col("alone") == 1) | (owned & F.col("last") & ~F.col("goes_on"))
    known = known.withColumns({
        "parent": F.lag("owner").over(path.orderBy("depth")),
        "owned_from": F.min(F.when(owned, F.col("depth"))).over(path),
        "saved_upto": F.max(F.when(~owned, F.col("words_upto"))).over(path),
        "leaf": F.max(leaf.cast("long")).over(path),
    })
    child = (~F.col("last") & (F.col("owned_from") <= F.col("depth") + 1)).cast("long")
    saved = F.when(~owned, F.col("saved_upto") - F.col("words_upto") + F.col("words")).otherwise(0)
    grouped = known.where("alone = 0").groupBy("node").agg(
        F.min("conv").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent_conv_id"),
        F.count("*").alias("n_convs"), F.sum(F.coalesce(child, F.lit(0))).alias("n_children"),
        F.sum("leaf").alias("n_leaves"), F.sum(saved).alias("saved_tokens"),
    ).join(_ends(shared), "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))

    def single(rows: DataFrame, parent) -> DataFrame:
        ends = F.when(F.col("last"), F.col("conv").cast("string")).otherwise("")
        return rows.select(
            F.col("conv").alias("conv_id"), "depth", parent.alias("parent_conv_id"), F.lit(1).alias("n_convs"),
            (~F.col("last")).cast("long").alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"),
            F.sha2(ends.cast("binary"), 256).alias("ends_sha256"))

    trie = grouped.drop("node").unionByName(single(known.where("alone = 1"), F.col("parent"))).unionByName(
        single(screened.where("alone = 2"), F.col("conv")))
    return trie.select(*(F.col(c).cast("long") for c in trie.columns if c != "ends_sha256"), "ends_sha256")
