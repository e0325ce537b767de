"""Nearest neighbours from a forest of hash prefixes.

The table is read where it lies, in blocks.  For each tree a block keeps the
sign strings of its vectors (which side of random hyperplanes they lie on) as
a sorted array, so the vectors that share any number of leading signs with a
query are one run of that array.  A search starts from the longest prefixes
that match and gives up signs in all trees at once until enough candidates
are found; those are compared by their cosine.

How many candidates are enough depends on the data, so each block measures it:
a sample of the queries is compared with the whole block, and the number is
set so that the stated share of their true neighbours is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum._shipping import ship_with_tasks
from stratum.llm.shared import Shared
from stratum.session import read_table

ship_with_tasks(__name__)

TREES = 24
#: Signs per string.
SIGNS = 32
#: Vectors of a block.
BLOCK = 32_768
#: Queries compared with a whole block to learn how many candidates it takes.
SAMPLE = 128
#: Share of the sampled queries' true neighbours that the candidates must hold.
RECALL = 0.97
#: Bytes of queries sent to the tasks at once; more are searched in further passes.
QUERY_BYTES = 64 << 20


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, every component finite."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _scaled(rows: np.ndarray) -> np.ndarray:
    """Rows divided by a power of two, which rounds nothing, so that no square overflows."""
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows * rows).sum(axis=1))


def sign_strings(rows: np.ndarray) -> np.ndarray:
    """One string per tree and row, as an integer whose highest bit is the first sign."""
    planes = np.random.default_rng(11).standard_normal((TREES, rows.shape[1], SIGNS))
    return np.stack([np.packbits(rows @ tree > 0, axis=1).view(">u4")[:, 0].astype("u8") for tree in planes])


class Forest:
    """Sorted sign strings of one block, with the row that each belongs to."""

    def __init__(self, rows: np.ndarray):
        strings = sign_strings(rows)
        self.rows = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.rows, axis=1)

    def runs(self, wanted: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per tree and query, where the strings that share its first ``length`` signs begin and end."""
        free = (SIGNS - length).astype("u8")
        low = (wanted >> free) << free
        high = low + (np.uint64(1) << free)
        return (np.stack([np.searchsorted(tree, at) for tree, at in zip(self.strings, low)]),
                np.stack([np.searchsorted(tree, at) for tree, at in zip(self.strings, high)]))

    def matches(self, wanted: np.ndarray, length: np.ndarray) -> np.ndarray:
        first, last = self.runs(wanted, length)
        return (last - first).sum(axis=0)

    def ascend(self, wanted: np.ndarray, enough: int) -> np.ndarray:
        """The longest prefix at which all trees together hold ``enough`` matches of each query.

        Matches only grow as signs are given up, so the length is found by bisection.
        """
        low, high = np.zeros(wanted.shape[1], "i8"), np.full(wanted.shape[1], SIGNS)
        while (low < high).any():
            middle = (low + high + 1) // 2
            found = self.matches(wanted, middle) >= enough
            low, high = np.where(found, middle, low), np.where(found, high, middle - 1)
        return low

    def enough(self, wanted: np.ndarray, neighbours: list[np.ndarray], recall: float) -> int:
        """Matches that must be reached so that ``recall`` of the queries' true neighbours are among them."""
        own = np.argsort(self.rows, axis=1)
        needed = []
        for query, rows in enumerate(neighbours):
            if len(rows):
                theirs = np.take_along_axis(self.strings, own[:, rows], axis=1)
                common = (SIGNS - np.frexp((theirs ^ wanted[:, [query]]).astype("f8"))[1]).max(axis=0)
                longer = np.minimum(common + 1, SIGNS)
                matches = self.matches(np.repeat(wanted[:, [query]], len(rows), axis=1), longer)
                needed.append(np.where(common == SIGNS, 0, matches) + 1)
        return int(np.quantile(np.concatenate(needed), recall, method="higher")) if needed else 1


def _nearest(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, ties to smaller ids."""
    return np.lexsort((ids, -score))[:k]


def _search_block(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                  recall: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query: its place, and the ids and cosines of the nearest vectors found in a block."""
    norms, query_norms = _norms(rows), _norms(queries)
    unit = rows / norms[:, None]
    forest, wanted = Forest(rows), sign_strings(queries)
    sample = np.unique(np.linspace(0, len(queries) - 1, SAMPLE).astype("i8"))
    true = []
    for query, score in zip(sample, (unit @ queries[sample].T).T):
        score = np.where(ids == query_ids[query], -np.inf, score)
        best = np.argpartition(-score, min(k, len(score)) - 1)[:k]
        true.append(best[score[best] > -np.inf])
    first, last = forest.runs(wanted, forest.ascend(wanted, forest.enough(wanted[:, sample], true, recall)))
    for query in range(len(queries)):
        near = np.zeros(len(ids), bool)
        for tree in range(TREES):
            near[forest.rows[tree, first[tree, query]:last[tree, query]]] = True
        near &= ids != query_ids[query]
        found = np.flatnonzero(near)
        if len(found) > k:  # a product of matrices may round equal rows differently, so keep what is close to a tie
            rough = unit[found] @ (queries[query] / query_norms[query])
            found = found[rough >= np.partition(rough, -k)[-k] - 1e-9]
        score = (rows[found] * queries[query]).sum(axis=1) / (norms[found] * query_norms[query])
        best = _nearest(score, ids[found], k)
        yield query, ids[found[best]], score[best]


def by_width(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a table, apart for every length of vector."""
    lengths, out = pc.list_value_length(table["vector"]).to_numpy(), {}
    for width in np.unique(lengths):
        part = table.filter(pa.array(lengths == width)).combine_chunks()
        values = pc.list_flatten(part["vector"]).to_numpy().astype("f8")
        out[int(width)] = part["id"].to_numpy(), _scaled(values.reshape(part.num_rows, width))
    return out


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _search(shared: Shared, k: int, recall: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for table in _blocks(batches):
            for width, (ids, rows) in by_width(table).items():
                if width not in shared.value or not len(ids):
                    continue
                query_ids, queries = shared.value[width]
                for query, near, score in _search_block(ids, rows, query_ids, queries, k, recall):
                    key = int(query_ids[query])
                    if key in best:
                        near, score = np.r_[best[key][0], near], np.r_[best[key][1], score]
                        kept = _nearest(score, near, k)
                        near, score = near[kept], score[kept]
                    best[key] = near, score
        counts = [len(near) for near, _ in best.values()]
        yield pa.record_batch({
            "query": pa.array(np.repeat(np.array(list(best), "i8"), counts)),
            "near": pa.array(np.concatenate([near for near, _ in best.values()] or [np.zeros(0, "i8")])),
            "score": pa.array(np.concatenate([score for _, score in best.values()] or [np.zeros(0)]))})

    return run


def nearest_vectors(rows: DataFrame, queries: DataFrame, key: str, vector: str, k: int, recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k`` rows nearest to each query by cosine.

    Neighbours are approximate, their cosines exact; equal cosines rank by
    smaller id.  A row is never a neighbour of a query with the same id; rows
    repeated under other ids all count.  Rows with a null id, and vectors that
    are null, empty or zero or hold null or non-finite components, take no
    part; vectors of different lengths are not compared.  If query rows share
    an id, the one with the smallest vector is searched.  ``rows`` is neither
    shuffled nor collected; queries go to the tasks in portions of bounded size.
    """
    spark = rows.sparkSession

    def chosen(table: DataFrame) -> DataFrame:
        return table.select(table[key].cast("long").alias("id"), table[vector].alias("vector")).where(
            F.col("id").isNotNull() & usable(F.col("vector")))

    wanted = chosen(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    portions = 1 + (wanted.agg(F.sum(F.size("vector") * 8)).first()[0] or 0) // QUERY_BYTES
    found = spark.createDataFrame([], "query long, near long, score double")
    for portion in range(portions):
        part = wanted.where(F.pmod(F.xxhash64("id"), F.lit(portions)) == portion).orderBy("id").toArrow()
        if part.num_rows:
            found = found.unionByName(chosen(rows).mapInArrow(
                _search(Shared(spark, by_width(part)), k, recall), "query long, near long, score double"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "near")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("query").alias("query_id"), "rank", F.col("near").alias("vec_id"), "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, searched in all embeddings."""
    rows = read_table(spark, sf_dir, "embeddings")
    return nearest_vectors(rows, rows.where("vec_id % 50 = 0"), "vec_id", "embedding", k=5)
