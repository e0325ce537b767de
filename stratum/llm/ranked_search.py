"""Ranked text search that reads impact-sorted lists in order, without random access.

Texts are reduced once to the counts of the searched terms.  The documents are
then searched in parts, each with one list of documents per term, highest
impact first.  All lists of a query are read down to a common impact, then a
lower one, and so on.  What was read gives every document a lower bound of its
score, and the highest impact not yet read in the other lists an upper one.
Documents that can no longer reach the ranking are passed over, and reading
ends when no bound is open, so the scores and ties returned are final.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum._shipping import ship_with_tasks
from stratum.llm.shared import Shared
from stratum.session import materialize, read_table

ship_with_tasks(__name__)

#: Bytes of query texts searched at once.
QUERY_BYTES = 4 << 20
#: Bytes of a text split into terms at once.
PIECE = 1 << 20
#: Documents searched at once; a task with more of them carries its best on.
PART = 65_536
#: Each round of reading goes down to the impact of the last one divided by this.
STEP = 8

SEPARATOR = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
#: A-Z to a-z, separators to spaces, everything else as it is.
FOLD = bytes(32 if SEPARATOR.match(bytes([b])) else b + 32 if 65 <= b <= 90 else b for b in range(256))


def count_terms(text: bytes) -> Counter:
    """How often each term occurs: ASCII letters and digits and all other letters and signs, only A-Z lower-cased."""
    counts, start = Counter(), 0
    while start < len(text):
        cut = SEPARATOR.search(text, start + PIECE)
        end = cut.start() if cut else len(text)
        counts.update(text[start:end].translate(FOLD).split())
        start = end
    return counts


def _index(shared: Shared):
    """Per document with any term: its length in terms, and the searched terms it has with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = shared.value
        for batch in batches:
            rows, lengths, ends, terms, times = [], [], [0], [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary())):
                counts = count_terms(text.as_py() or b"")
                if counts:
                    rows.append(row)
                    lengths.append(counts.total())
                    shared_terms = counts.keys() & known.keys()
                    terms += [known[t] for t in shared_terms]
                    times += [counts[t] for t in shared_terms]
                    ends.append(len(terms))
            offsets = pa.array(ends, pa.int32())
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array(rows, pa.int64())), "length": pa.array(lengths, pa.int64()),
                "terms": pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
                "times": pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))})

    return run


class Lists:
    """Impact-sorted lists of one part of the documents."""

    def __init__(self, part: pa.Table, weights: np.ndarray, documents: int, all_terms: int):
        part = part.combine_chunks()
        self.ids, length = part["id"].to_numpy(), part["length"].to_numpy()
        ends = np.r_[0, np.cumsum(part["terms"].combine_chunks().value_lengths().to_numpy())]
        term, times = part["terms"].combine_chunks().flatten().to_numpy(), part["times"].combine_chunks().flatten().to_numpy()
        spread = 50 + 50 * length * documents // all_terms
        place = np.repeat(np.arange(len(self.ids)), np.diff(ends))
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * spread[place]))
        order = np.lexsort((-impact, term))
        order = order[impact[order] > 0]
        self.place, self.impact = place[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(len(weights) + 1))

    def search(self, terms: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents that score ``floor`` at least."""
        lists = [(self.place[a:b], self.impact[a:b]) for a, b in zip(self.starts[terms], self.starts[terms + 1]) if a < b]
        if not lists:
            return np.zeros(0, "i8"), np.zeros(0, "i8")
        lower, unread = np.zeros(len(self.ids), "i8"), np.ones((len(lists), len(self.ids)), bool)
        alive, at = None, [0] * len(lists)
        level = max(int(impact[0]) for _, impact in lists)
        while True:
            level //= STEP
            highest = np.zeros(len(lists), "i8")
            for i, (place, impact) in enumerate(lists):
                to = int(np.searchsorted(-impact, -level))
                place_read, impact_read = place[at[i]:to], impact[at[i]:to]
                if alive is not None:
                    kept = alive[place_read]
                    place_read, impact_read = place_read[kept], impact_read[kept]
                lower[place_read] += impact_read
                unread[i, place_read] = False
                at[i] = to
                highest[i] = impact[to] if to < len(impact) else 0
            least = max(floor, int(np.partition(lower, -k)[-k]) if k <= len(lower) else 0, 1)
            if highest.sum() < least:  # a document not met so far cannot come in
                near = np.flatnonzero(lower + highest.sum() >= least)
                open_ = highest @ unread[:, near]
                reach = lower[near] + open_ >= least
                alive = np.zeros(len(lower), bool)
                alive[near[reach]] = True
                if not open_[reach].any():
                    break
        found = np.flatnonzero(alive)
        best = found[np.lexsort((self.ids[found], -lower[found]))[:k]]
        return self.ids[best], lower[best]


def _search(shared: Shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, documents, all_terms = shared.value
        best = {query: (np.zeros(0, "i8"), np.zeros(0, "i8")) for query in queries}

        def add(part: pa.Table) -> None:
            lists = Lists(part, weights, documents, all_terms)
            for query, terms in queries.items():
                ids, scores = best[query]
                new_ids, new_scores = lists.search(terms, k, int(scores[-1]) if len(scores) == k else 0)
                ids, scores = np.r_[ids, new_ids], np.r_[scores, new_scores]
                order = np.lexsort((ids, -scores))[:k]
                best[query] = ids[order], scores[order]

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= PART:
                add(pa.Table.from_batches(held))
                held = []
        if held:
            add(pa.Table.from_batches(held))
        yield pa.record_batch({
            "query": pa.array(np.repeat(np.array(list(best), "i8"), [len(ids) for ids, _ in best.values()])),
            "id": pa.array(np.concatenate([ids for ids, _ in best.values()])),
            "score": pa.array(np.concatenate([scores for _, scores in best.values()]))})

    return run


def best_texts(docs: DataFrame, queries: DataFrame, key: str, text: str, query_key: str, query_text: str, k: int) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``: the ``k`` texts that match each query best.

    A text's score sums, over the query's distinct terms, the term's weight
    (rare terms weigh more) times a share that grows with its count and falls
    with the text's length.  Only scores above 0 count; equal ones rank by
    smaller id.  Query rows that share an id are one query with the terms of
    all.  Null and empty texts have no terms; texts with a null id count in the
    statistics but are not returned, and queries with a null id are left out.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text"))
    wanted = queries.select(queries[query_key].cast("long").alias("query"), queries[query_text].alias("text")).where(
        "query is not null and text is not null").distinct()
    portions = 1 + (wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    found = spark.createDataFrame([], "query long, id long, score long")
    for portion in range(portions):
        terms_of: dict[int, set[bytes]] = {}
        for row in wanted.where(F.pmod(F.xxhash64("query"), F.lit(portions)) == portion).collect():
            terms_of.setdefault(row.query, set()).update(count_terms(row.text.encode()))
        known = {term: i for i, term in enumerate(sorted(set().union(*terms_of.values())))}
        if not known:
            continue
        index = materialize(rows.mapInArrow(_index(Shared(spark, known)), "id long, length long, terms array<int>, times array<long>"))
        documents, all_terms = index.agg(F.count("*"), F.sum("length")).first()
        if not documents:
            continue
        texts = np.zeros(len(known), "i8")
        for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            texts[row["term"]] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in texts.tolist()], "i8")
        searched = {query: np.array(sorted(known[t] for t in terms), "i8") for query, terms in sorted(terms_of.items())}
        parts = index.where("id is not null").coalesce(1 + documents // (PART // 8))
        found = found.unionByName(parts.mapInArrow(
            _search(Shared(spark, (searched, weights, documents, all_terms)), k), "query long, id long, score long"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return best_texts(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), "doc_id", "text", "item_id", "text", k=50)
