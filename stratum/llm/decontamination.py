"""Find test items in training text, copied or edited.

Every three words in a row of a test item are a seed, counted over the whole
corpus.  Around each seed a text shares with an item, a Smith-Waterman alignment
of the words scores the passage, so that changed, missing and added words only
lower the score.  The rarest seeds are aligned first: they most likely stand in a
copy, and passages that cannot score higher are then left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum._shipping import ship_with_tasks
from stratum.llm.shared import Shared
from stratum.llm.shingles import SIGNS, sequences, text_chunks, words
from stratum.session import materialize, read_table

ship_with_tasks(__name__)

#: Words in a seed.
SEED = 3
#: Bytes of test items held by every worker at a time; more items are taken in blocks.
BLOCK = 16 << 20


@dataclass
class Items:
    """Test items as word hashes, and their seeds sorted by hash, with the number of texts that have each."""

    ids: np.ndarray
    words: list[np.ndarray]
    hashes: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    texts: np.ndarray

    @classmethod
    def build(cls, ids: list[int], texts: list[str]) -> Items:
        found = []
        for lo, hi, data, ends in text_chunks(pa.array(texts, pa.string())):
            word, upto = words(data, ends, SIGNS)
            found += np.split(word, upto[:-1])
        seeds = [sequences(w, SEED) for w in found]
        hashes = np.concatenate([np.zeros(0, "u8"), *seeds])
        owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        place = np.concatenate([np.zeros(0, "i8"), *(np.arange(len(s)) for s in seeds)])
        order = np.argsort(hashes, kind="stable")
        return cls(np.array(ids, "i8"), found, hashes[order], owner[order], place[order], np.zeros(len(order), "i8"))

    def counted(self, texts: dict[int, int]) -> Items:
        """The same items with the number of texts that have each seed."""
        return replace(self, texts=np.array([texts.get(int(h), 0) for h in self.hashes.view("i8")], "i8"))


def _text_words(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per run of rows: the first row, all words and the number of words up to each row's end."""
    for lo, _, data, ends in text_chunks(batch.column("text")):
        yield (lo, *words(data, ends, SIGNS))


def _hits(items: Items, word: np.ndarray, upto: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose words in a row are a sequence of some item, and the row of each."""
    found = sequences(word, SEED)
    if not len(items.hashes) or not len(found):
        return np.zeros(0, "i8"), np.zeros(0, "i8")
    at = np.minimum(np.searchsorted(items.hashes, found), len(items.hashes) - 1)
    place = np.flatnonzero(items.hashes[at] == found)
    row = np.searchsorted(upto, place, "right")
    inside = place + SEED <= upto[row]
    return place[inside], row[inside]


def _count_texts(shared: Shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, totals = shared.value, {}
        for batch in batches:
            for _, word, upto in _text_words(batch):
                place, row = _hits(items, word, upto)
                pairs = np.unique(np.stack([row, sequences(word, SEED)[place].view("i8")], axis=1), axis=0) if len(place) else np.zeros((0, 2), "i8")
                for h, n in zip(*np.unique(pairs[:, 1], return_counts=True)):
                    totals[int(h)] = totals.get(int(h), 0) + int(n)
        yield pa.record_batch({"hash": pa.array(list(totals), pa.int64()), "texts": pa.array(list(totals.values()), pa.int64())})

    return run


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment of two word sequences as a share of a perfect match of the item.

    A word that agrees adds 1; one that is changed, missing or added costs 1/2.
    """
    if not len(item) or not len(passage):
        return 0.0
    step = 0.5 * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        new = np.maximum(0.0, row - 0.5)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 1.0, -0.5))
        row = np.maximum.accumulate(new + step) - step  # words added to the passage
        best = max(best, float(row.max()))
    return best / len(item)


def _passages(items: Items, word: np.ndarray, upto: np.ndarray, least: float) -> Iterator[tuple[int, int, int, int]]:
    """Row, item, first word and end of all passages around a shared seed, those of the rarest seeds first.

    An alignment that reaches ``least`` has room for so many added words only,
    thus lies within the passage of each of its seeds.  Seeds that put the item
    at nearly the same place share a passage.
    """
    place, row = _hits(items, word, upto)
    hashes = sequences(word, SEED)[place]
    first, last = np.searchsorted(items.hashes, hashes), np.searchsorted(items.hashes, hashes, "right")
    count = last - first
    seed = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
    row, item = np.repeat(row, count), items.owner[seed]
    size = np.array([len(w) for w in items.words], "i8")[item]
    step = size // 4 + 1
    near = (np.repeat(place, count) - items.place[seed]) // step
    order = np.lexsort((items.texts[seed], near, item, row))
    row, item, near, size, step, rarity = (x[order] for x in (row, item, near, size, step, items.texts[seed]))
    fresh = np.r_[True, (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (near[1:] != near[:-1])][:len(row)]
    row, item, near, size, step, rarity = (x[fresh] for x in (row, item, near, size, step, rarity))
    added = np.ceil(2 * size * (1 - least)).astype("i8")
    from_ = np.maximum(np.r_[0, upto][row], near * step - added)
    to = np.minimum(upto[row], (near + 1) * step + size + added)
    order = np.argsort(rarity, kind="stable")
    yield from zip(*(x[order].tolist() for x in (row, item, from_, to)))


def _find_passages(shared: Shared, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            ids, found = batch.column("id"), []
            for lo, word, upto in _text_words(batch):
                best: dict[tuple[int, int], tuple[float, int, int]] = {}
                for r, item, from_, to in _passages(items, word, upto, least):
                    passage, known = word[from_:to], best.get((r, item), (0.0,))[0]
                    if np.isin(items.words[item], passage).mean() < max(least, known):
                        continue  # too few of the item's words
                    score = align(items.words[item], passage)
                    if score >= least and score > known:
                        begin = int(upto[r - 1]) if r else 0
                        best[r, item] = (score, from_ - begin, to - begin)
                found += [(lo + r, int(items.ids[item]), *value) for (r, item), value in best.items()]
            rows, item, score, start, end = zip(*found) if found else ((),) * 5
            yield pa.record_batch({
                "id": ids.take(pa.array(rows, pa.int64())), "item": pa.array(item, pa.int64()), "score": pa.array(score, pa.float64()),
                "first_word": pa.array(start, pa.int64()), "last_word": pa.array(end, pa.int64())})

    return run


def find_test_items(docs: DataFrame, items: DataFrame, key: str, text: str, item_key: str, item_text: str,
                    least: float = 0.5) -> DataFrame:
    """Test items found in the texts: ``key``, ``item_key``, ``score`` and the word range searched.

    One row for each pair of a text and an item whose best alignment reaches
    ``least`` of a perfect one.  Words are compared with A-Z lower-cased and
    ASCII signs left out.  Null and empty texts hold nothing; items with a null
    key, or with fewer than three words, are not searched for; repeated rows
    of ``docs`` are reported each.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    wanted = items.select(F.col(item_key).cast("long").alias("item"), F.col(item_text).alias("text")).where("item is not null and text is not null").distinct()
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK
    found = []
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        known = Items.build([r.item for r in part], [r.text for r in part])
        counts = rows.mapInArrow(_count_texts(Shared(spark, known)), "hash long, texts long").groupBy("hash").agg(F.sum("texts").alias("texts"))
        seeds = known.counted({r.hash: r.texts for r in counts.collect()})
        found.append(rows.mapInArrow(
            _find_passages(Shared(spark, seeds), least), f"id {kind}, item long, score double, first_word long, last_word long"))
    return materialize(reduce(DataFrame.unionByName, found)).withColumnsRenamed({"id": key, "item": item_key})


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items in all documents; documents without one have no row."""
    return find_test_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), "doc_id", "text", "item_id", "text")
