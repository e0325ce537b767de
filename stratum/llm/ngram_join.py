"""Texts whose sets of word sequences are alike, found without comparing all pairs.

Two sets with a Jaccard similarity of at least 3/4 differ in few elements for
their size.  So the universe of sequences is cut into more segments than that
number, by a hash: at least one segment then holds the same elements in both
sets.  How many segments are needed depends on the sizes, so sets are handled
in bands of similar size, each under the cut of its own band and of the next.

What a set is indexed by is chosen by cost.  More segments agree than needed,
so each set leaves out that surplus, the segments with the fewest elements
first: they are the ones unrelated texts share.  (All sets leave segments out
in one and the same order, so two sets never lose more than the larger of
their surpluses.)  Small sets have only
such segments; they are indexed whole, together with their one-deletion
neighbourhood (the set without one element).  That finds one difference, and two
if each set has one of them; two elements more in one set are similar from 6 of 8
on, so sets of 8 are also indexed without any two elements.

Of equal texts only the one of the smallest id is indexed; the others are linked
with it.  An index entry travels with nothing but the id of its set, so the index
takes the same room per text however many buckets it is dealt to.

Sets that share an index entry are candidates; only an exact comparison of
the word sequences links them.  Before any text is fetched, candidates are
ruled out by bit sketches as long as the sets.  Within an entry all sets are
first compared with the one of the smallest id, so that a large group of near copies
costs one comparison each.  Where that leaves entries with several groups, their
sets are indexed again, now leaving out first what proved to be common among
all texts, and all pairs across groups follow.  Short sketches, which rule out
most of these, travel only to entries that still hold several groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum._shipping import ship_with_tasks
from stratum.llm.components import connected_components
from stratum.llm.rows import pick
from stratum.llm.shared import Shared
from stratum.llm.shingles import mix, shingle_sets
from stratum.session import materialize, read_table

ship_with_tasks(__name__)

#: Index entries a reducer holds at a time, about.
ENTRIES = 1_000_000
#: Words of 64 bits in the short sketch that is compared within index entries.
SKETCH = 16
#: Members of entries with several groups that a reducer compares at a time, about.
MEMBERS = 100_000
#: Pairs of sketches compared at a time.
_PAIRS = 1 << 18
#: Entries known as common at most (16 bytes each); the most crowded ones count.
COMMON = 1_000_000
#: Rows whose sizes travel together.
_ROWS = 4096


def bands(largest: int) -> np.ndarray:
    """Smallest set size of each band; sizes of similar sets lie in one band or in two next to each other."""
    lows = [1]
    while lows[-1] <= largest:
        lows.append(lows[-1] * 4 // 3 + 1)
    return np.array(lows)


def _cut(low: int) -> tuple[int, int]:
    """Largest set size of the band that starts at ``low``, and its number of segments (1: whole sets)."""
    most = low * 4 // 3
    differences = 2 * most // 7
    return most, 1 if differences <= 2 else differences * 3 // 2 + 2


class Common:
    """How many sets share an entry, for the most crowded entries.

    With ``buckets`` these are named as an index of so many buckets tells them apart.
    """

    def __init__(self, entries: np.ndarray, sets: np.ndarray, buckets: int = 1 << 32):
        entries = entries.view("i8")
        order = np.argsort(entries)
        self.entries, self.sets, self.buckets = entries[order], sets[order], buckets

    def count(self, entries: np.ndarray) -> np.ndarray:
        if not len(self.entries):
            return np.zeros(len(entries), "i8")
        entries = _place(entries, self.buckets) << 32 | entries.astype("u4").astype("i8")
        at = np.minimum(np.searchsorted(self.entries, entries), len(self.entries) - 1)
        return np.where(self.entries[at] == entries, self.sets[at], 0)


def _place(entries: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each entry; within it, the lower half of the entry tells it from others."""
    return ((entries >> np.uint64(32)) % np.uint64(buckets)).astype("i8")


def index_entries(elements: np.ndarray, low: int, common: Common | None = None) -> np.ndarray:
    """Index entries of one set under the cut of the band that starts at ``low``."""
    most, segments = _cut(low)
    spread = mix(elements + np.uint64(low))
    if segments == 1:
        whole = spread.sum(dtype="u8")
        less = whole - spread if len(elements) > 3 else spread[:0]  # up to three elements, only equal sets and larger ones are similar
        if len(elements) == 8:  # larger sets meet those of two elements less under the next band's cut
            one, other = np.triu_indices(8, 1)
            less = np.r_[less, less[one] - spread[other]]
        return mix(np.r_[whole, less] ^ np.uint64(low))
    place = (spread % np.uint64(segments)).astype("i8")
    order = np.argsort(place)
    place = place[order]
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    count = np.diff(np.r_[first, len(place)])
    entries = mix(np.add.reduceat(mix(spread[order]), first) + mix(place[first].astype("u8") * np.uint64(most + 1)))
    size = len(elements)
    differences = (size + min(most, size * 4 // 3)) // 7
    agreeing = segments - differences - (segments - len(first))  # at least so many segments with elements agree
    if agreeing < 1:
        empty = np.setdiff1d(np.arange(segments), place[first])
        return np.r_[entries, mix(mix(empty.astype("u8") * np.uint64(most + 1)) + np.uint64(1))]
    order = (entries, count) if common is None else (entries, count, -common.count(entries))
    return entries[np.lexsort(order)[agreeing - 1:]]


def sketch_words(size: np.ndarray) -> np.ndarray:
    """Words of 64 bits in the sketch of a set: a power of two, with a bit for each element at least."""
    return np.where(size > 0, 1 << np.ceil(np.log2(np.maximum(size, 64) / 64)).astype("i8"), 0)


def sketch(elements: np.ndarray, size: int = SKETCH) -> np.ndarray:
    """Bits that each element of a set flips: two sketches differ in no more bits than the sets in elements."""
    bits = np.bincount((mix(elements + np.uint64(5)) % np.uint64(64 * size)).astype("i8"), minlength=64 * size) % 2
    return np.packbits(bits.astype("u1")).view("u8")


def flipped_bits(left: np.ndarray, right: np.ndarray) -> int:
    """Bits in which two sketches differ; the longer one is folded to the length of the other."""
    if len(left) > len(right):
        left, right = right, left
    return int(np.bitwise_count(left ^ np.bitwise_xor.reduce(right.reshape(-1, len(left)), axis=0)).sum(dtype="i8"))


_LAYOUT = "bucket int, entries binary, ids binary, bits binary"


def _pack(bucket: list[int], entries: list[bytes], ids: list[bytes], bits: list[bytes | None]) -> pa.RecordBatch:
    return pa.record_batch({"bucket": pa.array(bucket, pa.int32()), "entries": pa.array(entries, pa.binary()),
                            "ids": pa.array(ids, pa.binary()), "bits": pa.array(bits, pa.binary())})


def _halves(values: np.ndarray) -> bytes:
    """64-bit numbers, all lower halves first: the upper ones are mostly alike, which compresses well."""
    return values.view("u4").reshape(-1, 2).T.tobytes()


def _whole(cells: pa.ChunkedArray) -> np.ndarray:
    """The numbers that :func:`_halves` packed."""
    parts = [np.frombuffer(cell, "u4").reshape(2, -1) for cell in cells.to_pylist()]
    return np.ascontiguousarray(np.concatenate(parts, axis=1).T).view("i8")[:, 0]


def _index(buckets: int, late: Shared | None = None):
    """Pack every row's index entries by bucket, each with the id of its set.

    Rows marked as copies get none.  Late, when common entries are known, the
    mark is the row's group, and travels too (as its difference from the id,
    mostly none).  The sizes and sketches of all sets travel in buckets with
    negative numbers: full sketches first, short ones late.
    """

    def flush(held: list[tuple[np.ndarray, int, int]]) -> pa.RecordBatch:
        entries, count = np.concatenate([h[0] for h in held]), [len(h[0]) for h in held]
        place = _place(entries, buckets)
        order = np.argsort(place, kind="stable")
        names, starts = np.unique(place[order], return_index=True)
        ids, groups = (np.repeat(np.array([h[k] for h in held], "i8"), count)[order] for k in (1, 2))
        return _pack(names.tolist(), [x.tobytes() for x in np.split(entries[order].astype("u4"), starts[1:])],
                     [_halves(x) for x in np.split(ids, starts[1:])],
                     [_halves(x) for x in np.split(ids ^ groups, starts[1:])] if late else [None] * len(names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, lows = [], 0, bands(1000)
        for batch in batches:
            ids, missing = batch.column("id").fill_null(0).to_numpy(), batch.column("id").is_null().to_numpy(zero_copy_only=False)
            marks = batch.column("mark").fill_null(0).to_numpy()
            sizes, bits = np.zeros(len(batch), "i8"), [b""] * len(batch)
            for row, elements in shingle_sets(batch.column("text")):
                sizes[row] = size = len(elements)
                if not size or missing[row]:
                    continue
                bits[row] = sketch(elements, SKETCH if late else int(sketch_words(size))).tobytes()
                if not late and marks[row] != ids[row]:
                    continue
                if size >= lows[-1]:
                    lows = bands(2 * size)
                band = int(np.searchsorted(lows, size, "right")) - 1
                entries = np.concatenate([index_entries(elements, int(low), late and late.value) for low in lows[band:band + 2]])
                held.append((entries, ids[row], marks[row]))
                count += len(entries)
                if count > ENTRIES:
                    yield flush(held)
                    held, count = [], 0
            for at in range(0, len(batch), _ROWS):  # rows without an id carry their size as a negative number
                part = slice(at, at + _ROWS)
                yield _pack([-1 - int(ids[at]) % buckets], [np.where(missing[part], -1 - sizes[part], sizes[part]).tobytes()], [ids[part].tobytes()],
                            [b"".join(bits[part])])
        if held:
            yield flush(held)

    return run


def _members(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Entries of a bucket and the ids of their sets, in order and each once, their places before, and where each entry starts."""
    entries, ids = np.frombuffer(b"".join(rows.column("entries").to_pylist()), "u4"), _whole(rows.column("ids"))
    order = np.lexsort((ids, entries))
    entries, ids = entries[order], ids[order]
    once = np.r_[True, (entries[1:] != entries[:-1]) | (ids[1:] != ids[:-1])]
    entries, ids = entries[once], ids[once]
    return entries, ids, order[once], np.flatnonzero(np.r_[True, entries[1:] != entries[:-1]])


_FOUND = "kind string, a long, b long, bits binary"


def _found(**pairs: tuple[np.ndarray, np.ndarray]) -> pa.Table:
    return pa.concat_tables([
        pa.table({"kind": pa.array([kind] * len(a), pa.string()), "a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()),
                  "bits": pa.nulls(len(a), pa.binary())}) for kind, (a, b) in pairs.items()])


def _distinct(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(a):
        return a, b
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    keep = np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])]
    return a[keep], b[keep]


def _sizes(rows: pa.Table, words: int | None = None) -> pa.Table:
    """Ids, sizes and sketches (of so many words, or as long as the sets) of all sets."""
    sizes, ids = (np.frombuffer(b"".join(rows.column(c).to_pylist()), "i8") for c in ("entries", "ids"))
    ends = np.r_[0, np.cumsum(8 * (np.where(sizes > 0, words, 0) if words else sketch_words(sizes)))].tolist()
    data = b"".join(rows.column("bits").to_pylist())
    return pa.table({"kind": pa.array(["size"] * len(ids)), "a": pa.array(ids, mask=sizes < 0), "b": pa.array(np.where(sizes < 0, -1 - sizes, sizes)),
                     "bits": pa.array([data[a:b] for a, b in zip(ends, ends[1:])], pa.binary())})


def _first_candidates(rows: pa.Table) -> pa.Table:
    """Candidates with the smallest id of their entry, and entries of three or more with their members."""
    bucket = rows.column("bucket")[0].as_py()
    if bucket < 0:
        return _sizes(rows)
    entries, ids, _, first = _members(rows)
    members = np.diff(np.r_[first, len(ids)])
    lead = np.repeat(ids[first], members)
    other = ids != lead
    crowded = np.unique(ids[np.repeat(members > 2, members)])
    return _found(candidate=_distinct(lead[other], ids[other]), crowded=(crowded, crowded),
                  common=(bucket << 32 | entries[first[members > 2]].astype("i8"), members[members > 2]))


def _mixed_entries(rows: pa.Table) -> pa.Table:
    """Members of the entries that hold several groups; entries with the same members have one name and count once."""
    if rows.column("bucket")[0].as_py() < 0:
        return _sizes(rows, SKETCH)
    _, ids, order, first = _members(rows)
    groups = ids ^ _whole(rows.column("bits"))[order]
    members = np.diff(np.r_[first, len(ids)])
    mixed = np.flatnonzero(np.maximum.reduceat(groups, first) != np.minimum.reduceat(groups, first))
    names = mix(np.add.reduceat(mix(ids.view("u8")), first)).view("i8")
    keep = np.zeros(len(first), bool)
    keep[mixed[np.unique(names[mixed], return_index=True)[1]]] = True
    keep = np.repeat(keep, members)
    return _found(member=(np.repeat(names, members)[keep], ids[keep]))


def _later_candidates(rows: pa.Table) -> pa.Table:
    """Pairs of an entry that lie in different groups and whose sketches allow a link."""
    entries, ids, group, size = (rows.column(c).to_numpy() for c in ("entry", "id", "mark", "size"))
    order = np.lexsort((ids, entries))
    entries, ids, group, size = entries[order], ids[order], group[order], size[order]
    bits = np.frombuffer(b"".join(rows.column("bits").to_pylist()), "u8").reshape(-1, SKETCH)[order]
    first = np.flatnonzero(np.r_[True, entries[1:] != entries[:-1]])
    a, b, held = [np.zeros(0, "i8")], [np.zeros(0, "i8")], 0
    for lo, hi in zip(first, np.r_[first[1:], len(ids)]):
        step = max(1, _PAIRS // (hi - lo))
        for at in range(lo, hi, step):
            left = slice(at, min(at + step, hi))
            flipped = np.bitwise_count(bits[left, None, :] ^ bits[None, at:hi, :]).sum(axis=2, dtype="i8")
            x, y = np.nonzero((7 * flipped <= size[left, None] + size[None, at:hi]) & (group[left, None] != group[None, at:hi]))
            x, y = x[x < y] + at, y[x < y] + at
            a.append(ids[x])
            b.append(ids[y])
            held += len(x)
        if held > ENTRIES:
            x, y = _distinct(np.concatenate(a), np.concatenate(b))
            a, b, held = [x], [y], 0
    a, b = _distinct(np.concatenate(a), np.concatenate(b))
    return pa.table({"a": a, "b": b})


def _compare(percent: int):
    """Keep the pairs whose sets are similar enough."""

    def sets(texts: pa.Array) -> list[np.ndarray]:
        """The set of each row; a text that many pairs share is read once."""
        coded = texts.dictionary_encode()
        known = [elements for _, elements in shingle_sets(coded.dictionary)]
        return [known[i] for i in coded.indices.to_pylist()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part, keep = batch.slice(at, 512), []
                for left, right in zip(sets(part.column("text_a")), sets(part.column("text_b"))):
                    both = len(np.intersect1d(left, right, assume_unique=True))
                    keep.append(both > 0 and 100 * both >= percent * (len(left) + len(right) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches allow a link."""
    for batch in batches:
        sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
        keep = [7 * flipped_bits(np.frombuffer(left, "u8"), np.frombuffer(right, "u8")) <= size
                for left, right, size in zip(batch.column("bits_a").to_pylist(), batch.column("bits_b").to_pylist(), sizes)]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verified(pairs: DataFrame, sets: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The pairs that are similar enough.  Sketches travel first; texts follow for the few pairs these leave."""
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(end), F.col("n_shingles").alias(f"size_{end}"), F.col("bits").alias(f"bits_{end}")), end)
    possible = materialize(pairs.select("a", "b", "size_a", "size_b", "bits_a", "bits_b").mapInArrow(_possible, "a long, b long"))
    texts = materialize(pick(rows, possible.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id"))
    for end in ("b", "a"):
        possible = possible.join(texts.select(F.col("id").alias(end), F.col("text").alias(f"text_{end}")), end)
    return possible.select("a", "b", "text_a", "text_b").mapInArrow(_compare(percent), "a long, b long")


def similar_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row.

    Texts are linked if their sets of five-word sequences (A-Z lower-cased;
    a shorter text is one sequence) have a Jaccard similarity of at least
    0.75; a component's id is its smallest key.  Texts without words, null
    texts and rows with a null key are linked with nothing.  Rows that share a
    key share a component.
    """
    percent = 75  # bands and cuts above are derived for this bound
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // 8 // ENTRIES  # a text has about one entry for eight bytes
    hashed = rows.withColumn("copy", F.xxhash64("text"))
    worded = hashed.where(F.col("id").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]")).select("id", "copy")
    copies = materialize(worded.groupBy("copy").agg(F.min("id").alias("lead"), F.max("id").alias("last")).where("lead != last").select("copy", "lead"))
    marked = pick(hashed, copies, "copy", "left").select("id", "text", F.coalesce("lead", "id").alias("mark"))
    found = materialize(marked.mapInArrow(_index(buckets), _LAYOUT).groupBy("bucket").applyInArrow(_first_candidates, _FOUND))
    sets = found.where("kind = 'size'").select(F.col("a").alias("id"), F.col("b").alias("n_shingles"), "bits")
    # Rows may share an id; any of their sets may make the link.
    pairs = found.where("kind = 'candidate'").select("a", "b").distinct()
    equal = pick(worded, copies, "copy", "inner").where("id != lead").select(F.col("lead").alias("a"), F.col("id").alias("b"))
    links = materialize(equal.unionByName(_verified(pairs, sets, rows, percent)).distinct())
    groups = connected_components(links)

    crowded = materialize(found.where("kind = 'crowded'").select(F.col("a").alias("id")).distinct().join(
        groups, F.col("id") == F.col("node"), "left").select("id", F.coalesce("component", "id").alias("mark")))
    if not crowded.isEmpty():
        top = found.where("kind = 'common'").select("a", "b").orderBy(F.desc("b"), "a").limit(COMMON).toArrow()
        common = Shared(docs.sparkSession, Common(top["a"].to_numpy(), top["b"].to_numpy(), buckets))
        elements = sets.join(crowded, "id").agg(F.sum("n_shingles")).first()[0]
        buckets = 1 + elements * 3 // 4 // ENTRIES
        rest = pick(rows, crowded, "id", "inner").select("id", "text", "mark")
        mixed = materialize(rest.mapInArrow(_index(buckets, common), _LAYOUT).groupBy("bucket").applyInArrow(_mixed_entries, _FOUND))
        members = mixed.where("kind = 'member'").select(F.col("a").alias("entry"), F.col("b").alias("id")).distinct()
        short = mixed.where("kind = 'size' and b > 0").select(F.col("a").alias("id"), F.col("b").alias("size"), "bits").join(crowded, "id")
        parts = 1 + mixed.where("kind = 'member'").count() // MEMBERS
        more = materialize(members.join(short, "id").groupBy(F.pmod("entry", F.lit(parts)).alias("part")).applyInArrow(_later_candidates, "a long, b long")
                           .distinct().join(pairs, ["a", "b"], "left_anti"))
        late = materialize(_verified(more, sets, rows, percent))
        if not late.isEmpty():
            groups = connected_components(links.unionByName(late))
    return sets.join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def document_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with similar sets of five-word sequences."""
    return similar_texts(read_table(spark, sf_dir, "documents"), "doc_id", "text")
