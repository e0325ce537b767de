"""Remove text that repeats an earlier document, by prefix-free parsing.

Every text is parsed into phrases: a phrase starts where the rolling hash of the
next bytes hits a trigger value and reaches just so far into the next one
that any string of the wanted length lies whole in the phrase it starts in.
Equal stretches of text give equal phrases, so the dictionary of distinct
phrases is far smaller than a repetitive corpus, and one look at a phrase
settles all strings in it: if an earlier document has the phrase, they all
repeat.

What remains are strings shared by different phrases.  They would be neighbours
in the suffix array of the dictionary; as only their first ``length`` bytes
matter, suffixes are grouped by fingerprints of those bytes instead of being
sorted to the end.  A sparse pass comes first: each string stands for the
smallest hash of the short strings within it, and only suffixes whose stand-in
occurs in two documents are fingerprinted.

Texts are written once, in blocks, to the shared folder.  Between the passes
only hashes travel, packed, and single bits come back.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum._shipping import ship_with_tasks
from stratum.llm.files import new_file, open_store, shared_path
from stratum.llm.shingles import Fingerprints, mix, powers, prefix_hash, text_chunks
from stratum.session import materialize, read_table

ship_with_tasks(__name__)

#: Bytes of text in a block, about.
BLOCK = 8 << 20
#: Hashes a reducer holds at a time, about.
HASHES = 1_500_000
#: Length of the short strings that trigger phrases and stand for longer ones.
SHORT = 24

_BITS = "block string, turn int, bucket int, bits binary"


def _write_blocks(folder: str):
    """Store the rows of a partition in files of about ``BLOCK`` bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            path = new_file(folder, ".arrow")
            store, place = open_store(path)
            with store.open_output_stream(place, compression=None) as out, pa.ipc.new_file(
                    out, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                for part in held:
                    writer.write_batch(part)
            return pa.record_batch({"block": [path], "turn": pa.array([0], pa.int32()), "bucket": pa.array([0], pa.int32()), "bits": [b""]})

        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                held.append(part)
                size += part.column("text").get_total_buffer_size() if len(batch) <= 256 else sum(
                    len(t) for t in part.column("text").fill_null("").to_pylist())
                if size > BLOCK:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return run


def _read_block(path: str) -> Iterator[pa.RecordBatch]:
    store, place = open_store(path)
    with store.open_input_file(place) as source:
        table = pa.ipc.open_file(source).read_all().combine_chunks()
    yield from table.to_batches()


class _Answers:
    """Bits that came back for a block's hashes, handed out in the order the hashes were sent."""

    def __init__(self, rows: pa.Table, buckets: int):
        self.bits: dict[int, np.ndarray] = {}
        self.buckets = buckets
        turns, names = rows.column("turn").to_numpy(), rows.column("bucket").to_numpy()
        packed = rows.column("bits")
        self.queues = {(int(t), int(b)): [np.frombuffer(packed[i].as_py(), "u1").astype(bool), 0]
                       for i, (t, b) in enumerate(zip(turns, names)) if t}

    def take(self, turn: int, hashes: np.ndarray) -> np.ndarray:
        place = _place(hashes, self.buckets)
        out = np.zeros(len(hashes), bool)
        order = np.argsort(place, kind="stable")
        names, starts = np.unique(place[order], return_index=True)
        for name, where in zip(names, np.split(order, starts[1:])):
            queue = self.queues[turn, int(name)]
            out[where] = queue[0][queue[1]:queue[1] + len(where)]
            queue[1] += len(where)
        return out


def _place(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype("i4")


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _examine(batch: pa.RecordBatch, length: int, turn: int, answers: _Answers | None):
    """Per run of rows: first row, bytes, row ends, and what the pass ``turn`` is after.

    That is the hashes to ask about and the row of each; past the last pass, the
    places where a repeated string starts.
    """
    missing = batch.column("id").is_null().to_numpy(zero_copy_only=False)
    for lo, hi, data, ends in text_chunks(batch.column("text")):
        sizes = np.diff(np.r_[0, ends])
        row = np.repeat(np.arange(hi - lo, dtype="i4"), sizes)
        prefix, prints = prefix_hash(data), Fingerprints(data)
        usable = np.where(missing[lo:hi], 0, sizes)
        count = max(0, len(data) - SHORT + 1)
        short = (prefix[SHORT:] - prefix[:count]) * powers(len(data))[1][:count] if count else np.zeros(0, "u8")
        opens = ends - sizes
        starts = np.union1d(opens[usable >= length], np.flatnonzero(short >> np.uint64(56) == 0))
        starts = starts[(starts + length <= ends[row[starts]]) & ~missing[lo + row[starts]]] if len(starts) else starts.astype("i8")
        after = np.r_[starts[1:], len(data)]
        own_end = ends[row[starts]]
        last = np.minimum(after, own_end - length + 1)  # strings of the phrase start before this
        hashes, who = prints.of(starts, np.minimum(after + length - 1, own_end)), row[starts]
        if turn > 1:
            seen = answers.take(1, hashes)
            edges = np.zeros(len(data) + 1, "i4")
            np.add.at(edges, starts[~seen], 1)
            np.add.at(edges, last[~seen], -1)
            fresh = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
            least = _least(short, length - SHORT + 1)[fresh] if len(fresh) else np.zeros(0, "u8")
            new = np.r_[True, (least[1:] != least[:-1]) | (fresh[1:] != fresh[:-1] + 1)] if len(fresh) else np.zeros(0, bool)
            hashes, who = mix(least[new]), row[fresh[new]]
        if turn > 2:
            shared = answers.take(2, hashes)
            fresh = fresh[shared[np.cumsum(new) - 1]] if len(fresh) else fresh
            hashes, who = prints.of(fresh, fresh + length), row[fresh]
        if turn > 3:
            edges = np.zeros(len(data) + 1, "i4")
            np.add.at(edges, starts[seen], 1)
            np.add.at(edges, last[seen], -1)
            again = np.cumsum(edges[:-1]) > 0
            again[fresh[answers.take(3, hashes)]] = True
            hashes, who = np.flatnonzero(again), row
        yield lo, data, ends, hashes, who


def _ask(length: int, turn: int, buckets: int):
    """Hashes of one block for the pass ``turn``, packed by bucket, with the ids of their documents."""

    def run(rows: pa.Table) -> pa.Table:
        path = rows.column("block")[0].as_py()
        answers = _Answers(rows, buckets)
        parts = []
        for batch in _read_block(path):
            ids = batch.column("id").fill_null(0).to_numpy()
            parts += [(hashes, ids[lo + who]) for lo, _, _, hashes, who in _examine(batch, length, turn, answers)]
        hashes = np.concatenate([p[0] for p in parts]) if parts else np.zeros(0, "u8")
        ids = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0, "i8")
        place = _place(hashes, buckets)
        order = np.argsort(place, kind="stable")
        names, starts = np.unique(place[order], return_index=True)
        packed, owners = [], []
        for where in np.split(order, starts[1:]) if len(names) else []:
            packed.append(hashes[where].tobytes())
            own = ids[where]
            first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
            owners.append(np.c_[np.diff(np.r_[first, len(own)]), own[first]].astype("i8").tobytes())
        return pa.table({"bucket": pa.array(names, pa.int32()), "block": pa.array([path] * len(names), pa.string()),
                         "hashes": pa.array(packed, pa.binary()), "owners": pa.array(owners, pa.binary())})

    return run


def _answer(turn: int):
    """For each hash of a bucket, whether an earlier document has it too (second pass: any other)."""

    def run(rows: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(x.as_py(), "u8") for x in rows.column("hashes")]
        owners = [np.frombuffer(x.as_py(), "i8").reshape(-1, 2) for x in rows.column("owners")]
        ids = np.concatenate([np.repeat(o[:, 1], o[:, 0]) for o in owners])
        order = np.argsort(np.concatenate(hashes), kind="stable")
        ordered = np.concatenate(hashes)[order]
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        group = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(ordered)]))
        least = np.minimum.reduceat(ids[order], first)[group]
        found = np.zeros(len(ids), bool)
        found[order] = (np.maximum.reduceat(ids[order], first)[group] if turn == 2 else ids[order]) > least
        bits = np.split(found.astype("u1"), np.cumsum([len(h) for h in hashes])[:-1])
        return pa.table({"block": rows.column("block"), "turn": pa.array([turn] * len(rows), pa.int32()),
                         "bucket": rows.column("bucket"), "bits": pa.array([b.tobytes() for b in bits], pa.binary())})

    return run


def _cut(length: int, buckets: int, readable: bool):
    """What is left of every document of a block, as bytes or as text."""

    def run(rows: pa.Table) -> pa.Table:
        answers, out = _Answers(rows, buckets), []
        for batch in _read_block(rows.column("block")[0].as_py()):
            for lo, data, ends, again, _ in _examine(batch, length, 4, answers):
                edges = np.zeros(len(data) + 1, "i4")
                edges[again] += 1
                edges[again + length] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                opens = np.r_[0, ends[:-1]]
                begins = gone & ~np.r_[False, gone[:-1]] if len(gone) else gone
                begins[opens[opens < len(data)]] |= gone[opens[opens < len(data)]]
                removed, spans = np.r_[0, np.cumsum(gone)], np.r_[0, np.cumsum(begins)]
                kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(opens, ends)]
                out.append(pa.table({
                    "id": batch.column("id").slice(lo, len(ends)), "n_bytes": pa.array(ends - opens),
                    "n_removed": pa.array(removed[ends] - removed[opens]), "n_spans": pa.array(spans[ends] - spans[opens]),
                    "kept": pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()) if readable else pa.array(kept, pa.binary()),
                    "carried": batch.column("carried").slice(lo, len(ends))}))
        return pa.concat_tables(out)

    return run


def cut_repeated_text(docs: DataFrame, key: str, text: str, length: int = 50, carry: Sequence[str] = (), readable: bool = False) -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (the remaining bytes) and
    ``carried`` (the columns named by ``carry``, as a struct) of every row.

    If ``readable``, ``kept`` is text, without characters that were cut in two.

    A byte goes if it lies in a string of ``length`` bytes that also starts in
    a row with a smaller key.  Strings are judged on the whole input, may
    overlap, and never reach from one text into the next; they are told apart
    by 64-bit fingerprints, polynomials modulo primes.  A null text is empty.  Rows with a null key are kept
    whole and remove nothing elsewhere; rows with equal keys don't affect each
    other.
    """
    if length <= SHORT:
        raise ValueError(f"strings must be longer than {SHORT} bytes")
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"),
                       F.struct(*(F.col(c) for c in carry), F.lit(None).cast("int").alias("_")).alias("carried"))
    carried = rows.schema["carried"].dataType.simpleString()
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // 12 // HASHES  # the second pass sends about a hash for twelve bytes
    known = materialize(rows.mapInArrow(_write_blocks(shared_path(spark, "texts")), _BITS))
    # A block's rows are a few bits, its work is megabytes of text: a fixed number of
    # partitions keeps adaptive execution from merging them into a handful of tasks.
    spread = 2 * max(1, known.count())
    for turn in (1, 2, 3):
        asked = known.repartition(spread, "block").groupBy("block").applyInArrow(
            _ask(length, turn, buckets), "bucket int, block string, hashes binary, owners binary")
        known = known.unionByName(materialize(asked.groupBy("bucket").applyInArrow(_answer(turn), _BITS)))
    left = known.repartition(spread, "block").groupBy("block").applyInArrow(
        _cut(length, buckets, readable), f"id long, n_bytes long, n_removed long, n_spans long, kept {'string' if readable else 'binary'}, "
        f"carried {carried}")
    return left.withColumnRenamed("id", key)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cut from every document what an earlier one already says, and digest the rest."""
    return cut_repeated_text(read_table(spark, sf_dir, "documents"), "doc_id", "text").select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
