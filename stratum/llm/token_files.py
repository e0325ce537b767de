"""Token ids in flat binary files with 64-bit document offsets.

A dataset is a folder with three flat little-endian files per part --
``.tokens`` (unsigned 16- or 32-bit ids, whichever the vocabulary needs),
``.offsets`` (64-bit positions, one more than there are documents) and
``.ids`` (64-bit document ids) -- and a ``manifest`` table that orders the
parts and gives each one's base: the number of tokens in all parts before it.
Any range of a document can be memory-mapped without reading the rest.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum._shipping import ship_with_tasks
from stratum.llm.files import map_array, new_file, open_store, shared_path
from stratum.llm.shared import Shared
from stratum.session import materialize, read_table

ship_with_tasks(__name__)

_PARTS = "part int, file string, dtype string, documents long, null_ids long, tokens long"


class WordEncoder:
    """Encodes text with a ``tokenizers`` file whose pieces never span a space.

    Such a tokenizer gives the same ids for a text as for its space-separated
    words one after the other, so each word is encoded once and remembered
    (up to ``MEMORY`` words per worker).  Words of small Latin letters alone, by far
    the most, need neither normalising nor cutting: they go straight to the
    tokenizer's model.
    """

    MEMORY = 1_200_000
    #: Signs that are a piece of their own at the end of a word.
    MARKS = ".,!?;:*%&$#"

    def __init__(self, definition: str, end_id: int | None):
        self.definition, self.end_id = definition, end_id
        self.words: dict[str, bytes] = {}
        self.library = None

    def __getstate__(self):
        return {"definition": self.definition, "end_id": self.end_id, "words": {}, "library": None}

    def dtype(self) -> str:
        return "<u2" if max(self._tokenizer().get_vocab_size() - 1, self.end_id or 0) < 2**16 else "<u4"

    def _tokenizer(self):
        if self.library is None:
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_str(self.definition)
            self.library.no_truncation()
            self.library.no_padding()
            self.model, self.letters = self.library.model, self._plain_letters()
            self.kind = None
            self.kind = self.dtype()
        return self.library

    def _plain_letters(self) -> dict[int, str]:
        """What the model reads for each small Latin letter; empty if the tokenizer changes such letters or cuts between them."""
        letters = "".join(c for c in map(chr, range(0x250)) if c.isalpha() and c.islower())
        normalizer, cutter = self.library.normalizer, self.library.pre_tokenizer
        if cutter is None or normalizer is not None and normalizer.normalize_str(letters) != letters:
            return {}
        read = {ord(c): "".join(piece for piece, _ in cutter.pre_tokenize_str(c)) for c in letters}
        return read if [piece for piece, _ in cutter.pre_tokenize_str(letters)] == ["".join(read.values())] else {}

    def _known_by_parts(self, word: str) -> tuple[str, ...]:
        """Smaller words with the same ids in a row: final marks split off, case folds."""
        # The last letter decides as the tokenizer sees it: "İ" ends in a combining mark once lower-cased.
        stem = word.rstrip(self.MARKS)
        if stem and stem != word and unicodedata.normalize("NFC", stem[-1]).lower()[-1].isalpha():
            return stem, word[len(stem):]
        lower = word.lower()
        if lower != word and word.isalpha() and "Σ" not in word and unicodedata.is_normalized("NFC", word):
            return (lower,)
        return ()

    def _learn(self, new: set[str]) -> None:
        library, words = self._tokenizer(), self.words
        composed: list[tuple[str, tuple[str, ...]]] = []
        plain, todo = set(), list(new)
        while todo:
            word = todo.pop()
            if word in words or word in plain:
                continue
            if parts := self._known_by_parts(word):
                composed.append((word, parts))
                todo.extend(parts)
            else:
                plain.add(word)
        letters = self.letters.keys()
        simple = [word for word in plain if word.isalpha() and letters >= set(map(ord, word))]
        self._remember(simple, [[token.id for token in self.model.tokenize(word.translate(self.letters))] for word in simple])
        order = list(plain.difference(simple))
        self._remember(order, [got.ids for got in library.encode_batch_fast(order, add_special_tokens=False)])
        for word, parts in reversed(composed):
            words[word] = b"".join(words[p] for p in parts)

    def _remember(self, order: list[str], ids: list[list[int]]) -> None:
        data, width, at = np.fromiter(chain.from_iterable(ids), self.kind).tobytes(), np.dtype(self.kind).itemsize, 0
        for word, got in zip(order, ids):
            end = at + width * len(got)
            self.words[word] = data[at:end]
            at = end

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text, with the end id if there is one; null is an empty text."""
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        self._tokenizer()
        if len(self.words) > self.MEMORY:
            self.words.clear()
        words = self.words
        new = set(chain.from_iterable(split)).difference(words)
        if new:
            self._learn(new)
        end = b"" if self.end_id is None else np.array([self.end_id], self.kind).tobytes()
        return [b"".join(map(words.__getitem__, text)) + end for text in split]


def _write_part(folder: str, encoder):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stem, tool = new_file(folder, ""), encoder.value
        store, path = open_store(stem)
        ids, offsets, nulls, width = [], [np.zeros(1, "<u8")], 0, 2 if tool.dtype() == "<u2" else 4
        end = 0
        with store.open_output_stream(path + ".tokens") as out:
            for batch in batches:
                for at in range(0, len(batch), 500):
                    piece = batch.slice(at, 500)
                    packed = tool.encode(piece.column("text").to_pylist())
                    out.write(b"".join(packed))
                    ends = end + np.cumsum([len(x) // width for x in packed], dtype="<u8")
                    end = int(ends[-1])
                    offsets.append(ends)
                    nulls += piece.column("id").null_count
                    ids.append(piece.column("id").fill_null(0).to_numpy().astype("<i8"))
        if not ids:
            store.delete_file(path + ".tokens")
            return
        for suffix, arrays in ((".offsets", offsets), (".ids", ids)):
            with store.open_output_stream(path + suffix) as out:
                out.write(np.concatenate(arrays).tobytes())
        yield pa.record_batch({
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "file": [stem], "dtype": [tool.dtype()],
            "documents": pa.array([sum(map(len, ids))], pa.int64()), "null_ids": pa.array([nulls], pa.int64()),
            "tokens": pa.array([end], pa.int64())})

    return run


def write_token_files(docs: DataFrame, key: str, text: str, encoder: WordEncoder, folder: str) -> None:
    """Encode all texts and write them in ascending ``key`` order (null keys first).

    Rows with equal keys stay next to each other, ordered by a hash of the
    text.  An empty table gives a dataset without parts.
    """
    shared = Shared(docs.sparkSession, encoder)
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    written = materialize(
        rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
        .mapInArrow(_write_part(folder, shared), _PARTS))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a part
    written.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0))).write.parquet(f"{folder}/manifest")


def _read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            tokens = map_array(part["file"] + ".tokens", part["dtype"])
            offsets = map_array(part["file"] + ".offsets", "<u8").astype("i8")
            ids = map_array(part["file"] + ".ids", "<i8")
            for lo in range(0, len(ids), 500):
                hi = min(len(ids), lo + 500)
                yield pa.record_batch({
                    "id": pa.array(ids[lo:hi], mask=np.arange(lo, hi) < part["null_ids"]),
                    "start": pa.array(offsets[lo:hi] + part["base"]),
                    "n_tokens": pa.array(np.diff(offsets[lo:hi + 1])),
                    "tokens": pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in zip(offsets[lo:hi], offsets[lo + 1:hi + 1])], pa.binary())})


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``id``, ``start`` (tokens before it), ``n_tokens`` and
    ``tokens`` (ids as packed little-endian 32-bit unsigned integers)."""
    parts = spark.read.parquet(f"{folder}/manifest")
    # A fixed number of tasks: by the size of the manifest, Spark would read all files in one.
    return parts.repartition(max(1, parts.count())).mapInArrow(_read_parts, "id long, start long, n_tokens long, tokens binary")


def document_token_files(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and report where each one lies."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as source:
        encoder = WordEncoder(source.read(), end_id=1)
    folder = shared_path(spark, "tokens")
    write_token_files(read_table(spark, sf_dir, "documents"), "doc_id", "text", encoder, folder)
    return read_token_files(spark, folder).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
