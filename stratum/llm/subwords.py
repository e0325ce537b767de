"""Byte-pair encoding by an automaton over tokens.

The merge list is compiled, merge by merge, into a deterministic automaton
that reads tokens and accepts exactly the token sequences that merging would
produce.  At first one state reads every byte.  The merge ``u v -> uv`` adds an
arc ``uv`` wherever ``u`` and then ``v`` could be read, leading where ``v`` led;
then ``u`` gets a state of its own, a copy of the one it led to without the arc
``v``.  As all arcs of a token lead to one state, the automaton is stored as one
state per token: the state it copies, and the arcs taken away since.

Exactly one path spells any given word, and the arc table finds it: encoding
follows arcs from state to state, longest label first.  Decoding emits the
labels of the arcs.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum._shipping import ship_with_tasks
from stratum.llm.shared import Shared
from stratum.session import read_table

ship_with_tasks(__name__)

_NEVER = sys.maxsize


def byte_letters() -> dict[str, int]:
    """The printable character that byte-level vocabularies use for each byte."""
    shown = [b for b in range(256) if chr(b).isprintable() and chr(b) != " " and b != 0xAD]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenAutomaton:
    """States, arcs and labels compiled from a vocabulary and its merges in order of priority."""

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]]):
        """``labels``: the bytes of each token; ``merges``: (left, right, merged) token ids."""
        base = [t for t, label in labels.items() if len(label) == 1]
        #: token -> arcs taken from the state it leads to, and by which merge
        self.removed: dict[int, dict[int, int]] = {}
        #: token -> the states its own was copied from, each as it was before that merge
        self.states = {t: [(t, _NEVER)] for t in base}
        #: token -> the arcs it grew from, each of which had to exist at that merge
        self.grown = {t: [(t, _NEVER)] for t in base}
        for rank, (left, right, merged) in enumerate(merges):
            if merged not in self.states and self._arc(left, right):
                self.states[merged] = [(merged, _NEVER), *((t, min(until, rank)) for t, until in self.states[right])]
                self.grown[merged] = [(merged, _NEVER), (left, rank), *self.grown[left][1:]]
            self.removed.setdefault(left, {}).setdefault(right, rank)
        self.labels = labels
        self.tokens: dict[bytes, int] = {}  # bytes that are a token, or -1 if they only begin one
        for token in self.states:
            label = labels[token]
            for n in range(1, len(label)):
                self.tokens.setdefault(label[:n], -1)
            self.tokens[label] = token
        #: token -> the longest other token that it begins with, or -1
        self.shorter = {
            token: next((t for n in range(len(labels[token]) - 1, 0, -1) if (t := self.tokens[labels[token][:n]]) >= 0), -1)
            for token in self.states}
        self.arcs: dict[tuple[int, int], bool] = {}

    def _arc(self, last: int, token: int) -> bool:
        """Whether the state after ``last`` has an arc ``token``."""
        for state, until in self.states[last]:
            taken = self.removed.get(state)
            if taken:
                for part, needed in self.grown[token]:
                    rank = taken.get(part, _NEVER)
                    if rank < until and rank <= needed:
                        return False
        return True

    def _longest(self, word: bytes, at: int) -> int:
        """The longest token that starts at ``at``."""
        tokens, found = self.tokens, -1
        for end in range(at + 1, len(word) + 1):
            token = tokens.get(word[at:end])
            if token is None:
                break
            if token >= 0:
                found = token
        return found

    def encode(self, word: bytes) -> list[int]:
        """The tokens of one pre-split word: the automaton's only path that spells it.

        Follows the longest arc from each state and steps back from places
        that lead nowhere; each place is given up at most once.
        """
        whole = self.tokens.get(word, -1)
        if whole >= 0:
            return [whole]
        labels, arcs, size = self.labels, self.arcs, len(word)
        path: list[int] = []
        at, lost, token = 0, set(), self._longest(word, 0)
        while at < size:
            end = at + len(labels[token])
            passes = end not in lost
            if passes and path:
                pair = (path[-1], token)
                passes = arcs.get(pair)
                if passes is None:
                    passes = arcs[pair] = self._arc(*pair)
            if passes:
                path.append(token)
                at = end
                token = self._longest(word, at)
            elif self.shorter[token] >= 0:
                token = self.shorter[token]
            else:
                lost.add(at)
                token = path.pop()
                at -= len(labels[token])
        return path


def _split_pattern(letter: str, digit: str, other: str) -> str:
    """Contractions, then runs of letters, digits or marks with at most one space before, then white space."""
    return f"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?{other}+|\\s+(?!\\S)|\\s+"


def _newer_characters() -> str:
    """Class of characters whose kind ``regex`` knows but the tokenizer's older Unicode tables don't."""
    unassigned = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) == "Cn")
    found = np.array([ord(c) for c in regex.findall(r"[\p{L}\p{N}]", unassigned)], "i8")
    if not len(found):
        return "[^\\s\\S]"
    runs = np.split(found, np.flatnonzero(np.diff(found) > 1) + 1)
    return "[" + "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs) + "]"


class ByteLevelCodec:
    """Text to token ids and back for a byte-level BPE definition in ``tokenizers`` JSON form."""

    #: Words and pieces remembered per worker.
    MEMORY = 600_000

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, letters = spec["model"], byte_letters()
        split = spec.get("pre_tokenizer") or {}
        if (model["type"], split.get("type"), split.get("add_prefix_space"), spec.get("normalizer")) != ("BPE", "ByteLevel", False, None):
            raise ValueError("a byte-level BPE definition without normaliser or prefix space is needed")
        vocabulary = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        labels = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items() if all(c in letters for c in token)}
        self.automaton = TokenAutomaton(labels, [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs])
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.labels = [labels.get(i, b"") for i in range(max([*labels, *self.added.values()]) + 1)]
        for content, i in self.added.items():
            self.labels[i] = content.encode()
        self._compile_patterns()
        self._forget()

    def _forget(self) -> None:
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("words", "pieces", "newer", "split", "split_newer")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._forget()
        self._compile_patterns()

    def _compile_patterns(self) -> None:
        newer = _newer_characters()
        self.newer = regex.compile(newer)
        self.split = regex.compile(_split_pattern(r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]"))
        self.split_newer = regex.compile(_split_pattern(
            f"(?:(?!{newer})\\p{{L}})", f"(?:(?!{newer})\\p{{N}})", f"(?:[^\\s\\p{{L}}\\p{{N}}]|{newer})"))

    def _pieces(self, text: str) -> bytes:
        """Ids of a stretch of text without added tokens."""
        split = self.split_newer if not text.isascii() and self.newer.search(text) else self.split
        known, packed = self.pieces, []
        for piece in split.findall(text):
            ids = known.get(piece)
            if ids is None:
                ids = known[piece] = np.array(self.automaton.encode(piece.encode()), "<u4").tobytes()
            packed.append(ids)
        return b"".join(packed)

    def encode(self, text: str | None) -> bytes:
        """Ids as packed little-endian 32-bit unsigned integers; null is an empty text.

        No piece reaches over a single space between two other characters,
        so the text is cut there and each stretch is encoded once.
        """
        if not text:
            return b""
        for content, i in self.added.items():
            if content in text:
                return np.array([i], "<u4").tobytes().join(self.encode(part) for part in text.split(content))
        if "  " in text or " \n" in text or "\n " in text or not text.isprintable() and regex.search(r"[^\S\n ]", text):
            return self._pieces(text)
        if len(self.words) + len(self.pieces) > self.MEMORY:
            self.words.clear()
            self.pieces.clear()
            self.automaton.arcs.clear()
        head, *rest = text.split(" ")
        words, packed = self.words, [self._pieces(head)]
        for word in rest:
            ids = words.get(word)
            if ids is None:
                ids = words[word] = self._pieces(" " + word)
            packed.append(ids)
        return b"".join(packed)

    def decode(self, ids: bytes) -> str:
        """Text of packed ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def load_codec(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json") -> ByteLevelCodec:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as source:
        return ByteLevelCodec(source.read())


def encode_decode(docs: DataFrame, key: str, text: str, codec: ByteLevelCodec) -> DataFrame:
    """``key``, ``tokens`` (packed 32-bit ids) and ``decoded`` for every row; a null text is empty."""
    shared = Shared(docs.sparkSession, codec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = shared.value
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                tokens = [tool.encode(t) for t in part.column("text").to_pylist()]
                yield pa.record_batch({"id": part.column("id"), "tokens": pa.array(tokens, pa.binary()),
                                       "decoded": pa.array([tool.decode(t) for t in tokens], pa.string())})

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, tokens binary, decoded string").withColumnRenamed("id", key)


def document_subwords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode all documents; digests of the ids and of the decoded text."""
    coded = encode_decode(read_table(spark, sf_dir, "documents"), "doc_id", "text", load_codec())
    return coded.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
