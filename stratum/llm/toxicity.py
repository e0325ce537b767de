"""Toxicity scores from a weighted lexicon.

Texts are folded first: case, accents, look-alike letters of other scripts and
digits standing for letters all become plain letters.  An Aho-Corasick
automaton then finds every term of the lexicon in one pass; the weights of
the hits, less those inside harmless phrases, are divided by a root of the
text's length and turned into a probability.

The lexicon is learned from labelled texts: word beginnings (and whole words)
that occur in toxic texts far more often than chance allows.
"""

from __future__ import annotations

import math
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum._shipping import ship_with_tasks
from stratum.llm.labels import fit_logistic, fold, labelled_sample, sigmoid
from stratum.llm.shared import Shared
from stratum.session import materialize, read_table

ship_with_tasks(__name__)

#: Letters of other scripts, digits and signs that are read as Latin letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
    "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ӏ": "l", "ո": "n",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "μ": "u", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ω": "w",
    "ß": "ss", "æ": "ae", "œ": "oe", "ø": "o", "đ": "d", "ł": "l", "ı": "i",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
}
#: Phrases in which a term of abuse is harmless.
HARMLESS = ("trash can", "trash bag", "clown fish", "pathetic fallacy", "stupid question")

#: Terms must be at least e^2.3 (ten) times as frequent in toxic texts as in clean ones.
LEAST_WEIGHT = 2.3

#: Shortest and longest word beginning that may become a term.
STEM = (4, 12)


def _fold_table() -> dict[int, str | None]:
    """Character map for ``str.translate``; 1, i and l are one letter, as 1 may stand for either."""
    table: dict[int, str | None] = {c: None for c in range(0x300, 0x370)}  # combining accents
    table |= {c: None for c in (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)}  # invisible characters
    table |= {c: " " for c in range(128) if not chr(c).isalnum()}
    table |= {ord(a): b for a, b in LOOK_ALIKES.items()}
    table[ord("l")] = table[ord("ӏ")] = "i"
    return table


_FOLD = _fold_table()


def fold_text(text: str | None) -> str:
    """Plain lower-case letters with single-character separators, framed by spaces."""
    text = (text or "").lower()
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text)
    return f" {text.translate(_FOLD)} "


@dataclass
class Lexicon:
    """Weighted terms (folded, with a leading space; a trailing one asks for the whole word)."""

    terms: dict[str, float]
    harmless: Sequence[str] = HARMLESS
    slope: float = 1.0
    offset: float = 0.0
    finder: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"finder": None}

    def density(self, text: str | None) -> float:
        """Weight of all hits over the square root of the number of words (at least 25)."""
        folded = fold_text(text)
        if self.finder is None:
            self.finder = ahocorasick.Automaton()
            for phrase in self.harmless:
                self.finder.add_word(fold_text(phrase), (len(phrase) + 2, 0.0))
            for term, weight in self.terms.items():
                self.finder.add_word(term, (len(term), weight))
            self.finder.make_automaton()
        if not len(self.finder):
            return 0.0
        hits, allowed = [], []
        for end, (size, weight) in self.finder.iter(folded):
            (hits if weight else allowed).append((end - size + 1, end, weight))
        total = sum(w for a, b, w in hits if not any(x <= a and b <= y for x, y, _ in allowed)) if allowed else sum(h[2] for h in hits)
        return total / math.sqrt(max(25, folded.count(" "))) if total else 0.0

    def score(self, densities: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * np.log1p(densities) + self.offset)


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean texts that hold each word beginning, for one partition."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            stems = set()
            for word in set(fold_text(text).split()):
                if len(word) >= STEM[0]:
                    stems.update(" " + word[:n] for n in range(STEM[0], min(len(word), STEM[1]) + 1))
                    if len(word) <= STEM[1]:
                        stems.add(f" {word} ")
            counts[label].update(stems)
    terms = list(counts[0].keys() | counts[1].keys())
    for at in range(0, len(terms), 50_000):
        part = terms[at:at + 50_000]
        yield pa.record_batch({"term": pa.array(part, pa.string()), "toxic": pa.array([counts[1][t] for t in part], pa.int64()),
                               "clean": pa.array([counts[0][t] for t in part], pa.int64())})


def _sketch(text: str | None) -> int:
    """Smallest hash of three words in a row: copies of a text, edited or not, mostly share it."""
    words = (text or "").split()
    return min((zlib.crc32(" ".join(words[i:i + 3]).encode()) for i in range(max(1, len(words) - 2))), default=0)


def _add_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("sketch", pa.array([_sketch(t) for t in batch.column("text").to_pylist()], pa.int64()))


def choose_terms(found: list[tuple[str, int, int]]) -> dict[str, float]:
    """Terms from significant stems: as long as possible without losing texts, none inside another."""
    toxic = {term: n for term, n, _ in found}
    longest: dict[str, int] = {}
    for term, n in toxic.items():
        longest[term[:-1]] = max(longest.get(term[:-1], 0), n)
    terms: dict[str, float] = {}
    for term, n, clean in sorted(found, key=lambda x: (len(x[0]), x[0])):
        inside = any(term[:k] in terms for k in range(STEM[0] + 1, len(term)))
        if not inside and longest.get(term, 0) < 0.95 * n:
            terms[term] = math.log((n + 0.5) / (clean + 0.5))
    return {term: weight for term, weight in terms.items() if weight >= LEAST_WEIGHT}


def learn_lexicon(sample: DataFrame, harmless: Sequence[str] = HARMLESS) -> Lexicon:
    """Learn terms, weights and the score's scale from ``text`` and ``label`` (1: toxic).

    ``sample`` must be bounded; each step sends the driver only significant
    terms or one number a row.  Without toxic or without clean rows the
    lexicon is empty and every score is 0.
    """
    # One text of each group of copies: what copies share would look like a mark of their label.
    sample = materialize(sample.mapInArrow(_add_sketch, "text string, label int, sketch long")
                         .dropDuplicates(["sketch", "label"]).select("text", "label"))
    totals = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return Lexicon({}, harmless, 1.0, -40.0)
    base = toxic / (toxic + clean)
    stems = materialize(
        sample.mapInArrow(_count_stems, "term string, toxic long, clean long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic >= 3"))
    # Likelihood ratio of the share of toxic texts against the base rate; the bar
    # rises with the number of stems tried, so that chance finds stay out.
    n = F.col("toxic") + F.col("clean")
    surplus = 2 * (F.col("toxic") * F.log(F.col("toxic") / (n * base)) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (n * (1 - base)))).otherwise(0.0))
    bar = 2 * math.log(max(2, stems.count())) + 4
    found = stems.where((F.col("toxic") > 4 * base * n) & (surplus > bar)).collect()
    lexicon = Lexicon(choose_terms([(r.term, r.toxic, r.clean) for r in found]), harmless)

    def densities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"density": pa.array([lexicon.density(t) for t in batch.column("text").to_pylist()], pa.float64()),
                                   "label": batch.column("label")})

    rows = sample.mapInArrow(densities, "density double, label int").collect()
    x, y = np.log1p([r.density for r in rows]), np.array([r.label for r in rows], "f8")
    lexicon.slope, lexicon.offset = fit_logistic(x, y)
    return lexicon


def score_toxicity(docs: DataFrame, key: str, text: str, lexicon: Lexicon) -> DataFrame:
    """``key`` and ``score`` of every row; null and empty texts score as texts without a hit."""
    shared = Shared(docs.sparkSession, lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for batch in batches:
            densities = np.array([words.density(t) for t in batch.column("text").to_pylist()], "f8")
            yield pa.record_batch({"id": batch.column("id"), "score": pa.array(words.score(densities))})

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", key)


def drop_toxic(docs: DataFrame, text: str, lexicon: Lexicon, bar: float) -> DataFrame:
    """``docs`` without the rows whose text scores ``bar`` or more; all columns stay."""
    shared = Shared(docs.sparkSession, lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            densities = np.array([shared.value.density(t) for t in batch.column(text).to_pylist()], "f8")
            yield batch.filter(pa.array(shared.value.score(densities) < bar))

    return docs.mapInArrow(run, docs.schema)


#: Labelled rows the lexicon is learned from, at most.
TRAINING_ROWS = 20_000
#: Scores from here on count as toxic.
TOXIC = 0.7


def corpus_lexicon(spark: SparkSession, sf_dir: str, docs: DataFrame | None = None) -> Lexicon:
    """Lexicon learned from the labelled documents outside fold 1 of 3."""
    docs = read_table(spark, sf_dir, "documents") if docs is None else docs
    labels = read_table(spark, sf_dir, "labels")
    return learn_lexicon(labelled_sample(docs, labels, "doc_id", "text", "toxic", 3, 1, TRAINING_ROWS))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents; fold 1 of 3 never takes part in learning."""
    docs = read_table(spark, sf_dir, "documents")
    scored = score_toxicity(docs, "doc_id", "text", corpus_lexicon(spark, sf_dir, docs))
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))
