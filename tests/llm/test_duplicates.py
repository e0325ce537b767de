"""Near-duplicate operators against brute force on small made-up rows, odd ones included."""

import hashlib
import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from stratum.llm.components import connected_components
from stratum.llm.ngram_join import Common, _index, bands, flipped_bits, index_entries, similar_texts, sketch, sketch_words
from stratum.llm.repeated_text import cut_repeated_text
from stratum.llm.shingles import Fingerprints
from stratum.llm.vectors import near_duplicate_vectors, passes_needed

DOCS = "doc_id long, text string, component_id string, n_bytes int"


def made_up_documents(seed: int = 1) -> list[tuple]:
    """Random words, copies with edits, a shared passage, and odd rows."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choice("abcdeéñ") for _ in range(draw.randint(2, 7))) for _ in range(400)]
    passage = " ".join(draw.choice(vocabulary) for _ in range(60))
    texts = []
    for _ in range(30):
        words = [draw.choice(vocabulary) for _ in range(draw.choice([1, 3, 5, 6, 12, 40, 150]))]
        texts.append(" ".join(words))
        for _ in range(draw.randint(0, 4)):
            copy = list(words)
            for _ in range(draw.randint(0, 1 + len(words) // 20)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy).upper() if draw.random() < 0.2 else " ".join(copy))
    texts += [passage + " " + draw.choice(vocabulary) * 9, "start " + passage, None, "", " \t\n ", "same same", "same same", "word " * 9000]
    return [(i * 3, text, "x", 1) for i, text in enumerate(texts)] + [(None, passage, "x", 1)]


def groups(nodes, linked):
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in linked:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_components_of_a_chain_a_star_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, n) for n in range(101, 140)] + [(200, 200), (None, 3), (7, None)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}


def test_bands_hold_all_similar_sizes():
    lows = bands(5000)
    for size in range(1, 4000):
        band = np.searchsorted(lows, size, "right")
        assert np.searchsorted(lows, -(-3 * size // 4), "right") >= band - 1


def test_similar_sets_share_an_index_entry():
    draw = np.random.default_rng(4)

    def entries(elements):
        band = int(np.searchsorted(bands(100), len(elements), "right")) - 1
        return np.concatenate([index_entries(elements, int(low)) for low in bands(100)[band:band + 2]])

    for small in range(1, 25):
        for large in range(small, small * 4 // 3 + 1):
            least = -(-3 * (small + large) // 7)  # elements in both at a similarity of 3/4
            for both in range(least, small + 1):
                for _ in range(20):
                    elements = draw.integers(0, 2**64, small + large - both, dtype="u8")
                    assert np.intersect1d(entries(elements[:small]), entries(elements[small - both:])).size, (small, large, both)


def test_similar_sets_share_an_entry_that_is_not_common():
    """Sets of 90 made-up elements with a passage of 15 in common, and a similar set for each."""
    draw = np.random.default_rng(7)
    passage = draw.integers(0, 2**64, 15, dtype="u8")
    sets = [np.r_[passage, draw.integers(0, 2**64, 75, dtype="u8")] for _ in range(300)]
    alike = [np.r_[s[12:], draw.integers(0, 2**64, 12, dtype="u8")] for s in sets]
    lows = bands(100)
    lows = lows[np.searchsorted(lows, 90, "right") - 1:][:1]
    before = [np.concatenate([index_entries(s, int(low)) for low in lows]) for s in sets]
    entry, count = np.unique(np.concatenate(before), return_counts=True)
    common = Common(entry[count > 2], count[count > 2])
    after, others = ([np.concatenate([index_entries(s, int(low), common) for low in lows]) for s in group] for group in (sets, alike))
    assert all(np.intersect1d(a, b).size for a, b in zip(after, others))
    pairs = [sum(n * (n - 1) // 2 for n in np.unique(np.concatenate(x), return_counts=True)[1].tolist()) for x in (before, after)]
    assert pairs[0] > 1000 and pairs[1] < pairs[0] / 50


def test_sketches_never_differ_in_more_bits_than_the_sets_in_elements():
    draw = np.random.default_rng(9)
    for left, right, both in [(3, 4, 2), (60, 70, 55), (60, 70, 0), (100, 900, 90), (5000, 5000, 4000)]:
        elements = draw.integers(0, 2**64, left + right - both, dtype="u8")
        a, b = (sketch(s, int(sketch_words(len(s)))) for s in (elements[:left], elements[left - both:]))
        assert flipped_bits(a, b) == flipped_bits(b, a) <= left + right - 2 * both


@pytest.mark.parametrize("late", [None, SimpleNamespace(value=Common(np.zeros(0, "u8"), np.zeros(0, "i8")))])
def test_index_takes_the_same_room_however_many_buckets(late):
    texts = [" ".join(f"{row}w{k}" for k in range(200)) for row in range(20)]  # made up for the test
    rows = pa.record_batch({"id": np.arange(20), "text": texts, "mark": np.arange(20)})

    def room(buckets):
        return sum(len(cell) for part in _index(buckets, late)(iter([rows])) for column in part.columns[1:] for cell in column.to_pylist() if cell)

    assert room(1) == room(500)


def test_short_texts_spread_over_index_entries():
    for size in (1, 2, 3):
        sets = np.random.default_rng(size).integers(0, 2**64, (200, size), dtype="u8")
        entries = np.concatenate([index_entries(elements, int(low)) for elements in sets for low in bands(9)[:2]])
        assert np.unique(entries, return_counts=True)[1].max() == 1


def test_a_short_text_with_two_words_added_is_similar(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(1, text), (2, f"{text} eleven twelve"), (3, "other words " + text[8:])]
    got = {r.doc_id: r.component_id for r in similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()}
    assert got == {1: 1, 2: 1, 3: 3}


@pytest.mark.parametrize("seed", [1, 2])
def test_similar_texts(spark, seed):
    rows = made_up_documents(seed)

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())

    sets = {i: shingles(t) for i, t, *_ in rows if i is not None}
    links = [(a, b) for a in sets for b in sets if a < b and (n := len(sets[a] & sets[b])) and 100 * n >= 75 * len(sets[a] | sets[b])]
    want = groups(sets, links)
    got = similar_texts(spark.createDataFrame(rows, DOCS), "doc_id", "text").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {i: (len(sets[i]), want[i]) for i in sets}
    assert [(r.n_shingles, r.component_id) for r in got if r.doc_id is None] == [(len(shingles(rows[-1][1])), None)]


def test_cut_repeated_text(spark):
    rows = made_up_documents(3)
    first = {}
    for i, text, *_ in rows[:-1]:
        data = (text or "").encode()
        for a in range(len(data) - 49):
            first.setdefault(data[a:a + 50], i)
    want = {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for a in range(len(data) - 49):
            if i is not None and first[data[a:a + 50]] < i:
                gone[a:a + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(data, gone) if not g)
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    got = cut_repeated_text(spark.createDataFrame(rows, DOCS), "doc_id", "text", carry=["n_bytes"]).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got} == want
    assert {r.carried["n_bytes"] for r in got} == {1}


def test_near_duplicate_vectors(spark):
    draw = np.random.default_rng(5)
    rows, nan, inf = [], float("nan"), float("inf")
    for _ in range(60):
        centre = draw.standard_normal(16)
        for _ in range(draw.integers(1, 8)):
            rows.append((len(rows), (centre + draw.normal(0, 0.12, 16)).astype("f4").tolist(), int(draw.integers(0, 3))))
    rows += [(len(rows) + k, [1.0] * 16, 1) for k in range(5)]
    good = len(rows)
    odd = [None, [], [0.0] * 16, [nan] * 16, [inf] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(good + k, v, 1) for k, v in enumerate(odd)] + [(good + 90, [1.0] * 16, None)]
    unit = np.array([r[1] for r in rows[:good]], "f8")
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:good]])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(good, dtype=bool)
    want = groups([r[0] for r in rows], zip(*map(np.ndarray.tolist, np.nonzero(near))))
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    links = dict(enumerate(near.sum(axis=1).tolist()))
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (links.get(i, 0), c, i == c) for i, c in want.items()}


def test_different_texts_of_two_letters_keep_their_fingerprints_apart(spark):
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))  # the Thue-Morse sequence and its opposite
    other = one.translate(str.maketrans("ab", "ba"))
    data = np.frombuffer((one + other + "x" * 70000 + one).encode(), "u1")
    prints = Fingerprints(data).of(np.array([0, 2048, 74096]), np.array([2048, 4096, 76144]))
    assert prints[0] == prints[2] != prints[1]
    docs = spark.createDataFrame([(1, one, "x", 1), (2, other, "x", 1), (3, one, "x", 1)], DOCS)
    strings = {one[i:i + 50] for i in range(1999)}
    gone = {p for i in range(1999) if other[i:i + 50] in strings for p in range(i, i + 50)}
    got = {r.doc_id: r.n_removed for r in cut_repeated_text(docs, "doc_id", "text").collect()}
    assert got == {1: 0, 2: len(gone), 3: 2048}


@pytest.mark.parametrize("common, count, width", [(0.5, 20000, 64), (0.7, 12000, 96), (0.9, 6000, 256)])
def test_lone_pairs_are_found_among_many_vectors_that_point_one_way(spark, common, count, width):
    draw = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    one = unit(unit(draw.standard_normal((count, width))) + (common / (1 - common)) ** 0.5 * unit(draw.standard_normal(width)))
    side = draw.standard_normal((300, width))
    side = unit(side - (side * one[:300]).sum(axis=1, keepdims=True) * one[:300])
    rows = np.r_[one, 0.935 * one[:300] + np.sqrt(1 - 0.935**2) * side].astype("f4")
    table = spark.createDataFrame([(k, v, 1) for k, v in enumerate(rows.tolist())], "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r.component_id for r in near_duplicate_vectors(table).where(f"vec_id < 300 or vec_id >= {count}").collect()}
    assert [k for k in range(300) if got[k] != got[count + k]] == []


def test_passes_grow_with_the_label():
    counts = [passes_needed(n, 0.0, 0.93, 32, 0.9999) for n in (10, 1000, 100_000, 1_000_000)]
    assert counts == sorted(counts) and counts[0] == 1 and counts[-1] > 50
    assert passes_needed(1_000_000, 0.5, 0.93, 32, 0.9999) > 2 * counts[-1]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert similar_texts(docs, "doc_id", "text").count() == 0
    assert cut_repeated_text(docs, "doc_id", "text").count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
