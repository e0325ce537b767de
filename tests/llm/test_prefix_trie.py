"""The trie of conversations against one built turn by turn."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from stratum.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string, words int"


def expected(turns, ids):
    """Every node with its members, then the sums over its subtree."""
    convs = {c: [] for c in sorted(ids)}
    for conv, turn, role, text in turns:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(convs):
        said = tuple((role, text) for _, _, role, text in sorted(convs[conv]))
        ends[said].append(conv)
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, below in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(below) - 1) * words
    return Counter(
        (below[0], len(node), members[node[:-1]][0] if node else None, len(below), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, below in members.items())


@pytest.mark.parametrize("cells", [(1 << 16, 1 << 25, 8), (1 << 16, 1 << 16, 1)])
def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch, cells):
    """Made-up turns; the second run has a sketch too small to tell most prefixes apart."""
    monkeypatch.setattr(prefix_trie, "CELLS", cells)
    draw = random.Random(cells[2])
    turns = []
    for conv in range(900):
        for turn in range(draw.choice([1, 2, 3, 9])):
            text = draw.choice(["hi", "how are you", " a \tb\n c ", ""]) if draw.random() < 0.8 else f"only {conv} {turn}"
            turns.append((conv, turn, draw.choice(["user", "user", "system"]), text))
    turns += [(2000 + i, turn, "user", "the same words") for i in range(400) for turn in range(4)]  # copies
    turns += [(3000, None, None, None), (3000, 1, "user", None), (3001, 0, "", ""), (3001, 0, "", ""), (3002, 5, "us", "erhi"), (None, 0, "user", "hi")]
    turns += [(3003, turn, "user", "word " * 3) for turn in range(15_000)]  # a very long conversation
    ids = [(5000,), (5001,), (7,), (None,)]
    table = spark.createDataFrame([(*t, "x", 1) for t in turns], TURNS).repartition(6)
    every = spark.createDataFrame(ids, "conv_id long")
    wanted = expected([t for t in turns if t[0] != 3003], [5000, 5001])
    got = prefix_trie.conversation_trie(table.where("conv_id is null or conv_id != 3003"), "conv_id", "turn", "role", "text", every)
    assert Counter(map(tuple, got.collect())) == wanted
    long = prefix_trie.conversation_trie(table.where("conv_id = 3003"), "conv_id", "turn", "role", "text")
    assert long.count() == 15_001 and long.where("n_convs != 1 or saved_tokens != 0 or n_leaves != 1").isEmpty()


def test_no_conversations_give_no_nodes(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie.conversation_trie(empty, "conv_id", "turn", "role", "text").count() == 0
    alone = prefix_trie.conversation_trie(empty, "conv_id", "turn", "role", "text", spark.createDataFrame([(4,)], "conv_id long"))
    assert [tuple(r)[:7] for r in alone.collect()] == [(4, 0, None, 1, 0, 1, 0)]
