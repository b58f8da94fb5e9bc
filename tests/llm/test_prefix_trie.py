"""Conversation trie against one built from whole conversations.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from blotter.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, prefix_a int"
BRANCHES = "conv_id long, base_id long, n_head int"


def plain_trie(turns, branches):
    own = defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [turn[2:] for turn in sorted(rows)] for conv, rows in own.items()}
    plans = {conv: (base, n) for conv, base, n in branches}
    members = defaultdict(list)
    whole = {}
    for conv in sorted(own):
        base, n = plans.get(conv, (None, 0))
        whole[conv] = tuple(own.get(base, [])[:n] + own[conv][n:])
        for depth in range(len(whole[conv]) + 1):
            members[whole[conv][:depth]].append(conv)
    children, leaves, saved = (defaultdict(int) for _ in range(3))
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted((convs[0], len(node), members[node[:-1]][0] if node else -1, len(convs), children[node], leaves[node], saved[node],
                   hashlib.sha256(",".join(str(conv) for conv in convs if whole[conv] == node).encode()).hexdigest())
                  for node, convs in members.items())


def built(spark, turns, branches, most=5):
    trie = prefix_trie.prefix_trie(spark.createDataFrame(turns, TURNS), spark.createDataFrame(branches, BRANCHES), most)
    return sorted((row[0], row[1], -1 if row[2] is None else row[2], *row[3:]) for row in trie.collect())


def made_up(seed, conversations):
    rng = random.Random(seed)
    turns = []
    for conv in range(conversations):
        for turn in range(rng.choice([1, 2, 5, 9])):
            turns.append((conv, turn if rng.random() < 0.9 else rng.choice([None, 0, 1]), rng.choice(["user", "assistant", None]),
                          rng.choice(["a", "b é🙂", "", None, "c" * 30_000]), "x", 1))
    return turns + rng.choices(turns, k=conversations // 4) + [(None, 0, "user", "a", "x", 1)]


@pytest.mark.parametrize("chunk", [2, 4096])
def test_trie_equals_one_of_whole_conversations(spark, monkeypatch, chunk):
    monkeypatch.setattr(prefix_trie, "CHUNK", chunk)
    turns = made_up(1, 150)
    branches = [(conv, conv - conv % 10 if conv % 7 else 10_000, conv % 6) for conv in range(0, 150) if conv % 11]
    assert built(spark, turns, branches) == plain_trie(turns, branches)


def test_one_long_conversation_spans_partitions(spark):
    rng = random.Random(2)
    long = [(conv, turn, "user", rng.choice("ab") if turn > 500 else "same", "x", 1) for conv in (3, 4, 5) for turn in range(900)]
    turns = [*long, *((6, 0, "user", "same", "x", 1) for _ in range(700)), (1, 0, "user", "same", "x", 1), (9, 0, "user", "z", "x", 1)]
    branches = [(4, 3, 5), (9, 3, 2)]
    assert built(spark, turns, branches) == plain_trie(turns, branches)


def test_clashing_fingerprints_are_made_anew(spark, monkeypatch):
    # With 1 as the multiplier, the order of turns makes no difference.
    monkeypatch.setattr(prefix_trie, "MULTIPLIERS", np.vstack([np.ones((1, 2), dtype=np.uint64), prefix_trie.MULTIPLIERS]))
    turns = [(1, 0, "user", "a", "x", 1), (1, 1, "user", "b", "x", 1), (2, 0, "user", "b", "x", 1), (2, 1, "user", "a", "x", 1)]
    assert built(spark, turns, []) == plain_trie(turns, [])


def test_no_conversations(spark):
    assert built(spark, [], []) == []
