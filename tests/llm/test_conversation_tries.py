"""The conversation trie against plain Python, for made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from sensorcast.llm import conversation_tries


def brute_force(turns, conversations=()):
    """turns: (conv_id, turn, role, text)."""
    by_conv = {c: [] for c in [*conversations, *(t[0] for t in turns)] if c is not None}
    for conv, turn, role, text in turns:
        if conv is not None:
            by_conv[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv, own in by_conv.items():
        own = tuple(t[2:] for t in sorted(own))
        for d in range(len(own) + 1):
            members[own[:d]].append((conv, len(own)))

    def children(node):
        return [m for m in members if m and m[:-1] == node]

    out = {}
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        out[min(convs)[0], len(node)] = (
            min(members[node[:-1]])[0] if node else None,
            len(convs),
            len(children(node)),
            sum(not children(n) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(str(c) for c, n in sorted(convs) if n == len(node)).encode()).hexdigest(),
        )
    return out


def made_up_conversations():
    rng = random.Random(11)
    turns = []
    for conv in range(60):
        length = rng.choice([0, 1, 2, 3, 5, 30])
        turns += [(conv * 7, i, "user" if i % 2 else "assistant", rng.choice(["yes", "yes", "yes", "é", ""]) if i < 25 else "go on") for i in range(length)]
    # Copies of one conversation, null turns, roles and texts, equal turn numbers, a repeated row and a row without an id.
    turns += [(1000 + c, i, "user", f"turn {i}") for c in range(25) for i in range(4)]
    return [*turns, (5, None, None, "x"), (5, None, "", None), (5, 3, "b", "a"), (5, 3, "a", "b"), (5, 3, "a", "b"), (None, 1, "user", "lost")]


@pytest.mark.parametrize("task_turns", [10**6, 40])
def test_matches_brute_force(spark, monkeypatch, task_turns):
    monkeypatch.setattr(conversation_tries, "BLOCK_TURNS", 3)
    turns, named = made_up_conversations(), [*range(0, 420, 7), 9999]
    df = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    ids = spark.createDataFrame([(i,) for i in named], "conv_id bigint")
    rows = conversation_tries.conversation_trie(df, ids, task_turns).collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows}
    assert len(found) == len(rows) and found == brute_force(turns, named)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string, depth int")
    assert conversation_tries.conversation_trie(nothing).collect() == []


def test_centroid_sums_on_paths_and_random_forests():
    rng = np.random.default_rng(2)
    for parent in (np.arange(-1, 499), np.array([-1] + [rng.integers(0, i) for i in range(1, 400)]), np.array([-1, -1, 0, -1, 3, 4]), np.full(5, -1)):
        values = rng.integers(0, 100, (len(parent), 2))
        want, weight = values.copy(), rng.integers(1, 5, len(parent))
        for i in range(len(parent) - 1, -1, -1):
            if parent[i] >= 0:
                want[parent[i]] += want[i]
                weight[parent[i]] += weight[i]
        assert np.array_equal(conversation_tries.centroid_sums(parent, weight, values), want)
