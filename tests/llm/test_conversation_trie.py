"""The trie's nodes against a plain count over all beginnings. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from cadence.llm import conversation_trie


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) if children[node] else 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.add((members[node][0], len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up(seed: int, count: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    found = {c: [(rng.choice("ab"), rng.choice(["", "hé", "yes", str(rng.random())])) for _ in range(rng.choice([1, 2, 3, 5, 30]))] for c in range(count)}
    return found | {count + i: found[i % 3] for i in range(count)}  # large groups of copies


@pytest.mark.parametrize("count, shard, last", [(300, 500_000, 20_000), (300, 40, 20_000), (200, 40, 3), (1, 10, 10)])
def test_nodes_equal_the_plain_count(spark, monkeypatch, count, shard, last):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard)
    monkeypatch.setattr(conversation_trie, "LAST_PATHS", last)  # upper nodes meet in several steps
    conversations = made_up(count, count)
    rows = [(c, None if n == 0 else n, r or None, t or None, 0) for c, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    frame = spark.createDataFrame([*rows, (None, 1, "a", "x", 0)], "conv_id long, turn long, role string, text string, turns int")
    found = conversation_trie.prefix_nodes(conversation_trie.turn_paths(frame)).collect()
    expected = plain_nodes(conversations)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_conversations_without_turns(spark):
    kind = "conv_id long, turns array<struct<id:binary,size:int>>"
    one = conversation_trie.prefix_nodes(spark.createDataFrame([(4, []), (12, [])], kind)).collect()
    assert [tuple(r) for r in one] == [(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,12").hexdigest())]
    assert conversation_trie.prefix_nodes(spark.createDataFrame([], kind)).collect() == []


def test_double_array_keeps_families_apart():
    rng = np.random.default_rng(2)
    trie = conversation_trie.DoubleArray(4)
    parents, children = np.zeros(1, np.int64), {}
    for _ in range(5):
        families = [np.sort(rng.choice(5000, rng.integers(1, 6), replace=False)) for _ in parents]
        owners = np.repeat(parents, list(map(len, families)))
        turns = np.concatenate(families)
        states = trie.add(owners, turns)
        children |= {(p, t): s for p, t, s in zip(owners.tolist(), turns.tolist(), states.tolist())}
        parents = states
    assert len(set(children.values())) == len(children)
    keys = np.array(list(children))
    assert trie.step(keys[:, 0], keys[:, 1]).tolist() == list(children.values())
