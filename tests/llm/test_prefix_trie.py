"""Tries of made-up conversations against a plain construction."""

from __future__ import annotations

import hashlib
import random

import pytest

from emberlake.llm.prefix_trie import SpillingQueue, prefix_trie


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    ends: dict[tuple, list[int]] = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
        ends.setdefault(tuple(turns), []).append(conv_id)
    found = set()
    for node, of in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = sum(not any(len(y) > len(x) and y[: len(x)] == x for y in below) for x in below)
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        ids = ",".join(map(str, ends.get(node, [])))
        found.add((of[0], len(node), members[node[:-1]][0] if node else None, len(of), len(children), leaves, saved, hashlib.sha256(ids.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("shard_convs", [1, 5, 1000])
def test_trie_equals_a_plain_construction(spark, shard_convs):
    pick = random.Random(6)
    conversations = {k: [(pick.choice(["user", "assistant"]), pick.choice(["hi", "näh", ""])) for _ in range(pick.randint(1, 7))] for k in range(60)}
    conversations |= {k: [("user", "hello")] * 3 for k in range(100, 140)}
    rows = [(k, None if n == 0 else n, role, text or None, 1) for k, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], "conv_id long, turn long, role string, text string, node int")
    named = spark.createDataFrame([(500,), (501,), (100,), (None,)], "conv_id long")
    found = prefix_trie(turns, named, shard_convs).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(conversations | {500: [], 501: []})


def test_no_conversations_and_only_turnless_ones(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(turns).count() == 0
    assert {tuple(r) for r in prefix_trie(turns, spark.range(2).toDF("conv_id")).collect()} == expected({0: [], 1: []})


def test_queue_returns_all_items_in_order_however_often_it_spills():
    pick = random.Random(7)
    queue, items, taken = SpillingQueue(most=10), [(pick.randint(0, 50), k) for k in range(500)], []
    for k, item in enumerate(items):
        queue.push(item)
        if k == 250:
            taken += queue.pop_until((20,))
    assert taken == sorted(x for x in items[:251] if x[0] <= 20)
    assert sorted(taken + list(queue.pop_until((99,)))) == sorted(items)
