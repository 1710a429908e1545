"""The trie of conversations against brute force on turns made up for these tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from coldline.llm import prefix_trie as trie

COLUMNS = "conv_id long, turns array<struct<role:string,text:string>>"


def brute_force(conversations):
    members, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = []
    for node in sorted(members, key=len, reverse=True):
        inside = members[node]
        words = len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(inside) - 1) * words
        ends = ",".join(str(c) for c in inside if len(conversations[c]) == len(node))
        rows.append((inside[0], len(node), members[node[:-1]][0] if node else None, len(inside), len(children[node]),
                     leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard", [1, 7, 4096])
def test_trie_matches_brute_force(spark, monkeypatch, shard):
    # Worker processes get these functions by value, so that they see the shard size set here.
    monkeypatch.setattr(trie, "_walk_shards", _walker(shard))
    rng = random.Random(3)
    conversations = {i: [(rng.choice(["user", ""]), rng.choice(["a", "b c", "", "a b c"]))
                         for _ in range(rng.choice([0, 1, 2, 2, 3, 6]))] for i in rng.sample(range(-50, 900), 150)}
    conversations |= {1000 + i: [("user", "the same"), ("assistant", "again and again")] for i in range(60)}
    given = spark.createDataFrame(list(conversations.items()), COLUMNS).repartition(5)
    found = sorted((tuple(r) for r in trie.prefix_trie(spark, given).collect()), key=str)
    assert found == brute_force(conversations)


def _walker(shard):
    def walk(batches):
        trie.SHARD_CONVERSATIONS = shard
        yield from WALK(batches)
    return walk


WALK = trie._walk_shards


def test_shards_end_by_conversations_and_by_turns(monkeypatch):
    monkeypatch.setattr(trie, "SHARD_CONVERSATIONS", 3)
    monkeypatch.setattr(trie, "SHARD_TURNS", 10)
    cut = [(s.start, s.stop) for s in trie._shards([1, 1, 1, 1, 50, 2, 8, 1])]
    assert cut == [(0, 3), (3, 4), (4, 5), (5, 7), (7, 8)]
    assert list(trie._shards([])) == []


def test_turns_in_order_with_missing_values(spark):
    rows = [(1, 2, "user", "later"), (1, None, None, "first"), (1, 2, "assistant", None), (1, 2, "user", "later"),
            (None, 1, "user", "whose?")]
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in trie.ordered_turns(given).collect()] == [
        (1, [("", "first"), ("assistant", ""), ("user", "later"), ("user", "later")])]


def test_empty_table_and_missing_turns(spark):
    assert trie.prefix_trie(spark, spark.createDataFrame([], COLUMNS)).count() == 0
    rows = trie.prefix_trie(spark, spark.createDataFrame([(1, []), (2, None), (None, []), (3, [(None, None)])], COLUMNS))
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in rows.collect()) == [(1, 0, 2), (3, 1, 1)]
