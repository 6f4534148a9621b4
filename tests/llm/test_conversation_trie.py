"""The conversation trie against a plain dictionary of beginnings. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tavola.llm.conversation_trie import DoubleArray, conversation_trie

TURNS = "conv_id long, turn long, role string, text string, n long, key string"


def expected(conversations):
    members, out = defaultdict(list), set()
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].split()) if path else 0
    for path, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.add((min(convs), len(path), parent, len(convs), children[path], leaves[path], saved[path], digest))
    return out


@pytest.mark.parametrize("shard_turns", [1, 1 << 20])
def test_equals_brute_force(spark, shard_turns):
    rng = random.Random(5)
    texts = ["", "hi", "two words", "a  b c", "x" * 3000, "é ü"]
    ids = [*rng.sample(range(-300, 400_000), 300), 70_000, 7]
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 3, 7]))] for c in ids}
    crowd = [("user", "the same"), ("assistant", "again and again")]
    conversations |= {c: crowd * 2 for c in range(500_000, 900_000, 997)} | {c: crowd for c in range(30)} | {31: crowd * 200}
    rows = [(c, i or None, role or None, text or None, 1, "k") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        found = conversation_trie(spark.createDataFrame(rows, TURNS), everyone, shard_turns).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    want = expected(conversations)
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_tables_without_conversations_or_turns(spark):
    turns = spark.createDataFrame([(None, 1, "user", "lost", 1, "k")], TURNS)
    assert conversation_trie(turns).count() == 0
    nodes = conversation_trie(turns, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert [tuple(n) for n in nodes] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]


def test_double_array_follows_packed_turns_only():
    trie = DoubleArray(9)
    trie.pack(np.array([0, 0, 0]), np.array([2, 5, 9]))
    below = trie.follow(np.array([0, 0, 0, 0]), np.array([2, 5, 9, 3]))
    assert below[3] == -1 and len({*below[:3]}) == 3
    parents = np.sort(below[:3]).repeat([1, 2, 1])
    codes = np.array([7, 1, 8, 7])
    trie.pack(parents, codes)
    assert (trie.check[trie.follow(parents, codes)] == parents).all()
    assert (trie.follow(np.sort(below[:3]), np.array([1, 7, 1])) == -1).all()
