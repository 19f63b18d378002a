"""The trie of conversations against one built turn by turn. All turns are made up for the test."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from cumulus.llm.conversation_trie import prefix_trie


def plain_trie(conversations):
    """The result's rows for {id: [(role, text), ...]}."""
    members = defaultdict(list)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    rows = set()
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = sorted(i for i in ids if len(conversations[i]) == len(path))
        rows.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), sum(len(p) == len(path) + 1 for p in below),
                  sum(not any(q[:-1] == p and q for q in below) for p in below), sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                  sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def as_rows(conversations):
    return [(key, n, *turn, None) for key, turns in conversations.items() for n, turn in enumerate(turns)]


@pytest.mark.parametrize("band, longest", [(2, 11), (3, 30), (8, 9)])
def test_equals_a_plain_trie(spark, band, longest):
    chance = random.Random(band)
    conversations = {key: [(chance.choice(["user", "assistant"]), chance.choice(["", "é"])) for _ in range(chance.randrange(4))] for key in range(40)}
    for key in range(40, 60):  # long ones that part late
        start = [("user", "same")] * chance.randrange(longest - 2, longest)
        conversations[key] = start + [("assistant", chance.choice("xyz"))]
    conversations |= {key: [("user", "hi"), ("assistant", "again")] for key in range(100, 130)}
    rows = as_rows(conversations)
    turns = spark.createDataFrame(chance.sample(rows, len(rows)), "conv_id long, turn long, role string, text string, node string")
    listed = spark.createDataFrame([(key,) for key in conversations], "conv_id long")
    found = [tuple(r) for r in prefix_trie(turns, listed, band=band).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(conversations)


def test_nulls_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(1, 1, "user", "b"), (1, None, None, None), (None, 0, "user", "lost"), (2, 5, "", "")], schema)
    assert {tuple(r) for r in prefix_trie(turns).collect()} == plain_trie({1: [("", ""), ("user", "b")], 2: [("", "")]})
    assert prefix_trie(turns.limit(0)).collect() == []
    assert {tuple(r) for r in prefix_trie(turns.limit(0), turns.select("conv_id").where("conv_id = 2")).collect()} == plain_trie({2: []})
