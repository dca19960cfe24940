from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from eventkit.llm.prefix_trie import prefix_trie


def brute_force(conversations):
    """Nodes of whole conversations, given as lists of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        ends[tuple(turns)].append(conv)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    out = []
    for node, some in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = sum(len(other) == len(node) + 1 for other in below)
        leaves = sum(not any(o != other and o[: len(other)] == other for o in below) for other in below)
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        out.append((min(some), len(node), min(members[node[:-1]]) if node else None, len(some), children, leaves, saved, digest))
    return sorted(out, key=str)


def nodes(spark, conversations, **options):
    rows = [(conv, n, *turn) for conv, turns in conversations.items() for n, turn in enumerate(turns)]
    # made-up turns with a column that clashes with the result's
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").selectExpr("*", "1 AS depth").repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    return sorted(map(tuple, prefix_trie(turns, ids, **options).collect()), key=str)


@pytest.mark.parametrize("block_rows", [1, 4, 1000])
def test_same_nodes_as_comparing_all_prefixes(spark, block_rows):
    random.seed(block_rows)
    # made-up turns, few enough to repeat
    turns = [("user", "hi"), ("assistant", "hi"), ("user", ""), ("", "long text " * 9), ("user", "naïve 😀")]
    conversations = {i: random.choices(turns, k=random.choice([0, 1, 2, 2, 3, 6])) for i in range(50)}
    conversations |= {i: turns * 20 for i in (60, 61, 62)} | {i: turns[:2] for i in range(70, 90)}
    assert nodes(spark, conversations, block_rows=block_rows) == brute_force(conversations)


def test_only_conversations_without_turns(spark):
    assert nodes(spark, {7: [], 3: []}) == brute_force({7: [], 3: []})


def test_nulls_ties_and_rows_without_conversation(spark):
    # made-up turns: null numbers come first, equal numbers in a fixed order, repeated rows stay
    rows = [(1, 2, "b", "x"), (1, None, "a", None), (1, 2, "b", "x"), (2, 5, "b", "x"), (2, 1, "a", ""), (2, 5, "b", "x"), (None, 1, "c", "y")]
    found = prefix_trie(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect()
    turns = [("a", ""), ("b", "x"), ("b", "x")]
    assert sorted(map(tuple, found), key=str) == brute_force({1: turns, 2: turns})


def test_no_conversations(spark):
    assert nodes(spark, {1: []}) and prefix_trie(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")).count() == 0
