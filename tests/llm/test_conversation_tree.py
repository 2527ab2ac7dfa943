"""The prefix tree against one that is built in memory."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from buzzwatch.llm import conversation_tree

COLUMNS = "conv_id long, turn long, role string, text string, depth string, key int"


def expected(conversations):
    """All nodes of conversations that are given as tuples of turns."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        own = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(members[node]) - 1) * own + sum(saved[child] for child in children[node])
    return {(min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), leaves[node],
             saved[node], sha256(",".join(str(i) for i in sorted(ids) if conversations[i] == node).encode()).hexdigest())
            for node, ids in members.items()}


def turn_rows(conversations):
    return [(conv_id, i, role, text, "extra", 1) for conv_id, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]


def found(spark, rows, conversations=None):
    turns = spark.createDataFrame(rows, COLUMNS).repartition(5)
    nodes = [tuple(row) for row in conversation_tree.conversation_tree(turns, conversations).collect()]
    assert len(nodes) == len(set(nodes))
    return set(nodes)


def test_tree_of_made_up_conversations(spark, monkeypatch):
    # Narrow bands and low limits, so that every step has work to do.
    monkeypatch.setattr(conversation_tree, "BAND", 3)
    monkeypatch.setattr(conversation_tree, "ID_BITS", 2)
    monkeypatch.setattr(conversation_tree, "MANY", 20)
    rng = random.Random(2)
    conversations = {}
    for conv_id in rng.sample(range(100_000), 300):
        start = conversations[rng.choice(list(conversations))] if conversations and rng.random() < 0.7 else ()
        more = tuple((rng.choice(("user", "")), rng.choice(("", "é", "yes", "no"))) for _ in range(rng.randrange(4)))
        conversations[conv_id] = start[:rng.randrange(12)] + more
    # Many equal conversations, and a long one.
    conversations |= {200_000 + i: (("user", "hello"),) for i in range(200)}
    conversations |= {300_000: tuple(("user", str(i)) for i in range(40))}
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    assert found(spark, turn_rows(conversations), ids) == expected(conversations)


def test_odd_turns(spark):
    rows = [(1, None, "user", "first", "", 1), (1, 0, None, "é", "", 1), (1, 2, "user", None, "", 1), (1, 2, "user", None, "", 1),
            (2, 5, "user", "first", "", 1), (2, 7, "", "é", "", 1), (None, 1, "user", "lost", "", 1), (3, 1, "u", "ser", "", 1),
            (4, 1, "us", "er", "", 1)]
    conversations = {1: (("user", "first"), ("", "é"), ("user", ""), ("user", "")), 2: (("user", "first"), ("", "é")),
                     3: (("u", "ser"),), 4: (("us", "er"),)}
    assert found(spark, rows) == expected(conversations)


def test_no_turns(spark):
    assert found(spark, []) == set()
