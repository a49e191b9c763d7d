"""Tries of small made-up conversations, against a plain dictionary of beginnings."""

import random
from collections import defaultdict

import pytest

from duelstat.llm.prefix_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, first string, node string, marks string"


def brute_force(conversations):
    """Nodes as a dictionary from beginnings, and the conversations that end at each."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return {
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n], tuple(sorted(c for c in m if conversations[c] == n)))
        for n, m in members.items()
    }


def trie(spark, conversations, **options):
    rows = [(c, i, r, t, "x", "x", "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    keys = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes, ends = conversation_trie(spark.createDataFrame(rows, TURNS), conversations=keys, **options)
    ending = defaultdict(list)
    for r in ends.collect():
        ending[bytes(r.node)].append(r.conv_id)
    return [(r.first, r.depth, r.parent, r.n_convs, r.n_children, r.n_leaves, r.saved, tuple(sorted(ending[bytes(r.node)]))) for r in nodes.collect()]


@pytest.mark.parametrize("capacity", [1, 25, 10_000])
def test_nodes_equal_brute_force(spark, capacity):
    # made-up turns; some texts are empty or beyond ASCII
    draw = random.Random(capacity)
    conversations = {c: tuple((draw.choice("ua"), draw.choice(["", "hi", "é🎉"])) for _ in range(draw.randint(0, 5))) for c in range(90)}
    shared = tuple(("u", f"turn {i}") for i in range(12))
    conversations |= {c: shared[: draw.choice([9, 12])] + ((("a", str(c)),) if c % 3 else ()) for c in range(100, 140)}
    found = trie(spark, conversations, capacity=capacity)
    assert len(found) == len(set(found)) and set(found) == brute_force(conversations)


def test_turns_in_any_state(spark):
    # made-up turns with nulls, repeated rows and a null conversation
    rows = [(1, 1, "u", "b"), (1, None, None, "a"), (2, 5, "", "a"), (2, 7, "u", "b"), (2, 7, "u", "b"), (3, 0, "a", None), (None, 1, "u", "z")]
    nodes, ends = conversation_trie(spark.createDataFrame([(*r, "x", "x", "x") for r in rows], TURNS))
    found = {(r.first, r.depth, r.parent, r.n_convs, r.saved) for r in nodes.collect()}
    assert found == {(1, 0, None, 3, 2), (1, 1, 1, 2, 2), (1, 2, 1, 2, 1), (2, 3, 1, 1, 0), (3, 1, 1, 1, 0)}
    assert ends.count() == 3


def test_empty_table(spark):
    nodes, ends = conversation_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == ends.count() == 0


def test_a_very_long_conversation(spark):
    turns = tuple(("u", str(i % 7)) for i in range(3000))
    assert set(trie(spark, {1: turns, 2: turns, 3: turns[:1500]}, capacity=2000)) == brute_force({1: turns, 2: turns, 3: turns[:1500]})
