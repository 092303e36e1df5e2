"""The tree of conversation openings against a plain one over made-up chats."""

import hashlib

import numpy as np
import pytest

from clickmart.llm import conversation_tree as tree
from clickmart.llm.conversation_tree import TernaryTree, conversation_tree, medians_first

RANDOM = np.random.default_rng(9)
SCHEMA = "conv_id long, turn long, role string, text string, depth string"
# Made-up chats: few different turns, so that many openings agree.
CHATS = {int(c): [("user", str(x)) if i % 2 else (None, "é" * int(x)) for i, x in enumerate(RANDOM.integers(0, 3, int(n)))]
         for c, n in zip(RANDOM.permutation(400) - 50, RANDOM.integers(1, 7, 400))}
CHATS |= {10_000_000_000_000_000_000 // 2 + i: [("user", "hello"), ("user", None)] for i in range(3)}
TURNS = [(c, None if i == 0 else i, role, text, "x") for c, chat in CHATS.items() for i, (role, text) in enumerate(chat)]
TURNLESS = [5000, 5001, next(iter(CHATS))]


def plain():
    chats = {c: tuple((role or "", text or "") for role, text in chat) for c, chat in CHATS.items()}
    chats |= {c: () for c in TURNLESS if c not in chats}
    members = {}
    for c, chat in chats.items():
        for d in range(len(chat) + 1):
            members.setdefault(chat[:d], []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[x] for x in below) or 1
        saved[node] = sum(saved[x] for x in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if chats[c] == node)
        parent = min(members[node[:-1]]) if node else None
        out.add((min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node],
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("turns_per_range", [50_000, 60])
def test_tree_equals_plain_counting(spark, monkeypatch, turns_per_range):
    monkeypatch.setattr(tree, "TURNS_PER_RANGE", turns_per_range)
    turnless = spark.createDataFrame([(c,) for c in [*TURNLESS, None]], "conv_id long")
    rows = [TURNS[i] for i in RANDOM.permutation(len(TURNS))] + [(None, 1, "user", "lost", "")]
    found = [tuple(r) for r in conversation_tree(spark.createDataFrame(rows, SCHEMA), turnless).collect()]
    expected = plain()
    assert len(found) == len(expected) and set(found) == expected


def test_equal_turn_numbers_go_by_role_and_text(spark):
    rows = [(1, 0, "b", "x", ""), (1, 0, "a", "z", ""), (1, 0, "a", "y", ""), (1, 0, "a", "y", "")]
    found = tree.in_order(spark.createDataFrame(rows, SCHEMA)).orderBy("turn").collect()
    assert [(r.turn, r.role, r.text) for r in found] == [(0, "a", "y"), (1, "a", "y"), (2, "a", "z"), (3, "b", "x")]


def test_tree_of_no_conversations(spark):
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_medians_first_balances_the_tree():
    assert sorted(medians_first(1000)) == list(range(1000))
    found = TernaryTree()
    for i in medians_first(1000):
        found.insert([i])
    steps = [0] * len(found.turn)
    for node in range(len(found.turn)):
        for side in (found.lower[node], found.higher[node]):
            steps[side] = steps[node] + 1
    assert max(steps[1:]) <= 10
