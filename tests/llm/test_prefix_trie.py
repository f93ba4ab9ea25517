"""Subtree totals and the conversation trie against brute force. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tripmart.llm import prefix_trie as tries
from tripmart.llm.tree_totals import subtree_totals

SCHEMA = "conv_id bigint, turn bigint, role string, text string, prefix string, depth string"  # the last two clash


def _forest(draw, shape, n):
    parents = {"random": lambda i: draw.randrange(i), "chain": lambda i: i - 1, "star": lambda i: 0,
               "brush": lambda i: i - 1 if i < n // 2 else draw.randrange(n // 2)}[shape]
    return {i: None if i in (0, 7) else parents(i) for i in range(n)}


@pytest.mark.parametrize("shape", ["random", "chain", "star", "brush"])
def test_totals_of_every_subtree(spark, shape):
    parents = _forest(random.Random(2), shape, 150)
    depths, totals = {}, {i: [i, 1] for i in parents}
    for i in parents:
        depths[i] = 0 if parents[i] is None else depths[parents[i]] + 1
    for i in reversed(parents):
        if parents[i] is not None:
            totals[parents[i]] = [a + b for a, b in zip(totals[parents[i]], totals[i])]
    rows = [(i, parents[i], depths[i], i, 1) for i in parents]
    nodes = spark.createDataFrame(rows, "node bigint, parent bigint, depth bigint, a bigint, b bigint")
    assert {r.node: [r.a, r.b] for r in subtree_totals(nodes, ["a", "b"]).collect()} == totals


def test_no_nodes(spark):
    nodes = spark.createDataFrame([], "node bigint, parent bigint, depth bigint, a bigint")
    assert subtree_totals(nodes, ["a"]).count() == 0


def _brute_force(conversations):
    """Expected rows by (conv_id, depth), from lists of (role, text) by conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
        ends[tuple(conversations[c])].append(c)
    rows = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        leaves = sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in members) for n in below)
        children = sum(len(n) == len(node) + 1 for n in below)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        rows[convs[0], len(node)] = (members[node[:-1]][0] if node else None, len(convs), children, leaves, saved, digest)
    return rows


def _found(trie):
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
            for r in tries.ends_digests(trie).collect()}


def test_trie_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tries, "BLOCK_TURNS", 4)
    draw = random.Random(3)
    talks = {c: [(draw.choice(["user", "assistant"]), draw.choice(["a b", "", "c\td  e"])) for _ in range(draw.choice([1, 2, 3, 5]))]
             for c in range(60)}
    talks |= {c: talks[5] for c in range(100, 160)}  # one very common conversation
    talks[200] = [("user", f"long {i % 3}") for i in range(30)]
    talks[201] = talks[200][:17] + [("user", "other")]
    rows = [(c, i, role or None, text or None, "x", "y") for c, talk in talks.items() for i, (role, text) in enumerate(talk)]
    draw.shuffle(rows)
    rows.append((None, 0, "user", "belongs nowhere", "x", "y"))
    talks[300] = talks[301] = []
    trie = tries.prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(300,), (301,), (5,)], "conv_id bigint"))
    got, expected = _found(trie), _brute_force(talks)
    assert got == expected


def test_order_of_unnumbered_and_repeated_turns(spark):
    rows = [(1, None, "user", "first"), (1, 2, "b", "x"), (1, 2, "a", "y"), (1, 2, "a", "y"), (2, 0, "user", "first")]
    trie = tries.prefix_trie(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA))
    expected = _brute_force({1: [("user", "first"), ("a", "y"), ("a", "y"), ("b", "x")], 2: [("user", "first")]})
    assert _found(trie) == expected


def test_no_conversations(spark):
    assert _found(tries.prefix_trie(spark.createDataFrame([], SCHEMA))) == {}
