"""The conversation trie against plain Python over small rows. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from firmlink.llm.prefix_trie import prefix_trie, split_trees


def _expected(conversations):
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for prefix in members:
        if prefix:
            children[prefix[:-1]] += 1
    for prefix in sorted(members, key=len, reverse=True):
        leaves[prefix] += not children[prefix]
        if prefix:
            saved[prefix] += (len(members[prefix]) - 1) * len(prefix[-1][1].encode())
            leaves[prefix[:-1]] += leaves[prefix]
            saved[prefix[:-1]] += saved[prefix]
    return sorted(
        (m[0], len(p), members[p[:-1]][0] if p else -1, len(m), children[p], leaves[p], saved[p],
         hashlib.sha256(",".join(str(c) for c in m if len(conversations[c]) == len(p)).encode()).hexdigest())
        for p, m in members.items()
    )


@pytest.mark.parametrize("task_nodes", [6, 50_000])
def test_trie_matches_plain_python(spark, task_nodes):
    rnd = random.Random(9)
    talk = {i: tuple((rnd.choice("ua"), rnd.choice(["hi", "", "é", "ok"])) for _ in range(rnd.randint(0, 5))) for i in range(60)}
    talk |= {i: (("u", "hello"), ("a", "hi")) for i in range(100, 140)}
    talk[-3] = talk[99] = tuple(("u", str(i)) for i in range(70))
    ids = spark.createDataFrame([(i,) for i in talk], "conv_id long")
    turns = [(i, n, role, text, "x") for i, t in talk.items() for n, (role, text) in enumerate(t, 1)]
    turns = spark.createDataFrame(turns, "conv_id long, position long, role string, text string, key string")
    got = [tuple(-1 if v is None else v for v in r) for r in prefix_trie(ids, turns, task_nodes).collect()]
    assert sorted(got) == _expected(talk)


def test_no_conversations(spark):
    ids = spark.createDataFrame([], "conv_id long")
    assert prefix_trie(ids, spark.createDataFrame([], "conv_id long, position long, role string, text string")).count() == 0


def test_split_trees_adds_up_subtrees():
    rng = np.random.default_rng(2)
    parent = np.array([-1] + [int(rng.integers(max(0, i - 4), i)) for i in range(1, 400)] + [-1, 400, 401])
    values = rng.integers(0, 9, (len(parent), 2))
    size, sums = np.ones(len(parent), np.int64), values.copy()
    for i in range(len(parent) - 1, -1, -1):
        if parent[i] >= 0:
            size[parent[i]] += size[i]
            sums[parent[i]] += sums[i]
    assert (split_trees(parent, size, values) == sums).all()
