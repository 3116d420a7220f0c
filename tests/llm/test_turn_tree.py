"""The prefix tree of conversations against a plain version; all turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from litgraph.llm import turn_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, n_convs string"


def plain(rows, more=()):
    turns = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(turns[c])) for c in sorted(turns)}
    passing, children = defaultdict(list), defaultdict(set)
    for conv, path in whole.items():
        for depth in range(len(path) + 1):
            passing[path[:depth]].append(conv)
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in passing.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children.get(node)
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((convs[0], len(node), passing[node[:-1]][0] if node else -1, len(convs),
                   len(children.get(node, ())), leaves[node], saved[node], hashlib.sha256(",".join(
                       str(c) for c in convs if whole[c] == node).encode()).hexdigest())
                  for node, convs in passing.items())


def tree(spark, rows, more=None):
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    ids = more and spark.createDataFrame([(c,) for c in more], "conv_id long")
    found = turn_tree.prefix_tree(turns, ids)
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in found.collect())


@pytest.fixture(scope="module")
def rows():
    """Many conversations with a common first turn, some equal ones and some very long ones."""
    draw = random.Random(8)
    out = [(c, t, "user" if t % 2 == 0 else "assistant", draw.choice(["yes", "né", ""]) if t else "hi")
           for c in range(80) for t in range(draw.randint(1, 5))]
    long = [("user", f"line {i}") for i in range(70)]
    for conv, cut in ((200, 70), (201, 70), (202, 41), (203, 33), (70_000, 33)):
        out += [(conv, i, *turn) for i, turn in enumerate(long[:cut])]
        out.append((conv, 99, "user", f"end {conv % 2}"))
    return out + [(300, None, None, None), (300, None, "user", "x"), (300, 1, "user", None),
                  (None, 1, "user", "lost"), out[0]]


@pytest.mark.parametrize("band", [2, 3, 16])
def test_every_node_has_the_totals_of_its_subtree(spark, rows, band, monkeypatch):
    monkeypatch.setattr(turn_tree, "BAND", band)
    assert tree(spark, rows, [5, 900]) == plain(rows, [5, 900])


def test_conversations_without_turns_and_no_conversations(spark):
    empty = hashlib.sha256(b"3,12").hexdigest()
    assert tree(spark, [], [12, 3]) == [(3, 0, -1, 2, 0, 1, 0, empty)]
    assert tree(spark, []) == []
