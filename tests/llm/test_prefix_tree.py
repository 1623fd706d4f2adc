"""The tree of shared beginnings, against a plain version on invented turns."""

import hashlib
import tempfile
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tillguard.llm.prefix_tree import prefix_tree, subtree_totals

TURNS = "conv_id long, turn long, role string, text string"


def plain_tree(conversations):
    """Nodes of ``conversations``: id to the list of (role, text)."""
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        turns = conversations[conv_id]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
    ends = lambda node, ids: ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
    return sorted((
        ids[0], len(node), members[node[:-1]][0] if node else -1, len(ids), children[node], leaves[node], saved[node],
        hashlib.sha256(ends(node, ids).encode()).hexdigest()) for node, ids in members.items())


def rows_of(tree):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in tree.collect())


def test_the_tree_equals_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr("tillguard.llm.prefix_tree.STRETCH", 16)
    random = np.random.default_rng(3)
    told = {}
    for k in range(120):
        like = told.get(int(random.integers(0, k)), []) if k else []
        told[k] = like[: random.integers(0, 8)] + [("user", f"é{x}") for x in random.integers(0, 3, random.integers(0, 5))]
    told[5000] = [("user", "long")] * 120
    told[5001] = [("user", "long")] * 70 + [("user", "other")]
    told |= {k: told[5] for k in range(6000, 6200, 2)}
    rows = [(c, n, role, text, "clash") for c, turns in told.items() for n, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in told], "conv_id long")
    given = spark.createDataFrame(rows, TURNS + ", node string").orderBy(F.rand(1))
    assert rows_of(prefix_tree(given, ids)) == plain_tree(told)


def test_odd_turns(spark):
    rows = [(1, 2, "b", "y"), (1, None, None, None), (1, 2, "a", None), (2, None, "", ""), (None, 1, "a", "x")]
    want = {1: [("", ""), ("a", ""), ("b", "y")], 2: [("", "")]}
    given = spark.createDataFrame(rows, TURNS)
    assert rows_of(prefix_tree(given)) == plain_tree(want)
    assert prefix_tree(given.limit(0)).count() == 0


def test_totals_of_a_chain_with_twigs(spark):
    """Depths need not be consecutive; a chain takes rounds in line with the digits of its depth."""
    rows = [(k, k - 1 if k else None, 3 * k, 1) for k in range(700)] + [(1000 + k, k, 3 * k + 1, 1) for k in range(0, 700, 50)]
    children = Counter(parent for _, parent, _, _ in rows)
    tree = spark.createDataFrame([(*r, children[r[0]]) for r in rows], "node long, parent long, depth long, n long, n_children long")
    folder = tempfile.mkdtemp()
    got = {r.node: r.n for r in subtree_totals(tree, ["n"], folder + "/rounds").collect()}
    assert got == {k: 700 - k + len(range(-(-k // 50) * 50, 700, 50)) for k in range(700)} | {
        1000 + k: 1 for k in range(0, 700, 50)}
