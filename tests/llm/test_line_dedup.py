"""Removal of repeated lines, against a plain version on invented rows."""

import numpy as np
from pyspark.sql import functions as F

from tillguard.llm.line_dedup import build_index, look_up, remove_repeated_lines
from tillguard.llm.words import U64

SPACE = " \t\n\x0b\x0c\r"


def _key(line):
    line = line.strip(SPACE)
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line)


def _plain(docs):
    first = {}
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            first[_key(line)] = min(doc_id, first.get(_key(line), doc_id))
    want = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(_key(line)) < 10 or first[_key(line)] == doc_id]
        want[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return want


def test_repeated_lines_are_removed(spark):
    random = np.random.default_rng(5)
    known = [f"{'Line' if x % 2 else ' line'} number {x // 2}é{' ' * (x % 3)}\r" for x in range(300)]
    docs = [(k, "\n".join(random.choice(known, random.integers(0, 30)))) for k in range(200, 0, -1)]
    odd = [None, "", "\n", "\n\n a b \n", "Shared line here\nshared LINE here ", "ééééééééé\néééééééééé", "éééééééééé \nééééééééé",
           "\x0bShared line here", "shared line here\n\n", "long " * 20000 + "\nShared line here\n" * 300, " Shared line here"]
    docs += list(enumerate(odd, start=1000))
    given = spark.createDataFrame([(i, t, "clash", 3) for i, t in docs], "doc_id long, text string, kept string, key int")
    nameless = given.where("doc_id = 1004").withColumn("doc_id", F.lit(None).cast("long"))
    for shard_lines in (1 << 18, 7):
        got = remove_repeated_lines(given.union(given.where("doc_id = 3")).union(nameless), shard_lines=shard_lines).collect()
        assert len(got) == len(docs) + 2
        assert {r.doc_id: tuple(r)[1:] for r in got if r.doc_id is not None} == _plain(docs)
        assert [r.n_dropped for r in got if r.doc_id is None] == [0]
    assert remove_repeated_lines(given.limit(0)).count() == 0


def test_the_hash_function_is_minimal_and_perfect():
    random = np.random.default_rng(1)
    key, mark = random.integers(0, 1 << 62, 50_000).astype(U64), random.integers(0, 1 << 32, 50_000).astype(U64)
    key[1::2] = key[::2]  # pairs that differ in the second hash only
    sizes, bits, number = build_index(key, mark)
    assert sorted(number.tolist()) == list(range(len(key)))
    assert (look_up(key, mark, sizes, bits) == number).all()
    assert len(bits) * 8 < 4 * len(key)
