"""Drawing documents by likeness to a target, against a plain version on invented rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillguard.llm.resampling import kth_key, resample

BUCKETS = 50
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text, run):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    runs = [" ".join(words[k : k + n]) for n in range(1, run + 1) for k in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % BUCKETS for r in runs]


def _plain(docs, target, percent, least, run, seed):
    s = Counter(b for _, text in docs for b in _features(text, run)[1])
    t = Counter(b for text in target for b in _features(text, run)[1])
    total_s, total_t = sum(s.values()) + BUCKETS, sum(t.values()) + BUCKETS
    gain = [math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in range(BUCKETS)]
    rows, keys = [], []
    for doc_id, text in docs:
        n_words, features = _features(text, run)
        weight = sum(gain[b] for b in features) // len(features) if features else 0
        score = None
        if doc_id is not None:
            h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
            if n_words >= least:
                keys.append((-score, doc_id))
        rows.append((doc_id, n_words, len(features), weight, score))
    ranks = {key: place for place, key in enumerate(sorted(keys)[: len(keys) * percent // 100], start=1)}
    return Counter((*r, ranks.get((-r[4], r[0])) if r[4] is not None and r[1] >= least else None) for r in rows)


@pytest.mark.parametrize(("run", "percent"), [(1, 10), (3, 45), (1, 100)])
def test_resampling_equals_a_plain_version(spark, run, percent):
    random = np.random.default_rng(run)
    docs = [(k, " ".join(f"Wort{x}é" for x in random.integers(0, 40, random.integers(0, 40)))) for k in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "A" * 500 + " b" * 30), (None, "word " * 30), (-5, "x, y; " * 4000)]
    target = ["wort1é Wort2é", None, "", "wort3é " * 50]
    given = spark.createDataFrame([(i, t, 1, "clash") for i, t in docs], "doc_id long, text string, rank int, score string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample(given, wanted, percent=percent, least_words=10, run=run, buckets=BUCKETS, seed=7)
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == _plain(docs, target, percent, 10, run, 7)


def test_repeated_ids_never_draw_too_many(spark):
    docs = spark.createDataFrame([(1, "a b c")] * 9 + [(2, "a b")], "doc_id long, text string")
    got = resample(docs, docs.limit(0), percent=50, least_words=1, buckets=BUCKETS)
    assert got.count() == 10
    assert sorted(r.rank for r in got.collect() if r.rank) == [1, 2, 3, 4, 5]
    assert resample(docs.limit(0), docs, buckets=BUCKETS).count() == 0


def test_the_kth_key_is_found_among_ties(spark):
    rows = spark.range(5000).select((F.col("id") % 7).alias("place"), (F.col("id") % 400).alias("doc_id"))
    keys = sorted((r.place, r.doc_id) for r in rows.collect())
    for k in (1, 2, 2500, 4999, 5000):
        assert kth_key(rows, k, pivots=3) == keys[k - 1]
