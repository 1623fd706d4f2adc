"""Long and repetitive texts, made up for the test, take time in line with their length."""

import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillguard.llm import personal_data
from tillguard.llm.chat_format import as_replies, format_conversations, read_turns
from tillguard.llm.decontamination import find_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_addresses_on_every_line(spark):
    lines = [f"é {k} from 10.{k % 256}.{k // 256 % 256}.7 to x{k}@example.org" for k in range(100_000)]
    text = "\n".join(lines)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = time.time()
    found = personal_data.find_personal_data(docs, keep=["doc_id", "text"])
    row = found.select("spans", personal_data.masked(F.col("row.text"), F.col("spans")).alias("clean")).first()
    assert time.time() - start < 60
    spans = [s for s in row.spans if s.kind < 4]
    assert len(spans) == 200_000 and all(text[s.start : s.end] == s.value for s in spans)
    assert row.clean == "\n".join(f"é {k} from [IP] to [EMAIL]" for k in range(100_000))


def test_overlapping_spans_are_replaced_across_groups(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "GROUP", 3)
    monkeypatch.setattr(personal_data, "WIDE", 7)
    text, random = "".join(chr(97 + k % 26) for k in range(200)), np.random.default_rng(4)
    rows = []
    for _ in range(30):
        starts = sorted(random.integers(0, 199, random.integers(0, 20)).tolist())
        rows.append((text, [(s, 0, min(s + int(random.integers(1, 40)), 200), "") for s in starts]))
    spans = spark.createDataFrame(rows, f"text string, spans array<{personal_data._SPAN}>")
    for r in spans.select("text", "spans", personal_data.masked(F.col("text"), F.col("spans")).alias("masked"),
                          personal_data._blanked(F.col("text"), F.col("spans")).alias("blank")).collect():
        at, masked, blank = 0, "", list(r.text)
        for s in r.spans:
            if s.start >= at:
                masked += r.text[at : s.start] + "[EMAIL]"
            at = max(at, s.end)
            blank[s.start : s.end] = " " * (s.end - s.start)
        assert (r.masked, r.blank) == (masked + r.text[at:], "".join(blank))


def _plain_leaks(docs, items, window):
    words = lambda t: WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    held = {}
    for item_id, text in items:
        own = words(text)
        span = min(window, len(own))
        for k in range(len(own) - span + 1 if own else 0):
            held.setdefault(tuple(own[k : k + span]), set()).add(item_id)
    want = {}
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for span in {len(w) for w in held}:
            for k in range(len(own) - span + 1):
                if ids := held.get(tuple(own[k : k + span])):
                    hit.update(range(k, k + span))
                    found |= ids
        want[doc_id] = (len(own), len(hit), sorted(found))
    return want


@pytest.mark.parametrize("pass_bytes", [1 << 20, 300])
def test_leaks_equal_a_plain_version(spark, pass_bytes):
    random = np.random.default_rng(8)
    text = lambda n: " ".join(f"W{x}é" for x in random.integers(0, 3, n))
    items = [(f"i{k}", text(int(random.integers(0, 14)))) for k in range(30)] + [("same", "a " * 12), ("same2", "a " * 30), ("none", None)]
    docs = [(k, text(int(random.integers(0, 60)))) for k in range(60)] + [(100, "A a, " * 40), (101, None), (102, "")]
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                     spark.createDataFrame(items, "item_id string, text string"), window=6, pass_bytes=pass_bytes).collect()
    assert {r.row.doc_id: (r.n_words, sum(s.end - s.begin for s in r.spans), sorted(r["items"])) for r in got} == _plain_leaks(
        docs, items, 6)


def test_one_word_repeated_in_item_and_document(spark):
    docs = spark.createDataFrame([(1, "so " * 100_000)], "doc_id long, text string")
    start = time.time()
    row = find_leaks(docs, docs.select(F.lit("x").alias("item_id"), "text")).first()
    assert [tuple(s) for s in row.spans] == [(0, 100_000)] and row["items"] == ["x"]
    assert time.time() - start < 30


def test_a_role_of_any_length(spark):
    role = "r\\\n|" * 25_000
    turns = spark.createDataFrame([(1, 1, role, "hello")], "conv_id long, turn long, role string, text string")
    said = format_conversations(as_replies(turns)).select(read_turns(F.col("text")).alias("said")).first().said
    assert [tuple(t) for t in said] == [(role, "hello")]
