"""Removal of passages that repeat anywhere earlier in a corpus.

A passage is a window of consecutive words. Hashing and shuffling the window
at every word of the corpus would move more data than the corpus holds, so
short anchors are hashed first, and only at positions whose remainder by a
period lies in a difference cover. For any two positions a cover has a shift of
less than the period that brings both onto it, so two equal windows always
share an anchor at the same place inside them. Only windows around anchors that
occur more than once are then hashed whole and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillguard.llm.words import SPACES, U64, WordBatch, mix, slices, window_fits, window_hashes
from tillguard.sources.tables import read_table

#: Words in a passage.
WINDOW = 20
#: Every remainder by 13 is the difference of two members of {0, 1, 3, 9}.
PERIOD = 13
COVER = (0, 1, 3, 9)


def _anchor_length(window: int) -> int:
    """The longest anchor that still fits into a window after the largest shift."""
    if window < PERIOD:
        raise ValueError(f"a window takes {PERIOD} words or more")
    return window - PERIOD + 1


def _anchors(batch: pa.RecordBatch, length: int) -> tuple[WordBatch, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a batch, their hashes, and the positions and hashes of its anchors."""
    words = WordBatch(batch.column("text"), SPACES)
    hashes = words.hashes()
    place = np.arange(len(hashes)) - np.repeat(words.first[:-1], np.diff(words.first))
    on_cover = np.isin(np.arange(PERIOD), COVER)[place % PERIOD]
    at = np.flatnonzero(on_cover[: max(len(hashes) - length + 1, 0)] & window_fits(words.first, length))
    return words, hashes, at, window_hashes(hashes, length)[at]


def _runs(owner: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row and length of each run of consecutive starts of one owner; rows are sorted."""
    opens = np.ones(len(start), dtype=bool)
    opens[1:] = (owner[1:] != owner[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(opens)
    return first, np.diff(np.append(first, len(start)))


def _emit_anchors(length: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, owners = [np.empty(0, U64)], [np.empty(0, np.int64)]
            for part in slices(batch):
                words, _, at, value = _anchors(part, length)
                anchors.append(value)
                owners.append(part.column("doc_id").to_numpy()[words.text_of_word()[at]])
            anchor, owner = np.concatenate(anchors), np.concatenate(owners)
            order = np.lexsort((owner, anchor))
            anchor, owner = anchor[order], owner[order]
            opens = np.ones(len(anchor), dtype=bool)
            opens[1:] = anchor[1:] != anchor[:-1]
            group = np.cumsum(opens) - 1
            seen = np.bincount(group)[group] if len(group) else group
            new = opens.copy()
            new[1:] |= owner[1:] != owner[:-1]
            # One row asks about an anchor for the whole batch. The batch knows
            # the answer for its other rows, which a salt spreads out.
            salt = np.where(opens, 0, owner % 1021 + 1)
            # Rows in document order shuffle in fewer bytes.
            rows = np.flatnonzero(new)
            rows = rows[np.argsort(owner[rows], kind="stable")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[rows].view(np.int64)), pa.array(salt[rows].astype(np.int32)),
                 pa.array(np.minimum(seen[rows], 2).astype(np.int32)), pa.array(owner[rows])],
                ["anchor", "salt", "seen", "doc_id"])
    return emit


def _emit_windows(window: int):
    length = _anchor_length(window)

    def candidates(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, hashes, at, value = _anchors(part, length)
        owner = words.text_of_word()
        shared = part.column("anchors")
        tag = np.repeat(np.arange(part.num_rows), np.diff(shared.offsets.to_numpy())).astype(U64)
        known = mix(shared.flatten().to_numpy().view(U64) ^ mix(tag))
        hits = at[np.isin(mix(value ^ mix(owner[at].astype(U64))), known)]
        near = np.zeros(len(hashes) + 1, dtype=np.int64)
        np.add.at(near, np.maximum(hits - (window - length), words.first[owner[hits]]), 1)
        np.add.at(near, hits + 1, -1)
        starts = np.flatnonzero((np.cumsum(near)[: max(len(hashes) - window + 1, 0)] > 0)
                                & window_fits(words.first, window))
        return (window_hashes(hashes, window)[starts], part.column("doc_id").to_numpy()[owner[starts]],
                (starts - words.first[owner[starts]]).astype(np.int64))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value, owner, start = map(np.concatenate, zip(*map(candidates, slices(batch)), strict=True))
            order = np.lexsort((start, owner, value))
            value, owner, start = value[order], owner[order], start[order]
            opens = np.ones(len(value), dtype=bool)
            opens[1:] = value[1:] != value[:-1]
            first = np.flatnonzero(opens)[np.cumsum(opens) - 1]
            # Rows that the batch itself shows to be later copies need no comparison and go as runs.
            later = (owner != owner[first]) | (start != start[first])
            copies = np.flatnonzero(later)
            copies = copies[np.lexsort((start[copies], owner[copies]))]
            run, size = _runs(owner[copies], start[copies])
            run = copies[run]
            asks = np.flatnonzero(opens)
            asks = asks[np.lexsort((start[asks], owner[asks]))]
            rows = np.concatenate([asks, run])
            # Runs get a key of their own, so that no task holds a frequent passage.
            value[run] = mix(value[run] ^ mix(owner[run].view(U64) ^ mix(start[run].view(U64))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(start[rows]), pa.array(value[rows].view(np.int64)), pa.array(owner[rows]),
                 pa.array(np.concatenate([np.zeros(len(asks), np.int64), size]))],
                ["start", "passage", "doc_id", "known"])
    return emit


def _identified(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text").where("doc_id is not null")


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where windows start that also start earlier in the corpus.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Earlier
    means in a document with a smaller id, or before in the same document.
    Returns ``doc_id`` and ``passages``: an array of (``start``, ``starts``),
    ``starts`` windows in a row from word ``start`` on. Documents without any
    are left out. Windows are compared by 64-bit hashes.
    """
    docs = _identified(docs)
    asked = docs.where("text is not null").mapInArrow(
        _emit_anchors(_anchor_length(window)), "anchor long, salt int, seen int, doc_id long")
    shared = (
        asked.withColumn("seen", F.sum("seen").over(Window.partitionBy("anchor", "salt")))
        .where("seen > 1").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    )
    windows = docs.join(shared, "doc_id").mapInArrow(
        _emit_windows(window), "start long, passage long, doc_id long, known long")
    earliest_first = Window.partitionBy("passage").orderBy("doc_id", "start")
    # One number per run shuffles in half the bytes of a pair.
    run = F.shiftleft("start", 32) + F.greatest("known", F.lit(1))
    runs = (
        windows.withColumn("place", F.rank().over(earliest_first)).where("known > 0 or place > 1")
        .groupBy("doc_id").agg(F.collect_list(run).alias("runs"))
    )
    passage = lambda r: F.struct(F.shiftright(r, 32).alias("start"), r.bitwiseAND(0xFFFFFFFF).alias("starts"))
    return runs.select("doc_id", F.transform("runs", passage).alias("passages"))


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = WordBatch(part.column("text"), SPACES)
                passages = part.column("passages")
                sizes = np.diff(passages.offsets.to_numpy())
                runs = passages.flatten()
                begin = runs.field("start").to_numpy() + np.repeat(words.first[:-1], sizes)
                drop = np.zeros(len(words.begin) + 1, dtype=np.int64)
                np.add.at(drop, begin, 1)
                np.add.at(drop, begin + runs.field("starts").to_numpy() + window - 1, -1)
                keep = np.cumsum(drop)[:-1] == 0
                data = words.data.tobytes()
                kept = []
                for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                    own = np.flatnonzero(keep[first:last]) + first
                    kept.append(b" ".join(map(data.__getitem__, map(slice, words.begin[own].tolist(), words.end[own].tolist()))))
                counts = np.diff(words.first)
                left = np.diff(np.append(0, np.cumsum(keep))[words.first])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts), pa.array(counts - left),
                     pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"])
    return cut


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document without the words of passages that the corpus has earlier.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the remaining
    words, joined by one space). Words are runs of characters other than ASCII
    white space, taken unchanged. A null or empty text has no words; texts
    shorter than a window lose none. A row without an id is kept whole and is
    no one's earlier copy. Rows that repeat an id must repeat its text; they
    count as one document and get the same result.
    """
    nothing = F.array().cast("array<struct<start:long,starts:long>>")
    unidentified = docs.where("doc_id is null").select(F.lit(None).cast("long").alias("doc_id"), "text", nothing)
    # The left side equals the one joined inside repeated_passages, so Spark shuffles the texts once for both.
    return (
        _identified(docs).join(repeated_passages(docs, window), "doc_id", "left")
        .withColumn("passages", F.coalesce("passages", nothing)).union(unidentified)
        .mapInArrow(_cut(window), "doc_id long, n_words long, n_removed long, kept string")
    )


def deduplicated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``documents`` without repeated passages of 20 words: counts and a digest of what is kept."""
    kept = remove_repeats(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
