"""Detection of benchmark passages in training documents by winnowing.

Of every few neighbouring k-grams of a text, winnowing keeps the one with the
smallest hash. Equal spans keep equal k-grams, so a document and a benchmark
item that share a span of ``WINDOW`` words always share a fingerprint; each
shared fingerprint is then extended to the whole windows around it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillguard.llm.words import PUNCTUATION, U64, WordBatch, slices, window_fits, window_hashes
from tillguard.session import run_dir
from tillguard.sources.tables import read_table

#: Words that a document and an item must share in a row.
WINDOW = 10
#: Words of a fingerprint.
GRAM = 5
#: Benchmark text, in bytes, that one pass over the documents looks for.
PASS_BYTES = 16 << 20


def fingerprints(hashes: np.ndarray, first: np.ndarray, span: int, gram: int) -> np.ndarray:
    """Positions of the k-grams kept: the smallest hash in each run that a span of words holds."""
    grams = window_hashes(hashes, gram)
    width = span - gram + 1
    if len(grams) < width:
        return np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(grams, width)
    least = windows[:, 0].copy()
    for k in range(1, width):
        np.minimum(least, windows[:, k], out=least)
    fits = window_fits(first, span)
    kept = np.zeros(len(grams), dtype=bool)
    for k in range(width):
        kept[k : k + len(least)] |= fits & (grams[k : k + len(least)] == least)
    return np.flatnonzero(kept)


@dataclass
class SpanIndex:
    """Fingerprints and windows of the items whose windows have ``span`` words, each once.

    ``items[first[k] : first[k + 1]]`` are the items that hold window ``k``.
    """

    span: int
    gram: int
    keys: np.ndarray
    windows: np.ndarray
    first: np.ndarray
    items: np.ndarray

    @staticmethod
    def build(words: WordBatch, hashes: np.ndarray, chosen: np.ndarray, span: int) -> SpanIndex:
        """``chosen``: per text, whether its windows have ``span`` words."""
        gram = min(GRAM, span)
        owner = words.text_of_word()
        at = fingerprints(hashes, words.first, span, gram)
        starts = np.flatnonzero(window_fits(words.first, span))
        starts = starts[chosen[owner[starts]]]
        held = np.stack([window_hashes(hashes, span)[starts], owner[starts].astype(U64)])
        held = np.unique(held, axis=1)
        windows, first = np.unique(held[0], return_index=True)
        return SpanIndex(span, gram, np.unique(window_hashes(hashes, gram)[at[chosen[owner[at]]]]), windows,
                         np.append(first, held.shape[1]), held[1].astype(np.int64))

    def find(self, words: WordBatch, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the windows in the texts that occur in an item, and each text with the number of each such item."""
        at = fingerprints(hashes, words.first, self.span, self.gram)
        at = at[np.isin(window_hashes(hashes, self.gram)[at], self.keys)]
        # Every window with a shared fingerprint in it is compared whole.
        fits = window_fits(words.first, self.span)
        near = np.zeros(len(fits) + 1, np.int64)
        np.add.at(near, np.clip(at - (self.span - self.gram), 0, len(fits)), 1)
        np.add.at(near, np.clip(at + 1, 0, len(fits)), -1)
        starts = np.flatnonzero(fits & (np.cumsum(near)[:-1] > 0))
        if not len(starts) or not len(self.windows):
            return np.empty(0, np.int64), np.empty((0, 2), np.int64)
        own = window_hashes(hashes, self.span)[starts]
        place = np.minimum(np.searchsorted(self.windows, own), len(self.windows) - 1)
        same = self.windows[place] == own
        starts, place = starts[same], place[same]
        text, place = np.unique(np.stack([words.text_of_word()[starts], place]), axis=1)
        count = self.first[place + 1] - self.first[place]
        offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        items = self.items[np.repeat(self.first[place], count) + offset]
        return starts, np.unique(np.stack([np.repeat(text, count), items], axis=1), axis=0)


def index_items(texts: list[str | None], window: int) -> list[SpanIndex]:
    """Indexes of benchmark texts: one for whole windows, and one per length of shorter items."""
    words = WordBatch(pa.array(texts, pa.string()), PUNCTUATION, lower=True)
    hashes = words.hashes()
    spans = np.minimum(np.diff(words.first), window)
    return [SpanIndex.build(words, hashes, spans == span, int(span)) for span in np.unique(spans[spans > 0])]


def _match(shared, names: tuple[str, str, str]):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes, ids = shared.value
        indexes = [SpanIndex(**fields) for fields in indexes]
        ids = np.array(ids, dtype=object)
        for batch in batches:
            for part in slices(batch):
                words = WordBatch(part.column("text"), PUNCTUATION, lower=True)
                hashes = words.hashes()
                owner = words.text_of_word()
                cover = np.zeros(len(hashes) + 1, dtype=np.int64)
                pairs = [np.empty((0, 2), np.int64)]
                for index in indexes:
                    starts, held = index.find(words, hashes)
                    pairs.append(held)
                    np.add.at(cover, starts, 1)
                    np.add.at(cover, starts + index.span, -1)
                hit = np.flatnonzero(np.cumsum(cover)[:-1] > 0)
                opens = np.ones(len(hit), dtype=bool)
                opens[1:] = (hit[1:] != hit[:-1] + 1) | (owner[hit[1:]] != owner[hit[:-1]])
                begin = hit[opens]
                size = np.diff(np.append(np.flatnonzero(opens), len(hit)))
                place = begin - words.first[owner[begin]]
                found = np.unique(np.concatenate(pairs), axis=0)
                texts = np.arange(part.num_rows + 1)
                spans = pa.ListArray.from_arrays(
                    np.searchsorted(owner[begin], texts).astype(np.int32),
                    pa.StructArray.from_arrays([pa.array(place), pa.array(place + size)], ["begin", "end"]))
                items = pa.ListArray.from_arrays(
                    np.searchsorted(found[:, 0], texts).astype(np.int32), pa.array(ids[found[:, 1]], pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(np.diff(words.first)), spans, items], [*part.schema.names, *names])
    return match


def _portions(benchmark: DataFrame, pass_bytes: int) -> Iterator[tuple[list[tuple[str | None, str]], bool]]:
    """The different items in lists of about ``pass_bytes`` of text, each with whether more follow; at least one list."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text <> ''").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // pass_bytes) or 1
    for k in range(count):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k)
        yield [(r.item_id, r.text) for r in part.collect()], k + 1 < count


def _union(spans: Column) -> Column:
    """Spans in order, with those that meet or overlap made one."""
    empty = F.array().cast("array<struct<begin:long,end:long>>")

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["begin"].alias("begin"), F.greatest(last["end"], span["end"]).alias("end"))
        joined = F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["begin"]), joined).otherwise(
            F.concat(done, F.array(span)))

    return F.aggregate(F.sort_array(spans), empty, add)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, keep: Sequence[str] = ("doc_id",), window: int = WINDOW,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """The benchmark items that each document holds, and the words they cover.

    ``docs`` needs ``text``; its columns in ``keep`` are returned inside the
    struct ``row``, so they cannot clash. ``benchmark`` has ``item_id`` and
    ``text``. A window is ``window`` words of an item in a row; an item with fewer
    words is one window. Words are runs of ASCII letters and digits and of
    non-ASCII characters, with A-Z lower-cased.

    Returns one row per document: ``row``, ``n_words``, ``spans`` (word positions
    covered, end exclusive, in order) and ``items`` (ids, as text, of the items
    with an occurring window, each once; an item without an id covers words but
    is not listed). Null and empty texts have no words, and such items no
    windows; without any item nothing is found.

    The benchmark is sent to the tasks in portions of about ``pass_bytes`` of text,
    so one of any size takes bounded memory; each further portion is one
    more pass over the documents, which are written in between, and none needs a shuffle.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.struct(*keep).alias("row"), "text")
    spans, items = [], []
    folder = run_dir(docs.sparkSession, "leaks")
    for k, (part, more) in enumerate(_portions(benchmark, pass_bytes)):
        indexes = index_items([text for _, text in part], window)
        shared = context.broadcast(([vars(index) for index in indexes], [item for item, _ in part]))
        names = (f"words_{k}", f"spans_{k}", f"items_{k}")
        added = StructType.fromDDL(
            "{} long, {} array<struct<begin:long,end:long>>, {} array<string>".format(*names))
        rows = rows.mapInArrow(_match(shared, names), StructType([*rows.schema, *added]))
        if more:  # a task holds one portion at a time
            rows.write.parquet(f"{folder}/{k}")
            rows = docs.sparkSession.read.parquet(f"{folder}/{k}")
        spans.append(names[1])
        items.append(names[2])
    return rows.select(
        "row", F.col("words_0").alias("n_words"),
        F.col(spans[0]).alias("spans") if len(spans) == 1 else _union(F.concat(*spans)).alias("spans"),
        F.array_compact(F.array_distinct(F.concat(*items))).alias("items"),
    )


def contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each of the ``documents`` consists of passages of the ``benchmark``, and of which items."""
    leaks = find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return leaks.select(
        "row.doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
