"""Documents drawn so that their mix of words resembles a target corpus.

Hashed word features of both corpora give every feature a gain: how much more
often the target uses it. A document weighs the mean gain of its features, and
noise with the right distribution turns the weights into a draw without
replacement: the highest scores are the sample. The score of the last document
drawn is found by counting around random pivots, so that only the documents
drawn are ever sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillguard.llm.words import PUNCTUATION, WordBatch, slices, window_fits
from tillguard.session import run_dir
from tillguard.sources.tables import read_table

#: Words in the longest feature, and the number of buckets that features fall into.
RUN = 1
BUCKETS = 10_000
#: Documents of fewer words are never drawn.
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
#: Keys compared with all others in one pass of the search for the last document drawn.
PIVOTS = 31

#: CRC-32 of one byte, as a step from one state to the next.
_STEP = np.array([zlib.crc32(bytes([k ^ 255])) for k in range(256)], np.uint32) ^ np.uint32(0xFF000000)
_VECTOR_BYTES = 64


def _feed(state: np.ndarray, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 states after one more span of bytes each."""
    state, length = state.copy(), end - begin
    live = np.arange(len(state))
    for k in range(_VECTOR_BYTES):
        live = live[length[live] > k]
        if not len(live):
            return state
        old = state[live]
        state[live] = _STEP[(old ^ data[begin[live] + k]) & 255] ^ (old >> 8)
    for k in live[length[live] > _VECTOR_BYTES].tolist():
        rest = data[begin[k] + _VECTOR_BYTES : end[k]].tobytes()
        state[k] = zlib.crc32(rest, int(state[k]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    return state


def _features(texts: pa.Array, run: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, and the text and bucket of every feature."""
    words = WordBatch(texts, PUNCTUATION, lower=True)
    owner = words.text_of_word()
    state = np.full(len(owner), 0xFFFFFFFF, np.uint32)
    owners, values = [], []
    for size in range(1, run + 1):
        state = state[: max(len(owner) - size + 1, 0)]
        if size > 1:
            state = _STEP[(state ^ np.uint32(32)) & 255] ^ (state >> 8)
        state = _feed(state, words.data, words.begin[size - 1 :], words.end[size - 1 :])
        fits = np.flatnonzero(window_fits(words.first, size))
        owners.append(owner[fits])
        values.append((state[fits] ^ np.uint32(0xFFFFFFFF)) % buckets)
    return np.diff(words.first), np.concatenate(owners), np.concatenate(values)


def feature_counts(texts: DataFrame, run: int = RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch):
                seen += np.bincount(_features(part.column("text"), run, buckets)[2], minlength=buckets)
        filled = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(seen[filled])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in rows.collect():  # one row per bucket at most
        counts[bucket] = n
    return counts


def feature_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, the logarithm of how much more often the target has it, in thousandths, rounded down."""
    buckets = len(source)
    all_source, all_target = float(source.sum() + buckets), float(target.sum() + buckets)
    return np.array([
        math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
        for s, t in zip(source.astype(float).tolist(), target.astype(float).tolist(), strict=True)], np.int64)


def _weigh(gains: np.ndarray, run: int):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                n_words, owner, bucket = _features(part.column("text"), run, len(gains))
                count = np.bincount(owner, minlength=part.num_rows)
                # Sums of whole numbers below 2**53 are exact in doubles.
                total = np.bincount(owner, gains[bucket].astype(float), part.num_rows).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n_words), pa.array(count), pa.array(total // np.maximum(count, 1))],
                    ["doc_id", "n_words", "n_features", "weight"])
    return weigh


def _noise(seed: int) -> Column:
    """Gumbel noise of a document in thousandths, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    part = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.ln(-F.ln(part)))


def kth_key(rows: DataFrame, k: int, pivots: int = PIVOTS) -> tuple[int, int]:
    """The ``k``-th smallest pair (``place``, ``doc_id``), from 1, of ``rows``, which has ``k`` rows or more.

    Each pass draws random pivots from the pairs still in question, counts
    exactly how many lie between, on and beyond them, and goes on with the gap
    that holds the ``k``-th.
    """
    key = F.struct("place", "doc_id")
    pair = lambda p: F.struct(F.lit(p[0]).cast("long").alias("place"), F.lit(p[1]).cast("long").alias("doc_id"))
    inside, before, turn = rows.select("place", "doc_id"), 0, 0
    while True:
        drawn = inside.orderBy(F.xxhash64("doc_id", "place", F.lit(turn))).limit(pivots).collect()
        marks = sorted({tuple(row) for row in drawn})
        known = F.array(*map(pair, marks))
        counts = {(below, on): n for below, on, n in inside.select(
            F.size(F.filter(known, lambda p: p < key)).alias("below"), F.exists(known, lambda p: p == key).alias("on"),
        ).groupBy("below", "on").count().collect()}
        for at in range(len(marks) + 1):
            between = counts.get((at, False), 0)
            if k <= before + between:
                break
            before += between + counts.get((at, True), 0)
            if k <= before:
                return marks[at]
        if at > 0:
            inside = inside.where((F.col("place") >= marks[at - 1][0]) & (key > pair(marks[at - 1])))
        if at < len(marks):
            inside = inside.where((F.col("place") <= marks[at][0]) & (key < pair(marks[at])))
        turn += 1


def _ranked(drawn: DataFrame, folder: str) -> DataFrame:
    """``rank`` from 1 in the order of ``place`` and ``doc_id``; no task sorts more than its range."""
    # The number of a row holds its range in the upper bits and its place there in the lower 33.
    order = ["place", "doc_id"]
    drawn.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "at", F.monotonically_increasing_id()).write.parquet(folder)
    drawn = drawn.sparkSession.read.parquet(folder).withColumn("range", F.shiftright("at", 33))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = drawn.groupBy("range").count().select(
        "range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))  # one row per task
    return drawn.join(F.broadcast(ranges), "range").withColumn(
        "rank", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1).drop("range", "before", "at")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             run: int = RUN, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Which documents to take so that they resemble ``target``.

    ``docs`` has ``doc_id`` (long) and ``text``, ``target`` has ``text``; other columns
    are ignored. Words are runs of letters, digits and non-ASCII characters, with
    A-Z in lower case; features are all runs of up to ``run`` words. Of the
    documents with ``least_words`` or more, ``percent`` in a hundred are drawn,
    rounded down.

    Returns for every row of ``docs``: ``doc_id``, ``n_words``, ``n_features``, ``weight``,
    ``score`` and ``rank``, which counts the documents drawn from 1 and is null for
    the others. Null and empty texts have no features and weight 0. Rows without
    an id count as text of the corpus, but have no score and are never drawn.
    Rows that repeat an id count one by one. Ties go to the smaller id.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "resampling")
    docs = docs.select("doc_id", "text")
    gains = feature_gains(feature_counts(docs, run, buckets), feature_counts(target, run, buckets))
    weighed = docs.mapInArrow(_weigh(gains, run), "doc_id long, n_words long, n_features long, weight long")
    weighed.withColumn("score", F.col("weight") + _noise(seed)).withColumn("place", -F.col("score")).write.parquet(
        f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")
    eligible = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    size = scored.where(eligible).count() * percent // 100
    columns = ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    unranked = F.lit(None).cast("long")
    if not size:
        return scored.withColumn("rank", unranked).select(columns)
    place, doc_id = kth_key(scored.where(eligible), size)
    within = eligible & ((F.col("place") < place) | ((F.col("place") == place) & (F.col("doc_id") <= doc_id)))
    # Equal keys, from rows that repeat an id, can be more than are left to draw.
    drawn = _ranked(scored.where(within), f"{folder}/drawn").withColumn("rank", F.when(F.col("rank") <= size, F.col("rank")))
    return drawn.select(columns).union(scored.where(~within).withColumn("rank", unranked).select(columns))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``documents`` weighed and drawn by their likeness to ``benchmark``."""
    return resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")).drop("n_words")
