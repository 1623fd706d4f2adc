"""Removal of lines that an earlier document of a corpus has.

Only lines that stand in several documents matter, so these are indexed: cut
into shards by their hash, each shard gets a minimal perfect hash function, a
few bits a line, that numbers its lines without gaps. Fingerprint, count and
first document stand in plain arrays under that number. The lines of the
documents, as hashes, look themselves up in the arrays of their shard. A line
found in a third of all documents is no burden: its shard's arrays are handed
to as many tasks as have lines to look up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.llm.words import SPACES, U64, mix, slices, span_hashes
from tillguard.session import run_dir
from tillguard.sources.tables import read_table

#: Characters of the shortest line that counts as repeated.
LEAST_CHARS = 10
#: Lines in the index of one shard, and lines that look themselves up in one task's copy of it.
SHARD_LINES = 1 << 18
#: Bits for each line left at a level of the perfect hash function.
SPREAD = 2
_SECOND_BASE = 0xC2B2AE3D27D4EB4F


class LineBatch:
    """The lines of a batch of texts, and the key of each: stripped, with A-Z in lower case.

    ``begin`` and ``end`` are byte positions in ``data``; ``first[k]`` is the number of
    the first line of text ``k``. A null text is one empty line.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        size = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1])
        self.data = np.frombuffer(b"\n".join([*texts.to_pylist(), b""]), np.uint8)
        self.end = np.flatnonzero(self.data == 10)
        self.begin = np.append(0, self.end + 1)[:-1]
        self.first = np.searchsorted(self.begin, np.append(0, np.cumsum(size + 1)))

    def text_of_line(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def keys(self, least_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The lines whose key has ``least_chars`` characters or more, and two hashes of each key."""
        blank = np.zeros(256, bool)
        blank[list(SPACES)] = True
        solid = np.append(np.flatnonzero(~blank[self.data]), len(self.data))
        begin = np.minimum(solid[np.searchsorted(solid, self.begin)], self.end)
        end = np.maximum(solid[np.searchsorted(solid, self.end) - 1] + 1, begin)
        chars = np.append(0, np.cumsum((self.data & 0xC0) != 0x80))
        long = np.flatnonzero(chars[end] - chars[begin] >= least_chars)
        fold = np.arange(256, dtype=np.uint8)
        fold[65:91] += 32
        data = fold[self.data]
        return (long, span_hashes(data, begin[long], end[long]),
                span_hashes(data, begin[long], end[long], _SECOND_BASE) >> U64(32))


def _slots(key: np.ndarray, mark: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(key ^ mix(mark + U64(level << 32))) % U64(size)).astype(np.int64)


def build_index(key: np.ndarray, mark: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """A minimal perfect hash function over distinct pairs of ``key`` and ``mark``.

    At each level the pairs left fall into slots; those alone in their slot are
    done and set its bit. A pair's number is the count of bits set before its
    own. Returns the slots of each level, the bits of all, and the number of each pair.
    """
    left, sizes, levels = np.arange(len(key)), [], []
    place = np.zeros(len(key), np.int64)
    while len(left):
        size = SPREAD * len(left) + 1
        slot = _slots(key[left], mark[left], len(sizes), size)
        alone = np.bincount(slot, minlength=size) == 1
        done = alone[slot]
        place[left[done]] = slot[done] + sum(sizes)
        levels.append(alone)
        sizes.append(size)
        left = left[~done]
    bits = np.concatenate([*levels, np.zeros(0, bool)])
    return sizes, np.packbits(bits), np.cumsum(bits)[place] - 1 if len(key) else place


def look_up(key: np.ndarray, mark: np.ndarray, sizes: list[int], packed: np.ndarray) -> np.ndarray:
    """The number of each pair; pairs that are not in the index get -1 or the number of another one."""
    bits = np.unpackbits(packed).astype(bool)
    number = np.cumsum(bits) - 1
    found, left, base = np.full(len(key), -1, np.int64), np.arange(len(key)), 0
    for level, size in enumerate(sizes):
        place = _slots(key[left], mark[left], level, size) + base
        hit = bits[place]
        found[left[hit]] = number[place[hit]]
        left = left[~hit]
        base += size
    return found


def _emit_lines(least_chars: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                lines = LineBatch(part.column("text"))
                long, key, mark = lines.keys(least_chars)
                rows = np.stack([lines.text_of_line()[long].astype(U64), key, mark])
                order = np.lexsort(rows[::-1])
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(rows[:, order]) != 0).any(axis=0)
                text, key, mark = rows[:, order[new]]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(text.astype(np.int64))), pa.array(key.view(np.int64)),
                     pa.array(mark.astype(np.int64))], ["doc_id", "key", "mark"])
    return emit


def _index_shard(rows: pa.Table) -> pa.Table:
    key, mark = (rows.column(name).to_numpy().view(U64) for name in ("key", "mark"))
    sizes, bits, number = build_index(key, mark)
    order = np.argsort(number)
    array = lambda name, kind: rows.column(name).to_numpy()[order].astype(kind).tobytes()
    return pa.table({
        "shard": rows.column("shard")[:1], "sizes": pa.array([sizes], pa.list_(pa.int64())), "bits": [bits.tobytes()],
        "marks": [array("mark", np.uint32)], "counts": [array("count", np.int64)], "firsts": [array("first_doc", np.int64)]})


def _probe(lines: pa.Table, index: pa.Table) -> pa.Table:
    """The lines of documents that a shard knows from an earlier document."""
    found = np.zeros(lines.num_rows, bool)
    if index.num_rows and lines.num_rows:
        held = {name: index.column(name)[0].as_py() for name in ("sizes", "bits", "marks", "counts", "firsts")}
        key, mark = (lines.column(name).to_numpy().view(U64) for name in ("key", "mark"))
        number = look_up(key, mark, held["sizes"], np.frombuffer(held["bits"], np.uint8))
        marks, counts, firsts = (
            np.frombuffer(held[name], kind)[number] for name, kind in
            (("marks", np.uint32), ("counts", np.int64), ("firsts", np.int64)))
        found = (number >= 0) & (marks == mark) & (counts > 1) & (firsts < lines.column("doc_id").to_numpy())
    return lines.select(["doc_id", "key", "mark"]).filter(pa.array(found))


def repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, shard_lines: int = SHARD_LINES) -> DataFrame:
    """Per document, the hashes (``key``, ``mark``) of its lines that a document with a smaller id has."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "lines")
    docs.mapInArrow(_emit_lines(least_chars), "doc_id long, key long, mark long").write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    lines.groupBy("key", "mark").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.count("*").alias("count"),
    ).where("first_doc < last_doc").drop("last_doc").write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")
    shards = repeated.count() // shard_lines + 1
    shard = F.pmod("key", F.lit(shards)).alias("shard")
    index = repeated.select("*", shard).groupBy("shard").applyInArrow(
        _index_shard, "shard long, sizes array<long>, bits binary, marks binary, counts binary, firsts binary")
    # One row per shard: how many tasks share its lines.
    shares = lines.groupBy(shard).agg(F.ceil(F.count("*") / shard_lines).alias("shares"))
    asked = lines.select("*", shard).join(F.broadcast(shares), "shard").withColumn(
        "share", F.pmod(F.xxhash64("doc_id", "key"), "shares")).drop("shares")
    copies = index.join(F.broadcast(shares), "shard").withColumn(
        "share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))).drop("shares")
    return asked.groupBy("shard", "share").cogroup(copies.groupBy("shard", "share")).applyInArrow(
        _probe, "doc_id long, key long, mark long")


def _cut(least_chars: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                lines = LineBatch(part.column("text"))
                owner = lines.text_of_line()
                long, key, mark = lines.keys(least_chars)
                drops = part.column("drops")
                asked = np.repeat(np.arange(part.num_rows), np.diff(drops.offsets.to_numpy())).astype(U64)
                drops = drops.flatten()
                known = mix(drops.field("key").to_numpy().view(U64) ^ mix(drops.field("mark").to_numpy().view(U64) ^ mix(asked)))
                keep = np.ones(len(owner), bool)
                keep[long] = ~np.isin(mix(key ^ mix(mark ^ mix(owner[long].astype(U64)))), known)
                data, kept = lines.data.tobytes(), []
                for first, last in zip(lines.first[:-1].tolist(), lines.first[1:].tolist(), strict=True):
                    own = np.flatnonzero(keep[first:last]) + first
                    kept.append(b"\n".join(map(data.__getitem__, map(slice, lines.begin[own].tolist(), lines.end[own].tolist()))))
                count = np.diff(lines.first)
                left = np.diff(np.append(0, np.cumsum(keep))[lines.first])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(count), pa.array(count - left),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_lines", "n_dropped", "kept"])
    return cut


def remove_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, shard_lines: int = SHARD_LINES) -> DataFrame:
    """Each document without the lines that a document with a smaller id has.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Lines are
    the same if they differ only in A-Z against a-z and in white space at their
    ends. Those of fewer than ``least_chars`` characters always stay, and so do all
    copies within the first document. Lines are compared by 96-bit hashes.

    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept`` (the other lines, unchanged,
    joined by line ends). A null or empty text is one empty line. A row without an
    id is kept whole and is no one's earlier document. Rows that repeat an id must
    repeat its text; they count as one document and get the same result.
    """
    nothing = F.array().cast("array<struct<key:long,mark:long>>")
    docs = docs.select("doc_id", "text")
    named = docs.where("doc_id is not null")
    # Rows that repeat an id ask the same twice.
    drops = repeated_lines(named, least_chars, shard_lines).groupBy("doc_id").agg(
        F.collect_set(F.struct("key", "mark")).alias("drops"))
    return (
        named.join(drops, "doc_id", "left").withColumn("drops", F.coalesce("drops", nothing))
        .union(docs.where("doc_id is null").select("doc_id", "text", nothing))
        .mapInArrow(_cut(least_chars), "doc_id long, n_lines long, n_dropped long, kept string")
    )


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """``documents`` without repeated lines: counts and a digest of what is kept."""
    kept = remove_repeated_lines(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
