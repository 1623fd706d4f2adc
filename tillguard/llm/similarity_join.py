"""Joins texts whose sets of word n-grams are similar, by the chosen-path method.

Texts with the same n-grams count as one. Every run splits the distinct texts
by the smallest hashed n-gram under one of several hash functions, a token that
two texts share with a probability equal to their Jaccard similarity. A part
that is still large is split again by further tokens, which depend on the path
taken so far; parts that are small enough are compared pair by pair on their
whole sets. Runs repeat until a pair at the threshold is found with the target
recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.llm.components import connected_components
from tillguard.llm.words import SPACES, U64, WordBatch, mix, slices, window_fits, window_hashes
from tillguard.session import run_dir
from tillguard.sources.tables import read_table

#: Words of an n-gram.
GRAM = 5
#: Jaccard similarity from which two texts are linked.
SIMILARITY = 0.8
#: Chance of finding a pair whose similarity is just the threshold.
RECALL = 0.999
#: Times a large part is split again, and the tokens it is then split by.
DEPTH, BRANCHES = 3, 2
#: Texts, and n-grams of all of them, that are compared in one task.
BUCKET_TEXTS, BUCKET_GRAMS = 2048, 4_000_000
#: Hash functions whose smallest n-grams are kept of each text.
TOKENS = 32


def gram_sets(part: pa.RecordBatch, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, text after text, and where those of each text begin.

    A text with fewer words than an n-gram, but not none, has all its words as its only one.
    """
    words = WordBatch(part.column("text"), SPACES)
    hashes = words.hashes()
    counts = np.diff(words.first)
    grams = window_hashes(hashes, gram)
    fits = window_fits(words.first, gram)
    value, owner = grams[fits], words.text_of_word()[: len(grams)][fits]
    for size in range(1, gram):
        short = words.first[:-1][counts == size]
        if len(short):
            value = np.concatenate([value, window_hashes(hashes, size)[short]])
            owner = np.concatenate([owner, np.flatnonzero(counts == size)])
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.searchsorted(owner[new], np.arange(part.num_rows + 1))


def _sketch(gram: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                grams, first = gram_sets(part, gram)
                some = np.flatnonzero(np.diff(first))
                at = first[some]
                tokens = np.zeros((len(some), TOKENS), dtype=np.int32)
                same = np.empty(0, U64)
                if len(some):
                    for k in range(TOKENS):
                        scattered = (grams ^ mix(np.array([k + 1], U64))) * U64(0x9FB21C651E98DF25)
                        tokens[:, k] = np.minimum.reduceat(scattered ^ (scattered >> U64(32)), at) >> U64(32)
                    same = np.add.reduceat(mix(grams), at)
                # Texts without words get nulls.
                row = np.full(part.num_rows, -1)
                row[some] = np.arange(len(some))
                take = pa.array(row, mask=row < 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(same.view(np.int64)).take(take),
                     pa.array(np.diff(first).astype(np.int64)),
                     pa.ListArray.from_arrays(
                         np.arange(0, tokens.size + 1, TOKENS, dtype=np.int32), tokens.ravel()).take(take)],
                    ["doc_id", "same", "grams", "tokens"])
    return sketch


def runs_for(similarity: float, recall: float) -> int:
    """Runs after which a pair of this similarity has met in a last part, even one split ``DEPTH`` times."""
    met = similarity * (1 - (1 - similarity) ** BRANCHES) ** DEPTH
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - met)))


def _parts(texts: DataFrame, similarity: float, recall: float) -> DataFrame:
    """``part`` and ``doc_id`` of the last parts with two texts or more, and into how many blocks each is cut."""

    def token(node: Column, salt: int) -> Column:
        """A path's next token: which hash function it takes follows from the path."""
        which = F.pmod(F.xxhash64(node, F.lit(salt)), F.lit(TOKENS)).cast("int")
        return F.xxhash64(node, which, F.get("tokens", which))

    level = texts.withColumn("part", F.explode(F.array(*[
        F.xxhash64(F.lit(run), F.get("tokens", F.lit(run % TOKENS))) for run in range(runs_for(similarity, recall))])))
    done = []
    for depth in range(DEPTH + 1):
        sizes = level.groupBy("part").agg(
            F.greatest(F.ceil(F.count("*") / BUCKET_TEXTS), F.ceil(F.sum("grams") / BUCKET_GRAMS)).alias("blocks"),
            F.count("*").alias("size"))
        sized = level.join(sizes.where("size > 1"), "part")
        done.append((sized if depth == DEPTH else sized.where("blocks = 1")).select("part", "doc_id", "blocks", "size"))
        level = sized.where("blocks > 1").drop("blocks", "size").withColumn(
            "part", F.explode(F.array_distinct(F.array(*[token(F.col("part"), k) for k in range(BRANCHES)]))))
    parts = done[0]
    for more in done[1:]:
        parts = parts.union(more)
    # Different paths often end with the same texts; one such part is enough.
    alike = parts.groupBy("part").agg(
        F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("members"), F.first("size").alias("size"))
    chosen = alike.groupBy("members", "size").agg(F.min("part").alias("part")).select("part")
    return parts.join(chosen, "part").select("part", "doc_id", "blocks")


def common_values(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """How many values each two of ``count`` rows share; a row lists a value once."""
    _, column, seen = np.unique(values, return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    rows, column = rows[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    common = np.zeros((count, count), dtype=np.float32)
    width = 4096
    for left in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [left, left + width])
        held = np.zeros((count, min(width, int(column[b - 1]) - left + 1)), dtype=np.float32)
        held[rows[a:b], column[a:b] - left] = 1
        common += held @ held.T
    return common


def _compare(similarity: float):
    def compare(key: tuple, table: pa.Table) -> pa.Table:
        part, low, high = (k.as_py() for k in key)
        ids, once = np.unique(table["doc_id"].to_numpy(), return_index=True)
        table = table.take(pa.array(once)).combine_chunks()
        count = len(ids)
        copies = table["copies"].to_numpy()

        def flat(name: str) -> tuple[np.ndarray, np.ndarray]:
            lists = pa.concat_arrays(table[name].chunks)
            return np.repeat(np.arange(count), pc.list_value_length(lists)), lists.flatten().to_numpy()

        rows, grams = flat("grams")
        sizes = np.bincount(rows, minlength=count).astype(np.float32)
        common = common_values(rows, grams, count)
        linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
        np.fill_diagonal(linked, False)
        if low != high:
            block = table["block"].to_numpy()
            linked &= block[:, None] != block[None, :]
        # The smallest id that each text reaches by links inside this part.
        root = np.arange(count, dtype=np.int32)
        while True:
            nearest = np.minimum(root, np.where(linked, root[None, :], np.int32(count)).min(axis=1))
            if (nearest == root).all():
                break
            root = nearest
        some = linked.any(axis=1)
        # A pair counts in the first part that holds both texts.
        rows, parts = flat("parts")
        earlier = parts < part
        linked &= common_values(rows[earlier], parts[earlier], count) == 0
        return pa.table({"doc_id": ids[some], "root": ids[root][some], "links": (linked @ copies)[some]})
    return compare


def _with_grams(gram: int):
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, first = gram_sets(part, gram)
                lists = pa.ListArray.from_arrays(first.astype(np.int32), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in ("doc_id", "copies", "parts", "cuts")), lists],
                    ["doc_id", "copies", "parts", "cuts", "grams"])
    return grams


def similar_texts(
    docs: DataFrame, similarity: float = SIMILARITY, gram: int = GRAM, recall: float = RECALL
) -> DataFrame:
    """For each document its class of near copies and its number of links.

    ``docs`` has ``doc_id`` (long) and ``text``. Two documents are linked if the
    Jaccard similarity of their sets of ``gram`` words in a row is at least
    ``similarity``; links are verified on the whole sets. Words are runs of
    characters other than ASCII white space, unchanged. Returns ``doc_id``,
    ``class_id`` (the smallest id that links lead to, its own without any),
    ``n_links`` (documents linked to it, exact copies included) and ``copy_of``
    (the smallest id with the same set).

    A text without words is linked to nothing; one with fewer than ``gram``
    words only to texts with the same words. Repeated rows count as copies.
    A row without an id has no class and no links.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "similar")
    plain = docs.select("doc_id", "text")
    plain.mapInArrow(
        _sketch(gram), "doc_id long, same long, grams long, tokens array<int>").write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    texts = sketches.where("same is not null and doc_id is not null").groupBy("same").agg(
        F.min_by(F.struct("doc_id", "grams", "tokens"), "doc_id").alias("one"), F.count("*").alias("copies"),
    ).select("same", "copies", "one.*")
    _parts(texts, similarity, recall).write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")

    # Only texts that share a part with another are read again and carry their whole sets.
    own = parts.groupBy("doc_id").agg(
        F.collect_list("part").alias("parts"), F.collect_list(F.struct("part", "blocks")).alias("cuts"))
    wanted = texts.select("doc_id", "copies").join(own, "doc_id")
    sets = plain.join(wanted, "doc_id").mapInArrow(
        _with_grams(gram),
        "doc_id long, copies long, parts array<long>, cuts array<struct<part:long,blocks:long>>, grams array<long>")
    # A part that no split made small is cut into blocks, and each two blocks meet in a task of their own.
    meetings = (
        sets.select("doc_id", "copies", "parts", "grams", F.inline("cuts"))
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("part", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "block", "doc_id", "copies", "parts", "grams")
    )
    meetings.groupBy("part", "low", "high").applyInArrow(
        _compare(similarity), "doc_id long, root long, links long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    classes = connected_components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    linked = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    known = (
        texts.select("same", "copies", "doc_id").join(linked, "doc_id", "left")
        .join(classes, F.col("doc_id") == F.col("node"), "left")
        .select("same", F.col("doc_id").alias("copy_of"), F.coalesce("component", "doc_id").alias("class"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    )
    return (
        sketches.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("same")).alias("same"))
        .join(known, "same", "left")
        .select("doc_id", F.coalesce("class", "doc_id").alias("class_id"),
                F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("copy_of", "doc_id").alias("copy_of"))
    )


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near copies among the ``documents``: 0.8 or more of their five-word sequences in common."""
    return similar_texts(read_table(spark, base_dir, "documents"))
