"""Exact search for the vectors with the largest inner products, by the threshold algorithm.

The components of each dimension form a sorted list. A query walks all lists
together, from their best ends, and scores what it meets; the components
where it stands bound every vector not met yet, so it can stop as soon as that
bound is below the worst result it holds. A step never looks at more components
than there are vectors left: from there on, the rest is scored without the lists.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillguard.sources.tables import read_table

#: Vectors whose sorted lists one task holds, and queries that it answers from them.
SHARD_VECTORS, SHARD_QUERIES = 16_384, 1_024


def search_lists(values: np.ndarray, order: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int) -> np.ndarray:
    """Rows of the best ``k`` vectors for a query, by falling score and rising id; ``own`` is left out.

    ``order[d]`` lists the rows by rising component ``d``; ``ids`` rises.
    """
    count = len(values)
    used = np.flatnonzero(query)
    rising = query[used] < 0
    seen = np.zeros(count, dtype=bool)
    rows, scores = np.empty(0, np.int64), np.empty(0, values.dtype)
    done, depth = 0, max(4, 4 * k // max(len(used), 1))
    while True:
        depth = min(depth, count)
        if depth == count:
            new = np.flatnonzero(~seen)
        else:
            met = np.zeros(count, dtype=bool)
            met[order[used[rising], done:depth]] = True
            met[order[used[~rising], count - depth : count - done]] = True
            new = np.flatnonzero(met & ~seen)
        seen[new] = True
        new = new[ids[new] != own]
        # The rest is mostly large, and multiplying all vectors in order is faster than picking many of them.
        products = (values @ query)[new] if depth == count else values[new] @ query
        rows, scores = np.concatenate([rows, new]), np.concatenate([scores, products])
        if len(rows) > k:
            worst = np.partition(scores, len(scores) - k)[len(scores) - k]
            held = scores >= worst
            rows, scores = rows[held], scores[held]
        if depth == count:
            break
        ends = np.where(rising, order[used, depth - 1], order[used, count - depth])
        # A vector not met could still tie with the last result and have a smaller id.
        if len(rows) >= k and query[used] @ values[ends, used] < scores.min():
            break
        done, depth = depth, depth * 2
        if (depth - done) * len(used) >= count - np.count_nonzero(seen):
            depth = count
    return rows[np.lexsort((ids[rows], -scores))[:k]]


def _search(k: int):
    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids = table["vec_id"].to_numpy()
        vectors = pa.concat_arrays(table["vector"].chunks).flatten().to_numpy().reshape(len(ids), -1)
        mine, theirs = np.flatnonzero(asks), np.flatnonzero(~asks)
        theirs = theirs[np.argsort(ids[theirs], kind="stable")]
        out = [np.empty((0, 3), np.int64)]
        if len(mine) and len(theirs):
            largest = float(np.abs(vectors.astype(float)).max()) ** 2 * vectors.shape[1]
            # Floating point numbers that hold every sum exactly make the products fast.
            exact = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
            values, queries, owners = vectors[theirs].astype(exact), vectors[mine].astype(exact), ids[theirs]
            order = np.ascontiguousarray(np.argsort(values, axis=0, kind="stable").T)
            for query, own in zip(queries, ids[mine].tolist(), strict=True):
                rows = search_lists(values, order, owners, query, own, k)
                out.append(np.stack([np.full(len(rows), own), owners[rows], (values[rows] @ query).astype(np.int64)], axis=1))
        found = np.concatenate(out)
        return pa.table({"query_id": found[:, 0], "vec_id": found[:, 1], "score": found[:, 2]})
    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, exactly.

    Both tables have ``vec_id`` (long) and ``vector`` (array of long). Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores rank by
    ``vec_id``. A vector is no result for a query with its id, and only vectors of
    equal length are compared. Null and empty vectors, those that hold a null, and
    rows without an id take no part.

    Vectors are dealt into shards and queries into blocks, both of bounded size; each block
    meets each shard in one task, and the shards' best are merged.
    """
    usable = "vec_id is not null and size(vector) > 0 and not exists(vector, x -> x is null)"
    vectors, queries = (df.select("vec_id", "vector").where(usable) for df in (vectors, queries))
    shards = -(-vectors.count() // SHARD_VECTORS) or 1
    blocks = -(-queries.count() // SHARD_QUERIES) or 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    met = vectors.select("*", F.lit(False).alias("asks"), deal(shards).alias("shard"), every(blocks).alias("block")).union(
        queries.select("*", F.lit(True).alias("asks"), every(shards).alias("shard"), deal(blocks).alias("block")))
    found = met.withColumn("length", F.size("vector")).groupBy("length", "shard", "block").applyInArrow(
        _search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def whole_steps(embeddings: DataFrame, steps: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``: each component in whole steps of 1/``steps``, rounded down; null unless all are finite."""
    wide = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.select("vec_id", F.when(finite, F.transform(wide, lambda x: F.floor(x * steps))).alias("vector"))


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every twentieth one."""
    vectors = whole_steps(read_table(spark, base_dir, "embeddings"))
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20)
