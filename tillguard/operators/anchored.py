"""Event-anchored windows over the global (time, id) order, computed in parallel.

A window opens at an event and closes at the first event at least ``size``
later, which opens the next window. Each boundary depends on the previous
one, so the boundaries form one chain through the whole order. The chain is
resolved without a sequential pass over the data:

1. The order is cut into time blocks of at least ``size``. The chain can enter
   a block only at an event within its first ``size`` seconds (or the first
   event after that), so each block is summarised by a small function: for
   every possible entry, the threshold at which the chain leaves the block.
2. Block functions are composed pairwise in a tree of joins (one level per
   doubling), then entries are assigned top-down from the first event.
3. Each block is scanned once more from its resolved entry to emit its
   windows; a window crossing blocks is closed by the next block's entry.

Spark first sums the events of each moment, so that Python handles moments, in
whole arrays, and loops over windows only. Every step is partitioned by block;
only one row per block is ever ordered globally. Blocks are as long as the busiest stretch of the data allows, so none
holds too many moments, and stray events far from the rest only add blocks.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PASS = -1
_FAR = 2 ** 62


def _block_function(size_us: int, block_us: int):
    """Per block: every possible entry with the exit threshold of its chain."""
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        t = np.sort(pdf["_us"].to_numpy())
        block = int(pdf["_block"].iloc[0])
        entries = min(len(t), int(np.searchsorted(t, block * block_us + size_us, "left")) + 1)
        # Each moment points to the next window's start; pointers double their reach until all show the last start.
        last = np.searchsorted(t, t + size_us, "left")
        last = np.where(last < len(t), last, np.arange(len(t)))
        while not np.array_equal(further := last[last], last):
            last = further
        return pd.DataFrame({
            "_block": block,
            "cand": np.r_[np.arange(entries), PASS],
            "hi_us": np.r_[t[:entries], _FAR],
            "y_out": pd.array([*(t[last[:entries]] + size_us), None], dtype="Int64"),
        })
    return fn


def _cover(queries: DataFrame, cover: DataFrame) -> DataFrame:
    """For each query (``_k``, ``qid``, ``y``): the entry of block ``_k`` reached
    from threshold ``y`` - the first candidate at or after ``y`` (the first
    candidate when ``y`` is null, PASS when none)."""
    q = queries.select("_k", "qid", F.col("y").alias("key"), F.lit(0).alias("kind"),
                       F.lit(None).cast("int").alias("cand"))
    c = cover.select("_k", F.lit(None).cast("long").alias("qid"), F.col("hi_us").alias("key"),
                     F.lit(1).alias("kind"), "cand")
    w = Window.partitionBy("_k").orderBy(F.col("key").asc_nulls_first(), "kind").rowsBetween(0, Window.unboundedFollowing)
    both = q.unionByName(c).withColumn("found", F.first("cand", ignorenulls=True).over(w))
    return both.where(F.col("kind") == 0).select(
        "_k", "qid", F.coalesce(F.col("found"), F.lit(PASS)).alias("entry"))


def _scan_block(size_us: int):
    """Windows closed inside a block from its resolved entry (``kind`` w), and in one row
    (``kind`` b) its head (events before the entry) and tail (the window still open at its end)."""
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_us")
        t, n, cents = (pdf[c].to_numpy() for c in ("_us", "n", "cents"))
        k, entry = int(pdf["_k"].iloc[0]), int(pdf["entry"].iloc[0])
        if entry == PASS:
            return _frame([("b", k, None, None, 0, 0, n.sum(), cents.sum(), None)])
        starts = [entry]
        while (following := int(np.searchsorted(t, t[starts[-1]] + size_us, "left"))) < len(t):
            starts.append(following)
        counts, totals, opened = np.add.reduceat(n, starts), np.add.reduceat(cents, starts), t[starts]
        out = [("w", k, *window, None, None, None) for window in zip(opened, opened[1:], counts, totals)]
        out.append(("b", k, opened[-1], None, counts[-1], totals[-1], n[:entry].sum(), cents[:entry].sum(), t[entry]))
        return _frame(out)
    return fn


def _frame(out: list) -> pd.DataFrame:
    kinds, *numbers = zip(*out)
    return pd.DataFrame({"kind": kinds} | {
        name: pd.array(values, dtype="Int64") for name, values in zip(_SCAN_NUMBERS, numbers)})


_SCAN_NUMBERS = ["_k", "start_us", "end_us", "n", "cents", "head_n", "head_cents", "entry_us"]
_SCAN_SCHEMA = "kind string, " + ", ".join(f"{name} bigint" for name in _SCAN_NUMBERS)


def _materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of one step: write it as a table in the shared folder and read it back."""
    from tillguard.session import run_dir

    path = run_dir(df.sparkSession, "anchored-step")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _block_length(ev: DataFrame, size_us: int, moments: int) -> int | None:
    """The time in microseconds, in multiples of ``size_us``, in which at most
    ``moments`` have events (unless a single one holds more); None without events."""
    stretch = F.floor(F.col("_us") / F.lit(size_us))
    peak = ev.groupBy(stretch.alias("stretch")).count().agg(F.max("count")).first()[0]
    return None if peak is None else size_us * max(1, moments // peak)


def anchored_windows(rows: DataFrame, size_seconds: int = 60, block_seconds: int | None = None,
                     moments_per_block: int = 2_000_000) -> DataFrame:
    """Closed event-anchored windows: start, end, duration, count and sales."""
    from tillguard.session import shared_dir

    shared_dir(rows.sparkSession)
    size_us = size_seconds * 1_000_000
    ev = _materialize(rows.groupBy(F.unix_micros("transaction_timestamp").alias("_us")).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum((F.col("amount").cast("decimal(20,2)") * 100).cast("bigint")), F.lit(0)).alias("cents")))
    if block_seconds is None:
        block_us = _block_length(ev, size_us, moments_per_block)
        if block_us is None:
            return rows.sparkSession.createDataFrame([], _OUTPUT_SCHEMA)
    else:
        block_us = max(size_us, block_seconds * 1_000_000)
    ev = ev.withColumn("_block", F.floor(F.col("_us") / F.lit(block_us)).cast("bigint"))
    ranks = _materialize(ev.select("_block").distinct().withColumn(
        "_k", F.row_number().over(Window.orderBy("_block")) - 1))
    blocks = ranks.count()
    entries = rows.sparkSession.createDataFrame([(0, 0)], "node bigint, entry int")
    if blocks > 1:
        entries = _resolve_entries(ev, ranks, blocks, size_us, block_us, entries)

    block_entries = entries.select(F.col("node").alias("_k"), "entry")
    scanned = (
        ev.join(ranks, "_block").join(block_entries, "_k")
        .groupBy("_k").applyInPandas(_scan_block(size_us), _SCAN_SCHEMA)
    )
    scanned = _materialize(scanned)
    inside = scanned.where(F.col("kind") == "w")
    summary = scanned.where(F.col("kind") == "b")
    order = Window.orderBy("_k")
    ahead = order.rowsBetween(1, Window.unboundedFollowing)
    tails = (
        summary.withColumn("_pn", F.sum("head_n").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_ps", F.sum("head_cents").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_next_k", F.first(F.when(F.col("entry_us").isNotNull(), F.col("_k")), True).over(ahead))
    )
    nxt = tails.select(F.col("_k").alias("_next_k"), F.col("entry_us").alias("end_us"),
                       F.col("_pn").alias("_pn2"), F.col("_ps").alias("_ps2"))
    closed = tails.where(F.col("start_us").isNotNull()).drop("end_us").join(nxt, "_next_k").select(
        "start_us", "end_us", (F.col("n") + F.col("_pn2") - F.col("_pn")).alias("n"),
        (F.col("cents") + F.col("_ps2") - F.col("_ps")).alias("cents"))
    result = inside.select("start_us", "end_us", "n", "cents").unionByName(closed)
    return result.select(
        F.timestamp_micros("start_us").alias("window_start"), F.timestamp_micros("end_us").alias("window_end"),
        ((F.col("end_us") - F.col("start_us")) / 1e6).alias("duration_seconds"),
        F.col("n").alias("transaction_count"), (F.col("cents").cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(20,2)").alias("total_sales"))


def _resolve_entries(ev: DataFrame, ranks: DataFrame, blocks: int, size_us: int, block_us: int,
                     entries: DataFrame) -> DataFrame:
    """Entry candidate of every block, by composing block functions in a tree."""
    funcs = _materialize(ev.groupBy("_block").applyInPandas(
        _block_function(size_us, block_us), "_block bigint, cand int, hi_us bigint, y_out bigint")
        .join(ranks, "_block"))
    cover = funcs.where(F.col("cand") != PASS).select("_k", "cand", "hi_us")

    # Bottom-up: level l holds, for each node (2^l consecutive blocks), the exit
    # threshold of the chain for every entry into the node's first block.
    levels = [funcs.select(F.col("_k").alias("node"), "cand", "y_out")]
    width = 1
    while width < blocks:
        prev = levels[-1]
        left = prev.where(F.col("node") % 2 == 0)
        right = prev.where(F.col("node") % 2 == 1).select(
            (F.col("node") - 1).alias("node"), F.col("cand").alias("entry"), F.col("y_out").alias("y2"))
        queries = left.select(
            "node", "cand", ((F.col("node") + 1) * width).alias("_k"),
            (F.col("node") * F.lit(1 << 40) + F.col("cand") + 1).alias("qid"), F.col("y_out").alias("y"))
        found = _cover(queries.where(F.col("_k") < blocks), cover)
        stepped = queries.join(found, ["_k", "qid"], "left").join(right, ["node", "entry"], "left")
        composed = stepped.select(
            (F.col("node") / 2).cast("bigint").alias("node"), "cand",
            F.when(F.col("_k") < blocks, F.col("y2")).otherwise(F.col("y")).alias("y_out"))
        levels.append(_materialize(composed))
        width *= 2

    # Top-down: the first block is entered at its first event.
    width //= 2
    for level in range(len(levels) - 2, -1, -1):
        fn = levels[level]
        left = entries.select((F.col("node") * 2).alias("node"), "entry")
        y = left.join(fn.select("node", F.col("cand").alias("entry"), "y_out"), ["node", "entry"])
        queries = y.select((F.col("node") + 1).alias("node"), ((F.col("node") + 1) * width).alias("_k"),
                           F.col("node").alias("qid"), F.col("y_out").alias("y"))
        queries = queries.where(F.col("_k") < blocks)
        found = _cover(queries, cover).select(F.col("qid"), "entry")
        right = queries.join(found, "qid").select("node", "entry")
        entries = _materialize(left.unionByName(right))
        width //= 2
    return entries


_OUTPUT_SCHEMA = ("window_start timestamp, window_end timestamp, duration_seconds double, "
                  "transaction_count bigint, total_sales decimal(20,2)")
