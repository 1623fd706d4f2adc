"""Per-user ordered history without hot-user bottlenecks.

Scoring a transaction reads a bounded slice of its user's earlier rows (the
last 100 amounts, the last 20 devices, the previous row) and the user's
running totals for the day. A plain ``Window.partitionBy(user)`` would put a
shared account holding a third of all rows into one task. Instead:

1. Rows are numbered within (user, time bucket) in parallel, and bucket
   counts are turned into per-user offsets on a small per-bucket table, which
   gives every row its 1-based position ``_seq`` in the user's history and
   its day-to-date counters.
2. Positions are cut into chunks of ``chunk_rows``; the last ``depth`` rows
   of each chunk are copied into the next chunk as read-only context, so
   every bounded frame is complete inside a (user, chunk) partition.

Both steps are exact for any skew; each task holds at most one user-bucket or
one chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DAY_SECONDS = 86_400


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def user_sequence(
    rows: DataFrame,
    bucket_seconds: int = 3600,
    user: str = "user_id",
    ts: str = "transaction_timestamp",
    tie: str = "transaction_id",
    amount: str = "amount",
) -> DataFrame:
    """Adds ``_seq`` (position in the user's (ts, tie) order, from 1),
    ``_count_today`` and ``_spent_today`` (the user's earlier rows on the
    same UTC date, and their amount sum)."""
    if _DAY_SECONDS % bucket_seconds:
        raise ValueError("bucket_seconds must divide a day")
    in_bucket = Window.partitionBy(user, "_bucket").orderBy(ts, tie)
    bucketed = rows.withColumn("_bucket", _bucket(F.col(ts), bucket_seconds))
    numbered = (
        bucketed.withColumn("_rn", F.row_number().over(in_bucket))
        .withColumn(
            "_spent_before",
            F.sum(amount).over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)),
        )
    )
    # Bucket totals come from a partial aggregation of the rows themselves, so
    # only one small row per (user, bucket) and input partition is shuffled.
    per_bucket = bucketed.groupBy(user, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(amount).alias("_amt")
    )
    earlier = Window.partitionBy(user).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier_today = Window.partitionBy(user, "_day").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        per_bucket.withColumn("_day", F.floor(F.col("_bucket") * bucket_seconds / _DAY_SECONDS))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .withColumn("_day_n", F.coalesce(F.sum("_n").over(earlier_today), F.lit(0)))
        .withColumn("_day_amt", F.sum("_amt").over(earlier_today))
        .select(user, "_bucket", "_offset", "_day_n", "_day_amt")
    )
    zero = F.lit(0).cast("decimal(10,2)")
    return (
        numbered.join(offsets, [user, "_bucket"])
        .withColumn("_seq", F.col("_offset") + F.col("_rn"))
        .withColumn("_count_today", (F.col("_day_n") + F.col("_rn") - 1).cast("bigint"))
        .withColumn(
            "_spent_today",
            (F.coalesce(F.col("_day_amt"), zero) + F.coalesce(F.col("_spent_before"), zero))
            .cast("decimal(15,2)"),
        )
        .drop("_bucket", "_rn", "_spent_before", "_offset", "_day_n", "_day_amt")
    )


def chunked_history(
    sequenced: DataFrame, depth: int, chunk_rows: int, user: str = "user_id"
) -> tuple[DataFrame, Window]:
    """Rows expanded with context copies, and the window to compute frames over.

    Frames must only reach ``depth`` rows back. Filter ``_context`` rows out
    after computing the frames.
    """
    if chunk_rows < depth:
        raise ValueError("chunk_rows must be at least the history depth")
    chunk = F.floor((F.col("_seq") - 1) / F.lit(chunk_rows)).cast("bigint")
    pos = F.col("_seq") - 1 - chunk * F.lit(chunk_rows)
    copies = F.when(
        pos >= chunk_rows - depth,
        F.array(
            F.struct(chunk.alias("c"), F.lit(False).alias("x")),
            F.struct((chunk + 1).alias("c"), F.lit(True).alias("x")),
        ),
    ).otherwise(F.array(F.struct(chunk.alias("c"), F.lit(False).alias("x"))))
    expanded = (
        sequenced.withColumn("_copy", F.explode(copies))
        .withColumn("_chunk", F.col("_copy.c"))
        .withColumn("_context", F.col("_copy.x"))
        .drop("_copy")
    )
    return expanded, Window.partitionBy(user, "_chunk").orderBy("_seq")


def global_sequence(
    rows: DataFrame,
    bucket_seconds: int = 60,
    ts: str = "transaction_timestamp",
    tie: str = "transaction_id",
) -> DataFrame:
    """Adds ``_gseq``: the row's position in the global (ts, tie) order, from 1.

    Rows are numbered within time buckets in parallel; only the per-bucket
    counts (one row per non-empty bucket) are ordered globally.
    """
    in_bucket = Window.partitionBy("_gbucket").orderBy(ts, tie)
    numbered = rows.withColumn("_gbucket", _bucket(F.col(ts), bucket_seconds)).withColumn(
        "_grn", F.row_number().over(in_bucket)
    )
    counts = numbered.groupBy("_gbucket").agg(F.count(F.lit(1)).alias("_gn"))
    offsets = counts.withColumn(
        "_goffset",
        F.coalesce(
            F.sum("_gn").over(
                Window.orderBy("_gbucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_gbucket", "_goffset")
    return (
        numbered.join(offsets, "_gbucket")
        .withColumn("_gseq", F.col("_goffset") + F.col("_grn"))
        .drop("_gbucket", "_grn", "_goffset")
    )

