"""The partitioned lake: reading a range of partitions and appending by hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION_TYPES = "year int, month int, day int, hour int"


def _day_number(y, m, d):
    return y * 10000 + m * 100 + d


def read_lake(events: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows whose (year, month, day) partition date lies in ``[first, last]``.

    The predicate uses partition columns only: on a partitioned folder Spark
    prunes whole partitions, and the simple year bounds also reach the Parquet
    reader as pushed filters.
    """
    lo, hi = _day_number(first.year, first.month, first.day), _day_number(last.year, last.month, last.day)
    key = _day_number(F.col("year"), F.col("month"), F.col("day"))
    return events.where(
        (F.col("year") >= first.year) & (F.col("year") <= last.year) & (key >= lo) & (key <= hi)
    )


def loaded_between(events: DataFrame, start: Column, end: Column) -> DataFrame:
    """Rows with a ``processing_timestamp`` in ``[start, end]``, read from the partitions of those hours.

    Rows whose partition columns are null are looked at too.
    """
    def number(y, m, d, h):
        return _day_number(y, m, d) * 100 + h

    def number_of(t: Column) -> Column:
        return number(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t))

    hour = number(F.col("year"), F.col("month"), F.col("day"), F.col("hour"))
    loaded = F.col("processing_timestamp")
    return events.where(hour.isNull() | hour.between(number_of(start), number_of(end))).where(loaded.between(start, end))


def hour_partitions(ts: str = "transaction_timestamp") -> dict:
    """Integer UTC year, month, day and hour of a timestamp column."""
    c = F.col(ts)
    return {"year": F.year(c), "month": F.month(c), "day": F.dayofmonth(c), "hour": F.hour(c)}


def write_partitioned(rows: DataFrame, path: str, ts: str = "transaction_timestamp",
                      levels: tuple = ("year", "month", "day", "hour")) -> None:
    """Append rows as Parquet under ``year=/month=/day=/hour=`` folders of ``ts``.

    Rows of a folder are brought together, so it gets few files; a busy hour,
    or many rows without a time, are split across tasks.
    """
    parts = hour_partitions(ts)
    staged = rows.select("*", *[parts[name].alias(name) for name in levels])
    clustered(staged, list(levels)).write.mode("append").partitionBy(*levels).parquet(path)


def clustered(rows: DataFrame, folders: list[str]) -> DataFrame:
    """Rows of a folder together, in as many tasks as their size asks for.

    Adaptive execution splits a folder that is too big for one task, also
    where all its rows are alike, as those without a time are.
    """
    return rows.hint("rebalance", *folders)


def read_partitioned(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_lake_sql(first_sql: str, last_sql: str) -> str:
    return f"""
SELECT transaction_id, user_id, amount, "timestamp", CAST(kafka_timestamp AS TIMESTAMP) AS kafka_timestamp,
       CAST(processing_timestamp AS TIMESTAMP) AS processing_timestamp, year, month, day, hour
FROM payment_events WHERE make_date(year, month, day) BETWEEN {first_sql} AND {last_sql}
"""


def _write_partitioned_sql() -> str:
    from tillguard.operators.cleaning import CLEAN_EVENTS_SQL

    return f"""
SELECT transaction_id, user_id, amount, transaction_timestamp,
       CAST(year(transaction_timestamp) AS INTEGER) AS year, CAST(month(transaction_timestamp) AS INTEGER) AS month,
       CAST(day(transaction_timestamp) AS INTEGER) AS day, CAST(hour(transaction_timestamp) AS INTEGER) AS hour
FROM ({CLEAN_EVENTS_SQL})
"""


WRITE_PARTITIONED_SQL = _write_partitioned_sql()
