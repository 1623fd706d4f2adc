"""Report clocks: the time a scheduled job reports as of.

A live deployment passes the wall clock. Replays over a data folder report as
of the latest time present in the relevant table, so that results depend only
on the data. Each clock is one scalar aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.functions import parse_event_time


def latest_micros(df: DataFrame, col) -> int | None:
    """Epoch microseconds of the largest value of ``col`` (None when empty)."""
    column = F.col(col) if isinstance(col, str) else col
    return df.agg(F.unix_micros(F.max(column)).alias("t")).first()["t"]


def alert_clock(alerts: DataFrame) -> int | None:
    return latest_micros(alerts, "alert_timestamp")


def sales_clock(events: DataFrame) -> int | None:
    """Latest parsed event time of the lake events."""
    return latest_micros(events, parse_event_time(F.col("timestamp")))


def load_clock(events: DataFrame) -> int | None:
    return latest_micros(events, "processing_timestamp")


def lake_clock(listing: DataFrame) -> int | None:
    return latest_micros(listing, "modification_time")


# The same clocks as DuckDB scalar subqueries over the raw tables.
ALERT_CLOCK_SQL = "(SELECT max(CAST(alert_timestamp AS TIMESTAMP)) FROM fraud_alerts)"
LOAD_CLOCK_SQL = "(SELECT max(CAST(processing_timestamp AS TIMESTAMP)) FROM payment_events)"
LAKE_CLOCK_SQL = "(SELECT max(CAST(modification_time AS TIMESTAMP)) FROM lake_files)"


def _sales_clock_sql() -> str:
    from tillguard.operators.cleaning import EVENT_TIME_SQL
    return f"(SELECT max({EVENT_TIME_SQL}) FROM payment_events)"


SALES_CLOCK_SQL = _sales_clock_sql()
