"""Cleaning of archived lake events and the row sets other operators share.

``clean_events`` types money and event time and keeps rows with an id and a
positive amount. ``first_arrivals`` keeps the earliest delivery of each
transaction, since the lake holds redelivered copies and later replays.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillguard.functions import is_valid_email, parse_event_time, to_cents

CLEAN_COLUMNS = [
    "transaction_id", "user_id", "user_email", "product_id", "product_name",
    "product_category", "amount", "payment_method", "status", "transaction_timestamp",
    "country", "state", "device_type", "browser", "session_id", "processing_timestamp",
    "data_quality_score", "is_valid_email",
]


def clean_events(events: DataFrame) -> DataFrame:
    """Typed events: amount as DECIMAL(10,2), parsed ``transaction_timestamp``.

    Keeps rows with a non-null id (empty text included) and a positive amount
    after rounding to cents; rows with an unparsable time are kept. Every
    other column is passed through, with country, state and coordinates
    lifted out of ``location``.
    """
    amount = to_cents(F.col("amount"))
    return (
        events.select(
            "transaction_id", "user_id", "user_email", "user_name", "product_id",
            "product_name", "product_category", amount.alias("amount"), "currency",
            "payment_method", "status",
            parse_event_time(F.col("timestamp")).alias("transaction_timestamp"),
            F.col("location.country").alias("country"),
            F.col("location.state").alias("state"),
            F.col("location.latitude").alias("latitude"),
            F.col("location.longitude").alias("longitude"),
            "behavior_pattern", "session_id", "device_type", "browser", "ip_address",
            "kafka_timestamp", "processing_timestamp",
        )
        .where(F.col("transaction_id").isNotNull() & (F.col("amount") > 0))
        .withColumn(
            "data_quality_score",
            F.when(F.col("amount") > 10000, F.lit(0.8)).otherwise(F.lit(1.0)),
        )
        .withColumn("is_valid_email", is_valid_email(F.col("user_email")))
    )


def clean_transactions(events: DataFrame) -> DataFrame:
    """The cleaned transaction table with its quality flags."""
    return clean_events(events).select(*CLEAN_COLUMNS)


# Copies delivered at the same instant are told apart by their content, in
# this order, so that the surviving copy is the same on every run.
ARRIVAL_TIE_BREAK = (
    "user_id", "transaction_timestamp", "amount", "product_id", "product_name", "product_category",
    "payment_method", "status", "device_type", "browser", "country", "state", "latitude",
    "longitude", "user_email", "session_id",
)


def first_arrivals(clean: DataFrame, required: Iterable[str] = (), keep: Iterable[str] = ()) -> DataFrame:
    """One row per non-empty ``transaction_id``: its earliest delivery.

    Rows missing any ``required`` column are dropped first. The ranking is a
    ``row_number() == 1`` filter, which Spark plans as a group limit applied
    before and after the shuffle, so duplicates collapse map-side.

    With ``keep`` (columns of ``ARRIVAL_TIE_BREAK``), only the id and these
    columns are returned, and no column after the last of them is shuffled:
    copies that are told apart only there are alike in all that is kept.
    """
    keep = tuple(keep)
    tie_break = ARRIVAL_TIE_BREAK[:1 + max(map(ARRIVAL_TIE_BREAK.index, keep))] if keep else ARRIVAL_TIE_BREAK
    cond = F.col("transaction_id") != ""
    for name in required:
        cond = cond & F.col(name).isNotNull()
    order = Window.partitionBy("transaction_id").orderBy(
        F.col("processing_timestamp").asc_nulls_last(),
        F.col("kafka_timestamp").asc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in tie_break],
    )
    first = (
        clean.where(cond)
        .withColumn("_arrival", F.row_number().over(order))
        .where(F.col("_arrival") == 1)
        .drop("_arrival")
    )
    return first.select("transaction_id", *keep) if keep else first


def history_rows(events: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Rows a user's history is built from: clean, first arrival, with user and time (see ``first_arrivals``)."""
    return first_arrivals(clean_events(events), ("user_id", "transaction_timestamp"), keep)


# DuckDB statements stating the same row sets over the raw tables. Amounts go
# through their shortest text form so that rounding matches Spark's.
CENTS_SQL = "TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2))"
EVENT_TIME_SQL = (
    "CASE WHEN regexp_matches(\"timestamp\", '^\\d{4}-\\d{2}-\\d{2}[T ]([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d(\\.\\d{1,6})?(Z|[+-]\\d{2}:\\d{2})?$') "
    "THEN CAST(TRY_CAST(CASE WHEN regexp_matches(\"timestamp\", '(Z|[+-]\\d{2}:\\d{2})$') THEN \"timestamp\" "
    "ELSE \"timestamp\" || 'Z' END AS TIMESTAMPTZ) AS TIMESTAMP) END"
)
EMAIL_SQL = "regexp_full_match(user_email, '^[A-Za-z0-9+_.-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}$')"

CLEAN_EVENTS_SQL = f"""
SELECT transaction_id, user_id, user_email, user_name, product_id, product_name, product_category,
       {CENTS_SQL} AS amount, currency, payment_method, status,
       {EVENT_TIME_SQL} AS transaction_timestamp,
       location.country AS country, location.state AS state,
       location.latitude AS latitude, location.longitude AS longitude,
       behavior_pattern, session_id, device_type, browser, ip_address,
       CAST(kafka_timestamp AS TIMESTAMP) AS kafka_timestamp,
       CAST(processing_timestamp AS TIMESTAMP) AS processing_timestamp,
       CASE WHEN {CENTS_SQL} > 10000 THEN 0.8 ELSE 1.0 END::DOUBLE AS data_quality_score,
       {EMAIL_SQL} AS is_valid_email
FROM payment_events
WHERE transaction_id IS NOT NULL AND {CENTS_SQL} > 0
"""

CLEAN_TRANSACTIONS_SQL = f"""
SELECT {", ".join(CLEAN_COLUMNS)} FROM ({CLEAN_EVENTS_SQL})
"""


_TIE_SQL = ", ".join(f"{c} NULLS FIRST" for c in ARRIVAL_TIE_BREAK)


def first_arrivals_sql(required: Iterable[str] = ()) -> str:
    cond = " AND ".join(["transaction_id <> ''"] + [f"{c} IS NOT NULL" for c in required])
    return f"""
SELECT * FROM ({CLEAN_EVENTS_SQL}) WHERE {cond}
QUALIFY row_number() OVER (PARTITION BY transaction_id
                           ORDER BY processing_timestamp, kafka_timestamp, {_TIE_SQL}) = 1
"""


HISTORY_ROWS_SQL = first_arrivals_sql(("user_id", "transaction_timestamp"))
