"""Warehouse tables over the lake: conforming and daily loads.

Tables are partitioned Parquet folders. Loads replace whole partitions with
dynamic partition overwrite, so reruns are idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.functions import as_time, parse_event_time, to_cents
from tillguard.sources import result_files


def conform_transactions(events: DataFrame, load_time) -> DataFrame:
    """Lake events in the warehouse transaction table's columns and types."""
    t = as_time(load_time)
    return events.select(
        "transaction_id", "user_id", "user_email", "user_name", "product_id", "product_name",
        "product_category", to_cents(F.col("amount")).alias("amount"), "currency", "payment_method",
        "status", parse_event_time(F.col("timestamp")).alias("transaction_timestamp"), "location",
        "behavior_pattern", "session_id", "device_type", "browser", "ip_address",
        F.coalesce(F.col("processing_timestamp"), t).alias("processing_timestamp"),
        t.alias("created_at"),
    )


def _day_of_path(path) -> F.Column:
    y = F.regexp_extract(path, r"year=(\d+)", 1).cast("int")
    m = F.regexp_extract(path, r"month=(\d+)", 1).cast("int")
    d = F.regexp_extract(path, r"day=(\d+)", 1).cast("int")
    return F.make_date(y, m, d)


def _overwrite_day(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_date").parquet(path))


def load_day(spark: SparkSession, events: DataFrame, files: DataFrame, day: dt.date,
             load_time, tables_dir: str) -> DataFrame:
    """Load one UTC day into the three warehouse tables under ``tables_dir``.

    Each table's ``load_date`` partition is replaced, so running the same day
    twice leaves the same contents. A source without input loads nothing and
    is reported with ``has_files = false``; the others still load.
    """
    d = F.lit(day)
    tx = conform_transactions(
        events.where((F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day)),
        load_time,
    ).withColumn("load_date", d)
    dated = files.where(_day_of_path(F.col("path")) == d)
    alerts = result_files.conform_alerts(dated).withColumn("load_date", d)
    windows = result_files.conform_windows(dated).withColumn("load_date", d)
    counts = []
    for name, df, source in (
        ("raw_transactions", tx, tx),
        ("fraud_alerts", alerts, dated.where(result_files.zone_of(F.col("path")) == "fraud_alerts")),
        ("analytics_results", windows, dated.where(result_files.zone_of(F.col("path")) == "analytics")),
    ):
        staged = df.cache()
        n = staged.count()
        has_files = n > 0 or not source.isEmpty()
        if n > 0:
            _overwrite_day(staged, f"{tables_dir}/{name}")
        else:  # a reload without rows empties the day
            staged.drop("load_date").write.mode("overwrite").parquet(f"{tables_dir}/{name}/load_date={day}")
        staged.unpersist()
        counts.append((name, n, has_files))
    return spark.createDataFrame(counts, "table_name string, record_count bigint, has_files boolean")


def conform_transactions_sql(load_time_sql: str) -> str:
    from tillguard.operators.cleaning import CENTS_SQL, EVENT_TIME_SQL

    return f"""
SELECT transaction_id, user_id, user_email, user_name, product_id, product_name, product_category,
       {CENTS_SQL} AS amount, currency, payment_method, status, {EVENT_TIME_SQL} AS transaction_timestamp,
       location, behavior_pattern, session_id, device_type, browser, ip_address,
       coalesce(CAST(processing_timestamp AS TIMESTAMP), {load_time_sql}) AS processing_timestamp,
       {load_time_sql} AS created_at
FROM payment_events
"""


def load_day_sql(day_sql: str) -> str:
    from tillguard.sources.result_files import _RECORDS_SQL

    path_day = ("make_date(CAST(regexp_extract(path, 'year=(\\d+)', 1) AS INTEGER), "
                "CAST(regexp_extract(path, 'month=(\\d+)', 1) AS INTEGER), "
                "CAST(regexp_extract(path, 'day=(\\d+)', 1) AS INTEGER))")
    zone = "nullif(regexp_extract(path, 'processed/([^/]+)/', 1), '')"
    return f"""
WITH e AS (SELECT count(*) AS n FROM payment_events
           WHERE make_date(year, month, day) = {day_sql}),
r AS (SELECT zone, count(*) AS n FROM ({_RECORDS_SQL}) WHERE {path_day} = {day_sql} GROUP BY zone),
f AS (SELECT {zone} AS zone, count(*) AS n FROM result_files WHERE {path_day} = {day_sql} GROUP BY 1)
SELECT 'raw_transactions' AS table_name, (SELECT n FROM e) AS record_count, (SELECT n FROM e) > 0 AS has_files
UNION ALL
SELECT 'fraud_alerts', coalesce((SELECT n FROM r WHERE zone = 'fraud_alerts'), 0),
       coalesce((SELECT n FROM r WHERE zone = 'fraud_alerts'), 0) > 0 OR coalesce((SELECT n FROM f WHERE zone = 'fraud_alerts'), 0) > 0
UNION ALL
SELECT 'analytics_results', coalesce((SELECT n FROM r WHERE zone = 'analytics'), 0),
       coalesce((SELECT n FROM r WHERE zone = 'analytics'), 0) > 0 OR coalesce((SELECT n FROM f WHERE zone = 'analytics'), 0) > 0
"""
