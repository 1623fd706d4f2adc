"""Round trips, idempotent loads, retention boundaries and sketch accuracy."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests.helpers import T0, event, events_df
from tillguard.operators import cleaning, rules, windows
from tillguard.plans import warehouse
from tillguard.sources import lake, topic
from tillguard.sources.topic import ALERT_MESSAGE_FIELDS, WIRE_FIELDS, WIRE_SCHEMA


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(repr(x) for x in r))


def test_published_transactions_decode_to_their_rows(spark, sf001):
    # Invented rows with non-ASCII text, nulls and a missing location.
    rows = [event(0, 0, user="ü-ser", category="Books ", lat=None, lon=None),
            event(1, 5, amount=None), event(2, 9, user=None)]
    for df in (events_df(spark, rows), spark.read.parquet(f"{sf001}/payment_events.parquet")):
        messages = topic.publish_transactions(df)
        decoded = topic.decode_messages(messages, WIRE_SCHEMA).drop("key")
        assert _rows(decoded) == _rows(df.select(*WIRE_FIELDS))
        keys = messages.select(F.col("key").cast("string").alias("k"))
        assert _rows(keys) == _rows(df.select(F.col("transaction_id").alias("k")))


def test_published_alerts_decode_to_their_rows(spark, sf001):
    alerts = rules.combined_alerts(spark.read.parquet(f"{sf001}/payment_events.parquet"))
    schema = ("transaction_id string, user_id string, amount decimal(10,2), fraud_reason string, "
              "fraud_score double, alert_level string, alert_timestamp timestamp")
    decoded = topic.decode_messages(topic.encode_alerts(alerts), schema).drop("key")
    assert _rows(decoded) == _rows(alerts.select(*ALERT_MESSAGE_FIELDS))


def test_load_day_is_idempotent(spark, sf001):
    events = spark.read.parquet(f"{sf001}/payment_events.parquet")
    files = spark.read.parquet(f"{sf001}/result_files.parquet")
    day = dt.date(2026, 3, 15)
    tables = tempfile.mkdtemp(prefix="warehouse-")
    first = warehouse.load_day(spark, events, files, day, T0, tables).collect()
    snapshot = {n: _rows(spark.read.parquet(os.path.join(tables, n))) for n in os.listdir(tables)}
    second = warehouse.load_day(spark, events, files, day, T0, tables).collect()
    assert first == second
    assert {n: _rows(spark.read.parquet(os.path.join(tables, n))) for n in os.listdir(tables)} == snapshot


def test_partitioned_write_layout(spark):
    rows = [event(0, 0), event(1, 3600), event(2, 0, ts_text="not a time")]
    clean = cleaning.clean_transactions(events_df(spark, rows)).select("transaction_id", "transaction_timestamp")
    out = os.path.join(tempfile.mkdtemp(prefix="lake-"), "t")
    lake.write_partitioned(clean, out)
    assert os.path.isdir(os.path.join(out, "year=2026", "month=3", "day=10", "hour=12"))
    assert os.path.isdir(os.path.join(out, "year=2026", "month=3", "day=10", "hour=13"))
    back = spark.read.schema("transaction_id string, transaction_timestamp timestamp, year int, month int, "
                             "day int, hour int").parquet(out)
    assert back.count() == 3 and back.where(F.col("hour").isNull()).count() == 1


def test_read_lake_keeps_only_requested_days(spark, sf001):
    events = spark.read.parquet(f"{sf001}/payment_events.parquet")
    got = lake.read_lake(events, dt.date(2026, 3, 10), dt.date(2026, 3, 12))
    days = {(r[0], r[1], r[2]) for r in got.select("year", "month", "day").distinct().collect()}
    assert days == {(2026, 3, 10), (2026, 3, 11), (2026, 3, 12)}
    want = events.where((F.col("day") >= 10) & (F.col("day") <= 12) & (F.col("month") == 3)).count()
    assert got.count() == want


def test_approximate_distinct_counts_within_tolerance(spark, sf001):
    rows = windows.window_rows(spark.read.parquet(f"{sf001}/payment_events.parquet"))
    keys = ["product_category", "window_start"]
    exact = windows.live_category_metrics(rows).select(*keys, "unique_users", "unique_products")
    approx = windows.live_category_metrics(rows, approximate=True).select(
        *keys, F.col("unique_users").alias("au"), F.col("unique_products").alias("ap"))
    cond = exact["product_category"].eqNullSafe(approx["product_category"]) & (
        exact["window_start"] == approx["window_start"])
    both = exact.join(approx, cond, "full").collect()
    assert all(r["au"] is not None and r["unique_users"] is not None for r in both)
    for r in both:
        for e, a in ((r["unique_users"], r["au"]), (r["unique_products"], r["ap"])):
            if e <= 10:
                assert a == e
            assert abs(a - e) <= 0.25 * e
    within = sum(abs(r["au"] - r["unique_users"]) <= 0.1 * r["unique_users"] for r in both)
    assert within >= 0.99 * len(both)
