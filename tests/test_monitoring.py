"""Monitoring and health jobs on a few invented rows, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import T0, event, events_df
from tillguard.operators import feed, health
from tillguard.operators.cleaning import clean_transactions
from tillguard.plans import reports

ALERTS = ("alert_id string, transaction_id string, user_id string, amount double, fraud_reason string, "
          "fraud_score double, alert_level string, alert_timestamp timestamp, created_at timestamp")


def _alert(i, seconds, level="HIGH"):
    at = T0 + dt.timedelta(seconds=seconds)
    return (f"a{i}", f"t{i:04d}", "u1", 50.0, "Rapid transactions", 0.7, level, at, at)


def test_a_failed_check_leaves_the_others_standing(spark):
    alerts = spark.createDataFrame([_alert(i, i, "CRITICAL") for i in range(3)], ALERTS)
    clean = clean_transactions(events_df(spark, [event(i, seconds=i) for i in range(3)]))
    whole = reports.fraud_monitoring_run(alerts, clean, T0 + dt.timedelta(seconds=5)).first()
    assert whole.latency_ok is True and whole.detection_healthy is not None
    broken = clean.withColumn("transaction_timestamp", F.when(
        F.raise_error(F.lit("unreadable")).isNull(), F.col("transaction_timestamp")))
    row = reports.fraud_monitoring_run(alerts, broken, T0 + dt.timedelta(seconds=5)).first()
    assert row.latency_ok is None
    assert (row.detection_healthy, row.escalate) == (whole.detection_healthy, whole.escalate)
    assert row.status == ("critical" if row.escalate else "warning")


def test_throughput_counts_both_edges_of_the_hour_and_prunes_by_partition(spark, tmp_path, capsys):
    # Arrivals in seconds after 12:00; as of 13:00 the span is [12:00, 13:00].
    rows = [event(i, arrival=a) for i, a in enumerate([-1, 0, 2999, 3000, 3600, 3601])]
    rows.append(event(9, arrival=60, year=None, month=None, day=None, hour=None))
    events_df(spark, rows).write.partitionBy("year", "month", "day", "hour").parquet(str(tmp_path / "lake"))
    events = spark.read.parquet(str(tmp_path / "lake"))
    got = health.throughput(events, spark.createDataFrame([], ALERTS), T0 + dt.timedelta(hours=1))
    row = got.first()
    assert (row.transactions_last_hour, row.transactions_last_10min, row.low_volume) == (5, 2, True)
    capsys.readouterr()
    got.explain("formatted")
    filters = next(line for line in capsys.readouterr().out.splitlines() if line.startswith("PartitionFilters"))
    assert "hour" in filters and "year" in filters


def test_processing_rate_of_the_latest_transactions(spark):
    events = events_df(spark, [event(i, seconds=60 * i) for i in range(5)])
    as_of = T0 + dt.timedelta(minutes=4)
    row = feed.processing_rate(feed.latest_transactions(events, as_of, n=3), as_of).first()
    assert (row.buffered, row.oldest) == (3, T0 + dt.timedelta(minutes=2))
    assert row.rate_per_minute == pytest.approx(1.5)
