"""Upkeep of stored tables on invented rows: nothing is lost or repeated, also after a stop midway."""

import contextlib
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import event, events_df
from tillguard.plans import maintenance, warehouse
from tillguard.sources import versioned


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="tables-")


@contextlib.contextmanager
def stopped(monkeypatch):
    """Jobs inside fail at the moment they would publish their result."""
    def fail(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(versioned, "publish", fail)
        yield


def _lake(spark, folder, loads=4):
    path = os.path.join(folder, "lake")
    rows = [event(i, 1800 * (i % 4), amount=float("nan") if i % 5 else None, user=None if i % 3 else "u") for i in range(40)]
    for k in range(loads):
        versioned.append(events_df(spark, rows[k::loads] + rows[:1]), path, maintenance.HOURS)
    return path


def test_small_files_are_merged(spark, folder, monkeypatch):
    path = _lake(spark, folder)
    before = _rows(versioned.read_current(spark, path))
    with stopped(monkeypatch):
        maintenance.compact(spark, path)
    assert _rows(versioned.read_current(spark, path)) == before
    got = {r.hour: tuple(r)[4:] for r in maintenance.compact(spark, path).collect()}
    assert _rows(versioned.read_current(spark, path)) == before
    assert sum(n for n, _, _ in got.values()) == len(before) == 44
    assert all(2 <= files <= 4 and after == 1 for _, files, after in got.values())
    folders = versioned.current_folders(spark, path)
    again = maintenance.compact(spark, path).collect()
    assert versioned.current_folders(spark, path) == folders and all(r.files_before == 1 for r in again)
    assert versioned.retired_files(spark, path).count() > 0


def test_large_partitions_keep_several_files(spark, folder):
    path = _lake(spark, folder, loads=6)
    before = _rows(versioned.read_current(spark, path))
    lengths = versioned.stored_files(spark, path, versioned.current_folders(spark, path), maintenance.HOURS)
    target = int(lengths.agg(F.max("length")).first()[0] * 1.5)
    got = maintenance.compact(spark, path, target_bytes=target).collect()
    assert _rows(versioned.read_current(spark, path)) == before
    assert all(1 <= r.files_after < r.files_before for r in got)
    folders = versioned.current_folders(spark, path)
    maintenance.compact(spark, path, target_bytes=target)
    assert versioned.current_folders(spark, path) == folders


def test_whole_partitions_are_merged_without_looking_up_files(spark, folder, monkeypatch):
    path = _lake(spark, folder)
    before = _rows(versioned.read_current(spark, path))
    monkeypatch.delattr(maintenance, "_place")
    assert all(r.files_after == 1 for r in maintenance.compact(spark, path).collect())
    assert _rows(versioned.read_current(spark, path)) == before


def test_retention_changes_the_stored_tables(spark, folder, monkeypatch):
    as_of = dt.datetime(2026, 3, 20, 12)
    cutoff = as_of - dt.timedelta(days=5)
    times = [cutoff, cutoff - dt.timedelta(microseconds=1), None, cutoff - dt.timedelta(days=9), as_of]
    rows = [event(i, ts_text="" if t is None else t.isoformat(timespec="microseconds") + "Z") for i, t in enumerate(times)]
    stored = warehouse.conform_transactions(events_df(spark, rows), as_of)
    maintenance.store_table(stored, folder, "raw_transactions")
    maintenance.store_table(stored.select("transaction_id", F.col("transaction_timestamp").alias("alert_timestamp")).limit(0),
                            folder, "fraud_alerts")
    with stopped(monkeypatch):
        maintenance.apply_retention(spark, folder, as_of, days=5)
    assert maintenance.read_stored(spark, folder, "raw_transactions").count() == 5
    counts = lambda: {tuple(r) for r in maintenance.apply_retention(spark, folder, as_of, days=5).collect()}
    assert counts() == {("raw_transactions", 3, 2), ("fraud_alerts", 0, 0)}
    left = maintenance.read_stored(spark, folder, "raw_transactions")
    assert {r[0] for r in left.select("transaction_id").collect()} == {"t0000", "t0002", "t0004"}
    assert left.columns == stored.columns
    assert counts() == {("raw_transactions", 3, 0), ("fraud_alerts", 0, 0)}


def test_repeated_loads_are_repaired(spark, folder):
    at = lambda hours: dt.datetime(2026, 3, 10) + dt.timedelta(hours=hours)
    alerts = "alert_id string, amount int, alert_timestamp timestamp, created_at timestamp"
    rows = [("a", 1, at(0), at(5)), ("a", 2, at(30), at(3)), ("a", 3, at(60), at(4)), ("b", 4, at(60), at(4)),
            (None, 5, None, at(1)), (None, 5, None, at(1)), ("", 6, at(0), at(1)), ("", 6, at(0), at(1)),
            ("c", 7, None, at(2)), ("c", 7, None, at(2)), ("A", 8, at(0), at(9))]
    maintenance.store_table(spark.createDataFrame(rows, alerts), folder, "fraud_alerts")
    payments = warehouse.conform_transactions(events_df(spark, [event(k % 3, arrival=k) for k in range(7)]), at(0))
    maintenance.store_table(payments, folder, "raw_transactions")
    log = maintenance.deduplicate(spark, folder)
    base = dt.datetime(2026, 3, 10, 12)
    assert sorted(map(tuple, log.collect())) == [
        ("fraud_alerts", "a", 2, at(3)), ("fraud_alerts", "c", 1, at(2)), ("raw_transactions", "t0000", 2, base),
        ("raw_transactions", "t0001", 1, base + dt.timedelta(seconds=1)), ("raw_transactions", "t0002", 1, base + dt.timedelta(seconds=2))]
    left = maintenance.read_stored(spark, folder, "fraud_alerts").collect()
    assert sorted(r.amount for r in left) == [2, 4, 5, 5, 6, 6, 7, 8]
    assert maintenance.read_stored(spark, folder, "raw_transactions").count() == 3
    assert maintenance.deduplicate(spark, folder).count() == 0
