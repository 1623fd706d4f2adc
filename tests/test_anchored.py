"""Event-anchored windows over uneven time."""

import datetime as dt
from decimal import Decimal

import numpy as np

from tillguard.operators import anchored

T = dt.datetime(2026, 3, 10, 12, 0, 0)
SCHEMA = "transaction_id string, amount decimal(10,2), transaction_timestamp timestamp"


def _walk(times, size=60):
    """Windows by a plain walk over the ordered times: start, end and count."""
    windows, start, count = [], None, 0
    for t in sorted(times):
        if start is not None and t >= start + dt.timedelta(seconds=size):
            windows.append((start, t, count))
            start, count = None, 0
        start, count = start or t, count + 1
    return windows


def test_a_stray_event_and_a_rush_keep_blocks_small(spark):
    # Invented times: one event in 1970, a quiet day and one busy minute.
    quiet = [T + dt.timedelta(seconds=431 * i) for i in range(200)]
    rush = [T + dt.timedelta(hours=3, seconds=i) for i in range(50)]
    stray = dt.datetime(1970, 1, 2)
    length = []
    for times in (quiet + rush, [stray, *quiet, *rush]):
        rows = spark.createDataFrame([(f"t{i:04d}", Decimal(1), t) for i, t in enumerate(times)], SCHEMA)
        ev = rows.selectExpr("unix_micros(transaction_timestamp) as _us")
        length.append(anchored._block_length(ev, 60_000_000, 6_000))
        got = anchored.anchored_windows(rows, moments_per_block=6_000).collect()
        assert sorted((r.window_start, r.window_end, r.transaction_count) for r in got) == _walk(times)
    assert length[0] == length[1]
    assert length[0] <= 6_000 // 50 * 60_000_000


def test_windows_over_many_blocks_with_busy_moments(spark):
    # Invented times: crowded seconds, gaps and a moment that thousands of events share.
    random = np.random.default_rng(5)
    seconds = [*random.integers(0, 3_000, 400).tolist(), *[777] * 3_000, *random.integers(9_000, 9_400, 200).tolist()]
    times = [T + dt.timedelta(seconds=s) for s in seconds]
    rows = spark.createDataFrame([(f"t{i}", Decimal(i % 700) / 100, t) for i, t in enumerate(times)], SCHEMA)
    want = _walk(times)
    for block_seconds in (60, 500, None):
        got = anchored.anchored_windows(rows, block_seconds=block_seconds).collect()
        assert sorted((r.window_start, r.window_end, r.transaction_count) for r in got) == want
        sales = {r.window_start: r.total_sales for r in got}
        assert sales == {start: sum(Decimal(i % 700) / 100 for i, t in enumerate(times) if start <= t < end)
                         for start, end, _ in want}
