"""Boundary cases on small invented rows, worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.helpers import T0, event, events_df, message
from tillguard.config import RiskConfig
from tillguard.operators import cleaning, quality, risk, rules, sales, windows

# One user's history: (seconds, amount, lat, lon, device, method, category)
HISTORY = [
    (0, 100, 40, -74, "A", "credit_card", "Books"),
    (600, 160, 40, -74, "A", "credit_card", "Books"),
    (720, 175, 41, -74, "A", "credit_card", "Books"),
    (750, 6000, 51, 0, "B", "cryptocurrency", "Books"),
    (780, 0.50, None, None, "B", "credit_card", "Books"),
    (900, 4000, 51, 0, "C", "credit_card", "gift_cards"),
    (900, 7000, 51, 0, "A", "credit_card", "Books"),
]
EXPECTED = [
    ((0.1, 0.1, 0.2, 0.2, 0.4), 0.165, "LOW"),
    ((0.6, 0.1, 0.2, 0.1, 0.1), 0.27, "LOW"),
    ((0.5, 0.3, 0.6, 0.1, 0.1), 0.37, "LOW"),
    ((0.95, 0.95, 0.9, 0.7, 0.8), 0.8875, "CRITICAL"),
    ((0.2, 0.6, 0.5, 0.1, 0.5), 0.375, "LOW"),
    ((0.5, 0.7, 0.3, 0.7, 0.6), 0.55, "MEDIUM"),
    ((0.8, 0.95, 0.3, 0.7, 0.1), 0.6525, "HIGH"),
]


def _history_events(spark):
    rows = []
    for i, (s, a, lat, lon, dev, method, cat) in enumerate(HISTORY):
        rows.append(event(i, s, amount=float(a), lat=lat, lon=lon, device=dev, browser="x",
                          method=method, category=cat))
    return events_df(spark, rows)


@pytest.mark.parametrize("cfg", [RiskConfig(), RiskConfig(bucket_seconds=300)])
def test_risk_factors_of_one_history(spark, cfg):
    got = risk.risk_scores(_history_events(spark), cfg).orderBy("transaction_id").collect()
    assert len(got) == len(EXPECTED)
    for row, (factors, score, level) in zip(got, EXPECTED):
        assert tuple(row[f] for f in risk.FACTORS) == factors
        assert row["fraud_score"] == pytest.approx(score, abs=1e-12)
        assert row["alert_level"] == level


def test_reason_text_lists_factors_above_cutoff(spark):
    got = risk.risk_scores(_history_events(spark)).orderBy("transaction_id").collect()
    assert got[0]["fraud_reason"] == "Multiple risk factors detected"
    assert got[3]["fraud_reason"] == ("Unusually high transaction amount; High spending velocity; "
                                      "Suspicious geographic location; Suspicious transaction pattern")


def test_chunked_history_equals_single_chunk(spark):
    # A hot user with many rows plus a few other users, some at equal times.
    rows = [event(i, (i * 37) % 500 + (i % 3), user="hot" if i % 4 else f"u{i % 5}",
                  amount=float(10 + (i * 13) % 90), device="D%d" % (i % 7 % 4), browser="b")
            for i in range(320)]
    df = events_df(spark, rows)
    base = risk.risk_scores(df).orderBy("transaction_id").collect()
    split = risk.risk_scores(df, RiskConfig(chunk_rows=100, bucket_seconds=60)).orderBy("transaction_id").collect()
    assert base == split
    short = RiskConfig(amount_history=5, device_history=3)
    assert risk.risk_scores(df, short).orderBy("transaction_id").collect() == risk.risk_scores(
        df, RiskConfig(amount_history=5, device_history=3, chunk_rows=5, bucket_seconds=60)
    ).orderBy("transaction_id").collect()


def test_daily_counters_reset_at_midnight(spark):
    night = dt.datetime(2026, 3, 10, 23, 59, 0)
    rows = [event(0, 0, ts_text=night.isoformat() + "Z"),
            event(1, 0, ts_text=(night + dt.timedelta(minutes=2)).isoformat() + "Z")]
    got = risk.daily_running_spend(events_df(spark, rows)).orderBy("transaction_id").collect()
    assert [(r[2], r[3]) for r in got] == [(0, Decimal("0.00")), (0, Decimal("0.00"))]


def test_clean_rounds_before_filtering(spark):
    rows = [event(i, i, amount=a) for i, a in enumerate([0.004, 0.005, 1e9, None])]
    got = cleaning.clean_transactions(events_df(spark, rows)).collect()
    assert [r["amount"] for r in got] == [Decimal("0.01")]


def test_event_time_forms(spark):
    texts = ["2026-03-10T12:00:00", "2026-03-10 12:00:00.5Z", "2026-03-10T07:00:00-05:00",
             "1773144000000", "2026-03-10", "garbage", "", "2026-02-30T00:00:00"]
    rows = [event(i, 0, ts_text=t) for i, t in enumerate(texts)]
    got = [r["transaction_timestamp"] for r in
           cleaning.clean_transactions(events_df(spark, rows)).orderBy("transaction_id").collect()]
    assert got[:3] == [T0, T0 + dt.timedelta(seconds=0.5), T0]
    assert got[3:] == [None] * 5


def test_high_amount_thresholds(spark):
    rows = [event(i, i, amount=a) for i, a in enumerate([2000, 2000.01, 4000, 4000.01])]
    got = rules.high_amount_alerts(cleaning.clean_transactions(events_df(spark, rows))) \
        .orderBy("transaction_id").collect()
    assert [(float(r["amount"]), r["fraud_score"], r["alert_level"]) for r in got] == [
        (2000.01, 0.7, "HIGH"), (4000.0, 0.7, "HIGH"), (4000.01, 0.9, "CRITICAL")]


@pytest.mark.parametrize("seconds,expected", [
    ([0, 1, 2], [(3, 0.6)]), ([0, 1, 2, 3, 4], [(5, 0.9)]), ([4, 5, 6], []),
])
def test_bursts(spark, seconds, expected):
    base = 1773144000  # a whole minute, so window edges fall on multiples of 5 s
    rows = [event(i, 0, ts_text=dt.datetime.utcfromtimestamp(base + s).isoformat() + "Z")
            for i, s in enumerate(seconds)]
    bursts = rules.rapid_bursts(cleaning.history_rows(events_df(spark, rows))).collect()
    assert [(b["transaction_count"], b["fraud_score"]) for b in bursts] == expected


def test_sliding_window_membership(spark):
    ev = event(0, 0, ts_text="2026-03-10T12:00:45Z")
    got = windows.live_category_metrics(windows.window_rows(events_df(spark, [ev]))).orderBy("window_start")
    starts = [r["window_start"] for r in got.collect()]
    assert starts == [dt.datetime(2026, 3, 10, 12, 0, 0), dt.datetime(2026, 3, 10, 12, 0, 30)]


@pytest.mark.parametrize("block_seconds", [None, 60, 120])
def test_anchored_windows(spark, block_seconds):
    rows = [event(i, s) for i, s in enumerate([10, 69, 70, 200])]
    got = windows.anchored_windows(windows.window_rows(events_df(spark, rows)), block_seconds=block_seconds)
    got = got.orderBy("window_start").collect()
    assert [(r["window_start"], r["window_end"], r["transaction_count"]) for r in got] == [
        (T0 + dt.timedelta(seconds=10), T0 + dt.timedelta(seconds=70), 2),
        (T0 + dt.timedelta(seconds=70), T0 + dt.timedelta(seconds=200), 1),
    ]


def test_anchored_windows_across_dense_blocks(spark):
    # Events every 7 s, denser than the window, so no gap splits the order; small
    # blocks force the chain to be resolved by composing block functions.
    rows = [event(i, 7 * i + (i % 3), amount=float(1 + i % 5)) for i in range(400)]
    one = windows.anchored_windows(windows.window_rows(events_df(spark, rows)), block_seconds=10 ** 6)
    many = windows.anchored_windows(windows.window_rows(events_df(spark, rows)), block_seconds=90)
    assert sorted(one.collect()) == sorted(many.collect())
    assert one.count() > 40


def test_duplicate_and_null_ids(spark):
    ids = ["a", "a", "a", "b", None, None]
    rows = [event(i, i, transaction_id=t) for i, t in enumerate(ids)]
    r = quality.table_checks(events_df(spark, rows)).first()
    assert (r["duplicate_ids"], r["null_transaction_ids"], r["total_records"]) == (2, 2, 6)


def test_sales_overview_fixture(spark):
    data = [(100, "Electronics", "user1"), (200, "Clothing", "user2"), (150, "Electronics", "user1"),
            (300, "Books", "user3"), (250, "Electronics", "user2")]
    rows = [event(i, i, amount=float(a), category=c, user=u) for i, (a, c, u) in enumerate(data)]
    clean = cleaning.clean_transactions(events_df(spark, rows))
    r = sales.sales_overview(clean).first()
    assert (float(r["total_revenue"]), r["avg_transaction_value"], r["unique_users"],
            r["total_transactions"], r["top_category"]) == (1000.0, 200.0, 3, 5, "Electronics")
    shares = {(x["dimension"], x["value"]): x["share_percent"] for x in sales.sales_breakdown(clean).collect()}
    assert shares[("category", "Electronics")] == pytest.approx(50.0)
    assert shares[("category", "Books")] == pytest.approx(30.0)


def test_growth_series(spark):
    revenue = [2450.50, 3890.75, 3120.25, 5670.80, 4230.60]
    rows = [event(i, 60 * i, amount=a) for i, a in enumerate(revenue)]
    events = events_df(spark, rows)
    r = windows.window_rows(events)
    kpis = windows.window_kpis(windows.window_summary(windows.flag_fraud(r, events)),
                               windows.window_top_categories(r), windows.window_top_products(r))
    growth = [round(x["revenue_growth_rate"], 2) for x in kpis.orderBy("timestamp").collect()]
    assert growth == [0.0, 58.77, -19.8, 81.74, -25.4]


def test_validation_issues(spark):
    from tillguard.sources.topic import validate_rows

    # Invented messages for the test.
    msgs = [
        message(0, {"transaction_id": "order-7", "user_id": "ada", "amount": 12.5,
                    "timestamp": "2026-03-10T12:00:00.123456+00:00"}),
        message(1, {"transaction_id": "", "user_id": "bo", "amount": -3, "timestamp": "2026-03-10T12:00:00Z\n"}),
        message(2, {"transaction_id": "x", "user_id": "y", "amount": 0, "timestamp": "2026-03-10 12:00:00"}),
        message(3, {"transaction_id": "x", "user_id": "y", "amount": "12,50"}),
        message(4, "not json"),
    ]
    df = spark.createDataFrame(msgs, "key binary, value binary, topic string, partition int, offset bigint, "
                                     "timestamp timestamp, timestampType int")
    got = {r["offset"]: r["issues"] for r in validate_rows(df).collect()}
    assert got[0] == []
    assert got[1] == ["Missing transaction_id", "Invalid amount value", "Invalid timestamp format"]
    assert got[2] == ["Missing amount", "Invalid amount value"]
    assert got[3] == ["Missing timestamp", "Invalid amount type"]
    assert got[4] == ["Missing transaction_id", "Missing user_id", "Missing amount", "Missing timestamp"]
