"""User risk profiles, detector agreement and the sales report on rows worked out by hand."""

import datetime as dt

from tests.helpers import event, events_df
from tillguard.operators import cleaning, risk
from tillguard.plans import reports

SCORED = ("transaction_id string, user_id string, amount decimal(10,2), transaction_timestamp timestamp, "
          "fraud_score double, alert_level string")
NOON = dt.datetime(2026, 3, 10, 12, 0, 0)


def scored(spark, rows):
    """Invented scored rows: id, user, amount, seconds after noon, score, level."""
    return spark.createDataFrame(
        [(i, u, a, NOON + dt.timedelta(seconds=s), f, level) for i, u, a, s, f, level in rows], SCORED)


def test_user_risk_profile(spark):
    from decimal import Decimal as D

    rows = [("a", "u", D(5), 0, 0.85, "CRITICAL"), ("b", "u", D(5), 9, 0.4, "MEDIUM"), ("d", "u", D(5), 9, 0.1, "LOW"),
            ("c", "u", D(5), 9, 0.7, "HIGH"), ("e", "U ", D(5), 0, 0.39, "LOW")]
    got = {r.user_id: tuple(r)[1:] for r in risk.user_risk_profile(scored(spark, rows)).collect()}
    assert got == {"u": (4, 1, 1, 1, 0.1, 0.75), "U ": (1, 0, 0, 0, 0.39, 0.0)}


def test_detector_agreement(spark):
    from decimal import Decimal as D

    rows = [("a", "u", D("2000.01"), 0, 0.5, "MEDIUM"), ("b", "u", D(1), 4.9, 0.1, "LOW"), ("c", "u", D(1), 2, 0.1, "LOW"),
            ("d", "u", D(2000), 5, 0.4, "MEDIUM"), ("e", "v", D(1), 3, 0.1, "LOW"), ("f", "v", D(3000), 86400, 0.1, "LOW")]
    got = sorted(tuple(r) for r in risk.detector_agreement(scored(spark, rows)).collect())
    assert got == [(dt.date(2026, 3, 10), 5, 3, 2, 1, 1), (dt.date(2026, 3, 11), 1, 1, 0, 0, 0)]


def test_saved_sales_report(spark, tmp_path):
    day = 86400
    clean = cleaning.clean_transactions(events_df(spark, [event(i, -i * day, amount=10.0 * (i + 1)) for i in range(9)]))
    alerts = spark.createDataFrame(
        [("t0001", "u1", 0.9, "CRITICAL", NOON, NOON)],
        "transaction_id string, user_id string, fraud_score double, alert_level string, alert_timestamp timestamp, "
        "created_at timestamp").selectExpr("*", "cast(10 as decimal(10,2)) as amount", "'made up' as fraud_reason")
    report = reports.sales_report(clean, alerts, int(NOON.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000))
    got = reports.saved_document(report, str(tmp_path / "report")).first()
    assert got == report.first() and got.report_time == NOON
    assert [d.sale_date for d in got.sales_days] == [dt.date(2026, 3, 4) + dt.timedelta(days=i) for i in range(7)]
    assert len(got.fraud_days) == 1 and [p["rank"] for p in got.top_products] == [1, 2, 3]
