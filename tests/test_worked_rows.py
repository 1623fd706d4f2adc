"""Rules, sales marts and alert monitoring on a few invented rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.helpers import T0, event, events_df
from tillguard.operators import monitoring, rules, sales
from tillguard.operators.cleaning import clean_transactions

DAY = 86_400
TODAY, YESTERDAY = dt.date(2026, 3, 10), dt.date(2026, 3, 9)


def _rows(df):
    """All rows as tuples, in a fixed order, without the last digits of floats."""
    return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("others, expected", [(96, True), (97, False)])
def test_repeat_buyer_looks_back_a_hundred_rows(spark, others, expected):
    # Four purchases of one user, then other users', then the user's fifth: its hundred rows before hold four or three.
    rows = [event(i, seconds=i, user="u") for i in range(4)]
    rows += [event(10 + i, seconds=10 + i, user=f"v{i}") for i in range(others)]
    rows += [event(900, seconds=900, user="u"), event(901, seconds=901, user=None)]
    got = {r.transaction_id: r.repeat_buyer for r in rules.repeat_buyer(events_df(spark, rows)).collect()}
    assert len(got) == others + 5 and got["t0900"] is expected
    assert not any(flag for i, flag in got.items() if i != "t0900")


def test_rule_score_adds_what_fired(spark):
    rows = [
        event(1, 1, "a", 2000), event(2, 2, "b", 2000.01), event(3, 3, "c", method="cryptocurrency"),
        event(4, 4, "d", method="cryptocurrency", category="gift_cards"), event(5, 5, "e", method="Cryptocurrency"),
        event(6, 6, "f", category="prepaid_cards"), *[event(10 + i, 10 + i, "g") for i in range(4)],
        event(20, 20, "g", 3000, method="cryptocurrency", category="prepaid_cards"),
    ]
    high, method, category, repeat = (
        "High amount transaction", "Suspicious payment method", "Suspicious product category", "Multiple rapid transactions")
    got = {r.transaction_id: tuple(r)[1:] for r in rules.rule_score(events_df(spark, rows)).collect()}
    nothing = (0.0, False, [])
    assert got == {
        "t0001": nothing, "t0002": (0.7, True, [high]), "t0003": (0.5, False, [method]), "t0004": (0.8, True, [method, category]),
        "t0005": nothing, "t0006": (0.3, False, [category]), **{f"t{i:04d}": nothing for i in range(10, 14)},
        "t0020": (1.9, True, [high, method, category, repeat]),
    }


def test_user_behavior_counts_days_from_first_to_last(spark):
    rows = [
        event(1, 0, "u", 10, category="A"), event(1, 0, "u", 10, category="A"), event(2, 1.5 * DAY, "u", 25.5, category="B", session_id="s2"),
        event(3, 5, None, 7, category=None), event(4, 5, "w", 3, ts_text="not a time"),
    ]
    got = {r.user_id: tuple(r)[1:] for r in sales.user_behavior(clean_transactions(events_df(spark, rows))).collect()}
    # From noon, a day and a half later is two dates on: three days in all.
    later, soon = T0 + dt.timedelta(days=1.5), T0 + dt.timedelta(seconds=5)
    assert got["u"] == (3, D("45.50"), pytest.approx(45.5 / 3), 2, 2, T0, later, D("45.50"), 1.0)
    assert got[None] == (1, D(7), 7.0, 0, 1, soon, soon, D(7), 1.0)
    assert got["w"] == (1, D(3), 3.0, 1, 1, None, None, D(3), None)


def test_product_performance_shares_ranks(spark):
    sold = [("A", "P", 10, "u"), ("A", "P", 20, "v"), ("A", "Q", 30, "u"), ("A", "R", 5, None), ("B", "P", 1, "u")]
    rows = [event(i, i, user, amount, category=c, product_name=p) for i, (c, p, amount, user) in enumerate(sold)]
    rows += [event(50, 50, "u", 900, category="A", product_name="R", status="failed"),
             event(51, 51, "u", 900, category="A", product_name="R", status="Completed ")]
    got = _rows(sales.product_performance(clean_transactions(events_df(spark, rows))))
    assert got == [
        ("A", "P", 2, D(30), 15.0, 2, 1), ("A", "Q", 1, D(30), 30.0, 1, 1), ("A", "R", 1, D(5), 5.0, 0, 3), ("B", "P", 1, D(1), 1.0, 1, 1)]


@pytest.fixture(scope="module")
def alerts(spark):
    # Each span includes both ends: as of noon, 900 s is the edge of a quarter of an hour, 86,400 s that of a day.
    rows = [
        ("t0000", "u1", 0.9, "critical", 100, "R1", 0), ("t0001", "u1", 0.7, "CRITICAL", 300, "R1", 900),
        ("t0009", "u2", None, "HIGH", 50, "R2", 901), ("t0000", None, 0.5, None, 10, None, 3600),
        ("t0009", "u2", 0.1, "Low", 20, "R2", DAY), ("t0009", "u3", 0.9, "CRITICAL", 999, "R1", DAY + 1),
        ("t0009", "u3", 0.9, "CRITICAL", 5, "R1", -1),
    ]
    return spark.createDataFrame(
        [(i, u, s, level, D(amount), why, T0 - dt.timedelta(seconds=ago)) for i, u, s, level, amount, why, ago in rows],
        "transaction_id string, user_id string, fraud_score double, alert_level string, amount decimal(10,2), "
        "fraud_reason string, alert_timestamp timestamp")


def test_alerts_by_day_hour_and_level(alerts):
    assert _rows(monitoring.fraud_daily(alerts)) == [(TODAY, 5, 3, 0.75, 3, 1, 0, 0), (YESTERDAY, 2, 2, 0.5, 1, 0, 0, 1)]
    assert _rows(monitoring.fraud_hourly(alerts, T0)) == [(11, 3, 0.6), (12, 2, 0.5)]
    assert _rows(monitoring.fraud_patterns(alerts, T0)) == sorted([
        (TODAY, "CRITICAL", 2, 0.8, 1), (TODAY, "HIGH", 1, None, 1), (TODAY, None, 1, 0.5, 0), (YESTERDAY, "LOW", 1, 0.1, 1)], key=repr)


def test_alert_summaries_of_recent_spans(alerts):
    assert _rows(monitoring.fraud_summary(alerts, T0)) == [(5, 2, 1, 0, 1, 0.55, 2, 2)]
    assert _rows(monitoring.fraud_health(alerts, T0)) == [(2, 2, 0, 0.8, T0, False, False, True)]
    assert _rows(monitoring.critical_escalation(alerts, T0)) == [(2, 1, D(300), False)]
    later = T0 + dt.timedelta(days=9)
    assert _rows(monitoring.fraud_health(alerts, later)) == [(0, 0, 0, None, None, False, False, True)]
    assert _rows(monitoring.critical_escalation(alerts, later)) == [(0, 0, None, False)]


def test_escalation_needs_more_than_five_critical_alerts(alerts):
    one = alerts.where("amount = 100")
    for copies, escalate in ((5, False), (6, True)):
        assert monitoring.critical_escalation(one.selectExpr("*", f"explode(sequence(1, {copies}))"), T0).first().escalate is escalate


def test_most_frequent_reasons_users_and_countries(spark, alerts):
    assert _rows(monitoring.top_fraud_reasons(alerts, T0)) == [(1, "R1", 2, 0.8), (2, "R2", 2, 0.1), (3, None, 1, 0.5)]
    assert _rows(monitoring.top_fraud_users(alerts, T0)) == [
        (1, "u1", 2, 0.8, D(300), D(400)), (2, "u2", 2, 0.1, D(50), D(70)), (3, None, 1, 0.5, D(10), D(10))]
    # The first transaction arrived twice, and every pair counts; the second has no place.
    clean = clean_transactions(events_df(spark, [event(0), event(0), event(1, lat=None, lon=None)]))
    assert _rows(monitoring.alerts_by_country(alerts, clean, T0)) == [(1, "US", 4, 0.7), (2, None, 1, 0.7)]
