"""The learned suspicion score, and the audit of stored alerts, on invented rows."""

import tempfile

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel

from tests.helpers import event, events_df
from tillguard.operators import monitoring, risk, rules, suspects


def test_suspicious_users_rank_higher(spark):
    random = np.random.default_rng(2)
    rows = []
    for user in range(160):
        bad = user % 2
        for _ in range(int(random.integers(2, 6))):
            rows.append(event(len(rows), 60 * len(rows), user=f"u{user}", amount=float(random.integers(1, 500)),
                              ip_address="203.0.113.9" if bad and random.random() < 0.8 else "10.1.2.3",
                              behavior_pattern=None if user > 150 else "suspicious" if bad else "normal"))
    rows += [event(0, user=None), event(1, user="", tid=""), event(2, user="", tid="", amount=None, lat=None, lon=None)]
    users = suspects.user_traits(events_df(spark, rows)).cache()
    got = {r.user_id: r for r in suspects.cross_scored(users).collect()}
    assert len(got) == 161 and got[""].event_count == 0 and got["u155"].is_suspicious is None
    assert all(0 <= r.suspicion_score <= 1 for r in got.values())
    good, bad = ([r.suspicion_score for r in got.values() if r.is_suspicious is kind] for kind in (False, True))
    assert np.mean([(b > g) + (b == g) / 2 for b in bad for g in good]) > 0.9

    folder = tempfile.mkdtemp() + "/model"
    model = suspects.fit_suspicion(users)
    model.save(folder)
    scores = lambda m: {r.user_id: r.suspicion_score for r in suspects.suspicion(m, users).collect()}
    assert scores(LogisticRegressionModel.load(folder)) == scores(model)
    assert {r.suspicion_score for r in suspects.cross_scored(users.where("is_suspicious")).collect()} == {0.5}
    assert suspects.cross_scored(users.limit(0)).count() == 0


def test_alerts_are_audited_by_counts(spark):
    ids = lambda *names: spark.createDataFrame([(n,) for n in names], "transaction_id string")
    audit = monitoring.alert_audit(
        rule_alerts=ids("both", "both", "rule", ""), risk_alerts=ids("both", "risk"),
        stored=ids(*["both"] * 500, "risk", "plain", "gone", "gone", None, ""), events=ids(*["both"] * 500, "rule", "risk", "plain", None, ""))
    assert {tuple(r) for r in audit.collect()} == {
        ("both", True, True, 500, "matched"), ("rule", True, False, 0, "missing"), ("risk", False, True, 1, "matched"),
        ("", True, False, 0, "missing"), ("plain", False, False, 1, "unexplained"), ("gone", False, False, 2, "unknown transaction")}


def test_an_audit_shuffles_the_history_once_and_only_what_it_reads(spark, tmp_path):
    # Made-up payments: copies that arrive together with other amounts or sessions, and rows without user, time or id.
    rows = [event(1, user="a", amount=3000), event(1, user="a"), event(2, user="b", amount=3000),
            event(2, user="b", amount=3000, session_id=None), event(3, user=None, amount=5000),
            event(4, user="c", amount=2500, ts_text="?"), event(5, user="d", amount=9000), event(6, user="e", tid="", amount=9000),
            {**event(7, amount=9000), "transaction_id": None}]
    events_df(spark, rows).write.parquet(str(tmp_path / "events"))
    events = spark.read.parquet(str(tmp_path / "events"))
    stored = spark.createDataFrame([("t0001",), ("t0005",)], "transaction_id string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        audit = monitoring.alert_audit(rules.combined_alerts(events), risk.risk_alerts(events), stored, events)
        assert {tuple(r) for r in audit.collect()} == {
            ("t0001", False, False, 1, "unexplained"), ("t0002", True, False, 0, "missing"), ("t0003", True, False, 0, "missing"),
            ("t0004", True, False, 0, "missing"), ("t0005", True, False, 1, "matched")}
        plan = audit._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert "session_id" not in plan and "user_email" not in plan
    assert plan.count("ReusedExchange") >= 2
