"""Reports on a period score its transactions as scoring the whole lake would."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import T0, event, events_df
from tillguard.operators import risk, windows
from tillguard.operators.cleaning import history_rows


def test_a_period_is_scored_with_the_history_before_it(spark):
    # Made-up purchases: a user with more history than a score reads, a new one, and one whose purchase arrives twice
    # with different times, so that its score belongs to a time before the period.
    rows = [event(i, i * 7, user="busy", amount=20 + i % 9, device=("mobile", "desktop")[i % 2]) for i in range(250)]
    rows += [event(900 + i, 1700 + i, user="busy", amount=9000, lat=10.0 * i, method="wire_transfer") for i in range(3)]
    rows += [event(910, 1710, user="new", amount=7000), event(911, 1711, user=None, amount=7000)]
    rows += [event(920 + i, 60 * i, user="moved", amount=15) for i in range(5)]
    rows += [event(930, 1720, user=None, tid="twice", arrival=1721),
             event(930, 301, user="moved", tid="twice", amount=9000, lat=80.0, method="wire_transfer", arrival=1800)]
    events = events_df(spark, rows)
    start, end = (F.lit(T0 + dt.timedelta(seconds=s)) for s in (1650, 1730))
    period = F.col("transaction_timestamp").between(start, end)
    flags = lambda df: {r.transaction_id: r.is_fraud for r in df.select("transaction_id", "is_fraud").collect()}
    want = flags(windows.flag_fraud(windows.window_rows(events), events).where(period))
    assert flags(windows.flagged_between(events, start, end)) == want
    assert want["twice"] and want["t0901"] and not want["t0911"] and not all(want.values())
    assert flags(windows.flagged_between(events.limit(0), start, end)) == {}


def test_only_what_a_score_reads_is_shuffled(spark):
    # Made-up copies of one purchase that arrive at the same instant.
    copies = [event(1, browser=b, status=s, session_id=x, user_email=x) for b, s, x in
              [("edge", "failed", "z"), ("chrome", "pending", "a"), ("safari", "failed", "b"), ("edge", "failed", "c")]]
    events = events_df(spark, copies)
    kept = history_rows(events, risk.SCORED_COLUMNS)
    assert kept.collect() == history_rows(events).select(kept.columns).collect()
    assert kept.first().browser == "edge"
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    # The input relation in the last line has all columns.
    window = plan[:plan.rindex("LogicalRDD")]
    assert "longitude" in window and "session_id" not in window and "user_email" not in window


def test_a_busy_user_is_spread_over_tasks(spark):
    # Made-up purchases of one user, of which the last hundred are in the period.
    rows = history_rows(events_df(spark, [event(i, i, user="busy") for i in range(400)]))
    start, end = (F.lit(T0 + dt.timedelta(seconds=s)) for s in (300, 390))
    spans = spark.createDataFrame([("busy",)], "user_id string").select("user_id", start.alias("_from"), end.alias("_to"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = risk.rows_in_spans(rows, spans, 50).select("transaction_id", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(r.transaction_id for r in found) == [f"t{i:04d}" for i in range(250, 391)]
    assert len({r.task for r in found if r.transaction_id >= "t0300"}) > 2
