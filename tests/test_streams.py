"""Streams over broker records end with the batch result, across a restart."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from tillguard.operators.rules import topic_rule_alerts
from tillguard.operators.windows import topic_live_metrics
from tillguard.streaming import jobs as streams
from tillguard.streaming.sources import read_topic_stream


def _split_topic(spark, sf001, folder, parts=3):
    topic = spark.read.parquet(f"{sf001}/topic_messages.parquet")
    staged = topic.withColumn("_p", F.col("offset") % parts)
    return [staged.where(F.col("_p") == p).drop("_p") for p in range(parts)], topic


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(repr(x) for x in r))


def test_alerts_and_metrics_survive_restart(spark, sf001):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(root, "landing")
    paths = streams.StreamPaths(os.path.join(root, "sinks"))
    pieces, topic = _split_topic(spark, sf001, landing)
    for n, piece in enumerate(pieces):
        piece.write.parquet(os.path.join(landing, f"piece={n}"))
        messages = read_topic_stream(spark, landing)
        queries = streams.start_alerts(messages, paths)
        queries.append(streams.start_live_metrics(messages, paths))
        queries.append(streams.start_archive(messages, paths))
        streams.await_all(queries)
    alerts = streams.final_alerts(spark, paths)
    cols = ["transaction_id", "fraud_reason", "fraud_score", "alert_level", "alert_timestamp"]
    assert _rows(alerts.select(*cols)) == _rows(topic_rule_alerts(topic).select(*cols))
    metrics = streams.final_live_metrics(spark, paths)
    keys = ["product_category", "window_start", "transaction_count", "unique_users", "unique_products"]
    assert _rows(metrics.select(*keys)) == _rows(topic_live_metrics(topic).select(*keys))
    archive = streams.read_archive(spark, paths)
    assert archive.count() == topic.count()
    assert archive.select("topic", "partition", "offset").distinct().count() == topic.count()


def test_stream_risk_and_windows_equal_batch_with_late_events(spark, sf001):
    from tillguard.operators import risk
    from tillguard.sources.topic import parse_transactions
    from tillguard.streaming import window_stream

    root = tempfile.mkdtemp(prefix="stream-risk-test-")
    landing = os.path.join(root, "landing")
    paths = streams.StreamPaths(os.path.join(root, "sinks"))
    pieces, topic = _split_topic(spark, sf001, landing)
    # Pieces interleave in event time, so later pieces bring events older than scored ones.
    for n, piece in enumerate(pieces):
        piece.write.parquet(os.path.join(landing, f"piece={n}"))
        queries = window_stream.start_window_summaries(spark, read_topic_stream(spark, landing), paths)
        streams.await_all(queries)
    scores = risk.score_history(risk.topic_history_rows(topic))
    got = streams.final_risk_scores(spark, paths).select(*scores.columns)
    assert got.exceptAll(scores).count() == 0 and scores.exceptAll(got).count() == 0
    want = window_stream.summaries(window_stream.stream_rows(parse_transactions(topic)), scores)
    stored = window_stream.final_window_summaries(spark, paths)
    assert stored.exceptAll(want).count() == 0 and want.exceptAll(stored).count() == 0


def test_a_very_late_event_is_scored_in_its_place(spark):
    from tests.helpers import TOPIC_SCHEMA, event, message, wire_payload
    from tillguard.operators import risk

    # One invented user with a long history, a device without a name, and an event that belongs near its start.
    events = [event(i, seconds=400.0 * i, amount=10.0 + i % 7, device="" if i % 5 == 0 else "desktop") for i in range(400)]
    late = event(1000, seconds=2050.0, amount=900.0)
    root = tempfile.mkdtemp(prefix="stream-late-test-")
    landing, paths = os.path.join(root, "landing"), streams.StreamPaths(os.path.join(root, "sinks"))
    for n, part in enumerate(([*enumerate(events)], [(1000, late)])):
        rows = [message(i, wire_payload(e), key=e["transaction_id"]) for i, e in part]
        spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(os.path.join(landing, f"piece={n}"))
        streams.await_all(streams.start_risk_scores(read_topic_stream(spark, landing), paths))
    topic = spark.read.parquet(landing).drop("piece")
    scores = risk.score_history(risk.topic_history_rows(topic))
    got = streams.final_risk_scores(spark, paths).select(*scores.columns)
    assert got.count() == 401
    assert got.exceptAll(scores).count() == 0 and scores.exceptAll(got).count() == 0


def test_scores_and_windows_take_the_first_delivery(spark):
    from tests.helpers import event
    from tillguard.operators import risk
    from tillguard.sources.topic import parse_transactions
    from tillguard.streaming import window_stream

    # Invented messages. Later deliveries, changed in amount, time and user, are read before the first ones.
    events = [event(i, seconds=50.0 * i, amount=10.0 + i) for i in range(150)]
    changed = [event(3, seconds=150.0, amount=9000.0), event(7, seconds=90000.0), event(9, seconds=450.0, user="u2")]
    root = tempfile.mkdtemp(prefix="stream-first-test-")
    landing, paths = os.path.join(root, "landing"), streams.StreamPaths(os.path.join(root, "sinks"))
    later = [(500 + i, e) for i, e in enumerate([*changed, *events[20:]])]
    for n, sent in enumerate((later, list(enumerate(events))[::-1], later[:2])):
        _deliver(spark, landing, n, sent)
        streams.await_all(window_stream.start_window_summaries(spark, read_topic_stream(spark, landing), paths))
    topic = spark.read.parquet(landing).drop("piece")
    scores = risk.score_history(risk.topic_history_rows(topic))
    got = streams.final_risk_scores(spark, paths).select(*scores.columns)
    assert _rows(got) == _rows(scores) and got.count() == 150
    want = window_stream.summaries(window_stream.stream_rows(parse_transactions(topic)), scores)
    stored = window_stream.final_window_summaries(spark, paths)
    assert _rows(stored) == _rows(want)


def _published(spark, paths):
    """Alerts as a reader of the alert topic knows them: the last message per transaction and reason."""
    from pyspark.sql import Window

    fields = "transaction_id string, fraud_reason string, amount double, fraud_score double, alert_level string"
    log = spark.read.parquet(paths.sink("rule_alerts")).select(
        "batch", F.from_json(F.col("value").cast("string"), fields).alias("v"),
        F.col("key").cast("string").alias("key")).select("batch", "key", "v.*")
    assert log.where("key <> transaction_id").isEmpty()
    last = Window.partitionBy("transaction_id", "fraud_reason").orderBy(F.desc("batch"), F.desc("fraud_score"))
    return log, log.withColumn("r", F.row_number().over(last)).where("r = 1 and fraud_score is not null").drop("r", "batch", "key")


def _deliver(spark, landing, piece, sent):
    """Write messages (offset, event) as one new file of the topic."""
    from tests.helpers import TOPIC_SCHEMA, message, wire_payload

    rows = [message(i, wire_payload(e), key=e["transaction_id"]) for i, e in sent]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"piece={piece}"))


def test_each_alert_is_published_once_across_redeliveries(spark):
    from tests.helpers import event

    # Invented messages. Offsets tell which delivery was first; some first deliveries are read last.
    first = [(10, event(1, seconds=0.1, amount=5000.0)), (11, event(2, seconds=1.0)), (12, event(3, seconds=2.0)),
             (13, event(4, seconds=100.0, amount=3000.0)), (14, event(5, seconds=7200.0, amount=10.0))]
    again = [(20, event(1, seconds=0.1, amount=5000.0)), (21, event(5, seconds=7200.0, amount=9000.0)),
             (22, event(6, seconds=3.0)), (23, event(7, seconds=4.0))]
    earlier = [(1, event(4, seconds=100.0, amount=20.0)), (2, event(7, seconds=7300.0, amount=2500.0))]
    root = tempfile.mkdtemp(prefix="stream-once-test-")
    landing, paths = os.path.join(root, "landing"), streams.StreamPaths(os.path.join(root, "sinks"))
    columns = ["transaction_id", "fraud_reason", "amount", "fraud_score", "alert_level"]
    for n, sent in enumerate((first, again, earlier)):
        _deliver(spark, landing, n, sent)
        streams.await_all(streams.start_alerts(read_topic_stream(spark, landing), paths))
        log, held = _published(spark, paths)
        want = _rows(topic_rule_alerts(spark.read.parquet(landing).drop("piece")).select(*columns))
        assert _rows(held.select(*columns)) == want
        assert _rows(streams.final_alerts(spark, paths).select(*columns)) == want
    high = log.where("transaction_id = 't0001' and fraud_reason = 'High amount transaction'")
    assert high.count() == 1


def test_all_sinks_run_continuously(spark):
    from tests.helpers import event

    root = tempfile.mkdtemp(prefix="stream-continuous-test-")
    landing, paths = os.path.join(root, "landing"), streams.StreamPaths(os.path.join(root, "sinks"))
    _deliver(spark, landing, 0, [(1, event(1, amount=3000.0))])
    queries = streams.start_streaming(read_topic_stream(spark, landing), paths, trigger_once=False, interval="1 second")
    try:
        for n in (1, 2):
            deadline = time.time() + 90
            while streams.final_alerts(spark, paths).count() < n and time.time() < deadline:
                assert all(q.isActive for q in queries)
                time.sleep(1)
            assert streams.final_alerts(spark, paths).count() == n
            if n == 1:
                _deliver(spark, landing, 1, [(2, event(2, seconds=60, amount=5000.0))])
        for q in queries:
            q.processAllAvailable()
        assert streams.read_archive(spark, paths).count() == 2
    finally:
        for q in queries:
            q.stop()
    streams.await_all(queries)
