"""Streaming jobs over the sales topic: archive, rule alerts, live metrics.

Each sink has its own checkpoint. Update-mode aggregates go to a changelog
(one folder per micro-batch) whose final state is the last row per key.

Every event counts however late it comes, so the state store keeps the ids
seen and the window aggregates for good.
"""

from __future__ import annotations

import zlib
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillguard.config import RuleConfig, WindowConfig
from tillguard.functions import alert_level
from tillguard.operators.rules import BURST_REASON, HIGH_AMOUNT_REASON
from tillguard.sources.topic import message_columns, parse_transactions, wire_events
from tillguard.streaming.risk_state import PLACED_EVENT, placed_deliveries, placed_events, score_stream
from tillguard.streaming.sources import (
    changelog_writer,
    create_changelog,
    latest_per_key,
    read_files_stream,
    read_topic_stream,
)


ALERT_COLUMNS = ["transaction_id", "user_id", "amount", "fraud_reason", "fraud_score",
                 "alert_level", "alert_timestamp"]


@dataclass(frozen=True)
class StreamPaths:
    """Sink and checkpoint folders of the streaming jobs under one root."""

    root: str

    def sink(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def start_query(df: DataFrame, name: str, paths: StreamPaths, mode: str, trigger_once: bool,
                **kw) -> StreamingQuery:
    """Start a checkpointed query: run to the end of the input when ``trigger_once``,
    else every ``interval``; ``foreach`` gives a batch function, else a Parquet sink."""
    w = df.writeStream.queryName(f"{name}_{zlib.crc32(paths.root.encode()):08x}") \
        .option("checkpointLocation", paths.checkpoint(name)).outputMode(mode)
    w = w.trigger(availableNow=True) if trigger_once else w.trigger(processingTime=kw.get("interval", "60 seconds"))
    if "foreach" in kw:
        return w.foreachBatch(kw["foreach"]).start()
    if "partition_by" in kw:
        w = w.partitionBy(*kw["partition_by"])
    return w.format("parquet").start(paths.sink(name))


def scorable(messages: DataFrame) -> DataFrame:
    """Parsed messages with id, user and event time, the id not empty."""
    return (
        parse_transactions(messages)
        .where(F.col("transaction_id").isNotNull() & (F.col("transaction_id") != "")
               & F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    )


ALERT_BODY = ["user_id", "amount", "fraud_score", "alert_level", "alert_timestamp"]
# A log row tells of one alert at one place: a user's burst window. Its body is
# null once the alert no longer holds there.
ALERT_LOG_KEYS = ["transaction_id", "fraud_reason", "place_user", "place_start"]
ALERT_LOG_SCHEMA = ("transaction_id string, fraud_reason string, place_user string, place_start timestamp, "
                    "alert struct<user_id: string, amount: double, fraud_score: double, alert_level: string, "
                    "alert_timestamp: timestamp>, key binary, value binary")


def _fired(row: Column, in_window: Column, cfg: RuleConfig) -> Column:
    """The alerts of a transaction that is one of ``in_window`` in its user's burst window."""
    def alert(reason: str, score: Column) -> Column:
        return F.struct(F.lit(reason).alias("fraud_reason"), F.struct(
            row["user_id"].alias("user_id"), row["amount"].alias("amount"), score.alias("fraud_score"),
            alert_level(score, with_low=False).alias("alert_level"),
            row["event_time"].alias("alert_timestamp")).alias("now"))

    high = F.when(row["amount"] > 2 * cfg.high_amount, F.lit(0.9)).otherwise(F.lit(0.7))
    burst = F.when(in_window >= cfg.burst_high_count, F.lit(0.9)).otherwise(F.lit(0.6))
    return F.array_compact(F.array(
        F.when(row["amount"] > cfg.high_amount, alert(HIGH_AMOUNT_REASON, high)),
        F.when(in_window >= cfg.burst_min_count, alert(BURST_REASON, burst))))


def start_alerts(messages: DataFrame, paths: StreamPaths, cfg: RuleConfig = RuleConfig(),
                 trigger_once: bool = True, interval: str = "60 seconds") -> list[StreamingQuery]:
    """Rule alerts, each published once as a JSON message keyed by transaction id.

    A transaction counts by its first delivery, which the state store keeps
    per id with every place (user and burst window) that its deliveries named.
    A micro-batch appends its transactions to a row log by event hour, judges
    the windows it touched anew from that log, and publishes only what differs
    from the alerts published before. A later message for the same id and
    reason replaces the earlier one; one without a score takes the alert back,
    as when an earlier delivery turns up with another amount.
    """
    spark = messages.sparkSession
    placed = scorable(messages).withColumn("place_start", F.window("event_time", cfg.burst_window).start)
    rows = placed.groupBy("transaction_id").agg(
        F.min_by(F.struct("user_id", "amount", "event_time", "place_start"),
                 F.struct("kafka_timestamp", "partition", "offset")).alias("first"),
        F.collect_set(F.struct(F.col("user_id").alias("place_user"), "place_start")).alias("places"))
    rows_path, alerts_path = paths.sink("alert_rows"), paths.sink("rule_alerts")
    rows_log = changelog_writer(spark, rows_path, hour_of="place_start")
    alerts_log = changelog_writer(spark, alerts_path, hour_of="place_start")
    create_changelog(spark, alerts_path, ALERT_LOG_SCHEMA, hourly=True)
    place = ["hour", "place_user", "place_start"]

    def write(batch: DataFrame, batch_id: int) -> None:
        rows_log(batch.select("transaction_id", "first", F.inline("places")), batch_id)
        stored = spark.read.parquet(rows_path).where(F.col("batch") <= batch_id)
        touched = stored.where(F.col("batch") == batch_id).select(*place).distinct()
        members = (
            stored.join(touched, place, "left_semi")
            .groupBy("transaction_id", "place_user", "place_start").agg(F.max_by("first", "batch").alias("first"))
            .where((F.col("first.user_id") == F.col("place_user")) & (F.col("first.place_start") == F.col("place_start")))
            .withColumn("in_window", F.count(F.lit(1)).over(Window.partitionBy("place_user", "place_start"))))
        now = members.select("transaction_id", "place_user", "place_start",
                             F.inline(_fired(F.col("first"), F.col("in_window"), cfg)))
        before = (
            spark.read.parquet(alerts_path).where(F.col("batch") < batch_id).join(touched, place, "left_semi")
            .groupBy(*ALERT_LOG_KEYS).agg(F.max_by("alert", "batch").alias("before")))
        changed = now.join(before, ALERT_LOG_KEYS, "full_outer").where(~F.col("now").eqNullSafe(F.col("before")))
        flat = changed.select(*ALERT_LOG_KEYS, F.col("now").alias("alert"), "now.*")
        alerts_log(flat.withColumns(message_columns(flat)).drop(*ALERT_BODY), batch_id)

    return [start_query(rows, "alert_rows", paths, "update", trigger_once, interval=interval, foreach=write)]


def final_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The alerts that hold: the last one published per transaction and reason."""
    # An alert that moved to another window is taken back and set anew in the same micro-batch.
    last = F.max_by("alert", F.struct("batch", F.col("alert").isNotNull()))
    log = spark.read.parquet(paths.sink("rule_alerts"))
    return log.groupBy("transaction_id", "fraud_reason").agg(last.alias("alert")).where(
        F.col("alert").isNotNull()).select("transaction_id", "fraud_reason", "alert.*").select(*ALERT_COLUMNS)


def start_live_metrics(messages: DataFrame, paths: StreamPaths, cfg: WindowConfig = WindowConfig(),
                       trigger_once: bool = True, interval: str = "60 seconds") -> StreamingQuery:
    """Per category and sliding window, in update mode; distinct counts as set sizes."""
    rows = parse_transactions(messages).where(F.col("event_time").isNotNull() & F.col("amount").isNotNull())
    agg = rows.groupBy(
        "product_category", F.window("event_time", cfg.live_window, cfg.live_slide).alias("w")
    ).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("total_sales"),
        F.avg("amount").alias("avg_amount"),
        F.max("amount").alias("max_amount"),
        F.min("amount").alias("min_amount"),
        F.size(F.collect_set("user_id")).cast("bigint").alias("unique_users"),
        F.size(F.collect_set("product_id")).cast("bigint").alias("unique_products"),
    ).select("product_category", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "transaction_count", "total_sales", "avg_amount", "max_amount", "min_amount",
             "unique_users", "unique_products")
    create_changelog(messages.sparkSession, paths.sink("live_metrics"), agg.schema)
    return start_query(agg, "live_metrics", paths, "update", trigger_once, interval=interval,
                       foreach=changelog_writer(messages.sparkSession, paths.sink("live_metrics")))


def final_live_metrics(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return latest_per_key(spark, paths.sink("live_metrics"), ["product_category", "window_start"])


ARCHIVE_PARTITIONS = ("year", "month", "day", "hour")


def start_archive(messages: DataFrame, paths: StreamPaths, trigger_once: bool = True,
                  interval: str = "60 seconds") -> StreamingQuery:
    """Every message, malformed ones included, archived as Parquet by the
    hour of its broker time (exactly once through the file sink's log)."""
    events = wire_events(messages, F.current_timestamp())
    kt = F.col("kafka_timestamp")
    staged = events.withColumn("year", F.year(kt)).withColumn("month", F.month(kt)) \
        .withColumn("day", F.dayofmonth(kt)).withColumn("hour", F.hour(kt))
    return start_query(staged, "archive", paths, "append", trigger_once, interval=interval,
                       partition_by=ARCHIVE_PARTITIONS)


def read_archive(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.sink("archive"))


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until every query ends; the first failure stops the others and is raised."""
    try:
        while any([not q.awaitTermination(1) for q in queries]):
            pass
    finally:
        for q in queries:
            q.stop()


def start_streaming(messages: DataFrame, paths: StreamPaths, trigger_once: bool = True,
                    interval: str = "60 seconds") -> list[StreamingQuery]:
    """Fan one topic out to rule alerts, live category metrics and the archive.

    Wait for the queries with ``await_all``, so that none goes on without the others.
    """
    return [*start_alerts(messages, paths, trigger_once=trigger_once, interval=interval),
            start_live_metrics(messages, paths, trigger_once=trigger_once, interval=interval),
            start_archive(messages, paths, trigger_once=trigger_once, interval=interval)]


def run_streaming(spark: SparkSession, topic_path: str, paths: StreamPaths,
                  trigger_once: bool = True) -> DataFrame:
    """The alerts of a topic after all its sinks took in the messages; unless
    ``trigger_once``, runs until the queries are stopped or one fails."""
    await_all(start_streaming(read_topic_stream(spark, topic_path), paths, trigger_once))
    return final_alerts(spark, paths)


RISK_ALERT_COLUMNS = ["transaction_id", "user_id", "fraud_score", "alert_level", "fraud_reason",
                      "transaction_timestamp"]


@contextmanager
def _rocksdb(spark: SparkSession):
    """Queries started inside keep their state in RocksDB, which state by key and hour needs."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def start_risk_scores(messages: DataFrame, paths: StreamPaths, trigger_once: bool = True, on_batch=None,
                      interval: str = "60 seconds") -> list[StreamingQuery]:
    """Per-user stateful scoring; each micro-batch appends its (re)scores to a changelog.

    A first query settles which delivery of a transaction counts and logs the
    events by user and hour; the scorer reads that log (when triggered once,
    after the first query has ended).
    Alerts that are new or changed are published as keyed JSON messages, also
    when a new score is too low for an alert, so that the last message of a
    transaction is always right.
    """
    spark, path, events_path = messages.sparkSession, paths.sink("risk_scores"), paths.sink("risk_events")
    events_log = changelog_writer(spark, events_path)
    create_changelog(spark, events_path, PLACED_EVENT)
    settled = start_query(placed_deliveries(parse_transactions(messages)), "risk_events", paths, "update", trigger_once,
                          interval=interval, foreach=lambda batch, batch_id: events_log(placed_events(batch), batch_id))
    if trigger_once:
        settled.awaitTermination()
    scores = score_stream(read_files_stream(spark, events_path, PLACED_EVENT + ", batch bigint"))
    create_changelog(spark, path, scores.schema, hourly=True)
    log = changelog_writer(spark, path, hour_of="transaction_timestamp")
    alert = F.struct(*RISK_ALERT_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = log(batch, batch_id)
        before = spark.read.parquet(path).where(F.col("batch") < batch_id).join(
            new.select("hour", "transaction_id"), ["hour", "transaction_id"], "left_semi").groupBy(
            "transaction_id").agg(F.max_by(alert, "batch").alias("before"))
        changed = new.select("transaction_id", alert.alias("now")).join(before, "transaction_id", "left").where(
            ~F.col("now").eqNullSafe(F.col("before"))
            & ((F.col("now.fraud_score") >= 0.4) | (F.col("before.fraud_score") >= 0.4)))
        changed.select(
            F.col("transaction_id").cast("binary").alias("key"),
            F.to_json("now", {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).cast("binary").alias("value"),
        ).write.mode("overwrite").parquet(f"{paths.sink('risk_alert_messages')}/batch={batch_id}")
        if on_batch is not None:
            on_batch(new, batch_id)

    with _rocksdb(spark):
        return [settled, start_query(scores, "risk_scores", paths, "append", trigger_once, interval=interval, foreach=write)]


def final_risk_scores(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return latest_per_key(spark, paths.sink("risk_scores"), ["transaction_id"])


def final_risk_alerts(spark: SparkSession, paths: StreamPaths, threshold: float = 0.4) -> DataFrame:
    return final_risk_scores(spark, paths).where(F.col("fraud_score") >= threshold).select(*RISK_ALERT_COLUMNS)


# DuckDB statements of the final stream results: the same rules in batch
# over all broker records.
def _topic_sql():
    from tillguard.sources.topic import PARSE_TRANSACTIONS_SQL
    return PARSE_TRANSACTIONS_SQL


_FIRST_SCORABLE_SQL = f"""
SELECT * FROM ({_topic_sql()})
WHERE transaction_id IS NOT NULL AND transaction_id <> '' AND user_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY kafka_timestamp, partition, "offset") = 1
"""

STREAM_FRAUD_ALERTS_SQL = f"""
WITH r AS ({_FIRST_SCORABLE_SQL}),
b AS (SELECT user_id, count(*) AS n,
             list(struct_pack(i := transaction_id, a := amount, t := event_time)) AS m
      FROM r GROUP BY user_id, epoch_us(event_time) // 5000000 HAVING count(*) >= 3)
SELECT transaction_id, user_id, amount, 'High amount transaction' AS fraud_reason,
       CASE WHEN amount > 4000 THEN 0.9 ELSE 0.7 END AS fraud_score,
       CASE WHEN amount > 4000 THEN 'CRITICAL' ELSE 'HIGH' END AS alert_level, event_time AS alert_timestamp
FROM r WHERE amount > 2000
UNION ALL
SELECT u.m.i, b.user_id, u.m.a, 'Rapid transactions', CASE WHEN n >= 5 THEN 0.9 ELSE 0.6 END,
       CASE WHEN n >= 5 THEN 'CRITICAL' ELSE 'HIGH' END, u.m.t
FROM b, LATERAL (SELECT unnest(b.m) AS m) u
"""

STREAM_LIVE_METRICS_SQL = f"""
WITH e AS (SELECT *, unnest([epoch_us(event_time) // 30000000 * 30000000,
                             epoch_us(event_time) // 30000000 * 30000000 - 30000000]) AS s
           FROM ({_topic_sql()}) WHERE event_time IS NOT NULL AND amount IS NOT NULL)
SELECT product_category, make_timestamp(s) AS window_start, make_timestamp(s + 60000000) AS window_end,
       count(*) AS transaction_count, sum(amount) AS total_sales, avg(amount) AS avg_amount,
       max(amount) AS max_amount, min(amount) AS min_amount,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT product_id) AS unique_products
FROM e GROUP BY product_category, s
"""

STREAM_ARCHIVE_SQL = f"""
SELECT topic, partition, "offset", transaction_id, amount, kafka_key, kafka_timestamp,
       CAST(year(kafka_timestamp) AS INTEGER) AS year, CAST(month(kafka_timestamp) AS INTEGER) AS month,
       CAST(day(kafka_timestamp) AS INTEGER) AS day, CAST(hour(kafka_timestamp) AS INTEGER) AS hour
FROM ({_topic_sql()})
"""


def _stream_risk_sql() -> str:
    from tillguard.operators.risk import risk_scores_sql

    history = f"""
SELECT transaction_id, user_id, TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2)) AS amount,
       event_time AS transaction_timestamp, latitude, longitude, device_type, browser, payment_method,
       product_category
FROM ({_topic_sql()})
WHERE transaction_id IS NOT NULL AND transaction_id <> '' AND user_id IS NOT NULL AND event_time IS NOT NULL
  AND TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2)) > 0
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY kafka_timestamp, partition, "offset") = 1
"""
    return f"""
SELECT {", ".join(RISK_ALERT_COLUMNS)} FROM ({risk_scores_sql(history)}) WHERE fraud_score >= 0.4
"""


STREAM_RISK_ALERTS_SQL = _stream_risk_sql()
