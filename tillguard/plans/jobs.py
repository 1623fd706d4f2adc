"""Runnable jobs over a data folder: ``job(spark, base_dir) -> DataFrame``.

Each job reads the tables it needs from ``base_dir`` (``<name>.parquet``),
computes in UTC, and reports as of the data's own clock (see ``clocks``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import datetime as dt

from pyspark.sql import functions as F

from tillguard.functions import as_time
from tillguard.operators import (
    cleaning,
    feed,
    health,
    monitoring,
    quality,
    risk,
    rules,
    sales,
    storage,
    suspects,
    windows,
)
from tillguard.plans import clocks, etl, maintenance, reports, warehouse
from tillguard.session import run_dir, use_utc
from tillguard.sources import lake, result_files, topic
from tillguard.sources.tables import read_table, table_path
from tillguard.streaming import jobs as streams
from tillguard.streaming import totals as stream_totals


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "payment_events")


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_transactions(_events(spark, base_dir))


def _alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "fraud_alerts")


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "topic_messages")


# Cleaning, decoding and quality

def clean_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean(spark, base_dir)


def parse_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic.parse_transactions(_messages(spark, base_dir))


def validate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic.validate_rows(_messages(spark, base_dir))


def validation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic.validation_summary(_messages(spark, base_dir))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.quality_report(_events(spark, base_dir))


def table_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.table_checks(_events(spark, base_dir))


# Risk scoring

def risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.risk_scores(_events(spark, base_dir))


def risk_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.risk_alerts(_events(spark, base_dir))


def amount_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.factor(_events(spark, base_dir), "amount_risk")


def velocity_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.factor(_events(spark, base_dir), "velocity_risk")


def geographic_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.factor(_events(spark, base_dir), "geographic_risk")


def device_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.factor(_events(spark, base_dir), "device_risk")


def pattern_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.pattern_risk(_events(spark, base_dir))


def daily_running_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.daily_running_spend(_events(spark, base_dir))


def scorer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.scorer_summary(_events(spark, base_dir))


def user_risk_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.user_risk_profile(risk.risk_scores(_events(spark, base_dir)))


def detector_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.detector_agreement(risk.risk_scores(_events(spark, base_dir)))


# Sales marts

def daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.daily_sales(_clean(spark, base_dir))


def user_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.user_behavior(_clean(spark, base_dir))


def geo_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.geo_sales(_clean(spark, base_dir))


def device_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.device_sales(_clean(spark, base_dir))


def today_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    events = _events(spark, base_dir)
    return sales.today_summary(cleaning.clean_transactions(events), clocks.sales_clock(events))


def sales_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.sales_overview(_clean(spark, base_dir))


def sales_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.sales_breakdown(_clean(spark, base_dir))


def product_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.product_totals(_clean(spark, base_dir))


def category_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.category_totals(_clean(spark, base_dir))


def product_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.product_performance(_clean(spark, base_dir))


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.top_products(sales.product_performance(_clean(spark, base_dir)))


def recent_sales_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.recent_days(sales.daily_sales(_clean(spark, base_dir)), "sale_date")


# Fraud monitoring

def fraud_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.fraud_daily(_alerts(spark, base_dir))


def recent_fraud_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.recent_days(monitoring.fraud_daily(_alerts(spark, base_dir)), "alert_date")


def _with_alert_clock(spark, base_dir, fn, needs_clean=False):
    alerts = _alerts(spark, base_dir)
    as_of = clocks.alert_clock(alerts)
    if needs_clean:
        return fn(alerts, _clean(spark, base_dir), as_of)
    return fn(alerts, as_of)


def fraud_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return _with_alert_clock(spark, base_dir, monitoring.fraud_health)


def fraud_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    return _with_alert_clock(spark, base_dir, monitoring.fraud_patterns)


def fraud_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return _with_alert_clock(spark, base_dir, monitoring.fraud_summary)


def fraud_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return _with_alert_clock(spark, base_dir, monitoring.fraud_hourly)


def critical_escalation(spark: SparkSession, base_dir: str) -> DataFrame:
    return _with_alert_clock(spark, base_dir, monitoring.critical_escalation)


def top_fraud_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return _with_alert_clock(spark, base_dir, monitoring.top_fraud_reasons)


def top_fraud_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return _with_alert_clock(spark, base_dir, monitoring.top_fraud_users)


def alert_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    return _with_alert_clock(spark, base_dir, monitoring.alert_latency, needs_clean=True)


def alerts_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return _with_alert_clock(spark, base_dir, monitoring.alerts_by_country, needs_clean=True)


def alerts_by_device(spark: SparkSession, base_dir: str) -> DataFrame:
    return _with_alert_clock(spark, base_dir, monitoring.alerts_by_device, needs_clean=True)


# Rule alerts

def high_amount_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.high_amount_alerts(_clean(spark, base_dir))


def repeat_buyer(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.repeat_buyer(_events(spark, base_dir)).select(
        "transaction_id", "user_id", "transaction_timestamp", "repeat_buyer")


def rule_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.rule_score(_events(spark, base_dir))


def fraud_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.fraud_rate(rules.rule_score(_events(spark, base_dir)))


def rapid_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.rapid_bursts(cleaning.history_rows(_events(spark, base_dir)))


def combined_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.combined_alerts(_events(spark, base_dir))


def alert_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which stored alerts are missing, and which does nothing in the lake explain?"""
    events = _events(spark, base_dir)
    return monitoring.alert_audit(rules.combined_alerts(events), risk.risk_alerts(events), _alerts(spark, base_dir), events)


def suspicious_user_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user with a learned suspicion score; the model of all labelled users is saved for new ones."""
    out = run_dir(spark, "suspicious-users")
    suspects.user_traits(_events(spark, base_dir)).write.parquet(f"{out}/users")
    users = spark.read.parquet(f"{out}/users")
    model = suspects.fit_suspicion(users)
    if model is not None:
        model.save(f"{out}/model")
    return suspects.cross_scored(users).drop("features")


# Live feed

def recent_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    events = _events(spark, base_dir)
    return feed.recent_feed(events, clocks.sales_clock(events))


def processing_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    events = _events(spark, base_dir)
    as_of = clocks.sales_clock(events)
    return feed.processing_rate(feed.latest_transactions(events, as_of), as_of)


def running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule-scored transactions are staged as a table and streamed through the
    complete-mode totals aggregate with a checkpoint; returns the final totals."""
    root = run_dir(spark, "running-totals")
    staged = feed.scored_for_totals(_events(spark, base_dir)).select(
        "transaction_id", "product_category", "payment_method", "country", "amount", "is_fraud")
    staged.write.parquet(f"{root}/scored")
    stream_totals.run_running_totals(spark, f"{root}/scored", f"{root}/totals", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/totals")


# Window analytics

def live_category_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.live_category_metrics(windows.window_rows(_events(spark, base_dir)))


def live_category_metrics_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.live_category_metrics(windows.window_rows(_events(spark, base_dir)), approximate=True)


def _flagged(events: DataFrame) -> DataFrame:
    return windows.flag_fraud(windows.window_rows(events), events)


def window_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.window_summary(_flagged(_events(spark, base_dir)))


def window_distributions(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.window_distributions(windows.window_rows(_events(spark, base_dir)))


def window_top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.window_top_categories(windows.window_rows(_events(spark, base_dir)))


def window_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.window_top_products(windows.window_rows(_events(spark, base_dir)))


def window_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    events = _events(spark, base_dir)
    rows = windows.window_rows(events)
    return windows.window_kpis(
        windows.window_summary(windows.flag_fraud(rows, events)),
        windows.window_top_categories(rows), windows.window_top_products(rows))


def anchored_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.anchored_windows(windows.window_rows(_events(spark, base_dir)))


def open_window_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    events = _events(spark, base_dir)
    as_of = clocks.sales_clock(events)
    flagged = windows.flagged_between(events, windows.before(as_of), as_time(as_of))
    return windows.open_window_metrics(flagged, as_of)


def historical_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    events = _events(spark, base_dir)
    as_of = clocks.sales_clock(events)
    flagged = windows.flagged_between(events, windows.before(as_of, hours=24), windows.before(as_of, windows=-1))
    return windows.historical_summary(flagged, as_of)


# Lake, topic and result files

def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "result_files")


def _listing(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "lake_files")


def _date_of(micros: int) -> dt.date:
    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)).date()


def _stamp(micros: int) -> str:
    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)).strftime("%Y%m%dT%H%M%S")


def read_lake(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last seven processing days of the lake, pruned by partition."""
    events = _events(spark, base_dir)
    last = _date_of(clocks.load_clock(events))
    return lake.read_lake(events, last - dt.timedelta(days=6), last).select(
        "transaction_id", "user_id", "amount", "timestamp", "kafka_timestamp",
        "processing_timestamp", "year", "month", "day", "hour")


def read_json_records(spark: SparkSession, base_dir: str) -> DataFrame:
    files = _files(spark, base_dir)
    result_files.unparsable_files(files).write.mode("overwrite").json(
        run_dir(spark, "unparsable-result-files"))
    return result_files.read_json_records(files)


def publish_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "sales-topic")
    topic.publish_transactions(_events(spark, base_dir)).write.parquet(out)
    return spark.read.parquet(out)


def publish_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "alert-topic")
    alerts = rules.combined_alerts(_events(spark, base_dir))
    topic.encode_alerts(alerts).write.parquet(out)
    return spark.read.parquet(out)


def write_partitioned(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "clean-by-hour")
    clean = _clean(spark, base_dir).select("transaction_id", "user_id", "amount", "transaction_timestamp")
    lake.write_partitioned(clean, out)
    schema = ("transaction_id string, user_id string, amount decimal(10,2), "
              "transaction_timestamp timestamp, year int, month int, day int, hour int")
    return spark.read.schema(schema).parquet(out)


def conform_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    events = _events(spark, base_dir)
    return warehouse.conform_transactions(events, clocks.load_clock(events))


def conform_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return result_files.conform_alerts(_files(spark, base_dir))


def conform_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return result_files.conform_windows(_files(spark, base_dir))


def _stored_tables(spark: SparkSession, base_dir: str, load_time) -> str:
    """The transaction and alert tables of a new warehouse folder, loaded once."""
    tables = run_dir(spark, "warehouse")
    maintenance.store_table(warehouse.conform_transactions(_events(spark, base_dir), load_time), tables, "raw_transactions")
    maintenance.store_table(_alerts(spark, base_dir), tables, "fraud_alerts")
    return tables


def apply_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    events = _events(spark, base_dir)
    as_of = clocks.load_clock(events)
    return maintenance.apply_retention(spark, _stored_tables(spark, base_dir, as_of), as_of)


def deduplicate_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair the stored tables after repeated loads, with a log of the rows removed."""
    tables = _stored_tables(spark, base_dir, clocks.load_clock(_events(spark, base_dir)))
    return maintenance.deduplicate(spark, tables)


def expired_files(spark: SparkSession, base_dir: str) -> DataFrame:
    listing = _listing(spark, base_dir)
    manifest = storage.expired_files(listing, clocks.lake_clock(listing))
    out = run_dir(spark, "expired-files")
    manifest.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_etl(spark: SparkSession, base_dir: str) -> DataFrame:
    return etl.run_etl(spark, _events(spark, base_dir), run_dir(spark, "etl"))


def load_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the day of the latest processing time."""
    events = _events(spark, base_dir)
    as_of = clocks.load_clock(events)
    return warehouse.load_day(spark, events, _files(spark, base_dir), _date_of(as_of), as_of,
                              run_dir(spark, "warehouse"))


# Pipeline health

def throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    events = _events(spark, base_dir)
    return health.throughput(events, _alerts(spark, base_dir), clocks.load_clock(events))


def lake_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return storage.lake_inventory(_listing(spark, base_dir))


def lake_health(spark: SparkSession, base_dir: str) -> DataFrame:
    listing = _listing(spark, base_dir)
    return storage.lake_health(listing, clocks.lake_clock(listing))


def health_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return health.health_alerts(read_table(spark, base_dir, "health_checks"))


def system_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status per component as of the latest load time; alerts and the status
    document are written alongside."""
    events = _events(spark, base_dir)
    as_of = clocks.load_clock(events)
    checks = read_table(spark, base_dir, "health_checks")
    listing = _listing(spark, base_dir)
    status = health.system_health(
        health.throughput(events, _alerts(spark, base_dir), as_of),
        storage.lake_health(listing, as_of), checks, as_of)
    out = run_dir(spark, "system-health")
    health.health_alerts(checks).write.mode("overwrite").parquet(f"{out}/alerts")
    reports.write_document(reports.nested(status, ["component"], "components"),
                           f"{out}/status_{_stamp(as_of)}")
    return status


def _window_records(files: DataFrame) -> DataFrame:
    return result_files.records(files).where(F.col("zone") == "analytics")


def load_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    events = _events(spark, base_dir)
    return health.load_activity(events, _alerts(spark, base_dir),
                                _window_records(_files(spark, base_dir)), clocks.load_clock(events))


def table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.table_counts(_events(spark, base_dir), _alerts(spark, base_dir),
                               _window_records(_files(spark, base_dir)), _listing(spark, base_dir))


# Reports

def fraud_report(spark: SparkSession, base_dir: str) -> DataFrame:
    alerts = _alerts(spark, base_dir)
    as_of = clocks.alert_clock(alerts)
    report = reports.fraud_report(alerts, _clean(spark, base_dir), as_of)
    return reports.saved_document(report, f"{run_dir(spark, 'fraud-report')}/fraud_report_{_stamp(as_of)}")


def fraud_pattern_report(spark: SparkSession, base_dir: str) -> DataFrame:
    alerts = _alerts(spark, base_dir)
    as_of = clocks.alert_clock(alerts)
    report = reports.fraud_pattern_report(alerts, as_of)
    return reports.saved_document(report, f"{run_dir(spark, 'fraud-patterns')}/fraud_patterns_{_stamp(as_of)}")


def sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    events = _events(spark, base_dir)
    as_of = clocks.sales_clock(events)
    report = reports.sales_report(cleaning.clean_transactions(events), _alerts(spark, base_dir), as_of)
    return reports.saved_document(report, f"{run_dir(spark, 'sales-report')}/sales_report_{_stamp(as_of)}")


def fraud_monitoring_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status row; the pattern report and, when escalating, the notice are written."""
    alerts = _alerts(spark, base_dir)
    as_of = clocks.alert_clock(alerts)
    clean = _clean(spark, base_dir)
    status = reports.fraud_monitoring_run(alerts, clean, as_of)
    out = run_dir(spark, "fraud-monitoring")
    reports.write_document(reports.fraud_pattern_report(alerts, as_of), f"{out}/fraud_patterns_{_stamp(as_of)}")
    notice = monitoring.critical_escalation(alerts, as_of).where(F.col("escalate"))
    notice.write.mode("overwrite").json(f"{out}/escalation_{_stamp(as_of)}")
    return status


def analytics_export(spark: SparkSession, base_dir: str) -> DataFrame:
    events = _events(spark, base_dir)
    as_of = clocks.sales_clock(events)
    # The last ten KPI rows may leave out the open window, and the first of them compares with the window before it.
    start = F.least(windows.before(as_of, hours=24), windows.start_of_latest(events, as_of, 12))
    flagged = windows.flagged_between(events, start, windows.before(as_of, windows=-1))
    export = reports.analytics_export(flagged, flagged, as_of)
    return reports.saved_document(export, f"{run_dir(spark, 'analytics-export')}/analytics_{_stamp(as_of)}")


# Streams over the sales topic (files of broker records), run to the end of the input

def _topic_path(base_dir: str) -> str:
    return table_path(base_dir, "topic_messages")


def stream_fraud_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    paths = streams.StreamPaths(run_dir(spark, "stream-alerts"))
    queries = streams.start_alerts(streams.read_topic_stream(spark, _topic_path(base_dir)), paths)
    streams.await_all(queries)
    return streams.final_alerts(spark, paths)


def stream_live_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    paths = streams.StreamPaths(run_dir(spark, "stream-metrics"))
    q = streams.start_live_metrics(streams.read_topic_stream(spark, _topic_path(base_dir)), paths)
    streams.await_all([q])
    return streams.final_live_metrics(spark, paths)


def stream_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    paths = streams.StreamPaths(run_dir(spark, "stream-archive"))
    q = streams.start_archive(streams.read_topic_stream(spark, _topic_path(base_dir)), paths)
    streams.await_all([q])
    return streams.read_archive(spark, paths).select(
        "topic", "partition", "offset", "transaction_id", "amount", "kafka_key", "kafka_timestamp",
        "year", "month", "day", "hour")


def run_streaming(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    paths = streams.StreamPaths(run_dir(spark, "streaming"))
    return streams.run_streaming(spark, _topic_path(base_dir), paths)


def stream_risk_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    paths = streams.StreamPaths(run_dir(spark, "stream-risk"))
    streams.await_all(streams.start_risk_scores(streams.read_topic_stream(spark, _topic_path(base_dir)), paths))
    return streams.final_risk_alerts(spark, paths)


def stream_window_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window summaries kept by the streaming queries; KPI rows are stored beside them."""
    from tillguard.streaming import window_stream

    use_utc(spark)
    paths = streams.StreamPaths(run_dir(spark, "stream-windows"))
    queries = window_stream.start_window_summaries(
        spark, streams.read_topic_stream(spark, _topic_path(base_dir)), paths)
    streams.await_all(queries)
    stored = window_stream.final_window_summaries(spark, paths)
    stored.write.mode("overwrite").parquet(paths.sink("windows"))
    stored = spark.read.parquet(paths.sink("windows"))
    window_stream.kpis_from_stored(stored).write.mode("overwrite").parquet(paths.sink("kpis"))
    return stored
