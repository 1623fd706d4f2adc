"""Pipeline health: throughput, component checks and the overall status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillguard.config import MonitoringConfig
from tillguard.functions import as_time, to_cents
from tillguard.sources.lake import loaded_between

# Severity order of component statuses, worst last.
SEVERITY = {"healthy": 0, "unknown": 0, "warning": 1, "unhealthy": 2, "error": 2}


def throughput(events: DataFrame, alerts: DataFrame, as_of,
               cfg: MonitoringConfig = MonitoringConfig()) -> DataFrame:
    """Loaded transactions and alerts of the last hour, with a low-volume flag."""
    t = as_time(as_of)
    hour_ago = t - F.make_dt_interval(F.lit(0), F.lit(1))
    ten_ago = t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(10))
    pt = F.col("processing_timestamp")
    cents = to_cents(F.col("amount"), 20)
    tx = loaded_between(events, hour_ago, t).agg(
        F.count(F.lit(1)).alias("transactions_last_hour"),
        F.count_distinct("user_id").alias("unique_users"),
        F.sum(cents).cast("decimal(20,2)").alias("total_revenue"),
        (F.sum(cents).cast("double") / F.count(cents)).alias("avg_amount"),
        F.count_if(pt >= ten_ago).alias("transactions_last_10min"),
    )
    ct = F.col("created_at")
    al = alerts.where((ct >= hour_ago) & (ct <= t)).agg(
        F.count(F.lit(1)).alias("alerts_last_hour"),
        F.count_if(F.upper("alert_level") == "CRITICAL").alias("critical_alerts"),
        (F.sum("fraud_score").cast("double") / F.count("fraud_score")).alias("avg_fraud_score"),
    )
    return tx.crossJoin(al).withColumn(
        "low_volume", F.col("transactions_last_10min") < cfg.low_volume_below)


def health_alerts(checks: DataFrame) -> DataFrame:
    """Unhealthy components become critical alerts needing action; warnings stay warnings."""
    st = F.col("status")
    comp = F.upper("component")
    return checks.where(st.isin("unhealthy", "warning")).select(
        "run_id", "checked_at", "component",
        F.when(st == "unhealthy", F.lit("CRITICAL")).otherwise(F.lit("WARNING")).alias("level"),
        F.when(st == "unhealthy",
               F.concat(comp, F.lit(" is unhealthy: "), F.coalesce(F.col("error"), F.lit("Unknown error"))))
        .otherwise(F.concat(comp, F.lit(" is showing warning signs"))).alias("message"),
        (st == "unhealthy").alias("action_required"),
    )


def _severity(status: Column) -> Column:
    expr = F.lit(0)
    for name, rank in SEVERITY.items():
        expr = F.when(status == name, F.lit(rank)).otherwise(expr)
    return expr


def latest_checks(checks: DataFrame, as_of) -> DataFrame:
    """Component statuses of the latest check run at or before ``as_of``.

    The run is chosen on a one-row aggregate; copies of a check collapse, and
    a component reported twice in the run keeps its worst status.
    """
    t = as_time(as_of)
    upto = checks.where(F.col("checked_at") <= t)
    run = upto.agg(F.max_by("run_id", F.struct("checked_at", "run_id")).alias("_run"))
    rows = upto.join(run, upto["run_id"] == run["_run"]).select(
        F.lower("component").alias("component"),
        F.coalesce(F.lower("status"), F.lit("unknown")).alias("status"),
    )
    worst = Window.partitionBy("component").orderBy(F.desc(_severity(F.col("status"))), "status")
    return rows.withColumn("_r", F.row_number().over(worst)).where(F.col("_r") == 1).drop("_r")


def system_health(throughput_row: DataFrame, lake_row: DataFrame, checks: DataFrame, as_of) -> DataFrame:
    """One status per component and an overall worst status."""
    volume = throughput_row.select(
        F.lit("transaction_volume").alias("component"),
        F.when(F.col("low_volume"), F.lit("warning")).otherwise(F.lit("healthy")).alias("status"))
    lake = lake_row.select(F.lit("lake_storage").alias("component"), "status")
    parts = volume.unionByName(lake).unionByName(latest_checks(checks, as_of))
    overall = parts.agg(F.max(_severity(F.col("status"))).alias("_s")).select(
        F.lit("overall").alias("component"),
        F.when(F.col("_s") >= 2, F.lit("unhealthy")).when(F.col("_s") == 1, F.lit("warning"))
        .otherwise(F.lit("healthy")).alias("status"))
    return parts.unionByName(overall)


HEALTH_ALERTS_SQL = """
SELECT run_id, CAST(checked_at AS TIMESTAMP) AS checked_at, component,
       CASE WHEN status = 'unhealthy' THEN 'CRITICAL' ELSE 'WARNING' END AS level,
       CASE WHEN status = 'unhealthy' THEN upper(component) || ' is unhealthy: ' || coalesce(error, 'Unknown error')
            ELSE upper(component) || ' is showing warning signs' END AS message,
       status = 'unhealthy' AS action_required
FROM health_checks WHERE status IN ('unhealthy', 'warning')
"""


def throughput_sql(as_of_sql: str) -> str:
    cents = "TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(20,2))"
    return f"""
WITH e AS (SELECT *, CAST(processing_timestamp AS TIMESTAMP) AS pt FROM payment_events
           WHERE CAST(processing_timestamp AS TIMESTAMP) BETWEEN {as_of_sql} - INTERVAL 1 HOUR AND {as_of_sql}),
a AS (SELECT * FROM fraud_alerts WHERE CAST(created_at AS TIMESTAMP) BETWEEN {as_of_sql} - INTERVAL 1 HOUR AND {as_of_sql}),
t AS (SELECT count(*) AS transactions_last_hour, count(DISTINCT user_id) AS unique_users,
             CAST(sum({cents}) AS DECIMAL(20,2)) AS total_revenue,
             CAST(sum({cents}) AS DOUBLE) / count({cents}) AS avg_amount,
             count(*) FILTER (WHERE pt >= {as_of_sql} - INTERVAL 10 MINUTE) AS transactions_last_10min FROM e),
s AS (SELECT count(*) AS alerts_last_hour, count(*) FILTER (WHERE upper(alert_level) = 'CRITICAL') AS critical_alerts,
             CAST(sum(fraud_score) AS DOUBLE) / count(fraud_score) AS avg_fraud_score FROM a)
SELECT t.*, s.*, transactions_last_10min < 10 AS low_volume FROM t, s
"""


def _span_count(df: DataFrame, col: str, start: Column, end: Column, name: str) -> DataFrame:
    c = F.col(col)
    return df.where((c >= start) & (c <= end)).agg(
        F.count(F.lit(1)).alias("record_count"), F.max(c).alias("last_updated")
    ).select(F.lit(name).alias("table_name"), "record_count", "last_updated")


def load_activity(events: DataFrame, alerts: DataFrame, window_records: DataFrame, as_of,
                  hours: int = 24) -> DataFrame:
    """Records loaded in the last 24 hours per warehouse table (all three rows always)."""
    t = as_time(as_of)
    start = t - F.make_dt_interval(F.lit(0), F.lit(hours))
    return (
        _span_count(loaded_between(events, start, t), "processing_timestamp", start, t, "raw_transactions")
        .unionByName(_span_count(alerts, "created_at", start, t, "fraud_alerts"))
        .unionByName(_span_count(window_records, "modified", start, t, "analytics_results"))
    )


def table_counts(events: DataFrame, alerts: DataFrame, window_records: DataFrame,
                 listing: DataFrame) -> DataFrame:
    """Row count of each stored table, the lake's bytes and the table count."""
    counts = (
        events.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("raw_transactions").alias("table_name"), "row_count")
        .unionByName(alerts.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("fraud_alerts").alias("table_name"), "row_count"))
        .unionByName(window_records.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit("analytics_results").alias("table_name"), "row_count"))
    )
    size = listing.agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("total_bytes"))
    return counts.crossJoin(size).withColumn("table_count", F.lit(3).cast("bigint"))


def load_activity_sql(as_of_sql: str, analytics_records_sql: str, hours: int = 24) -> str:
    def span(c: str) -> str:
        return f"{c} >= {as_of_sql} - INTERVAL {hours} HOUR AND {c} <= {as_of_sql}"

    return f"""
SELECT 'raw_transactions' AS table_name, count(*) AS record_count, max(t) AS last_updated
FROM (SELECT CAST(processing_timestamp AS TIMESTAMP) AS t FROM payment_events) WHERE {span('t')}
UNION ALL
SELECT 'fraud_alerts', count(*), max(t) FROM (SELECT CAST(created_at AS TIMESTAMP) AS t FROM fraud_alerts) WHERE {span('t')}
UNION ALL
SELECT 'analytics_results', count(*), max(t)
FROM (SELECT CAST(f.modified AS TIMESTAMP) AS t FROM ({analytics_records_sql}) a JOIN result_files f USING (path))
WHERE {span('t')}
"""


def table_counts_sql(analytics_records_sql: str) -> str:
    return f"""
WITH c AS (SELECT 'raw_transactions' AS table_name, count(*) AS row_count FROM payment_events
           UNION ALL SELECT 'fraud_alerts', count(*) FROM fraud_alerts
           UNION ALL SELECT 'analytics_results', count(*) FROM ({analytics_records_sql}))
SELECT table_name, row_count, (SELECT CAST(coalesce(sum(length), 0) AS BIGINT) FROM lake_files) AS total_bytes,
       CAST(3 AS BIGINT) AS table_count FROM c
"""


def system_health_sql(as_of_sql: str, throughput_sql_text: str, lake_health_sql_text: str) -> str:
    sev = ("CASE status WHEN 'warning' THEN 1 WHEN 'unhealthy' THEN 2 WHEN 'error' THEN 2 ELSE 0 END")
    return f"""
WITH upto AS (SELECT * FROM health_checks WHERE CAST(checked_at AS TIMESTAMP) <= {as_of_sql}),
run AS (SELECT run_id FROM upto ORDER BY checked_at DESC, run_id DESC LIMIT 1),
checks AS (SELECT lower(component) AS component, coalesce(lower(status), 'unknown') AS status
           FROM upto WHERE run_id = (SELECT run_id FROM run)),
worst AS (SELECT component, status FROM (
            SELECT *, row_number() OVER (PARTITION BY component ORDER BY {sev} DESC, status) AS r FROM checks)
          WHERE r = 1),
parts AS (SELECT 'transaction_volume' AS component,
                 CASE WHEN (SELECT low_volume FROM ({throughput_sql_text})) THEN 'warning' ELSE 'healthy' END AS status
          UNION ALL SELECT 'lake_storage', (SELECT status FROM ({lake_health_sql_text}))
          UNION ALL SELECT component, status FROM worst)
SELECT * FROM parts
UNION ALL
SELECT 'overall', CASE WHEN max({sev}) >= 2 THEN 'unhealthy' WHEN max({sev}) = 1 THEN 'warning' ELSE 'healthy' END
FROM parts
"""
