"""Fraud monitoring over the warehouse alert table.

Every alert row counts, reloaded copies included. ``level`` is the upper-cased
``alert_level``; a null level matches none. Look-backs keep
``alert_timestamp`` from ``as_of - L`` to ``as_of``, both inclusive, so a
replay never sees alerts after its report time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.config import MonitoringConfig
from tillguard.functions import as_time
from tillguard.operators.cleaning import CLEAN_EVENTS_SQL
from tillguard.operators.sales import ranked_top

LEVELS = ("CRITICAL", "HIGH", "MEDIUM", "LOW")


def _level() -> Column:
    return F.upper(F.col("alert_level"))


def lookback(alerts: DataFrame, as_of, minutes: int, col: str = "alert_timestamp") -> DataFrame:
    """Rows with ``col`` in ``[as_of - minutes, as_of]``."""
    t = as_time(as_of)
    start = t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    return alerts.where((F.col(col) >= start) & (F.col(col) <= t))


def _score_mean() -> Column:
    return F.sum("fraud_score").cast("double") / F.count("fraud_score")


def _level_counts(levels=LEVELS) -> list[Column]:
    return [F.count_if(_level() == lv).alias(f"{lv.lower()}_alerts") for lv in levels]


def fraud_daily(alerts: DataFrame) -> DataFrame:
    """Per UTC alert date: alerts, affected users, mean score and level counts."""
    return (
        alerts.where(F.col("alert_timestamp").isNotNull())
        .groupBy(F.to_date("alert_timestamp").alias("alert_date"))
        .agg(
            F.count(F.lit(1)).alias("total_alerts"),
            F.count_distinct("user_id").alias("affected_users"),
            _score_mean().alias("avg_fraud_score"),
            *_level_counts(),
        )
    )


def fraud_health(alerts: DataFrame, as_of, cfg: MonitoringConfig = MonitoringConfig()) -> DataFrame:
    """Last 15 minutes with breach flags; one row even when empty."""
    agg = lookback(alerts, as_of, cfg.health_lookback_minutes).agg(
        F.count(F.lit(1)).alias("total_alerts"),
        *_level_counts(("CRITICAL", "HIGH")),
        _score_mean().alias("avg_fraud_score"),
        F.max("alert_timestamp").alias("latest_alert"),
    )
    too_many = F.col("critical_alerts") > cfg.max_critical
    high_avg = F.coalesce(F.col("avg_fraud_score") > cfg.max_avg_score, F.lit(False))
    return agg.select(
        "total_alerts", "critical_alerts", "high_alerts", "avg_fraud_score", "latest_alert",
        too_many.alias("too_many_critical"), high_avg.alias("high_average"),
        (~too_many & ~high_avg).alias("healthy"),
    )


def fraud_patterns(alerts: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Last 24 hours per (date, level)."""
    return (
        lookback(alerts, as_of, hours * 60)
        .groupBy(F.to_date("alert_timestamp").alias("alert_date"), _level().alias("alert_level"))
        .agg(
            F.count(F.lit(1)).alias("alert_count"),
            _score_mean().alias("avg_score"),
            F.count_distinct("user_id").alias("affected_users"),
        )
    )


def fraud_summary(alerts: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """One-row summary of the last 24 hours."""
    return lookback(alerts, as_of, hours * 60).agg(
        F.count(F.lit(1)).alias("total_alerts"),
        *_level_counts(),
        _score_mean().alias("avg_fraud_score"),
        F.count_distinct("user_id").alias("affected_users"),
        F.count_distinct(F.to_date("alert_timestamp")).alias("active_days"),
    )


def fraud_hourly(alerts: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Last 24 hours by UTC hour of day (the same hour on two dates merges)."""
    return (
        lookback(alerts, as_of, hours * 60)
        .groupBy(F.hour("alert_timestamp").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("alert_count"), _score_mean().alias("avg_score"))
    )


def critical_escalation(alerts: DataFrame, as_of, cfg: MonitoringConfig = MonitoringConfig()) -> DataFrame:
    """Critical alerts of the last hour and whether to escalate."""
    agg = lookback(alerts, as_of, 60).where(_level() == "CRITICAL").agg(
        F.count(F.lit(1)).alias("critical_count"),
        F.count_distinct("user_id").alias("affected_users"),
        F.max("amount").alias("max_amount"),
    )
    return agg.withColumn("escalate", F.col("critical_count") > cfg.escalate_above)


def _joined(alerts: DataFrame, clean: DataFrame, as_of, minutes: int) -> DataFrame:
    recent = lookback(alerts, as_of, minutes).select(
        "transaction_id", "fraud_score", F.col("alert_timestamp")
    )
    return recent.join(
        clean.select("transaction_id", "transaction_timestamp", "country", "device_type", "browser"),
        "transaction_id",
    )


def alert_latency(alerts: DataFrame, clean: DataFrame, as_of,
                  cfg: MonitoringConfig = MonitoringConfig()) -> DataFrame:
    """Seconds from transaction to alert over the last hour's matching pairs."""
    pairs = _joined(alerts, clean.where(F.col("transaction_timestamp").isNotNull()), as_of, 60)
    latency = F.unix_seconds("alert_timestamp") - F.unix_seconds("transaction_timestamp")
    agg = pairs.agg(
        F.count(F.lit(1)).alias("processed_transactions"),
        F.avg(latency.cast("double")).alias("avg_latency_seconds"),
        F.max(latency).alias("max_latency_seconds"),
    )
    return agg.select(
        "processed_transactions", "avg_latency_seconds", "max_latency_seconds",
        F.coalesce(F.col("avg_latency_seconds") > cfg.max_avg_latency_s, F.lit(False)).alias("slow_average"),
        F.coalesce(F.col("max_latency_seconds") > cfg.max_latency_s, F.lit(False)).alias("slow_maximum"),
    )


def alerts_by_country(alerts: DataFrame, clean: DataFrame, as_of, n: int = 10) -> DataFrame:
    """Top countries by alerts of the last 24 hours."""
    agg = _joined(alerts, clean, as_of, 24 * 60).groupBy("country").agg(
        F.count(F.lit(1)).alias("alert_count"), _score_mean().alias("avg_fraud_score")
    )
    return ranked_top(agg, n, [F.desc("alert_count"), F.asc_nulls_first("country")])


def alerts_by_device(alerts: DataFrame, clean: DataFrame, as_of, n: int = 10) -> DataFrame:
    """Top (device type, browser) pairs by alerts of the last 24 hours."""
    agg = _joined(alerts, clean, as_of, 24 * 60).groupBy("device_type", "browser").agg(
        F.count(F.lit(1)).alias("alert_count"), _score_mean().alias("avg_fraud_score")
    )
    order = [F.desc("alert_count"), F.asc_nulls_first("device_type"), F.asc_nulls_first("browser")]
    return ranked_top(agg, n, order)


def top_fraud_reasons(alerts: DataFrame, as_of, n: int = 10) -> DataFrame:
    """Most frequent whole reason texts of the last 24 hours."""
    agg = lookback(alerts, as_of, 24 * 60).groupBy("fraud_reason").agg(
        F.count(F.lit(1)).alias("frequency"), _score_mean().alias("avg_score")
    )
    return ranked_top(agg, n, [F.desc("frequency"), F.asc_nulls_first("fraud_reason")])


def top_fraud_users(alerts: DataFrame, as_of, n: int = 20) -> DataFrame:
    """Users with most alerts in the last 24 hours."""
    agg = lookback(alerts, as_of, 24 * 60).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("alert_count"),
        _score_mean().alias("avg_fraud_score"),
        F.max("amount").alias("max_transaction_amount"),
        F.sum("amount").cast("decimal(20,2)").alias("total_fraudulent_amount"),
    )
    return ranked_top(agg, n, [F.desc("alert_count"), F.asc_nulls_first("user_id")])


def alert_audit(rule_alerts: DataFrame, risk_alerts: DataFrame, stored: DataFrame, events: DataFrame) -> DataFrame:
    """Stored alerts against the alerts that the events call for, per transaction.

    ``finding`` is 'matched', 'missing' (no stored alert), 'unexplained' (neither
    detector raises one for an event of the lake) or 'unknown transaction'. Every
    source only adds to the counts of its ids, so an id that repeats in several
    of them never multiplies rows.
    """
    def counted(rows: DataFrame, source: str) -> DataFrame:
        return rows.select("transaction_id", *[
            F.lit(int(name == source)).cast("long").alias(name) for name in ("rule", "risk", "stored", "event")])

    named = F.col("transaction_id") != ""
    counts = (
        counted(rule_alerts, "rule").union(counted(risk_alerts, "risk"))
        .union(counted(stored.where(named), "stored")).union(counted(events.where(named), "event"))
        .groupBy("transaction_id").agg(*[F.sum(name).alias(name) for name in ("rule", "risk", "stored", "event")])
    )
    called_for = (F.col("rule") > 0) | (F.col("risk") > 0)
    finding = (
        F.when(F.col("stored") == 0, "missing").when(called_for, "matched")
        .when(F.col("event") > 0, "unexplained").otherwise("unknown transaction"))
    return counts.where(called_for | (F.col("stored") > 0)).select(
        "transaction_id", (F.col("rule") > 0).alias("rule_alert"), (F.col("risk") > 0).alias("risk_alert"),
        F.col("stored").alias("stored_alerts"), finding.alias("finding"))


# DuckDB statements; ``{as_of}`` is replaced with a timestamp expression.
_LEVEL_SQL = "upper(alert_level)"
_MEAN_SQL = "CAST(sum(fraud_score) AS DOUBLE) / count(fraud_score)"
_ALERTS = "(SELECT * REPLACE (CAST(alert_timestamp AS TIMESTAMP) AS alert_timestamp, CAST(created_at AS TIMESTAMP) AS created_at) FROM fraud_alerts)"


def _window_sql(minutes: int) -> str:
    return (f"alert_timestamp >= {{as_of}} - INTERVAL {minutes} MINUTE "
            f"AND alert_timestamp <= {{as_of}}")


FRAUD_DAILY_SQL = f"""
SELECT CAST(alert_timestamp AS DATE) AS alert_date, count(*) AS total_alerts,
       count(DISTINCT user_id) AS affected_users, {_MEAN_SQL} AS avg_fraud_score,
       count(*) FILTER (WHERE {_LEVEL_SQL} = 'CRITICAL') AS critical_alerts,
       count(*) FILTER (WHERE {_LEVEL_SQL} = 'HIGH') AS high_alerts,
       count(*) FILTER (WHERE {_LEVEL_SQL} = 'MEDIUM') AS medium_alerts,
       count(*) FILTER (WHERE {_LEVEL_SQL} = 'LOW') AS low_alerts
FROM {_ALERTS} WHERE alert_timestamp IS NOT NULL GROUP BY 1
"""

RECENT_FRAUD_DAYS_SQL = f"SELECT * FROM ({FRAUD_DAILY_SQL}) ORDER BY alert_date DESC LIMIT 7"

FRAUD_HEALTH_SQL = f"""
WITH a AS (
  SELECT count(*) AS total_alerts,
         count(*) FILTER (WHERE {_LEVEL_SQL} = 'CRITICAL') AS critical_alerts,
         count(*) FILTER (WHERE {_LEVEL_SQL} = 'HIGH') AS high_alerts,
         {_MEAN_SQL} AS avg_fraud_score, max(alert_timestamp) AS latest_alert
  FROM {_ALERTS} WHERE {_window_sql(15)})
SELECT *, critical_alerts > 10 AS too_many_critical, coalesce(avg_fraud_score > 0.8, false) AS high_average,
       NOT (critical_alerts > 10) AND NOT coalesce(avg_fraud_score > 0.8, false) AS healthy
FROM a
"""

FRAUD_PATTERNS_SQL = f"""
SELECT CAST(alert_timestamp AS DATE) AS alert_date, {_LEVEL_SQL} AS alert_level, count(*) AS alert_count,
       {_MEAN_SQL} AS avg_score, count(DISTINCT user_id) AS affected_users
FROM {_ALERTS} WHERE {_window_sql(1440)} GROUP BY 1, 2
"""

FRAUD_SUMMARY_SQL = f"""
SELECT count(*) AS total_alerts,
       count(*) FILTER (WHERE {_LEVEL_SQL} = 'CRITICAL') AS critical_alerts,
       count(*) FILTER (WHERE {_LEVEL_SQL} = 'HIGH') AS high_alerts,
       count(*) FILTER (WHERE {_LEVEL_SQL} = 'MEDIUM') AS medium_alerts,
       count(*) FILTER (WHERE {_LEVEL_SQL} = 'LOW') AS low_alerts,
       {_MEAN_SQL} AS avg_fraud_score, count(DISTINCT user_id) AS affected_users,
       count(DISTINCT CAST(alert_timestamp AS DATE)) AS active_days
FROM {_ALERTS} WHERE {_window_sql(1440)}
"""

FRAUD_HOURLY_SQL = f"""
SELECT CAST(hour(alert_timestamp) AS INTEGER) AS hour_of_day, count(*) AS alert_count, {_MEAN_SQL} AS avg_score
FROM {_ALERTS} WHERE {_window_sql(1440)} GROUP BY 1
"""

CRITICAL_ESCALATION_SQL = f"""
SELECT count(*) AS critical_count, count(DISTINCT user_id) AS affected_users, max(amount) AS max_amount,
       count(*) > 5 AS escalate
FROM {_ALERTS} WHERE {_window_sql(60)} AND {_LEVEL_SQL} = 'CRITICAL'
"""

_PAIRS = f"""(SELECT a.fraud_score, a.alert_timestamp, c.transaction_timestamp, c.country, c.device_type, c.browser
  FROM {_ALERTS} a JOIN ({CLEAN_EVENTS_SQL}) c USING (transaction_id) WHERE {{window}})"""

ALERT_LATENCY_SQL = f"""
WITH p AS {_PAIRS.replace("{window}", _window_sql(60).replace("alert_timestamp", "a.alert_timestamp") + " AND c.transaction_timestamp IS NOT NULL")},
l AS (SELECT CAST(floor(epoch(alert_timestamp)) AS BIGINT) - CAST(floor(epoch(transaction_timestamp)) AS BIGINT) AS s FROM p)
SELECT count(*) AS processed_transactions, avg(CAST(s AS DOUBLE)) AS avg_latency_seconds, max(s) AS max_latency_seconds,
       coalesce(avg(s) > 60, false) AS slow_average, coalesce(max(s) > 300, false) AS slow_maximum
FROM l
"""

_PAIRS_24H = _PAIRS.replace("{window}", _window_sql(1440).replace("alert_timestamp", "a.alert_timestamp"))

ALERTS_BY_COUNTRY_SQL = f"""
WITH g AS (SELECT country, count(*) AS alert_count, {_MEAN_SQL} AS avg_fraud_score FROM {_PAIRS_24H} GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY alert_count DESC, country ASC NULLS FIRST) AS INTEGER) AS rank, *
FROM g ORDER BY alert_count DESC, country ASC NULLS FIRST LIMIT 10
"""

ALERTS_BY_DEVICE_SQL = f"""
WITH g AS (SELECT device_type, browser, count(*) AS alert_count, {_MEAN_SQL} AS avg_fraud_score
           FROM {_PAIRS_24H} GROUP BY device_type, browser)
SELECT CAST(row_number() OVER (ORDER BY alert_count DESC, device_type ASC NULLS FIRST, browser ASC NULLS FIRST) AS INTEGER) AS rank, *
FROM g ORDER BY alert_count DESC, device_type ASC NULLS FIRST, browser ASC NULLS FIRST LIMIT 10
"""

TOP_FRAUD_REASONS_SQL = f"""
WITH g AS (SELECT fraud_reason, count(*) AS frequency, {_MEAN_SQL} AS avg_score
           FROM {_ALERTS} WHERE {_window_sql(1440)} GROUP BY fraud_reason)
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, fraud_reason ASC NULLS FIRST) AS INTEGER) AS rank, *
FROM g ORDER BY frequency DESC, fraud_reason ASC NULLS FIRST LIMIT 10
"""

TOP_FRAUD_USERS_SQL = f"""
WITH g AS (SELECT user_id, count(*) AS alert_count, {_MEAN_SQL} AS avg_fraud_score,
                  max(amount) AS max_transaction_amount, CAST(sum(amount) AS DECIMAL(20,2)) AS total_fraudulent_amount
           FROM {_ALERTS} WHERE {_window_sql(1440)} GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY alert_count DESC, user_id ASC NULLS FIRST) AS INTEGER) AS rank, *
FROM g ORDER BY alert_count DESC, user_id ASC NULLS FIRST LIMIT 20
"""

# The report clock of the alert queries: the latest alert time.
ALERT_CLOCK_SQL = "(SELECT max(CAST(alert_timestamp AS TIMESTAMP)) FROM fraud_alerts)"


def with_clock(sql: str, clock_sql: str = ALERT_CLOCK_SQL) -> str:
    return sql.replace("{as_of}", clock_sql)


def alert_audit_sql(rule_alerts_sql: str, risk_alerts_sql: str) -> str:
    return f"""
WITH r AS (SELECT DISTINCT transaction_id FROM ({rule_alerts_sql})),
k AS (SELECT DISTINCT transaction_id FROM ({risk_alerts_sql})),
s AS (SELECT transaction_id, count(*) AS n FROM fraud_alerts WHERE transaction_id <> '' GROUP BY transaction_id),
a AS (SELECT transaction_id, transaction_id IN (SELECT transaction_id FROM r) AS rule_alert,
             transaction_id IN (SELECT transaction_id FROM k) AS risk_alert, coalesce(n, 0) AS stored_alerts
      FROM (SELECT * FROM r UNION SELECT * FROM k UNION SELECT transaction_id FROM s) LEFT JOIN s USING (transaction_id))
SELECT *, CASE WHEN stored_alerts = 0 THEN 'missing' WHEN rule_alert OR risk_alert THEN 'matched'
               WHEN transaction_id IN (SELECT transaction_id FROM payment_events WHERE transaction_id IS NOT NULL)
               THEN 'unexplained' ELSE 'unknown transaction' END AS finding
FROM a
"""
