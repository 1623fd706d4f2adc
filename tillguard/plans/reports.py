"""Scheduled reports: several result sets bundled into one nested row and
saved as one JSON document named by its report time."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.functions import as_time
from tillguard.operators import monitoring, sales, windows

log = logging.getLogger(__name__)


def nested(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """A one-row frame holding ``rows`` as an array of structs sorted by ``order``.

    The sort keys lead each struct so that ``sort_array`` orders by them; the
    array is built from an already small result (a top-k or a summary).
    """
    cols = rows.columns
    keyed = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order)], F.struct(*cols).alias("v"))
    return rows.agg(F.sort_array(F.collect_list(keyed)).alias("_a")).select(
        F.transform("_a", lambda x: x["v"]).alias(name))


def _one_struct(row: DataFrame, name: str) -> DataFrame:
    return row.select(F.struct(*row.columns).alias(name))


TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_document(report: DataFrame, folder: str) -> str:
    """Save a one-row report as a single JSON file in ``folder`` (name the folder by the report time)."""
    report.coalesce(1).write.mode("overwrite").option("timestampFormat", TIME_FORMAT).json(folder)
    return folder


def saved_document(report: DataFrame, folder: str) -> DataFrame:
    """The report as saved in ``folder``, so that it is computed once."""
    write_document(report, folder)
    return report.sparkSession.read.schema(report.schema).option("timestampFormat", TIME_FORMAT).json(folder)


def fraud_report(alerts: DataFrame, clean: DataFrame, as_of) -> DataFrame:
    """Summary, hourly pattern, top users, countries and devices of the last 24 hours."""
    t = as_time(as_of)
    parts = [
        _one_struct(monitoring.fraud_summary(alerts, as_of), "summary"),
        nested(monitoring.fraud_hourly(alerts, as_of), ["hour_of_day"], "hourly"),
        nested(monitoring.top_fraud_users(alerts, as_of), ["rank"], "top_users"),
        nested(monitoring.alerts_by_country(alerts, clean, as_of), ["rank"], "by_country"),
        nested(monitoring.alerts_by_device(alerts, clean, as_of), ["rank"], "by_device"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    return out.select(t.alias("report_time"), "summary", "hourly", "top_users", "by_country", "by_device")


def fraud_pattern_report(alerts: DataFrame, as_of) -> DataFrame:
    """Alerts per date and level, and the top reasons, of the last 24 hours."""
    t = as_time(as_of)
    pats = monitoring.fraud_patterns(alerts, as_of)
    keyed = F.struct(
        (-F.unix_date("alert_date")).alias("_d"), F.col("alert_level").alias("_l"),
        F.struct(*pats.columns).alias("v"))
    patterns = pats.agg(F.sort_array(F.collect_list(keyed)).alias("_a")).select(
        F.transform("_a", lambda x: x["v"]).alias("patterns"))
    reasons = nested(monitoring.top_fraud_reasons(alerts, as_of), ["rank"], "top_reasons")
    return patterns.crossJoin(reasons).select(t.alias("report_time"), "patterns", "top_reasons")


def analytics_export(flagged: DataFrame, rows: DataFrame, as_of) -> DataFrame:
    """The open window, the 24-hour summary and the last ten windows and KPI rows."""
    t = as_time(as_of)
    current = windows.open_window_metrics(flagged, as_of)
    current_one = current.agg(F.first(F.struct(*current.columns)).alias("current_window"))
    summary = _one_struct(windows.historical_summary(flagged, as_of), "summary_24h")
    summ = windows.window_summary(flagged)
    recent = summ.where(F.col("window_start") <= t).orderBy(F.desc("window_start")).limit(10).select(
        "window_start", "window_end", "total_transactions", "total_sales", "fraud_rate")
    kpis = windows.window_kpis(summ, windows.window_top_categories(rows), windows.window_top_products(rows))
    recent_kpis = kpis.where(F.col("timestamp") <= t).orderBy(F.desc("timestamp")).limit(10).select(
        "timestamp", "total_revenue", "revenue_growth_rate", "customer_acquisition_rate")
    return (
        current_one.crossJoin(summary)
        .crossJoin(nested(recent, ["window_start"], "recent_windows"))
        .crossJoin(nested(recent_kpis, ["timestamp"], "recent_kpis"))
        .select(t.alias("export_time"), "current_window", "summary_24h", "recent_windows", "recent_kpis")
    )


def sales_report(clean: DataFrame, alerts: DataFrame, as_of) -> DataFrame:
    """Today's sales, the latest seven days of sales and of fraud alerts, and the top products."""
    days = nested(sales.recent_days(sales.daily_sales(clean), "sale_date"), ["sale_date"], "sales_days")
    fraud = nested(sales.recent_days(monitoring.fraud_daily(alerts), "alert_date"), ["alert_date"], "fraud_days")
    top = nested(sales.top_products(sales.product_performance(clean)), ["rank"], "top_products")
    return (
        _one_struct(sales.today_summary(clean, as_of), "today").crossJoin(days).crossJoin(fraud).crossJoin(top)
        .select(as_time(as_of).alias("report_time"), "today", "sales_days", "fraud_days", "top_products")
    )


def _outcome(check: DataFrame) -> bool | None:
    """The single value of a check, or None (and a log entry) if the check fails."""
    try:
        return check.first()[0]
    except (PySparkException, Py4JJavaError):
        log.exception("The check of %s failed", check.columns[0])
        return None


def fraud_monitoring_run(alerts: DataFrame, clean: DataFrame, as_of) -> DataFrame:
    """Detection health, latency and escalation combined into one status row.

    Each check runs by itself: one that fails is null in the row and warns,
    and the others still count.
    """
    healthy = _outcome(monitoring.fraud_health(alerts, as_of).select("healthy"))
    latency_ok = _outcome(monitoring.alert_latency(alerts, clean, as_of).select(
        (~F.col("slow_average") & ~F.col("slow_maximum")).alias("latency_ok")))
    escalate = _outcome(monitoring.critical_escalation(alerts, as_of).select("escalate"))
    status = "critical" if escalate else "ok" if healthy and latency_ok and escalate is not None else "warning"
    return alerts.sparkSession.createDataFrame(
        [(healthy, latency_ok, escalate, status)],
        "detection_healthy boolean, latency_ok boolean, escalate boolean, status string")


def fraud_pattern_report_sql(as_of_sql: str) -> str:
    pats = monitoring.FRAUD_PATTERNS_SQL.replace("{as_of}", as_of_sql)
    reasons = monitoring.TOP_FRAUD_REASONS_SQL.replace("{as_of}", as_of_sql)
    return f"""
SELECT {as_of_sql} AS report_time,
       (SELECT list(struct_pack(alert_date := alert_date, alert_level := alert_level, alert_count := alert_count,
                                avg_score := avg_score, affected_users := affected_users)
                    ORDER BY alert_date DESC, alert_level ASC NULLS FIRST) FROM ({pats})) AS patterns,
       (SELECT list(struct_pack(rank := rank, fraud_reason := fraud_reason, frequency := frequency,
                                avg_score := avg_score) ORDER BY rank) FROM ({reasons})) AS top_reasons
"""


def fraud_report_sql(as_of_sql: str) -> str:
    def q(sql: str) -> str:
        return sql.replace("{as_of}", as_of_sql)

    def listed(sql: str, cols: list[str], order: str) -> str:
        fields = ", ".join(f"{c} := {c}" for c in cols)
        return f"(SELECT list(struct_pack({fields}) ORDER BY {order}) FROM ({q(sql)}))"

    summary_cols = ["total_alerts", "critical_alerts", "high_alerts", "medium_alerts", "low_alerts",
                    "avg_fraud_score", "affected_users", "active_days"]
    return f"""
SELECT {as_of_sql} AS report_time,
       (SELECT struct_pack({", ".join(f"{c} := {c}" for c in summary_cols)}) FROM ({q(monitoring.FRAUD_SUMMARY_SQL)})) AS summary,
       {listed(monitoring.FRAUD_HOURLY_SQL, ["hour_of_day", "alert_count", "avg_score"], "hour_of_day")} AS hourly,
       {listed(monitoring.TOP_FRAUD_USERS_SQL, ["rank", "user_id", "alert_count", "avg_fraud_score", "max_transaction_amount", "total_fraudulent_amount"], "rank")} AS top_users,
       {listed(monitoring.ALERTS_BY_COUNTRY_SQL, ["rank", "country", "alert_count", "avg_fraud_score"], "rank")} AS by_country,
       {listed(monitoring.ALERTS_BY_DEVICE_SQL, ["rank", "device_type", "browser", "alert_count", "avg_fraud_score"], "rank")} AS by_device
"""


def fraud_monitoring_run_sql(as_of_sql: str) -> str:
    def q(sql: str) -> str:
        return sql.replace("{as_of}", as_of_sql)

    return f"""
WITH h AS ({q(monitoring.FRAUD_HEALTH_SQL)}), l AS ({q(monitoring.ALERT_LATENCY_SQL)}),
e AS ({q(monitoring.CRITICAL_ESCALATION_SQL)})
SELECT h.healthy AS detection_healthy, NOT l.slow_average AND NOT l.slow_maximum AS latency_ok, e.escalate,
       CASE WHEN e.escalate THEN 'critical'
            WHEN NOT h.healthy OR NOT (NOT l.slow_average AND NOT l.slow_maximum) THEN 'warning' ELSE 'ok' END AS status
FROM h, l, e
"""


def analytics_export_sql(as_of_sql: str) -> str:
    cur = windows.open_window_metrics_sql(as_of_sql)
    hist = windows.historical_summary_sql(as_of_sql)
    return f"""
SELECT {as_of_sql} AS export_time,
       (SELECT struct_pack(window_start := window_start, elapsed_seconds := elapsed_seconds,
                           transaction_count := transaction_count, total_sales := total_sales,
                           unique_users := unique_users, fraud_count := fraud_count) FROM ({cur})) AS current_window,
       (SELECT struct_pack(total_revenue := total_revenue, total_transactions := total_transactions,
                           unique_users := unique_users, avg_fraud_rate := avg_fraud_rate,
                           windows_analyzed := windows_analyzed, avg_revenue_per_hour := avg_revenue_per_hour,
                           avg_transactions_per_hour := avg_transactions_per_hour) FROM ({hist})) AS summary_24h,
       (SELECT list(struct_pack(window_start := window_start, window_end := window_end,
                                total_transactions := total_transactions, total_sales := total_sales,
                                fraud_rate := fraud_rate) ORDER BY window_start)
        FROM (SELECT * FROM ({windows.WINDOW_SUMMARY_SQL}) WHERE window_start <= {as_of_sql}
              ORDER BY window_start DESC LIMIT 10)) AS recent_windows,
       (SELECT list(struct_pack(timestamp := timestamp, total_revenue := total_revenue,
                                revenue_growth_rate := revenue_growth_rate,
                                customer_acquisition_rate := customer_acquisition_rate) ORDER BY timestamp)
        FROM (SELECT * FROM ({windows.WINDOW_KPIS_SQL}) WHERE timestamp <= {as_of_sql}
              ORDER BY timestamp DESC LIMIT 10)) AS recent_kpis
"""
