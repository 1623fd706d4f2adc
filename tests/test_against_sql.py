"""Every job with a DuckDB statement returns the same rows at sf0.01."""

import pytest

from tests.conftest import assert_same_rows
from tillguard.operators import cleaning, feed, health, monitoring, quality, risk, rules, sales, storage, windows
from tillguard.plans import clocks, etl, jobs, maintenance, reports, warehouse
from tillguard.sources import lake, result_files, topic
from tillguard.streaming import jobs as streams
from tillguard.streaming import window_stream

A, S, LD, L = clocks.ALERT_CLOCK_SQL, clocks.SALES_CLOCK_SQL, clocks.LOAD_CLOCK_SQL, clocks.LAKE_CLOCK_SQL


def at(sql, clock):
    return sql.replace("{as_of}", clock)


CASES = {
    "clean_transactions": cleaning.CLEAN_TRANSACTIONS_SQL,
    "parse_transactions": topic.PARSE_TRANSACTIONS_SQL,
    "validate_rows": topic.VALIDATE_ROWS_SQL,
    "validation_summary": topic.VALIDATION_SUMMARY_SQL,
    "quality_report": quality.QUALITY_REPORT_SQL,
    "table_checks": quality.TABLE_CHECKS_SQL,
    "risk_scores": risk.RISK_SCORES_SQL,
    "risk_alerts": risk.RISK_ALERTS_SQL,
    "high_amount_alerts": rules.HIGH_AMOUNT_ALERTS_SQL,
    "repeat_buyer": rules.REPEAT_BUYER_SQL,
    "rule_score": rules.RULE_SCORE_SQL,
    "fraud_rate": rules.FRAUD_RATE_SQL,
    "rapid_bursts": rules.RAPID_BURSTS_SQL,
    "combined_alerts": rules.COMBINED_ALERTS_SQL,
    "recent_feed": feed.recent_feed_sql(S),
    "processing_rate": feed.processing_rate_sql(S),
    "running_totals": feed.RUNNING_TOTALS_SQL,
    "daily_sales": sales.DAILY_SALES_SQL,
    "user_behavior": sales.USER_BEHAVIOR_SQL,
    "geo_sales": sales.GEO_SALES_SQL,
    "device_sales": sales.DEVICE_SALES_SQL,
    "today_summary": sales.today_summary_sql(S),
    "sales_overview": sales.SALES_OVERVIEW_SQL,
    "sales_breakdown": sales.SALES_BREAKDOWN_SQL,
    "product_totals": sales.PRODUCT_TOTALS_SQL,
    "category_totals": sales.CATEGORY_TOTALS_SQL,
    "product_performance": sales.PRODUCT_PERFORMANCE_SQL,
    "top_products": sales.TOP_PRODUCTS_SQL,
    "recent_sales_days": sales.RECENT_SALES_DAYS_SQL,
    "fraud_daily": monitoring.FRAUD_DAILY_SQL,
    "recent_fraud_days": monitoring.RECENT_FRAUD_DAYS_SQL,
    "fraud_health": at(monitoring.FRAUD_HEALTH_SQL, A),
    "fraud_patterns": at(monitoring.FRAUD_PATTERNS_SQL, A),
    "fraud_summary": at(monitoring.FRAUD_SUMMARY_SQL, A),
    "fraud_hourly": at(monitoring.FRAUD_HOURLY_SQL, A),
    "critical_escalation": at(monitoring.CRITICAL_ESCALATION_SQL, A),
    "alert_audit": monitoring.alert_audit_sql(rules.COMBINED_ALERTS_SQL, risk.RISK_ALERTS_SQL),
    "alert_latency": at(monitoring.ALERT_LATENCY_SQL, A),
    "alerts_by_country": at(monitoring.ALERTS_BY_COUNTRY_SQL, A),
    "alerts_by_device": at(monitoring.ALERTS_BY_DEVICE_SQL, A),
    "top_fraud_reasons": at(monitoring.TOP_FRAUD_REASONS_SQL, A),
    "top_fraud_users": at(monitoring.TOP_FRAUD_USERS_SQL, A),
    "live_category_metrics": windows.LIVE_CATEGORY_METRICS_SQL,
    "window_summary": windows.WINDOW_SUMMARY_SQL,
    "window_distributions": windows.WINDOW_DISTRIBUTIONS_SQL,
    "window_top_categories": windows.WINDOW_TOP_CATEGORIES_SQL,
    "window_top_products": windows.WINDOW_TOP_PRODUCTS_SQL,
    "window_kpis": windows.WINDOW_KPIS_SQL,
    "anchored_windows": windows.ANCHORED_WINDOWS_SQL,
    "open_window_metrics": windows.open_window_metrics_sql(S),
    "historical_summary": windows.historical_summary_sql(S),
    "read_json_records": result_files.READ_JSON_RECORDS_SQL,
    "lake_inventory": storage.LAKE_INVENTORY_SQL,
    "lake_health": storage.lake_health_sql(L),
    "expired_files": storage.expired_files_sql(L),
    "health_alerts": health.HEALTH_ALERTS_SQL,
    "throughput": health.throughput_sql(LD),
    "conform_transactions": warehouse.conform_transactions_sql(LD),
    "conform_alerts": result_files.CONFORM_ALERTS_SQL,
    "conform_windows": result_files.CONFORM_WINDOWS_SQL,
    "apply_retention": maintenance.apply_retention_sql(LD),
    "deduplicate_warehouse": maintenance.DEDUPLICATE_WAREHOUSE_SQL,
    "load_day": warehouse.load_day_sql(f"CAST({LD} AS DATE)"),
    "load_activity": health.load_activity_sql(LD, result_files.ANALYTICS_RECORDS_SQL),
    "table_counts": health.table_counts_sql(result_files.ANALYTICS_RECORDS_SQL),
    "system_health": health.system_health_sql(LD, health.throughput_sql(LD), storage.lake_health_sql(LD)),
    "read_lake": lake.read_lake_sql(f"CAST({LD} AS DATE) - 6", f"CAST({LD} AS DATE)"),
    "write_partitioned": lake.WRITE_PARTITIONED_SQL,
    "run_etl": etl.RUN_ETL_SQL,
    "fraud_report": reports.fraud_report_sql(A),
    "fraud_pattern_report": reports.fraud_pattern_report_sql(A),
    "fraud_monitoring_run": reports.fraud_monitoring_run_sql(A),
    "stream_fraud_alerts": streams.STREAM_FRAUD_ALERTS_SQL,
    "run_streaming": streams.STREAM_FRAUD_ALERTS_SQL,
    "stream_live_metrics": streams.STREAM_LIVE_METRICS_SQL,
    "stream_archive": streams.STREAM_ARCHIVE_SQL,
    "stream_risk_alerts": streams.STREAM_RISK_ALERTS_SQL,
    "stream_window_summary": window_stream.STREAM_WINDOW_SUMMARY_SQL,
    "analytics_export": reports.analytics_export_sql(S),
    "amount_risk": risk.factor_sql("amount_risk"),
    "velocity_risk": risk.factor_sql("velocity_risk"),
    "geographic_risk": risk.factor_sql("geographic_risk"),
    "device_risk": risk.factor_sql("device_risk"),
    "pattern_risk": risk.PATTERN_RISK_SQL,
    "daily_running_spend": risk.DAILY_RUNNING_SPEND_SQL,
    "scorer_summary": risk.SCORER_SUMMARY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, duck, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck, CASES[name])
