"""Data quality checks on raw lake events, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.functions import is_valid_email, parse_event_time, to_cents
from tillguard.operators.cleaning import EMAIL_SQL, EVENT_TIME_SQL

_QUALITY_COUNTS = [
    "null_transaction_ids", "null_amounts", "null_user_ids", "null_timestamps",
    "negative_amounts", "zero_amounts", "large_amounts", "invalid_emails",
]


def quality_report(events: DataFrame) -> DataFrame:
    """One row of null counts, amount anomalies, invalid e-mails and a score.

    All eight counts come from a single aggregate, so the table is scanned
    once. ``quality_score = max(0, 1 - 0.1 * sum(counts) / rows)``.
    """
    cents = to_cents(F.col("amount"), 20)
    email = F.col("user_email")
    agg = events.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("transaction_id").isNull()).alias("null_transaction_ids"),
        F.count_if(cents.isNull()).alias("null_amounts"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_ids"),
        F.count_if(parse_event_time(F.col("timestamp")).isNull()).alias("null_timestamps"),
        F.count_if(cents < 0).alias("negative_amounts"),
        F.count_if(cents == 0).alias("zero_amounts"),
        F.count_if(cents > 100000).alias("large_amounts"),
        F.count_if(email.isNotNull() & ~is_valid_email(email)).alias("invalid_emails"),
    )
    issues = sum((F.col(c) for c in _QUALITY_COUNTS), F.lit(0))
    score = F.when(
        F.col("total_records") > 0,
        F.greatest(F.lit(0.0), 1.0 - 0.1 * issues / F.col("total_records")),
    ).otherwise(F.lit(1.0))
    return agg.withColumn("quality_score", score)


def table_checks(events: DataFrame) -> DataFrame:
    """Null ids, negative amounts, ids seen more than once, latest event time.

    Rows are first combined per id (partial aggregation absorbs a hot id such
    as null or empty text), then a one-row total is taken.
    """
    per_id = events.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("amount") < 0).alias("neg"),
        F.max(parse_event_time(F.col("timestamp"))).alias("latest"),
    )
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce(F.sum(F.when(F.col("transaction_id").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint").alias("null_transaction_ids"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("negative_amounts"),
        F.count_if(F.col("n") > 1).alias("duplicate_ids"),
        F.max("latest").alias("latest_transaction"),
    )


_WIDE_CENTS = "TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(20,2))"

QUALITY_REPORT_SQL = f"""
WITH c AS (
  SELECT count(*) AS total_records,
         count(*) FILTER (WHERE transaction_id IS NULL) AS null_transaction_ids,
         count(*) FILTER (WHERE {_WIDE_CENTS} IS NULL) AS null_amounts,
         count(*) FILTER (WHERE user_id IS NULL) AS null_user_ids,
         count(*) FILTER (WHERE ({EVENT_TIME_SQL}) IS NULL) AS null_timestamps,
         count(*) FILTER (WHERE {_WIDE_CENTS} < 0) AS negative_amounts,
         count(*) FILTER (WHERE {_WIDE_CENTS} = 0) AS zero_amounts,
         count(*) FILTER (WHERE {_WIDE_CENTS} > 100000) AS large_amounts,
         count(*) FILTER (WHERE user_email IS NOT NULL AND NOT {EMAIL_SQL}) AS invalid_emails
  FROM payment_events)
SELECT *, CASE WHEN total_records > 0 THEN greatest(0.0, 1.0 - 0.1 * ({" + ".join(_QUALITY_COUNTS)}) / total_records)
          ELSE 1.0 END::DOUBLE AS quality_score
FROM c
"""

TABLE_CHECKS_SQL = f"""
WITH ids AS (SELECT transaction_id, count(*) AS n FROM payment_events GROUP BY transaction_id)
SELECT (SELECT count(*) FROM payment_events) AS total_records,
       (SELECT count(*) FROM payment_events WHERE transaction_id IS NULL) AS null_transaction_ids,
       (SELECT count(*) FROM payment_events WHERE amount < 0 AND NOT isnan(amount)) AS negative_amounts,
       (SELECT count(*) FROM ids WHERE n > 1) AS duplicate_ids,
       (SELECT max({EVENT_TIME_SQL}) FROM payment_events) AS latest_transaction
"""
