"""Live dashboard figures: the recent feed, processing rate and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillguard.config import RuleConfig
from tillguard.functions import as_time
from tillguard.operators.cleaning import clean_events, first_arrivals, first_arrivals_sql
from tillguard.operators.rules import RULE_SCORE_SQL, repeat_buyer, rule_score_of


def scored_transactions(events: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Rule-scored transactions with their clean columns (one row per transaction)."""
    return rule_score_of(repeat_buyer(events, cfg), cfg)


def _arrived(events: DataFrame, as_of) -> DataFrame:
    return first_arrivals(clean_events(events), ("transaction_timestamp",)).where(
        F.col("transaction_timestamp") <= as_time(as_of))


def _newest(rows: DataFrame, n: int) -> DataFrame:
    return rows.orderBy(F.desc("transaction_timestamp"), F.desc("transaction_id")).limit(n)


def latest_transactions(events: DataFrame, as_of, n: int = 100) -> DataFrame:
    """The latest ``n`` transactions up to ``as_of``, without scores."""
    return _newest(_arrived(events, as_of).select("transaction_id", "transaction_timestamp"), n)


def _latest(rows: DataFrame, n: int, feed: str) -> DataFrame:
    pos = F.row_number().over(Window.orderBy("transaction_timestamp", "transaction_id"))
    return _newest(rows, n).select(
        F.lit(feed).alias("feed"), pos.cast("int").alias("position"),
        "transaction_id", "user_id", "amount", "transaction_timestamp", "fraud_score", "is_fraud",
    )


def recent_feed(events: DataFrame, as_of, n_transactions: int = 100, n_alerts: int = 50,
                cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """The latest transactions and latest rule-flagged ones up to ``as_of``, oldest first.

    Each feed is a distributed top-k; only its survivors are numbered.
    """
    rows = _arrived(events, as_of)
    scores = scored_transactions(events, cfg).select("transaction_id", "fraud_score", "is_fraud")
    scored = rows.join(scores, "transaction_id", "left")
    return _latest(scored, n_transactions, "transactions").unionByName(
        _latest(scored.where(F.col("is_fraud")), n_alerts, "alerts"))


def processing_rate(latest: DataFrame, as_of) -> DataFrame:
    """Transactions per minute over the latest ones, against ``as_of``."""
    t = as_time(as_of)
    agg = latest.agg(
        F.count(F.lit(1)).alias("buffered"), F.min("transaction_timestamp").alias("oldest"))
    minutes = (F.unix_micros(t) - F.unix_micros("oldest")) / 60_000_000.0
    return agg.select(
        "buffered", "oldest",
        F.when((F.col("buffered") >= 2) & (minutes > 0), F.col("buffered") / minutes).alias("rate_per_minute"),
    )


def dimension_pairs(country: str = "country") -> Column:
    """The (dimension, value) pairs a transaction contributes to running totals."""
    return F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value")),
        F.struct(F.lit("category").alias("dimension"), F.col("product_category").alias("value")),
        F.struct(F.lit("payment_method").alias("dimension"), F.col("payment_method").alias("value")),
        F.struct(F.lit("country").alias("dimension"), F.col(country).alias("value")),
    )


def running_totals_of(scored: DataFrame) -> DataFrame:
    """Totals per (dimension, value); works on batch and streaming input."""
    return (
        scored.select(F.inline(dimension_pairs()), "amount", "is_fraud")
        .groupBy("dimension", "value").agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("amount").cast("decimal(20,2)").alias("revenue"),
            (F.sum("amount").cast("double") / F.count("amount")).alias("avg_amount"),
            F.count_if("is_fraud").alias("fraud_count"),
        )
    )


def scored_for_totals(events: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Rule-scored transactions joined to their clean row (country included)."""
    scored = scored_transactions(events, cfg).select("transaction_id", "is_fraud")
    clean = first_arrivals(clean_events(events)).select(
        "transaction_id", "product_category", "payment_method", "country", "amount")
    return scored.join(clean, "transaction_id")


def running_totals(events: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Batch form of the running totals."""
    return running_totals_of(scored_for_totals(events, cfg))


_FEED_ROWS = f"""(SELECT c.*, r.fraud_score, r.is_fraud FROM ({first_arrivals_sql(("transaction_timestamp",))}) c
   LEFT JOIN ({RULE_SCORE_SQL}) r USING (transaction_id))"""


def recent_feed_sql(as_of_sql: str) -> str:
    cols = "transaction_id, user_id, amount, transaction_timestamp, fraud_score, is_fraud"
    return f"""
WITH f AS (SELECT * FROM {_FEED_ROWS} WHERE transaction_timestamp <= {as_of_sql}),
t AS (SELECT {cols} FROM f ORDER BY transaction_timestamp DESC, transaction_id DESC LIMIT 100),
a AS (SELECT {cols} FROM f WHERE is_fraud ORDER BY transaction_timestamp DESC, transaction_id DESC LIMIT 50)
SELECT 'transactions' AS feed, CAST(row_number() OVER (ORDER BY transaction_timestamp, transaction_id) AS INTEGER) AS position, * FROM t
UNION ALL
SELECT 'alerts', CAST(row_number() OVER (ORDER BY transaction_timestamp, transaction_id) AS INTEGER), * FROM a
"""


def processing_rate_sql(as_of_sql: str) -> str:
    return f"""
WITH t AS (SELECT * FROM ({recent_feed_sql(as_of_sql)}) WHERE feed = 'transactions'),
a AS (SELECT count(*) AS buffered, min(transaction_timestamp) AS oldest FROM t)
SELECT buffered, oldest,
       CASE WHEN buffered >= 2 AND epoch_us({as_of_sql}) - epoch_us(oldest) > 0
            THEN buffered / ((epoch_us({as_of_sql}) - epoch_us(oldest)) / 60000000.0) END AS rate_per_minute
FROM a
"""


RUNNING_TOTALS_SQL = f"""
WITH s AS (SELECT c.product_category, c.payment_method, c.country, c.amount, r.is_fraud
           FROM ({RULE_SCORE_SQL}) r JOIN ({first_arrivals_sql()}) c USING (transaction_id)),
d AS (SELECT 'all' AS dimension, NULL::VARCHAR AS value, amount, is_fraud FROM s
      UNION ALL SELECT 'category', product_category, amount, is_fraud FROM s
      UNION ALL SELECT 'payment_method', payment_method, amount, is_fraud FROM s
      UNION ALL SELECT 'country', country, amount, is_fraud FROM s)
SELECT dimension, value, count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount, count(*) FILTER (WHERE is_fraud) AS fraud_count
FROM d GROUP BY dimension, value
"""
