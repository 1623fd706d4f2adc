"""Fixed-rule fraud checks: high amounts, bursts, repeat buyers and the
additive rule score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillguard.config import RiskConfig, RuleConfig
from tillguard.functions import alert_level
from tillguard.operators.cleaning import (
    CLEAN_EVENTS_SQL,
    HISTORY_ROWS_SQL,
    clean_events,
    first_arrivals,
    first_arrivals_sql,
    history_rows,
)
from tillguard.operators.history import chunked_history, global_sequence, user_sequence
from tillguard.operators.risk import SCORED_COLUMNS

ALERT_COLUMNS = [
    "transaction_id", "user_id", "amount", "fraud_reason", "fraud_score",
    "alert_level", "alert_timestamp",
]
#: What an alert reads of a transaction, besides its id.
ALERTED_COLUMNS = ("user_id", "transaction_timestamp", "amount")
HIGH_AMOUNT_REASON = "High amount transaction"
BURST_REASON = "Rapid transactions"

# Rule weights and reasons of the additive rule score, in rule order.
RULE_HIGH_AMOUNT = (0.7, "High amount transaction")
RULE_METHOD = (0.5, "Suspicious payment method")
RULE_CATEGORY = (0.3, "Suspicious product category")
RULE_REPEAT = (0.4, "Multiple rapid transactions")
SUSPICIOUS_METHODS = ("cryptocurrency",)
SUSPICIOUS_CATEGORIES = ("gift_cards", "prepaid_cards")


def high_amount_alerts(clean: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """One alert per row above the high-amount threshold."""
    t = cfg.high_amount
    score = F.when(F.col("amount") > 2 * t, F.lit(0.9)).otherwise(F.lit(0.7))
    return clean.where(F.col("amount") > t).select(
        "transaction_id", "user_id", "amount",
        F.lit(HIGH_AMOUNT_REASON).alias("fraud_reason"),
        score.alias("fraud_score"),
        alert_level(score, with_low=False).alias("alert_level"),
        F.col("transaction_timestamp").alias("alert_timestamp"),
    )


def rapid_bursts(rows: DataFrame, window: str = "5 seconds",
                 cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Per user and tumbling window, windows with at least ``burst_min_count``
    rows, with aligned member lists in (time, id) order."""
    members = F.sort_array(F.collect_list(F.struct(
        F.col("transaction_timestamp").alias("t"), F.col("transaction_id").alias("i"),
        F.col("amount").alias("a"),
    )))
    grouped = (
        rows.groupBy("user_id", F.window("transaction_timestamp", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("transaction_count"), members.alias("m"))
        .where(F.col("transaction_count") >= cfg.burst_min_count)
    )
    return grouped.select(
        "user_id",
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "transaction_count",
        F.col("m.i").alias("transaction_ids"),
        F.col("m.a").alias("amounts"),
        F.col("m.t").alias("times"),
        F.when(F.col("transaction_count") >= cfg.burst_high_count, F.lit(0.9))
        .otherwise(F.lit(0.6)).alias("fraud_score"),
    )


def burst_alerts(bursts: DataFrame) -> DataFrame:
    """One alert per burst member."""
    exploded = bursts.select(
        "user_id", "fraud_score",
        F.explode(F.arrays_zip("transaction_ids", "amounts", "times")).alias("m"),
    )
    return exploded.select(
        F.col("m.transaction_ids").alias("transaction_id"), "user_id",
        F.col("m.amounts").alias("amount"),
        F.lit(BURST_REASON).alias("fraud_reason"), "fraud_score",
        alert_level(F.col("fraud_score"), with_low=False).alias("alert_level"),
        F.col("m.times").alias("alert_timestamp"),
    )


def combined_alerts(events: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Bag union of high-amount alerts (first arrivals) and burst member alerts.

    Bursts read the history columns of the risk score, so that a job with both
    detectors shuffles the history once.
    """
    high = high_amount_alerts(first_arrivals(clean_events(events), keep=ALERTED_COLUMNS), cfg)
    bursts = burst_alerts(rapid_bursts(history_rows(events, SCORED_COLUMNS), cfg.burst_window, cfg))
    return high.unionByName(bursts)


def repeat_buyer(events: DataFrame, cfg: RuleConfig = RuleConfig(),
                 risk_cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """Whether more than ``repeat_min_count`` of the ``repeat_lookback`` rows
    just before a transaction (all users, global time order) are its user's.

    That holds exactly when the user's ``repeat_min_count + 1``-th previous
    row lies within ``repeat_lookback`` global positions.
    """
    k = cfg.repeat_min_count + 1
    rows = global_sequence(history_rows(events))
    seq = user_sequence(rows, risk_cfg.bucket_seconds)
    expanded, w = chunked_history(seq, k, risk_cfg.chunk_rows)
    flagged = expanded.withColumn(
        "repeat_buyer",
        F.coalesce(F.col("_gseq") - F.lag("_gseq", k).over(w) <= cfg.repeat_lookback, F.lit(False)),
    ).where(~F.col("_context"))
    return flagged.select(
        "transaction_id", "user_id", "transaction_timestamp", "repeat_buyer",
        "amount", "payment_method", "product_category",
    )


def rule_score_of(rows: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Adds ``fraud_score``, ``is_fraud`` and ``reasons`` to rows with amount,
    payment method, category and ``repeat_buyer``."""
    rules = [
        (F.col("amount") > cfg.high_amount, RULE_HIGH_AMOUNT),
        (F.col("payment_method").isin(*SUSPICIOUS_METHODS), RULE_METHOD),
        (F.col("product_category").isin(*SUSPICIOUS_CATEGORIES), RULE_CATEGORY),
        (F.col("repeat_buyer"), RULE_REPEAT),
    ]
    fired = [F.coalesce(cond, F.lit(False)) for cond, _ in rules]
    # Weights are summed in tenths so that sums compare exactly.
    weights = [int(round(weight * 10)) for _, (weight, _) in rules]
    texts = [text for _, (_, text) in rules]
    tenths = sum((F.when(f, F.lit(wt)).otherwise(F.lit(0)) for f, wt in zip(fired, weights)), F.lit(0))
    reasons = F.array_compact(F.array(*[F.when(f, F.lit(text)) for f, text in zip(fired, texts)]))
    return (
        rows.withColumn("fraud_score", tenths.cast("double") / F.lit(10.0))
        .withColumn("is_fraud", tenths > 5)
        .withColumn("reasons", reasons)
    )


def rule_score(events: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Rule score of every repeat-buyer row."""
    return rule_score_of(repeat_buyer(events, cfg), cfg).select(
        "transaction_id", "fraud_score", "is_fraud", "reasons"
    )


def fraud_rate(scored: DataFrame) -> DataFrame:
    """Share of rule-scored transactions flagged as fraud."""
    agg = scored.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("is_fraud")).alias("fraud_detected"),
    )
    return agg.withColumn(
        "fraud_rate_percent",
        F.when(F.col("total_transactions") > 0,
               100.0 * F.col("fraud_detected") / F.col("total_transactions")).otherwise(F.lit(0.0)),
    )


HIGH_AMOUNT_ALERTS_SQL = f"""
SELECT transaction_id, user_id, amount, 'High amount transaction' AS fraud_reason,
       CASE WHEN amount > 4000 THEN 0.9 ELSE 0.7 END AS fraud_score,
       CASE WHEN amount > 4000 THEN 'CRITICAL' ELSE 'HIGH' END AS alert_level,
       transaction_timestamp AS alert_timestamp
FROM ({CLEAN_EVENTS_SQL}) WHERE amount > 2000
"""

# Bursts stated with epoch arithmetic on 5-second windows.
RAPID_BURSTS_SQL = f"""
WITH h AS (SELECT *, epoch_us(transaction_timestamp) // 5000000 AS k FROM ({HISTORY_ROWS_SQL})),
g AS (SELECT user_id, k, count(*) AS transaction_count,
             list(transaction_id ORDER BY transaction_timestamp, transaction_id) AS transaction_ids,
             list(amount ORDER BY transaction_timestamp, transaction_id) AS amounts,
             list(transaction_timestamp ORDER BY transaction_timestamp, transaction_id) AS times
      FROM h GROUP BY user_id, k HAVING count(*) >= 3)
SELECT user_id, make_timestamp(k * 5000000) AS window_start, make_timestamp((k + 1) * 5000000) AS window_end,
       transaction_count, transaction_ids, amounts, times,
       CASE WHEN transaction_count >= 5 THEN 0.9 ELSE 0.6 END AS fraud_score
FROM g
"""

COMBINED_ALERTS_SQL = f"""
SELECT transaction_id, user_id, amount, 'High amount transaction' AS fraud_reason,
       CASE WHEN amount > 4000 THEN 0.9 ELSE 0.7 END AS fraud_score,
       CASE WHEN amount > 4000 THEN 'CRITICAL' ELSE 'HIGH' END AS alert_level,
       transaction_timestamp AS alert_timestamp
FROM ({first_arrivals_sql()}) WHERE amount > 2000
UNION ALL
SELECT u.transaction_id, b.user_id, u.amount, 'Rapid transactions', b.fraud_score,
       CASE WHEN b.fraud_score >= 0.8 THEN 'CRITICAL' ELSE 'HIGH' END, u.times
FROM ({RAPID_BURSTS_SQL}) b,
     LATERAL (SELECT unnest(b.transaction_ids) AS transaction_id, unnest(b.amounts) AS amount,
                     unnest(b.times) AS times) u
"""

REPEAT_BUYER_SQL = f"""
WITH h AS (SELECT *, row_number() OVER (ORDER BY transaction_timestamp, transaction_id) AS g FROM ({HISTORY_ROWS_SQL}))
SELECT transaction_id, user_id, transaction_timestamp,
       coalesce(g - lag(g, 4) OVER (PARTITION BY user_id ORDER BY transaction_timestamp, transaction_id) <= 100, false)
         AS repeat_buyer
FROM h
"""

RULE_SCORE_SQL = f"""
WITH h AS (SELECT *, row_number() OVER (ORDER BY transaction_timestamp, transaction_id) AS g FROM ({HISTORY_ROWS_SQL})),
r AS (SELECT *, coalesce(g - lag(g, 4) OVER (PARTITION BY user_id ORDER BY transaction_timestamp, transaction_id) <= 100, false) AS rb FROM h),
f AS (SELECT transaction_id,
             coalesce(amount > 2000, false) AS f1, coalesce(payment_method = 'cryptocurrency', false) AS f2,
             coalesce(product_category IN ('gift_cards', 'prepaid_cards'), false) AS f3, rb AS f4 FROM r)
SELECT transaction_id,
       (7 * f1::INT + 5 * f2::INT + 3 * f3::INT + 4 * f4::INT) / 10.0 AS fraud_score,
       (7 * f1::INT + 5 * f2::INT + 3 * f3::INT + 4 * f4::INT) > 5 AS is_fraud,
       list_filter([CASE WHEN f1 THEN 'High amount transaction' END, CASE WHEN f2 THEN 'Suspicious payment method' END,
                    CASE WHEN f3 THEN 'Suspicious product category' END, CASE WHEN f4 THEN 'Multiple rapid transactions' END],
                   lambda x: x IS NOT NULL) AS reasons
FROM f
"""

FRAUD_RATE_SQL = f"""
SELECT count(*) AS total_transactions, count(*) FILTER (WHERE is_fraud) AS fraud_detected,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE is_fraud) / count(*) ELSE 0.0 END AS fraud_rate_percent
FROM ({RULE_SCORE_SQL})
"""


def topic_rule_alerts(messages: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Batch form of the streaming rule alerts over broker records.

    Messages are parsed; rows need an id (non-empty), a user and an event
    time; a redelivered transaction id counts once (its first delivery).
    """
    from tillguard.sources.topic import parse_transactions

    parsed = parse_transactions(messages).where(
        F.col("transaction_id").isNotNull() & (F.col("transaction_id") != "")
        & F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    first = Window.partitionBy("transaction_id").orderBy("kafka_timestamp", "partition", "offset")
    rows = parsed.withColumn("_r", F.row_number().over(first)).where(F.col("_r") == 1).select(
        "transaction_id", "user_id", "amount", F.col("event_time").alias("transaction_timestamp"))
    return high_amount_alerts(rows, cfg).unionByName(
        burst_alerts(rapid_bursts(rows, cfg.burst_window, cfg)))
