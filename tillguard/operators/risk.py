"""Five-factor risk score of every transaction against its user's history.

Factors are held in integer hundredths and the weights in integer percent,
so ``fraud_score`` and the level cut-offs are exact. The amount factor is
decided on exact integer cents: with ``n`` history amounts of sum ``S`` and
sum of squares ``Q``, ``z > k`` is ``n*a - S > 0 and (n*a - S)^2 > k^2 (n*Q - S^2)``.
Frame sums come from running sums, so each row costs O(1) for amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillguard.config import RiskConfig, RuleConfig
from tillguard.operators.cleaning import (
    HISTORY_ROWS_SQL,
    clean_events,
    first_arrivals,
    history_rows,
)
from tillguard.operators.history import chunked_history, user_sequence
from tillguard.session import run_dir

FACTORS = ("amount_risk", "velocity_risk", "geographic_risk", "device_risk", "pattern_risk")

# Reason text of each factor, in factor order, and the text used when none fires.
REASONS = (
    "Unusually high transaction amount",
    "High spending velocity",
    "Suspicious geographic location",
    "Unusual device or browser",
    "Suspicious transaction pattern",
)
NO_REASON = "Multiple risk factors detected"

HIGH_RISK_METHODS = ("cryptocurrency", "wire_transfer")
HIGH_RISK_CATEGORIES = ("gift_cards", "prepaid_cards")
ROUND_AMOUNTS = (1, 10, 100, 1000)

#: What a score reads of a transaction, besides its id.
SCORED_COLUMNS = ("user_id", "transaction_timestamp", "amount", "product_category", "payment_method", "device_type",
                  "browser", "latitude", "longitude")

#: Into how many parts a user's rows are dealt where the latest of them are sought.
USER_PARTS = 16


def pattern_points(method: Column, category: Column, amount: Column) -> Column:
    """Pattern factor in hundredths: method, then category, then amount shape."""
    return (
        F.when(method.isin(*HIGH_RISK_METHODS), 80)
        .when(category.isin(*HIGH_RISK_CATEGORIES), 60)
        .when(amount.isin(*ROUND_AMOUNTS), 40)
        .when(amount < 1, 50)
        .otherwise(10)
    )


def device_key(device_type: Column, browser: Column) -> Column:
    return F.concat_ws(
        "_", F.coalesce(device_type, F.lit("unknown")), F.coalesce(browser, F.lit("unknown"))
    )


def _frame_sum(running: Column, w: Window, depth: int) -> Column:
    """Sum over the ``depth`` rows before the current one, from a running sum."""
    return F.lag(running, 1, 0).over(w) - F.lag(running, depth + 1, 0).over(w)


def history_features(rows: DataFrame, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """The four history factors (hundredths) and the day-to-date counters.

    ``rows`` are history rows (clean, first arrival, user and time present).
    """
    depth = max(cfg.amount_history, cfg.device_history, 1)
    # Rows are shuffled twice below, so they first shrink to what the factors read.
    keyed = rows.withColumn("_dev", device_key(F.col("device_type"), F.col("browser")))
    expanded, w = chunked_history(user_sequence(keyed, cfg.bucket_seconds), depth, cfg.chunk_rows)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    run = (
        expanded.withColumn("_cents", (F.col("amount") * 100).cast("decimal(12,0)"))
        .withColumn("_micros", F.unix_micros("transaction_timestamp"))
        .withColumn("_run_s", F.sum("_cents").over(upto))
        .withColumn("_run_q", F.sum(F.col("_cents") * F.col("_cents")).over(upto))
    )
    h = cfg.amount_history
    feats = (
        run.withColumn("_n", F.least(F.col("_seq") - 1, F.lit(h)).cast("decimal(38,0)"))
        .withColumn("_s", _frame_sum(F.col("_run_s"), w, h).cast("decimal(38,0)"))
        .withColumn("_q", _frame_sum(F.col("_run_q"), w, h).cast("decimal(38,0)"))
        .withColumn("_prev_micros", F.lag("_micros", 1).over(w))
        .withColumn("_prev_lat", F.lag("latitude", 1).over(w))
        .withColumn("_prev_lon", F.lag("longitude", 1).over(w))
        .withColumn("_prev_dev", F.lag("_dev", 1).over(w))
        .withColumn(
            "_dev_distinct",
            F.size(F.collect_set("_dev").over(w.rowsBetween(-cfg.device_history, -1))),
        )
        .withColumn("_dev_n", F.least(F.col("_seq") - 1, F.lit(cfg.device_history)))
        .where(~F.col("_context"))
    )
    first = F.col("_seq") == 1
    a = F.col("_cents").cast("decimal(38,0)")
    n, s, q = F.col("_n"), F.col("_s"), F.col("_q")
    d = n * a - s
    v = n * q - s * s

    def z_above(k: int) -> Column:
        return (d > 0) & (d * d > F.lit(k * k) * v)

    amount_pts = (
        F.when(first & (F.col("amount") > 5000), 80)
        .when(first & (F.col("amount") > 2000), 50)
        .when(first, 10)
        .when((v == 0) & (n * a > 2 * s), 90)
        .when((v == 0) & (2 * n * a > 3 * s), 60)
        .when(v == 0, 20)
        .when(z_above(3), 95)
        .when(z_above(2), 80)
        .when(z_above(1), 50)
        .otherwise(20)
    )
    # Seconds since the previous row, kept in microseconds: 60a > k*d is
    # compared as 60e6 * a > k * d_micros, with a in dollars.
    dmicros = F.col("_micros") - F.col("_prev_micros")
    a_dollars = F.col("amount")

    def fast(k: int) -> Column:
        return a_dollars * F.lit(60_000_000) > F.lit(k) * dmicros

    velocity_pts = (
        F.when(first | (dmicros >= 300_000_000), 10)
        .when((dmicros < 60_000_000) & fast(2000), 95)
        .when((dmicros < 60_000_000) & fast(1000), 80)
        .when(dmicros < 60_000_000, 60)
        .when(fast(1000), 70)
        .otherwise(30)
    )
    dsec = dmicros / F.lit(1_000_000.0)
    speed = F.sqrt(
        F.pow(F.col("latitude") - F.col("_prev_lat"), 2)
        + F.pow(F.col("longitude") - F.col("_prev_lon"), 2)
    ) / dsec
    geo_pts = (
        F.when(first, 20)
        .when(F.col("latitude").isNull() | F.col("longitude").isNull(), 50)
        .when(F.col("_prev_lat").isNull() | F.col("_prev_lon").isNull() | (dmicros <= 0), 30)
        .when(speed > 0.01, 90)
        .when(speed > 0.005, 60)
        .otherwise(20)
    )
    device_pts = (
        F.when(first, 20)
        .when(F.col("_dev") == F.col("_prev_dev"), 10)
        .when(F.col("_dev_distinct") * 2 > F.col("_dev_n"), 40)
        .otherwise(70)
    )
    return feats.select(
        *[c for c in rows.columns],
        amount_pts.alias("_amount_pts"),
        velocity_pts.alias("_velocity_pts"),
        geo_pts.alias("_geo_pts"),
        device_pts.alias("_device_pts"),
        F.col("_count_today").alias("user_transaction_count_today"),
        F.col("_spent_today").alias("user_total_spent_today"),
    )


def explained(points: list[Column], cfg: RiskConfig = RiskConfig()) -> list[Column]:
    """Score, level, reason text and the factors themselves, from the points (hundredths) of each factor."""
    total = sum((p * F.lit(wt) for p, wt in zip(points, cfg.weights)), F.lit(0))
    score = total.cast("double") / F.lit(10000.0)
    level = (
        F.when(total >= 8000, "CRITICAL").when(total >= 6000, "HIGH")
        .when(total >= 4000, "MEDIUM").otherwise("LOW")
    )
    cut = int(round(cfg.reason_cutoff * 100))
    fired = F.array_compact(F.array(*[
        F.when(p > cut, F.lit(text)) for p, text in zip(points, REASONS)
    ]))
    reason = F.when(F.size(fired) > 0, F.array_join(fired, "; ")).otherwise(F.lit(NO_REASON))
    factors = [(p.cast("double") / F.lit(100.0)).alias(name) for p, name in zip(points, FACTORS)]
    return [score.alias("fraud_score"), level.alias("alert_level"), reason.alias("fraud_reason"), *factors]


RISK_COLUMNS = [
    "transaction_id", "user_id", "amount", "transaction_timestamp", "fraud_score",
    "alert_level", "fraud_reason", *FACTORS,
    "user_transaction_count_today", "user_total_spent_today",
]


def risk_scores(events: DataFrame, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """Score, level, reason and context of every history row of the lake events."""
    return score_history(history_rows(events, SCORED_COLUMNS), cfg)


def score_history(rows: DataFrame, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """Score rows that already are one per transaction with user and time."""
    pattern = pattern_points(F.col("payment_method"), F.col("product_category"), F.col("amount"))
    feats = history_features(rows.withColumn("_pattern_pts", pattern), cfg)
    points = [F.col(f"_{name}_pts") for name in ("amount", "velocity", "geo", "device", "pattern")]
    return feats.select(
        "transaction_id", "user_id", "amount", "transaction_timestamp",
        *explained(points, cfg), "user_transaction_count_today", "user_total_spent_today",
    )


def risk_alerts(events: DataFrame, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """Transactions to investigate: risk score at or above the alert threshold."""
    return risk_scores(events, cfg).where(F.col("fraud_score") >= F.lit(cfg.alert_threshold))


def rows_in_spans(rows: DataFrame, spans: DataFrame, depth: int) -> DataFrame:
    """History rows of each user of ``spans`` from time ``_from`` to ``_to``, and the last ``depth`` before them.

    The rows of a user are dealt to ``USER_PARTS`` parts and only the latest of each part meet, so that no task
    holds all rows of a busy user.
    """
    ts = F.col("transaction_timestamp")
    dealt = rows.withColumn("_part", F.pmod(F.hash("transaction_id"), F.lit(USER_PARTS))).join(
        spans.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(USER_PARTS - 1)))), ["user_id", "_part"])

    def latest(some: DataFrame, *group: str) -> DataFrame:
        newest_first = Window.partitionBy(*group).orderBy(F.desc("transaction_timestamp"), F.desc("transaction_id"))
        return some.withColumn("_back", F.row_number().over(newest_first)).where(F.col("_back") <= depth).drop("_back")

    before = latest(latest(dealt.where(ts < F.col("_from")), "user_id", "_part"), "user_id")
    return dealt.where(ts.between(F.col("_from"), F.col("_to"))).unionByName(before).select(rows.columns)


def alerts_among(events: DataFrame, ids: DataFrame, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """Those of the transactions ``ids`` (``transaction_id``) that are risk alerts.

    A score reads a bounded number of its user's earlier rows. So only the users of these transactions are
    scored, each from that many rows before the first of them to the last of them.
    """
    ts = F.col("transaction_timestamp")
    # The first delivery of a transaction is chosen among its own deliveries only.
    theirs = history_rows(events.join(ids, "transaction_id", "left_semi"), ("user_id", "transaction_timestamp"))
    spans = theirs.groupBy("user_id").agg(F.min(ts).alias("_from"), F.max(ts).alias("_to"))
    spark = events.sparkSession
    path = run_dir(spark, "scored-rows")
    history = history_rows(events, SCORED_COLUMNS)
    rows_in_spans(history, spans, max(cfg.amount_history, cfg.device_history, 1)).write.parquet(path)
    scores = score_history(spark.read.parquet(path), cfg)
    return scores.where(F.col("fraud_score") >= F.lit(cfg.alert_threshold)).select("transaction_id").join(
        ids, "transaction_id", "left_semi")


def factor(events: DataFrame, name: str, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """One history factor per transaction: ``transaction_id, user_id, <name>``."""
    return risk_scores(events, cfg).select("transaction_id", "user_id", name)


def daily_running_spend(events: DataFrame, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """The user's count and spend earlier on the same UTC day."""
    seq = user_sequence(history_rows(events), cfg.bucket_seconds)
    return seq.select(
        "transaction_id", "user_id",
        F.col("_count_today").alias("user_transaction_count_today"),
        F.col("_spent_today").alias("user_total_spent_today"),
    )


def pattern_risk(events: DataFrame) -> DataFrame:
    """Pattern factor of every first-arrival transaction."""
    rows = first_arrivals(clean_events(events))
    pts = pattern_points(F.col("payment_method"), F.col("product_category"), F.col("amount"))
    return rows.select("transaction_id", (pts.cast("double") / F.lit(100.0)).alias("pattern_risk"))


def scorer_summary(events: DataFrame, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """Users tracked and transactions retained (at most the history depth per user)."""
    per_user = history_rows(events).groupBy("user_id").count()
    return per_user.agg(
        F.count(F.lit(1)).alias("users_tracked"),
        F.coalesce(F.sum(F.least(F.col("count"), F.lit(cfg.amount_history))), F.lit(0))
        .cast("bigint").alias("total_transactions_tracked"),
    ).withColumn("alert_threshold", F.lit(cfg.alert_threshold))


def user_risk_profile(scores: DataFrame, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """Per user of scored transactions: alerts by level, the latest score and the share alerted."""
    alerted = F.col("fraud_score") >= F.lit(cfg.alert_threshold)
    levels = {f"{level.lower()}_alerts": F.count_if(alerted & (F.col("alert_level") == level))
              for level in ("CRITICAL", "HIGH", "MEDIUM")}
    return scores.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        *[count.alias(name) for name, count in levels.items()],
        F.max_by("fraud_score", F.struct("transaction_timestamp", "transaction_id")).alias("latest_score"),
    ).withColumn("alerted_share", sum(F.col(name) for name in levels) / F.col("transaction_count"))


def detector_agreement(scores: DataFrame, rules: RuleConfig = RuleConfig(),
                       cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """Per day, how many scored transactions the fixed rules flag, the risk score flags, both or neither.

    The rules flag a high amount, and every transaction of a user's burst.
    """
    placed = scores.withColumn("_start", F.window("transaction_timestamp", rules.burst_window)["start"])
    together = F.count(F.lit(1)).over(Window.partitionBy("user_id", "_start"))
    by_rule = F.coalesce(F.col("amount") > rules.high_amount, F.lit(False)) | (together >= rules.burst_min_count)
    flagged = placed.select(
        F.to_date("transaction_timestamp").alias("event_date"), by_rule.alias("_rule"),
        (F.col("fraud_score") >= F.lit(cfg.alert_threshold)).alias("_risk"))
    return flagged.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if("_rule").alias("rule_flagged"),
        F.count_if("_risk").alias("risk_flagged"),
        F.count_if(F.col("_rule") & F.col("_risk")).alias("both_flagged"),
        F.count_if(~F.col("_rule") & ~F.col("_risk")).alias("neither_flagged"),
    )


_CENTS = "CAST(round(amount * 100) AS HUGEINT)"

def risk_scores_sql(history_sql: str) -> str:
    """DuckDB statement of the risk scores of the given history rows."""
    return _RISK_SCORES_TEMPLATE.replace("{history}", history_sql)


_RISK_SCORES_TEMPLATE = f"""
WITH h AS ({{history}}),
f AS (
  SELECT *,
    row_number() OVER w AS seq,
    count(*) OVER w100 AS n,
    sum({_CENTS}) OVER w100 AS s,
    sum({_CENTS} * {_CENTS}) OVER w100 AS q,
    epoch_us(transaction_timestamp) - epoch_us(lag(transaction_timestamp) OVER w) AS dmicros,
    lag(latitude) OVER w AS prev_lat, lag(longitude) OVER w AS prev_lon,
    lag(dev) OVER w AS prev_dev,
    len(list_distinct(list(dev) OVER w20)) AS dev_distinct,
    count(*) OVER w20 AS dev_n,
    count(*) OVER wd AS user_transaction_count_today,
    CAST(coalesce(sum(amount) OVER wd, 0) AS DECIMAL(15,2)) AS user_total_spent_today
  FROM (SELECT *, coalesce(device_type, 'unknown') || '_' || coalesce(browser, 'unknown') AS dev FROM h)
  WINDOW w AS (PARTITION BY user_id ORDER BY transaction_timestamp, transaction_id),
         w100 AS (PARTITION BY user_id ORDER BY transaction_timestamp, transaction_id
                  ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING),
         w20 AS (PARTITION BY user_id ORDER BY transaction_timestamp, transaction_id
                 ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING),
         wd AS (PARTITION BY user_id, CAST(transaction_timestamp AS DATE)
                ORDER BY transaction_timestamp, transaction_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
p AS (
  SELECT *,
    CASE WHEN seq = 1 THEN CASE WHEN amount > 5000 THEN 80 WHEN amount > 2000 THEN 50 ELSE 10 END
         WHEN n * q - s * s = 0 THEN CASE WHEN n * {_CENTS} > 2 * s THEN 90
                                          WHEN 2 * n * {_CENTS} > 3 * s THEN 60 ELSE 20 END
         WHEN n * {_CENTS} - s > 0 AND (n * {_CENTS} - s) * (n * {_CENTS} - s) > 9 * (n * q - s * s) THEN 95
         WHEN n * {_CENTS} - s > 0 AND (n * {_CENTS} - s) * (n * {_CENTS} - s) > 4 * (n * q - s * s) THEN 80
         WHEN n * {_CENTS} - s > 0 AND (n * {_CENTS} - s) * (n * {_CENTS} - s) > 1 * (n * q - s * s) THEN 50
         ELSE 20 END AS ap,
    CASE WHEN seq = 1 OR dmicros >= 300000000 THEN 10
         WHEN dmicros < 60000000 THEN CASE WHEN amount * 60000000 > 2000 * dmicros THEN 95
                                           WHEN amount * 60000000 > 1000 * dmicros THEN 80 ELSE 60 END
         WHEN amount * 60000000 > 1000 * dmicros THEN 70 ELSE 30 END AS vp,
    CASE WHEN seq = 1 THEN 20
         WHEN latitude IS NULL OR longitude IS NULL THEN 50
         WHEN prev_lat IS NULL OR prev_lon IS NULL OR dmicros <= 0 THEN 30
         WHEN sqrt((latitude - prev_lat) ^ 2 + (longitude - prev_lon) ^ 2) / (dmicros / 1000000.0) > 0.01 THEN 90
         WHEN sqrt((latitude - prev_lat) ^ 2 + (longitude - prev_lon) ^ 2) / (dmicros / 1000000.0) > 0.005 THEN 60
         ELSE 20 END AS gp,
    CASE WHEN seq = 1 THEN 20 WHEN dev = prev_dev THEN 10
         WHEN dev_distinct * 2 > dev_n THEN 40 ELSE 70 END AS dp,
    CASE WHEN payment_method IN ('cryptocurrency', 'wire_transfer') THEN 80
         WHEN product_category IN ('gift_cards', 'prepaid_cards') THEN 60
         WHEN amount IN (1, 10, 100, 1000) THEN 40 WHEN amount < 1 THEN 50 ELSE 10 END AS pp
  FROM f
),
t AS (SELECT *, 30 * ap + 25 * vp + 20 * gp + 15 * dp + 10 * pp AS total,
             list_filter([CASE WHEN ap > 70 THEN 'Unusually high transaction amount' END,
                          CASE WHEN vp > 70 THEN 'High spending velocity' END,
                          CASE WHEN gp > 70 THEN 'Suspicious geographic location' END,
                          CASE WHEN dp > 70 THEN 'Unusual device or browser' END,
                          CASE WHEN pp > 70 THEN 'Suspicious transaction pattern' END], lambda x: x IS NOT NULL) AS fired
      FROM p)
SELECT transaction_id, user_id, amount, transaction_timestamp,
       total / 10000.0 AS fraud_score,
       CASE WHEN total >= 8000 THEN 'CRITICAL' WHEN total >= 6000 THEN 'HIGH'
            WHEN total >= 4000 THEN 'MEDIUM' ELSE 'LOW' END AS alert_level,
       CASE WHEN len(fired) > 0 THEN array_to_string(fired, '; ') ELSE 'Multiple risk factors detected' END AS fraud_reason,
       ap / 100.0 AS amount_risk, vp / 100.0 AS velocity_risk, gp / 100.0 AS geographic_risk,
       dp / 100.0 AS device_risk, pp / 100.0 AS pattern_risk,
       user_transaction_count_today, user_total_spent_today
FROM t
"""

RISK_SCORES_SQL = risk_scores_sql(HISTORY_ROWS_SQL)
RISK_ALERTS_SQL = f"SELECT * FROM ({RISK_SCORES_SQL}) WHERE fraud_score >= 0.4"


def topic_history_rows(messages: DataFrame) -> DataFrame:
    """History rows from broker records: parsed, amount in cents above zero,
    id, user and event time present, first delivery per transaction id."""
    from tillguard.functions import to_cents
    from tillguard.sources.topic import parse_transactions

    parsed = parse_transactions(messages).withColumn("amount", to_cents(F.col("amount")))
    rows = parsed.where(
        F.col("transaction_id").isNotNull() & (F.col("transaction_id") != "")
        & F.col("user_id").isNotNull() & F.col("event_time").isNotNull() & (F.col("amount") > 0))
    first = Window.partitionBy("transaction_id").orderBy("kafka_timestamp", "partition", "offset")
    return rows.withColumn("_r", F.row_number().over(first)).where(F.col("_r") == 1).select(
        "transaction_id", "user_id", "amount", F.col("event_time").alias("transaction_timestamp"),
        "latitude", "longitude", "device_type", "browser", "payment_method", "product_category",
        "product_id", "product_name",
    )


def factor_sql(name: str) -> str:
    return f"SELECT transaction_id, user_id, {name} FROM ({RISK_SCORES_SQL})"


DAILY_RUNNING_SPEND_SQL = (f"SELECT transaction_id, user_id, user_transaction_count_today, user_total_spent_today "
                           f"FROM ({RISK_SCORES_SQL})")


def _pattern_risk_sql() -> str:
    from tillguard.operators.cleaning import first_arrivals_sql

    return f"""
SELECT transaction_id,
       CASE WHEN payment_method IN ('cryptocurrency', 'wire_transfer') THEN 0.8
            WHEN product_category IN ('gift_cards', 'prepaid_cards') THEN 0.6
            WHEN amount IN (1, 10, 100, 1000) THEN 0.4 WHEN amount < 1 THEN 0.5 ELSE 0.1 END AS pattern_risk
FROM ({first_arrivals_sql()})
"""


PATTERN_RISK_SQL = _pattern_risk_sql()

SCORER_SUMMARY_SQL = f"""
SELECT count(*) AS users_tracked, CAST(coalesce(sum(least(n, 100)), 0) AS BIGINT) AS total_transactions_tracked,
       0.4 AS alert_threshold
FROM (SELECT user_id, count(*) AS n FROM ({HISTORY_ROWS_SQL}) GROUP BY user_id)
"""
