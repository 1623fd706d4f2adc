"""Window analytics: live category metrics, one-minute summaries, top lists,
KPI series, event-anchored windows and historical summaries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillguard.config import RiskConfig, WindowConfig
from tillguard.functions import as_time, parse_event_time
from tillguard.operators.cleaning import clean_events, first_arrivals, first_arrivals_sql
from tillguard.operators.risk import RISK_ALERTS_SQL, alerts_among, risk_alerts
from tillguard.session import run_dir


#: What the window analytics read of a transaction, besides its id.
WINDOW_COLUMNS = ("user_id", "transaction_timestamp", "amount", "product_id", "product_name", "product_category",
                  "payment_method", "device_type", "country")


def window_rows(events: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """First arrivals with an event time (see ``first_arrivals``)."""
    return first_arrivals(clean_events(events), ("transaction_timestamp",), keep)


def flag_fraud(rows: DataFrame, events: DataFrame, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """Adds ``is_fraud``: the transaction's risk score reaches the alert threshold."""
    flagged = risk_alerts(events, cfg).select("transaction_id", F.lit(True).alias("_fraud"))
    return rows.join(flagged, "transaction_id", "left").withColumn(
        "is_fraud", F.coalesce(F.col("_fraud"), F.lit(False))
    ).drop("_fraud")


def flagged_between(events: DataFrame, start: Column, end: Column, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """``WINDOW_COLUMNS`` of the window rows of ``[start, end]`` with ``is_fraud``, without scoring the rest of the lake."""
    spark = events.sparkSession
    seen = events.where(parse_event_time(F.col("timestamp")).between(start, end)).select("transaction_id").distinct()
    path = run_dir(spark, "period")
    window_rows(events.join(seen, "transaction_id", "left_semi"), WINDOW_COLUMNS).where(
        F.col("transaction_timestamp").between(start, end)).write.parquet(path)
    rows = spark.read.parquet(path)
    alerts = alerts_among(events, rows.select("transaction_id"), cfg).withColumn("_fraud", F.lit(True))
    return rows.join(alerts, "transaction_id", "left").withColumn("is_fraud", F.col("_fraud").isNotNull()).drop("_fraud")


def before(as_of, hours: int = 0, windows: int = 1, cfg: WindowConfig = WindowConfig()) -> Column:
    """A time that many hours and whole windows before ``as_of``."""
    return as_time(as_of) - F.make_dt_interval(F.lit(0), F.lit(hours), F.lit(0), F.lit(windows * cfg.window_seconds))


def start_of_latest(events: DataFrame, as_of, count: int, cfg: WindowConfig = WindowConfig()) -> Column:
    """When the ``count``-th latest non-empty window up to ``as_of`` begins, or the first if there are fewer."""
    starts = window_rows(events, ("transaction_timestamp",)).select(_minute(cfg).start.alias("start")).where(F.col("start") <= as_time(as_of))
    latest = starts.distinct().orderBy(F.desc("start")).limit(count)
    return as_time(latest.agg(F.unix_micros(F.min("start"))).first()[0] or 0)


def live_category_metrics(rows: DataFrame, cfg: WindowConfig = WindowConfig(),
                          approximate: bool = False) -> DataFrame:
    """Per category and sliding window: volume, sales, extremes, distinct users and products.

    With ``approximate``, distinct counts come from HLL sketches (exact in
    their list and set modes for small counts, about 1.6% error beyond).
    """
    if approximate:
        def distinct(c: str) -> Column:
            return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), 12)), F.lit(0))
    else:
        def distinct(c: str) -> Column:
            return F.count_distinct(F.col(c))
    agg = rows.groupBy(
        "product_category", F.window("transaction_timestamp", cfg.live_window, cfg.live_slide).alias("w")
    ).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast("decimal(20,2)").alias("total_sales"),
        (F.sum("amount").cast("double") / F.count("amount")).alias("avg_amount"),
        F.max("amount").alias("max_amount"),
        F.min("amount").alias("min_amount"),
        distinct("user_id").alias("unique_users"),
        distinct("product_id").alias("unique_products"),
    )
    return agg.select(
        "product_category", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "transaction_count", "total_sales", "avg_amount", "max_amount", "min_amount",
        F.col("unique_users").cast("bigint").alias("unique_users"),
        F.col("unique_products").cast("bigint").alias("unique_products"),
    )


def _minute(cfg: WindowConfig) -> Column:
    return F.window("transaction_timestamp", f"{cfg.window_seconds} seconds")


def _blank(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def window_summary(flagged: DataFrame, cfg: WindowConfig = WindowConfig()) -> DataFrame:
    """One row per non-empty clock-aligned window."""
    agg = flagged.groupBy(_minute(cfg).alias("w")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").cast("decimal(20,2)").alias("total_sales"),
        F.count_distinct(_blank("user_id")).alias("unique_users"),
        F.count_distinct(_blank("product_id")).alias("unique_products"),
        F.count_distinct(_blank("product_category")).alias("unique_categories"),
        F.count_if("is_fraud").alias("_fraud"),
    )
    start, end = F.col("w.start"), F.col("w.end")
    sales = F.col("total_sales").cast("double")
    return agg.select(
        F.concat(F.lit("window_"), F.unix_seconds(start).cast("string"), F.lit("_"),
                 F.unix_seconds(end).cast("string")).alias("window_id"),
        start.alias("window_start"), end.alias("window_end"),
        (F.unix_seconds(end) - F.unix_seconds(start)).alias("window_duration_seconds"),
        "total_transactions", "total_sales",
        (sales / F.col("total_transactions")).alias("average_transaction_amount"),
        "unique_users", "unique_products", "unique_categories",
        (F.col("_fraud") / F.col("total_transactions")).alias("fraud_rate"),
        F.lit(1.0).alias("conversion_rate"),
        (sales / F.col("unique_users")).alias("revenue_per_user"),
        (F.col("total_transactions") / F.col("unique_users")).alias("transactions_per_user"),
    )


def window_distributions(rows: DataFrame, cfg: WindowConfig = WindowConfig()) -> DataFrame:
    """Counts per payment method, device type and country in each window."""
    def pair(dim: str, col: str) -> Column:
        return F.struct(F.lit(dim).alias("dimension"),
                        F.coalesce(F.col(col), F.lit("Unknown")).alias("value"))
    pairs = F.array(pair("payment_method", "payment_method"), pair("device_type", "device_type"),
                    pair("country", "country"))
    return (
        rows.select(_minute(cfg).start.alias("window_start"), F.explode(pairs).alias("p"))
        .groupBy("window_start", F.col("p.dimension").alias("dimension"), F.col("p.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("transaction_count"))
    )


def _top_per_window(agg: DataFrame, key: str, n: int) -> DataFrame:
    w = Window.partitionBy("window_start").orderBy(F.desc("sales"), F.asc(key))
    return agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n) \
        .withColumn("rank", F.col("rank").cast("int"))


def window_top_categories(rows: DataFrame, cfg: WindowConfig = WindowConfig()) -> DataFrame:
    """Top categories by sales in each window (null category as '')."""
    agg = rows.groupBy(_minute(cfg).start.alias("window_start"), _blank("product_category").alias("category")) \
        .agg(F.sum("amount").cast("decimal(20,2)").alias("sales"), F.count(F.lit(1)).alias("count"))
    return _top_per_window(agg, "category", cfg.top_n).select(
        "window_start", "rank", "category", "sales", "count")


def window_top_products(rows: DataFrame, cfg: WindowConfig = WindowConfig()) -> DataFrame:
    """Top products by sales in each window, each with its own first name in the window."""
    agg = rows.groupBy(_minute(cfg).start.alias("window_start"), _blank("product_id").alias("product_id")) \
        .agg(
            F.min_by("product_name", F.struct("transaction_timestamp", "transaction_id")).alias("product_name"),
            F.sum("amount").cast("decimal(20,2)").alias("sales"),
            F.count(F.lit(1)).alias("count"),
        )
    return _top_per_window(agg, "product_id", cfg.top_n).select(
        "window_start", "rank", "product_id", "product_name", "sales", "count")


def window_kpis(summary: DataFrame, top_categories: DataFrame, top_products: DataFrame) -> DataFrame:
    """KPI row per window with growth and customer delta against the previous window.

    The previous-window lag runs over one row per window, not over events.
    """
    cat = top_categories.where(F.col("rank") == 1).select("window_start", F.col("category").alias("_cat"))
    prod = top_products.where(F.col("rank") == 1).select(
        "window_start", F.col("product_name").alias("_prod"), F.lit(True).alias("_has_prod"))
    joined = summary.join(cat, "window_start", "left").join(prod, "window_start", "left")
    order = Window.orderBy("window_start")
    rev = F.col("total_sales").cast("double")
    prev_rev = F.lag(rev).over(order)
    prev_users = F.lag("unique_users").over(order)
    growth = F.when(prev_rev.isNull() | (prev_rev == 0), F.lit(0.0)).otherwise(
        100.0 * (rev - prev_rev) / prev_rev)
    return joined.select(
        F.col("window_end").alias("timestamp"),
        F.col("total_sales").alias("total_revenue"),
        "total_transactions",
        F.col("average_transaction_amount").alias("average_order_value"),
        "fraud_rate", "conversion_rate",
        F.coalesce(F.col("_cat"), F.lit("N/A")).alias("top_performing_category"),
        F.when(F.col("_has_prod").isNull(), F.lit("N/A")).otherwise(F.col("_prod"))
        .alias("top_performing_product"),
        (F.col("total_transactions") / (F.col("window_duration_seconds") / 60.0)).alias("transaction_velocity"),
        growth.alias("revenue_growth_rate"),
        F.coalesce((F.col("unique_users") - prev_users).cast("double"), F.lit(0.0)).alias("customer_acquisition_rate"),
    )


def open_window_metrics(flagged: DataFrame, as_of, cfg: WindowConfig = WindowConfig()) -> DataFrame:
    """The clock-aligned window holding ``as_of``, up to ``as_of``; no row when empty."""
    t = as_time(as_of)
    size = cfg.window_seconds * 1_000_000
    start = F.timestamp_micros(F.floor(F.unix_micros(t) / F.lit(size)).cast("bigint") * F.lit(size))
    ts = F.col("transaction_timestamp")
    agg = flagged.where((ts >= start) & (ts <= t)).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast("decimal(20,2)").alias("total_sales"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_if("is_fraud").alias("fraud_count"),
    )
    return agg.where(F.col("transaction_count") > 0).select(
        start.alias("window_start"),
        ((F.unix_micros(t) - F.unix_micros(start)) / 1_000_000.0).alias("elapsed_seconds"),
        "transaction_count", "total_sales", "unique_users", "fraud_count",
    )


def historical_summary(flagged: DataFrame, as_of, hours: int = 24,
                       cfg: WindowConfig = WindowConfig()) -> DataFrame:
    """Windows starting in ``[as_of - hours, as_of]``: totals, true distinct
    users and the unweighted mean window fraud rate."""
    t = as_time(as_of)
    size = cfg.window_seconds * 1_000_000
    wstart = F.timestamp_micros(
        F.floor(F.unix_micros("transaction_timestamp") / F.lit(size)).cast("bigint") * F.lit(size))
    lo = t - F.make_dt_interval(F.lit(0), F.lit(hours))
    rows = flagged.withColumn("_ws", wstart).where((F.col("_ws") >= lo) & (F.col("_ws") <= t))
    per_window = rows.groupBy("_ws").agg(
        F.sum("amount").alias("_rev"), F.count(F.lit(1)).alias("_n"),
        (F.count_if("is_fraud") / F.count(F.lit(1))).alias("_rate"),
    )
    totals = per_window.agg(
        F.coalesce(F.sum("_rev"), F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_transactions"),
        F.avg("_rate").alias("avg_fraud_rate"),
        F.count(F.lit(1)).alias("windows_analyzed"),
    )
    users = rows.agg(F.count_distinct("user_id").alias("unique_users"))
    return totals.crossJoin(users).select(
        "total_revenue", "total_transactions", "unique_users", "avg_fraud_rate", "windows_analyzed",
        (F.col("total_revenue").cast("double") / hours).alias("avg_revenue_per_hour"),
        (F.col("total_transactions") / float(hours)).alias("avg_transactions_per_hour"),
    )


def anchored_windows(rows: DataFrame, size_seconds: int = 60, block_seconds: int | None = None) -> DataFrame:
    """Event-anchored windows over the global (time, id) order (see ``anchored``)."""
    from tillguard.operators.anchored import anchored_windows as resolve

    return resolve(rows.select("transaction_id", "transaction_timestamp", "amount"), size_seconds,
                   block_seconds)


# DuckDB statements. Window starts are epoch arithmetic on microseconds.
WINDOW_ROWS_SQL = first_arrivals_sql(("transaction_timestamp",))
_FLAGGED = f"""(SELECT w.*, (r.transaction_id IS NOT NULL) AS is_fraud,
        make_timestamp(epoch_us(w.transaction_timestamp) // 60000000 * 60000000) AS ws
   FROM ({WINDOW_ROWS_SQL}) w LEFT JOIN (SELECT transaction_id FROM ({RISK_ALERTS_SQL})) r USING (transaction_id))"""


def _live_sql(distinct: str) -> str:
    return f"""
WITH e AS (SELECT *, unnest([epoch_us(transaction_timestamp) // 30000000 * 30000000,
                             epoch_us(transaction_timestamp) // 30000000 * 30000000 - 30000000]) AS s
           FROM ({WINDOW_ROWS_SQL}))
SELECT product_category, make_timestamp(s) AS window_start, make_timestamp(s + 60000000) AS window_end,
       count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(20,2)) AS total_sales,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount, max(amount) AS max_amount, min(amount) AS min_amount,
       {distinct.format("user_id")} AS unique_users, {distinct.format("product_id")} AS unique_products
FROM e GROUP BY product_category, s
"""


LIVE_CATEGORY_METRICS_SQL = _live_sql("count(DISTINCT {})")

WINDOW_SUMMARY_SQL = f"""
SELECT 'window_' || CAST(epoch(ws) AS BIGINT) || '_' || CAST(epoch(ws) AS BIGINT) + 60 AS window_id,
       ws AS window_start, ws + INTERVAL 60 SECOND AS window_end, CAST(60 AS BIGINT) AS window_duration_seconds,
       count(*) AS total_transactions, CAST(sum(amount) AS DECIMAL(20,2)) AS total_sales,
       CAST(sum(amount) AS DOUBLE) / count(*) AS average_transaction_amount,
       count(DISTINCT coalesce(user_id, '')) AS unique_users,
       count(DISTINCT coalesce(product_id, '')) AS unique_products,
       count(DISTINCT coalesce(product_category, '')) AS unique_categories,
       count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_rate, 1.0::DOUBLE AS conversion_rate,
       CAST(sum(amount) AS DOUBLE) / count(DISTINCT coalesce(user_id, '')) AS revenue_per_user,
       count(*) / count(DISTINCT coalesce(user_id, '')) AS transactions_per_user
FROM {_FLAGGED} GROUP BY ws
"""

WINDOW_DISTRIBUTIONS_SQL = f"""
SELECT ws AS window_start, d.dimension, d.value, count(*) AS transaction_count
FROM {_FLAGGED} f, LATERAL (SELECT unnest(['payment_method', 'device_type', 'country']) AS dimension,
                                   unnest([coalesce(f.payment_method, 'Unknown'), coalesce(f.device_type, 'Unknown'),
                                           coalesce(f.country, 'Unknown')]) AS value) d
GROUP BY 1, 2, 3
"""

WINDOW_TOP_CATEGORIES_SQL = f"""
WITH g AS (SELECT ws AS window_start, coalesce(product_category, '') AS category,
                  CAST(sum(amount) AS DECIMAL(20,2)) AS sales, count(*) AS count FROM {_FLAGGED} GROUP BY 1, 2)
SELECT window_start, CAST(rank AS INTEGER) AS rank, category, sales, count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY sales DESC, category) AS rank FROM g)
WHERE rank <= 5
"""

WINDOW_TOP_PRODUCTS_SQL = f"""
WITH g AS (SELECT ws AS window_start, coalesce(product_id, '') AS product_id,
                  arg_min_null(product_name, (transaction_timestamp, transaction_id)) AS product_name,
                  CAST(sum(amount) AS DECIMAL(20,2)) AS sales, count(*) AS count FROM {_FLAGGED} GROUP BY 1, 2)
SELECT window_start, CAST(rank AS INTEGER) AS rank, product_id, product_name, sales, count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY sales DESC, product_id) AS rank FROM g)
WHERE rank <= 5
"""

WINDOW_KPIS_SQL = f"""
WITH s AS ({WINDOW_SUMMARY_SQL}),
c AS (SELECT window_start, category FROM ({WINDOW_TOP_CATEGORIES_SQL}) WHERE rank = 1),
p AS (SELECT window_start, product_name, true AS has_prod FROM ({WINDOW_TOP_PRODUCTS_SQL}) WHERE rank = 1),
j AS (SELECT s.*, c.category, p.product_name, p.has_prod,
             lag(CAST(total_sales AS DOUBLE)) OVER (ORDER BY s.window_start) AS prev_rev,
             lag(unique_users) OVER (ORDER BY s.window_start) AS prev_users
      FROM s LEFT JOIN c USING (window_start) LEFT JOIN p USING (window_start))
SELECT window_end AS timestamp, total_sales AS total_revenue, total_transactions,
       average_transaction_amount AS average_order_value, fraud_rate, conversion_rate,
       coalesce(category, 'N/A') AS top_performing_category,
       CASE WHEN has_prod IS NULL THEN 'N/A' ELSE product_name END AS top_performing_product,
       total_transactions / (window_duration_seconds / 60.0) AS transaction_velocity,
       CASE WHEN prev_rev IS NULL OR prev_rev = 0 THEN 0.0
            ELSE 100.0 * (CAST(total_sales AS DOUBLE) - prev_rev) / prev_rev END AS revenue_growth_rate,
       coalesce(CAST(unique_users - prev_users AS DOUBLE), 0.0) AS customer_acquisition_rate
FROM j
"""


def open_window_metrics_sql(as_of_sql: str) -> str:
    start = f"make_timestamp(epoch_us({as_of_sql}) // 60000000 * 60000000)"
    return f"""
SELECT {start} AS window_start, (epoch_us({as_of_sql}) - epoch_us({start})) / 1000000.0 AS elapsed_seconds,
       count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(20,2)) AS total_sales,
       count(DISTINCT user_id) AS unique_users, count(*) FILTER (WHERE is_fraud) AS fraud_count
FROM {_FLAGGED} WHERE transaction_timestamp >= {start} AND transaction_timestamp <= {as_of_sql}
HAVING count(*) > 0
"""


def historical_summary_sql(as_of_sql: str, hours: int = 24) -> str:
    return f"""
WITH r AS (SELECT * FROM {_FLAGGED} WHERE ws >= {as_of_sql} - INTERVAL {hours} HOUR AND ws <= {as_of_sql}),
w AS (SELECT ws, sum(amount) AS rev, count(*) AS n, count(*) FILTER (WHERE is_fraud) / count(*) AS rate FROM r GROUP BY ws)
SELECT CAST(coalesce(sum(rev), 0) AS DECIMAL(20,2)) AS total_revenue, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_transactions,
       (SELECT count(DISTINCT user_id) FROM r) AS unique_users, avg(rate) AS avg_fraud_rate, count(*) AS windows_analyzed,
       CAST(coalesce(sum(rev), 0) AS DOUBLE) / {hours} AS avg_revenue_per_hour,
       coalesce(sum(n), 0) / {float(hours)} AS avg_transactions_per_hour
FROM w
"""


# Event-anchored windows stated as a recursive walk over the ordered events.
ANCHORED_WINDOWS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT row_number() OVER (ORDER BY transaction_timestamp, transaction_id) AS i,
         epoch_us(transaction_timestamp) AS t, amount FROM ({WINDOW_ROWS_SQL})),
walk(i, t, start, win) AS (
  SELECT i, t, t, 0 FROM e WHERE i = 1
  UNION ALL
  SELECT e.i, e.t, CASE WHEN e.t >= walk.start + 60000000 THEN e.t ELSE walk.start END,
         CASE WHEN e.t >= walk.start + 60000000 THEN walk.win + 1 ELSE walk.win END
  FROM walk JOIN e ON e.i = walk.i + 1),
w AS (SELECT win, min(start) AS start, count(*) AS n, sum(amount) AS total FROM walk JOIN e USING (i) GROUP BY win)
SELECT make_timestamp(a.start) AS window_start, make_timestamp(b.start) AS window_end,
       (b.start - a.start) / 1000000.0 AS duration_seconds, a.n AS transaction_count,
       CAST(a.total AS DECIMAL(20,2)) AS total_sales
FROM w a JOIN w b ON b.win = a.win + 1
"""


def topic_live_metrics(messages: DataFrame, cfg: WindowConfig = WindowConfig()) -> DataFrame:
    """Batch form of the streaming live metrics over broker records (every
    message with an event time and an amount counts, repeats included)."""
    from tillguard.sources.topic import parse_transactions

    rows = parse_transactions(messages).where(
        F.col("event_time").isNotNull() & F.col("amount").isNotNull())
    agg = rows.groupBy(
        "product_category", F.window("event_time", cfg.live_window, cfg.live_slide).alias("w")
    ).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("total_sales"), F.avg("amount").alias("avg_amount"),
        F.max("amount").alias("max_amount"), F.min("amount").alias("min_amount"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("product_id").alias("unique_products"),
    )
    return agg.select("product_category", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "transaction_count", "total_sales",
                      "avg_amount", "max_amount", "min_amount", "unique_users", "unique_products")
