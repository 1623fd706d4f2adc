"""Sales marts and summaries over cleaned transactions (repeats kept)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillguard.functions import as_time
from tillguard.operators.cleaning import CLEAN_EVENTS_SQL


def money_sum(col: str = "amount") -> Column:
    return F.sum(col).cast("decimal(20,2)")


def mean_of(col: str = "amount") -> Column:
    """Mean as the decimal sum in double divided by the count (null when empty)."""
    return F.sum(col).cast("double") / F.count(col)


def distinct_count(col: str) -> Column:
    return F.count_distinct(F.col(col))


def daily_sales(clean: DataFrame) -> DataFrame:
    """Per UTC sale date: volume, revenue over all statuses, customers, categories."""
    return (
        clean.where(F.col("transaction_timestamp").isNotNull())
        .groupBy(F.to_date("transaction_timestamp").alias("sale_date"))
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            money_sum().alias("total_revenue"),
            mean_of().alias("avg_transaction_value"),
            distinct_count("user_id").alias("unique_customers"),
            distinct_count("product_category").alias("categories_sold"),
            F.count_if(F.col("status") == "completed").alias("completed_transactions"),
            F.count_if(F.col("status") == "failed").alias("failed_transactions"),
        )
    )


def user_behavior(clean: DataFrame) -> DataFrame:
    """Per customer: volume, spend, variety, first and last purchase, frequency."""
    agg = clean.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        money_sum().alias("total_spent"),
        mean_of().alias("avg_transaction_amount"),
        distinct_count("product_category").alias("categories_purchased"),
        distinct_count("session_id").alias("unique_sessions"),
        F.min("transaction_timestamp").alias("first_transaction"),
        F.max("transaction_timestamp").alias("last_transaction"),
    )
    days = F.datediff(F.to_date("last_transaction"), F.to_date("first_transaction")) + 1
    return agg.select(
        "user_id", "total_transactions", "total_spent", "avg_transaction_amount",
        "categories_purchased", "unique_sessions", "first_transaction", "last_transaction",
        F.col("total_spent").alias("customer_lifetime_value"),
        (F.col("total_transactions") / days).alias("transaction_frequency"),
    )


def _dimension_sales(clean: DataFrame, keys: list[str]) -> DataFrame:
    return clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        money_sum().alias("total_revenue"),
        distinct_count("user_id").alias("unique_users"),
        mean_of().alias("avg_transaction_amount"),
    )


def geo_sales(clean: DataFrame) -> DataFrame:
    """Per (country, state)."""
    return _dimension_sales(clean, ["country", "state"])


def device_sales(clean: DataFrame) -> DataFrame:
    """Per (device type, browser)."""
    return _dimension_sales(clean, ["device_type", "browser"])


def today_summary(clean: DataFrame, as_of) -> DataFrame:
    """Sales of the UTC date of ``as_of`` up to ``as_of``; one row even when empty."""
    t = as_time(as_of)
    ts = F.col("transaction_timestamp")
    return clean.where((ts >= F.date_trunc("day", t)) & (ts <= t)).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        money_sum().alias("total_revenue"),
        mean_of().alias("avg_transaction_value"),
        distinct_count("user_id").alias("unique_customers"),
    )


def sales_overview(clean: DataFrame) -> DataFrame:
    """Headline totals and the category with the most revenue."""
    totals = clean.agg(
        money_sum().alias("total_revenue"),
        mean_of().alias("avg_transaction_value"),
        distinct_count("user_id").alias("unique_users"),
        F.count(F.lit(1)).alias("total_transactions"),
    )
    top = (
        clean.where(F.col("product_category").isNotNull())
        .groupBy("product_category").agg(F.sum("amount").alias("rev"))
        .agg(F.min_by("product_category", F.struct(-F.col("rev"), F.col("product_category")))
             .alias("top_category"))
    )
    return totals.crossJoin(top)


def sales_breakdown(clean: DataFrame) -> DataFrame:
    """Revenue share per category; count share per payment method and country.

    Each row is exploded into its three (dimension, value, measure) pairs and
    aggregated once, so the input is scanned a single time.
    """
    pairs = F.array(
        F.struct(F.lit("category").alias("dimension"), F.col("product_category").alias("value"),
                 F.col("amount").cast("decimal(20,2)").alias("m")),
        F.struct(F.lit("payment_method").alias("dimension"), F.col("payment_method").alias("value"),
                 F.lit(1).cast("decimal(20,2)").alias("m")),
        F.struct(F.lit("country").alias("dimension"), F.col("country").alias("value"),
                 F.lit(1).cast("decimal(20,2)").alias("m")),
    )
    agg = (
        clean.select(F.inline(pairs))
        .groupBy("dimension", "value").agg(F.sum("m").alias("m"))
    )
    total = F.sum("m").over(Window.partitionBy("dimension"))
    return agg.select(
        "dimension", "value", F.col("m").cast("double").alias("measure"),
        (F.lit(100.0) * F.col("m").cast("double") / total.cast("double")).alias("share_percent"),
    )


def _entity_totals(clean: DataFrame, key: str) -> DataFrame:
    return (
        clean.where(F.col(key).isNotNull() & (F.col(key) != ""))
        .groupBy(key).agg(
            money_sum().alias("total_sales"),
            F.count(F.lit(1)).alias("transaction_count"),
            distinct_count("user_id").alias("unique_users"),
            F.max("transaction_timestamp").alias("last_seen"),
        )
    )


def product_totals(clean: DataFrame) -> DataFrame:
    """All-time totals per product id."""
    return _entity_totals(clean, "product_id")


def category_totals(clean: DataFrame) -> DataFrame:
    """All-time totals per category text."""
    return _entity_totals(clean, "product_category")


def product_performance(clean: DataFrame) -> DataFrame:
    """Completed sales per (category, product name), ranked by revenue in the category."""
    agg = (
        clean.where(F.col("status") == "completed")
        .groupBy("product_category", "product_name").agg(
            F.count(F.lit(1)).alias("total_sales"),
            money_sum().alias("total_revenue"),
            mean_of().alias("avg_price"),
            distinct_count("user_id").alias("unique_customers"),
        )
    )
    by_revenue = Window.partitionBy("product_category").orderBy(F.desc("total_revenue"))
    return agg.withColumn("category_rank", F.rank().over(by_revenue))


def ranked_top(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1.

    The limit runs as a distributed top-k; only the ``n`` survivors are
    numbered, in a single small partition.
    """
    top = df.orderBy(*order).limit(n)
    numbered = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_col, *df.columns)


def top_products(performance: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product performance rows with the most revenue."""
    order = [F.desc_nulls_last("total_revenue"), F.asc_nulls_first("product_category"),
             F.asc_nulls_first("product_name")]
    return ranked_top(performance, n, order)


def recent_days(daily: DataFrame, date_col: str, n: int = 7) -> DataFrame:
    """The ``n`` rows with the latest dates."""
    return daily.orderBy(F.desc(date_col)).limit(n)


_CLEAN = f"({CLEAN_EVENTS_SQL})"

DAILY_SALES_SQL = f"""
SELECT CAST(transaction_timestamp AS DATE) AS sale_date, count(*) AS total_transactions,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_transaction_value,
       count(DISTINCT user_id) AS unique_customers, count(DISTINCT product_category) AS categories_sold,
       count(*) FILTER (WHERE status = 'completed') AS completed_transactions,
       count(*) FILTER (WHERE status = 'failed') AS failed_transactions
FROM {_CLEAN} WHERE transaction_timestamp IS NOT NULL GROUP BY 1
"""

USER_BEHAVIOR_SQL = f"""
SELECT user_id, count(*) AS total_transactions, CAST(sum(amount) AS DECIMAL(20,2)) AS total_spent,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_transaction_amount,
       count(DISTINCT product_category) AS categories_purchased, count(DISTINCT session_id) AS unique_sessions,
       min(transaction_timestamp) AS first_transaction, max(transaction_timestamp) AS last_transaction,
       CAST(sum(amount) AS DECIMAL(20,2)) AS customer_lifetime_value,
       count(*) / (date_diff('day', CAST(min(transaction_timestamp) AS DATE), CAST(max(transaction_timestamp) AS DATE)) + 1)
         AS transaction_frequency
FROM {_CLEAN} GROUP BY user_id
"""


def _dimension_sql(a: str, b: str) -> str:
    return f"""
SELECT {a}, {b}, count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue,
       count(DISTINCT user_id) AS unique_users, CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_transaction_amount
FROM {_CLEAN} GROUP BY {a}, {b}
"""


GEO_SALES_SQL = _dimension_sql("country", "state")
DEVICE_SALES_SQL = _dimension_sql("device_type", "browser")


def today_summary_sql(as_of_sql: str) -> str:
    return f"""
SELECT count(*) AS total_transactions, CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_transaction_value,
       count(DISTINCT user_id) AS unique_customers
FROM {_CLEAN}
WHERE transaction_timestamp >= date_trunc('day', {as_of_sql}) AND transaction_timestamp <= {as_of_sql}
"""


SALES_OVERVIEW_SQL = f"""
SELECT CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_transaction_value,
       count(DISTINCT user_id) AS unique_users, count(*) AS total_transactions,
       (SELECT product_category FROM {_CLEAN} WHERE product_category IS NOT NULL
        GROUP BY product_category ORDER BY sum(amount) DESC, product_category LIMIT 1) AS top_category
FROM {_CLEAN}
"""

SALES_BREAKDOWN_SQL = f"""
WITH c AS {_CLEAN},
d AS (
  SELECT 'category' AS dimension, product_category AS value, CAST(sum(amount) AS DOUBLE) AS measure FROM c GROUP BY 2
  UNION ALL SELECT 'payment_method', payment_method, CAST(count(*) AS DOUBLE) FROM c GROUP BY 2
  UNION ALL SELECT 'country', country, CAST(count(*) AS DOUBLE) FROM c GROUP BY 2)
SELECT dimension, value, measure, 100.0 * measure / sum(measure) OVER (PARTITION BY dimension) AS share_percent FROM d
"""


def _entity_sql(key: str) -> str:
    return f"""
SELECT {key}, CAST(sum(amount) AS DECIMAL(20,2)) AS total_sales, count(*) AS transaction_count,
       count(DISTINCT user_id) AS unique_users, max(transaction_timestamp) AS last_seen
FROM {_CLEAN} WHERE {key} IS NOT NULL AND {key} <> '' GROUP BY {key}
"""


PRODUCT_TOTALS_SQL = _entity_sql("product_id")
CATEGORY_TOTALS_SQL = _entity_sql("product_category")

PRODUCT_PERFORMANCE_SQL = f"""
WITH a AS (
  SELECT product_category, product_name, count(*) AS total_sales,
         CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue,
         CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_price,
         count(DISTINCT user_id) AS unique_customers
  FROM {_CLEAN} WHERE status = 'completed' GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY product_category ORDER BY total_revenue DESC) AS INTEGER) AS category_rank FROM a
"""

TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_category ASC NULLS FIRST,
                                product_name ASC NULLS FIRST) AS INTEGER) AS rank, *
FROM ({PRODUCT_PERFORMANCE_SQL})
ORDER BY total_revenue DESC NULLS LAST, product_category ASC NULLS FIRST, product_name ASC NULLS FIRST LIMIT 10
"""

RECENT_SALES_DAYS_SQL = f"SELECT * FROM ({DAILY_SALES_SQL}) ORDER BY sale_date DESC LIMIT 7"
