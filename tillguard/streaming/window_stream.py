"""One-minute window summaries kept current over the transaction stream.

Three checkpointed queries cooperate:

1. transaction rows (cleaned, first message per id, also if that is read late)
   are appended to a rows table, and the windows they touch are recorded;
2. the stateful risk scorer records the windows of every (re)scored
   transaction;
3. a third query reads the touched-window records and recomputes exactly
   those windows from the rows table and the latest risk scores, appending
   them to a window changelog.

Late events and late re-scores therefore update their windows; the final
summary of a window is its last changelog row. KPI rows are derived from the
stored windows in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.config import WindowConfig
from tillguard.functions import to_cents
from tillguard.operators import windows
from tillguard.sources.topic import parse_transactions
from tillguard.streaming.jobs import StreamPaths, start_query, start_risk_scores
from tillguard.streaming.sources import changelog_writer, create_changelog, latest_per_key

ROW_COLUMNS = ["transaction_id", "user_id", "amount", "transaction_timestamp", "product_id",
               "product_name", "product_category", "payment_method", "device_type", "country"]
SUMMARY_COLUMNS = ["window_start", "window_end", "total_transactions", "total_sales", "unique_users",
                   "fraud_rate", "top_categories", "top_products"]


def _minute_start(ts: str, cfg: WindowConfig) -> F.Column:
    size = cfg.window_seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(size)).cast("bigint") * F.lit(size))


def placed_rows(parsed: DataFrame, cfg: WindowConfig = WindowConfig()) -> DataFrame:
    """Clean rows with id and event time: per id the ``first`` delivery and the ``windows`` that its deliveries name."""
    valid = parsed.withColumn("amount", to_cents(F.col("amount"))).where(
        F.col("transaction_id").isNotNull() & (F.col("transaction_id") != "")
        & F.col("event_time").isNotNull() & (F.col("amount") > 0))
    start = _minute_start("event_time", cfg)
    row = [F.col("event_time").alias(c) if c == "transaction_timestamp" else F.col(c) for c in ROW_COLUMNS]
    return valid.groupBy("transaction_id").agg(
        F.min_by(F.struct(*row, start.alias("window_start")), F.struct("kafka_timestamp", "partition", "offset")).alias("first"),
        F.collect_set(start).alias("windows"))


def stream_rows(parsed: DataFrame) -> DataFrame:
    """The rows that count: the first message per non-empty id."""
    return placed_rows(parsed).select("first.*").select(*ROW_COLUMNS)


def summaries(rows: DataFrame, scores: DataFrame, threshold: float = 0.4,
              cfg: WindowConfig = WindowConfig()) -> DataFrame:
    """Window summaries with embedded top-5 lists for the given rows."""
    flags = scores.where(F.col("fraud_score") >= threshold).select("transaction_id", F.lit(True).alias("_f"))
    flagged = rows.join(flags, "transaction_id", "left").withColumn(
        "is_fraud", F.coalesce(F.col("_f"), F.lit(False))).drop("_f")
    summary = windows.window_summary(flagged, cfg).select(
        "window_start", "window_end", "total_transactions", "total_sales", "unique_users", "fraud_rate")
    cats = windows.window_top_categories(rows, cfg)
    prods = windows.window_top_products(rows, cfg)
    cat_lists = cats.groupBy("window_start").agg(F.sort_array(F.collect_list(F.struct(
        "rank", "category", "sales", "count"))).alias("_c")).select(
        "window_start", F.transform("_c", lambda x: F.struct(
            x["category"].alias("category"), x["sales"].alias("sales"), x["count"].alias("count")))
        .alias("top_categories"))
    prod_lists = prods.groupBy("window_start").agg(F.sort_array(F.collect_list(F.struct(
        "rank", "product_id", "product_name", "sales", "count"))).alias("_p")).select(
        "window_start", F.transform("_p", lambda x: F.struct(
            x["product_id"].alias("product_id"), x["product_name"].alias("product_name"),
            x["sales"].alias("sales"), x["count"].alias("count"))).alias("top_products"))
    return summary.join(cat_lists, "window_start", "left").join(prod_lists, "window_start", "left") \
        .select(*SUMMARY_COLUMNS)


def start_window_summaries(spark: SparkSession, messages: DataFrame, paths: StreamPaths,
                           cfg: WindowConfig = WindowConfig(), trigger_once: bool = True,
                           interval: str = "60 seconds") -> list:
    """Start the rows, risk and window queries (run in that order when triggered once)."""
    touched = paths.sink("touched_windows")
    rows = placed_rows(parse_transactions(messages), cfg)
    by_window = ["transaction_id", "first", F.explode("windows").alias("window_start")]

    rows_path = paths.sink("window_rows")
    rows_log = changelog_writer(spark, rows_path, hour_of="window_start")
    create_changelog(spark, rows_path, rows.select(by_window).schema, hourly=True)
    create_changelog(spark, f"{touched}/source=rows", "window_start timestamp")

    def write_rows(batch: DataFrame, batch_id: int) -> None:
        rows_log(batch.select(by_window), batch_id)
        spark.read.parquet(rows_path).where(F.col("batch") == batch_id).select("window_start").distinct() \
            .write.mode("overwrite").parquet(f"{touched}/source=rows/batch={batch_id}")

    def mark_scored(batch: DataFrame, batch_id: int) -> None:
        batch.select(_minute_start("transaction_timestamp", cfg).alias("window_start")).distinct() \
            .write.mode("overwrite").parquet(f"{touched}/source=risk/batch={batch_id}")

    queries = [start_query(rows, "window_rows", paths, "update", trigger_once, interval=interval,
                           foreach=write_rows)]
    if trigger_once:
        queries[0].awaitTermination()
    queries += start_risk_scores(messages, paths, trigger_once=trigger_once, on_batch=mark_scored, interval=interval)
    if trigger_once:
        queries[-1].awaitTermination()
    marks = spark.readStream.schema("window_start timestamp").option("recursiveFileLookup", "true") \
        .parquet(touched)

    def empty(schema) -> DataFrame:
        return spark.createDataFrame([], schema)

    create_changelog(spark, paths.sink("window_changelog"), summaries(
        empty(rows.select("first.*").drop("window_start").schema), empty("transaction_id string, fraud_score double"), cfg=cfg).schema)

    def recompute(batch: DataFrame, batch_id: int) -> None:
        # Only the hours holding touched windows are read from the row and
        # score logs (partition pruning through the semi joins on ``hour``).
        keys = batch.select("window_start").distinct()
        hours = keys.select(F.date_trunc("hour", "window_start").alias("hour")).distinct()
        stored = spark.read.parquet(rows_path).join(hours, "hour", "left_semi")
        # A row counts in the window of its first delivery, as last known.
        affected = stored.join(keys, "window_start", "left_semi").groupBy("transaction_id", "window_start").agg(
            F.max_by("first", "batch").alias("first")).where("first.window_start = window_start").select("first.*").drop(
            "window_start")
        log = spark.read.parquet(paths.sink("risk_scores")).join(hours, "hour", "left_semi") \
            .join(affected.select("transaction_id"), "transaction_id", "left_semi")
        scores = latest_per_key(spark, paths.sink("risk_scores"), ["transaction_id"], log)
        # A window that has lost its rows is logged without values.
        keys.join(summaries(affected, scores, cfg=cfg), "window_start", "left").write.mode("overwrite").parquet(
            f"{paths.sink('window_changelog')}/batch={batch_id}")

    queries.append(start_query(marks, "window_summaries", paths, "append", trigger_once, interval=interval,
                               foreach=recompute))
    return queries


def final_window_summaries(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return latest_per_key(spark, paths.sink("window_changelog"), ["window_start"]).where(
        "total_transactions is not null").select(*SUMMARY_COLUMNS)


def kpis_from_stored(stored: DataFrame) -> DataFrame:
    """KPI rows from stored window summaries (previous window by start time)."""
    from pyspark.sql import Window

    order = Window.orderBy("window_start")
    rev = F.col("total_sales").cast("double")
    prev = F.lag(rev).over(order)
    return stored.select(
        F.col("window_end").alias("timestamp"), F.col("total_sales").alias("total_revenue"),
        "total_transactions", "fraud_rate",
        F.coalesce(F.col("top_categories")[0]["category"], F.lit("N/A")).alias("top_performing_category"),
        F.when(F.size("top_products") > 0, F.col("top_products")[0]["product_name"])
        .otherwise(F.lit("N/A")).alias("top_performing_product"),
        F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise(100.0 * (rev - prev) / prev)
        .alias("revenue_growth_rate"),
        F.coalesce((F.col("unique_users") - F.lag("unique_users").over(order)).cast("double"), F.lit(0.0))
        .alias("customer_acquisition_rate"),
    )


def _stream_window_summary_sql() -> str:
    from tillguard.sources.topic import PARSE_TRANSACTIONS_SQL
    from tillguard.streaming.jobs import STREAM_RISK_ALERTS_SQL

    rows = f"""
SELECT *, make_timestamp(epoch_us(event_time) // 60000000 * 60000000) AS ws,
       TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2)) AS cents
FROM ({PARSE_TRANSACTIONS_SQL})
WHERE transaction_id IS NOT NULL AND transaction_id <> '' AND event_time IS NOT NULL
  AND TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2)) > 0
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY kafka_timestamp, partition, "offset") = 1
"""
    return f"""
WITH r AS ({rows}),
f AS (SELECT r.*, a.transaction_id IS NOT NULL AS is_fraud FROM r
      LEFT JOIN (SELECT transaction_id FROM ({STREAM_RISK_ALERTS_SQL})) a USING (transaction_id)),
s AS (SELECT ws, count(*) AS total_transactions, CAST(sum(cents) AS DECIMAL(20,2)) AS total_sales,
             count(DISTINCT coalesce(user_id, '')) AS unique_users,
             count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_rate FROM f GROUP BY ws),
c AS (SELECT ws, coalesce(product_category, '') AS category, CAST(sum(cents) AS DECIMAL(20,2)) AS sales,
             count(*) AS count FROM r GROUP BY 1, 2),
cr AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY sales DESC, category) AS k FROM c),
p AS (SELECT ws, coalesce(product_id, '') AS product_id,
             arg_min_null(product_name, (event_time, transaction_id)) AS product_name,
             CAST(sum(cents) AS DECIMAL(20,2)) AS sales, count(*) AS count FROM r GROUP BY 1, 2),
pr AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY sales DESC, product_id) AS k FROM p)
SELECT s.ws AS window_start, s.ws + INTERVAL 60 SECOND AS window_end, total_transactions, total_sales,
       unique_users, fraud_rate,
       (SELECT list(struct_pack(category := category, sales := sales, count := count) ORDER BY k)
        FROM cr WHERE cr.ws = s.ws AND k <= 5) AS top_categories,
       (SELECT list(struct_pack(product_id := product_id, product_name := product_name, sales := sales,
                                count := count) ORDER BY k)
        FROM pr WHERE pr.ws = s.ws AND k <= 5) AS top_products
FROM s
"""


STREAM_WINDOW_SUMMARY_SQL = _stream_window_summary_sql()
