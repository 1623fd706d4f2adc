"""Batch ETL: clean the lake events, write the clean table, build the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.operators import cleaning, quality, sales
from tillguard.plans.reports import write_document
from tillguard.sources.lake import clustered

MARTS = ("daily_sales", "user_behavior", "product_performance", "geo_sales", "device_sales")
ETL_COLUMNS = ["transaction_id", "user_id", "amount", "transaction_timestamp", "product_category",
               "status", "data_quality_score", "is_valid_email"]


def build_marts(clean: DataFrame) -> dict[str, DataFrame]:
    return {name: getattr(sales, name)(clean) for name in MARTS}


def run_etl(spark: SparkSession, events: DataFrame, out_dir: str) -> DataFrame:
    """Clean, write the clean table (by year/month/day of event time), build
    and write the five marts, and record the quality report of the raw input.

    The marts are computed from the written clean table, which cuts the
    lineage and lets each mart read only its columns. Returns the clean table
    as read back.
    """
    report = quality.quality_report(events)
    write_document(report, f"{out_dir}/reports/quality")
    clean = cleaning.clean_transactions(events)
    ts = F.col("transaction_timestamp")
    dated = (clean.withColumn("year", F.year(ts)).withColumn("month", F.month(ts))
             .withColumn("day", F.dayofmonth(ts)))
    (clustered(dated, ["year", "month", "day"])
     .write.mode("overwrite").partitionBy("year", "month", "day")
     .parquet(f"{out_dir}/tables/clean_transactions"))
    stored = spark.read.parquet(f"{out_dir}/tables/clean_transactions").drop("year", "month", "day")
    snapshot = F.current_date()
    for name, mart in build_marts(stored).items():
        mart.write.mode("overwrite").parquet(f"{out_dir}/tables/analytics_{name}")
        spark.read.parquet(f"{out_dir}/tables/analytics_{name}").withColumn("snapshot_date", snapshot) \
            .write.mode("overwrite").partitionBy("snapshot_date").parquet(f"{out_dir}/lake/marts/{name}")
    return stored.select(*ETL_COLUMNS)


def _run_etl_sql() -> str:
    return f"SELECT {', '.join(ETL_COLUMNS)} FROM ({cleaning.CLEAN_EVENTS_SQL})"


RUN_ETL_SQL = _run_etl_sql()
