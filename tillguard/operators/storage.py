"""Lake storage: inventory, health and the expired raw-file manifest.

All three read a listing of objects (path, length, modification_time), such
as the one ``spark.read.format("binaryFile")`` yields without content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.config import MonitoringConfig
from tillguard.functions import as_time

_GIB = 1024.0 ** 3
_MIB = 1024.0 ** 2


def top_folder(path: Column) -> Column:
    """First path segment after the bucket (``s3://bucket/<folder>/...``)."""
    return F.nullif(F.regexp_extract(path, r"^[^:/]+://[^/]+/([^/]*)", 1), F.lit(""))


def list_files(spark, root: str) -> DataFrame:
    """A listing of the files under ``root`` (recursive, content not read)."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
        .select("path", "length", F.col("modificationTime").alias("modification_time"))
    )


def lake_inventory(listing: DataFrame) -> DataFrame:
    """File count, bytes and latest change per top-level folder, plus a total
    row with a null folder (one rollup aggregate)."""
    agg = (
        listing.withColumn("folder", top_folder(F.col("path")))
        .rollup("folder").agg(
            F.count(F.lit(1)).alias("file_count"),
            F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("total_bytes"),
            F.max("modification_time").alias("latest_modified"),
            F.grouping("folder").alias("_total"),
        )
    )
    return agg.select(
        F.when(F.col("_total") == 1, F.lit(None).cast("string")).otherwise(F.col("folder")).alias("folder"),
        "file_count", "total_bytes",
        (F.col("total_bytes") / _MIB).alias("total_mb"),
        (F.col("total_bytes") / _GIB).alias("total_gb"),
        "latest_modified",
    )


def lake_health(listing: DataFrame, as_of, cfg: MonitoringConfig = MonitoringConfig()) -> DataFrame:
    """Files, size in GB, files changed in the last hour and a storage warning."""
    t = as_time(as_of)
    mt = F.col("modification_time")
    agg = listing.agg(
        F.count(F.lit(1)).alias("total_files"),
        (F.coalesce(F.sum("length"), F.lit(0)) / _GIB).alias("total_size_gb"),
        F.count_if((mt >= t - F.make_dt_interval(F.lit(0), F.lit(1))) & (mt <= t)).alias("recent_files"),
    )
    warn = F.col("total_size_gb") > cfg.storage_warning_gb
    return agg.select(
        "total_files", "total_size_gb", "recent_files", warn.alias("storage_warning"),
        F.when(warn, F.lit("warning")).otherwise(F.lit("healthy")).alias("status"),
    )


def expired_files(listing: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Objects under the top-level ``raw/`` folder last modified before ``as_of - days``."""
    t = as_time(as_of)
    return listing.where(
        (top_folder(F.col("path")) == "raw")
        & F.col("path").rlike(r"^[^:/]+://[^/]+/raw/")
        & (F.col("modification_time") < t - F.make_dt_interval(F.lit(days)))
    ).select("path", "length", "modification_time")


_FOLDER_SQL = "nullif(regexp_extract(path, '^[^:/]+://[^/]+/([^/]*)', 1), '')"

LAKE_INVENTORY_SQL = f"""
WITH l AS (SELECT {_FOLDER_SQL} AS folder, length, CAST(modification_time AS TIMESTAMP) AS m FROM lake_files)
SELECT folder, count(*) AS file_count, CAST(coalesce(sum(length), 0) AS BIGINT) AS total_bytes,
       coalesce(sum(length), 0) / 1048576.0 AS total_mb, coalesce(sum(length), 0) / 1073741824.0 AS total_gb,
       max(m) AS latest_modified
FROM l GROUP BY GROUPING SETS ((folder), ())
"""


def lake_health_sql(as_of_sql: str) -> str:
    return f"""
WITH a AS (SELECT count(*) AS total_files, coalesce(sum(length), 0) / 1073741824.0 AS total_size_gb,
                  count(*) FILTER (WHERE CAST(modification_time AS TIMESTAMP) >= {as_of_sql} - INTERVAL 1 HOUR
                                   AND CAST(modification_time AS TIMESTAMP) <= {as_of_sql}) AS recent_files
           FROM lake_files)
SELECT *, total_size_gb > 100 AS storage_warning, CASE WHEN total_size_gb > 100 THEN 'warning' ELSE 'healthy' END AS status
FROM a
"""


def expired_files_sql(as_of_sql: str, days: int = 30) -> str:
    return f"""
SELECT path, length, CAST(modification_time AS TIMESTAMP) AS modification_time FROM lake_files
WHERE regexp_matches(path, '^[^:/]+://[^/]+/raw/')
  AND CAST(modification_time AS TIMESTAMP) < {as_of_sql} - INTERVAL {days} DAY
"""
