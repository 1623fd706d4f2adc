"""Streaming sources and the changelog sink used for update-mode results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillguard.sources.lake import clustered

TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int")


def read_files_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder, or over one file (its folder, filtered to it)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def read_topic_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Broker records of the sales topic, read as a stream from files of the same columns.

    With a broker connector on the classpath, ``spark.readStream.format("kafka")``
    yields the same columns and can be used in its place.
    """
    return read_files_stream(spark, path, TOPIC_SCHEMA, max_files)


def changelog_writer(spark: SparkSession, path: str, hour_of: str | None = None):
    """A ``foreachBatch`` function appending each micro-batch under
    ``batch=<id>``; a replayed batch overwrites its own folder, so the log is
    exactly-once across restarts. With ``hour_of``, rows are further
    partitioned by the hour of that timestamp column (``hour=``), so readers
    interested in some hours prune the rest. It then returns the stored
    rows of the batch, from few files and not from those of every hour.

    The rows of an hour are brought together first, else every task would
    write a file for every hour. ``spark`` does that, since the session of a
    stateful micro-batch cannot split an hour that is too big for one task."""
    def write(batch: DataFrame, batch_id: int) -> DataFrame | None:
        folder = f"{path}/batch={batch_id}"
        if hour_of is None:
            batch.write.mode("overwrite").parquet(folder)
            return None
        arrived = f"{path}_arrived/batch={batch_id}"
        batch.write.mode("overwrite").parquet(arrived)
        rows = spark.read.parquet(arrived).withColumn("hour", F.date_trunc("hour", hour_of))
        clustered(rows, ["hour"]).write.mode("overwrite").partitionBy("hour").parquet(folder)
        return rows
    return write


def create_changelog(spark: SparkSession, path: str, schema, hourly: bool = False) -> None:
    """An empty changelog at ``path``, so that readers find its columns before the first micro-batch."""
    folder = f"{path}/batch=-1/hour=__HIVE_DEFAULT_PARTITION__" if hourly else f"{path}/batch=-1"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(folder)


def latest_per_key(spark: SparkSession, path: str, keys: list[str], log: DataFrame | None = None) -> DataFrame:
    """Final rows of an update-mode changelog: the last emitted row per key."""
    log = spark.read.parquet(path) if log is None else log
    last = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return log.withColumn("_r", F.row_number().over(last)).where(F.col("_r") == 1) \
        .drop("_r", "batch", "hour")
