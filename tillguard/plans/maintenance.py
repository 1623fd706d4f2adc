"""Upkeep of stored tables: merging small files, retention and repair of repeated loads.

Each job writes the partitions it changes anew and publishes them in one step
(see ``tillguard.sources.versioned``), so it can stop at any time and run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillguard.functions import as_time
from tillguard.sources import versioned

#: Partition columns of the archived lake.
HOURS = ["year", "month", "day", "hour"]
TARGET_BYTES = 128 << 20
#: Stored tables with their key, the time a row arrived and the time it tells of.
TABLES = {
    "raw_transactions": ("transaction_id", "processing_timestamp", "transaction_timestamp"),
    "fraud_alerts": ("alert_id", "created_at", "alert_timestamp"),
}
_MERGED = "merged"


def _place(file: str, folder: str) -> list[Column]:
    """Folder and name of the file a stored row was read from."""
    path = F.col("_metadata.file_path")
    return [F.regexp_extract(path, r"/data/(run=.+)/[^/]+$", 1).alias(folder), F.col("_metadata.file_name").alias(file)]


def compact(spark: SparkSession, path: str, by: list[str] = HOURS, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files of each partition into files of about ``target_bytes``.

    A partition that fits the target becomes one file. A larger one keeps its
    files in order and merges neighbours until the target is reached, so it never
    has more files than before. Partitions that hold one file, or the files of one
    earlier merge, are left alone.

    Returns per partition ``row_count`` after the job, ``files_before`` and ``files_after``.
    """
    old = versioned.current_folders(spark, path)
    files = versioned.stored_files(spark, path, old, by)
    partition = Window.partitionBy(*by)
    so_far = partition.orderBy("folder", "file").rowsBetween(Window.unboundedPreceding, -1)
    merged_once = F.col("run").startswith(_MERGED) & (F.min("run").over(partition) == F.max("run").over(partition))
    due = files.withColumn("settled", (F.count("*").over(partition) == 1) | merged_once).withColumn(
        "bin", F.floor(F.coalesce(F.sum("length").over(so_far), F.lit(0)) / target_bytes)).withColumn(
        "bins", F.max("bin").over(partition) + 1).where("not settled")
    found = due.groupBy("folder").agg(F.max("bins").alias("bins")).collect()
    folders = [r.folder for r in found]
    if folders:
        columns = versioned.table_schema(spark, path).names
        # Only the rows of partitions that become several files need to know the file they are from.
        whole = versioned.read_folders(spark, path, [r.folder for r in found if r.bins == 1]).select(
            *columns, F.lit(0).cast("long").alias("bin"))
        parted = [r.folder for r in found if r.bins > 1]
        if parted:
            whole = whole.union(versioned.read_folders(spark, path, parted).select(*columns, *_place("file", "folder")).join(
                due.select("folder", "file", "bin"), ["folder", "file"]).select(*columns, "bin"))
        new = versioned.write_run(whole.repartition(*by, "bin").select(columns), path, by, kind=_MERGED)
        versioned.publish(spark, path, new, folders, versioned.table_schema(spark, path))

    none = F.lit(0).cast("long")
    after = versioned.stored_files(spark, path, versioned.current_folders(spark, path), by)
    one = F.lit(1).cast("long")
    counted = versioned.read_current(spark, path).groupBy(*by).agg(F.count("*").alias("n")).select(
        *by, F.col("n").alias("row_count"), none.alias("files_before"), none.alias("files_after"))
    return counted.union(files.select(*by, none, one, none)).union(after.select(*by, none, none, one)).groupBy(*by).agg(
        *[F.sum(c).alias(c) for c in ("row_count", "files_before", "files_after")])


def store_table(rows: DataFrame, tables_dir: str, name: str) -> None:
    """Add rows to a stored table, in partitions of the day they tell of."""
    versioned.append(rows.withColumn("event_date", F.to_date(TABLES[name][2])), f"{tables_dir}/{name}", ["event_date"])


def read_stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return versioned.read_current(spark, f"{tables_dir}/{name}").drop("event_date")


def apply_retention(spark: SparkSession, tables_dir: str, as_of, days: int = 90) -> DataFrame:
    """Delete rows older than ``as_of - days`` from the stored tables; rows without a time stay.

    Days before the cut-off leave the table unread; only the day of the cut-off is
    written anew. Returns ``kept_rows`` and ``deleted_rows`` per table.
    """
    cutoff = as_time(as_of) - F.make_dt_interval(F.lit(days))
    counts = []
    for name, (_, _, time) in TABLES.items():
        path = f"{tables_dir}/{name}"
        folders = versioned.current_folders(spark, path)
        dated = versioned.stored_files(spark, path, folders, ["event_date"]).where(F.col("event_date") <= F.to_date(cutoff))
        reached = [r.folder for r in dated.select("folder").distinct().collect()]
        kept = F.col(time) >= cutoff
        rows = versioned.read_folders(spark, path, reached).drop("run")
        deleted = rows.where(~kept).count()
        if deleted:
            new = versioned.write_run(rows.where((F.col("event_date") == F.to_date(cutoff)) & kept), path, ["event_date"])
            versioned.publish(spark, path, new, reached, versioned.table_schema(spark, path))
        counts.append((name, versioned.read_current(spark, path).count(), deleted))
    return spark.createDataFrame(counts, "table_name string, kept_rows bigint, deleted_rows bigint")


def deduplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leave the row that arrived first of each key in the stored tables.

    Rows without a key, or with an empty one, all stay. Only partitions that hold
    surplus rows are written anew. Returns what was removed: ``table_name``,
    ``record_id`` (the key), ``removed_rows`` and ``kept_arrival_time``.
    """
    logs = []
    for name, (key, arrival, _) in TABLES.items():
        path = f"{tables_dir}/{name}"
        folders = versioned.current_folders(spark, path)
        if not folders:
            continue
        stored = versioned.read_folders(spark, path, folders)
        place = F.struct("folder", "file", "row")
        rows = stored.where(F.col(key) != "").select(
            F.col(key).alias("record_id"), F.col(arrival).alias("arrived"), *_place("file", "folder"),
            F.col("_metadata.row_index").alias("row"))
        repeated = rows.groupBy("record_id").agg(
            F.count("*").alias("n"), F.min(F.struct(F.col("arrived").isNull().alias("late"), "arrived", place.alias("place"))).alias("first"),
        ).where("n > 1")
        log = repeated.select(F.lit(name).alias("table_name"), "record_id", (F.col("n") - 1).alias("removed_rows"),
                              F.col("first.arrived").alias("kept_arrival_time"))
        surplus = rows.join(repeated.select("record_id", "first"), "record_id").where(place != F.col("first.place")).select(
            "folder", "file", "row")
        changed = [r.folder for r in surplus.select("folder").distinct().collect()]
        if not changed:
            continue
        columns = versioned.table_schema(spark, path).names
        left = versioned.read_folders(spark, path, changed).select(
            *columns, *_place("file", "folder"), F.col("_metadata.row_index").alias("row")).join(
            surplus, ["folder", "file", "row"], "left_anti").select(columns)
        new = versioned.write_run(versioned.clustered(left, ["event_date"]), path, ["event_date"])
        versioned.publish(spark, path, new, changed, versioned.table_schema(spark, path))
        logs.append(log)  # reads the folders as they were, which stay on disk
    if not logs:
        return spark.createDataFrame([], "table_name string, record_id string, removed_rows bigint, kept_arrival_time timestamp")
    return logs[0] if len(logs) == 1 else logs[0].union(logs[1])


def apply_retention_sql(as_of_sql: str, days: int = 90) -> str:
    from tillguard.operators.cleaning import EVENT_TIME_SQL

    cutoff = f"({as_of_sql} - INTERVAL {days} DAY)"
    return f"""
SELECT 'raw_transactions' AS table_name,
       count(*) FILTER (WHERE ts IS NULL OR ts >= {cutoff}) AS kept_rows,
       count(*) FILTER (WHERE NOT (ts IS NULL OR ts >= {cutoff})) AS deleted_rows
FROM (SELECT {EVENT_TIME_SQL} AS ts FROM payment_events)
UNION ALL
SELECT 'fraud_alerts', count(*) FILTER (WHERE ts IS NULL OR ts >= {cutoff}),
       count(*) FILTER (WHERE NOT (ts IS NULL OR ts >= {cutoff}))
FROM (SELECT CAST(alert_timestamp AS TIMESTAMP) AS ts FROM fraud_alerts)
"""


#: Conformed transactions keep the text of their id and a load time of their own where the event has none.
DEDUPLICATE_WAREHOUSE_SQL = """
SELECT 'raw_transactions' AS table_name, transaction_id AS record_id, count(*) - 1 AS removed_rows,
       min(CAST(processing_timestamp AS TIMESTAMP)) AS kept_arrival_time
FROM payment_events WHERE transaction_id <> '' GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'fraud_alerts', alert_id, count(*) - 1, min(CAST(created_at AS TIMESTAMP))
FROM fraud_alerts WHERE alert_id <> '' GROUP BY alert_id HAVING count(*) > 1
"""
