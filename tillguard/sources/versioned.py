"""Partitioned tables whose contents change in one step.

A table is a folder. Below ``data``, every write has a folder of its own
(``run=<name>``) that never changes. ``manifest`` says which partition folders
count: each change appends one small file that names the folders added and those
taken out. A job that stops before that file is in place has changed nothing,
and readers see a table either before or after a change.

Folders that no longer count stay on disk, so that running readers can finish;
``retired_files`` lists them for a clean-up. Appends can run side by side; jobs
that take folders out must not.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillguard.sources.lake import clustered

_MANIFEST = "folder string, counts boolean, columns string"
#: A partition folder within ``data``, from the path of one of its files. Partitions are numbers, dates or plain words.
_FOLDER = r"/data/(run=.+)/[^/]+$"


def _manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_MANIFEST).parquet(f"{path}/manifest")


def current_folders(spark: SparkSession, path: str) -> list[str]:
    """The partition folders that make up the table, one per partition and write."""
    rows = _manifest(spark, path).where("folder is not null").groupBy("folder").agg(F.bool_and("counts").alias("counts"))
    return sorted(r.folder for r in rows.where("counts").collect())


def publish(spark: SparkSession, path: str, added: list[str], retired: list[str], schema: T.StructType) -> None:
    """Make ``added`` folders count and ``retired`` ones no longer, in one step."""
    rows = [(f, True, None) for f in added] + [(f, False, None) for f in retired] + [(None, None, schema.json())]
    spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.mode("append").parquet(f"{path}/manifest")


def write_run(rows: DataFrame, path: str, by: list[str], kind: str = "added") -> list[str]:
    """Write rows as a run that does not count yet; returns its partition folders."""
    run = f"{path}/data/run={kind}-{uuid.uuid4().hex[:16]}"
    rows.write.partitionBy(*by).parquet(run)
    files = rows.sparkSession.read.format("binaryFile").options(
        recursiveFileLookup="true", pathGlobFilter="*.parquet").load(run)
    return [r[0] for r in files.select(F.regexp_extract("path", _FOLDER, 1)).distinct().collect()]


def append(rows: DataFrame, path: str, by: list[str]) -> None:
    """Add rows to the table at ``path``, which need not exist, in partitions of the columns ``by``."""
    publish(rows.sparkSession, path, write_run(clustered(rows, by), path, by), [], rows.schema)


def table_schema(spark: SparkSession, path: str) -> T.StructType:
    return T.StructType.fromJson(json.loads(
        _manifest(spark, path).where("columns is not null").agg(F.max("columns")).first()[0]))


def read_folders(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    """The rows of some partition folders, with ``run``; only these are listed and read."""
    schema = table_schema(spark, path)
    if not folders:
        return spark.createDataFrame([], schema).withColumn("run", F.lit(""))
    return spark.read.schema(T.StructType([*schema, T.StructField("run", T.StringType())])).option(
        "basePath", f"{path}/data").parquet(*[f"{path}/data/{f}" for f in folders])


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The table's rows, with the columns they were written with."""
    return read_folders(spark, path, current_folders(spark, path)).select(table_schema(spark, path).names)


def stored_files(spark: SparkSession, path: str, folders: list[str], by: list[str]) -> DataFrame:
    """The data files in some partition folders: ``folder``, ``file``, ``length``, ``run`` and the columns ``by``."""
    fields = [f for f in table_schema(spark, path) if f.name in by]
    if not folders:
        return spark.createDataFrame([], T.StructType(fields)).select(
            F.lit("").alias("folder"), F.lit("").alias("file"), F.lit(0).cast("long").alias("length"), F.lit("").alias("run"), *by)
    found = spark.read.format("binaryFile").options(basePath=f"{path}/data", pathGlobFilter="*.parquet").load(
        [f"{path}/data/{f}" for f in folders])
    return found.select(
        F.regexp_extract("path", _FOLDER, 1).alias("folder"), F.regexp_extract("path", "([^/]+)$", 1).alias("file"), "length",
        "run", *[F.col(f.name).cast(f.dataType) for f in fields])


def retired_files(spark: SparkSession, path: str) -> DataFrame:
    """``path``, ``length`` and ``modificationTime`` of files that no longer count, or never did.

    Files of a write that is still running are among them, so leave out young ones.
    """
    current = spark.createDataFrame([(f,) for f in current_folders(spark, path)], "folder string")
    files = spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter="*.parquet").load(f"{path}/data")
    return files.withColumn("folder", F.regexp_extract("path", _FOLDER, 1)).join(current, "folder", "left_anti").select(
        "path", "length", "modificationTime")
