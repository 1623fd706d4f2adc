"""JSON result files of the lake's alert and analytics zones.

A file body holds one JSON object or an array of objects. Bodies are parsed
once into VARIANT values and fields are read with their target types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.functions import parse_event_time

CONTEXT_TYPE = (
    "struct<amount_risk:double,velocity_risk:double,geographic_risk:double,device_risk:double,"
    "pattern_risk:double,user_transaction_count_today:bigint,user_total_spent_today:decimal(15,2)>"
)
TOP_CATEGORIES_TYPE = "array<struct<category:string,sales:decimal(15,2),count:bigint>>"
TOP_PRODUCTS_TYPE = "array<struct<product_id:string,product_name:string,sales:decimal(15,2),count:bigint>>"
COUNT_MAP_TYPE = "map<string,bigint>"


def zone_of(path: Column) -> Column:
    """The folder after ``processed/`` in a result file path."""
    return F.nullif(F.regexp_extract(path, r"processed/([^/]+)/", 1), F.lit(""))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def records(files: DataFrame) -> DataFrame:
    """One row per JSON object record: ``path, zone, position, modified, rec``."""
    v = F.try_parse_json(F.col("body"))
    as_list = (
        F.when(_kind(v).startswith("OBJECT"), F.array(v))
        .when(_kind(v).startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>"))
    )
    exploded = files.select("path", "modified", F.posexplode_outer(as_list).alias("position", "rec"))
    return exploded.where(F.col("rec").isNotNull() & _kind(F.col("rec")).startswith("OBJECT")).select(
        "path", zone_of(F.col("path")).alias("zone"), F.col("position").cast("int").alias("position"),
        "modified", "rec",
    )


def unparsable_files(files: DataFrame) -> DataFrame:
    """Files whose body is empty or not valid JSON, reported with their paths."""
    v = F.try_parse_json(F.col("body"))
    return files.where(v.isNull() | (F.trim(F.col("body")) == "")).select("path", "modified")


def _text(field: str) -> Column:
    return F.try_variant_get(F.col("rec"), f"$.{field}", "string")


def _time(field: str) -> Column:
    kind = _kind(F.variant_get(F.col("rec"), f"$.{field}", "variant"))
    return F.when(kind == "STRING", parse_event_time(_text(field)))


def _typed(field: str, dtype: str) -> Column:
    return F.try_variant_get(F.col("rec"), f"$.{field}", dtype)


def read_json_records(files: DataFrame) -> DataFrame:
    """Record ids, transaction ids and event times of every result record."""
    rec = records(files)
    alerts = F.col("zone") == "fraud_alerts"
    return rec.select(
        "path", "zone", "position",
        F.when(alerts, _text("alert_id")).otherwise(_text("window_id")).alias("record_id"),
        F.when(alerts, _text("transaction_id")).alias("transaction_id"),
        F.when(alerts, _time("alert_timestamp")).otherwise(_time("window_start")).alias("event_time"),
    )


def conform_alerts(files: DataFrame) -> DataFrame:
    """Alert records shaped for the warehouse alert table, with stable derived ids."""
    rec = records(files).where(F.col("zone") == "fraud_alerts")
    shaped = rec.select(
        "path", "position",
        _text("alert_id").alias("alert_id"),
        _text("transaction_id").alias("transaction_id"),
        _text("user_id").alias("user_id"),
        _typed("amount", "decimal(10,2)").alias("amount"),
        _text("fraud_reason").alias("fraud_reason"),
        _typed("fraud_score", "decimal(3,2)").alias("fraud_score"),
        _text("alert_level").alias("alert_level"),
        _time("alert_timestamp").alias("alert_timestamp"),
        _typed("additional_context", CONTEXT_TYPE).alias("additional_context"),
    )
    derived = F.concat(
        F.lit("alert_"), F.coalesce(F.col("transaction_id"), F.lit("unknown")), F.lit("_"),
        F.unix_seconds("alert_timestamp").cast("string"),
    )
    return shaped.withColumn("alert_id", F.coalesce(F.col("alert_id"), derived))


def conform_windows(files: DataFrame) -> DataFrame:
    """Window summary records shaped for the warehouse analytics table."""
    rec = records(files).where(F.col("zone") == "analytics")
    derived = F.concat(F.lit("window_"), _text("window_start"), F.lit("_"), _text("window_end"))
    return rec.select(
        "path", "position",
        F.coalesce(_text("window_id"), derived).alias("window_id"),
        _time("window_start").alias("window_start"),
        _time("window_end").alias("window_end"),
        _typed("window_duration_seconds", "bigint").alias("window_duration_seconds"),
        _typed("total_transactions", "bigint").alias("total_transactions"),
        _typed("total_sales", "decimal(15,2)").alias("total_sales"),
        _typed("average_transaction_amount", "decimal(10,2)").alias("average_transaction_amount"),
        _typed("unique_users", "bigint").alias("unique_users"),
        _typed("unique_products", "bigint").alias("unique_products"),
        _typed("unique_categories", "bigint").alias("unique_categories"),
        _typed("top_categories", TOP_CATEGORIES_TYPE).alias("top_categories"),
        _typed("top_products", TOP_PRODUCTS_TYPE).alias("top_products"),
        _typed("payment_method_distribution", COUNT_MAP_TYPE).alias("payment_method_distribution"),
        _typed("device_type_distribution", COUNT_MAP_TYPE).alias("device_type_distribution"),
        _typed("geographic_distribution", COUNT_MAP_TYPE).alias("geographic_distribution"),
        _typed("fraud_rate", "decimal(5,4)").alias("fraud_rate"),
        _typed("conversion_rate", "decimal(5,4)").alias("conversion_rate"),
        _typed("revenue_per_user", "decimal(10,2)").alias("revenue_per_user"),
        _typed("transactions_per_user", "decimal(10,2)").alias("transactions_per_user"),
    )


_RECORDS_SQL = """
WITH f AS (SELECT path, modified, CASE WHEN json_valid(body) THEN body END AS j FROM result_files),
r AS (
  SELECT path, 0 AS position, j AS rec FROM f WHERE json_type(j) = 'OBJECT'
  UNION ALL
  SELECT path, CAST(u.i - 1 AS INTEGER), u.e FROM f,
         LATERAL (SELECT unnest(CAST(json_extract(j, '$[*]') AS JSON[])) AS e,
                         generate_subscripts(CAST(json_extract(j, '$[*]') AS JSON[]), 1) AS i) u
  WHERE json_type(j) = 'ARRAY')
SELECT path, nullif(regexp_extract(path, 'processed/([^/]+)/', 1), '') AS zone, position, rec
FROM r WHERE json_type(rec) = 'OBJECT'
"""


def _time_sql(field: str) -> str:
    text = f"(CASE WHEN json_type(rec, '$.{field}') = 'VARCHAR' THEN rec->>'$.{field}' END)"
    from tillguard.operators.cleaning import EVENT_TIME_SQL
    return "(" + EVENT_TIME_SQL.replace('"timestamp"', text) + ")"


def _text_sql(field: str) -> str:
    return f"(CASE WHEN json_type(rec, '$.{field}') <> 'NULL' THEN rec->>'$.{field}' END)"


READ_JSON_RECORDS_SQL = f"""
SELECT path, zone, position,
       CASE WHEN zone = 'fraud_alerts' THEN {_text_sql('alert_id')} ELSE {_text_sql('window_id')} END AS record_id,
       CASE WHEN zone = 'fraud_alerts' THEN {_text_sql('transaction_id')} END AS transaction_id,
       CASE WHEN zone = 'fraud_alerts' THEN {_time_sql('alert_timestamp')} ELSE {_time_sql('window_start')} END AS event_time
FROM ({_RECORDS_SQL})
"""


def _typed_sql(field: str, dtype: str) -> str:
    return f"TRY_CAST(rec->'$.{field}' AS {dtype})"


_CONTEXT_SQL = ("STRUCT(amount_risk DOUBLE, velocity_risk DOUBLE, geographic_risk DOUBLE, device_risk DOUBLE, "
                "pattern_risk DOUBLE, user_transaction_count_today BIGINT, user_total_spent_today DECIMAL(15,2))")

CONFORM_ALERTS_SQL = f"""
WITH r AS (SELECT *, {_time_sql('alert_timestamp')} AS ts, {_text_sql('transaction_id')} AS tid
           FROM ({_RECORDS_SQL}) WHERE zone = 'fraud_alerts')
SELECT path, position,
       coalesce({_text_sql('alert_id')}, 'alert_' || coalesce(tid, 'unknown') || '_' || CAST(floor(epoch(ts)) AS BIGINT))
         AS alert_id,
       tid AS transaction_id, {_text_sql('user_id')} AS user_id,
       TRY_CAST(rec->>'$.amount' AS DECIMAL(10,2)) AS amount, {_text_sql('fraud_reason')} AS fraud_reason,
       TRY_CAST(rec->>'$.fraud_score' AS DECIMAL(3,2)) AS fraud_score, {_text_sql('alert_level')} AS alert_level,
       ts AS alert_timestamp, {_typed_sql('additional_context', _CONTEXT_SQL)} AS additional_context
FROM r
"""

CONFORM_WINDOWS_SQL = f"""
SELECT path, position,
       coalesce({_text_sql('window_id')}, 'window_' || {_text_sql('window_start')} || '_' || {_text_sql('window_end')}) AS window_id,
       {_time_sql('window_start')} AS window_start, {_time_sql('window_end')} AS window_end,
       TRY_CAST(rec->>'$.window_duration_seconds' AS BIGINT) AS window_duration_seconds,
       TRY_CAST(rec->>'$.total_transactions' AS BIGINT) AS total_transactions,
       TRY_CAST(rec->>'$.total_sales' AS DECIMAL(15,2)) AS total_sales,
       TRY_CAST(rec->>'$.average_transaction_amount' AS DECIMAL(10,2)) AS average_transaction_amount,
       TRY_CAST(rec->>'$.unique_users' AS BIGINT) AS unique_users,
       TRY_CAST(rec->>'$.unique_products' AS BIGINT) AS unique_products,
       TRY_CAST(rec->>'$.unique_categories' AS BIGINT) AS unique_categories,
       {_typed_sql('top_categories', 'STRUCT(category VARCHAR, sales DECIMAL(15,2), count BIGINT)[]')} AS top_categories,
       {_typed_sql('top_products', 'STRUCT(product_id VARCHAR, product_name VARCHAR, sales DECIMAL(15,2), count BIGINT)[]')} AS top_products,
       {_typed_sql('payment_method_distribution', 'MAP(VARCHAR, BIGINT)')} AS payment_method_distribution,
       {_typed_sql('device_type_distribution', 'MAP(VARCHAR, BIGINT)')} AS device_type_distribution,
       {_typed_sql('geographic_distribution', 'MAP(VARCHAR, BIGINT)')} AS geographic_distribution,
       TRY_CAST(rec->>'$.fraud_rate' AS DECIMAL(5,4)) AS fraud_rate,
       TRY_CAST(rec->>'$.conversion_rate' AS DECIMAL(5,4)) AS conversion_rate,
       TRY_CAST(rec->>'$.revenue_per_user' AS DECIMAL(10,2)) AS revenue_per_user,
       TRY_CAST(rec->>'$.transactions_per_user' AS DECIMAL(10,2)) AS transactions_per_user
FROM ({_RECORDS_SQL}) WHERE zone = 'analytics'
"""

ANALYTICS_RECORDS_SQL = f"SELECT * FROM ({_RECORDS_SQL}) WHERE zone = 'analytics'"
