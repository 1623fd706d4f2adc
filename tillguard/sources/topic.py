"""Broker records of the sales topic: decoding, validation and encoding.

Values are decoded through Spark's VARIANT type, which keeps each JSON
value's own type, so that a field of the wrong JSON type can be told apart
from a missing one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillguard.functions import parse_event_time

# The 18 fields of a transaction message, location nested with six fields.
LOCATION_TYPE = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])
WIRE_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_email", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("location", LOCATION_TYPE),
    T.StructField("behavior_pattern", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("browser", T.StringType()),
    T.StructField("ip_address", T.StringType()),
])
WIRE_FIELDS = [f.name for f in WIRE_SCHEMA.fields]

_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
TIMESTAMP_FORM = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def message_object(value: Column) -> Column:
    """The message value as a VARIANT object; null unless it is a JSON object."""
    v = F.try_parse_json(value.cast("string"))
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def json_type(obj: Column, path: str) -> Column:
    """Type name of the JSON value at ``path``: null if absent, VOID if JSON null."""
    return F.schema_of_variant(F.variant_get(obj, path, "variant"))


def _is_number(kind: Column) -> Column:
    return kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL")


def _raw_type(kind: T.DataType) -> str:
    """What a field is first read as: text as BINARY, which only a JSON string can become, numbers as VARIANT."""
    if isinstance(kind, T.StructType):
        return f"struct<{','.join(f'{f.name}:{_raw_type(f.dataType)}' for f in kind.fields)}>"
    return "variant" if isinstance(kind, T.DoubleType) else "binary"


def _typed(raw: Column, kind: T.DataType) -> Column:
    """A field read as ``_raw_type`` in its own type; null if the message has another JSON type there."""
    if isinstance(kind, T.StructType):
        return F.when(raw.isNotNull(), F.struct(*[_typed(raw[f.name], f.dataType).alias(f.name) for f in kind.fields]))
    if isinstance(kind, T.DoubleType):
        return F.when(_is_number(F.schema_of_variant(raw)), F.try_variant_get(raw, "$", "double"))
    return raw.cast("string")


def _decoded(messages: DataFrame) -> DataFrame:
    """Broker columns and ``w``, the struct of the 18 wire fields; a missing, null or wrongly typed field is null.

    All fields are read in one pass over the message. The explode keeps that pass in one place: a plain column
    would be moved into each later filter, which then parses the message for every field it looks at.
    """
    fields = F.try_variant_get(F.try_parse_json(F.col("value").cast("string")), "$", _raw_type(WIRE_SCHEMA))
    return messages.select("*", F.explode_outer(F.array(fields)).alias("_raw")).select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("kafka_key"),
        F.col("timestamp").alias("kafka_timestamp"),
        _typed(F.col("_raw"), WIRE_SCHEMA).alias("w"),
    )


def parse_transactions(messages: DataFrame) -> DataFrame:
    """One typed row per broker record; malformed messages keep null fields."""
    return _decoded(messages).select(
        "topic", "partition", "offset", "kafka_key", "kafka_timestamp",
        *[F.col(f"w.{n}").alias(n) for n in (
            "transaction_id", "user_id", "user_email", "product_id", "product_name",
            "product_category", "amount", "currency", "payment_method", "status")],
        F.col("w.timestamp").alias("event_text"),
        parse_event_time(F.col("w.timestamp")).alias("event_time"),
        F.col("w.location.country").alias("country"),
        F.col("w.location.latitude").alias("latitude"),
        F.col("w.location.longitude").alias("longitude"),
        *[F.col(f"w.{n}").alias(n) for n in ("device_type", "browser", "ip_address")],
    )


def wire_events(messages: DataFrame, processing_time: Column | None = None) -> DataFrame:
    """Broker records in the lake's event layout: the 18 wire fields, key and times."""
    stamp = processing_time if processing_time is not None else F.col("kafka_timestamp")
    return _decoded(messages).select(
        "topic", "partition", "offset", "w.*", "kafka_key", "kafka_timestamp",
        stamp.alias("processing_timestamp"),
    )


_CHECKED = ("transaction_id", "user_id", "amount", "timestamp")


def _field_facts(obj: Column, name: str) -> list:
    """Type name, text and number of one field, as separate columns."""
    path = f"$.{name}"
    return [
        json_type(obj, path).alias(f"{name}__kind"),
        F.try_variant_get(obj, path, "string").alias(f"{name}__text"),
        F.try_variant_get(obj, path, "double").alias(f"{name}__num"),
    ]


def _missing(name: str) -> Column:
    kind, text, number = F.col(f"{name}__kind"), F.col(f"{name}__text"), F.col(f"{name}__num")
    return (
        kind.isNull() | (kind == "VOID")
        | ((kind == "STRING") & (text == ""))
        | (_is_number(kind) & (number == 0))
    )


def _issues() -> Column:
    issues = [F.when(F.coalesce(_missing(f), F.lit(True)), F.lit(f"Missing {f}")) for f in _CHECKED]
    a_kind, a_text, a_num = F.col("amount__kind"), F.col("amount__text"), F.col("amount__num")
    a_present = a_kind.isNotNull() & (a_kind != "VOID")
    a_numeric = _is_number(a_kind) | ((a_kind == "STRING") & a_text.rlike(DECIMAL_TEXT))
    a_value = F.when(_is_number(a_kind), a_num).otherwise(a_text.try_cast("double"))
    issues.append(F.when(a_present & ~a_numeric, F.lit("Invalid amount type"))
                  .when(a_present & (a_value <= 0), F.lit("Invalid amount value")))
    t_kind, t_text = F.col("timestamp__kind"), F.col("timestamp__text")
    t_present = t_kind.isNotNull() & (t_kind != "VOID") & ~((t_kind == "STRING") & (t_text == ""))
    t_ok = (t_kind == "STRING") & t_text.rlike(TIMESTAMP_FORM)
    issues.append(F.when(t_present & ~t_ok, F.lit("Invalid timestamp format")))
    return F.array_compact(F.array(*issues))


def validate_rows(messages: DataFrame) -> DataFrame:
    """Validation issues of every broker record.

    The message is parsed once, each checked field's type, text and number
    are extracted once, and the issue list is built from those columns.
    """
    keys = ["topic", "partition", "offset"]
    parsed = messages.select(*keys, message_object(F.col("value")).alias("obj"))
    facts = parsed.select(*keys, *[c for f in _CHECKED for c in _field_facts(F.col("obj"), f)])
    return facts.select(*keys, _issues().alias("issues")).withColumn("is_valid", F.size("issues") == 0)


def validation_summary(messages: DataFrame) -> DataFrame:
    """Totals of valid and invalid records and the clean percentage."""
    rows = validate_rows(messages)
    agg = rows.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(~F.col("is_valid")).alias("invalid_records"),
    )
    return agg.select(
        "total_records",
        (F.col("total_records") - F.col("invalid_records")).alias("valid_records"),
        "invalid_records",
        F.when(F.col("total_records") > 0,
               100.0 * (F.col("total_records") - F.col("invalid_records")) / F.col("total_records"))
        .otherwise(F.lit(0.0)).alias("valid_percent"),
    )


def encode_messages(rows: DataFrame, key: str, fields: list) -> DataFrame:
    """Keyed JSON messages: ``key`` as UTF-8 bytes, ``value`` a JSON object of ``fields``."""
    return rows.select(
        F.col(key).cast("binary").alias("key"),
        F.to_json(F.struct(*fields)).cast("binary").alias("value"),
    )


def publish_transactions(events: DataFrame) -> DataFrame:
    """Lake events as sales-topic messages keyed by transaction id."""
    return encode_messages(events, "transaction_id", WIRE_FIELDS)


def decode_messages(messages: DataFrame, schema: T.StructType) -> DataFrame:
    """Inverse of ``encode_messages`` for a known value schema."""
    return messages.select(
        F.col("key").cast("string").alias("key"),
        F.from_json(F.col("value").cast("string"), schema).alias("v"),
    ).select("key", "v.*")


ALERT_MESSAGE_FIELDS = ["transaction_id", "user_id", "amount", "fraud_reason", "fraud_score",
                        "alert_level", "alert_timestamp"]
_ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def message_columns(alerts: DataFrame) -> dict:
    """``key`` and ``value`` of an alert's message: transaction id, and the alert as
    JSON with its time as ISO-8601 UTC text."""
    body = F.struct(*[F.col(c) for c in ALERT_MESSAGE_FIELDS])
    return {
        "key": F.col("transaction_id").cast("binary"),
        "value": F.to_json(body, {"timestampFormat": _ISO_UTC}).cast("binary"),
    }


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts as alert-topic messages keyed by transaction id."""
    cols = message_columns(alerts)
    return alerts.select(cols["key"].alias("key"), cols["value"].alias("value"))


# DuckDB statements over ``topic_messages`` using its JSON functions.
_NUM_SQL = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
_MSG_SQL = """(SELECT topic, partition, "offset", decode(key) AS kafka_key,
         CAST("timestamp" AS TIMESTAMP) AS kafka_timestamp,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM topic_messages)"""


def _str_sql(path: str) -> str:
    return f"(CASE WHEN json_type(j, '{path}') = 'VARCHAR' THEN j->>'{path}' END)"


def _num_sql(path: str) -> str:
    return f"(CASE WHEN json_type(j, '{path}') IN {_NUM_SQL} THEN CAST(j->>'{path}' AS DOUBLE) END)"


def _event_time_sql(text: str) -> str:
    from tillguard.operators.cleaning import EVENT_TIME_SQL
    return "(" + EVENT_TIME_SQL.replace('"timestamp"', text) + ")"


def _loc_sql(sub: str, number: bool = False) -> str:
    inner = _num_sql(f"$.location.{sub}") if number else _str_sql(f"$.location.{sub}")
    return f"(CASE WHEN json_type(j, '$.location') = 'OBJECT' THEN {inner} END)"


PARSE_TRANSACTIONS_SQL = f"""
SELECT topic, partition, "offset", kafka_key, kafka_timestamp,
       {", ".join(f"{_str_sql('$.' + n)} AS {n}" for n in ("transaction_id", "user_id", "user_email", "product_id",
                                                          "product_name", "product_category"))},
       {_num_sql('$.amount')} AS amount,
       {", ".join(f"{_str_sql('$.' + n)} AS {n}" for n in ("currency", "payment_method", "status"))},
       {_str_sql('$.timestamp')} AS event_text,
       {_event_time_sql(_str_sql('$.timestamp'))} AS event_time,
       {_loc_sql('country')} AS country, {_loc_sql('latitude', True)} AS latitude,
       {_loc_sql('longitude', True)} AS longitude,
       {", ".join(f"{_str_sql('$.' + n)} AS {n}" for n in ("device_type", "browser", "ip_address"))}
FROM {_MSG_SQL}
"""


def _missing_sql(name: str) -> str:
    p = f"$.{name}"
    return (f"(json_type(j, '{p}') IS NULL OR json_type(j, '{p}') = 'NULL' "
            f"OR (json_type(j, '{p}') = 'VARCHAR' AND j->>'{p}' = '') "
            f"OR (json_type(j, '{p}') IN {_NUM_SQL} AND CAST(j->>'{p}' AS DOUBLE) = 0))")


VALIDATE_ROWS_SQL = f"""
WITH m AS {_MSG_SQL},
v AS (SELECT topic, partition, "offset", list_filter([
  {", ".join(f"CASE WHEN {_missing_sql(n)} THEN 'Missing {n}' END" for n in ("transaction_id", "user_id", "amount", "timestamp"))},
  CASE WHEN json_type(j, '$.amount') IS NOT NULL AND json_type(j, '$.amount') <> 'NULL' THEN
    CASE WHEN NOT (json_type(j, '$.amount') IN {_NUM_SQL}
                   OR (json_type(j, '$.amount') = 'VARCHAR' AND regexp_matches(j->>'$.amount', '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)$')))
         THEN 'Invalid amount type'
         WHEN TRY_CAST(j->>'$.amount' AS DOUBLE) <= 0 THEN 'Invalid amount value' END END,
  CASE WHEN json_type(j, '$.timestamp') IS NOT NULL AND json_type(j, '$.timestamp') <> 'NULL'
            AND NOT (json_type(j, '$.timestamp') = 'VARCHAR' AND j->>'$.timestamp' = '')
            AND NOT (json_type(j, '$.timestamp') = 'VARCHAR'
                     AND regexp_matches(j->>'$.timestamp', '^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})?$'))
       THEN 'Invalid timestamp format' END], lambda x: x IS NOT NULL) AS issues
  FROM m)
SELECT *, len(issues) = 0 AS is_valid FROM v
"""

VALIDATION_SUMMARY_SQL = f"""
SELECT count(*) AS total_records, count(*) FILTER (WHERE is_valid) AS valid_records,
       count(*) FILTER (WHERE NOT is_valid) AS invalid_records,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE is_valid) / count(*) ELSE 0.0 END AS valid_percent
FROM ({VALIDATE_ROWS_SQL})
"""
