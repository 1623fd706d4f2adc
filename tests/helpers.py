"""Builders of small invented inputs in the lake and topic layouts."""

import datetime as dt
import json

from tillguard.sources.topic import WIRE_SCHEMA

EVENT_SCHEMA = (
    "transaction_id string, user_id string, user_email string, user_name string, product_id string, "
    "product_name string, product_category string, amount double, currency string, payment_method string, "
    "status string, timestamp string, location struct<country:string,state:string,city:string,"
    "zip_code:string,latitude:double,longitude:double>, behavior_pattern string, session_id string, "
    "device_type string, browser string, ip_address string, kafka_key string, kafka_timestamp timestamp, "
    "processing_timestamp timestamp, year int, month int, day int, hour int"
)
T0 = dt.datetime(2026, 3, 10, 12, 0, 0)


def iso(seconds: float, base: dt.datetime = T0) -> str:
    return (base + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"


def event(i, seconds=0.0, user="u1", amount=100.0, lat=40.0, lon=-74.0, device="desktop", browser="chrome",
          method="credit_card", category="Books", tid=None, ts_text=None, arrival=None, **extra):
    """One invented lake event; ``seconds`` are after a fixed base time."""
    arrived = T0 + dt.timedelta(seconds=seconds + 1 if arrival is None else arrival)
    row = {
        "transaction_id": tid if tid is not None else f"t{i:04d}", "user_id": user,
        "user_email": f"{user}@example.com", "user_name": "Test User", "product_id": f"p{i % 3}",
        "product_name": f"Product {i % 3}", "product_category": category,
        "amount": None if amount is None else float(amount),
        "currency": "USD", "payment_method": method, "status": "completed",
        "timestamp": ts_text if ts_text is not None else iso(seconds),
        "location": None if lat is None and lon is None else
        {"country": "US", "state": "NY", "city": "NYC", "zip_code": "10001",
         "latitude": None if lat is None else float(lat), "longitude": None if lon is None else float(lon)},
        "behavior_pattern": "normal", "session_id": "s1", "device_type": device, "browser": browser,
        "ip_address": "10.0.0.1", "kafka_key": None, "kafka_timestamp": arrived,
        "processing_timestamp": arrived, "year": arrived.year, "month": arrived.month,
        "day": arrived.day, "hour": arrived.hour,
    }
    row.update(extra)
    return row


def events_df(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


TOPIC_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def message(offset, payload, key=None, when=T0):
    """One invented broker record; ``payload`` is a dict (JSON-encoded) or raw text."""
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return (None if key is None else key.encode(), text.encode(), "sales_stream", 0, offset, when, 0)


def wire_payload(ev):
    return {f.name: ev[f.name] for f in WIRE_SCHEMA.fields}
