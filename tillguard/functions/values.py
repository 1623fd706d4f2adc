"""Typed values from dirty input: money, event time, email validity, levels."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event time text: date, 'T' or space, time, optional fraction of
# 1-6 digits, optional 'Z' or +/-hh:mm offset (no zone means UTC).
EVENT_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
)
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"

# E-mail validity pattern of the warehouse load.
EMAIL_PATTERN = r"^[A-Za-z0-9+_.-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"

# Alert level cut-offs on the score: CRITICAL, HIGH, MEDIUM, otherwise LOW.
LEVEL_CUTOFFS = (("CRITICAL", 0.8), ("HIGH", 0.6), ("MEDIUM", 0.4))


def to_cents(amount: Column, precision: int = 10) -> Column:
    """Money as DECIMAL(precision, 2), rounded half-up; NaN, infinities and
    values out of range become null."""
    return amount.try_cast(f"decimal({precision},2)")


def parse_event_time(text: Column) -> Column:
    """UTC timestamp of an ISO-8601 event time; any other text is null.

    Text without a zone is read as UTC whatever the session time zone.
    """
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(zoned))


def is_valid_email(email: Column) -> Column:
    """True when the whole text matches the e-mail pattern; null for null."""
    return email.rlike(EMAIL_PATTERN) & (F.regexp_extract(email, EMAIL_PATTERN, 0) == email)


def alert_level(score: Column, with_low: bool = True) -> Column:
    """Level of a score in [0, 1]."""
    expr = None
    for name, cut in LEVEL_CUTOFFS:
        expr = F.when(score >= cut, F.lit(name)) if expr is None else expr.when(score >= cut, F.lit(name))
    return expr.otherwise(F.lit("LOW")) if with_low else expr


def as_time(value) -> Column:
    """A timestamp column from a Column, epoch microseconds, text or datetime."""
    if isinstance(value, Column):
        return value
    if isinstance(value, bool):
        raise TypeError("as_of must be a time")
    if isinstance(value, int):
        return F.timestamp_micros(F.lit(value))
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
        micros = (value - epoch) // _dt.timedelta(microseconds=1)
        return F.timestamp_micros(F.lit(micros))
    return parse_event_time(F.lit(str(value)))
