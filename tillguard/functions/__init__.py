"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tillguard.functions.values import (
    EMAIL_PATTERN,
    EVENT_TIME_PATTERN,
    alert_level,
    as_time,
    is_valid_email,
    parse_event_time,
    to_cents,
)

__all__ = [
    "EMAIL_PATTERN",
    "EVENT_TIME_PATTERN",
    "alert_level",
    "as_time",
    "is_valid_email",
    "parse_event_time",
    "to_cents",
]
