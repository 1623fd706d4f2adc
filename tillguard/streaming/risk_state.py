"""Streaming risk score with each user's history kept as state, hour by hour.

Events are scored as soon as they arrive, against the user's earlier events
in (event time, id) order. State holds a short history in one entry. From
``TOGETHER`` events on, it has one entry per hour, so that a batch reads only
the hours of its own events and of the last hundred before them. Hourly totals
are in a small table beside it. A late event is put in its
place, and the events whose score it can change are scored again: the next
hundred, and the rest of its day. The output is a changelog in which the last
row per transaction is its final score.

State holds only what a score reads, and the processor returns only whole numbers.
Spark turns them into scores, levels and reasons, as it does for stored events.

A transaction counts by its first delivery. If that is read after a later one,
the event is replaced, or moves to the user and hour that the first one names.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from decimal import Decimal
from itertools import accumulate
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tillguard.config import RiskConfig
from tillguard.functions import to_cents
from tillguard.operators.risk import device_key, explained, pattern_points

#: What the score needs to know of an event.
EVENT = {
    "ts": "bigint", "transaction_id": "string", "cents": "bigint", "latitude": "double", "longitude": "double",
    "device": "string", "pattern": "int",
}
#: An event of a user in an hour; without ``ts``, the transaction is no longer there.
PLACED_EVENT = "user_id string, hour bigint, " + ", ".join(f"{name} {kind}" for name, kind in EVENT.items())
#: The points of each factor, in factor order.
POINTS = ("amount_points", "velocity_points", "geographic_points", "device_points", "pattern_points")
#: What the processor returns of an event; the last two tell of the user's earlier events of the day.
OUTPUT = {
    "transaction_id": "string", "user_id": "string", "cents": "bigint", "ts": "bigint", **dict.fromkeys(POINTS, "int"),
    "count_today": "bigint", "cents_today": "bigint",
}
_SCORED = Row(*OUTPUT)
_event_values = itemgetter(*EVENT)
_HOUR_US = 3_600_000_000
#: The most events of a user that are kept in one entry, under a key that is no hour.
TOGETHER = 500
_ALL_HOURS = -(1 << 63)


def _amount(a: int, n: int, s: int, q: int, first: bool) -> int:
    # ``n`` earlier amounts have the sum ``s`` and the sum of squares ``q``.
    if first:
        return 80 if a > 500_000 else 50 if a > 200_000 else 10
    v, d = n * q - s * s, n * a - s
    if v == 0:
        return 90 if n * a > 2 * s else 60 if 2 * n * a > 3 * s else 20
    for k, pts in ((9, 95), (4, 80), (1, 50)):
        if d > 0 and d * d > k * v:
            return pts
    return 20


def _velocity(a: int, d: int | None) -> int:
    # 60 * dollars > k * seconds, in cents and microseconds: 600000 a > k d.
    if d is None or d >= 300_000_000:
        return 10
    if d < 60_000_000:
        return 95 if 300 * a > d else 80 if 600 * a > d else 60
    return 70 if 600 * a > d else 30


def _geo(lat, lon, plat, plon, d: int | None, first: bool) -> int:
    if first:
        return 20
    if _null(lat) or _null(lon):
        return 50
    if _null(plat) or _null(plon) or d is None or d <= 0:
        return 30
    speed = math.sqrt((lat - plat) ** 2 + (lon - plon) ** 2) / (d / 1_000_000.0)
    return 90 if speed > 0.01 else 60 if speed > 0.005 else 20


def _device(dev, prev, recent: list, first: bool) -> int:
    if first:
        return 20
    if dev == prev:
        return 10
    return 40 if len({e[5] for e in recent}) * 2 > len(recent) else 70


def _null(x) -> bool:
    return x is None or (isinstance(x, float) and math.isnan(x))


class RiskHistory(StatefulProcessor):
    """Scores the events of one user; see the module for what it keeps."""

    def __init__(self, cfg: RiskConfig = RiskConfig()):
        self.amounts, self.devices = cfg.amount_history, cfg.device_history
        self.depth = max(self.amounts, self.devices, 1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.hours = handle.getMapState("hours", "hour bigint", ", ".join(f"{n} array<{k}>" for n, k in EVENT.items()))
        self.totals = handle.getValueState("totals", "hour array<bigint>, n array<bigint>, cents array<bigint>")

    def close(self) -> None:
        pass

    def _open(self) -> None:
        """Read the hourly totals, and the events if they are in one entry."""
        stored = self.totals.get() if self.totals.exists() else ([], [], [])
        self.known = {hour: (n, cents) for hour, n, cents in zip(*stored)}
        self.read = {}
        self.together = not self.known
        if self.known and sum(stored[1]) <= TOGETHER and self.hours.containsKey((_ALL_HOURS,)):
            self.together = True
            for event in zip(*self.hours.getValue((_ALL_HOURS,))):
                self.read.setdefault(event[0] // _HOUR_US, []).append(event)

    def _save(self, changed: Iterable[int], new: bool) -> list[int]:
        """Store the changed hours and all totals; returns the user's hours in order."""
        hours = sorted(self.known)
        entries = {hour: self.read[hour] for hour in changed if hour in self.known}
        gone = [hour for hour in changed if hour not in self.known]
        if self.together:
            entries, gone = {hour: self.read[hour] for hour in hours}, [] if new else [_ALL_HOURS]
            if 0 < sum(map(len, entries.values())) <= TOGETHER:
                entries, gone = {_ALL_HOURS: [event for hour in hours for event in self.read[hour]]}, []
        for key, events in entries.items():
            self.hours.updateValue((key,), tuple(map(list, zip(*events))))
        for key in gone:
            self.hours.removeKey((key,))
        self.totals.update((hours, *map(list, zip(*[self.known[h] for h in hours]))) if hours else ([], [], []))
        return hours

    def _load(self, hour: int) -> list[tuple]:
        """The events of an hour in order, each as the values of ``EVENT``."""
        if hour not in self.read:
            self.read[hour] = list(zip(*self.hours.getValue((hour,)))) if hour in self.known else []
        return self.read[hour]

    def _apply(self, hour: int, changes: dict) -> tuple | None:
        """Put changed events into their hour; returns the first place in its order that changed."""
        events = {e[1]: e for e in self._load(hour)}
        changed = []
        for name, new in changes.items():
            old = events.pop(name, None)
            if new is not None:
                events[name] = new
            if old != new:
                changed += [e[:2] for e in (old, new) if e is not None]
        if not changed:
            return None
        self.read[hour] = kept = sorted(events.values(), key=lambda e: e[:2])
        if kept:
            self.known[hour] = (len(kept), sum(e[2] for e in kept))
        else:
            self.known.pop(hour, None)
        return min(changed)

    def _before(self, hours: list[int], at: int) -> list[tuple]:
        """The last events before an hour, as many as a score looks back."""
        events = []
        while at > 0 and len(events) < self.depth:
            at -= 1
            events = self._load(hours[at]) + events
        return events[-self.depth :]

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        self._open()
        new = not self.known
        changes = {}
        for row in sorted(rows, key=lambda row: row["batch"]):
            ts, name, cents, lat, lon, device, pattern = _event_values(row)
            event = (ts, name, cents, None if _null(lat) else lat, None if _null(lon) else lon, device, pattern)
            changes.setdefault(row["hour"], {})[name] = event if ts is not None else None
        first = {hour: place for hour in changes if (place := self._apply(hour, changes[hour])) is not None}
        if not first:
            return
        yield from self._scores(key[0], self._save(first, new), first)

    def _scores(self, user: str, hours: list[int], first: dict[int, tuple]) -> Iterator[Row]:
        """Scores of the changed events, from the ``first`` of each hour on, and of those that a change can reach."""
        day, since = None, self.depth  # of the last change: its day, and the events after it
        # Events in a row up to the hour of number ``end``, and the running sums of their amounts.
        line, sums, squares, end = [], [0], [0], None
        for hour in sorted({*first, *hours[bisect_left(hours, min(first)) :]}):
            touched = hour // 24 == day or since < self.depth
            size = self.known.get(hour, (0, 0))[0]
            if size and (touched or hour in first):
                at, events = bisect_left(hours, hour), self._load(hour)
                added = events
                if at != end:
                    added = self._before(hours, at) + events
                    line, sums, squares = [], [0], [0]
                line += added
                sums += accumulate((e[2] for e in added), initial=sums.pop())
                squares += accumulate((e[2] * e[2] for e in added), initial=squares.pop())
                end = at + 1
                begin = 0 if touched else bisect_left([e[:2] for e in events], first[hour])
                today = [self.known[h] for h in hours[bisect_left(hours, hour // 24 * 24) : at]]
                count = sum(n for n, _ in today) + begin
                spent = sum(cents for _, cents in today) + sum(e[2] for e in events[:begin])
                for j in range(len(line) - size + begin, len(line)):
                    t, name, cents, lat, lon, device, pattern = line[j]
                    prev = line[j - 1] if j else None
                    gap = None if prev is None else t - prev[0]
                    i = max(0, j - self.amounts)
                    yield _SCORED(
                        name, user, cents, t,
                        _amount(cents, j - i, sums[j] - sums[i], squares[j] - squares[i], prev is None),
                        _velocity(cents, gap),
                        _geo(lat, lon, *(prev[3:5] if prev else (None, None)), gap, prev is None),
                        _device(device, prev and prev[5], line[max(0, j - self.devices) : j], prev is None),
                        pattern, count, spent)
                    count, spent = count + 1, spent + cents
            day, since = (hour // 24, 0) if hour in first else (day, since + size)


def placed_deliveries(parsed: DataFrame) -> DataFrame:
    """Per transaction id its ``first`` delivery and the ``places`` (user and hour) that its deliveries name.

    Takes parsed broker records and keeps those the scorer sees: amount in cents
    above zero, id, user and event time present. On a stream, use update mode.
    """
    amount = to_cents(F.col("amount"))
    values = {
        "ts": F.unix_micros("event_time"), "cents": (amount * 100).cast("bigint"), "latitude": F.col("latitude"),
        "longitude": F.col("longitude"), "device": device_key(F.col("device_type"), F.col("browser")),
        "pattern": pattern_points(F.col("payment_method"), F.col("product_category"), amount)}
    place = F.struct("user_id", F.floor(F.unix_micros("event_time") / F.lit(_HOUR_US)).cast("bigint").alias("hour"))
    return parsed.where(
        (F.col("transaction_id") != "") & F.col("user_id").isNotNull() & F.col("event_time").isNotNull() & (amount > 0)
    ).groupBy("transaction_id").agg(
        F.min_by(F.struct(place.alias("place"), *[value.alias(name) for name, value in values.items()]),
                 F.struct("kafka_timestamp", "partition", "offset")).alias("first"),
        F.collect_set(place).alias("places"))


def placed_events(deliveries: DataFrame) -> DataFrame:
    """One row per place of a transaction, which holds the event only where its first delivery put it."""
    rows = deliveries.select("transaction_id", "first", F.explode("places").alias("place"))
    here = F.col("first.place") == F.col("place")
    return rows.select("place.user_id", "place.hour", *[
        F.col(name) if name == "transaction_id" else F.when(here, F.col(f"first.{name}")).cast(kind).alias(name)
        for name, kind in EVENT.items()])


def score_stream(events: DataFrame, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """Changelog of risk scores, one row per (re)scored transaction, from a stream of placed events with their ``batch``."""
    schema = ", ".join(f"{name} {kind}" for name, kind in OUTPUT.items())
    points = events.groupBy("user_id").transformWithState(RiskHistory(cfg), schema, "append", "none")

    def money(cents: str, kind: str) -> Column:
        return (F.col(cents) * F.lit(Decimal("0.01"))).cast(kind)

    return points.select(
        "transaction_id", "user_id", money("cents", "decimal(10,2)").alias("amount"),
        F.timestamp_micros("ts").alias("transaction_timestamp"), *explained([F.col(name) for name in POINTS], cfg),
        F.col("count_today").alias("user_transaction_count_today"),
        money("cents_today", "decimal(15,2)").alias("user_total_spent_today"))
