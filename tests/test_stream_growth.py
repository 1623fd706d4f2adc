"""What keeps long streams affordable: few files, messages parsed once, few state entries."""

import glob

from pyspark.sql import functions as F

from tests.helpers import TOPIC_SCHEMA, event, message, wire_payload
from tillguard.sources.topic import parse_transactions, wire_events
from tillguard.streaming import risk_state
from tillguard.streaming.jobs import scorable
from tillguard.streaming.sources import changelog_writer


def test_an_hour_of_a_log_is_one_file(spark, tmp_path):
    rows = spark.range(0, 400, 1, 8).select("id", F.timestamp_micros(F.col("id") % 5 * 3_600_000_000).alias("at"))
    path = str(tmp_path / "log")
    written = changelog_writer(spark, path, hour_of="at")(rows, 0)
    assert len(glob.glob(f"{path}/batch=0/hour=*/*.parquet")) == 5
    stored = spark.read.parquet(path)
    assert stored.select("id", "at").exceptAll(rows).isEmpty() and stored.count() == 400
    assert written.select("id", "at", "hour").exceptAll(stored.select("id", "at", "hour")).isEmpty() and written.count() == 400


def test_what_was_written_is_read_from_few_files(spark, tmp_path):
    rows = spark.range(0, 400, 1, 2).select("id", F.timestamp_micros(F.col("id") * 3_600_000_000).alias("at"))
    written = changelog_writer(spark, str(tmp_path / "log"), hour_of="at")(rows, 0)
    assert len(written.inputFiles()) <= 2 and written.count() == 400


def test_a_history_holds_only_what_a_score_reads(spark):
    rows = spark.createDataFrame([message(1, wire_payload(event(1)), key="t1")], TOPIC_SCHEMA)
    first = risk_state.placed_deliveries(parse_transactions(rows)).schema["first"].dataType
    assert set(first.names) == {"place", "ts", "cents", "latitude", "longitude", "device", "pattern"}


def test_filters_do_not_parse_a_message_again(spark):
    rows = spark.createDataFrame([message(1, wire_payload(event(1)), key="t1")], TOPIC_SCHEMA)
    plan = scorable(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json") + plan.count("parseJson") == 1


def test_all_fields_are_read_in_one_pass(spark):
    # Made-up messages: a good one, one with every field of another JSON type, one that is no object.
    good = wire_payload(event(1))
    wrong = {name: True if name == "amount" else 7 for name in good} | {"location": {"country": 1, "latitude": "2", "longitude": 3}}
    rows = spark.createDataFrame([message(i, m) for i, m in enumerate([good, wrong, "[1]"])], TOPIC_SCHEMA)
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for setting in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", setting)
            fields = wire_events(rows).orderBy("offset").select(*good)
            first, second, third = (r.asDict(recursive=True) for r in fields.collect())
            assert first == good
            assert {k: v for k, v in second.items() if v is not None} == {
                "location": dict.fromkeys(good["location"]) | {"longitude": 3.0}}
            assert set(third.values()) == {None}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
    # One look at the message for all fields, and one at the number in it.
    plan = fields.select("user_id", "status", "amount")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("variant_get(") == 2


class _Entries(dict):
    """State of one user in memory."""

    def containsKey(self, key):
        return key in self

    getValue, updateValue, removeKey = dict.__getitem__, dict.__setitem__, dict.__delitem__


class _Total:
    value = None

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


class _Handle:
    def __init__(self):
        self.entries, self.total = _Entries(), _Total()

    def getMapState(self, *_):
        return self.entries

    def getValueState(self, *_):
        return self.total


def _placed(i, seconds, cents):
    return {"user_id": "u1", "hour": seconds // 3600, "ts": seconds * 1_000_000, "transaction_id": f"t{i:04d}", "cents": cents,
            "latitude": 1.0, "longitude": 2.0, "device": "a" if i % 3 else "b", "pattern": 10, "batch": 0}


def _scores(batches):
    handle, scorer, last, sizes = _Handle(), risk_state.RiskHistory(), {}, []
    scorer.init(handle)
    for rows in batches:
        last |= {row["transaction_id"]: tuple(row) for row in scorer.handleInputRows(("u1",), iter(rows), None)}
        sizes.append(len(handle.entries))
    return last, sizes


def test_a_short_history_is_one_state_entry(monkeypatch):
    # Invented payments every half hour; every third arrives with the second batch, some only with the last.
    rows = [_placed(i, 1800 * i, 1000 + i * 37 % 900) for i in range(700)]
    batches = [[r for i, r in enumerate(rows[:400]) if i % 3], rows[:400:3], rows[400:]]
    scores, sizes = _scores(batches)
    assert sizes == [1, 1, 350] and len(scores) == 700
    monkeypatch.setattr(risk_state, "TOGETHER", 0)
    by_hour, sizes = _scores(batches)
    assert by_hour == scores and sizes[0] > 100


def test_scores_do_not_depend_on_how_events_arrive():
    # Invented payments with gaps of hours and days, some without a place, in one batch, one by one and backwards.
    rows = [_placed(i, 700 * i + i // 40 * 90_000, 1000 + i * i % 9000) for i in range(260)]
    for i, row in enumerate(rows):
        row["latitude"] = None if i % 7 == 0 else float("nan") if i % 7 == 1 else float(i % 5)
    at_once, _ = _scores([rows])
    assert _scores([[row] for row in rows])[0] == at_once
    assert _scores([[row] for row in rows[::-1]])[0] == at_once
