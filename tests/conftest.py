import datetime as dt
import decimal
import math
import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[*]")
        .appName("tillguard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tillguard-test-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


TABLES = ["payment_events", "topic_messages", "fraud_alerts", "result_files", "lake_files", "health_checks"]


@pytest.fixture(scope="session")
def duck(sf001):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def norm(v, dtype=None):
    """A comparable form of a value, guided by the Spark type where nesting is involved."""
    from pyspark.sql import types as T

    if v is None:
        return None
    if isinstance(dtype, T.StructType):
        if isinstance(v, dict):
            return tuple(norm(v.get(f.name), f.dataType) for f in dtype.fields)
        return tuple(norm(x, f.dataType) for x, f in zip(v, dtype.fields))
    if isinstance(dtype, T.MapType):
        return tuple(sorted((k, norm(x, dtype.valueType)) for k, x in v.items()))
    if isinstance(dtype, T.ArrayType):
        return tuple(norm(x, dtype.elementType) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _sort_key(row):
    return tuple(repr(round(x, 6)) if isinstance(x, float) else repr(x) for x in row)


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, con, sql):
    """The Spark result equals the DuckDB statement's rows as a multiset."""
    types = [f.dataType for f in df.schema.fields]
    got = sorted((tuple(norm(x, t) for x, t in zip(r, types)) for r in df.collect()), key=_sort_key)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want = sorted((tuple(norm(x, t) for x, t in zip(r, types)) for r in res.fetchall()), key=_sort_key)
    assert df.columns == cols
    assert len(got) == len(want)
    bad = [(a, b) for a, b in zip(got, want) if not _same(a, b)]
    assert not bad, bad[:3]
