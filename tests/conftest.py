"""Shared fixtures: one local Spark session, the test tables folder, and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from signalframe.session import build_session

TABLES = ["readings", "reading_lines", "control_lines", "controls", "measurements", "weights", "events"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", app_name="tests", shuffle_partitions=4,
                            conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="sf-tests-"),
                                  "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root: str) -> str:
    return f"{data_root}/odd"


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, f"{round(v, 4):.4f}")
    return (3, str(v))


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol + 1e-9 * abs(b)
    return a == b


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(got: list[tuple], want: list[tuple], tol: float = 1e-6) -> None:
    """Multiset equality with float tolerance; NaN equals NaN."""
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g = sorted(got, key=lambda r: [_key(v) for v in r])
    w = sorted(want, key=lambda r: [_key(v) for v in r])
    for x, y in zip(g, w):
        assert len(x) == len(y) and all(_same(a, b, tol) for a, b in zip(x, y)), f"{x} != {y}"


def assert_matches_sql(df: DataFrame, tables_dir: str, sql: str, tol: float = 1e-6) -> None:
    want = [tuple(r) for r in duck(tables_dir).execute(sql).fetchall()]
    got = rows_of(df)
    got = [tuple(_plain(v) for v in r) for r in got]
    want = [tuple(_plain(v) for v in r) for r in want]
    assert_same_rows(got, want, tol)


def _plain(v):
    import datetime as dt
    import decimal
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v
