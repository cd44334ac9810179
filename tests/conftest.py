from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import pytest
from pyspark.sql import SparkSession

from searchcredit.session import build_session

TABLES = ("hit_log", "raw_files", "engine_registry", "event_codes")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required environment variable)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "searchcredit-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.adaptive.enabled": "true",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def duck(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


def normalize(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("num", format(value.normalize(), "f"))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("float", value)
    if isinstance(value, int):
        return ("num", str(value))
    if isinstance(value, (dt.date, dt.datetime)):
        return ("date", value.isoformat())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def _coarse(value):
    """Sort form of a normalized value: floats cut to 3 decimals so near-equal floats sort alike."""
    if isinstance(value, tuple) and value and value[0] == "float":
        return ("float", round(value[1], 3))
    if isinstance(value, tuple):
        return tuple(_coarse(v) for v in value)
    return value


def _sort_key(row) -> str:
    return repr(_coarse(row))


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=_sort_key)


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duck(tables_dir)
    return sorted((tuple(normalize(v) for v in r) for r in con.execute(sql).fetchall()), key=_sort_key)


def _same(a, e) -> bool:
    """Equal, with floats equal to a relative 1e-9 (sums of doubles depend on summation order)."""
    if isinstance(a, tuple) and isinstance(e, tuple) and a[:1] == e[:1] == ("float",):
        return math.isclose(a[1], e[1], rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(e, tuple) and len(a) == len(e):
        return all(_same(x, y) for x, y in zip(a, e))
    return a == e


def assert_same(actual: list[tuple], expected: list[tuple]):
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert _same(a, e), (a, e)
