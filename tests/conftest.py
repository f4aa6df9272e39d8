"""Shared fixtures: a local Spark session, the test tables, and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile
import time
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import SparkSession

# Collected timestamps are rendered in the Python process's zone; pin it to UTC.
os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["wire_results", "sos_lines", "states", "counties", "boundaries", "holdovers", "cities", "schools",
          "precincts", "questions"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="nightdesk-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("nightdesk-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("v", v)


def normalized(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> list:
    """Collected rows; timestamps are rendered in UTC by the session, so attach the zone."""
    out = []
    for r in df.collect():
        out.append(tuple(v.replace(tzinfo=timezone.utc) if isinstance(v, datetime) and v.tzinfo is None
                         else v for v in r))
    return out


def assert_same(df, con, sql: str):
    """Compare a Spark result with a DuckDB statement as multisets of rows (column order as selected)."""
    expected = con.execute(sql).fetchall()
    got = spark_rows(df)
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} vs sql {len(expected)}"
    a, b = normalized(got), normalized(expected)
    for x, y in zip(a, b):
        assert x == y, f"first difference:\n spark {x}\n sql   {y}"
