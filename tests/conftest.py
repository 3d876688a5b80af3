"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

RAW_TABLES = [
    "incidents", "activity", "grid_cells", "measured_points",
    "vector_points", "workload_lines", "answered_queries",
]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="georange-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("georange-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="georange-case-")


def normalise(value, places: int = 6):
    """Comparable form of a value: rounded floats, NaN marked, lists as tuples."""
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, places)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, places) for v in value)
    return value


def sort_key(row):
    return tuple("\x00" if v is None else "v" + str(v) for v in row)


def rows_of(df, places: int = 6):
    return sorted((tuple(normalise(v, places) for v in r) for r in df.collect()), key=sort_key)


def duckdb_rows(folder: str, sql: str, places: int = 6):
    import duckdb

    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(normalise(v, places) for v in r) for r in cur.fetchall()), key=sort_key)


def assert_rows_close(actual_df, expected_df, key: str, rel: float = 1e-9):
    """Rows equal by ``key``; doubles within a relative tolerance."""
    a = {r[key]: r for r in actual_df.collect()}
    e = {r[key]: r for r in expected_df.collect()}
    assert a.keys() == e.keys()
    for k in a:
        for x, y in zip(a[k], e[k]):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-12) or (math.isnan(x) and math.isnan(y)), (k, x, y)
            else:
                assert x == y, (k, x, y)


def _close(x, y, rel=1e-9) -> bool:
    if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
        x, y = float(x), float(y)
        return (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    return x == y


def assert_same_rows(actual, expected, rel: float = 1e-9):
    """Multisets of rows equal up to a relative tolerance on doubles."""
    def key(r):
        return sort_key(tuple(normalise(v, 5) for v in r))

    a, e = sorted(actual, key=key), sorted(expected, key=key)
    assert len(a) == len(e), (len(a), len(e))
    for ra, re_ in zip(a, e):
        assert _close(tuple(ra), tuple(re_), rel), (ra, re_)


def duckdb_raw(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()
