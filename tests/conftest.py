"""Shared fixtures: one local SparkSession and the folder of test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest

from tradelens.session import build_session

TABLE_NAMES = ("trade_lines", "trade_records", "trade_csv_lines", "trade_csv_arrivals", "avg_partials", "documents",
               "conversations")


@pytest.fixture(scope="session")
def spark():
    session = build_session("tradelens-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.default.parallelism": "8"})
    sc = session.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir", None)
                            or tempfile.mkdtemp(prefix="tradelens-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck_rows(sql: str, tables_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with the tables of ``tables_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return ("nan",) if math.isnan(value) else value
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, repr(type(v)), str(v)) for v in row)


def assert_same_rows(actual: list, expected: list, rel: float = 1e-9) -> None:
    """Multisets of rows are equal; floats within ``rel``, NaN equals NaN."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert va == pytest.approx(ve, rel=rel, abs=1e-9), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
