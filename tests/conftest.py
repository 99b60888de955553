"""Shared fixtures: one local Spark session and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os

import duckdb
import pyarrow.parquet as pq
import pytest

from tessera.session import build_session


TABLES = ["sample_sheet", "gene_models", "coverage_runs", "peaks", "region_signal", "region_table",
          "scored_regions", "attributions"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "tessera-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.register(t, pq.read_table(path))
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_same_rows(actual, expected, digits=9, rel=1e-9):
    """Compare two lists of tuples as multisets, floats to a relative tolerance."""
    assert len(actual) == len(expected), (len(actual), len(expected))
    def key(r):
        return tuple((x is None, "" if x is None else (f"{x:.6e}" if isinstance(x, float) else str(x))) for x in r)
    a = sorted(actual, key=key)
    e = sorted(expected, key=key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, re_)
                elif math.isnan(x) or math.isnan(y):
                    assert math.isnan(x) and math.isnan(y), (ra, re_)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=10 ** -digits), (ra, re_)
            else:
                assert x == y, (ra, re_)


def compare_with_sql(df, sql, data_dir, digits=9, rel=1e-9):
    columns = df.columns
    expected = duck(data_dir).execute(sql).fetchall()
    assert_same_rows(rows_of(df, columns), [tuple(r) for r in expected], digits, rel)
