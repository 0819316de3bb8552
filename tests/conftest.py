"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="marketlens-tests-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("marketlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame as sorted tuples (order-insensitive compare)."""
    return sorted((tuple(r) for r in df.collect()), key=_sort_key)


def _sort_key(t):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in t)


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel=1e-9):
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"
    for ra, re_ in zip(actual, expected):
        assert len(ra) == len(re_), (ra, re_)
        assert all(same_value(x, y, rel) for x, y in zip(ra, re_)), f"{ra} != {re_}"


def duckdb_rows(root: str, sql: str, tables: list[str]) -> list[tuple]:
    """Run ``sql`` in DuckDB with each table registered as a view over its Parquet file."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return sorted((tuple(r) for r in con.execute(sql).fetchall()), key=_sort_key)
