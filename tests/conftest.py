"""Shared fixtures: a local Spark session, table folders and a row comparer.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
    "feed_lines",
)


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("strata-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-tests-"))
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return data_dir("sf0.01")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``folder`` as a view."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str, drop=()):
    rel = con.sql(sql)
    cols = [c for c in rel.columns if c not in drop]
    keep = [i for i, c in enumerate(rel.columns) if c in cols]
    return cols, [tuple(_norm(r[i]) for i in keep) for r in rel.fetchall()]


def assert_same_rows(df, con, sql: str, drop=()):
    """The Spark result and the SQL result hold the same rows (as multisets)."""
    cols, expected = duck_rows(con, sql, drop)
    got_cols = [c for c in df.columns if c not in drop]
    assert got_cols == cols, (got_cols, cols)
    got = rows_of(df, drop)
    assert len(got) == len(expected), (len(got), len(expected))
    diff_a = Counter(got) - Counter(expected)
    diff_b = Counter(expected) - Counter(got)
    assert not diff_a and not diff_b, (list(diff_a.items())[:5], list(diff_b.items())[:5])
