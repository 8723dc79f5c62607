"""Column profiles and customer versions against SQL and hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import jobs, profile, silver
from tests.conftest import assert_same_rows, data_dir, duck, rows_of


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_customer_versions_match_sql(spark, name):
    df = jobs.customer_version_history(spark, data_dir(name))
    assert_same_rows(df, duck(data_dir(name)), silver.CUSTOMER_VERSIONS_SQL)


def test_current_version_is_the_silver_row(spark, small_dir):
    values = ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    versions = jobs.customer_version_history(spark, small_dir).where("is_current").select(*values)
    assert sorted(rows_of(versions), key=repr) == sorted(
        rows_of(jobs.silver_customers(spark, small_dir).select(*values)), key=repr
    )


def test_profile_of_odd_values(spark):
    rows = [(None, "", None), (5, "  ", dt.date(2024, 1, 2)), (10, " b", None), (5, "b", None), (-3, "é", None)]
    table = spark.createDataFrame(rows, "n int, t string, d date")
    got = rows_of(profile.feed_profile({"full": table, "none": table.limit(0)}))
    assert got == [
        ("full", "n", 5, 1, 0, 0, 3, "-3", "10"),
        ("full", "t", 5, 0, 2, 1, 5, "", "é"),
        ("full", "d", 5, 4, 0, 0, 1, "2024-01-02", "2024-01-02"),
        ("none", "n", 0, 0, 0, 0, 0, None, None),
        ("none", "t", 0, 0, 0, 0, 0, None, None),
        ("none", "d", 0, 0, 0, 0, 0, None, None),
    ]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_profile_matches_exact_counts(spark, name):
    con = duck(data_dir(name))
    for r in jobs.raw_feed_profile(spark, data_dir(name)).collect():
        c = f'"{r.column_name}"'
        [want] = con.sql(
            f"""SELECT count(*), count(*) - count({c}), count(DISTINCT {c}),
                       CAST(min({c}) AS VARCHAR), CAST(max({c}) AS VARCHAR) FROM {r.table_name}"""
        ).fetchall()
        assert (r.rows, r.nulls, r.min_value, r.max_value) == (want[0], want[1], want[3], want[4])
        assert abs(r.distinct_values - want[2]) <= 0.05 * want[2], r
