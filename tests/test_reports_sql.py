"""Reports against SQL statements of the same result, plus tolerance checks
for the approximate statistics."""

from __future__ import annotations

import duckdb
import pytest

from strata.plans import gold, jobs, reports, silver
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(reports.REPORTS_SQL))
def test_report_matches_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    sql = f"WITH {silver.SILVER_CTES}, {gold.GOLD_CTES} {reports.REPORTS_SQL[name]}"
    assert_same_rows(df, duck(folder), sql)


def _exact(con: duckdb.DuckDBPyConnection, sql: str):
    return con.sql(f"WITH {silver.SILVER_CTES} {sql}").fetchall()


def test_distinct_customers_within_tolerance(spark, folder):
    got = {r[0]: r[1] for r in jobs.approx_distinct_customers_by_month(spark, folder).collect()}
    exact = dict(
        _exact(
            duck(folder),
            """SELECT CAST(date_trunc('month', sls_order_dt) AS DATE), count(DISTINCT sls_cust_id)
               FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL
               GROUP BY 1""",
        )
    )
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def test_order_value_quantiles_within_rank_tolerance(spark, folder):
    values = sorted(
        v
        for (v,) in _exact(
            duck(folder),
            """SELECT CAST(sum(sls_sales) AS BIGINT) FROM silver_sales
               WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num
               HAVING sum(sls_sales) IS NOT NULL""",
        )
    )
    n = len(values)
    got = {r["q"]: r["value"] for r in jobs.approx_order_value_quantiles(spark, folder).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, v in got.items():
        positions = [i + 1 for i, x in enumerate(values) if x == v]
        assert positions, (q, v)
        assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1, (q, v)
