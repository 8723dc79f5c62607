"""Physical plans: the shapes the jobs are designed to have."""

from __future__ import annotations

import contextlib
import io

import pytest

from strata.plans import jobs


def formatted(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder():
    from tests.conftest import data_dir

    return data_dir("sf0.01")


LAZY_JOBS = [
    "silver_customers", "silver_products", "silver_sales", "silver_demographics",
    "silver_locations", "silver_categories", "dim_products", "fact_sales",
    "dq_scorecard", "dq_relationships", "customer_crm_erp_match", "customer_sales_summary",
    "product_sales_summary", "sales_by_category_month", "sales_by_country_year",
    "top_products_by_category", "point_in_time_fact_sales", "order_shipping_lead_times",
    "late_shipments", "product_cost_changes", "repeated_sales_lines", "cohort_retention",
    "approx_distinct_customers_by_month", "approx_order_value_quantiles",
    "approx_top_products", "feed_ingest_quarantine",
]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_evaluation(spark, folder, name):
    text = formatted(getattr(jobs, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in text, name


def test_silver_sales_is_map_only(spark, folder):
    text = formatted(jobs.silver_sales(spark, folder))
    assert "Exchange" not in text and "Sort" not in text
    assert "[codegen id : 1]" in text


def test_latest_customer_uses_group_limit(spark, folder):
    assert "WindowGroupLimit" in formatted(jobs.silver_customers(spark, folder))


def test_fact_broadcasts_checked_dimensions(spark, folder):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = formatted(jobs.fact_sales(spark, folder))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("BroadcastHashJoin LeftOuter") >= 2
    assert "SortMergeJoin" not in text


def test_filters_pushed_and_columns_pruned(spark, folder):
    text = formatted(jobs.customer_sales_summary(spark, folder))
    assert "PushedFilters: [IsNotNull(sls_cust_id)]" in text
    text = formatted(jobs.approx_top_products(spark, folder))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all("sls_ship_dt" not in line for line in read)


def test_customer_keys_avoid_global_row_window(spark, folder):
    text = formatted(jobs.dim_customers(spark, folder))
    assert "row_number() windowspecdefinition(customer_id" not in text
