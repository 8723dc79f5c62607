"""The silver, gold and check builders against their SQL statements of the same result."""

from __future__ import annotations

import pytest

from strata.plans import gold, jobs, silver
from tests.conftest import assert_same_rows, duck

SILVER_CASES = {
    "silver_customers": silver.SILVER_CUSTOMERS_SQL,
    "silver_products": silver.SILVER_PRODUCTS_SQL,
    "silver_sales": silver.SILVER_SALES_SQL,
    "silver_demographics": silver.SILVER_DEMOGRAPHICS_SQL,
    "silver_locations": silver.SILVER_LOCATIONS_SQL,
    "silver_categories": silver.SILVER_CATEGORIES_SQL,
}

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    from tests.conftest import data_dir

    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(SILVER_CASES))
def test_silver_matches_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, duck(folder), SILVER_CASES[name], drop=("dwh_create_date",))


@pytest.mark.parametrize("name", ["dim_customers", "dim_products", "fact_sales"])
def test_gold_matches_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    sql = f"WITH {silver.SILVER_CTES}, {gold.GOLD_CTES} SELECT * FROM {name}"
    assert_same_rows(df, duck(folder), sql)
