"""Small warehouses with hand-written results: repeated, undated and unmatched rows.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import gold, silver
from strata.sources.schemas import BRONZE

D = dt.date


def customer(cst_id, key, created, name="Ann"):
    return (cst_id, key, name, "Lee", "S", "F", created)


def product(prd_id, key, start):
    return (prd_id, key, "Pot", 5, "M", start, None)


def sale(order, code, cst_id):
    return (order, code, cst_id, 20240101, 20240105, 20240110, 10, 1, 10)


CUSTOMERS = [
    customer(1, "CU1", D(2020, 1, 1), "Old"),
    customer(1, "CU1", D(2021, 1, 1), "New"),
    customer(None, "CU9", D(2022, 1, 1)),
    customer(2, "CU2", D(2021, 1, 1), "Dated"),
    customer(2, "CU2", None, "Undated"),
    customer(3, "CU3", D(2020, 1, 1)),
]
PRODUCTS = [
    product(10, "C1-S1-H-1", D(2019, 1, 1)),
    product(11, "C1-S1-H-1", D(2020, 3, 1)),
    product(20, "C1-S1-T-1", D(2020, 1, 1)),
    product(21, "C1-S1-T-1", D(2020, 1, 1)),
    product(30, "C1-S1-U-1", D(2020, 1, 1)),
    product(31, "C1-S1-U-1", None),
    product(40, "C1-S1-P-1", D(2020, 1, 1)),
    product(41, "C2-S1-P-1", D(2020, 1, 1)),
]
SALES = [sale("SO1", "P-1", 1), sale("SO2", "H-1", 3), sale("SO3", "X-1", 99)]
LOCATIONS = [("CU-3", "US"), ("CU-3", "DE")]


@pytest.fixture(scope="module")
def tables(spark):
    rows = {
        "crm_cust_info": CUSTOMERS,
        "crm_prd_info": PRODUCTS,
        "crm_sales_details": SALES,
        "erp_cust_az12": [("NASCU1", D(1980, 2, 3), "F")],
        "erp_loc_a101": LOCATIONS,
        "erp_px_cat_g1v2": [("C1_S1", "Garden", "Pots", "Yes")],
    }
    bronze = {t: spark.createDataFrame(r, BRONZE[t]) for t, r in rows.items()}
    s = silver.build_silver(bronze, dt.datetime(2024, 6, 1))
    customers = gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    products = gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])
    fact = gold.fact_sales(s["crm_sales_details"], products, customers)
    return s | {"customers": customers.collect(), "products": products.collect(), "fact": fact.collect()}


def test_newest_or_undated_customer_stays(tables):
    names = {r.cst_id: r.cst_firstname for r in tables["crm_cust_info"].collect()}
    assert names == {1: "New", 2: "Undated", 3: "Ann"}


def test_code_in_two_categories_gives_two_products_and_fact_rows(tables):
    assert sorted(r.category_id for r in tables["products"] if r.product_key == "P-1") == ["C1_S1", "C2_S1"]
    assert len([r for r in tables["fact"] if r.order_number == "SO1"]) == 2


def test_repeated_erp_id_gives_two_customers_and_fact_rows(tables):
    keys = {r.customer_key for r in tables["customers"] if r.customer_id == 3}
    assert len(keys) == 2
    assert sorted(keys) == sorted(r.customer_key for r in tables["fact"] if r.order_number == "SO2")


def test_customer_without_erp_rows(tables):
    (row,) = (r for r in tables["customers"] if r.customer_id == 2)
    assert (row.birthdate, row.country) == (None, None)


def test_orphan_sale_is_kept(tables):
    (row,) = (r for r in tables["fact"] if r.order_number == "SO3")
    assert (row.product_key, row.customer_key, row.sls_cust_id) == (None, None, 99)


def test_a_million_customers_do_not_shuffle_the_sales(spark):
    raw = spark.createDataFrame([sale("SO1", "P-1", 7), sale("SO2", "P-1", -1)], BRONZE["crm_sales_details"])
    products = spark.createDataFrame([("P-1",)], "product_key string")
    customers = spark.range(1_200_000).selectExpr("id AS customer_id", "id + 1 AS customer_key")
    fact = gold.fact_sales(raw.select(*silver.sales_columns(strict=False)), products, customers)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan
    assert {(r.order_number, r.customer_key) for r in fact.collect()} == {("SO1", 8), ("SO2", None)}
