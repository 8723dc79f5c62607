"""A warehouse before its first load: typed empty tables, gold views, refused writes."""

from __future__ import annotations

import tempfile
import uuid

from strata.plans import gold, jobs, loads, setup
from strata.sources import publish as pub
from strata.sources.schemas import GOLD
from tests.conftest import data_dir, rows_of


def test_views_follow_the_silver_tables(spark):
    root, catalog = tempfile.mkdtemp(prefix="strata-setup-"), f"setup_{uuid.uuid4().hex}"
    setup.create_warehouse(spark, root, catalog)
    for name, schema in GOLD.items():
        view = spark.table(f"{catalog}_gold.{name}")
        assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in schema]
        assert view.isEmpty()

    folder = data_dir("odd")
    loads.load_silver(spark, root, jobs.bronze_tables(spark, folder), run_id="first", strict=False)
    setup.create_warehouse(spark, root, catalog)
    s = pub.read_layer(spark, root, "silver", loads.BRONZE_TABLES)
    customers = gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    products = gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])
    built = {"dim_customers": customers, "dim_products": products}
    for name, df in built.items():
        view = spark.table(f"{catalog}_gold.{name}")
        assert sorted(map(repr, rows_of(view))) == sorted(map(repr, rows_of(df))), name
    fact = gold.fact_sales(s["crm_sales_details"], products, customers)
    view = spark.table(f"{catalog}_gold.fact_sales")
    assert view.exceptAll(fact).isEmpty() and fact.exceptAll(view).isEmpty()
    # Gold views stay when a load registers its gold tables.
    pub.register_layer(spark, root, "gold", GOLD, "first", catalog)
    assert spark.catalog.getTable(f"{catalog}_gold.fact_sales").tableType == "VIEW"


def test_unfit_data_keeps_the_old_rows(spark, small_dir):
    root = tempfile.mkdtemp(prefix="strata-setup-")
    bronze = jobs.bronze_tables(spark, small_dir)
    names = {r.status for r in loads.load_silver(spark, root, bronze, strict=False, max_text=50).collect()}
    assert names == {"ok"}
    before = pub.current_run(spark, root, "silver")
    for column, value in {"cat": "repeat('é', 51)", "subcat": "1"}.items():
        wrong = bronze["erp_px_cat_g1v2"].selectExpr(
            *[f"{value} AS {c}" if c == column else c for c in ("id", "cat", "subcat", "maintenance")]
        )
        status = loads.load_silver(
            spark, root, bronze | {"erp_px_cat_g1v2": wrong}, strict=False, max_text=50
        )
        assert {r.status for r in status.collect()} == {"failed"}
        assert pub.current_run(spark, root, "silver") == before


def test_report_counts_long_text(spark):
    tables = {
        layer: {name: spark.createDataFrame([], schema) for name, schema in schemas.items()}
        for layer, schemas in setup.LAYERS.items()
    }
    empty = rows_of(setup.schema_report(tables))
    assert all(r[-1] == 0 for r in empty) and len(empty) == 32 + 39
    rows = [("x" * 50, "é" * 51), ("x", None), (" " * 51, "y")]
    tables["bronze"]["erp_loc_a101"] = spark.createDataFrame(rows, "cid string, cntry string")
    found = [r for r in rows_of(setup.schema_report(tables)) if r[-1]]
    assert found == [
        ("bronze", "erp_loc_a101", 1, "cid", "varchar(50)", 1),
        ("bronze", "erp_loc_a101", 2, "cntry", "varchar(50)", 1),
    ]
