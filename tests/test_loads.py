"""Layer loads: CSV reading rules, all-or-nothing publishing, audit and restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import loads
from strata.sources import publish as pub
from strata.sources.schemas import FEED_FILES

# Small feed files made up for the test; cust_info holds quoting and NULL cases.
FEEDS = {
    "crm_cust_info": (
        "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\n"
        '1,CU01, Ann ,"Lee, Jr",S,F,2024-01-02\n'
        '2,CU02,"",,M,M,\n'
        ' 3 ,CU03,"Say ""hi""",Kim,s,,2023-05-06\n'
    ),
    "crm_prd_info": (
        "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\n"
        "10,GR-PL-P-1,Pot,5,M,2020-01-01,\n"
    ),
    "crm_sales_details": (
        "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,"
        "sls_quantity,sls_price\n"
        "SO1,P-1,1,20240101,20240105,20240110,10,1,10\n"
    ),
    "erp_cust_az12": "cid,bdate,gen\nNASCU01,1980-02-03,F\n",
    "erp_loc_a101": "cid,cntry\nCU-01,US\n",
    "erp_px_cat_g1v2": "id,cat,subcat,maintenance\nGR_PL,Garden,Pots,Yes\n",
}


def write_feeds(folder: str, overrides: dict | None = None) -> str:
    for table, rel in FEED_FILES.items():
        path = os.path.join(folder, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write((overrides or {}).get(table, FEEDS[table]))
    return folder


@pytest.fixture()
def folders():
    base = tempfile.mkdtemp(prefix="strata-load-")
    return write_feeds(os.path.join(base, "src")), os.path.join(base, "wh")


def test_bronze_load_reads_csv_rules(spark, folders):
    src, root = folders
    status = {r.table_name: (r.rows, r.status) for r in loads.load_bronze(spark, src, root).collect()}
    assert status["crm_cust_info"] == (3, "ok")
    assert all(s == "ok" for _, s in status.values())
    cust = pub.read_layer(spark, root, "bronze", ["crm_cust_info"])["crm_cust_info"]
    rows = {r.cst_id: r for r in cust.collect()}
    assert rows[1].cst_firstname == " Ann " and rows[1].cst_lastname == "Lee, Jr"
    assert rows[2].cst_firstname == "" and rows[2].cst_lastname is None
    assert rows[2].cst_create_date is None
    assert rows[3].cst_firstname == 'Say "hi"' and rows[3].cst_gndr is None
    assert rows[1].cst_create_date == dt.date(2024, 1, 2)


@pytest.mark.parametrize(
    "bad",
    [
        "id,cat,subcat,maintenance\nGR_PL,Garden,Pots,Yes\nX1,12a\n",
        "id,cat,subcat,maintenance\nGR_PL," + "G" * 51 + ",Pots,Yes\n",
    ],
)
def test_bad_row_fails_whole_load_and_keeps_published(spark, folders, bad):
    src, root = folders
    loads.load_bronze(spark, src, root, run_id="first")
    before = pub.current_run(spark, root, "bronze")
    write_feeds(src, {"erp_px_cat_g1v2": bad})
    status = loads.load_bronze(spark, src, root, run_id="second").collect()
    assert {r.status for r in status} == {"failed"} and {r.rows for r in status} == {0}
    assert pub.current_run(spark, root, "bronze") == before == "first"
    audit = pub.read_audit(spark, root).where(F.col("run_id") == "second").collect()
    assert any(r.status == "failed" and r.error for r in audit)


def test_bad_integer_fails(spark, folders):
    src, root = folders
    write_feeds(
        src,
        {"crm_sales_details": FEEDS["crm_sales_details"] + "SO2,P-1,1,2024010x,0,0,1,1,1\n"},
    )
    assert {r.status for r in loads.load_bronze(spark, src, root).collect()} == {"failed"}
    assert pub.current_run(spark, root, "bronze") is None


def test_rerun_replaces_tables(spark, folders):
    src, root = folders
    loads.load_bronze(spark, src, root)
    loads.load_bronze(spark, src, root)
    cust = pub.read_layer(spark, root, "bronze", ["crm_cust_info"])["crm_cust_info"]
    assert cust.count() == 3


def test_strict_silver_fails_on_impossible_date(spark, folders):
    src, root = folders
    write_feeds(
        src,
        {
            "crm_sales_details": FEEDS["crm_sales_details"]
            + "SO2,P-1,1,20230230,20230301,20230305,10,1,10\n"
        },
    )
    loads.load_bronze(spark, src, root)
    strict = loads.load_silver(spark, root, strict=True).collect()
    assert {r.status for r in strict} == {"failed"}
    assert pub.current_run(spark, root, "silver") is None
    lenient = {r.table_name: r.rows for r in loads.load_silver(spark, root, strict=False).collect()}
    assert lenient["crm_sales_details"] == 2 and lenient["crm_cust_info"] == 3
    stamps = pub.read_layer(spark, root, "silver", loads.BRONZE_TABLES)
    distinct = set()
    for df in stamps.values():
        distinct |= {r[0] for r in df.select("dwh_create_date").distinct().collect()}
    assert len(distinct) == 1


def test_warehouse_refresh_resumes(spark, folders):
    src, root = folders
    first = sorted(tuple(r) for r in loads.warehouse_refresh(spark, src, root, "run1").collect())
    again = sorted(tuple(r) for r in loads.warehouse_refresh(spark, src, root, "run1").collect())
    assert first == again
    published = pub.published_runs(spark, root).where(F.col("run_id") == "run1").count()
    assert published == 3
    gold = dict(((layer, t), n) for layer, t, n in first)
    assert gold[("gold", "fact_sales")] == 1 and gold[("silver", "crm_cust_info")] == 3
    history = spark.read.parquet(f"{root}/quality/scorecard_history")
    assert history.where(F.col("run_id") == "run1").count() == 16


def test_catalog_tables_of_others_stay(spark, folders):
    src, root = folders
    spark.sql("CREATE DATABASE IF NOT EXISTS mine_silver")
    spark.range(3).write.mode("overwrite").saveAsTable("mine_silver.crm_cust_info")
    loads.warehouse_refresh(spark, src, root, "run1")
    with pytest.raises(ValueError, match="not a table of the warehouse"):
        loads.warehouse_refresh(spark, src, root, "run1", catalog="mine")
    assert spark.table("mine_silver.crm_cust_info").count() == 3
    for run in ("run1", "run2"):
        loads.warehouse_refresh(spark, src, root, run, catalog="ours")
        assert spark.table("ours_gold.fact_sales").count() == 1
        assert run in spark.table("ours_silver.crm_cust_info").inputFiles()[0]
    for name in ("mine", "ours"):
        for layer in ("bronze", "silver", "gold"):
            spark.sql(f"DROP DATABASE IF EXISTS {name}_{layer} CASCADE")


class Stopped(Exception):
    """Stands for a process that ends between two steps."""


def test_stopped_refresh_resumes(spark, folders, monkeypatch):
    """A run stopped after each layer shows readers nothing until it is complete."""
    src, root = folders
    stopped_at = set()

    def stop_once(step):
        real = getattr(pub, step)

        def run(spark, root, layer, *args):
            if (step, str(layer)) not in stopped_at:
                stopped_at.add((step, str(layer)))
                raise Stopped
            return real(spark, root, layer, *args)

        monkeypatch.setattr(pub, step, run)

    stop_once("write_manifest")
    stop_once("publish")
    for _ in range(4):
        with pytest.raises(Stopped):
            loads.warehouse_refresh(spark, src, root, "run1")
        assert {pub.current_run(spark, root, layer) for layer in pub.LAYERS} == {None}
    rows = {(r.layer, r.table_name): r.rows for r in loads.warehouse_refresh(spark, src, root, "run1").collect()}
    assert len(rows) == 15 and rows["silver", "crm_cust_info"] == 3 and rows["gold", "fact_sales"] == 1
    assert {pub.current_run(spark, root, layer) for layer in pub.LAYERS} == {"run1"}
    audit = pub.read_audit(spark, root).where("status = 'ok'")
    assert audit.select("layer", "table_name").distinct().count() == 15
    history = spark.read.parquet(f"{root}/quality/scorecard_history")
    assert history.count() == 16


def test_planning_error_is_audited(spark, folders):
    _, root = folders
    assert {r.status for r in loads.load_silver(spark, root, run_id="none").collect()} == {"failed"}
    audit = pub.read_audit(spark, root).collect()
    assert len(audit) == 6 and all("no published bronze run" in r.error for r in audit)
