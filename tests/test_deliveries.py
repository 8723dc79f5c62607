"""The star refresh from delivered lines: against the single merges, by hand-written
rows, and stopped between its steps."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest

from strata.plans import deliveries, gold, jobs, loads
from strata.sources import parts
from strata.sources import publish as pub
from strata.sources.schemas import BRONZE, FEED_LINES
from strata.sources.storage import read_source
from tests.conftest import rows_of

# Small tables and deliveries made up for the test.
TABLES = {
    "crm_cust_info": [(1, "CU01", "Ann", "Lee", "S", "F", dt.date(2024, 1, 2))],
    "crm_prd_info": [(10, "GR-PL-P-1", "Pot", 5, "M", dt.date(2020, 1, 1), None)],
    "crm_sales_details": [("SO1", "P-1", 1, 20240101, 20240105, 20240110, 10, 1, 10)] * 2,
    "erp_cust_az12": [("NASCU01", dt.date(1980, 2, 3), "F"), ("CU01", None, "F"), (None, None, "M")],
    "erp_loc_a101": [("CU-01", "US")],
    "erp_px_cat_g1v2": [("GR_PL", "Garden", "Pots", "Yes"), ("XX_YY", "Other", "Other", "No")],
}
FIRST = {
    "source_erp/CUST_AZ12/2024-02-01/1.csv": ["CU01,1981-01-01,M", "NASCU01,1982-01-01,F", ",1990-01-01,F", "CU01,x"],
    "source_crm/sales_details/2024-02-01/1.csv": ["SO2,P-2,1,20240201,,,7,1,7", "SO2,P-2,1,20240201,,,7,1,7"],
}
SECOND = {
    "source_crm/sales_details/2024-02-02/resend_1.csv": ["SO2,P-2,1,20240201,,,7,1,7"],
    "source_crm/prd_info/2024-02-02/1.csv": ["11,GR-PL-P-1,Pot,6,M,2024-02-01,"],
}


def _lines(spark, files, day):
    rows = [
        (name, i, dt.datetime(2024, 2, day), text)
        for name, lines in files.items()
        for i, text in enumerate(["header", *lines], 1)
    ]
    return spark.createDataFrame(rows, FEED_LINES)


@pytest.fixture()
def bronze(spark):
    return {name: spark.createDataFrame(rows, BRONZE[name]) for name, rows in TABLES.items()}


def _report(df):
    return {r.table_name: (r.rows_before, r.rows_after, r.added, r.removed) for r in df.collect()}


def test_refresh_by_hand(spark, bronze, monkeypatch):
    root = tempfile.mkdtemp(prefix="strata-star-")
    first, second = _lines(spark, FIRST, 1), _lines(spark, SECOND, 2)
    want = {
        "crm_cust_info": (1, 1, 0, 0),
        "crm_prd_info": (1, 1, 0, 0),
        "crm_sales_details": (2, 3, 1, 0),
        "erp_cust_az12": (3, 2, 1, 2),
        "erp_loc_a101": (1, 1, 0, 0),
        "erp_px_cat_g1v2": (2, 2, 0, 0),
        "dim_customers": (2, 1, 1, 2),
        "dim_products": (1, 1, 0, 0),
        # The customer had two rows in the dimension, and with them each line.
        "fact_sales": (4, 3, 1, 2),
    }
    assert _report(deliveries.refresh_star(spark, root, bronze, first)) == want
    assert _report(deliveries.refresh_star(spark, root, bronze, first)) == want
    kept = pub.read_layer(spark, root, "silver", ["erp_cust_az12"])["erp_cust_az12"]
    assert set(rows_of(kept, drop=["dwh_create_date"])) == {("CU01", dt.date(1982, 1, 1), "Female"), (None, None, "Male")}
    bad = spark.read.parquet(f"{root}/deliveries/quarantine")
    assert [(r.line, r.status) for r in bad.collect()] == [("CU01,x", "field_count")]

    # A run stopped before gold leaves the earlier run in place, and goes on when repeated.
    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(deliveries, "write_gold", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            deliveries.refresh_star(spark, root, bronze, first.unionByName(second))
    assert {pub.current_run(spark, root, layer) for layer in ("silver", "gold")} == {"delivered-000001"}
    want |= {"crm_prd_info": (1, 2, 2, 1), "dim_products": (1, 1, 1, 1)}
    assert _report(deliveries.refresh_star(spark, root, bronze, first.unionByName(second))) == want


def _check_keys(spark, root, folder):
    """Keys follow the ids of the full load, then the first lines that name new ids."""
    loaded = read_source(spark, folder, "crm_cust_info").where("cst_id is not null").select("cst_id").distinct()
    want = [(i, None) for (i,) in sorted(loaded.collect())]
    status = jobs.feed_ingest_quarantine(spark, folder).where("status = 'ok' and feed = 'source_crm/cust_info'")
    lines = read_source(spark, folder, "feed_lines").join(status, ["file_name", "line_no"])
    first, known = {}, {i for i, _ in want}
    for r in lines.collect():
        customer = r.line.split(",")[0].strip()
        if customer and int(customer) not in known:
            seen = (r.received_at, r.file_name, int(customer))
            first[int(customer)] = min(seen, first.get(int(customer), seen))
    want += [(i, file) for _, file, i in sorted(first.values())]
    sold = Counter(r.sls_cust_id for r in jobs.sales_incremental_append(spark, folder).select("sls_cust_id").collect())
    got = {tuple(r) for r in deliveries.customer_keys(spark, root).collect()}
    assert got == {(i, k, file, sold[i]) for k, (i, file) in enumerate(want, 1)}


def test_refresh_agrees_with_the_single_merges(spark, small_dir):
    root = tempfile.mkdtemp(prefix="strata-star-")
    report = jobs.star_incremental_refresh(spark, small_dir, root).collect()
    assert all(r.rows_after - r.rows_before == r.added - r.removed for r in report)
    tables = pub.read_layer(spark, root, "silver", loads.BRONZE_TABLES)
    for name, merge in {
        "crm_cust_info": jobs.customer_feed_upsert,
        "crm_prd_info": jobs.product_history_merge,
        "crm_sales_details": jobs.sales_incremental_append,
    }.items():
        got, merged = tables[name].drop("dwh_create_date"), merge(spark, small_dir)
        assert got.exceptAll(merged).isEmpty() and merged.exceptAll(got).isEmpty(), name
    gold_tables = pub.read_layer(spark, root, "gold", loads.GOLD_TABLES)
    people = (tables[n] for n in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101"))
    dims = gold.dim_products(tables["crm_prd_info"], tables["erp_px_cat_g1v2"]), gold.dim_customers(*people)
    anew = dict(zip(loads.GOLD_TABLES, (*dims[::-1], gold.fact_sales(tables["crm_sales_details"], *dims)), strict=True))
    for name, want in anew.items():
        got, want = gold_tables[name].drop("customer_key"), want.drop("customer_key")
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), name
    keys = gold_tables["dim_customers"].select("customer_key", "customer_id")
    assert keys.distinct().count() == keys.count() == keys.select("customer_key").distinct().count()
    _check_keys(spark, root, small_dir)
    categories = read_source(spark, small_dir, "erp_px_cat_g1v2").select("id").distinct()
    assert categories.join(tables["erp_px_cat_g1v2"], "id", "left_anti").isEmpty()


# Deliveries made up for the test: new customers, one of whom has bought before,
# a late line, a line sent again, and a second current version of a product.
STEPS = [
    {
        "source_crm/cust_info/2024-02-01/b.csv": ["7,CU07,Bo,Ray,S,M,2024-02-01", "5,CU05,Di,Fox,M,F,2024-02-01"],
        "source_crm/cust_info/2024-02-01/a.csv": ["9,CU09,Cy,Day,S,M,2024-02-01"],
    },
    {"source_crm/sales_details/2024-02-02/1.csv": ["SO8,P-1,7,20240301,,,7,1,7", "SO9,P-1,2,20230101,,,7,1,7"]},
    {
        "source_crm/sales_details/2024-02-03/resend_1.csv": ["SO8,P-1,7,20240301,,,7,1,7"],
        "source_crm/cust_info/2024-02-03/1.csv": ["2,CU02,Al,Kay,S,M,2024-02-03", "1,CU01,Ann,Roe,M,F,2024-02-03"],
    },
]


def _state(spark, root):
    run = pub.current_run(spark, root, "gold")
    tables = pub.read_layer(spark, root, "gold", loads.GOLD_TABLES)
    fact = sorted(map(str, rows_of(tables["fact_sales"])))
    keys = {r.customer_id: (r.customer_key, r.first_file, r.lines) for r in deliveries.customer_keys(spark, root).collect()}
    folders = {p.part: p.folder for p in deliveries.versions(spark, root, run)["fact_sales"].pieces}
    return fact, keys, folders


def test_keys_stay_and_only_touched_months_change(spark, bronze, monkeypatch):
    monkeypatch.setattr(parts, "RANGE_ROWS", 1)
    monkeypatch.setattr(parts, "MOST_FOLDERS", 2)
    root, states, lines = tempfile.mkdtemp(prefix="strata-star-"), [], None
    for day, files in enumerate(STEPS, 1):
        step = _lines(spark, files, day)
        lines = step if lines is None else lines.unionByName(step)
        deliveries.refresh_star(spark, root, bronze, lines)
        states.append(_state(spark, root))
    first, second, third = (keys for _, keys, _ in states)
    assert {i: k for i, (k, _, _) in first.items()} == {1: 1, 9: 2, 5: 3, 7: 4}
    assert second == first | {7: (4, "source_crm/cust_info/2024-02-01/b.csv", 1)}
    assert third == second | {2: (5, "source_crm/cust_info/2024-02-03/1.csv", 1)}
    assert third[1] == (1, None, 2)
    # The customer who became known changes the month of their line alone.
    before, after = states[1][2], states[2][2]
    assert set(after) == {"m2023-01", "m2024-01", "m2024-03"}
    assert {part for part in after if before[part] != after[part]} == {"m2023-01"}
    assert any("'SO9', 'P-1', 5, 2" in row for row in states[2][0])

    at_once = tempfile.mkdtemp(prefix="strata-star-")
    deliveries.refresh_star(spark, at_once, bronze, lines)
    assert _state(spark, at_once)[:2] == states[-1][:2]


def test_only_lines_with_another_match_are_joined_again(spark, bronze):
    """A product that becomes known changes its own line, not the others of the month."""
    # Lines made up for the test: of a known product, and of two unknown ones.
    sold = [("SO1", "P-1", 1, 20240101, None, None, 10, 1, 10)] * 5
    sold += [(f"SO{i}", f"P-{i}", 1, 20240101, None, None, 10, 1, 10) for i in (8, 9)]
    bronze["crm_sales_details"] = spark.createDataFrame(sold, BRONZE["crm_sales_details"])
    bronze["erp_cust_az12"] = bronze["erp_cust_az12"].limit(0)
    new = {"source_crm/prd_info/2024-02-01/1.csv": ["19,GR-PL-P-9,Pan,5,M,2024-01-01,"]}
    root = tempfile.mkdtemp(prefix="strata-star-")
    report = _report(deliveries.refresh_star(spark, root, bronze, _lines(spark, new, 1)))
    assert report["fact_sales"] == (7, 7, 1, 1)
    fact = pub.read_layer(spark, root, "gold", ["fact_sales"])["fact_sales"]
    found = Counter((r.order_number, r.product_key, r.customer_key) for r in fact.collect())
    assert found == {("SO1", "P-1", 1): 5, ("SO8", None, 1): 1, ("SO9", "P-9", 1): 1}
    log = deliveries.versions(spark, root, pub.current_run(spark, root, "gold"))["fact_sales_log"].read(spark)
    assert Counter((r.order_number, r.copies) for r in log.collect()) == {(n, c): 1 for n in ("SO8", "SO9") for c in (1, -1)}


def test_a_warehouse_without_a_log_goes_on(spark, bronze, monkeypatch):
    def unlogged(*args, read=deliveries.versions):
        return {name: v for name, v in read(*args).items() if name != "fact_sales_log"}

    monkeypatch.setattr(deliveries, "versions", unlogged)
    root = tempfile.mkdtemp(prefix="strata-star-")
    report = _report(deliveries.refresh_star(spark, root, bronze, _lines(spark, FIRST, 1)))
    assert report["fact_sales"] == (4, 3, 1, 2)
