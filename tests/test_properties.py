"""Properties: results do not depend on how the input is partitioned, row
counts are kept where they should be, and surrogate keys are exactly 1..n."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from strata.plans import gold, silver
from strata.sources.storage import read_source
from tests.conftest import data_dir

STAMP = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def odd(spark):
    folder = data_dir("odd")
    return {t: read_source(spark, folder, t) for t in (
        "crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
        "erp_loc_a101", "erp_px_cat_g1v2")}


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("name", ["crm_cust_info", "crm_prd_info", "erp_cust_az12"])
def test_repartitioning_changes_nothing(odd, name):
    raw = odd[name]
    a = silver.build_table(name, raw, STAMP, strict=False)
    b = silver.build_table(name, raw.repartition(7), STAMP, strict=False)
    assert rows(a) == rows(b)


@pytest.mark.parametrize("name", ["crm_prd_info", "crm_sales_details", "erp_cust_az12",
                                  "erp_loc_a101", "erp_px_cat_g1v2"])
def test_row_counts_kept(odd, name):
    assert silver.build_table(name, odd[name], STAMP, strict=False).count() == odd[name].count()


def test_customer_ids_unique_and_keys_gapless(odd):
    s = {n: silver.build_table(n, odd[n], STAMP, strict=False) for n in odd}
    ids = [r[0] for r in s["crm_cust_info"].select("cst_id").collect()]
    assert len(ids) == len(set(ids))
    shuffled = {n: df.repartition(5) for n, df in s.items()}
    for tables in (s, shuffled):
        dim = gold.dim_customers(tables["crm_cust_info"], tables["erp_cust_az12"], tables["erp_loc_a101"])
        keys = sorted(r[0] for r in dim.select("customer_key").collect())
        assert keys == list(range(1, len(keys) + 1))
    a = gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    b = gold.dim_customers(
        shuffled["crm_cust_info"], shuffled["erp_cust_az12"], shuffled["erp_loc_a101"]
    )
    assert rows(a) == rows(b)
