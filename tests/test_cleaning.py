"""The cleaning audit and the blockers of a strict load, on made-up and given rows."""

from __future__ import annotations

from collections import Counter

import pytest

from strata.plans import cleaning, jobs
from tests.conftest import data_dir, duck, rows_of

SALES = (
    "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, "
    "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
)


def test_blockers_of_odd_sales_lines(spark):
    day = 20240229
    rows = [
        ("ok", "p", 1, day, 0, None, 10, 2, 5),
        ("day", "p", 1, 20230229, -2023011, 2023, 10, 2, 5),
        ("zero", "p", 1, day, day, day, 10, 0, None),
        ("zero", "p", 1, day, day, day, 10, None, 0),
        ("none", "p", 1, day, day, day, None, 0, 0),
        ("big", "p", 1, day, day, day, 0, 70_000, -70_000),
        ("least", "p", 1, day, day, day, 5, 1, -(2**31)),
        ("x" * 51, " " * 60 + "p", 1, day, day, day, 10, 2, 5),
    ]
    found = cleaning.strict_load_blockers({"crm_sales_details": spark.createDataFrame(rows, SALES)})
    assert Counter(r[1:] for r in rows_of(found)) == Counter(
        [
            ("day", "sls_order_dt", "no_such_day"),
            ("day", "sls_ship_dt", "no_such_day"),
            ("zero", "sls_price", "zero_divisor"),
            ("zero", "sls_price", "zero_divisor"),
            ("big", "sls_sales", "overflow"),
            ("least", "sls_price", "overflow"),
            ("x" * 51, "sls_ord_num", "too_long"),
        ]
    )


def test_audit_of_made_up_customers(spark):
    rows = [
        (1, " k1", "Ann", None, "S", None, None),
        (1, "old", "old", "old", "old", "old", None),
        (None, "k3", "No", "Id", "M", "M", None),
        (2, "k2", "Bo ", "Li", "n/a", "F", None),
    ]
    fields = "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date"
    table = spark.createDataFrame(rows, fields)
    got = {r[1]: r[2:] for r in rows_of(cleaning.cleaning_audit({"crm_cust_info": table}))}
    assert got == {
        "cst_id": (2, 0, 0, 0, 0),
        "cst_key": (2, 0, 0, 1, 0),
        "cst_firstname": (2, 0, 0, 1, 0),
        "cst_lastname": (2, 0, 0, 0, 0),
        "cst_marital_status": (2, 0, 0, 1, 1),
        "cst_gndr": (2, 1, 0, 1, 1),
        "cst_create_date": (2, 0, 0, 0, 0),
    }


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_audit_balances_with_the_tables(spark, name):
    """What was filled less what was emptied is the change in the number of NULLs."""
    con, run = duck(data_dir(name)), jobs.SilverRun(spark, data_dir(name))
    audit = jobs.cleaning_audit(spark, data_dir(name)).collect()
    assert len(audit) == 32
    for table in {r.table_name for r in audit} - {"crm_cust_info"}:
        columns = [r for r in audit if r.table_name == table]
        after = run[table].selectExpr("count(*)", *(f"count({r.column_name})" for r in columns)).first()
        for r, present in zip(columns, after[1:], strict=True):
            [(before,)] = con.sql(f'SELECT count("{r.column_name}") FROM {table}').fetchall()
            assert (r.rows, r.filled - r.emptied) == (after[0], present - before)


def test_audit_of_empty_tables(spark, small_dir):
    empty = {name: table.limit(0) for name, table in jobs.bronze_tables(spark, small_dir).items()}
    rows = rows_of(cleaning.cleaning_audit(empty))
    assert len(rows) == 32 and {r[2:] for r in rows} == {(0, 0, 0, 0, 0)}
    assert cleaning.strict_load_blockers(empty).isEmpty()
