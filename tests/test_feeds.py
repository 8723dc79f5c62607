"""Delivered feed lines: the Spark parser and the incremental merges against a
plain-Python reading of the same lines."""

from __future__ import annotations

import datetime as dt
from collections import Counter
import re

import pandas as pd
import pytest

from strata.plans import jobs, silver
from strata.sources.feeds import split_fields
from strata.sources.schemas import BRONZE, DELIVERED_FEEDS
from tests.conftest import assert_same_rows, data_dir, duck


def split_line(line: str) -> list[str | None]:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"' and (quoted or not cur or cur[0] == '"'):
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            out.append(f[1:-1].replace('""', '"'))
        elif f == "":
            out.append(None)
        else:
            out.append(f)
    return out


def convert(value, kind):
    if value is None:
        return True, None
    name = kind.typeName()
    if name in ("long", "integer"):
        if not re.fullmatch(r" *[+-]?[0-9]+ *", value):
            return False, None
        n = int(value.strip())
        bits = 63 if name == "long" else 31
        return (-(2**bits) <= n < 2**bits), n
    if name == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            return False, None
        try:
            return True, dt.date.fromisoformat(value)
        except ValueError:
            return False, None
    return True, value


def status_and_row(file_name: str, line: str):
    feed = "/".join(file_name.split("/")[:2])
    schema = BRONZE[DELIVERED_FEEDS[feed]]
    fields = split_line(line)
    if len(fields) != len(schema.fields):
        return feed, "field_count", None
    row = []
    for v, f in zip(fields, schema.fields):
        ok, typed = convert(v, f.dataType)
        if not ok:
            return feed, "bad_value", None
        row.append(typed)
    if any(v is not None and len(v) > 50 for v in fields):
        return feed, "too_long", None
    return feed, "ok", row


def test_odd_lines(spark):
    # Made-up lines of three fields.
    cases = {
        'a,Pot 12" wide,c': ["a", 'Pot 12" wide', "c"],
        '"a,b","say ""hi""",c': ["a,b", 'say "hi"', "c"],
        '"",,c': ["", None, "c"],
        "a,b": None,
        "a,b,c,d": None,
        "": None,
        " a , b,c ": [" a ", " b", "c "],
        'a,b,"' + '""' * 100_000 + '"': ["a", "b", '"' * 100_000],
    }
    df = spark.createDataFrame([(line,) for line in cases], "line string")
    got = {r.line: r.fields for r in df.select("line", split_fields(df.line, 3).alias("fields")).collect()}
    assert got == cases


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def parsed(folder):
    lines = pd.read_parquet(f"{folder}/feed_lines.parquet")
    out = []
    for r in lines.itertuples():
        if r.line_no == 1:
            continue
        feed, status, row = status_and_row(r.file_name, r.line)
        out.append((r.file_name, r.line_no, feed, status, r.line, row))
    return out


def test_statuses_match_python(spark, folder, parsed):
    got = {
        (r.file_name, r.line_no): (r.feed, r.status)
        for r in jobs.feed_ingest_quarantine(spark, folder).collect()
    }
    expected = {(f, n): (feed, s) for f, n, feed, s, _, _ in parsed}
    assert got == expected


def _delivered_table(parsed, feed: str) -> pd.DataFrame:
    schema = BRONZE[DELIVERED_FEEDS[feed]]
    seen, rows = set(), []
    for _, _, fd, status, line, row in parsed:
        if fd == feed and status == "ok" and line not in seen:
            seen.add(line)
            rows.append(row)
    return pd.DataFrame(rows, columns=[f.name for f in schema.fields])


SQL_TYPES = {"long": "BIGINT", "integer": "INTEGER", "date": "DATE", "string": "VARCHAR"}


def _union_view(con, name: str, extra: pd.DataFrame):
    con.register("extra_rows", extra.astype(object).where(extra.notna(), None))
    cols = ", ".join(
        f"CAST({f.name} AS {SQL_TYPES[f.dataType.typeName()]}) AS {f.name}"
        for f in BRONZE[name].fields
    )
    con.execute(
        f"CREATE VIEW {name}_all AS SELECT * FROM {name} UNION ALL "
        f"SELECT {cols} FROM extra_rows"
    )


def test_sales_append_matches_python(spark, folder, parsed):
    con = duck(folder)
    _union_view(con, "crm_sales_details", _delivered_table(parsed, "source_crm/sales_details"))
    sql = silver.SILVER_SALES_SQL.replace("FROM crm_sales_details", "FROM crm_sales_details_all")
    assert_same_rows(jobs.sales_incremental_append(spark, folder), con, sql)


def test_customer_upsert_matches_python(spark, folder, parsed):
    con = duck(folder)
    # Every ok line counts (repeats are interchangeable under the top-1 rule).
    _union_view(con, "crm_cust_info", _delivered_table(parsed, "source_crm/cust_info"))
    sql = silver.SILVER_CUSTOMERS_SQL.replace("FROM crm_cust_info", "FROM crm_cust_info_all")
    assert_same_rows(jobs.customer_feed_upsert(spark, folder), con, sql)


def test_product_merge_matches_python(spark, folder, parsed):
    con = duck(folder)
    _union_view(con, "crm_prd_info", _delivered_table(parsed, "source_crm/prd_info"))
    sql = silver.SILVER_PRODUCTS_SQL.replace("FROM crm_prd_info", "FROM crm_prd_info_all")
    assert_same_rows(jobs.product_history_merge(spark, folder), con, sql)


def test_merges_survive_a_stop_between_data_and_ledger(spark):
    """A batch whose data was written but whose ledger entry was not is redone
    on restart, giving the same tables as an uninterrupted run."""
    from strata.plans import incremental
    from strata.sources.storage import read_source, scratch_path

    folder = data_dir("sf0.001")
    lines = read_source(spark, folder, "feed_lines")
    base_sales = read_source(spark, folder, "crm_sales_details")
    base_customers = read_source(spark, folder, "crm_cust_info")

    clean_root = scratch_path(spark, "clean")
    expected_sales = Counter(incremental.append_sales(spark, clean_root, base_sales, lines).collect())
    clean_root = scratch_path(spark, "clean")
    expected_customers = Counter(
        incremental.upsert_customers(spark, clean_root, base_customers, lines).collect()
    )

    root = scratch_path(spark, "stopped")
    ledger = incremental.FileLedger(spark, root)
    # Simulate a stop: batch 1's rows are written, its ledger entry is not.
    half = lines.where("line_no % 2 = 0")
    ledger.write("rows", 1, half.select("line").withColumn("sls_ord_num", half.line))
    got = Counter(incremental.append_sales(spark, root, base_sales, lines).collect())
    assert got == expected_sales
    assert Counter(incremental.append_sales(spark, root, base_sales, lines).collect()) == got

    root = scratch_path(spark, "stopped")
    ledger = incremental.FileLedger(spark, root)
    ledger.write("state", 1, base_customers.limit(3))
    got = Counter(incremental.upsert_customers(spark, root, base_customers, lines).collect())
    assert got == expected_customers


def test_ingest_lands_good_and_bad_lines(spark):
    from strata.plans import incremental
    from strata.sources.storage import read_source, scratch_path

    folder = data_dir("sf0.001")
    lines = read_source(spark, folder, "feed_lines")
    root = scratch_path(spark, "ingest")
    status = incremental.ingest_lines(spark, root, lines)
    again = incremental.ingest_lines(spark, root, lines)
    assert status.count() == again.count() == lines.where("line_no > 1").count()
    ok = status.where("status = 'ok'").count()
    landed = sum(
        spark.read.parquet(f"{root}/delivered/{t}").count() for t in DELIVERED_FEEDS.values()
    )
    assert landed == ok
    assert spark.read.parquet(f"{root}/quarantine").count() == status.count() - ok


@pytest.mark.parametrize(
    "name", ["feed_ingest_quarantine", "sales_incremental_append", "product_history_merge", "feed_resend_detection"]
)
def test_job_resumes_from_its_state(spark, small_dir, tmp_path, name):
    job = getattr(jobs, name)
    first = Counter(map(str, job(spark, small_dir, str(tmp_path / "state")).collect()))
    files = sorted(p for p in (tmp_path / "state").rglob("*.parquet"))
    again = Counter(map(str, job(spark, small_dir, str(tmp_path / "state")).collect()))
    assert first == again
    assert files == sorted(p for p in (tmp_path / "state").rglob("*.parquet"))
