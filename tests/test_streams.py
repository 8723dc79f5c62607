"""Streaming jobs against plain-Python results, in one batch and in many batches,
and across a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.plans import jobs
from strata.streaming import feeds as streams
from tests.conftest import data_dir
from tests.test_feeds import status_and_row


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def lines(folder):
    df = pd.read_parquet(f"{folder}/feed_lines.parquet")
    return df.sort_values(["received_at", "file_name", "line_no"]).reset_index(drop=True)


@pytest.fixture(scope="module")
def in_files(folder, lines):
    """The same tables, with the delivered lines as a folder of three files."""
    copy = tempfile.mkdtemp(prefix="strata-in-files-")
    table = os.path.join(copy, "feed_lines.parquet")
    os.mkdir(table)
    for i in range(3):
        lines.iloc[i::3].to_parquet(os.path.join(table, f"part-{i}.parquet"))
    return copy


def expected_resends(lines: pd.DataFrame):
    first, out = {}, Counter()
    for r in lines.itertuples():
        if r.line_no == 1 or r.line == "":
            continue
        feed = "/".join(r.file_name.split("/")[:2])
        key = (feed, r.line)
        if key in first:
            out[(r.file_name, r.line_no, *first[key])] += 1
        else:
            first[key] = (r.file_name, r.line_no)
    return out


def expected_monitor(lines: pd.DataFrame):
    acc = {}
    for r in lines.itertuples():
        feed = "/".join(r.file_name.split("/")[:2])
        hour = r.received_at.to_pydatetime().replace(minute=0, second=0, microsecond=0)
        files, data, bad = acc.setdefault((feed, hour), (set(), [0], [0]))
        files.add(r.file_name)
        if r.line_no > 1:
            data[0] += 1
            if status_and_row(r.file_name, r.line)[1] != "ok":
                bad[0] += 1
    return {k: (len(f), d[0], b[0]) for k, (f, d, b) in acc.items()}


def expected_revenue(lines: pd.DataFrame, sales_rows):
    """sales_rows maps a line text to its cleaned order date and amount."""
    seen, acc = set(), {}
    for r in lines.itertuples():
        if r.line_no == 1 or r.line in seen or r.line not in sales_rows:
            continue
        order_date, amount = sales_rows[r.line]
        if order_date is None:
            continue
        seen.add(r.line)
        deadline = dt.datetime.combine(order_date + dt.timedelta(days=8), dt.time())
        on_time = r.received_at.to_pydatetime() < deadline
        n, rev, late = acc.get(order_date, (0, None, 0))
        if on_time:
            n += 1
            if amount is not None:
                rev = (rev or 0) + amount
        else:
            late += 1
        acc[order_date] = (n, rev, late)
    return acc


def _sales_rows(spark, folder):
    rows = streams.clean_sales_lines(
        spark.read.parquet(f"{folder}/feed_lines.parquet")
    ).join(spark.read.parquet(f"{folder}/feed_lines.parquet"), ["file_name", "line_no"])
    return {r.line: (r.sls_order_dt, r.sls_sales) for r in rows.collect()}


def test_resend_detection(spark, folder, lines):
    got = Counter(tuple(r) for r in jobs.feed_resend_detection(spark, folder).collect())
    assert got == expected_resends(lines)


def test_resend_detection_in_a_table_in_files(spark, in_files, lines):
    got = Counter(tuple(r) for r in jobs.feed_resend_detection(spark, in_files).collect())
    assert got == expected_resends(lines)


def test_arrival_monitor(spark, folder, lines):
    got = {
        (r.feed, r.window_start): (r.files, r.data_lines, r.bad_lines)
        for r in jobs.feed_arrival_monitor(spark, folder).collect()
    }
    assert got == expected_monitor(lines)


def test_arrival_monitor_of_a_table_in_files(spark, in_files, lines):
    got = {
        (r.feed, r.window_start): (r.files, r.data_lines, r.bad_lines)
        for r in jobs.feed_arrival_monitor(spark, in_files).collect()
    }
    assert got == expected_monitor(lines)


def test_daily_revenue(spark, folder, lines):
    got = {
        r.order_date: (r.lines, r.revenue, r.late_lines)
        for r in jobs.sales_stream_daily_revenue(spark, folder).collect()
    }
    assert got == expected_revenue(lines, _sales_rows(spark, folder))


def test_daily_revenue_of_a_table_in_files(spark, folder, in_files, lines):
    got = {
        r.order_date: (r.lines, r.revenue, r.late_lines)
        for r in jobs.sales_stream_daily_revenue(spark, in_files).collect()
    }
    assert got == expected_revenue(lines, _sales_rows(spark, folder))


def test_ingest_matches_batch(spark, folder):
    got = jobs.sales_stream_ingest(spark, folder)
    batch = streams.clean_sales_lines(spark.read.parquet(f"{folder}/feed_lines.parquet"))
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_ingest_of_a_table_in_files(spark, folder, in_files):
    got = jobs.sales_stream_ingest(spark, in_files)
    batch = streams.clean_sales_lines(spark.read.parquet(f"{folder}/feed_lines.parquet"))
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_many_batches_and_restart(spark, folder, lines):
    """Deliveries split into monthly files, streamed one file per batch, then
    run again on the same checkpoint: results equal the single-batch ones."""
    src = tempfile.mkdtemp(prefix="strata-deliveries-")
    months = lines.assign(m=lines.received_at.dt.strftime("%Y%m"))
    for i, (_, part) in enumerate(sorted(months.groupby("m"), key=lambda kv: kv[0])):
        part.drop(columns="m").to_parquet(os.path.join(src, f"feed_lines_{i:03d}.parquet"))
    out = tempfile.mkdtemp(prefix="strata-streams-")
    for _ in range(2):
        stream = streams.read_feed_lines(spark, src, max_files_per_trigger=1)
        streams.run_resend_detection(stream, f"{out}/resend", f"{out}/resend_ck")
        stream = streams.read_feed_lines(spark, src, max_files_per_trigger=1)
        streams.run_daily_revenue(stream, f"{out}/revenue", f"{out}/revenue_ck")
        stream = streams.read_feed_lines(spark, src, max_files_per_trigger=1)
        streams.run_arrival_monitor(stream, f"{out}/monitor", f"{out}/monitor_ck")
    got = Counter(tuple(r) for r in streams.resent_lines(spark, f"{out}/resend").collect())
    assert got == expected_resends(lines)
    revenue = {
        r.order_date: (r.lines, r.revenue, r.late_lines)
        for r in streams.daily_revenue(spark, f"{out}/revenue").collect()
    }
    assert revenue == expected_revenue(lines, _sales_rows(spark, folder))
    # A day was emitted once, by the first batch with an arrival after its allowance.
    arrivals = [part.received_at[part.line_no > 1].max() for _, part in sorted(months.groupby("m"), key=lambda kv: kv[0])]
    emitted = {r.order_date: r for r in spark.read.parquet(f"{out}/revenue/emitted").collect()}
    assert 0 < len(emitted) == spark.read.parquet(f"{out}/revenue/emitted").count() < len(revenue)
    for day, row in emitted.items():
        closes = dt.datetime.combine(day + dt.timedelta(days=8), dt.time())
        assert (row.lines, row.revenue) == revenue[day][:2]
        assert row.latest_arrival <= arrivals[row.batch].to_pydatetime() >= closes
    assert streams.daily_revenue(spark, f"{out}/revenue", final_only=True).count() == len(emitted)
    monitor = {
        (r.feed, r.window_start): (r.files, r.data_lines, r.bad_lines)
        for r in streams.arrival_monitor(spark, f"{out}/monitor").collect()
    }
    assert monitor == expected_monitor(lines)
    batches = spark.read.parquet(f"{out}/resend/repeats").select(F.max("batch")).first()[0]
    assert batches is None or batches >= 1
