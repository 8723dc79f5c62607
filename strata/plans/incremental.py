"""Incremental application of delivered feed files to silver tables.

Each merge keeps its state under one folder:

- ``ledger/seq=<n>``: the files applied by batch ``n``.  A batch counts as
  applied once its ledger partition exists, so the ledger is written last;
- ``rows/seq=<n>`` (append-only merges) or ``state/seq=<n>`` (merges that
  change rows of their table) hold the batch's data.

A batch applies every delivered file that is not yet in the ledger.  Its
sequence number is one more than the last committed batch, so a run stopped
after writing data but before writing the ledger redoes the same batch into
the same folder on restart (the write replaces the folder), and nothing is
applied twice.  Line texts that were delivered before are skipped, so
re-sent files change nothing, and every merge is independent of the order in
which files arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from strata.functions import product_code
from strata.operators.history import latest, require_keys
from strata.plans import silver
from strata.sources import feeds, parts
from strata.sources.parts import key_range, load_versions, part_names, save_versions, write_parts
from strata.sources.schemas import DELIVERED_FEEDS

SALES_FEED = "source_crm/sales_details"
CUSTOMER_FEED = "source_crm/cust_info"
PRODUCT_FEED = "source_crm/prd_info"


class FileLedger:
    """The files applied so far, by batch sequence number."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, part: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{part}")
        except AnalysisException:
            return None

    def applied(self) -> DataFrame | None:
        return self._read("ledger")

    def last_seq(self) -> int:
        ledger = self.applied()
        if ledger is None:
            return 0
        last = ledger.agg(F.max("seq")).first()[0]
        return int(last or 0)

    def committed(self, part: str, upto: int | None = None) -> DataFrame | None:
        """Data partitions of committed batches (seq <= last committed)."""
        df = self._read(part)
        if df is None:
            return None
        last = self.last_seq() if upto is None else upto
        return df.where(F.col("seq") <= last)

    def new_lines(self, lines: DataFrame) -> DataFrame:
        """Delivered lines of files not applied yet."""
        ledger = self.applied()
        if ledger is None:
            return lines
        return lines.join(ledger.select("file_name").distinct(), "file_name", "left_anti")

    def up_to_date(self, new: DataFrame) -> bool:
        """Whether a batch was applied before and ``new`` has no lines to add."""
        return self.last_seq() > 0 and new.isEmpty()

    def write(self, part: str, seq: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{part}/seq={seq}")

    def commit(self, seq: int, lines: DataFrame) -> None:
        files = lines.select("file_name").distinct()
        self.write("ledger", seq, files)


def _quarantine(ledger: FileLedger, seq: int, new: DataFrame, feed: str) -> None:
    """Write the batch's bad lines of ``feed`` with their status."""
    bad = feeds.quarantine(feeds.parse_lines(new)).where(F.col("feed") == feed)
    ledger.write("quarantine", seq, bad)


def ingest_lines(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    """Land delivered lines not yet applied: good lines, typed, appended to
    ``delivered/<bronze table>``, bad lines to ``quarantine``, and every data
    line's status to ``status``.  Returns the status of all applied lines."""
    ledger = FileLedger(spark, root)
    seq = ledger.last_seq() + 1
    new = ledger.new_lines(lines)
    if ledger.up_to_date(new):
        return ledger.committed("status").drop("seq")
    parsed = feeds.parse_lines(new)
    for feed, table in DELIVERED_FEEDS.items():
        ledger.write(f"delivered/{table}", seq, feeds.feed_rows(parsed, feed, keep=("file_name", "line_no")))
    ledger.write("quarantine", seq, feeds.quarantine(parsed))
    ledger.write("status", seq, parsed.select("file_name", "line_no", "feed", "status"))
    ledger.commit(seq, new)
    return ledger.committed("status").drop("seq")


def _delivered_rows(new: DataFrame, feed: str, seen: DataFrame | None) -> DataFrame:
    """Good lines of ``feed`` as typed rows, one per line text not seen before."""
    rows = feeds.feed_rows(feeds.parse_lines(new), feed, keep=("line",))
    rows = rows.dropDuplicates(["line"])
    if seen is not None:
        rows = rows.join(seen.select("line").distinct(), "line", "left_anti")
    return rows


def append_sales(
    spark: SparkSession, root: str, base: DataFrame, lines: DataFrame
) -> DataFrame:
    """Append unseen delivered sales lines to the silver sales table.

    ``base`` is the bronze sales table the silver table started from; its
    rows (repeats included) stay.  Returns the silver sales rows after the
    batch, without the load timestamp.
    """
    ledger = FileLedger(spark, root)
    seq = ledger.last_seq() + 1
    new = ledger.new_lines(lines)
    if ledger.up_to_date(new):
        return sales_table(spark, root, base)
    seen = ledger.committed("rows")
    rows = _delivered_rows(new, SALES_FEED, seen)
    cleaned = rows.select(F.col("line"), *silver.sales_columns(strict=False))
    ledger.write("rows", seq, cleaned)
    _quarantine(ledger, seq, new, SALES_FEED)
    ledger.commit(seq, new)
    return sales_table(spark, root, base)


def sales_table(spark: SparkSession, root: str, base: DataFrame) -> DataFrame:
    """Silver sales: the base table plus every committed delivered line."""
    ledger = FileLedger(spark, root)
    start = base.select(*silver.sales_columns(strict=False))
    appended = ledger.committed("rows")
    if appended is None:
        return start
    return start.unionByName(appended.drop("line", "seq"))


def upsert_customers(
    spark: SparkSession, root: str, base: DataFrame, lines: DataFrame
) -> DataFrame:
    """Merge delivered customer lines into the one-row-per-id customer state.

    The state keeps the winning raw row per id, so a merge is the same
    top-1 selection over the old winners and the new rows; the newest row
    wins exactly as in :func:`strata.plans.silver.silver_customers`.
    """
    ledger = FileLedger(spark, root)
    last = ledger.last_seq()
    seq = last + 1
    current = _committed_state(ledger, last, base)
    new = ledger.new_lines(lines)
    if ledger.up_to_date(new):
        return customers_table(spark, root, base)
    rows = feeds.feed_rows(feeds.parse_lines(new), CUSTOMER_FEED)
    merged = newest_customers(current.unionByName(rows))
    ledger.write("state", seq, merged)
    _quarantine(ledger, seq, new, CUSTOMER_FEED)
    ledger.commit(seq, new)
    return customers_table(spark, root, base)


def _committed_state(ledger: FileLedger, last: int, base: DataFrame) -> DataFrame:
    """The state of the last committed batch, or ``base`` before the first one.

    State folders of uncommitted batches (a run stopped before its ledger
    entry) are never read.
    """
    if last == 0:
        return base
    return ledger.committed("state").where(F.col("seq") == last).drop("seq")


def newest_customers(raw: DataFrame) -> DataFrame:
    """The raw row of each customer that counts, among old and delivered ones."""
    order = [F.col("cst_create_date").desc_nulls_first()] + [
        F.col(c).asc_nulls_last()
        for c in ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")
    ]
    return latest(require_keys(raw, ["cst_id"]), ["cst_id"], order)


def customers_table(spark: SparkSession, root: str, base: DataFrame) -> DataFrame:
    """The current silver customers (without the load timestamp)."""
    ledger = FileLedger(spark, root)
    raw = _committed_state(ledger, ledger.last_seq(), base)
    stamped = silver.silver_customers(raw, dt.datetime(1970, 1, 1))
    return stamped.drop("dwh_create_date")


def each_line_once(rows: DataFrame) -> DataFrame:
    """Rows without a ``line``, and one row for each text of the others."""
    return rows.where("line is null").unionByName(rows.where("line is not null").dropDuplicates(["line"]))


def merge_products(
    spark: SparkSession, root: str, base: DataFrame, lines: DataFrame
) -> DataFrame:
    """Add delivered product versions and rebuild the affected histories.

    Each line text counts once, and a new version closes the one before it on
    the day before its start.  The state holds raw rows and histories in ranges
    of product codes, so a batch reads and writes only the ranges of its own
    products and keeps the folders of all others.
    """
    ledger = FileLedger(spark, root)
    last = ledger.last_seq()
    new = ledger.new_lines(lines)
    if ledger.up_to_date(new):
        return products_table(spark, root, base)
    seq, code = last + 1, product_code("prd_key")
    rows = feeds.feed_rows(feeds.parse_lines(new), PRODUCT_FEED, keep=("line",))
    if last:
        state = load_versions(spark, f"{ledger.root}/state/seq={last}")
        ranges = parts.ranges_of(state["rows"])
        touched = part_names(rows, key_range(code, ranges))
        before, state = state["rows"].read(spark, touched), {n: v.without(touched) for n, v in state.items()}
    else:
        before, state = base.select(F.lit(None).cast("string").alias("line"), *base.columns), {}
        ranges = 1 + base.count() // parts.RANGE_ROWS
    kept = each_line_once(before.unionByName(rows))
    raw = write_parts(kept, key_range(code, ranges), f"{ledger.root}/rows/seq={seq}")
    built = _product_history(raw.read(spark).drop("line"))
    history = write_parts(built, key_range("prd_key", ranges), f"{ledger.root}/history/seq={seq}")
    new_parts = {"rows": raw, "history": history}
    merged = {name: state[name].plus(v) if state else v for name, v in new_parts.items()}
    save_versions(spark, merged, f"{ledger.root}/state/seq={seq}")
    _quarantine(ledger, seq, new, PRODUCT_FEED)
    ledger.commit(seq, new)
    return products_table(spark, root, base)


def _product_history(raw: DataFrame) -> DataFrame:
    return silver.silver_products(raw, dt.datetime(1970, 1, 1)).drop("dwh_create_date")


def products_table(spark: SparkSession, root: str, base: DataFrame) -> DataFrame:
    """The current silver product history (without the load timestamp)."""
    ledger = FileLedger(spark, root)
    last = ledger.last_seq()
    if last == 0:
        return _product_history(base)
    return load_versions(spark, f"{ledger.root}/state/seq={last}")["history"].read(spark)
