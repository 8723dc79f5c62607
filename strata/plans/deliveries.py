"""Bring silver and the star schema up to date from delivered feed lines.

The warehouse starts from a full load (run ``full``).  Each call lands the files
that are new and writes run ``delivered-<n>``, which keeps every part of the
tables before it that the delivery does not touch (see
:mod:`strata.sources.parts`):

- customers, products and ERP rows lie in ranges of their key; only ranges
  with delivered keys are settled and cleaned again;
- sales lie in months; new lines are added to theirs, and are only compared
  with earlier deliveries of these months to leave out what was sent before;
- a customer keeps its key for good: new customers get the next numbers;
- of the fact, new lines are joined with the dimensions, and so are old lines
  whose customer or product now has more or fewer rows; only their months are
  written again.  The rows that come and go are logged, which tells what changed
  without comparing the whole fact.

Silver and gold of a run are published together.  A stopped call, repeated,
goes on where it stopped:

- files count as landed once the ledger names them;
- layers that a run has written are not written again;
- readers keep the earlier run until the new one is published.

How delivered lines change silver:

- customers: the newest row per id wins, among old and delivered rows alike;
- products: new versions close the ones before them;
- sales: each line text is added once, however often it is sent;
- demographics, locations and categories: the newest delivered line of a key
  replaces all rows of that key; lines without a key are ignored.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import product_code, strip_chars, strip_prefix
from strata.operators.dimensional import bounded_broadcast, lookup
from strata.operators.history import latest
from strata.operators.ordering import sequence_rows
from strata.plans import gold, loads, silver
from strata.plans.incremental import FileLedger, each_line_once, newest_customers
from strata.sources import feeds
from strata.sources import parts as shared
from strata.sources import publish as pub
from strata.sources.parts import Version, key_range, load_versions, part_names, save_versions, write_parts
from strata.sources.schemas import BRONZE, DELIVERED_FEEDS
from strata.sources.storage import materialize

FULL = "full"
_LAYERS = ("silver", "gold")
_ARRIVAL = ("received_at", "file_name", "line_no")
_CARRIED = "received_at timestamp, file_name string, line_no long, line string"
SALES = "crm_sales_details"
# The rows that each run added to the fact (copies = 1) or took from it (-1).
FACT_LOG = "fact_sales_log"


@dataclass(frozen=True)
class Keyed:
    """A table whose rows are settled key by key."""

    column: str  # the key in silver
    value: Column  # the same from a raw row
    settle: Callable[[DataFrame], DataFrame]  # the rows that count, of base and delivered ones


def _newest_delivered(rows: DataFrame) -> DataFrame:
    """The newest delivered row of a key, or all base rows of a key without one."""
    delivered = rows.where(F.col("line").isNotNull() & F.col("__key").isNotNull())
    newest = latest(delivered, ["__key"], [F.col(c).desc() for c in _ARRIVAL])
    base = rows.where(F.col("line").isNull())
    return base.join(newest.select("__key"), "__key", "left_anti").unionByName(newest)


def keyed_tables() -> dict[str, Keyed]:
    return {
        "crm_cust_info": Keyed("cst_id", F.col("cst_id"), newest_customers),
        "crm_prd_info": Keyed("prd_key", product_code("prd_key"), each_line_once),
        "erp_cust_az12": Keyed("cid", strip_prefix("cid", "NAS"), _newest_delivered),
        "erp_loc_a101": Keyed("cid", strip_chars("cid", "-"), _newest_delivered),
        "erp_px_cat_g1v2": Keyed("id", F.col("id"), _newest_delivered),
    }


def _month(date: str) -> Column:
    return F.coalesce(F.date_format(date, "'m'yyyy-MM"), F.lit("undated"))


@dataclass
class Run:
    """One run over the warehouse: where its tables lie, and those of the run before."""

    spark: SparkSession
    root: str
    run_id: str
    before: dict[str, Version]
    lines: DataFrame | None  # parsed lines of this delivery; none in the full load
    as_of: dt.date

    def __post_init__(self) -> None:
        self.loaded_at = dt.datetime.now().replace(microsecond=0)
        self.done: dict[str, Version] = {}

    def write(self, layer: str, name: str, rows: DataFrame, part: Column | str, gather: bool = True) -> Version:
        return write_parts(rows, part, pub.table_path(self.root, layer, self.run_id, name), gather)

    def renew(
        self, layer: str, name: str, rows: DataFrame, part: Column, parts: set[str], gather: bool = True
    ) -> Version:
        """The table with ``rows`` in place of all rows of ``parts``."""
        new = self.write(layer, name, rows, part, gather)
        return self.before[name].without(parts).plus(new) if name in self.before else new

    def extend(self, layer: str, name: str, rows: DataFrame, part: Column) -> Version:
        """The table with ``rows`` added; parts in many folders are joined into one."""
        if name not in self.before:
            return self.write(layer, name, rows, part)
        old = self.before[name]
        crowded = old.crowded()
        if crowded:
            rows = rows.unionByName(old.read(self.spark, crowded))
        return old.without(crowded).plus(self.write(layer, name, rows, part))

    def delivered(self, table: str) -> DataFrame | None:
        """The good lines of a table's feed in this delivery, or None if there are none."""
        if self.lines is None:
            return None
        feed = next(f for f, t in DELIVERED_FEEDS.items() if t == table)
        rows = feeds.feed_rows(self.lines, feed, keep=(*_ARRIVAL, "line"))
        return None if rows.isEmpty() else rows


def _silver_keyed(run: Run, name: str, table: Keyed, base: DataFrame) -> None:
    """Settle and clean the ranges of a table that have delivered rows."""
    raw = f"{name}_rows"
    new = run.delivered(name)
    ranges = shared.ranges_of(run.before[raw]) if raw in run.before else 1 + base.count() // shared.RANGE_ROWS
    if run.lines is None:
        carried = [F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in _CARRIED.split(", ")]
        rows, parts = base.select(*carried, *base.columns).withColumn("__key", table.value), set()
    elif new is None:
        run.done |= {name: run.before[name], raw: run.before[raw]}
        return
    else:
        new = new.withColumn("__key", table.value)
        parts = part_names(new, key_range("__key", ranges))
        rows = run.before[raw].read(run.spark, parts).unionByName(new)
    kept = run.renew("silver", raw, table.settle(rows), key_range("__key", ranges), parts)
    changed = kept.only(run.before[raw]) if raw in run.before else kept
    cleaned = silver.build_table(
        name,
        changed.read(run.spark).select(*[f.name for f in BRONZE[name].fields]),
        run.loaded_at,
        as_of=run.as_of,
        strict=False,
    )
    run.done |= {name: run.renew("silver", name, cleaned, key_range(table.column, ranges), parts), raw: kept}


def _silver_sales(run: Run, base: DataFrame) -> None:
    """Add delivered sales lines to their months, each text once."""
    month = _month("sls_order_dt")
    stamp = silver.stamp(run.loaded_at)
    seen = f"{SALES}_lines"
    if run.lines is None:
        cleaned = base.select(*silver.sales_columns(strict=False), stamp)
        run.done[SALES] = run.write("silver", SALES, cleaned, month, gather=False)
        line = [T.StructField("line", T.StringType()), T.StructField("sls_order_dt", T.DateType())]
        run.done[seen] = Version(T.StructType(line), ())
        return
    new = run.delivered(SALES)
    if new is None:
        run.done |= {SALES: run.before[SALES], seen: run.before[seen]}
        return
    rows = new.dropDuplicates(["line"]).select("line", *silver.sales_columns(strict=False))
    # The same text always has the same month, so other months need not be read.
    earlier = run.before[seen].read(run.spark, part_names(rows, month)).select("line")
    fresh = rows.join(earlier, "line", "left_anti")
    run.done[SALES] = run.extend("silver", SALES, fresh.select(*rows.columns[1:], stamp), month)
    run.done[seen] = run.extend("silver", seen, fresh.select("line", "sls_order_dt"), month)


def write_silver(run: Run, bronze: dict[str, DataFrame]) -> None:
    """All silver tables of the run, written side by side."""
    with ThreadPoolExecutor() as pool:
        jobs = [pool.submit(_silver_sales, run, bronze[SALES])]
        jobs += [pool.submit(_silver_keyed, run, n, table, bronze[n]) for n, table in keyed_tables().items()]
        for job in jobs:
            job.result()


def _customer_keys(run: Run) -> Version:
    """Every customer's key: the keys so far, and the next numbers for new customers.

    The full load numbers customers by id.  Later ones follow in the order of
    their earliest line, by arrival, file and id.
    """
    name = "customer_keys"
    now = run.done["crm_cust_info"]
    if run.lines is None:
        ids = now.read(run.spark).select(F.col("cst_id").alias("customer_id"), F.lit(None).cast("string").alias("first_file"))
        order, count = [F.col("customer_id")], 0
    else:
        new = run.delivered("crm_cust_info")
        if new is None:
            return run.before[name]
        count = run.before[name].rows
        first = F.min(F.struct("received_at", "file_name"))
        ids = new.where("cst_id is not null").groupBy(F.col("cst_id").alias("customer_id")).agg(first.alias("first"))
        ids = ids.join(run.before[name].read(run.spark).select("customer_id"), "customer_id", "left_anti")
        ids = ids.select("customer_id", F.col("first.file_name").alias("first_file"), "first.received_at")
        order = [F.col("received_at"), F.col("first_file"), F.col("customer_id")]
    numbered = sequence_rows(ids, order, "n")
    keys = numbered.select("customer_id", (F.col("n") + count).alias("customer_key"), "first_file")
    return run.extend("gold", name, keys, F.lit("all"))


def _fan_out_changed(run: Run, name: str, key: str) -> DataFrame | None:
    """The keys that have more or fewer rows in a dimension than before; None if it is the same."""
    old, new = run.before[name], run.done[name]
    if old == new:
        return None
    sides = [v.read(run.spark).select(key, F.lit(sign).alias("n")) for v, sign in ((old.only(new), -1), (new.only(old), 1))]
    changed = sides[0].unionByName(sides[1]).groupBy(key).agg(F.sum("n").alias("n"))
    return materialize(changed.where("n <> 0 and " + key + " is not null").select(key), "changed-keys")


def _by_match(rows: DataFrame, product: str, products: DataFrame, customers: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """``rows`` that keep their match in the dimensions, and those to join again.

    The former have one of ``products`` and none of ``customers``.
    """
    marked = lookup(rows, products.select(F.col("product_key").alias("__product")), F.col(product) == F.col("__product"))
    keeps = F.col("__product").isNotNull()
    if customers is not None:
        marked = lookup(marked, customers.select(F.col("customer_id").alias("__customer")), F.col("sls_cust_id") == F.col("__customer"))
        keeps &= F.col("__customer").isNull()
    return marked.where(keeps).select(*rows.columns), marked.where(~keeps).select(*rows.columns)


def _no_log(fact: Version) -> Version:
    return Version(T.StructType([*fact.columns.fields, T.StructField("copies", T.IntegerType())]), ())


def _fact(run: Run) -> tuple[Version, Version]:
    """The fact and its log, joined anew only for new lines and for old ones whose match may have changed."""
    spark = run.spark
    dims = [run.done[name].read(spark) for name in ("dim_products", "dim_customers")]
    sales, month = run.done[SALES], _month("order_date")
    if run.lines is None:
        # Sales lie in files by month already.
        fact = run.write("gold", "fact_sales", gold.fact_sales(sales.read(spark), *dims), month, gather=False)
        return fact, _no_log(fact)
    old, fact = run.before[SALES], run.before["fact_sales"]
    log = run.before.get(FACT_LOG, _no_log(fact))
    # Months that were joined into one folder hold old lines beside new ones.
    mixed = {p.part for p in old.only(sales).pieces}
    again = fact.crowded()
    links = {"sls_cust_id": ("dim_customers", "customer_id"), "sls_prd_key": ("dim_products", "product_key")}
    changed = {name: _fan_out_changed(run, name, key) for name, key in links.values()}
    for column, (name, key) in links.items():
        if changed[name] is not None:
            lines = old.read(spark).select(column, "sls_order_dt")
            hit = lines.join(bounded_broadcast(changed[name]), F.col(column) == F.col(key), "left_semi")
            again |= part_names(hit, _month("sls_order_dt"))
    again -= mixed
    added = sales.only(old).without(mixed)
    if not again and not mixed and not added.pieces:
        return fact, log
    # A row of the fact does not tell which unknown product it had, so these are joined again too.
    products = run.before["dim_products"].read(spark).select("product_key").distinct()
    if changed["dim_products"] is not None:
        products = products.join(changed["dim_products"], "product_key", "left_anti")
    match = (materialize(products, "kept-products"), changed["dim_customers"])
    kept, gone = _by_match(fact.read(spark, again), "product_key", *match)
    lines = _by_match(old.read(spark, again), "sls_prd_key", *match)[1]
    lines = lines.unionByName(sales.read(spark, mixed)).unionByName(added.read(spark))
    new = gold.fact_sales(lines, *dims).withColumn("copies", F.lit(1))
    gone = gone.unionByName(fact.read(spark, mixed)).withColumn("copies", F.lit(-1))
    logged = run.write("gold", FACT_LOG, new.unionByName(gone), "all")
    new = logged.read(spark).where("copies = 1").withColumn("__month", month).hint("rebalance", "__month")
    new = new.drop("copies", "__month")
    return run.renew("gold", "fact_sales", kept.unionByName(new), month, again | mixed, gather=False), log.plus(logged)


def write_gold(run: Run) -> None:
    """The star over the silver tables of the run, with permanent customer keys."""
    now = run.done

    def same(*names: str) -> bool:
        return all(n in run.before and run.before[n] == now[n] for n in names)

    people = ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")
    now["customer_keys"] = _customer_keys(run)
    if same(*people):
        now["dim_customers"] = run.before["dim_customers"]
    else:
        rows = gold.customer_rows(*(now[n].read(run.spark) for n in people))
        keyed = gold.with_permanent_keys(rows, now["customer_keys"].read(run.spark))
        now["dim_customers"] = run.write("gold", "dim_customers", keyed, "all")
    goods = ("crm_prd_info", "erp_px_cat_g1v2")
    if same(*goods):
        now["dim_products"] = run.before["dim_products"]
    else:
        products = gold.dim_products(*(now[n].read(run.spark) for n in goods))
        now["dim_products"] = run.write("gold", "dim_products", products, "all")
    now["fact_sales"], now[FACT_LOG] = _fact(run)


def _write_run(run: Run, bronze: dict[str, DataFrame]) -> None:
    """Write silver and gold of a run, as far as not yet written, and publish both."""
    tables = {"silver": loads.BRONZE_TABLES, "gold": loads.GOLD_TABLES}
    for layer in _LAYERS:
        folder = pub.versions_path(run.root, layer, run.run_id)
        if pub.is_written(run.spark, run.root, layer, run.run_id):
            run.done |= load_versions(run.spark, folder)
            continue
        started, earlier = time.monotonic(), set(run.done)
        try:
            write_silver(run, bronze) if layer == "silver" else write_gold(run)
        except Exception as exc:
            failed = pub.failed_table(f"{layer} refresh", started, exc)
            pub.append_audit(run.spark, run.root, run.run_id, layer, [failed])
            raise
        save_versions(run.spark, {n: v for n, v in run.done.items() if n not in earlier}, folder)
        seconds = time.monotonic() - started
        results = [pub.TableResult(n, run.done[n].rows, seconds, "ok") for n in tables[layer]]
        pub.append_audit(run.spark, run.root, run.run_id, layer, results)
        pub.write_manifest(run.spark, run.root, layer, run.run_id, results)
    pub.publish(run.spark, run.root, _LAYERS, run.run_id)


def versions(spark: SparkSession, root: str, run_id: str) -> dict[str, Version]:
    """All silver and gold tables of a run, with the tables that the next run goes on from."""
    return reduce(dict.__or__, (load_versions(spark, pub.versions_path(root, layer, run_id)) for layer in _LAYERS))


def _run_name(seq: int) -> str:
    return f"delivered-{seq:06}" if seq else FULL


def refresh_star(
    spark: SparkSession,
    root: str,
    bronze: dict[str, DataFrame],
    lines: DataFrame,
    as_of: dt.date = silver.DEFAULT_AS_OF,
) -> DataFrame:
    """Apply the delivered ``lines`` not yet applied to the warehouse at ``root``.

    ``bronze`` holds the six tables of the full load, which is made first if the
    warehouse has none.  Bad lines go to ``<root>/deliveries/quarantine``.
    Returns :func:`changes` since the full load.
    """
    root = root.rstrip("/")
    ledger = FileLedger(spark, f"{root}/deliveries")

    def catch_up() -> int:
        """Write the runs of all landed deliveries; returns the last one's number."""
        current, last = pub.current_run(spark, root, "gold"), ledger.last_seq()
        following = 0 if current is None else int(current.removeprefix("delivered-").replace(FULL, "0")) + 1
        for seq in range(following, last + 1):
            before = versions(spark, root, _run_name(seq - 1)) if seq else {}
            landed = spark.read.parquet(f"{ledger.root}/lines/seq={seq}") if seq else None
            _write_run(Run(spark, root, _run_name(seq), before, landed, as_of), bronze)
        return last

    with shared.open_files(spark):
        catch_up()
    new = ledger.new_lines(lines)
    if not ledger.up_to_date(new):
        seq = ledger.last_seq() + 1
        ledger.write("lines", seq, feeds.parse_lines(new))
        landed = spark.read.parquet(f"{ledger.root}/lines/seq={seq}")
        ledger.write("quarantine", seq, feeds.quarantine(landed))
        ledger.commit(seq, new)
    with shared.open_files(spark):
        last = catch_up()
    return changes(spark, root, FULL, _run_name(last))


def changes(spark: SparkSession, root: str, before: str, after: str) -> DataFrame:
    """Per silver and gold table, the rows of two runs and those only in one of them.

    Repeated rows count each time.  The load timestamp and the customer key are
    left out of the comparison, and so is what both runs share.  Of the fact, only
    the logged rows are compared.
    """
    names = {"silver": loads.BRONZE_TABLES, "gold": loads.GOLD_TABLES}
    first, second = versions(spark, root, before), versions(spark, root, after)
    parts = []
    for layer, name in ((layer, name) for layer in _LAYERS for name in names[layer]):
        old, new = first[name], second[name]
        columns = [c for c in new.columns.names if c not in ("dwh_create_date", "customer_key")]
        # A full load of an earlier release has no log, so its whole fact is compared.
        logged = name == "fact_sales" and FACT_LOG in first
        a, b, copies = (first[FACT_LOG], second[FACT_LOG], F.col("copies")) if logged else (old, new, F.lit(1))
        sides = ((a.only(b), -1), (b.only(a), 1))
        both = reduce(
            DataFrame.unionByName, (v.read(spark).select(*columns, (copies * sign).alias("__sign")) for v, sign in sides)
        )
        gained = both.groupBy(*columns).agg(F.sum("__sign").alias("gained"))

        def total(value: Column) -> Column:
            return F.coalesce(F.sum(value), F.lit(0)).cast("long")

        parts.append(
            gained.agg(
                total(F.greatest("gained", F.lit(0))).alias("added"),
                total(F.greatest(-F.col("gained"), F.lit(0))).alias("removed"),
            ).select(
                F.lit(layer).alias("layer"),
                F.lit(name).alias("table_name"),
                F.lit(old.rows).cast("long").alias("rows_before"),
                F.lit(new.rows).cast("long").alias("rows_after"),
                "added",
                "removed",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def customer_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's permanent key, the file that first named it, and its number of sales lines.

    The file is NULL for customers of the full load.
    """
    tables = versions(spark, root, pub.current_run(spark, root, "gold"))
    lines = tables[SALES].read(spark).groupBy(F.col("sls_cust_id").alias("customer_id")).agg(F.count("*").alias("lines"))
    return (
        tables["customer_keys"]
        .read(spark)
        .join(lines, "customer_id", "left")
        .select("customer_id", "customer_key", "first_file", F.coalesce("lines", F.lit(0)).alias("lines"))
    )
