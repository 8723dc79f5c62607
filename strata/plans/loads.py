"""Layer loads: bronze from CSV feeds, silver from bronze, checks and gold.

Each load writes its tables (concurrently) into a new run folder, appends per-table rows,
seconds, status and errors to the audit table, and publishes the run only if
every table was written (see :mod:`strata.sources.publish`).  A failed load
therefore changes no published table.  ``warehouse_refresh`` runs all layers
in order under one run id and publishes them together; restarted with the same
run id, it skips the layers that the run has already written.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from strata.plans import checks, gold, silver
from strata.sources import publish as pub
from strata.sources.csv_feeds import read_feed
from strata.sources.schemas import BRONZE, FEED_FILES, GOLD, SILVER, limit_text, require_schema

BRONZE_TABLES = tuple(BRONZE)
DIMENSIONS = ("dim_customers", "dim_products")
GOLD_TABLES = (*DIMENSIONS, "fact_sales")
LAYER_SCHEMAS = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}


def new_run_id() -> str:
    return dt.datetime.now().strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def _status_frame(spark: SparkSession, results: list[pub.TableResult], tables) -> DataFrame:
    """One row per table: rows and 'ok', or every row 'failed' with 0 rows."""
    failed = any(r.status != "ok" for r in results) or len(results) < len(tables)
    by_name = {r.table_name: r for r in results}
    rows = [
        (t, 0 if failed else by_name[t].rows, "failed" if failed else "ok") for t in tables
    ]
    return spark.createDataFrame(rows, "table_name string, rows bigint, status string")


def _write_tables(
    root: str, layer: str, run_id: str, names: tuple[str, ...], plan: Callable[[], dict[str, DataFrame]]
) -> list[pub.TableResult]:
    """Write the tables ``names`` that ``plan`` returns, as concurrent Spark jobs.

    An error in planning, or a table unlike its declared schema, fails them all.
    """
    started = time.monotonic()
    try:
        tables = plan()
        for name in names:
            require_schema(tables[name], LAYER_SCHEMAS[layer][name], name)
    except Exception as exc:
        return [pub.failed_table(name, started, exc) for name in names]
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        futures = [
            pool.submit(pub.write_table, tables[name], pub.table_path(root, layer, run_id, name), name)
            for name in names
        ]
        return [f.result() for f in futures]


def _finish_layer(
    spark: SparkSession,
    root: str,
    layer: str,
    run_id: str,
    names: tuple[str, ...],
    results: list[pub.TableResult],
    publish: bool,
) -> DataFrame:
    """Record the results in the audit and, if all are ok, mark the layer as
    written and ``publish`` it.  Returns the status of every table."""
    pub.append_audit(spark, root, run_id, layer, results)
    if len(results) == len(names) and all(r.status == "ok" for r in results):
        pub.write_manifest(spark, root, layer, run_id, results)
        if publish:
            pub.publish(spark, root, [layer], run_id)
    return _status_frame(spark, results, names)


def load_bronze(
    spark: SparkSession,
    source_dir: str,
    root: str,
    run_id: str | None = None,
    multiline: bool = False,
    publish: bool = True,
) -> DataFrame:
    """Load the six CSV feeds into bronze as one all-or-nothing refresh.

    Returns one row per bronze table (table_name, rows, status).
    """
    run_id = run_id or new_run_id()

    def plan() -> dict[str, DataFrame]:
        folder = source_dir.rstrip("/")
        return {
            name: read_feed(spark, f"{folder}/{FEED_FILES[name]}", BRONZE[name], multiline)
            for name in BRONZE_TABLES
        }

    results = _write_tables(root, "bronze", run_id, BRONZE_TABLES, plan)
    return _finish_layer(spark, root, "bronze", run_id, BRONZE_TABLES, results, publish)


def load_silver(
    spark: SparkSession,
    root: str,
    bronze: dict[str, DataFrame] | None = None,
    run_id: str | None = None,
    as_of: dt.date = silver.DEFAULT_AS_OF,
    loaded_at: dt.datetime | None = None,
    strict: bool = True,
    publish: bool = True,
    build: Callable[..., dict[str, DataFrame]] = silver.build_silver,
    max_text: int | None = None,
) -> DataFrame:
    """Rebuild the six silver tables from bronze with one load timestamp.

    ``bronze`` defaults to the current published bronze run.  In strict mode
    an impossible sales date or a zero divisor fails the whole load, and so does
    text of more than ``max_text`` characters where that is given.  ``build``
    makes the silver tables from the bronze ones.
    """
    run_id = run_id or new_run_id()
    loaded_at = loaded_at or dt.datetime.now().replace(microsecond=0)

    def plan() -> dict[str, DataFrame]:
        source = bronze or pub.read_layer(spark, root, "bronze", BRONZE_TABLES)
        tables = build(source, loaded_at, as_of=as_of, strict=strict)
        return {n: limit_text(t, max_text) for n, t in tables.items()} if max_text else tables

    results = _write_tables(root, "silver", run_id, BRONZE_TABLES, plan)
    return _finish_layer(spark, root, "silver", run_id, BRONZE_TABLES, results, publish)


def check_results(
    silver_tables: dict[str, DataFrame], bronze_sales: DataFrame, as_of: dt.date
) -> dict[str, DataFrame]:
    """Every silver quality check's rows, keyed by check name."""
    s = silver_tables
    return {
        "dq_customer_key": checks.dq_customer_key(s["crm_cust_info"]),
        "dq_customer_spaces": checks.dq_customer_spaces(s["crm_cust_info"]),
        "dq_marital_domain": checks.dq_marital_domain(s["crm_cust_info"]),
        "dq_product_key": checks.dq_product_key(s["crm_prd_info"]),
        "dq_product_spaces": checks.dq_product_spaces(s["crm_prd_info"]),
        "dq_product_cost": checks.dq_product_cost(s["crm_prd_info"]),
        "dq_product_dates": checks.dq_product_dates(s["crm_prd_info"]),
        "dq_line_domain": checks.dq_line_domain(s["crm_prd_info"]),
        "dq_raw_due_date": checks.dq_raw_due_date(bronze_sales),
        "dq_sales_dates": checks.dq_sales_dates(s["crm_sales_details"]),
        "dq_sales_consistency": checks.dq_sales_consistency(s["crm_sales_details"]),
        "dq_birthdate_range": checks.dq_birthdate_range(s["erp_cust_az12"], as_of),
        "dq_gender_domain": checks.dq_gender_domain(s["erp_cust_az12"]),
        "dq_country_domain": checks.dq_country_domain(s["erp_loc_a101"]),
        "dq_category_spaces": checks.dq_category_spaces(s["erp_px_cat_g1v2"]),
        "dq_maintenance_domain": checks.dq_maintenance_domain(s["erp_px_cat_g1v2"]),
    }


def run_checks(
    spark: SparkSession, root: str, run_id: str, as_of: dt.date = silver.DEFAULT_AS_OF
) -> DataFrame:
    """Store every check's rows for the silver run and append its scorecard,
    stamped with the run's load timestamp, to the scorecard history."""
    silver_tables = pub.read_layer(spark, root, "silver", BRONZE_TABLES, run_id)
    bronze_sales = pub.read_layer(spark, root, "bronze", ["crm_sales_details"], run_id)[
        "crm_sales_details"
    ]
    folder = f"{root.rstrip('/')}/quality/runs/{run_id}"
    for name, df in check_results(silver_tables, bronze_sales, as_of).items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
    loaded_at = silver_tables["crm_cust_info"].select(F.max("dwh_create_date")).scalar()
    card = checks.dq_scorecard(silver_tables, bronze_sales, as_of).select(
        F.lit(run_id).alias("run_id"), loaded_at.alias("loaded_at"), "*"
    )
    # The history has a folder per run, so a repeated run replaces its own part;
    # the run's scorecard is written last and marks the checks as stored.
    history = f"{root.rstrip('/')}/quality/scorecard_history/run_id={run_id}"
    card.drop("run_id").write.mode("overwrite").parquet(history)
    stored = spark.read.parquet(history).select(F.lit(run_id).alias("run_id"), "*")
    stored.write.mode("overwrite").parquet(f"{folder}/_scorecard")
    return spark.read.parquet(f"{folder}/_scorecard")


def load_gold(
    spark: SparkSession, root: str, run_id: str, silver_run: str, publish: bool = True
) -> DataFrame:
    """Write the star schema of one silver run: the dimensions, then the fact
    that reads them.  Returns one row per table (table_name, rows, status)."""

    def silver_of_run() -> dict[str, DataFrame]:
        return pub.read_layer(spark, root, "silver", BRONZE_TABLES, silver_run)

    def plan_dimensions() -> dict[str, DataFrame]:
        s = silver_of_run()
        return {
            "dim_customers": gold.dim_customers(
                s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]
            ),
            "dim_products": gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]),
        }

    def plan_fact() -> dict[str, DataFrame]:
        dims = pub.read_layer(spark, root, "gold", DIMENSIONS, run_id)
        sales = silver_of_run()["crm_sales_details"]
        return {"fact_sales": gold.fact_sales(sales, dims["dim_products"], dims["dim_customers"])}

    results = _write_tables(root, "gold", run_id, DIMENSIONS, plan_dimensions)
    if all(r.status == "ok" for r in results):
        results += _write_tables(root, "gold", run_id, ("fact_sales",), plan_fact)
    return _finish_layer(spark, root, "gold", run_id, GOLD_TABLES, results, publish)


def warehouse_refresh(
    spark: SparkSession,
    source_dir: str,
    root: str,
    run_id: str,
    as_of: dt.date = silver.DEFAULT_AS_OF,
    strict: bool = False,
    catalog: str | None = None,
) -> DataFrame:
    """Run the whole warehouse under ``run_id``: bronze, silver, checks and gold.

    Nothing is published before all of it is written; then one step publishes
    the three layers together, so readers never see layers of different runs.
    A stopped run, started again, skips the layers that it has written.  With
    ``catalog``, the tables are also registered in the databases
    ``<catalog>_bronze``, ``_silver`` and ``_gold``.  Returns (layer,
    table_name, rows) for every published table of the run.
    """

    def bronze_of_run() -> dict[str, DataFrame]:
        return pub.read_layer(spark, root, "bronze", BRONZE_TABLES, run_id)

    steps = {
        "bronze": lambda: load_bronze(spark, source_dir, root, run_id, publish=False),
        "silver": lambda: load_silver(
            spark, root, bronze_of_run(), run_id, as_of=as_of, strict=strict, publish=False
        ),
        "gold": lambda: load_gold(spark, root, run_id, run_id, publish=False),
    }
    for layer, step in steps.items():
        if layer == "gold" and not _checks_stored(spark, root, run_id):
            run_checks(spark, root, run_id, as_of)
        if not pub.is_written(spark, root, layer, run_id) and not step().where("status <> 'ok'").isEmpty():
            raise RuntimeError(f"{layer} load of run {run_id} failed; see the audit table")
    if not pub.is_published(spark, root, "gold", run_id):
        pub.publish(spark, root, pub.LAYERS, run_id)
    if catalog:
        for layer, names in (("bronze", BRONZE_TABLES), ("silver", BRONZE_TABLES), ("gold", GOLD_TABLES)):
            pub.register_layer(spark, root, layer, names, run_id, catalog)
    parts = [
        pub.manifest(spark, root, layer, run_id).select(F.lit(layer).alias("layer"), "table_name", "rows")
        for layer in ("bronze", "silver", "gold")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _checks_stored(spark: SparkSession, root: str, run_id: str) -> bool:
    try:
        spark.read.parquet(f"{root.rstrip('/')}/quality/runs/{run_id}/_scorecard")
        return True
    except AnalysisException:
        return False
