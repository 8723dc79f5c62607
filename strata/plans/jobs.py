"""Named jobs: each takes a SparkSession and a folder of source tables.

The folder holds one Parquet table per source (``<name>.parquet``): the six
raw CRM and ERP tables (read as bronze) and ``feed_lines``, the delivered CSV
lines.  Every job reads what it needs from there, builds the warehouse layers
it depends on with the same builders the layer loads use, and returns a lazy
DataFrame.  Jobs that must write (layer loads, merges, streams) write under
the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import (
    baskets,
    checks,
    cleaning,
    deliveries,
    gold,
    incremental,
    loads,
    models,
    profile,
    reports,
    setup,
    silver,
)
from strata.sources.storage import materialize, read_source, scratch_path
from strata.streaming import feeds as streams

BRONZE_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def bronze_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six raw tables of the folder, read as bronze."""
    return {name: read_source(spark, data_dir, name) for name in BRONZE_TABLES}


class SilverRun(Mapping):
    """The six silver tables of one run, sharing one load timestamp.

    Each table is built when first used, so a job that needs one table does
    not pay for the others (some builders run Spark jobs while planning).
    """

    def __init__(self, spark: SparkSession, data_dir: str, strict: bool = False):
        self._spark, self._dir, self._strict = spark, data_dir, strict
        self._loaded_at = _now()
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            raw = read_source(self._spark, self._dir, name)
            self._built[name] = silver.build_table(name, raw, self._loaded_at, strict=self._strict)
        return self._built[name]

    def __iter__(self):
        return iter(BRONZE_TABLES)

    def __len__(self) -> int:
        return len(BRONZE_TABLES)


def silver_tables(spark: SparkSession, data_dir: str, strict: bool = False) -> SilverRun:
    """The six silver tables of one run (lenient by default), built on first use."""
    return SilverRun(spark, data_dir, strict)


def _silver(spark: SparkSession, data_dir: str, name: str, builder) -> DataFrame:
    return builder(read_source(spark, data_dir, name), _now())


# -- silver -----------------------------------------------------------------


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per customer id, trimmed and decoded."""
    return _silver(spark, data_dir, "crm_cust_info", silver.silver_customers)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product version with category id, product code and rebuilt validity."""
    return _silver(spark, data_dir, "crm_prd_info", silver.silver_products)


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient silver sales: impossible dates and zero divisors become NULL."""
    return _lenient_sales(spark, data_dir)


def silver_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERP demographics with conformed customer numbers, birth dates and genders."""
    return _silver(spark, data_dir, "erp_cust_az12", silver.silver_demographics)


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERP locations with conformed customer numbers and countries."""
    return _silver(spark, data_dir, "erp_loc_a101", silver.silver_locations)


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERP product categories, unchanged, with the load timestamp."""
    return _silver(spark, data_dir, "erp_px_cat_g1v2", silver.silver_categories)


# -- gold -------------------------------------------------------------------


def gold_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three gold tables built from one silver run."""
    s = silver_tables(spark, data_dir)
    # The dimensions are written once, as the gold load publishes them, so
    # the fact's size checks and joins read them instead of rebuilding them.
    customers = materialize(
        gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]),
        "dim-customers",
    )
    products = materialize(gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]), "dim-products")
    return {
        "dim_customers": customers,
        "dim_products": products,
        "fact_sales": gold.fact_sales(s["crm_sales_details"], products, customers),
    }


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension with its gapless surrogate key."""
    s = silver_tables(spark, data_dir)
    return gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension: current versions with their category."""
    s = silver_tables(spark, data_dir)
    return gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact with product and customer keys."""
    return gold_tables(spark, data_dir)["fact_sales"]


# -- quality checks ---------------------------------------------------------


def _check(table: str, fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(silver_tables(spark, data_dir)[table])

    job.__doc__ = fn.__doc__
    return job


dq_customer_key = _check("crm_cust_info", checks.dq_customer_key)
dq_customer_spaces = _check("crm_cust_info", checks.dq_customer_spaces)
dq_marital_domain = _check("crm_cust_info", checks.dq_marital_domain)
dq_product_key = _check("crm_prd_info", checks.dq_product_key)
dq_product_spaces = _check("crm_prd_info", checks.dq_product_spaces)
dq_product_cost = _check("crm_prd_info", checks.dq_product_cost)
dq_line_domain = _check("crm_prd_info", checks.dq_line_domain)
dq_product_dates = _check("crm_prd_info", checks.dq_product_dates)
dq_sales_dates = _check("crm_sales_details", checks.dq_sales_dates)
dq_sales_consistency = _check("crm_sales_details", checks.dq_sales_consistency)
dq_birthdate_range = _check("erp_cust_az12", checks.dq_birthdate_range)
dq_gender_domain = _check("erp_cust_az12", checks.dq_gender_domain)
dq_country_domain = _check("erp_loc_a101", checks.dq_country_domain)
dq_category_spaces = _check("erp_px_cat_g1v2", checks.dq_category_spaces)
dq_maintenance_domain = _check("erp_px_cat_g1v2", checks.dq_maintenance_domain)


def dq_raw_due_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw due dates that are not plausible yyyyMMdd integers."""
    return checks.dq_raw_due_date(read_source(spark, data_dir, "crm_sales_details"))


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphans, NULL references and repeated parent keys of the five relationships."""
    return checks.dq_relationships(silver_tables(spark, data_dir))


def dq_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per quality check with its reported rows and pass flag."""
    return checks.dq_scorecard(
        silver_tables(spark, data_dir), read_source(spark, data_dir, "crm_sales_details")
    )


def customer_crm_erp_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """How CRM customers match the two ERP customer tables."""
    s = silver_tables(spark, data_dir)
    return checks.customer_crm_erp_match(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


# -- reports ----------------------------------------------------------------


def _lenient_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.silver_sales(read_source(spark, data_dir, "crm_sales_details"), _now(), strict=False)


def _sales_report(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_lenient_sales(spark, data_dir))

    job.__doc__ = fn.__doc__
    return job


customer_sales_summary = _sales_report(reports.customer_sales_summary)
product_sales_summary = _sales_report(reports.product_sales_summary)
order_shipping_lead_times = _sales_report(reports.order_shipping_lead_times)
late_shipments = _sales_report(reports.late_shipments)
cohort_retention = _sales_report(reports.cohort_retention)
customer_rfm_segments = _sales_report(reports.customer_rfm_segments)
approx_distinct_customers_by_month = _sales_report(reports.approx_distinct_customers_by_month)
approx_order_value_quantiles = _sales_report(reports.approx_order_value_quantiles)
approx_top_products = _sales_report(reports.approx_top_products)


def sales_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly lines, quantity and revenue per category of today's product versions."""
    s = silver_tables(spark, data_dir)
    products = gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])
    return reports.sales_by_category_month(s["crm_sales_details"], products)


def sales_by_category_month_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per category of the version valid on each order date."""
    s = silver_tables(spark, data_dir)
    return reports.sales_by_category_month_point_in_time(
        s["crm_sales_details"], s["crm_prd_info"], s["erp_px_cat_g1v2"]
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-revenue product codes in each category."""
    s = silver_tables(spark, data_dir)
    products = gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])
    return reports.top_products_by_category(s["crm_sales_details"], products)


def sales_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly revenue, lines and distinct customers per customer country."""
    s = silver_tables(spark, data_dir)
    return reports.sales_by_country_year(
        s["crm_sales_details"], s["crm_cust_info"], s["erp_loc_a101"]
    )


def sales_by_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines, customers and revenue by country, gender and marital status."""
    g = gold_tables(spark, data_dir)
    return reports.sales_by_customer_profile(g["fact_sales"], g["dim_customers"])


def point_in_time_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sales line with the product version valid on its order date."""
    s = silver_tables(spark, data_dir)
    return reports.point_in_time_fact_sales(s["crm_sales_details"], s["crm_prd_info"])


def product_cost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost changes between consecutive versions of each product."""
    return reports.product_cost_changes(silver_products(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids grouped through shared customer numbers."""
    return reports.customer_identity_groups(read_source(spark, data_dir, "crm_cust_info"))


def repeated_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales lines delivered more than once, with copy counts."""
    return reports.repeated_sales_lines(read_source(spark, data_dir, "crm_sales_details"))


def customer_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a customer's number, name, marital status or gender, dated."""
    return silver.customer_versions(read_source(spark, data_dir, "crm_cust_info"))


def product_gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly gross margin per product at the cost valid on each order date."""
    s = silver_tables(spark, data_dir)
    return reports.product_gross_margin(s["crm_sales_details"], s["crm_prd_info"])


def product_pairs_in_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products bought in the same orders, with support and lift."""
    return baskets.product_pairs_in_orders(_lenient_sales(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each buying customer that they have not bought yet."""
    s = silver_tables(spark, data_dir)
    return baskets.product_recommendations(s["crm_sales_details"], s["crm_prd_info"])


def raw_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How full and how varied every column of the six raw feeds is, and its bounds."""
    return profile.feed_profile(bronze_tables(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many values of every silver column cleaning filled, emptied or altered."""
    return cleaning.cleaning_audit(bronze_tables(spark, data_dir))


def strict_load_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw value that makes a strict silver load fail, with the reason."""
    return cleaning.strict_load_blockers(bronze_tables(spark, data_dir))


# -- delivered feeds --------------------------------------------------------


# These jobs keep what they have applied in a state folder.  Called again with
# the same folder they go on where they stopped and apply only new files;
# without one they start from the given tables.


def feed_ingest_quarantine(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Land the delivered lines (good ones typed per feed, bad ones in
    quarantine) and return every data line's status: ok, field_count,
    bad_value or too_long."""
    lines = read_source(spark, data_dir, "feed_lines")
    return incremental.ingest_lines(spark, state or scratch_path(spark, "ingest"), lines)


def sales_incremental_append(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Silver sales after appending delivered lines exactly once."""
    base = read_source(spark, data_dir, "crm_sales_details")
    lines = read_source(spark, data_dir, "feed_lines")
    return incremental.append_sales(spark, state or scratch_path(spark, "sales-append"), base, lines)


def customer_feed_upsert(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Silver customers after merging delivered customer lines."""
    base = read_source(spark, data_dir, "crm_cust_info")
    lines = read_source(spark, data_dir, "feed_lines")
    return incremental.upsert_customers(
        spark, state or scratch_path(spark, "customer-upsert"), base, lines
    )


def product_history_merge(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """The product history after applying delivered versions."""
    base = read_source(spark, data_dir, "crm_prd_info")
    lines = read_source(spark, data_dir, "feed_lines")
    return incremental.merge_products(
        spark, state or scratch_path(spark, "product-merge"), base, lines
    )


def star_incremental_refresh(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Silver and gold after everything delivered since the full load: rows
    before and after, added and removed, per table.  ``state`` is the warehouse."""
    root = state or scratch_path(spark, "star")
    return deliveries.refresh_star(spark, root, bronze_tables(spark, data_dir), _all_lines(spark, data_dir))


def _all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered lines of all six feeds."""
    demographics = read_source(spark, data_dir, "demographics_feed_lines")
    return read_source(spark, data_dir, "feed_lines").unionByName(demographics)


def customer_permanent_keys(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Every customer's key in the star, which no later delivery changes, with
    the file that first named the customer and how many sales lines they have.
    ``state`` is the warehouse, which is brought up to date first."""
    root = state or scratch_path(spark, "star")
    star_incremental_refresh(spark, data_dir, root)
    return deliveries.customer_keys(spark, root)


# -- layer loads ------------------------------------------------------------


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from the folder's tables (as bronze) into a new warehouse
    folder, leniently, with one load timestamp; returns per-table status."""
    root = scratch_path(spark, "warehouse")
    return loads.load_silver(spark, root, bronze_tables(spark, data_dir), strict=False)


def warehouse_schema(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Create the typed tables and gold views of a warehouse (``state`` or a new
    one), and report per column how much of the folder's data would not fit."""
    setup.create_warehouse(spark, state or scratch_path(spark, "warehouse"))
    tables = {"bronze": bronze_tables(spark, data_dir), "silver": silver_tables(spark, data_dir)}
    return setup.schema_report(tables)


# -- streams ----------------------------------------------------------------


def _stream_folders(spark: SparkSession, label: str, state: str | None) -> tuple[str, str]:
    """The output folder of a stream and its checkpoint; a kept ``state`` folder resumes it."""
    out = state or scratch_path(spark, label)
    return out, f"{out}/_checkpoint"


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.read_feed_lines(spark, data_dir, pattern="feed_lines.parquet")


def sales_stream_ingest(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Stream delivered sales lines into a cleaned sales table (and bad lines
    into a quarantine table); returns the sales table."""
    out, checkpoint = _stream_folders(spark, "sales-stream", state)
    streams.ingest_sales(_feed_stream(spark, data_dir), f"{out}/sales", checkpoint)
    streams.quarantine_lines(
        _feed_stream(spark, data_dir), f"{out}/quarantine", f"{out}/_quarantine_checkpoint"
    )
    return spark.read.parquet(f"{out}/sales")


def sales_stream_daily_revenue(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """On-time daily revenue per order date, late lines counted apart."""
    out, checkpoint = _stream_folders(spark, "daily-revenue", state)
    streams.run_daily_revenue(_feed_stream(spark, data_dir), out, checkpoint)
    return streams.daily_revenue(spark, out)


def feed_arrival_monitor(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Files, data lines and bad lines per feed and arrival hour."""
    out, checkpoint = _stream_folders(spark, "arrival-monitor", state)
    streams.run_arrival_monitor(_feed_stream(spark, data_dir), out, checkpoint)
    return streams.arrival_monitor(spark, out)


def feed_resend_detection(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Delivered lines repeating an earlier line of their feed."""
    out, checkpoint = _stream_folders(spark, "resend-detection", state)
    streams.run_resend_detection(_feed_stream(spark, data_dir), out, checkpoint)
    return streams.resent_lines(spark, out)


# -- models -----------------------------------------------------------------


def demand_forecast_by_product_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next quarter's monthly quantity forecast per product code."""
    s = silver_tables(spark, data_dir)
    return models.demand_forecast_by_product_month(
        s["crm_sales_details"], s["crm_prd_info"], silver.DEFAULT_AS_OF
    )


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored customers of the 90-day repeat-purchase model."""
    s = silver_tables(spark, data_dir)
    return models.repeat_purchase_model(
        s["crm_sales_details"],
        s["crm_cust_info"],
        s["erp_cust_az12"],
        s["erp_loc_a101"],
        silver.DEFAULT_AS_OF,
    )


def customer_segments_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer segments from k-means on RFM and demographics."""
    s = silver_tables(spark, data_dir)
    return models.customer_segments_clustering(
        s["crm_sales_details"], s["crm_cust_info"], s["erp_cust_az12"], silver.DEFAULT_AS_OF
    )


# -- added monitoring jobs --------------------------------------------------


def dq_raw_customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated customer ids in the raw feed, with row counts."""
    return checks.dq_raw_customer_key(read_source(spark, data_dir, "crm_cust_info"))


def fact_sales_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the star covers the silver sales lines (orphans and fan-out)."""
    s = silver_tables(spark, data_dir)
    customers = gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    products = gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])
    fact = gold.fact_sales(s["crm_sales_details"], products, customers)
    return checks.fact_sales_coverage(s["crm_sales_details"], fact)
