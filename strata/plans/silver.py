"""Silver layer: cleaned and conformed copies of the six bronze tables.

Every builder takes its bronze DataFrame and returns the silver rows,
stamped with one load timestamp (``loaded_at``) shared by the whole run.
Customers keep one current row per id; products keep every version with
rebuilt validity ranges; sales, demographics, locations and categories keep
one row per input row.  Only customers and products shuffle; the other four
are single projections.  ``beside`` names columns of the raw row that a silver row
was made from, to be kept next to it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import (
    COUNTRY,
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    category_id,
    decode,
    fill,
    int_to_date,
    null_after,
    product_code,
    repair_amount,
    repair_price,
    standardize,
    strip_chars,
    strip_prefix,
    trim_spaces,
)
from strata.operators.history import close_versions, latest, require_keys

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def stamp(loaded_at: dt.datetime):
    """The load timestamp column shared by every row of one run."""
    return F.lit(loaded_at).cast("timestamp_ntz").alias("dwh_create_date")


def silver_customers(
    raw: DataFrame, loaded_at: dt.datetime, beside: Sequence[Column] = ()
) -> DataFrame:
    """One current row per customer id, trimmed and decoded.

    Rows without an id are dropped.  The newest row by creation date wins and
    an undated row counts as newer than any dated one; ties fall to the raw
    key, names and codes in ascending order, NULLs last.
    """
    order = [F.col("cst_create_date").desc_nulls_first(), *_customer_ties()]
    newest = latest(require_keys(raw, ["cst_id"]), ["cst_id"], order)
    return newest.select(*_customer_columns(), stamp(loaded_at), *beside)


def _customer_ties() -> list:
    """The order that decides between customer rows of one date."""
    attributes = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")
    return [F.col(c).asc_nulls_last() for c in attributes]


def _customer_columns() -> list:
    """The cleaned customer columns."""
    return [
        F.col("cst_id").cast("long").alias("cst_id"),
        trim_spaces("cst_key").alias("cst_key"),
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        F.col("cst_create_date"),
    ]


def customer_versions(raw: DataFrame) -> DataFrame:
    """Every change of a customer's number, name, marital status or gender, dated.

    Of a customer's rows of one date, the one that :func:`silver_customers`
    would choose counts; undated rows are later than all dated ones.  A row that
    repeats the cleaned values before it adds no version.  Versions are numbered
    from 1 and end the day before the next begins; the end is open (NULL) for
    the last one and before an undated one.  The last is the current one and
    equals the customer's silver row.  Rows without an id are dropped.
    """
    per_date = latest(require_keys(raw, ["cst_id"]), ["cst_id", "cst_create_date"], _customer_ties())
    cleaned = per_date.select(*_customer_columns())
    # A customer has at most one row per calendar day here, however many arrived.
    in_order = Window.partitionBy("cst_id").orderBy(F.col("cst_create_date").asc_nulls_last())
    values = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    before = F.lag(F.struct(*values)).over(in_order)
    changes = cleaned.withColumn("__new", ~F.struct(*values).eqNullSafe(before)).where("__new")
    following = F.lead("cst_create_date").over(in_order)
    version = F.row_number().over(in_order)
    is_last = F.lead(F.lit(True)).over(in_order).isNull()
    return changes.select(
        "cst_id",
        version.alias("version"),
        *values,
        F.col("cst_create_date").alias("valid_from"),
        F.date_sub(following, 1).alias("valid_to"),
        is_last.alias("is_current"),
    )


def silver_products(
    raw: DataFrame, loaded_at: dt.datetime, beside: Sequence[Column] = ()
) -> DataFrame:
    """Every product version with category id, product code and validity.

    The validity window runs over the whole raw key, before the key is split,
    so a code filed under two categories keeps two histories.  The feed's own
    end date is ignored.
    """
    ties = ["prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]
    versions = close_versions(raw, "prd_key", "prd_start_dt", ties, "__end")
    return versions.select(
        F.col("prd_id").cast("long").alias("prd_id"),
        category_id("prd_key").alias("cat_id"),
        product_code("prd_key").alias("prd_key"),
        F.col("prd_nm"),
        fill("prd_cost", 0).cast("int").alias("prd_cost"),
        decode("prd_line", PRODUCT_LINE, fold_case=True).alias("prd_line"),
        F.col("prd_start_dt"),
        F.col("__end").alias("prd_end_dt"),
        stamp(loaded_at),
        *beside,
    )


def sales_columns(strict: bool = True) -> list:
    """The cleaned sales columns, computed from raw bronze values in one projection.

    Amount and price repairs both read the raw amount and price, so they must
    stay in the same ``select``.
    """
    return [
        trim_spaces("sls_ord_num").alias("sls_ord_num"),
        trim_spaces("sls_prd_key").alias("sls_prd_key"),
        F.col("sls_cust_id").cast("long").alias("sls_cust_id"),
        int_to_date("sls_order_dt", strict).alias("sls_order_dt"),
        int_to_date("sls_ship_dt", strict).alias("sls_ship_dt"),
        int_to_date("sls_due_dt", strict).alias("sls_due_dt"),
        repair_amount("sls_sales", "sls_quantity", "sls_price").cast("int").alias("sls_sales"),
        F.col("sls_quantity").cast("int").alias("sls_quantity"),
        repair_price("sls_sales", "sls_quantity", "sls_price", strict).alias("sls_price"),
    ]


def silver_sales(
    raw: DataFrame, loaded_at: dt.datetime, strict: bool = True, beside: Sequence[Column] = ()
) -> DataFrame:
    """Every sales line with trimmed keys, parsed dates and repaired amounts.

    Map-only: no shuffle.  In strict mode an impossible calendar date or a
    zero divisor fails the job; otherwise those values become NULL.
    """
    return raw.select(*sales_columns(strict), stamp(loaded_at), *beside)


def silver_demographics(
    raw: DataFrame,
    loaded_at: dt.datetime,
    as_of: dt.date = DEFAULT_AS_OF,
    beside: Sequence[Column] = (),
) -> DataFrame:
    """ERP demographics: 'NAS' prefix removed, future births nulled, gender standardized."""
    return raw.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_after("bdate", as_of).alias("bdate"),
        standardize("gen", ERP_GENDER).alias("gen"),
        stamp(loaded_at),
        *beside,
    )


def silver_locations(
    raw: DataFrame, loaded_at: dt.datetime, beside: Sequence[Column] = ()
) -> DataFrame:
    """ERP locations: dashes removed from ids, one spelling per country."""
    return raw.select(
        strip_chars("cid", "-").alias("cid"),
        standardize("cntry", COUNTRY).alias("cntry"),
        stamp(loaded_at),
        *beside,
    )


def silver_categories(
    raw: DataFrame, loaded_at: dt.datetime, beside: Sequence[Column] = ()
) -> DataFrame:
    """ERP product categories, unchanged, with the load timestamp."""
    return raw.select("id", "cat", "subcat", "maintenance", stamp(loaded_at), *beside)


def build_table(
    name: str,
    raw: DataFrame,
    loaded_at: dt.datetime,
    as_of: dt.date = DEFAULT_AS_OF,
    strict: bool = True,
    beside: Sequence[Column] = (),
) -> DataFrame:
    """The silver table of bronze table ``name``."""
    if name == "crm_cust_info":
        return silver_customers(raw, loaded_at, beside)
    if name == "crm_prd_info":
        return silver_products(raw, loaded_at, beside)
    if name == "crm_sales_details":
        return silver_sales(raw, loaded_at, strict, beside)
    if name == "erp_cust_az12":
        return silver_demographics(raw, loaded_at, as_of, beside)
    if name == "erp_loc_a101":
        return silver_locations(raw, loaded_at, beside)
    if name == "erp_px_cat_g1v2":
        return silver_categories(raw, loaded_at, beside)
    raise KeyError(name)


def build_silver(
    bronze: dict[str, DataFrame],
    loaded_at: dt.datetime,
    as_of: dt.date = DEFAULT_AS_OF,
    strict: bool = True,
) -> dict[str, DataFrame]:
    """All six silver tables, keyed by their bronze names."""
    return {
        name: build_table(name, raw, loaded_at, as_of=as_of, strict=strict)
        for name, raw in bronze.items()
    }


# The silver rows in SQL (without the load timestamp), over the bronze tables
# as views named after them.  Used to test the DataFrame builders.
SILVER_CUSTOMERS_SQL = """
SELECT cst_id,
       trim(cst_key, ' ') AS cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE trim(cst_marital_status, ' ') WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married'
            ELSE 'n/a' END AS cst_marital_status,
       CASE trim(cst_gndr, ' ') WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
            ELSE 'n/a' END AS cst_gndr,
       cst_create_date
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY cst_id
           ORDER BY cst_create_date DESC NULLS FIRST, cst_key ASC NULLS LAST,
                    cst_firstname ASC NULLS LAST, cst_lastname ASC NULLS LAST,
                    cst_marital_status ASC NULLS LAST, cst_gndr ASC NULLS LAST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL) t
WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = """
SELECT prd_id,
       replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
       substring(prd_key, 7) AS prd_key,
       prd_nm,
       CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       prd_start_dt,
       CAST(lead(prd_start_dt) OVER (
           PARTITION BY prd_key
           ORDER BY prd_start_dt ASC NULLS LAST, prd_id ASC NULLS LAST, prd_nm ASC NULLS LAST,
                    prd_cost ASC NULLS LAST, prd_line ASC NULLS LAST, prd_end_dt ASC NULLS LAST)
            - INTERVAL 1 DAY AS DATE) AS prd_end_dt
FROM crm_prd_info
"""

_SQL_DATE = """CASE WHEN {c} IS NULL OR {c} = 0 OR length(CAST({c} AS VARCHAR)) <> 8 THEN NULL
            ELSE CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"""

SILVER_SALES_SQL = f"""
SELECT trim(sls_ord_num, ' ') AS sls_ord_num,
       trim(sls_prd_key, ' ') AS sls_prd_key,
       sls_cust_id,
       {_SQL_DATE.format(c="sls_order_dt")} AS sls_order_dt,
       {_SQL_DATE.format(c="sls_ship_dt")} AS sls_ship_dt,
       {_SQL_DATE.format(c="sls_due_dt")} AS sls_due_dt,
       CAST(CASE WHEN sls_sales > 0 THEN sls_sales ELSE sls_quantity * abs(sls_price) END
            AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price <> 0 THEN abs(sls_price)
            ELSE trunc(abs(sls_sales) / nullif(sls_quantity, 0)) END AS INTEGER) AS sls_price
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = """
SELECT CASE WHEN starts_with(cid, 'NAS') THEN substring(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = """
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN upper(trim(cntry, ' ')) IN ('GERMANY', 'GE') THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA', 'UNITED STATES') THEN 'United States'
            WHEN upper(trim(cntry, ' ')) = 'AUSTRALIA' THEN 'Australia'
            WHEN upper(trim(cntry, ' ')) = 'CANADA' THEN 'Canada'
            WHEN upper(trim(cntry, ' ')) = 'FRANCE' THEN 'France'
            WHEN upper(trim(cntry, ' ')) = 'UNITED KINGDOM' THEN 'United Kingdom'
            ELSE 'n/a' END AS cntry
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = "SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2"

# Common table expressions naming each silver table, for SQL built on silver.
SILVER_CTES = f"""
silver_customers AS ({SILVER_CUSTOMERS_SQL}),
silver_products AS ({SILVER_PRODUCTS_SQL}),
silver_sales AS ({SILVER_SALES_SQL}),
silver_demographics AS ({SILVER_DEMOGRAPHICS_SQL}),
silver_locations AS ({SILVER_LOCATIONS_SQL}),
silver_categories AS ({SILVER_CATEGORIES_SQL})
"""

CUSTOMER_VERSIONS_SQL = """
WITH chosen AS (
  SELECT cst_id, trim(cst_key, ' ') AS cst_key, trim(cst_firstname, ' ') AS cst_firstname,
         trim(cst_lastname, ' ') AS cst_lastname,
         CASE trim(cst_marital_status, ' ') WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married'
              ELSE 'n/a' END AS cst_marital_status,
         CASE trim(cst_gndr, ' ') WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
              ELSE 'n/a' END AS cst_gndr,
         cst_create_date AS valid_from
  FROM crm_cust_info WHERE cst_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cst_id, cst_create_date
    ORDER BY crm_cust_info.cst_key ASC NULLS LAST, crm_cust_info.cst_firstname ASC NULLS LAST,
             crm_cust_info.cst_lastname ASC NULLS LAST,
             crm_cust_info.cst_marital_status ASC NULLS LAST,
             crm_cust_info.cst_gndr ASC NULLS LAST) = 1),
compared AS (
  SELECT *, row_number() OVER w = 1
         OR lag(cst_key) OVER w IS DISTINCT FROM cst_key
         OR lag(cst_firstname) OVER w IS DISTINCT FROM cst_firstname
         OR lag(cst_lastname) OVER w IS DISTINCT FROM cst_lastname
         OR lag(cst_marital_status) OVER w <> cst_marital_status
         OR lag(cst_gndr) OVER w <> cst_gndr AS is_new
  FROM chosen WINDOW w AS (PARTITION BY cst_id ORDER BY valid_from ASC NULLS LAST))
SELECT cst_id, CAST(row_number() OVER w AS INTEGER) AS version, cst_key, cst_firstname,
       cst_lastname, cst_marital_status, cst_gndr, valid_from,
       CAST(lead(valid_from) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to,
       row_number() OVER w = count(*) OVER (PARTITION BY cst_id) AS is_current
FROM compared WHERE is_new
WINDOW w AS (PARTITION BY cst_id ORDER BY valid_from ASC NULLS LAST)
"""
