"""Declared schemas of the warehouse tables.

Schemas are fixed, never inferred.  Every column is nullable: the feeds carry
no keys or NOT NULL constraints, so uniqueness and completeness are checked
afterwards by the quality checks.  Text columns are limited to 50 characters
(``TEXT_LIMIT``) when a feed is loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Longest text the bronze and silver tables accept (VARCHAR(50) in the source DDL).
TEXT_LIMIT = 50


def _schema(spec: str) -> T.StructType:
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}

# Bronze: the six raw feeds, typed, in feed column order.
BRONZE = {
    "crm_cust_info": _schema(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    ),
    "crm_prd_info": _schema(
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt date, prd_end_dt date"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_cust_az12": _schema("cid string, bdate date, gen string"),
    "erp_loc_a101": _schema("cid string, cntry string"),
    "erp_px_cat_g1v2": _schema("id string, cat string, subcat string, maintenance string"),
}

# Feed files of each bronze table, relative to a source folder.
FEED_FILES = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_cust_az12": "source_erp/CUST_AZ12.csv",
    "erp_loc_a101": "source_erp/LOC_A101.csv",
    "erp_px_cat_g1v2": "source_erp/PX_CAT_G1V2.csv",
}

# Delivered feeds (the first two segments of a delivered file name) and the
# bronze table each one feeds.
DELIVERED_FEEDS = {
    "source_crm/sales_details": "crm_sales_details",
    "source_crm/cust_info": "crm_cust_info",
    "source_crm/prd_info": "crm_prd_info",
    "source_erp/CUST_AZ12": "erp_cust_az12",
    "source_erp/LOC_A101": "erp_loc_a101",
    "source_erp/PX_CAT_G1V2": "erp_px_cat_g1v2",
}

_STAMP = ", dwh_create_date timestamp_ntz"

SILVER = {
    "crm_cust_info": _schema(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date" + _STAMP
    ),
    "crm_prd_info": _schema(
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
        "prd_line string, prd_start_dt date, prd_end_dt date" + _STAMP
    ),
    "crm_sales_details": _schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int"
        + _STAMP
    ),
    "erp_cust_az12": _schema("cid string, bdate date, gen string" + _STAMP),
    "erp_loc_a101": _schema("cid string, cntry string" + _STAMP),
    "erp_px_cat_g1v2": _schema(
        "id string, cat string, subcat string, maintenance string" + _STAMP
    ),
}

GOLD = {
    "dim_customers": _schema(
        "customer_key bigint, customer_id bigint, customer_number string, firstname string, "
        "lastname string, marital_status string, gender string, create_date date, "
        "birthdate date, country string"
    ),
    "dim_products": _schema(
        "product_id bigint, product_key string, product_name string, category_id string, "
        "category string, subcategory string, maintenance string, cost int, line string"
    ),
    "fact_sales": _schema(
        "order_number string, product_key string, customer_key bigint, sls_cust_id bigint, "
        "order_date date, shipping_date date, due_date date, sales_amount int, quantity int, "
        "sls_price int"
    ),
}

FEED_LINES = _schema("file_name string, line_no bigint, received_at timestamp_ntz, line string")


def require_schema(df: DataFrame, schema: T.StructType, name: str) -> None:
    """Raise an error unless ``df`` has the declared columns and types, in order."""
    found, declared = ([(f.name, f.dataType.simpleString()) for f in s] for s in (df.schema, schema))
    if found != declared:
        raise ValueError(f"{name} has the columns {found}, not {declared}")


def limit_text(df: DataFrame, limit: int = TEXT_LIMIT) -> DataFrame:
    """``df``, but reading it fails on any text of more than ``limit`` characters."""

    def checked(name: str):
        value = F.col(name)
        message = F.concat(F.lit(f"{name} exceeds {limit} characters: "), value)
        return F.when(F.length(value) > limit, F.raise_error(message)).otherwise(value).alias(name)

    return df.select(*[checked(f.name) if isinstance(f.dataType, T.StringType) else f.name for f in df.schema])
