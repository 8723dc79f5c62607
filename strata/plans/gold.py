"""Gold layer: the star schema over one silver run.

- ``dim_customers``: silver customers with ERP birth date, gender and country
  and a gapless surrogate key in customer id order;
- ``dim_products``: current product versions with their category;
- ``fact_sales``: every silver sales line with the product key of its current
  product and the customer surrogate key.

ERP tables are not deduplicated, so repeated ERP ids multiply dimension rows
and, through them, fact rows; ``dq_relationships`` exposes that fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import prefer
from strata.operators.dimensional import lookup
from strata.operators.history import current
from strata.operators.ordering import sequence_rows
from strata.sources.storage import materialize

CUSTOMER_ORDER = [
    "customer_id",
    "customer_number",
    "firstname",
    "lastname",
    "marital_status",
    "gender",
    "create_date",
    "birthdate",
    "country",
]


# So many pairs of a customer's key and id are broadcast; they take some 100 MB.
_KEY_ROWS = 2_000_000

# Bits of a permanent key that number the customer; higher ones number its rows.
_KEY_BITS = 40


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The customer dimension without keys: one row per customer and matching ERP rows.

    Each customer is matched by exact customer number to every demographics
    row and every location row; the CRM gender wins unless it is 'n/a'.
    """
    demo = demographics.select(
        F.col("cid").alias("__demo_cid"), F.col("bdate"), F.col("gen").alias("__erp_gen")
    )
    loc = locations.select(F.col("cid").alias("__loc_cid"), F.col("cntry"))
    merged = lookup(customers, demo, F.col("cst_key") == F.col("__demo_cid"))
    merged = lookup(merged, loc, F.col("cst_key") == F.col("__loc_cid"))
    return merged.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("firstname"),
        F.col("cst_lastname").alias("lastname"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer("cst_gndr", "__erp_gen").alias("gender"),
        F.col("cst_create_date").alias("create_date"),
        F.col("bdate").alias("birthdate"),
        F.col("cntry").alias("country"),
    )


def _numbered(rows: DataFrame, name: str) -> DataFrame:
    return sequence_rows(rows, [F.col(c).asc_nulls_last() for c in CUSTOMER_ORDER], name)


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension: :func:`customer_rows` with a gapless key.

    The surrogate key numbers all rows 1..n by every column in order, without a
    single-partition window (see :func:`strata.operators.ordering.sequence_rows`).
    """
    keyed = _numbered(customer_rows(customers, demographics, locations), "customer_key")
    return keyed.select("customer_key", *CUSTOMER_ORDER)


def with_permanent_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """:func:`customer_rows` with the stored ``customer_key`` of each ``customer_id``.

    If repeated ERP rows give a customer several rows, the first has the stored
    key, and the others have it plus a multiple of 2 ** 40, so that every row
    has its own.  No other customer's rows change a key.
    """
    per_customer = rows.groupBy("customer_id").agg(F.count("*").alias("__n"))
    counted = materialize(rows.join(per_customer, "customer_id"), "customer-rows")
    single = counted.where("__n = 1").withColumn("__copy", F.lit(0).cast("long"))
    # Repeated rows are numbered together, so that no task holds all of one customer.
    repeated = materialize(_numbered(counted.where("__n > 1"), "__at"), "customer-copies")
    first = repeated.groupBy("customer_id").agg(F.min("__at").alias("__first"))
    copies = repeated.join(first, "customer_id").withColumn("__copy", F.col("__at") - F.col("__first"))
    key = F.col("customer_key") + F.shiftleft("__copy", _KEY_BITS)
    joined = single.unionByName(copies.drop("__at", "__first")).join(keys, "customer_id")
    return joined.select(key.alias("customer_key"), *CUSTOMER_ORDER)


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension: current versions (open end date) with their category.

    A code filed under two categories, or with an undated version, has
    several current rows; a repeated category id repeats the product.
    """
    cats = categories.select(
        F.col("id").alias("__cat_id"), F.col("cat"), F.col("subcat"), F.col("maintenance")
    )
    matched = lookup(current(products, "prd_end_dt"), cats, F.col("cat_id") == F.col("__cat_id"))
    return matched.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_key"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("line"),
    )


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales fact: each silver line with its product and customer keys.

    The product match ignores the order date (today's version).  Orphan lines
    are kept with NULL keys.  Both dimensions are broadcast when their checked
    size allows, which leaves the sales scan map-only; otherwise the joins
    shuffle and adaptive execution splits the hot product and customer keys.
    """
    prod = products.select(F.col("product_key"))
    cust = customers.select(F.col("customer_key"), F.col("customer_id"))
    lines = lookup(sales, prod, F.col("sls_prd_key") == F.col("product_key"))
    lines = lookup(lines, cust, F.col("sls_cust_id") == F.col("customer_id"), _KEY_ROWS)
    return lines.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("product_key"),
        F.col("customer_key"),
        F.col("sls_cust_id"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price"),
    )


# The gold views in SQL over silver common table expressions (see
# ``strata.plans.silver.SILVER_CTES``).  Used to test the DataFrame builders.
DIM_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY customer_id ASC NULLS LAST,
            customer_number ASC NULLS LAST, firstname ASC NULLS LAST, lastname ASC NULLS LAST,
            marital_status ASC NULLS LAST, gender ASC NULLS LAST, create_date ASC NULLS LAST,
            birthdate ASC NULLS LAST, country ASC NULLS LAST) AS BIGINT) AS customer_key,
       *
FROM (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS firstname,
         c.cst_lastname AS lastname, c.cst_marital_status AS marital_status,
         coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender,
         c.cst_create_date AS create_date, d.bdate AS birthdate, l.cntry AS country
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON c.cst_key = d.cid
  LEFT JOIN silver_locations l ON c.cst_key = l.cid) t
"""

DIM_PRODUCTS_SQL = """
SELECT p.prd_id AS product_id, p.prd_key AS product_key, p.prd_nm AS product_name,
       p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory, c.maintenance,
       p.prd_cost AS cost, p.prd_line AS line
FROM silver_products p LEFT JOIN silver_categories c ON p.cat_id = c.id
WHERE p.prd_end_dt IS NULL
"""

FACT_SALES_SQL = """
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_cust_id,
       s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price
FROM silver_sales s
LEFT JOIN dim_products p ON s.sls_prd_key = p.product_key
LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
"""

GOLD_CTES = f"""
dim_customers AS ({DIM_CUSTOMERS_SQL}),
dim_products AS ({DIM_PRODUCTS_SQL}),
fact_sales AS ({FACT_SALES_SQL})
"""
