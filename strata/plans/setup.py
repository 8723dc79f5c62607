"""Set up a warehouse before its first load, and report which data would not fit.

``create_warehouse`` publishes the bronze and silver tables empty but typed, and
defines the star schema as views over silver, so that queries can be written
and run before any data arrives.  Later loads replace the empty tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources import publish as pub
from strata.sources.schemas import BRONZE, SILVER, TEXT_LIMIT

EMPTY = "empty"
LAYERS = {"bronze": BRONZE, "silver": SILVER}

# The star schema over silver tables whose names begin with {silver}.  Customer
# keys are numbered within blocks of 65,536 ids, each from where the one before
# ends, so that no task sorts all customers.
GOLD_VIEWS = {
    "dim_customers": """
        WITH merged AS (
          SELECT c.cst_id AS customer_id, c.cst_key AS customer_number,
                 c.cst_firstname AS firstname, c.cst_lastname AS lastname,
                 c.cst_marital_status AS marital_status,
                 coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender,
                 c.cst_create_date AS create_date, d.bdate AS birthdate, l.cntry AS country,
                 shiftright(c.cst_id, 16) AS id_block
          FROM {silver}crm_cust_info c
          LEFT JOIN {silver}erp_cust_az12 d ON c.cst_key = d.cid
          LEFT JOIN {silver}erp_loc_a101 l ON c.cst_key = l.cid),
        blocks AS (
          SELECT id_block, sum(customers) OVER (ORDER BY id_block) - customers AS earlier
          FROM (SELECT id_block, count(*) AS customers FROM merged GROUP BY id_block))
        SELECT earlier + row_number() OVER (
                 PARTITION BY id_block
                 ORDER BY customer_id, customer_number NULLS LAST, firstname NULLS LAST,
                          lastname NULLS LAST, marital_status NULLS LAST, gender NULLS LAST,
                          create_date NULLS LAST, birthdate NULLS LAST, country NULLS LAST
               ) AS customer_key,
               customer_id, customer_number, firstname, lastname, marital_status, gender,
               create_date, birthdate, country
        FROM merged JOIN blocks USING (id_block)""",
    "dim_products": """
        SELECT p.prd_id AS product_id, p.prd_key AS product_key, p.prd_nm AS product_name,
               p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory, c.maintenance,
               p.prd_cost AS cost, p.prd_line AS line
        FROM {silver}crm_prd_info p LEFT JOIN {silver}erp_px_cat_g1v2 c ON p.cat_id = c.id
        WHERE p.prd_end_dt IS NULL""",
    "fact_sales": """
        SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_cust_id,
               s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date,
               s.sls_due_dt AS due_date, s.sls_sales AS sales_amount, s.sls_quantity AS quantity,
               s.sls_price
        FROM {silver}crm_sales_details s
        LEFT JOIN {gold}dim_products p ON s.sls_prd_key = p.product_key
        LEFT JOIN {gold}dim_customers c ON s.sls_cust_id = c.customer_id""",
}


def create_warehouse(spark: SparkSession, root: str, catalog: str | None = None) -> None:
    """Publish empty typed bronze and silver tables at ``root``, unless it has some,
    and define the gold views.

    With ``catalog``, tables and views go to the databases ``<catalog>_bronze``,
    ``_silver`` and ``_gold``.  Without, they are temporary views of the session,
    named ``bronze_<table>``, ``silver_<table>`` and ``gold_<table>``.
    """
    for layer, schemas in LAYERS.items():
        if pub.current_run(spark, root, layer) is None:
            empty = {name: spark.createDataFrame([], schema) for name, schema in schemas.items()}
            results = [
                pub.write_table(df, pub.table_path(root, layer, EMPTY, name), name)
                for name, df in empty.items()
            ]
            pub.append_audit(spark, root, EMPTY, layer, results)
            if any(r.status != "ok" for r in results):
                raise RuntimeError(f"the empty {layer} tables could not be written; see the audit table")
            pub.write_manifest(spark, root, layer, EMPTY, results)
            pub.publish(spark, root, [layer], EMPTY)
        if catalog:
            run_id = pub.current_run(spark, root, layer)
            pub.register_layer(spark, root, layer, schemas, run_id, catalog)
        else:
            for name, df in pub.read_layer(spark, root, layer, schemas).items():
                df.createOrReplaceTempView(f"{layer}_{name}")
    publish_gold_views(spark, catalog)


def publish_gold_views(spark: SparkSession, catalog: str | None = None) -> None:
    """Define the star schema as views over the silver tables of ``create_warehouse``."""
    prefix = {layer: f"{catalog}_{layer}." if catalog else f"{layer}_" for layer in ("silver", "gold")}
    if catalog:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {catalog}_gold")
    kind = "VIEW" if catalog else "TEMPORARY VIEW"
    for name, query in GOLD_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE {kind} {prefix['gold']}{name} AS {query.format(**prefix)}")


def _declared(kind: T.DataType) -> str:
    if isinstance(kind, T.StringType):
        return f"varchar({TEXT_LIMIT})"
    return "timestamp" if isinstance(kind, T.TimestampNTZType) else kind.simpleString()


def schema_report(layers: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """One row per column of the bronze and silver tables in ``layers``: its position,
    declared type and how many rows hold text too long for it."""

    def described(position: int, field: T.StructField):
        too_long = F.lit(0).cast("long")
        if isinstance(field.dataType, T.StringType):
            too_long = F.count_if(F.length(field.name) > TEXT_LIMIT)
        return F.struct(
            F.lit(position).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(_declared(field.dataType)).alias("data_type"),
            too_long.alias("too_long"),
        )

    parts = [
        tables[name]
        .agg(F.array(*[described(i, f) for i, f in enumerate(schema.fields, 1)]).alias("__columns"))
        .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.inline("__columns"))
        for layer, tables in layers.items()
        for name, schema in LAYERS[layer].items()
    ]
    return reduce(DataFrame.unionByName, parts)
