"""Sales reports over the silver tables and the star schema.

Reports that attach a dimension attribute to sales lines first aggregate the
lines by the join key (a map-side combined aggregation that collapses hot
products and customers), then join the much smaller aggregate to a distinct
bridge of key -> attribute, and aggregate again.  Because each line counts
once under each distinct attribute value of its key, this gives the same
totals as joining every line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.dimensional import bounded_broadcast
from strata.operators.graph import bipartite_components
from strata.operators.history import valid_on
from strata.operators.ordering import count_before, sequence_rows
from strata.plans.silver import DEFAULT_AS_OF
from strata.sources.storage import materialize


def _month(c: str):
    return F.trunc(F.col(c), "month")


def customer_sales_summary(sales: DataFrame) -> DataFrame:
    """Lifetime totals per customer id (unknown ids and -1 included)."""
    return (
        sales.where(F.col("sls_cust_id").isNotNull())
        .groupBy("sls_cust_id")
        .agg(
            F.count_distinct("sls_ord_num").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("sls_quantity").alias("quantity"),
            F.sum("sls_sales").alias("revenue"),
            F.min("sls_order_dt").alias("first_order_date"),
            F.max("sls_order_dt").alias("last_order_date"),
        )
        .select(
            "sls_cust_id",
            F.col("orders").cast("long"),
            F.col("lines").cast("long"),
            F.col("quantity").cast("long"),
            F.col("revenue").cast("long"),
            "first_order_date",
            "last_order_date",
        )
    )


def product_sales_summary(sales: DataFrame) -> DataFrame:
    """Lines, quantity, revenue and revenue share per product code.

    The grand total is a scalar subquery, so no row-level data is brought
    together in one place.
    """
    keyed = sales.where(F.col("sls_prd_key").isNotNull())
    total = keyed.agg(F.sum("sls_sales")).scalar()
    per = keyed.groupBy("sls_prd_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_quantity").alias("quantity"),
        F.sum("sls_sales").alias("revenue"),
    )
    return per.select(
        "sls_prd_key",
        F.col("lines").cast("long"),
        F.col("quantity").cast("long"),
        F.col("revenue").cast("long"),
        F.try_divide(F.col("revenue").cast("double"), total.cast("double")).alias("revenue_share"),
    )


def _product_categories(products: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct (product_key, attributes) of the product dimension."""
    return products.where(F.col("product_key").isNotNull()).select(
        F.col("product_key").alias("__key"), *cols
    ).distinct()


def sales_by_category_month(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly lines, quantity and revenue per category and subcategory.

    A line counts once under each distinct (category, subcategory) of its
    product code; lines without a match fall under (NULL, NULL).
    """
    per_product = (
        sales.where(F.col("sls_order_dt").isNotNull())
        .groupBy(_month("sls_order_dt").alias("order_month"), F.col("sls_prd_key"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sls_quantity").alias("quantity"),
            F.sum("sls_sales").alias("revenue"),
        )
    )
    bridge = bounded_broadcast(_product_categories(products, ["category", "subcategory"]))
    joined = per_product.join(bridge, F.col("sls_prd_key") == F.col("__key"), "left")
    return (
        joined.groupBy("order_month", "category", "subcategory")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("quantity").alias("quantity"),
            F.sum("revenue").alias("revenue"),
        )
        .select(
            "order_month",
            "category",
            "subcategory",
            F.col("lines").cast("long"),
            F.col("quantity").cast("long"),
            F.col("revenue").cast("long"),
        )
    )


def sales_by_country_year(
    sales: DataFrame, customers: DataFrame, locations: DataFrame
) -> DataFrame:
    """Yearly revenue, lines and distinct customers per customer country.

    A line counts once under each distinct country of its customer's
    locations; without a customer or location its country is NULL.
    """
    per_customer = (
        sales.where(F.col("sls_order_dt").isNotNull())
        .groupBy(F.year("sls_order_dt").alias("order_year"), F.col("sls_cust_id"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").alias("revenue"))
    )
    countries = (
        customers.select("cst_id", "cst_key")
        .join(locations.select(F.col("cid"), F.col("cntry")), F.col("cst_key") == F.col("cid"))
        .select(F.col("cst_id").alias("__cust"), F.col("cntry").alias("country"))
        .distinct()
    )
    joined = per_customer.join(
        bounded_broadcast(countries), F.col("sls_cust_id") == F.col("__cust"), "left"
    )
    return (
        joined.groupBy("order_year", "country")
        .agg(
            F.count("sls_cust_id").alias("customers"),
            F.sum("lines").alias("lines"),
            F.sum("revenue").alias("revenue"),
        )
        .select(
            F.col("order_year").cast("int"),
            "country",
            F.col("customers").cast("long"),
            F.col("lines").cast("long"),
            F.col("revenue").cast("long"),
        )
    )


def sales_by_customer_profile(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact lines, distinct customers and revenue by country, gender and marital status."""
    per_key = fact.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("revenue")
    )
    attrs = customers.select(
        F.col("customer_key").alias("__ck"), "customer_id", "country", "gender", "marital_status"
    )
    joined = per_key.join(
        bounded_broadcast(attrs), F.col("customer_key") == F.col("__ck"), "left"
    )
    return (
        joined.groupBy("country", "gender", "marital_status")
        .agg(
            F.sum("lines").alias("lines"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("revenue").alias("revenue"),
        )
        .select(
            "country",
            "gender",
            "marital_status",
            F.col("lines").cast("long"),
            F.col("customers").cast("long"),
            F.col("revenue").cast("long"),
        )
    )


def top_products_by_category(sales: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` highest-revenue product codes in each category.

    Revenue per product code is aggregated before the category join, and the
    ranking runs over (category, product) aggregates with a per-group limit.
    """
    per_product = (
        sales.where(F.col("sls_prd_key").isNotNull())
        .groupBy("sls_prd_key")
        .agg(F.sum("sls_sales").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    bridge = _product_categories(products, ["category"]).where(F.col("category").isNotNull())
    joined = per_product.join(bounded_broadcast(bridge), F.col("sls_prd_key") == F.col("__key"))
    w = Window.partitionBy("category").orderBy(
        F.col("revenue").desc(), F.col("sls_prd_key").asc()
    )
    return (
        joined.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select(
            "category",
            F.col("rank").cast("int"),
            F.col("sls_prd_key").alias("product_key"),
            F.col("revenue").cast("long"),
        )
    )


def point_in_time_fact_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each line with the product version valid on its order date.

    Versions are joined by product code and month, then tested on the exact
    date (see :func:`strata.operators.history.valid_on`); unmatched lines keep
    one row with NULL version columns.
    """
    versions = products.select(
        F.col("prd_key").alias("__key"),
        "prd_id",
        "cat_id",
        "prd_cost",
        "prd_start_dt",
        F.col("prd_end_dt").alias("__end"),
    )
    joined = valid_on(sales, "sls_prd_key", "sls_order_dt", versions, "__key", "prd_start_dt", "__end")
    return joined.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        "sls_order_dt",
        "sls_sales",
        "sls_quantity",
        "prd_id",
        "cat_id",
        "prd_cost",
        "prd_start_dt",
    )


def order_shipping_lead_times(sales: DataFrame) -> DataFrame:
    """Monthly average and maximum days from order to shipment, and early shipments."""
    days = F.datediff(F.col("sls_ship_dt"), F.col("sls_order_dt"))
    return (
        sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
        .groupBy(_month("sls_order_dt").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg(days).alias("avg_ship_days"),
            F.max(days).alias("max_ship_days"),
            F.count_if(days < 0).alias("early_lines"),
        )
        .select(
            "order_month",
            F.col("lines").cast("long"),
            F.col("avg_ship_days").cast("double"),
            F.col("max_ship_days").cast("int"),
            F.col("early_lines").cast("long"),
        )
    )


def late_shipments(sales: DataFrame) -> DataFrame:
    """Lines shipped after their due date, with the days late."""
    return sales.where(F.col("sls_ship_dt") > F.col("sls_due_dt")).select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        "sls_ship_dt",
        "sls_due_dt",
        F.datediff(F.col("sls_ship_dt"), F.col("sls_due_dt")).cast("int").alias("days_late"),
    )


def product_cost_changes(products: DataFrame) -> DataFrame:
    """Cost changes between consecutive versions of each (category id, product code).

    Copies of a version are adjacent and never differ, so versions collapse
    to distinct tuples first.  The tuples are numbered 1..n in (category id,
    code, version order) with :func:`sequence_rows`, and each is joined to
    number n - 1: the previous version when it belongs to the same product.
    The join is on a unique number, so no task holds all versions of one
    product.
    """
    group = ["cat_id", "prd_key"]
    order_cols = ["prd_start_dt", "prd_id", "prd_nm", "prd_cost", "prd_line"]
    versions = products.select(*group, *order_cols).distinct()
    numbered = sequence_rows(
        versions, [F.col(c).asc_nulls_last() for c in group + order_cols], "__n"
    )
    previous = numbered.select(
        (F.col("__n") + 1).alias("__n"),
        F.col("cat_id").alias("__prev_cat"),
        F.col("prd_key").alias("__prev_key"),
        F.col("prd_cost").alias("previous_cost"),
    )
    same_product = F.col("cat_id").eqNullSafe(F.col("__prev_cat")) & F.col("prd_key").eqNullSafe(
        F.col("__prev_key")
    )
    return (
        numbered.join(previous, "__n")
        .where(same_product & (F.col("previous_cost") != F.col("prd_cost")))
        .select(
            "cat_id",
            "prd_key",
            "prd_start_dt",
            "prd_id",
            F.col("previous_cost").cast("int"),
            F.col("prd_cost").cast("int").alias("cost"),
            (F.col("prd_cost") - F.col("previous_cost")).cast("int").alias("change"),
        )
    )


SALES_COLUMNS = [
    "sls_ord_num",
    "sls_prd_key",
    "sls_cust_id",
    "sls_order_dt",
    "sls_ship_dt",
    "sls_due_dt",
    "sls_sales",
    "sls_quantity",
    "sls_price",
]


def repeated_sales_lines(bronze_sales: DataFrame) -> DataFrame:
    """Raw lines that occur more than once (NULLs equal), with their copy count."""
    return (
        bronze_sales.groupBy(*SALES_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(*SALES_COLUMNS, F.col("copies").cast("long"))
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Customers per first-order month and how many order again in each later month."""
    active = (
        sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
        .select(F.col("sls_cust_id").alias("cust"), _month("sls_order_dt").alias("month"))
        .distinct()
    )
    # One row per customer and active month, written once and read by the
    # three aggregations below instead of three scans of the sales lines.
    active = materialize(active, "cohort-activity")
    first = active.groupBy("cust").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = (F.year("month") - F.year("cohort_month")) * 12 + (
        F.month("month") - F.month("cohort_month")
    )
    retained = (
        active.join(first, "cust")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return retained.join(sizes, "cohort_month").select(
        "cohort_month",
        F.col("months_since").cast("int"),
        F.col("customers").cast("long"),
        F.col("cohort_size").cast("long"),
    )


def customer_rfm_segments(sales: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per customer, each scored 1 to 5.

    A score is ``1 + floor(5 * k / n)`` where ``k`` counts customers strictly
    worse on that measure.  ``k`` comes from :func:`count_before`, which ranks
    distinct values with range partitioning instead of a global window.
    """
    per = (
        sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
        .groupBy("sls_cust_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("sls_order_dt")).alias("recency_days"),
            F.count_distinct("sls_ord_num").alias("frequency"),
            F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("monetary"),
        )
    )
    # One row per customer, written once: the three rankings and the count
    # read it instead of re-aggregating the sales lines.
    per = materialize(per, "rfm-measures")
    n = per.agg(F.count(F.lit(1))).scalar()
    scored = count_before(per, F.col("recency_days"), "__r", descending=True)
    scored = count_before(scored, F.col("frequency"), "__f")
    scored = count_before(scored, F.col("monetary"), "__m")

    def score(k: str):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(k) / n)).cast("int")

    return scored.select(
        "sls_cust_id",
        F.col("recency_days").cast("int"),
        F.col("frequency").cast("long"),
        F.col("monetary").cast("long"),
        score("__r").alias("r_score"),
        score("__f").alias("f_score"),
        score("__m").alias("m_score"),
    )


def approx_distinct_customers_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per order month (HyperLogLog++)."""
    return (
        sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
        .groupBy(_month("sls_order_dt").alias("order_month"))
        .agg(F.approx_count_distinct("sls_cust_id", rsd).cast("long").alias("customers_estimate"))
    )


QUANTILES = [0.5, 0.9, 0.99]


def approx_order_value_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value.

    Order values are summed per order (map-side combined), then a
    Greenwald-Khanna sketch gives the quantiles with rank error about
    ``1 / accuracy``.
    """
    orders = (
        sales.where(F.col("sls_ord_num").isNotNull())
        .groupBy("sls_ord_num")
        .agg(F.sum("sls_sales").alias("value"))
        .where(F.col("value").isNotNull())
    )
    qs = orders.agg(F.percentile_approx("value", QUANTILES, accuracy).alias("v"))
    return qs.select(
        F.posexplode(F.col("v")).alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"),
        F.col("value").cast("long"),
    )


def approx_top_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Product codes holding at least ``share`` of all lines, with line counts.

    Counting per code is a map-side combined aggregation whose state is one
    row per code, so exact counts cost no more than a sketch here and carry
    no estimation error.
    """
    keyed = sales.where(F.col("sls_prd_key").isNotNull())
    total = keyed.agg(F.count(F.lit(1))).scalar()
    counts = keyed.groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("lines_estimate"))
    return counts.where(F.col("lines_estimate") >= F.lit(share) * total).select(
        "sls_prd_key", F.col("lines_estimate").cast("long")
    )


# The reports in SQL over silver and gold common table expressions; used to
# test the DataFrame reports.
REPORTS_SQL = {
    "customer_sales_summary": """
        SELECT sls_cust_id, count(DISTINCT sls_ord_num) AS orders, count(*) AS lines,
               CAST(sum(sls_quantity) AS BIGINT) AS quantity,
               CAST(sum(sls_sales) AS BIGINT) AS revenue,
               min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date
        FROM silver_sales WHERE sls_cust_id IS NOT NULL GROUP BY sls_cust_id""",
    "product_sales_summary": """
        SELECT sls_prd_key, count(*) AS lines, CAST(sum(sls_quantity) AS BIGINT) AS quantity,
               CAST(sum(sls_sales) AS BIGINT) AS revenue,
               CAST(sum(sls_sales) AS DOUBLE) / (SELECT CAST(sum(sls_sales) AS DOUBLE)
                   FROM silver_sales WHERE sls_prd_key IS NOT NULL) AS revenue_share
        FROM silver_sales WHERE sls_prd_key IS NOT NULL GROUP BY sls_prd_key""",
    "sales_by_category_month": """
        SELECT CAST(date_trunc('month', s.sls_order_dt) AS DATE) AS order_month,
               b.category, b.subcategory, count(*) AS lines,
               CAST(sum(s.sls_quantity) AS BIGINT) AS quantity,
               CAST(sum(s.sls_sales) AS BIGINT) AS revenue
        FROM silver_sales s
        LEFT JOIN (SELECT DISTINCT product_key, category, subcategory FROM dim_products
                   WHERE product_key IS NOT NULL) b ON s.sls_prd_key = b.product_key
        WHERE s.sls_order_dt IS NOT NULL
        GROUP BY 1, 2, 3""",
    "sales_by_country_year": """
        SELECT CAST(year(s.sls_order_dt) AS INTEGER) AS order_year, b.cntry AS country,
               count(DISTINCT s.sls_cust_id) AS customers, count(*) AS lines,
               CAST(sum(s.sls_sales) AS BIGINT) AS revenue
        FROM silver_sales s
        LEFT JOIN (SELECT DISTINCT c.cst_id, l.cntry FROM silver_customers c
                   JOIN silver_locations l ON c.cst_key = l.cid) b ON s.sls_cust_id = b.cst_id
        WHERE s.sls_order_dt IS NOT NULL
        GROUP BY 1, 2""",
    "sales_by_customer_profile": """
        SELECT c.country, c.gender, c.marital_status, count(*) AS lines,
               count(DISTINCT c.customer_id) AS customers,
               CAST(sum(f.sales_amount) AS BIGINT) AS revenue
        FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
        GROUP BY 1, 2, 3""",
    "top_products_by_category": """
        SELECT category, CAST(rnk AS INTEGER) AS rank, product_key, revenue FROM (
          SELECT *, row_number() OVER (PARTITION BY category
                                       ORDER BY revenue DESC, product_key ASC) AS rnk
          FROM (SELECT b.category, s.sls_prd_key AS product_key,
                       CAST(sum(s.sls_sales) AS BIGINT) AS revenue
                FROM silver_sales s
                JOIN (SELECT DISTINCT product_key, category FROM dim_products
                      WHERE category IS NOT NULL AND product_key IS NOT NULL) b
                  ON s.sls_prd_key = b.product_key
                GROUP BY 1, 2 HAVING sum(s.sls_sales) IS NOT NULL) r) t
        WHERE rnk <= 10""",
    "point_in_time_fact_sales": """
        SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id, s.sls_order_dt, s.sls_sales,
               s.sls_quantity, p.prd_id, p.cat_id, p.prd_cost, p.prd_start_dt
        FROM silver_sales s
        LEFT JOIN silver_products p
          ON p.prd_key = s.sls_prd_key AND p.prd_start_dt <= s.sls_order_dt
         AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)""",
    "order_shipping_lead_times": """
        SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, count(*) AS lines,
               CAST(avg(sls_ship_dt - sls_order_dt) AS DOUBLE) AS avg_ship_days,
               CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_ship_days,
               count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS early_lines
        FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL
        GROUP BY 1""",
    "late_shipments": """
        SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_ship_dt, sls_due_dt,
               CAST(sls_ship_dt - sls_due_dt AS INTEGER) AS days_late
        FROM silver_sales WHERE sls_ship_dt > sls_due_dt""",
    "product_cost_changes": """
        SELECT cat_id, prd_key, prd_start_dt, prd_id, previous_cost, prd_cost AS cost,
               prd_cost - previous_cost AS change
        FROM (SELECT *, lag(prd_cost) OVER (
                  PARTITION BY cat_id, prd_key
                  ORDER BY prd_start_dt ASC NULLS LAST, prd_id ASC NULLS LAST,
                           prd_nm ASC NULLS LAST, prd_cost ASC NULLS LAST,
                           prd_line ASC NULLS LAST) AS previous_cost
              FROM silver_products) t
        WHERE previous_cost IS NOT NULL AND previous_cost <> prd_cost""",
    "repeated_sales_lines": """
        SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
               sls_sales, sls_quantity, sls_price, count(*) AS copies
        FROM crm_sales_details GROUP BY ALL HAVING count(*) >= 2""",
    "cohort_retention": """
        SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER)
                   AS months_since,
               count(*) AS customers, z.cohort_size
        FROM (SELECT DISTINCT sls_cust_id AS cust,
                     CAST(date_trunc('month', sls_order_dt) AS DATE) AS month
              FROM silver_sales
              WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL) a
        JOIN (SELECT sls_cust_id AS cust,
                     CAST(date_trunc('month', min(sls_order_dt)) AS DATE) AS cohort_month
              FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
              GROUP BY 1) f USING (cust)
        JOIN (SELECT cohort_month, count(*) AS cohort_size FROM (
                SELECT sls_cust_id, CAST(date_trunc('month', min(sls_order_dt)) AS DATE)
                       AS cohort_month
                FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
                GROUP BY 1) GROUP BY 1) z ON z.cohort_month = f.cohort_month
        GROUP BY 1, 2, 4""",
    "customer_rfm_segments": """
        SELECT sls_cust_id, recency_days, frequency, monetary,
               CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER)
                   AS r_score,
               CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / n) AS INTEGER)
                   AS f_score,
               CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / n) AS INTEGER)
                   AS m_score
        FROM (SELECT sls_cust_id,
                     CAST(DATE '2025-01-01' - max(sls_order_dt) AS INTEGER) AS recency_days,
                     count(DISTINCT sls_ord_num) AS frequency,
                     CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS monetary
              FROM silver_sales
              WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
              GROUP BY 1) per,
             (SELECT count(DISTINCT sls_cust_id) AS n FROM silver_sales
              WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL) total""",
    "approx_top_products": """
        SELECT sls_prd_key, count(*) AS lines_estimate FROM silver_sales
        WHERE sls_prd_key IS NOT NULL GROUP BY 1
        HAVING count(*) >= 0.01 * (SELECT count(*) FROM silver_sales
                                   WHERE sls_prd_key IS NOT NULL)""",
}


def customer_identity_groups(raw_customers: DataFrame) -> DataFrame:
    """One identity per group of customer ids linked through shared customer numbers.

    Ids and space-trimmed customer numbers are the nodes; each raw row with
    both links its id to its number.  A group's id is its smallest customer
    id; its size counts distinct ids and its key count distinct numbers.
    """
    rows = raw_customers.select(
        F.col("cst_id").alias("id"), F.trim(F.col("cst_key")).alias("key")
    ).where(F.col("id").isNotNull())
    ids = rows.select("id")
    edges = rows.where(F.col("key").isNotNull())
    labels, key_labels = bipartite_components(edges, ids)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    keys = key_labels.groupBy("label").agg(F.count(F.lit(1)).alias("key_count"))
    return (
        labels.join(sizes, "label")
        .join(keys, "label", "left")
        .select(
            F.col("id").cast("long").alias("cst_id"),
            F.col("label").cast("long").alias("group_id"),
            F.col("group_size").cast("long"),
            F.coalesce(F.col("key_count"), F.lit(0)).cast("long").alias("key_count"),
        )
    )


def sales_by_category_month_point_in_time(
    sales: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Monthly lines, quantity and revenue per category of the product version
    valid on each line's order date (rather than today's version).

    Lines are first aggregated per product code and order date, so the
    validity join with the version history runs on one row per product and
    day.  A
    line counts once under each distinct (category, subcategory) of its valid
    versions; a line without a valid version, or whose version's category is
    unknown, falls under (NULL, NULL).
    """
    per_day = (
        sales.where(F.col("sls_order_dt").isNotNull())
        .groupBy("sls_prd_key", "sls_order_dt")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sls_quantity").alias("quantity"),
            F.sum("sls_sales").alias("revenue"),
        )
    )
    cats = categories.select(F.col("id").alias("__cat"), "cat", "subcat").distinct()
    versions = (
        products.join(bounded_broadcast(cats), F.col("cat_id") == F.col("__cat"), "left")
        .select(
            F.col("prd_key").alias("__key"),
            F.col("prd_start_dt").alias("__start"),
            F.col("prd_end_dt").alias("__end"),
            F.col("cat").alias("category"),
            F.col("subcat").alias("subcategory"),
        )
    )
    matched = (
        valid_on(per_day, "sls_prd_key", "sls_order_dt", versions, "__key", "__start", "__end")
        .select("sls_prd_key", "sls_order_dt", "lines", "quantity", "revenue", "category",
                "subcategory")
        .distinct()
    )
    return (
        matched.groupBy(
            _month("sls_order_dt").alias("order_month"), "category", "subcategory"
        )
        .agg(
            F.sum("lines").cast("long").alias("lines"),
            F.sum("quantity").cast("long").alias("quantity"),
            F.sum("revenue").cast("long").alias("revenue"),
        )
    )


REPORTS_SQL["sales_by_category_month_point_in_time"] = """
    SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, category, subcategory,
           CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
           CAST(sum(revenue) AS BIGINT) AS revenue
    FROM (
      SELECT DISTINCT d.sls_prd_key, d.sls_order_dt, d.lines, d.quantity, d.revenue,
             c.cat AS category, c.subcat AS subcategory
      FROM (SELECT sls_prd_key, sls_order_dt, count(*) AS lines, sum(sls_quantity) AS quantity,
                   sum(sls_sales) AS revenue
            FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1, 2) d
      LEFT JOIN silver_products p
        ON p.prd_key = d.sls_prd_key AND p.prd_start_dt <= d.sls_order_dt
       AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= d.sls_order_dt)
      LEFT JOIN silver_categories c ON c.id = p.cat_id) t
    GROUP BY 1, 2, 3"""


def product_gross_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly revenue, cost and margin per product, at the cost valid on each order date.

    Lines are totalled per product and day before they meet the versions.  Of
    several versions valid on a day, the one that started last counts, then the
    dearest.  Lines without a version, quantity or amount are counted as
    uncosted and left out of the sums.  NULL codes and dates form groups of
    their own.
    """
    known = F.col("sls_quantity").isNotNull() & F.col("sls_sales").isNotNull()
    per_day = sales.groupBy("sls_prd_key", "sls_order_dt").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(known).alias("known"),
        F.sum(F.when(known, F.col("sls_sales"))).alias("amount"),
        F.sum(F.when(known, F.col("sls_quantity"))).alias("quantity"),
    )
    versions = products.select(
        F.col("prd_key").alias("__key"),
        F.col("prd_start_dt").alias("__start"),
        F.col("prd_end_dt").alias("__end"),
        F.col("prd_cost").alias("__cost"),
    )
    matched = valid_on(per_day, "sls_prd_key", "sls_order_dt", versions, "__key", "__start", "__end")
    version = F.when(F.col("__key").isNotNull(), F.struct("__start", "__cost"))
    costed = matched.groupBy(*per_day.columns).agg(F.max(version)["__cost"].alias("unit_cost"))
    has_cost = F.col("unit_cost").isNotNull()

    def over_costed(value):
        return F.coalesce(F.sum(F.when(has_cost, value)), F.lit(0)).cast("long")

    return (
        costed.groupBy("sls_prd_key", F.year("sls_order_dt").alias("order_year"))
        .agg(
            F.sum("lines").alias("lines"),
            (F.sum("lines") - over_costed(F.col("known"))).alias("uncosted_lines"),
            over_costed(F.col("amount")).alias("revenue"),
            over_costed(F.col("quantity") * F.col("unit_cost")).alias("cost"),
        )
        .withColumn("margin", F.col("revenue") - F.col("cost"))
        .withColumn("margin_rate", F.try_divide(F.col("margin").cast("double"), F.col("revenue")))
    )


REPORTS_SQL["product_gross_margin"] = """
    SELECT sls_prd_key, order_year, count(*) AS lines, count(*) - count(cost) AS uncosted_lines,
           CAST(coalesce(sum(CASE WHEN cost IS NOT NULL THEN sls_sales END), 0) AS BIGINT) AS revenue,
           CAST(coalesce(sum(cost), 0) AS BIGINT) AS cost,
           CAST(revenue - coalesce(sum(cost), 0) AS BIGINT) AS margin,
           margin::DOUBLE / nullif(revenue, 0) AS margin_rate
    FROM (
      SELECT s.sls_prd_key, CAST(year(s.sls_order_dt) AS INTEGER) AS order_year, s.sls_sales,
             CASE WHEN s.sls_sales IS NOT NULL THEN s.sls_quantity::BIGINT * (
               SELECT p.prd_cost FROM silver_products p
               WHERE p.prd_key = s.sls_prd_key AND p.prd_start_dt <= s.sls_order_dt
                 AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)
               ORDER BY p.prd_start_dt DESC, p.prd_cost DESC LIMIT 1) END AS cost
      FROM silver_sales s) t
    GROUP BY 1, 2"""
