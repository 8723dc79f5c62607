"""Predictive jobs over the warehouse: demand forecast, repeat purchase, segments.

All three build their features with DataFrame aggregations and train with
Spark MLlib or with sums computed by Spark, so training data is never brought
to one machine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.dimensional import bounded_broadcast
from strata.sources.storage import materialize

FORECAST_MONTHS = 3
REPEAT_WINDOW_DAYS = 90
SEGMENTS = 5
# Countries are hashed to this many indicator features.
COUNTRY_SLOTS = 32


def _month_index(c) -> F.Column:
    return F.year(c) * 12 + F.month(c) - 1


def _index_month(c) -> F.Column:
    return F.make_date((c / 12).cast("int"), (c % 12 + 1).cast("int"), F.lit(1))


def demand_forecast_by_product_month(
    sales: DataFrame,
    products: DataFrame,
    as_of: dt.date,
    horizon: int = FORECAST_MONTHS,
) -> DataFrame:
    """Monthly quantity forecast for the ``horizon`` months after the data ends.

    Orders dated after ``as_of`` are misdated and left out.  Each known product code's monthly quantities, zero-filled from its first
    sale to the last month in the data, are fitted with a least-squares line
    (from per-product sums, a map-side combined aggregation).  The forecast is
    the line's value in each future month, floored at zero.
    """
    codes = products.where(F.col("prd_key").isNotNull()).select(
        F.col("prd_key").alias("sls_prd_key")
    ).distinct()
    lines = sales.where((F.col("sls_order_dt") <= F.lit(as_of)) & F.col("sls_prd_key").isNotNull())
    lines = lines.join(bounded_broadcast(codes), "sls_prd_key", "left_semi")
    monthly = lines.groupBy("sls_prd_key", _month_index(F.col("sls_order_dt")).alias("t")).agg(
        F.coalesce(F.sum("sls_quantity"), F.lit(0)).alias("y")
    )
    last = monthly.agg(F.max("t")).scalar()
    spans = monthly.groupBy("sls_prd_key").agg(F.min("t").alias("first"))
    grid = spans.select("sls_prd_key", F.explode(F.sequence("first", last)).alias("t"))
    series = grid.join(monthly, ["sls_prd_key", "t"], "left").fillna({"y": 0})
    fit = series.groupBy("sls_prd_key").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("t").cast("double").alias("st"),
        F.sum("y").cast("double").alias("sy"),
        F.sum(F.col("t") * F.col("y")).cast("double").alias("sty"),
        F.sum(F.col("t") * F.col("t")).cast("double").alias("stt"),
        F.max("t").alias("t_last"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom)
    fit = fit.withColumn("slope", F.coalesce(slope, F.lit(0.0))).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")
    )
    ahead = fit.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    ).withColumn("t_next", F.col("t_last") + F.col("step"))
    return ahead.select(
        "sls_prd_key",
        _index_month(F.col("t_next")).alias("forecast_month"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("t_next")).alias(
            "forecast_quantity"
        ),
        F.col("n").cast("int").alias("history_months"),
        F.col("slope").alias("trend_per_month"),
    )


def _customer_activity(sales: DataFrame, cutoff) -> DataFrame:
    lines = sales.where(
        F.col("sls_cust_id").isNotNull()
        & F.col("sls_order_dt").isNotNull()
        & (F.col("sls_order_dt") <= cutoff)
    )
    return lines.groupBy("sls_cust_id").agg(
        F.datediff(cutoff, F.max("sls_order_dt")).alias("recency_days"),
        F.datediff(cutoff, F.min("sls_order_dt")).alias("tenure_days"),
        F.count_distinct("sls_ord_num").alias("frequency"),
        F.count(F.lit(1)).alias("lines"),
        F.log1p(F.greatest(F.coalesce(F.sum("sls_sales"), F.lit(0)), F.lit(0))).alias(
            "log_monetary"
        ),
    )


def _with_country(data: DataFrame, customers: DataFrame, locations: DataFrame) -> DataFrame:
    """``data`` with each customer's country; repeated ERP ids collapse to one row."""
    found = locations.groupBy("cid").agg(F.max("cntry").alias("country"))
    known = customers.join(found, customers.cst_key == found.cid).select(
        F.col("cst_id").alias("sls_cust_id"), "country"
    )
    return data.join(known, "sls_cust_id", "left").fillna({"country": "n/a"})


def _demographics(customers: DataFrame, demographics: DataFrame, cutoff) -> DataFrame:
    """Age and gender per customer id; repeated ERP ids collapse to one row."""
    demo = demographics.groupBy(F.col("cid")).agg(
        F.min("bdate").alias("bdate"), F.max("gen").alias("erp_gen")
    )
    joined = customers.join(demo, customers.cst_key == demo.cid, "left")
    gender = F.when(F.col("cst_gndr") != "n/a", F.col("cst_gndr")).otherwise(F.col("erp_gen"))
    return joined.select(
        F.col("cst_id").alias("sls_cust_id"),
        F.coalesce(F.floor(F.datediff(cutoff, F.col("bdate")) / 365.25), F.lit(-1.0)).alias(
            "age"
        ),
        (F.col("bdate").isNull()).cast("double").alias("age_unknown"),
        (gender == "Female").cast("double").alias("is_female"),
        (gender == "Male").cast("double").alias("is_male"),
    ).fillna({"is_female": 0.0, "is_male": 0.0})


REPEAT_FEATURES = [
    "recency_days",
    "tenure_days",
    "frequency",
    "lines",
    "log_monetary",
    "age",
    "age_unknown",
    "is_female",
    "is_male",
]


def repeat_purchase_model(
    sales: DataFrame,
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    as_of: dt.date,
    window_days: int = REPEAT_WINDOW_DAYS,
    test_share: int = 5,
) -> DataFrame:
    """Train and score a model of "orders again within ``window_days``".

    The cutoff is ``window_days`` before the latest order date up to ``as_of``;
    later orders are misdated and left out.  Features come from each customer's
    orders up to the cutoff, its demographics and its country; the label is whether it ordered in the following window.  About one customer
    in ``test_share`` (by a hash of the id) is held out; every customer is
    scored.  Returns the features, label, split and predicted probability.
    """
    sales = sales.where(F.col("sls_order_dt") <= F.lit(as_of))
    last = sales.agg(F.max("sls_order_dt")).scalar()
    cutoff = F.date_sub(last, window_days)
    activity = _customer_activity(sales, cutoff)
    later = (
        sales.where(
            F.col("sls_cust_id").isNotNull()
            & (F.col("sls_order_dt") > cutoff)
            & (F.col("sls_order_dt") <= last)
        )
        .select("sls_cust_id")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    data = (
        activity.join(_demographics(customers, demographics, cutoff), "sls_cust_id", "left")
        .join(later, "sls_cust_id", "left")
        .fillna({"label": 0.0, "age": -1.0, "age_unknown": 1.0, "is_female": 0.0, "is_male": 0.0})
        .withColumn(
            "split",
            F.when(F.pmod(F.xxhash64("sls_cust_id"), F.lit(test_share)) == 0, "test").otherwise(
                "train"
            ),
        )
    )
    data = _with_country(data, customers, locations)
    # Features are read by training and by scoring: write them once.
    data = materialize(data, "repeat-purchase-features")
    stages = Pipeline(
        stages=[
            FeatureHasher(inputCols=["country"], outputCol="countries", numFeatures=COUNTRY_SLOTS),
            VectorAssembler(inputCols=[*REPEAT_FEATURES, "countries"], outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = stages.fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(
        "sls_cust_id",
        *REPEAT_FEATURES,
        "country",
        "label",
        "split",
        vector_to_array("probability")[1].alias("probability"),
    )


SEGMENT_FEATURES = ["recency_days", "frequency", "log_monetary", "age", "is_female"]


def customer_segments_clustering(
    sales: DataFrame,
    customers: DataFrame,
    demographics: DataFrame,
    as_of: dt.date,
    k: int = SEGMENTS,
    seed: int = 7,
) -> DataFrame:
    """Cluster buying customers into ``k`` segments with k-means on
    standardized recency, frequency, monetary value, age and gender."""
    cutoff = F.lit(as_of)
    activity = _customer_activity(sales, cutoff)
    data = activity.join(
        _demographics(customers, demographics, cutoff), "sls_cust_id", "left"
    ).fillna({"age": -1.0, "is_female": 0.0})
    data = materialize(data, "segment-features")
    stages = Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw_features"),
            StandardScaler(
                inputCol="raw_features", outputCol="features", withMean=True, withStd=True
            ),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
        ]
    )
    model = stages.fit(data)
    return model.transform(data).select(
        "sls_cust_id",
        F.col("segment").cast("int"),
        *SEGMENT_FEATURES,
        vector_to_array("features").alias("scaled_features"),
    )
