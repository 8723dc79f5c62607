"""Models: the trend fit against numpy, held-out accuracy of the repeat-purchase
classifier, and nearest-centroid consistency of the segments."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from strata.plans import jobs, models, silver
from tests.conftest import data_dir, duck


@pytest.fixture(scope="module", params=["sf0.01"])
def folder(request):
    return data_dir(request.param)


def test_forecast_matches_least_squares(spark, folder):
    got = jobs.demand_forecast_by_product_month(spark, folder).toPandas()
    con = duck(folder)
    monthly = con.sql(
        f"""WITH {silver.SILVER_CTES}
        SELECT sls_prd_key, year(sls_order_dt) * 12 + month(sls_order_dt) - 1 AS t,
               coalesce(sum(sls_quantity), 0) AS y
        FROM silver_sales
        WHERE sls_order_dt IS NOT NULL AND sls_prd_key IN (SELECT prd_key FROM silver_products)
        GROUP BY 1, 2"""
    ).df()
    last = monthly.t.max()
    assert set(got.sls_prd_key) == set(monthly.sls_prd_key)
    for key, part in list(monthly.groupby("sls_prd_key"))[:40]:
        t = np.arange(part.t.min(), last + 1)
        y = np.zeros(len(t))
        y[(part.t - part.t.min()).to_numpy()] = part.y.to_numpy()
        slope, intercept = np.polyfit(t, y, 1) if len(t) > 1 else (0.0, y.mean())
        expected = [max(0.0, intercept + slope * (last + s)) for s in (1, 2, 3)]
        mine = got[got.sls_prd_key == key].sort_values("forecast_month").forecast_quantity
        assert np.allclose(mine.to_numpy(), expected, atol=1e-6), key


def _auc(labels, scores):
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_repeat_purchase_beats_chance_on_held_out(spark, folder):
    scored = jobs.repeat_purchase_model(spark, folder).toPandas()
    test = scored[scored.split == "test"]
    assert len(test) > 20 and 0 < test.label.sum() < len(test)
    assert _auc(test.label.to_numpy(), test.probability.to_numpy()) > 0.6
    assert scored.sls_cust_id.is_unique


def test_segments_are_nearest_centroids(spark, folder):
    seg = jobs.customer_segments_clustering(spark, folder).toPandas()
    assert seg.sls_cust_id.is_unique and seg.segment.nunique() == 5
    points = np.stack(seg.scaled_features.to_numpy())
    centroids = np.stack([points[seg.segment == k].mean(axis=0) for k in range(5)])
    nearest = np.argmin(((points[:, None, :] - centroids[None]) ** 2).sum(-1), axis=1)
    assert (nearest == seg.segment.to_numpy()).mean() > 0.97


def test_misdated_order_changes_no_forecast(spark):
    """Orders made up for the test; one of them is dated far in the future."""
    day, late = dt.date(2024, 3, 5), dt.date(2060, 1, 1)
    sales = [("A", day, 2), ("A", dt.date(2024, 4, 5), 4), ("B", day, 1)]
    schema = "sls_prd_key string, sls_order_dt date, sls_quantity int"
    products = spark.createDataFrame([("A",), ("B",)], "prd_key string")

    def forecast(rows):
        df = spark.createDataFrame(rows, schema)
        return sorted(models.demand_forecast_by_product_month(df, products, dt.date(2025, 1, 1)).collect())

    plain = forecast(sales)
    assert plain == forecast([*sales, ("B", late, 9)])
    assert [r.forecast_quantity for r in plain if r.sls_prd_key == "A"] == pytest.approx([6, 8, 10])
