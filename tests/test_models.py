"""Approximate statistics against exact ones, and the laws the models must meet."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from orderlens.functions.dates import year_month
from orderlens.operators import models
from orderlens.plans import jobs

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def clean(spark):
    return jobs.cleaned_orders(spark, data_dir(SCALE)).cache()


def _within(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_approx_distinct_customers(spark, clean):
    got = {r["region"]: (r["approx_customers"], r["order_count"]) for r in jobs.approx_distinct_customers_by_region(spark, data_dir(SCALE)).collect()}
    exact = {r["region"]: (r["c"], r["n"]) for r in clean.groupBy("region").agg(F.countDistinct("customer_id").alias("c"), F.count("*").alias("n")).collect()}
    assert set(got) == set(exact)
    for region, (estimate, lines) in got.items():
        assert _within(estimate, exact[region][0]) and lines == exact[region][1]


def test_approx_distinct_products(spark, clean):
    got = {r["year_month"]: r["approx_products"] for r in jobs.approx_distinct_products_by_month(spark, data_dir(SCALE)).collect()}
    exact = {r["ym"]: r["c"] for r in clean.groupBy(year_month(F.col("order_date")).alias("ym")).agg(F.countDistinct("product_id").alias("c")).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in got)


def test_approx_quantiles_are_values_near_the_rank(spark, clean):
    got = {r["category"]: r for r in jobs.approx_sale_price_quantiles(spark, data_dir(SCALE)).collect()}
    prices = clean.where(F.col("sale_price").isNotNull()).select("category", F.col("sale_price").cast("double").alias("p")).toPandas()
    for category, group in prices.groupby("category", dropna=False):
        key = None if isinstance(category, float) and math.isnan(category) else category
        values = np.sort(group["p"].to_numpy())
        row = got[key]
        assert row["n_prices"] == len(values)
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * len(values))
            positions = np.nonzero(values == row[name])[0] + 1
            assert len(positions) and np.min(np.abs(positions - target)) <= 0.01 * len(values) + 1


def test_frequent_products(spark, clean):
    got = {r["product_id"]: r["approx_lines"] for r in jobs.approx_top_products_by_lines(spark, data_dir(SCALE)).collect()}
    n = clean.count()
    counts = {r["product_id"]: r["count"] for r in clean.where(F.col("product_id").isNotNull()).groupBy("product_id").count().collect()}
    for product, c in counts.items():
        if c >= 0.01 * n:
            assert product in got
        if c < 0.009 * n:
            assert product not in got
    assert all(abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def test_kmeans_is_a_fixed_point(spark, clean):
    features = models.rfm_features(clean)
    segments = models.kmeans_segments(features)
    frame = features.join(segments, "customer_id").toPandas()
    assert len(frame) == features.count()
    x = frame[list(models.RFM_FEATURES)].to_numpy()
    labels = frame["segment"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centers = np.stack([x[labels == j].mean(axis=0) for j in range(4)])
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), labels]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-9)


def _auc(scores: pd.Series, labels: pd.Series) -> float:
    ranks = scores.rank(method="average")
    pos = labels.sum()
    neg = len(labels) - pos
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_loss_classifier_auc(spark):
    root = data_dir(SCALE)
    scored = jobs.loss_line_classifier(spark, root)
    truth = jobs.cleaned_orders(spark, root).where(F.year("order_date") == 2023).where(F.col("profit").isNotNull())
    assert scored.count() == truth.count()
    probs = scored.select("loss_probability").toPandas()["loss_probability"]
    assert probs.between(0, 1).all()
    frame = jobs.loss_line_classifier(spark, root).select("order_id", "loss_probability").toPandas()
    labels = truth.select("order_id", (F.col("profit") < 0).cast("int").alias("y")).toPandas()
    merged = frame.groupby("order_id")["loss_probability"].mean().to_frame().join(labels.groupby("order_id")["y"].max())
    assert _auc(merged["loss_probability"], merged["y"]) >= 0.80


def test_forecast_covers_next_quarter(spark, clean):
    forecast = jobs.monthly_sales_forecast(spark, data_dir(SCALE))
    last = clean.agg(F.max("order_date")).first()[0]
    months = sorted({r["forecast_month"] for r in forecast.collect()})
    assert len(months) == 3 and months[0] > f"{last.year:04d}{last.month:02d}"
    categories = {r["category"] for r in clean.where(F.col("category").isNotNull() & F.col("order_date").isNotNull()).select("category").distinct().collect()}
    assert {r["category"] for r in forecast.collect()} == categories


def test_report_suite_publishes_eight_tables(spark):
    published = jobs.analysis_report_suite(spark, data_dir("sf0.001"), table="suite_orders").collect()
    assert len(published) == 8
    for row in published:
        assert spark.table(row["table_name"]).count() == row["row_count"]


def test_loss_classifier_after_observed_metrics(spark):
    from pyspark.sql import Observation

    root = data_dir("sf0.001")
    seen = Observation("rows_seen")
    jobs.cleaned_orders(spark, root).observe(seen, F.count("*").alias("n")).write.format("noop").mode("overwrite").save()
    assert seen.get["n"] > 0
    assert jobs.loss_line_classifier(spark, root).count() > 0
