"""Properties over random order lines: exact pricing, no row lost, layout-free results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.operators import cleaning
from orderlens.plans import analyses

SCHEMA = (
    "order_id long, order_date string, ship_mode string, region string, category string, sub_category string, "
    "product_id string, customer_id string, quantity long, cost_price decimal(12,2), list_price decimal(12,2), "
    "discount_percent decimal(5,2)"
)

money = st.one_of(st.none(), st.decimals(min_value=0, max_value=100000, places=2, allow_nan=False, allow_infinity=False))
rates = st.one_of(st.none(), st.decimals(min_value=0, max_value=150, places=2, allow_nan=False, allow_infinity=False))
dates = st.one_of(
    st.none(),
    st.just("Not Available"),
    st.dates(min_value=dt.date(2021, 10, 1), max_value=dt.date(2023, 12, 31)).map(lambda d: f"{d.year}-{d.month}-{d.day}"),
)
labels = st.sampled_from(["A", "B", "b", " A", "unknown", "", None])

line = st.tuples(
    st.integers(min_value=1, max_value=50),
    dates,
    labels,
    labels,
    labels,
    labels,
    st.sampled_from(["P1", "P2", "P3", "P4", None]),
    st.sampled_from(["C1", "C2", "C3", "C4", "C5", None]),
    st.integers(min_value=-2, max_value=9),
    money,
    money,
    rates,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@SETTINGS
@given(st.lists(line, min_size=1, max_size=40))
def test_pricing_and_row_count(spark, rows):
    raw = spark.createDataFrame(rows, SCHEMA)
    clean = cleaning.transform_orders(raw, report=False, keep_inputs=True)
    assert clean.count() == len(rows)
    broken = clean.where(
        F.col("list_price").isNotNull()
        & F.col("discount_percent").isNotNull()
        & (F.col("discount") + F.col("sale_price") != F.col("list_price"))
    ).count()
    assert broken == 0
    for r in clean.collect():
        if r["list_price"] is not None and r["discount_percent"] is not None:
            assert r["discount"] == r["list_price"] * r["discount_percent"] * Decimal("0.01")


@SETTINGS
@given(st.lists(line, min_size=1, max_size=40), st.integers(min_value=1, max_value=7))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    raw = spark.createDataFrame(rows, SCHEMA)
    clean = cleaning.transform_orders(raw, report=False)
    spread = cleaning.transform_orders(raw.repartition(parts), report=False)
    assert _rows(analyses.top_products(clean, None)) == _rows(analyses.top_products(spread, None))
    assert _rows(analyses.rfm_segments(clean, 4, None)) == _rows(analyses.rfm_segments(spread, 4, None))
    assert _rows(analyses.monthly_growth(clean)) == _rows(analyses.monthly_growth(spread))
    assert _rows(analyses.ship_mode_performance(clean)) == _rows(analyses.ship_mode_performance(spread))
