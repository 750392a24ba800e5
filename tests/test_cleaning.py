"""Null markers, header names, date layouts, required columns and pricing laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.functions.headers import colliding, normalize_columns, normalize_name
from orderlens.functions.markers import NULL_MARKERS, nullify_markers
from orderlens.operators import cleaning


def test_marker_list():
    assert len(NULL_MARKERS) == 22 and len(set(NULL_MARKERS)) == 22


def test_markers_exact_match_only(spark):
    values = list(NULL_MARKERS) + ["Unknown", "NONE", "not available", "NAB", "0", " NA", None]
    df = spark.createDataFrame([(v, 1) for v in values], "value string, n int")
    out = [r["value"] for r in nullify_markers(df).collect()]
    assert out[: len(NULL_MARKERS)] == [None] * len(NULL_MARKERS)
    assert out[len(NULL_MARKERS):] == ["Unknown", "NONE", "not available", "NAB", "0", " NA", None]
    again = [r["value"] for r in nullify_markers(nullify_markers(df)).collect()]
    assert again == out
    assert nullify_markers(df).schema == df.schema


@pytest.mark.parametrize(
    "raw, expected",
    [(" Order Date ", "order_date"), ("Sub-Category", "subcategory"), ("List  Price", "list__price"),
     ("Discount %", "discount_"), ("Preço", "preo"), ("ORDER ID", "order_id")],
)
def test_normalize_name(raw, expected):
    assert normalize_name(raw) == expected


def test_colliding_headers(spark):
    assert colliding(["Ship Mode", "ship_mode", "Region"]) == [True, True, False]
    assert colliding(["%"]) == [True]
    df = spark.createDataFrame([(1, 2)], "`Ship Mode` int, `ship_mode` int")
    with pytest.raises(ValueError):
        normalize_columns(df)
    assert normalize_columns(spark.createDataFrame([(1,)], "` Order Date ` int")).columns == ["order_date"]


def _dates(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "order_date string")
    return [r["order_date"] for r in cleaning.parse_order_dates(df).collect()]


def test_dates_year_first(spark):
    assert _dates(spark, ["2023-03-01", "2023-3-2", None]) == [dt.date(2023, 3, 1), dt.date(2023, 3, 2), None]


def test_dates_month_first_fallback(spark):
    assert _dates(spark, ["03/01/2023", "12/31/2023"]) == [dt.date(2023, 3, 1), dt.date(2023, 12, 31)]


def test_dates_day_first_fallback(spark):
    assert _dates(spark, ["31/12/2023", "03/01/2023"]) == [dt.date(2023, 12, 31), dt.date(2023, 1, 3)]


@pytest.mark.parametrize("values", [["2023-03-01", "12/31/2023"], ["2023-02-30"]])
def test_dates_no_layout_fits(spark, values):
    with pytest.raises(cleaning.DateFormatError):
        _dates(spark, values)


def test_require_columns_names_all_missing(spark):
    df = spark.createDataFrame([(1, "2023-01-01", Decimal("5"))], "order_id long, order_date string, discount_percent decimal(5,2)")
    with pytest.raises(ValueError, match="list_price, cost_price"):
        cleaning.transform_orders(df)


def test_pricing_law_and_nulls(spark):
    rows = [(Decimal("100.00"), Decimal("20.00"), Decimal("50.00")), (Decimal("19.99"), Decimal("12.50"), None),
            (None, Decimal("5.00"), Decimal("1.00")), (Decimal("10.00"), Decimal("150.00"), Decimal("1.00"))]
    df = spark.createDataFrame(rows, "list_price decimal(12,2), discount_percent decimal(5,2), cost_price decimal(12,2)")
    out = cleaning.derive_pricing(df)
    assert [f.dataType.simpleString() for f in out.schema.fields[-3:]] == ["decimal(21,6)", "decimal(22,6)", "decimal(23,6)"]
    got = out.collect()
    assert (got[0]["discount"], got[0]["sale_price"], got[0]["profit"]) == (Decimal("20"), Decimal("80"), Decimal("30"))
    assert got[1]["discount"] + got[1]["sale_price"] == got[1]["list_price"] and got[1]["profit"] is None
    assert got[2]["discount"] is None and got[2]["sale_price"] is None
    assert got[3]["sale_price"] == Decimal("-5")
    bad = out.where(F.col("discount") + F.col("sale_price") != F.col("list_price")).count()
    assert bad == 0


def test_transform_keeps_rows_and_drops_inputs(spark):
    df = spark.createDataFrame(
        [(1, "2023-1-5", "NA", Decimal("10"), Decimal("5"), Decimal("8")), (1, "2023-1-5", "NA", Decimal("10"), Decimal("5"), Decimal("8"))],
        "order_id long, order_date string, region string, list_price decimal(12,2), discount_percent decimal(5,2), cost_price decimal(12,2)",
    )
    out = cleaning.transform_orders(df)
    assert out.columns == ["order_id", "order_date", "region", "discount", "sale_price", "profit"]
    got = out.collect()
    assert len(got) == 2 and got[0]["region"] is None and got[0]["order_date"] == dt.date(2023, 1, 5)


def test_read_csv_matches_the_landed_path(spark, scratch):
    import os

    from orderlens.sources.csv import BadNumberError, read_csv
    from test_golden import GOLDEN_CSV

    path = os.path.join(scratch, "orders.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(GOLDEN_CSV)
    raw = read_csv(spark, path)
    assert raw.count() == 10
    assert dict(raw.dtypes)["list_price"] == "decimal(12,2)" and dict(raw.dtypes)["order_id"] == "bigint"
    clean = cleaning.transform_orders(raw)
    assert clean.where(F.col("ship_mode").isNull()).count() == 3
    assert [float(r["sale_price"]) for r in clean.where(F.col("order_id") == 6).collect()] == [-5.0]
    bad = os.path.join(scratch, "bad.csv")
    with open(bad, "w", encoding="utf-8") as handle:
        handle.write("Order Id,Order Date,cost price,List Price,Discount Percent\n1,2023-01-01,abc,2,0\n")
    with pytest.raises(BadNumberError):
        read_csv(spark, bad)
