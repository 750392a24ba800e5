"""A ten-line extract, loaded through the landed-file path, and every analysis over it.

The extract is made up for the test: prices, markers and dates are chosen so that
each analysis meets a tie, a zero or null base, a missing month or a negative value.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from orderlens.operators import quality
from orderlens.plans import analyses, landing

GOLDEN_CSV = """Order Id,Order Date,Ship Mode,Region,Category,Sub Category,Product Id,Customer Id,cost price,List Price,Quantity,Discount Percent
1,2022-01-02,Standard,East,Furniture,Chairs,P1,C1,80,100,2,10
2,2023-01-02,Express,East,Furniture,Chairs,P1,C1,100,200,1,10
3,2022-02-01,Not Available,East,Furniture,Tables,P2,C2,370,300,1,10
4,2023-03-01,unknown,West,Furniture,Tables,P2,C2,200,400,3,0
5,2023-03-02,Standard,West,Technology,Phones,P3,C3,20,50,1,100
6,2022-01-07,Same Day,West,Technology,Phones,P4,C4,5,10,1,150
7,2021-12-25,Standard,East,Technology,Phones,P5,C5,40,60,1,5
8,2023-01-08,N/A,East,Office,Paper,P6,C6,10,NA,1,5
9,2023-01-09,Express,East,,Paper,P7,C1,10,20,1,0
10,,Standard,West,Office,Paper,P7,C3,10,40,1,25
"""

FILES_SCHEMA = "path string, modification_time timestamp, length long, content binary"


def landed(spark, *files):
    rows = [(p, dt.datetime(2023, 5, 1, 0, 0, i), len(c), bytearray(c)) for i, (p, c) in enumerate(files)]
    return spark.createDataFrame(rows, FILES_SCHEMA)


@pytest.fixture(scope="module")
def golden(spark):
    files = landed(spark, ("landing/golden.csv", GOLDEN_CSV.encode()))
    return landing.plan_load(files, materialize=False).orders.cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_pricing(golden):
    got = {r["order_id"]: (r["discount"], r["sale_price"], r["profit"]) for r in golden.collect()}
    expect = {1: (10, 90, 10), 2: (20, 180, 80), 3: (30, 270, -100), 4: (0, 400, 200), 5: (50, 0, -20),
              6: (15, -5, -10), 7: (3, 57, 17), 9: (0, 20, 10), 10: (10, 30, 20)}
    for oid, values in expect.items():
        assert tuple(float(v) for v in got[oid]) == values
    assert got[8] == (None, None, None)


def test_negative_audit_and_summary(golden):
    assert rows(quality.negative_audit(golden)) == [(1, 3, 30.0)]
    summary = quality.dataset_summary(golden).first()
    assert summary["row_count"] == 10
    assert (summary["min_date"], summary["max_date"]) == (dt.date(2021, 12, 25), dt.date(2023, 3, 2))
    assert (summary["total_sales"], summary["total_profit"], summary["profit_margin_pct"]) == (1042.0, 207.0, 19.9)


def test_top_products(golden):
    assert rows(analyses.top_products(golden)) == [
        ("P2", 670.0, 2, 335.0, 100.0, 14.9),
        ("P1", 270.0, 2, 135.0, 90.0, 33.3),
        ("P5", 57.0, 1, 57.0, 17.0, 29.8),
        ("P7", 50.0, 2, 25.0, 30.0, 60.0),
        ("P3", 0.0, 1, 0.0, -20.0, None),
        ("P4", -5.0, 1, -5.0, -10.0, 200.0),
        ("P6", None, 1, None, None, None),
    ]


def test_top_products_by_region_keeps_ties(golden):
    got = rows(analyses.top_products_by(golden, "region", 1))
    assert got == [("East", "P1", 270.0, 90.0, 2, 1), ("East", "P2", 270.0, -100.0, 1, 1), ("West", "P2", 400.0, 200.0, 1, 1)]
    everything = rows(analyses.top_products_by(golden, "region", 10))
    assert ("East", "P6", None, None, 1, 4) in everything and ("West", "P4", -5.0, -10.0, 1, 4) in everything


def test_monthly_growth(golden):
    assert rows(analyses.monthly_growth(golden)) == [
        (1, 85.0, 200.0, 115.0, 135.3),
        (2, 270.0, 0.0, -270.0, -100.0),
        (3, 0.0, 400.0, 400.0, None),
    ]


def test_peak_month(golden):
    assert rows(analyses.peak_month(golden)) == [
        ("Furniture", "202303", 400.0, 200.0, 1, 42.6),
        ("Technology", "202112", 57.0, 17.0, 1, 109.6),
        ("Office", None, 30.0, 20.0, 1, 100.0),
    ]


def test_profit_growth(golden):
    assert rows(analyses.profit_growth(golden)) == [
        ("Tables", -100.0, 200.0, 300.0, 300.0, 270.0, 400.0),
        ("Chairs", 10.0, 80.0, 70.0, 700.0, 90.0, 180.0),
        ("Paper", 0.0, 10.0, 10.0, None, 0.0, 20.0),
        ("Phones", -10.0, -20.0, -10.0, -100.0, -5.0, 0.0),
    ]
    assert rows(analyses.profit_growth(golden, limit=1)) == [("Tables", -100.0, 200.0, 300.0, 300.0, 270.0, 400.0)]


def test_weekday_seasonality(spark, golden):
    english = analyses.weekday_labels(spark, ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"), "en")
    got = set(rows(analyses.weekday_seasonality(golden, english, "en")))
    assert got == {
        ("Sunday", 2, 90.0, 10.0), ("Monday", 2, 100.0, 90.0), (None, 1, 30.0, 20.0), ("Tuesday", 1, 270.0, -100.0),
        ("Wednesday", 1, 400.0, 200.0), ("Thursday", 1, 0.0, -20.0), ("Friday", 1, -5.0, -10.0), ("Saturday", 1, 57.0, 17.0),
    }
    arabic = rows(analyses.weekday_seasonality(golden))
    assert {r[0] for r in arabic} == set(analyses.ARABIC_DAYS) | {None}


def test_ship_mode_performance(golden):
    assert rows(analyses.ship_mode_performance(golden)) == [
        (None, 3, 335.0, 100.0, 14.9),
        ("Express", 2, 100.0, 90.0, 45.0),
        ("Standard", 4, 44.25, 27.0, 15.3),
        ("Same Day", 1, -5.0, -10.0, 200.0),
    ]


def test_rfm_segments(golden):
    assert rows(analyses.rfm_segments(golden)) == [
        ("C2", dt.date(2023, 3, 1), 2, 670.0, 100.0, 1, 2, 4),
        ("C1", dt.date(2023, 1, 9), 3, 290.0, 100.0, 2, 4, 3),
        ("C5", dt.date(2021, 12, 25), 1, 57.0, 17.0, 4, 1, 2),
        ("C3", dt.date(2023, 3, 2), 2, 30.0, 0.0, 1, 3, 2),
        ("C4", dt.date(2022, 1, 7), 1, -5.0, -10.0, 3, 1, 1),
        ("C6", dt.date(2023, 1, 8), 1, None, None, 2, 2, 1),
    ]


def test_rfm_needs_customer_id(golden):
    with pytest.raises(ValueError, match="customer_id"):
        analyses.rfm_segments(golden.drop("customer_id"))


def test_archive_gives_the_same_rows(spark, golden):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("orders.csv", GOLDEN_CSV)
        archive.writestr("README.txt", "not part of the load")
    files = landed(spark, ("landing/golden.csv.zip", buffer.getvalue()))
    zipped = landing.plan_load(files, materialize=False).orders
    assert sorted(rows(zipped), key=str) == sorted(rows(golden), key=str)


def test_file_summary_counts(spark, golden):
    assert golden.count() == 10
    assert golden.where(F.col("order_date").isNull()).count() == 1


def test_load_summary_is_observed_during_the_write(spark):
    from orderlens.plans.landing import load_metrics, summarize

    files = landed(spark, ("landing/golden.csv", GOLDEN_CSV.encode()))
    observed, metrics = load_metrics(landing.plan_load(files, materialize=False).orders)
    observed.write.format("noop").mode("overwrite").save()
    summary = summarize(metrics.get)
    assert (summary["rows"], summary["total_sales"], summary["total_profit"], summary["profit_margin_pct"]) == (10, 1042.0, 207.0, 19.9)
    assert (summary["negative_sale_count"], summary["negative_profit_count"]) == (1, 3)
    assert (summary["min_date"], summary["max_date"]) == (dt.date(2021, 12, 25), dt.date(2023, 3, 2))
