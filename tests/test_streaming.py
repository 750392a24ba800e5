"""Stream jobs fed in several arrivals, stopped and started again, end where a batch
job over the same rows ends."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import data_dir
from orderlens.plans import analyses, jobs, landing
from orderlens.sources.tables import read_landed_files, read_order_lines
from orderlens.streaming import jobs as stream_jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_aggregates_across_arrivals_and_restarts(spark, scratch):
    root = data_dir("odd") if os.path.isdir(data_dir("odd")) else data_dir("sf0.001")
    lines = read_order_lines(spark, root)
    landing_dir = os.path.join(scratch, "landing")
    first, second = lines.where(F.col("ingested_at") < F.lit("2023-01-01").cast("timestamp")), lines.where(
        F.col("ingested_at") >= F.lit("2023-01-01").cast("timestamp")
    )
    state = {name: os.path.join(scratch, name) for name in ("ship", "top", "growth", "dedup", "alerts")}
    first.coalesce(2).write.mode("append").parquet(landing_dir)
    stream_jobs.ship_mode_totals(spark, landing_dir, "*.parquet", state_dir=state["ship"])
    stream_jobs.top_products(spark, landing_dir, "*.parquet", state_dir=state["top"])
    stream_jobs.negative_alerts(spark, landing_dir, "*.parquet", state_dir=state["alerts"])
    stream_jobs.line_dedup(spark, landing_dir, "*.parquet", state_dir=state["dedup"])
    # More lines land; each job starts again from its checkpoint.
    second.coalesce(3).write.mode("append").parquet(landing_dir)
    ship = stream_jobs.ship_mode_totals(spark, landing_dir, "*.parquet", state_dir=state["ship"])
    top = stream_jobs.top_products(spark, landing_dir, "*.parquet", state_dir=state["top"])
    alerts = stream_jobs.negative_alerts(spark, landing_dir, "*.parquet", state_dir=state["alerts"])
    dedup = stream_jobs.line_dedup(spark, landing_dir, "*.parquet", state_dir=state["dedup"])
    # A third start with nothing new changes nothing.
    again = stream_jobs.ship_mode_totals(spark, landing_dir, "*.parquet", state_dir=state["ship"])

    clean = jobs.cleaned_orders(spark, root)
    assert _rows(ship) == _rows(analyses.ship_mode_performance(clean)) == _rows(again)
    assert _rows(top) == _rows(analyses.top_products(clean, 10))
    assert alerts.count() == clean.where((F.col("sale_price") < 0) | (F.col("profit") < 0)).count()
    identity = [c for c in lines.columns if c not in ("src_file", "ingested_at")]
    assert dedup.count() == lines.select(*identity).distinct().count()


def test_file_ingest_equals_replace_load(spark, scratch):
    root = data_dir("sf0.01")
    files = read_landed_files(spark, root)
    landing_dir = os.path.join(scratch, "landed")
    state = os.path.join(scratch, "ingest")
    ordered = files.orderBy("modification_time", "path").collect()
    half = len(ordered) // 2
    spark.createDataFrame(ordered[:half], files.schema).write.mode("append").parquet(landing_dir)
    stream_jobs.file_ingest(spark, landing_dir, "*.parquet", state_dir=state)
    spark.createDataFrame(ordered[half:], files.schema).write.mode("append").parquet(landing_dir)
    got = stream_jobs.file_ingest(spark, landing_dir, "*.parquet", state_dir=state)
    again = stream_jobs.file_ingest(spark, landing_dir, "*.parquet", state_dir=state)
    expected = landing.plan_load(files).orders
    assert _rows(got) == _rows(expected) == _rows(again)


def test_watermark_emits_closed_days_once(spark, scratch):
    root = data_dir("sf0.001")
    days = stream_jobs.daily_sales_watermark(spark, root, state_dir=os.path.join(scratch, "wm"))
    assert days.groupBy("order_date", "region").count().where(F.col("count") > 1).count() == 0
    clean = jobs.cleaned_orders(spark, root).where(F.col("order_date").isNotNull())
    last = clean.agg(F.max("order_date")).first()[0]
    emitted = days.agg(F.max("order_date")).first()[0]
    assert emitted is not None and (last - emitted).days >= 7


LINE_SCHEMA = (
    "order_id long, order_date string, ship_mode string, segment string, country string, city string, "
    "state string, postal_code string, region string, category string, sub_category string, product_id string, "
    "customer_id string, quantity long, cost_price decimal(12,2), list_price decimal(12,2), "
    "discount_percent decimal(5,2), src_file string, ingested_at timestamp"
)


def _line(i, day, landed, region="West"):
    """A made-up order line for the test: 10.00 list price, no discount, 4.00 cost."""
    return (i, day, "Standard", "Consumer", "Aurelia", "Town", "State", "00001", region, "Furniture", "Chairs",
            "FUR-CH-1", "CU-1", 1, Decimal("4.00"), Decimal("10.00"), Decimal("0.00"), "f.csv", dt.datetime.fromisoformat(landed))


def test_watermark_drops_lines_for_closed_days(spark, scratch):
    folder = os.path.join(scratch, "lines")
    state = os.path.join(scratch, "wm")
    first = [_line(i, f"2023-01-{d:02d}", f"2023-01-{d:02d} 12:00:00") for i, d in enumerate(range(1, 31))]
    spark.createDataFrame(first, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    stream_jobs.daily_sales_watermark(spark, folder, "*.parquet", state_dir=state)
    # Jan 5 arrives after its day closed (watermark is Jan 23); Jan 25 is still open;
    # a Feb 20 line moves the watermark past the end of January.
    second = [_line(100, "2023-01-05", "2023-02-01 00:00:00"), _line(101, "2023-01-25", "2023-02-01 00:00:00"),
              _line(102, "2023-02-20", "2023-02-21 00:00:00")]
    spark.createDataFrame(second, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    days = {r["order_date"].isoformat(): r["order_count"] for r in stream_jobs.daily_sales_watermark(spark, folder, "*.parquet", state_dir=state).collect()}
    assert days["2023-01-05"] == 1
    assert days["2023-01-25"] == 2
    assert "2023-02-20" not in days
    assert len([d for d in days if d.startswith("2023-01")]) == 30


def test_update_results_read_from_snapshots(spark, scratch):
    from orderlens.streaming.jobs import table_stream
    from orderlens.streaming.runner import latest_rows, run_updates

    lines = read_order_lines(spark, data_dir("sf0.001"))
    folder = os.path.join(scratch, "parts")
    for region_group in range(5):
        lines.where(F.abs(F.hash("order_id")) % 5 == region_group).coalesce(1).write.mode("append").parquet(folder)
    stream = table_stream(spark, folder, "*.parquet", max_files_per_trigger=1)
    totals = stream.groupBy("region").agg(F.count("*").alias("n"), F.sum("list_price").alias("s"))
    output, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_updates(totals, output, checkpoint, ["region"], snapshot_every=2)
    assert os.path.isdir(output + "_snapshots/index")
    got = latest_rows(spark, output, ["region"], totals.schema)
    expected = lines.groupBy("region").agg(F.count("*").alias("n"), F.sum("list_price").alias("s"))
    assert _rows(got) == _rows(expected)


def test_results_of_one_batch_are_read_as_they_are(spark, scratch):
    """Only groups that a later batch changed are looked up again."""
    from orderlens.streaming.runner import latest_rows

    output, schema = os.path.join(scratch, "out"), spark.createDataFrame([], "key string, n int").schema
    first = spark.createDataFrame([("a", 1), (None, 2), ("c", 3)], schema)
    first.withColumn("_batch", F.lit(0).cast("long")).write.partitionBy("_batch").parquet(output)
    once = latest_rows(spark, output, ["key"], schema)
    assert "Exchange" not in once._jdf.queryExecution().executedPlan().toString()
    assert _rows(once) == _rows(first)
    for batch, rows in enumerate([[(None, 4), ("d", 5)], [("d", 6)]], 1):
        spark.createDataFrame(rows, schema).withColumn("_batch", F.lit(batch).cast("long")).write.mode("append").partitionBy("_batch").parquet(output)
    assert _rows(latest_rows(spark, output, ["key"], schema)) == _rows(spark.createDataFrame([("a", 1), (None, 4), ("c", 3), ("d", 6)], schema))
