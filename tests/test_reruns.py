"""Replaced tables, appended loads and streams after reruns, stops and changed input."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from orderlens.plans import incremental, landing
from orderlens.sinks import tables
from orderlens.sources.csv import read_csv
from orderlens.sources.landed import parse_landed_files
from orderlens.sources.tables import read_landed_files
from orderlens.streaming import jobs as streams

HEADER = (
    "Order Id,Order Date,Ship Mode,Segment,Country,City,State,Postal Code,Region,Category,Sub Category,"
    "Product Id,Customer Id,cost price,List Price,Quantity,Discount Percent"
)


def _file(spark, path: str, *orders: int, price: str = "10", city: str = "Oslo", day: str = "2022-01-02"):
    """A made-up landed extract with one line for each order."""
    lines = [f"{o},{day},Standard,Home,NO,{city},Oslo,00150,West,Tools,Saws,P-1,C-1,5,{price},1,0" for o in orders]
    content = "\n".join([HEADER, *lines]).encode()
    schema = "path string, modification_time timestamp, length long, content binary"
    return spark.createDataFrame([(path, None, len(content), content)], schema).withColumn("modification_time", F.lit("2023-01-01").cast("timestamp"))


def test_replacing_drops_old_partitions_and_columns(spark):
    days = spark.sql("SELECT * FROM VALUES (1, DATE'2022-03-01'), (2, DATE'2023-04-01') AS t(id, order_date)")
    tables.replace_partitioned_table(days, "rerun_months")
    assert tables.replace_partitioned_table(days.where("id = 1"), "rerun_months").select("id").collect() == [(1,)]
    changed = tables.replace_table(spark.range(2).withColumn("note", F.lit("x")), "rerun_months")
    assert changed.columns == ["id", "note"] and changed.count() == 2


def test_append_stopped_before_its_record_loads_each_row_once(spark, scratch):
    table_dir = os.path.join(scratch, "stopped")
    first, second = _file(spark, "a.csv", 1), _file(spark, "b.csv", 2)
    batch = incremental.batch_id_for(first)[1]
    rows = landing.plan_load(first).orders.withColumn("load_batch", F.lit(batch))
    rows.write.partitionBy("load_batch").parquet(f"{table_dir}/rows")  # the stop: rows are there, the file record is not
    assert incremental.append_files(first.union(second), table_dir) == 2
    assert sorted(r.order_id for r in incremental.read_orders(spark, table_dir).collect()) == [1, 2]
    incremental.publish_orders(spark, table_dir, "stopped_orders")
    assert spark.table("stopped_orders").count() == 2


def test_streams_read_a_table_of_many_files_and_resume(spark, scratch):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/order_lines.parquet")
    root = os.path.join(scratch, "many")
    lines.repartition(3).write.parquet(f"{root}/order_lines.parquet")
    state = os.path.join(scratch, "many_state")
    for copies in (1, 2):
        got = streams.ship_mode_totals(spark, root, state_dir=state)
        assert got.agg(F.sum("order_count")).first()[0] == copies * lines.count()
        lines.write.mode("append").parquet(f"{root}/order_lines.parquet")


STREAMS = {
    "monthly_growth": streams.monthly_growth,
    "daily_region_sales": streams.daily_region_sales,
    "new_customers": streams.new_customers,
    "ship_mode_totals": streams.ship_mode_totals,
    "daily_sales_watermark": streams.daily_sales_watermark,
}


def test_streams_read_dates_of_another_layout(spark, scratch):
    """The same lines with their dates written month first give the same results; a mix stops them."""
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/order_lines.parquet")
    day = F.to_date(F.when(F.col("order_date").rlike("^[0-9]"), F.col("order_date")), "yyyy-M-d")
    plain, other = (os.path.join(scratch, x) for x in ("plain", "other"))
    lines.write.parquet(f"{plain}/order_lines.parquet")
    early = lines.withColumn("order_date", F.coalesce(F.date_format(day, "M/d/yyyy"), "order_date"))
    early.write.parquet(f"{other}/order_lines.parquet")
    for name, job in STREAMS.items():
        want, got = (sorted(map(tuple, job(spark, root, state_dir=f"{root}_{name}").collect()), key=str) for root in (plain, other))
        assert got == want and got, name
    early.limit(3).withColumn("order_date", F.lit("2022-01-31")).write.mode("append").parquet(f"{other}/order_lines.parquet")
    for name, job in STREAMS.items():
        with pytest.raises(Exception, match="order date"):
            job(spark, other, state_dir=f"{other}_{name}").collect()


def test_long_cells_exact_prices_and_lone_carriage_returns(spark):
    long = "x" * 200_000
    load = landing.plan_load(_file(spark, "c.csv", 1, price="1.999", city=long))
    row = load.orders.first()
    assert row.city == long and float(row.sale_price) == 1.999
    cells = parse_landed_files(_file(spark, "d.csv", 1, 2, city="Os\rlo")).where("line_no > 0").collect()
    assert len(cells) == 2 and cells[0].cells[5] == "Os\rlo"
    fine = landing.plan_load(_file(spark, "e.csv", 1, price="1.9999996"))
    assert fine.quarantine.count() == 0 and fine.orders.first().sale_price == Decimal("2.000000")
    assert fine.decisions.first().inexact_numbers == 1


def test_csv_infers_other_columns_and_refuses_another_order(spark, scratch):
    folder = os.path.join(scratch, "mixed")
    os.makedirs(folder)
    with open(f"{folder}/a.csv", "w") as file:
        file.write("Order Id,Region,City,Weight,Note\n1,West,Oslo,2.5,a\n2,East,Rome,NA,7\n")
    found = read_csv(spark, folder)
    assert dict(found.dtypes) == {"order_id": "bigint", "region": "string", "city": "string", "weight": "double", "note": "string"}
    with open(f"{folder}/b.csv", "w") as file:
        file.write("Order Id,City,Region,Weight,Note\n3,Bonn,West,1,b\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, folder).collect()


def test_load_report_has_every_loaded_file(spark):
    files = _file(spark, "two.csv", 1, 2, city="NA").union(_file(spark, "loss.csv", 3, price="4")).union(_file(spark, "none.csv"))
    load = landing.plan_load(files)
    day = dt.date(2022, 1, 2)
    assert sorted(map(tuple, load.report.collect())) == [
        ("loss.csv", 1, 17, 0, 0, 1, 100.0, day, day, 4.0, -1.0, -25.0),
        ("none.csv", 0, 17, 0, 0, 0, None, None, None, 0.0, 0.0, None),
        ("two.csv", 2, 17, 2, 0, 0, 0.0, day, day, 20.0, 10.0, 50.0),
    ]


def test_load_report_adds_up_to_the_loaded_rows(spark):
    load = landing.plan_load(read_landed_files(spark, data_dir("sf0.001")))
    report = load.report.agg(F.sum("row_count"), F.sum("total_sales")).first()
    rows = load.orders.agg(F.count("*"), F.sum("sale_price").cast("double")).first()
    assert report[0] == rows[0] and abs(report[1] - rows[1]) < 0.01 * load.report.count()
