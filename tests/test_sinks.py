"""Table replacement, partitioned writes and appends that survive restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from orderlens.plans import incremental, jobs, landing
from orderlens.sinks import tables
from orderlens.sources.tables import read_landed_files


def test_replace_twice_keeps_one_copy(spark):
    df = spark.range(10).withColumn("v", F.col("id") * 2)
    tables.replace_table(df, "replace_twice")
    again = tables.replace_table(df, "replace_twice")
    assert again.count() == 10
    assert sorted(r["id"] for r in spark.table("replace_twice").collect()) == list(range(10))
    changed = tables.replace_table(spark.range(3).withColumn("v", F.lit(0)), "replace_twice")
    assert changed.count() == 3


def test_replace_refuses_its_own_source(spark):
    tables.replace_table(spark.range(5), "self_source")
    with pytest.raises(ValueError, match="refusing"):
        tables.replace_table(spark.table("self_source"), "self_source")


def test_partitioned_table_prunes_years(spark):
    root = data_dir("sf0.001")
    stored = jobs.orders_partitioned_write(spark, root, table="by_month_test")
    cleaned = jobs.cleaned_orders(spark, root)
    assert stored.count() == cleaned.count()
    year = stored.where(F.col("order_year") == 2022)
    assert year.count() == cleaned.where(F.year("order_date") == 2022).count()
    plan = year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "order_year" in plan
    jobs.orders_partitioned_write(spark, root, table="by_month_test")
    assert spark.table("by_month_test").count() == cleaned.count()


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_incremental_equals_replace_and_survives_reruns(spark, scratch, scale):
    root = data_dir(scale)
    if not os.path.isdir(root):
        pytest.skip(f"no tables at {root}")
    files = read_landed_files(spark, root)
    expected = sorted(tuple(r) for r in landing.plan_load(files).orders.collect())
    table_dir = os.path.join(scratch, "orders")
    early = files.where(F.col("modification_time") < F.lit("2023-01-01").cast("timestamp"))
    late = files.where(F.col("modification_time") >= F.lit("2023-01-01").cast("timestamp"))
    assert incremental.append_files(early, table_dir) > 0
    # A batch re-run after a stop rewrites only itself: simulate by running the same
    # batch id again, then the normal second batch, then everything once more.
    n_before = incremental.read_orders(spark, table_dir).count()
    incremental.append_files(early, table_dir, batch_id=incremental.batch_id_for(early)[1])
    assert incremental.read_orders(spark, table_dir).count() == n_before
    incremental.append_files(late, table_dir)
    assert incremental.append_files(files, table_dir) == 0
    got = sorted(tuple(r) for r in incremental.read_orders(spark, table_dir).select(*landing.LOADED_COLUMNS).collect())
    assert got == expected


def test_run_etl_publishes_side_tables(spark):
    root = data_dir("sf0.001")
    files = read_landed_files(spark, root)
    stored = landing.run_etl(files, "etl_side_test")
    assert stored.count() == landing.plan_load(files).orders.count()
    profile = spark.table("etl_side_test_file_profile")
    assert sorted(tuple(r) for r in profile.collect()) == sorted(tuple(r) for r in landing.file_profile(files).collect())
    audit = spark.table("etl_side_test_file_audit")
    assert audit.agg(F.sum("rows_loaded")).first()[0] == stored.count()
    assert spark.table("etl_side_test_quarantine").count() == audit.where(F.col("status") != "loaded").count()
