"""Physical plans: pruned scans, no Python in the analyses, bounded broadcasts."""

from __future__ import annotations

import re

import pytest

from conftest import data_dir
from orderlens.operators.recommend import recommend_products
from orderlens.plans import analyses, jobs, landing, reports
from orderlens.sources.tables import read_landed_files


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def clean(spark):
    return jobs.cleaned_orders(spark, data_dir("sf0.001"))


def test_scan_reads_only_needed_columns(clean):
    plan = plan_of(analyses.top_products(clean))
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "product_id" in schema and "list_price" in schema
    for unused in ("city", "segment", "src_file", "ingested_at", "customer_id"):
        assert unused not in schema


def test_analyses_run_without_python(clean):
    for df in (
        analyses.top_products(clean),
        analyses.monthly_growth(clean),
        analyses.peak_month(clean),
        analyses.weekday_seasonality(clean),
        analyses.rfm_segments(clean),
    ):
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_top_per_group_limits_before_the_shuffle(clean):
    df = analyses.top_products_by(clean, "region", 5)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in final


def test_landed_rows_broadcast_file_decisions(spark):
    load = landing.plan_load(read_landed_files(spark, data_dir("sf0.001")))
    assert load.n_files is not None and load.n_files <= landing.BROADCAST_FILES
    plan = load.orders._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan.lower()


def test_stored_dates_prune_by_range(spark):
    stored = jobs.orders_table_replace(spark, data_dir("sf0.001"), table="plan_orders")
    plan = plan_of(analyses.monthly_growth(stored, prune=True))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan


def test_results_do_not_depend_on_the_session_time_zone(spark):
    root = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(
                [sorted(map(str, job(spark, root).collect())) for job in (jobs.late_arrival_report, jobs.monthly_growth, jobs.weekday_seasonality)]
            )
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]


def shuffles(df) -> list[str]:
    return [line for line in plan_of(df).split("\n") if re.search(r"\bExchange hashpartitioning", line)]


def test_sales_cube_shuffles_customers_once(clean):
    """Customers are moved before their lines are repeated for the groupings, not after."""
    by_customer = [s for s in shuffles(reports.sales_cube(clean)) if "customer_id" in s]
    assert len(by_customer) == 1 and "group" not in by_customer[0]


def test_duplicate_audit_shuffles_lines_once(spark):
    assert len(shuffles(jobs.duplicate_line_audit(spark, data_dir("sf0.001")))) == 1


def test_recommendations_meet_by_customer_in_one_shuffle(spark):
    """Made-up purchases; products are not dealt out by customer and product first."""
    rows = [(f"c{i}", f"p{(i + k) % 90}", "x") for i in range(90) for k in range(3)]
    found = recommend_products(spark.createDataFrame(rows, "customer_id string, product_id string, sub_category string"), 70)
    assert not [s for s in shuffles(found) if re.search(r"customer_id#\d+, product_id#\d+, \d+\)", s)]
    assert found.count() == 90 * 70  # more than one page of the list
