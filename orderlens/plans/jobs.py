"""Ready-to-run jobs: each takes a session and the folder holding the order tables
(one Parquet dataset per table) and returns the result as a lazy DataFrame.

Every job reads ``order_lines`` in full and cleans it with ``transform_orders``
first, unless it profiles the raw input on purpose.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlens.functions.dates import parse_date, year_month
from orderlens.functions.markers import null_if_marker, nullify_markers
from orderlens.operators import approx, attributes, cleaning, models, quality, spellings
from orderlens.operators.anomalies import sales_anomaly_days as anomaly_days
from orderlens.operators.recommend import recommend_products
from orderlens.operators.reorder import predict_reorders
from orderlens.plans import analyses, customers, incremental, landing, products, reports, suite, typed
from orderlens.session import job_location
from orderlens.sinks import tables
from orderlens.sinks.months import MonthTable
from orderlens.sources.tables import read_day_labels, read_landed_files, read_order_lines


def utc_instant(text: str) -> Column:
    """A timestamp literal for ``text`` read as UTC, whatever the session time zone."""
    moment = dt.datetime.fromisoformat(text)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(moment.timestamp()))


def cleaned_orders(spark: SparkSession, root: str, report: bool = False) -> DataFrame:
    """``transform_orders`` over every line of ``order_lines``.

    Analyses skip the negative-value warning (``report``): counting it prices every
    line in wide decimals, a second time, only to log two numbers.
    """
    return cleaning.transform_orders(read_order_lines(spark, root), report=report)


def transform_orders(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned order lines: markers null, dates parsed, pricing derived, inputs dropped;
    the counts of negative sale prices and profits are logged as a warning."""
    return cleaned_orders(spark, root, report=True)


def null_markers(spark: SparkSession, root: str) -> DataFrame:
    """Raw order lines with every whole-cell null marker turned into a null; the text
    columns come first, then the others, each group in table order."""
    cleaned = nullify_markers(read_order_lines(spark, root))
    text = [f.name for f in cleaned.schema.fields if isinstance(f.dataType, StringType)]
    return cleaned.select(*text, *[c for c in cleaned.columns if c not in text])


def derive_pricing(spark: SparkSession, root: str) -> DataFrame:
    """Discount, sale price and profit per raw order line."""
    raw = read_order_lines(spark, root)
    return cleaning.derive_pricing(raw).select(
        "order_id", "list_price", "discount_percent", "cost_price", "discount", "sale_price", "profit"
    )


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw order-date text next to the date it parses to, one layout for the column."""
    raw = read_order_lines(spark, root).select(
        "order_id", F.col("order_date").alias("order_date_text"), null_if_marker(F.col("order_date")).alias("_d")
    )
    fmt = cleaning.count_layout_failures(raw, "_d").chosen_format()
    return raw.select("order_id", "order_date_text", parse_date(F.col("_d"), fmt).alias("order_date"))


def top_products(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return analyses.top_products(cleaned_orders(spark, root), n)


def top_products_by_region(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return analyses.top_products_by(cleaned_orders(spark, root), "region", n)


def top_products_by_category(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return analyses.top_products_by(cleaned_orders(spark, root), "category", n)


def monthly_growth(spark: SparkSession, root: str, base_year: int = 2022, target_year: int = 2023) -> DataFrame:
    return analyses.monthly_growth(cleaned_orders(spark, root), base_year, target_year)


def monthly_growth_by_region(spark: SparkSession, root: str, base_year: int = 2022, target_year: int = 2023) -> DataFrame:
    return analyses.monthly_growth(cleaned_orders(spark, root), base_year, target_year, by="region")


def peak_month(spark: SparkSession, root: str) -> DataFrame:
    return analyses.peak_month(cleaned_orders(spark, root), "category")


def peak_month_by_region(spark: SparkSession, root: str) -> DataFrame:
    return analyses.peak_month(cleaned_orders(spark, root), "region")


def category_month_share(spark: SparkSession, root: str) -> DataFrame:
    return analyses.category_month_share(cleaned_orders(spark, root), "category")


def profit_growth(spark: SparkSession, root: str, base_year: int = 2022, target_year: int = 2023) -> DataFrame:
    return analyses.profit_growth(cleaned_orders(spark, root), "sub_category", base_year, target_year)


def profit_growth_by_category(spark: SparkSession, root: str, base_year: int = 2022, target_year: int = 2023) -> DataFrame:
    return analyses.profit_growth(cleaned_orders(spark, root), "category", base_year, target_year)


def top_profit_growth_subcategory(spark: SparkSession, root: str, base_year: int = 2022, target_year: int = 2023) -> DataFrame:
    return analyses.profit_growth(cleaned_orders(spark, root), "sub_category", base_year, target_year, limit=1)


def weekday_seasonality(spark: SparkSession, root: str, lang: str = "ar") -> DataFrame:
    return analyses.weekday_seasonality(cleaned_orders(spark, root), read_day_labels(spark, root), lang)


def ship_mode_performance(spark: SparkSession, root: str) -> DataFrame:
    return analyses.ship_mode_performance(cleaned_orders(spark, root))


def rfm_segments(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    return analyses.rfm_segments(cleaned_orders(spark, root), 4, limit)


def rfm_full_segmentation(spark: SparkSession, root: str) -> DataFrame:
    return analyses.rfm_segments(cleaned_orders(spark, root), 4, None)


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_shape(read_order_lines(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_profile(read_order_lines(spark, root))


def negative_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.negative_audit(cleaned_orders(spark, root))


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.dataset_summary(cleaned_orders(spark, root))


def duplicate_line_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_line_audit(read_order_lines(spark, root))


def late_arrival_report(spark: SparkSession, root: str, max_delay_days: int = 7) -> DataFrame:
    return quality.late_arrival_report(cleaned_orders(spark, root), max_delay_days)


def monthly_sales_by_region(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_sales_by_region(cleaned_orders(spark, root))


def yearly_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.yearly_summary(cleaned_orders(spark, root))


def loss_making_products(spark: SparkSession, root: str) -> DataFrame:
    return reports.loss_making_products(cleaned_orders(spark, root))


def negative_lines_by_sub_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.negative_lines_by(cleaned_orders(spark, root), "sub_category")


# Tables written by the load jobs (names in the session catalog).
ORDERS_TABLE = "sales_orders"
ORDERS_BY_MONTH_TABLE = "sales_orders_by_month"
LANDED_ORDERS_TABLE = "landed_sales_orders"


def orders_table_replace(spark: SparkSession, root: str, table: str = ORDERS_TABLE) -> DataFrame:
    """Replace the orders table with the cleaned order lines and read it back."""
    return tables.replace_table(cleaned_orders(spark, root), table)


def orders_partitioned_write(spark: SparkSession, root: str, table: str = ORDERS_BY_MONTH_TABLE) -> DataFrame:
    """Replace a copy of the orders table partitioned by order year and month."""
    return tables.replace_partitioned_table(cleaned_orders(spark, root), table)


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the plain landed CSV files."""
    return landing.csv_cells(read_landed_files(spark, root))


def zip_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the landed ZIP archives, with unreadable archives reported."""
    return landing.zip_cells(read_landed_files(spark, root))


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """Normalised header names per landed file, with collisions flagged."""
    return landing.normalized_headers(read_landed_files(spark, root))


def require_columns(spark: SparkSession, root: str) -> DataFrame:
    """Required columns missing from each readable landed file."""
    return landing.required_columns_check(read_landed_files(spark, root))


def parse_dates_fallback(spark: SparkSession, root: str) -> DataFrame:
    """The order-date layout chosen for each landed file, and its date range."""
    return landing.date_layouts(read_landed_files(spark, root))


def landed_file_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed files the load rejects or skips, with the reason."""
    load = landing.plan_load(read_landed_files(spark, root))
    return load.quarantine


def file_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: loaded, rejected or skipped, and the rows it adds."""
    load = landing.plan_load(read_landed_files(spark, root))
    return load.audit


def landed_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded file: size and missing cells as landed, dates, totals and negatives once cleaned."""
    return landing.plan_load(read_landed_files(spark, root)).report


def landed_file_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells per raw header of each readable landed file."""
    return landing.file_profile(read_landed_files(spark, root))


def orders_etl_replace_load(spark: SparkSession, root: str, table: str = LANDED_ORDERS_TABLE) -> DataFrame:
    """Load every landed extract and replace the orders table with the clean rows.

    Rejected and skipped files are written to ``<table>_quarantine``, the per-file
    audit (status, rows, null cells) to ``<table>_file_audit`` and the profile before
    cleaning (rows, columns, missing cells per raw header) to ``<table>_file_profile``;
    totals, the negative-value warning and the summary are logged.
    """
    return landing.run_etl(read_landed_files(spark, root), table)


def incremental_append_load(
    spark: SparkSession,
    root: str,
    cutoff: str = "2023-01-01 00:00:00",
    table_dir: str | None = None,
    table: str = "appended_sales_orders",
) -> DataFrame:
    """Build the orders table from the files landed before ``cutoff``, then append the
    files landed from ``cutoff`` on; each file is loaded once, also across restarts.

    The state folder is derived from the input path unless ``table_dir`` is given, so
    rerunning the job resumes where it stopped. The result is also published as ``table``.
    """
    files = read_landed_files(spark, root)
    table_dir = table_dir or job_location(spark, "incremental_append_load", root, landing.LOADED_SCHEMA)
    cut = utc_instant(cutoff)
    incremental.append_files(files.where(F.col("modification_time") < cut), table_dir)
    incremental.append_files(files.where(F.col("modification_time") >= cut), table_dir)
    stored = incremental.read_orders(spark, table_dir)
    if stored is None:
        return spark.createDataFrame([], landing.LOADED_SCHEMA)
    incremental.publish_orders(spark, table_dir, table)
    return stored.select(*landing.LOADED_COLUMNS)


def approx_distinct_customers_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per region, with exact line counts."""
    return approx.approx_distinct_by(cleaned_orders(spark, root), "region", "customer_id", "approx_customers").select(
        "region", "approx_customers", "order_count"
    )


def approx_distinct_products_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct products sold per year-month, with exact line counts."""
    month = year_month(F.col("order_date")).alias("year_month")
    return approx.approx_distinct_by(cleaned_orders(spark, root), month, "product_id", "approx_products").select(
        "year_month", "approx_products", "order_count"
    )


def approx_sale_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line sale price per category."""
    return approx.approx_quantiles_by(cleaned_orders(spark, root), "category", "sale_price")


def approx_top_products_by_lines(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts."""
    return approx.frequent_items(cleaned_orders(spark, root), "product_id", share)


def rfm_kmeans_segments(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Customers clustered into ``k`` segments by standardised recency, frequency and spend."""
    return models.kmeans_segments(models.rfm_features(cleaned_orders(spark, root)), k)


def loss_line_classifier(spark: SparkSession, root: str, train_year: int = 2022, score_year: int = 2023) -> DataFrame:
    """Probability that a line loses money, from what is known before costing; trained
    on ``train_year`` and scored on ``score_year``."""
    lines = cleaning.transform_orders(read_order_lines(spark, root), report=False, keep_inputs=True)
    priced = lines.where(F.col("profit").isNotNull())
    train = priced.where(F.year("order_date") == train_year)
    score = priced.where(F.year("order_date") == score_year)
    return models.train_and_score_losses(train, score).select("order_id", "order_date", "product_id", "loss_probability")


def monthly_sales_forecast(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Next quarter's monthly sales per category, from the monthly sales history."""
    return models.monthly_forecast(cleaned_orders(spark, root), "category", horizon)


def analysis_report_suite(spark: SparkSession, root: str, table: str = ORDERS_TABLE) -> DataFrame:
    """Load the orders table once, then publish all eight analyses over it."""
    stored = tables.replace_table(cleaned_orders(spark, root), table)
    return suite.run_report_suite(stored, read_day_labels(spark, root))


def segment_performance(spark: SparkSession, root: str) -> DataFrame:
    """Lines, customers, average sale, profit and margin per customer segment."""
    return reports.segment_performance(cleaned_orders(spark, root))


def discount_band_profitability(spark: SparkSession, root: str) -> DataFrame:
    """Sales, profit, margin and loss-line share per discount band."""
    lines = cleaning.transform_orders(read_order_lines(spark, root), report=False, keep_inputs=True)
    return reports.discount_band_profitability(lines)


def customer_repeat_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per order year, the share of customers with several orders, and of sales they bring."""
    return customers.customer_repeat_rate(cleaned_orders(spark, root))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers by month of first order: how many order again in each later month."""
    return customers.customer_cohort_retention(cleaned_orders(spark, root))


def product_return_lines(spark: SparkSession, root: str) -> DataFrame:
    """Returned lines per product and month, with their sale value."""
    return products.product_return_lines(cleaned_orders(spark, root))


def product_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every product's revenue rank and its class A, B or C for inventory planning."""
    return products.product_abc_classes(cleaned_orders(spark, root))


def product_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Products that the same customers buy, with confidence and lift."""
    return products.product_affinity(cleaned_orders(spark, root))


CONFORMED_COLUMNS = ["ship_mode", "segment", "country", "city", "state", "region", "category", "sub_category"]


def conform_spellings(spark: SparkSession, root: str, table: str = "replaced_spellings") -> DataFrame:
    """Cleaned order lines with one spelling per value, so that reports do not split groups.

    The replaced spellings are listed in ``table``.
    """
    clean = cleaned_orders(spark, root)
    replaced = tables.replace_table(spellings.replaced_spellings(clean, CONFORMED_COLUMNS), table)
    return spellings.conform(clean, replaced, CONFORMED_COLUMNS)


ATTRIBUTE_KEYS = {"category": "product_id", "sub_category": "product_id", "region": "state", "segment": "customer_id"}


def repair_order_attributes(spark: SparkSession, root: str, table: str = "replaced_attributes") -> DataFrame:
    """Cleaned order lines whose category, region and segment agree with their product, state and customer.

    The replaced values are listed in ``table``.
    """
    clean = cleaned_orders(spark, root)
    replaced = tables.replace_table(attributes.replaced_attributes(clean, ATTRIBUTE_KEYS), table)
    return attributes.settle_attributes(clean, replaced, ATTRIBUTE_KEYS)


def profit_change_drivers(spark: SparkSession, root: str, base_year: int = 2022, target_year: int = 2023) -> DataFrame:
    priced = cleaning.transform_orders(read_order_lines(spark, root), report=False, keep_inputs=True)
    return products.profit_change_drivers(priced, base_year, target_year)


def sales_cube(spark: SparkSession, root: str, table: str = "sales_cube") -> DataFrame:
    """The sales cube, written as ``table`` for dashboards and returned as stored."""
    return tables.replace_table(reports.sales_cube(cleaned_orders(spark, root)), table)


def typed_landing_load(spark: SparkSession, root: str, table: str = "typed_landed_orders") -> DataFrame:
    """Load the landed extracts with every column they have; returns the type chosen for each.

    The lines are written to ``table`` under these columns and types.
    """
    return typed.load_typed(landing.plan_load(read_landed_files(spark, root)), table)


def orders_month_refresh(
    spark: SparkSession,
    root: str,
    cutoff: str = "2023-12-01 00:00:00",
    table_dir: str | None = None,
    table: str = "refreshed_sales_orders",
) -> DataFrame:
    """Bring the orders table by month up to date with the lines that landed from ``cutoff`` on.

    Only the months these lines belong to are written. Returns every month with its rows
    before, those added, and its totals. A rerun goes on from the last commit.
    """
    lines = cleaned_orders(spark, root)
    start = dt.datetime.fromisoformat(cutoff).replace(tzinfo=dt.timezone.utc)
    months = MonthTable(spark, table_dir or job_location(spark, "orders_month_refresh", root, cutoff))
    months.refresh(lines, start)
    last = lines.agg(F.max("ingested_at")).first()[0]
    if last is not None:
        months.refresh(lines, last.astimezone(dt.timezone.utc) + dt.timedelta(microseconds=1))
        months.publish(table)
    return months.changes(months.first_reaching(start), months.latest()[0])


def load_and_report(spark: SparkSession, root: str, table_dir: str | None = None, table: str = "reported_sales_orders") -> DataFrame:
    """Append the landed extracts not loaded yet to ``table``, then run the eight analyses on it.

    All results come back in one table of values (``suite.report_values``). Rejected files are
    kept with their reason in ``<table>_quarantine``.
    """
    table_dir = table_dir or job_location(spark, "load_and_report", root, landing.LOADED_SCHEMA)
    incremental.append_files(read_landed_files(spark, root), table_dir)
    if incremental.read_orders(spark, table_dir) is None:
        orders = spark.createDataFrame([], landing.LOADED_SCHEMA)
    else:
        incremental.publish_orders(spark, table_dir, table)
        tables.replace_table(incremental.quarantined_files(spark, table_dir), f"{table}_quarantine")
        orders = spark.table(tables.qualified(spark, table))
    return suite.report_values(suite.business_reports(orders, read_day_labels(spark, root)))


def customer_reorder_prediction(spark: SparkSession, root: str, cutoff: str = "2023-10-01") -> DataFrame:
    """How likely each customer is to order in the three months from ``cutoff`` on, judged by earlier lines only."""
    return predict_reorders(cleaned_orders(spark, root), dt.date.fromisoformat(cutoff))


def sales_anomaly_days(spark: SparkSession, root: str, weeks: int = 13, times: int = 3) -> DataFrame:
    """Days on which a region's sales lie far outside what the same weekday brought before."""
    return anomaly_days(cleaned_orders(spark, root), weeks, times)


def product_recommendations(spark: SparkSession, root: str, cutoff: str = "2023-10-01", n: int = 10) -> DataFrame:
    """For each customer ``n`` products not bought yet but likely to be next, judged by lines before ``cutoff``."""
    clean = cleaned_orders(spark, root)
    return recommend_products(clean.where(F.col("order_date") < F.lit(cutoff).cast("date")), n)


def salvage_rejected_files(spark: SparkSession, root: str, table_dir: str | None = None, table: str = "salvaged_sales_orders") -> DataFrame:
    """Load the landed extracts, then the sound lines of files rejected for a few bad numbers or dates.

    Returns every line of these files: cleaned, or with the reason it is set aside. ``table`` holds
    all loaded lines, ``<table>_faulty_lines`` the text of those set aside. A rerun adds nothing.
    """
    table_dir = table_dir or job_location(spark, "salvage_rejected_files", root, landing.LOADED_SCHEMA)
    files = read_landed_files(spark, root)
    incremental.append_files(files, table_dir)
    incremental.salvage_files(files, table_dir)
    lines = incremental.salvaged_lines(spark, table_dir)
    if incremental.read_orders(spark, table_dir) is not None:
        incremental.publish_orders(spark, table_dir, table)
    faulty = lines.where(F.col("reason").isNotNull()).select("path", "line_no", "reason", "raw")
    tables.replace_table(faulty, f"{table}_faulty_lines")
    return lines.select("path", "line_no", "reason", *landing.LOADED_COLUMNS)
