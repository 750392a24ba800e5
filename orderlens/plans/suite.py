"""The eight business analyses as one run over one loaded orders table.

The cleaned orders are written once to the orders table; every analysis then reads
that table (a Parquet scan with column pruning, not the raw lines again) and its
result set is published as a table of its own. The eight publications are independent
Spark jobs and are submitted together, so the cluster runs them side by side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans import analyses
from orderlens.sinks import tables


# The columns that name a row of each analysis: a group, where there is one, and the row's key.
KEYS: dict[str, tuple[str | None, str]] = {
    "top_products": (None, "product_id"),
    "top_products_by_region": ("region", "product_id"),
    "monthly_growth": (None, "order_month"),
    "peak_month": (None, "category"),
    "profit_growth": (None, "sub_category"),
    "weekday_seasonality": (None, "day_name"),
    "ship_mode_performance": (None, "ship_mode"),
    "rfm_segments": (None, "customer_id"),
}


def business_reports(orders: DataFrame, labels: DataFrame | None = None, base_year: int = 2022, target_year: int = 2023) -> dict[str, DataFrame]:
    """The eight analyses of a stored orders table, by name."""
    return {
        "top_products": analyses.top_products(orders),
        "top_products_by_region": analyses.top_products_by(orders, "region"),
        "monthly_growth": analyses.monthly_growth(orders, base_year, target_year, prune=True),
        "peak_month": analyses.peak_month(orders, "category"),
        "profit_growth": analyses.profit_growth(orders, "sub_category", base_year, target_year, prune=True),
        "weekday_seasonality": analyses.weekday_seasonality(orders, labels),
        "ship_mode_performance": analyses.ship_mode_performance(orders),
        "rfm_segments": analyses.rfm_segments(orders),
    }


def report_values(reports: dict[str, DataFrame]) -> DataFrame:
    """All results in one table: one row for each row and non-key column of each analysis.

    Numbers are in ``number_value``, texts and dates in ``text_value``; null cells have rows too.
    """

    def values(name: str, result: DataFrame) -> DataFrame:
        group, key = KEYS[name]

        def value(column: str, kind: str) -> Column:
            plain = kind in ("string", "date")
            number = F.lit(None) if plain else F.col(column)
            text = F.col(column) if plain else F.lit(None)
            return F.struct(F.lit(column).alias("measure"), number.cast("double").alias("number_value"), text.cast("string").alias("text_value"))

        cells = F.array(*[value(c, kind) for c, kind in result.dtypes if c not in (group, key)])
        of = F.col(group) if group else F.lit(None).cast("string")
        return result.select(
            F.lit(name).alias("report"), of.alias("group_key"), F.col(key).cast("string").alias("row_key"), F.explode(cells).alias("_cell")
        ).select("report", "group_key", "row_key", "_cell.*")

    return reduce(DataFrame.unionByName, (values(name, result) for name, result in reports.items()))


def run_report_suite(
    orders: DataFrame,
    labels: DataFrame | None = None,
    prefix: str = "report",
    base_year: int = 2022,
    target_year: int = 2023,
    parallel: int = 4,
) -> DataFrame:
    """Publish the eight analyses of ``orders`` as tables ``<prefix>_<analysis>``,
    ``parallel`` at a time.

    Returns one row per analysis: its name, its table and its row count.
    """
    spark: SparkSession = orders.sparkSession
    reports = business_reports(orders, labels, base_year, target_year)

    def publish(item: tuple[str, DataFrame]) -> tuple[str, str, int]:
        name, result = item
        table = f"{prefix}_{name}"
        return name, table, tables.replace_table(result, table).count()

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        published = list(pool.map(publish, reports.items()))
    return spark.createDataFrame(published, "report string, table_name string, row_count long").orderBy(F.col("report"))
