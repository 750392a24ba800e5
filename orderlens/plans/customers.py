"""Loyalty reports over cleaned order lines: who orders again, when and for how much."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import year_month
from orderlens.functions.money import as_double, percent


def customer_repeat_rate(clean: DataFrame) -> DataFrame:
    """Per order year (null for undated lines): customers with more than one order, and
    their share of the year's sales.

    Re-delivered lines carry the same order number, so they make nobody a repeat customer.
    Lines without a customer count towards the year's sales only.
    """
    several = F.col("customer_id").isNotNull() & F.col("_several")
    return (
        clean.groupBy(F.year("order_date").cast("long").alias("order_year"), "customer_id")
        .agg(F.sum("sale_price").alias("_sales"), (F.min("order_id") < F.max("order_id")).alias("_several"))
        .groupBy("order_year")
        .agg(
            F.count("customer_id").alias("customers"),
            F.count_if(several).alias("repeat_customers"),
            F.coalesce(F.sum(F.when(several, F.col("_sales"))), F.lit(0)).alias("_repeat"),
            F.sum("_sales").alias("_all"),
        )
        .orderBy(F.asc_nulls_first("order_year"))
        .select(
            "order_year",
            "customers",
            "repeat_customers",
            percent(F.col("repeat_customers"), F.col("customers")).alias("repeat_pct"),
            as_double(F.col("_repeat")).alias("repeat_sales"),
            percent(F.col("_repeat"), F.col("_all")).alias("repeat_sales_pct"),
        )
    )


def customer_cohort_retention(clean: DataFrame) -> DataFrame:
    """Per month of first order and months since: customers who ordered, and their sales.

    The lines are reduced to one row per customer and month before a customer's first
    month is looked up. Lines without a customer or a date are left out.
    """
    first = F.min("_month").over(Window.partitionBy("customer_id"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("_first"))
    return (
        clean.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", F.trunc("order_date", "month").alias("_month"))
        .agg(F.sum("sale_price").alias("_sales"))
        .withColumn("_first", first)
        .groupBy("_first", F.months_between("_month", "_first").cast("long").alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("_sales").alias("_sales"))
        .withColumn("cohort_customers", size)
        .orderBy("_first", "months_since")
        .select(
            year_month(F.col("_first")).alias("cohort_month"),
            "months_since",
            "active_customers",
            "cohort_customers",
            percent(F.col("active_customers"), F.col("cohort_customers")).alias("retention_pct"),
            as_double(F.col("_sales")).alias("total_sales"),
        )
    )
