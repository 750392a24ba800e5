"""Dashboard and audit reports over cleaned order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import year_month
from orderlens.functions.money import as_double, percent, round_mean


def monthly_sales_by_region(clean: DataFrame) -> DataFrame:
    """Lines, distinct customers, sales, profit and margin per region and year-month."""
    return (
        clean.groupBy("region", year_month(F.col("order_date")).alias("year_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.countDistinct("customer_id").alias("customers"),
            F.sum("sale_price").alias("_sales"),
            F.sum("profit").alias("_profit"),
        )
        .orderBy(F.asc_nulls_first("region"), F.asc_nulls_first("year_month"))
        .select(
            "region",
            "year_month",
            "order_count",
            F.col("customers").cast("long").alias("customers"),
            as_double(F.col("_sales")).alias("total_sales"),
            as_double(F.col("_profit")).alias("total_profit"),
            percent(F.col("_profit"), F.col("_sales")).alias("profit_margin_pct"),
        )
    )


def yearly_summary(clean: DataFrame) -> DataFrame:
    """Per order year (null for undated lines): lines, distinct customers and products,
    sales, profit and margin."""
    return (
        clean.groupBy(F.year("order_date").cast("long").alias("order_year"))
        .agg(
            F.count("*").alias("order_count"),
            F.countDistinct("customer_id").alias("customers"),
            F.countDistinct("product_id").alias("products"),
            F.sum("sale_price").alias("_sales"),
            F.sum("profit").alias("_profit"),
        )
        .orderBy(F.asc_nulls_first("order_year"))
        .select(
            "order_year",
            "order_count",
            F.col("customers").cast("long").alias("customers"),
            F.col("products").cast("long").alias("products"),
            as_double(F.col("_sales")).alias("total_sales"),
            as_double(F.col("_profit")).alias("total_profit"),
            percent(F.col("_profit"), F.col("_sales")).alias("profit_margin_pct"),
        )
    )


def loss_making_products(clean: DataFrame) -> DataFrame:
    """Products whose total profit is negative, with revenue, loss and loss lines."""
    return (
        clean.groupBy("product_id")
        .agg(
            F.sum("sale_price").alias("_sales"),
            F.sum("profit").alias("_profit"),
            F.count("*").alias("order_count"),
            F.count_if(F.col("profit") < 0).alias("loss_lines"),
            F.count_if(F.col("sale_price") < 0).alias("negative_sale_lines"),
        )
        .where(F.col("_profit") < 0)
        .orderBy("_profit", F.asc_nulls_first("product_id"))
        .select(
            "product_id",
            as_double(F.col("_sales")).alias("total_revenue"),
            as_double(F.col("_profit")).alias("total_profit"),
            "order_count",
            "loss_lines",
            "negative_sale_lines",
        )
    )


def negative_lines_by(clean: DataFrame, by: str = "sub_category") -> DataFrame:
    """The negative-value audit per ``by`` value; the counts add up to the overall audit."""
    return (
        clean.groupBy(by)
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("sale_price") < 0).alias("negative_sale_count"),
            F.count_if(F.col("profit") < 0).alias("negative_profit_count"),
        )
        .orderBy(F.asc_nulls_first(by))
        .select(
            by,
            "order_count",
            "negative_sale_count",
            "negative_profit_count",
            percent(F.col("negative_profit_count"), F.col("order_count")).alias("negative_profit_pct"),
        )
    )


def segment_performance(clean: DataFrame) -> DataFrame:
    """Lines, distinct customers, average sale, profit and margin per customer segment."""
    return (
        clean.groupBy("segment")
        .agg(
            F.count("*").alias("order_count"),
            F.countDistinct("customer_id").alias("customers"),
            F.sum("sale_price").alias("_sales"),
            F.count("sale_price").alias("_priced"),
            F.sum("profit").alias("_profit"),
        )
        .orderBy(F.desc_nulls_last("_profit"), F.asc_nulls_first("segment"))
        .select(
            "segment",
            "order_count",
            F.col("customers").cast("long").alias("customers"),
            round_mean(F.col("_sales"), F.col("_priced")).alias("avg_sale"),
            as_double(F.col("_profit")).alias("total_profit"),
            percent(F.col("_profit"), F.col("_sales")).alias("profit_margin_pct"),
        )
    )


# Upper bounds (inclusive, in percent) of the discount bands; above the last is one band.
DISCOUNT_BANDS: tuple[int, ...] = (0, 5, 10, 20, 30, 50, 100)


def discount_band(percent_col: F.Column, bands: tuple[int, ...] = DISCOUNT_BANDS) -> F.Column:
    """Band label of a discount percent: '0', '(0,5]', ..., '>100'; null stays null."""
    label = F.lit(f">{bands[-1]}")
    for lo, hi in reversed(list(zip((None, *bands[:-1]), bands))):
        text = str(hi) if lo is None else f"({lo},{hi}]"
        label = F.when(percent_col <= hi, F.lit(text)).otherwise(label)
    return F.when(percent_col.isNotNull(), label)


def discount_band_profitability(lines: DataFrame, bands: tuple[int, ...] = DISCOUNT_BANDS) -> DataFrame:
    """Per discount band: lines, sales, profit, margin and the share of loss lines.

    Needs ``discount_percent`` (clean with ``keep_inputs=True``). Shows where deeper
    discounts stop paying for themselves.
    """
    return (
        lines.groupBy(discount_band(F.col("discount_percent"), bands).alias("discount_band"))
        .agg(
            F.min("discount_percent").alias("_lo"),
            F.count("*").alias("order_count"),
            F.sum("sale_price").alias("_sales"),
            F.sum("profit").alias("_profit"),
            F.count_if(F.col("profit") < 0).alias("loss_lines"),
        )
        .orderBy(F.asc_nulls_first("_lo"))
        .select(
            "discount_band",
            "order_count",
            as_double(F.col("_sales")).alias("total_sales"),
            as_double(F.col("_profit")).alias("total_profit"),
            percent(F.col("_profit"), F.col("_sales")).alias("profit_margin_pct"),
            "loss_lines",
            percent(F.col("loss_lines"), F.col("order_count")).alias("loss_line_pct"),
        )
    )


CUBE_DIMENSIONS = ("region", "category", "segment", "ship_mode", "year_month")


def sales_cube(clean: DataFrame) -> DataFrame:
    """Lines, customers, sales and profit for every combination of five dimensions, subtotals included.

    ``grouped_by`` names the dimensions of a row; the others are null in it. Lines and amounts
    are first summed per finest combination. To count customers, the combinations of one
    customer are brought together, reduced for each grouping to those that differ in it, and
    added up where they are: no row per customer and grouping is ever moved.
    """
    dimensions = list(CUBE_DIMENSIONS)
    lines = clean.withColumn("year_month", year_month(F.col("order_date")))
    groupings = range(2 ** len(dimensions))
    subsets = [[name for i, name in enumerate(dimensions) if g >> i & 1] for g in groupings]

    sums = lines.groupBy(*dimensions).agg(F.count("*").alias("_lines"), F.sum("sale_price").alias("_sales"), F.sum("profit").alias("_profit"))
    cells = F.array(
        *[
            F.struct(
                F.lit(g).alias("grouping"),
                F.concat(F.lit(""), *[_cell_part(F.col(c)) for c in subset]).alias("cell"),
                F.lit(",".join(subset)).alias("grouped_by"),
                *[(F.col(c) if c in subset else F.lit(None).cast("string")).alias(c) for c in dimensions],
            )
            for g, subset in zip(groupings, subsets)
        ]
    )
    totals = sums.select("_lines", "_sales", "_profit", F.explode(cells).alias("_c")).select("_c.*", "_lines", "_sales", "_profit")

    parts = F.struct(*[_cell_part(F.col(c)).alias(c) for c in dimensions])
    bought = lines.where(F.col("customer_id").isNotNull()).select("customer_id", parts.alias("_parts"))
    own = bought.repartition("customer_id").groupBy("customer_id").agg(F.collect_set("_parts").alias("_own"))

    def cell(part: Column) -> Column:
        return F.concat(*[F.when(F.col("grouping").bitwiseAND(1 << i) != 0, part[c]).otherwise("") for i, c in enumerate(dimensions)])

    customers = (
        own.select("_own", F.explode(F.array(*map(F.lit, groupings))).alias("grouping"))
        .select("grouping", F.explode(F.array_distinct(F.transform("_own", cell))).alias("cell"))
        .groupBy("grouping", "cell")
        .agg(F.count("*").alias("customers"))
    )
    cube = (
        totals.unionByName(customers, allowMissingColumns=True)
        .groupBy("grouping", "cell")
        .agg(
            *[F.max(c).alias(c) for c in ("grouped_by", *dimensions)],
            F.sum("_lines").alias("order_count"),
            F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"),
            F.sum("_sales").alias("_sales"),
            F.sum("_profit").alias("_profit"),
        )
    )
    return cube.select(
        "grouped_by",
        *dimensions,
        "order_count",
        "customers",
        as_double(F.col("_sales")).alias("total_sales"),
        as_double(F.col("_profit")).alias("total_profit"),
        percent(F.col("_profit"), F.col("_sales")).alias("profit_margin_pct"),
    )


def _cell_part(value: Column) -> Column:
    """``value`` with its length in front, so that several in a row stay apart; a null differs from any text."""
    return F.coalesce(F.concat(F.length(value), F.lit(":"), value), F.lit("-"))
