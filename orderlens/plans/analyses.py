"""Business analyses over cleaned order lines (the output of ``transform_orders``).

Every analysis is one ``groupBy`` with map-side partial aggregation, so a hot product
or customer is combined inside each task before the shuffle; windows and ranks run on
the small aggregated rows only. Money is summed in decimal and published as double;
ratios are rounded half away from zero from the exact sums.

Ties the business rules leave open are broken explicitly (ascending, nulls first), so
that every result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import weekday_sunday0, year_month
from orderlens.functions.money import as_double, percent, round_mean
from orderlens.operators.aggregates import in_years, in_years_count, share_of_total, year_sum
from orderlens.operators.cleaning import require_columns
from orderlens.operators.ranking import global_ntile, top_per_group
from orderlens.session import checkpoint

# Weekday names, Sunday first, used when no label table is given (Arabic).
ARABIC_DAYS: tuple[str, ...] = ("الأحد", "الإثنين", "الثلاثاء", "الأربعاء", "الخميس", "الجمعة", "السبت")


def _sales_totals(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("sale_price").alias("_sales"),
        F.sum("profit").alias("_profit"),
        F.count("*").alias("_rows"),
        F.count("sale_price").alias("_priced"),
    )


def top_products(df: DataFrame, n: int | None = 10) -> DataFrame:
    """Highest-revenue products: revenue, lines, average sale, profit and margin.

    Ordered by revenue (nulls last), then product_id; ``n=None`` returns all products.
    """
    totals = _sales_totals(df, "product_id")
    ranked = totals.orderBy(F.desc_nulls_last("_sales"), F.asc_nulls_first("product_id"))
    if n is not None:
        ranked = ranked.limit(n)
    return ranked.select(
        "product_id",
        as_double(F.col("_sales")).alias("total_revenue"),
        F.col("_rows").alias("total_orders"),
        round_mean(F.col("_sales"), F.col("_priced")).alias("avg_order_value"),
        as_double(F.col("_profit")).alias("total_profit"),
        percent(F.col("_profit"), F.col("_sales")).alias("profit_margin_pct"),
    )


def top_products_by(df: DataFrame, by: str = "region", n: int = 5) -> DataFrame:
    """Per ``by`` value, products whose dense sales rank is at most ``n`` (ties kept)."""
    totals = _sales_totals(df, by, "product_id")
    ranked = top_per_group(totals, by, [F.desc_nulls_last("_sales")], n, "sales_rank")
    return ranked.orderBy(
        F.asc_nulls_first(by), "sales_rank", F.asc_nulls_first("product_id")
    ).select(
        by,
        "product_id",
        as_double(F.col("_sales")).alias("total_sales"),
        as_double(F.col("_profit")).alias("total_profit"),
        F.col("_rows").alias("order_count"),
        "sales_rank",
    )


def top_products_by_region(df: DataFrame, n: int = 5) -> DataFrame:
    """In each region, the products with the top ``n`` sales ranks."""
    return top_products_by(df, "region", n)


def _two_years(df: DataFrame, years: tuple[int, int], prune: bool) -> DataFrame:
    # A stored date column prunes with a range filter; a parsed one is cheaper to
    # select per group (see ``in_years_count``).
    return in_years(df, "order_date", years) if prune else df


def monthly_growth(
    df: DataFrame, base_year: int = 2022, target_year: int = 2023, by: str | None = None, prune: bool = False
) -> DataFrame:
    """Each calendar month's sales in ``base_year`` against ``target_year``.

    Only months with a line in either year appear; a missing side counts as 0.
    ``growth_pct`` divides by the base as it is (not its absolute value). With
    ``prune`` the years are also a row filter that Parquet can push down (for a table
    whose order_date is stored as a date).
    """
    keys = ([by] if by else []) + [F.month("order_date").cast("long").alias("order_month")]
    base, target = f"sales_{base_year}", f"sales_{target_year}"
    years = (base_year, target_year)
    sums = (
        _two_years(df, years, prune)
        .groupBy(*keys)
        .agg(
            year_sum("sale_price", "order_date", base_year).alias(base),
            year_sum("sale_price", "order_date", target_year).alias(target),
            in_years_count("order_date", years).alias("_in_years"),
        )
        .where(F.col("_in_years") > 0)
    )
    growth = F.col(target) - F.col(base)
    return sums.orderBy(*([F.asc_nulls_first(by)] if by else []), "order_month").select(
        *([by] if by else []),
        "order_month",
        as_double(F.col(base)).alias(base),
        as_double(F.col(target)).alias(target),
        as_double(growth).alias("growth_absolute"),
        percent(growth, F.col(base)).alias("growth_pct"),
    )


def _monthly_by(df: DataFrame, by: str) -> DataFrame:
    return _sales_totals(df.where(F.col(by).isNotNull()), by, year_month(F.col("order_date")).alias("year_month"))


def peak_month(df: DataFrame, by: str = "category") -> DataFrame:
    """For each ``by`` value, its best year-month by sales and that month's share of the
    value's all-time sales. Null ``by`` values are left out; a null date is a month.
    """
    share = f"pct_of_{by}_total"
    monthly = share_of_total(_monthly_by(df, by), by, "_sales", share)
    best = Window.partitionBy(by).orderBy(F.desc_nulls_last("_sales"), F.asc_nulls_first("year_month"))
    peaks = monthly.withColumn("_rn", F.row_number().over(best)).where(F.col("_rn") == 1)
    return peaks.orderBy(F.desc_nulls_last("_sales"), F.asc_nulls_first(by)).select(
        by,
        F.col("year_month").alias("peak_month"),
        as_double(F.col("_sales")).alias("peak_sales"),
        as_double(F.col("_profit")).alias("peak_profit"),
        F.col("_rows").alias("peak_orders"),
        share,
    )


def category_month_share(df: DataFrame, by: str = "category") -> DataFrame:
    """Every ``by`` value's sales per year-month with the month's share of its total."""
    share = f"pct_of_{by}_total"
    monthly = share_of_total(_monthly_by(df, by), by, "_sales", share)
    return monthly.orderBy(F.asc_nulls_first(by), F.asc_nulls_first("year_month")).select(
        by,
        "year_month",
        as_double(F.col("_sales")).alias("monthly_sales"),
        as_double(F.col("_profit")).alias("monthly_profit"),
        F.col("_rows").alias("monthly_orders"),
        share,
    )


def profit_growth(
    df: DataFrame,
    by: str = "sub_category",
    base_year: int = 2022,
    target_year: int = 2023,
    limit: int | None = None,
    prune: bool = False,
) -> DataFrame:
    """Year-over-year profit change per ``by`` value, with both years' sales.

    ``profit_growth_pct`` divides by the absolute base profit, so growth out of a loss
    keeps its sign. Ordered by growth, largest first; ``limit=1`` gives the winner.
    ``prune`` as in ``monthly_growth``.
    """
    pb, pt = f"profit_{base_year}", f"profit_{target_year}"
    sb, st = f"sales_{base_year}", f"sales_{target_year}"
    years = (base_year, target_year)
    sums = (
        _two_years(df, years, prune)
        .groupBy(by)
        .agg(
            year_sum("profit", "order_date", base_year).alias(pb),
            year_sum("profit", "order_date", target_year).alias(pt),
            year_sum("sale_price", "order_date", base_year).alias(sb),
            year_sum("sale_price", "order_date", target_year).alias(st),
            in_years_count("order_date", years).alias("_in_years"),
        )
        .where(F.col("_in_years") > 0)
    )
    growth = F.col(pt) - F.col(pb)
    ranked = sums.withColumn("_growth", growth).orderBy(F.desc_nulls_last("_growth"), F.asc_nulls_first(by))
    if limit is not None:
        ranked = ranked.limit(limit)
    return ranked.select(
        by,
        as_double(F.col(pb)).alias(pb),
        as_double(F.col(pt)).alias(pt),
        as_double(F.col("_growth")).alias("profit_growth_absolute"),
        percent(F.col("_growth"), F.abs(F.col(pb))).alias("profit_growth_pct"),
        as_double(F.col(sb)).alias(sb),
        as_double(F.col(st)).alias(st),
    )


def weekday_labels(spark: SparkSession, names: tuple[str, ...] = ARABIC_DAYS, lang: str = "ar") -> DataFrame:
    """A label table (lang, day_of_week, label) from seven names, Sunday first."""
    return spark.createDataFrame(
        [(lang, i, name) for i, name in enumerate(names)], "lang string, day_of_week int, label string"
    )


def weekday_seasonality(df: DataFrame, labels: DataFrame | None = None, lang: str = "ar") -> DataFrame:
    """Lines, average sale and profit per weekday (Sunday = 0), labelled in ``lang``.

    Null dates form one group with a null label. ``labels`` is a (lang, day_of_week,
    label) table; the seven-row slice for ``lang`` is broadcast.
    """
    if labels is None:
        labels = weekday_labels(df.sparkSession)
    day_names = labels.where(F.col("lang") == lang).select(
        F.col("day_of_week").cast("int").alias("_dow"), F.col("label").alias("day_name")
    ).dropDuplicates(["_dow"])
    totals = _sales_totals(df, weekday_sunday0(F.col("order_date")).alias("_dow"))
    return (
        totals.join(F.broadcast(day_names), "_dow", "left")
        .orderBy(F.desc("_rows"), F.asc_nulls_first("_dow"))
        .select(
            "day_name",
            F.col("_rows").alias("total_orders"),
            round_mean(F.col("_sales"), F.col("_priced")).alias("avg_sale"),
            as_double(F.col("_profit")).alias("total_profit"),
        )
    )


def ship_mode_performance(df: DataFrame) -> DataFrame:
    """Lines, average sale, profit and margin per shipping mode, most profitable first."""
    totals = _sales_totals(df, "ship_mode")
    return totals.orderBy(F.desc_nulls_last("_profit"), F.asc_nulls_first("ship_mode")).select(
        "ship_mode",
        F.col("_rows").alias("order_count"),
        round_mean(F.col("_sales"), F.col("_priced")).alias("avg_sale"),
        as_double(F.col("_profit")).alias("total_profit"),
        percent(F.col("_profit"), F.col("_sales")).alias("profit_margin_pct"),
    )


def customer_rfm(df: DataFrame, tiles: int = 4) -> DataFrame:
    """Recency, frequency and monetary tiles for every customer.

    Tiles split all customers into ``tiles`` consecutive buckets, earlier ones larger:
    recency by last order date (latest first, nulls last), frequency by lines and
    monetary by spend (both ascending, nulls first), each tie broken by customer_id.
    The best customer scores (1, tiles, tiles). Customers are stored once and never sorted:
    only the last customer of each tile is looked up (see ``global_ntile``).
    """
    require_columns(df, ["customer_id"])
    customers = df.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count("*").alias("total_orders"),
        F.sum("sale_price").alias("_spent"),
        F.sum("profit").alias("_profit"),
    )
    last, cid = F.col("last_order_date"), F.col("customer_id")
    orders = {
        "recency_quartile": [last.isNull(), -F.unix_date(last), cid],
        "frequency_quartile": [F.col("total_orders"), cid],
        "monetary_quartile": [F.col("_spent"), cid],
    }
    return global_ntile(checkpoint(customers), orders, tiles)


def _rfm_columns(scored: DataFrame) -> DataFrame:
    return scored.select(
        "customer_id",
        "last_order_date",
        "total_orders",
        as_double(F.col("_spent")).alias("total_spent"),
        as_double(F.col("_profit")).alias("total_profit"),
        "recency_quartile",
        "frequency_quartile",
        "monetary_quartile",
    )


def rfm_segments(df: DataFrame, tiles: int = 4, limit: int | None = 20) -> DataFrame:
    """RFM tiles over all customers; the ``limit`` biggest spenders (all with ``None``)."""
    scored = customer_rfm(df, tiles)
    if limit is None:
        return _rfm_columns(scored)
    ranked = scored.orderBy(F.desc_nulls_last("_spent"), F.asc_nulls_first("customer_id")).limit(limit)
    return _rfm_columns(ranked)
