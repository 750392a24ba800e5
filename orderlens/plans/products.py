"""Product reports over cleaned order lines: returns, revenue classes and joint purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import year_month
from orderlens.functions.money import as_double, percent
from orderlens.operators.ranking import global_running_total
from orderlens.session import checkpoint


def product_return_lines(clean: DataFrame) -> DataFrame:
    """Returned lines (quantity below zero) per product and month, with their sale value."""
    return (
        clean.where(F.col("quantity") < 0)
        .groupBy("product_id", year_month(F.col("order_date")).alias("year_month"))
        .agg(F.count("*").alias("return_lines"), as_double(F.sum("sale_price")).alias("return_value"))
        .orderBy(F.asc_nulls_first("product_id"), F.asc_nulls_first("year_month"))
    )


def product_abc_classes(clean: DataFrame, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Every product ranked by revenue and classed by what the products ahead of it bring in.

    Class A starts below ``a_percent`` of all revenue, B below ``b_percent``, C is the rest.
    """
    revenue = clean.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.coalesce(F.sum("sale_price"), F.lit(0)).alias("_revenue")
    )
    ranked = global_running_total(revenue, [F.desc("_revenue"), F.asc("product_id")], "_revenue", "revenue_rank", "_ahead", "_all")
    ahead = F.col("_ahead") * 100
    return ranked.select(
        "product_id",
        as_double(F.col("_revenue")).alias("total_revenue"),
        "revenue_rank",
        percent(F.col("_ahead") + F.col("_revenue"), F.col("_all")).alias("cumulative_pct"),
        F.when(ahead < F.col("_all") * a_percent, "A").when(ahead < F.col("_all") * b_percent, "B").otherwise("C").alias("abc_class"),
    )


def product_affinity(clean: DataFrame, least_percent: int = 1) -> DataFrame:
    """Pairs of products that at least ``least_percent`` of the customers bought both of.

    Such products are each bought by as many customers, which leaves at most
    100 / ``least_percent`` times as many products as a customer buys on average. Customers
    are reduced to their basket of these, and equal baskets are counted before they are
    taken apart into pairs.
    """
    named = clean.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    bought = checkpoint(named.select("customer_id", "product_id").distinct())
    customers = bought.select("customer_id").distinct().count()
    enough = F.lit(customers * least_percent)
    popular = bought.groupBy("product_id").agg(F.count("*").alias("customers_product")).where(F.col("customers_product") * 100 >= enough)
    popular = checkpoint(popular)
    baskets = (
        bought.join(popular, "product_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list("product_id")).alias("_basket"))
        .groupBy("_basket")
        .agg(F.count("*").alias("_customers"))
    )
    pairs = (
        baskets.select("_basket", "_customers", F.explode("_basket").alias("product_id"))
        .select("product_id", F.explode("_basket").alias("also_bought"), "_customers")
        .where(F.col("product_id") != F.col("also_bought"))
        .groupBy("product_id", "also_bought")
        .agg(F.sum("_customers").alias("customers_both"))
        .where(F.col("customers_both") * 100 >= enough)
    )
    other = popular.select(F.col("product_id").alias("also_bought"), F.col("customers_product").alias("_other"))
    expected = F.col("customers_product") * F.col("_other")
    return pairs.join(popular, "product_id").join(other, "also_bought").select(
        "product_id",
        "also_bought",
        "customers_both",
        "customers_product",
        percent(F.col("customers_both"), F.col("customers_product")).alias("confidence_pct"),
        ((F.col("customers_both") * customers).cast("double") / expected.cast("double")).alias("lift"),
    )


def profit_change_drivers(priced: DataFrame, base_year: int = 2022, target_year: int = 2023) -> DataFrame:
    """Why each sub-category's profit changed: volume, list price, discount, cost or assortment.

    ``priced`` holds cleaned lines with their list and cost prices. Base-year amounts of a
    product sold in both years are scaled to the target year's quantity; what then remains
    comes from prices, discounts and costs. Products sold in one year only are assortment.
    The five effects add up to ``profit_change``.
    """
    amounts = {"p": "profit", "l": "list_price", "d": "discount", "c": "cost_price", "u": "quantity"}
    product = ["sub_category", "product_id"]
    yearly = (
        priced.withColumn("_year", F.year("order_date"))
        .where(F.col("_year").isin(base_year, target_year))
        .groupBy(*product, "_year")
        .agg(*[F.sum(F.when(F.col("profit").isNotNull(), F.col(name))).alias(a) for a, name in amounts.items()])
    )
    sums = yearly.groupBy(*product).agg(
        *[
            F.coalesce(F.sum(F.when(F.col("_year") == year, F.col(a))), F.lit(0)).alias(f"{a}{i}")
            for a in amounts
            for i, year in enumerate((base_year, target_year))
        ]
    )
    both = (F.col("u0") > 0) & (F.col("u1") > 0)
    scaled = lambda name: as_double(F.col(name)) * F.col("u1") / F.when(both, F.col("u0"))
    change = F.col("p1") - F.col("p0")
    effects = {
        "volume_effect": scaled("p0") - as_double(F.col("p0")),
        "price_effect": as_double(F.col("l1")) - scaled("l0"),
        "discount_effect": scaled("d0") - as_double(F.col("d1")),
        "cost_effect": scaled("c0") - as_double(F.col("c1")),
        "assortment_effect": F.when(~both, change),
    }
    # Summed as decimals, so that the order of the products does not matter.
    total = lambda effect: as_double(F.coalesce(F.sum(effect.cast("decimal(28,10)")), F.lit(0)))
    return sums.groupBy("sub_category").agg(
        as_double(F.sum(change)).alias("profit_change"), *[total(effect).alias(name) for name, effect in effects.items()]
    )
