"""Products that each customer has not bought yet but is likely to buy next.

Products are grouped by who buys them: two belong together if a customer bought both, directly
or over other customers. Inside their group customers are offered the products most others
buy, those of their own favourite sub-categories first. Best-seller lists are made once per
group and sub-category, and a customer reads only as far down as their own purchases can reach,
so neither pairs of products nor all products for each customer are ever formed. Lists are
handed out in pages, and all offers of a customer meet in one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import checkpoint

PRIOR = 200  # purchases' worth of trust in what everyone buys, against the customer's own taste
PAGE = 64  # products of a best-seller list that are handed out together


def _with_groups(bought: DataFrame, products: DataFrame) -> DataFrame:
    """``products`` with ``group``, the least product reachable over common customers."""
    labels = products.withColumn("group", F.col("product_id"))
    while True:
        met = bought.join(labels.select("product_id", "group"), "product_id").groupBy("customer_id").agg(F.min("group").alias("_met"))
        least = bought.join(met, "customer_id").groupBy("product_id").agg(F.min("_met").alias("_least"))
        moved = checkpoint(labels.join(least, "product_id"))
        labels = moved.withColumn("group", F.col("_least")).drop("_least")
        if moved.where(F.col("_least") < F.col("group")).isEmpty():
            return labels


def recommend_products(past: DataFrame, n: int = 10) -> DataFrame:
    """(customer_id, rank, product_id): ``n`` products for every customer of ``past``, or all that remain.

    Lines without a customer or a product are not regarded. A customer is offered products of
    other groups only when their own has no more.
    """
    named = past.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    kinds = named.groupBy("customer_id", "product_id", "sub_category").agg(F.count("*").alias("lines"))
    kinds = checkpoint(kinds)
    bought = checkpoint(kinds.select("customer_id", "product_id").distinct())
    usual = kinds.groupBy("product_id", "sub_category").agg(F.sum("lines").alias("lines")).groupBy("product_id").agg(
        F.max(F.struct("lines", F.coalesce("sub_category", F.lit("")).alias("kind"))).alias("_most")
    )
    products = bought.groupBy("product_id").agg(F.count("*").alias("buyers")).join(usual, "product_id")
    products = _with_groups(bought, products.select("product_id", "buyers", F.col("_most.kind").alias("kind")))

    group, kind = Window.partitionBy("group"), Window.partitionBy("group", "kind")
    weight = F.sum("buyers").over(group) / F.sum("buyers").over(kind)  # how much a purchase in this sub-category tells
    products = checkpoint(products.withColumns({"weight": weight, "in_group": F.count("*").over(group)}))
    # Three lists hold a product: its sub-category's in the group, the group's, and that of all products.
    lists = F.explode(
        F.array(
            F.struct(F.lit(2).alias("level"), F.col("group").alias("of"), F.col("kind").alias("part")),
            F.struct(F.lit(1).alias("level"), F.col("group").alias("of"), F.lit("").alias("part")),
            F.struct(F.lit(0).alias("level"), F.lit("").alias("of"), F.lit("").alias("part")),
        )
    )
    place = F.row_number().over(Window.partitionBy("list").orderBy(F.desc("buyers"), "product_id"))
    ranked = products.withColumn("list", lists).withColumn("place", place)
    entry = F.struct("place", "product_id", "buyers", "weight")
    pages = checkpoint(ranked.groupBy("list", F.floor((F.col("place") - 1) / PAGE).alias("page")).agg(F.collect_list(entry).alias("entries")))

    read = (
        bought.join(products.select("product_id", "group", "kind", "in_group"), "product_id")
        .withColumn("list", lists)
        .groupBy("customer_id", "list")
        .agg(F.count("*").alias("own"), F.max("in_group").alias("in_group"))
        .where((F.col("list.level") > 0) | (F.col("in_group") < F.col("own") + n))
        .withColumn("page", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("own") + n - 1) / PAGE))))
    )
    taste = F.when(F.col("list.level") == 2, F.col("own") * F.col("weight")).otherwise(0)
    entries = read.join(pages, ["list", "page"]).select("customer_id", "list", "own", F.inline("entries")).where(F.col("place") <= F.col("own") + n)
    offers = entries.select(
        "customer_id", "product_id", (F.col("list.level") > 0).alias("near"), (F.col("buyers") * (taste + PRIOR)).alias("score"), F.lit(False).alias("owned")
    )
    owned = bought.select("*", F.lit(False).alias("near"), F.lit(0.0).alias("score"), F.lit(True).alias("owned"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("near"), F.desc("score"), "product_id")
    return (
        offers.unionByName(owned)
        .repartition("customer_id")
        .groupBy("customer_id", "product_id")
        .agg(F.max("near").alias("near"), F.max("score").alias("score"), F.max("owned").alias("owned"))
        .where(~F.col("owned"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= n)
        .select("customer_id", "rank", "product_id")
    )
