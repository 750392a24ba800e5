"""Recommendations: own group first, nothing bought before, and as many hits as best-sellers get."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from conftest import data_dir
from orderlens.operators.recommend import recommend_products
from orderlens.plans import jobs

LINES = "customer_id string, product_id string, sub_category string"


def _offers(rows) -> dict[str, list[str]]:
    found = defaultdict(dict)
    for r in rows.collect():
        assert r["rank"] not in found[r.customer_id]
        found[r.customer_id][r["rank"]] = r.product_id
    assert all(sorted(ranks) == list(range(1, len(ranks) + 1)) for ranks in found.values())
    return {c: [p for _, p in sorted(ranks.items())] for c, ranks in found.items()}


def test_offers_come_from_the_own_group_first(spark):
    """Made-up customers of two groups without a common product; the second is linked only in a chain."""
    rows = [(f"a{i}", f"p{(i + k) % 8}", "x") for i in range(20) for k in range(3)]
    rows += [(f"b{i}", f"q{i + k}", "x") for i in range(5) for k in range(2)] * 2
    rows += [(None, "p1", "x"), ("a1", None, "x"), ("c", None, None), ("d", "alone", None)]
    found = _offers(recommend_products(spark.createDataFrame(rows, LINES), 5))
    owned = defaultdict(set)
    for c, p, _ in rows:
        if c and p:
            owned[c].add(p)
    assert set(found) == set(owned)
    for customer, offers in found.items():
        assert len(set(offers)) == 5 and not owned[customer] & set(offers)
        own = {"a": 5, "b": 4, "d": 0}[customer[0]]
        assert all(p[0] == {"a": "p", "b": "q"}[customer[0]] for p in offers[:own])


def test_all_that_remain_when_products_are_few(spark):
    rows = [("a", "p", "x"), ("a", "q", "x"), ("b", "q", None), ("c", "r", "y")]
    found = _offers(recommend_products(spark.createDataFrame(rows, LINES), 5))
    assert found == {"a": ["r"], "b": ["p", "r"], "c": ["q", "p"]}
    assert recommend_products(spark.createDataFrame([], LINES)).count() == 0


def test_as_many_hits_as_best_sellers(spark):
    clean = jobs.cleaned_orders(spark, data_dir("sf0.01")).where("customer_id IS NOT NULL AND product_id IS NOT NULL")
    pairs = clean.select("customer_id", "product_id", (F.col("order_date") < "2023-10-01").alias("past"), (F.col("order_date") <= "2023-12-31").alias("near"))
    past, later = defaultdict(set), set()
    for r in pairs.where("near").distinct().collect():
        past[r.customer_id].add(r.product_id) if r.past else later.add((r.customer_id, r.product_id))
    buyers = Counter(p for products in past.values() for p in products)
    best = sorted(buyers, key=lambda p: (-buyers[p], p))
    plain = sum((c, p) in later for c, own in past.items() for p in [p for p in best if p not in own][:10])
    found = _offers(jobs.product_recommendations(spark, data_dir("sf0.01")))
    assert set(found) == set(past) and all(len(x) == 10 for x in found.values())
    hits = sum((c, p) in later for c, offers in found.items() for p in offers)
    print("hits", hits, "best-sellers", plain)
    assert hits >= 0.85 * plain
