"""The distributed tile split equals Spark's single-task ntile, ties and nulls included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.operators import ranking
from orderlens.operators.ranking import global_ntile, top_per_group


@pytest.mark.parametrize("sample", [200, 2000])
@pytest.mark.parametrize("n", [0, 1, 2, 3, 5, 59, 400, 3001])
def test_global_ntile_matches_ntile(spark, monkeypatch, n, sample):
    monkeypatch.setattr(ranking, "SAMPLE", sample)
    rng = random.Random(n)
    # Few distinct values so that ties are common; some nulls.
    rows = [(i, rng.choice([None, 1, 2, 2, 3, 5, 8]), rng.choice(["a", "ä", None])) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, v int, s string")
    up, down = [F.asc_nulls_first("v"), F.asc("id")], [F.desc_nulls_last("v"), F.asc_nulls_first("s"), F.asc("id")]
    expected = df.withColumns({"t": F.ntile(4).over(Window.orderBy(*up)), "u": F.ntile(4).over(Window.orderBy(*down))})
    got = global_ntile(df, {"t": [F.col("v"), F.col("id")], "u": [F.isnull("v"), -F.col("v"), F.col("s"), F.col("id")]}, 4)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_global_ntile_neither_sorts_nor_shuffles_rows(spark):
    df = spark.range(10_000).withColumn("v", F.col("id") % 10)
    got = global_ntile(df, {"t": [F.col("v"), F.col("id")]}, 3)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Sort" not in plan and "Window" not in plan
    assert [r["count"] for r in got.groupBy("t").count().orderBy("t").collect()] == [3334, 3333, 3333]


def test_top_per_group_dense_rank_keeps_ties(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 10), ("a", 3, 9), ("b", 4, None), ("b", 5, 1)], "g string, id int, v int")
    got = top_per_group(df, "g", [F.desc_nulls_last("v")], 1, "r")
    assert sorted((r["g"], r["id"]) for r in got.collect()) == [("a", 1), ("a", 2), ("b", 5)]
