"""Approximate statistics over order lines, for dashboards at a scale where exact
distinct counts and sorts per group cost too much.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles the
Greenwald-Khanna sketch behind ``percentile_approx``; both are mergeable partial
aggregates, so each task sends one small sketch per group through the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ sketch: about 1 % error.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: the rank error is at most N / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, key: Column | str, value: str, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per ``key``: an estimate of distinct non-null ``value`` and the exact line count."""
    return df.groupBy(key).agg(
        F.approx_count_distinct(value, rsd).cast("long").alias(name),
        F.count("*").alias("order_count"),
    )


def approx_quantiles_by(
    df: DataFrame,
    key: str,
    value: str,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per ``key``: the non-null count of ``value`` and approximate quantiles, each an
    actual value of the group (nulls when the group has none)."""
    names = [f"p{round(q * 100):d}" for q in quantiles]
    qs = F.percentile_approx(F.col(value), list(quantiles), accuracy).alias("_q")
    return df.groupBy(key).agg(F.count(value).alias("n_prices"), qs).select(
        key, "n_prices", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)]
    )


def frequent_items(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Non-null ``key`` values on at least ``share`` of all rows, with their row counts.

    Counts are partial aggregates per task, merged by key; the threshold needs the total
    row count, taken by one aggregate first. The counts are exact, which is within any
    error an approximate heavy-hitter sketch would allow.
    """
    total = df.count()
    threshold = math.ceil(share * total)
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("approx_lines"))
        .where(F.col("approx_lines") >= threshold)
    )
