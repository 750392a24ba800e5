"""Aggregation building blocks shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import year_range
from orderlens.functions.money import percent


def in_years(df: DataFrame, date: str, years: tuple[int, ...]) -> DataFrame:
    """Rows whose date falls in one of ``years``; null dates drop out.

    Written as a date range (plus the exact years when they are not consecutive),
    which Parquet prunes on when the date is a stored column.
    """
    c = F.col(date)
    keep = year_range(c, min(years), max(years))
    if sorted(set(years)) != list(range(min(years), max(years) + 1)):
        keep = keep & F.year(c).isin(*years)
    return df.where(keep)


def in_years_count(date: str, years: tuple[int, ...]) -> Column:
    """Rows of a group whose date falls in one of ``years``.

    Used as a group filter instead of a row filter when the date is computed (parsed
    from text): a row filter would make Catalyst inline the parse into each of its
    predicates, while the aggregate evaluates it once per row.
    """
    return F.count_if(F.year(F.col(date)).isin(*years))


def year_sum(value: str, date: str, year: int) -> Column:
    """Sum of ``value`` over rows of ``year``; 0 when there is none or all are null."""
    total = F.sum(F.when(F.year(F.col(date)) == year, F.col(value)))
    return F.coalesce(total, F.lit(0))


def share_of_total(df: DataFrame, group: str | list[str], measure: str, name: str, places: int = 1) -> DataFrame:
    """Append each row's ``measure`` as a percentage of its group's total.

    Runs on already-aggregated rows: the window's shuffle moves one row per group and
    period, not the order lines.
    """
    groups = [group] if isinstance(group, str) else list(group)
    total = F.sum(F.col(measure)).over(Window.partitionBy(*groups))
    return df.withColumn(name, percent(F.col(measure), total, places))
