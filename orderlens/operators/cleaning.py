"""Cleaning and derivation of order lines.

``transform_orders`` is the whole cleaning step: null markers become nulls, the order
date is parsed with one layout for the whole column, discount, sale price and profit
are derived in exact decimals, and the three pricing inputs are dropped. It never
removes a row. Everything but the date-layout choice is one narrow projection; the
choice is a single aggregate over the order-date column (plus the two negative-value
counts it reports), which Spark prunes to the columns it needs.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from orderlens.functions.dates import DATE_FORMATS, fails, parse_date
from orderlens.functions.markers import NULL_MARKERS, nullify_markers
from orderlens.functions.money import PERCENT

log = logging.getLogger("orderlens")

# Columns the cleaning step cannot do without.
REQUIRED_COLUMNS: tuple[str, ...] = ("list_price", "cost_price", "discount_percent", "order_date")
# Pricing inputs dropped once discount, sale price and profit are derived.
PRICING_INPUTS: tuple[str, ...] = ("list_price", "cost_price", "discount_percent")
DERIVED_COLUMNS: tuple[str, ...] = ("discount", "sale_price", "profit")


class DateFormatError(ValueError):
    """No candidate layout reads every order date of the column."""


def require_columns(df: DataFrame, names: tuple[str, ...] | list[str]) -> DataFrame:
    """Raise ``ValueError`` naming every one of ``names`` missing from ``df``; starts no job."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def pricing_columns(list_price: Column, discount_percent: Column, cost_price: Column) -> dict[str, Column]:
    """discount = list × percent / 100; sale = list − discount; profit = sale − cost.

    Exact decimal, unrounded and unclamped; a null input gives a null output. No
    quantity is multiplied in.
    """
    discount = list_price * discount_percent * F.lit(PERCENT)
    sale_price = list_price - discount
    profit = sale_price - cost_price
    return {"discount": discount, "sale_price": sale_price, "profit": profit}


def derive_pricing(df: DataFrame) -> DataFrame:
    """Append discount, sale_price and profit to each line."""
    return df.withColumns(
        pricing_columns(F.col("list_price"), F.col("discount_percent"), F.col("cost_price"))
    )


@dataclass(frozen=True)
class LayoutCounts:
    """Values that each order-date layout tried cannot read, and the negative values found beside."""

    failures: dict[str, int]
    negative_sale_count: int | None = None
    negative_profit_count: int | None = None
    row_count: int | None = None

    def chosen_format(self) -> str:
        for fmt in DATE_FORMATS:
            if self.failures[fmt] == 0:
                return fmt
        detail = ", ".join(f"{fmt}: {n} unreadable" for fmt, n in self.failures.items())
        raise DateFormatError(f"no single date format reads every order date ({detail})")


def count_layout_failures(df: DataFrame, column: str = "order_date", with_negatives: bool = False) -> LayoutCounts:
    """Count the values the first layout cannot read; only if there are any, those of the others too."""
    text = F.col(column)
    usual, *others = DATE_FORMATS
    aggs = [F.count_if(fails(text, usual)).alias("failed")]
    if with_negatives:
        aggs += [
            F.count_if(F.col("sale_price") < 0).alias("neg_sale"),
            F.count_if(F.col("profit") < 0).alias("neg_profit"),
            F.count("*").alias("rows"),
        ]
    row = df.agg(*aggs).first()
    failures = {usual: int(row["failed"])}
    if row["failed"]:
        failures |= zip(others, df.agg(*[F.count_if(fails(text, fmt)) for fmt in others]).first())
    if with_negatives:
        return LayoutCounts(failures, int(row["neg_sale"]), int(row["neg_profit"]), int(row["rows"]))
    return LayoutCounts(failures)


def parse_order_dates(df: DataFrame, column: str = "order_date", fmt: str | None = None) -> DataFrame:
    """Replace the text order date by a date, one layout for the whole column.

    The first layout of ``DATE_FORMATS`` that reads every non-null value is used; if
    none does, ``DateFormatError`` is raised. A date column passes through.
    """
    if isinstance(df.schema[column].dataType, DateType):
        return df
    if fmt is None:
        fmt = count_layout_failures(df, column).chosen_format()
    return df.withColumn(column, parse_date(F.col(column), fmt))


def _warn_negatives(counts: LayoutCounts) -> None:
    if counts.negative_sale_count or counts.negative_profit_count:
        log.warning(
            "order lines with negative sale price: %d, with negative profit: %d (%.1f%% of %d); kept",
            counts.negative_sale_count,
            counts.negative_profit_count,
            100.0 * (counts.negative_profit_count or 0) / max(counts.row_count or 1, 1),
            counts.row_count,
        )


def transform_orders(
    raw: DataFrame,
    markers: tuple[str, ...] = NULL_MARKERS,
    date_format: str | None = None,
    report: bool = True,
    keep_inputs: bool = False,
) -> DataFrame:
    """Clean raw order lines; every row is kept.

    Steps: check the required columns, null the markers in every text column, derive
    pricing, parse ``order_date`` with one layout for the column, and drop the pricing
    inputs. Other columns pass through in their order; the derived columns come last.
    With ``report`` the negative sale and profit counts are logged as a warning, from
    the same aggregate that picks the date layout. ``keep_inputs`` keeps the pricing
    inputs, for models that may use list price and discount but not cost.
    """
    require_columns(raw, REQUIRED_COLUMNS)
    priced = derive_pricing(nullify_markers(raw, markers))
    if isinstance(priced.schema["order_date"].dataType, StringType) and date_format is None:
        counts = count_layout_failures(priced, "order_date", with_negatives=report)
        date_format = counts.chosen_format()
        if report:
            _warn_negatives(counts)
    if date_format is not None:
        priced = priced.withColumn("order_date", parse_date(F.col("order_date"), date_format))
    return priced if keep_inputs else priced.drop(*PRICING_INPUTS)
