"""Profiling and data-quality reports, returned as DataFrames.

Each report is a single aggregate over the input (one pass, map-side combined), so it
costs one scan of the columns it reads, whatever the size of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlens.functions.dates import day_start_micros, year_month
from orderlens.functions.markers import NULL_MARKERS, is_missing
from orderlens.functions.money import percent, round_amount

MICROS_PER_DAY = 86_400_000_000

# Columns that identify a copy of an order line: everything the source system
# delivers, but not where or when the line landed.
LINE_IDENTITY: tuple[str, ...] = (
    "order_id",
    "order_date",
    "ship_mode",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "category",
    "sub_category",
    "product_id",
    "customer_id",
    "quantity",
    "cost_price",
    "list_price",
    "discount_percent",
)


def table_shape(df: DataFrame) -> DataFrame:
    """One row: row_count (every row, copies included) and column_count."""
    return df.agg(F.count("*").alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("long").alias("column_count")
    )


def null_profile(df: DataFrame, markers: tuple[str, ...] = NULL_MARKERS) -> DataFrame:
    """Missing cells per column, markers included; only columns with at least one.

    A text cell is missing when it is null or equals a marker; other cells when null.
    All columns are counted in one aggregate and then unpivoted to rows.
    """
    counts = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        missing = is_missing(c, markers) if isinstance(field.dataType, StringType) else c.isNull()
        counts.append(F.count_if(missing).alias(field.name))
    wide = df.agg(*counts)
    pairs = [F.struct(F.lit(name).alias("column_name"), F.col(f"`{name}`").alias("null_count")) for name in df.columns]
    return (
        wide.select(F.explode(F.array(*pairs)).alias("p"))
        .select("p.column_name", F.col("p.null_count").cast("long").alias("null_count"))
        .where(F.col("null_count") > 0)
    )


def negative_audit(clean: DataFrame) -> DataFrame:
    """Lines with a negative sale price and with a negative profit (nulls in neither),
    and the loss-making share of all lines. Rows are counted, never removed."""
    return clean.agg(
        F.count_if(F.col("sale_price") < 0).alias("negative_sale_count"),
        F.count_if(F.col("profit") < 0).alias("negative_profit_count"),
        F.count("*").alias("_rows"),
    ).select(
        "negative_sale_count",
        "negative_profit_count",
        percent(F.col("negative_profit_count"), F.col("_rows")).alias("negative_profit_pct"),
    )


def dataset_summary(clean: DataFrame) -> DataFrame:
    """Rows, column names, date range, total sales and profit (0 when all are null,
    2 decimals) and the margin of the unrounded totals (1 decimal)."""
    sales = F.coalesce(F.sum("sale_price"), F.lit(0))
    profit = F.coalesce(F.sum("profit"), F.lit(0))
    return clean.agg(
        F.count("*").alias("row_count"),
        F.min("order_date").alias("min_date"),
        F.max("order_date").alias("max_date"),
        sales.alias("_sales"),
        profit.alias("_profit"),
    ).select(
        "row_count",
        F.lit(",".join(clean.columns)).alias("column_names"),
        "min_date",
        "max_date",
        round_amount(F.col("_sales")).alias("total_sales"),
        round_amount(F.col("_profit")).alias("total_profit"),
        percent(F.col("_profit"), F.col("_sales")).alias("profit_margin_pct"),
    )


def line_digest(columns: tuple[str, ...] | list[str]) -> Column:
    """SHA-256 over ``columns``: equal for copies only, whose text is equal to the letter and nulls in the same places."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def duplicate_line_audit(raw: DataFrame, identity: tuple[str, ...] = LINE_IDENTITY) -> DataFrame:
    """Sets of copies: lines equal in every identity column (nulls equal), found more
    than once, with how many rows, how many files and when they first and last landed.

    Lines meet by a digest of these columns, once, before anything is counted.
    """
    lines = raw.select(line_digest(identity).alias("_line"), "order_id", "src_file", "ingested_at").repartition("_line")
    return (
        lines.groupBy("_line")
        .agg(
            F.max("order_id").alias("order_id"),
            F.count("*").alias("copies"),
            F.countDistinct("src_file").alias("files"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("copies") > 1)
        .select("order_id", "copies", F.col("files").cast("long").alias("files"), "first_ingested_at", "last_ingested_at")
    )


def late_arrival_report(clean: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Per order month: lines, lines that landed more than ``max_delay_days`` after
    00:00 UTC of their order day, their share, and the worst delay in whole days.

    Rows without an order date are left out. Delays are computed on epoch
    microseconds, so the session time zone does not matter.
    """
    delay = F.unix_micros(F.col("ingested_at")) - day_start_micros(F.col("order_date"))
    return (
        clean.where(F.col("order_date").isNotNull())
        .groupBy(year_month(F.col("order_date")).alias("year_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(delay > F.lit(max_delay_days * MICROS_PER_DAY)).alias("late_count"),
            F.max(delay).alias("_worst"),
        )
        .orderBy("year_month")
        .select(
            "year_month",
            "order_count",
            "late_count",
            percent(F.col("late_count"), F.col("order_count")).alias("late_pct"),
            F.floor(F.col("_worst") / F.lit(MICROS_PER_DAY)).cast("long").alias("max_delay_days"),
        )
    )
