"""Loading landed order extracts: checks per file, then clean rows into the orders table.

The landed files are parsed once (``sources.landed``). Per-file facts — header
collisions, missing required columns, unparseable numbers, the order-date layout —
are aggregates over the parsed records grouped by path (partially aggregated inside
each task, so one huge file does not pile up in one reducer), and are joined back to
the records by path. The per-file table has one row per file; Spark broadcasts it
when its measured size is under the broadcast threshold and shuffles otherwise.

Checks run in this order and the first that applies is the file's reason:
``empty``, ``unreadable_archive``, ``duplicate_header``, ``missing_columns``,
``bad_number``, ``bad_dates``, and last ``resent`` for a byte-identical copy of an
earlier (by modification time, then path) file that was not itself rejected.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import DATE_FORMATS, fails, parse_date
from orderlens.functions.markers import NULL_MARKERS, is_missing, null_if_marker
from orderlens.functions.money import percent, round_amount
from orderlens.operators.cleaning import pricing_columns
from orderlens.session import checkpoint, checkpoint_root
from orderlens.sources.landed import UNREADABLE_ARCHIVE, cell, file_cells, is_archive, parse_landed_files

log = logging.getLogger("orderlens")

# Normalised names a file must have for the load, in ascending order.
REQUIRED_FILE_COLUMNS: tuple[str, ...] = ("cost_price", "discount_percent", "list_price", "order_date")
DECIMAL_COLUMNS: tuple[str, ...] = ("list_price", "cost_price", "discount_percent")
WHOLE_COLUMNS: tuple[str, ...] = ("order_id", "quantity")
TEXT_COLUMNS: tuple[str, ...] = (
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
)
# Columns of the loaded orders table, in order.
LOADED_COLUMNS: tuple[str, ...] = (
    "order_id",
    "order_date",
    *TEXT_COLUMNS,
    "quantity",
    "discount",
    "sale_price",
    "profit",
)
LOADED_SCHEMA = (
    "order_id long, order_date date, "
    + ", ".join(f"{c} string" for c in TEXT_COLUMNS)
    + ", quantity long, discount decimal(21,6), sale_price decimal(22,6), profit decimal(23,6)"
)
PRICE_TYPES = {"discount": "decimal(21,6)", "sale_price": "decimal(22,6)", "profit": "decimal(23,6)"}
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WHOLE_TEXT = r"^[+-]?[0-9]+$"
# Prices are read to six decimals and multiplied exactly; only the results are rounded.
DECIMAL_TYPES = {"list_price": "decimal(22,6)", "cost_price": "decimal(22,6)", "discount_percent": "decimal(10,6)"}

REJECTED, SKIPPED, LOADED = "rejected", "skipped", "loaded"


def _value(name: str) -> Column:
    return null_if_marker(cell(F.col("columns"), F.col("cells"), name))


def _bad_number() -> Column:
    bad = F.lit(False)
    for name in DECIMAL_COLUMNS:
        v = _value(name)
        bad = bad | (v.isNotNull() & ~v.rlike(DECIMAL_TEXT))
    for name in WHOLE_COLUMNS:
        v = _value(name)
        bad = bad | (v.isNotNull() & (~v.rlike(WHOLE_TEXT) | v.try_cast("long").isNull()))
    return bad


def _inexact_numbers() -> Column:
    """How many of the record's prices its type cannot hold with all their digits."""

    def inexact(name: str) -> Column:
        v = _value(name)
        exact = v.try_cast(DECIMAL_TYPES[name]) == v.try_cast("decimal(38,15)")
        return F.when(v.isNotNull() & ~F.coalesce(exact, F.lit(False)), 1).otherwise(0)

    return sum((inexact(name) for name in DECIMAL_COLUMNS), F.lit(0))


def _padded_cells() -> Column:
    """The record's cells, one per header; absent cells are null."""
    return F.transform(F.col("headers"), lambda _h, i: F.get(F.col("cells"), i))


def header_rows(parsed: DataFrame) -> DataFrame:
    """One row per parsed file: its headers, or its read error."""
    return parsed.where((F.col("line_no") == 0) | F.col("error").isNotNull())


def record_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("line_no") >= 1)


def header_checks(parsed: DataFrame) -> DataFrame:
    """Per file: duplicate (empty or colliding normalised header) and the missing columns."""
    cols = F.col("columns")
    required = F.array(*[F.lit(c) for c in REQUIRED_FILE_COLUMNS])
    return header_rows(parsed).select(
        "path",
        "error",
        "digest",
        F.size("headers").cast("long").alias("column_count"),
        (F.exists(cols, lambda c: c == F.lit("")) | (F.size(F.array_distinct(cols)) < F.size(cols))).alias("duplicate"),
        F.array_except(required, cols).alias("missing"),
        F.array_contains(cols, "order_date").alias("has_order_date"),
    )


def record_checks(parsed: DataFrame) -> DataFrame:
    """Per file: data lines, unparseable numbers, the order-date layout and its range,
    and the missing cells of its rows."""
    d = _value("order_date")
    aggs = [
        F.count("*").alias("row_count"),
        F.count_if(_bad_number()).alias("bad_numbers"),
        F.sum(_inexact_numbers()).alias("inexact_numbers"),
        F.count(d).alias("n_dates"),
        F.sum(F.size(F.filter(_padded_cells(), lambda v: is_missing(v)))).alias("null_cells"),
    ]
    for i, fmt in enumerate(DATE_FORMATS):
        parsed_d = parse_date(d, fmt)
        aggs += [
            F.count_if(fails(d, fmt)).alias(f"_fail{i}"),
            F.min(parsed_d).alias(f"_min{i}"),
            F.max(parsed_d).alias(f"_max{i}"),
        ]
    checks = record_rows(parsed).groupBy("path").agg(*aggs)
    chosen = F.lit(None).cast("string")
    lo = F.lit(None).cast("date")
    hi = F.lit(None).cast("date")
    for i, fmt in reversed(list(enumerate(DATE_FORMATS))):
        ok = F.col(f"_fail{i}") == 0
        chosen = F.when(ok, F.lit(fmt)).otherwise(chosen)
        lo = F.when(ok, F.col(f"_min{i}")).otherwise(lo)
        hi = F.when(ok, F.col(f"_max{i}")).otherwise(hi)
    return checks.select(
        "path", "row_count", "bad_numbers", "inexact_numbers", "n_dates", "null_cells",
        chosen.alias("date_format"), lo.alias("min_date"), hi.alias("max_date"),
    )


def file_decisions(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per landed file: status, reason, chosen date layout and row counts."""
    meta = files.select("path", "modification_time", "length")
    facts = meta.join(header_checks(parsed), "path", "left").join(record_checks(parsed), "path", "left")
    no_rows = F.col("row_count").isNull()
    date_format = F.when(no_rows, F.lit(DATE_FORMATS[0])).otherwise(F.col("date_format"))
    reason = (
        F.when(F.col("length") == 0, F.lit("empty"))
        .when(F.col("error") == UNREADABLE_ARCHIVE, F.lit(UNREADABLE_ARCHIVE))
        .when(F.col("duplicate"), F.lit("duplicate_header"))
        .when(F.size("missing") > 0, F.lit("missing_columns"))
        .when(F.coalesce(F.col("bad_numbers"), F.lit(0)) > 0, F.lit("bad_number"))
        .when(date_format.isNull(), F.lit("bad_dates"))
    )
    decided = facts.withColumn("reason", reason).withColumn("date_format", date_format)
    # Rejected files stand alone, so that many alike, such as empty ones, do not meet in one task.
    accepted = F.col("reason").isNull()
    first_copy = Window.partitionBy(accepted, F.when(accepted, F.col("digest")).otherwise(F.col("path"))).orderBy("modification_time", "path")
    decided = decided.withColumn(
        "reason",
        F.when(F.col("reason").isNull() & (F.row_number().over(first_copy) > 1), F.lit("resent")).otherwise(F.col("reason")),
    )
    status = F.when(F.col("reason") == "resent", F.lit(SKIPPED)).when(F.col("reason").isNotNull(), F.lit(REJECTED)).otherwise(F.lit(LOADED))
    return decided.withColumn("status", status)


def quarantine(decisions: DataFrame) -> DataFrame:
    """Files the load rejects or skips, with the first reason that applies."""
    return decisions.where(F.col("reason").isNotNull()).select("path", "reason", "modification_time")


def load_audit(decisions: DataFrame) -> DataFrame:
    """Per landed file: status, reason, rows it adds to the orders table, null cells."""
    loaded = F.col("status") == LOADED
    return decisions.select(
        "path",
        "status",
        "reason",
        F.when(loaded, F.coalesce(F.col("row_count"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows_loaded"),
        F.when(loaded, F.coalesce(F.col("null_cells"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("null_cells"),
    )


# Per-file decisions are broadcast to the record join up to this many files (about
# 200 bytes each); beyond it the join shuffles and AQE splits a file with many rows.
BROADCAST_FILES = 50_000


def file_order_rows(parsed: DataFrame, decisions: DataFrame, n_files: int | None = None) -> DataFrame:
    """Clean order lines of the loaded files, in the orders-table columns after their ``path``.

    ``n_files`` (the number of landed files, when known) lets the per-file decisions be
    broadcast when they are provably small.
    """
    keep = decisions.where(F.col("status") == LOADED).select("path", F.col("date_format").alias("_fmt"))
    if n_files is not None and n_files <= BROADCAST_FILES:
        keep = F.broadcast(keep)
    records = record_rows(parsed).join(keep, "path")
    d = _value("order_date")
    order_date = F.lit(None).cast("date")
    for fmt in reversed(DATE_FORMATS):
        order_date = F.when(F.col("_fmt") == fmt, parse_date(d, fmt)).otherwise(order_date)
    return records.select("path", *[value.alias(name) for name, value in order_values(order_date).items()])


def order_values(order_date: Column) -> dict[str, Column]:
    """The orders-table columns of a parsed record whose date is ``order_date``."""
    typed = {name: _value(name).try_cast(DECIMAL_TYPES[name]) for name in DECIMAL_COLUMNS}
    pricing = pricing_columns(typed["list_price"], typed["discount_percent"], typed["cost_price"])
    return {
        "order_id": _value("order_id").try_cast("long"),
        "order_date": order_date,
        **{name: _value(name) for name in TEXT_COLUMNS},
        "quantity": _value("quantity").try_cast("long"),
        **{name: pricing[name].try_cast(kind) for name, kind in PRICE_TYPES.items()},
    }


def judged_lines(parsed: DataFrame, n_files: int) -> DataFrame:
    """Each record on its own: path, line_no, raw, the reason it can't be loaded, and the orders-table columns.

    Dates with slashes are read day first in a file where that reads more of them, else month
    first. A record with a reason (``bad_number`` or ``bad_date``) has nulls in the other columns.
    """
    d = _value("order_date")
    year_first, month_first, day_first = (parse_date(d, fmt) for fmt in DATE_FORMATS)
    layouts = record_rows(parsed).groupBy("path").agg((F.count(day_first) > F.count(month_first)).alias("_day_first"))
    records = record_rows(parsed).join(F.broadcast(layouts) if n_files <= BROADCAST_FILES else layouts, "path")
    order_date = F.coalesce(year_first, F.when(F.col("_day_first"), day_first).otherwise(month_first))
    reason = F.when(_bad_number(), "bad_number").when(d.isNotNull() & order_date.isNull(), "bad_date")
    values = order_values(order_date)
    return records.select("path", "line_no", "raw", reason.alias("reason"), *[F.when(reason.isNull(), v).alias(c) for c, v in values.items()])


def load_report(parsed: DataFrame, decisions: DataFrame, n_files: int | None = None) -> DataFrame:
    """Per loaded file: lines, columns and missing cells as it landed; negative values, date
    range, totals and margin once cleaned. A file without lines has zeros and no dates."""
    cleaned = file_order_rows(parsed, decisions, n_files).groupBy("path").agg(
        F.count_if(F.col("sale_price") < 0).alias("_negative_sales"),
        F.count_if(F.col("profit") < 0).alias("_negative_profits"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
        F.sum("sale_price").alias("_sales"),
        F.sum("profit").alias("_profit"),
    )
    loaded = decisions.where(F.col("status") == LOADED).select("path", "row_count", "column_count", "null_cells")
    return (
        loaded.join(cleaned, "path", "left")
        .na.fill(0, ["row_count", "null_cells", "_negative_sales", "_negative_profits", "_sales", "_profit"])
        .select(
            "path",
            "row_count",
            "column_count",
            F.col("null_cells").cast("long").alias("missing_cells"),
            F.col("_negative_sales").alias("negative_sale_count"),
            F.col("_negative_profits").alias("negative_profit_count"),
            percent(F.col("_negative_profits"), F.col("row_count")).alias("negative_profit_pct"),
            F.col("_first").alias("min_date"),
            F.col("_last").alias("max_date"),
            round_amount(F.col("_sales")).alias("total_sales"),
            round_amount(F.col("_profit")).alias("total_profit"),
            percent(F.col("_profit"), F.col("_sales")).alias("profit_margin_pct"),
        )
    )


@dataclass
class LandedLoad:
    """Everything one pass over the landed files produces."""

    parsed: DataFrame
    decisions: DataFrame
    n_files: int | None = None

    @property
    def orders(self) -> DataFrame:
        return file_order_rows(self.parsed, self.decisions, self.n_files).drop("path")

    @property
    def report(self) -> DataFrame:
        return load_report(self.parsed, self.decisions, self.n_files)

    @property
    def quarantine(self) -> DataFrame:
        return quarantine(self.decisions)

    @property
    def audit(self) -> DataFrame:
        return load_audit(self.decisions)


def stage(parsed: DataFrame) -> DataFrame:
    """``parsed`` stored as Parquet in the shared checkpoint folder.

    Later reads take only the columns they need, and headers repeated on every record
    of a file are stored once.
    """
    spark = parsed.sparkSession
    folder = f"{checkpoint_root(spark)}/landed-{uuid.uuid4().hex}"
    parsed.write.parquet(folder)
    return spark.read.parquet(folder)


def plan_load(files: DataFrame, materialize: bool = True) -> LandedLoad:
    """Parse the landed files once and decide each file's fate.

    With ``materialize`` the parsed records and the decisions are stored, so that each
    file's bytes are read and hashed once, however many results are taken from the load.
    """
    parsed = parse_landed_files(files)
    n_files = files.select("path").count()
    if not materialize:
        return LandedLoad(parsed, file_decisions(files, parsed), n_files)
    parsed = stage(parsed)
    return LandedLoad(parsed, checkpoint(file_decisions(files, parsed)), n_files)


def load_metrics(orders: DataFrame) -> tuple[DataFrame, Observation]:
    """``orders`` with the load summary observed while it is written (no extra pass)."""
    metrics = Observation("orders_load")
    observed = orders.observe(
        metrics,
        F.count("*").alias("rows"),
        F.min("order_date").alias("min_date"),
        F.max("order_date").alias("max_date"),
        F.count_if(F.col("sale_price") < 0).alias("negative_sale_count"),
        F.count_if(F.col("profit") < 0).alias("negative_profit_count"),
        F.sum("sale_price").alias("sales"),
        F.sum("profit").alias("profit"),
    )
    return observed, metrics


def _half_up(value: Decimal, places: str) -> float:
    return float(value.quantize(Decimal(places), rounding=ROUND_HALF_UP))


def _percent_half_up(part: Decimal, whole: Decimal) -> float:
    # Totals carry six decimals, so 60 significant digits hold the quotient
    # exactly far past the rounding digit.
    with localcontext() as ctx:
        ctx.prec = 60
        return _half_up(part * 100 / whole, "0.1")


def summarize(metrics: dict) -> dict:
    """Rows, date range, totals (2 decimals, 0 when all are null) and margin (1 decimal,
    from the unrounded totals; None when sales are 0)."""
    sales = metrics["sales"] if metrics["sales"] is not None else Decimal(0)
    profit = metrics["profit"] if metrics["profit"] is not None else Decimal(0)
    margin = None if sales == 0 else _percent_half_up(profit, sales)
    return {
        "rows": metrics["rows"],
        "min_date": metrics["min_date"],
        "max_date": metrics["max_date"],
        "negative_sale_count": metrics["negative_sale_count"],
        "negative_profit_count": metrics["negative_profit_count"],
        "total_sales": _half_up(sales, "0.01"),
        "total_profit": _half_up(profit, "0.01"),
        "profit_margin_pct": margin,
    }


def report_load(load: LandedLoad, summary: dict) -> dict:
    """Log file totals per status and reason, the negative-value warning and the load
    summary. The per-file figures stay a DataFrame (``load.audit``); only totals reach
    the Spark driver."""
    totals = load.audit.groupBy("status", "reason").agg(
        F.count("*").alias("files"), F.sum("rows_loaded").alias("rows"), F.sum("null_cells").alias("null_cells")
    )
    for r in totals.collect():
        log.info(
            "%d files %s%s: %d rows, %d null cells",
            r["files"], r["status"], f" ({r['reason']})" if r["reason"] else "", r["rows"] or 0, r["null_cells"] or 0,
        )
    inexact = load.decisions.where(F.col("status") == LOADED).agg(F.sum("inexact_numbers")).first()[0]
    if inexact:
        log.warning("loaded prices with more digits than are kept (six decimals): %d; rounded", inexact)
    if summary["negative_sale_count"] or summary["negative_profit_count"]:
        log.warning(
            "loaded lines with negative sale price: %d, with negative profit: %d; kept",
            summary["negative_sale_count"], summary["negative_profit_count"],
        )
    log.info("loaded %(rows)d rows, %(min_date)s to %(max_date)s, sales %(total_sales)s, profit %(total_profit)s, margin %(profit_margin_pct)s%%", summary)
    return summary


# Per-file reports that stop short of loading.


def readable(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull())


def csv_cells(files: DataFrame) -> DataFrame:
    """Cells of the plain (non-archive, non-empty) landed files."""
    plain = files.where(~is_archive(F.col("path")) & (F.col("length") > 0))
    return file_cells(parse_landed_files(plain))


def zip_cells(files: DataFrame) -> DataFrame:
    """Cells of the archives' ``orders.csv``; one error row per unreadable archive."""
    parsed = stage(parse_landed_files(files.where(is_archive(F.col("path")))))
    good = file_cells(parsed).withColumn("error", F.lit(None).cast("string"))
    bad = parsed.where(F.col("error").isNotNull()).select(
        "path",
        F.lit(None).cast("long").alias("line_no"),
        F.lit(None).cast("string").alias("header"),
        F.lit(None).cast("string").alias("value"),
        "error",
    )
    return good.unionByName(bad)


def normalized_headers(files: DataFrame) -> DataFrame:
    """Per readable file and header position: raw header, normalised name, collision."""
    heads = header_rows(readable(parse_landed_files(files, only_headers=True))).select(
        "path", F.posexplode(F.arrays_zip("headers", "columns")).alias("_pos", "_h")
    )
    named = heads.select(
        "path",
        (F.col("_pos") + 1).cast("long").alias("position"),
        F.col("_h.headers").alias("raw_header"),
        F.col("_h.columns").alias("normalized"),
    )
    same = F.count("*").over(Window.partitionBy("path", "normalized"))
    return named.withColumn("collides", (F.col("normalized") == "") | (same > 1))


def required_columns_check(files: DataFrame) -> DataFrame:
    """Per readable file: required normalised columns it lacks (sorted) and ok."""
    checks = header_checks(readable(parse_landed_files(files, only_headers=True)))
    return checks.select("path", "missing", (F.size("missing") == 0).alias("ok"))


def date_layouts(files: DataFrame) -> DataFrame:
    """Per readable file with an order_date column: the chosen layout, its value count
    and the date range under it (null when no layout reads every value)."""
    parsed = readable(stage(parse_landed_files(files)))
    heads = header_checks(parsed).where(F.col("has_order_date")).select("path")
    checks = record_checks(parsed)
    joined = heads.join(checks, "path", "left")
    no_rows = F.col("row_count").isNull()
    return joined.select(
        "path",
        F.when(no_rows, F.lit(DATE_FORMATS[0])).otherwise(F.col("date_format")).alias("date_format"),
        F.coalesce(F.col("n_dates"), F.lit(0)).cast("long").alias("n_dates"),
        "min_date",
        "max_date",
    )


def file_profile(files: DataFrame, markers: tuple[str, ...] = NULL_MARKERS) -> DataFrame:
    """Per readable file and raw header with a missing cell: missing cells, data lines
    and headers. A cell is missing when absent from its line or a null marker."""
    return profile_parsed(stage(parse_landed_files(files)), markers)


def profile_parsed(parsed: DataFrame, markers: tuple[str, ...] = NULL_MARKERS) -> DataFrame:
    """``file_profile`` over already parsed files."""
    parsed = readable(parsed)
    sizes = header_rows(parsed).select("path", F.size("headers").cast("long").alias("column_count"))
    lines = record_rows(parsed).groupBy("path").agg(F.count("*").alias("row_count"))
    cells = file_cells(parsed)
    missing = cells.groupBy("path", "header").agg(F.count_if(is_missing(F.col("value"), markers)).alias("missing_cells"))
    return (
        missing.where(F.col("missing_cells") > 0)
        .join(lines, "path")
        .join(sizes, "path")
        .select("path", "header", "missing_cells", "row_count", "column_count")
    )


def run_etl(files: DataFrame, table: str, root: str | None = None) -> DataFrame:
    """The whole load: parse, check and clean the landed ``files``, then replace
    ``table`` (with ``<table>_quarantine``, ``<table>_file_audit`` and the pre-cleaning
    ``<table>_file_profile`` beside it), log the report, and return the table as stored."""
    from orderlens.sinks import tables

    load = plan_load(files)
    tables.replace_table(load.quarantine, f"{table}_quarantine", root)
    tables.replace_table(load.audit, f"{table}_file_audit", root)
    tables.replace_table(profile_parsed(load.parsed), f"{table}_file_profile", root)
    observed, metrics = load_metrics(load.orders)
    stored = tables.replace_table(observed, table, root)
    report_load(load, summarize(metrics.get))
    return stored
