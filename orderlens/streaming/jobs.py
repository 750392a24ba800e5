"""Streaming jobs over arriving order lines and landed extracts.

Each job reads its source folder as a file stream (new Parquet files in the folder
are new input), processes what has arrived in as many micro-batches as the source
makes, checkpoints progress and state under a folder fixed by the job and its
source, and returns the current result as a batch DataFrame. Started again, a job
resumes from its checkpoint: input already processed is not read twice and the
result stays the same.

A stream cannot look at a whole column before it starts, as ``transform_orders`` does on a
table to find the layout of the order dates. Running totals are therefore kept by the date's
text, or for every layout, and the layout is chosen when the result is read: it is then that
of all lines so far. Only the job that closes days needs dates as lines arrive; it takes the
layout of the lines present at its first start.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.functions.dates import DATE_FORMATS, fails, parse_date
from orderlens.functions.markers import null_if_marker, nullify_markers
from orderlens.functions.money import as_double, percent, round_mean
from orderlens.operators.aggregates import in_years, year_sum
from orderlens.operators.cleaning import PRICING_INPUTS, LayoutCounts, count_layout_failures, derive_pricing, transform_orders
from orderlens.operators.quality import LINE_IDENTITY
from orderlens.plans import incremental
from orderlens.plans.landing import LOADED_COLUMNS, LOADED_SCHEMA
from orderlens.session import job_location
from orderlens.sources.tables import LANDED_FILES, ORDER_LINES
from orderlens.streaming.runner import latest_rows, read_or_empty, run_append, run_updates


MAX_FILES_PER_BATCH = 1_000


def _is_folder(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(place) and fs.getFileStatus(place).isDirectory()


def _files(spark: SparkSession, folder: str, glob: str) -> tuple[str, str]:
    """Folder and pattern of the files; those of a table where ``glob`` names one stored as a folder."""
    if not any(c in glob for c in "*?[{") and _is_folder(spark, f"{folder}/{glob}"):
        return f"{folder}/{glob}", "*.parquet"
    return folder, glob


def table_stream(spark: SparkSession, folder: str, glob: str, max_files_per_trigger: int | None = MAX_FILES_PER_BATCH) -> DataFrame:
    """Parquet files matching ``glob`` in ``folder`` as a stream, oldest first.

    If ``glob`` names a table stored as a folder of part files, those files are the stream.
    """
    folder, glob = _files(spark, folder, glob)
    schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def order_line_stream(spark: SparkSession, folder: str, glob: str = f"{ORDER_LINES}.parquet") -> DataFrame:
    return table_stream(spark, folder, glob)


def clean_stream(lines: DataFrame, date_format: str) -> DataFrame:
    """Stream rows cleaned as ``transform_orders`` does, with a fixed date layout.

    A date that the layout cannot read stops the stream, as it stops a batch load, instead
    of passing as a missing date.
    """
    text = null_if_marker(F.col("order_date"))
    message = F.concat(F.lit(f"order date does not read as {date_format}: "), text)
    checked = F.when(fails(text, date_format), F.raise_error(message).cast("string")).otherwise(text)
    return transform_orders(lines.withColumn("order_date", checked), date_format=date_format, report=False)


def priced_stream(lines: DataFrame) -> DataFrame:
    """Stream rows cleaned as ``transform_orders`` does, but for the order date, which stays text."""
    return derive_pricing(nullify_markers(lines)).drop(*PRICING_INPUTS)


def _unread_dates() -> list[Column]:
    """For each layout, how many dates of a group it cannot read."""
    return [F.count_if(fails(F.col("order_date"), fmt)).alias(f"_unread_{i}") for i, fmt in enumerate(DATE_FORMATS)]


def _layout(current: DataFrame) -> str:
    """The layout of all dates so far, from the counts of ``_unread_dates``; an error if none reads them all."""
    counts = current.agg(*[F.coalesce(F.sum(f"_unread_{i}"), F.lit(0)) for i in range(len(DATE_FORMATS))]).first()
    return LayoutCounts(dict(zip(DATE_FORMATS, counts, strict=True))).chosen_format()


def _with_dates(current: DataFrame) -> DataFrame:
    """Totals by the text of their date, with that text read as a date in the layout of all of them."""
    return current.withColumn("order_date", parse_date(F.col("order_date"), count_layout_failures(current).chosen_format()))


def _layout_at_start(spark: SparkSession, folder: str, glob: str, place: str) -> str:
    """The layout of the lines present when this is first called; it is stored at ``place`` and then stays."""
    try:
        return spark.read.parquet(place).first()[0]
    except AnalysisException:
        folder, glob = _files(spark, folder, glob)
        present = spark.read.option("pathGlobFilter", glob).parquet(folder).select("order_date")
        layout = count_layout_failures(nullify_markers(present)).chosen_format()
        spark.createDataFrame([(layout,)], "layout string").coalesce(1).write.parquet(place)
        return layout


def _places(spark: SparkSession, job: str, folder: str, glob: str, result: DataFrame, state_dir: str | None) -> tuple[str, str]:
    """Output and checkpoint folders: ``state_dir`` if given, else a folder under the
    session's checkpoint folder fixed by the job, its source and its result schema, so
    that a changed job never resumes from state of another shape."""
    base = state_dir or job_location(spark, job, folder, glob, result.schema.simpleString())
    return f"{base}/output", f"{base}/checkpoint"


def _updated(
    spark: SparkSession, job: str, folder: str, glob: str, agg: DataFrame, keys: list[str], state_dir: str | None
) -> DataFrame:
    output, checkpoint = _places(spark, job, folder, glob, agg, state_dir)
    run_updates(agg, output, checkpoint, keys)
    return latest_rows(spark, output, keys, _schema_of(agg))


def _schema_of(stream: DataFrame) -> StructType:
    return StructType(list(stream.schema.fields))


def line_dedup(spark: SparkSession, folder: str, glob: str = f"{ORDER_LINES}.parquet", state_dir: str | None = None) -> DataFrame:
    """Arriving order lines without copies: one row per set of lines equal in all
    delivered columns, taken from the copy that landed first (ties: smallest file).

    Lines are dealt out before they are compared: few are copies, so sorting them where they
    are read would only write them to disk once more.
    """
    lines = order_line_stream(spark, folder, glob).repartition(*LINE_IDENTITY)
    firsts = lines.groupBy(*LINE_IDENTITY).agg(F.min(F.struct("ingested_at", "src_file")).alias("_first"))
    current = _updated(spark, "streaming_line_dedup", folder, glob, firsts, list(LINE_IDENTITY), state_dir)
    return current.select(*LINE_IDENTITY, "_first.src_file", "_first.ingested_at")


def _totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("*").alias("_rows"),
        F.sum("sale_price").alias("_sales"),
        F.count("sale_price").alias("_priced"),
        F.sum("profit").alias("_profit"),
        *_unread_dates(),
    )


def ship_mode_totals(spark: SparkSession, folder: str, glob: str = f"{ORDER_LINES}.parquet", state_dir: str | None = None) -> DataFrame:
    """Shipping-mode performance, kept current as lines arrive."""
    totals = _totals(priced_stream(order_line_stream(spark, folder, glob)), "ship_mode")
    current = _updated(spark, "streaming_ship_mode_totals", folder, glob, totals, ["ship_mode"], state_dir)
    _layout(current)
    return current.orderBy(F.desc_nulls_last("_profit"), F.asc_nulls_first("ship_mode")).select(
        "ship_mode",
        F.col("_rows").alias("order_count"),
        round_mean(F.col("_sales"), F.col("_priced")).alias("avg_sale"),
        as_double(F.col("_profit")).alias("total_profit"),
        percent(F.col("_profit"), F.col("_sales")).alias("profit_margin_pct"),
    )


def daily_region_sales(spark: SparkSession, folder: str, glob: str = f"{ORDER_LINES}.parquet", state_dir: str | None = None) -> DataFrame:
    """Daily lines, sales and profit per region; late lines update their day."""
    priced = priced_stream(order_line_stream(spark, folder, glob))
    daily = priced.groupBy("order_date", "region").agg(
        F.count("*").alias("order_count"),
        F.sum("sale_price").alias("_sales"),
        F.sum("profit").alias("_profit"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    current = _updated(spark, "streaming_daily_region_sales", folder, glob, daily, ["order_date", "region"], state_dir)
    days = _with_dates(current).groupBy("order_date", "region").agg(
        F.sum("order_count").alias("order_count"),
        F.sum("_sales").alias("_sales"),
        F.sum("_profit").alias("_profit"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )
    return days.select(
        "order_date",
        "region",
        "order_count",
        as_double(F.col("_sales")).alias("total_sales"),
        as_double(F.col("_profit")).alias("total_profit"),
        "last_ingested_at",
    )


def daily_sales_watermark(
    spark: SparkSession,
    folder: str,
    glob: str = f"{ORDER_LINES}.parquet",
    lateness: str = "7 days",
    state_dir: str | None = None,
) -> DataFrame:
    """Daily sales per region with a lateness limit on the order day.

    A day is emitted once, when the watermark (latest order day seen minus
    ``lateness``) has passed its end; lines for a day already closed are dropped.
    Lines without an order date have no event time and are left out.
    """
    job = f"streaming_daily_sales_watermark-{lateness.replace(' ', '_')}"
    layout = _layout_at_start(spark, folder, glob, f"{state_dir or job_location(spark, job, folder, glob)}/layout")
    clean = clean_stream(order_line_stream(spark, folder, glob), layout).where(F.col("order_date").isNotNull())
    # The order day as the instant 00:00 UTC, whatever the session time zone.
    event = clean.withColumn("_event", F.timestamp_seconds(F.unix_date("order_date").cast("long") * 86400))
    days = (
        event.withWatermark("_event", lateness)
        .groupBy(F.window("_event", "1 day").alias("_day"), "region")
        .agg(F.count("*").alias("order_count"), F.sum("sale_price").alias("_sales"), F.sum("profit").alias("_profit"))
        .select(
            F.date_from_unix_date(F.floor(F.unix_seconds(F.col("_day.start")) / 86400).cast("int")).alias("order_date"),
            "region",
            "order_count",
            as_double(F.col("_sales")).alias("total_sales"),
            as_double(F.col("_profit")).alias("total_profit"),
        )
    )
    output, checkpoint = _places(spark, job, folder, glob, days, state_dir)
    run_append(days, output, checkpoint)
    return read_or_empty(spark, output, days.schema)


def negative_alerts(spark: SparkSession, folder: str, glob: str = f"{ORDER_LINES}.parquet", state_dir: str | None = None) -> DataFrame:
    """An alert per arriving line with a negative sale price (first) or profit."""
    alerts = priced_stream(order_line_stream(spark, folder, glob)).where((F.col("sale_price") < 0) | (F.col("profit") < 0)).select(
        "order_id",
        "product_id",
        "ingested_at",
        "sale_price",
        "profit",
        F.when(F.col("sale_price") < 0, F.lit("negative_sale")).otherwise(F.lit("negative_profit")).alias("alert"),
    )
    output, checkpoint = _places(spark, "streaming_negative_alerts", folder, glob, alerts, state_dir)
    run_append(alerts, output, checkpoint)
    return read_or_empty(spark, output, alerts.schema)


def new_customers(spark: SparkSession, folder: str, glob: str = f"{ORDER_LINES}.parquet", state_dir: str | None = None) -> DataFrame:
    """Each customer's first order day, first arrival, lines and spend so far."""
    priced = priced_stream(order_line_stream(spark, folder, glob)).where(F.col("customer_id").isNotNull())
    firsts = priced.groupBy("customer_id").agg(
        *[F.min(parse_date(F.col("order_date"), fmt)).alias(f"_first_{i}") for i, fmt in enumerate(DATE_FORMATS)],
        *_unread_dates(),
        F.min("ingested_at").alias("first_seen_at"),
        F.count("*").alias("order_count"),
        F.sum("sale_price").alias("_spent"),
    )
    current = _updated(spark, "streaming_new_customers", folder, glob, firsts, ["customer_id"], state_dir)
    first = F.col(f"_first_{DATE_FORMATS.index(_layout(current))}").alias("first_order_date")
    return current.select(
        "customer_id", first, "first_seen_at", "order_count", as_double(F.col("_spent")).alias("total_spent")
    )


def top_products(
    spark: SparkSession, folder: str, glob: str = f"{ORDER_LINES}.parquet", n: int = 10, state_dir: str | None = None
) -> DataFrame:
    """The ``n`` highest-revenue products, kept current as lines arrive."""
    totals = _totals(priced_stream(order_line_stream(spark, folder, glob)), "product_id")
    current = _updated(spark, "streaming_top_products", folder, glob, totals, ["product_id"], state_dir)
    _layout(current)
    return (
        current.orderBy(F.desc_nulls_last("_sales"), F.asc_nulls_first("product_id"))
        .limit(n)
        .select(
            "product_id",
            as_double(F.col("_sales")).alias("total_revenue"),
            F.col("_rows").alias("total_orders"),
            round_mean(F.col("_sales"), F.col("_priced")).alias("avg_order_value"),
            as_double(F.col("_profit")).alias("total_profit"),
            percent(F.col("_profit"), F.col("_sales")).alias("profit_margin_pct"),
        )
    )


def monthly_growth(
    spark: SparkSession,
    folder: str,
    glob: str = f"{ORDER_LINES}.parquet",
    base_year: int = 2022,
    target_year: int = 2023,
    state_dir: str | None = None,
) -> DataFrame:
    """Month-by-month base-year against target-year sales, kept current."""
    base, target = f"sales_{base_year}", f"sales_{target_year}"
    days = priced_stream(order_line_stream(spark, folder, glob)).groupBy("order_date").agg(F.sum("sale_price").alias("_sales"))
    current = _updated(spark, "streaming_monthly_growth", folder, glob, days, ["order_date"], state_dir)
    sums = in_years(_with_dates(current), "order_date", (base_year, target_year)).groupBy(
        F.month("order_date").cast("long").alias("order_month")
    ).agg(
        year_sum("_sales", "order_date", base_year).alias(base),
        year_sum("_sales", "order_date", target_year).alias(target),
    )
    growth = F.col(target) - F.col(base)
    return sums.orderBy("order_month").select(
        "order_month",
        as_double(F.col(base)).alias(base),
        as_double(F.col(target)).alias(target),
        as_double(growth).alias("growth_absolute"),
        percent(growth, F.col(base)).alias("growth_pct"),
    )


def file_ingest(
    spark: SparkSession,
    folder: str,
    glob: str = f"{LANDED_FILES}.parquet",
    state_dir: str | None = None,
    table: str = "streamed_sales_orders",
) -> DataFrame:
    """Load landed extracts as they arrive, each file exactly once, into the orders table.

    Every micro-batch appends its new files through ``incremental.append_files`` with
    the batch id as its load batch, so a batch replayed after a restart rewrites only
    itself. Rejected files are recorded with their reason.
    """
    files = table_stream(spark, folder, glob)
    base = state_dir or job_location(spark, "streaming_file_ingest", folder, glob, LOADED_SCHEMA)
    table_dir = f"{base}/table"

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        incremental.append_files(batch, table_dir, batch_id=f"stream-{batch_id:010d}")

    query = (
        files.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    stored = incremental.read_orders(spark, table_dir)
    if stored is None:
        return spark.createDataFrame([], LOADED_SCHEMA)
    incremental.publish_orders(spark, table_dir, table)
    return stored.select(*LOADED_COLUMNS)
