"""Appending newly landed extracts to the orders table, each file once.

State lives in two Parquet folders under one table folder:

* ``rows/load_batch=<id>/`` — the order lines each batch added;
* ``files/load_batch=<id>/`` — the durable record of every file a batch saw, with its
  content digest, status and reason.

A batch is written with dynamic partition overwrite of its own ``load_batch`` only,
rows first and file record second; the record commits the batch, and rows without one
are not part of the table. Re-running a batch id (after a stop at any point)
rewrites exactly that batch, so nothing is lost or doubled; a file recorded by any
other batch is never loaded again, whether matched by path or by identical bytes.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.landing import (
    BROADCAST_FILES,
    LOADED,
    LOADED_COLUMNS,
    LOADED_SCHEMA,
    REJECTED,
    SKIPPED,
    LandedLoad,
    judged_lines,
    plan_load,
    stage,
)
from orderlens.session import checkpoint
from orderlens.sinks.tables import publish_view, qualified
from orderlens.sources.landed import parse_landed_files

log = logging.getLogger("orderlens")

FILE_RECORD_SCHEMA = "path string, digest string, status string, reason string, modification_time timestamp, load_batch string"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def loaded_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """The durable record of every file seen so far."""
    found = _read_or_none(spark, f"{table_dir}/files")
    return found if found is not None else spark.createDataFrame([], FILE_RECORD_SCHEMA)


def read_orders(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame | None:
    """The appended orders table, or None before the first batch.

    Only batches with a file record count: rows of a batch that stopped before its record
    was written belong to no load, and their files load again under another batch.
    """
    found, record = _read_or_none(spark, f"{table_dir}/rows"), _read_or_none(spark, f"{table_dir}/files")
    if found is None or record is None:
        return None
    return found.join(record.select("load_batch").distinct(), "load_batch", "left_semi").drop("load_batch")


def publish_orders(spark: SparkSession, table_dir: str, table: str) -> None:
    """Name the appended orders ``table`` in the catalog; later batches show without a new call."""
    columns = ", ".join(f"`{c}`" for c in LOADED_COLUMNS)
    done = f"SELECT load_batch FROM parquet.`{table_dir}/files`"
    publish_view(spark, qualified(spark, table), f"SELECT {columns} FROM parquet.`{table_dir}/rows` WHERE load_batch IN ({done})")


def batch_id_for(files: DataFrame) -> tuple[int, str]:
    """The number of files and a batch id fixed by their set of paths, so that a
    retried batch reuses its id. One aggregate; no path list reaches the driver."""
    row = files.agg(
        F.count("*").alias("n"),
        F.sum(F.xxhash64("path").cast("decimal(38,0)")).alias("h"),
        F.sum(F.hash("path").cast("decimal(38,0)")).alias("g"),
    ).first()
    return int(row["n"]), f"{int(row['h'] or 0) & (2**64 - 1):016x}{int(row['g'] or 0) & (2**32 - 1):08x}"


def _write_batch(rows: DataFrame, folder: str) -> None:
    """Write the batch that ``load_batch`` names, in place of what an earlier try left of it."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_batch").parquet(folder)


def append_files(files: DataFrame, table_dir: str, batch_id: str | None = None) -> int:
    """Load the files of ``files`` not yet recorded; returns the number of new files.

    ``files`` has the landed-file shape (path, modification_time, length, content).
    Files already recorded by another batch are ignored; a file byte-identical to a
    loaded one is recorded as ``resent``; rejected files are recorded with their reason.
    """
    spark = files.sparkSession
    record = loaded_files(spark, table_dir)
    if batch_id is not None:
        record = record.where(F.col("load_batch") != batch_id)
    # New paths are found without the content, which then is read for those files only.
    paths = checkpoint(files.select("path").join(record.select("path"), "path", "left_anti"))
    n_files, derived = batch_id_for(paths)
    if n_files == 0:
        return 0
    fresh = files.join(F.broadcast(paths) if n_files <= BROADCAST_FILES else paths, "path", "left_semi")
    batch = batch_id or derived
    load = plan_load(fresh)
    seen_digests = record.where(F.col("status") == LOADED).select(F.col("digest").alias("_seen"))
    decisions = load.decisions.join(seen_digests, F.col("digest") == F.col("_seen"), "left")
    resent = (F.col("status") == LOADED) & F.col("_seen").isNotNull()
    decisions = decisions.withColumns(
        {
            "reason": F.when(resent, F.lit("resent")).otherwise(F.col("reason")),
            "status": F.when(resent, F.lit(SKIPPED)).otherwise(F.col("status")),
        }
    ).drop("_seen")
    decisions = checkpoint(decisions)
    rows = LandedLoad(load.parsed, decisions, load.n_files).orders.withColumn("load_batch", F.lit(batch))
    _write_batch(rows, f"{table_dir}/rows")
    record = decisions.select("path", "digest", "status", "reason", "modification_time")
    _write_batch(record.withColumn("load_batch", F.lit(batch)), f"{table_dir}/files")
    counts = {r["status"]: r["n"] for r in decisions.groupBy("status").agg(F.count("*").alias("n")).collect()}
    log.info(
        "batch %s: %d files loaded, %d rejected, %d skipped",
        batch, counts.get(LOADED, 0), counts.get(REJECTED, 0), counts.get(SKIPPED, 0),
    )
    return n_files


def quarantined_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Files the appends rejected or skipped, with their reason."""
    return loaded_files(spark, table_dir).where(F.col("reason").isNotNull()).select("path", "reason", "modification_time")


SALVAGED = "salvaged"


def salvage_files(files: DataFrame, table_dir: str) -> int:
    """Append the sound lines of files rejected for bad numbers or dates; returns the number of such files.

    Of byte-identical files only the first is salvaged, once over all runs. Every line is kept
    under ``<table_dir>/lines``, the faulty ones as text with their reason. As with other
    batches, the file record comes last and commits the rest, so a stopped run can be repeated.
    """
    spark = files.sparkSession
    record = loaded_files(spark, table_dir)
    faulty = record.where((F.col("status") == REJECTED) & F.col("reason").isin("bad_number", "bad_dates"))
    first = faulty.groupBy("digest").agg(F.min(F.struct("modification_time", "path")).alias("_first")).select("digest", "_first.*")
    chosen = checkpoint(first.join(record.where(F.col("status") == SALVAGED).select("digest"), "digest", "left_anti"))
    n_files, batch = batch_id_for(chosen)
    if n_files == 0:
        return 0
    batch = f"{SALVAGED}-{batch}"
    paths = chosen.select("path")
    content = files.join(F.broadcast(paths) if n_files <= BROADCAST_FILES else paths, "path", "left_semi")
    lines = judged_lines(stage(parse_landed_files(content, raw=True)), n_files).withColumn("load_batch", F.lit(batch))
    _write_batch(lines, f"{table_dir}/lines")
    stored = spark.read.parquet(f"{table_dir}/lines").where(F.col("load_batch") == batch)
    _write_batch(stored.where("reason IS NULL").select(*LOADED_COLUMNS, "load_batch"), f"{table_dir}/rows")
    done = chosen.select("path", "digest", F.lit(SALVAGED).alias("status"), F.lit(None).cast("string").alias("reason"), "modification_time")
    _write_batch(done.withColumn("load_batch", F.lit(batch)), f"{table_dir}/files")
    return n_files


def salvaged_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every line of the salvaged files: path, line_no, raw, reason and the orders-table columns."""
    found = _read_or_none(spark, f"{table_dir}/lines")
    if found is None:
        return spark.createDataFrame([], f"path string, line_no long, raw string, reason string, {LOADED_SCHEMA}")
    return found.join(loaded_files(spark, table_dir).select("load_batch").distinct(), "load_batch", "left_semi").drop("load_batch")
