"""Writing loaded orders to tables.

``replace_table`` gives readers an atomic swap without a table format: each run
writes a complete new version folder, and only after the write has committed does
the catalog entry switch to it (``CREATE OR REPLACE VIEW`` over the new folder), with
the new columns and partitions and nothing of the old. A reader of the table sees the old rows or the new rows, never a mix,
and a run stopped half-way leaves an orphan folder that no table points to. Earlier
versions are left in place for the retention policy of the storage to remove.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import warehouse_root

log = logging.getLogger("orderlens")


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def qualified(spark: SparkSession, name: str) -> str:
    """``name`` in the session's current catalog and database, so that a temporary view
    of the same name is never mistaken for the table."""
    if "." in name:
        return name
    return f"{spark.catalog.currentCatalog()}.{spark.catalog.currentDatabase()}.{name}"


def table_folder(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder holding the versions of table ``name``."""
    base = (root or warehouse_root(spark)).rstrip("/")
    return f"{base}/{name.rsplit('.', 1)[-1]}"


def _plain_path(path: str) -> str:
    """A local path without its ``file:`` scheme; other schemes are kept as they are."""
    return re.sub(r"^file:/+", "/", path).rstrip("/")


def _source_roots(df: DataFrame) -> list[str]:
    """Root folders the plan of ``df`` reads; a few paths, however many files they hold."""
    roots, leaves = [], df._jdf.queryExecution().analyzed().collectLeaves()
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            paths = leaf.relation().location().rootPaths()
            roots += [paths.apply(k).toString() for k in range(paths.size())]
    return roots


def _refuse_source(df: DataFrame, folder: str) -> None:
    target = _plain_path(folder)
    for path in map(_plain_path, _source_roots(df)):
        if path == target or path.startswith(target + "/"):
            raise ValueError(f"refusing to replace table stored at {folder}: the job reads it as its source")


def _new_version(folder: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{folder}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Point ``name`` at ``query`` in one catalog step; columns and partitions are the query's own.

    A stored table of that name gives way if its files lie outside the catalog's care
    (an external table); one that the catalog would delete with its files is refused.
    """
    if spark.catalog.tableExists(name) and (kind := spark.catalog.getTable(name).tableType) != "VIEW":
        if kind != "EXTERNAL":
            raise ValueError(f"{name} is a {kind} table; drop it before loading under its name")
        spark.sql(f"DROP TABLE {_quote(name)}")
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {query}")


def replace_table(
    df: DataFrame,
    name: str,
    root: str | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Replace table ``name`` with the rows of ``df`` and return the table as stored.

    The rows are written to a new version folder under ``root`` (the session's
    warehouse by default); the catalog then points ``name`` at it. No index column is
    added. A job that reads the table it replaces is refused.
    """
    spark = df.sparkSession
    folder = table_folder(spark, name, root)
    _refuse_source(df, folder)
    location = _new_version(folder)
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        # Rows of a month meet in few tasks, large months in several, so files stay few.
        writer = df.hint("rebalance", *partition_by).write.mode("errorifexists").format("parquet").partitionBy(*partition_by)
    writer.save(location)
    full = qualified(spark, name)
    publish_view(spark, full, f"SELECT * FROM parquet.`{location}`")
    log.info("table %s now holds version %s", full, location.rsplit("/", 1)[-1])
    return spark.table(full)


def with_order_period(df: DataFrame, date: str = "order_date") -> DataFrame:
    """Append order_year and order_month (both null for a null date) for partitioning."""
    return df.withColumns({"order_year": F.year(date), "order_month": F.month(date)})


def replace_partitioned_table(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Replace ``name`` with ``df`` partitioned by order year and month.

    A read filtered on ``order_year`` prunes to those partitions; null dates sit in
    Spark's default null partition.
    """
    return replace_table(with_order_period(df), name, root, ["order_year", "order_month"])


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
    ping: str = "SELECT 1",
) -> None:
    """Drop and recreate ``table`` in a relational database with the rows of ``df``.

    Rows are inserted in batches of ``batch_size``, one connection per partition. The
    connection is checked first with ``ping`` (a statement the database accepts, e.g.
    ``VALUES 1`` or ``SELECT 1 FROM DUAL`` where a bare ``SELECT 1`` is not valid), so
    an unreachable database fails the job before anything is dropped. A failed insert
    fails the job. The URL, which may hold a password, is never logged.
    """
    spark = df.sparkSession
    options = dict(properties or {})
    probe = spark.read.format("jdbc").option("url", url).option("query", ping)
    for key, value in options.items():
        probe = probe.option(key, value)
    probe.load().collect()
    writer = (
        df.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("truncate", "false")
    )
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()
    log.info("replaced database table %s", table)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table back."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
