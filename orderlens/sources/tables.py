"""Reading the order tables.

All readers are lazy Parquet scans, so Catalyst prunes columns and pushes filters into
the scan of whatever query is built on top of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_LINES = "order_lines"
LANDED_FILES = "landed_files"
DAY_LABELS = "day_labels"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under a folder holding one Parquet dataset per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines as a daily extract delivers them: typed but not cleaned."""
    return read_table(spark, root, ORDER_LINES)


def read_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed extracts in the shape of a binary-file listing: path, time, length, bytes."""
    return read_table(spark, root, LANDED_FILES)


def read_day_labels(spark: SparkSession, root: str) -> DataFrame:
    """Weekday names per language (Sunday = 0)."""
    return read_table(spark, root, DAY_LABELS)


def read_landing_folder(spark: SparkSession, folder: str, glob: str = "*.csv*") -> DataFrame:
    """Extracts straight from a landing folder, in the same shape as ``landed_files``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "modificationTime", "length", "content")
        .withColumnRenamed("modificationTime", "modification_time")
    )
