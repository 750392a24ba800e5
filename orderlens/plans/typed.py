"""Loading landed extracts with all their columns, each under a type its values allow.

The known columns of the orders table have fixed types (``plans.landing``); extracts also bring
columns that nobody declared. Here every column of the loaded files is kept. Its type is the
first of whole number, number and truth value that reads all its cells in all files, else text.
One aggregate over the cells decides that; only the list of columns reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.markers import is_missing
from orderlens.plans.landing import BROADCAST_FILES, LOADED, LandedLoad, _value, header_rows, record_rows
from orderlens.session import checkpoint

NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
WHOLE = r"^\s*[+-]?[0-9]+\s*$"


def _loaded(parsed: DataFrame, load: LandedLoad) -> DataFrame:
    paths = load.decisions.where(F.col("status") == LOADED).select("path")
    few = load.n_files is not None and load.n_files <= BROADCAST_FILES
    return parsed.join(F.broadcast(paths) if few else paths, "path", "left_semi")


def _fits(value: Column) -> dict[str, Column]:
    """For each type but text, whether it reads the value; in the order in which they are tried."""
    return {
        "bigint": value.rlike(WHOLE) & F.trim(value).try_cast("long").isNotNull(),
        "double": value.rlike(NUMBER),
        "boolean": F.lower(value).isin("true", "false"),
    }


def column_types(load: LandedLoad) -> DataFrame:
    """(column_name, column_type, files, value_count): the columns of the loaded files by normalised name.

    Absent cells and null markers have no say; a column of nothing else is a number.
    """
    files = _loaded(header_rows(load.parsed), load).select(F.explode("columns").alias("column_name")).groupBy("column_name").agg(F.count("*").alias("files"))
    cells = _loaded(record_rows(load.parsed), load).select(F.explode(F.arrays_zip("columns", "cells")).alias("_cell"))
    values = cells.select(F.col("_cell.columns").alias("column_name"), F.col("_cell.cells").alias("_value")).where("column_name IS NOT NULL").where(~is_missing(F.col("_value")))
    fits = _fits(F.col("_value"))
    counts = values.groupBy("column_name").agg(F.count("*").alias("value_count"), *[F.count_if(fit).alias(kind) for kind, fit in fits.items()])
    chosen = F.when(F.col("value_count").isNull(), "double")
    for kind in fits:
        chosen = chosen.when(F.col(kind) == F.col("value_count"), kind)
    joined = files.join(counts, "column_name", "left")
    return joined.select("column_name", chosen.otherwise("string").alias("column_type"), "files", F.coalesce("value_count", F.lit(0)).alias("value_count"))


def typed_rows(load: LandedLoad, types: DataFrame) -> DataFrame:
    """Every line of the loaded files with the columns of ``types``, matched by name; null where a file lacks one."""

    def typed(name: str, kind: str) -> Column:
        value = _value(name)
        return (value if kind == "string" else F.trim(value).try_cast(kind)).alias(name)

    known = types.select("column_name", "column_type").orderBy("column_name").collect()
    return _loaded(record_rows(load.parsed), load).select(*[typed(*row) for row in known])


def load_typed(load: LandedLoad, table: str, root: str | None = None) -> DataFrame:
    """Replace ``table`` with every line and column of the loaded files; returns the schema chosen."""
    from orderlens.sinks import tables

    types = checkpoint(column_types(load))
    if not types.isEmpty():
        tables.replace_table(typed_rows(load, types), table, root)
    return types
