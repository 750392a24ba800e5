"""Unify spelling variants of a value, such as 'west' and ' West'."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spelling_key(text: Column) -> Column:
    """What all spellings of a value share: A-Z in lower case, white space trimmed and single."""
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(F.regexp_replace(folded, "[ \t\r\n]+", " "))


def replaced_spellings(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each value to replace: (column, old_value, new_value, rows).

    The spelling on most rows stays, on a tie the smallest. All columns are counted in one
    pass, and only their distinct values are compared.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("old_value")) for c in columns]))
    counts = df.select(cells.alias("_cell")).select("_cell.*").where(F.col("old_value").isNotNull())
    counts = counts.groupBy("column", "old_value").agg(F.count("*").alias("rows"))
    same = Window.partitionBy("column", spelling_key(F.col("old_value"))).orderBy(F.desc("rows"), F.asc("old_value"))
    return (
        counts.withColumn("new_value", F.first("old_value").over(same))
        .where(F.col("old_value") != F.col("new_value"))
        .select("column", "old_value", "new_value", "rows")
    )


def conform(df: DataFrame, replaced: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with the replacements made; nulls, other columns and the row count stay.

    ``replaced`` should be a stored table: Spark then knows its size and broadcasts it only
    when it is small.
    """
    order = df.columns
    for name in columns:
        new = replaced.where(F.col("column") == name).select(F.col("old_value").alias(name), F.col("new_value").alias("_new"))
        df = df.join(new, name, "left").withColumn(name, F.coalesce("_new", name)).drop("_new")
    return df.select(*order)
