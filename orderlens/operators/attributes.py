"""Settle attributes that should follow a key, such as the region of a state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def replaced_attributes(df: DataFrame, keys: dict[str, str]) -> DataFrame:
    """Each value to replace: (attribute, key, old_value, new_value, rows).

    ``keys`` names the key column of each attribute. A key settles on the value that most of
    its rows have, on a tie the smallest; missing values are replaced too. Keys without any
    value are left out. All attributes are counted in one pass.
    """
    cells = [F.struct(F.lit(a).alias("attribute"), F.col(k).alias("key"), F.col(a).alias("old_value")) for a, k in keys.items()]
    counts = df.select(F.explode(F.array(*cells)).alias("_cell")).select("_cell.*").where(F.col("key").isNotNull())
    counts = counts.groupBy("attribute", "key", "old_value").agg(F.count("*").alias("rows"))
    best = Window.partitionBy("attribute", "key").orderBy(F.col("old_value").isNull(), F.desc("rows"), F.asc("old_value"))
    settled = counts.withColumn("new_value", F.first("old_value").over(best))
    changed = F.col("new_value").isNotNull() & ~F.col("old_value").eqNullSafe(F.col("new_value"))
    return settled.where(changed).select("attribute", "key", "old_value", "new_value", "rows")


def settle_attributes(df: DataFrame, replaced: DataFrame, keys: dict[str, str]) -> DataFrame:
    """``df`` with the replacements made; other columns and the row count stay.

    ``replaced`` should be a stored table: Spark then knows its size, broadcasts it only when
    it is small, and can split a key that holds many rows.
    """
    order = df.columns
    for name, key in keys.items():
        new = replaced.where(F.col("attribute") == name).select(F.col("key").alias("_key"), F.col("old_value").alias("_old"), F.col("new_value").alias("_new"))
        same = (F.col(key) == F.col("_key")) & F.col(name).eqNullSafe(F.col("_old"))
        df = df.join(new, same, "left").withColumn(name, F.coalesce("_new", name)).drop("_key", "_old", "_new")
    return df.select(*order)
