"""Whole-cell null markers.

A sales extract spells a missing value in many ways. A text cell that equals one of
these markers exactly (case, white space and Unicode all count) is a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The markers configured for the order extracts, followed by the markers every
# pandas CSV reader treats as missing by default; 22 values in all.
NULL_MARKERS: tuple[str, ...] = (
    "",
    "Not Available",
    "unknown",
    "N/A",
    "NA",
    "null",
    "none",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
)


def is_missing(col: Column, markers: tuple[str, ...] = NULL_MARKERS) -> Column:
    """True when the text cell is null or equals a marker exactly."""
    return col.isNull() | col.isin(*markers)


def null_if_marker(col: Column, markers: tuple[str, ...] = NULL_MARKERS) -> Column:
    """The cell, or null when it is a marker."""
    return F.when(~col.isin(*markers), col)


def nullify_markers(df: DataFrame, markers: tuple[str, ...] = NULL_MARKERS) -> DataFrame:
    """Null every marker cell of every string column, keeping order, names and types.

    One narrow projection: it stays inside the scan's whole-stage-codegen span.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            c = null_if_marker(c, markers).alias(field.name)
        cols.append(c)
    return df.select(*cols)
