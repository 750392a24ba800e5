"""Reading order extracts straight from CSV files with Spark's CSV reader.

For extracts already sitting in shared storage as ``.csv`` files. Every cell is read
as text, headers are normalised, whole-cell null markers become nulls, and the known
columns get their types; a column not known gets the narrowest of whole number, number,
truth value and text that reads all its cells. Files whose headers differ from the first
file's, in names or order, fail the read: ``plans.landing.run_etl`` loads such a mix. A price or quantity cell
that is neither a marker nor a number its type holds exactly fails the read instead of silently becoming
null. With ``multi_line=False`` (no quoted line breaks in the files) Spark splits
large files across tasks; with quoted line breaks each file is read by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.headers import normalize_columns
from orderlens.functions.markers import NULL_MARKERS, nullify_markers

# Types of the known order columns that are not text.
ORDER_TYPES: dict[str, str] = {
    "order_id": "long",
    "quantity": "long",
    "cost_price": "decimal(12,2)",
    "list_price": "decimal(12,2)",
    "discount_percent": "decimal(5,2)",
}
# Order columns that are text even where every cell is a number, such as postal codes.
TEXT = frozenset(
    "order_date ship_mode segment country city state postal_code region category sub_category product_id customer_id".split()
)
INFERRED = ("long", "double", "boolean")


class BadNumberError(ValueError):
    """A typed column holds text that is neither a null marker nor a number."""


def read_csv(
    spark: SparkSession,
    path: str,
    multi_line: bool = True,
    markers: tuple[str, ...] = NULL_MARKERS,
    check_numbers: bool = True,
) -> DataFrame:
    """Order lines from CSV files at ``path`` (a file, folder or glob)."""
    raw = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", str(multi_line).lower())
        .option("inferSchema", "false")
        .option("enforceSchema", "false")
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    cleaned = nullify_markers(normalize_columns(raw), markers)
    typed = {c: F.col(c).try_cast(t) for c, t in ORDER_TYPES.items() if c in cleaned.columns}
    exact = {c: typed[c] == F.col(c).try_cast("decimal(38,18)") for c in typed}
    other = [c for c in cleaned.columns if c not in typed and c not in TEXT]
    bad = {("", c): F.col(c).isNotNull() & ~F.coalesce(exact[c], F.lit(False)) for c in typed if check_numbers}
    bad |= {(t, c): F.col(c).isNotNull() & F.col(c).try_cast(t).isNull() for c in other for t in INFERRED}
    if bad:  # one pass for all checks
        counts = cleaned.agg(*[F.count_if(x).alias(f"n{i}") for i, x in enumerate(bad.values())], *[F.count(c) for c in other]).first()
        failed = dict(zip(bad, counts))
        if wrong := {c: n for (t, c), n in failed.items() if not t and n}:
            raise BadNumberError(f"cells that are not numbers: {wrong}")
        for c, filled in zip(other, counts[len(bad) :]):
            fits = [t for t in INFERRED if filled and not failed[t, c]]
            if fits:
                typed[c] = F.col(c).try_cast(fits[0])
    return cleaned.withColumns(typed)
