"""CSV header normalisation to snake_case column names."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

_OUTSIDE = re.compile(r"[^a-z0-9_]")


def normalize_name(raw: str) -> str:
    """Lower-case, trim white space at both ends, each single space to ``_``, then drop
    every character outside ``a-z``, ``0-9`` and ``_`` (non-ASCII letters included).

    ``'Sub-Category'`` gives ``'subcategory'``, ``'List  Price'`` gives ``'list__price'``,
    ``' Order Date '`` gives ``'order_date'`` and ``'Discount %'`` gives ``'discount_'``.
    """
    return _OUTSIDE.sub("", raw.lower().strip().replace(" ", "_"))


def colliding(names: list[str]) -> list[bool]:
    """Per name, whether its normalised form is empty or shared with another name."""
    normalized = [normalize_name(n) for n in names]
    return [not n or normalized.count(n) > 1 for n in normalized]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to its normalised name.

    Raises ``ValueError`` when a name normalises to nothing or two names to the same.
    Renaming is metadata only; no job runs.
    """
    names = [normalize_name(c) for c in df.columns]
    bad = [raw for raw, hit in zip(df.columns, colliding(df.columns)) if hit]
    if bad:
        raise ValueError(f"headers that are empty or collide once normalised: {bad}")
    return df.toDF(*names)
