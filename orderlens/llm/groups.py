"""Joining rows with figures of their group where one group may hold much of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1_000  # a group with more than one row in so many is joined without a shuffle


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of ``groups``, null where the key has no group.

    ``groups`` is stored and has one row for each key; ``size`` counts its rows. Fewer than
    ``SHARE`` groups can exceed that share of all rows: these are broadcast, the others shuffled.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * SHARE > total
    few = F.broadcast(groups.where(large))
    others = rows.join(few.select(key), key, "left_anti").join(groups.where(~large), key, "left")
    return rows.join(few, key).unionByName(others)
