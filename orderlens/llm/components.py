"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.groups import join_groups
from orderlens.session import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for the ends of ``links`` (a long, b long); component is the least node reachable.

    Each round links every node to the least of its neighbourhood, so a node with a million
    links costs a million rows in a partial aggregate and never a list in one task. Rounds
    end when the links no longer change: each component is then a star around its least node.
    """
    star = checkpoint(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(star)
    while state[0]:
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both, both).where("a > b").distinct()
        star = checkpoint(_to_least(large, large).distinct())
        before, state = state, _state(star)
        if state == before:
            break
    return star.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        star.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _to_least(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Link each node and its neighbours to the least node around it.

    The centre of a star may hold most links, so such nodes are joined without a shuffle.
    """
    least = neighbours.groupBy("a").agg(F.least("a", F.min("b")).alias("m"), F.count("*").alias("n"))
    least = checkpoint(least)
    joined = join_groups(links, least, "a", "n")
    moved = joined.select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b")


def _state(links: DataFrame) -> tuple:
    """Number of links and a digest of them: two numbers, whatever the size."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]
