"""Ranking operators: top-k per group and global tiles.

``top_per_group`` is a window rank followed by a filter; Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so each group ships only its top
rows. ``global_ntile`` replaces ``ntile(k) OVER (ORDER BY ...)``, which Spark runs in
one task: it finds the last row of each tile by sampling and exact counts, and compares
every row with these few.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.session import checkpoint


def top_per_group(
    df: DataFrame,
    group: str | list[str],
    order: list[Column],
    n: int,
    rank_name: str = "rank",
    ties: bool = True,
) -> DataFrame:
    """Rows whose rank within ``group`` is at most ``n``.

    With ``ties`` the rank is ``dense_rank``: equal values share a rank and more than
    ``n`` rows may come back. Without, ``row_number`` keeps exactly ``n`` per group
    (``order`` should then end in a unique tie-breaker).
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    rank = F.dense_rank() if ties else F.row_number()
    return df.withColumn(rank_name, rank.over(w).cast("long")).where(F.col(rank_name) <= n)


def _sorted_partitions(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order``, stored with each row's partition and index there."""
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        # monotonically_increasing_id is (partition << 33) + index in partition order.
        .withColumn("_local", F.monotonically_increasing_id() - (F.col("_part").cast("long") * F.lit(1 << 33)))
    )
    return checkpoint(ordered)


def global_running_total(
    df: DataFrame, order: list[Column], measure: str, position: str, before: str, total: str, partitions: int | None = None
) -> DataFrame:
    """Append each row's 1-based ``position`` in the strict total order ``order``, the sum of
    ``measure`` over the rows ``before`` it, and its ``total`` over all rows.

    Sums run within each range partition; one row per partition carries what lies ahead of it.
    """
    ordered = _sorted_partitions(df, order, partitions)
    ahead = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy("_part").agg(F.count("*").alias("_rows"), F.sum(measure).alias("_sum")).select(
        "_part",
        F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_rows_ahead"),
        F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_sum_ahead"),
        F.sum("_sum").over(Window.partitionBy()).alias(total),
    )
    within = F.sum(measure).over(Window.partitionBy("_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1))
    return (
        ordered.withColumn("_within", F.coalesce(within, F.lit(0)))
        .join(F.broadcast(offsets), "_part")
        .withColumns({position: F.col("_rows_ahead") + F.col("_local") + 1, before: F.col("_sum_ahead") + F.col("_within")})
        .drop("_part", "_local", "_within", "_rows_ahead", "_sum_ahead")
    )


SAMPLE = 2_000  # keys looked at to narrow down a boundary, for each boundary and pass


def _literal(row: Row, like: StructType) -> Column:
    return F.struct(*[F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(row, like.fields, strict=True)])


@dataclass
class _Sought:
    """The key at ``rank`` (from 0) among the ``size`` keys above ``low`` and up to ``high``."""

    key: str
    rank: int
    size: int
    low: Row | None = None
    high: Row | None = None
    found: Row | None = None

    def inside(self, kind: StructType) -> Column:
        key = F.col(self.key)
        above = F.lit(True) if self.low is None else key > _literal(self.low, kind)
        return above if self.high is None else above & (key <= _literal(self.high, kind))


def keys_at(df: DataFrame, ranks: dict[str, list[int]]) -> dict[tuple[str, int], Row]:
    """The keys at the given ranks (from 0) of each struct column of ``df``, in ascending order, nulls first.

    Keys must be unique and ``df`` must be stored, since it is read several times. A sample of
    the keys brackets each rank, and an exact count tells how many lie below and within the
    bracket; this goes on inside the bracket until its keys fit into one sample. Nothing is
    sorted or shuffled but these samples.
    """
    kinds = {name: df.schema[name].dataType for name in ranks}
    total = df.count()
    sought = [_Sought(name, rank, total) for name, own in ranks.items() for rank in sorted(set(own))]
    for attempt in count():  # each with another sample
        left = [s for s in sought if s.found is None]
        if not left:
            break
        draw = (F.xxhash64(F.lit(attempt), *ranks).cast("double") / float(1 << 64)) + 0.5
        lists = [F.array_sort(F.collect_list(F.when(s.inside(kinds[s.key]) & (draw <= (1.0 if s.size <= SAMPLE else SAMPLE / s.size)), F.col(s.key)))) for s in left]
        samples = df.agg(*[x.alias(f"_{i}") for i, x in enumerate(lists)]).first()
        counts = []
        for s, sample in zip(left, samples, strict=True):
            if s.size <= SAMPLE:
                s.found = sample[s.rank]
                continue
            share, n = s.rank / s.size, len(sample)
            spread = 4 * math.sqrt(n * share * (1 - share)) + 4  # four standard deviations
            low, high = math.floor(n * share - spread), math.ceil(n * share + spread)
            pivots = (sample[low] if low >= 0 else None, sample[high] if high < n else None)
            counts.append((s, pivots))
        if not counts:
            continue
        below = [
            F.count_if(s.inside(kinds[s.key]) & (F.lit(False) if pivot is None else F.col(s.key) <= _literal(pivot, kinds[s.key])))
            for s, pivots in counts
            for pivot in pivots
        ]
        row = df.agg(*[x.alias(f"_{i}") for i, x in enumerate(below)]).first()
        for i, (s, (low, high)) in enumerate(counts):
            under, upto = row[2 * i], s.size if high is None else row[2 * i + 1]
            if s.rank < under:  # the sample was off: go on below the bracket, or above it
                s.high, s.size = low, under
            elif s.rank >= upto:
                s.low, s.rank, s.size = high, s.rank - upto, s.size - upto
            else:
                s.low, s.high = low if low is not None else s.low, high if high is not None else s.high
                s.rank, s.size = s.rank - under, upto - under
    asked = [(name, rank) for name, own in ranks.items() for rank in sorted(set(own))]
    return {at: s.found for at, s in zip(asked, sought, strict=True)}


def global_ntile(df: DataFrame, orders: dict[str, list[Column]], k: int) -> DataFrame:
    """Append ``ntile(k) OVER (ORDER BY ...)`` for each name and order in ``orders``, without sorting the rows.

    Each order is a list of ascending expressions, nulls first, that is unique for each row.
    ``df`` must be stored, since it is read several times. A row's tile is one more than the
    number of tiles whose last key it exceeds.
    """
    keyed = df.withColumns({f"_key_{name}": F.struct(*[x.alias(f"k{i}") for i, x in enumerate(order)]) for name, order in orders.items()})
    total = df.count()
    sizes = [total // k + (i < total % k) for i in range(k)]
    ends = [end - 1 for end in accumulate(sizes)][:-1]  # rank of the last row of each tile but the last
    wanted = [end for end in ends if end >= 0]
    last = keys_at(keyed, {f"_key_{name}": wanted for name in orders}) if wanted else {}
    tiles = {}
    for name in orders:
        key, kind = F.col(f"_key_{name}"), keyed.schema[f"_key_{name}"].dataType
        tiles[name] = sum((F.when(key > _literal(last[f"_key_{name}", end], kind), 1).otherwise(0) for end in wanted), F.lit(1)).cast("long")
    return keyed.withColumns(tiles).drop(*[f"_key_{name}" for name in orders])
