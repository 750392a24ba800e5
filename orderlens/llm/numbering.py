"""Running totals over a whole table in two passes, without one task that sees every row."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import checkpoint


Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def with_offsets(
    rows: DataFrame, weight: str, group: str | None = None, name: str = "offset", then: tuple[Step, str] | None = None
) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over the rows before each row, in the table or in its group.

    The rows are stored once, so both passes see the same partitions in the same order. The
    first pass totals each partition; prefix sums over these totals (one row for each
    partition and group) give every partition its start, and the second pass counts on from
    there. ``weight`` holds no nulls; ``group`` holds small whole numbers. ``then``, a step
    over the numbered batches and its schema, runs in the same worker process.
    """
    stored = checkpoint(rows)
    of = F.lit(0) if group is None else F.col(group)
    placed = stored.withColumn("_part", F.spark_partition_id()).withColumn("_group", of.cast("int"))
    totals = placed.groupBy("_group", "_part").agg(F.sum(weight).alias("_sum"))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_group", "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).cast("long").alias("_start"))
    joined = placed.join(F.broadcast(starts), ["_group", "_part"]).select(*stored.columns, "_group", "_start")
    schema = type(stored.schema)(list(stored.schema.fields)).add(name, "long")
    at = stored.columns.index(weight)

    def count_on(batches):
        done: dict[int, int] = {}
        for batch in batches:
            *own, groups, firsts = batch.columns
            groups, firsts, steps = groups.to_numpy(), firsts.to_numpy(), own[at].to_numpy().astype(np.int64)
            order = np.argsort(groups, kind="stable")
            sums = np.cumsum(steps[order]) - steps[order]
            offsets = np.empty(len(groups), np.int64)
            edges = np.flatnonzero(np.r_[True, groups[order][1:] != groups[order][:-1]]) if len(groups) else []
            for a, b in zip(edges, [*edges[1:], len(groups)], strict=True):
                g = int(groups[order[a]])
                offsets[order[a:b]] = sums[a:b] - sums[a] + firsts[order[a]] + done.get(g, 0)
                done[g] = done.get(g, 0) + int(steps[order[a:b]].sum())
            yield pa.RecordBatch.from_arrays([*own, pa.array(offsets)], [*batch.schema.names[:-2], name])

    if then is None:
        return joined.mapInArrow(count_on, schema)
    step, fields = then
    return joined.mapInArrow(lambda batches: step(count_on(batches)), fields)
