"""Running Structured Streaming jobs to a durable, re-readable result.

Two sink shapes cover the stream jobs:

* ``run_append`` — a stateless or watermarked stream appended to a Parquet file sink.
  The sink's commit log makes each row land exactly once, also across restarts.
* ``run_updates`` — a stateful aggregation in update mode. Each micro-batch writes the
  groups it changed to its own ``_batch=<id>`` partition with dynamic partition
  overwrite, so a retried batch replaces itself. The current result is the latest
  row of each group (``latest_rows``), a distributed read that never gathers the
  state in one place. Every ``snapshot_every`` batches the current result is also
  written whole to a snapshot folder and recorded in a small index; readers start from
  the latest snapshot and only read the batches after it, so reading stays bounded
  however long the stream runs.

Both checkpoint their progress and state under a stable folder, so a job started
again resumes where it stopped instead of reprocessing or losing input.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "_batch"
_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(writer: DataStreamWriter, spark: SparkSession, once: bool) -> StreamingQuery:
    """Start a stream whose state lives on disk, not in executor memory; a running
    checkpoint keeps the store it was made with."""
    before = spark.conf.get(_STORE, None)
    spark.conf.set(_STORE, _ON_DISK)
    try:
        return (writer.trigger(availableNow=True) if once else writer).start()
    finally:
        if before is None:
            spark.conf.unset(_STORE)
        else:
            spark.conf.set(_STORE, before)


def run_append(stream: DataFrame, output: str, checkpoint: str, once: bool = True) -> None:
    """Append ``stream`` to Parquet at ``output``; with ``once``, process what is
    available (in as many micro-batches as the source makes) and stop."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    query = _start(writer, stream.sparkSession, once)
    if once:
        query.awaitTermination()


SNAPSHOT_EVERY = 100


def _snapshots(output: str) -> str:
    return output.rstrip("/") + "_snapshots"


def _latest_snapshot(spark: SparkSession, output: str) -> tuple[int, str] | None:
    """(batch id, folder) of the newest committed snapshot, if any."""
    try:
        index = spark.read.parquet(f"{_snapshots(output)}/index")
    except AnalysisException:
        return None
    row = index.orderBy(F.desc("batch_id")).select("batch_id", "path").first()
    return (row["batch_id"], row["path"]) if row else None


def run_updates(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    keys: list[str] | None = None,
    once: bool = True,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> None:
    """Run a streaming aggregation in update mode, one output partition per batch, and
    a full snapshot of the result every ``snapshot_every`` batches (needs ``keys``)."""
    schema = StructType(list(stream.schema.fields))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (
            batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(output)
        )
        if keys and snapshot_every and (batch_id + 1) % snapshot_every == 0:
            current = latest_rows(spark, output, keys, schema, upto=batch_id)
            folder = f"{_snapshots(output)}/at-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
            current.write.mode("errorifexists").parquet(folder)
            # Appending the index row commits the snapshot; a retried batch adds an
            # equivalent one.
            spark.createDataFrame([(batch_id, folder)], "batch_id long, path string").write.mode("append").parquet(
                f"{_snapshots(output)}/index"
            )

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    query = _start(writer, stream.sparkSession, once)
    if once:
        query.awaitTermination()


def read_or_empty(spark: SparkSession, output: str, schema) -> DataFrame:
    """The sink's rows, or no rows (with ``schema``) before the first batch."""
    try:
        return spark.read.parquet(output)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def latest_rows(spark: SparkSession, output: str, keys: list[str], schema, upto: int | None = None) -> DataFrame:
    """The current value of each group: its row from the latest batch that changed it,
    starting from the newest snapshot (batches up to ``upto`` when given).

    A snapshot, or the first batch where there is none, has each group once. Its rows are
    taken as they are, but for the groups that later batches changed.
    """
    with_batch = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType())])
    rows = read_or_empty(spark, output, with_batch)
    if upto is not None:
        rows = rows.where(F.col(BATCH_COLUMN) <= upto)
    snapshot = _latest_snapshot(spark, output)
    if snapshot is not None and (upto is None or snapshot[0] <= upto):
        at, folder = snapshot
        base = spark.read.parquet(folder)
    else:
        at = rows.agg(F.min(BATCH_COLUMN)).first()[0]
        if at is None:
            return rows.drop(BATCH_COLUMN)
        base = rows.where(F.col(BATCH_COLUMN) == at).drop(BATCH_COLUMN)
    later = rows.where(F.col(BATCH_COLUMN) > at)
    if later.isEmpty():
        return base
    newest = Window.partitionBy(*keys).orderBy(F.desc(BATCH_COLUMN))
    changed = later.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1).drop("_rn", BATCH_COLUMN)
    renewed = later.select(*[F.col(k).alias(f"_new_{k}") for k in keys]).distinct()
    same = functools.reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys])
    return base.join(renewed, same, "left_anti").unionByName(changed)
