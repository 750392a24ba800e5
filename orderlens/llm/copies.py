"""Exact copies between stored documents and a new batch.

Stored documents form a snapshot that never changes: their digests, dealt into buckets, and a
binary-fuse filter for each bucket. The filters screen the digests of a new batch; the few that
pass meet the exact buckets, and what matches there is compared byte by byte. Copies within the
batch are found apart, by grouping its own digests. Only texts with a shared digest are ever
compared, so those of all other documents stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm import fuse
from orderlens.llm.groups import join_groups
from orderlens.session import checkpoint

BUCKETS, BUCKET_KEYS = 64, 250_000  # at least so many buckets, and on average at most so many keys in one
BROADCAST_DIGESTS = 1_000_000  # about 50 MB; beyond it, all texts are grouped instead of those with a shared digest


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _texts(docs: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), text.alias("text"), digest(text).alias("digest"))


def write_snapshot(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = sha256) -> None:
    """Store the digests of ``docs`` and their filters in the new ``folder``."""
    spark = docs.sparkSession
    _texts(docs, id_col, text_col, digest).select("id", "digest").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    buckets = max(BUCKETS, -(-rows.count() // BUCKET_KEYS))
    classes = rows.groupBy("digest").agg(F.count("*").alias("copies")).withColumn("key", F.xxhash64("digest"))
    classes.withColumn("bucket", F.pmod("key", F.lit(buckets)).cast("int")).write.parquet(f"{folder}/buckets")

    def build(table: pa.Table) -> pa.Table:
        return pa.table({"bucket": table["bucket"][:1], "buckets": pa.array([buckets], pa.int32()), "filter": pa.array([fuse.build(table["key"].to_numpy())], pa.binary())})

    keys = spark.read.parquet(f"{folder}/buckets").select("bucket", "key")
    keys.groupBy("bucket").applyInArrow(build, "bucket int, buckets int, filter binary").write.parquet(f"{folder}/filters")


def _screen(batches):
    """The digests that their bucket's filter lets through; the filter comes first in its bucket."""
    of, stored = None, b""
    for batch in batches:
        buckets, keys, filters = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)
        passed = np.zeros(len(buckets), bool)
        edges = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1], True]) if len(buckets) else []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if filters[a].is_valid:
                of, stored, a = buckets[a], filters[a].as_py(), a + 1
            if a < b and of == buckets[a]:
                passed[a:b] = fuse.contains(stored, keys[a:b])
        yield pa.RecordBatch.from_arrays([batch.column(3).filter(pa.array(passed))], ["digest"])


def screen(digests: DataFrame, folder: str) -> DataFrame:
    """Those of the distinct ``digests`` that the snapshot in ``folder`` may hold; none that it holds is missed."""
    filters = digests.sparkSession.read.parquet(f"{folder}/filters")
    buckets = filters.agg(F.max("buckets")).first()[0] or 1
    key = F.xxhash64("digest")
    asked = digests.select(F.pmod(key, F.lit(buckets)).cast("int").alias("bucket"), key.alias("key"), F.lit(None).cast("binary").alias("filter"), "digest")
    stored = filters.select("bucket", F.lit(0).cast("long").alias("key"), "filter", F.lit(None).cast("binary").alias("digest"))
    return asked.unionByName(stored).repartition("bucket").sortWithinPartitions("bucket", F.isnull("filter")).mapInArrow(_screen, "digest binary")


def find_copies(
    batch: DataFrame, stored: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """(id, keep_id, group_size, kept, digest) for each row of ``batch`` and of ``stored``.

    ``folder`` holds the snapshot of ``stored``. Texts are equal when their bytes are; a null
    text counts as empty. Of equal texts, the row with the largest id stays. Rows that repeat
    an id count each and stay together; a row without an id stays only if all its copies lack one.
    """
    spark = batch.sparkSession
    new = checkpoint(_texts(batch, id_col, text_col, digest).select("id", "digest"))
    own = checkpoint(new.groupBy("digest").agg(F.count("*").alias("copies")))
    held = spark.read.parquet(f"{folder}/buckets").select("digest", "copies")
    known = held.join(screen(own.select("digest"), folder), "digest").select("digest")
    repeated = own.where("copies > 1").unionByName(held.where("copies > 1")).select("digest")
    shared = checkpoint(known.unionByName(repeated).distinct())

    texts = _texts(stored, id_col, text_col, digest).unionByName(_texts(batch, id_col, text_col, digest))
    if shared.count() <= BROADCAST_DIGESTS:
        texts = texts.join(F.broadcast(shared), "digest", "left_semi")
    # The whole text is part of the key. Each task first merges its own copies.
    figures = [F.max("id").alias("keep_id"), F.count("*").alias("group_size")]
    equal = texts.groupBy("digest", "text").agg(*figures)
    groups = checkpoint(equal.groupBy("digest").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.count("*").alias("texts")))

    rows = spark.read.parquet(f"{folder}/rows").unionByName(new)
    found = join_groups(rows, groups, "digest", "group_size")
    mixed = groups.where("texts > 1").select("digest")
    if mixed.count():  # different texts with one digest: tell them apart by the text itself
        again = texts.join(mixed, "digest", "left_semi")
        apart = again.join(again.groupBy("digest", "text").agg(*figures), ["digest", "text"]).withColumn("texts", F.lit(1).cast("long"))
        found = found.where("texts IS NULL OR texts = 1").unionByName(apart.select(*found.columns))
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        "digest",
    )
