"""Compress vectors to one byte a part, with codebooks learned in whole numbers.

Each vector is cut into equal parts, and each part becomes the index of the nearest entry in the
codebook of its position. A few pivots never move: a part's distances to them are computed once
and stored. In every round the difference between a part's and an entry's distance to a pivot is
a lower bound of the distance between the two. Entries are tried in the order of these bounds,
and once a bound exceeds the best distance found, no later entry needs its exact distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.groups import join_groups
from orderlens.session import checkpoint

PIVOTS = 4
_SLACK = 1e-6  # stored distances are 32-bit floats; their rounding must never prune

Books = np.ndarray  # part, entry, place


def _spread(book: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` entries far from each other."""
    chosen = [book[0]]
    while len(chosen) < count:
        gap = np.min([((book - p) ** 2).sum(1) for p in chosen], axis=0)
        if not gap.any():
            break
        chosen.append(book[gap.argmax()])
    return np.stack([*chosen, *chosen[:1] * (count - len(chosen))])


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(((points[:, None] - pivots[None]) ** 2).sum(2).astype(np.float64))


def nearest(points: np.ndarray, to_pivots: np.ndarray, book: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the nearest entry of ``book``, the first of equals, and the squared distance."""
    entries = _distances(book, pivots)
    bound = np.zeros((len(points), len(book)))
    for own, theirs in zip(to_pivots.T.astype(np.float64), entries.T, strict=True):
        np.maximum(bound, np.abs(own[:, None] - theirs) - _SLACK * (own[:, None] + theirs), out=bound)
    bound *= bound
    order = bound.argsort(axis=1)
    rows = np.arange(len(points))
    best, index = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.int64)
    for k in range(len(book)):
        entry = order[rows, k]
        open_ = bound[rows, entry] <= best[rows]
        rows, entry = rows[open_], entry[open_]
        if not len(rows):
            break
        exact = ((points[rows] - book[entry]) ** 2).sum(1)
        better = (exact < best[rows]) | ((exact == best[rows]) & (entry < index[rows]))
        best[rows[better]], index[rows[better]] = exact[better], entry[better]
    return index, best


def _assign(batch: pa.RecordBatch, books: Books, pivots: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(part, points, codes, squared distances) for each part of a batch of (whole, near, ...)."""
    parts, _, width = books.shape
    points = batch.column(0).flatten().to_numpy().astype(np.int64).reshape(-1, parts, width)
    near = batch.column(1).flatten().to_numpy().reshape(len(points), parts, -1)
    for part in range(parts):
        yield part, points[:, part], *nearest(points[:, part], near[:, part], books[part], pivots[part])


def _learn(rows: DataFrame, books: Books, pivots: np.ndarray) -> Books:
    """The codebooks after one round: each entry the mean of its parts, rounded down."""
    parts, entries, width = books.shape

    def add(batches):
        sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for part, points, codes, _ in _assign(batch, books, pivots):
                np.add.at(sums[part], codes, points)
                counts[part] += np.bincount(codes, minlength=entries)
        used = np.flatnonzero(np.repeat(counts.ravel(), width))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used]), pa.array(np.repeat(counts.ravel(), width)[used])], ["at", "total", "rows"])

    found = rows.select("whole", "near").mapInArrow(add, "at long, total long, rows long")
    means = books.copy().ravel()
    for at, total, count in found.groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("rows")).collect():
        means[at] = int(total) // count
    return means.reshape(books.shape)


def encode_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> DataFrame:
    """(id, code, error, label_error, codebooks_sha256) for ``vectors`` (id, vector, label).

    Each component x becomes floor(``scale`` * x). The codebooks start as the parts of the vectors
    with the smallest ids and are learned for ``rounds`` rounds; unused entries stay. ``code``
    has two hex digits a part, ``error`` is the squared distance, ``label_error`` its sum over
    the rows of a label, null labels together (null beyond 64 bits).

    Vectors that are null, empty or hold a null or non-finite component are left out, as are those
    whose length differs from that of the first one. Components whose distances would not fit
    64 bits, at 64 components those beyond 741,000, count as the largest that do. Repeated ids
    are coded like others. Other columns are ignored.
    """
    spark = vectors.sparkSession
    sound = vectors.select("id", "vector", "label").where(
        (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    result = "id long, code string, error long, label_error long, codebooks_sha256 string"
    start = [F.asc_nulls_last("id"), F.asc("vector")]
    if (first := sound.orderBy(*start).select(F.size("vector")).first()) is None:
        return spark.createDataFrame([], result)
    if (length := first[0]) % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    largest = int((2**63 / length) ** 0.5 / 2) - 1
    def to_whole(x):
        inside = F.greatest(F.lit(-2.0**40), F.least(F.lit(2.0**40), x.cast("double") * scale))
        return F.greatest(F.lit(-largest), F.least(F.lit(largest), F.floor(inside))).cast("int")

    numbers = sound.where(F.size("vector") == length).select("id", "label", F.transform("vector", to_whole).alias("whole"), "vector")
    seeds = np.array([r[0] for r in numbers.orderBy(*start).limit(entries).select("whole").collect()], np.int64)
    books = seeds.reshape(len(seeds), parts, -1).transpose(1, 0, 2)
    pivots = np.stack([_spread(book, PIVOTS) for book in books])

    def measure(batches):
        for batch in batches:
            points = batch.column(2).flatten().to_numpy().astype(np.int64).reshape(-1, parts, length // parts)
            near = np.stack([_distances(points[:, p], pivots[p]) for p in range(parts)], axis=1).astype(np.float32)
            lists = pa.ListArray.from_arrays(np.arange(0, near.size + 1, parts * PIVOTS, dtype=np.int32), near.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "label", "whole", "near"])

    kind = vectors.schema["label"].dataType.simpleString()
    rows = checkpoint(numbers.drop("vector").mapInArrow(measure, f"id long, label {kind}, whole array<int>, near array<float>"))
    for _ in range(rounds):
        books = _learn(rows, books, pivots)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def encode(batches):
        for batch in batches:
            found = list(_assign(batch, books, pivots))
            codes = np.stack([x[2] for x in found], axis=1).astype(np.uint8)
            error = sum(x[3] for x in found)
            yield pa.RecordBatch.from_arrays([batch.column(2), batch.column(3), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error, pa.int64())], ["id", "label", "code", "error"])

    # A label goes by its text behind a mark, so that a null is a key like others.
    key = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))
    coded = checkpoint(rows.select("whole", "near", "id", "label").mapInArrow(encode, f"id long, label {kind}, code string, error long").withColumn("key", key))
    labels = checkpoint(coded.groupBy("key").agg(F.try_sum("error").alias("label_error"), F.count("*").alias("size")))
    return join_groups(coded, labels, "key", "size").select("id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
