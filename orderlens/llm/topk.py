"""Exact top-k inner products on a bit-sliced index.

Vectors are quantised to whole numbers. The index keeps, for a block of rows, one bitmap for
each attribute and binary digit. A query adds the bitmaps its own digits select with bitwise
full adders, which yields the bitmaps of all rows' scores at once. The k best rows are then
chosen from the most significant score bitmap downward, and rows that tie at the border are
settled by the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 16  # rows under one set of bitmaps
SHARES = 8  # of the queries; each meets its own copy of a block, so that even one block keeps several tasks busy
LARGEST = 1 << 45  # of a quantised component


class BitSlices:
    """Bitmaps of a block of quantised vectors (rows, attributes)."""

    def __init__(self, values: np.ndarray):
        self.rows = len(values)
        self.low = values.min(axis=0)
        raised = (values - self.low).astype(np.int64)
        self.top = raised.max(axis=0)
        self.width = [int(x).bit_length() for x in self.top]
        pad = -self.rows % 64
        self.slices = [[self._bitmap((column >> b) & 1, pad) for b in range(n)] for column, n in zip(raised.T, self.width, strict=True)]
        self.all = self._bitmap(np.ones(self.rows, np.int64), pad)

    @staticmethod
    def _bitmap(bits: np.ndarray, pad: int) -> np.ndarray:
        return np.packbits(np.r_[bits, np.zeros(pad, np.int64)].astype(bool), bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bitmaps of score minus an offset, least significant first, and the offset.

        A negative digit adds the complement of a bitmap instead, and the offset pays for it.
        """
        columns: list[list[np.ndarray]] = []
        offset = int((query * self.low).sum())
        for q, width, slices in zip(query.tolist(), self.width, self.slices, strict=True):
            if q < 0:
                offset += q * ((1 << width) - 1)
                slices = [~x for x in slices]
            for digit in range(abs(q).bit_length()):
                if abs(q) >> digit & 1:
                    for b, bitmap in enumerate(slices):
                        while len(columns) <= digit + b:
                            columns.append([])
                        columns[digit + b].append(bitmap)
        out, place = [], 0
        while place < len(columns):
            column = columns[place]
            if place + 1 == len(columns) and len(column) > 1:
                columns.append([])
            while len(column) > 2:  # a full adder turns three bitmaps into a sum and a carry
                x, y, z = column.pop(), column.pop(), column.pop()
                either = x ^ y
                column.insert(0, either ^ z)
                columns[place + 1].append(x & y | either & z)
            if len(column) == 2:
                x, y = column
                columns[place + 1].append(x & y)
                column = [x ^ y]
            out.append(column[0] if column else np.zeros_like(self.all))
            place += 1
        return out, offset

    def best(self, scores: list[np.ndarray], k: int, barred: int | None = None) -> np.ndarray:
        """Rows that score above the k-th best, and all that tie with it; ``barred`` takes no part."""
        sure, tied = np.zeros_like(self.all), self.all.copy()
        if barred is not None:
            tied[barred >> 6] &= ~(np.uint64(1) << np.uint64(barred & 63))
        count = 0
        for bitmap in reversed(scores):
            high = tied & bitmap
            more = int(np.bitwise_count(high).sum())
            if count + more >= k:
                tied = high
            else:
                sure |= high
                count += more
                tied &= ~bitmap
        return np.flatnonzero(np.unpackbits((sure | tied).view(np.uint8), bitorder="little"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """(query_id, rank, id, score): each query's k highest inner products over all other rows.

    Both tables have (id, vector). Components become floor(``scale`` * x), at most ``LARGEST``
    either way; a score beyond 64 bits counts as the largest of its sign. Ties go to the smaller
    id; fewer than k rows give fewer results. A vector that is null, empty, or holds a null or
    non-finite component takes no part; vectors of another length than the query's do not meet
    it. The index is dealt into blocks, and each query passes through one copy of every block.
    """
    index, asked = _quantised(vectors, scale), _quantised(queries, scale)
    blocks = max(1, -(-index.count() // BLOCK_ROWS))
    share = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = index.withColumn("share", every(SHARES)).withColumn("block", share(blocks)).withColumn("asked", F.lit(False))
    sent = asked.withColumn("share", share(SHARES)).withColumn("block", every(blocks)).withColumn("asked", F.lit(True))
    columns = [(F.col("block") * SHARES + F.col("share")).alias("part"), "size", "asked", "id", "values"]

    def search(batches):
        of, rows, held = None, None, []  # the part at hand: its key, its index, its rows while they come in
        for batch in batches:
            key = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)], axis=1)
            edges = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1), True]) if len(key) else []
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                ids = batch.column(3)[a:b].to_numpy()
                values = np.frombuffer(b"".join(batch.column(4)[a:b].to_pylist()), np.int64).reshape(b - a, -1)
                if of != tuple(key[a, :2]):
                    of, rows, held = tuple(key[a, :2]), None, []
                if not key[a, 2]:
                    held.append((ids, values))
                elif held:
                    rows = rows or _Block(*map(np.concatenate, zip(*held, strict=True)))
                    found = [rows.answer(i, q, k) for i, q in zip(ids, values, strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["query_id", "id", "score"])

    both = own.select(*columns).unionByName(sent.select(*columns))
    dealt = both.repartition(4 * SHARES * blocks, "part").sortWithinPartitions("part", "size", "asked", "id")
    near = dealt.mapInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


class _Block:
    """Rows of the index, ascending by id, under their bitmaps."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values, self.slices = ids, values, BitSlices(values)
        self.largest = int(np.abs(values).max())

    def answer(self, asked: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sums, _ = self.slices.scores(query)
        place = int(np.searchsorted(self.ids, asked))
        mine = place if place < len(self.ids) and self.ids[place] == asked else None
        rows = self.slices.best(sums, k, mine)
        if self.largest * int(np.abs(query).max()) * len(query) < 2**63:
            scores = self.values[rows] @ query
        else:
            exact = self.values[rows].astype(object) @ query.astype(object)
            scores = np.array([max(1 - 2**63, min(2**63 - 1, x)) for x in exact], np.int64)
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return np.full(len(order), asked), self.ids[rows[order]], scores[order]


def _quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """(id, size, values) with 64-bit whole numbers packed in ``values``."""
    inside = lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x.cast("double") * scale))
    whole = F.transform("vector", lambda x: F.floor(inside(x)))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("id").isNotNull() & (F.size("vector") > 0)).where(sound)

    def pack(batches):
        for batch in batches:
            lists = batch.column(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(lists.offsets.to_numpy()), pa.int32()), pa.array([np.asarray(x.values, np.int64).tobytes() for x in lists], pa.binary())],
                ["id", "size", "values"],
            )

    return kept.select(F.col("id").cast("long"), whole.alias("vector")).mapInArrow(pack, "id long, size int, values binary")
