"""Near-duplicate classes of documents by HyperMinHash sketches and exact confirmation.

A document is the set of its distinct word shingles. Each sketch bucket draws its own hash
of every shingle and stores the least draw compressed to 16 bits: its count of leading
zeros and the ten bits that follow. Sketches meet in bands of four registers; within a
band, the Jaccard similarity estimated from all registers, corrected for registers that
agree by chance, drops chance meetings. What stays is grouped, and inside a group every
link is confirmed on the full shingle sets.

Equal sets are one node from the start, so thousands of copies cost one comparison. A group
too large for one task is dealt into blocks: each is first compared with the group's least
document, and only what that leaves open is compared across blocks. Memory stays bounded and
no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.groups import join_groups
from orderlens.llm.words import mix, slices, windows
from orderlens.session import checkpoint

BUCKETS, BAND = 96, 4  # 24 bands: a pair at 0.8 shares none with a chance of 3 in a million
MANTISSA = 10
SLACK = 0.22  # below the threshold; over five standard errors of the estimate
BLOCK_SKETCHES = 4096
BLOCK_SHINGLES = 1 << 20

Linked = Callable[[np.ndarray, pa.Array], tuple[np.ndarray, np.ndarray]]  # nodes and contents to links

_draws = np.random.RandomState(7)
_SCALE = (_draws.randint(0, 1 << 31, BUCKETS, dtype=np.int64) * 2 + 1).astype(np.uint32)[:, None]
_SHIFT = _draws.randint(0, 1 << 32, BUCKETS, dtype=np.int64).astype(np.uint32)[:, None]


def near_duplicates(docs: DataFrame, shingle: int = 4, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for each row of ``docs``.

    Two rows are linked if their shingle sets share ``percent`` hundredths of their union or
    more. ``component_id`` is the least id reachable over links, ``kept`` marks the one row it
    names. A-Z count as a-z. A text shorter than a shingle is one shingle of all its words; a
    text without words, or null, links with nothing. Rows without an id keep a null component
    and are never kept; rows that repeat an id share its result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = checkpoint(texts.mapInArrow(_sketched(shingle), "id long, n_shingles long, low long, high long, registers binary"))
    nodes = (
        sketches.where("n_shingles > 0 AND id IS NOT NULL")
        .groupBy("low", "high", "n_shingles")
        .agg(F.min("id").alias("node"), F.first("registers").alias("registers"))
    )
    nodes = checkpoint(nodes)
    groups = connected_components(_sketch_links(nodes, percent / 100 - SLACK))
    members = checkpoint(groups.join(nodes, "node").select(F.col("component").alias("group"), "node", F.col("n_shingles").alias("weight")))
    whole = texts.where("id IS NOT NULL").select(F.col("id").alias("node"), F.col("text").alias("content"))
    links = _links(members, whole, BLOCK_SHINGLES, _confirmed(shingle, percent))
    classes = nodes.join(connected_components(links), "node", "left").select(
        "low", "high", "n_shingles", F.coalesce("component", "node").alias("class")
    )
    out = sketches.drop("registers").join(classes, ["low", "high", "n_shingles"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("class", "id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"))


def _shingles(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingle codes, sorted."""
    for _, _, words in slices(texts, fold=True):
        codes = windows(words.codes, size)
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            if b - a >= size:
                row = np.sort(codes[a : b - size + 1])
                yield row[np.r_[True, row[1:] != row[:-1]]]
            else:
                yield windows(words.codes[a:b], b - a) ^ np.uint64(b - a) if b > a else codes[:0]


def registers(shingles: np.ndarray) -> np.ndarray:
    """The least draw of each bucket, as leading zeros and mantissa in 16 bits."""
    draws = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BUCKETS, 2**32 - 1, np.uint32)
    for k in range(0, len(draws), 4096):
        np.minimum(least, (draws[k : k + 4096] * _SCALE + _SHIFT).min(axis=1), out=least)
    fraction, exponent = np.frexp(least.astype(np.float64) + 1)
    return ((33 - exponent) << MANTISSA | ((fraction * 2 - 1) * (1 << MANTISSA)).astype(np.int64)).astype(np.uint16)


CHANCE = 2.0**-MANTISSA / 3  # that two unrelated buckets agree: same zeros (1/3), same mantissa


def similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Jaccard similarity estimated from registers, less the agreement expected by chance."""
    return ((one == many).mean(axis=-1) - CHANCE) / (1 - CHANCE)


def _sketched(size: int):
    def sketch(batches):
        for batch in batches:
            n, low, high, kept = [], [], [], []
            for row in _shingles(batch.column(1), size):
                n.append(len(row))
                low.append(int(row.sum(dtype=np.uint64).astype(np.int64)))
                high.append(int(mix(row ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).astype(np.int64)))
                kept.append(registers(row).tobytes() if len(row) else None)
            columns = [batch.column(0), *(pa.array(x, pa.int64()) for x in (n, low, high)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "low", "high", "registers"])

    return sketch


def _links(rows: DataFrame, content: DataFrame, most: int, linked: Linked) -> DataFrame:
    """Links (a, b) that ``linked`` finds within each group of ``rows`` (group, node, weight).

    A group up to ``most`` in weight is compared at once. A larger one is dealt into blocks,
    each with the group's least node in it: whatever a block links to that node is one
    component already. Only the rest is then compared with every block, so a group of near
    copies costs work in proportion to its size, and no link is lost.
    """
    of = rows.groupBy("group").agg(F.ceil(F.sum("weight") / most).alias("blocks"), F.count("*").alias("n"), F.min("node").alias("least"))
    sizes = checkpoint(of.where("n > 1"))
    placed = join_groups(rows, sizes, "group", "n").where("n IS NOT NULL")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    first = placed.withColumn("cell", F.explode(F.when(F.col("node") == F.col("least"), every).otherwise(F.array(own))))
    links = checkpoint(_grouped(first.join(content, "node").select("group", "cell", "node", "content"), linked).distinct())
    if sizes.where("blocks > 1").isEmpty():
        return links

    large = placed.where("blocks > 1")
    settled = links.select(F.col("a").alias("node"), F.col("b").alias("least"), F.lit(True).alias("settled"))
    large = checkpoint(large.join(settled, ["node", "least"], "left").withColumn("settled", F.coalesce("settled", F.col("node") == F.col("least"))))
    left = large.where("NOT settled").groupBy("group").agg(F.ceil(F.sum("weight") / most).alias("parts"), F.count("*").alias("left"))
    part, parts = F.pmod(F.xxhash64("node"), F.col("parts")), F.col("parts")
    others = F.sequence(F.lit(0).cast("long"), parts - 1)
    among = F.transform(others, lambda k: F.least(k, part) * parts + F.greatest(k, part))
    beside = F.transform(every, lambda k: parts * parts + part * F.col("blocks") + k)
    to_rest = F.transform(others, lambda k: parts * parts + k * F.col("blocks") + own)
    cells = F.when(F.col("settled"), to_rest).otherwise(F.concat(among, beside))
    second = join_groups(large, checkpoint(left), "group", "left").where("parts IS NOT NULL").withColumn("cell", F.explode(cells))
    more = _grouped(second.join(content, "node").select("group", "cell", "node", "content"), linked)
    return links.unionByName(more).distinct()


def _sketch_links(nodes: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that join all nodes with a band in common and sketches at least so similar."""
    width = 2 * BAND
    bands = F.transform(F.sequence(F.lit(0), F.lit(BUCKETS // BAND - 1)), lambda k: F.xxhash64(k, F.substring("registers", k * width + 1, F.lit(width))))
    met = nodes.select(F.explode(bands).alias("group"), "node", F.lit(1).alias("weight"))

    def linked(ids: np.ndarray, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sketches = np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(ids), BUCKETS)
        return _spread(ids, lambda one, rest: similarity(sketches[one], sketches[rest]) >= least)

    return _links(met, nodes.select("node", F.col("registers").alias("content")), BLOCK_SKETCHES, linked)


def _spread(ids: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Components within a group, as links from each member to the least one.

    Each row reached is compared only with rows not reached yet.
    """
    ends, heads = [], []
    left = np.arange(len(ids))
    while len(left) > 1:
        reached, queue = [left[0]], [left[0]]
        left = left[1:]
        while queue and len(left):
            hit = near(queue.pop(), left)
            if hit.any():
                queue += left[hit].tolist()
                reached += left[hit].tolist()
                left = left[~hit]
        if len(reached) > 1:
            found = ids[reached]
            ends.append(found)
            heads.append(np.full(len(found), found.min()))
    none = np.empty(0, np.int64)
    return np.concatenate(ends or [none]), np.concatenate(heads or [none])


def _confirmed(size: int, percent: int):
    """Links confirmed on the full sets: percent * union <= 100 * intersection."""

    def linked(ids: np.ndarray, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sets = list(_shingles(column, size))
        sizes = np.array([len(s) for s in sets])
        if len(ids) == 2:
            shared = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
            ok = shared * 100 >= percent * (sizes.sum() - shared) and ids[0] != ids[1]
            return (ids, np.full(2, ids.min())) if ok else (ids[:0], ids[:0])
        universe, flat = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(sizes)
        mark = np.zeros(len(universe), bool)

        def near(one: int, rest: np.ndarray) -> np.ndarray:
            mine = flat[ends[one] - sizes[one] : ends[one]]
            fits = (sizes[rest] * 100 >= percent * sizes[one]) & (sizes[one] * 100 >= percent * sizes[rest])
            some = rest[fits]
            if not len(some):
                return fits
            mark[mine] = True
            starts = np.cumsum(sizes[some]) - sizes[some]
            at = np.arange(sizes[some].sum()) + np.repeat(ends[some] - sizes[some] - starts, sizes[some])
            shared = np.add.reduceat(mark[flat[at]].astype(np.int64), starts)
            mark[mine] = False
            fits[fits] = shared * 100 >= percent * (sizes[one] + sizes[some] - shared)
            return fits

        return _spread(ids, near)

    return linked


def _grouped(rows: DataFrame, linked: Linked) -> DataFrame:
    """Apply ``linked`` to the rows (group, cell, node, content) of each cell of a group."""

    def links(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            key = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            starts = np.flatnonzero(np.r_[True, (key[:, 1:] != key[:, :-1]).any(axis=0)])
            same = held and (held[-1].column(0)[-1], held[-1].column(1)[-1]) == (batch.column(0)[0], batch.column(1)[0])
            if held and not same:
                yield from found([held])
                held = []
            if len(starts) > 1:
                done = [[batch.slice(a, b - a)] for a, b in zip(starts[:-1], starts[1:], strict=True)]
                done[0] = held + done[0]
                yield from found(done)
                held = []
            held.append(batch.slice(starts[-1]))
        if held:
            yield from found([held])

    def found(groups: list[list[pa.RecordBatch]]):
        a, b = [], []
        for parts in groups:
            if sum(p.num_rows for p in parts) > 1:
                table = pa.Table.from_batches(parts).combine_chunks()
                ends, heads = linked(table.column(2).to_numpy(), table.column(3).chunk(0))
                a.append(ends)
                b.append(heads)
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a), pa.int64()), pa.array(np.concatenate(b), pa.int64())], ["a", "b"])

    return rows.repartition("group", "cell").sortWithinPartitions("group", "cell").mapInArrow(links, "a long, b long")
