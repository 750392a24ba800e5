"""How the filters of a corpus interact, for every order in which they could run.

Each document fails some of the filters. The counts of these failure masks form a decision
diagram for each part of the corpus: one level a filter, equal branches stored once, and every
node weighted with the documents below it. Swapping two neighbouring levels gives the diagram of
the next order. On the path where all filters pass, each node splits into what that step removes
and what it keeps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
WEIGHTS = ("docs", "good", "toxic")
_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
)

Weight = tuple[int, ...]


def text_failures(text: Column) -> Column:
    """The filters that a text fails by itself, as a sum of 1, 2, 4 and 8.

    A: under 100 words. B: fewer than 80 distinct words in 100. C: over 10 capital letters A-Z in
    100 characters. D: holds one of ``#$%&*|``.
    """
    trimmed = F.btrim(text, F.lit(_SPACE))
    words = F.split(trimmed, r"\s+")
    count = F.when(trimmed == "", 0).otherwise(F.size(words))
    fails = [
        count < 100,
        100 * F.size(F.array_distinct(words)) < 80 * count,
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.char_length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(x, 1 << i).otherwise(0) for i, x in enumerate(fails)), F.lit(0)).cast("int")


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, docs, good, toxic): documents of each part by the filters they fail.

    ``docs`` has (doc_id, text, lang), ``labels`` (doc_id, quality, toxic). Filter E (16) fails
    a text that a document with a smaller id has too, in any part. Copies share all else but
    their part and labels, so a digest's copies are merged before they meet, and only the
    first of them passes E. Rows that repeat an id, or have none, count as copies too.
    """
    text = F.coalesce("text", F.lit(""))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    seen = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), text_failures(text).alias("mask"))
    seen = seen.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
    alike = seen.groupBy("digest", "mask", "part", "good", "toxic").agg(F.count("*").alias("docs"), F.min("doc_id").alias("least"))
    first = F.when(F.row_number().over(Window.partitionBy("digest").orderBy("least", "part", "good", "toxic")) == 1, 1).otherwise(0)
    passing = F.struct("mask", F.col("first").cast("long").alias("docs"))
    failing = F.struct((F.col("mask") + 16).alias("mask"), (F.col("docs") - F.col("first")).alias("docs"))
    split = alike.withColumn("first", first).select("part", "good", "toxic", F.explode(F.array(passing, failing)).alias("at"))
    count = F.col("at.docs")
    return split.where(count > 0).groupBy("part", F.col("at.mask").alias("mask")).agg(
        F.sum(count).alias("docs"), F.sum(count * F.col("good")).alias("good"), F.sum(count * F.col("toxic")).alias("toxic")
    )


class Diagram:
    """Weights of failure masks as a reduced decision diagram whose levels can change places."""

    def __init__(self, weights: dict[int, Weight], filters: str):
        self.order = list(filters)
        size = len(next(iter(weights.values())))
        row = [weights.get(mask, (0,) * size) for mask in range(1 << len(filters))]
        self.leaves = sorted(set(row))
        at = [self.leaves.index(w) for w in row]
        self.levels: list[list[tuple[int, int]]] = []  # from the first filter down: (where it passes, where it fails)
        for level in reversed(range(len(filters))):  # the last filter is the highest bit
            nodes: dict[tuple[int, int], int] = {}
            half = 1 << level
            at = [nodes.setdefault((at[k], at[k + half]), len(nodes)) for k in range(half)]
            self.levels.insert(0, list(nodes))
        self.below = [self.leaves]
        for level in reversed(self.levels):
            self.below.insert(0, self._weigh(level, self.below[0]))

    @staticmethod
    def _weigh(level: list[tuple[int, int]], below: list[Weight]) -> list[Weight]:
        return [tuple(a + b for a, b in zip(below[p], below[f], strict=True)) for p, f in level]

    def swap(self, k: int) -> None:
        """Exchange level ``k`` with the next; nodes above keep their places, nodes below are shared."""
        upper, lower = self.levels[k : k + 2]
        nodes: dict[tuple[int, int], int] = {}
        turned = []
        for p, f in upper:
            (pp, pf), (fp, ff) = lower[p], lower[f]
            turned.append(tuple(nodes.setdefault(x, len(nodes)) for x in ((pp, fp), (pf, ff))))
        self.levels[k : k + 2] = turned, list(nodes)
        self.below[k + 1] = self._weigh(self.levels[k + 1], self.below[k + 2])
        self.order[k], self.order[k + 1] = self.order[k + 1], self.order[k]

    def steps(self) -> Iterator[tuple[str, Weight, Weight]]:
        """(filter, kept, removed) along the path where every filter passes."""
        node = 0
        for name, level, below in zip(self.order, self.levels, self.below[1:], strict=True):
            passes, fails = level[node]
            yield name, below[passes], below[fails]
            node = passes


def adjacent_swaps(n: int) -> Iterator[int]:
    """Places k whose swap with k + 1, one after the other, takes n things through all their orders."""
    down = True
    for inner in chain(adjacent_swaps(n - 1), (None,)) if n > 1 else ():
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        if inner is not None:
            yield inner + down  # the moving thing now stands first or last, beside the others
        down = not down


def order_steps(weights: dict[int, Weight], filters: str = FILTERS) -> list[tuple]:
    """(order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley) for every order."""
    diagram, found = Diagram(weights, filters), []
    fails, alone, total = {}, {}, dict.fromkeys(filters, 0)
    for swap in chain(adjacent_swaps(len(filters)), (None,)):
        path = list(diagram.steps())
        order = "".join(diagram.order)
        fails[order[0]] = path[0][2][0]  # the first filter meets every document that fails it
        alone[order[-1]] = path[-1][2][0]  # the last one only those that fail nothing else
        for step, (name, kept, removed) in enumerate(path, 1):
            total[name] += removed[0]
            found.append((order, step, kept[0], removed, name))
        if swap is not None:
            diagram.swap(swap)
    return [(o, s, k, r[0], fails[f] - r[0], alone[f], r[1], r[2], total[f]) for o, s, k, r, f in found]


def audit_orders(masks: DataFrame) -> DataFrame:
    """For each part, order and step of the filters: what it keeps, removes, and what that costs.

    ``masks`` is as ``failure_masks`` returns it. ``redundant`` documents fail the step's filter
    but were removed before; ``unique_fails`` fail it alone; ``good_lost`` and ``toxic_lost`` are
    those removed here with that label; ``shapley`` is the filter's removals summed over all
    orders. Zeros are included; an empty table gives no rows.
    """

    def audit(table: pa.Table) -> pa.Table:
        weights = {m: w for m, *w in zip(*(table[c].to_pylist() for c in ("mask", *WEIGHTS)), strict=True)}
        rows = order_steps({m: tuple(w) for m, w in weights.items()})
        columns = [pa.array([table["part"][0].as_py()] * len(rows)), *map(pa.array, zip(*rows, strict=True))]
        columns[2] = columns[2].cast(pa.int32())
        return pa.Table.from_arrays(columns, [f.split()[0] for f in AUDIT_SCHEMA.split(", ")])

    return masks.groupBy("part").applyInArrow(audit, AUDIT_SCHEMA)
