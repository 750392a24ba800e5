"""Find benchmark items that leaked into documents, also with small edits.

Where a text shares a word shingle with an item, the window of the item's size that lines
the two up gets a SimHash fingerprint. A window without a shared shingle has similarity
zero, so none is missed. Fingerprints are looked up in eight blocks: two that differ in at
most ``RADIUS`` bits differ in at most ``RADIUS // 8`` bits in one block, so the blocks find
every item within the radius. What they find is verified by exact weighted similarity.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import slices, windows, within

SHINGLE = 5
RADIUS = 23  # of 64 bits; windows at similarity 0.8 differ in 10 on average, with a deviation of 3
ITEMS = 20_000  # looked up at once; more items are taken in as many blocks as needed

_BITS = np.array([bin(x).count("1") for x in range(256)], np.uint8)


class _Index:
    """Shingles, weights and fingerprints of some benchmark items.

    ``shared`` has the shingles that lie in two or more items of the whole benchmark, sorted, in
    how many they lie, and how many items there are; without it, these items are the whole.
    """

    def __init__(self, items: pa.Table, shared: tuple[np.ndarray, np.ndarray, int] | None = None):
        codes, item, place, self.words, self.ids = [], [], [], [], []
        ids = items["item"].to_pylist()
        text = items["text"].combine_chunks()
        for a, _, words in slices(text.chunk(0) if isinstance(text, pa.ChunkedArray) else text, fold=True, signs=True):
            for r in range(len(words.first) - 1):
                own = windows(words.codes[words.first[r] : words.first[r + 1]], SHINGLE)
                if len(own):
                    codes.append(own)
                    item.append(np.full(len(own), len(self.ids)))
                    place.append(np.arange(len(own)))
                    self.words.append(len(own) + SHINGLE - 1)
                    self.ids.append(ids[a + r])
        self.words = np.array(self.words, np.int64)
        if not self.ids:
            return
        codes, self.item, self.place = np.concatenate(codes), np.concatenate(item), np.concatenate(place)
        order = np.argsort(codes, kind="stable")
        self.item, self.place = self.item[order], self.place[order]
        self.codes = np.unique(codes)
        self.first = np.r_[np.searchsorted(codes[order], self.codes), len(codes)]
        if shared is None:
            spread = np.array([len(np.unique(self.item[a:b])) for a, b in zip(self.first[:-1], self.first[1:], strict=True)])
            shared = self.codes[spread > 1], spread[spread > 1], len(self.ids)
        self.shared, spread, count = shared
        self.weight = np.log1p(count / spread)  # a phrase that many items share says little
        self.rare = float(np.log1p(count))
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.codes >> np.uint64(44)] = True
        by_item = np.argsort(self.item, kind="stable")
        flat = np.repeat(self.codes, np.diff(self.first))[by_item]
        edges = np.searchsorted(self.item[by_item], np.arange(len(self.ids) + 1))
        self.sets = [np.unique(flat[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        self.prints = self.fingerprints(self.sets)
        near = _BITS[np.arange(256, dtype=np.uint8)[:, None, None] ^ self.prints.view(np.uint8).reshape(-1, 8)[None]]
        self.near = np.ascontiguousarray((near <= RADIUS // 8).transpose(2, 0, 1))  # block, value, item

    def weights(self, codes: np.ndarray) -> np.ndarray:
        if not len(self.shared):
            return np.full(len(codes), self.rare)
        at = np.minimum(np.searchsorted(self.shared, codes), len(self.shared) - 1)
        return np.where(self.shared[at] == codes, self.weight[at], self.rare)

    def fingerprints(self, sets: list[np.ndarray]) -> np.ndarray:
        flat = np.concatenate(sets)
        starts = np.cumsum([0, *map(len, sets)])[:-1]
        bits = np.unpackbits(flat.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32) * 2 - 1
        # Square roots, so that one rare shingle does not outweigh many common ones in the random sum.
        return np.packbits(np.add.reduceat(bits * np.sqrt(self.weights(flat))[:, None], starts, axis=0) > 0, axis=1).view(np.uint64).ravel()

    def similarity(self, one: np.ndarray, item: int) -> float:
        shared = self.weights(np.intersect1d(one, self.sets[item], assume_unique=True)).sum()
        return float(shared / (self.weights(one).sum() + self.weights(self.sets[item]).sum() - shared))


def _shared(benchmark: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """The shingles in two or more items, sorted, in how many items each lies, and the number of items."""

    def count(batches):
        for batch in batches:
            for _, _, words in slices(batch.column(0), fold=True, signs=True):
                own = [np.unique(windows(words.codes[a:b], SHINGLE)) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
                codes, items = np.unique(np.concatenate([np.empty(0, np.uint64), *own]), return_counts=True)
                whole = sum(len(x) > 0 for x in own)  # goes with a null for the shingle
                yield pa.RecordBatch.from_arrays([pa.array([*codes.view(np.int64).tolist(), None], pa.int64()), pa.array([*items.tolist(), whole], pa.int64())], ["code", "items"])

    counts = benchmark.where("text IS NOT NULL").select("text").mapInArrow(count, "code long, items long").groupBy("code").agg(F.sum("items").alias("items"))
    table = counts.where("code IS NULL OR items > 1").toArrow()
    known = table.filter(table["code"].is_valid())
    codes, items = known["code"].to_numpy().view(np.uint64), known["items"].to_numpy()
    order = np.argsort(codes)
    return codes[order], items[order], sum(table.filter(table["code"].is_null())["items"].to_pylist())


def find_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """(id, item, start_word, n_words, similarity): each document and the items it contains.

    ``docs`` has (id, text), ``benchmark`` (item, text). One row for each pair, with the window
    most like the item. Words are runs of letters and digits, A-Z as a-z. The similarity is the
    weighted Jaccard similarity of five-word shingles and at least ``percent`` hundredths.
    Null and empty texts, and items under five words, match nothing.
    """
    count = benchmark.count()
    blocks = max(1, -(-count // ITEMS))
    shared = _shared(benchmark) if blocks > 1 else None
    found = []
    for k in range(blocks):
        part = benchmark.where("text IS NOT NULL").where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == k).select(F.col("item").cast("long"), "text")
        found.append(docs.select("id", "text").mapInArrow(_search(part.toArrow(), shared, percent / 100), "id long, item long, start_word long, n_words long, similarity double"))
    return reduce(DataFrame.unionByName, found)


def _search(items: pa.Table, shared: tuple[np.ndarray, np.ndarray, int] | None, least: float):
    def search(batches):
        index = _Index(items, shared)
        for batch in batches if index.ids else ():
            ids = batch.column(0)
            rows = []
            for a, _, words in slices(batch.column(1), fold=True, signs=True):
                codes = windows(words.codes, SHINGLE)
                maybe = np.flatnonzero(index.seen[codes >> np.uint64(44)] & within(words, SHINGLE))
                at = np.minimum(np.searchsorted(index.codes, codes[maybe]), len(index.codes) - 1)
                hit = index.codes[at] == codes[maybe]
                maybe, at = maybe[hit], at[hit]
                if len(maybe):
                    rows += [(a + r, *x) for r, *x in _windows(index, words, codes, maybe, at, least)]
            if rows:
                row, item, start, size, similarity = zip(*rows, strict=True)
                columns = [ids.take(pa.array(row)), *(pa.array(x, pa.int64()) for x in ([index.ids[i] for i in item], start, size)), pa.array(similarity)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "item", "start_word", "n_words", "similarity"])

    return search


def _windows(index: _Index, words, codes: np.ndarray, maybe: np.ndarray, at: np.ndarray, least: float):
    """The best window of each row and item, as (row, item, first word, words, similarity)."""
    counts = index.first[at + 1] - index.first[at]
    entry = np.arange(counts.sum()) + np.repeat(index.first[at] - np.cumsum(counts) + counts, counts)
    row = words.rows()[np.repeat(maybe, counts)]
    size = np.minimum(index.words[index.item[entry]], (words.first[1:] - words.first[:-1])[row])
    begin = np.clip(np.repeat(maybe, counts) - index.place[entry], words.first[row], words.first[row + 1] - size)
    spans = np.unique(np.stack([row, begin, size]), axis=1)
    best: dict[tuple[int, int], tuple] = {}
    for k in range(0, spans.shape[1], 2048):
        some = spans[:, k : k + 2048]
        sets = [np.unique(codes[b : b + n - SHINGLE + 1]) for b, n in some[1:].T]
        prints = index.fingerprints(sets)
        blocks = prints.view(np.uint8).reshape(-1, 8)
        close = reduce(np.logical_or, (index.near[b, blocks[:, b]] for b in range(8)))
        for w, item in zip(*np.nonzero(close), strict=True):
            if int(prints[w] ^ index.prints[item]).bit_count() <= RADIUS:
                similarity = index.similarity(sets[w], item)
                r, b, n = (int(x) for x in some[:, w])
                if similarity >= least and similarity > best.get((r, int(item)), (0, 0, 0.0))[2]:
                    best[r, int(item)] = (b - int(words.first[r]), n, similarity)
    return [(r, item, *x) for (r, item), x in best.items()]
