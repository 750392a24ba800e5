"""Toxicity scores from a factorization machine over hashed terms.

A term is a run of letters and digits, lower-cased in a-z, or its first 4 to 8 bytes, which
stand for a stem with any ending. Terms are hashed to 2**22 buckets. Besides a weight, every
bucket has a short vector, and the products of these vectors score pairs of terms: an insult
beside the mention of a group can weigh more than the two apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.folds import held_out
from orderlens.llm.words import Words, slices, stem_codes

BUCKET_BITS, FACTORS = 22, 6
STEMS = (4, 5, 6, 7, 8)
SAMPLE_ROWS = 20_000
LEAST_ROWS = 4  # a rarer bucket cannot show enough evidence
EVIDENCE = 15.0  # chi-square a bucket needs against the labels to take part
PAIR_TERMS = 2_000  # the most frequent other buckets, looked at in pairs
PAIR_SHARE = (0.005, 0.8)  # of the rows: what such a bucket must occur in
PAIR_EVIDENCE = 150.0  # chi-square of a pair, higher as there are two million pairs
ROUNDS, RATE, DECAY = 300, 0.05, 2e-4


def _telling_pairs(terms: list[np.ndarray], labels: np.ndarray, total: np.ndarray, strong: np.ndarray) -> np.ndarray:
    """Buckets without evidence of their own that show it beside another.

    The evidence of a pair counts only as far as it exceeds that of both its terms. Copies of
    a text count once, or any two of its words would seem to belong together.
    """
    first = {own.tobytes(): i for i, own in reversed(list(enumerate(terms)))}
    chosen = sorted(first.values())
    terms, labels = [terms[i] for i in chosen], labels[chosen]
    count, positive = len(labels), float(labels.sum())
    if not 0 < positive < count:
        return np.empty(0, np.int64)
    total = np.zeros_like(total)
    for own in terms:
        total[own] += 1
    usual = np.flatnonzero((total >= max(LEAST_ROWS, PAIR_SHARE[0] * count)) & (total <= PAIR_SHARE[1] * count) & ~strong)
    usual = np.sort(usual[np.argsort(-total[usual], kind="stable")][:PAIR_TERMS])
    slot = np.full(1 << BUCKET_BITS, -1, np.int32)
    slot[usual] = np.arange(len(usual))
    both, toxic = np.zeros((2, len(usual), len(usual)), np.float32)
    for a in range(0, count, 1024):  # a block of rows as a table of ones, multiplied with itself
        ones = np.zeros((min(1024, count - a), len(usual)), np.float32)
        for row, own in enumerate(terms[a : a + 1024]):
            at = slot[own]
            ones[row, at[at >= 0]] = 1
        both += ones.T @ ones
        ones = ones[labels[a : a + 1024] > 0]
        toxic += ones.T @ ones
    evidence = _evidence(both, toxic, count, positive)
    alone = evidence.diagonal().copy()
    evidence[both < LEAST_ROWS] = 0
    return usual[(evidence - np.maximum(alone[:, None], alone) >= PAIR_EVIDENCE).any(axis=1)]


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The row and the bucket of each term."""
    rows = words.rows()
    at, stems = stem_codes(words, STEMS)
    codes = np.concatenate([words.codes, stems])
    return np.concatenate([rows, rows[at]]), (codes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _keys(rows: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return rows << BUCKET_BITS | buckets


@dataclass
class FactorizationMachine:
    """Weights of the buckets that take part; ``at`` holds their numbers, sorted."""

    at: np.ndarray
    bias: float
    weight: np.ndarray
    factors: np.ndarray

    def scores(self, rows: np.ndarray, slots: np.ndarray, count: int) -> np.ndarray:
        """Probability of each of ``count`` rows from its distinct (row, slot) pairs."""
        linear = np.bincount(rows, self.weight[slots], count)
        sums = np.stack([np.bincount(rows, f[slots], count) for f in self.factors.T]) if len(rows) else np.zeros((FACTORS, count))
        squares = np.bincount(rows, (self.factors**2).sum(axis=1)[slots], count)
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + ((sums**2).sum(axis=0) - squares) / 2, -50, 50)))


def _evidence(total: np.ndarray, toxic: np.ndarray, count: float, positive: float) -> np.ndarray:
    """Chi-square of terms in ``total`` of ``count`` rows, ``toxic`` of them among the ``positive`` ones."""
    expected = total * (positive / count)
    return (np.abs(toxic - expected) - 0.5).clip(0) ** 2 / (expected * (1 - positive / count) * (1 - total / count) + 1e-9)


def fit(terms: list[np.ndarray], labels: np.ndarray) -> FactorizationMachine:
    """Fit on each row's distinct buckets and its label, 0 or 1. Without both labels, the base rate is learned."""
    count, positive = len(labels), float(labels.sum())
    bias = float(np.log((positive + 0.5) / (count - positive + 0.5)))
    strong = np.zeros(1 << BUCKET_BITS, bool)
    if 0 < positive < count:
        total, toxic = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for own, label in zip(terms, labels, strict=True):  # row by row, since all terms at once take many times the memory
            total[own] += 1
            if label:
                toxic[own] += 1
        common = np.flatnonzero(total >= LEAST_ROWS)
        strong[common] = _evidence(total[common], toxic[common], count, positive) >= EVIDENCE
        strong[_telling_pairs(terms, labels, total, strong)] = True
    at = np.flatnonzero(strong)
    kept = [own[strong[own]] for own in terms]
    rows = np.repeat(np.arange(count), [len(own) for own in kept])
    slots = np.searchsorted(at, np.concatenate([np.empty(0, np.int32), *kept]))
    model = FactorizationMachine(at, bias, np.zeros(len(at)), np.random.RandomState(3).normal(0, 0.05, (len(at), FACTORS)))
    moments = [[0.0, 0.0], [np.zeros(len(at)), np.zeros(len(at))], [np.zeros((len(at), FACTORS)), np.zeros((len(at), FACTORS))]]
    for step in range(1, ROUNDS + 1 if len(at) else 0):
        error = (model.scores(rows, slots, count) - labels) / count
        sums = np.stack([np.bincount(rows, f[slots], count) for f in model.factors.T], axis=1)
        pull = np.bincount(slots, error[rows], len(at))
        cross = np.stack([np.bincount(slots, error[rows] * sums[rows, k], len(at)) for k in range(FACTORS)], axis=1)
        slopes = [error.sum(), pull + DECAY * model.weight, cross - pull[:, None] * model.factors + DECAY * model.factors]
        moves = []
        for (first, second), slope, i in zip(moments, slopes, range(3), strict=True):
            moments[i] = [0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2]
            moves.append(RATE * moments[i][0] / (1 - 0.9**step) / (np.sqrt(moments[i][1] / (1 - 0.99**step)) + 1e-8))
        model.bias -= float(moves[0])
        model.weight -= moves[1]
        model.factors -= moves[2]
    return model


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit on up to ``sample_rows`` labelled rows that are not held out, chosen by a hash of their ids.

    ``docs`` has (id, text), ``labels`` (id, label); rows with a null in either do not count.
    Their terms, some hundred numbers a row, are all that reaches the driver.
    """
    known = labels.where("id IS NOT NULL AND label IS NOT NULL").where(~held_out(F.col("id")))
    chosen = known.groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    sample = docs.where("text IS NOT NULL").join(F.broadcast(chosen), "id").select("id", "text", F.col("label").cast("int"))

    def terms(batches):
        for batch in batches:
            found = []
            for a, b, words in slices(batch.column(1), fold=True, signs=True):
                rows, numbers = np.divmod(np.unique(_keys(*_terms(words))), 1 << BUCKET_BITS)
                edges = np.searchsorted(rows, np.arange(b - a + 1))
                found += [numbers[i:j].astype(np.int32).tobytes() for i, j in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.binary())], ["id", "label", "terms"])

    table = sample.mapInArrow(terms, "id long, label int, terms binary").toArrow()
    order = np.argsort(table["id"].to_numpy(), kind="stable")
    found = [np.frombuffer(x.as_buffer(), np.int32) for x in table["terms"]]  # views, no copies
    return fit([found[i] for i in order], table["label"].to_numpy()[order].astype(float))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """(id, score, predicted) for each row (id, text) of ``docs``, from the whole text.

    An empty or null text, or one of unknown terms, gets the score of no evidence.
    """

    def score(batches):
        slot = np.full(1 << BUCKET_BITS, -1, np.int32)
        slot[model.at] = np.arange(len(model.at))
        for batch in batches:
            found = [np.empty(0)]
            for a, b, words in slices(batch.column(1), fold=True, signs=True):
                rows, buckets = _terms(words)
                slots = slot[buckets]
                hit = slots >= 0
                pairs = np.unique(rows[hit] * max(1, len(model.at)) + slots[hit])
                rows, slots = np.divmod(pairs, max(1, len(model.at)))
                found.append(model.scores(rows, slots, b - a))
            scores = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))], ["id", "score", "predicted"])

    return docs.select("id", "text").mapInArrow(score, "id long, score double, predicted int")
