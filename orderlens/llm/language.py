"""Language of each word, and from them of each text, by a linear-chain conditional random field.

Every word scores each language by its letter trigrams, its first and last letters and the
word itself; learned transitions tie neighbours together, and forward-backward gives each
word's probabilities within its text. Text that switches languages is labelled word by word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.folds import held_out
from orderlens.llm.words import Words, slices

UNKNOWN = "und"
BITS = 18
SAMPLE_ROWS = 100  # documents of each language to learn from
STRETCH, SEQUENCE = 24, 144  # words of one language in a row, and in a whole training sequence
ROUNDS, RATE, DECAY = 25, 0.1, 1e-3

# Long texts are labelled in pieces with context on both sides. Every transition is possible, so
# a word's influence shrinks by a fixed factor a step and is below a millionth beyond the context.
PIECE, CONTEXT = 256, 32

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(195, 245)]] = True


def _hashed(codes: np.ndarray, kind: int) -> np.ndarray:
    return ((codes * np.uint64(0x9E3779B97F4A7C15) + np.uint64(kind * 0x632BE59BD9B4E019 % 2**64)) >> np.uint64(64 - BITS)).astype(np.int64)


def _features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram features of all words in a row, where each word's begin, and three features for each word."""
    sizes = words.end - words.begin
    starts = np.cumsum(sizes) - sizes
    flat = np.empty(int(sizes.sum()) + 2, np.uint64)  # the words' bytes; a byte beside a word's edge reads as 0
    at = np.arange(len(flat) - 2) + np.repeat(words.begin - starts, sizes)
    flat[1:-1] = _LOWER[words.data[at]]
    flat[0] = flat[-1] = 0
    before, after = flat[:-2].copy(), flat[2:].copy()
    before[starts] = 0
    after[starts + sizes - 1] = 0
    grams = _hashed(before << np.uint64(16) | flat[1:-1] << np.uint64(8) | after, 1)
    low, high = starts, starts + sizes - 1
    head = flat[1 + low] << np.uint64(16) | flat[1 + np.minimum(low + 1, high)] << np.uint64(8) | flat[1 + np.minimum(low + 2, high)]
    tail = flat[1 + high] << np.uint64(16) | flat[1 + np.maximum(high - 1, low)] << np.uint64(8) | flat[1 + np.maximum(high - 2, low)]
    return grams, starts, np.stack([_hashed(head, 2), _hashed(tail, 3), _hashed(words.codes, 4)])


def _emissions(weights: np.ndarray, features: tuple) -> np.ndarray:
    grams, starts, own = features
    return np.add.reduceat(weights[grams], starts, axis=0) + weights[own].sum(axis=0)


def _marginals(scores: np.ndarray, moves: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Label probabilities by forward-backward: (place in ``scores``, probabilities, expected moves).

    Sequence r is ``scores[begin[r]:begin[r] + sizes[r]]``, none empty. All sequences step together.
    """
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = begin[order], sizes[order]
    active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), side="right")
    at = np.concatenate([begin[:n] + t for t, n in enumerate(active)])  # step by step
    edges = np.r_[0, np.cumsum(active)]
    factor = scores[at]
    factor = np.exp(factor - factor.max(axis=1, keepdims=True))
    table = np.exp(moves).astype(factor.dtype)
    ahead, back = factor.copy(), np.ones_like(factor)
    ones = np.ones((factor.shape[1], factor.shape[1]), factor.dtype)  # a product with it is a row's sum
    for t in range(1, len(active)):
        a, n = edges[t], active[t]
        step = (ahead[edges[t - 1] : edges[t - 1] + n] @ table) * factor[a : a + n]
        ahead[a : a + n] = step / (step @ ones)
    expected = np.zeros(table.shape)
    for t in range(len(active) - 1, 0, -1):
        a, n, before = edges[t], active[t], edges[t - 1]
        ahead_of = factor[a : a + n] * back[a : a + n]
        step = ahead_of @ table.T
        expected += table * ((ahead[before : before + n] / (ahead[before : before + n] * step).sum(axis=1, keepdims=True)).T @ ahead_of)
        back[before : before + n] = step / (step @ ones)
    both = ahead * back
    return at, both / (both @ ones), expected


@dataclass
class LanguageModel:
    """Feature weights (bucket, language), transitions and the languages' names."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def label(self, words: Words) -> np.ndarray:
        """Each word's probability of each language."""
        if not len(words.codes):
            return np.empty((0, len(self.languages)))
        sizes = np.diff(words.first)
        pieces = -(-sizes // PIECE)
        row = np.repeat(np.arange(len(sizes)), pieces)
        core = words.first[row] + PIECE * (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        begin = np.maximum(core - CONTEXT, words.first[row])
        end = np.minimum(core + PIECE + CONTEXT, words.first[row + 1])
        scores = _emissions(self.weights, _features(words))
        out = np.empty_like(scores)
        held = np.searchsorted(core, np.arange(len(scores)), side="right") - 1  # the piece each word belongs to
        for odd in (0, 1):  # neighbouring pieces overlap, those of one parity do not
            some = np.arange(odd, len(core), 2)
            if len(some):
                at, chance, _ = _marginals(scores, self.moves, begin[some], (end - begin)[some])
                own = held[at] % 2 == odd
                out[at[own]] = chance[own]
        return out


def fit(texts: list[str], langs: list[str]) -> LanguageModel:
    """Learn from whole texts of one language each.

    Their words are dealt in short stretches into mixed sequences, so that the transitions
    learn from switches as well.
    """
    names = sorted(set(langs))
    if len(names) < 2:
        return LanguageModel(names, np.zeros((1 << BITS, len(names)), np.float32), np.zeros((len(names), len(names))))
    joined = pa.array([" ".join(texts)])
    _, _, words = next(slices(joined, fold=True, limit=1 << 40))
    truth = np.repeat([names.index(x) for x in langs], [len(t.encode().split()) for t in texts])
    stretches = np.random.RandomState(5).permutation(-(-len(truth) // STRETCH))
    order = (stretches[:, None] * STRETCH + np.arange(STRETCH)).ravel()
    order = order[order < len(truth)]
    words = Words(words.data, words.begin[order], words.end[order], words.codes[order], np.r_[np.arange(0, len(order), SEQUENCE), len(order)])
    target = np.eye(len(names))[truth[order]]
    switch = np.ones(len(order), bool)
    switch[words.first[:-1]] = False
    to = np.flatnonzero(switch)
    seen = target[to - 1].T @ target[to]
    features = _features(words)
    grams, starts, own = features
    of_gram = np.repeat(np.arange(len(order)), np.diff(np.r_[starts, len(grams)]))
    model = LanguageModel(names, np.zeros((1 << BITS, len(names)), np.float32), np.zeros((len(names), len(names))))
    past, past_moves = np.full_like(model.weights, 1e-6), np.full_like(model.moves, 1e-6)
    for _ in range(ROUNDS):
        at, found, expected = _marginals(_emissions(model.weights, features), model.moves, words.first[:-1], np.diff(words.first))
        chance = np.empty_like(found)
        chance[at] = found
        gap = (target - chance) / len(order)
        slope = np.empty_like(model.weights)
        for k in range(len(names)):
            slope[:, k] = np.bincount(grams, gap[of_gram, k], 1 << BITS) + sum(np.bincount(o, gap[:, k], 1 << BITS) for o in own)
        slope -= DECAY / len(order) * model.weights
        past += slope**2
        model.weights += (RATE * slope / np.sqrt(past)).astype(np.float32)
        slope = (seen - expected) / len(order)
        past_moves += slope**2
        model.moves += RATE * slope / np.sqrt(past_moves)
    return model


def learn(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on up to ``sample_rows`` documents (id, text, lang) of each language that are not held out."""
    known = docs.where("id IS NOT NULL AND lang IS NOT NULL AND text IS NOT NULL").where(~held_out(F.col("id")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = known.select("id", "lang").withColumn("_rank", rank).where(F.col("_rank") <= sample_rows).drop("_rank")
    rows = known.join(F.broadcast(chosen), ["id", "lang"]).select("id", "lang", "text").toArrow().sort_by("id")
    return fit(rows["text"].to_pylist(), rows["lang"].to_pylist())


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``lang_pred`` and ``score``, from the whole text.

    The prediction is the language with the largest share of the words' probabilities, the
    score that share. A text that is null or has no letter is ``und`` with score 0. Other
    columns pass through, but for those named like a result.
    """
    rows = docs.drop("lang_pred", "score")
    schema = type(rows.schema)(list(rows.schema.fields)).add("lang_pred", "string").add("score", "double")
    at = rows.columns.index(text_col)

    def identify(batches):
        for batch in batches:
            names, scores = [], []
            texts = batch.column(at)
            for a, b, words in slices(texts, fold=True):
                chance = model.label(words) if model.languages else np.empty((len(words.codes), 0))
                letters = np.cumsum(np.r_[0, _LETTER[words.data]])
                lettered = letters[words.end] > letters[words.begin]
                sums = np.stack([np.bincount(words.rows()[lettered], c[lettered], b - a) for c in chance.T], axis=1) if model.languages else np.zeros((b - a, 1))
                for i, total in enumerate(sums.sum(axis=1)):
                    known = total > 0 and any(map(str.isalpha, texts[a + i].as_py()))
                    names.append(model.languages[int(sums[i].argmax())] if known else UNKNOWN)
                    scores.append(min(1.0, float(sums[i].max() / total)) if known else 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names, "lang_pred", "score"])

    return rows.mapInArrow(identify, schema)
