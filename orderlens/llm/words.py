"""Words of whole Arrow text columns as 64-bit codes, without a Python loop over words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Its code is a polynomial of its bytes modulo 2**64, each byte first
replaced by a fixed random number; equal words have equal codes in every process, and
different words share one with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19  # of text coded at once; a longer text is a slice of its own

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SIGNS = np.ones(256, dtype=bool)  # all but ASCII letters, digits and the bytes of other characters
_SIGNS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_EXACT = np.random.RandomState(20_021).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]  # A-Z count as a-z


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {"up": np.empty(0, np.uint64), "down": np.empty(0, np.uint64)}


def _scales(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        _tables["up"] = _powers(_BASE, size)
        _tables["down"] = _powers(pow(_BASE, -1, 2**64), size)
    return _tables["up"], _tables["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly, one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of some consecutive rows: ``first[r]:first[r + 1]`` are those of row r."""

    data: np.ndarray  # the rows' bytes
    begin: np.ndarray  # of each word, in data
    end: np.ndarray
    codes: np.ndarray
    first: np.ndarray

    def text(self, word: int) -> bytes:
        return self.data[self.begin[word] : self.end[word]].tobytes()

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def places(self) -> np.ndarray:
        """The place of each word in its row, from 0."""
        return np.arange(len(self.codes)) - np.repeat(self.first[:-1], np.diff(self.first))


def slices(texts: pa.Array, fold: bool = False, limit: int = SLICE_BYTES, signs: bool = False) -> Iterator[tuple[int, int, Words]]:
    """(first row, row after the last, their words); null texts have no words.

    With ``fold``, A-Z count as a-z. With ``signs``, ASCII signs part words as spaces do.
    """
    if not len(texts):
        return
    binary = texts.cast(pa.large_binary())
    if binary.null_count:
        binary = binary.fill_null(b"")
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
    content = binary.buffers()[2]
    data = np.frombuffer(content, np.uint8) if content is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(binary):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, stop, _words(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row], fold, _SIGNS if signs else _SPACE)
        row = stop


def _words(data: np.ndarray, offsets: np.ndarray, fold: bool, gaps: np.ndarray) -> Words:
    n = len(data)
    if not n:
        none = np.empty(0, np.int64)
        return Words(data, none, none, np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    solid = ~gaps[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    edge = offsets[(offsets > 0) & (offsets < n)]  # a word never runs from one row into the next
    begins[edge] = solid[edge]
    ends[edge - 1] = solid[edge - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, begin, end, _codes(data, begin, end, _FOLDED if fold else _EXACT), np.searchsorted(begin, offsets))


def _codes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, table: np.ndarray) -> np.ndarray:
    up, down = _scales(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin])


def stem_codes(words: Words, sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """(word, code) of the first bytes of each longer word, for each size; A-Z count as a-z."""
    up, down = _scales(len(words.data) + 1)
    sums = np.zeros(len(words.data) + 1, np.uint64)
    np.cumsum(_FOLDED[words.data] * up[: len(words.data)], out=sums[1:])
    at = [np.flatnonzero(words.end - words.begin > n) for n in sizes]
    begin = [words.begin[a] for a in at]
    codes = [mix((sums[b + n] - sums[b]) * down[b]) + np.uint64(n) for b, n in zip(begin, sizes, strict=True)]
    return np.concatenate(at), np.concatenate(codes)


def exact_codes(words: Words) -> np.ndarray:
    """The codes of the same words with case regarded; a word without A-Z keeps its code."""
    return _codes(words.data, words.begin, words.end, _EXACT)


def windows(codes: np.ndarray, size: int) -> np.ndarray:
    """A code for each run of ``size`` consecutive words, rows not regarded."""
    count = max(0, len(codes) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += codes[k : k + count]
    return mix(out)


def within(words: Words, size: int) -> np.ndarray:
    """Whether the run of ``size`` words from each place of :func:`windows` stays in its row."""
    count = max(0, len(words.codes) - size + 1)
    rows = words.rows()
    return rows[:count] == rows[size - 1 : size - 1 + count]
