"""Settling which passages are shared: results and memory."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from orderlens.llm.repeats import SORTED_WORDS, _settle


@pytest.mark.parametrize("with_blocks", [True, False])
def test_many_codes_are_settled_in_little_memory(with_blocks):
    """Four times as many entries as are sorted at once, one code in a tenth of them."""
    draws, n = np.random.RandomState(5), 4 * SORTED_WORDS
    codes = draws.randint(0, n, n).astype(np.uint64)
    codes[draws.rand(n) < 0.1] = 7
    docs, blocks = draws.randint(0, 1000, n), draws.rand(n) < 0.1 if with_blocks else None
    tracemalloc.start()
    try:
        found = _settle(codes, docs, blocks)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    least, most, block = np.full(n, 1000), np.full(n, -1), np.zeros(n, bool)
    np.minimum.at(least, codes, docs)
    if with_blocks:
        np.maximum.at(most, codes, docs)
        np.logical_or.at(block, codes, blocks)
        assert (found == ((most != least) & block)[codes]).all()
    else:
        assert (found == (docs > least[codes])).all()
    assert peak < 32 * n
