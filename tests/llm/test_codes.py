"""Vector codes against a plain version in whole numbers; all vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from orderlens.llm.codes import encode_vectors

SCHEMA = "id long, vector array<double>, label int, code string, key string"


def plain(rows, parts, entries, rounds):
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def near(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            of = {}
            for i in cut:
                of.setdefault(near(cut[i][p], book)[1], []).append(cut[i][p])
            books[p] = [[sum(c) // len(of[k]) for c in zip(*of[k], strict=True)] if k in of else e for k, e in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = {i: [near(x, b) for x, b in zip(cut[i], books, strict=True)] for i in cut}
    error = {i: sum(d for d, _ in f) for i, f in found.items()}
    label = {i: y for i, _, y in rows}
    return {(i, "".join(f"{k:02x}" for _, k in f), error[i], sum(e for j, e in error.items() if label[j] == label[i]), digest) for i, f in found.items()}


@pytest.mark.parametrize(("count", "parts", "spread"), [(700, 4, 1.0), (40, 2, 0.01), (300, 8, 1000.0)])
def test_codes_match_the_plain_version(spark, count, parts, spread):
    draw = np.random.RandomState(count)
    rows = [(int(i), (draw.randn(16) * spread).round(2).tolist(), [None, 1, 2][i % 3]) for i in draw.permutation(count)]
    rows += [(10_000 + k, rows[0][1], 1) for k in range(200)]  # repeated vectors, ties
    bad = [None, [], [None] * 16, [math.nan] * 16, [math.inf] + [0.0] * 15]
    rows += [(20_000 + k, v, 1) for k, v in enumerate(bad)] + [(-5, None, None)]
    got = encode_vectors(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA), parts=parts)
    assert {tuple(r) for r in got.collect()} == plain(rows, parts, 64, 2)


def test_codes_of_odd_tables(spark):
    def codes(rows):
        return {r.id: r for r in encode_vectors(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA), parts=2).collect()}

    assert codes([]) == {} == codes([(1, None, 1)])
    large = codes([(1, [1e300, 0.0], 1), (2, [-1e300, 0.0], 1), (3, [0.5, 0.5], 2), (4, [1.0], 2)])
    assert set(large) == {1, 2, 3}  # another length than the first vector's takes no part
    assert all(r.error == 0 for r in large.values())
    with pytest.raises(ValueError, match="equal parts"):
        codes([(1, [1.0, 2.0, 3.0], 1)])
