"""Exact copies against brute force; all texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import copies, fuse
from orderlens.llm.copies import find_copies, write_snapshot

SCHEMA = "doc_id long, text string, digest string, copies int"
LONG = "long " * 50_000
STORED = [(1, "a"), (2, "b"), (3, None), (4, ""), (5, "a "), (6, LONG), (7, "b"), (8, "only stored"), (9, "ä"), (None, "no id")]
ARRIVED = [(11, "a"), (12, "c"), (13, "c"), (14, LONG), (15, "b"), (16, "a"), (17, "only new"), (18, "A"), (18, "A"), (None, "b"), (None, "no id")]


def length_only(text):
    return F.encode(F.char_length(text).cast("string"), "UTF-8")


def expected(rows):
    groups: dict[str, list] = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    best = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return sorted(((i, best[t or ""], len(groups[t or ""]), i == best[t or ""]) for i, t in rows), key=str)


def found(spark, stored, arrived, folder, digest=copies.sha256):
    def table(rows):  # with columns named like those of the operator
        return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)

    write_snapshot(table(stored), folder, digest=digest)
    result = find_copies(table(arrived), table(stored), folder, digest=digest)
    return sorted((tuple(r)[:4] for r in result.collect()), key=str)


@pytest.mark.parametrize(("digest", "limit"), [(copies.sha256, 1000), (copies.sha256, 0), (length_only, 1000)])
def test_copies_match_brute_force(spark, scratch, monkeypatch, digest, limit):
    monkeypatch.setattr(copies, "BROADCAST_DIGESTS", limit)
    assert found(spark, STORED, ARRIVED, f"{scratch}/s", digest) == expected(STORED + ARRIVED)


@pytest.mark.parametrize(("stored", "arrived"), [([], []), ([], ARRIVED), (STORED, []), ([(1, "x")] * 3, [(2, "x")] * 2000)])
def test_copies_of_empty_tables_and_large_groups(spark, scratch, stored, arrived):
    assert found(spark, stored, arrived, f"{scratch}/s") == expected(stored + arrived)


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 1000, 200_000])
def test_filter_misses_no_key_and_lets_few_others_through(n):
    draw = np.random.RandomState(n)
    keys = draw.randint(-(2**63), 2**63 - 1, n)
    stored = fuse.build(np.r_[keys, keys[:5]])
    assert fuse.contains(stored, keys).all()
    assert fuse.contains(stored, draw.randint(-(2**63), 2**63 - 1, 50_000)).mean() < 0.01
    assert n < 1000 or len(stored) < 1.5 * n
