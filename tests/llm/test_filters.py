"""The filter audit against running the filters in every order; all texts are made up for the tests."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np

from orderlens.llm.filters import adjacent_swaps, audit_orders, failure_masks

DOCS = "doc_id long, text string, lang string, mask int, part string"
LABELS = "doc_id long, quality int, toxic int"


def fails(name: str, i: int, text: str, rows) -> bool:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": any((t or "") == text and j < i for j, t, _ in rows),
    }[name]


def test_audit_matches_running_every_order(spark):
    draw = np.random.RandomState(4)
    plain = lambda n: " ".join(f"w{x}" for x in draw.randint(0, 10**6, n))
    pool = [None, "", " \n\x0b ", "UP " * 120, plain(100), plain(99), plain(300) + " #", "$ " + plain(5), "é É " + plain(120), "same " * 200, plain(30_000)]
    rows = [(i, pool[draw.randint(len(pool))], [None, "", "en", "de"][draw.randint(4)]) for i in range(150)]
    labels = [(i, int(draw.randint(2)), int(draw.randint(2))) for i in range(0, 150, 3)] + [(999, 1, 1), (1, None, None)]
    quality, toxic = ({r[0] for r in labels if r[k] == 1} for k in (1, 2))

    want = set()
    for part in {lang or "" for *_, lang in rows}:
        own = [(i, {f for f in "ABCDE" if fails(f, i, t or "", rows)}) for i, t, lang in rows if (lang or "") == part]
        steps, total = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i, x in left if f in x]
                left = [(i, x) for i, x in left if f not in x]
                total[f] += len(gone)
                redundant, alone = sum(f in x for _, x in own) - len(gone), sum(x == {f} for _, x in own)
                steps.append((f, ("".join(order), step, len(left), len(gone), redundant, alone, len(quality & {*gone}), len(toxic & {*gone}))))
        want |= {(part, *s, total[f]) for f, s in steps}
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], DOCS)
    got = [tuple(r) for r in audit_orders(failure_masks(docs, spark.createDataFrame(labels, LABELS))).collect()]
    assert len(got) == len(want) and set(got) == want


def test_audit_of_empty_tables(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert audit_orders(failure_masks(docs, labels)).count() == 0
    one = spark.createDataFrame([(1, None, None, 0, "")], DOCS)
    assert {(r.part, r.kept + r.removed) for r in audit_orders(failure_masks(one, labels)).where("step = 1").collect()} == {("", 1)}


def test_swaps_reach_every_order_once():
    for n in range(6):
        order = list(range(n))
        seen = [tuple(order)]
        for k in adjacent_swaps(n):
            order[k], order[k + 1] = order[k + 1], order[k]
            seen.append(tuple(order))
        assert sorted(seen) == sorted(permutations(range(n)))
