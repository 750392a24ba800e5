"""Near-duplicate classes where one group is far larger than a block."""

from __future__ import annotations

import numpy as np

from orderlens.llm import near_duplicates as near

DOCS = "doc_id long, text string"


def test_large_groups_lose_no_link(spark, monkeypatch):
    """Near copies of one text, and a chain whose ends have little in common (made up for the test)."""
    monkeypatch.setattr(near, "BLOCK_SKETCHES", 8)
    monkeypatch.setattr(near, "BLOCK_SHINGLES", 300)
    draw = np.random.RandomState(4)
    base = [f"b{x}" for x in range(60)]
    rows = []
    for i in range(30):
        words = list(base)
        words[int(draw.randint(0, 60))] = f"edit{i}"
        rows.append((100 + i, " ".join(words)))
    chain = [f"c{x}" for x in range(200)]
    rows += [(500 - i, " ".join(chain[i * 4 : i * 4 + 60])) for i in range(8)]
    sets = {i: {tuple(t.split()[k : k + 4]) for k in range(len(t.split()) - 3)} for i, t in rows}
    of = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if of[a] != of[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    of[a] = of[b] = min(of[a], of[b])
                    changed = True
    assert len(set(of.values())) < 10
    got = {r.doc_id: r.component_id for r in near.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == of
