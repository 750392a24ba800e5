"""Leaked benchmark items whose texts follow one template; all texts are made up for the tests."""

from __future__ import annotations

from orderlens.llm.contamination import find_leaks


def test_every_item_of_a_template_is_found(spark):
    """A thousand items differ in the last word only; the document's own last words differ from all."""
    shared = [f"w{i}" for i in range(90)]
    items = spark.createDataFrame([(i, " ".join([*shared, f"item{i}"])) for i in range(1000)], "item long, text string")
    docs = spark.createDataFrame([(1, " ".join([*shared, "other"])), (2, "nothing of the kind"), (3, None)], "id long, text string")
    found = find_leaks(docs, items).collect()
    assert {(r.id, r.item) for r in found} == {(1, i) for i in range(1000)}
    assert min(r.similarity for r in found) >= 0.8
