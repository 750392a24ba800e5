"""Reference SQL for the order-line jobs, in DuckDB's dialect.

Each ``<job>.sql`` states, over views named after the tables, what the job of that
name returns; the test suite runs it with DuckDB and compares the rows with the
Spark result. ``cleaned_orders.sql`` holds the shared cleaning step and is spliced
in where a statement says ``/*cleaned_orders*/``.
"""

from __future__ import annotations

from importlib import resources

_SPLICE = "/*cleaned_orders*/"


def reference_sql(name: str) -> str:
    """The reference statement for job ``name``, with the cleaning step spliced in."""
    folder = resources.files(__name__)
    text = (folder / f"{name}.sql").read_text(encoding="utf-8")
    if _SPLICE in text:
        text = text.replace(_SPLICE, (folder / "cleaned_orders.sql").read_text(encoding="utf-8"))
    return text


def reference_names() -> list[str]:
    """Jobs that have a reference statement."""
    folder = resources.files(__name__)
    return sorted(
        p.name[: -len(".sql")]
        for p in folder.iterdir()
        if p.name.endswith(".sql") and p.name != "cleaned_orders.sql"
    )
