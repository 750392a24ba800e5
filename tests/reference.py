"""Running reference SQL with DuckDB and comparing its rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("order_lines", "landed_files", "day_labels")


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def same_rows(spark_result, sql: str, root: str, ordered: bool = False) -> tuple[bool, str]:
    """Compare a Spark DataFrame with the reference SQL's rows as multisets (or lists)."""
    s_cols, s_rows = spark_rows(spark_result)
    d_cols, d_rows = duckdb_rows(sql, root)
    if s_cols != d_cols:
        return False, f"columns differ: {s_cols} vs {d_cols}"
    s_norm = [tuple(_norm(v) for v in r) for r in s_rows]
    d_norm = [tuple(_norm(v) for v in r) for r in d_rows]
    if ordered:
        if s_norm != d_norm:
            diff = [(a, b) for a, b in zip(s_norm, d_norm) if a != b][:5]
            return False, f"ordered rows differ ({len(s_norm)} vs {len(d_norm)}): {diff}"
        return True, ""
    cs, cd = Counter(s_norm), Counter(d_norm)
    if cs != cd:
        only_s = list((cs - cd).elements())[:5]
        only_d = list((cd - cs).elements())[:5]
        return False, f"{len(s_norm)} vs {len(d_norm)} rows; only spark: {only_s}; only reference: {only_d}"
    return True, ""
