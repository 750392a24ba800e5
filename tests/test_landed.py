"""Landed extracts, checked against a plain-Python reading of the same bytes."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
import zipfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from orderlens.functions.headers import normalize_name
from orderlens.functions.markers import NULL_MARKERS
from orderlens.plans import incremental, landing
from orderlens.sources.tables import read_landed_files

FILES_SCHEMA = "path string, modification_time timestamp, length long, content binary"


def _text(path: str, content: bytes) -> str | None:
    if path.endswith(".zip"):
        try:
            content = zipfile.ZipFile(io.BytesIO(content)).read("orders.csv")
        except Exception:
            return None
    return content.decode("utf-8-sig")


def _records(text: str) -> list[list[str]]:
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r and (len(r) > 1 or r[0].strip(" \t"))]


def _layout(values: list[str]) -> str | None:
    def reads(fmt: str, v: str) -> bool:
        shape = r"\d{4}-\d{1,2}-\d{1,2}" if fmt == "%Y-%m-%d" else r"\d{1,2}/\d{1,2}/\d{4}"
        if not re.fullmatch(shape, v):
            return False
        try:
            dt.datetime.strptime(v, fmt)
            return True
        except ValueError:
            return False

    for name, fmt in (("yyyy-M-d", "%Y-%m-%d"), ("M/d/yyyy", "%m/%d/%Y"), ("d/M/yyyy", "%d/%m/%Y")):
        if all(reads(fmt, v) for v in values):
            return name
    return None


def brute_force_reasons(files: list[dict]) -> dict[str, str | None]:
    """The load's verdict per file, worked out without Spark."""
    reasons: dict[str, str | None] = {}
    for f in files:
        path, content = f["path"], bytes(f["content"])
        if f["length"] == 0:
            reasons[path] = "empty"
            continue
        text = _text(path, content)
        if text is None:
            reasons[path] = "unreadable_archive"
            continue
        records = _records(text)
        header = [normalize_name(h) for h in records[0]] if records else []
        rows = records[1:]
        if any(not h for h in header) or len(set(header)) < len(header):
            reasons[path] = "duplicate_header"
            continue
        if {"cost_price", "discount_percent", "list_price", "order_date"} - set(header):
            reasons[path] = "missing_columns"
            continue

        def cells(name):
            i = header.index(name) if name in header else None
            out = []
            for r in rows:
                v = r[i] if i is not None and i < len(r) else None
                out.append(None if v is None or v in NULL_MARKERS else v)
            return out

        bad = any(v is not None and not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", v) for n in ("list_price", "cost_price", "discount_percent") for v in cells(n))
        bad = bad or any(v is not None and not re.fullmatch(r"[+-]?\d+", v) for n in ("order_id", "quantity") for v in cells(n))
        if bad:
            reasons[path] = "bad_number"
            continue
        if _layout([v for v in cells("order_date") if v is not None]) is None:
            reasons[path] = "bad_dates"
            continue
        reasons[path] = None
    seen: set[bytes] = set()
    for f in sorted(files, key=lambda f: (f["modification_time"], f["path"])):
        if reasons[f["path"]] is None:
            if bytes(f["content"]) in seen:
                reasons[f["path"]] = "resent"
            seen.add(bytes(f["content"]))
    return reasons


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_quarantine_and_row_counts_match_plain_python(spark, scale):
    root = data_dir(scale)
    if not os.path.isdir(root):
        pytest.skip(f"no tables at {root}")
    files = read_landed_files(spark, root)
    local = [r.asDict() for r in files.collect()]
    expected = brute_force_reasons(local)
    load = landing.plan_load(files)
    got = {r["path"]: r["reason"] for r in load.audit.collect()}
    assert got == expected
    expected_rows = sum(len(_records(_text(f["path"], bytes(f["content"])))) - 1 for f in local if expected[f["path"]] is None)
    assert load.orders.count() == expected_rows
    audit_rows = load.audit.agg(F.sum("rows_loaded")).first()[0]
    assert audit_rows == expected_rows


def _landed(spark, *files):
    rows = [(p, dt.datetime(2023, 1, 1, 0, 0, i), len(c), bytearray(c)) for i, (p, c) in enumerate(files)]
    return spark.createDataFrame(rows, FILES_SCHEMA)


# Made-up extract with a byte-order mark, CRLF line ends, quoted commas, doubled quotes
# and a line break inside a cell.
TRICKY = (
    "﻿Order Id,Order Date,City,cost price,List Price,Discount Percent\r\n"
    '1,2023-01-02,"Lo, Bra",1,2,0\r\n'
    '2,2023-01-03,"say ""hi""",1,2,0\r\n'
    '3,2023-01-04,"two\r\nlines",1,2,0\r\n'
    "4,2023-01-05\r\n"
    "\r\n"
).encode()


def test_csv_cells(spark):
    cells = landing.csv_cells(_landed(spark, ("a.csv", TRICKY)))
    got = {(r["line_no"], r["header"]): r["value"] for r in cells.collect()}
    assert got[(1, "City")] == "Lo, Bra"
    assert got[(2, "City")] == 'say "hi"'
    assert got[(3, "City")] == "two\r\nlines"
    assert got[(4, "City")] is None and got[(4, "Order Date")] == "2023-01-05"
    assert max(k[0] for k in got) == 4
    assert got[(1, "Order Id")] == "1"


def test_lines_of_white_space_are_no_records(spark):
    head, row = "Order Date,List Price,Cost Price,Discount Percent\n", "2023-01-02,{},2,0\n"
    blank = "\n \n\t \r\n"
    content = blank + head + blank + row.format("3.12345") + blank + row.format(4) + " \t"
    files = _landed(spark, ("a.csv", content.encode()), ("one.csv", b'h\n" "\n \n""\nx\n'))
    cells = {(r.path, r.line_no, r.header): r.value for r in landing.csv_cells(files).collect()}
    assert {k[1] for k in cells if k[0] == "a.csv"} == {1, 2}
    assert [cells["one.csv", n, "h"] for n in (1, 2, 3)] == [" ", "", "x"]  # quoted blank cells are records
    load = landing.plan_load(files)
    assert {r.path: r.reason for r in load.audit.collect()} == {"a.csv": None, "one.csv": "missing_columns"}
    assert sorted(float(r.sale_price) for r in load.orders.collect()) == [3.12345, 4.0]


def test_loaded_columns_have_their_types(spark, scratch):
    files = _landed(spark, ("first.csv", TRICKY))
    types = spark.createDataFrame([], landing.LOADED_SCHEMA).dtypes
    assert dict(types)["profit"] == "decimal(23,6)" and landing.plan_load(files).orders.dtypes == types
    assert landing.run_etl(files, "typed_columns_test").dtypes == types
    incremental.append_files(files, f"{scratch}/orders")
    assert incremental.read_orders(spark, f"{scratch}/orders").dtypes == types


def test_zip_matches_plain_and_reports_bad_archives(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("orders.csv", TRICKY)
    good = buffer.getvalue()
    other = io.BytesIO()
    with zipfile.ZipFile(other, "w") as archive:
        archive.writestr("something.csv", TRICKY)
    files = _landed(spark, ("a.csv.zip", good), ("cut.csv.zip", good[: len(good) // 2]), ("other.csv.zip", other.getvalue()))
    cells = landing.zip_cells(files)
    plain = landing.csv_cells(_landed(spark, ("a.csv", TRICKY)))
    expected = sorted(("a.csv.zip",) + tuple(r)[1:] + (None,) for r in plain.collect())
    assert expected and expected == sorted(tuple(r) for r in cells.where(F.col("path") == "a.csv.zip").collect())
    errors = {r["path"]: r["error"] for r in cells.where(F.col("error").isNotNull()).collect()}
    assert errors == {"cut.csv.zip": "unreadable_archive", "other.csv.zip": "unreadable_archive"}


def test_required_and_headers(spark):
    content = b"Order Id,Order Date,Ship Mode,ship_mode,Discount %\n1,2023-01-01,a,b,5\n"
    files = _landed(spark, ("h.csv", content), ("empty.csv", b""))
    heads = {r["position"]: (r["normalized"], r["collides"]) for r in landing.normalized_headers(files).collect()}
    assert heads == {1: ("order_id", False), 2: ("order_date", False), 3: ("ship_mode", True), 4: ("ship_mode", True), 5: ("discount_", False)}
    missing = {r["path"]: (r["missing"], r["ok"]) for r in landing.required_columns_check(files).collect()}
    assert missing["h.csv"] == (["cost_price", "discount_percent", "list_price"], False)
    assert missing["empty.csv"] == (["cost_price", "discount_percent", "list_price", "order_date"], False)


def test_resent_copy_is_skipped(spark):
    files = _landed(spark, ("first.csv", TRICKY), ("retry/first.csv", TRICKY))
    audit = {r["path"]: (r["status"], r["reason"], r["rows_loaded"]) for r in landing.plan_load(files, materialize=False).audit.collect()}
    assert audit == {"first.csv": ("loaded", None, 4), "retry/first.csv": ("skipped", "resent", 0)}


def test_landing_folder_reads_like_the_listing(spark, scratch):
    import os

    from orderlens.sources.tables import read_landing_folder

    folder = os.path.join(scratch, "landing", "2023", "01")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "wb") as handle:
        handle.write(TRICKY)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("orders.csv", TRICKY.replace(b"1,2023-01-02", b"9,2023-01-02"))
    with open(os.path.join(folder, "b.csv.zip"), "wb") as handle:
        handle.write(buffer.getvalue())
    files = read_landing_folder(spark, os.path.join(scratch, "landing"))
    assert files.columns == ["path", "modification_time", "length", "content"]
    assert files.count() == 2
    audit = {os.path.basename(r["path"]): (r["status"], r["rows_loaded"]) for r in landing.plan_load(files, materialize=False).audit.collect()}
    assert audit == {"a.csv": ("loaded", 4), "b.csv.zip": ("loaded", 4)}


# Made-up cell text for the test, rich in delimiters, quotes and line breaks.
cell_text = st.text(alphabet=st.sampled_from(list('ab ,"\r\nxé-')), max_size=12)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(st.lists(cell_text, min_size=3, max_size=3), min_size=1, max_size=8))
def test_csv_cells_round_trip(spark, records):
    buffer = io.StringIO(newline="")
    writer = csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator="\r\n")
    writer.writerow(["h1", "h2", "h3"])
    writer.writerows(records)
    got = landing.csv_cells(_landed(spark, ("r.csv", buffer.getvalue().encode("utf-8")))).collect()
    cells = {(r["line_no"], r["header"]): r["value"] for r in got}
    for line_no, record in enumerate(records, start=1):
        for header, value in zip(["h1", "h2", "h3"], record):
            assert cells[(line_no, header)] == value
    assert len(got) == 3 * len(records)
