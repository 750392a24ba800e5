"""Loads beyond the fixed columns: typed extracts, renewed months, reports from the loaded table."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from orderlens.operators.reorder import predict_reorders
from orderlens.plans import jobs, landing, suite, typed
from orderlens.sinks.months import MAX_PARTS, MonthTable
from orderlens.sources.tables import read_day_labels

UTC = dt.timezone.utc
NEEDED = "Order Date,List Price,cost price,Discount Percent"
DAY = "2023-01-02,9,1,0"


def _landed(spark, *files):
    rows = [(p, dt.datetime(2023, 1, 1, 0, 0, i), len(c), bytearray(c.encode())) for i, (p, c) in enumerate(files)]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_typed_load_infers_types_over_all_files(spark):
    """The cells are made up to sit on the edge between two types."""
    files = _landed(
        spark,
        ("a.csv", f"{NEEDED},Weight,Gift,Note,Shelf,Void,Code\n{DAY},1, TRUE,x, +07 ,NA,1e3\n{DAY},NA,NA,true,-3,,5\n{DAY}\n"),
        ("b.csv", f"Shelf,Gift,WEIGHT ,{NEEDED},Flag\n12,false,2.5,{DAY},True\n,,  .5 ,{DAY},FALSE\n"),
        ("bad.csv", f"{NEEDED},Shelf\n2023-01-02,nine,1,0,text\n"),
    )
    found = typed.load_typed(landing.plan_load(files), "typed_test")
    got = {r.column_name: tuple(r)[1:] for r in found.collect()}
    assert {k: v for k, v in got.items() if k in ("weight", "gift", "note", "shelf", "void", "code", "flag", "list_price")} == {
        "weight": ("double", 2, 3),
        "gift": ("string", 2, 2),  # white space matters outside numbers
        "note": ("string", 1, 2),
        "shelf": ("bigint", 2, 3),
        "void": ("double", 1, 0),
        "code": ("double", 1, 2),
        "flag": ("boolean", 1, 2),
        "list_price": ("bigint", 2, 5),
    }
    table = spark.table("typed_test")
    assert dict(table.dtypes) == {name: kind for name, (kind, *_) in got.items()}
    rows = Counter((r.weight, r.shelf, r.flag, r.code, r.note) for r in table.collect())
    assert rows == Counter([(1.0, 7, None, 1000.0, "x"), (None, -3, None, 5.0, "true"), (None,) * 5, (2.5, 12, True, None, None), (0.5, None, False, None, None)])


def test_typed_load_of_no_files(spark):
    assert typed.load_typed(landing.plan_load(_landed(spark)), "typed_none_test").count() == 0


def _files(folder: str) -> dict[str, float]:
    return {os.path.join(at, f): os.path.getmtime(os.path.join(at, f)) for at, _, names in os.walk(folder) for f in names}


LINES = "order_id long, order_date date, sale_price decimal(22,6), profit decimal(23,6), ingested_at timestamp"


def _line(number, date, landed):
    return number, date and dt.date.fromisoformat(date), Decimal(number), Decimal(-number), dt.datetime(2023, 5, landed, tzinfo=UTC)


def test_month_refresh_writes_only_touched_months_and_survives_a_stop(spark, scratch, monkeypatch):
    early = [_line(1, "2023-01-05", 1), _line(2, "2023-02-05", 1), _line(3, None, 1), _line(3, None, 1)]
    late = [_line(4, "2023-02-06", 8), _line(5, None, 9), _line(6, "2023-03-01", 9)]
    lines = spark.createDataFrame(early + late, LINES)
    table, start, end = MonthTable(spark, f"{scratch}/months"), dt.datetime(2023, 5, 5, tzinfo=UTC), dt.datetime(2023, 5, 20, tzinfo=UTC)
    assert table.read() is None
    assert table.refresh(lines, start) == 3
    before = _files(table.folder)

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:  # stops after the rows are written, before the commit
        patch.setattr(type(lines), "coalesce", stop)
        with pytest.raises(KeyboardInterrupt):
            table.refresh(lines, end)
    assert table.read().count() == 4
    for months in (3, 0):  # the second run finds nothing left to do
        assert MonthTable(spark, table.folder).refresh(lines, end) == months
        assert Counter(r.order_id for r in table.read().collect()) == Counter([1, 2, 3, 3, 4, 5, 6])
    assert before.items() <= _files(table.folder).items()
    changes = table.changes(table.first_reaching(start), table.latest()[0])
    assert {tuple(r) for r in changes.collect()} == {
        (2023, 1, 1, 0, False, 1.0, -1.0),
        (2023, 2, 1, 1, True, 6.0, -6.0),
        (2023, 3, 0, 1, True, 6.0, -6.0),
        (None, None, 2, 1, True, 11.0, -11.0),
    }
    table.publish("months_test")
    assert spark.table("months_test").agg(F.sum("order_id")).first()[0] == 24


def test_month_refresh_adds_new_lines_without_copying_the_month(spark, scratch):
    """One line a day: each load stores that line alone, until the month has too many parts."""
    lines = spark.createDataFrame([_line(day, "2023-01-05", day) for day in range(1, 11)], LINES)
    table, stored = MonthTable(spark, f"{scratch}/months"), []
    for day in range(1, 11):
        table.refresh(lines, dt.datetime(2023, 5, day, 12, tzinfo=UTC))
        stored.append(spark.read.parquet(f"{table.folder}/rows").count())
        assert table.read().count() == day and table.months(day).count() < MAX_PARTS
    assert stored == [*range(1, 8), 15, 16, 17]
    assert [tuple(r) for r in table.changes(2, 10).collect()] == [(2023, 1, 2, 8, True, 55.0, -55.0)]
    table.publish("month_parts_test")
    assert spark.table("month_parts_test").agg(F.sum("order_id")).first()[0] == 55


def test_refreshed_months_equal_a_full_write(spark, scratch):
    root = data_dir("sf0.001")
    for _ in range(2):
        found = jobs.orders_month_refresh(spark, root, table_dir=f"{scratch}/m", table="refresh_test")
        stored, whole = spark.table("refresh_test"), jobs.orders_partitioned_write(spark, root, table="whole_test")
        assert stored.select(whole.columns).exceptAll(whole).count() == 0 == whole.exceptAll(stored.select(whole.columns)).count()
        assert found.agg(F.sum(F.col("rows_before") + F.col("rows_added"))).first()[0] == whole.count()


def test_report_values_equal_the_analyses_and_a_rerun_adds_nothing(spark, scratch):
    root = data_dir("sf0.001")
    first = Counter(jobs.load_and_report(spark, root, f"{scratch}/orders", "report_test").collect())
    again = Counter(jobs.load_and_report(spark, root, f"{scratch}/orders", "report_test").collect())
    assert first == again
    loaded = jobs.orders_etl_replace_load(spark, root, "report_whole_test")
    want = Counter()
    for name, result in suite.business_reports(loaded, read_day_labels(spark, root)).items():
        group, key = suite.KEYS[name]
        for row in result.collect():
            cells = row.asDict()
            of, row_key = cells.pop(group) if group else None, cells.pop(key)
            for measure, value in cells.items():
                text = value if isinstance(value, str) else value.isoformat() if isinstance(value, dt.date) else None
                kinds = dict(result.dtypes)[measure] in ("string", "date")
                want[name, of, None if row_key is None else str(row_key), measure, None if kinds or value is None else float(value), text if kinds else None] += 1
    assert Counter(tuple(r) for r in first.elements()) == want


def test_reorder_prediction_ranks_customers_and_ignores_later_lines(spark):
    clean, cutoff = jobs.cleaned_orders(spark, data_dir("sf0.01")), dt.date(2023, 10, 1)
    found = {r.customer_id: r.reorder_probability for r in predict_reorders(clean, cutoff).collect()}
    past = clean.where(F.col("order_date") < F.lit(cutoff))
    assert found == pytest.approx({r.customer_id: r.reorder_probability for r in predict_reorders(past, cutoff).collect()})
    assert set(found) == {r[0] for r in past.where("customer_id IS NOT NULL").select("customer_id").distinct().collect()}
    again = {r[0] for r in clean.where(F.col("order_date").between(cutoff, dt.date(2023, 12, 31))).select("customer_id").distinct().collect()}
    yes, no = [p for c, p in found.items() if c in again], [p for c, p in found.items() if c not in again]
    wins = sum((a > b) + (a == b) / 2 for a in yes for b in no)
    assert wins / (len(yes) * len(no)) >= 0.75
    assert all(0 <= p <= 1 for p in found.values())


def test_reorder_prediction_without_a_past(spark):
    rows = [("a", dt.date(2023, 9, 30)), ("b", dt.date(2023, 7, 2)), ("c", dt.date(2023, 10, 1)), (None, dt.date(2023, 9, 1)), ("d", None)]
    table = spark.createDataFrame(rows, "customer_id string, order_date date")
    found = {r.customer_id: r.reorder_probability for r in predict_reorders(table, dt.date(2023, 10, 1)).collect()}
    assert set(found) == {"a", "b"} and 0 < found["b"] < found["a"] <= 1
    assert predict_reorders(table.where("false"), dt.date(2023, 10, 1)).count() == 0
