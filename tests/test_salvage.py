"""Sound lines of rejected files are loaded once; faulty ones are kept as text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from orderlens.plans import incremental, jobs, landing
from orderlens.sources.tables import read_landed_files

HEAD = "Order Id,Order Date,List Price,cost price,Discount Percent,City\n"
# Made-up extracts with deliberately broken cells.
BROKEN = HEAD + '1,13/2/2023,10,5,10,"Os\nlo"\n2,2/3/2023,ten,5,0,Rome\n \n3,2023-4-5,10,5,0,NA\n4,31/31/2023,10,5,0,Bern\n5,,10,5,0,Bonn\n'
SOUND = HEAD + "9,2023-01-02,10,5,0,Oslo\n"
EVEN = HEAD + "6,1/2/2023,10,5,0,Oslo\nx,3/4/2023,10,5,0,Oslo\n"


def _landed(spark, *files):
    rows = [(p, dt.datetime(2023, 1, 1, 0, 0, i), len(c), bytearray(c.encode())) for i, (p, c) in enumerate(files)]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def _run(files, folder):
    incremental.append_files(files, folder)
    return incremental.salvage_files(files, folder)


def test_sound_lines_are_loaded_once(spark, scratch, monkeypatch):
    folder = f"{scratch}/orders"
    files = _landed(spark, ("a.csv", BROKEN), ("b.csv", SOUND), ("copy.csv", BROKEN), ("c.csv", EVEN), ("d.csv", "City\nOslo\n"))
    write = incremental._write_batch

    def stop(rows, to):
        if to.endswith("/files"):
            raise InterruptedError
        write(rows, to)

    incremental.append_files(files, folder)
    monkeypatch.setattr(incremental, "_write_batch", stop)
    with pytest.raises(InterruptedError):
        incremental.salvage_files(files, folder)
    monkeypatch.undo()
    assert incremental.read_orders(spark, folder).count() == 1  # the stopped batch does not show
    assert _run(files, folder) == 2
    assert _run(files, folder) == 0
    assert _run(files.unionByName(_landed(spark, ("late.csv", BROKEN))), folder) == 0
    got = {(r.path, r.line_no): (r.reason, r.order_date, r.city) for r in incremental.salvaged_lines(spark, folder).collect()}
    assert got == {
        ("a.csv", 1): (None, dt.date(2023, 2, 13), "Os\nlo"),
        ("a.csv", 2): ("bad_number", None, None),
        ("a.csv", 3): (None, dt.date(2023, 4, 5), None),
        ("a.csv", 4): ("bad_date", None, None),
        ("a.csv", 5): (None, None, "Bonn"),
        ("c.csv", 1): (None, dt.date(2023, 1, 2), "Oslo"),
        ("c.csv", 2): ("bad_number", None, None),
    }
    raw = {r.line_no: r.raw for r in incremental.salvaged_lines(spark, folder).where("path = 'a.csv'").collect()}
    assert raw[1] == '1,13/2/2023,10,5,10,"Os\nlo"' and raw[2] == "2,2/3/2023,ten,5,0,Rome"
    assert sorted(r.order_id for r in incremental.read_orders(spark, folder).collect()) == [1, 3, 5, 6, 9]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_line_of_rejected_files_is_judged(spark, scratch, scale):
    root = data_dir(scale)
    first, again = (jobs.salvage_rejected_files(spark, root, f"{scratch}/orders", "salvage_test") for _ in range(2))
    assert first.exceptAll(again).count() == 0 == again.exceptAll(first).count()
    files = read_landed_files(spark, root)
    load = landing.plan_load(files)
    rejected = load.decisions.where("reason IN ('bad_number', 'bad_dates')")
    paths = rejected.groupBy("digest").agg(F.min(F.struct("modification_time", "path")).alias("f")).select("f.path")
    wanted = landing.record_rows(load.parsed).join(paths, "path", "left_semi").select("path", "line_no")
    assert wanted.exceptAll(first.select("path", "line_no")).count() == 0 and wanted.count() == first.count()
    sound = first.where("reason IS NULL").count()
    assert spark.table("salvage_test").count() == load.orders.count() + sound
    ranges = landing.date_layouts(files).where("date_format IS NOT NULL").select("path", "min_date", "max_date")
    assert first.join(ranges, "path").where("order_date < min_date OR order_date > max_date").count() == 0
