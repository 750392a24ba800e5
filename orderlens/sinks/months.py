"""A table of order months of which single months can be renewed.

``rows/load=<id>/order_year=<y>/order_month=<m>/`` holds the lines of a month that one load
brought; ``commits/<id>`` lists, after each load, which loads every month is read from, and
up to which arrival time lines are included. A load writes only the months its new lines
belong to, and its commit, a single file, makes them all current at once. It adds its lines
to what these months hold; a month that comes to ``MAX_PARTS`` loads is written whole again,
so that its files stay few. A load that stops
before it leaves folders that no commit names, and the next run does its work again. One
job at a time may renew a table.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sinks.tables import publish_view, qualified, with_order_period

log = logging.getLogger("orderlens")

PERIOD = ("order_year", "order_month")
MAX_PARTS = 8
COMMIT_SCHEMA = (
    "order_year int, order_month int, load string, row_count long, sales decimal(38,6), profit decimal(38,6), number int, until timestamp"
)


def _month(year: Column, month: Column) -> Column:
    """One number a month, 0 where the date is null."""
    return F.coalesce(year.cast("int") * 100 + month.cast("int"), F.lit(0))


class MonthTable:
    """The table under ``folder``; ``arrival`` names the column that says when a line came in."""

    def __init__(self, spark: SparkSession, folder: str, arrival: str = "ingested_at"):
        self.spark, self.folder, self.arrival = spark, folder.rstrip("/"), arrival

    def commits(self) -> DataFrame:
        """Every commit's months; a row without a load carries the time of a commit."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.folder}/commits/*")
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def latest(self) -> tuple[int, dt.datetime | None]:
        """Number of the last commit (0 before the first) and the arrival time it reaches."""
        row = self.commits().where("load IS NULL").orderBy(F.desc("number")).select("number", "until").first()
        return (row.number, row.until.astimezone(dt.timezone.utc)) if row else (0, None)

    def first_reaching(self, until: dt.datetime) -> int:
        """Number of the first commit that has all lines that arrived before ``until``."""
        reaching = self.commits().where(F.col("load").isNull() & (F.col("until") >= F.lit(until)))
        return reaching.agg(F.min("number")).first()[0] or 0

    def months(self, number: int) -> DataFrame:
        """The months of commit ``number``, a row for each load they are read from, with its rows and totals."""
        return self.commits().where((F.col("number") == number) & F.col("load").isNotNull())

    def _current(self, months: DataFrame) -> Column:
        """A filter on the partition columns for the loads that ``months`` names."""
        loads: dict[str, list[int]] = {}
        for row in months.select("load", _month(F.col("order_year"), F.col("order_month")).alias("month")).collect():
            loads.setdefault(row.load, []).append(row.month)
        chosen = F.lit(False)
        for load, own in sorted(loads.items()):
            chosen = chosen | ((F.col("load") == load) & _month(*map(F.col, PERIOD)).isin(sorted(own)))
        return chosen

    def _read(self, months: DataFrame) -> DataFrame | None:
        """The stored rows of ``months``; other months and older versions are pruned from the scan."""
        if months.isEmpty():
            return None
        stored = self.spark.read.option("basePath", f"{self.folder}/rows").parquet(f"{self.folder}/rows/load=*")
        rows = stored.where(self._current(months)).drop("load")
        return rows.withColumns({c: F.col(c).cast("int") for c in PERIOD})

    def read(self) -> DataFrame | None:
        """The table as last committed, or None while it is empty."""
        return self._read(self.months(self.latest()[0]))

    def refresh(self, lines: DataFrame, until: dt.datetime) -> int:
        """Bring in the ``lines`` that arrived since the last commit and before ``until`` (with a zone).

        Returns how many months were written. Lines brought in before are left out by their
        arrival time, so a repeated call changes nothing.
        """
        number, since = self.latest()
        if since is not None and since >= until:
            return 0
        arrival = F.col(self.arrival)
        new = with_order_period(lines.where((arrival < F.lit(until)) & (F.lit(True) if since is None else arrival >= F.lit(since))))
        touched = [r[0] for r in new.select(_month(*map(F.col, PERIOD))).distinct().collect()]  # as many as months
        month = _month(*map(F.col, PERIOD))
        known = self.months(number)
        parts = known.where(month.isin(touched)).groupBy(month.alias("month")).count()
        full = month.isin([r.month for r in parts.where(F.col("count") >= MAX_PARTS - 1).collect()])
        load = f"{number + 1:06d}-{uuid.uuid4().hex[:8]}"
        months = known.where(~full)
        if touched:
            old = self._read(known.where(full))
            whole = new if old is None else old.unionByName(new)
            whole.hint("rebalance", *PERIOD).write.partitionBy(*PERIOD).parquet(f"{self.folder}/rows/load={load}")
            written = self.spark.read.schema(whole.schema).parquet(f"{self.folder}/rows/load={load}")
            totals = written.groupBy(*PERIOD).agg(F.count("*").alias("row_count"), F.sum("sale_price").alias("sales"), F.sum("profit").alias("profit"))
            months = months.unionByName(totals.withColumn("load", F.lit(load)), allowMissingColumns=True)
        mark = self.spark.range(1).drop("id").withColumn("load", F.lit(None).cast("string"))
        commit = months.unionByName(mark, allowMissingColumns=True).withColumns({"number": F.lit(number + 1), "until": F.lit(until)})
        fields = [f.split() for f in COMMIT_SCHEMA.split(", ")]
        commit.select(*[F.col(c).cast(kind).alias(c) for c, kind in fields]).coalesce(1).write.parquet(f"{self.folder}/commits/{load}")
        log.info("%d months of %s renewed", len(touched), self.folder)
        return len(touched)

    def changes(self, before: int, after: int) -> DataFrame:
        """Per month of commit ``after``: its rows at ``before``, those added since, and its totals."""
        month = _month(*map(F.col, PERIOD))
        old = self.months(before).groupBy(month.alias("_month")).agg(F.sum("row_count").alias("_before"))
        rows = F.coalesce("_before", F.lit(0))
        return (
            self.months(after)
            .groupBy(*PERIOD, month.alias("_month"))
            .agg(*[F.sum(c).alias(c) for c in ("row_count", "sales", "profit")])
            .join(old, "_month", "left")
            .select(
                *PERIOD,
                rows.cast("long").alias("rows_before"),
                (F.col("row_count") - rows).alias("rows_added"),
                (F.col("row_count") > rows).alias("renewed"),
                F.col("sales").cast("double").alias("total_sales"),
                F.col("profit").cast("double").alias("total_profit"),
            )
        )

    def publish(self, table: str) -> None:
        """Name the current months ``table`` in the catalog."""
        months = self.months(self.latest()[0])
        chosen = " OR ".join(
            f"(load = '{r.load}' AND order_year <=> {'NULL' if r.order_year is None else r.order_year} AND order_month <=> {'NULL' if r.order_month is None else r.order_month})"
            for r in months.collect()
        )
        if chosen:
            publish_view(self.spark, qualified(self.spark, table), f"SELECT * EXCEPT (load) FROM parquet.`{self.folder}/rows` WHERE {chosen}")
