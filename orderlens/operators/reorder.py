"""How likely each customer is to order again in the coming quarter.

A customer's history up to a cut-off date is summed up in a few numbers: how long ago the last
order was, how much was ordered lately and over all, and whether the same season brought orders
a year before. The model learns from earlier cut-off dates, for which the following quarter is
already known, and is then applied to the present one. The histories at all dates come from one
aggregate over the order lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.session import checkpoint

MONTHS = 3  # length of the period to predict
WINDOWS = (30, 90, 180, 365)  # days before the cut-off in which lines are counted
FEATURES = ("recency", "tenure", "lines", "season", "pace", *(f"last_{days}" for days in WINDOWS))


def _months_later(day: dt.date, months: int) -> dt.date:
    month = day.year * 12 + day.month - 1 + months
    return day.replace(year=month // 12, month=month % 12 + 1, day=min(day.day, 28))


def _history(day: Column, cutoff: dt.date) -> Column:
    """A customer's figures from the lines dated before ``cutoff``, and whether the next period has one."""
    end, season, season_end = (_months_later(cutoff, m) for m in (MONTHS, -12, MONTHS - 12))
    known = day < F.lit(cutoff)
    since_last = F.datediff(F.lit(cutoff), F.max(F.when(known, day)))
    since_first = F.datediff(F.lit(cutoff), F.min(F.when(known, day)))
    recent = [F.count_if(known & (day >= F.lit(cutoff - dt.timedelta(days)))) for days in WINDOWS]
    lines = F.count_if(known)
    figures = {
        "recency": F.log1p(since_last),
        "tenure": F.log1p(since_first),
        "lines": F.log1p(lines),
        "season": F.log1p(F.count_if((day >= F.lit(season)) & (day < F.lit(season_end)))),
        "pace": F.log1p(since_last * lines / (since_first + 1)),  # the present pause in usual gaps between lines
        **{f"last_{days}": F.log1p(count) for days, count in zip(WINDOWS, recent, strict=True)},
    }
    again = F.count_if((day >= F.lit(cutoff)) & (day < F.lit(end))) > 0
    return F.struct(
        F.lit(cutoff).alias("cutoff"), lines.alias("known"), again.cast("double").alias("label"), *[value.cast("double").alias(name) for name, value in figures.items()]
    )


def predict_reorders(clean: DataFrame, cutoff: dt.date, earlier: int = 4) -> DataFrame:
    """(customer_id, reorder_probability) for every customer with a line dated before ``cutoff``.

    The probability is that of a line in the ``MONTHS`` months from ``cutoff`` on. Lines dated from
    ``cutoff`` on are not read. The model is fitted on up to ``earlier`` cut-off dates, one period
    apart. Where no earlier period has customers, the pause since the last order decides alone.
    """
    past = clean.where(F.col("customer_id").isNotNull() & (F.col("order_date") < F.lit(cutoff)))
    dates = [_months_later(cutoff, -MONTHS * k) for k in range(earlier + 1)]
    histories = past.groupBy("customer_id").agg(F.array(*[_history(F.col("order_date"), d) for d in dates]).alias("at"))
    rows = checkpoint(histories.select("customer_id", F.explode("at").alias("at")).select("customer_id", "at.*").where("known > 0"))
    training = rows.where(F.col("cutoff") < F.lit(cutoff))
    now = rows.where(F.col("cutoff") == F.lit(cutoff))
    if training.isEmpty():
        return now.select("customer_id", F.exp(-F.col("recency") / 4).alias("reorder_probability"))
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(training)
    model = LogisticRegression(maxIter=100, regParam=1e-3).fit(assembled)
    # The fitted weights become a column expression, so no model object travels to the executors.
    margin = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients.toArray(), strict=True):
        margin = margin + F.lit(float(weight)) * F.col(name)
    return now.select("customer_id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("reorder_probability"))
