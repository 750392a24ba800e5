"""Days on which a region sells far more or less than the same weekday did before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import checkpoint


def sales_anomaly_days(clean: DataFrame, weeks: int = 13, times: int = 3) -> DataFrame:
    """Every region and day with its sales, and those expected from the same weekday of ``weeks`` weeks before.

    A day is unusual if it differs from the mean of these by more than ``times`` their standard
    deviation. Days without lines count as 0; a region's first ``weeks`` weeks are not judged.
    Lines are summed by day first, so what follows handles one row per region and day.
    """
    dated = clean.where(F.col("order_date").isNotNull())
    daily = checkpoint(dated.groupBy("region", "order_date").agg(F.coalesce(F.sum("sale_price"), F.lit(0)).alias("_sales")))
    unit = 10 ** daily.schema["_sales"].dataType.scale
    last = daily.agg(F.max("order_date")).first()[0]
    every = F.explode(F.sequence("_first", F.lit(last).cast("date")))
    calendar = daily.groupBy("region").agg(F.min("order_date").alias("_first")).withColumn("order_date", every).withColumn("_sales", F.lit(0))
    days = calendar.unionByName(daily, allowMissingColumns=True).groupBy("region", "order_date").agg(
        F.max("_first").alias("_first"), (F.sum("_sales") * unit).cast("decimal(38,0)").alias("_units")
    )
    weekday = Window.partitionBy("region", F.dayofweek("order_date")).orderBy("order_date").rowsBetween(-weeks, -1)
    units, amount = F.col("_units"), F.col("_units").cast("double") / unit
    days = days.withColumns({"_sum": F.sum(units).over(weekday), "_squares": F.try_sum(F.try_multiply(units, units)).over(weekday)})
    days = days.withColumn("_rough", F.stddev_pop(amount).over(weekday))
    # Compared as whole numbers: (weeks * x - sum)^2 > times^2 * (weeks * squares - sum^2).
    gap = units * weeks - F.col("_sum")
    spread = F.try_subtract(F.try_multiply(F.col("_squares"), F.lit(weeks)), F.try_multiply(F.col("_sum"), F.col("_sum")))
    expected = F.col("_sum").cast("double") / (weeks * unit)
    deviation = F.coalesce(F.sqrt(spread.cast("double")) / (weeks * unit), F.col("_rough"))
    exact = F.try_multiply(gap, gap) > F.try_multiply(spread, F.lit(times * times))
    rough = F.abs(amount - expected) > deviation * times  # where the squares have more than 38 digits
    known = F.datediff("order_date", "_first") >= 7 * weeks
    return days.select(
        "region",
        "order_date",
        amount.alias("total_sales"),
        F.when(known, expected).alias("expected_sales"),
        F.when(known, deviation).alias("deviation"),
        F.when(known, F.coalesce(exact, rough)).alias("is_unusual"),
    )
