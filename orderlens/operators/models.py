"""Models over order lines: customer clustering, loss prediction and sales forecasts.

All training runs on Spark: MLlib fits the models, and the per-iteration work of the
clustering refinement is a distributed aggregate whose result (k centroids) is the
only thing the Spark driver holds.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import year_month
from orderlens.session import checkpoint

RFM_FEATURES = ("recency", "frequency", "monetary")


# Customer clustering -------------------------------------------------------------


def rfm_features(clean: DataFrame) -> DataFrame:
    """Standardised recency, frequency and monetary value per dated customer.

    Recency is days from the customer's latest order to the latest order of all lines;
    frequency is lines; monetary is summed sale price (0 when null). Each feature is
    centred and divided by its population standard deviation (left at 0 when that is 0).
    """
    latest = clean.agg(F.max("order_date")).first()[0]
    customers = (
        clean.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("_last"),
            F.count("*").cast("double").alias("frequency"),
            F.coalesce(F.sum("sale_price"), F.lit(0)).cast("double").alias("monetary"),
        )
        .where(F.col("_last").isNotNull())
        .withColumn("recency", F.datediff(F.lit(latest), F.col("_last")).cast("double"))
    )
    stats = customers.agg(
        *[F.avg(c).alias(f"m_{c}") for c in RFM_FEATURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in RFM_FEATURES]
    ).first()
    scaled = []
    for c in RFM_FEATURES:
        mean, std = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0
        z = (F.col(c) - F.lit(mean)) / F.lit(std) if std > 0 else F.lit(0.0)
        scaled.append(z.alias(c))
    return customers.select("customer_id", *scaled)


def _nearest(centers: list[list[float]], features: tuple[str, ...]) -> Column:
    """Index of the nearest centre (squared Euclidean), first on ties."""
    dists = [sum((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(features)) for c in centers]
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        closer = dists[j] < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.least(best_d, dists[j])
    return best


def _distance_to(segment: Column, centers: list[list[float]], features: tuple[str, ...]) -> Column:
    """Distance of a point to the centre of ``segment``."""
    dist = F.lit(None).cast("double")
    for j, c in enumerate(centers):
        d = sum((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(features))
        dist = F.when(segment == j, d).otherwise(dist)
    return F.sqrt(dist)


SLACK = 1e-6  # a customer this much nearer another centre stays: averages differ in their last digits


def kmeans_segments(
    points: DataFrame, k: int = 4, features: tuple[str, ...] = RFM_FEATURES, seed: int = 7
) -> DataFrame:
    """Assign each point a segment 0..k-1 at a fixed point of Lloyd's algorithm, within ``SLACK``.

    MLlib's k-means (k-means|| seeding, run to convergence) gives the starting centres. Each Lloyd round is
    then one aggregate over the checkpointed points: members' means under the new
    centres, and how many points lie nearer another centre than that of their last segment.
    Rounds stop when there is none, so every centre is the mean of its members and every
    point is nearest its own centre.
    A segment left empty is re-seeded with the point farthest from its centre. Only the
    k centres travel to the Spark driver.
    """
    points = checkpoint(points.select("customer_id", *features))
    distinct = points.select(*features).distinct().limit(k).count()
    k_eff = min(k, distinct) if distinct else 1
    assembled = VectorAssembler(inputCols=list(features), outputCol="_v").transform(points).select("_v")
    # MLlib iterates over cached vectors; converged this far, the exact rounds below
    # usually need one or two passes.
    assembled = assembled.persist(StorageLevel.MEMORY_AND_DISK)
    model = KMeans(k=k_eff, seed=seed, featuresCol="_v", maxIter=100, tol=1e-9).fit(assembled)
    assembled.unpersist()
    centers = [[float(x) for x in c] for c in model.clusterCenters()]
    previous = None
    while True:  # each round lowers the total distance, so no assignment comes back
        current = _nearest(centers, features)
        last = _nearest(previous, features) if previous else None
        moved = _distance_to(last, centers, features) > _distance_to(current, centers, features) + SLACK if previous else F.lit(True)
        rows = (
            points.groupBy(current.alias("segment"))
            .agg(*[F.avg(f).alias(f) for f in features], F.count_if(moved).alias("_moved"))
            .collect()
        )
        changed = sum(r["_moved"] for r in rows)
        if previous is not None and changed == 0 and len(rows) == k_eff:
            break
        means = {r["segment"]: [r[f] for f in features] for r in rows}
        for j in range(k_eff):
            if j not in means:
                far = (
                    points.withColumn("segment", current)
                    .withColumn("_d", _distance_to(F.col("segment"), centers, features))
                    .orderBy(F.desc("_d"), "customer_id")
                    .first()
                )
                means[j] = [far[f] for f in features]
        previous, centers = centers, [means[j] for j in range(k_eff)]
    # The centres are the means of the last assignment, which is therefore the one to keep.
    return points.select("customer_id", last.cast("int").alias("segment"))


# Loss prediction -----------------------------------------------------------------


PRODUCT_BUCKETS = 1 << 12
NUMBERS = ["_disc", "_log_list", "_qty"]
BUCKETS = {"_product": "product_id", "_sub_category": "sub_category"}


def loss_features(lines: DataFrame) -> DataFrame:
    """Features known before costing: discount rate, list price, quantity, and hashed
    buckets of the product and the sub-category."""
    price = F.greatest(F.coalesce(F.col("list_price").cast("double"), F.lit(0.0)), F.lit(0.0))
    return lines.withColumns(
        {
            "_disc": F.coalesce(F.col("discount_percent").cast("double"), F.lit(0.0)) / 100.0,
            "_log_list": F.log1p(price),
            "_qty": F.coalesce(F.col("quantity").cast("double"), F.lit(1.0)),
            **{name: F.pmod(F.xxhash64(column), F.lit(PRODUCT_BUCKETS)).cast("int") for name, column in BUCKETS.items()},
        }
    )


def train_and_score_losses(train: DataFrame, score: DataFrame) -> DataFrame:
    """Fit a logistic regression on ``train`` (label: profit < 0) and return ``score``
    with ``loss_probability``. Cost, sale price, profit and discount amounts are no features."""
    priced = train.where(F.col("profit").isNotNull())
    training = loss_features(priced).select(*NUMBERS, *BUCKETS, (F.col("profit") < 0).cast("double").alias("label"))
    # The optimiser reads the training set once per iteration: materialise it once.
    training = training.persist(StorageLevel.MEMORY_AND_DISK)
    encoder = OneHotEncoder(inputCols=list(BUCKETS), outputCols=[f"{b}_v" for b in BUCKETS], dropLast=False).fit(training)
    pipeline = Pipeline(
        stages=[
            encoder,
            VectorAssembler(inputCols=[*NUMBERS, *encoder.getOutputCols()], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-4),
        ]
    )
    fitted = pipeline.fit(training).stages[-1]
    training.unpersist()
    # Score with the coefficients as a column expression: no model object travels to
    # the executors (a fitted model keeps its training summary, which holds the session).
    weights = [float(w) for w in fitted.coefficients.toArray()]
    margin = F.lit(float(fitted.intercept))
    for name, weight in zip(NUMBERS, weights):
        margin = margin + F.lit(weight) * F.col(name)
    first = len(NUMBERS)
    for name, size in zip(BUCKETS, encoder.categorySizes):
        margin = margin + F.coalesce(F.get(F.lit(weights[first : first + size]), F.col(name)), F.lit(0.0))
        first += size
    scored = loss_features(score)
    return scored.withColumn("loss_probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)))


# Forecasting ---------------------------------------------------------------------


def monthly_forecast(clean: DataFrame, by: str = "category", horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months of sales per ``by`` value, by seasonal naive with trend.

    A month's forecast is the same month a year earlier times the ratio of the latest
    twelve months' sales to the twelve before them (1 when that base is not positive).
    The history is the monthly aggregate, so the work after the first ``groupBy`` is
    over one row per value and month.
    """
    month = F.trunc("order_date", "month")
    monthly = (
        clean.where(F.col(by).isNotNull() & F.col("order_date").isNotNull())
        .groupBy(by, month.alias("month"))
        .agg(F.sum("sale_price").cast("double").alias("sales"))
    )
    last = monthly.agg(F.max("month")).first()[0]
    if last is None:
        return clean.sparkSession.createDataFrame(
            [], f"{by} string, forecast_month string, forecast_sales double, same_month_last_year double, trend double"
        )
    recent = F.col("month") > F.add_months(F.lit(last), -12)
    before = (F.col("month") <= F.add_months(F.lit(last), -12)) & (F.col("month") > F.add_months(F.lit(last), -24))
    trend = monthly.groupBy(by).agg(
        F.sum(F.when(recent, F.col("sales"))).alias("_recent"), F.sum(F.when(before, F.col("sales"))).alias("_before")
    ).select(by, F.when(F.col("_before") > 0, F.coalesce(F.col("_recent"), F.lit(0.0)) / F.col("_before")).otherwise(F.lit(1.0)).alias("trend"))
    targets = (
        trend.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("month", F.add_months(F.lit(last), F.col("step")))
        .withColumn("_base_month", F.add_months(F.col("month"), -12))
    )
    base = monthly.select(by, F.col("month").alias("_base_month"), F.col("sales").alias("same_month_last_year"))
    return (
        targets.join(base, [by, "_base_month"], "left")
        .select(
            by,
            year_month(F.col("month")).alias("forecast_month"),
            (F.coalesce(F.col("same_month_last_year"), F.lit(0.0)) * F.col("trend")).alias("forecast_sales"),
            "same_month_last_year",
            "trend",
        )
        .orderBy(by, "forecast_month")
    )
