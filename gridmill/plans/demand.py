"""What the next 30 days will bring, learned from past purchases: demand for products, and shoppers who return.

Both models learn from the past as it looked 30 days before the cutoff, when what
came next is known, and are then applied to the past as it looks at the cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.session import work_path
from gridmill.sources.sinks import write_table
from gridmill.sources.tables import read_table

CUTOFF = dt.datetime(2026, 6, 1)
PERIODS = 4


def _between(start: dt.datetime, end: dt.datetime) -> Column:
    return (F.col("purchased_at") >= F.lit(start)) & (F.col("purchased_at") < F.lit(end))


def purchase_periods(purchases: DataFrame, key: str, cutoff: dt.datetime, days: int = 30) -> DataFrame:
    """Purchases of each ``key`` in periods of ``days`` before ``cutoff``: ``period_0`` is the last, ``period_1`` the one before.

    One pass reads the purchases, each task adds up its own, and the result is
    written, since fitting reads it many times.  ``last`` is the time of the last
    purchase, and ``last_earlier`` that of the last one before ``period_0``.
    """
    edges = [cutoff - dt.timedelta(days=days * i) for i in range(PERIODS + 2)]
    at = F.col("purchased_at")
    counts = (purchases.filter(F.col(key).isNotNull() & (at < F.lit(cutoff))).groupBy(key)
              .agg(*[F.count_if(_between(edges[i + 1], edges[i])).alias(f"period_{i}") for i in range(PERIODS + 1)],
                   F.max(at).alias("last"), F.max(F.when(at < F.lit(edges[1]), at)).alias("last_earlier")))
    return purchases.sparkSession.read.schema(counts.schema).parquet(
        write_table(counts, work_path(purchases.sparkSession, "prepared", "purchase_periods")))


def product_demand_forecast(purchases: DataFrame, products: DataFrame, cutoff: dt.datetime = CUTOFF, days: int = 30) -> DataFrame:
    """For each product, its purchases in the ``days`` before ``cutoff`` and the number expected in the ``days`` after it.

    A linear model weighs a product's last four periods, so one lucky month counts
    for less than steady sales.  It learns from all products, those never bought
    included.  Purchases without a known product are ignored.
    """
    names = [f"period_{i}" for i in range(PERIODS + 1)]
    counts = products.select("product_id").join(purchase_periods(purchases, "product_id", cutoff, days), "product_id", "left").fillna(0, names)
    lags = lambda first: [F.col(f"period_{first + i}").cast("double").alias(f"lag_{i}") for i in range(PERIODS)]
    model = Pipeline(stages=[VectorAssembler(inputCols=[f"lag_{i}" for i in range(PERIODS)], outputCol="features"),
                             LinearRegression(labelCol="bought", predictionCol="expected", solver="normal", regParam=0.01)])
    past = counts.select(F.col("period_0").cast("double").alias("bought"), *lags(1))
    now = counts.select("product_id", F.col("period_0").alias("last_30_days"), *lags(0))
    if past.isEmpty():
        return now.select("product_id", "last_30_days", F.lit(0.0).alias("forecast"))
    return model.fit(past).transform(now).select("product_id", "last_30_days", F.greatest("expected", F.lit(0.0)).alias("forecast"))


def next_month_buyers(purchases: DataFrame, cutoff: dt.datetime = CUTOFF, days: int = 30) -> DataFrame:
    """For each shopper who bought before ``cutoff``, the probability of buying again in the ``days`` after it.

    A logistic regression weighs how much the shopper bought in each of the last
    four periods and how long ago the last purchase was.  If nobody bought before
    the last period there is nothing to learn from, and all get one half.
    """
    counts = purchase_periods(purchases, "customer_id", cutoff, days)
    start = cutoff - dt.timedelta(days=days)

    def signs(first: int, last: str, end: dt.datetime) -> list[Column]:
        idle = F.datediff(F.lit(end.date()), F.col(last)).cast("double")
        return [*[F.log1p(f"period_{first + i}").alias(f"lag_{i}") for i in range(PERIODS)], F.log1p(F.greatest(idle, F.lit(0.0))).alias("idle")]

    past = counts.filter("last_earlier IS NOT NULL").select((F.col("period_0") > 0).cast("double").alias("returned"), *signs(1, "last_earlier", start))
    now = counts.select("customer_id", *signs(0, "last", cutoff))
    if past.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("probability"))
    model = Pipeline(stages=[VectorAssembler(inputCols=[*[f"lag_{i}" for i in range(PERIODS)], "idle"], outputCol="features"),
                             LogisticRegression(labelCol="returned", regParam=0.001)])
    return model.fit(past).transform(now).select("customer_id", F.get(vector_to_array("probability"), 1).alias("probability"))


def product_demand_forecast_query(spark: SparkSession, root: str) -> DataFrame:
    return product_demand_forecast(read_table(spark, root, "purchases"), read_table(spark, root, "products"))


def next_month_buyers_query(spark: SparkSession, root: str) -> DataFrame:
    return next_month_buyers(read_table(spark, root, "purchases"))
