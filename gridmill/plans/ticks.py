"""Jobs over the stock tick table (date text key, float value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.functions.scalars import square_root
from gridmill.operators.aggregate import count_rows
from gridmill.sources.tables import read_table


def count_ticks(ticks: DataFrame) -> DataFrame:
    """Total rows, repeats and null values included; 0 for an empty table."""
    return count_rows(ticks.select(F.lit(1).alias("one")), "rows")


def tick_value_roots(ticks: DataFrame) -> DataFrame:
    """Every non-null value widened to double, packed with its square root (NaN when negative)."""
    return (ticks.filter(F.col("value").isNotNull())
            .select("date", F.col("value").cast("double").alias("value"), square_root("value").alias("root")))


def approx_tick_quantiles(ticks: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median and 90th percentile of the values of each date text.

    ``percentile_approx`` keeps a mergeable quantile summary per date in each
    task, so a date holding a tenth of all rows is still summarised in parallel;
    the rank error is at most n / ``accuracy`` and results are actual values.
    The summary grows with ``accuracy``: the default keeps the rank error at
    0.1% of n while each per-date summary stays a few kilobytes.
    """
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9], accuracy)
    return (ticks.filter(F.col("value").isNotNull())
            .groupBy("date").agg(q.alias("q"))
            .select("date", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def count_ticks_query(spark: SparkSession, root: str) -> DataFrame:
    return count_ticks(read_table(spark, root, "stock_ticks"))


def tick_value_roots_query(spark: SparkSession, root: str) -> DataFrame:
    return tick_value_roots(read_table(spark, root, "stock_ticks"))


def approx_tick_quantiles_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_tick_quantiles(read_table(spark, root, "stock_ticks"))


COUNT_TICKS_SQL = "SELECT count(*) AS rows FROM stock_ticks"

TICK_VALUE_ROOTS_SQL = """
SELECT date, CAST(value AS DOUBLE) AS value,
       CASE WHEN value < 0 THEN 'NaN'::DOUBLE ELSE sqrt(CAST(value AS DOUBLE)) END AS root
FROM stock_ticks WHERE value IS NOT NULL
"""
