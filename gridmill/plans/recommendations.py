"""What each shopper is most likely to buy next, learned from past purchases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.models.recommend import dense_numbers, fit_preferences, top_new_items
from gridmill.operators.relational import bounded_broadcast
from gridmill.session import work_path
from gridmill.sources.sinks import write_table
from gridmill.sources.tables import read_table


def product_recommendations(purchases: DataFrame, products: DataFrame, cutoff: dt.datetime, k: int = 10) -> DataFrame:
    """The ``k`` products that each shopper has not bought before ``cutoff`` and is most likely to buy next.

    Only earlier purchases of known products count, and repeated ones strengthen a
    preference.  Every shopper with such a purchase gets ``k`` products that someone
    bought, or as many as there are.  Returns ``customer_id``, ``rank`` from 1,
    ``product_id`` and ``score``, the predicted preference.
    """
    spark = purchases.sparkSession
    known = purchases.filter(F.col("purchased_at") < F.lit(cutoff)).filter("customer_id IS NOT NULL AND product_id IS NOT NULL")
    bought = (known.join(bounded_broadcast(products.select("product_id").distinct()), "product_id", "left_semi")
              .groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).cast("float").alias("times")))
    path = write_table(bought, work_path(spark, "tables", "bought"))
    bought = spark.read.parquet(path)
    if bought.isEmpty():
        return bought.select("customer_id", F.lit(0).alias("rank"), "product_id", F.lit(0.0).alias("score"))
    shoppers, items = dense_numbers(bought, "customer_id", "shopper"), dense_numbers(bought, "product_id", "item")
    path = write_table(bought.join(shoppers, "customer_id").join(items, "product_id").select("shopper", "item", "times"), work_path(spark, "tables", "preferences"))
    counts = spark.read.parquet(path)
    best = top_new_items(fit_preferences(counts, "shopper", "item", "times"), counts, "shopper", "item", k)
    # The search meets every part of the shoppers with every part of the products.  That is worth doing once, so the result is written.
    path = write_table(best.join(shoppers, "shopper").join(items, "item")
                       .select("customer_id", F.col("rank").cast("int").alias("rank"), "product_id", F.col("score").cast("double").alias("score")),
                       work_path(spark, "tables", "recommendations"))
    return spark.read.parquet(path)


def product_recommendations_query(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2026, 6, 1)) -> DataFrame:
    return product_recommendations(read_table(spark, root, "purchases"), read_table(spark, root, "products"), cutoff)
