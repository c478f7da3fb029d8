"""What shoppers buy together, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmill.operators.relational import bounded_broadcast
from gridmill.session import work_path
from gridmill.sources.sinks import write_table
from gridmill.sources.tables import read_table


def repeat_purchase_cohorts(purchases: DataFrame) -> DataFrame:
    """Of the shoppers who first bought in a month, how many bought ``months_later``.

    Each task reduces a shopper to the set of months in which they bought, so a
    busy shopper costs one small row per task.  Purchases without a shopper or a
    time are left out.
    """
    months = (purchases.filter("customer_id IS NOT NULL AND purchased_at IS NOT NULL")
              .groupBy("customer_id").agg(F.collect_set(F.trunc("purchased_at", "month")).alias("months")))
    number = lambda day: F.year(day) * 12 + F.month(day)
    counts = (months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
              .groupBy("cohort", (number("month") - number("cohort")).alias("months_later"))
              .agg(F.count(F.lit(1)).alias("shoppers")))
    whole = F.max(F.when(F.col("months_later") == 0, F.col("shoppers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("share", F.col("shoppers") / whole)


def products_bought_together(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """For each pair of product names: shoppers who bought both, shares of each name's buyers, and lift over chance.

    Names are compared in lower case without outer spaces.  Every shopper counts
    once for a name.  The names of each shopper are written once and joined with
    themselves; adaptive execution splits that join for shoppers with very many
    names, and each task adds up its pairs before they are shuffled.
    """
    spark = purchases.sparkSession
    names = products.select("product_id", F.lower(F.trim("product_name")).alias("name"))
    path = write_table(purchases.filter("customer_id IS NOT NULL AND product_id IS NOT NULL")
                       .join(bounded_broadcast(names), "product_id").select("customer_id", "name").distinct(),
                       work_path(spark, "prepared", "baskets"))
    baskets = spark.read.parquet(path)
    everyone = baskets.agg(F.count_distinct("customer_id")).first()[0]
    buyers = bounded_broadcast(baskets.filter("name IS NOT NULL").groupBy("name").agg(F.count(F.lit(1)).alias("buyers")))
    side = lambda table, end: table.withColumnsRenamed({"name": f"product_{end}", "buyers": f"buyers_{end}"})
    pairs = (side(baskets, "a").join(side(baskets, "b"), "customer_id").filter("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("shoppers")))
    return (pairs.join(side(buyers, "a"), "product_a").join(side(buyers, "b"), "product_b")
            .select("product_a", "product_b", "shoppers",
                    (F.col("shoppers") / F.col("buyers_a")).alias("share_of_a"),
                    (F.col("shoppers") / F.col("buyers_b")).alias("share_of_b"),
                    (F.col("shoppers").cast("double") * everyone / (F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("lift")))


def repeat_purchase_cohorts_query(spark: SparkSession, root: str) -> DataFrame:
    return repeat_purchase_cohorts(read_table(spark, root, "purchases"))


def products_bought_together_query(spark: SparkSession, root: str) -> DataFrame:
    return products_bought_together(read_table(spark, root, "purchases"), read_table(spark, root, "products"))


REPEAT_PURCHASE_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', purchased_at) AS DATE) AS month
           FROM purchases WHERE customer_id IS NOT NULL AND purchased_at IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY customer_id),
n AS (SELECT cohort, count(*) AS size FROM c GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later, count(*) AS shoppers, count(*) / any_value(size) AS share
FROM m JOIN c USING (customer_id) JOIN n USING (cohort) GROUP BY cohort, month
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT u.customer_id, lower(trim(p.product_name)) AS name
           FROM purchases u JOIN products p USING (product_id) WHERE u.customer_id IS NOT NULL),
n AS (SELECT name, count(*) AS buyers FROM b GROUP BY name),
pairs AS (SELECT x.name AS a, y.name AS b, count(*) AS shoppers
          FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.name < y.name GROUP BY x.name, y.name)
SELECT a, b, shoppers, shoppers / na.buyers AS share_of_a, shoppers / nb.buyers AS share_of_b,
       shoppers * (SELECT count(DISTINCT customer_id) FROM b)::DOUBLE / (na.buyers * nb.buyers) AS lift
FROM pairs JOIN n na ON na.name = a JOIN n nb ON nb.name = b
"""
