"""Visits: the purchases that a shopper makes without a long break."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmill.functions.scalars import cents, from_cents
from gridmill.operators.relational import bounded_broadcast
from gridmill.sources.tables import read_table


def shopper_visits(purchases: DataFrame, products: DataFrame, minutes: int = 30) -> DataFrame:
    """Each shopper's visits: first and last purchase, number of purchases and total spent.

    A purchase at most ``minutes`` after the shopper's previous one belongs to the
    same visit, however long that lasts.  Purchases without a shopper or a time are
    left out; those of unknown or unpriced products count but add no money, and
    ``total_spent`` is null if nothing in the visit has a price.

    Purchases within one slot of ``minutes`` always share a visit.  Each task
    therefore first adds up the purchases of a slot, and only slots are put in
    order: a busy shopper has no more of them than the time covered allows.
    A slot is told by its start alone, which keeps the shuffled rows narrow.
    """
    prices = bounded_broadcast(products.select("product_id", cents("product_price").alias("cents")))
    slots = (purchases.filter(F.col("customer_id").isNotNull()).join(prices, "product_id", "left")
             .groupBy("customer_id", F.window("purchased_at", f"{minutes} minutes")["start"].alias("slot"))
             .agg(F.min("purchased_at").alias("started_at"), F.max("purchased_at").alias("ended_at"),
                  F.count(F.lit(1)).alias("purchases"), F.sum("cents").alias("cents")))
    in_order = Window.partitionBy("customer_id").orderBy("started_at")
    pause = F.col("started_at") - F.lag("ended_at").over(in_order)
    opens = F.coalesce(pause > F.make_dt_interval(mins=F.lit(minutes)), F.lit(True))
    return (slots.withColumn("opens", opens.cast("long")).withColumn("visit", F.sum("opens").over(in_order))
            .groupBy("customer_id", "visit")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum("purchases").alias("purchases"), from_cents(F.sum("cents")).alias("total_spent"))
            .drop("visit"))


def shopper_visits_query(spark: SparkSession, root: str) -> DataFrame:
    """Visits over a folder of tables; times are reported as timestamps in the session time zone."""
    visits = shopper_visits(read_table(spark, root, "purchases"), read_table(spark, root, "products"))
    return visits.withColumns({c: F.col(c).cast("timestamp") for c in ("started_at", "ended_at")})


SHOPPER_VISITS_SQL = """
WITH u AS (
  SELECT customer_id, purchased_at, CAST(p.product_price AS DECIMAL(18, 2)) AS price,
         lag(purchased_at) OVER (PARTITION BY customer_id ORDER BY purchased_at) AS previous
  FROM purchases LEFT JOIN products p USING (product_id)
  WHERE customer_id IS NOT NULL AND purchased_at IS NOT NULL),
v AS (
  SELECT *, sum(CASE WHEN purchased_at <= previous + INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
            OVER (PARTITION BY customer_id ORDER BY purchased_at RANGE UNBOUNDED PRECEDING) AS visit
  FROM u)
SELECT customer_id, min(purchased_at) AS started_at, max(purchased_at) AS ended_at, count(*) AS purchases,
       CAST(sum(price) AS DOUBLE) AS total_spent
FROM v GROUP BY customer_id, visit
"""
