"""A stored table of daily sales that stays current as purchases arrive load by load.

The store is partitioned by day.  A load merges its purchases with the newest
counts of the days it touches, and writes these days anew into a folder of its
own; it never reads or writes any other day.  One row in the list of loads then
publishes them, so a load that fails half-way leaves no trace in the results and
can simply be run again.  Loads run one at a time.  Earlier versions of a day stay
in the store until its keeper expires them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.functions.scalars import cents, from_cents
from gridmill.operators.relational import bounded_broadcast
from gridmill.plans.retail import quarantine_purchases
from gridmill.session import work_path
from gridmill.sources.files import literal_table
from gridmill.sources.sinks import write_table
from gridmill.sources.tables import read_table

LOADS = "number int, load string, attempt string"
SHOPPER_DAYS = "customer_id long, purchases long, cents long, attempt string, day date"
TOTALS = "day date, purchases long, shoppers long, cents long, attempt string"


def _loads(spark: SparkSession, store: str) -> DataFrame:
    """The published loads of a store; a new store gets an empty list."""
    write_table(literal_table(spark, [], LOADS), f"{store}/loads", mode="ignore")
    return spark.read.schema(LOADS).parquet(f"{store}/loads")


def _newest(spark: SparkSession, store: str, loads: DataFrame) -> DataFrame:
    """The totals of each day from the last published load that touched it, and the ``attempt`` that wrote them."""
    totals = spark.read.schema(TOTALS).parquet(f"{store}/totals").join(F.broadcast(loads), "attempt")
    return totals.groupBy("day").agg(F.max_by(F.struct("purchases", "shoppers", "cents", "attempt"), "number").alias("t")).select("day", "t.*")


def stored_days(spark: SparkSession, store: str, versions: dict[dt.date, str]) -> DataFrame:
    """Counts per shopper of the given days, each as its load wrote it; no other folder is opened."""
    folders = [f"{store}/shopper_days/attempt={attempt}/day={day}" for day, attempt in versions.items()]
    reader = spark.read.schema(SHOPPER_DAYS).option("basePath", f"{store}/shopper_days")
    return reader.parquet(*folders) if folders else literal_table(spark, [], SHOPPER_DAYS)


def add_load(purchases: DataFrame, shoppers: DataFrame, products: DataFrame, store: str, load: str) -> bool:
    """Add a load's valid purchases to ``store`` and renew the totals of their days, however late they are.

    Purchases with a missing or unknown id are set aside in the store, with the
    reason.  Returns false, and changes nothing, if a load of that name was added before.
    """
    spark, attempt = purchases.sparkSession, uuid.uuid4().hex
    loads = _loads(spark, store)
    if loads.filter(F.col("load") == load).limit(1).count():
        return False
    valid, _ = quarantine_purchases(purchases, shoppers, products, f"{store}/checked/attempt={attempt}")
    prices = bounded_broadcast(products.select("product_id", cents("product_price").alias("cents")))
    arrived_path = write_table(valid.filter("purchased_at IS NOT NULL").join(prices, "product_id")
                               .groupBy(F.to_date("purchased_at").alias("day"), "customer_id")
                               .agg(F.count(F.lit(1)).alias("purchases"), F.sum("cents").alias("cents")), f"{store}/arrived/attempt={attempt}")
    arrived = spark.read.schema("day date, customer_id long, purchases long, cents long").parquet(arrived_path)
    days = [r.day for r in arrived.select("day").distinct().collect()]
    known = {} if loads.isEmpty() else {r.day: r.attempt for r in _newest(spark, store, loads).filter(F.col("day").isin(days)).collect()}
    merged = (arrived.unionByName(stored_days(spark, store, known).drop("attempt"))
              .groupBy("day", "customer_id").agg(F.sum("purchases").alias("purchases"), F.sum("cents").alias("cents")))
    # Rebalancing gives each day few files, and splits a day that is too large for one task.
    path = write_table(merged.hint("rebalance", "day"), f"{store}/shopper_days/attempt={attempt}", partition_by=["day"])
    write_table(spark.read.schema("customer_id long, purchases long, cents long, day date").parquet(path).groupBy("day")
                .agg(F.sum("purchases").alias("purchases"), F.count(F.lit(1)).alias("shoppers"), F.sum("cents").alias("cents")),
                f"{store}/totals/attempt={attempt}")
    write_table(literal_table(spark, [(loads.count() + 1, load, attempt)], LOADS), f"{store}/loads", mode="append")
    return True


def daily_sales(spark: SparkSession, store: str) -> DataFrame:
    """Purchases, distinct shoppers and revenue of each day, as of the last load that touched it.

    Revenue is exact in cents, and null for a day without any known price.
    """
    loads = _loads(spark, store)
    if loads.isEmpty():
        return literal_table(spark, [], "day date, purchases long, shoppers long, revenue double")
    return _newest(spark, store, loads).select("day", "purchases", "shoppers", from_cents(F.col("cents")).alias("revenue"))


def daily_sales_query(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Add a folder of purchases to the stored daily sales as a load named by its path, and return all days.

    The store lies in ``state``, where later loads go on; without it, in a new folder.
    """
    store = state.rstrip("/") if state else work_path(spark, "daily_sales")
    add_load(*(read_table(spark, root, t) for t in ("purchases", "shoppers", "products")), store, root.rstrip("/"))
    return daily_sales(spark, store)


DAILY_SALES_SQL = """
SELECT CAST(u.purchased_at AS DATE) AS day, count(*) AS purchases, count(DISTINCT u.customer_id) AS shoppers,
       CAST(sum(CAST(p.product_price AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM purchases u JOIN shoppers s ON u.customer_id = s.customer_id JOIN products p ON u.product_id = p.product_id
WHERE u.purchased_at IS NOT NULL GROUP BY 1
"""
