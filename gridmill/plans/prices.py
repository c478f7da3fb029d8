"""A stored history of product prices, kept up to date by price lists, and what purchases were worth by it.

Each price list replaces the one before.  Loading a list compares it with the
periods that were open until then, and writes the periods that it ends and those
now open into a folder of its own; ended periods are never read or written again.
One row in the table of lists then publishes the folder, so a load that fails
half-way leaves no trace and can simply be run again.  Loads run one at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.functions.scalars import cents, from_cents
from gridmill.sources.files import literal_table
from gridmill.sources.sinks import write_table

LISTS = "list date, attempt string"
PERIODS = "product_id long, valid_from date, valid_to date, price double"


def _lists(spark: SparkSession, store: str) -> list:
    """The published lists of a store, oldest first; one small row for each list."""
    write_table(literal_table(spark, [], LISTS), f"{store}/lists", mode="ignore")
    return sorted(spark.read.schema(LISTS).parquet(f"{store}/lists").collect())


def _periods(spark: SparkSession, store: str, folders: list[str]) -> DataFrame:
    if not folders:
        return literal_table(spark, [], PERIODS)
    return spark.read.schema(PERIODS).parquet(*[f"{store}/periods/{f}" for f in folders])


def load_price_list(products: DataFrame, store: str, day: dt.date) -> bool:
    """Bring the price history in ``store`` up to date with the list that holds from ``day`` on.

    ``products`` has one row for each ``product_id``, with its ``product_price``.  A
    null price is a price like any other: it lasts until the product gets one.
    Returns false, and changes nothing, if the list of that day was loaded before.
    Lists come in order of their days; one that is older than the last is refused.
    """
    spark = products.sparkSession
    lists = _lists(spark, store)
    if day in [x.list for x in lists]:
        return False
    if lists and day < lists[-1].list:
        raise ValueError(f"the history already holds a later price list, of {lists[-1].list}")
    until_now = _periods(spark, store, [f"{lists[-1].attempt}/open"] if lists else [])
    listed = products.filter("product_id IS NOT NULL").select("product_id", F.col("product_price").alias("new_price"), F.lit(True).alias("listed"))
    both = until_now.join(listed, "product_id", "full")
    stays = F.coalesce(F.col("listed") & F.col("valid_from").isNotNull() & F.col("price").eqNullSafe(F.col("new_price")), F.lit(False))
    # A changed price ends one period and opens another, so a product gives up to two rows.
    old = F.struct("valid_from", F.when(~stays, F.lit(day)).alias("valid_to"), "price")
    new = F.struct(F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.col("new_price").alias("price"))
    rows = F.array_compact(F.array(F.when(F.col("valid_from").isNotNull(), old), F.when(F.col("listed") & ~stays, new)))
    attempt = uuid.uuid4().hex
    path = write_table(both.select("product_id", F.inline(rows)), f"{store}/compared/{attempt}")
    compared = spark.read.schema(PERIODS).parquet(path)
    write_table(compared.filter("valid_to IS NULL"), f"{store}/periods/{attempt}/open")
    write_table(compared.filter("valid_to IS NOT NULL"), f"{store}/periods/{attempt}/ended")
    write_table(literal_table(spark, [(day, attempt)], LISTS), f"{store}/lists", mode="append")
    return True


def price_history(spark: SparkSession, store: str) -> DataFrame:
    """Every period of every product: ``product_id``, ``valid_from``, ``valid_to`` (null while it lasts) and ``price``."""
    lists = _lists(spark, store)
    return _periods(spark, store, [f"{x.attempt}/ended" for x in lists] + [f"{x.attempt}/open" for x in lists[-1:]])


def valued_history(periods: DataFrame, purchases: DataFrame) -> DataFrame:
    """Price periods with the number of purchases made in each, and their revenue at its price.

    Periods change at midnight, so purchases are first counted by product and day:
    a popular product joins its periods with one row a day.
    """
    sold = (purchases.filter("product_id IS NOT NULL AND purchased_at IS NOT NULL")
            .groupBy(F.col("product_id").alias("sold_id"), F.to_date("purchased_at").alias("day")).agg(F.count(F.lit(1)).alias("n")))
    within = ((F.col("sold_id") == F.col("product_id")) & (F.col("day") >= F.col("valid_from"))
              & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to"))))
    return (periods.join(sold, within, "left").groupBy("product_id", "valid_from", "valid_to", "price")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("purchases"))
            .withColumn("revenue", from_cents(cents("price") * F.col("purchases"))))
