"""Retail jobs over shoppers, products and purchases.

Scale notes.  ``purchases`` is the large fact table and is skewed: one shopper
can hold a tenth of all rows.  The spend jobs therefore first count purchases
per (customer_id, product_id) with a map-side partial aggregate, which turns the
hot shopper into at most one row per product, and only then join the shopper
dimension.  Names and prices are looked up after that, so the shoppers' shuffle
does not carry them.  The product catalogue is bounded, so it is broadcast after
a size check; the shopper table grows with the data and is joined by shuffle.
Money is summed as whole cents in a long, which is exact and independent of row
order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.functions.scalars import cents, from_cents
from gridmill.operators.aggregate import distinct_count
from gridmill.operators.relational import (
    bounded_broadcast,
    filter_not_in,
    fits_broadcast,
    top_k,
)
from gridmill.operators.setops import replicate_rows
from gridmill.sources.sinks import write_table
from gridmill.sources.tables import read_table
from gridmill.session import work_path


def purchase_counts(purchases: DataFrame, keys: Sequence[str] = ("customer_id", "product_id")) -> DataFrame:
    """Purchases per key combination, rows with a null key dropped; identical rows all count."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return purchases.filter(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def priced_counts(purchases: DataFrame, products: DataFrame, people: DataFrame) -> DataFrame:
    """Per (customer_id, product_id): purchase count ``n``, name, price, price in cents and the columns of ``people``.

    ``people`` are joined before the catalogue: a shuffle for that join then moves
    only ids and counts, not a product name and two prices with every row.
    """
    catalogue = bounded_broadcast(products.select(
        "product_id", "product_name", "product_price", cents("product_price").alias("price_cents")))
    return purchase_counts(purchases).join(people, "customer_id", "inner").join(catalogue, "product_id", "inner")


def customer_spend(shoppers: DataFrame, purchases: DataFrame, products: DataFrame,
                   keys: Sequence[str] = ("first_name", "product_name"),
                   broadcast_bytes: int | None = None) -> DataFrame:
    """Per shopper attribute and product attribute: purchases, highest price and total spent.

    Every purchase joins its shopper and product; null or unknown ids drop out.
    Groups use the values as stored, so shoppers sharing a first name merge.
    ``number_of_purchases`` counts joined rows with a non-null product name,
    ``most_exp_purchase`` is the highest price, ``total_spent`` the exact sum.

    When the shopper columns measure within the broadcast limits, both lookups
    are broadcast and each task joins and partially aggregates its purchases
    itself: one shuffle in all.  Otherwise purchases are first counted per
    (customer_id, product_id), so the shuffle join with the shoppers moves at
    most one narrow row per pair, however hot a shopper is.
    """
    people = shoppers.select("customer_id", *[k for k in keys if k in shoppers.columns])
    if fits_broadcast(people, max_bytes=broadcast_bytes):
        catalogue = bounded_broadcast(products.select(
            "product_id", "product_name", "product_price", cents("product_price").alias("price_cents")))
        joined = (purchases.filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
                  .select("customer_id", "product_id", F.lit(1).cast("long").alias("n"))
                  .join(catalogue, "product_id", "inner")
                  .join(F.broadcast(people), "customer_id", "inner"))
    else:
        joined = priced_counts(purchases, products, people)
    return (joined.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("product_name").isNotNull(), F.col("n"))), F.lit(0))
        .cast("long").alias("number_of_purchases"),
        F.max("product_price").alias("most_exp_purchase"),
        from_cents(F.sum(F.col("n") * F.col("price_cents"))).alias("total_spent"),
    ))


def customer_spend_copies(shoppers: DataFrame, purchases: DataFrame, products: DataFrame,
                          copies: int = 501) -> DataFrame:
    """Total spent per first name and product, every group row repeated ``copies`` times."""
    spend = customer_spend(shoppers, purchases, products).select("first_name", "product_name", "total_spent")
    return replicate_rows(spend, copies)


def product_revenue(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Per purchased product: number of purchases and exact revenue (null if all prices null)."""
    counts = purchase_counts(purchases, ["product_id"])
    catalogue = bounded_broadcast(products.select("product_id", cents("product_price").alias("price_cents")))
    return counts.join(catalogue, "product_id", "inner").select(
        "product_id",
        F.col("n").alias("purchases"),
        from_cents(F.col("n") * F.col("price_cents")).alias("revenue"),
    )


def top_spenders(shoppers: DataFrame, purchases: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` shoppers with the highest total spend, ties by smaller customer_id, ranked 1..k.

    Purchases are priced map-side against the broadcast catalogue and summed per
    shopper in one shuffle (partial sums per task, so a hot shopper costs one row
    per task); the shopper join then reuses that partitioning by customer_id.
    """
    catalogue = bounded_broadcast(products.select("product_id", cents("product_price").alias("price_cents")))
    valid = purchases.filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    per_customer = (valid.select("customer_id", "product_id").join(catalogue, "product_id", "inner")
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("purchases"),
                         F.coalesce(F.sum("price_cents"), F.lit(0)).alias("spent_cents")))
    named = per_customer.join(shoppers.select("customer_id", "last_name", "first_name"), "customer_id", "inner")
    best = top_k(named, "spent_cents", k, tie_break=[F.asc("customer_id")])
    from pyspark.sql import Window
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("spent_cents"), F.asc("customer_id"))).cast("int"))
    return ranked.select("rank", "customer_id", "last_name", "first_name",
                         F.col("purchases").cast("long").alias("purchases"),
                         from_cents(F.col("spent_cents")).alias("total_spent"))


def tag_purchases(purchases: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases with ``reason`` naming the first failed check, null for a valid row.

    Checks in order: null_customer, null_product, unknown_customer, unknown_product.
    Rows with a null id are tagged without a lookup and never enter the joins:
    in a shuffle join every null key would land on the same task.  Ids are unique
    in both lookups; without a step that removes repeats, adaptive execution can
    split the purchases of one busy shopper over many tasks.
    """
    with_ids = F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    missing = purchases.filter(~with_ids).select(
        *purchases.columns,
        F.when(F.col("customer_id").isNull(), F.lit("null_customer")).otherwise(F.lit("null_product"))
        .alias("reason"))
    known_customers = bounded_broadcast(
        shoppers.select("customer_id").withColumn("_known_customer", F.lit(True)))
    known_products = bounded_broadcast(
        products.select("product_id").withColumn("_known_product", F.lit(True)))
    looked_up = (purchases.filter(with_ids)
                 .join(known_customers, "customer_id", "left")
                 .join(known_products, "product_id", "left"))
    reason = (F.when(F.col("_known_customer").isNull(), F.lit("unknown_customer"))
              .when(F.col("_known_product").isNull(), F.lit("unknown_product")))
    return looked_up.select(*purchases.columns, reason.alias("reason")).unionByName(missing)


def quarantine_purchases(purchases: DataFrame, shoppers: DataFrame, products: DataFrame,
                         quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Validate purchases into a table at ``quarantine_path``; return (valid rows, quarantined rows).

    The checked rows are written once, valid ones (``passed=1``) apart from the
    others (``passed=0``), and both results read them there: no later step repeats
    the validation joins.
    """
    tagged = tag_purchases(purchases, shoppers, products).withColumn("passed", F.col("reason").isNull().cast("int"))
    write_table(tagged, quarantine_path, partition_by=["passed"])
    checked = purchases.sparkSession.read.schema(tagged.schema).parquet(quarantine_path)
    return checked.filter("passed = 1").drop("passed", "reason"), checked.filter("passed = 0").drop("passed")


def checked_customer_spend(shoppers: DataFrame, purchases: DataFrame, products: DataFrame,
                           quarantine_path: str) -> DataFrame:
    """Spend per first name and product over the valid purchases; the others go to ``quarantine_path``."""
    valid, _ = quarantine_purchases(purchases, shoppers, products, quarantine_path)
    return customer_spend(shoppers, valid, products)


def most_common_first_names(shoppers: DataFrame, n: int = 3) -> list[str]:
    """The ``n`` most frequent non-null first names (ties by name); a bounded collect."""
    rows = (shoppers.filter(F.col("first_name").isNotNull())
            .groupBy("first_name").count()
            .orderBy(F.desc("count"), F.asc("first_name")).limit(n).collect())
    return [r["first_name"] for r in rows]


def exclude_listed_names(shoppers: DataFrame, names: Sequence[str], ignore_case: bool = False) -> DataFrame:
    """Shoppers whose first name is not in ``names``; null first names are excluded."""
    return filter_not_in(shoppers, "first_name", names, ignore_case).select("customer_id", "first_name")


def approx_product_reach(purchases: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct shoppers per product, repeated purchases by one shopper counted once.

    Products are many and most hold few shoppers, so by default the count is
    exact (see :func:`distinct_count`): a per-product sketch per task would
    shuffle more than the distinct (product, shopper) pairs.  An exact count
    lies within any error bound; pass ``rsd`` for a HyperLogLog++ estimate.
    """
    return distinct_count(purchases.filter(F.col("product_id").isNotNull()), ["product_id"], "customer_id",
                          "distinct_shoppers", rsd)


def prefix_product_names(products: DataFrame, prefix: str = "word: ") -> DataFrame:
    """Every product name as ``prefix + name`` beside its product id; a null name stays null."""
    from gridmill.operators.mapping import prefix_values
    return prefix_values(products, "product_name", prefix, name="labelled", keep=["product_id"])


# ---------------------------------------------------------------------------
# Entry points over a folder of tables.

def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def customer_spend_query(spark: SparkSession, root: str) -> DataFrame:
    shoppers, purchases, products = _tables(spark, root, "shoppers", "purchases", "products")
    return customer_spend(shoppers, purchases, products)


def customer_spend_copies_query(spark: SparkSession, root: str) -> DataFrame:
    shoppers, purchases, products = _tables(spark, root, "shoppers", "purchases", "products")
    return customer_spend_copies(shoppers, purchases, products)


def product_revenue_query(spark: SparkSession, root: str) -> DataFrame:
    purchases, products = _tables(spark, root, "purchases", "products")
    return product_revenue(purchases, products)


def top_spenders_query(spark: SparkSession, root: str) -> DataFrame:
    shoppers, purchases, products = _tables(spark, root, "shoppers", "purchases", "products")
    return top_spenders(shoppers, purchases, products)


def orphan_purchases_query(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined purchases; purchase times are reported as timestamps in the session time zone."""
    shoppers, purchases, products = _tables(spark, root, "shoppers", "purchases", "products")
    _, rejected = quarantine_purchases(purchases, shoppers, products, work_path(spark, "quarantine", "purchases"))
    return rejected.withColumn("purchased_at", F.col("purchased_at").cast("timestamp"))


def checked_customer_spend_query(spark: SparkSession, root: str) -> DataFrame:
    shoppers, purchases, products = _tables(spark, root, "shoppers", "purchases", "products")
    return checked_customer_spend(shoppers, purchases, products, work_path(spark, "quarantine", "purchases"))


def exclude_listed_names_query(spark: SparkSession, root: str, ignore_case: bool = False) -> DataFrame:
    shoppers = read_table(spark, root, "shoppers")
    names = [n.upper() for n in most_common_first_names(shoppers, 3)]
    return exclude_listed_names(shoppers, names, ignore_case)


def exclude_listed_names_ignore_case_query(spark: SparkSession, root: str) -> DataFrame:
    return exclude_listed_names_query(spark, root, ignore_case=True)


def approx_product_reach_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_product_reach(read_table(spark, root, "purchases"))


def prefix_product_names_query(spark: SparkSession, root: str) -> DataFrame:
    return prefix_product_names(read_table(spark, root, "products"))


# ---------------------------------------------------------------------------
# SQL stating the expected results, over tables registered under their names.

CUSTOMER_SPEND_SQL = """
SELECT s.first_name, p.product_name,
       count(p.product_name) AS number_of_purchases,
       max(p.product_price) AS most_exp_purchase,
       CAST(sum(CAST(p.product_price AS DECIMAL(18, 2))) AS DOUBLE) AS total_spent
FROM purchases u
JOIN shoppers s ON u.customer_id = s.customer_id
JOIN products p ON u.product_id = p.product_id
GROUP BY s.first_name, p.product_name
"""

CUSTOMER_SPEND_COPIES_SQL = """
WITH spend AS (
  SELECT s.first_name, p.product_name,
         CAST(sum(CAST(p.product_price AS DECIMAL(18, 2))) AS DOUBLE) AS total_spent
  FROM purchases u
  JOIN shoppers s ON u.customer_id = s.customer_id
  JOIN products p ON u.product_id = p.product_id
  GROUP BY s.first_name, p.product_name)
SELECT first_name, product_name, total_spent FROM spend, range(501)
"""

# The copies job grouped back to distinct rows: each group must appear exactly 501 times.
CUSTOMER_SPEND_COPY_COUNTS_SQL = """
SELECT s.first_name, p.product_name,
       CAST(sum(CAST(p.product_price AS DECIMAL(18, 2))) AS DOUBLE) AS total_spent, 501 AS copies
FROM purchases u
JOIN shoppers s ON u.customer_id = s.customer_id
JOIN products p ON u.product_id = p.product_id
GROUP BY s.first_name, p.product_name
"""

PRODUCT_REVENUE_SQL = """
SELECT p.product_id, count(*) AS purchases,
       CAST(sum(CAST(p.product_price AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM purchases u JOIN products p ON u.product_id = p.product_id
GROUP BY p.product_id
"""

TOP_SPENDERS_SQL = """
WITH spend AS (
  SELECT s.customer_id, s.last_name, s.first_name, count(*) AS purchases,
         CAST(coalesce(sum(CAST(p.product_price AS DECIMAL(18, 2))), 0) AS DOUBLE) AS total_spent
  FROM purchases u
  JOIN shoppers s ON u.customer_id = s.customer_id
  JOIN products p ON u.product_id = p.product_id
  GROUP BY s.customer_id, s.last_name, s.first_name)
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS rank,
       customer_id, last_name, first_name, purchases, total_spent
FROM spend
ORDER BY total_spent DESC, customer_id
LIMIT 20
"""

ORPHAN_PURCHASES_SQL = """
SELECT u.customer_id, u.product_id, u.purchased_at,
       CASE WHEN u.customer_id IS NULL THEN 'null_customer'
            WHEN u.product_id IS NULL THEN 'null_product'
            WHEN u.customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL) THEN 'unknown_customer'
            ELSE 'unknown_product' END AS reason
FROM purchases u
WHERE u.customer_id IS NULL OR u.product_id IS NULL
   OR u.customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
   OR u.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
"""

EXCLUDE_LISTED_NAMES_SQL = """
WITH listed AS (
  SELECT upper(first_name) AS name FROM shoppers WHERE first_name IS NOT NULL
  GROUP BY first_name ORDER BY count(*) DESC, first_name LIMIT 3)
SELECT customer_id, first_name FROM shoppers
WHERE first_name IS NOT NULL AND first_name NOT IN (SELECT name FROM listed)
"""

EXCLUDE_LISTED_NAMES_IGNORE_CASE_SQL = """
WITH listed AS (
  SELECT lower(upper(first_name)) AS name FROM shoppers WHERE first_name IS NOT NULL
  GROUP BY first_name ORDER BY count(*) DESC, first_name LIMIT 3)
SELECT customer_id, first_name FROM shoppers
WHERE first_name IS NOT NULL AND lower(first_name) NOT IN (SELECT name FROM listed)
"""

PREFIX_PRODUCT_NAMES_SQL = """
SELECT product_id, 'word: ' || product_name AS labelled FROM products
"""

# Exact distinct shoppers per product; the estimate must stay within its error bound of this.
PRODUCT_REACH_EXACT_SQL = """
SELECT product_id, count(DISTINCT customer_id) AS distinct_shoppers
FROM purchases WHERE product_id IS NOT NULL GROUP BY product_id
"""
