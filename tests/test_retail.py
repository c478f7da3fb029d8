import pytest
from pyspark.sql import functions as F

from gridmill.plans import baskets, retail
from tests.oracle import assert_same_rows, duck_rows

ORACLE_CASES = [
    (retail.customer_spend_query, retail.CUSTOMER_SPEND_SQL),
    (retail.checked_customer_spend_query, retail.CUSTOMER_SPEND_SQL),
    (retail.product_revenue_query, retail.PRODUCT_REVENUE_SQL),
    (baskets.products_bought_together_query, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (baskets.repeat_purchase_cohorts_query, baskets.REPEAT_PURCHASE_COHORTS_SQL),
    (retail.top_spenders_query, retail.TOP_SPENDERS_SQL),
    (retail.orphan_purchases_query, retail.ORPHAN_PURCHASES_SQL),
    (retail.exclude_listed_names_query, retail.EXCLUDE_LISTED_NAMES_SQL),
    (retail.exclude_listed_names_ignore_case_query, retail.EXCLUDE_LISTED_NAMES_IGNORE_CASE_SQL),
    (retail.prefix_product_names_query, retail.PREFIX_PRODUCT_NAMES_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("tables", ["sf0001", "odd_root"])
def test_copies_match_sql(spark, request, tables):
    root = request.getfixturevalue(tables)
    copies = retail.customer_spend_copies_query(spark, root)
    counted = copies.groupBy(*copies.columns).count()
    assert_same_rows(counted, root, retail.CUSTOMER_SPEND_COPY_COUNTS_SQL)


def test_spend_on_odd_tables(spark, odd_root):
    root = odd_root
    assert_same_rows(retail.customer_spend_query(spark, root), root, retail.CUSTOMER_SPEND_SQL)
    assert_same_rows(retail.orphan_purchases_query(spark, root), root, retail.ORPHAN_PURCHASES_SQL)
    assert_same_rows(baskets.products_bought_together_query(spark, root), root, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL)
    assert_same_rows(baskets.repeat_purchase_cohorts_query(spark, root), root, baskets.REPEAT_PURCHASE_COHORTS_SQL)


def _small_inputs(spark):
    shoppers = spark.createDataFrame(
        [(1, "Smith", "Ann", None), (2, "Jones", "Ann ", "x.org"), (3, "Lee", None, "y.org"), (4, "Kim", "Bo", None)],
        "customer_id long, last_name string, first_name string, favorite_website string")
    products = spark.createDataFrame(
        [(10, "pen", 1.10, None, "u"), (11, "cup", 2.20, None, "u"), (12, "pen", None, None, "u"),
         (13, "ink", 0.10, None, "u")],
        "product_id long, product_name string, product_price double, published_on date, url string")
    purchases = spark.createDataFrame(
        [(1, 10, None), (1, 10, None), (1, 12, None), (2, 11, None), (3, 10, None), (None, 10, None),
         (1, None, None), (9, 10, None), (2, 99, None)],
        "customer_id long, product_id long, purchased_at timestamp_ntz")
    return shoppers, purchases, products


def test_spend_semantics_on_built_rows(spark):
    shoppers, purchases, products = _small_inputs(spark)
    got = {(r.first_name, r.product_name): (r.number_of_purchases, r.most_exp_purchase, r.total_spent)
           for r in retail.customer_spend(shoppers, purchases, products).collect()}
    # Identical rows count twice; a null price is ignored in max and sum; spaces keep names apart.
    assert got == {
        ("Ann", "pen"): (3, 1.10, 2.20),
        ("Ann ", "cup"): (1, 2.20, 2.20),
        (None, "pen"): (1, 1.10, 1.10),
    }


@pytest.mark.parametrize("broadcast_bytes", [None, 0])
def test_spend_keeps_odd_rows(spark, broadcast_bytes):
    shoppers, purchases, products = _small_inputs(spark)
    # A shopper and a product listed twice, a nameless product, and ids that are null on both sides.
    shoppers = shoppers.union(spark.createDataFrame([(4, "Kim", "Bo", None), (None, "Roe", "Di", None)], shoppers.schema))
    products = products.union(spark.createDataFrame(
        [(13, "ink", 0.30, None, "u"), (14, None, 5.555, None, "u"), (None, "jar", 9.0, None, "u")], products.schema))
    purchases = purchases.union(spark.createDataFrame([(4, 13, None), (4, 14, None), (3, 14, None)], purchases.schema))
    spend = lambda bought: {tuple(r) for r in retail.customer_spend(
        shoppers, bought, products, broadcast_bytes=broadcast_bytes).collect()}
    assert spend(purchases) == {
        ("Ann", "pen", 3, 1.10, 2.20), ("Ann ", "cup", 1, 2.20, 2.20), (None, "pen", 1, 1.10, 1.10),
        ("Bo", "ink", 4, 0.30, 0.80), ("Bo", None, 0, 5.555, 11.12), (None, None, 0, 5.555, 5.56)}
    assert spend(purchases.limit(0)) == set()


def test_quarantine_reasons(spark, scratch):
    shoppers, purchases, products = _small_inputs(spark)
    valid, rejected = retail.quarantine_purchases(purchases, shoppers, products, f"{scratch}/q")
    reasons = sorted(r.reason for r in rejected.collect())
    assert reasons == ["null_customer", "null_product", "unknown_customer", "unknown_product"]
    assert valid.count() == 5


def test_copies_repeat_every_group(spark):
    shoppers, purchases, products = _small_inputs(spark)
    out = retail.customer_spend_copies(shoppers, purchases, products, copies=501)
    assert out.count() == 3 * 501
    assert out.distinct().count() == 3


def test_reach_within_error(spark, sf001):
    got = {r.product_id: r.distinct_shoppers for r in retail.approx_product_reach_query(spark, sf001).collect()}
    exact = dict(duck_rows(sf001, retail.PRODUCT_REACH_EXACT_SQL))
    assert got.keys() == exact.keys()
    for pid, n in exact.items():
        assert got[pid] >= 0
        if n <= 100:
            assert abs(got[pid] - n) <= 0.05 * n
        else:
            assert abs(got[pid] - n) <= 0.10 * n


def test_top_k_plans_without_full_sort(spark, sf001):
    plan = retail.top_spenders_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_filter_not_in_rejects_null(spark):
    from gridmill.operators.relational import filter_not_in
    df = spark.range(3).withColumn("s", F.lit("a"))
    with pytest.raises(ValueError):
        filter_not_in(df, "s", ["a", None])


def test_bounded_broadcast_checks_rows_and_bytes(spark):
    from gridmill.operators.relational import bounded_broadcast, data_bytes
    small = spark.createDataFrame([(1, "ab"), (2, None)], "k long, s string")
    assert small.agg(data_bytes(small)).first()[0] == (8 + 2 + 8) + (8 + 0 + 8)

    def planned_broadcast(df):
        # A large, uncounted side so that only an explicit mark can make the join a broadcast.
        big = spark.range(50_000_000).withColumnRenamed("id", "k")
        plan = big.join(df, "k").select("k")
        return "BroadcastHashJoin" in plan._jdf.queryExecution().executedPlan().toString()

    assert planned_broadcast(bounded_broadcast(small))
    assert not planned_broadcast(bounded_broadcast(small, max_rows=1))
    assert not planned_broadcast(bounded_broadcast(small, max_bytes=10))


def test_spend_plans_agree(spark, sf001):
    shoppers, purchases, products = (spark.read.parquet(f"{sf001}/{t}.parquet")
                                     for t in ("shoppers", "purchases", "products"))
    broadcast = retail.customer_spend(shoppers, purchases, products)
    shuffled = retail.customer_spend(shoppers, purchases, products, broadcast_bytes=0)
    assert "Exchange hashpartitioning(customer_id" in shuffled._jdf.queryExecution().executedPlan().toString()
    assert broadcast.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(broadcast).count() == 0


def test_broadcast_limits_follow_session_settings(spark):
    from gridmill.operators.relational import BROADCAST_ROW_LIMIT, broadcast_limits, fits_broadcast
    small = spark.createDataFrame([(1, "ab"), (2, "cd")], "k long, s string")
    assert broadcast_limits(small)[0] == BROADCAST_ROW_LIMIT and fits_broadcast(small)
    spark.conf.set("spark.gridmill.broadcast.maxRows", "1")
    try:
        assert broadcast_limits(small)[0] == 1 and not fits_broadcast(small)
    finally:
        spark.conf.unset("spark.gridmill.broadcast.maxRows")
    assert fits_broadcast(small)
