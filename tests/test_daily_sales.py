"""Daily sales come out the same however purchases are divided into loads, and a repeated load counts once."""

import datetime as dt

from gridmill.plans.daily_sales import DAILY_SALES_SQL, add_load, daily_sales, daily_sales_query, stored_days
from tests.oracle import assert_same_rows


def test_loads_in_any_order_equal_one_load(spark, scratch):
    shoppers = spark.createDataFrame([(1,), (2,)], "customer_id long")
    products = spark.createDataFrame([(1, 0.1), (2, 0.2), (3, None)], "product_id long, product_price double")
    on = lambda day: dt.datetime(2026, 1, day, 12)
    rows = [(1, 1, on(1)), (1, 1, on(1)), (2, 2, on(1)), (1, 3, on(2)), (9, 1, on(2)), (None, 1, on(3)), (2, 1, on(4)), (1, 2, on(1))]
    load = lambda part: spark.createDataFrame(part, "customer_id long, product_id long, purchased_at timestamp")
    want = {(dt.date(2026, 1, 1), 4, 2, 0.6), (dt.date(2026, 1, 2), 1, 1, None), (dt.date(2026, 1, 4), 1, 1, 0.1)}
    store = f"{scratch}/store"
    assert daily_sales(spark, store).count() == 0
    assert add_load(load(rows[5:]), shoppers, products, store, "b")
    assert add_load(load(rows[:5]), shoppers, products, store, "a")
    assert {tuple(r) for r in daily_sales(spark, store).collect()} == want
    assert not add_load(load(rows[5:]), shoppers, products, store, "b")
    assert {tuple(r) for r in daily_sales(spark, store).collect()} == want
    touched = spark.read.parquet(f"{store}/totals").groupBy("attempt").count().collect()
    assert sorted(r["count"] for r in touched) == [2, 2]  # each load wrote its own two days only


def test_daily_sales_match_sql(spark, sf0001, scratch):
    purchases, shoppers, products = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("purchases", "shoppers", "products"))
    add_load(purchases, shoppers, products, f"{scratch}/store", "all")
    assert_same_rows(daily_sales(spark, f"{scratch}/store"), sf0001, DAILY_SALES_SQL)


def test_a_load_reads_and_writes_only_the_days_it_touches(spark, scratch):
    shoppers, products = spark.range(1, 50).toDF("customer_id"), spark.createDataFrame([(1, 2.0)], "product_id long, product_price double")
    at = lambda day: dt.datetime(2026, 1, day, 8)
    load = lambda days: spark.createDataFrame([(c, 1, at(d)) for d in days for c in range(1, 50)], "customer_id long, product_id long, purchased_at timestamp")
    store = f"{scratch}/store"
    add_load(load(range(1, 21)), shoppers, products, store, "most")
    add_load(load([5]), shoppers, products, store, "late")
    versions = {str(r.day): r.attempt for r in spark.read.parquet(f"{store}/shopper_days").select("day", "attempt").distinct().collect()}
    last = spark.read.parquet(f"{store}/loads").filter("load = 'late'").first().attempt
    assert [r.day for r in spark.read.parquet(f"{store}/shopper_days/attempt={last}").select("day").distinct().collect()] == [dt.date(2026, 1, 5)]
    read = stored_days(spark, store, {dt.date(2026, 1, 5): last, dt.date(2026, 1, 7): versions["2026-01-07"]}).inputFiles()
    assert read and all("day=2026-01-05" in f or "day=2026-01-07" in f for f in read)
    assert {r.day.day: r.purchases for r in daily_sales(spark, store).collect()} == {d: 98 if d == 5 else 49 for d in range(1, 21)}


def test_folders_are_added_by_path(spark, sf0001, scratch):
    for _ in range(2):
        assert_same_rows(daily_sales_query(spark, sf0001, f"{scratch}/store"), sf0001, DAILY_SALES_SQL)
