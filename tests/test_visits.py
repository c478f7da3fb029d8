"""Visits end after a pause, however busy a shopper is."""

import datetime as dt

import pytest

from gridmill.plans.visits import SHOPPER_VISITS_SQL, shopper_visits, shopper_visits_query
from tests.oracle import assert_same_rows

NOON = dt.datetime(2026, 1, 1, 12)
PURCHASES = "customer_id long, product_id long, purchased_at timestamp_ntz"


def test_a_pause_of_more_than_half_an_hour_opens_a_visit(spark):
    after = lambda **time: NOON + dt.timedelta(**time)
    rows = [(1, 1, after()), (1, 1, after()), (1, 9, after(minutes=30)), (1, 3, after(minutes=60, microseconds=1)), (2, 3, after(minutes=1)),
            (None, 1, after()), (1, None, after(minutes=70))]
    rows += [(3, 2, after(minutes=29 * i)) for i in range(200)]  # one visit of four days
    products = spark.createDataFrame([(1, 0.1), (2, 1.0), (3, None)], "product_id long, product_price double")
    got = {tuple(r) for r in shopper_visits(spark.createDataFrame(rows[::-1], PURCHASES), products).collect()}
    assert got == {(1, after(), after(minutes=30), 3, 0.2), (1, after(minutes=60, microseconds=1), after(minutes=70), 2, None),
                   (2, after(minutes=1), after(minutes=1), 1, None), (3, after(), after(minutes=29 * 199), 200, 200.0)}
    assert shopper_visits(spark.createDataFrame([], PURCHASES), products).count() == 0


def test_odd_rows_count_as_they_stand(spark):
    rows = [(1, 1, None), (None, 1, None), (1, 1, dt.datetime(1969, 12, 31, 23, 59)), (1, 1, dt.datetime(1970, 1, 1, 0, 1)), (2, None, NOON)]
    # Product 1 is listed twice, so each purchase of it counts twice; a product without an id is nobody's.
    products = spark.createDataFrame([(1, 0.1), (1, 0.2), (None, 5.0)], "product_id long, product_price double")
    got = {tuple(r) for r in shopper_visits(spark.createDataFrame(rows, PURCHASES), products).collect()}
    assert got == {(1, dt.datetime(1969, 12, 31, 23, 59), dt.datetime(1970, 1, 1, 0, 1), 4, 0.6), (2, NOON, NOON, 1, None)}


def test_slots_are_shuffled_without_their_end(spark, sf0001):
    plan = shopper_visits_query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min(purchased_at" in plan and "named_struct(" not in plan


@pytest.mark.parametrize("root", ["sf0001", "odd_root"])
def test_visits_match_sql(spark, request, root):
    root = request.getfixturevalue(root)
    assert_same_rows(shopper_visits(*(spark.read.parquet(f"{root}/{t}.parquet") for t in ("purchases", "products"))), root, SHOPPER_VISITS_SQL)
