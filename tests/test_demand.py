"""Forecasts beat last month's figures, and likely buyers do come back."""

import datetime as dt

import numpy as np

from gridmill.plans.demand import CUTOFF, next_month_buyers, product_demand_forecast

PURCHASES = "customer_id long, product_id long, purchased_at timestamp_ntz"


def made_up_purchases(spark):
    """Half a year in which every shopper and every product keeps a rate of its own."""
    rng = np.random.default_rng(3)
    shoppers, products = rng.gamma(0.7, 1, 2000), rng.gamma(1.5, 1, 300)
    pick = lambda rates: rng.choice(len(rates), 20_000, p=rates / rates.sum()).tolist()
    times = [dt.datetime(2026, 1, 1) + dt.timedelta(seconds=int(s)) for s in rng.integers(0, 180 * 86_400, 20_000)]
    return spark.createDataFrame([*zip(pick(shoppers), pick(products), times), (None, 1, times[0]), (1, None, times[0])], PURCHASES)


def test_forecasts_are_closer_than_last_month(spark):
    purchases = made_up_purchases(spark)
    products = spark.range(310).toDF("product_id")
    later = {r.product_id: r["count"] for r in purchases.filter("purchased_at >= '2026-06-01'").groupBy("product_id").count().collect()}
    got = product_demand_forecast(purchases, products).collect()
    assert sorted(r.product_id for r in got) == list(range(310)) and all(r.forecast >= 0 for r in got)
    off = lambda column: sum(abs(r[column] - later.get(r.product_id, 0)) for r in got)
    assert off("forecast") < 0.95 * off("last_30_days")
    past = purchases.filter("purchased_at < '2026-06-01'")
    assert sorted(product_demand_forecast(past, products).collect()) == sorted(got)
    none = product_demand_forecast(purchases.limit(0), products.limit(3)).collect()
    assert [(r.last_30_days, r.forecast) for r in none] == [(0, 0.0)] * 3


def test_likely_buyers_come_back(spark):
    purchases = made_up_purchases(spark)
    back = {r.customer_id for r in purchases.filter("purchased_at >= '2026-06-01'").select("customer_id").distinct().collect()}
    got = sorted(next_month_buyers(purchases).collect(), key=lambda r: (-r.probability, r.customer_id))
    assert len(got) == purchases.filter("purchased_at < '2026-06-01' AND customer_id IS NOT NULL").select("customer_id").distinct().count()
    share = lambda rows: sum(r.customer_id in back for r in rows) / len(rows)
    assert share(got[:len(got) // 10]) > 1.4 * share(got)
    assert abs(sum(r.probability for r in got) / len(got) - share(got)) < 0.05
    new = spark.createDataFrame([(5, 1, CUTOFF - dt.timedelta(days=1))], PURCHASES)
    assert [tuple(r) for r in next_month_buyers(new).collect()] == [(5, 0.5)]
