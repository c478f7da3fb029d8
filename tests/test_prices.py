"""Price periods follow the lists, and purchases are worth the price of their day."""

import datetime as dt

import pytest

from gridmill.plans.prices import load_price_list, price_history, valued_history

JAN, FEB, MAR, APR = (dt.date(2026, m, 1) for m in range(1, 5))


def test_periods_begin_and_end_with_price_lists(spark, scratch):
    prices = lambda rows: spark.createDataFrame(rows, "product_id long, product_price double")
    assert price_history(spark, scratch).count() == 0
    assert load_price_list(prices([(1, 1.0), (2, 2.0), (3, None), (4, None)]), scratch, JAN)
    assert load_price_list(prices([(1, 1.0), (2, 2.5), (3, None), (4, 4.0)]), scratch, FEB)
    assert load_price_list(prices([(2, 2.5), (3, None), (4, None), (5, 5.0)]), scratch, MAR)
    assert not load_price_list(prices([(2, 9.0)]), scratch, MAR)
    assert load_price_list(prices([(1, 1.0), (2, 2.5), (3, None), (4, None), (5, 5.0)]), scratch, APR)
    with pytest.raises(ValueError):
        load_price_list(prices([(1, 1.0)]), scratch, dt.date(2026, 1, 15))
    history = price_history(spark, scratch)
    want = {(1, JAN, MAR, 1.0), (1, APR, None, 1.0), (2, JAN, FEB, 2.0), (2, FEB, None, 2.5), (3, JAN, None, None),
            (4, JAN, FEB, None), (4, FEB, MAR, 4.0), (4, MAR, None, None), (5, MAR, None, 5.0)}
    assert sorted(map(str, history.collect())) == sorted(str(r) for r in spark.createDataFrame(list(want), history.schema).collect())
    at = lambda day, hour=0: dt.datetime.combine(day, dt.time(hour))
    sold = [(2, at(JAN)), (2, at(dt.date(2026, 1, 31), 23)), (2, at(FEB)), (2, at(FEB)), (1, at(MAR)), (3, at(FEB)), (7, at(FEB)), (None, at(FEB)), (2, None)]
    valued = valued_history(history, spark.createDataFrame(sold, "product_id long, purchased_at timestamp_ntz"))
    got = {(r.product_id, r.valid_from): (r.purchases, r.revenue) for r in valued.collect()}
    assert len(got) == len(want)
    assert got[2, JAN] == (2, 4.0) and got[2, FEB] == (2, 5.0) and got[1, JAN] == (0, 0.0) and got[3, JAN] == (1, None)
