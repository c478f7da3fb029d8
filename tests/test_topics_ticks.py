import math
from collections import defaultdict

import duckdb
import pytest

from gridmill.plans import ticks
from tests.oracle import assert_same_rows


def _records(root):
    """Raw topic records, one per identity, decoded in Python as a brute-force reference."""
    con = duckdb.connect()
    rows = con.sql(f"""SELECT topic, "partition", "offset", any_value(key), any_value(value), any_value("timestamp")
                       FROM read_parquet('{root}/topic_records.parquet') GROUP BY ALL""").fetchall()
    out = []
    for topic, _, _, key, value, ts in rows:
        out.append((topic, None if key is None else bytes(key).decode("utf-8", "replace"),
                    None if value is None else bytes(value).decode("utf-8", "replace"), ts))
    return out


@pytest.fixture(scope="module")
def records(sf001):
    return _records(sf001)


def test_count_ticks_and_roots(spark, sf001):
    assert_same_rows(ticks.count_ticks_query(spark, sf001), sf001, ticks.COUNT_TICKS_SQL)
    assert_same_rows(ticks.tick_value_roots_query(spark, sf001), sf001, ticks.TICK_VALUE_ROOTS_SQL)


def test_count_ticks_empty(spark):
    empty = spark.createDataFrame([], "date string, value float, received_at timestamp_ntz")
    assert ticks.count_ticks(empty).first().rows == 0


def test_tick_quantiles_rank_bounds(spark, sf001):
    con = duckdb.connect()
    values = defaultdict(list)
    for d, v in con.sql(f"SELECT date, value::DOUBLE FROM read_parquet('{sf001}/stock_ticks.parquet') "
                        "WHERE value IS NOT NULL").fetchall():
        values[d].append(v)
    got = {r.date: (r.p50, r.p90) for r in ticks.approx_tick_quantiles_query(spark, sf001).collect()}
    assert set(got) == set(values)
    for d, vs in values.items():
        vs.sort()
        n = len(vs)
        tol = max(1, math.floor(0.01 * n))
        p50, p90 = got[d]
        assert p50 <= p90
        for q, est in ((0.5, p50), (0.9, p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks, "estimate must be an actual value"
            assert min(abs(r - target) for r in ranks) <= tol
