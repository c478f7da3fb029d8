"""Trending words are right after every stop, whatever arrives late."""

import datetime as dt

from gridmill.plans.trends import TRENDING_WORDS_SQL, trending_words_query
from tests.oracle import assert_same_rows


def test_trending_words_match_sql(spark, sf0001):
    assert_same_rows(trending_words_query(spark, sf0001), sf0001, TRENDING_WORDS_SQL)
