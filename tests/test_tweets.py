import math

import pytest
from gridmill.plans import tweets
from tests.oracle import assert_same_rows, duck_rows

ORACLE_CASES = [
    (tweets.negative_reason_counts_query, tweets.NEGATIVE_REASON_COUNTS_SQL),
    (tweets.sentiment_by_airline_query, tweets.SENTIMENT_BY_AIRLINE_SQL),
    (tweets.sentiment_label_index_query, tweets.SENTIMENT_LABEL_INDEX_SQL),
    (tweets.crowd_gold_confusion_query, tweets.CROWD_GOLD_CONFUSION_SQL),
    (tweets.crowd_gold_accuracy_query, tweets.CROWD_GOLD_ACCURACY_SQL),
    (tweets.crowd_gold_false_positive_rate_query, tweets.CROWD_GOLD_FALSE_POSITIVE_RATE_SQL),
    (tweets.holdout_split_query, tweets.HOLDOUT_SPLIT_SQL),
    (tweets.tweet_clean_tokens_query, tweets.TWEET_CLEAN_TOKENS_SQL),
    (tweets.tweet_term_weights_query, tweets.TWEET_TERM_WEIGHTS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


def test_odd_tables(spark, odd_root):
    root = odd_root
    assert_same_rows(tweets.crowd_gold_confusion_query(spark, root), root, tweets.CROWD_GOLD_CONFUSION_SQL)
    assert_same_rows(tweets.tweet_clean_tokens_query(spark, root), root, tweets.TWEET_CLEAN_TOKENS_SQL)


def test_holdout_split_share_and_stability(spark, sf001):
    a = tweets.holdout_split(spark.range(20000).withColumnRenamed("id", "unit_id"), "unit_id")
    b = tweets.holdout_split(spark.range(20000).withColumnRenamed("id", "unit_id").repartition(7), "unit_id")
    share = a.filter("side = 'train'").count() / 20000
    assert abs(share - 0.7) <= 0.01
    assert a.exceptAll(b).count() == 0


def test_approx_top_terms_bounds(spark, sf001):
    exact = dict(duck_rows(sf001, tweets.TWEET_WORD_COUNTS_SQL))
    total = sum(exact.values())
    c20 = sorted(exact.values(), reverse=True)[19]
    got = tweets.approx_top_terms_query(spark, sf001).collect()
    assert [r["rank"] for r in got] == list(range(1, 21))
    slack = 0.001 * total
    words = {r.word for r in got}
    for r in got:
        assert exact[r.word] >= c20 - slack
        assert abs(r.est_count - exact[r.word]) <= slack
    for w, n in exact.items():
        if n > c20 + slack:
            assert w in words


def test_top_terms_of_more_words_than_the_sketch_tracks(spark):
    counts = {f"top{i}": 4000 - 100 * i for i in range(25)} | {f"rare{i}": 1 + i % 3 for i in range(30000)}
    df = spark.createDataFrame(list(counts.items()), "w string, n int").selectExpr("repeat(concat(w, ' '), n) AS text").repartition(6)
    slack = 3.5 / 2000 * sum(counts.values())
    got = {r.word: r.est_count for r in tweets.approx_top_terms(df, tracked=2000).collect()}
    assert len(got) == 20 and all(abs(n - counts[w]) <= slack and counts[w] >= 2100 - slack for w, n in got.items())
    assert all(w in got for w, n in counts.items() if n > 2100 + slack)
