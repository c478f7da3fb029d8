"""The physical plans keep the shapes that make the jobs scale: partial aggregates before joins,
pruned and filtered scans, shared exchanges, and no shuffle where none is needed."""

import re

import pytest

from gridmill.plans import retail, tweets


def executed(df) -> str:
    """The final physical plan, after running the query so adaptive execution has settled it."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spend_shuffles_once_when_lookups_broadcast(spark, sf001):
    plan = planned(retail.customer_spend_query(spark, sf001))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1 and "first_name" in exchanges[0] and "product_name" in exchanges[0]
    assert "partial_sum" in plan.split(exchanges[0])[1]


def test_spend_pre_aggregates_before_a_shuffle_join(spark, sf001):
    shoppers, purchases, products = (spark.read.parquet(f"{sf001}/{t}.parquet")
                                     for t in ("shoppers", "purchases", "products"))
    plan = planned(retail.customer_spend(shoppers, purchases, products, broadcast_bytes=0))
    join = plan.find("Join")
    # The plan string lists operators top-down: the per-(customer, product) count sits below the join.
    partial = plan.find("keys=[customer_id", join)
    assert join >= 0 and partial > join
    assert "partial_count(1)" in plan[partial:]


@pytest.mark.parametrize("query", [retail.customer_spend_query, retail.customer_spend_copies_query])
def test_spend_shuffles_only_ids_and_counts_to_the_shoppers(spark, sf001, query):
    settings = {"spark.gridmill.broadcast.maxRows": "1000",  # holds the catalogue, not the shoppers
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        lines = planned(query(spark, sf001)).splitlines()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    at = next(i for i, line in enumerate(lines) if re.search(r"Exchange hashpartitioning\(customer_id#\d+L, \d+\)", line))
    assert re.search(r"output=\[customer_id#\d+L, product_id#\d+L, n#\d+L\]", lines[at + 1])


def test_term_weights_tokenise_text_once(spark, sf001):
    plan = executed(tweets.tweet_term_weights_query(spark, sf001))
    # The document-frequency branch and the document-count subquery both reuse the (unit_id, term)
    # exchange instead of scanning and tokenising the text again.
    reused = [line for line in plan.splitlines() if "ReusedExchange" in line]
    assert len(reused) >= 2
    assert all(re.search(r"Exchange hashpartitioning\(unit_id#\d+L, term#\d+", line) for line in reused)


def test_hashed_counts_need_no_shuffle(spark, sf001):
    assert "Exchange" not in planned(tweets.hashed_term_counts_query(spark, sf001))


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIRWISE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def test_top_k_plans_as_take_ordered(spark, sf001):
    from gridmill.plans import words
    from gridmill.sources.files import from_values
    lines = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("text AS value")
    assert "TakeOrderedAndProject" in planned(words.word_frequency(lines))
    assert "TakeOrderedAndProject" in planned(retail.top_spenders_query(spark, sf001))


def test_approximate_top_terms_shuffle_sketches_not_words(spark, sf001):
    plan = planned(tweets.approx_top_terms_query(spark, sf001))
    assert "partial_approx_top_k" in plan and "Exchange hashpartitioning" not in plan


def test_null_text_gives_no_tokens(spark):
    from gridmill.operators.mapping import explode_words
    df = spark.createDataFrame([(1, None), (2, ""), (3, " a ")], "id int, t string")
    assert sorted(tuple(r) for r in explode_words(df, "t", keep=["id"]).collect()) == [(3, "a")]
