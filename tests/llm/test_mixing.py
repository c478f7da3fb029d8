"""Sampled tokens meet the targets on every column, and the fit equals its definition."""

import random

import numpy as np
from pyspark.sql import functions as F

from gridmill.llm.mixing import fit_margins, sample_mix

COLUMNS = {"source": "source", "lang": "lang", "topic": "topic"}


def test_fit_meets_all_margins_and_keeps_odds(spark):
    rng = np.random.default_rng(0)
    tokens = rng.random((4, 3, 2)) * 100
    targets = [np.array([.4, .3, .2, .1]), np.array([.5, .3, .2]), np.array([.6, .4])]
    cells = spark.createDataFrame([(*map(str, at), float(x), None) for at, x in np.ndenumerate(tokens)], "a string, b string, c string, tokens double, most double")
    shares = {c: spark.createDataFrame([(str(i), float(x)) for i, x in enumerate(t)], f"{c} string, share double") for c, t in zip("abc", targets)}
    got = np.zeros_like(tokens)
    for r in fit_margins(cells, shares, tolerance=1e-11).collect():
        got[int(r.a), int(r.b), int(r.c)] = r.wanted
    for axis, target in enumerate(targets):
        np.testing.assert_allclose(got.sum(axis=tuple({0, 1, 2} - {axis})), target, atol=1e-9)
    odds = lambda t: t[0, 0, 0] * t[1, 1, 0] / t[0, 1, 0] / t[1, 0, 0]
    assert abs(odds(got) / odds(tokens) - 1) < 1e-6
    assert fit_margins(cells.withColumn("tokens", F.lit(0.0)), shares).count() == 0


def test_equal_small_sources_are_drawn_alike_however_many(spark):
    rows = [(i, "word " * 10, f"s{i % 3000}", "en", "a") for i in range(6000)] + [(10_000 + i, "word " * 40, "web", "en", "a") for i in range(6000)]
    got = sample_mix(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string"), COLUMNS)
    small, large = (got.filter(w).agg(F.min("probability"), F.max("probability")).first() for w in ("source != 'web'", "source = 'web'"))
    assert abs(small[0] - small[1]) < 1e-9 and small[0] > large[1] > 0


def test_sample_meets_targets_and_odd_rows_are_kept_apart(spark):
    rng = random.Random(0)
    rows = [(i, "word " * rng.randint(1, 20), rng.choice(["web"] * 6 + ["books", "code"]), rng.choice(["en", "en", "fr"]), rng.choice("ab"), 9) for i in range(20000)]
    rows += [(None, None, None, None, None, 9), (-1, "", "rare", "xx", "a", 9), (-1, "", "rare", "xx", "a", 9)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string, probability int")
    targets = {"source": {"web": .4, "books": .3, "code": .3}, "lang": {"en": .5, "fr": .5}, "topic": {"a": .5, "b": .5}}
    got = sample_mix(df, COLUMNS, targets).toPandas()
    assert len(got) == len(rows) and got.probability.between(0, 1).all() and got.probability.max() == 1
    kept = got[got.sampled]
    for column, shares in targets.items():
        share = kept.groupby(column).n_tokens.sum() / kept.n_tokens.sum()
        assert all(abs(share[v] - s) < 0.03 for v, s in shares.items())
    flat = sample_mix(df, COLUMNS).toPandas()
    web = lambda t: t[t.source == "web"].n_tokens.sum() / t.n_tokens.sum()
    assert web(flat[flat.sampled]) < web(flat) - 0.01
    assert sample_mix(df.limit(0), COLUMNS).count() == 0


def test_a_rare_document_leaves_the_rest_as_it_was(spark):
    rows = [(i, "word " * 50, ["web", "web", "web", "books"][i % 4], ["en", "en", "fr"][i % 3], "a") for i in range(12000)]
    kind = "doc_id long, text string, source string, lang string, topic string"
    share = lambda rows: sample_mix(spark.createDataFrame(rows, kind), COLUMNS).selectExpr("sum(n_tokens * probability) / sum(n_tokens)").first()[0]
    rare = (-1, "word " * 12, "rare", "xx", "a")
    assert abs(share(rows) - share([*rows, rare])) < 0.02
    got = sample_mix(spark.createDataFrame([*rows, rare], kind), COLUMNS).filter("source = 'rare'").first()
    assert got.probability == 1 and got.sampled
