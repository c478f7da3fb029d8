"""Model jobs checked against brute force (numpy) and their stated laws, on small built rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridmill.models.clustering import customer_segments, nearest_center, segment_cost
from gridmill.models.metrics import classification_accuracy, confusion_matrix, false_positive_rate
from gridmill.models.regression import fit_linear_regression, r2_score, regression_summary
from gridmill.plans import modeling
from gridmill.plans.annotate import KeywordTagger, annotate_text
from gridmill.sources.tables import read_table

COLS = ["a", "b"]


def test_segment_cost_brute_force(spark):
    rows = [(0.0, 0.0), (1.0, 1.0), (1.0, 1.0), (9.0, 9.0), (10.0, 8.0), (None, 3.0), (5.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    centres = [[0.0, 0.0], [10.0, 10.0]]
    got = segment_cost(df, COLS, centres).first()
    pts = np.array([r for r in rows if None not in r])
    want = sum(min(((p - np.array(c)) ** 2).sum() for c in centres) for p in pts)
    assert got["rows"] == len(pts)  # the incomplete row is dropped, repeats all count
    assert got["cost"] == pytest.approx(want)


def test_nearest_center_ties_to_lower_index(spark):
    df = spark.createDataFrame([(5.0, 0.0)], "a double, b double")
    index, best = nearest_center(COLS, [[0.0, 0.0], [10.0, 0.0]])
    row = df.select(index.alias("i"), best.alias("d")).first()
    assert row["i"] == 0 and row["d"] == pytest.approx(25.0)


def test_customer_segments_rows_and_cost(spark):
    rng = np.random.default_rng(7)
    blobs = [rng.normal(loc, 0.5, size=(40, 2)) for loc in (0.0, 10.0, 20.0)]
    pts = np.vstack(blobs)
    df = spark.createDataFrame([(float(x), float(y)) for x, y in pts] + [(None, 1.0)], "a double, b double")
    out = customer_segments(df, COLS, k=3).orderBy("cluster").collect()
    assert [r["cluster"] for r in out] == [0, 1, 2]
    assert sum(r["rows"] for r in out) == len(pts)
    centres = np.array([r["center"] for r in out])
    d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert out[0]["total_cost"] == pytest.approx(d.min(axis=1).sum())
    assert len({r["total_cost"] for r in out}) == 1
    assert sorted(r["rows"] for r in out) == [40, 40, 40]


def test_linear_regression_matches_normal_equations(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 100, size=200)
    y = 3.0 * x + 7.0 + rng.normal(0, 2.0, size=200)
    rows = [(float(a), float(b)) for a, b in zip(x, y)] + [(None, 1.0), (2.0, None)]
    df = spark.createDataFrame(rows, "x double, y double")
    s = regression_summary(fit_linear_regression(df, "y", ["x"]))
    slope, intercept = np.polyfit(x, y, 1)
    assert s["rows"] == 200
    assert s["coefficients"][0] == pytest.approx(slope, rel=1e-9)
    assert s["intercept"] == pytest.approx(intercept, rel=1e-9)
    resid = y - (slope * x + intercept)
    assert s["r2"] == pytest.approx(1 - (resid ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel=1e-9)


def test_sales_regression_what_if(spark):
    df = spark.createDataFrame([(float(v), 2.0 * v + 1.0) for v in range(10)], "words double, label double")
    row = modeling.sales_regression(df, "label", "words", 1000.0).first()
    assert row["slope"] == pytest.approx(2.0) and row["intercept"] == pytest.approx(1.0)
    assert row["what_if"] == pytest.approx(2001.0) and row["rows"] == 10


def test_holdout_regression_law(spark):
    rng = np.random.default_rng(11)
    n = 600
    c, h, w = rng.integers(3, 9, n), rng.uniform(50, 250, n), rng.uniform(1500, 5000, n)
    mpg = 50 - 1.2 * c - 0.05 * h - 0.004 * w + rng.normal(0, 1.0, n)
    df = spark.createDataFrame([(float(a), float(b), float(d), float(e)) for a, b, d, e in zip(mpg, c, h, w)],
                               "mpg double, cylinders double, horsepower double, weight double")
    row = modeling.holdout_regression(df, "mpg", ["cylinders", "horsepower", "weight"]).first()
    assert row["train_rows"] + row["test_rows"] == n
    X = np.column_stack([c, h, w, np.ones(n)])
    full = np.linalg.lstsq(X, mpg, rcond=None)[0]
    assert [row["coef_cylinders"], row["coef_horsepower"], row["coef_weight"]] == pytest.approx(full[:3], rel=0.1)
    assert row["r2_test"] > 0.9


def test_r2_score_of_perfect_fit(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (4.0, 4.0)], "y double, prediction double")
    assert r2_score(df, "y").first()["r2"] == pytest.approx(1.0)


def test_holdout_classifier_beats_majority(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(400):
        label = float(i % 3 == 0)
        base = 8000.0 if label else 2000.0
        rows.append((label, int(rng.integers(1, 4)), *[float(base + rng.normal(0, 800)) for _ in range(5)]))
    rows.append((None, 1, 1.0, 1.0, 1.0, 1.0, 1.0))  # incomplete: dropped before indexing
    df = spark.createDataFrame(rows, "label double, region int, f1 double, f2 double, f3 double, f4 double, f5 double")
    row = modeling.holdout_classifier(df, "label", ["region"], ["f1", "f2", "f3", "f4", "f5"]).first()
    assert row["test_rows"] > 0
    assert row["accuracy"] > row["majority_share"]


def test_categorical_slots_zero_first(spark):
    rows = [(0.0, 1.5, 3.0), (2.0, 2.5, 3.0), (1.0, 3.5, 4.0), (2.0, 4.5, 3.0), (0.0, 5.5, None)]
    df = spark.createDataFrame(rows, "p double, q double, r double")
    got = {(r["slot"], r["value"], r["category"]) for r in modeling.categorical_slots(df, ["p", "q", "r"], 3).collect()}
    # q has 4 distinct values on complete rows (more than 3): not categorical.
    assert got == {(0, 0.0, 0), (0, 1.0, 1), (0, 2.0, 2), (2, 3.0, 0), (2, 4.0, 1)}


def test_metrics_on_known_table(spark):
    rows = [("a", "a"), ("a", "b"), ("b", "b"), ("b", "b"), ("c", "a")]
    df = spark.createDataFrame(rows, "actual string, predicted string")
    acc = classification_accuracy(df, "actual", "predicted").first()
    assert acc["rows"] == 5 and acc["accuracy"] == pytest.approx(0.6) and acc["error"] == pytest.approx(0.4)
    cm = {(r["actual"], r["predicted"]): r["n"] for r in confusion_matrix(df, "actual", "predicted").collect()}
    assert len(cm) == 9 and cm[("c", "c")] == 0 and cm[("b", "b")] == 2
    fpr = {r["label"]: r["false_positive_rate"] for r in false_positive_rate(df, "actual", "predicted").collect()}
    assert fpr["a"] == pytest.approx(1 / 3) and fpr["b"] == pytest.approx(1 / 3) and fpr["c"] == pytest.approx(0.0)


def test_tagger_matches_whole_words_only(spark):
    tagger = KeywordTagger()
    assert tagger.tag("Delayed again, bags lost. Terrible!") == (["timeliness", "baggage"], 0, 2)
    assert tagger.tag("baggages latest") == ([], 0, 0)
    assert tagger.tag(None) == ([], 0, 0)


def test_annotation_covers_every_row(spark, sf0001):
    tweets = read_table(spark, sf0001, "tweets")
    out = annotate_text(tweets)
    assert out.count() == tweets.count()
    assert out.select("unit_id").distinct().count() == tweets.select("unit_id").distinct().count()


def test_kmeans_cost_at_model_centres(spark):
    from gridmill.models.clustering import fit_kmeans, kmeans_cost
    rows = [(0.0, 0.0), (0.0, 1.0), (10.0, 10.0), (10.0, 11.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    model = fit_kmeans(df, COLS, k=2)
    assert kmeans_cost(model, df, COLS).first()["cost"] == pytest.approx(1.0)


def test_harmonize_sources_keeps_rows_and_fills_nulls(spark):
    from pyspark.sql import types as T
    from gridmill.operators.setops import harmonize_sources
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("size", T.DoubleType()),
                           T.StructField("x", T.DoubleType())])
    nested = spark.createDataFrame([(("a", 1), [1.5, 2.5]), (("a", 1), [1.5, 2.5])],
                                   "f struct<k:string, n:int>, geo array<double>")
    flat = spark.createDataFrame([("b", "n/a")], "code string, acreage string")
    out = harmonize_sources([
        (nested, {"id": F.col("f.k"), "size": F.col("f.n"), "x": F.get(F.col("geo"), 0)}),
        (flat, {"id": F.col("code"), "size": F.col("acreage").try_cast("double")}),
    ], schema)
    assert out.schema == schema
    assert sorted(map(tuple, out.collect()), key=str) == [("a", 1.0, 1.5), ("a", 1.0, 1.5), ("b", None, None)]
