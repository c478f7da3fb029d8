"""Model training, evaluation and scoring jobs.

Fitting happens on the executors (MLlib aggregates sufficient statistics or
split statistics per pass); only fitted parameters and one-row metric tables
reach the driver.  Scored tables used by several metrics are written once to
the shared folder so each metric reads them instead of recomputing the model.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, StopWordsRemover, StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.functions.scalars import binary_label
from gridmill.models.classification import (
    choose_by_folds,
    fit_decision_tree,
    fit_logistic_regression,
    fit_random_forest,
    index_label_column,
)
from gridmill.models.clustering import customer_segments, segment_cost
from gridmill.models.features import assembler, decode_labels, index_categorical_features, spread_for_trees, train_test_split
from gridmill.models.metrics import classification_accuracy, confusion_matrix, false_positive_rate
from gridmill.models.persistence import load_model, persist_model
from gridmill.models.pipelines import score_table
from gridmill.models.regression import fit_linear_regression, r2_score, regression_summary
from gridmill.models.tagging import learn_verb_forms, text_lemmas_sql
from gridmill.models.text_features import english_stop_words, tfidf_stages
from gridmill.operators.relational import drop_nulls
from gridmill.session import work_path
from gridmill.sources.files import literal_table, read_libsvm
from gridmill.sources.sinks import write_table
from gridmill.sources.tables import read_table
from gridmill.streaming.sinks import run_until_done, sink_append

SEGMENT_FEATURES = ["channel", "fresh", "milk", "grocery", "frozen", "detergents_paper", "delicassen"]
CAR_SLOTS = ["cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year", "origin"]


# ---------------------------------------------------------------------------
# Regression

def sales_regression(df: DataFrame, label: str, feature: str, scenario: float = 1000.0) -> DataFrame:
    """Least-squares line of ``label`` on one ``feature``: slope, intercept, training R², rows, and
    the prediction for the scenario value ``scenario``."""
    model = fit_linear_regression(df, label, [feature])
    s = regression_summary(model)
    slope, intercept = s["coefficients"][0], s["intercept"]
    scenario_df = literal_table(df.sparkSession, [(float(scenario),)], f"{feature} double")
    what_if = model.transform(scenario_df).first()["prediction"]
    return literal_table(
        df.sparkSession, [(slope, intercept, s["r2"], s["rows"], float(what_if))],
        "slope double, intercept double, r2 double, rows bigint, what_if double")


def sales_regression_drivers(df: DataFrame, label: str, scenario: dict[str, float]) -> tuple[DataFrame, DataFrame]:
    """Least-squares fit of ``label`` on every column of ``scenario``, over the complete rows.

    Returns one row with a coefficient per driver (``coef_<name>``), intercept, r2,
    rows and ``what_if``, the prediction for the scenario; and the fitted value of
    every training row.
    """
    drivers = list(scenario)
    complete = drop_nulls(df.select(label, *drivers))
    model = fit_linear_regression(complete, label, drivers)
    s = regression_summary(model)
    what_if = s["intercept"] + sum(c * scenario[d] for c, d in zip(s["coefficients"], drivers))
    report = literal_table(
        df.sparkSession, [(*map(float, s["coefficients"]), s["intercept"], s["r2"], s["rows"], float(what_if))],
        ", ".join(f"coef_{d} double" for d in drivers) + ", intercept double, r2 double, rows bigint, what_if double")
    return report, model.transform(complete).select(label, *drivers, F.col("prediction").alias("fitted"))


def holdout_regression(df: DataFrame, label: str, features: Sequence[str], train_share: float = 0.7,
                       seed: int = 42) -> DataFrame:
    """Fit assembly + least squares on a seeded training split; score the held-out rows.

    One row: split sizes, coefficients per feature, intercept and the test R².
    """
    complete = drop_nulls(df.select(label, *features), [label, *features])
    train, test = train_test_split(complete, (train_share, 1 - train_share), seed)
    model = fit_linear_regression(train, label, features)
    s = regression_summary(model)
    r2 = r2_score(model.transform(test), label).first()["r2"]
    test_rows = test.count()
    names = ", ".join(f"coef_{f} double" for f in features)
    return literal_table(
        df.sparkSession, [(s["rows"], test_rows, *s["coefficients"], s["intercept"], r2)],
        f"train_rows bigint, test_rows bigint, {names}, intercept double, r2_test double")


# ---------------------------------------------------------------------------
# Classification

def holdout_classifier(df: DataFrame, label: str, categorical: Sequence[str], numeric: Sequence[str],
                       train_share: float = 0.7, seed: int = 42) -> DataFrame:
    """Logistic regression on indexed categories and numeric measures, scored on a held-out split.

    Incomplete rows are dropped before indexing; categories are indexed over all
    complete rows.  One row: test_rows, accuracy, majority_share (the share of the
    most common label among test rows, the bar a useful model must clear).
    """
    used = [label, *categorical, *numeric]
    train, test = train_test_split(drop_nulls(df.select(*used), used), (train_share, 1 - train_share), seed)
    model = fit_logistic_regression(train, label, [*categorical, *numeric], indexed=categorical,
                                    all_rows=train.unionByName(test))
    scored = model.transform(test).select(F.col(label).cast("double").alias("actual"), "prediction", "probability")
    stats = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.when(F.col("actual") == F.col("prediction"), 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg("actual").alias("positive_share"))
    return stats.select("test_rows", "accuracy",
                        F.greatest(F.col("positive_share"), F.lit(1.0) - F.col("positive_share")).alias("majority_share"))


# ---------------------------------------------------------------------------
# Segmentation

def channel_centres(df: DataFrame, cols: Sequence[str] = SEGMENT_FEATURES, by: str = "channel") -> list[list[float]]:
    """Mean feature vector of each ``by`` value's complete rows (one small row per value)."""
    complete = df.na.drop(subset=list(cols))
    rows = complete.groupBy(by).agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).orderBy(by).collect()
    return [[float(r[c]) for c in cols] for r in rows]


def segments(df: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    return customer_segments(df, SEGMENT_FEATURES, k=k, max_iter=20, seed=seed)


def segment_cost_query(spark: SparkSession, root: str) -> DataFrame:
    """Clustering cost of the accounts for one centre per channel (that channel's mean)."""
    accounts = read_table(spark, root, "wholesale_accounts")
    return segment_cost(accounts, SEGMENT_FEATURES, channel_centres(accounts))


def categorical_slots(df: DataFrame, cols: Sequence[str] = CAR_SLOTS, max_categories: int = 4) -> DataFrame:
    """Which vector slots are categorical (at most ``max_categories`` values) and each value's index.

    The indexer collects at most ``max_categories + 1`` distinct values per slot,
    so its state stays small whatever the row count.
    """
    complete = drop_nulls(df.select(*[F.col(c).cast("double").alias(c) for c in cols]), cols)
    vectors = assembler(cols, "features").transform(complete)
    model = index_categorical_features("features", "indexed", max_categories).fit(vectors)
    rows = [(int(slot), float(value), int(index))
            for slot, mapping in model.categoryMaps.items() for value, index in mapping.items()]
    return literal_table(df.sparkSession, rows, "slot int, value double, category int")


def categorical_slot_index_query(spark: SparkSession, root: str) -> DataFrame:
    return categorical_slots(read_table(spark, root, "cars"))


# ---------------------------------------------------------------------------
# Forest over labelled vectors

@dataclass
class ForestRun:
    summary: DataFrame
    model_path: str
    model: PipelineModel


def forest_train_score(spark: SparkSession, libsvm_path: str, model_path: str, num_features: int,
                       train_share: float = 0.7, seed: int = 42, num_trees: int = 10) -> ForestRun:
    """Train a forest on LIBSVM vectors, save it, reload it and score the held-out rows.

    The text is parsed once.  Raises when the reloaded pipeline predicts
    differently from the one saved.
    """
    train, test = train_test_split(read_libsvm(spark, libsvm_path, num_features), (train_share, 1 - train_share), seed)
    model = fit_random_forest(train.unionByName(test), train, "label", "features", num_trees=num_trees, seed=seed)
    persist_model(model, model_path, overwrite=True)
    reloaded = load_model(model_path)
    scored_path = work_path(spark, "scored", "forest")
    before = model.transform(test).select("label", "features", F.col("predicted_label").alias("before"))
    after = reloaded.transform(before).select("label", "before", "predicted_label")
    write_table(after, scored_path)
    scored = spark.read.parquet(scored_path)
    if scored.filter(F.col("before") != F.col("predicted_label")).limit(1).count() > 0:
        raise RuntimeError("reloaded forest predicts differently from the saved one")
    summary = classification_accuracy(
        scored.select(F.col("label").cast("double").alias("label"),
                      F.col("predicted_label").cast("double").alias("prediction")), "label", "prediction")
    return ForestRun(summary.select(F.col("rows").alias("test_rows"), "accuracy", "error"), model_path, reloaded)


def score_vectors(model_path: str, scenarios: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Score a table of array-valued scenarios with a saved forest pipeline.

    Every scenario keeps its row; one without a complete vector cannot be scored
    and gets a null prediction.
    """
    model = load_model(model_path)
    complete = F.col(vector_col).isNotNull() & ~F.exists(F.col(vector_col), lambda v: v.isNull())
    tagged = scenarios.select(id_col, vector_col, complete.alias("_complete"))
    features = tagged.filter("_complete").select(id_col, array_to_vector(F.col(vector_col)).alias("features"))
    scored = score_table(model, features).select(
        id_col, F.col("predicted_label").cast("double").cast("int").alias("predicted_label"))
    unscored = tagged.filter(~F.col("_complete")).select(id_col, F.lit(None).cast("int").alias("predicted_label"))
    return scored.unionByName(unscored)


def libsvm_table(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """LIBSVM lines as ``label double, features array<double>`` (dense, zeros filled)."""
    return read_libsvm(spark, path, num_features).select("label", vector_to_array("features").alias("features"))


# ---------------------------------------------------------------------------
# Sentiment text classifier

def text_stages(text_col: str = "text", learned: Mapping[str, str] | None = None):
    """Transformers from raw text to stop-word-free lemma tokens; they carry the tagger and the ``learned`` verb forms."""
    statement = f"SELECT *, {text_lemmas_sql(f'`{text_col}`', learned)} AS lemmas FROM __THIS__"
    return [SQLTransformer(statement=statement), StopWordsRemover(inputCol="lemmas", outputCol="tokens", stopWords=english_stop_words())]


@dataclass
class LabelledTexts:
    """Prepared texts with a fitted label indexer, split for training and testing, and the stages that prepared them."""

    prep: PipelineModel
    labels: StringIndexerModel
    train: DataFrame
    test: DataFrame


def labelled_texts(tweets: DataFrame, positive: str, train_share: float, seed: int, num_features: int = 4096) -> LabelledTexts:
    """Tokens of every text with two or more, labelled as ``positive`` or not.

    Label indexing, IDF and every tree level each pass over the prepared rows;
    writing them once means the text is parsed and lemmatised only once, and a
    lost executor recomputes from the written files, not from the raw export.
    The training rows come in parts that suit trees over ``num_features`` features.
    """
    spark = tweets.sparkSession
    prep = PipelineModel(stages=text_stages("text", learn_verb_forms(tweets, "text")))
    labelled = tweets.select("unit_id", "text", binary_label("airline_sentiment", positive).alias("label_text"))
    path = write_table(prep.transform(labelled).filter(F.size("tokens") >= 2).select("unit_id", "label_text", "tokens"),
                       work_path(spark, "prepared", "sentiment"))
    kept = spark.read.parquet(path)
    train, test = train_test_split(kept, (train_share, 1 - train_share), seed, key="unit_id")
    return LabelledTexts(prep, index_label_column(kept, "label_text"), spread_for_trees(train, num_features, "unit_id"), test)


def sentiment_model_choice(tweets: DataFrame, model_path: str, positive: str = "negative", trees: int = 256,
                           train_share: float = 0.7, seed: int = 42, num_features: int = 4096) -> DataFrame:
    """Compare a decision tree with a random forest over three folds of the training rows, and save the better one.

    Returns for each candidate ``cv_accuracy`` (mean over the folds),
    ``test_accuracy`` (after fitting on all training rows), ``test_rows``,
    ``majority_share`` (the most common label's share of them) and ``chosen``.  Test
    rows play no part in the choice.  The saved pipeline starts from raw text.
    """
    texts = labelled_texts(tweets, positive, train_share, seed, num_features)
    spark, label = tweets.sparkSession, texts.labels.getOutputCol()
    shape = {"labelCol": label, "featuresCol": "features", "maxDepth": 5, "maxBins": 32, "impurity": "gini", "seed": seed}
    features = tfidf_stages("tokens", "features", num_features)
    best, accuracy, models = choose_by_folds(texts.labels.transform(texts.train), label, {
        "decision_tree": [*features, DecisionTreeClassifier(**shape)],
        "random_forest": [*features, RandomForestClassifier(numTrees=trees, **shape)]}, key="unit_id", seed=seed)
    decode = decode_labels("prediction", "predicted_label", texts.labels.labels)
    persist_model(PipelineModel(stages=[*texts.prep.stages, *models[best].stages, decode]), model_path, overwrite=True)
    test = texts.labels.transform(texts.test)
    rows = []
    for name, model in models.items():
        right, n = model.transform(test).agg(F.count_if(F.col("prediction") == F.col(label)), F.count(F.lit(1))).first()
        rows.append((name, float(accuracy[name]), right / n if n else None, n, name == best))
    most = test.groupBy(label).count().agg(F.max("count")).first()[0]
    return literal_table(spark, rows, "model string, cv_accuracy double, test_accuracy double, test_rows long, chosen boolean").select(
        "model", "cv_accuracy", "test_accuracy", "test_rows", (F.lit(most) / F.col("test_rows")).alias("majority_share"), "chosen")


@dataclass
class SentimentRun:
    confusion: DataFrame
    accuracy: DataFrame
    false_positive_rate: DataFrame
    model_path: str


def sentiment_classifier(tweets: DataFrame, model_path: str, positive: str = "negative",
                         train_share: float = 0.7, seed: int = 42, num_features: int = 4096) -> SentimentRun:
    """Train, evaluate and save a '<positive>'-or-not text classifier.

    Texts become lemmas and stop-word-free tokens; rows with fewer than two
    tokens are dropped; labels are indexed on all kept rows.  Hashed term
    frequencies and IDF weights are fitted on the training rows with the tree,
    and the saved pipeline starts from raw text, so it scores new text directly.
    """
    spark = tweets.sparkSession
    texts = labelled_texts(tweets, positive, train_share, seed, num_features)
    features = tfidf_stages("tokens", "features", num_features)
    tree = fit_decision_tree(texts.train, texts.labels, "features", pre_stages=features, seed=seed)
    model = PipelineModel(stages=[*texts.prep.stages, *tree.stages])
    persist_model(model, model_path, overwrite=True)
    scored_path = work_path(spark, "scored", "sentiment")
    write_table(tree.transform(texts.test).select(F.col("label_text").alias("actual"),
                                            F.col("predicted_label").alias("predicted")), scored_path)
    scored = spark.read.parquet(scored_path)
    return SentimentRun(confusion_matrix(scored, "actual", "predicted").unionByName(_missing_cells(spark, scored))
                        .groupBy("actual", "predicted").agg(F.sum("n").cast("long").alias("n")),
                        classification_accuracy(scored, "actual", "predicted"),
                        false_positive_rate(scored, "actual", "predicted"),
                        model_path)


def _missing_cells(spark: SparkSession, scored: DataFrame) -> DataFrame:
    """Zero cells for the full true/false grid, whatever labels the test rows hold."""
    grid = [(a, p, 0) for a in ("true", "false") for p in ("true", "false")]
    return literal_table(spark, grid, "actual string, predicted string, n bigint")


def score_text_stream(stream: DataFrame, model_path: str, out: str, checkpoint: str,
                      id_col: str = "unit_id") -> DataFrame:
    """Score a text stream with a saved pipeline loaded once; predictions are appended to ``out``."""
    model = load_model(model_path)
    scored = model.transform(stream).select(id_col, "predicted_label")
    run_until_done(sink_append(scored, out, checkpoint))
    return stream.sparkSession.read.parquet(out)


def tweet_lemmas(tweets: DataFrame) -> DataFrame:
    """Per tweet, the ordered lemmas of its cleaned all-letter words of 3+ letters, by how each word is used.

    The tweets themselves say which verbs end in a silent e (see ``learn_verb_forms``).
    """
    return tweets.select("unit_id", F.expr(text_lemmas_sql("text", learn_verb_forms(tweets, "text"))).alias("lemmas"))


def tweet_lemmas_query(spark: SparkSession, root: str) -> DataFrame:
    return tweet_lemmas(read_table(spark, root, "tweets"))


SEGMENT_COST_SQL = """
WITH w AS (SELECT row_number() OVER () AS rid, * FROM wholesale_accounts
           WHERE channel IS NOT NULL AND fresh IS NOT NULL AND milk IS NOT NULL AND grocery IS NOT NULL
             AND frozen IS NOT NULL AND detergents_paper IS NOT NULL AND delicassen IS NOT NULL),
c AS (SELECT avg(channel) c0, avg(fresh) c1, avg(milk) c2, avg(grocery) c3, avg(frozen) c4,
             avg(detergents_paper) c5, avg(delicassen) c6 FROM w GROUP BY channel),
d AS (SELECT w.rid, min((w.channel - c0) ^ 2 + (w.fresh - c1) ^ 2 + (w.milk - c2) ^ 2 + (w.grocery - c3) ^ 2
                        + (w.frozen - c4) ^ 2 + (w.detergents_paper - c5) ^ 2 + (w.delicassen - c6) ^ 2) AS m
      FROM w, c GROUP BY w.rid)
SELECT sum(m) AS cost, count(*) AS rows FROM d
"""
