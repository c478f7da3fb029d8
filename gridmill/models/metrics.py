"""Classification metrics as aggregates over (actual, predicted) columns.

All of them reduce the scored table with one grouped aggregate; only the
confusion cells (labels squared, a bounded set) are combined afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def classification_accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: rows, accuracy (share of exact matches, null when empty), error = 1 - accuracy."""
    hit = F.when(F.col(label) == F.col(prediction), 1.0).otherwise(0.0)
    return (df.agg(F.count(F.lit(1)).alias("rows"), F.avg(hit).alias("accuracy"))
            .select("rows", "accuracy", (F.lit(1.0) - F.col("accuracy")).alias("error")))


def confusion_cells(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Counts of each observed (actual, predicted) pair."""
    return (df.groupBy(F.col(label).alias("actual"), F.col(prediction).alias("predicted"))
            .agg(F.count(F.lit(1)).alias("n")))


def confusion_matrix(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Counts for every (actual, predicted) pair over the labels seen in either column, 0 where none.

    The label set is gathered into one array (bounded by the number of classes)
    and expanded to the grid with generators; the cells join onto it.
    """
    cells = confusion_cells(df, label, prediction)
    labels = (cells.select(F.explode(F.array("actual", "predicted")).alias("l"))
              .filter(F.col("l").isNotNull())
              .agg(F.array_sort(F.collect_set("l")).alias("labels")))
    grid = (labels.select(F.explode("labels").alias("actual"), "labels")
            .select("actual", F.explode("labels").alias("predicted")))
    return (grid.join(cells, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def false_positive_rate(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per class: rows wrongly predicted as the class / rows whose actual class differs.

    Null when no row has a different actual class.  The grand total enters as a
    scalar subquery of the same plan, so nothing runs until the result is used.
    """
    cells = confusion_cells(df.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull()), label, prediction)
    total = F.coalesce(cells.agg(F.sum("n")).scalar(), F.lit(0))
    actual = cells.groupBy(F.col("actual").alias("label")).agg(F.sum("n").alias("actual_n"))
    wrong = (cells.filter(F.col("actual") != F.col("predicted"))
             .groupBy(F.col("predicted").alias("label")).agg(F.sum("n").alias("fp")))
    labels = (cells.select(F.explode(F.array("actual", "predicted")).alias("label")).distinct())
    joined = labels.join(actual, "label", "left").join(wrong, "label", "left")
    denominator = total - F.coalesce(F.col("actual_n"), F.lit(0))
    return joined.select("label", F.try_divide(F.coalesce(F.col("fp"), F.lit(0)).cast("double"),
                                                 denominator.cast("double")).alias("false_positive_rate"))
