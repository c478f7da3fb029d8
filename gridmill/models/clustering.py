"""K-means segmentation and its cost, computed from the data and the centres."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmill.models.features import assemble_features
from gridmill.sources.files import literal_table


def squared_distance(cols: Sequence[str], center: Sequence[float]) -> Column:
    """Squared Euclidean distance of the row's ``cols`` to one centre, as an expression."""
    terms = [(F.col(c).cast("double") - F.lit(float(v))) * (F.col(c).cast("double") - F.lit(float(v)))
             for c, v in zip(cols, center)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest_center(cols: Sequence[str], centers: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(index of the nearest centre, ties to the lower index; its squared distance).

    The centres are model-sized literals, so the whole assignment is one
    generated-code projection with no join.
    """
    dists = [squared_distance(cols, c) for c in centers]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    index = F.lit(len(dists) - 1)
    for i in range(len(dists) - 2, -1, -1):
        index = F.when(dists[i] == best, F.lit(i)).otherwise(index)
    return index.cast("int"), best


def segment_cost(df: DataFrame, cols: Sequence[str], centers: Sequence[Sequence[float]]) -> DataFrame:
    """Sum over complete rows of the smallest squared distance to any centre, and the row count."""
    complete = df.na.drop(subset=list(cols))
    _, best = nearest_center(cols, centers)
    return complete.agg(F.sum(best).alias("cost"), F.count(F.lit(1)).alias("rows"))


def kmeans_cost(model, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Clustering cost of ``df`` for a fitted k-means model: :func:`segment_cost` at its centres."""
    return segment_cost(df, cols, [[float(v) for v in c] for c in model.clusterCenters()])


def fit_kmeans(df: DataFrame, cols: Sequence[str], k: int = 3, max_iter: int = 20, seed: int = 42):
    """K-means (k-means|| initialisation) on unscaled features of the complete rows."""
    data = assemble_features(df, cols).select("features")
    return KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features").fit(data)


def customer_segments(df: DataFrame, cols: Sequence[str], k: int = 3, max_iter: int = 20,
                      seed: int = 42) -> DataFrame:
    """One row per cluster: its size, its centre and the total clustering cost.

    Rows are assigned to the nearest returned centre (ties to the lower cluster)
    and the cost is recomputed from the data and those centres.
    """
    model = fit_kmeans(df, cols, k, max_iter, seed)
    centers = [[float(v) for v in c] for c in model.clusterCenters()]
    complete = df.na.drop(subset=list(cols))
    index, best = nearest_center(cols, centers)
    per_cluster = complete.groupBy(index.alias("cluster")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(best).alias("cost"))
    spark: SparkSession = df.sparkSession
    center_table = literal_table(spark, list(enumerate(centers)), "cluster int, center array<double>")
    joined = center_table.join(per_cluster, "cluster", "left")
    # The total runs over the k cluster rows only.
    total = F.sum(F.coalesce("cost", F.lit(0.0))).over(Window.partitionBy())
    return joined.select("cluster", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "center",
                         total.alias("total_cost"))
