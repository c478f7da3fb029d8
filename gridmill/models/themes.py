"""Themes of short texts, found from which words occur together."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmill.session import work_path
from gridmill.sources.sinks import write_table


def find_themes(texts: DataFrame, key: str, tokens: str, k: int = 10, words: int = 5, lift: float = 1.5,
                vocabulary: int = 20_000, seed: int = 42) -> DataFrame:
    """Put each text into one of ``k`` themes: ``theme`` from 0, and ``theme_words``, the words that mark it most.

    Texts are grouped by the angle between their weighted words, learned over the
    ``vocabulary`` words that most texts use.  A word marks a theme if the theme's
    texts use it at least ``lift`` times as often as the others; words that are
    common inside and rare outside come first, ties in code-point order.
    """
    spark = texts.sparkSession
    stages = [CountVectorizer(inputCol=tokens, outputCol="counts", vocabSize=vocabulary, binary=True),
              IDF(inputCol="counts", outputCol="weights"), Normalizer(inputCol="weights", outputCol="direction"),
              # The constant gives texts without any known word a direction, too.
              VectorAssembler(inputCols=["direction", "constant"], outputCol="features"),
              KMeans(featuresCol="features", predictionCol="theme", k=k, distanceMeasure="cosine", seed=seed, maxIter=40)]
    texts = texts.select(key, tokens, F.lit(0.05).alias("constant"))
    if texts.isEmpty():
        return texts.select(key, F.lit(0).alias("theme"), F.array().cast("array<string>").alias("theme_words"))
    path = write_table(Pipeline(stages=stages).fit(texts).transform(texts).select(key, tokens, "theme"), work_path(spark, "scored", "themes"))
    placed = spark.read.parquet(path)
    sizes = placed.groupBy("theme").agg(F.count(F.lit(1)).alias("texts"))  # k rows
    total = placed.count()
    used = placed.select("theme", F.explode(F.array_distinct(tokens)).alias("word")).groupBy("theme", "word").agg(F.count(F.lit(1)).alias("n"))
    inside = F.col("n") / F.col("texts")
    outside = (F.sum("n").over(Window.partitionBy("word")) - F.col("n")) / F.greatest(total - F.col("texts"), F.lit(1))
    marks = (used.join(F.broadcast(sizes), "theme").select("theme", "word", inside.alias("inside"), outside.alias("outside"))
             .withColumn("rank", F.row_number().over(Window.partitionBy("theme").orderBy(
                 F.desc(F.col("inside") >= lift * F.col("outside")), F.desc(F.col("inside") - F.col("outside")), "word")))
             .filter(F.col("rank") <= words))
    lists = marks.groupBy("theme").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda w: w["word"]).alias("theme_words"))
    return placed.select(key, "theme").join(F.broadcast(lists), "theme", "left").select(key, "theme", "theme_words")
