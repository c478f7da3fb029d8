"""Turn raw documents into training shards, one stage after the other.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps.
:func:`run` writes every stage's result to the shared folder and reads it back,
so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.llm import decontaminate, language, mixing, sharding, simhash
from gridmill.llm.queries import MARGINALS, SHARDS, table
from gridmill.session import work_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, which have no language."""
    model = language.train(docs)
    return language.keep_known(docs, model)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontaminate.remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def balanced(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that small sources, languages and kinds of text count for more."""
    return mixing.take_mix(docs, MARGINALS)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of near-equal bytes that each document goes to."""
    return sharding.with_shards(docs, SHARDS)


STAGES = [("language", known_language), ("near duplicates", one_of_each), ("benchmark", no_benchmark), ("mix", balanced), ("shards", sharded)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the result has each kept document and its shard."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = work_path(spark, "corpus", stage.__name__)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
