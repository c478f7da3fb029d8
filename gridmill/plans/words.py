"""Word counts over prose and forum messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmill.functions.text import clean_line, split_words
from gridmill.operators.relational import bounded_broadcast, join_anti, top_k
from gridmill.sources.files import from_values, read_json_lines

MESSAGE = T.StructType([T.StructField("text", T.StringType())])

# The short stop list the prose and forum word counts use by default.
DEFAULT_STOP_WORDS = ["a", "an", "and", "the", "of", "to", "in", "is", "it", "that"]


def word_frequency(lines: DataFrame, col: str = "value", stop_words: Sequence[str] = DEFAULT_STOP_WORDS,
                   k: int = 500) -> DataFrame:
    """The ``k`` most frequent tokens, counted case-sensitively, leaving out stop words in any case.

    Lines lose their CR characters and split at single spaces; punctuation stays
    part of a token.  Stop words are removed before counting, so they never
    reach the shuffle; ties are ordered by word.
    """
    stop = sorted({w.lower() for w in stop_words})
    words = lines.select(F.explode(split_words(F.regexp_replace(F.col(col), "\r", ""))).alias("word"))
    kept = words.filter(~F.lower(F.col("word")).isin(stop))
    counts = kept.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, "count", k, tie_break=[F.asc("word")])


def read_prose_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain-text corpus split into lines at LF only (CR stays in the line to be deleted)."""
    return spark.read.option("lineSep", "\n").text(path)


def top_terms(messages: DataFrame, stop_table: DataFrame, col: str = "text", k: int = 20) -> DataFrame:
    """The ``k`` most used lower-cased words of message bodies after removing a stop table.

    Bodies lose CR/LF (joining the words around them), are trimmed and lower-cased,
    and split at single spaces.  Stop words leave through an anti-join that keeps
    repeated tokens; the stop table is deduplicated and broadcast after a size check.
    """
    tokens = messages.select(F.explode(split_words(clean_line(F.col(col)))).alias("word"))
    stop = stop_table.select(F.col(stop_table.columns[0]).alias("word")).filter(F.col("word").isNotNull()).distinct()
    kept = join_anti(tokens, bounded_broadcast(stop), "word", broadcast_right=False)
    counts = kept.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, "count", k, tie_break=[F.asc("word")])


def read_message_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Message bodies from JSON Lines, one object per line; the declared schema spares a pass over the files."""
    return read_json_lines(spark, path, MESSAGE)


def word_frequency_files(spark: SparkSession, path: str) -> DataFrame:
    """The 500 most frequent words of plain-text files."""
    return word_frequency(read_prose_lines(spark, path))


def top_terms_files(spark: SparkSession, path: str) -> DataFrame:
    """The 20 most used words of message bodies in JSON Lines files."""
    return top_terms(read_message_bodies(spark, path), from_values(spark, DEFAULT_STOP_WORDS, "string", "word"))


def ranked(df: DataFrame, order) -> DataFrame:
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
