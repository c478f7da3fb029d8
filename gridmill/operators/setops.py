"""Unions, replication, set difference and even redistribution."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema``; columns it lacks become typed nulls."""
    present = {c.lower() for c in df.columns}
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name.lower() in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def union_by_name(dfs: Sequence[DataFrame], schema: T.StructType | None = None) -> DataFrame:
    """Union aligned by column name, keeping duplicates; optionally cast to ``schema`` first."""
    frames = [conform(df, schema) if schema is not None else df for df in dfs]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def harmonize_sources(sources: Sequence[tuple[DataFrame, Mapping[str, Column]]],
                      schema: T.StructType) -> DataFrame:
    """Map differently shaped sources to one schema and union them, keeping every row.

    Each source comes with its mapping from target column to an expression over
    that source (nested fields, constants, parsed values).  Target columns a
    mapping leaves out become typed nulls; every column is cast to ``schema``.
    The union is a narrow operation: no rows move between partitions.
    """
    mapped = [df.select(*[expr.alias(name) for name, expr in mapping.items()]) for df, mapping in sources]
    return union_by_name(mapped, schema)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union aligned by position, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.union(df)
    return out


def replicate_rows(df: DataFrame, copies: int) -> DataFrame:
    """Every row ``copies`` times, as one generator instead of a union of copies.

    A plan of hundreds of union branches costs seconds of analysis; exploding a
    sequence is one projection, and each task replicates its own rows.
    """
    if copies < 1:
        raise ValueError("copies must be at least 1")
    return (df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
            .drop("_copy"))


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Set difference: distinct rows of ``left`` that are not rows of ``right``."""
    return left.subtract(right)


def repartition_rows(df: DataFrame, n: int) -> DataFrame:
    """Round-robin redistribution into ``n`` partitions (a full shuffle)."""
    return df.repartition(n)


def partition_sizes(df: DataFrame, n: int) -> DataFrame:
    """Rows per partition after a round-robin redistribution into ``n`` partitions.

    Every partition id 0..n-1 appears, with 0 for an empty one.
    """
    spark = df.sparkSession
    counts = (repartition_rows(df, n)
              .select(F.spark_partition_id().alias("partition"))
              .groupBy("partition").agg(F.count(F.lit(1)).alias("rows")))
    ids = spark.range(n).select(F.col("id").cast("int").alias("partition"))
    return (ids.join(counts, "partition", "left")
            .select("partition", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
