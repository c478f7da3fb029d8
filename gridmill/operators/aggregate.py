"""Grouped and global aggregates.

All of them plan as two-phase hash aggregates: each task pre-aggregates its rows
(map-side combine) and only one partial row per key and task is shuffled, so a
hot key costs one row per task, not a third of the table on one reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmill.functions.scalars import cents, from_cents


def count_by_key(df: DataFrame, *keys, name: str = "count") -> DataFrame:
    """Rows per distinct key; null keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_aggregate(df: DataFrame, keys: Sequence, aggs: Mapping[str, Column]) -> DataFrame:
    """Aliased aggregates per group, e.g. ``{"n": F.count("x"), "top": F.max("y")}``."""
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """A one-row table with the row count; 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def reduce_concat(df: DataFrame, col: str, order_by: str, keys: Sequence[str] = (), sep: str = "",
                  name: str = "concatenated", count: str | None = None) -> DataFrame:
    """Concatenate ``col`` per group in ``order_by`` order; nulls are skipped.

    Rows are dealt out by ranges of group and order, so a large group is sorted and
    joined up by many tasks, each with a piece of it.  Only the finished pieces of a
    group meet, in the order of their ranges.  ``count`` names a column for the rows
    of each group, nulls included.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = (df.select(*dict.fromkeys([*keys, col, order_by])).repartitionByRange(parts, *keys, order_by).withColumn("_part", F.spark_partition_id())
              .groupBy(*keys, "_part").agg(ordered_concat(col, order_by, sep).alias("_piece"), F.count(F.lit(1)).alias("_rows")))
    counted = [F.sum("_rows").alias(count)] if count else []
    return pieces.groupBy(*keys).agg(ordered_concat("_piece", "_part", sep).alias(name), *counted)


def ordered_concat(col: str, order_by: str, sep: str = "") -> Column:
    """``listagg(col, sep) WITHIN GROUP (ORDER BY order_by)`` as an aggregate Column."""
    quoted_sep = sep.replace("'", "''")
    return F.expr(f"listagg(`{col}`, '{quoted_sep}') WITHIN GROUP (ORDER BY `{order_by}`)")


def sum_by_key(df: DataFrame, key: str, value: str, name: str = "total") -> DataFrame:
    return df.groupBy(key).agg(F.sum(value).alias(name))


def money_sum(col, name: str) -> Column:
    """Exact sum of a money column: added as whole cents, returned as double."""
    return from_cents(F.sum(cents(col))).alias(name)


def distinct_count(df: DataFrame, keys: Sequence, col: str, name: str = "distinct",
                   rsd: float | None = None) -> DataFrame:
    """Distinct non-null values of ``col`` per group: exact, or estimated when ``rsd`` is given.

    Exact counting plans as a two-phase distinct aggregate: each task drops its
    repeated (key, value) pairs, the pairs shuffle on both columns (so a hot key
    spreads over its values), and per-key counts are then partially aggregated.
    Its shuffle never exceeds the distinct pairs of a task.  A HyperLogLog++
    sketch (``rsd`` = relative standard error) instead ships one fixed-size
    sketch per group per task, which pays off when groups are few and each holds
    very many distinct values, and costs more than the pairs when groups are many.
    """
    if rsd is None:
        agg = F.count_distinct(F.col(col))
    else:
        agg = F.approx_count_distinct(F.col(col), rsd)
    return df.groupBy(*keys).agg(agg.cast("long").alias(name))
