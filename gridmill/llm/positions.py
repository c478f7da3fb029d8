"""Places of rows within groups, counted without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmill.session import work_path


def free_names(df: DataFrame, n: int) -> list[str]:
    """``n`` column names that ``df`` does not have."""
    taken = {c.lower() for c in df.columns}
    return [name for name in (f"_{i}" for i in range(n + len(taken))) if name not in taken][:n]


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the place of each row in its group, from 0 without gaps, in ``order``.

    Rows are dealt out by ranges of group and order, so a large group lies in
    many tasks.  Each task counts its own part, and the counts of the parts
    before it are added.  Rows that tie in every column of ``order`` get places
    in any order.  Rows with a null group count as one group.
    """
    spark, path = rows.sparkSession, work_path(rows.sparkSession, "numbered")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartitionByRange(parts, group, *order).sortWithinPartitions(group, *order)
     .withColumn("_row", F.monotonically_increasing_id()).write.parquet(path))
    placed = spark.read.parquet(path).withColumn("_part", F.shiftright("_row", 33))
    pieces = placed.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = pieces.select(F.col(group).alias("_group"), F.col("_part").alias("_of"), (before - F.col("_first")).alias("_shift"))
    return (placed.join(pieces, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
            .withColumn(name, F.col("_row") + F.col("_shift")).drop("_row", "_part", "_group", "_of", "_shift"))
