"""Connected components of a link table, grown by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmill.session import work_path


def _stored(rows: DataFrame) -> DataFrame:
    """Write rows to the shared folder and read them back, so that no later step repeats earlier work."""
    path = work_path(rows.sparkSession, "components")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _pull(pairs: DataFrame, keep) -> DataFrame:
    """Point the neighbours ``v`` of each ``u`` at the smallest of them and ``u`` itself."""
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return pairs.join(least, "u").filter(keep).select(F.col("v").alias("u"), F.col("m").alias("v"))


def components(links: DataFrame) -> DataFrame:
    """Node and smallest reachable node for every node that has a link.

    ``links`` holds pairs of longs ``u``, ``v`` in any direction; repeats, loops
    and pairs with a null are harmless.  Each round sends every node's larger
    neighbours, then its smaller ones, to the smallest node next to it.  Rounds
    grow with the logarithm of the longest path.  Links stay in the shared
    folder; only their number and a checksum reach the driver.
    """
    edges = _stored(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u != v").distinct())
    mark = lambda df: df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
    last = None
    while (now := mark(edges)) != last:
        last = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _pull(both, F.col("v") > F.col("u")).filter("u != v").distinct()
        small = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = _stored(large.join(small, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v").filter("u != v").distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
