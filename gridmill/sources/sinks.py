"""Sinks: written tables, JDBC tables and Kafka topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None,
                fmt: str = "parquet") -> str:
    """Write ``df`` as a table at ``path`` and return the path.

    Writing and re-reading a table is also how a long lineage is cut: the read
    starts a fresh plan, and a lost executor recomputes from the files.
    """
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "overwrite", num_partitions: int | None = None) -> None:
    """Replace (or append to) a database table with the rows of ``df``.

    Each partition opens one connection; ``num_partitions`` bounds the number of
    concurrent writers the database sees.  Credentials come from the caller.
    """
    if num_partitions is not None:
        df = df.coalesce(num_partitions)
    df.write.jdbc(url=url, table=table, mode=mode, properties=dict(properties or {}))


def kafka_payload(df: DataFrame, value_col: str, key_col: str | None = None) -> DataFrame:
    """Shape rows as Kafka messages: a string ``value`` and an optional ``key``."""
    cols = [F.col(value_col).cast("string").alias("value")]
    if key_col is not None:
        cols.insert(0, F.col(key_col).cast("string").alias("key"))
    return df.select(*cols)


def write_kafka(df: DataFrame, servers: str, topic: str, value_col: str = "value",
                key_col: str | None = None, options: dict[str, str] | None = None) -> None:
    """Publish every row of ``df`` as one message to ``topic``.

    Needs the Spark Kafka connector on the classpath and a reachable broker.
    """
    (kafka_payload(df, value_col, key_col).write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("topic", topic)
     .options(**(options or {}))
     .save())
