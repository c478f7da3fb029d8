"""Parquet tables laid out as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmill.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, declared: bool = True) -> DataFrame:
    """Read one table; with ``declared`` the known schema is applied, not inferred.

    A declared schema also lets the scan prune to the columns a job selects:
    Catalyst pushes the projection and filters into the parquet reader.
    """
    reader = spark.read
    schema = schemas.BY_NAME.get(name) if declared else None
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
