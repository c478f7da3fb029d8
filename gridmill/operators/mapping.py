"""Row-wise maps, table functions and per-partition processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmill.functions.text import split_words


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix_values(df: DataFrame, col: str, prefix: str = "word: ", name: str = "labelled",
                  keep: Sequence[str] = ()) -> DataFrame:
    """Map each value to ``prefix + value``; null stays null."""
    return df.select(*keep, F.concat(F.lit(prefix), F.col(col)).alias(name))


def conform_records(df: DataFrame, schema: T.StructType, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Conform rows to a record type in one projection of casts.

    Text fields declared as dates are parsed with ``date_format``; invalid dates
    become null rather than failing the job.
    """
    cols = []
    for f in schema.fields:
        src_type = df.schema[f.name].dataType
        if isinstance(f.dataType, T.DateType) and isinstance(src_type, T.StringType):
            cols.append(F.try_to_date(F.col(f.name), date_format).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def explode_words(df: DataFrame, col: str, name: str = "word", sep: str = " ",
                  keep: Sequence[str] = ()) -> DataFrame:
    """One row per non-empty token of ``col`` split at ``sep``; null text gives no rows."""
    return df.select(*keep, F.explode(split_words(F.col(col), sep)).alias(name))


def split_key_value(df: DataFrame, col, sep: str = ":", key: str = "level", value: str = "message",
                    keep: Sequence[str] = ()) -> DataFrame:
    """Split a line at the first ``sep``: text before it is the key, the rest the value.

    A line without ``sep`` is its own key with a null value.
    """
    parts = F.split(_col(col), sep, 2)
    return df.select(*keep, F.get(parts, 0).alias(key), F.get(parts, 1).alias(value))


def pack_struct(df: DataFrame, name: str, fields: dict[str, Column], keep: Sequence[str] = ()) -> DataFrame:
    """Pack computed fields into one struct column."""
    return df.select(*keep, F.struct(*[c.alias(n) for n, c in fields.items()]).alias(name))


def map_partitions(df: DataFrame, setup: Callable[[], object],
                   fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                   schema: T.StructType | str) -> DataFrame:
    """Apply ``fn(resource, batch)`` to Arrow batches, building ``resource`` once per partition.

    Use this for costly per-row annotators (taggers, dictionaries, models) that
    must not be rebuilt per row; the batches stream through, so a partition is
    never held in memory whole.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        for batch in batches:
            yield fn(resource, batch)

    return df.mapInPandas(run, schema)
