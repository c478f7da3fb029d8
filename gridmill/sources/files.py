"""File readers for delimited text, JSON, plain text and LIBSVM.

Every reader returns a lazy DataFrame; nothing is read until an action runs, and
a later ``select``/``filter`` is pushed into the scan where the format allows.
Paths may be any Hadoop URI (local, HDFS, object stores).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header line; every column is read as text."""
    return spark.read.csv(path, header=True)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV with a header line and types inferred from the values.

    Quoted fields may hold separators, doubled quotes and line ends, so a file is
    not split: keep large exports as many moderate files.
    Inference costs an extra pass over the files; prefer a declared schema for
    production-sized inputs.
    """
    return spark.read.csv(path, header=True, inferSchema=True, sep=sep, escape='"', multiLine=True)


def read_csv_multiline(spark: SparkSession, path: str, sep: str = ",",
                       quote: str = '"', escape: str = '"') -> DataFrame:
    """CSV whose quoted fields may span lines; every column is text.

    Multi-line CSV cannot be split inside a file, so each file is one task; keep
    such exports as many moderate files rather than one huge one.
    """
    return spark.read.csv(path, header=True, multiLine=True, sep=sep, quote=quote, escape=escape)


def read_csv_dialect(spark: SparkSession, path: str, sep: str = ";", quote: str = "^",
                     date_format: str = "M/d/y") -> DataFrame:
    """Multi-line CSV in a custom dialect with inferred types.

    ``M/d/y`` reads a two-digit year literally (``12/28/16`` is year 16); pass
    ``M/d/yy`` for two-digit years.
    """
    return spark.read.csv(path, header=True, multiLine=True, sep=sep, quote=quote,
                          dateFormat=date_format, inferSchema=True)


def read_csv_schema(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
                    sep: str = ",", quote: str = '"', escape: str | None = None,
                    date_format: str | None = None, multi_line: bool = True) -> DataFrame:
    """CSV under a declared schema: no inference pass, types fixed by the caller.

    Declared non-nullability is not enforced by file sources; a null in a
    non-null field is read as null.
    """
    options = {"header": header, "sep": sep, "quote": quote, "multiLine": multi_line}
    if escape is not None:
        options["escape"] = escape
    if date_format is not None:
        options["dateFormat"] = date_format
    return spark.read.schema(schema).options(**options).csv(path)


def read_csv_drop_malformed(spark: SparkSession, path: str, schema: T.StructType,
                            header: bool = True, multi_line: bool = True,
                            escape: str = '"') -> DataFrame:
    """CSV under a declared schema that silently drops rows that fail to parse.

    Spark checks only the columns a query reads, so a later projection can keep
    a row that a full read would drop; select every column before filtering if
    full validation is wanted.
    """
    return (spark.read.schema(schema)
            .options(header=header, multiLine=multi_line, mode="DROPMALFORMED", escape=escape)
            .csv(path))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON Lines: one object per line (splittable, so large files parallelise)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_multiline(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A top-level JSON array (or one object) per file; one row per element."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_text(spark: SparkSession, path: str, whole_text: bool = False) -> DataFrame:
    """Plain text: one ``value`` row per line (or per file with ``whole_text``)."""
    return spark.read.text(path, wholetext=whole_text)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """LIBSVM ``label index:value ...`` lines to ``(label double, features vector)``.

    Indices in the file are one-based.  Declaring ``num_features`` saves the pass
    that would otherwise scan every line for the largest index.
    """
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def _literal(value, dtype: T.DataType):
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.ArrayType):
        return F.array(*[_literal(v, dtype.elementType) for v in value]).cast(dtype)
    return F.lit(value).cast(dtype)


def literal_table(spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType | str) -> DataFrame:
    """A small table of literal rows (lookup charts, stop lists, model summaries).

    The rows become constants of the plan itself, expanded by ``inline`` on
    one generated row, so the table needs no data shipped from Python and
    joins or unions with other tables like any scan.
    """
    struct = schema if isinstance(schema, T.StructType) else T.DataType.fromDDL(schema)
    row_type = T.StructType([T.StructField(f.name, f.dataType, True) for f in struct.fields])
    items = [F.struct(*[_literal(v, f.dataType).alias(f.name) for v, f in zip(row, struct.fields)])
             for row in rows]
    array = F.array(*items).cast(T.ArrayType(row_type)) if items else F.array().cast(T.ArrayType(row_type))
    return spark.range(1).select(F.inline(array))


def from_values(spark: SparkSession, values: Iterable, dtype: T.DataType | str = "string",
                name: str = "value") -> DataFrame:
    """A one-column table built from a small in-memory list (stop lists, lookups)."""
    schema = f"{name} {dtype}" if isinstance(dtype, str) else T.StructType([T.StructField(name, dtype)])
    return literal_table(spark, [(v,) for v in values], schema)
