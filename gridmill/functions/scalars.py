"""Scalar Column functions: strings, dates, labels, payloads and money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_fields(*parts) -> Column:
    """Concatenate columns and literals; any null part makes the result null.

    Plain strings are taken as literals, Columns as columns.
    """
    return F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts])


def array_item(col, index: int) -> Column:
    """Zero-based array element; null when the array is null or too short."""
    return F.get(_col(col), index)


def binary_label(col, positive: str) -> Column:
    """The text ``'true'`` when ``col`` equals ``positive``, otherwise ``'false'`` (null included)."""
    return F.when(_col(col) == F.lit(positive), F.lit("true")).otherwise(F.lit("false"))


def decode_payload(col) -> Column:
    """A binary message payload as UTF-8 text; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(_col(col).cast("string"))


def parse_date(col, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to a date by ``fmt``; text that is not a valid date in that form gives null."""
    return F.try_to_date(_col(col), fmt)


def day_year_label(col) -> Column:
    """``<day of month>_<four-digit year>`` without padding, e.g. ``7_2026``; null stays null."""
    d = _col(col)
    return F.concat(F.dayofmonth(d).cast("string"), F.lit("_"), F.year(d).cast("string"))


def square_root(col) -> Column:
    """Square root as double; NaN for negative values."""
    return F.sqrt(_col(col).cast("double"))


def cents(col) -> Column:
    """A money amount as whole cents (long), rounding half up to two decimals.

    Summing cents as a long is exact and stays in generated code, unlike a sum of
    doubles that depends on the order rows arrive in.
    """
    return F.round(_col(col).cast("double") * 100).cast("long")


def from_cents(col) -> Column:
    """Whole cents back to a money amount as double."""
    return _col(col).cast("double") / F.lit(100.0)


def truncate_text(col, width: int = 20) -> Column:
    """Text longer than ``width`` becomes its first ``width - 3`` characters and ``...``."""
    c = _col(col)
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width - 3), F.lit("..."))).otherwise(c)
