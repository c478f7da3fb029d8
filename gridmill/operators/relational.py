"""Projections, filters, joins and sorts.

Each operator is a thin, named composition of DataFrame methods so that jobs read
as a list of steps while Catalyst still sees one declarative plan: filters and
projections written anywhere are pushed down to the scans.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A lookup side is broadcast to every task only when it holds at most this many
# rows and at most this many bytes of data; otherwise the join shuffles.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def data_bytes(df: DataFrame) -> Column:
    """An aggregate: the bytes of the values in ``df``.

    Text and binary count their encoded length, arrays and maps eight bytes per
    element, and every other value eight bytes; a broadcast copy needs at
    least this much memory on each executor.
    """
    terms = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        kind = f.dataType.typeName()
        if kind in ("string", "binary"):
            size = F.octet_length(c)
        elif kind in ("array", "map"):
            size = F.size(c) * 8
        else:
            size = F.lit(8)
        terms.append(F.coalesce(size.cast("long"), F.lit(0)))
    total = terms[0] if terms else F.lit(0)
    for t in terms[1:]:
        total = total + t
    return F.sum(total + F.lit(8))


def broadcast_limits(df: DataFrame) -> tuple[int, int]:
    """The (rows, bytes) limits for broadcasting, from the session when set there.

    ``spark.gridmill.broadcast.maxRows`` and ``spark.gridmill.broadcast.maxBytes``
    let a cluster tune the limits to its executor memory without code changes.
    """
    conf = df.sparkSession.conf
    rows = conf.get("spark.gridmill.broadcast.maxRows", None)
    size = conf.get("spark.gridmill.broadcast.maxBytes", None)
    return (int(rows) if rows else BROADCAST_ROW_LIMIT, int(size) if size else BROADCAST_BYTE_LIMIT)


def bounded_broadcast(df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after measuring that it is small enough.

    One aggregate counts the rows and sums their data size in a single pass
    over the lookup side.  Beyond either limit the frame is returned unmarked
    and Spark plans a shuffle join; adaptive execution may still broadcast it
    if its measured shuffle output turns out small.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


def fits_broadcast(df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None) -> bool:
    """Whether ``df`` is within both broadcast limits, measured in one pass over it.

    Limits not given come from :func:`broadcast_limits`.
    """
    default_rows, default_bytes = broadcast_limits(df)
    max_rows = default_rows if max_rows is None else max_rows
    max_bytes = default_bytes if max_bytes is None else max_bytes
    measured = df.agg(F.count(F.lit(1)).alias("rows"), data_bytes(df).alias("bytes")).first()
    return measured["rows"] <= max_rows and (measured["bytes"] or 0) <= max_bytes


def select_columns(df: DataFrame, *cols) -> DataFrame:
    """Keep and order columns; names resolve case-insensitively by default."""
    return df.select(*cols)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace computed and constant columns in one projection."""
    return df.withColumns(dict(exprs))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, *cols) -> DataFrame:
    return df.drop(*cols)


def flatten_fields(df: DataFrame, paths: Mapping[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Lift nested struct fields (``"a.b"``) to top-level columns named by the mapping keys."""
    return df.select(*keep, *[F.col(path).alias(name) for name, path in paths.items()])


def filter_regex(df: DataFrame, col, pattern: str) -> DataFrame:
    """Rows whose ``col`` contains a match of ``pattern`` (unanchored); nulls drop."""
    return df.filter(_col(col).rlike(pattern))


def filter_like(df: DataFrame, col, pattern: str, ignore_case: bool = True) -> DataFrame:
    """SQL LIKE filter, optionally on the lower-cased value; nulls drop."""
    c = F.lower(_col(col)) if ignore_case else _col(col)
    return df.filter(c.like(pattern))


def filter_not_in(df: DataFrame, col, values: Iterable[str], ignore_case: bool = False) -> DataFrame:
    """Rows whose ``col`` is not in ``values``; rows with a null ``col`` drop.

    A null in ``values`` would make ``NOT IN`` drop every row, so it is rejected.
    """
    values = list(values)
    if any(v is None for v in values):
        raise ValueError("exclusion list must not contain null")
    c = _col(col)
    if ignore_case:
        c = F.lower(c)
        values = sorted({v.lower() for v in values})
    return df.filter(c.isNotNull() & ~c.isin(values))


def filter_compound(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Filter by any boolean Column or SQL predicate string."""
    return df.filter(predicate)


def filter_array_size(df: DataFrame, col, min_size: int = 2) -> DataFrame:
    return df.filter(F.size(_col(col)) >= min_size)


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``subset`` (all columns by default)."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def join_inner(left: DataFrame, right: DataFrame, on, broadcast_right: bool = False) -> DataFrame:
    """Inner equi-join; null keys never match."""
    if broadcast_right:
        right = bounded_broadcast(right)
    return left.join(right, on, "inner")


def join_bridge(left: DataFrame, bridge: DataFrame, right: DataFrame,
                left_on: str, right_on: str) -> DataFrame:
    """Join ``left`` to ``right`` through a fact table ``bridge`` sharing their keys.

    Duplicate facts are kept; the join keys appear once.
    """
    return bridge.join(left, left_on, "inner").join(right, right_on, "inner")


def join_anti(left: DataFrame, right: DataFrame, on, broadcast_right: bool = True) -> DataFrame:
    """Rows of ``left`` with no match in ``right``; repeated left rows are all kept."""
    if broadcast_right:
        right = bounded_broadcast(right)
    return left.join(right, on, "left_anti")


def sort_rows(df: DataFrame, *order) -> DataFrame:
    """Global sort (range-partitioned); ascending puts nulls first, descending last."""
    return df.orderBy(*order)


def top_k(df: DataFrame, by, k: int, tie_break: Sequence = ()) -> DataFrame:
    """The ``k`` rows with the highest ``by``, ties ordered by ``tie_break``.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps its
    own top ``k`` and only those reach the final merge, so no full sort happens.
    """
    return df.orderBy(F.desc(_col(by)) if isinstance(by, str) else by, *tie_break).limit(k)


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number an already-bounded result 1..n in ``order`` (use after ``top_k``)."""
    from pyspark.sql import Window
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def preview_rows(df: DataFrame, n: int = 20, width: int = 20, order_by: Sequence = ()) -> DataFrame:
    """The first ``n`` rows in ``order_by`` with long text cells cut to ``width`` characters."""
    from gridmill.functions.scalars import truncate_text
    head = df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
    cols = [truncate_text(F.col(f.name), width).alias(f.name) if f.dataType.simpleString() == "string"
            else F.col(f.name) for f in df.schema.fields]
    return head.select(*cols)
