"""Compare Spark results with DuckDB running SQL over the same parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb


def norm(v, digits: int = 6):
    """Floats compare to ``digits`` decimals and to 10 significant digits, whichever is coarser."""
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return str(v)
        return round(float(f"{v:.10g}"), digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "toArray"):
        return tuple(norm(float(x), digits) for x in v.toArray())
    return v


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con.sql(sql).fetchall()


def bag(rows, digits: int = 6) -> Counter:
    return Counter(norm(tuple(r), digits) for r in rows)


def assert_same_rows(df, root: str, sql: str, digits: int = 6) -> None:
    got = bag(df.collect(), digits)
    want = bag(duck_rows(root, sql), digits)
    missing = list((want - got).items())[:5]
    extra = list((got - want).items())[:5]
    assert got == want, f"missing {missing}\nextra {extra}"
