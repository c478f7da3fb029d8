"""Shards of near-equal bytes whose documents are alike, by k-d tree partitioning.

All documents start in one node.  A node that stands for several shards is split
along the metadata dimension in which its documents spread widest, at the point
where the bytes on each side match the shards on each side (the weighted median
for an even number).  The split point is found by counting bytes in ever finer
bins over all documents, so only sums leave the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmill.llm.positions import free_names, numbered
from gridmill.session import work_path

OVERHEAD = 16
#: Dimensions by name: whole numbers from 0 to 2**22 over ``text``.  Equal texts have equal values.
TEXT_DIMENSIONS = {
    "length": "10000 * log2(1 + octet_length(text))",
    "accents": "4e6 * (octet_length(text) - char_length(text)) / (1 + octet_length(text))",
    "lines": "10000 * log2(1 + regexp_count(text, '\\n'))",
}
_BINS = 1 << 16
_TEXT_BITS, _ROW_BITS = 20, 20


@dataclass
class Node:
    """A leaf (one shard), or a split: rows whose key on ``dimension`` is under ``at`` go to the left."""

    first: int
    shards: int
    dimension: str = ""
    at: int = 0
    left: Node | None = None
    right: Node | None = None

    def shard(self) -> Column:
        if self.left is None:
            return F.lit(self.first)
        return F.when(_key(self.dimension) < self.at, self.left.shard()).otherwise(self.right.shard())


def _key(dimension: str) -> Column:
    """The order along a dimension: its value, then the text, then the row, so that any split point exists."""
    return F.shiftleft(F.col(f"_{dimension}"), _TEXT_BITS + _ROW_BITS) + F.col("_tie")


def with_dimensions(documents: DataFrame, dimensions: dict[str, str]) -> DataFrame:
    """Add the size and the keys that :class:`Node` reads, under names with a leading underscore."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    value = lambda e: F.least(F.greatest(F.coalesce(F.expr(e).cast("long"), F.lit(0)), F.lit(0)), F.lit((1 << 22) - 1)).cast("long")
    tie = (F.shiftleft(F.crc32(text).bitwiseAND(F.lit((1 << _TEXT_BITS) - 1)), _ROW_BITS)
           + F.xxhash64("doc_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    return documents.withColumns({"_size": F.octet_length(text).cast("long") + OVERHEAD, "_tie": tie, **{f"_{n}": value(e) for n, e in dimensions.items()}})


def _split_points(rows: DataFrame, open_nodes: list[Node], bounds: dict[int, tuple[int, int, int]], tolerance: float) -> None:
    """Find ``at`` for every open node; ``rows`` has its number, ``_key`` and ``_size``, ``bounds`` its least and greatest key and its bytes.

    Each pass counts bytes in bins of the range that holds the split point.  The
    search of a node ends at a single key, or once its bin holds so few bytes that
    any point in it is near enough.
    """
    search, target = {}, {}
    for n, (low, high, total) in bounds.items():
        target[n] = total * (open_nodes[n].shards // 2) / open_nodes[n].shards
        search[n] = [low, high + 1, 0]  # first key, end, bytes before
    slack = {n: tolerance * b[2] / open_nodes[n].shards for n, b in bounds.items()}
    pick = lambda values: F.element_at(F.create_map(*[F.lit(x) for n, v in values.items() for x in (n, v)]), F.col("node"))
    while moving := {n: s for n, s in search.items() if s[1] - s[0] > 1}:
        width = {n: -(-(s[1] - s[0]) // (_BINS // len(moving))) for n, s in moving.items()}
        low, high = pick({n: s[0] for n, s in moving.items()}), pick({n: s[1] for n, s in moving.items()})
        sums = (rows.filter(F.col("node").isin(*moving)).filter((F.col("_key") >= low) & (F.col("_key") < high))
                .groupBy("node", F.floor((F.col("_key") - low) / pick(width)).alias("bin"))
                .agg(F.sum("_size").alias("n"), F.min("_key").alias("first"), F.max("_key").alias("last")).collect())
        by_node: dict[int, list] = {n: [] for n in moving}
        for r in sums:
            by_node[r.node].append((r.first, r.last, r.n))
        for n, cells in by_node.items():
            before = search[n][2]
            for first, last, size in sorted(cells):
                if before + size > target[n]:
                    break
                before += size
            search[n] = [first, first + 1 if size <= slack[n] / 8 else last + 1, before]
    # A text with copies stays whole if that moves few bytes; otherwise the split runs through its copies.
    mask = (1 << _ROW_BITS) - 1
    near = {r.node: r for r in rows.filter(F.shiftright("_key", _ROW_BITS) == F.shiftright(pick({n: s[0] for n, s in search.items()}), _ROW_BITS))
            .groupBy("node").agg(F.sum("_size").alias("group"), F.sum(F.when(F.col("_key") < pick({n: s[0] for n, s in search.items()}), F.col("_size"))).alias("under")).collect()} if search else {}
    for n, (at, _, before) in search.items():
        start = before - (near[n].under or 0)
        edges = [(abs(target[n] - start), at & ~mask), (abs(start + near[n].group - target[n]), (at | mask) + 1)]
        open_nodes[n].at = min(edges)[1] if min(edges)[0] <= max(slack[n], target[n] - before) else at


def build_tree(rows: DataFrame, dimensions: list[str], shards: int, tolerance: float = 0.02) -> Node:
    """Split ``rows`` (see :func:`with_dimensions`) until every leaf stands for one of ``shards``.

    Widths compare the spread of a dimension in a node with its spread over all rows.
    """
    root = Node(0, shards)
    level, whole = [root], None
    while open_nodes := [n for n in level if n.shards > 1]:
        place = {n.first: i for i, n in enumerate(open_nodes)}
        node = F.element_at(F.create_map(*[F.lit(x) for pair in place.items() for x in pair]), root.shard())
        here = rows.withColumn("node", node).filter("node IS NOT NULL")
        found = {r.node: r for r in here.groupBy("node").agg(
            F.sum("_size").alias("bytes"), *[F.min(_key(d)).alias(f"low_{d}") for d in dimensions],
            *[F.max(_key(d)).alias(f"high_{d}") for d in dimensions]).collect()}
        spread = lambda i, d: (found[i][f"high_{d}"] >> _TEXT_BITS + _ROW_BITS) - (found[i][f"low_{d}"] >> _TEXT_BITS + _ROW_BITS)
        if whole is None:  # the first level is all rows
            whole = {d: spread(0, d) if found else 0 for d in dimensions}
        for i, n in enumerate(open_nodes):
            n.dimension = max(dimensions, key=lambda d: spread(i, d) / (whole[d] + 1)) if i in found else dimensions[0]
        along = F.element_at(F.array(*[_key(n.dimension) for n in open_nodes]), F.col("node") + 1)
        bounds = {i: (r[f"low_{d}"], r[f"high_{d}"], r.bytes) for i, r in found.items() for d in [open_nodes[i].dimension]}
        _split_points(here.select("node", along.alias("_key"), "_size"), open_nodes, bounds, tolerance)
        level = []
        for n in open_nodes:
            half = n.shards // 2
            n.left, n.right = Node(n.first, half), Node(n.first + half, n.shards - half)
            level += [n.left, n.right]
    return root


def assign_shards(documents: DataFrame, shards: int, dimensions: dict[str, str] | None = None) -> DataFrame:
    """Put every document in a shard of near-equal bytes and number it there.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``shard`` and ``slot`` (from 0 without gaps in each shard, in no promised
    order).  Documents that are alike on ``dimensions`` share shards, and so do
    equal texts unless their copies outweigh the tolerance.  A null text has no
    bytes.  Repeated rows each get a slot of their own, rows without id too.
    """
    dimensions, spark = dimensions or TEXT_DIMENSIONS, documents.sparkSession
    path = work_path(spark, "shard_sizes")
    (with_dimensions(documents, dimensions)
     .select("doc_id", F.crc32(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text_crc32"), "_size", "_tie", *[f"_{d}" for d in dimensions])
     .write.parquet(path))
    rows = spark.read.parquet(path)
    placed = rows.select("doc_id", F.col("_size").alias("size"), "text_crc32", build_tree(rows, list(dimensions), shards).shard().alias("shard"))
    return numbered(placed, "shard", ["text_crc32", "doc_id"], "slot")


def with_shards(documents: DataFrame, shards: int, dimensions: dict[str, str] | None = None) -> DataFrame:
    """``documents`` with the ``shard`` that :func:`assign_shards` would give them; a column of that name is replaced.

    The tree is applied as an expression, so texts are never shuffled.
    """
    dimensions, spark = dimensions or TEXT_DIMENSIONS, documents.sparkSession
    path, (own,) = work_path(spark, "shard_sizes"), free_names(documents, 1)
    keyed = with_dimensions(documents.select("*", F.struct("*").alias(own)), dimensions)  # the documents' own columns may have names of keys
    keyed.select("_size", "_tie", *[f"_{d}" for d in dimensions]).write.parquet(path)
    shard = build_tree(spark.read.parquet(path), list(dimensions), shards).shard().alias("shard")
    kept = [c for c in documents.columns if c.lower() != "shard"]
    return keyed.select(*[F.col(own)[c].alias(c) for c in kept], shard)
