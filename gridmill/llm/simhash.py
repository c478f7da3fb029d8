"""Near-duplicate texts by SimHash fingerprints, linked through a binary trie self-join.

A text's fingerprint sums up its word shingles in 64 bits, and near copies differ
in few of them.  Two fingerprints that differ in at most four bits agree on at
least two of six bit blocks, so each fingerprint is filed once under every pair
of blocks.  The fingerprints of one file form a binary trie (their sorted order).
The trie is joined with itself: pairs of nodes go down together, the bits in
which they differ add up, and a pair is dropped as soon as it is over budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmill.llm.components import components
from gridmill.llm.text_arrays import flat_text
from gridmill.session import work_path

PAIRS_AT_ONCE = 1 << 19


def fingerprint(text: bytes, words: int) -> int:
    """The SimHash of one text over shingles of ``words`` words; zero without words."""
    tokens = text.lower().split()  # bytes: only A-Z change, and words end at space or tab..carriage return
    if not tokens:
        return 0
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    joined, last = b" ".join(tokens), min(words, len(tokens)) - 1
    starts = np.append(0, ends[:-1] + 1)[:len(tokens) - last]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[last:].tolist())], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for cut in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[cut:cut + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and the SimHash ``fingerprint`` (a long) of each whole text; zero for null or no words."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, at = flat_text(batch.column("text"))
            found = [fingerprint(raw[a:b].tobytes(), words) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(found, dtype=np.uint64).view(np.int64))],
                                             names=["doc_id", "fingerprint"])
    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(step, "doc_id long, fingerprint long"))


def _expand(lo: np.ndarray, hi: np.ndarray, head: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of each head with every position of its range."""
    size = hi - lo
    inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return np.repeat(head, size), np.repeat(lo, size) + inner


def trie_links(value: np.ndarray, lo: np.ndarray, hi: np.ndarray, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between positions whose values differ in at most ``budget`` bits, within each range.

    ``value`` is sorted inside each range ``lo..hi``, so a range is a trie and every
    node of it a smaller range.  Where all leaves below a pair must be within
    budget, one leaf of each side is linked to the other side instead of every pair.
    """
    ones = {}
    todo = [(63, lo, hi, lo, hi, np.zeros(len(lo), dtype=np.int64))]
    while todo:
        bit, alo, ahi, blo, bhi, differ = todo.pop()
        if len(alo) > PAIRS_AT_ONCE:
            half = len(alo) // 2
            todo += [(bit, *(x[s] for x in (alo, ahi, blo, bhi, differ))) for s in (slice(half), slice(half, None))]
            continue
        own, left = alo == blo, bit + 1
        leaf = (ahi - alo == 1) & (bhi - blo == 1) & ~own
        near = leaf.copy()
        near[leaf] = np.bitwise_count(value[alo[leaf]] ^ value[blo[leaf]]) <= budget
        whole = ~leaf & (differ + left <= budget)
        yield alo[near], blo[near]
        if whole.any():
            yield _expand(blo[whole], bhi[whole], alo[whole])
            yield _expand(alo[whole], ahi[whole], blo[whole])
        go = ~leaf & ~whole
        if not go.any():
            continue
        alo, ahi, blo, bhi, differ, own = (x[go] for x in (alo, ahi, blo, bhi, differ, own))
        if bit not in ones:
            ones = {bit: np.append(0, np.cumsum((value >> np.uint64(bit)) & np.uint64(1)).astype(np.int64))}
        amid, bmid = ahi - (ones[bit][ahi] - ones[bit][alo]), bhi - (ones[bit][bhi] - ones[bit][blo])
        parts = [(alo, amid, blo, bmid, differ), (amid, ahi, bmid, bhi, differ), (alo, amid, bmid, bhi, differ + 1),
                 tuple(x[~own] for x in (amid, ahi, blo, bmid, differ + 1))]
        pairs = [np.concatenate(x) for x in zip(*parts)]
        keep = (pairs[1] > pairs[0]) & (pairs[3] > pairs[2]) & (pairs[4] <= budget) & ((pairs[0] != pairs[2]) | (pairs[1] - pairs[0] > 1))
        if keep.any():
            todo.append((bit - 1, *(x[keep] for x in pairs)))


def _roots(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` positions, the smallest position it hangs together with."""
    root = np.arange(n)
    for a, b in links:
        while len(a):
            a, b = root[a], root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(root, deeper := root[root]):
                root = deeper
    return root


def _file_links(budget: int):
    """A ``mapInArrow`` step over files of sorted fingerprints: each node's link to the first of its local component."""
    def linked(key, value, node) -> pa.RecordBatch | None:
        cut = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        end = np.append(cut[1:], len(key))
        many = end - cut > 1
        root = _roots(len(key), trie_links(value, cut[many], end[many], budget))
        moved = np.flatnonzero(root != np.arange(len(key)))
        return pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[root[moved]])], names=["u", "v"])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            key, value, node = (batch.column(i).to_numpy() for i in range(3))
            last = int(np.searchsorted(key, key[-1]))  # the last file may go on in the next batch
            if last:
                parts = [*held, (key[:last], value[:last], node[:last])]
                yield linked(*whole(parts))
                held = []
            held.append((key[last:], value[last:], node[last:]))
            if key[0] == key[-1] and len(held) > 1 and held[0][0][0] != key[0]:
                yield linked(*whole(held[:-1]))
                held = held[-1:]
        if held:
            yield linked(*whole(held))

    def whole(parts):
        key, value, node = (np.concatenate(x) for x in zip(*parts))
        return key, value.view(np.uint64) ^ np.uint64(1 << 63), node
    return step


def fingerprint_links(nodes: DataFrame, budget: int = 4) -> DataFrame:
    """Links ``u``, ``v`` that hold together all nodes whose fingerprints differ in at most ``budget`` bits.

    ``nodes`` has distinct ``fingerprint`` values, each with a long ``node``.  The
    links span the same components as all close pairs would, with at most one
    link for each fingerprint and file.
    """
    blocks = budget + 2
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    part = lambda i: F.shiftrightunsigned("fingerprint", edges[i]).bitwiseAND(F.lit((1 << (edges[i + 1] - edges[i])) - 1))
    files = [F.shiftleft(F.shiftleft(F.lit(n).cast("long"), 24) + part(i), 24) + part(j)
             for n, (i, j) in enumerate(combinations(range(blocks), 2))]
    filed = nodes.select(F.explode(F.array(*files)).alias("file"), "fingerprint", "node")
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (filed.repartition(parts, "file").sortWithinPartitions("file", "fingerprint")
            .mapInArrow(_file_links(budget), "u long, v long"))


def near_duplicates(documents: DataFrame, words: int = 4, budget: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``budget`` differing bits.

    Returns one row for each row of ``documents``: ``doc_id``, ``fingerprint``
    (16 hex digits) and ``component_id``, the smallest ``doc_id`` that can be
    reached over links, itself included.  A text without words, null or empty,
    has fingerprint zero and is linked like any other.  Rows with a null
    ``doc_id`` cannot be named in a group and are left out.  Other columns are
    ignored.
    """
    spark = documents.sparkSession
    path = work_path(spark, "fingerprints")
    fingerprints(documents.filter("doc_id IS NOT NULL"), words).write.parquet(path)
    signed = spark.read.parquet(path)
    nodes_path = work_path(spark, "fingerprint_nodes")
    signed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).write.parquet(nodes_path)
    nodes = spark.read.parquet(nodes_path)
    joined = nodes.join(components(fingerprint_links(nodes, budget)), "node", "left")
    labels = joined.select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return signed.join(labels, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, words: int = 4, budget: int = 4) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of :func:`near_duplicates`, with all columns.

    Rows that share a kept id all stay, and so do rows without an id.
    """
    groups = near_duplicates(documents, words, budget)
    return documents.join(groups.filter("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)
