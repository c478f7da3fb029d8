"""Near-duplicate texts by the shared share of their word shingles, found through an LSH forest.

A text is the set of its word shingles.  The forest holds the texts in several
orders, each sorted by the texts' own sequence of minimum hashes (a tree is a
sorted order, a node a common prefix).  Similar sets often share a long prefix in
some order and so stand side by side.  Neighbours are candidates from a depth that
suits their region: few texts around them, and a short common prefix is enough;
many, and it must be longer.  At full depth every order still finds a pair at the
bound with a chance that all orders together miss about twice in ten million.

Candidates only say which texts to compare.  Texts that hang together over
candidates are brought together once, and links are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmill.llm.components import components
from gridmill.llm.grouped import whole_groups
from gridmill.llm.text_arrays import flat_text, lower_ascii, mix, row_slices, span_hashes, word_spans
from gridmill.session import work_path

ORDERS, DEPTH, SHALLOW = 48, 8, 5
#: Texts that may share a prefix before their neighbours need a longer one.
SPARSE = 64
#: Shingles and texts of one group that are compared in one go; larger groups are compared in parts.
TOGETHER, FEWEST = 1 << 19, 64
_NEXT = np.uint64(0x9FB21C651E98DF25)


def shingle_sets(raw: np.ndarray, at: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, sorted, and the bounds of each text's own.

    A text with fewer words is one shingle; a text without words has none.
    """
    lower = lower_ascii(raw)
    starts, ends, row = word_spans(lower, at)
    word = span_hashes(lower, starts, ends)
    n = np.bincount(row, minlength=len(at) - 1)
    size = np.minimum(n, words)[row]  # words in a shingle of this text
    head = np.flatnonzero(np.arange(len(row)) - (np.cumsum(n) - n)[row] <= n[row] - size)
    row, size, hashes = row[head], size[head], np.zeros(len(head), np.uint64)
    for k in range(words):
        inside = size > k
        hashes[inside] = mix(hashes[inside] * _NEXT + word[head[inside] + k] + np.uint64(k + 1))
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    fresh = np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))[:len(row)]
    return hashes[fresh], np.append(0, np.cumsum(np.bincount(row[fresh], minlength=len(at) - 1)))


def forest_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each set its place in every order: eight minimum hashes of one byte each, the first one in front."""
    rng = np.random.default_rng(12)
    short = hashes.astype(np.uint32)
    keys = np.zeros((len(starts), ORDERS), np.uint64)
    for tree in range(ORDERS):
        for _ in range(DEPTH):
            flip, times = rng.integers(0, 1 << 32, 2, dtype=np.uint32)
            least = np.minimum.reduceat((short ^ flip) * (times | np.uint32(1)), starts)
            keys[:, tree] = (keys[:, tree] << np.uint64(8)) | (least & np.uint32(255))
    return keys


def _described(words: int):
    """A ``mapInArrow`` step: each text's number of shingles, two names of its set, and its places in the orders."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, ids = batch.column("text"), batch.column("doc_id")
            for start, stop in row_slices(text):
                hashes, bounds = shingle_sets(*flat_text(text.slice(start, stop - start)), words)
                n = np.diff(bounds)
                full = np.flatnonzero(n)
                names, keys = np.zeros((2, len(n)), np.uint64), np.zeros((len(n), ORDERS), np.uint64)
                if len(full):
                    names[0][full] = np.add.reduceat(hashes, bounds[full])
                    names[1][full] = np.add.reduceat(mix(hashes ^ _NEXT), bounds[full])
                    keys[full] = forest_keys(hashes, bounds[full])
                lists = pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * ORDERS, keys.view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays([ids.slice(start, stop - start), pa.array(n), *(pa.array(x.view(np.int64)) for x in names), lists],
                                                 names=["doc_id", "n_shingles", "name", "second", "keys"])
    return step


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A ``mapInArrow`` step over a part of the sorted orders: links between neighbours, and its first and last row as they are."""
    def rows(tree, key, u, v=None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(tree, pa.int32()), pa.array(key, pa.int64()), pa.array(u, pa.int64()),
                                           pa.array(v if v is not None else [None] * len(u), pa.int64())], names=["tree", "key", "u", "v"])

    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        tree, key, node = (batch.column(i).to_numpy() for i in range(3))
        if last is None:
            yield rows(tree[:1], key[:1], node[:1])
        else:
            tree, key, node = (np.append(a, b) for a, b in zip(last, (tree, key, node)))
        last = tree[-1:], key[-1:], node[-1:]
        apart, same = (key[1:] ^ key[:-1]).view(np.uint64), tree[1:] == tree[:-1]
        near = same & (apart == 0)
        for depth in range(SHALLOW, DEPTH):
            joined = same & (apart >> np.uint64(8 * (DEPTH - depth)) == 0)
            region = np.append(0, np.cumsum(~joined))
            near |= joined & (np.bincount(region)[region[1:]] <= SPARSE)
        at = np.flatnonzero(near)
        if len(at):
            yield rows(tree[at], key[at], node[at], node[at + 1])
    if last is not None:
        yield rows(*last)


def candidates(places: DataFrame) -> DataFrame:
    """Links ``u``, ``v`` between neighbours in the sorted orders of ``places`` (``node`` and ``keys``).

    Parts of an order are sorted in different tasks; the rows at their borders are linked afterwards.
    """
    spark, path = places.sparkSession, work_path(places.sparkSession, "neighbours")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["tree", "key", "node"]
    (places.select("node", F.posexplode("keys").alias("tree", "key")).select(order)
     .repartitionByRange(parts, *order).sortWithinPartitions(*order)
     .mapInArrow(_neighbours, "tree int, key long, u long, v long").write.parquet(path))
    found = spark.read.parquet(path)
    along = Window.partitionBy("tree").orderBy("key", "u")
    shared = F.shiftrightunsigned(F.col("key").bitwiseXOR(F.lag("key").over(along)), 8 * (DEPTH - SHALLOW)) == 0
    borders = found.filter("v IS NULL").withColumn("v", F.when(shared, F.lag("u").over(along)))
    return found.unionByName(borders).filter("v IS NOT NULL").select("u", "v")


def linked_sets(hashes: np.ndarray, bounds: np.ndarray, least: int) -> np.ndarray:
    """For each set, the first one that it hangs together with over pairs that share ``least`` in a hundred of their union.

    Each set is compared with those that no earlier one has reached, so a close
    group costs little more than one pass and yet no pair's link goes missing.
    """
    size, root = np.diff(bounds), np.arange(len(bounds) - 1)
    _, flat = np.unique(hashes, return_inverse=True)
    mark, left, rest, todo = np.zeros(flat.max(initial=0) + 1, bool), np.arange(len(size)), flat, []
    while len(left):
        if todo:
            x = todo.pop()
        else:
            x, left, rest = left[0], left[1:], rest[size[left[0]]:]
            if not len(left):
                break
        own = flat[bounds[x]:bounds[x + 1]]
        mark[own] = True
        both = np.add.reduceat(mark[rest], np.cumsum(size[left]) - size[left], dtype=np.int64)
        mark[own] = False
        near = 100 * both >= least * (size[x] + size[left] - both)
        if near.any():
            root[left[near]] = root[x]
            todo += left[near].tolist()
            rest, left = rest[np.repeat(~near, size[left])], left[~near]
    return root


def _confirmed(words: int, least: int):
    """A ``mapInArrow`` step over groups of texts: each text's link to the first one that it hangs together with."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in whole_groups(batches):
            text, node, name = table.column("text").combine_chunks(), table.column("node").to_numpy(), table.column("name").to_numpy()
            sets = []
            for start, stop in row_slices(text):
                hashes, bounds = shingle_sets(*flat_text(text.slice(start, stop - start)), words)
                sets += [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            u, v = [], []
            for lo, hi in zip(groups[:-1], groups[1:]):
                # Rows that share an id with a member but have another text are not the member.
                own = [i for i in range(lo, hi) if len(sets[i]) and int(sets[i].sum().astype(np.int64)) == name[i]]
                if len(own) > 1:
                    root = linked_sets(np.concatenate([sets[i] for i in own]), np.append(0, np.cumsum([len(sets[i]) for i in own])), least)
                    moved = np.flatnonzero(root != np.arange(len(own)))
                    u += node[np.array(own)[moved]].tolist()
                    v += node[np.array(own)[root[moved]]].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"])
    return step


def confirmed_links(texts: DataFrame, sets: DataFrame, links: DataFrame, words: int, least: int) -> DataFrame:
    """Links that hold together all sets with a true link, among those that hang together over candidate ``links``.

    A large group is cut into parts, and every two parts are compared in a task of their own.
    """
    spark, path = texts.sparkSession, work_path(texts.sparkSession, "compared")
    grown = components(links)
    grown.unionByName(grown.select(F.col("component").alias("node"), "component").distinct()).write.parquet(path)
    members = spark.read.parquet(path).join(sets.select("node", "name", "n_shingles"), "node")
    groups = members.groupBy("component").agg(F.greatest(F.lit(1), F.least(
        F.ceil(F.sum("n_shingles") / TOGETHER), F.ceil(F.count(F.lit(1)) / FEWEST))).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    others = F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), part)
    cells = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.transform(others, lambda o: F.least(o, part) * F.col("parts") + F.greatest(o, part)))
    dealt = (members.join(groups, "component").select("node", "name", "component", F.explode(cells).alias("cell"))
             .select(F.xxhash64("component", "cell").alias("group"), "node", "name"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (dealt.join(texts.withColumnRenamed("doc_id", "node"), "node").select("group", "node", "name", "text")
            .repartition(parts, "group").sortWithinPartitions("group").mapInArrow(_confirmed(words, least), "u long, v long"))


def similar_documents(documents: DataFrame, words: int = 5, least: int = 80) -> DataFrame:
    """Group documents that share at least ``least`` in a hundred of all the shingles of both.

    Letters A-Z count as lower case, and words end at white space.  Returns one row
    for each row of ``documents``: ``doc_id``, ``n_shingles`` (distinct shingles of
    ``words`` words; a shorter text is one shingle), ``component_id``, the smallest
    ``doc_id`` that can be reached over links, itself included, and ``kept``, true
    for that document.

    A text without words, null or empty, has no shingle and is linked with nothing.
    Rows with a null ``doc_id`` cannot be named in a group and are left out; rows
    that share an id are judged one by one.  Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id IS NOT NULL")
    path = work_path(spark, "shingle_sets")
    texts.mapInArrow(_described(words), "doc_id long, n_shingles long, name long, second long, keys array<long>").write.parquet(path)
    described = spark.read.parquet(path)
    full = described.filter("n_shingles > 0")
    sets_path = work_path(spark, "distinct_sets")
    full.groupBy("name", "second", "n_shingles").agg(F.min("doc_id").alias("node"), F.first("keys").alias("keys")).write.parquet(sets_path)
    sets = spark.read.parquet(sets_path)
    links = confirmed_links(texts, sets, candidates(sets), words, least)
    labels = (sets.select("name", "second", "node").join(components(links), "node", "left")
              .select("name", "second", F.coalesce("component", "node").alias("component_id")))
    grouped = full.join(labels, ["name", "second"]).select("doc_id", "n_shingles", "component_id")
    alone = described.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))
