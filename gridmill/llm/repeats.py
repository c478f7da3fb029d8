"""Removal of long byte strings that already occurred earlier in the corpus.

The suffixes of all texts are sorted by bucket-pointer refinement.  Suffixes
start in buckets of equal 8-byte prefixes.  A bucket is refined by the bucket
identifiers found at later offsets of the same suffixes, and the identifiers
won at one depth are used again at the next: 8, 16, 32, 64 and then the full
length.  Identifiers are 64-bit names computed from the content, so equal
strings get equal names in every task without exchanging pointers.

Sorting every suffix would shuffle many times the corpus.  Each window of the
full length therefore points to one suffix inside it, chosen by content (the
smallest name at depth 32, leftmost on ties), and equal windows choose the same
one.  Neighbouring windows mostly share their choice and travel as one run:

1. runs are sorted by the name of the chosen suffix, then by the name of the
   whole run; a run seen earlier is removed as a whole;
2. runs that share a suffix but differ around it are refined once more, window
   by window, down to the full length.

Nothing is sampled: every window belongs to exactly one run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmill.llm.text_arrays import SLICE_BYTES, flat_text, mix, row_slices
from gridmill.session import work_path

ANCHOR = 32
_STEP = np.uint64(0xD6E8FEB86659FD93)
_PLACE = 20  # bits that hold a position inside one slice


def _refine(names: np.ndarray, offset: int) -> np.ndarray:
    """Names of twice the depth (or less, where ``offset`` overlaps) from names at two offsets."""
    out = names[:-offset] * _STEP
    out += names[offset:]
    out ^= out >> np.uint64(29)
    out *= _STEP
    out ^= out >> np.uint64(32)
    return out


def bucket_names(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket names of every suffix at depth 32 and at depth ``length`` (64 to 128)."""
    names = raw.astype(np.uint64)
    for width in (1, 2, 4):  # the first buckets are the 8 bytes themselves
        names = names[:-width] | (names[width:] << np.uint64(8 * width))
    for offset in (8, 16):
        names = _refine(names, offset)
    deep = _refine(names, 32)
    return names, _refine(deep, length - 64) if length > 64 else deep


def _runs(raw: np.ndarray, at: np.ndarray, length: int):
    """Row, first start, number of windows, suffix name and run name of each run of windows."""
    none = np.zeros(0, np.int64)
    if len(raw) < length:
        return none, none, none, none, none
    short, full = bucket_names(raw, length)
    place = np.uint64((1 << _PLACE) - 1)
    least = (short & ~place) | np.arange(len(short), dtype=np.uint64)
    span, width = length - ANCHOR + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[:width - span], least[span - width:])
    chosen = (least & place).astype(np.int64)
    crosses = np.zeros(len(chosen) + 1, dtype=np.int64)  # windows that would leave their text
    np.add.at(crosses, np.clip(np.maximum(at[1:] - length + 1, at[:-1]), 0, len(chosen)), 1)
    np.add.at(crosses, np.clip(at[1:], 0, len(chosen)), -1)
    inside = np.cumsum(crosses[:-1]) == 0
    fresh = np.empty(len(chosen), dtype=bool)
    fresh[0] = True
    fresh[1:] = (chosen[1:] != chosen[:-1]) | ~inside[:-1]
    row = np.zeros(len(chosen), dtype=bool)
    row[at[:-1][at[:-1] < len(chosen)]] = True
    first = np.flatnonzero(inside & (fresh | row))
    stop = np.flatnonzero(inside & np.append((fresh | row)[1:] | ~inside[1:], True))
    run = mix(full[first] + _STEP * full[stop] + (stop - first).astype(np.uint64))
    return np.searchsorted(at, first, "right") - 1, first, stop - first + 1, short[chosen[first]].view(np.int64), run.view(np.int64)


def _pieces(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, bounds, row of each piece, offset of each piece); long texts come in overlapping pieces."""
    text = batch.column("text")
    for start, stop in row_slices(text):
        raw, at = flat_text(text.slice(start, stop - start))
        if len(raw) <= SLICE_BYTES:
            yield raw, at, np.arange(start, stop), np.zeros(stop - start, np.int64)
        else:
            for cut in range(0, max(1, len(raw) - length + 1), SLICE_BYTES):
                part = raw[cut:cut + SLICE_BYTES + length - 1]
                yield part, np.array([0, len(part)]), np.array([start]), np.array([cut])


def window_runs(length: int):
    """A ``mapInArrow`` step: one row for each run of windows, as described in the module text.

    Among equal runs of one batch only the first can be new, so the others leave
    marked as ``seen`` under a key of their own: however many copies exist, each
    batch sends one row of a run to the sort.
    """
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            found = []
            for raw, at, rows, offset in _pieces(batch, length):
                row, first, n, suffix, run = _runs(raw, at, length)
                found.append((ids[rows[row]], first - at[row] + offset[row], n, suffix, run))
            if not found:
                continue
            doc, start, n, suffix, run = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((start, doc, run, suffix))
            same = (suffix[order][1:] == suffix[order][:-1]) & (run[order][1:] == run[order][:-1])
            head = np.maximum.accumulate(np.where(np.append(True, ~same), np.arange(len(order)), 0)) if len(order) else order
            place = (doc[order] != doc[order][head]) | (start[order] != start[order][head])
            seen = np.zeros(len(order), dtype=bool)
            seen[order] = place
            joined = np.append(False, seen[1:] & seen[:-1] & (doc[1:] == doc[:-1]) & (start[1:] == start[:-1] + n[:-1]))
            heads = np.flatnonzero(~joined)
            n = np.add.reduceat(n, heads) if len(n) else n
            doc, start, suffix, run, seen = doc[heads], start[heads], suffix[heads], run[heads], seen[heads]
            suffix = np.where(seen, mix((doc * 1_000_003 + start).view(np.uint64)).view(np.int64), suffix)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc), pa.array(start), pa.array(n.astype(np.int32)), pa.array(suffix), pa.array(run), pa.array(seen)],
                names=["doc_id", "start", "n", "suffix", "run", "seen"])
    return step


def _window_names(length: int):
    """A ``mapInArrow`` step: the full-depth name of every window in each text's open runs."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, runs = batch.column("text"), batch.column("runs")
            ids = batch.column("doc_id").to_numpy()
            parts, row, start, size = [], [], [], []
            for i in range(batch.num_rows):
                raw, _ = flat_text(text.slice(i, 1))
                for run in runs[i].as_py():
                    parts.append(raw[run["start"]:run["start"] + run["n"] + length - 1])
                    row.append(ids[i])
                    start.append(run["start"])
                    size.append(run["n"])
            if not parts:
                continue
            names = bucket_names(np.concatenate(parts), length)[1]
            size = np.array(size)
            inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            at = np.cumsum(size + length - 1) - (size + length - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array(row, np.int64), size)), pa.array(np.repeat(np.array(start, np.int64), size) + inner),
                 pa.array(names[np.repeat(at, size) + inner].view(np.int64))], names=["doc_id", "start", "name"])
    return step


def _cut(length: int, with_text: bool):
    """A ``mapInArrow`` step: take the bytes of repeated windows out of each text."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, runs = batch.column("text"), batch.column("runs")
            starts, sizes, bounds = (runs.flatten().field(0).to_numpy(), runs.flatten().field(1).to_numpy(),
                                     np.append(0, np.cumsum(np.nan_to_num(runs.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))))
            rows = []
            for i in range(batch.num_rows):
                raw, _ = flat_text(text.slice(i, 1))
                kept, spans = raw, 0
                if bounds[i] < bounds[i + 1]:
                    gone = np.zeros(len(raw) + 1, dtype=np.int32)
                    first = starts[bounds[i]:bounds[i + 1]]
                    np.add.at(gone, first, 1)
                    np.add.at(gone, first + sizes[bounds[i]:bounds[i + 1]] + length - 1, -1)
                    gone = np.cumsum(gone[:-1]) > 0
                    kept = raw[~gone]
                    spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                whole = kept.tobytes()
                rows.append((len(raw), len(raw) - len(kept), spans, hashlib.sha256(whole).hexdigest(), whole if with_text else None))
            cols = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in cols[:3]), pa.array(cols[3], pa.string())]
                + ([pa.array(cols[4], pa.binary())] if with_text else []),
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * with_text)
    return step


def remove_repeats(documents: DataFrame, length: int = 100, with_text: bool = True) -> DataFrame:
    """Take out of each text every byte covered by a ``length``-byte string that also starts earlier.

    Earlier means a smaller ``doc_id``, or a smaller start in the same text.
    Strings are compared in the input as it stands, so overlapping repeats all
    count.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept_sha256`` and, ``with_text``, ``kept``: the remaining
    bytes, which may cut a multi-byte character.

    A null text counts as empty and a text shorter than ``length`` loses nothing.
    Rows that share a ``doc_id`` count as one text, so they don't empty each
    other.  Rows with a null ``doc_id`` have no place in the order and are left
    out.  An empty table gives an empty result, and further columns are ignored.
    """
    if not 64 <= length <= 128:
        raise ValueError("length must lie between 64 and 128 bytes")
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id IS NOT NULL")
    runs = texts.mapInArrow(window_runs(length), "doc_id long, start long, n int, suffix long, run long, seen boolean")
    bucket, equal = Window.partitionBy("suffix"), Window.partitionBy("suffix", "run").orderBy("doc_id", "start")
    sorted_runs = (runs.withColumn("mixed", F.min("run").over(bucket) != F.max("run").over(bucket))
                   .withColumn("seen", F.col("seen") | (F.rank().over(equal) > 1))
                   .filter("seen OR mixed").select("doc_id", "start", "n", "seen"))
    placed = work_path(spark, "repeats")
    sorted_runs.write.parquet(placed)
    found = spark.read.parquet(placed)

    def gathered(rows: DataFrame) -> DataFrame:
        return rows.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs")).hint("shuffle_hash")

    names = (texts.join(gathered(found.filter("NOT seen")), "doc_id")
             .mapInArrow(_window_names(length), "doc_id long, start long, name long"))
    again = (names.withColumn("place", F.rank().over(Window.partitionBy("name").orderBy("doc_id", "start")))
             .filter("place > 1").select("doc_id", "start", F.lit(1).alias("n")))
    repeated = gathered(found.filter("seen").select("doc_id", "start", "n").unionByName(again))
    return texts.join(repeated, "doc_id", "left").mapInArrow(
        _cut(length, with_text),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text)
