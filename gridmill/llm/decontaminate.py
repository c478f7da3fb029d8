"""Find documents that hold benchmark items, in order or rearranged, by greedy string tiling.

A document and an item that share a seed of a few words are compared.  The
longest run of words that both have and that is still free in both is marked as
a tile, then the next longest, until no run of the least length is left.  Runs
of one length are compared by their Karp-Rabin hashes.  Tiles may lie in any
order, so a passage whose sentences were shuffled is found as well.  Items too
short for a tile are ordinary phrases inside a sentence, and count only where they
fill a line of the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmill.llm.text_arrays import PUNCTUATION, flat_text, lower_ascii, mix, powers, row_slices, span_hashes, word_spans

BLOCK_WORDS = 2_000_000
_BASE = np.uint64(0x2545F4914F6CDD1D)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SIEVE = 1 << 22


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of every word (letters and digits, A-Z as a-z) of all texts, each text's bounds among them, and which words begin a line."""
    raw, at = flat_text(column)
    raw = lower_ascii(raw)
    start, end, row = word_spans(raw, at, PUNCTUATION)
    line = np.searchsorted(np.flatnonzero(raw == ord("\n")), start)
    begins = np.ones(len(start), dtype=bool)
    begins[1:] = (line[1:] != line[:-1]) | (row[1:] != row[:-1])
    return span_hashes(raw, start, end), np.searchsorted(row, np.arange(len(column) + 1)), begins


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The Karp-Rabin hash of every run of ``length`` words."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    total = np.append(np.uint64(0), np.cumsum(words * powers(len(words) - 1, _BASE)))
    return mix((total[length:] - total[:-length]) * powers(len(words) - length, _INVERSE))


def greedy_tiles(text: np.ndarray, item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Tiles (start in text, start in item, words), longest first, none shorter than ``least``."""
    taken = [np.zeros(len(text), dtype=bool), np.zeros(len(item), dtype=bool)]
    tiles: list[tuple[int, int, int]] = []

    def common(length: int) -> tuple[np.ndarray, ...]:
        free, hashes = [], []
        for words, used in ((text, taken[0]), (item, taken[1])):
            count = np.append(0, np.cumsum(used))
            free.append(np.flatnonzero(count[length:] == count[:-length]) if len(words) >= length else np.zeros(0, np.int64))
            hashes.append(run_hashes(words, length)[free[-1]])
        here = np.isin(hashes[0], hashes[1])
        return free[0][here], hashes[0][here], free[1], hashes[1]

    most = min(len(text), len(item))
    while most >= least:
        low, high = least - 1, most  # a common run of one length implies one of every shorter length
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(common(middle)[0]) else (low, middle - 1)
        if low < least:
            break
        places, found, in_item, of_item = common(low)
        for i, h in zip(places.tolist(), found):
            if taken[0][i:i + low].any():
                continue
            for j in in_item[of_item == h].tolist():
                if not taken[1][j:j + low].any() and np.array_equal(text[i:i + low], item[j:j + low]):
                    taken[0][i:i + low] = taken[1][j:j + low] = True
                    tiles.append((i, j, low))
                    break
        most = low if len(common(low)[0]) else low - 1
    return tiles


class Items:
    """A block of benchmark items, filed by their seeds."""

    def __init__(self, ids: list, texts: list, least: int):
        words, at, _ = word_hashes(pa.array(texts, pa.string()))
        self.ids, self.least, self.words, self.at = ids, least, words, at
        seeds, item, place = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
            runs = run_hashes(words[a:b], least)
            seeds.append(runs)
            item.append(np.full(len(runs), i))
            place.append(np.arange(len(runs)))
        seeds, item, place = (np.concatenate(x) for x in (seeds, item, place))
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.item, self.place = seeds[order], item[order], place[order]
        self.sieve = np.zeros(_SIEVE, dtype=bool)
        self.sieve[self.seeds & np.uint64(_SIEVE - 1)] = True
        self.short: dict[int, dict[bytes, list[int]]] = {}  # items without a seed: by length, then by their words
        for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
            if 0 < b - a < least:
                self.short.setdefault(b - a, {}).setdefault(words[a:b].tobytes(), []).append(i)

    def whole_lines(self, words: np.ndarray, at: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int, float, list]]:
        """The short items that fill a line, the first such line of each text."""
        ends = np.append(begins[1:], True)
        for size, items in self.short.items():
            if len(words) < size:
                continue
            known = np.unique([np.frombuffer(w, np.uint64)[0] for w in items])
            start = np.flatnonzero(begins[:len(begins) - size + 1] & ends[size - 1:])
            for inner in range(1, size):
                start = start[~begins[start + inner]]
            start, seen = start[np.isin(words[start], known)], set()
            for i, r in zip(start.tolist(), (np.searchsorted(at, start, "right") - 1).tolist()):
                for item in items.get(words[i:i + size].tobytes(), []):
                    if (r, item) not in seen:
                        seen.add((r, item))
                        yield r, item, 1.0, [(i - int(at[r]), 0, size)]

    def matches(self, column: pa.Array, coverage: float) -> Iterator[tuple[int, int, float, list]]:
        """(row, item, share of the item that tiles cover, tiles) of every text and item over ``coverage``."""
        for start, stop in row_slices(column):
            words, at, begins = word_hashes(column.slice(start, stop - start))
            for r, *match in self.whole_lines(words, at, begins):
                yield start + r, *match
            runs = run_hashes(words, self.least)
            hits = np.flatnonzero(self.sieve[runs & np.uint64(_SIEVE - 1)])
            lo, hi = np.searchsorted(self.seeds, runs[hits]), np.searchsorted(self.seeds, runs[hits], "right")
            row = np.searchsorted(at, hits, "right") - 1
            real = (hi > lo) & (hits + self.least <= at[row + 1])
            shared: dict[tuple[int, int], set] = {}
            for r, a, b in zip(row[real].tolist(), lo[real].tolist(), hi[real].tolist()):
                for k in range(a, b):
                    shared.setdefault((r, int(self.item[k])), set()).add(int(self.place[k]))
            for (r, i), seeds in shared.items():
                size = int(self.at[i + 1] - self.at[i])
                reach = len({p + j for p in seeds for j in range(self.least)})  # no tiling can cover more
                if reach < coverage * size:
                    continue
                tiles = greedy_tiles(words[at[r]:at[r + 1]], self.words[self.at[i]:self.at[i + 1]], self.least)
                share = sum(t[2] for t in tiles) / size
                if share >= coverage:
                    yield start + r, i, share, tiles


def _blocks(benchmark: DataFrame, least: int) -> Iterator[Items]:
    """The benchmark's items in blocks of bounded size."""
    ids, texts, words = [], [], 0
    for row in benchmark.select("item_id", F.col("text").cast("string")).filter("text IS NOT NULL").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        words += len(row[1]) // 2
        if words >= BLOCK_WORDS:
            yield Items(ids, texts, least)
            ids, texts, words = [], [], 0
    if ids:
        yield Items(ids, texts, least)


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, least: int = 5, coverage: float = 0.8) -> DataFrame:
    """Documents that hold at least ``coverage`` of a benchmark item's words in tiles of ``least`` words or more.

    One row for each such document and item: ``doc_id``, ``item_id``, ``coverage``
    and ``tiles`` (word positions in both, and words).  The benchmark is the
    query set: it passes in blocks of bounded size, each against all documents,
    so documents are never shuffled.  An item of fewer than ``least`` words is
    found where it fills a line of the document.  Null and empty texts match
    nothing.  Repeated rows are reported as often as they occur, a null id as null.
    """
    key, item = documents.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType
    schema = (f"doc_id {key.simpleString()}, item_id {item.simpleString()}, coverage double, "
              "tiles array<struct<text_word int, item_word int, words int>>")
    out = documents.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark, least):
        def step(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(block.matches(batch.column("text"), coverage))
                if found:
                    rows, items, shares, tiles = zip(*found)
                    tiles = [[dict(zip(("text_word", "item_word", "words"), t)) for t in x] for x in tiles]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(rows)), pa.array([block.ids[i] for i in items]), pa.array(shares),
                         pa.array(tiles, pa.list_(pa.struct([(n, pa.int32()) for n in ("text_word", "item_word", "words")])))],
                        names=["doc_id", "item_id", "coverage", "tiles"])
        out = out.unionByName(documents.select("doc_id", F.col("text").cast("string")).mapInArrow(step, schema))
    return out


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, least: int = 5, coverage: float = 0.8) -> DataFrame:
    """``documents`` without the rows that :func:`benchmark_overlaps` would report; all columns stay as they are."""
    for block in _blocks(benchmark, least):
        def step(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[x[0] for x in block.matches(batch.column(text), coverage)]] = False
                yield batch.filter(pa.array(clean))
        text = documents.columns.index("text")
        documents = documents.mapInArrow(step, documents.schema)
    return documents
