"""Spelling variants: words that differ by one letter, each led to the form that is far more common.

A word with one error has one half without any.  So each search matches one half
exactly and goes on over the other half, allowing one error there.  It runs on a
bidirectional FM-index of the vocabulary: the words stand on end between
delimiters, all suffixes are ranked, and the suffixes that start with what has been
matched so far are an interval of ranks, which each further letter narrows.  One
direction of the index is read from the ends of words, the other from their starts.

Words that share the exact half also share its outer letters.  The vocabulary is
therefore indexed in shards by these letters, and a shard that would grow too large
is cut into several, each searched for all of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmill.llm.grouped import whole_groups
from gridmill.session import work_path

SHORTEST = 7
#: Words in one index.
SHARD_WORDS = 1 << 16
_QUERIES = 2048


def vocabulary(documents: DataFrame, fewest: int = 2, every: int = 31) -> DataFrame:
    """``word`` and how often it occurs, ``n``, for words of seven letters and more with at least ``fewest`` occurrences.

    Words are runs of letters up to U+00FF, with A-Z in lower case.  So that there
    are errors to find in clean text, a letter is left out of one run in ``every``,
    chosen by a checksum of document and run.
    """
    upper = "".join(map(chr, range(65, 91)))
    text = F.translate(F.col("text").cast("string"), upper, upper.lower())
    runs = documents.select(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":")).alias("of"),
                            F.explode(F.regexp_extract_all(text, F.lit(f"([a-z\\u00C0-\\u00FF]{{{SHORTEST},}})"), F.lit(0))).alias("run"))
    check, at = F.crc32(F.concat("of", "run").cast("binary")), F.col("at").cast("int")
    found = runs.select("run", check.alias("check")).select("run", F.when(F.col("check") % every == 0, F.col("check") % F.length("run")).alias("at"))
    word = F.when(at.isNull(), F.col("run")).otherwise(F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run"))))
    return found.select(word.alias("word")).filter(F.length("word") >= SHORTEST).groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= fewest)


class SuffixRanks:
    """One direction of the index: letters are matched from the end of words towards their start.

    ``letters`` has the numbers (from 1) of all words' letters on end, and ``size`` each word's length.
    """

    def __init__(self, letters: np.ndarray, size: np.ndarray):
        self.starts = np.cumsum(size + 1) - size - 1  # of the delimiter in front of each word
        text = np.zeros(len(letters) + len(size) + 1, np.int64)
        inside = np.ones(len(text), bool)
        inside[self.starts] = inside[-1] = False
        text[inside] = letters
        self.n, width, depth = len(text), max(1, int(letters.max(initial=0)).bit_length()), 1
        rank = text
        while 2 * depth * width < 62:  # several letters fit one number
            rank, depth = (rank << (depth * width)) | np.roll(rank, -depth), 2 * depth
        while True:  # then ranks of known depth are joined to ranks of twice that depth
            order = np.argsort(rank, kind="stable")
            rank = np.cumsum(np.append(0, rank[order][1:] != rank[order][:-1]))[np.argsort(order)]
            if rank.max() == self.n - 1:
                break
            rank, depth = rank * self.n + np.roll(rank, -depth), 2 * depth
        self.order = order
        before = text[order - 1]
        by_letter = np.argsort(before, kind="stable")
        self.steps = before[by_letter] * self.n + by_letter

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval of each match with one more letter in front; empty where that doesn't occur."""
        return np.searchsorted(self.steps, letter * self.n + low), np.searchsorted(self.steps, letter * self.n + high)

    def word(self, rank: np.ndarray) -> np.ndarray:
        """The word whose leading delimiter has this rank."""
        return np.searchsorted(self.starts, self.order[rank])


def one_error(index: SuffixRanks, letters: np.ndarray, ends: np.ndarray, size: np.ndarray, exact: np.ndarray, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, word of the index) with the last ``exact`` letters equal and one error before them.

    Query i has the ``size[i]`` values of ``letters`` before ``ends[i]``.  A letter
    that the index lacks has a number above those of ``alphabet``.
    """
    query, left = np.arange(len(ends)), size.copy()  # letters that are still to match
    low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(index.starts) + 1)
    wrong: list[tuple[np.ndarray, ...]] = []
    while len(query):
        free = left <= size[query] - exact[query]
        q, p, lo, hi = (x[free] for x in (query, left, low, high))
        if len(q):
            wrong.append((q[p > 0], p[p > 0] - 1, lo[p > 0], hi[p > 0]))  # a letter is missing
            a, b = (x.reshape(len(q), -1) for x in index.extend(np.tile(alphabet, len(q)), np.repeat(lo, len(alphabet)), np.repeat(hi, len(alphabet))))
            row, letter = np.nonzero(a < b)
            a, b = a[row, letter], b[row, letter]
            wrong.append((q[row], p[row], a, b))  # a letter is too many
            other = (p[row] > 0) & (alphabet[letter] != letters[ends[q[row]] - size[q[row]] + p[row] - 1])
            wrong.append((q[row][other], p[row][other] - 1, a[other], b[other]))  # a letter is another
        more = left > 0
        query, left, low, high = (x[more] for x in (query, left, low, high))
        low, high = index.extend(letters[ends[query] - size[query] + left - 1], low, high)
        alive = low < high
        query, left, low, high = query[alive], left[alive] - 1, low[alive], high[alive]
    query, left, low, high = (np.concatenate(x) for x in zip(*wrong)) if wrong else (query, left, low, high)
    found = []
    while len(query):
        last = left == 0
        low, high = index.extend(np.where(last, 0, letters[ends[query] - size[query] + left - 1]), low, high)
        alive = low < high
        done = alive & last
        found.append((query[done], index.word(low[done])))
        query, left, low, high = (x[alive & ~last] for x in (query, left - 1, low, high))
    pairs = np.unique(np.concatenate([q * len(index.starts) + w for q, w in found])) if found else np.zeros(0, np.int64)
    return pairs // len(index.starts), pairs % len(index.starts)


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A ``mapInArrow`` step over shards: the near words that each word of the shard has in its index."""
    for table, groups in whole_groups(batches):
        for lo, hi in zip(groups[:-1], groups[1:]):
            shard = table.slice(lo, hi - lo)
            words, n = shard.column("word").to_numpy(zero_copy_only=False), shard.column("n").to_numpy()
            indexed = np.flatnonzero(shard.column("indexed").to_numpy(zero_copy_only=False))
            from_start = shard.column("from_start")[0].as_py()
            if not len(indexed) or len(words) < 2:
                continue
            size = np.array([len(w) for w in words])
            points = np.frombuffer("".join(w[::-1] if from_start else w for w in words).encode("utf-32-le"), np.uint32)
            alphabet, letters = np.unique(points, return_inverse=True)
            letters = letters.astype(np.int64) + 1
            inside = np.zeros(len(words), bool)
            inside[indexed] = True
            index = SuffixRanks(letters[np.repeat(inside, size)], size[indexed])
            ends, exact = np.cumsum(size), size // 2 if from_start else size - size // 2
            for at in range(0, len(words), _QUERIES):
                part = slice(at, at + _QUERIES)
                query, near = one_error(index, letters, ends[part], size[part], exact[part], np.arange(1, len(alphabet) + 1))
                yield pa.RecordBatch.from_arrays([pa.array(words[query + at], pa.string()), pa.array(words[indexed[near]], pa.string()), pa.array(n[indexed[near]]),
                                                  pa.array(np.full(len(query), from_start))], names=["word", "near", "near_n", "from_start"])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` (and its ``near_n``) of words of ``words`` that differ by one letter, in both directions, each once."""
    spark = words.sparkSession
    half = F.floor(F.length("word") / 2).cast("int")
    sides = [words.select("word", "n", F.substring("word", 1, SHORTEST // 2).alias("outer"), F.lit(True).alias("from_start")),
             words.select("word", "n", F.substring("word", SHORTEST // 2 - SHORTEST, SHORTEST).alias("outer"), F.lit(False).alias("from_start"))]
    filed = sides[0].unionByName(sides[1])
    cuts = filed.groupBy("outer", "from_start").agg(F.ceil(F.count(F.lit(1)) / SHARD_WORDS).cast("int").alias("cuts"))
    shards = 1 + words.count() // (SHARD_WORDS // 4)
    own = F.pmod(F.xxhash64("word"), F.col("cuts"))
    dealt = (filed.join(cuts, ["outer", "from_start"]).withColumn("cut", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
             .select(F.when(F.col("cuts") == 1, F.xxhash64("from_start", F.pmod(F.xxhash64("outer"), F.lit(shards))))
                     .otherwise(F.xxhash64("from_start", "outer", "cut")).alias("shard"), "word", "n", (own == F.col("cut")).alias("indexed"), "from_start"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = (dealt.repartition(parts, "shard").sortWithinPartitions("shard")
             .mapInArrow(_searched, "word string, near string, near_n long, from_start boolean"))
    # Where the first halves are equal, the search from the start has the pair already.
    return found.filter(F.col("from_start") | (F.substring("near", F.lit(1), half) != F.substring("word", F.lit(1), half))).drop("from_start")


def spelling_forms(words: DataFrame, times: int = 10) -> DataFrame:
    """Lead each word to the near word that is most common, if that is at least ``times`` as common.

    ``words`` has distinct ``word`` values of at least seven letters and their
    counts ``n``, as :func:`vocabulary` returns them.  Returns ``word``, ``n``,
    ``n_near`` (words that differ by one inserted, deleted or replaced letter),
    ``form`` (the most common of them, the first in code-point order on a tie; null
    if it isn't common enough), ``form_n`` and ``root``, the last word that is
    reached over forms (the word itself without a form).  No words give no rows.
    """
    spark = words.sparkSession
    paths = [work_path(spark, name) for name in ("vocabulary", "spelling_forms")]
    words.write.parquet(paths[0])
    words = spark.read.parquet(paths[0])
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    (words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
                                             F.when(common, -F.col("best.less")).alias("form_n")).write.parquet(paths[1]))
    forms = spark.read.parquet(paths[1])
    led = forms.filter("form IS NOT NULL").select(F.col("word").alias("root"), F.col("form").alias("further"))
    rooted, most = forms.withColumn("root", F.coalesce("form", "word")), forms.agg(F.max("form_n")).first()[0] or 0
    while most >= times ** 2:  # each step leads to a word at least ``times`` as common
        rooted, most = rooted.join(led, "root", "left").withColumn("root", F.coalesce("further", "root")).drop("further"), most // times
    return rooted
