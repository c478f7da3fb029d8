"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers, so a dimension has few distinct values.  Each batch
keeps a dictionary of them for every dimension and tabulates the squared
difference of each value to every codebook entry once.  The distance of a part to
all entries is then a sum of table rows, looked up by the dictionary codes of its
components: no vector is ever subtracted from an entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmill.session import work_path

PARTS, ENTRIES = 4, 256
_LARGEST = 1 << 28  # of a component; keeps every sum of squares within 64 bits
_ROWS = 2048


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows with complete vectors, as ``whole``: each component times ``scale``, rounded down.

    Vectors that are null, or hold a null or a component that is not finite, are left out.
    """
    bounded = lambda x: F.least(F.greatest(x.cast("double") * scale, F.lit(-float(_LARGEST))), F.lit(float(_LARGEST)))
    return (vectors.filter(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
            .select("vec_id", "label", F.transform("embedding", lambda x: F.floor(bounded(x)).cast("int")).alias("whole")))


def nearest(whole: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part (the lower number on a tie), and the squared distances to them.

    ``whole`` has a row for each vector; ``books`` has the entries of each part position.
    """
    parts, entries, width = books.shape
    tables = []
    for d in range(parts * width):
        values, codes = np.unique(whole[:, d], return_inverse=True)
        tables.append(((values.astype(np.int64)[:, None] - books[d // width, :, d % width]) ** 2, codes))
    chosen, apart = np.empty((len(whole), parts), np.int64), np.empty((len(whole), parts), np.int64)
    for p in range(parts):
        own = tables[p * width:(p + 1) * width]
        if sum(int(t.max()) for t, _ in own) < 1 << 31:
            own = [(t.astype(np.int32), codes) for t, codes in own]
        for at in range(0, len(whole), _ROWS):
            far = own[0][0][own[0][1][at:at + _ROWS]]
            for table, codes in own[1:]:
                far += table[codes[at:at + _ROWS]]
            best = far.argmin(axis=1)
            chosen[at:at + _ROWS, p], apart[at:at + _ROWS, p] = best, far[np.arange(len(far)), best]
    return chosen, apart


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(books: np.ndarray):
    """A ``mapInArrow`` step: for each entry, the sums of its parts' components and how many parts it has, once for each task."""
    parts, entries, width = books.shape

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                whole = _matrix(batch.column("whole")).astype(np.int64)
                chosen, _ = nearest(whole, books)
                for p in range(parts):
                    np.add.at(total[p, :, :width], chosen[:, p], whole[:, p * width:(p + 1) * width])
                    total[p, :, width] += np.bincount(chosen[:, p], minlength=entries)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total.ravel()[slots])], names=["slot", "total"])
    return step


def learn_books(whole: DataFrame, width: int, rounds: int) -> np.ndarray:
    """Codebooks after so many rounds of assigning all parts and moving each entry to the middle of its parts.

    They start as the parts of the vectors with the smallest ids.  The driver gets
    one sum for each component of the codebooks, however many vectors there are.
    """
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "whole").limit(ENTRIES).collect()
    books = np.array([r.whole for r in first], np.int64).reshape(len(first), PARTS, width).transpose(1, 0, 2)
    for _ in range(rounds):
        total = np.zeros((PARTS, len(first), width + 1), np.int64)
        for row in whole.select("whole").mapInArrow(_sums(books), "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).collect():
            total.ravel()[row.slot] = row.total
        count = total[:, :, width:]
        books = np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books)
    return books


def _codes(books: np.ndarray):
    """A ``mapInArrow`` step: the code and error of every vector."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                chosen, apart = nearest(_matrix(batch.column("whole")), books)
                codes = [bytes(row).hex() for row in chosen.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(codes), pa.array(apart.sum(axis=1))],
                                                 names=["vec_id", "label", "code", "error"])
    return step


def vector_codes(vectors: DataFrame, scale: int = 1024, rounds: int = 4) -> DataFrame:
    """Code every vector by the nearest codebook entry of each of its four parts.

    Returns ``vec_id``, ``code`` (two hex digits for each part), ``error`` (squared
    distances to the entries, summed over parts), ``label_error`` (errors summed
    over all vectors of a ``label``, null being a label too) and
    ``codebooks_sha256``, which names the codebooks.

    Vectors that are null or hold a null, NaN or infinite component are left out,
    as are those of another length than most (the longer on a tie; it must be a
    multiple of four).  Components beyond 2**28 / ``scale`` count as that bound.
    Repeated rows and null ids are coded as they occur, and null ids come last
    where the codebooks start.  Fewer than 256 vectors make smaller codebooks.  An
    empty table gives an empty result, and other columns are ignored.
    """
    spark, kind = vectors.sparkSession, {f.name: f.dataType.simpleString() for f in vectors.schema}
    path = work_path(spark, "whole_vectors")
    whole_vectors(vectors, scale).write.parquet(path)
    whole = spark.read.parquet(path)
    length = (whole.groupBy(F.size("whole").alias("length")).count().filter(f"length > 0 AND length % {PARTS} = 0")
              .orderBy(F.desc("count"), F.desc("length")).first())
    if length is None:
        return whole.limit(0).select("vec_id", F.lit("").alias("code"), *[F.lit(0).cast("long").alias(c) for c in ("error", "label_error")],
                                     F.lit("").alias("codebooks_sha256"))
    whole = whole.filter(F.size("whole") == length["length"])
    books = learn_books(whole, length["length"] // PARTS, rounds)
    coded_path = work_path(spark, "vector_codes")
    whole.mapInArrow(_codes(books), f"vec_id {kind['vec_id']}, label {kind['label']}, code string, error long").write.parquet(coded_path)
    coded = spark.read.parquet(coded_path)
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    name = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(name).alias("codebooks_sha256")))
