"""Web archives: pages written as WARC records, and an index of all captures in one global order.

Every archive file is sorted by URL key and capture time before it is written, so
it is a run of the index.  Ranges of keys are then dealt to tasks, and each task
merges the runs that reach it with a tree of losers.  The outcome is the capture
history of every URL, in order across all archives.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.session import work_path

INDEX = ("url_key string, captured_at string, page_id long, record_type string, refers_to long, payload_bytes long, "
         "payload_digest string, archive string, offset long")


def url_key(url: Column) -> Column:
    """A sortable key: host parts from the top domain down, then the path, in lower case and without fragment."""
    rest = F.regexp_replace(F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(www\.)?", ""), r"#.*$", "")
    host = F.regexp_extract(rest, r"^[^/?]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.substr(rest, F.length(host) + 1))


def sha1_base32(payload: Column) -> Column:
    """The bare upper-case base32 SHA-1 of a text: each five hex digits are four base32 digits."""
    digits = F.transform(F.sequence(F.lit(1), F.lit(36), F.lit(5)),
                         lambda i: F.lpad(F.conv(F.substr(F.sha1(payload), i, F.lit(5)), 16, 32), 4, "0"))
    return F.translate(F.array_join(digits, ""), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, captured_at: Column | None = None, least_bytes: int = 0, archive_bytes: int = 16 << 20) -> None:
    """Write each page as one WARC record below ``path``, in gzip archives of about ``archive_bytes`` of payload.

    Each task sorts and writes what the search for equal payloads has left with it,
    so payloads are shuffled once at most.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the smallest
    ``page_id`` is a response and the others are revisits that refer to it and
    carry no payload.  Smaller payloads are all responses.  A null ``html`` is an
    empty payload.  Without ``captured_at`` all records carry the time of writing.
    """
    rows = pages.select(
        F.col("page_id").cast("long"), F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), r"[\r\n]+", " ").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload"),
        F.date_format(F.current_timestamp() if captured_at is None else captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("at"))
    rows = rows.withColumn("digest", sha1_base32(F.col("payload"))).withColumn("size", F.octet_length("payload"))
    # Joined on size as well as digest: both sides are then dealt anew, and a payload that many pages share can be split.
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"), F.max("size").alias("size")).filter("n > 1").drop("n")
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")).first()
    again = (F.col("size") >= least_bytes) & F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    field = lambda name, value: F.concat(F.lit(name + ": "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit("WARC/1.0\r\n"), field("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">"))),
        field("WARC-Target-URI", F.col("url")), field("WARC-Date", F.col("at")), field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(again, F.concat(
            field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
            field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))),
            field("Payload-Length", F.col("size").cast("string")))).otherwise(F.lit("")),
        field("Content-Type", F.lit("text/html")), field("Content-Length", F.when(again, F.lit("0")).otherwise(F.col("size").cast("string"))),
        F.lit("\r\n"), F.when(again, F.lit("")).otherwise(F.col("payload")))
    (rows.join(first, ["digest", "size"], "left").select(url_key(F.col("url")).alias("key"), "at", "page_id", record.alias("value"))
     .sortWithinPartitions("key", "at", "page_id").select("value")
     .write.option("maxRecordsPerFile", max(1, archive_bytes * total["n"] // max(1, total["size"] or 0)))
     .option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))  # two line ends close a record


def parse_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of every record of one archive."""
    at = 0
    while (head := content.find(b"\r\n\r\n", at)) >= 0:
        lines = content[at:head].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        stop = head + 4 + int(fields["Content-Length"])
        yield at, fields, content[head + 4:stop]
        at = stop + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One index row for each record of the archives below ``path``; response payloads are hashed again."""
    number = lambda urn: None if "none" in urn else int(urn.strip("<>").rpartition(":")[2])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                rows = []
                for offset, f, block in parse_records(gzip.decompress(content.as_py())):
                    revisit = f["WARC-Type"] == "revisit"
                    digest = f["WARC-Payload-Digest"][5:] if revisit else base64.b32encode(hashlib.sha1(block).digest()).decode()
                    rows.append((f["WARC-Target-URI"], f["WARC-Date"], number(f["WARC-Record-ID"]), f["WARC-Type"],
                                 number(f["WARC-Refers-To"]) if revisit else None, int(f["Payload-Length"]) if revisit else len(block),
                                 digest, name.as_py().rpartition("/")[2], offset))
                yield _batch(rows)
    found = spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(step, INDEX)
    return found.withColumn("url_key", url_key(F.col("url_key")))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = [c.split()[0] for c in INDEX.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * len(kinds), kinds)], names=names)


def _place(row: tuple) -> tuple:
    """Order by URL key, time and page; a page without id comes first."""
    return row[0], row[1], row[2] is not None, row[2] or 0


def merge_runs(runs: list[Iterable[tuple]], key=_place) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers: each next row costs one comparison a level."""
    sources, size = [iter(r) for r in runs], len(runs)
    heads = [next(s, None) for s in sources]
    keys = [None if h is None else key(h) for h in heads]
    beats = lambda a, b: keys[b] is None or (keys[a] is not None and (keys[a], a) < (keys[b], b))
    if not size:
        return
    winners, losers = [0] * size + list(range(size)), [0] * size
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if size > 1 else 0
    while keys[best] is not None:
        yield heads[best]
        heads[best] = next(sources[best], None)
        keys[best] = None if heads[best] is None else key(heads[best])
        node = (best + size) // 2
        while node:
            if beats(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def capture_history(index: DataFrame, rows_per_task: int = 200_000) -> DataFrame:
    """Merge index rows into one order by URL key, capture time and page.

    Ranges cover key, time and page together, so one URL's captures can lie in
    many tasks.  A new run starts wherever the order of the incoming rows breaks:
    rows that arrive sorted merge cheaply, and any other order gives the same result.
    """
    parts = 1 + index.count() // rows_per_task
    parts = max(parts, int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: list[list[tuple]] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if not runs or _place(row) < _place(runs[-1][-1]):
                    runs.append([])
                runs[-1].append(row)
        merged = []
        for row in merge_runs(runs):
            merged.append(row)
            if len(merged) == 10_000:
                yield _batch(merged)
                merged = []
        yield _batch(merged)
    return index.repartitionByRange(parts, "url_key", "captured_at", "page_id").mapInArrow(step, INDEX)


def archive_pages(pages: DataFrame, path: str | None = None, captured_at: Column | None = None, least_bytes: int = 0) -> DataFrame:
    """Write pages to WARC archives, read these back, and return the history of all captures.

    ``path`` is a new folder, by default one in the shared folder of the session.
    One row for each page: see ``INDEX`` for the columns.  Repeated rows give a
    record each.  A null ``page_id`` never becomes the response of others unless no
    copy has an id, in which case all copies are responses.  An empty table gives
    an empty history, and other columns are ignored.
    """
    path = path or work_path(pages.sparkSession, "archives")
    write_archives(pages, path, captured_at, least_bytes)
    index = work_path(pages.sparkSession, "archive_index")
    read_archives(pages.sparkSession, path).write.parquet(index)
    return capture_history(pages.sparkSession.read.parquet(index))
