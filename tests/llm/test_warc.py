"""Archives round-trip exactly, and runs merge into one order."""

import base64
import gzip
import hashlib
import random

from gridmill.llm.warc import archive_pages, merge_runs, parse_records, write_archives


def made_up_pages():
    rng = random.Random(6)
    html = lambda: "<p>" + "".join(rng.choice("ab é\r\n") for _ in range(rng.randint(0, 300)))
    rows = [(i, f"https://www.Site{i % 7}.example.org/p/{i % 13}?q={i % 3}#top", html()) for i in range(200)]
    rows += [(i, "http://copy.example.com/", "same") for i in range(300, 400)]
    return rows + [(500, None, None), (501, "http://x.example", ""), (None, "http://x.example", "same"), (502, "u\r\nrl", "a\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\n"),
                   (503, "http://b.example", "b" * 300_000)]


def test_pages_round_trip_and_copies_are_revisits(spark):
    rows = made_up_pages()
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, offset int").repartition(5)
    got = archive_pages(df).collect()
    first = {}
    for i, _, h in rows:
        if i is not None:
            first[h or ""] = min(first.get(h or "", i), i)
    want = []
    for i, _, h in rows:
        raw, original = (h or "").encode(), first[h or ""] == i
        want.append((i, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(), "response" if original else "revisit", None if original else first[h or ""]))
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=key) == sorted(want, key=key)
    order = [(r.url_key, r.captured_at, r.page_id or 0) for r in got]
    assert order == sorted(order) and "org,example,site3)/p/3?q=0" in {r.url_key for r in got}
    assert archive_pages(df.limit(0)).count() == 0


def test_small_payloads_stay_responses(spark, tmp_path):
    df = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "long text"), (4, "u", "long text")], "page_id long, url string, html string")
    assert {r.page_id: r.record_type for r in archive_pages(df, least_bytes=5).collect()} == {1: "response", 2: "response", 3: "response", 4: "revisit"}
    write_archives(df, str(tmp_path / "out"))
    blocks = [b for f in (tmp_path / "out").glob("part-*") for _, _, b in parse_records(gzip.decompress(f.read_bytes()))]
    assert sorted(blocks) == [b"", b"", b"ab", b"long text"]


def test_merging_equals_sorting():
    rng = random.Random(2)
    for k in (0, 1, 2, 3, 7, 16):
        runs = [sorted((rng.randint(0, 9),) for _ in range(rng.randint(0, 20))) for _ in range(k)]
        assert list(merge_runs(runs, key=lambda r: r)) == sorted(x for r in runs for x in r)
