"""Repeated byte strings are removed exactly as a direct scan of all windows would remove them."""

import hashlib
import random

from gridmill.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, run string, start string"


def scan(rows, length=100):
    seen, out = {}, {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for p in range(len(raw) - length + 1):
            if seen.setdefault(raw[p:p + length], (doc, p)) != (doc, p):
                gone[p:p + length] = [True] * length
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def made_up_rows():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdéfgh") for _ in range(rng.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared, rows = prose(60), []
    for i in range(60):
        text = prose(rng.randint(0, 120))
        if i % 3 == 0:
            cut = rng.randint(0, 40)
            text += shared[cut:] + prose(20)
        if i % 7 == 0 and rows:
            near = list(rows[rng.randrange(len(rows))][1] or "x")
            near[rng.randrange(len(near))] = "z"
            text = "".join(near)
        rows.append((i, text))
    rows += [(60, None), (61, ""), (62, "To " * 200), (63, "To " * 150 + "x"), (64, shared), (65, shared), (66, "a" * 99), (67, "a" * 100), (68, "a" * 101),
             (69, prose(150_000)), (70, "b" * 700_000)]
    rows.append((71, rows[69][1][600_000:]))
    rng.shuffle(rows)
    return rows


def test_matches_a_direct_scan(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(d, t, "x", "y") for d, t in rows], SCHEMA).repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(df, with_text=False).collect()}
    assert got == scan(rows)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "0123456789" * 11 + "end"
    df = spark.createDataFrame([(1, text + "x" * 50), (1, text + "x" * 50), (None, text)], "doc_id long, text string")
    rows = remove_repeats(df).collect()
    assert [r.doc_id for r in rows] == [1, 1] and len({r.kept_sha256 for r in rows}) == 1
    assert remove_repeats(df.limit(0)).count() == 0
