"""Shards cover all documents, hold near-equal bytes, keep copies together and number rows without gaps."""

import random
from collections import defaultdict

from gridmill.llm.sharding import assign_shards, with_shards


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(9)
    rows = [(i, "é" * rng.randint(0, 40) + "x\n" * rng.randint(1, 400), "x") for i in range(4000)]
    rows += [(5000 + i, "copied text " * 30, "x") for i in range(900)] + [(None, None, "x"), (7, "", "x"), (7, "", "x"), (9999, "é" * 30_000, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(6)
    got = assign_shards(df, 12).collect()
    assert len(got) == len(rows)
    size, slots, shards_of = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        shards_of[r.text_crc32].add(r.shard)
    assert sum(size.values()) == sum(len((t or "").encode()) + 16 for _, t, _ in rows)
    assert set(size) == set(range(12)) and max(size.values()) - min(size.values()) <= 60_016
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) > 1 for s in shards_of.values()) <= 12


def test_few_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert {r.shard for r in assign_shards(df, 5).collect()} <= set(range(5))
    assert assign_shards(df.limit(0), 5).count() == 0


def test_documents_keep_columns_named_like_keys(spark):
    rows = [(i, "word " * (i % 50), f"a{i}", i, -i) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, _size string, _tie long, _0 int")
    got = with_shards(df, 4)
    assert got.columns == [*df.columns, "shard"]
    assert sorted(tuple(r)[:-1] for r in got.collect()) == rows
    assert {r.shard for r in got.collect()} == {0, 1, 2, 3}
