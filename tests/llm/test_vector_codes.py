"""Codes and codebooks equal a plain k-means over whole numbers."""

import hashlib
import math
import random

from gridmill.llm.vector_codes import vector_codes


def slow_codes(rows, rounds=4):
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 4
    part = lambda v, p: v[p * width:(p + 1) * width]
    books = [[part(v, p) for _, v, _ in kept[:256]] for p in range(4)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda x, p: min(range(len(books[p])), key=lambda e: (far(x, books[p][e]), e))
    for _ in range(rounds):
        for p in range(4):
            groups = {}
            for _, v, _ in kept:
                groups.setdefault(nearest(part(v, p), p), []).append(part(v, p))
            for e, members in groups.items():
                books[p][e] = [sum(c) // len(members) for c in zip(*members)]
    out, by_label = {}, {}
    for i, v, label in kept:
        code = [nearest(part(v, p), p) for p in range(4)]
        error = sum(far(part(v, p), books[p][e]) for p, e in enumerate(code))
        out[i] = (bytes(code).hex(), error, label)
        by_label[label] = by_label.get(label, 0) + error
    name = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: (code, error, by_label[label], name) for i, (code, error, label) in out.items()}


def test_codes_equal_plain_kmeans(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([0.0, 0.25, -0.125, rng.gauss(0, 1)]) for _ in range(8)], rng.choice([None, 1, 2])) for i in range(400)]
    rows += [(1000 + i, rows[3][1], 2) for i in range(30)]
    rows += [(900, None, 1), (901, [None] + [0.0] * 7, 1), (902, [float("nan")] * 8, None), (903, [float("inf")] + [0.0] * 7, 2)]
    rng.shuffle(rows)
    df = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<double>, label int, error int").repartition(5)
    got = {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in vector_codes(df).collect()}
    assert got == slow_codes(rows)


def test_few_odd_and_no_vectors(spark):
    rows = [(None, [1.0] * 4, None), (2, [1e30, -1e30, 0.0, 0.0], None), (2, [1.0] * 4, None), (3, [1.0] * 8, None), (4, [], None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string")
    got = vector_codes(df).collect()
    assert len(got) == 3 and all(r.error == r.label_error == 0 for r in got)
    assert vector_codes(df.limit(0)).count() == 0
