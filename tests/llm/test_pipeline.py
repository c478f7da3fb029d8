"""The stages run in order over small invented tables with odd rows, and each decision takes effect."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))
    item = prose(40)
    rows = [(i, prose(80), rng.choice(["en", None, "fr"]), rng.choice(["web", None]), 1) for i in range(100)]
    rows += [(200, rows[5][1], "en", "web", 1), (201, rows[6][1] + " more", "en", "web", 1), (202, prose(30) + " " + item, "en", "web", 1),
             (203, "123 456", "en", "web", 1), (204, None, "en", "web", 1), (None, prose(70), "en", "web", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        kept.append(sorted(r.doc_id if r.doc_id is not None else -1 for r in result.select("doc_id").collect()))
        if stage is not corpus_pipeline.sharded:
            assert result.columns == docs.columns
        path = f"{tmp_path}/stage{len(kept)}"
        result.write.parquet(path)
        docs = spark.read.parquet(path)
    clean = [-1, *range(100)]
    assert kept[0] == [*clean, 200, 201, 202] and kept[1] == [*clean, 202] and kept[2] == clean
    assert set(kept[3]) <= set(clean) and kept[3] == kept[4]
    assert docs.filter("shard BETWEEN 0 AND 39").count() == len(kept[4])
