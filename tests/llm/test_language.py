"""Messages equal a plain forward-backward pass, and held-out texts of invented languages are told apart."""

import random

import numpy as np
import pyarrow as pa

from gridmill.llm import language


def test_messages_equal_a_plain_pass():
    rng = np.random.default_rng(2)
    sizes = [1, 0, 31, 32, 33, 200, 5]
    bounds = np.append(0, np.cumsum(sizes))
    scores, moves = rng.normal(size=(bounds[-1], 3)) * 3, rng.normal(size=(3, 3))
    forward, backward, _, move = language.forward_backward(scores, bounds, moves)
    got = forward * backward
    got /= got.sum(axis=1, keepdims=True)
    for a, b in zip(bounds[:-1], bounds[1:]):
        weight = np.exp(scores[a:b])
        ahead, back = [np.full(3, 1 / 3)], [np.ones(3)]
        for w in weight:
            ahead.append((ahead[-1] @ move) * w)
            ahead[-1] /= ahead[-1].sum()
        for w in weight[:0:-1]:
            back.append(move @ (w * back[-1]))
            back[-1] /= back[-1].sum()
        for i in range(b - a):
            want = ahead[i + 1] * back[b - a - 1 - i]
            np.testing.assert_allclose(got[a + i], want / want.sum(), atol=1e-9)


# Invented languages: each has syllables of its own and shares some with the other.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ré", "tu"], "bb": ["ka", "sch", "ver", "üng", "lo"]}


def prose(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_held_out_texts_odd_rows_and_switches(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, lang, rng.randint(3, 60)), lang, 0) for i in range(300) for lang in [rng.choice(["aa", "bb"])]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int").repartition(3)
    model = language.train(df.filter("doc_id < 200"))
    got = {r.doc_id: r for r in language.predict(df.drop("lang"), model).collect()}
    right = [got[i].lang_pred == lang for i, _, lang, _ in rows if i >= 200]
    assert sum(right) >= 0.95 * len(right) and all(0 <= r.score <= 1 for r in got.values())
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 -- !"), (4, "ka " * 60_000), (None, "sch ver")], "doc_id long, text string")
    named = {r.doc_id: r.lang_pred for r in language.predict(odd, model).collect()}
    assert [named[i] for i in (1, 2, 3)] == ["und"] * 3 and named[4] != "und" and named[None] == "bb"
    switched = pa.array([prose(rng, "aa", 40) + " " + prose(rng, "bb", 40)])
    _, _, _, chance = next(language.word_languages(model, switched))
    assert (chance.argmax(axis=1) == np.repeat([0, 1], 40)).mean() > 0.95
    nothing = language.train(df.limit(0))
    assert {r.lang_pred for r in language.predict(df, nothing).collect()} == {"und"}


def test_a_language_of_mostly_copies_is_learned(spark):
    rng = random.Random(4)
    rows = [(prose(rng, lang, 30), lang) for lang in ("aa", "bb") for _ in range(200)]
    copies = spark.range(60_000).selectExpr("'ka lo ka lo ka' AS text", "'bb' AS lang")
    model = language.train(spark.createDataFrame(rows, "text string, lang string").union(copies), sample=40)
    name, _ = language.label_texts(model, pa.array([prose(rng, lang, 30) for lang in ("aa", "bb") for _ in range(50)]))
    assert (name == np.repeat(["aa", "bb"], 50)).mean() > 0.95


def test_texts_are_kept_when_no_language_is_known(spark):
    rows = [(1, "ka lo mi", None), (2, "12 -- !", None), (3, None, None), (4, "sch ver", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, language.keep_known(df, language.train(df)).collect())) == [rows[0], rows[3]]
