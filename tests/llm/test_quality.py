"""Base measures equal a plain count, and the order of the cascade never changes a verdict."""

import random
import re
from collections import Counter

from gridmill.llm.quality import RULES, cascade_order, quality_rules


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    hit = {i + j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def made_up_rows():
    rng = random.Random(4)
    rows = []
    for i in range(80):
        words = [rng.choice(["a", "bé", "c#", "dog", "e|", "😀f"]) + str(rng.randint(0, rng.choice([1, 50]))) for _ in range(rng.choice([0, 4, 5, 6, 12, 80]))]
        rows.append((i, "".join(w + rng.choice([" ", "  ", "\n", "\t", "\x0b", " "]) for w in words), 1))
    return rows + [(80, None, 1), (81, "", 1), (82, "\n\n  \n", 1), (83, "x y z v w\n" * 3, 1), (84, "same " * 3000, 1), (None, "one two", 1), (81, "", 1)]


def test_measures_equal_a_plain_count(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality_rules(df).collect()]
    assert Counter(got) == Counter((i, *plain(t)) for i, t, _ in rows)
    assert quality_rules(df.limit(0)).count() == 0


def test_cascade_keeps_prose_and_every_order_agrees(spark):
    rng = random.Random(8)
    prose = [" ".join("".join(rng.choice("abcdefghé") for _ in range(rng.randint(1, 9))) for _ in range(60)) for _ in range(20)]
    junk = ["$$## %%% || " * 5 + "word " + str(i) + " ".join(f"{j}$$$$" for j in range(20)) for i in range(5)]
    df = spark.createDataFrame(list(enumerate(prose + junk)), "doc_id long, text string")
    verdicts = {r.doc_id: r.kept for r in quality_rules(df).collect()}
    assert verdicts == {i: i < 20 for i in range(25)}
    back = dict(reversed(RULES.items()))
    assert {r.doc_id: r.kept for r in quality_rules(df, back, sample=3).collect()} == verdicts
    assert sorted(cascade_order(df, RULES)) == sorted(RULES)


def test_rejections_per_character_read_decide_the_order(spark):
    prose = "plain words of a text that passes every base rule there is "
    df = spark.createDataFrame([(i, prose + str(i)) for i in range(60)], "doc_id long, text string")
    rules = {"never": "n_words < 0", "slow": "length(text) > 0", "half": "doc_id % 2 = 0"}
    assert cascade_order(df, rules) == cascade_order(df, rules) == ["half", "slow", "never"]
