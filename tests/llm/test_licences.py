"""Notices are found in lines and wrapped paragraphs, and scores equal a plain Dice coefficient."""

import math
import random
import re

from gridmill.llm.licences import TEMPLATES, licence_notices


def dice(a, b):
    pairs = [{*zip(w, w[1:])} for w in (re.findall(r"[^\W_]+", x.lower()) for x in (a, b))]
    return 2 * len(pairs[0] & pairs[1]) / (len(pairs[0]) + len(pairs[1]))


def test_notices_are_found_and_prose_is_not(spark):
    mit = TEMPLATES["MIT"][2]
    wrapped = re.sub(r"(.{60}\S*) ", r"\1\n", mit)
    near = "This work is licensed under the GNU General Public License version 2."
    rows = [(1, "Some prose here.\nReleased under the MIT License.\nmore of the same", "x"), (2, "Title\n\n" + wrapped + "\n\nEnd of it", "x"),
            (3, near, "x"), (4, "The licence under which the work was released is the best of all", "x"), (5, None, "x"), (6, "", "x"),
            (None, "licensed under CC BY-NC 4.0", "x"), (1, "Some prose here.\nReleased under the MIT License.\nmore of the same", "x"),
            (7, "word " * 50_000 + "\n\n" + mit.upper(), "x"), (8, "under the under the under the under the", "x")]
    got = licence_notices(spark.createDataFrame(rows, "doc_id long, text string, licence string")).collect()
    assert sorted((r.doc_id or 0, r.licence) for r in got) == [(0, "CC-BY-NC-4.0"), (1, "MIT"), (1, "MIT"), (2, "MIT"), (3, "GPL-3.0"), (7, "MIT")]
    for r in got:
        assert abs(r.dice - max(dice(r.notice, t) for ts in TEMPLATES.values() for t in ts)) < 1e-12


def test_empty_table_and_no_templates(spark):
    df = spark.createDataFrame([(1, "Released under the MIT License.")], "doc_id long, text string")
    assert licence_notices(df.limit(0)).count() == 0
    assert licence_notices(df, {"none": ["x"]}).count() == 0


def test_notices_that_share_their_line_are_found(spark):
    mit, gpl = TEMPLATES["MIT"][2], TEMPLATES["GPL-3.0"][1]
    rows = [(1, "Copyright 2024 Jane Doe. Released under the MIT License."), (2, "word " * 3000 + mit + " word" * 3000),
            (3, "some prose before it " + re.sub(r"(.{60}\S*) ", r"\1\n", gpl) + " and a lot of other prose that goes on after it " * 3),
            (4, "Text. Licensed under CC BY 4.0. More text, and code: released under the MIT License. The end of it."),
            (5, "The book was released under the title of the film and is not licensed to anyone")]
    got = licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in got) == [(1, "MIT"), (2, "MIT"), (3, "GPL-3.0"), (4, "CC-BY-4.0"), (4, "MIT")]
    for r in got:
        assert abs(r.dice - max(dice(r.notice, t) for ts in TEMPLATES.values() for t in ts)) < 1e-12


def test_a_passage_at_the_very_bound_is_found(spark):
    for n in (33, 39):
        words = [f"w{i}" for i in range(n + 1)]
        text = " ".join(words[:n * 2 // 3 + 1])
        assert licence_notices(spark.createDataFrame([(1, text)], "doc_id long, text string"), {"x": [" ".join(words)]}).count() == 1


def like_a_template(line, least=0.8):
    """Whether the line, or any run of its words from a template's length up, reaches ``least``."""
    words = re.findall(r"[^\W_]+", line.lower())
    for template in (t for ts in TEMPLATES.values() for t in ts):
        own = re.findall(r"[^\W_]+", template.lower())
        if max((dice(" ".join(words[i:i + n]), template) for n in range(len(own), math.floor((len(own) - 1) * 1.5) + 2)
                for i in range(max(1, len(words) - n + 1))), default=0) >= least - 1e-12 or dice(line, template) >= least - 1e-12:
            return True
    return False


def test_found_lines_equal_a_search_of_all_runs(spark):
    """Made-up lines: templates with words changed, inside other text of the same words."""
    rng = random.Random(7)
    templates = [t for ts in TEMPLATES.values() for t in ts if len(t.split()) < 20]
    every = sorted({w for t in templates for w in t.split()}) + ["prose", "word", "text"] * 5
    rows = []
    for i in range(120):
        notice = rng.choice(templates).split()
        for _ in range(rng.randrange(4)):
            notice[rng.randrange(len(notice))] = rng.choice(every)
        around = [[rng.choice(every) for _ in range(rng.randrange(12))] for _ in range(2)]
        rows.append((i, " ".join([*around[0], *notice, *around[1]])))
    got = {r.doc_id for r in licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = {i for i, line in rows if like_a_template(line)}
    assert got == want and 20 < len(want) < 110
