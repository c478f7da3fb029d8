"""Licence notices in documents, found by comparing passages with licence templates.

A passage is a line, or a paragraph of several lines.  It is compared with a
template by the Dice coefficient of their sets of word pairs.  A coefficient of
at least t needs sizes within a factor of t / (2 - t), which rules out nearly
every template for nearly every passage before any word pair is built.

A notice can share its line or paragraph with other text.  So where a passage as
a whole is like no template, runs of its words are compared too, from a
template's length up, wherever enough of the template's pairs are near.

Every notice, whole or part, holds one of a few telling pairs of its template.  A
look for their rarer words keeps nearly all prose out of any comparison.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence notices as they stand in files and pages, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
}
_BETWEEN = r"[^\p{L}\p{N}]+"
#: Words that are in most texts and tell little about what a passage is.
_COMMON = set("a an and any are as at be by for from in is it may must not of on or shall subject such that the this to under use with work you".split())


def _pairs(words: Column) -> Column:
    """The distinct neighbouring pairs of an array of words."""
    return F.array_distinct(F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))),
                                        lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1))))


def _merged(ranges: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """Overlapping ranges joined."""
    out: list[tuple[float, float]] = []
    for low, high in sorted(ranges):
        if out and low <= out[-1][1]:
            low, high = out[-1][0], max(high, out.pop()[1])
        out.append((low, high))
    return out


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out only once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _telling(words: list[str], least: float) -> list[tuple[str, str]]:
    """The rarest-looking pairs of a template, so many that any text that reaches ``least`` has one of them."""
    pairs = sorted({*zip(words, words[1:])}, key=lambda p: (sum(w in _COMMON for w in p), -len(p[0] + p[1]), p))
    return pairs[:len(pairs) - math.ceil(len(pairs) * least / (2 - least) - 1e-9) + 1]


def _runs(pairs: Column, name: str, words: list[str], least: float) -> Column:
    """Runs of ``pairs``, all pairs of a passage in order, that reach ``least`` with a template: how unlike, how many pairs, first pair, licence."""
    own = sorted({*map(" ".join, zip(words, words[1:]))})
    known, factor = F.split(F.lit("\n".join(own)), "\n"), least / (2 - least)
    need, longest = math.ceil(len(own) * factor - 1e-9), max(len(words) - 1, math.floor(len(own) / factor + 1e-9))
    sizes = F.sequence(F.lit(len(words) - 1), F.least(F.lit(longest), F.size(pairs)))

    def run(start: Column, size: Column) -> Column:
        first = F.least(start, F.size(pairs) - size + 1)
        part = F.slice(pairs, first, size)
        dice = 2 * F.size(F.array_intersect(part, known)) / (F.size(F.array_distinct(part)) + len(own))
        return F.struct((-dice).alias("unlike"), size.alias("size"), first.alias("first"), F.lit(name).alias("licence"))

    near = F.filter(F.sequence(F.lit(1), F.size(pairs)), lambda i: F.array_contains(known, F.get(pairs, i - 1)) & (
        F.size(F.array_intersect(F.slice(pairs, F.greatest(F.lit(1), F.least(i, F.size(pairs) - longest + 1)), F.lit(longest)), known)) >= need))
    found = F.filter(F.flatten(F.transform(near, lambda i: F.transform(sizes, lambda n: run(i, n)))), lambda r: r["unlike"] <= 1e-12 - least)
    return F.when((F.size(pairs) >= len(words) - 1) & (F.size(F.array_intersect(known, pairs)) >= need), found).otherwise(F.filter(F.array(run(F.lit(1), F.lit(1))), lambda r: F.lit(False)))


def _apart(runs: Column) -> Column:
    """The best of ``runs`` that don't overlap."""
    def add(kept: Column, r: Column) -> Column:
        taken = F.exists(kept, lambda k: (k["first"] <= r["first"] + r["size"]) & (r["first"] <= k["first"] + k["size"]))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(r)))
    return F.aggregate(F.array_sort(runs), F.filter(runs, lambda r: F.lit(False)), add)


def licence_notices(documents: DataFrame, templates: dict[str, list[str]] | None = None, least: float = 0.8) -> DataFrame:
    """Passages whose word pairs reach a Dice coefficient of ``least`` with a licence template.

    One row for each such passage: ``doc_id``, ``passage`` (its number, lines
    first), ``licence`` and ``dice`` of the closest template (the later name on a
    tie), and ``notice``, the passage itself, or the words of it that are like the
    template where only a part is; then a passage can have several rows.  Words are runs of letters and
    digits in lower case; punctuation doesn't count.  Null and empty texts have no
    passage.  Repeated rows and null ids are reported as they occur, and other
    columns are ignored.
    """
    known = [(name, words) for name, texts in (templates or TEMPLATES).items() for text in texts
             if len(words := re.findall(r"[^\W_]+", text.lower())) > 1]
    text = F.col("text").cast("string")
    paragraphs = F.filter(F.split(text, r"\n[ \t\r]*\n"), lambda p: F.contains(p, F.lit("\n")))
    # Words come out of an explode, so that Spark works them out once and not again wherever they are used.
    passages = (documents.select("doc_id", F.posexplode(F.concat(F.split(text, "\n"), paragraphs)).alias("passage", "notice"))
                .select("*", F.explode(F.array(F.array_remove(F.split(F.lower("notice"), _BETWEEN), ""))).alias("words")))
    factor, ranges, scores = least / (2 - least), [], []
    for name, words in known:
        own = {*map(" ".join, zip(words, words[1:]))}
        low, high = math.ceil(len(own) * factor - 1e-9), math.floor(len(own) / factor + 1e-9)
        ranges.append((low, high))
        scores.append(F.when(F.size("pairs").between(low, high), F.struct(
            (2 * F.size(F.array_intersect("pairs", F.split(F.lit("\n".join(sorted(own))), "\n"))) / (F.size("pairs") + len(own))).alias("dice"),
            F.lit(name).alias("licence"))))
    if not scores:
        return passages.select("doc_id", "passage", F.lit("").alias("licence"), F.lit(0.0).alias("dice"), "notice").limit(0)

    def pairs_in_range(words: Column) -> Column:
        """The pairs of a passage, or null where no template has a like size.

        There are fewer distinct pairs than words, and at least as many as distinct words less one.
        """
        fits = F.lit(False)
        for low, high in _merged(ranges):
            fits = fits | ((F.size(words) > low) & (F.size(F.array_distinct(words)) <= high + 1))
        return F.when(fits, _pairs(words))

    telling = {pair for _, words in known for pair in _telling(words, least)}
    rare = F.split(F.lit("\n".join(sorted({min(pair, key=lambda w: (w in _COMMON, -len(w), w)) for pair in telling}))), "\n")
    side_by_side = "|".join(sorted(a + _BETWEEN + b for a, b in telling))
    whole = F.coalesce(F.col("best.dice") >= least - 1e-12, F.lit(False))
    likely = F.when(F.arrays_overlap("words", rare), F.lower("notice").rlike(side_by_side))  # one condition: the pattern is tried last
    compared = (passages.filter(likely).withColumn("pairs", F.get(F.transform(F.array("words"), pairs_in_range), F.lit(0)))
                .withColumn("best", F.when(F.col("pairs").isNotNull(), F.array_max(F.array(*scores))))
                .filter(whole | (F.size("words") > min(len(words) for _, words in known))))

    def parts(words: Column) -> Column:
        """Notices within a passage; those within one line of a paragraph are left to the line."""
        def in_order(words: Column) -> Column:
            return F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1)))

        def texts(runs: Column) -> Column:
            pieces = F.when(F.size(runs) > 0, F.regexp_extract_all("notice", F.lit(r"([\p{L}\p{N}]+[^\p{L}\p{N}]*)"), F.lit(0)))
            return _once(pieces, lambda own: F.transform(runs, lambda r: F.struct(
                r["licence"].alias("licence"), (-r["unlike"]).alias("dice"),
                F.regexp_replace(F.array_join(F.slice(own, r["first"], r["size"] + 1), ""), r"\s+$", "").alias("notice"))))

        runs = _once(in_order(words), lambda p: _once(F.concat(*[_runs(p, name, own, least) for name, own in known]), _apart))
        found = _once(runs, texts)
        return F.filter(found, lambda r: F.contains(r["notice"], F.lit("\n")) | ~F.contains(F.col("notice"), F.lit("\n")))

    one = F.array(F.struct(F.col("best.licence").alias("licence"), F.col("best.dice").alias("dice"), F.col("notice").alias("notice")))
    return compared.select("doc_id", "passage", F.explode(F.when(whole, one).otherwise(parts(F.col("words")))).alias("found")).select("doc_id", "passage", "found.*")
