"""Quality rules that stop at the first failure, cheapest rejection first.

All measures are Spark SQL functions over whole texts.  On a sample the cascade
estimates how often each rule rejects and how much it has to read, and orders the
rules by rejections per cost.  Cost is counted, not timed, so equal tables give
equal orders.  The order never changes a verdict: a text is kept if it passes
every rule.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Further rules by name: a text fails where the expression over ``text`` and the base measures is true.
RULES = {
    "symbols": "n_symbols > 0.2 * word_chars",
    "repeated_lines": "n_dup_lines > 0.3 * (1 + regexp_count(text, '\\n'))",
    "long_words": "word_chars > 25 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "few_letters": "length(regexp_replace(text, '\\\\PL+', '')) < 0.5 * word_chars",
}


def measures(text: Column, windows: int = 5) -> Column:
    """A struct of the base measures of one text; null counts as no text.

    ``n_repeat_words`` counts the words that lie in a run of ``windows`` words
    found twice or more.  Texts without such a run, which is most, stop after one
    look for distinct hashes.
    """
    whole = F.coalesce(text, F.lit(""))
    rare = F.lit(False)  # most texts hold no gap but spaces and line ends, and split faster
    for gap in "\t\x0b\x0c\r":
        rare = rare | F.contains(whole, F.lit(gap))
    split = F.when(rare, F.split(whole, GAP)).otherwise(F.split(F.replace(whole, F.lit("\n"), F.lit(" ")), " "))
    bound = lambda value, body: F.get(F.transform(F.array(value), body), F.lit(0))  # evaluates ``value`` once

    def repeated(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda x, y: F.coalesce(x["h"] == y["h"], F.lit(False))
        starts = bound(placed, lambda p: F.array_sort(F.transform(
            F.filter(p, lambda x, i: same(x, F.get(p, i - 1)) | same(x, F.get(p, i + 1))), lambda x: x["i"])))
        return bound(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.least(F.lit(windows), F.coalesce(F.get(s, i + 1) - x, F.lit(windows)))), F.lit(0), lambda a, b: a + b))

    def of_words(words: Column) -> Column:
        runs = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - windows + 1, F.lit(0))),
                           lambda w, i: F.xxhash64(w, *[F.get(words, i + j) for j in range(1, windows)]))
        return F.struct(
            F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            bound(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(repeated(r))).cast("long").alias("n_repeat_words"))

    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(WORD))
    return F.struct(
        bound(F.array_remove(split, ""), of_words).alias("words"), F.regexp_count(whole, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))


def measured(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the base measures of every text."""
    text = F.col("text").cast("string")
    # A generator keeps the measures apart from what uses them, so that each is computed once.
    return (documents.select("doc_id", F.coalesce(text, F.lit("")).alias("text"), F.explode(F.array(measures(text))).alias("m"))
            .select("doc_id", "text", "m.words.n_words", "m.words.word_chars", "m.n_symbols", "m.n_dup_lines", "m.words.n_repeat_words")
            .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))))


def cascade_order(documents: DataFrame, rules: dict[str, str], sample: int = 2000) -> list[str]:
    """Rule names by rejections per cost on the first ``sample`` documents, best first; ties keep the order of ``rules``.

    A rule costs one for itself and one for each character it reads: it goes
    through the whole text wherever it names ``text``, while the base measures are
    known by then.  Documents that fail the base rules never reach the cascade and
    do not count.  Only verdicts and lengths leave the tasks.
    """
    verdicts = [F.coalesce(F.expr(rule), F.lit(False)).alias(f"r{i}") for i, rule in enumerate(rules.values())]
    rows = measured(documents).select("base_failed", F.length("text").alias("length"), *verdicts).take(sample)
    rows = [r for r in rows if not r.base_failed]
    length = sum(r.length for r in rows) / max(1, len(rows))
    worth = {name: (sum(r[f"r{i}"] for r in rows) + 0.5) / (len(rows) + 1) / (1 + length * len(re.findall(r"\btext\b", rule)))
             for i, (name, rule) in enumerate(rules.items())}
    return sorted(rules, key=worth.get, reverse=True)


def quality_rules(documents: DataFrame, rules: dict[str, str] | None = None, sample: int = 2000) -> DataFrame:
    """Judge every document by the base rules and then by the cascade.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words``, ``base_failed`` (under ten words, or over a fifth of them
    repeated), ``rejected_by`` (the rule that stopped the cascade) and ``kept``.

    A null or empty text has no words and fails the base rules.  Repeated rows
    and null ids give rows of their own, and other columns are ignored.
    """
    rules = RULES if rules is None else rules
    rows = measured(documents)
    order = cascade_order(documents, rules, sample) if rules else []
    stop = F.when(F.col("base_failed"), F.lit("base"))
    for name in order:  # a CASE stops at the first branch that holds
        stop = stop.when(F.expr(rules[name]), F.lit(name))
    return rows.withColumn("rejected_by", stop).withColumn("kept", F.col("rejected_by").isNull()).drop("text")
