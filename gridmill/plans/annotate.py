"""Per-partition text annotation: a costly tagger built once per partition.

The tagger here is a keyword automaton (Aho-Corasick) over an aspect and
polarity lexicon; building it is the expensive part, so it is built once per
partition and applied to Arrow batches of rows.  Any heavier annotator (a
part-of-speech tagger, a model) plugs into :func:`annotate_text` the same way.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from gridmill.operators.mapping import map_partitions
from gridmill.sources.tables import read_table

# Airline-service aspects and the keywords that signal them.
ASPECT_TERMS = {
    "delay": "timeliness", "delayed": "timeliness", "late": "timeliness", "cancelled": "timeliness",
    "canceled": "timeliness", "cancel": "timeliness", "missed": "timeliness", "gate": "airport",
    "security": "airport", "bag": "baggage", "bags": "baggage", "luggage": "baggage", "baggage": "baggage",
    "seat": "comfort", "seats": "comfort", "upgrade": "comfort", "legroom": "comfort", "crew": "service",
    "attendant": "service", "attendants": "service", "pilot": "service", "snack": "service",
    "refund": "money", "fee": "money", "fees": "money", "price": "money",
}

# General English polarity words.
POSITIVE_TERMS = ["great", "thank", "thanks", "love", "loved", "awesome", "wonderful", "perfect", "smooth",
                  "amazing", "good", "best", "kind", "friendly", "helpful"]
NEGATIVE_TERMS = ["terrible", "awful", "worst", "bad", "angry", "unacceptable", "failed", "rude", "lost",
                  "broken", "damaged", "horrible", "disappointed"]

ANNOTATION_SCHEMA = "unit_id long, aspects array<string>, positive int, negative int"


class KeywordTagger:
    """Whole-word keyword matcher over lower-cased text."""

    def __init__(self, aspects=ASPECT_TERMS, positive=POSITIVE_TERMS, negative=NEGATIVE_TERMS):
        self.kinds: dict[str, tuple[str, str]] = {}
        for word, aspect in aspects.items():
            self.kinds[word] = ("aspect", aspect)
        for word in positive:
            self.kinds[word] = ("positive", word)
        for word in negative:
            self.kinds[word] = ("negative", word)
        try:
            import ahocorasick
            automaton = ahocorasick.Automaton()
            for word in self.kinds:
                automaton.add_word(word, word)
            automaton.make_automaton()
            self._automaton = automaton
        except ImportError:
            self._automaton = None
            self._pattern = re.compile(r"\b(" + "|".join(sorted(map(re.escape, self.kinds), key=len, reverse=True)) + r")\b")

    def _matches(self, text: str):
        if self._automaton is None:
            return [m.group(1) for m in self._pattern.finditer(text)]
        found = []
        for end, word in self._automaton.iter(text):
            start = end - len(word) + 1
            before = text[start - 1] if start > 0 else " "
            after = text[end + 1] if end + 1 < len(text) else " "
            if not (before.isalnum() or before == "_") and not (after.isalnum() or after == "_"):
                found.append(word)
        return found

    def tag(self, text: str | None) -> tuple[list[str], int, int]:
        if text is None:
            return [], 0, 0
        aspects: list[str] = []
        pos = neg = 0
        for word in self._matches(text.lower()):
            kind, value = self.kinds[word]
            if kind == "aspect":
                if value not in aspects:
                    aspects.append(value)
            elif kind == "positive":
                pos += 1
            else:
                neg += 1
        return aspects, pos, neg


def _annotate(tagger: KeywordTagger, batch: pd.DataFrame) -> pd.DataFrame:
    tags = [tagger.tag(t) for t in batch["text"]]
    return pd.DataFrame({"unit_id": batch["unit_id"], "aspects": [t[0] for t in tags],
                         "positive": [t[1] for t in tags], "negative": [t[2] for t in tags]})


def annotate_text(tweets: DataFrame, setup=KeywordTagger) -> DataFrame:
    """Tag every tweet with its service aspects and polarity-word counts.

    ``setup`` builds the tagger once per partition; rows stream through it in
    Arrow batches, so a partition is never materialised whole in Python.
    """
    return map_partitions(tweets.select("unit_id", "text"), setup, _annotate, ANNOTATION_SCHEMA)


def partition_resource_tagging_query(spark: SparkSession, root: str) -> DataFrame:
    return annotate_text(read_table(spark, root, "tweets"))
