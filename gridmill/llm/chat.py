"""Dialogues rendered once from the view of each participant.

In each view one participant is the assistant, whose words are trained on, and
all others are users with their names.  System messages stay system messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmill.llm.positions import numbered

START, END = "<|im_start|>", "<|im_end|>"


def perspectives(turns: DataFrame, narrators: tuple[str, ...] = ("system",), part_turns: int = 64) -> DataFrame:
    """Render every dialogue of ``conv_id``, ``turn``, ``role`` and ``text`` from each participant's view.

    One row for each dialogue, ``speaker`` (the participant who is the assistant)
    and ``part``: ``n_turns``, the ``rendered`` text, and ``trained``, the
    character spans (``start``, ``end``) that the speaker wrote, with the mark that
    ends the message.  Parts hold ``part_turns`` turns at most, so a dialogue of
    any length stays spread over tasks; parts put together are the whole dialogue.

    Turns that tie are ordered by role and text.  A null role is the participant
    ``unknown``, a null text an empty message, and a null turn comes first.  Rows
    without a ``conv_id`` belong to no dialogue and are left out.  A dialogue of
    narrators alone has no view.  Marks inside a message are broken up, so that no
    message can pose as another.  Other columns are ignored.
    """
    said = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    placed = numbered(said, "conv_id", ["turn", "role", "text"], "place")
    people = placed.filter(~F.col("role").isin(*narrators)).select("conv_id", F.col("role").alias("speaker")).distinct()
    own = F.col("role") == F.col("speaker")
    who = (F.when(own, F.lit("assistant")).when(F.col("role").isin(*narrators), F.col("role"))
           .otherwise(F.concat(F.lit("user name="), F.regexp_replace("role", r"\s+|<\|", "_"))))
    seen = placed.join(people, "conv_id").select(
        "conv_id", "speaker", F.floor(F.col("place") / part_turns).alias("part"), "place", own.alias("own"),
        F.concat(F.lit(START), who, F.lit("\n")).alias("head"),
        F.concat(F.regexp_replace("text", r"<\|", "< |"), F.lit(END)).alias("body"))
    parts = seen.groupBy("conv_id", "speaker", "part").agg(F.array_sort(F.collect_list(F.struct("place", "own", "head", "body"))).alias("m"))
    spans = F.aggregate(
        "m", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda a, t: F.struct(
            (a["at"] + F.length(t["head"]) + F.length(t["body"]) + 1).alias("at"),
            F.when(t["own"], F.concat(a["spans"], F.array(F.struct(
                (a["at"] + F.length(t["head"])).alias("start"), (a["at"] + F.length(t["head"]) + F.length(t["body"])).alias("end")))))
            .otherwise(a["spans"]).alias("spans")), lambda a: a["spans"])
    return parts.select("conv_id", "speaker", "part", F.size("m").alias("n_turns"),
                        F.array_join(F.transform("m", lambda t: F.concat(t["head"], t["body"], F.lit("\n"))), "").alias("rendered"), spans.alias("trained"))
