"""Closest text by edit distance, without comparing all pairs.

A text cut into ``max_edits + 1`` pieces keeps at least one piece unchanged
under ``max_edits`` edits.  Known texts are therefore listed under each of
their pieces, and an asked text looks up only the substrings that could be
such a piece: those of the right length, near the piece's own place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _piece_columns(size: str, max_edits: int) -> dict:
    """Start (from 0) and length of piece ``part`` of a text of ``size`` characters."""
    parts = max_edits + 1
    short = f"({parts} - {size} % {parts})"  # the first pieces are one character shorter
    return {
        "start": F.expr(f"cast(part * ({size} div {parts}) + greatest(0, part - {short}) as int)"),
        "length": F.expr(f"cast({size} div {parts} + if(part >= {short}, 1, 0) as int)"),
    }


def closest_texts(asked: DataFrame, known: DataFrame, text: str, label: str, max_edits: int = 3) -> DataFrame:
    """Return ``(text, label, edits)`` for asked texts with a known text in reach.

    ``edits`` counts the characters to insert, delete or replace.  The known
    text with the fewest is chosen, ties going to the smaller ``label``, a
    column of ``known``.  Both inputs should hold distinct texts; null texts
    match nothing.
    """
    part = F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("part")
    listed = (
        known.where(F.col(text).isNotNull())
        .select(F.col(text).alias("match"), F.col(label).alias("label"), F.char_length(text).alias("size"), part)
        .withColumns(_piece_columns("size", max_edits))
        .select("match", "label", "size", "part", F.expr("substring(match, start + 1, length)").alias("piece"))
    )
    # How far a piece can have moved is bounded from both ends of the text.
    probes = (
        asked.where(F.col(text).isNotNull())
        .select(F.col(text).alias("sought"), F.char_length(text).alias("own"))
        .select("sought", "own", F.explode(F.expr(
            f"sequence(greatest(own - {max_edits}, 0), own + {max_edits})")).alias("size"))
        .select("sought", "own", "size", part)
        .withColumns(_piece_columns("size", max_edits))
        .withColumns({
            "first": F.expr(f"greatest(0, start - part, start + own - size - ({max_edits} - part))"),
            "last": F.expr(f"least(own - length, start + part, start + own - size + ({max_edits} - part))"),
        })
        .where("first <= last")
        .select("sought", "size", "part", "length", F.explode(F.expr("sequence(first, last)")).alias("at"))
        .select("sought", "size", "part", F.expr("substring(sought, at + 1, length)").alias("piece"))
        .distinct()
    )
    near = probes.join(listed, ["size", "part", "piece"]).select(
        "sought", F.struct(F.levenshtein("sought", "match", max_edits).alias("edits"), "label").alias("found")
    ).where("found.edits >= 0")
    return near.groupBy("sought").agg(F.min("found").alias("found")).select(
        F.col("sought").alias(text), F.col("found.label").alias(label), "found.edits"
    )
