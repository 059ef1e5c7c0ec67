"""Pairs of texts that are at most a few edits apart, without comparing all of them.

A text is divided into one segment more than the edits allowed.  Each edit can
touch one segment only, so one is left whole, and stands in the other text at
most as many places away.  Texts meet through such segments alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segment(length: Column, i: Column, edits: int) -> tuple[Column, Column]:
    """Start (from 0) and end of segment ``i`` of a text of this length."""
    return F.floor(length * i / (edits + 1)).cast("int"), F.floor(length * (i + 1) / (edits + 1)).cast("int")


def similar_texts(left: DataFrame, right: DataFrame, within: str, text: str, edits: int) -> DataFrame:
    """Pairs of texts of one group that are up to ``edits`` insertions, deletions or replacements apart.

    Both sides have the columns ``within`` (the group) and ``text``.  Returns
    each pair once: ``within``, ``text`` of the left side, ``other`` of the
    right side, and ``edits``.  Null groups and texts match nothing; empty texts count.
    """
    i, length = F.col("__i"), F.col("__length")
    start, end = _segment(length, i, edits)
    numbers = F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("__i")
    known = (right.select(within, F.col(text).alias("other")).distinct().select("*", F.length("other").alias("__length"), numbers)
             .select(within, "other", "__length", "__i", F.expr("other").substr(start + 1, end - start).alias("__segment")))
    own = F.length(text)
    wanted = (left.select(within, text).distinct()
              .select("*", F.explode(F.sequence(F.greatest(own - edits, F.lit(0)), own + edits)).alias("__length"))
              .select("*", numbers)
              .select("*", F.explode(F.sequence(F.greatest(start - edits, F.lit(0)), start + edits)).alias("__at"))
              .where(F.col("__at") + end - start <= own)
              .select(within, text, "__length", "__i", F.col(text).substr(F.col("__at") + 1, end - start).alias("__segment"))
              .distinct())
    # Segments take many times the room of the texts that they are cut from: too much to broadcast.
    met = wanted.join(known.hint("merge"), [within, "__length", "__i", "__segment"]).select(within, text, "other").distinct()
    distance = F.levenshtein(text, "other", edits)
    return met.withColumn("edits", distance).where("edits >= 0")
