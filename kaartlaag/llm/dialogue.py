"""Render dialogues once from the perspective of every participant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(turns: DataFrame, narrators: tuple[str, ...] = ("system",), conversation_col: str = "conv_id",
                        turn_col: str = "turn", speaker_col: str = "role", text_col: str = "text") -> DataFrame:
    """For every participant, the dialogue with that speaker as assistant and the others as named users.

    Returns a row for each turn and perspective: ``conv_id, perspective, turn,
    role, name, text, mask_start, mask_length, masked``.  ``text`` is the turn
    in the chat template; a perspective's texts in order of ``turn`` form its
    sample, and as rows they need no task that holds a whole dialogue, however
    long.  The mask is the part of ``text`` to learn from: what the assistant
    says and its end mark, from character ``mask_start`` (0 is the first) on;
    the turns of others have length 0 and ``masked`` false.

    Speakers in ``narrators`` keep their role and get no perspective of their
    own.  A null speaker is rendered as an unnamed user and isn't a participant;
    so a dialogue without participants gives no rows.  A null text is empty;
    repeated turns are rendered as often as they occur, those of a null
    conversation belong together.  Other columns are left out.
    """
    spoken = turns.select(
        F.col(conversation_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.col(speaker_col).cast("string").alias("speaker"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("said"))
    narrator = F.coalesce(F.col("speaker").isin(*narrators), F.lit(False))
    participants = (spoken.where(F.col("speaker").isNotNull() & ~narrator)
                    .groupBy("conv_id", F.col("speaker").alias("perspective")).agg(F.lit(1).alias("one"))
                    .select(F.col("conv_id").alias("of"), "perspective"))
    own = F.coalesce(F.col("speaker") == F.col("perspective"), F.lit(False))
    views = (spoken.join(participants, F.col("conv_id").eqNullSafe(F.col("of")))
             .withColumn("role", F.when(own, "assistant").when(narrator, F.col("speaker")).otherwise("user"))
             .withColumn("name", F.when(F.col("role") == "user", F.col("speaker"))))
    head = F.concat(F.lit(BEGIN), F.col("role"), F.coalesce(F.concat(F.lit(" name="), F.col("name")), F.lit("")), F.lit("\n"))
    return views.select(
        "conv_id", "perspective", "turn", "role", "name",
        F.concat(head, F.col("said"), F.lit(END + "\n")).alias("text"),
        F.length(head).alias("mask_start"),
        F.when(own, F.length("said") + len(END)).otherwise(0).alias("mask_length"),
        own.alias("masked"))


ROTATED_DIALOGUES_SQL = """
WITH spoken AS (SELECT conv_id, turn, role AS speaker, coalesce(text, '') AS said FROM conversations),
participants AS (SELECT DISTINCT conv_id, speaker AS perspective FROM spoken WHERE speaker IS NOT NULL AND speaker <> 'system'),
views AS (
  SELECT s.*, p.perspective, coalesce(speaker = perspective, false) AS masked,
    CASE WHEN speaker = perspective THEN 'assistant' WHEN speaker = 'system' THEN 'system' ELSE 'user' END AS role
  FROM spoken s JOIN participants p ON s.conv_id IS NOT DISTINCT FROM p.conv_id),
named AS (SELECT *, CASE WHEN role = 'user' THEN speaker END AS name FROM views),
headed AS (SELECT *, '<|im_start|>' || role || coalesce(' name=' || name, '') || chr(10) AS head FROM named)
SELECT conv_id, perspective, turn, role, name, head || said || '<|im_end|>' || chr(10) AS text,
  length(head)::INTEGER AS mask_start, CASE WHEN masked THEN length(said) + 10 ELSE 0 END::INTEGER AS mask_length, masked
FROM headed
"""
