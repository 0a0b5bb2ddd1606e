"""Render dialogues once from every speaker's side.

In a speaker's own rendering that speaker is the assistant, all others are users
with names, and only the assistant's words are trained on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import table

#: Turn numbers that one rendering spans; longer dialogues go on in a further part.
PART_TURNS = 256

_RENDERED = """
transform(turns, t -> named_struct(
  'head', concat('<|im_start|>', CASE WHEN t.speaker = 'system' THEN 'system' WHEN t.speaker = perspective THEN 'assistant'
                                      WHEN t.speaker IS NULL THEN 'user' ELSE concat('user name=', t.speaker) END, '\\n'),
  'body', concat(replace(coalesce(t.said, ''), '<|', '< |'), '<|im_end|>'),
  'own', coalesce(t.speaker = perspective, false)))
"""

_MASK = """
aggregate(rendered, named_struct('at', 0, 'spans', CAST(array() AS array<struct<start:int,end:int>>)),
  (a, t) -> named_struct(
    'at', a.at + length(t.head) + length(t.body) + 1,
    'spans', IF(t.own, array_append(a.spans, named_struct('start', a.at + length(t.head), 'end', a.at + length(t.head) + length(t.body))), a.spans)),
  a -> a.spans)
"""


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text") -> DataFrame:
    """One row (conversation, part, perspective, text, mask) per speaker of every dialogue.

    ``mask`` lists the character ranges to train on: what the speaker said, with the
    end marker.  ``system`` turns are instructions, not a speaker's.  Rows that are
    equal in the four columns count once; turns of equal number are ordered by
    speaker and text.  A turn without a speaker is an unnamed user's, a null text is
    empty, and a null turn number comes first.  Markers inside a text are broken by
    a space.  A dialogue without speakers has no rendering.  Dialogues of any
    length are cut by turn number into parts, so none has to fit in one task.  Every
    speaker of the dialogue gets every part, also those in which they are silent.
    """
    said = turns.select(turns[conversation].alias("conversation"), turns[turn].cast("bigint").alias("turn"), turns[speaker].alias("speaker"), turns[text].alias("said"))
    said = said.withColumn("part", F.expr(f"coalesce(turn, 0) DIV {PART_TURNS}"))
    named = F.when(F.col("speaker") != "system", F.col("speaker"))
    casts = said.groupBy("conversation").agg(F.collect_set("part").alias("parts"), F.collect_set(named).alias("speakers"))
    # The speakers reach each part as one more row of its group, so a long dialogue is never joined in one task.
    rows = said.distinct().select("conversation", "part", F.struct("turn", "speaker", "said").alias("row"), F.lit(None).cast("array<string>").alias("speakers"))
    rows = rows.unionByName(casts.select("conversation", F.explode("parts").alias("part"), "speakers"), allowMissingColumns=True)
    parts = rows.groupBy("conversation", "part").agg(F.array_sort(F.collect_list("row")).alias("turns"), F.first("speakers", ignorenulls=True).alias("speakers"))
    seen = parts.select("conversation", "part", "turns", F.explode("speakers").alias("perspective")).withColumn("rendered", F.expr(_RENDERED))
    return seen.select("conversation", "part", "perspective", F.expr("array_join(transform(rendered, t -> concat(t.head, t.body, '\\n')), '')").alias("text"), F.expr(_MASK).alias("mask"))


def render_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations from the side of each speaker, with training masks."""
    return rotate_perspectives(table(spark, data_dir, "conversations")).withColumnRenamed("conversation", "conv_id")
