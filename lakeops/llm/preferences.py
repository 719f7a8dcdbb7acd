"""Formats pairs of a chosen and a rejected conversation for preference training.

The longest common prefix of turns becomes the prompt, once; what follows becomes two completions, cut
into pieces that say whether they are trained on. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
PIECES = "array<struct<text:string,trained:boolean>>"


def rendered(turn: Column) -> Column:
    """A turn (struct of role and text) as marked text; null parts are empty."""
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"), F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def preference_examples(turns: DataFrame) -> DataFrame:
    """``pair_id``, ``common_turns``, ``prompt``, and ``chosen`` and ``rejected`` as lists of pieces.

    ``turns`` has ``pair_id``, ``side`` (chosen or rejected), ``turn``, ``role`` and ``text``. Turns count as
    common while number, role and text are equal on both sides, null like a value. Only the assistant's
    turns are trained on. Turns without a number come first; of several turns with one number on a side
    the smallest by role and text counts. A side without further turns has no pieces. Rows with another
    side are ignored, as are other columns. The first difference is found without gathering a conversation; its
    finished text is one row.
    """
    numbered = turns.select("pair_id", "side", F.coalesce("turn", F.lit(-1)).alias("turn"), F.struct("role", "text").alias("said")).where("side in ('chosen', 'rejected')")
    sides = [F.min(F.when(F.col("side") == side, F.col("said"))).alias(side) for side in ("chosen", "rejected")]
    aligned = numbered.groupBy("pair_id", "turn").agg(*sides)
    apart = aligned.where(~F.col("chosen").eqNullSafe(F.col("rejected"))).groupBy("pair_id").agg(F.min("turn").alias("apart"))
    keyed = aligned.join(apart.withColumnRenamed("pair_id", "other"), F.col("pair_id").eqNullSafe(F.col("other")), "left")
    common = F.col("apart").isNull() | (F.col("turn") < F.col("apart"))

    def gathered(keep: Column, side: str) -> Column:
        ordered = F.array_sort(F.collect_list(F.when(keep, F.struct("turn", F.col(side).alias("said")))))
        return F.transform(ordered, lambda x: x["said"])

    pairs = keyed.groupBy("pair_id").agg(
        gathered(common, "chosen").alias("prompt"),
        *(gathered(~common & F.col(side).isNotNull(), side).alias(side) for side in ("chosen", "rejected")),
    )
    pieces = [F.transform(side, lambda t: F.struct(rendered(t).alias("text"), t["role"].eqNullSafe(F.lit(TRAINED_ROLE)).alias("trained"))).cast(PIECES).alias(side) for side in ("chosen", "rejected")]
    return pairs.select("pair_id", F.size("prompt").alias("common_turns"), F.array_join(F.transform("prompt", rendered), "").alias("prompt"), *pieces)
