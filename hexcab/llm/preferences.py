"""Format preference pairs for training on chosen and rejected conversations.

The turns that both conversations begin with are rendered once as the prompt.
What follows is rendered as two completions, with masks that mark the
assistant's words: only those are to be learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _conversations(turns: DataFrame, name: str) -> DataFrame:
    """One row per conversation with its turns in order; repeated rows count once."""
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_set(said)).alias(name))


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit("\n"))), "")


def _learned(turns: Column) -> Column:
    """[start, end) of each assistant text within the rendered turns, in characters."""
    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(_header(turn))
        end = start + F.length(turn["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(turn["role"] == "assistant", F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(turns, empty, step, lambda state: state["spans"])


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair conversations by conv_id and format them.

    Both tables hold turns: conv_id, turn, role, text.  Returns conv_id,
    common_turns, prompt, the two completions and their masks.  Turns are
    equal when role and text are; missing ones are empty.  Where one
    conversation continues the other, or both are the same, a completion is
    empty.  Turns without conv_id and conversations without a partner are left
    out.
    """
    pairs = _conversations(chosen, "chosen").join(_conversations(rejected, "rejected"), "conv_id")
    same = F.zip_with("chosen", "rejected", lambda a, b: (a["role"] == b["role"]) & (a["text"] == b["text"]))
    first = F.array_position(F.transform(same, lambda x: F.coalesce(x, F.lit(False))), F.lit(False))
    pairs = pairs.withColumn("common_turns", F.when(first > 0, first - 1).otherwise(F.size("chosen")).cast("int"))
    for side in ("chosen", "rejected"):
        pairs = pairs.withColumn(f"{side}_rest", F.slice(side, F.col("common_turns") + 1, F.size(side)))
    return pairs.select("conv_id", "common_turns", _rendered(F.slice("chosen", F.lit(1), F.col("common_turns"))).alias("prompt"),
                        *[f(F.col(f"{side}_rest")).alias(f"{side}_{kind}") for side in ("chosen", "rejected")
                          for f, kind in ((_rendered, "completion"), (_learned, "mask"))])
