"""Format pairs of a chosen and a rejected conversation for preference training.

The turns that both conversations share from the start are rendered once, as the prompt; what
follows becomes two completions whose segments say whether the loss counts them. Everything is
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "<|", "|>\n", "<|end|>\n"
TRAINED_ROLE = "assistant"


def conversation(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: its ``turns`` in order, as an array of (role, text); nulls become empty strings."""
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.groupBy(key).agg(F.array_sort(F.collect_list(turn)).alias("turns")).withColumn(
        "turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))


def _segments(turns: Column) -> Column:
    """Each turn as an untrained header and a body that is trained if the assistant wrote it."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit(OPEN), t["role"], F.lit(CLOSE)).alias("text"), F.lit(False).alias("train")),
        F.struct(F.concat(t["text"], F.lit(END)).alias("text"), (t["role"] == TRAINED_ROLE).alias("train")))))


def format_pairs(pairs: DataFrame, key: str = "pair_id") -> DataFrame:
    """Render ``chosen`` and ``rejected`` (arrays of role and text) against their common prompt.

    Returns the key, ``n_common`` (turns both start with), ``prompt``, and ``chosen`` and
    ``rejected`` as arrays of (text, train) whose texts join to the completion. Equal conversations
    and a null or empty side are allowed: the completion of a side with nothing left is empty.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    sides = pairs.select(F.col(key), *(F.coalesce(F.transform(c, lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))), none).alias(c) for c in ("chosen", "rejected")))
    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, False)
    common = sides.withColumn("n_common", F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int"))
    rest = {c: F.slice(c, F.col("n_common") + 1, F.greatest(F.size(c) - F.col("n_common"), F.lit(0))) for c in ("chosen", "rejected")}
    prompt = F.array_join(F.transform(_segments(F.slice("chosen", F.lit(1), F.col("n_common"))), lambda s: s["text"]), "")
    return common.select(key, "n_common", prompt.alias("prompt"), *(_segments(turns).alias(c) for c, turns in rest.items()))
