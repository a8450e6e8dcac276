"""Preference pairs for training: one prompt and two completions with loss masks.

A chosen and a rejected conversation share their first turns.  The longest
common prefix is rendered once, as the prompt; what follows on either side is a
completion, in which only the assistant's turns are trained on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Longer pieces are rendered in parts of this many turns.
TURNS_PER_PART = 256
TRAINED_ROLE = "assistant"


def format_preferences(turns: DataFrame) -> DataFrame:
    """(pair_id, piece, part, text, trained) from turns (pair_id, chosen, turn, role, text).

    ``chosen`` tells the two conversations of a pair apart.  ``piece`` is
    ``prompt``, ``chosen`` or ``rejected``; parts of a piece follow each other in
    order.  ``trained`` lists the stretches (start, end) of ``text`` in characters
    that count for the loss.  Conversations that are equal throughout are all
    prompt; one that ends first has no completion of its own.  Repeated turns
    count once; differing ones with the same number all stay, by role and text.  A
    turn without a number comes first, missing roles and texts are empty, and
    turns without a pair or a side are left out.
    """
    said = turns.where("pair_id is not null and chosen is not null").select(
        "pair_id", "chosen", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    key = F.xxhash64("role", "text")
    sides = said.groupBy("pair_id", "turn").agg(*(
        f(F.when(F.col("chosen") == side, key)).alias(f"{name}_{side}".lower())
        for side in (True, False) for name, f in (("sum", F.bit_xor), ("count", F.count))))
    same = F.col("sum_true").eqNullSafe(F.col("sum_false")) & (F.col("count_true") == F.col("count_false"))
    common = sides.groupBy("pair_id").agg(F.min(F.when(~same, F.col("turn"))).alias("split"))
    shared = F.coalesce(F.col("turn") < F.col("split"), F.lit(True))
    piece = F.when(shared, "prompt").when(F.col("chosen"), "chosen").otherwise("rejected")
    pieces = (
        said.join(common, "pair_id").where(~shared | F.col("chosen"))
        .groupBy("pair_id", piece.alias("piece"), F.expr(f"turn div {TURNS_PER_PART}").alias("part"))
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    )
    rendered = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit("<|"), t["role"], F.lit("|>\n")).alias("head"), F.concat(t["text"], F.lit("<|end|>\n")).alias("body"),
        (t["role"] == TRAINED_ROLE).alias("trained")))
    spans = F.aggregate(
        "rendered", F.expr("struct(0 as at, cast(array() as array<struct<start: int, end: int>>) as spans)"),
        lambda acc, t: F.struct(
            (acc["at"] + F.length(t["head"]) + F.length(t["body"])).alias("at"),
            F.when(t["trained"], F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + F.length(t["head"])).alias("start"),
                (acc["at"] + F.length(t["head"]) + F.length(t["body"])).alias("end"))))).otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return pieces.withColumn("rendered", rendered).select(
        "pair_id", "piece", "part", F.array_join(F.transform("rendered", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
        F.when(F.col("piece") == "prompt", F.expr("cast(array() as array<struct<start: int, end: int>>)")).otherwise(spans).alias("trained"))
