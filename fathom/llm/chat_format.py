"""Chat formatting of logged conversations, without the snapshots that longer logs repeat.

Chat services log a conversation again after every reply, each time from its first turn. Rolling
hashes over the turns find the logs whose turns open a longer log; anti-joins leave only maximal
conversations, which are then rendered with a chat template. Only hashes are compared: texts are
grouped for the conversations that stay, and for no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fathom.session import stored

HASHES = ["h1", "h2"]


def _rolling_hashes(turns: DataFrame) -> DataFrame:
    """``(conv_id, h1, h2, is_last)``: for every turn number, a hash of all turns up to it.

    Two independent 64-bit hashes of the distinct turns are each combined by exclusive or.
    """
    hashed = turns.select("conv_id", "turn", *(
        F.xxhash64(F.lit(salt), "turn", "role", "text").alias(h) for salt, h in enumerate(HASHES))).distinct()
    numbers = hashed.groupBy("conv_id", "turn").agg(*(F.bit_xor(h).alias(h) for h in HASHES))
    order = Window.partitionBy("conv_id").orderBy("turn")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return numbers.select("conv_id", *(F.bit_xor(h).over(so_far).alias(h) for h in HASHES),
                          F.lead(F.lit(True)).over(order).isNull().alias("is_last"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns ``(conv_id, turn, role, text)`` of conversations that no other one continues or repeats.

    A conversation goes if another one holds exactly its turns (number, role and text) up to some turn
    number and has later ones, or has the same turns and a smaller ``conv_id``. Turns without ``conv_id``
    belong to no conversation; a missing turn number comes before all others, and a missing role or text
    counts as empty.
    """
    clean = turns.filter("conv_id is not null").select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"),
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rolling = stored(_rolling_hashes(clean), "rolling-hashes")
    whole = rolling.filter("is_last").groupBy(HASHES).agg(F.min("conv_id").alias("conv_id"))
    openings = rolling.filter("not is_last").select(HASHES).distinct()
    return clean.join(whole.join(openings, HASHES, "left_anti").select("conv_id"), "conv_id", "left_semi")


def render_chats(turns: DataFrame, before: str = "<|im_start|>", after_role: str = "\n", after: str = "<|im_end|>\n",
                 part_turns: int | None = None) -> DataFrame:
    """``(conv_id, part, n_turns, text)``: the maximal conversations of ``turns(conv_id, turn, role, text)``.

    Each conversation is one row, with ``part`` 0 and its turns in order; exact repeats of a turn count
    once. For logs that never end and outgrow a row, ``part_turns`` cuts every conversation after that
    many turn numbers: part 0 then holds the numbers below ``part_turns``, and turns without a number
    form part -1. Other columns are ignored.
    """
    part = F.lit(0) if part_turns is None else F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1))
    rows = maximal_conversations(turns).select(
        "conv_id", part.cast("bigint").alias("part"), F.struct("turn", "role", "text").alias("said"))

    def line(turn: Column) -> Column:
        return F.concat(F.lit(before), turn["role"], F.lit(after_role), turn["text"], F.lit(after))

    return (rows.groupBy("conv_id", "part").agg(F.array_sort(F.collect_set("said")).alias("said"))
            .select("conv_id", "part", F.size("said").alias("n_turns"),
                    F.array_join(F.transform("said", line), "").alias("text")))
