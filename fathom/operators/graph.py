"""Friendship graph jobs: clean adjacency, friend-of-friend suggestions, mutual counts.

Suggestions pair every two neighbours of a person, so a vertex of degree ``d`` yields
``d * (d - 1)`` rows. A plain self-join on the shared neighbour puts all of them in the
task that owns that neighbour; a few "star" vertices would then run alone for hours.
``neighbour_pairs`` lays all pairs out as a grid instead: people are hashed into blocks, and
the pairs of a block of persons with a block of candidates are a cell, made by one task. Only
lists of neighbours travel to the cells, each list once per cell, not the pairs. All rows of one
pair come from the same cell, so they are counted there too. No degree cap is applied; every
pair is produced exactly once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.functions.tokens import split_keep_inner
from fathom.operators.ranking import top_n_per_group
from fathom.session import stored

DEFAULT_PAIRS_PER_TASK = 2_000_000


def adjacency(lines: DataFrame, col: str = "line", sep: str = "\t") -> DataFrame:
    """``(src, dst)``: each valid two-field line as edges in both directions, distinct.

    A line is cut at ``sep`` with trailing empty fields dropped, and is valid when
    exactly two fields remain. Handles are kept as written (case-sensitive, untrimmed).
    Repeated or reversed lines collapse in the final ``distinct``, which is a two-phase
    aggregate, so duplicate lines need no separate de-duplication pass.
    """
    fields = split_keep_inner(F.col(col), sep)
    pairs = lines.select(fields.alias("f")).filter(F.size("f") == 2)
    a, b = F.col("f").getItem(0), F.col("f").getItem(1)
    both = pairs.select(F.explode(F.array(F.struct(a.alias("src"), b.alias("dst")),
                                          F.struct(b.alias("src"), a.alias("dst")))).alias("e"))
    return both.select("e.src", "e.dst").distinct()


def neighbour_pairs(edges: DataFrame, pairs_per_task: int = DEFAULT_PAIRS_PER_TASK, by_cell: bool = False) -> DataFrame:
    """``(person, candidate, via)`` for every ordered pair of different neighbours of ``via``.

    ``edges`` must be a distinct, symmetric ``(src, dst)`` table. Existing friendships
    are not removed: a triangle gives 6 rows and a 4-cycle 8. The grid has so many cells that
    one holds about ``pairs_per_task`` pairs, and no fewer than there are shuffle partitions.

    With ``by_cell`` the rows are ready for ``mutual_counts``: they carry their ``cell``, by which they
    are already spread, and each friendship is a further row whose ``via`` is null.
    """
    pairs = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")).agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0
    cells = max(pairs / pairs_per_task, int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    side = math.ceil(math.sqrt(cells))

    def block(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(side)).cast("int")

    lists = stored(edges.groupBy(F.col("src").alias("via"), block("dst").alias("block"))
                   .agg(F.collect_list("dst").alias("members")), "neighbour-lists")
    cell = (F.col("row") * side + F.col("column")).alias("cell")
    met = (lists.select("via", F.col("block").alias("row"), F.col("members").alias("persons"))
           .join(lists.select("via", F.col("block").alias("column"), F.col("members").alias("candidates")), "via")
           .select(cell, "via", "persons", "candidates"))
    if by_cell:
        met = met.unionByName(edges.select(block("src").alias("row"), block("dst").alias("column"), "src", "dst").select(
            cell, F.lit(None).cast("string").alias("via"), F.array("src").alias("persons"), F.array("dst").alias("candidates")))
    found = (met.repartitionById(side * side, "cell")
             .select("cell", "via", F.explode("persons").alias("person"), "candidates")
             .select("cell", "via", "person", F.explode("candidates").alias("candidate"))
             .filter(F.col("person") != F.col("candidate")))
    return found.select("person", "candidate", "via", *["cell"] * by_cell)


def mutual_counts(pairs: DataFrame) -> DataFrame:
    """``(person, candidate, n_mutual)``: distinct shared neighbours per ordered pair.

    Each ``(person, candidate, via)`` appears once, so counting rows counts distinct
    neighbours. Pairs that carry their ``cell`` are counted where they were made, without a
    shuffle, and get a column ``friends``: whether the two are friends already.
    """
    if "cell" not in pairs.columns:
        return pairs.groupBy("person", "candidate").agg(F.count(F.lit(1)).alias("n_mutual"))
    counts = pairs.groupBy("cell", "person", "candidate").agg(
        F.count("via").alias("n_mutual"), F.count(F.when(F.col("via").isNull(), 1)).alias("n_direct"))
    return counts.filter("n_mutual > 0").select("person", "candidate", "n_mutual", (F.col("n_direct") > 0).alias("friends"))


def recommendations(counts: DataFrame, edges: DataFrame, n: int) -> DataFrame:
    """``(person, rank, candidate, n_mutual)``: up to ``n`` people a person is not friends with yet,
    most mutual friends first, ties by name.

    ``counts`` comes from ``mutual_counts``; ``edges`` are only joined if it has no column ``friends``. A
    popular person's candidates are cut to ``n`` in every task before they are ranked together.
    """
    if "friends" in counts.columns:
        strangers = counts.filter("not friends")
    else:
        friends = edges.select(F.col("src").alias("person"), F.col("dst").alias("candidate"))
        strangers = counts.join(friends, ["person", "candidate"], "left_anti")
    best = top_n_per_group(strangers, ["person"], [F.desc("n_mutual"), F.asc("candidate")], n)
    return best.select("person", "rank", "candidate", "n_mutual")


def influence(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """``(person, n_friends, influence)``: the solution of ``influence = 1 - damping + damping * sum of
    the friends' influence, each divided by their number of friends``.

    ``edges`` must be a distinct, symmetric ``(src, dst)`` table; self-loops are ignored. Every value is
    within ``tolerance`` (relative) of the exact one. Chebyshev weights let the rounds converge about
    three times as fast as plain repetition, which friendships allow since they are mutual. One round
    is a join and a pre-aggregated sum; its result is written, so hot persons' edges can be split.
    The joins are shuffled: a broadcast would send the persons through the driver in every round.
    """
    friends = edges.filter("src != dst")
    state = stored(friends.groupBy(F.col("src").alias("person")).agg(F.count(F.lit(1)).alias("n_friends"))
                   .withColumns({"now": F.lit(1.0), "before": F.lit(0.0)}), "influence")
    weight, rounds = 1.0, 0
    while True:
        shares = state.select(F.col("person").alias("dst"), (F.col("now") / F.col("n_friends")).alias("share"))
        sums = friends.join(shares.hint("merge"), "dst").groupBy(F.col("src").alias("person")).agg(F.sum("share").alias("received"))
        value = 1 - damping + damping * F.col("received")
        state = stored(state.join(sums.hint("merge"), "person").select(
            "person", "n_friends", value.alias("influence"), F.col("now").alias("before"),
            (weight * (value - F.col("before")) + F.col("before")).alias("now")), "influence")
        # Steps shrink by the damping when measured per friend, which bounds all that is still to come.
        step, friends_per_influence = state.agg(
            F.max(F.abs(F.col("influence") - F.col("before")) / F.col("n_friends")),
            F.max(F.col("n_friends") / F.col("influence"))).first()
        if step is None or step * damping / (1 - damping) * friends_per_influence <= tolerance / 2:
            return state.select("person", "n_friends", "influence")
        rounds += 1
        weight = 1 / (1 - damping ** 2 * weight / (2 if rounds == 1 else 4))
