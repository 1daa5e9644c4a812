"""Ordering jobs that must survive skewed groups: grouped sorted exports, per-group
top-k, and exact positions inside very large groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fathom.session import stored


def write_sorted_groups(df: DataFrame, path: str, group: str, order: list[Column],
                        mode: str = "errorifexists") -> None:
    """One folder per ``group`` value, rows in each folder ordered by ``order``.

    A global range-partitioned sort on ``(group, *order)`` spreads even a very large
    group over many tasks; each task writes one sorted file per group it holds, and file
    names follow the range order, so reading a folder's files in name order gives the
    group's rows in order.
    """
    sorted_df = df.orderBy(F.col(group).asc(), *order)
    sorted_df.write.mode(mode).partitionBy(group).parquet(path)


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows of every group by ``order`` (a total order), ranked from 1.

    ``row_number() <= n`` is planned with a partial group limit before the shuffle, so a
    big group sends at most ``n`` rows per task to the final ranking.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.filter(F.col(rank_col) <= n).withColumn(rank_col, F.col(rank_col).cast("int"))


def positions_in_groups(df: DataFrame, group: str, order: list[Column], pos_col: str = "pos",
                        n_ranges: int | None = None) -> DataFrame:
    """Exact 0-based position of every row inside its group by ``order`` (a total order).

    A window partitioned by the group would sort one group in one task. Instead the
    rows are range-partitioned on ``(group, *order)``, which splits a huge group over
    many tasks. Each task numbers its rows locally; a small table of per-(task, group)
    row counts gives every slice the number of rows of its group in earlier tasks, and
    that offset is added back. The only shuffles are the range exchange and the join
    with the small offset table, which is keyed by (task, group) and so cannot be
    skewed.
    """
    spark = df.sparkSession
    n = n_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The numbered rows are written once: planned twice, the ranges would be sampled twice and
    # differ, and offsets of one set of ranges would be added to rows of the other.
    ranged = stored(df.repartitionByRange(n, F.col(group), *order)
                    .sortWithinPartitions(F.col(group), *order)
                    .withColumn("_slice", F.spark_partition_id())
                    .withColumn("_row", F.monotonically_increasing_id()), "positions")
    slices = ranged.groupBy("_slice", group).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = ranged.join(offsets.select("_slice", group, "_first", "_offset"), ["_slice", group])
    pos = (F.col("_row") - F.col("_first") + F.col("_offset")).alias(pos_col)
    return joined.select(*df.columns, pos)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """1-based position of every row in the total order ``order``.

    A window without a partition would pull every row into one task. This ranks the
    whole table as one group of ``positions_in_groups``: rows are range-partitioned on
    the order, numbered per task, and shifted by the row counts of earlier tasks.
    """
    keyed = df.withColumn("_all", F.lit(0))
    ranked = positions_in_groups(keyed, "_all", order, "_pos")
    return ranked.withColumn(rank_col, (F.col("_pos") + 1).cast("int")).drop("_all", "_pos")
