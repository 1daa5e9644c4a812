"""Relational building blocks: ordered top-k and paging, ranked group counts, joins.

Joins carry no strategy hint. Spark picks a broadcast hash join only when its size
estimate of one side is below ``spark.sql.autoBroadcastJoinThreshold``, and adaptive
execution re-checks that choice against the real shuffle size at run time, so a side is
broadcast only behind a size check. Everything else is a sort-merge join whose skewed
partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

JOIN_KINDS = ("inner", "left", "right", "full", "left_semi", "left_anti", "cross")


def equi_join(left: DataFrame, right: DataFrame, on: str | list[str], how: str) -> DataFrame:
    """Equi-join on shared column names; the key appears once in the result."""
    if how not in JOIN_KINDS:
        raise ValueError(f"unknown join kind: {how}")
    return left.join(right, on, how)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows by ``order`` (which must be a total order), with rank 1..k.

    Planned as a per-task top-k and a single merge of at most ``k`` rows per task.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def page(df: DataFrame, order: list[Column], skip: int, size: int, pos_col: str = "pos") -> DataFrame:
    """Rows ``skip+1 .. skip+size`` by ``order``, numbered from 1 in ``pos_col``."""
    limited = df.orderBy(*order).limit(skip + size)
    numbered = limited.withColumn("_n", F.row_number().over(Window.orderBy(*order)))
    return (numbered.filter(F.col("_n") > skip)
            .withColumn(pos_col, (F.col("_n") - skip).cast("int")).drop("_n"))


def page_after_key(df: DataFrame, key: str, after: str, size: int, pos_col: str = "pos") -> DataFrame:
    """Next ``size`` rows with ``key > after``, ascending; the filter reaches the scan."""
    return page(df.filter(F.col(key) > F.lit(after)), [F.col(key).asc()], 0, size, pos_col)


def ranked_group_counts(df: DataFrame, key: Column, name: str) -> DataFrame:
    """``(rank, name, n)``: rows per key value, largest first, ties by value, nulls last.

    The count is a two-phase aggregate; the ranking is distributed over range
    partitions, so many distinct values never meet in one task.
    """
    from fathom.operators.ranking import global_rank

    counts = df.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias("n"))
    order = [F.desc("n"), F.col(name).asc_nulls_last()]
    return global_rank(counts, order).select("rank", name, "n")


def ranked_terms(df: DataFrame, fields: dict[str, tuple[Column, Column]], size: int) -> DataFrame:
    """Top ``size`` value counts for several fields from one scan and one aggregation.

    ``fields`` maps a facet name to ``(value_as_text, sort_key)``; the sort key keeps
    numbers in numeric order once values are stacked as text. Each row contributes one
    ``(facet, value)`` per non-null field; counts are pre-aggregated per task, and the
    per-facet top ``size`` is cut before the final shuffle.
    """
    entries = [
        F.struct(F.lit(name).alias("facet"), text.alias("value"), sort_key.cast("double").alias("num"),
                 text.alias("txt"))
        for name, (text, sort_key) in fields.items()
    ]
    stacked = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*").filter(F.col("value").isNotNull())
    counts = stacked.groupBy("facet", "value", "num", "txt").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("facet").orderBy(F.desc("n"), F.asc_nulls_last("num"), F.asc("txt"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= size)
    return ranked.select("facet", F.col("rank").cast("int").alias("rank"), "value", "n")


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Bind ``df`` to a declared record type by column name: columns are reordered,
    types widened where the cast is safe, and extra columns dropped; a missing column
    or an unsafe cast fails at analysis, before any data is read."""
    from pyspark.sql.types import StructType

    declared = StructType.fromDDL(schema)
    return df.select(*[c for c in df.columns if c in declared.fieldNames()]).to(declared)


def outer_join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str) -> DataFrame:
    """Right or full outer equi-join of a large table with a dimension table.

    Spark can neither broadcast the preserved side of an outer join nor split its skewed
    keys. So the matches come from an inner (right) or left (full) join, which it can plan
    either way by the dimension's size, and the dimension rows nobody matched, found
    against the large table's distinct keys (a two-phase aggregate), are added with the
    large table's columns null.
    """
    if how not in ("right", "full"):
        raise ValueError(f"outer_join_dimension handles right and full joins, not {how}")
    matched = fact.join(dim, key, "inner" if how == "right" else "left")
    used = fact.select(key).filter(F.col(key).isNotNull()).distinct()
    unmatched = dim.join(used, key, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)
