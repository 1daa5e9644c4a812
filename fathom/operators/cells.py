"""Versioned cells of a wide-column table: ``(row_key, family, qualifier, version, kind, value)``.

``kind`` is ``Put`` or a delete marker. A Put is hidden by a ``Delete`` of the same
cell and version, by a ``DeleteColumn`` of the same column at or above its version, or
by a ``DeleteFamily`` of the same row and family at or above its version. Markers never
hide Puts newer than themselves.

Visibility needs no per-row history: the newest ``DeleteColumn`` per column and the
newest ``DeleteFamily`` per family are two-phase aggregates (a busy row costs one
partial row per task), and the exact ``Delete`` markers are a distinct set. Each joins
the Puts on its own key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.operators.ranking import positions_in_groups
from fathom.session import stored

CELL = ["row_key", "family", "qualifier", "version"]


def visible_puts(cells: DataFrame) -> DataFrame:
    """``(row_key, family, qualifier, version, value)`` of every visible Put version."""
    kind = F.col("kind")
    puts = cells.filter(kind == "Put").select(*CELL, "value").dropDuplicates(CELL)
    exact = cells.filter(kind == "Delete").select(*CELL).distinct()
    by_column = cells.filter(kind == "DeleteColumn").groupBy("row_key", "family", "qualifier").agg(
        F.max("version").alias("col_deleted"))
    by_family = cells.filter(kind == "DeleteFamily").groupBy("row_key", "family").agg(
        F.max("version").alias("fam_deleted"))
    kept = (puts.join(exact, CELL, "left_anti")
            .join(by_column, ["row_key", "family", "qualifier"], "left")
            .join(by_family, ["row_key", "family"], "left"))
    alive = ((F.col("col_deleted").isNull() | (F.col("version") > F.col("col_deleted")))
             & (F.col("fam_deleted").isNull() | (F.col("version") > F.col("fam_deleted"))))
    return kept.filter(alive).select(*CELL, "value")


def newest_values(puts: DataFrame, keys: list[str]) -> DataFrame:
    """Newest visible Put per ``keys``: ``keys`` plus ``version`` and ``value``."""
    newest = puts.groupBy(*keys).agg(F.max_by(F.struct("version", "value"), "version").alias("n"))
    return newest.select(*keys, "n.version", "n.value")


def to_rows(puts: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """One wide row per row key with a visible Put; column ``family_qualifier`` holds the
    newest value of each requested ``(family, qualifier)`` or null.

    All columns come from one aggregation by row key; families stay apart, so the same
    qualifier in two families gives two columns.
    """
    aggs = []
    for family, qualifier in columns:
        hit = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        aggs.append(F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("version"))).alias(f"{family}_{qualifier}"))
    return puts.groupBy("row_key").agg(*aggs)


def scan(cells: DataFrame, start: str = "", stop: str = "", family: str | None = None,
         qualifier: str | None = None) -> DataFrame:
    """Raw cells in the row-key range ``[start, stop)`` (blank bound = unbounded), of one
    family and optionally one qualifier (ignored without a family).

    The bounds and the family reach the Parquet scan as pushed filters. Family delete
    markers (empty qualifier) are kept with a qualifier filter, since they hide cells of
    every column.
    """
    cond = F.lit(True)
    if start:
        cond = cond & (F.col("row_key") >= start)
    if stop:
        cond = cond & (F.col("row_key") < stop)
    if family is not None:
        cond = cond & (F.col("family") == family)
        if qualifier is not None:
            cond = cond & ((F.col("qualifier") == qualifier) | (F.col("kind") == "DeleteFamily"))
    return cells.filter(cond)


def latest_for_keys(cells: DataFrame, family: str, qualifier: str, keys: DataFrame) -> DataFrame:
    """``(row_key, version, value)``: newest visible value of one column for requested keys.

    Keys without a visible value give no row; a key listed twice is answered once, since
    a semi join keeps each cell at most once.
    """
    column = scan(cells, family=family, qualifier=qualifier).join(keys.select("row_key"), "row_key", "left_semi")
    puts = visible_puts(column).filter(F.col("qualifier") == qualifier)
    return newest_values(puts, ["row_key"])


def from_rows(df: DataFrame, key: str, families: dict[str, list[str]], version: int) -> DataFrame:
    """Wide records to cells: one cell per non-null field, value as text.

    ``families`` maps a family to its columns. ``unpivot`` turns the columns into rows
    inside each task, with no shuffle.
    """
    columns = [c for cols in families.values() for c in cols]
    family_of = F.create_map(*[x for fam, cols in families.items() for c in cols for x in (F.lit(c), F.lit(fam))])
    wide = df.select(F.col(key).cast("string").alias("row_key"), *[F.col(c).cast("string").alias(c) for c in columns])
    long = wide.unpivot(["row_key"], columns, "qualifier", "value").filter(F.col("value").isNotNull())
    return long.select("row_key", family_of[F.col("qualifier")].alias("family"), "qualifier",
                       F.lit(version).cast("bigint").alias("version"), "value")


def apply_deletes(puts: DataFrame, deletes: DataFrame) -> DataFrame:
    """Visible Puts after delete requests ``(row_key, family, qualifier)``.

    A request with a null family removes the whole row; with a family and a null
    qualifier, the whole family of that row; with both, only the newest version of that
    column (older versions become visible again, as with a single-version column delete).
    Each scope is a join on its own key. Whole-row requests join on ``row_key`` alone, so
    a busy row is split by adaptive execution's skew handling, or the request table is
    broadcast when its measured size is under the threshold.
    """
    # Anti and semi joins ignore repeated requests, so the request tables need no distinct.
    rows = deletes.filter(F.col("family").isNull()).select("row_key")
    families = deletes.filter(F.col("family").isNotNull() & F.col("qualifier").isNull()).select("row_key", "family")
    columns = deletes.filter(F.col("family").isNotNull() & F.col("qualifier").isNotNull()).select(
        "row_key", "family", "qualifier")
    kept = puts.join(rows, "row_key", "left_anti").join(families, ["row_key", "family"], "left_anti")
    targeted = kept.join(columns, ["row_key", "family", "qualifier"], "left_semi")
    newest = targeted.groupBy("row_key", "family", "qualifier").agg(F.max("version").alias("version"))
    return kept.join(newest, CELL, "left_anti")


def value_spans(puts: DataFrame) -> DataFrame:
    """``(row_key, family, qualifier, valid_from, valid_to, value, n_puts)``: the history of every cell.

    Neighbouring versions with the same value form one span, which ends where the next one starts;
    the last one has a null ``valid_to``. Versions and spans are numbered within their cell and meet
    their neighbours by number, so a cell with a very long history is spread over many tasks.
    """
    cell = F.struct("row_key", "family", "qualifier").alias("cell")
    puts = stored(positions_in_groups(puts.select(cell, "version", "value"), "cell", [F.asc("version")], "at"), "cell-versions")
    previous = puts.select("cell", (F.col("at") + 1).alias("at"), F.struct("value").alias("previous"))
    starts = puts.join(previous, ["cell", "at"], "left").filter(
        F.col("previous").isNull() | ~F.col("previous.value").eqNullSafe(F.col("value")))
    spans = stored(positions_in_groups(starts.drop("previous"), "cell", [F.asc("version")], "span"), "cell-spans")

    following = spans.select("cell", (F.col("span") - 1).alias("span"), F.col("version").alias("valid_to"), F.col("at").alias("end"))
    sizes = puts.groupBy("cell").agg((F.max("at") + 1).alias("end"))
    last = spans.groupBy("cell").agg(F.max("span").alias("span")).join(sizes, "cell")
    ends = following.filter("span >= 0").unionByName(last, allowMissingColumns=True)
    return spans.join(ends, ["cell", "span"]).select(
        "cell.*", F.col("version").alias("valid_from"), "valid_to", "value", (F.col("end") - F.col("at")).alias("n_puts"))
