"""Search-style queries over a typed record table, as set-at-a-time DataFrame filters.

A search engine answers one request at a time from an index. Here every query is a
filter plan over the whole table, so Spark pushes its comparisons into the Parquet
scan and answers for all records at once. Every predicate is two-valued: a comparison
on a null value is false, so it never turns an OR or a NOT into unknown.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fathom.functions.docs import truthy
from fathom.operators.relational import ranked_terms


def term(col: str, value) -> Column:
    """Exact, case-sensitive equality."""
    return truthy(F.col(col) == F.lit(value))


def contains_term(col: str, value) -> Column:
    """An array column with at least one element equal to ``value``; null or empty
    arrays never match."""
    return truthy(F.array_contains(F.col(col), F.lit(value)))


def wildcard_to_like(pattern: str, star: str = "*") -> str:
    """A ``LIKE`` pattern (escape character ``\\``) for a wildcard where only ``star``
    is special; ``%``, ``_`` and ``\\`` stand for themselves."""
    escaped = pattern.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return escaped.replace(star, "%")


def wildcard(col: str, pattern: str) -> Column:
    """Whole-value, case-sensitive wildcard match: ``*`` is any run of characters."""
    return truthy(F.like(F.col(col), F.lit(wildcard_to_like(pattern)), F.lit("\\")))


def value_range(col: str, gte=None, lte=None) -> Column:
    """Inclusive range with either bound optional; nulls never match."""
    cond = F.lit(True)
    if gte is not None:
        cond = cond & (F.col(col) >= F.lit(gte))
    if lte is not None:
        cond = cond & (F.col(col) <= F.lit(lte))
    return truthy(F.col(col).isNotNull() & cond)


@dataclass
class Bool:
    """A nestable boolean query: every ``must`` clause, and when there is no ``must``,
    at least one ``should`` clause (should clauses beside a must only add relevance,
    which a filter does not rank, so they are ignored). Clauses are Columns or Bools.
    """

    must: list = field(default_factory=list)
    should: list = field(default_factory=list)
    must_not: list = field(default_factory=list)

    def column(self) -> Column:
        cond = F.lit(True)
        for clause in self.must:
            cond = cond & _as_column(clause)
        if not self.must and self.should:
            any_should = F.lit(False)
            for clause in self.should:
                any_should = any_should | _as_column(clause)
            cond = cond & any_should
        for clause in self.must_not:
            cond = cond & ~_as_column(clause)
        return truthy(cond)


def _as_column(clause) -> Column:
    return clause.column() if isinstance(clause, Bool) else truthy(clause)


def matching_terms(df: DataFrame, key: str, terms: dict[str, Column]) -> DataFrame:
    """``(term, key)`` for every record and every named condition it meets, from one scan."""
    tags = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in terms.items()]),
                    lambda t: t.isNotNull())
    return df.select(F.explode(tags).alias("term"), F.col(key))


def facets(df: DataFrame, fields: dict[str, Column], size: int = 10) -> DataFrame:
    """``(facet, rank, value, n)``: the ``size`` most frequent values of several fields.

    Ties go to the smaller value: numeric fields compare as numbers (21 before 100),
    text by code point. Nulls are not counted.
    """
    spec = {}
    for name, col in fields.items():
        numeric = isinstance(df.select(col).schema[0].dataType, NumericType)
        spec[name] = (col.cast("string"), col if numeric else F.lit(None))
    return ranked_terms(df, spec, size)


def page_with_total(matches: DataFrame, order: list[Column], size: int, cols: list[str],
                    pos_col: str = "pos", total_col: str = "total") -> DataFrame:
    """The first ``size`` matches by ``order``, numbered from 1, each carrying the
    number of all matches.

    The page is a per-task top-k merged once; the total is a scalar subquery, a
    separate global count, so no join and no single-partition window is needed.
    """
    total = matches.agg(F.count(F.lit(1))).scalar()
    top = matches.orderBy(*order).limit(size)
    numbered = top.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(pos_col, *cols, total.cast("bigint").alias(total_col))


def hits_and_facet(df: DataFrame, query: Column, post_filter: Column, key: str, facet_col: str,
                   size: int = 10) -> DataFrame:
    """``(kind, item, n)``: hits of ``query AND post_filter`` (kind ``hit``, item the key)
    and the ``size`` most frequent ``facet_col`` values among all ``query`` matches
    (kind ``facet``), so the facet is not narrowed by the post filter.
    """
    matched = df.filter(query)
    hits = matched.filter(post_filter).select(F.lit("hit").alias("kind"), F.col(key).alias("item"),
                                              F.lit(None).cast("bigint").alias("n"))
    counts = (matched.filter(F.col(facet_col).isNotNull())
              .groupBy(F.col(facet_col).alias("item")).agg(F.count(F.lit(1)).alias("n")))
    top = counts.orderBy(F.desc("n"), F.asc("item")).limit(size)
    return hits.unionByName(top.select(F.lit("facet").alias("kind"), "item", "n"))


def lookup_by_ids(df: DataFrame, keys: DataFrame, key: str = "_id") -> DataFrame:
    """Records whose ``key`` is in the key table, once each however often it is listed.

    A left semi join: a small key table is broadcast only when Spark's size estimate
    (re-checked at run time by adaptive execution) is under the broadcast threshold;
    otherwise both sides are shuffled on the key.
    """
    return df.join(keys.select(key), key, "left_semi")


def multi_table_lookup(requests: DataFrame, tables: dict[str, DataFrame], key: str = "_id",
                       source: str = "source") -> DataFrame:
    """Fetch ``(source, key)`` requests spanning several tables; misses give no row.

    ``tables`` maps a source name to a DataFrame holding ``key`` and the wanted columns.
    Each table is semi-joined with its own slice of the requests, and the pieces are
    stacked by name, with absent columns null.
    """
    parts = []
    for name, table in tables.items():
        mine = requests.filter(F.col(source) == F.lit(name)).select(key)
        found = table.join(mine, key, "left_semi")
        parts.append(found.select(F.lit(name).alias(source), *found.columns))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out
