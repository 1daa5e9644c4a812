"""Search jobs against DuckDB, and the coercion and query rules on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fathom.functions.parse import parse_flexible_timestamp, parse_loose_integer
from fathom.operators import search as S
from fathom.plans import search as P
from tests.oracle import assert_same

CASES = [
    (P.search_normalize, P.SEARCH_NORMALIZE_SQL),
    (P.search_term, P.SEARCH_TERM_SQL),
    (P.search_wildcard, P.SEARCH_WILDCARD_SQL),
    (P.search_age_range, P.SEARCH_AGE_RANGE_SQL),
    (P.search_bool, P.SEARCH_BOOL_SQL),
    (P.search_facets, P.SEARCH_FACETS_SQL),
    (P.search_page_total, P.SEARCH_PAGE_TOTAL_SQL),
    (P.search_post_filter, P.SEARCH_POST_FILTER_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_dir, which, job, sql):
    root = f"{data_dir}/{which}"
    assert_same(job(spark, root), sql, root)


def test_coercions(spark):
    rows = [(" 25 ", "1700000000000"), ("-3", "-86400000"), ("abc", "2020-02-30 00:00:00"),
            ("2 5", "2021-05-06T07:08:09.123Z"), (None, "2021-05-06 07:08:09"), ("99999999999", "12345")]
    df = spark.createDataFrame(rows, "age string, b string")
    got = df.select(parse_loose_integer(F.col("age")).alias("a"), parse_flexible_timestamp(F.col("b")).alias("t")).collect()
    assert [r.a for r in got] == [25, -3, None, None, None, None]
    assert got[1].t == dt.datetime(1969, 12, 31, 0, 0)
    assert got[2].t is None
    assert got[3].t == dt.datetime(2021, 5, 6, 7, 8, 9, 123000)
    assert got[4].t == dt.datetime(2021, 5, 6, 7, 8, 9)
    # Digits are epoch milliseconds, never a year.
    assert got[5].t == dt.datetime(1970, 1, 1, 0, 0, 12, 345000)


def test_wildcard_treats_sql_wildcards_literally(spark):
    df = spark.createDataFrame([("a%Vex",), ("abVex",), ("Vex",), ("Vex ",), ("a_c",), ("abc",), (None,)], "name string")
    assert sorted(r.name for r in df.filter(S.wildcard("name", "*Vex")).collect()) == ["Vex", "a%Vex", "abVex"]
    assert [r.name for r in df.filter(S.wildcard("name", "a_c")).collect()] == ["a_c"]
    assert sorted(r.name for r in df.filter(S.wildcard("name", "a%*")).collect()) == ["a%Vex"]


def test_bool_should_is_ignored_beside_must(spark):
    df = spark.createDataFrame([(1, "x", None), (2, "y", 5), (3, None, 5)], "k int, g string, v int")
    q = S.Bool(must=[S.value_range("v", gte=5)], should=[S.term("g", "x")])
    assert sorted(r.k for r in df.filter(q.column()).collect()) == [2, 3]
    either = S.Bool(should=[S.term("g", "x"), q])
    assert sorted(r.k for r in df.filter(either.column()).collect()) == [1, 2, 3]
    # A negated clause on a null value keeps the row: comparisons are two-valued.
    assert sorted(r.k for r in df.filter(S.Bool(must_not=[S.term("g", "x")]).column()).collect()) == [2, 3]


def test_page_with_total_and_facet_ties(spark):
    df = spark.createDataFrame([(f"id{i}", i % 3, "n%d" % (i % 2)) for i in range(7)], "_id string, a int, nm string")
    page = S.page_with_total(df, [F.desc("a"), F.asc("_id")], 2, ["_id", "a"]).collect()
    assert [(r.pos, r._id, r.total) for r in page] == [(1, "id2", 7), (2, "id5", 7)]
    nums = spark.createDataFrame([(100,), (100,), (21,), (21,), (3,)], "v int")
    got = S.facets(nums, {"v": F.col("v")}, 2).orderBy("rank").collect()
    assert [(r.value, r.n) for r in got] == [("21", 2), ("100", 2)]
