"""Text jobs against DuckDB, plus hand-built edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fathom.functions.tokens import split_keep_inner, whitespace_tokens
from fathom.operators import text as T
from fathom.plans import text_jobs as J
from tests.oracle import assert_same, duckdb_rows


def test_whitespace_tokens(spark):
    df = spark.createDataFrame([(" a  A\ta. ",), ("",), ("   ",), ("x y z",)], "line string")
    got = [r[0] for r in df.select(whitespace_tokens(F.col("line"))).collect()]
    assert got == [["a", "A", "a."], [], [], ["x y", "z"]]


def test_split_keep_inner(spark):
    rows = [("a,,b,,",), (",a",), ("",), (",",), (",,,",), ("a",), (None,)]
    df = spark.createDataFrame(rows, "line string")
    got = [r[0] for r in df.select(split_keep_inner(F.col("line"), ",")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], [], ["a"], None]


def test_log_search_fixture(spark):
    df = spark.createDataFrame(
        [("ERROR MySQL down",), ("ERROR disk",), ("error MySQL",), ("INFO MySQL",)], "line string")
    row = T.log_search_counts(df, "ERROR", "MySQL").collect()[0]
    assert (row.n_first, row.n_both) == (2, 1)


def test_word_counts_oracle(spark, sf001):
    assert_same(J.word_counts(spark, sf001), J.WORD_COUNT_SQL, sf001) > 1000


def test_word_count_to_text_roundtrip(spark, sf001):
    assert_same(J.word_count_to_text(spark, sf001), J.WORD_COUNT_SQL, sf001)


def test_comma_word_count(spark, sf001):
    assert_same(J.comma_word_count(spark, sf001), J.COMMA_WORD_COUNT_SQL, sf001)


def test_log_search(spark, sf001):
    assert_same(J.log_search_counts(spark, sf001), J.LOG_SEARCH_COUNTS_SQL, sf001)
    assert_same(J.log_search_lines(spark, sf001), J.LOG_SEARCH_LINES_SQL, sf001)


def test_top_k(spark, sf001):
    assert_same(J.word_count_top_k(spark, sf001), J.WORD_COUNT_TOP_K_SQL, sf001)


def test_approx_distinct(spark, sf001):
    est = J.approx_distinct_words(spark, sf001).collect()[0][0]
    exact = duckdb_rows(
        r"SELECT count(DISTINCT w) FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) w "
        "FROM text_lines)", sf001)[0][0]
    assert abs(est - exact) <= 0.3 * exact


def test_export_error_lines(spark, sf001, tmp_path):
    out = str(tmp_path / "errors")
    got = J.export_error_lines(spark, sf001, out=out, max_rows_per_file=50)
    assert_same(got, J.EXPORT_ERROR_LINES_SQL, sf001)
    for f in (tmp_path / "errors").glob("*.parquet"):
        assert spark.read.parquet(str(f)).count() <= 50


def test_copies_counted_once(spark):
    from fathom.functions.tokens import whitespace_tokens
    from fathom.operators.text import log_search_counts_once_per_key, token_counts_once_per_key

    rows = [("f", 0, "a b a"), ("f", 0, "a b a"), ("f", 0, "a b a"), ("f", 6, "b ERROR MySQL"),
            ("f", 6, "b ERROR MySQL"), ("g", 0, "ERROR c"), ("g", 8, ""), ("g", 9, "   ")]
    df = spark.createDataFrame(rows, "source_file string, byte_offset bigint, line string")
    want = {"a": 2, "b": 2, "ERROR": 2, "MySQL": 1, "c": 1}
    got = {r.word: r.n for r in token_counts_once_per_key(df, whitespace_tokens).collect()}
    assert got == want
    counts = log_search_counts_once_per_key(df, "ERROR", "MySQL").first()
    assert (counts.n_first, counts.n_both) == (2, 1)


def test_log_report_sets_other_lines_apart(spark, tmp_path):
    # Log lines made up for the test.
    lines = ["2024-05-06 07:08:09,010 ERROR [w-1] db - full", "2024-05-06 07:08:09,011 Error [w-1] db - ",
             "2024-05-06 07:08:09,012 WARN [w 2] DB - ERROR", "2024-02-30 07:08:09,010 ERROR [w] db - no such day",
             " 2024-05-06 07:08:09,010 ERROR [w] db - shifted", "2024-05-06 07:08:09,010 ERROR [w] db", "", None]
    rows = [("app.log", 10 * i, line) for i, line in enumerate(lines)] * 2
    spark.createDataFrame(rows, "source_file string, byte_offset bigint, line string").write.parquet(f"{tmp_path}/text_lines.parquet")
    got = J.log_error_report(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert sorted((str(r.day), r.component, r.n_lines, r.n_errors) for r in got) == [
        ("2024-05-06", "DB", 1, 0), ("2024-05-06", "db", 2, 1)]
    other = spark.read.parquet(f"{tmp_path}/out/form=other")
    assert sorted(r.line or "" for r in other.collect()) == sorted(line or "" for line in lines[3:])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_file_keywords(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    assert_same(J.file_keywords(spark, root), J.FILE_KEYWORDS_SQL, root)
