"""Employee and department jobs against DuckDB, plus small hand-built examples."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fathom.operators.aggregators import register_average_udaf, sum_count_average
from fathom.plans import employees as E
from tests.oracle import assert_same

CASES = [
    (E.salary_stats, E.SALARY_STATS_SQL),
    (E.salary_by_dept, E.SALARY_BY_DEPT_SQL),
    (E.salary_udaf_average, E.SALARY_UDAF_AVERAGE_SQL),
    (E.salary_mergeable_average, E.SALARY_MERGEABLE_AVERAGE_SQL),
    (E.dept_first_last, E.DEPT_FIRST_LAST_SQL),
    (E.dept_collect_jobs, E.DEPT_COLLECT_JOBS_SQL),
    (E.top_salaries, E.TOP_SALARIES_SQL),
    (E.employee_labels, E.EMPLOYEE_LABELS_SQL),
    (E.age_filters_groups, E.AGE_FILTERS_GROUPS_SQL),
    (E.sql_parameterized, E.SQL_PARAMETERIZED_SQL),
    (E.distinct_dept_jobs, E.DISTINCT_DEPT_JOBS_SQL),
    (E.emp_dept_inner, E.EMP_DEPT_INNER_SQL),
    (E.emp_dept_left, E.EMP_DEPT_LEFT_SQL),
    (E.emp_dept_right, E.EMP_DEPT_RIGHT_SQL),
    (E.emp_dept_full, E.EMP_DEPT_FULL_SQL),
    (E.emp_dept_semi, E.EMP_DEPT_SEMI_SQL),
    (E.emp_dept_anti, E.EMP_DEPT_ANTI_SQL),
    (E.emp_dept_natural, E.EMP_DEPT_NATURAL_SQL),
    (E.emp_dept_cross_on, E.EMP_DEPT_CROSS_ON_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_employee_jobs(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sql, sf001)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_employee_jobs_odd_rows(spark, odd, fn, sql):
    assert_same(fn(spark, odd), sql, odd)


def test_salary_goldens(spark):
    # Eight values of mean 5 whose squared distances from it add up to 32.
    df = spark.createDataFrame([(v,) for v in (2, 4, 4, 4, 5, 5, 7, 9)], "salary int")
    r = df.agg(F.var_pop("salary"), F.var_samp("salary"), F.stddev_pop("salary"),
               F.stddev_samp("salary"), F.avg("salary")).collect()[0]
    assert list(r) == pytest.approx([4.0, 32 / 7, 2.0, (32 / 7) ** 0.5, 5.0])


def test_udaf_nan_and_nulls(spark):
    register_average_udaf(spark, "test_average")
    df = spark.createDataFrame([("a", 10), ("a", 20), ("a", 60), ("b", None)], "k string, v bigint")
    df.createOrReplaceTempView("udaf_input")
    got = {r.k: r.m for r in spark.sql("SELECT k, test_average(v) AS m FROM udaf_input GROUP BY k").collect()}
    assert got["a"] == 30.0 and math.isnan(got["b"])
    counted = "(SELECT k, v, if(v = 60, 3, 1) AS times FROM udaf_input)"
    got = {r.k: r.m for r in spark.sql(f"SELECT k, test_average(v, times) AS m FROM {counted} GROUP BY k").collect()}
    assert got["a"] == 42.0 and math.isnan(got["b"])


def test_mergeable_average_independent_of_partitioning(spark):
    rows = [(i % 3 if i % 7 else None, (i * 37) % 1000 if i % 5 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, v int")
    agg = sum_count_average("v")
    one = sorted(agg.aggregate(df.coalesce(1), ["g"], "m").collect(), key=lambda r: (r.g is None, r.g))
    many = sorted(agg.aggregate(df.repartition(16), ["g"], "m").collect(), key=lambda r: (r.g is None, r.g))
    assert [(r.g, round(r.m, 9)) for r in one] == [(r.g, round(r.m, 9)) for r in many]


def test_mergeable_average_nan_for_empty_group(spark):
    df = spark.createDataFrame([(1, 10), (1, None), (2, None), (None, 5)], "g int, v int")
    got = {r.g: r.m for r in sum_count_average("v").aggregate(df, ["g"], "m").collect()}
    assert got[1] == 10.0 and got[None] == 5.0 and math.isnan(got[2])


def test_row_map_sees_nulls_as_none(spark):
    from fathom.operators.udtfs import map_rows
    from fathom.plans.employees import salary_grade

    df = spark.createDataFrame([(1, None), (2, 2999), (3, 3000), (4, 8000)], "emp_no int, salary int")
    got = {r.emp_no: r.grade for r in map_rows(df, salary_grade, ["salary"], "string", "grade").collect()}
    assert got == {1: None, 2: "C", 3: "B", 4: "A"}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_row_map_and_quarantine_match_duckdb(spark, data_dir, which):
    from fathom.plans import merges

    root = f"{data_dir}/{which}"
    assert_same(E.employee_row_map(spark, root), E.EMPLOYEE_ROW_MAP_SQL, root)
    assert_same(merges.doc_changes_quarantine(spark, root), merges.DOC_CHANGES_QUARANTINE_SQL, root)


def test_global_rank_spans_partitions(spark):
    from fathom.operators.ranking import global_rank

    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7919 % 1000).alias("v"))
    got = global_rank(df, [F.desc("v")]).collect()
    assert sorted((r.rank, r.v) for r in got) == [(i + 1, 999 - i) for i in range(1000)]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_employee_records_conform(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    df = E.employee_records(spark, root)
    assert df.dtypes == [("emp_no", "bigint"), ("name", "string"), ("salary", "bigint"), ("source", "string")]
    assert_same(df, E.EMPLOYEE_RECORDS_SQL, root)


@pytest.mark.parametrize("how", ["right", "full"])
def test_outer_join_dimension_matches_plain_join(spark, how):
    from fathom.operators.relational import outer_join_dimension

    fact = spark.createDataFrame([(1, 10), (2, 10), (3, None), (4, 99), (5, 10)], "id int, k int")
    dim = spark.createDataFrame([(10, "a"), (20, "b"), (None, "n")], "k int, name string")
    got = sorted(map(repr, outer_join_dimension(fact, dim, "k", how).select("id", "k", "name").collect()))
    want = sorted(map(repr, fact.join(dim, "k", how).select("id", "k", "name").collect()))
    assert got == want


def test_long_keys_stay_apart_beside_a_null_key(spark):
    rows = [(2 ** 53, 1), (2 ** 53 + 1, 3), (None, 5), (None, None)]
    df = spark.createDataFrame(rows, "g bigint, v bigint").coalesce(1)
    got = {r.g: r.m for r in sum_count_average("v").aggregate(df, ["g"], "m").collect()}
    assert got == {2 ** 53: 1.0, 2 ** 53 + 1: 3.0, None: 5.0}
