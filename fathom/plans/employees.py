"""Jobs over ``employees`` and ``departments``: statistics, group aggregates, joins, top-k.

``departments`` is a small dimension; no join names a strategy, so Spark broadcasts it
only when its size estimate is under the broadcast threshold and falls back to a
sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import relational as R
from fathom.operators.aggregators import register_average_udaf, sum_count_average
from fathom.sources.tables import read_table

EMPLOYEE_COLUMNS = ["emp_no", "emp_name", "dept_no", "job", "salary", "age"]


def _emp(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employees")


def _dept(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "departments")


SALARY_STATS_SQL = """
SELECT count(emp_name) AS n_names, count(DISTINCT emp_name) AS n_distinct_names,
       min(salary) AS min_salary, max(salary) AS max_salary,
       CAST(sum(salary) AS BIGINT) AS sum_salary, CAST(sum(DISTINCT salary) AS BIGINT) AS sum_distinct_salary,
       avg(salary) AS avg_salary, var_pop(salary) AS var_pop, var_samp(salary) AS var_samp,
       stddev_pop(salary) AS std_pop, stddev_samp(salary) AS std_samp
FROM employees
"""


def salary_stats(spark: SparkSession, root: str) -> DataFrame:
    """One row of whole-table statistics; every salary statistic skips nulls."""
    s = F.col("salary")
    return _emp(spark, root).agg(
        F.count("emp_name").alias("n_names"),
        F.count_distinct("emp_name").alias("n_distinct_names"),
        F.min(s).alias("min_salary"),
        F.max(s).alias("max_salary"),
        F.sum(s).cast("bigint").alias("sum_salary"),
        F.sum_distinct(s).cast("bigint").alias("sum_distinct_salary"),
        F.avg(s).alias("avg_salary"),
        F.var_pop(s).alias("var_pop"),
        F.var_samp(s).alias("var_samp"),
        F.stddev_pop(s).alias("std_pop"),
        F.stddev_samp(s).alias("std_samp"),
    )


SALARY_BY_DEPT_SQL = """
SELECT dept_no, count(*) AS n, CAST(sum(salary) AS BIGINT) AS sum_salary, avg(salary) AS avg_salary
FROM employees GROUP BY dept_no
"""


def salary_by_dept(spark: SparkSession, root: str) -> DataFrame:
    """Per department (null its own group): head count, salary sum and mean."""
    return _emp(spark, root).groupBy("dept_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("salary").cast("bigint").alias("sum_salary"),
        F.avg("salary").alias("avg_salary"))


SALARY_UDAF_AVERAGE_SQL = """
SELECT job, coalesce(avg(salary), 'NaN'::DOUBLE) AS avg_salary FROM employees GROUP BY job
"""


def salary_udaf_average(spark: SparkSession, root: str) -> DataFrame:
    """Average salary per job through an aggregate registered under a SQL name.

    Equal salaries of a job are counted first, so a job with very many employees sends the
    aggregate one row for each different salary.
    """
    register_average_udaf(spark, "my_average")
    _emp(spark, root).select("job", "salary").createOrReplaceTempView("employees_for_udaf")
    return spark.sql("""
        SELECT job, my_average(salary, times) AS avg_salary
        FROM (SELECT job, CAST(salary AS BIGINT) AS salary, count(*) AS times FROM employees_for_udaf GROUP BY job, salary)
        GROUP BY job""")


SALARY_MERGEABLE_AVERAGE_SQL = """
SELECT dept_no, coalesce(avg(salary), 'NaN'::DOUBLE) AS avg_salary FROM employees GROUP BY dept_no
"""


def salary_mergeable_average(spark: SparkSession, root: str) -> DataFrame:
    """Average salary per department from a (sum, count) buffer reduced per task."""
    records = _emp(spark, root).select("dept_no", "salary")
    return sum_count_average("salary").aggregate(records, ["dept_no"], "avg_salary")


DEPT_FIRST_LAST_SQL = """
SELECT dept_no, arg_min(emp_name, emp_no) AS first_name, arg_max(emp_name, emp_no) AS last_name
FROM employees GROUP BY dept_no
"""


def dept_first_last(spark: SparkSession, root: str) -> DataFrame:
    """First and last employee name per department, by employee number."""
    return _emp(spark, root).groupBy("dept_no").agg(
        F.min_by("emp_name", "emp_no").alias("first_name"),
        F.max_by("emp_name", "emp_no").alias("last_name"))


DEPT_COLLECT_JOBS_SQL = """
SELECT dept_no, list_sort(list_distinct(list(job))) AS job_set, list_sort(list(job)) AS job_list
FROM employees GROUP BY dept_no
"""


def dept_collect_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Per department: sorted distinct jobs and the sorted list of every job value."""
    # Counted first, so that one row for each department and job is shuffled, not one for each employee.
    counts = _emp(spark, root).groupBy("dept_no", "job").agg(F.count(F.lit(1)).cast("int").alias("n"))
    found = counts.groupBy("dept_no").agg(F.array_sort(F.collect_list(F.struct("job", "n"))).alias("jobs"))
    return found.select("dept_no", F.col("jobs.job").alias("job_set"),
                        F.flatten(F.transform("jobs", lambda j: F.array_repeat(j["job"], j["n"]))).alias("job_list"))


TOP_SALARIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY salary DESC NULLS LAST, emp_no) AS INTEGER) AS rank,
       emp_no, emp_name, salary
FROM employees QUALIFY rank <= 10
"""


def top_salaries(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` best-paid employees, null salaries last, ties by employee number."""
    emp = _emp(spark, root).select("emp_no", "emp_name", "salary")
    ranked = R.top_k(emp, [F.col("salary").desc_nulls_last(), F.col("emp_no").asc()], k)
    return ranked.select("rank", "emp_no", "emp_name", "salary")


EMPLOYEE_LABELS_SQL = """
SELECT emp_no, 'Name: ' || emp_name AS label, age + 1 AS age_next, salary % 10 AS salary_mod,
       MAP {'emp_name': emp_name, 'job': job} AS attrs
FROM employees
"""


def employee_labels(spark: SparkSession, root: str) -> DataFrame:
    """A text label, next year's age, the salary's last digit and a name-to-value map."""
    e = _emp(spark, root)
    return e.select(
        "emp_no",
        F.concat(F.lit("Name: "), F.col("emp_name")).alias("label"),
        (F.col("age") + 1).alias("age_next"),
        (F.col("salary") % 10).alias("salary_mod"),
        F.create_map(F.lit("emp_name"), F.col("emp_name"), F.lit("job"), F.col("job")).alias("attrs"))


AGE_FILTERS_GROUPS_SQL = """
SELECT 'older' AS kind, emp_no, age, NULL::BIGINT AS n FROM employees WHERE age > 21
UNION ALL
SELECT 'teen', emp_no, age, NULL FROM employees WHERE age BETWEEN 13 AND 19
UNION ALL
SELECT 'by_age', NULL, age, count(*) FROM employees GROUP BY age
"""


def age_filters_groups(spark: SparkSession, root: str) -> DataFrame:
    """Employees over 21, employees aged 13 to 19, and head counts per age."""
    e = _emp(spark, root).select("emp_no", "age")
    older = e.filter(F.col("age") > 21).select(F.lit("older").alias("kind"), "emp_no", "age",
                                                F.lit(None).cast("bigint").alias("n"))
    teen = e.filter(F.col("age").between(13, 19)).select(F.lit("teen").alias("kind"), "emp_no", "age",
                                                         F.lit(None).cast("bigint").alias("n"))
    by_age = e.groupBy("age").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("by_age").alias("kind"), F.lit(None).cast("bigint").alias("emp_no"), "age", "n")
    return older.unionByName(teen).unionByName(by_age)


SQL_PARAMETERIZED_SQL = """
SELECT emp_no, emp_name, salary FROM employees WHERE dept_no = 3 AND salary >= 5000
"""

PARAMETERIZED_QUERY = "SELECT emp_no, emp_name, salary FROM employees_view WHERE dept_no = ? AND salary >= ?"


def sql_parameterized(spark: SparkSession, root: str, dept_no: int = 3, min_salary: int = 5000) -> DataFrame:
    """Run fixed SQL text with positional parameters bound as values, never spliced in."""
    _emp(spark, root).createOrReplaceTempView("employees_view")
    return spark.sql(PARAMETERIZED_QUERY, args=[dept_no, min_salary])


DISTINCT_DEPT_JOBS_SQL = "SELECT DISTINCT dept_no, job FROM employees"


def distinct_dept_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (department, job) pairs; null department is one value."""
    return _emp(spark, root).select("dept_no", "job").distinct()


EMP_DEPT_INNER_SQL = """
SELECT e.emp_no, e.emp_name, e.dept_no, d.dept_name FROM employees e JOIN departments d ON e.dept_no = d.dept_no
"""


def emp_dept_inner(spark: SparkSession, root: str) -> DataFrame:
    """Employees paired with their existing department."""
    e = _emp(spark, root).select("emp_no", "emp_name", "dept_no")
    return R.equi_join(e, _dept(spark, root), "dept_no", "inner").select("emp_no", "emp_name", "dept_no", "dept_name")


EMP_DEPT_LEFT_SQL = """
SELECT e.emp_no, e.emp_name, e.dept_no, d.dept_name FROM employees e LEFT JOIN departments d ON e.dept_no = d.dept_no
"""


def emp_dept_left(spark: SparkSession, root: str) -> DataFrame:
    """Every employee with its department name, null when unknown."""
    e = _emp(spark, root).select("emp_no", "emp_name", "dept_no")
    return R.equi_join(e, _dept(spark, root), "dept_no", "left").select("emp_no", "emp_name", "dept_no", "dept_name")


EMP_DEPT_RIGHT_SQL = """
SELECT e.emp_no, e.emp_name, d.dept_no, d.dept_name FROM employees e RIGHT JOIN departments d ON e.dept_no = d.dept_no
"""


def emp_dept_right(spark: SparkSession, root: str) -> DataFrame:
    """Every department with its employees, departments without any kept."""
    e = _emp(spark, root).select("emp_no", "emp_name", "dept_no")
    joined = R.outer_join_dimension(e, _dept(spark, root), "dept_no", "right")
    return joined.select("emp_no", "emp_name", "dept_no", "dept_name")


EMP_DEPT_FULL_SQL = """
SELECT e.emp_no, e.emp_name, coalesce(e.dept_no, d.dept_no) AS dept_no, d.dept_name
FROM employees e FULL JOIN departments d ON e.dept_no = d.dept_no
"""


def emp_dept_full(spark: SparkSession, root: str) -> DataFrame:
    """Full outer join; unmatched employees keep their own dept_no."""
    e = _emp(spark, root).select("emp_no", "emp_name", "dept_no")
    joined = R.outer_join_dimension(e, _dept(spark, root), "dept_no", "full")
    return joined.select("emp_no", "emp_name", "dept_no", "dept_name")


EMP_DEPT_SEMI_SQL = """
SELECT * FROM employees e WHERE EXISTS (SELECT 1 FROM departments d WHERE d.dept_no = e.dept_no)
"""


def emp_dept_semi(spark: SparkSession, root: str) -> DataFrame:
    """Employees whose department exists."""
    joined = R.equi_join(_emp(spark, root), _dept(spark, root).select("dept_no"), "dept_no", "left_semi")
    return joined.select(*EMPLOYEE_COLUMNS)


EMP_DEPT_ANTI_SQL = """
SELECT * FROM employees e WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.dept_no = e.dept_no)
"""


def emp_dept_anti(spark: SparkSession, root: str) -> DataFrame:
    """Employees whose department does not exist, null department included."""
    joined = R.equi_join(_emp(spark, root), _dept(spark, root).select("dept_no"), "dept_no", "left_anti")
    return joined.select(*EMPLOYEE_COLUMNS)


EMP_DEPT_NATURAL_SQL = """
SELECT dept_no, emp_no, emp_name, job, salary, age, dept_name FROM employees NATURAL JOIN departments
"""


def emp_dept_natural(spark: SparkSession, root: str) -> DataFrame:
    """Natural join on the one shared column name, which appears once and first."""
    _emp(spark, root).createOrReplaceTempView("natural_employees")
    _dept(spark, root).createOrReplaceTempView("natural_departments")
    return spark.sql("SELECT * FROM natural_employees NATURAL JOIN natural_departments")


EMP_DEPT_CROSS_ON_SQL = EMP_DEPT_INNER_SQL


def emp_dept_cross_on(spark: SparkSession, root: str) -> DataFrame:
    """A cross join restricted by an equality condition: the planner makes it an equi-join."""
    e = _emp(spark, root).select("emp_no", "emp_name", "dept_no")
    d = _dept(spark, root)
    joined = e.join(d, e["dept_no"] == d["dept_no"], "cross")
    return joined.select(e["emp_no"], e["emp_name"], e["dept_no"], d["dept_name"])


def salary_grade(salary):
    """A user-written rule: 'A' from 8000, 'B' from 3000, else 'C'; no grade without a salary."""
    if salary is None:
        return None
    return "A" if salary >= 8000 else "B" if salary >= 3000 else "C"


EMPLOYEE_ROW_MAP_SQL = """
SELECT emp_no, CASE WHEN salary IS NULL THEN NULL WHEN salary >= 8000 THEN 'A' WHEN salary >= 3000 THEN 'B'
                    ELSE 'C' END AS grade
FROM employees
"""


def employee_row_map(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's grade from the user-written ``salary_grade`` function."""
    from fathom.operators.udtfs import map_rows

    return map_rows(_emp(spark, root).select("emp_no", "salary"), salary_grade, ["salary"], "string",
                    "grade").select("emp_no", "grade")


EMPLOYEE_RECORDS_SQL = """
SELECT emp_no, emp_name AS name, CAST(salary AS BIGINT) AS salary, 'staff' AS source FROM employees
"""


def employee_records(spark: SparkSession, root: str) -> DataFrame:
    """Employees as ``(emp_no, name, salary bigint, source)`` records: a renamed column, two
    dropped ones, a constant column, and the result bound to the declared record type."""
    e = _emp(spark, root).withColumnRenamed("emp_name", "name").drop("job", "age")
    e = e.withColumn("source", F.lit("staff"))
    return R.conform(e, "emp_no bigint, name string, salary bigint, source string")
