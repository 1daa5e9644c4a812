"""Jobs that move tables between storage formats, databases and the catalog.

Each job takes the location of its input (a path, a JDBC URL or a table root) and
returns what it stored, read back, so a caller can check the round trip.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.sources import catalog as C
from fathom.sources import files as FS
from fathom.sources import jdbc as J
from fathom.session import work_folder
from fathom.sources.tables import read_table, table_path
from fathom.sources.writers import save_bucketed

EMPLOYEE_COLUMNS = ["emp_no", "emp_name", "dept_no", "job", "salary", "age"]


def _run_suffix() -> str:
    return uuid.uuid4().hex[:10]


# ---- delimited text, CSV, JSON, Parquet, ORC -------------------------------------------

def delimited_scan_typed(spark: SparkSession, path: str) -> DataFrame:
    """``name, age`` lines to ``(name string, age bigint)``: the name exactly as written,
    the age trimmed before the cast."""
    return FS.read_delimited_typed(spark, path, ",", [("name", "string"), ("age", "bigint")], trim={"age"})


def delimited_scan_named(spark: SparkSession, path: str, names: str = "emp_no emp_name job") -> DataFrame:
    """``;``-separated lines to text columns named at run time."""
    return FS.read_delimited_named(spark, path, ";", names)


def csv_scan_header(spark: SparkSession, path: str) -> DataFrame:
    """``;``-separated CSV with a header row and inferred column types."""
    return FS.read_csv(spark, path, sep=";", header=True, infer=True)


def json_to_parquet(spark: SparkSession, json_path: str, out: str | None = None) -> DataFrame:
    """Convert JSON lines (schema inferred over all lines) to Parquet, and return the
    Parquet copy's ``_id, name, age, region, email``."""
    out = out or work_folder(spark, "json_to_parquet")
    copy = FS.convert_to_parquet(FS.read_json_lines(spark, json_path), out)
    return copy.select("_id", "name", "age", "region", "email")


def parquet_schema_merge(spark: SparkSession, root: str) -> DataFrame:
    """Partition folders with different columns, read as one table with a merged schema."""
    return FS.read_merged_parquet(spark, root).select("emp_no", "salary", "age", "key")


def orc_export_glob(df: DataFrame, folder: str, bloom_columns: list[str], glob: str = "*.orc",
                    mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as ORC with bloom filters on ``bloom_columns`` and dictionary
    encoding, then read back only the files of ``folder`` that match ``glob``."""
    FS.write_orc(df, folder, FS.orc_options(bloom_columns), mode=mode)
    return FS.read_glob(df.sparkSession, folder, glob, "orc")


def sql_on_parquet_path(spark: SparkSession, root: str) -> DataFrame:
    """Employees per job, by SQL naming the Parquet file's path, with no table registered."""
    return FS.sql_on_path(spark, "parquet", table_path(root, "employees"),
                          "SELECT job, count(*) AS n FROM {src} GROUP BY job")


SQL_ON_PARQUET_PATH_SQL = "SELECT job, count(*) AS n FROM employees GROUP BY job"


# ---- catalog ------------------------------------------------------------------------------

def catalog_lifecycle(spark: SparkSession, root: str, table: str = "staff") -> DataFrame:
    """Create ``table`` with the employees schema if absent, list the database's tables,
    describe the table, drop it, and return the description."""
    schema = read_table(spark, root, "employees").schema
    C.create_table_if_absent(spark, table, schema)
    C.create_table_if_absent(spark, table, schema)
    if table not in C.list_tables(spark):
        raise RuntimeError(f"table {table} is not listed after creation")
    described = C.describe_columns(spark, table)
    C.drop_table(spark, table)
    return described


CATALOG_LIFECYCLE_SQL = """
SELECT CAST(1 AS INTEGER) AS position, 'emp_no' AS col_name, 'bigint' AS data_type UNION ALL
SELECT 2, 'emp_name', 'string' UNION ALL SELECT 3, 'dept_no', 'int' UNION ALL SELECT 4, 'job', 'string' UNION ALL
SELECT 5, 'salary', 'int' UNION ALL SELECT 6, 'age', 'bigint'
"""


def partitioned_bucketed_write(spark: SparkSession, root: str, buckets: int = 8) -> DataFrame:
    """Save employees as a catalog table partitioned by dept_no (null is its own
    partition) and hashed into ``buckets`` buckets by emp_no, sorted by emp_no."""
    table = f"employees_by_dept_{_run_suffix()}"
    emp = read_table(spark, root, "employees")
    save_bucketed(emp, table, buckets, ["emp_no"], sort=["emp_no"], partition_by=["dept_no"],
                  path=work_folder(spark, table))
    return spark.table(table)


PARTITIONED_BUCKETED_WRITE_SQL = "SELECT emp_no, emp_name, job, salary, age, dept_no FROM employees"


def bucketed_table_write(spark: SparkSession, root: str, buckets: int = 42) -> DataFrame:
    """Save employees as a catalog table without partitions, in buckets by name and sorted by age."""
    table = f"employees_by_name_{_run_suffix()}"
    save_bucketed(read_table(spark, root, "employees"), table, buckets, ["emp_name"], sort=["age"],
                  path=work_folder(spark, table))
    return spark.table(table)


BUCKETED_TABLE_WRITE_SQL = "SELECT emp_no, emp_name, dept_no, job, salary, age FROM employees"


def catalog_table_replace(rows: DataFrame, table: str) -> DataFrame:
    """Replace the content of the managed ``table`` with ``rows``, whose columns may differ, and return
    it read back, with the table's row count as ``n_rows``."""
    spark = rows.sparkSession
    C.overwrite_table(rows, table)
    return spark.table(table).select("*", C.count_rows(spark, table).scalar().alias("n_rows"))


def global_view_other_session(spark: SparkSession, root: str, text: str = "Department") -> DataFrame:
    """Register departments as a global view and query it from a new session of the same
    application; the first session's own temporary views stay invisible there."""
    dept = read_table(spark, root, "departments")
    view = f"departments_{_run_suffix()}"
    shared = C.share_global_view(dept, view)
    dept.createOrReplaceTempView(view)
    other = spark.newSession()
    if other.catalog.tableExists(view):
        raise RuntimeError("a session-scoped view leaked into another session")
    spark.catalog.dropTempView(view)
    return other.table(shared).filter(F.col("dept_name").contains(text)).select("dept_no", "dept_name")


GLOBAL_VIEW_OTHER_SESSION_SQL = "SELECT dept_no, dept_name FROM departments WHERE contains(dept_name, 'Department')"


def catalog_table_job(spark: SparkSession, text_path: str, departments: DataFrame,
                      database: str = "fathom_demo") -> DataFrame:
    """Create a database, load ``;``-separated employee lines into a text table, replace a
    managed Parquet table of departments with employees joined to a temporary view of
    departments, define an external table over the joined files, and write a table partitioned
    dynamically by dept_no. Returns the partitioned table (partition column last); the tables
    made on the way are dropped.
    """
    suffix = _run_suffix()
    C.create_database(spark, database)
    raw = C.ident(database, f"emp_text_{suffix}")
    schema = "emp_no bigint, emp_name string, dept_no int, job string, salary int, age bigint"
    C.load_text_table(spark, raw, schema, text_path, ";")

    view = f"dept_view_{suffix}"
    departments.createOrReplaceTempView(view)
    joined = spark.table(raw).join(spark.table(view), "dept_no").select(
        "emp_no", "emp_name", "dept_name", "salary", "dept_no")
    managed = C.ident(database, f"emp_dept_{suffix}")
    C.overwrite_table(departments, managed)
    C.overwrite_table(joined, managed)

    files = work_folder(spark, f"emp_dept_files_{suffix}")
    spark.table(managed).write.parquet(files)
    external = C.ident(database, f"emp_dept_ext_{suffix}")
    C.create_external_table(spark, external, spark.table(managed).schema, files)

    parted = C.ident(database, f"emp_by_dept_{suffix}")
    C.write_dynamic_partitions(spark.table(external), parted, ["dept_no"])
    spark.catalog.dropTempView(view)
    for table in (raw, managed, external):
        C.drop_table(spark, table)
    return spark.table(parted)


CATALOG_TABLE_JOB_SQL = """
SELECT e.emp_no, e.emp_name, d.dept_name, e.salary, e.dept_no
FROM employees e JOIN departments d ON e.dept_no = d.dept_no
"""


# ---- relational databases over JDBC --------------------------------------------------------

def jdbc_subquery_read(spark: SparkSession, url: str, table: str, min_salary: int = 8000,
                       job: str = "engineer") -> DataFrame:
    """Employees with salary at least ``min_salary`` and exactly ``job``, filtered by the
    database through an aliased subquery, so only matching rows cross the connection."""
    sql = (f'SELECT "emp_no", "emp_name", "salary" FROM {table} '
           f"WHERE \"salary\" >= {int(min_salary)} AND \"job\" = '{job.replace(chr(39), chr(39) * 2)}'")
    return J.read_query(spark, url, sql, "t")


JDBC_SUBQUERY_READ_SQL = "SELECT emp_no, emp_name, salary FROM employees WHERE salary >= 8000 AND job = 'engineer'"

DEPT_PREDICATES = ['"dept_no" < 5', '"dept_no" >= 5', '"dept_no" IS NULL']


def jdbc_group_export(spark: SparkSession, url: str, table: str, out: str | None = None,
                      predicates: list[str] = DEPT_PREDICATES) -> DataFrame:
    """Read ``table`` in parallel, one partition per predicate, count rows per age (null
    ages form one group), save the counts as JSON and return the JSON read back."""
    out = out or work_folder(spark, "age_counts_json")
    emp = J.read_predicates(spark, url, table, predicates)
    emp.groupBy("age").agg(F.count(F.lit(1)).alias("n")).write.json(out)
    return spark.read.schema("age bigint, n bigint").json(out)


JDBC_GROUP_EXPORT_SQL = "SELECT age, count(*) AS n FROM employees GROUP BY age"


def jdbc_write_roundtrip(df: DataFrame, url: str, table: str) -> DataFrame:
    """Create ``table`` with emp_name as VARCHAR(200) (failing if it exists), fill it, and
    read it back with emp_no as bigint and salary as text."""
    J.write_table(df.select(*EMPLOYEE_COLUMNS), url, table, column_types="emp_name VARCHAR(200), job VARCHAR(200)")
    back = J.read_table(df.sparkSession, url, table, custom_schema="emp_no BIGINT, salary STRING")
    return back.select(*EMPLOYEE_COLUMNS)


JDBC_WRITE_ROUNDTRIP_SQL = """
SELECT emp_no, emp_name, dept_no, job, CAST(salary AS VARCHAR) AS salary, age FROM employees
"""


DOC_WRITE_ACTIVITY_SQL = """
WITH c AS (SELECT _id, count(DISTINCT change_id) AS n_changes, max(change_id) AS last_change, arg_max(op, change_id) AS last_op
           FROM doc_changes GROUP BY _id)
SELECT coalesce(d._id, c._id) AS _id, d._id IS NOT NULL AS in_collection, coalesce(n_changes, 0) AS n_changes, last_change, last_op
FROM user_docs d FULL JOIN c ON d._id = c._id
"""


def doc_write_activity(spark: SparkSession, root: str, buckets: int = 42) -> DataFrame:
    """How often each document was written, from the collection and its change log.

    Both are saved as catalog tables in ``buckets`` buckets by ``_id``. Counting and joining then go
    bucket by bucket: no row is shuffled once the tables are written.
    """
    docs, changes = f"documents_{_run_suffix()}", f"document_changes_{_run_suffix()}"
    save_bucketed(read_table(spark, root, "user_docs").select("_id"), docs, buckets, ["_id"], path=work_folder(spark, docs))
    save_bucketed(read_table(spark, root, "doc_changes").select("_id", "change_id", "op"), changes, buckets, ["_id"],
                  path=work_folder(spark, changes))
    once = spark.table(changes).groupBy("_id", "change_id").agg(F.any_value("op").alias("op"))
    written = once.groupBy("_id").agg(F.count(F.lit(1)).alias("n_changes"), F.max("change_id").alias("last_change"),
                                      F.max_by("op", "change_id").alias("last_op"))
    known = spark.table(docs).withColumn("in_collection", F.lit(True))
    return known.join(written, "_id", "full").select(
        "_id", F.coalesce("in_collection", F.lit(False)).alias("in_collection"),
        F.coalesce("n_changes", F.lit(0)).alias("n_changes"), "last_change", "last_op")
