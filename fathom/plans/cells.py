"""Jobs over ``user_cells``, the cell log of a wide-column user table, and the reverse
mapping of ``employees`` into cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fathom.operators import cells as C
from fathom.sources.tables import read_table

USER_COLUMNS = [("info", "username"), ("info", "gender"), ("info", "birthday"), ("info", "email"),
                ("contact", "phone"), ("contact", "email"), ("contact", "address")]


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_cells")


VISIBLE_SQL_CTE = """
WITH c AS (SELECT DISTINCT row_key, family, qualifier, version, kind, value FROM user_cells),
p AS (SELECT * FROM c WHERE kind = 'Put'),
dc AS (SELECT row_key, family, qualifier, max(version) AS v FROM c WHERE kind = 'DeleteColumn' GROUP BY ALL),
df AS (SELECT row_key, family, max(version) AS v FROM c WHERE kind = 'DeleteFamily' GROUP BY ALL),
vis AS (
  SELECT p.row_key, p.family, p.qualifier, p.version, p.value FROM p
  LEFT JOIN dc USING (row_key, family, qualifier) LEFT JOIN df USING (row_key, family)
  WHERE NOT EXISTS (SELECT 1 FROM c d WHERE d.kind = 'Delete' AND d.row_key = p.row_key AND d.family = p.family
                    AND d.qualifier = p.qualifier AND d.version = p.version)
    AND (dc.v IS NULL OR p.version > dc.v) AND (df.v IS NULL OR p.version > df.v))
"""

CELLS_VISIBLE_SQL = VISIBLE_SQL_CTE + "SELECT * FROM vis"


def cells_visible(spark: SparkSession, root: str) -> DataFrame:
    """Every Put version still visible after delete markers are applied."""
    return C.visible_puts(_cells(spark, root))


CELLS_TO_ROWS_SQL = VISIBLE_SQL_CTE + """
SELECT row_key,
  (arg_max({'v': value}, version) FILTER (WHERE family = 'info' AND qualifier = 'username')).v AS info_username,
  (arg_max({'v': value}, version) FILTER (WHERE family = 'info' AND qualifier = 'gender')).v AS info_gender,
  (arg_max({'v': value}, version) FILTER (WHERE family = 'info' AND qualifier = 'birthday')).v AS info_birthday,
  (arg_max({'v': value}, version) FILTER (WHERE family = 'info' AND qualifier = 'email')).v AS info_email,
  (arg_max({'v': value}, version) FILTER (WHERE family = 'contact' AND qualifier = 'phone')).v AS contact_phone,
  (arg_max({'v': value}, version) FILTER (WHERE family = 'contact' AND qualifier = 'email')).v AS contact_email,
  (arg_max({'v': value}, version) FILTER (WHERE family = 'contact' AND qualifier = 'address')).v AS contact_address
FROM vis GROUP BY row_key
"""


def cells_to_rows(spark: SparkSession, root: str) -> DataFrame:
    """One wide user record per row key from the newest visible values."""
    return C.to_rows(C.visible_puts(_cells(spark, root)), USER_COLUMNS)


CELLS_SCAN_SQL = VISIBLE_SQL_CTE + """
SELECT row_key, qualifier, max(version) AS version, arg_max({'v': value}, version).v AS value
FROM vis WHERE row_key >= '0000000000' AND row_key < '0010000000' AND family = 'contact'
GROUP BY row_key, qualifier
"""


def cells_scan(spark: SparkSession, root: str, start: str = "0000000000", stop: str = "0010000000",
               family: str = "contact") -> DataFrame:
    """Newest visible value of every column of one family in a row-key range."""
    raw = C.scan(_cells(spark, root), start, stop, family)
    return C.newest_values(C.visible_puts(raw), ["row_key", "qualifier"])


CELLS_LATEST_SQL = VISIBLE_SQL_CTE + """
, req AS (SELECT DISTINCT row_key FROM user_cells WHERE ends_with(row_key, '7') UNION SELECT 'nobody')
SELECT row_key, max(version) AS version, arg_max({'v': value}, version).v AS value
FROM vis WHERE family = 'contact' AND qualifier = 'phone' AND row_key IN (SELECT row_key FROM req)
GROUP BY row_key
"""


def cells_latest(spark: SparkSession, root: str, keys: DataFrame, family: str = "contact",
                 qualifier: str = "phone") -> DataFrame:
    """Newest visible ``family:qualifier`` value for each requested row key (column ``row_key``)."""
    return C.latest_for_keys(_cells(spark, root), family, qualifier, keys)


EMPLOYEE_FAMILIES = {"info": ["emp_name", "job", "age"], "work": ["dept_no", "salary"]}

CELLS_FROM_ROWS_SQL = """
SELECT CAST(emp_no AS VARCHAR) AS row_key, family, qualifier, 1::BIGINT AS version, value FROM (
  SELECT emp_no, 'info' AS family, 'emp_name' AS qualifier, emp_name AS value FROM employees
  UNION ALL SELECT emp_no, 'info', 'job', job FROM employees
  UNION ALL SELECT emp_no, 'info', 'age', CAST(age AS VARCHAR) FROM employees
  UNION ALL SELECT emp_no, 'work', 'dept_no', CAST(dept_no AS VARCHAR) FROM employees
  UNION ALL SELECT emp_no, 'work', 'salary', CAST(salary AS VARCHAR) FROM employees)
WHERE value IS NOT NULL
"""


def cells_from_rows(spark: SparkSession, root: str, version: int = 1) -> DataFrame:
    """Employees stored as versioned cells: personal fields under ``info``, job placement
    under ``work``."""
    return C.from_rows(read_table(spark, root, "employees"), "emp_no", EMPLOYEE_FAMILIES, version)


def cells_delete_requests(spark: SparkSession, root: str, deletes: DataFrame) -> DataFrame:
    """Visible cells left after row, family and newest-version column delete requests."""
    return C.apply_deletes(C.visible_puts(_cells(spark, root)), deletes)


CELLS_VALUE_HISTORY_SQL = VISIBLE_SQL_CTE + """
, marked AS (
  SELECT *, CASE WHEN row_number() OVER cell = 1 OR value IS DISTINCT FROM lag(value) OVER cell THEN 1 ELSE 0 END AS starts
  FROM vis WINDOW cell AS (PARTITION BY row_key, family, qualifier ORDER BY version)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY row_key, family, qualifier ORDER BY version) AS span FROM marked),
spans AS (SELECT row_key, family, qualifier, span, min(version) AS valid_from, any_value(value) AS value, count(*) AS n_puts
          FROM numbered GROUP BY row_key, family, qualifier, span)
SELECT row_key, family, qualifier, valid_from,
       lead(valid_from) OVER (PARTITION BY row_key, family, qualifier ORDER BY span) AS valid_to, value, n_puts
FROM spans
"""


def cells_value_history(spark: SparkSession, root: str) -> DataFrame:
    """Each value of a cell with the time span in which it held."""
    return C.value_spans(C.visible_puts(_cells(spark, root)))
