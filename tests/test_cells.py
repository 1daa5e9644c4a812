"""Versioned cell jobs against DuckDB and against hand-built markers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fathom.operators import cells as C
from fathom.plans import cells as P
from tests.oracle import assert_same

CASES = [
    (P.cells_visible, P.CELLS_VISIBLE_SQL),
    (P.cells_to_rows, P.CELLS_TO_ROWS_SQL),
    (P.cells_scan, P.CELLS_SCAN_SQL),
    (P.cells_from_rows, P.CELLS_FROM_ROWS_SQL),
    (P.cells_value_history, P.CELLS_VALUE_HISTORY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_against_duckdb(spark, data_dir, which, fn, sql):
    root = f"{data_dir}/{which}"
    assert_same(fn(spark, root), sql, root)


def test_latest_for_keys(spark, sf001):
    cells = spark.read.parquet(f"{sf001}/user_cells.parquet")
    keys = cells.select("row_key").filter(F.col("row_key").endswith("7")).distinct().unionByName(
        spark.createDataFrame([("nobody",)], "row_key string"))
    assert_same(P.cells_latest(spark, sf001, keys), P.CELLS_LATEST_SQL, sf001)


SCHEMA = "row_key string, family string, qualifier string, version bigint, kind string, value string"


def test_markers(spark):
    rows = [("001", "contact", "email", 1, "Put", "a@x"), ("001", "contact", "email", 3, "Put", "b@x"),
            ("001", "contact", "email", 3, "DeleteColumn", None),
            ("001", "contact", "email", 4, "Put", "c@x"),
            ("001", "contact", "phone", 2, "Put", "123"), ("001", "contact", "phone", 5, "Delete", None),
            ("001", "info", "username", 1, "Put", "tim"), ("001", "info", "email", 1, "Put", "i@x"),
            ("002", "contact", "phone", 1, "Put", "9"), ("002", "contact", "", 2, "DeleteFamily", None),
            ("002", "info", "username", 1, "Put", ""), ("002", "contact", "phone", 1, "Put", "9")]
    cells = spark.createDataFrame(rows, SCHEMA)
    vis = {(r.row_key, r.family, r.qualifier, r.version) for r in C.visible_puts(cells).collect()}
    assert vis == {("001", "contact", "email", 4), ("001", "contact", "phone", 2),
                   ("001", "info", "username", 1), ("001", "info", "email", 1), ("002", "info", "username", 1)}
    wide = {r.row_key: r for r in C.to_rows(C.visible_puts(cells), P.USER_COLUMNS).collect()}
    assert wide["001"].contact_email == "c@x" and wide["001"].info_email == "i@x"
    assert wide["002"].contact_phone is None and wide["002"].info_username == ""


def test_from_rows_round_trip(spark, sf001):
    emp = spark.read.parquet(f"{sf001}/employees.parquet")
    cells = C.from_rows(emp, "emp_no", P.EMPLOYEE_FAMILIES, 1).withColumn("kind", F.lit("Put"))
    cols = [(f, q) for f, qs in P.EMPLOYEE_FAMILIES.items() for q in qs]
    back = C.to_rows(C.visible_puts(cells), cols)
    restored = back.select(
        F.col("row_key").cast("bigint").alias("emp_no"), F.col("info_emp_name").alias("emp_name"),
        F.col("work_dept_no").cast("int").alias("dept_no"), F.col("info_job").alias("job"),
        F.col("work_salary").cast("int").alias("salary"), F.col("info_age").cast("bigint").alias("age"))
    assert sorted(restored.collect()) == sorted(emp.collect())


def test_delete_requests_by_scope(spark):
    from fathom.operators.cells import apply_deletes

    puts = spark.createDataFrame([
        ("r1", "info", "name", 1, "a"), ("r1", "contact", "phone", 1, "p"),
        ("r2", "info", "name", 1, "old"), ("r2", "info", "name", 2, "new"), ("r2", "contact", "phone", 5, "x"),
        ("r3", "info", "email", 3, "e"), ("r3", "contact", "email", 4, "f")],
        "row_key string, family string, qualifier string, version bigint, value string")
    deletes = spark.createDataFrame([("r1", None, None), ("r2", "info", "name"), ("r3", "contact", None),
                                     ("nobody", "info", "name")], "row_key string, family string, qualifier string")
    got = sorted(tuple(r) for r in apply_deletes(puts, deletes).collect())
    # The column delete hides only the newest version, so the older one shows again.
    assert got == [("r2", "contact", "phone", 5, "x"), ("r2", "info", "name", 1, "old"), ("r3", "info", "email", 3, "e")]


def test_value_spans(spark):
    values = ["a", "a", "b", None, None, "", "a"]
    puts = [("r", "f", "q", 10 * i, v) for i, v in enumerate(values)] + [("r", "f", "z", 5, None)]
    puts = spark.createDataFrame(puts, "row_key string, family string, qualifier string, version bigint, value string")
    found = sorted((tuple(r)[2:] for r in C.value_spans(puts).collect()), key=lambda r: r[:2])
    assert found == [("q", 0, 20, "a", 2), ("q", 20, 30, "b", 1), ("q", 30, 50, None, 2), ("q", 50, 60, "", 1),
                     ("q", 60, None, "a", 1), ("z", 5, None, None, 1)]
    assert C.value_spans(puts.limit(0)).collect() == []
