"""The catalog job on a Hive-enabled session, in its own process and scratch folder:
the text file is loaded with LOAD DATA, which moves it into the table."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile
import textwrap

from tests.oracle import duckdb_rows

SCRIPT = textwrap.dedent("""
    import json, os, sys
    sys.path.insert(0, sys.argv[1])
    from pyspark.sql import SparkSession
    from fathom.plans import storage
    from fathom.sources.tables import read_table
    here, root = os.getcwd(), sys.argv[2]
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.sql.warehouse.dir", here + "/warehouse")
             .config("spark.sql.session.timeZone", "UTC").enableHiveSupport().getOrCreate())
    src = here + "/employees_text"
    read_table(spark, root, "employees").select(*storage.EMPLOYEE_COLUMNS).write.csv(src, sep=";", nullValue="\\\\N")
    out = storage.catalog_table_job(spark, src, read_table(spark, root, "departments"))
    rows = [list(r) for r in out.collect()]
    left = [f for f in os.listdir(src) if f.endswith(".csv")]
    print("RESULT " + json.dumps({"columns": out.columns, "rows": rows, "left": left}))
""")


def test_hive_load_moves_file(data_dir):
    root = f"{data_dir}/sf0.01"
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    work = tempfile.mkdtemp(prefix="hive-catalog-")
    done = subprocess.run([sys.executable, "-c", SCRIPT, repo, root], cwd=work, capture_output=True, text=True,
                          timeout=600)
    line = [x for x in done.stdout.splitlines() if x.startswith("RESULT ")]
    assert line, done.stderr[-2000:]
    result = json.loads(line[0][len("RESULT "):])
    assert result["columns"] == ["emp_no", "emp_name", "dept_name", "salary", "dept_no"]
    assert result["left"] == []
    want = duckdb_rows("SELECT e.emp_no, e.emp_name, d.dept_name, e.salary, e.dept_no FROM employees e "
                       "JOIN departments d USING (dept_no)", root)
    assert sorted(map(tuple, result["rows"]), key=repr) == sorted(map(tuple, want), key=repr)
