"""Readers, writers and catalog helpers on small files and tables built here."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from fathom.plans import storage
from fathom.sources import catalog as C


def scratch() -> str:
    return tempfile.mkdtemp(prefix="storage-test-")


def write_lines(path: str, lines: list[str]) -> str:
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part.txt"), "w", encoding="utf-8") as out:
        out.write("".join(line + "\n" for line in lines))
    return path


def test_delimited_typed_trims_only_the_number(spark):
    path = write_lines(scratch() + "/people", ["Michael, 29", " Andy,30 ", "Justin,  19", "Solo,"])
    got = [tuple(r) for r in storage.delimited_scan_typed(spark, path).collect()]
    # The name keeps its spaces; a missing number is null.
    assert got == [("Michael", 29), (" Andy", 30), ("Justin", 19), ("Solo", None)]


def test_delimited_named_columns_from_text(spark):
    path = write_lines(scratch() + "/staff", ["1;Ann;dev", "2;;ops", "3;Bo"])
    df = storage.delimited_scan_named(spark, path, "id name job")
    assert df.columns == ["id", "name", "job"]
    assert [tuple(r) for r in df.collect()] == [("1", "Ann", "dev"), ("2", "", "ops"), ("3", "Bo", None)]


def test_orc_reads_only_matching_files(spark):
    folder = scratch() + "/orc"
    os.makedirs(folder)
    with open(os.path.join(folder, "notes.txt"), "w") as out:
        out.write("not orc\n")
    df = spark.createDataFrame([(1, "x"), (2, "y")], "k int, name string")
    back = storage.orc_export_glob(df, folder, ["name"], mode="append")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "x"), (2, "y")]


def test_catalog_lifecycle_is_repeatable(spark):
    name = f"staff_{uuid.uuid4().hex[:8]}"
    schema = "a bigint, b string"
    assert C.create_table_if_absent(spark, name, schema)
    assert not C.create_table_if_absent(spark, name, schema)
    assert name in C.list_tables(spark)
    assert [tuple(r) for r in C.describe_columns(spark, name).collect()] == [(1, "a", "bigint"), (2, "b", "string")]
    C.drop_table(spark, name)
    assert name not in C.list_tables(spark)


def test_global_view_is_seen_by_a_new_session(spark):
    df = spark.createDataFrame([(1, "x")], "k int, v string")
    shared = C.share_global_view(df, f"shared_{uuid.uuid4().hex[:8]}")
    assert spark.newSession().table(shared).filter(F.col("k") == 1).count() == 1


def test_buckets_by_name_sorted_by_age(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    table = storage.bucketed_table_write(spark, root)
    assert sorted(table.collect(), key=str) == sorted(spark.read.parquet(f"{root}/employees.parquet").collect(), key=str)
    # The bucket is the number before the file's ending.
    rows = table.select("emp_name", "age", F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("at"))
    files, buckets = {}, {}
    for row in rows.orderBy("at").collect():
        files.setdefault(row.file, []).append(-1 if row.age is None else row.age)
        buckets.setdefault(row.emp_name, set()).add(row.file.split("_")[-1].split(".")[0])
    assert all(ages == sorted(ages) for ages in files.values())
    assert all(len(b) == 1 for b in buckets.values()) and len(set.union(*buckets.values())) > 20


def test_partitions_and_buckets_of_the_catalog_table(spark, data_dir):
    table = storage.partitioned_bucketed_write(spark, f"{data_dir}/sf0.01")
    rows = table.select("emp_no", "dept_no", F.col("_metadata.file_path").alias("file")).collect()
    for row in rows:
        name = "__HIVE_DEFAULT_PARTITION__" if row.dept_no is None else row.dept_no
        assert f"/dept_no={name}/" in row.file
    # Each bucket of a partition is one file here.
    assert len({r.file for r in rows}) == len({(r.dept_no, r.file.split("_")[-1].split(".")[0]) for r in rows})


def test_replaced_table_keeps_nothing_old(spark):
    table = f"replaced_{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([(1, "old")], "a int, gone string").write.saveAsTable(table)
    new = spark.createDataFrame([(5, " x "), (6, None)], "b bigint, c string")
    for _ in range(2):
        found = storage.catalog_table_replace(new, table)
        assert found.columns == ["b", "c", "n_rows"]
        assert sorted(tuple(r) for r in found.collect()) == [(5, " x ", 2), (6, None, 2)]
    C.drop_table(spark, table)
