"""Lookups in the stored search index: the rows found, and how few rows are read for them."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from fathom.operators import search_index as I

ROWS = 40_000


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index") / "records")
    rows = spark.range(ROWS).select(F.md5(F.col("id").cast("string")).alias("_id"),
                                    F.concat(F.lit("n"), F.substring(F.md5(F.concat(F.lit("x"), "id")), 1, 8)).alias("name"))
    odd = spark.createDataFrame([("k1", "Mira Vex"), ("k2", "Vex"), ("k3", "钱😀文明"), ("k4", None), (None, "Ola Vex"),
                                 ("k5", "a%b_c"), ("k5", "a%b_c"), ("k6", "")], "_id string, name string")
    I.write_search_index(rows.unionByName(odd), path, group_bytes=64 << 10)
    return I.read_search_index(spark, path)


def rows_read(df) -> int:
    """Rows that the scan of ``df`` gave to the filter when it last ran."""
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_few_keys_read_few_row_groups(spark, index):
    wanted = index.filter("name like 'na0%'").select("_id").limit(20).collect()
    keys = spark.createDataFrame([*wanted, *wanted, ("missing",), (None,)], "_id string")
    found = I.find_keys(index, keys)
    assert sorted(r._id for r in found.collect()) == sorted(r._id for r in wanted)
    assert rows_read(found) < 0.6 * ROWS
    one = I.find_keys(index, keys.filter("_id is not null").limit(1))
    assert len(one.collect()) == 1 and rows_read(one) < 0.1 * ROWS


def test_many_keys_are_joined(spark, index):
    keys = spark.createDataFrame([("k1",), ("k5",), ("k5",), ("none",), (None,)], "_id string")
    for most in (2, 3):
        assert sorted(r._id for r in I.find_keys(index, keys, most=most).collect()) == ["k1", "k5", "k5"]
    assert I.find_keys(index, keys.limit(0)).collect() == []


@pytest.mark.parametrize("pattern,share", [("*Vex", 0.1), ("n*0ab", 0.1), ("Mira Vex", 0.1), ("*Ve*", 1), ("Mira*", 1), ("*明", 0.1), ("*😀文明", 0.1),
                                           ("a%b_*", 1), ("*b_c", 0.1), ("*", 1), ("", 1), ("Vex*Vex", 0.1), ("*VEX", 0.1)])
def test_patterns(index, pattern, share):
    names = [r.name for r in index.select("name").collect()]
    rule = re.compile(".*".join(map(re.escape, pattern.split("*"))), re.DOTALL)
    found = I.find_pattern(index, pattern)
    assert sorted(r.name for r in found.collect()) == sorted(n for n in names if n is not None and rule.fullmatch(n))
    assert rows_read(found) <= share * len(names)
