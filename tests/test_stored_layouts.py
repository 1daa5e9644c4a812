"""Jobs that rely on how tables are laid out: buckets, partitions, key ranges, summaries and inferred types."""

from __future__ import annotations

import json

import pytest

from fathom.plans import docs, search, storage, text_jobs
from tests.oracle import assert_same, duckdb_rows


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir) -> str:
    return f"{data_dir}/{request.param}"


def plan(df) -> str:
    """The plan as it ran."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_write_activity_joins_buckets_without_a_shuffle(spark, tables):
    found = storage.doc_write_activity(spark, tables)
    assert assert_same(found, storage.DOC_WRITE_ACTIVITY_SQL, tables)
    assert "Exchange" not in plan(found)


def test_worst_days_are_read_from_their_partitions(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = text_jobs.log_worst_days(spark, root)
    assert assert_same(found, text_jobs.LOG_WORST_DAYS_SQL, root)
    found = text_jobs.log_worst_days(spark, root, days=2)
    assert "dynamicpruning" in plan(found)
    scans = found._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1:]
    assert any("dynamicpruning" in scan.split("]")[0] for scan in scans)


def test_index_load_twice(spark, tables):
    assert assert_same(search.search_index_load(spark, tables), search.SEARCH_INDEX_LOAD_SQL, tables)


def test_word_summaries_take_new_files_only(spark, tmp_path):
    store = str(tmp_path / "sketches")
    rows = [(f"/a/{'b/' * (i % 3)}f{i}", 0, " ".join(f"w{i * 50 + j}" for j in range(100))) for i in range(30)] + [("top", 0, ""), ("a/x", 0, " ")]
    lines = spark.createDataFrame(rows, "source_file string, byte_offset bigint, line string")
    text_jobs.summarise_new_files(lines.filter("source_file < '/a/f'"), store)
    first = {r.source_file for r in spark.read.parquet(store).collect()}
    assert 0 < len(first) < 32
    # Lines of a file that has a summary are not read again, so this word never shows.
    text_jobs.summarise_new_files(lines.unionByName(lines.filter("source_file < '/a/f'").withColumn("line", lines.source_file)), store)
    found = {r.folder: (r.n_files, r.n_words_approx) for r in text_jobs.words_by_folder(spark.read.parquet(store)).collect()}
    assert set(found) == {"", "a", "a/b", "a/b/b"}
    for folder, (n_files, n_words) in found.items():
        inside = [r for r in rows if f"/{r[0].strip('/')}".startswith(f"/{folder}/" if folder else "/")]
        exact = len({w for r in inside for w in r[2].split()})
        assert n_files == len(inside) and abs(n_words - exact) <= 0.1 * exact


def test_inferred_records(spark, tmp_path):
    texts = {"1": '{"a": 1, "b": {"c": [{"d": 1}, {"e": "x"}]}, "m": 25, "n": null}', "2": '{"a": 2.5, "m": "x", "o": [1, null]}', "3": "[1]",
             "4": "not json", "5": '{"b": null, "m": {"z": 1}, "line": "a\\nb"}', "6": "{}", "7": None}
    spark.createDataFrame(list(texts.items()), "_id string, doc string").write.parquet(str(tmp_path / "user_docs.parquet"))
    found = {r._id: json.loads(r.record) for r in docs.doc_records_inferred(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    empty = dict.fromkeys(["a", "b", "m", "n", "o", "line"])
    assert found == {
        "1": empty | {"a": 1.0, "b": {"c": [{"d": 1, "e": None}, {"d": None, "e": "x"}]}, "m": "25"},
        "2": empty | {"a": 2.5, "m": "x", "o": [1, None]},
        "5": empty | {"m": '{"z":1}', "line": "a\nb"}, "6": empty}
    assert {r._id for r in spark.read.parquet(str(tmp_path / "out/other")).collect()} == {"3", "4", "7"}


def test_export_goes_on_where_it_stopped(spark, tables, tmp_path):
    out, table = str(tmp_path / "export"), spark.read.parquet(f"{tables}/user_docs.parquet")
    docs.export_ranges(table, out, 1, n=4, wanted=[0, 2])
    (tmp_path / "export/run_no=1/range_no=1").mkdir()
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "export").rglob("*.parquet")}
    docs.export_ranges(table, out, 2, n=4)
    docs.export_ranges(table, out, 3, n=4)
    assert not (tmp_path / "export/run_no=3").exists()
    assert all(p.stat().st_mtime_ns == t for p, t in before.items())
    rows = docs.exported_documents(spark, out, 4, 3).collect()
    assert sorted((r._id, r.doc) for r in rows) == sorted(duckdb_rows("SELECT _id, doc FROM user_docs", tables))
    assert {(r.range_no, r.run_no) for r in rows} == {(0, 1), (1, 2), (2, 1), (3, 2)}
    ordered = sorted(rows, key=lambda r: r._id)
    assert [r.range_no for r in ordered] == sorted(r.range_no for r in rows)
