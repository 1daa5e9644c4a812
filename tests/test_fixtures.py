"""Small worked examples with known answers: joins, documents, search records, merged
Parquet folders, cells and streams, each written as tables under a scratch root and
run through the same jobs that serve the full tables."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from fathom.operators import cells as C
from fathom.plans import docs as DOCS
from fathom.plans import employees as EMP
from fathom.plans import search as SEARCH
from fathom.streaming import sinks
from fathom.streaming import sources as SRC
from fathom.streaming import words as W

NOW = {"availableNow": True}


def scratch_root(spark, tables: dict) -> str:
    root = tempfile.mkdtemp(prefix="fixture-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def staff_root(spark):
    emp = [(11, "Orla", 1, "welder", 5200, 31), (12, "Pim", 1, "driver", 4100, None), (13, "Quill", 3, "cook", 2600, 45),
           (14, "Rhea", 4, "cook", 3900, 28), (15, "Sol", 9, "welder", 3300, 52), (16, "Tam", None, "driver", 2800, 39)]
    dept = [(1, "Workshop"), (3, "Canteen"), (4, "Depot"), (5, "Archive"), (6, "Garden")]
    return scratch_root(spark, {
        "employees": (emp, "emp_no bigint, emp_name string, dept_no int, job string, salary int, age bigint"),
        "departments": (dept, "dept_no int, dept_name string")})


def test_join_row_counts(spark, staff_root):
    counts = {name: fn(spark, staff_root).count() for name, fn in [
        ("inner", EMP.emp_dept_inner), ("full", EMP.emp_dept_full), ("left", EMP.emp_dept_left),
        ("right", EMP.emp_dept_right), ("semi", EMP.emp_dept_semi), ("anti", EMP.emp_dept_anti),
        ("cross_on", EMP.emp_dept_cross_on), ("natural", EMP.emp_dept_natural)]}
    assert counts == {"inner": 4, "full": 8, "left": 6, "right": 6, "semi": 4, "anti": 2, "cross_on": 4, "natural": 4}
    assert sorted(r.emp_name for r in EMP.emp_dept_anti(spark, staff_root).collect()) == ["Sol", "Tam"]
    assert len(EMP.emp_dept_natural(spark, staff_root).columns) == 7


@pytest.fixture(scope="module")
def docs_root(spark):
    # Documents made up for the test: the first has its age as text and no dates.
    def doc(name, age, region, born=None):
        dates = {"birthday": born, "createTime": {"$date": born.replace(" ", "T") + "Z"}} if born else {}
        return json.dumps({"region": region, "age": age, "name": name, "info": {"name": name}, **dates})

    rows = [("k1", doc("Ada", "41", "Harbour")), ("k2", doc("Bo", 17, "Hill", "2001-03-04 05:06:07")),
            ("k3", doc("Cy", 33, "Harbour", "2001-03-04 05:40:00")), ("k4", doc("Di", 41, "Harbour", "2004-07-01 00:00:00")),
            ("k5", doc("Ed", 33.5, "Marsh", "2010-12-31 23:59:59")), ("k6", doc("Flo", 40, "Hill", "2012-02-29 12:00:00"))]
    return scratch_root(spark, {"user_docs": (rows, "_id string, doc string")})


def ids(df):
    return sorted(r._id for r in df.collect())


def test_document_filters(spark, docs_root):
    # The text age "41" never matches a number.
    assert ids(DOCS.doc_filter_age_range(spark, docs_root, 33, 41)) == ["k3", "k4", "k5", "k6"]
    assert ids(DOCS.doc_filter_region_age(spark, docs_root, "Harbour", 41)) == ["k4"]
    assert ids(DOCS.doc_filter_not_equal(spark, docs_root, "Harbour")) == ["k2", "k5", "k6"]
    span = ("2001-03-04 05:40:00", "2010-12-31 23:59:59")
    assert ids(DOCS.doc_birthday_text_range(spark, docs_root, *span)) == ["k3", "k4", "k5"]
    assert ids(DOCS.doc_create_time_range(spark, docs_root, *span)) == ["k3", "k4"]
    assert ids(DOCS.doc_birthday_regex(spark, docs_root, "2001-03-04 05:")) == ["k2", "k3"]
    counts = {r.region: r.n for r in DOCS.docs_count_by_region(spark, docs_root).collect()}
    assert counts == {"Harbour": 3, "Hill": 2, "Marsh": 1}
    page = DOCS.docs_page_by_id(spark, docs_root, 1, 3).orderBy("pos").collect()
    assert [r._id for r in page] == ["k5", "k4", "k3"]


def test_document_without_one_field(spark, docs_root):
    before = {r._id: json.loads(r.doc) for r in spark.read.parquet(f"{docs_root}/user_docs.parquet").collect()}
    after = {r._id: json.loads(r.doc) for r in DOCS.doc_project_exclude(spark, docs_root).collect()}
    assert after == {i: {k: v for k, v in doc.items() if k != "name"} for i, doc in before.items()}


@pytest.fixture(scope="module")
def search_root(spark):
    rows = [("p1", 1, "Mona", "64", ["oak"], None, None, None), ("p2", 2, "Mona", " 19 ", None, None, None, None),
            ("p3", 3, "Nils", "19", [], None, None, None), ("p4", 4, "Olga", "19", None, None, None, None),
            ("p5", 5, "Nils", "7", None, None, None, None), ("p6", 6, "Mona", "x", None, None, None, None),
            ("p7", 7, "Olga", "64", None, None, None, None)]
    schema = ("_id string, id bigint, name string, age string, tags array<string>, birthday string, "
              "gender string, address string")
    return scratch_root(spark, {"search_docs": (rows, schema)})


def test_search_facets_and_range(spark, search_root):
    facets = {(r.facet, r.value): r.n for r in SEARCH.search_facets(spark, search_root).collect()}
    assert facets == {("age", "19"): 3, ("age", "64"): 2, ("age", "7"): 1,
                      ("name", "Mona"): 3, ("name", "Nils"): 2, ("name", "Olga"): 2}
    ranked = [r.value for r in SEARCH.search_facets(spark, search_root).filter("facet = 'age'").orderBy("rank").collect()]
    assert ranked == ["19", "64", "7"]
    assert sorted(r.name for r in SEARCH.search_age_range(spark, search_root, 20, 100).collect()) == ["Mona", "Olga"]


def test_cell_deletes_null_fields(spark):
    rows = []
    for key in ("001", "002"):
        for fam, qual in [("info", "username"), ("info", "gender"), ("info", "birthday"),
                          ("contact", "phone"), ("contact", "email"), ("contact", "address")]:
            rows.append((key, fam, qual, 1, "Put", f"{key}-{qual}"))
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, version bigint, "
                                        "kind string, value string")
    columns = [("info", "username"), ("contact", "phone"), ("contact", "email"), ("contact", "address")]
    puts = C.visible_puts(cells)

    def row_001(deletes):
        req = spark.createDataFrame(deletes, "row_key string, family string, qualifier string")
        got = C.to_rows(C.apply_deletes(puts, req), columns).filter("row_key = '001'").collect()
        return got[0].asDict() if got else None

    assert row_001([("001", "contact", "email")])["contact_email"] is None
    assert row_001([("001", "contact", "email")])["contact_phone"] == "001-phone"
    fam = row_001([("001", "contact", None)])
    assert (fam["contact_phone"], fam["contact_email"], fam["contact_address"]) == (None, None, None)
    assert row_001([("001", None, None)]) is None


def test_stream_goldens(spark):
    base = tempfile.mkdtemp(prefix="stream-golden-")
    src = base + "/in"
    os.makedirs(src)
    for bid, line in [(0, "hello hello a"), (1, "hello b b")]:
        path = f"{src}/batch-{bid}.txt"
        with open(path, "w") as f:
            f.write(line + "\n")
        os.utime(path, (1_700_000_000 + bid, 1_700_000_000 + bid))
    sinks.run_to_end(W.start_batch_word_counts(SRC.text_files(spark, src, max_files=1), base + "/c", base + "/c_ck", NOW))
    assert sorted(tuple(r) for r in W.batch_counts_result(spark, base + "/c").collect()) == \
        [(0, "a", 1), (0, "hello", 2), (1, "b", 2), (1, "hello", 1)]
    seeds = W.seed_table(spark, {"hello": 1, "world": 1})
    sinks.run_to_end(W.start_running_counts(SRC.text_files(spark, src, max_files=1), seeds, base + "/r",
                                            base + "/r_ck", NOW))
    assert sorted(tuple(r) for r in W.running_counts_result(spark, base + "/r").collect()) == \
        [(0, "a", 1), (0, "hello", 2), (0, "hello", 3), (1, "b", 1), (1, "b", 2), (1, "hello", 4)]
    sinks.run_to_end(W.start_blocklist_counts(SRC.text_files(spark, src, max_files=1), ["a", "b", "c"], base + "/b",
                                              base + "/b_ck", NOW))
    rows = W.blocklist_result(spark, base + "/b").collect()
    assert sorted((r.batch_id, r.n) for r in rows if r.kind == "dropped") == [(0, 1), (1, 3)]
    assert sorted((r.batch_id, r.word, r.n) for r in rows if r.kind == "word") == [(0, "hello", 2), (1, "hello", 1)]
