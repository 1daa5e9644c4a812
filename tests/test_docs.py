"""Document filters and projections against DuckDB's JSON functions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fathom.functions import docs as D
from fathom.plans import docs as P
from tests.oracle import assert_same

CASES = [
    (P.doc_ingest, P.DOC_INGEST_SQL),
    (P.doc_filter_region_age, P.DOC_FILTER_REGION_AGE_SQL),
    (P.doc_filter_age_range, P.DOC_FILTER_AGE_RANGE_SQL),
    (P.doc_filter_any, P.DOC_FILTER_ANY_SQL),
    (P.doc_filter_in_not_in, P.DOC_FILTER_IN_NOT_IN_SQL),
    (P.doc_field_checks, P.DOC_FIELD_CHECKS_SQL),
    (P.doc_birthday_regex, P.DOC_BIRTHDAY_REGEX_SQL),
    (P.doc_birthday_text_range, P.DOC_BIRTHDAY_TEXT_RANGE_SQL),
    (P.doc_create_time_range, P.DOC_CREATE_TIME_RANGE_SQL),
    (P.doc_project_fields, P.DOC_PROJECT_FIELDS_SQL),
    (P.docs_count_by_region, P.DOCS_COUNT_BY_REGION_SQL),
    (P.docs_page_by_id, P.DOCS_PAGE_BY_ID_SQL),
    (P.docs_page_after_key, P.DOCS_PAGE_AFTER_KEY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_against_duckdb(spark, data_dir, which, fn, sql):
    root = f"{data_dir}/{which}"
    assert_same(fn(spark, root), sql, root)


def test_export_key_ranges(spark, sf001, tmp_path):
    got = P.docs_export_key_ranges(spark, sf001, 8, out=str(tmp_path / "ranges")).collect()
    base = spark.read.parquet(f"{sf001}/user_docs.parquet").collect()
    assert sorted((r._id, r.doc) for r in got) == sorted((r._id, r.doc) for r in base)
    bounds = {}
    for r in got:
        lo, hi = bounds.get(r.range_no, (r._id, r._id))
        bounds[r.range_no] = (min(lo, r._id), max(hi, r._id))
    ordered = [bounds[k] for k in sorted(bounds)]
    assert all(a[1] < b[0] for a, b in zip(ordered, ordered[1:]))
    for d in (tmp_path / "ranges").iterdir():
        if d.name.startswith("range_no="):
            for f in d.glob("*.parquet"):
                ids = [r._id for r in spark.read.parquet(str(f)).collect()]
                assert ids == sorted(ids)


def test_page_after_key_visits_everything(spark):
    ids = [f"{i:03d}" for i in range(37)]
    df = spark.createDataFrame([(i, "{}") for i in ids], "_id string, doc string")
    from fathom.operators.relational import page_after_key
    seen, after = [], ""
    while True:
        rows = page_after_key(df, "_id", after, 10).orderBy("pos").collect()
        if not rows:
            break
        seen += [r._id for r in rows]
        after = rows[-1]._id
    assert seen == ids


def test_mixed_types(spark):
    # Made-up documents covering absent, null, text and numeric ages.
    docs = ['{"age": 28, "region": "r"}', '{"age": "28", "region": "r"}', '{"age": 28.0}',
            '{"age": null}', '{}', '{"age": 28.5}', 'not json']
    df = spark.createDataFrame([(str(i), d) for i, d in enumerate(docs)], "_id string, doc string")
    v = D.parse_doc(F.col("doc"))
    got = df.select("_id", D.number_equals(v, "age", 28).alias("eq"), D.value_kind(v, "age").alias("k"),
                    D.present(v, "age").alias("p")).orderBy("_id").collect()
    assert [r.eq for r in got] == [True, False, True, False, False, False, False]
    assert [r.k for r in got] == ["number", "string", "number", "null", "absent", "number", "absent"]
    assert [r.p for r in got] == [True, True, True, True, False, True, False]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_pages_cover_the_collection(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    assert_same(P.docs_pages(spark, root), P.DOCS_PAGES_SQL, root)


def test_export_ranges_split_over_tasks_stay_ordered(spark, sf001, tmp_path):
    out = tmp_path / "split"
    got = P.docs_export_key_ranges(spark, sf001, 8, out=str(out), tasks_per_range=3).collect()
    assert sorted(r._id for r in got) == sorted(r._id for r in spark.read.parquet(f"{sf001}/user_docs.parquet").collect())
    assert {r.range_no for r in got} == set(range(8))
    previous_max = None
    for i in range(8):
        files = sorted((out / f"range_no={i}").glob("*.parquet"))
        ids = [r._id for f in files for r in spark.read.parquet(str(f)).collect()]
        assert ids == sorted(ids)
        if previous_max is not None and ids:
            assert previous_max < ids[0]
        previous_max = ids[-1] if ids else previous_max
