"""Document change-log jobs against a sequential model of the same rules."""

from __future__ import annotations

import collections
import json
import random

import pytest

from fathom.operators import merge as M
from fathom.operators.versions import version_history
from fathom.plans import merges as P
from tests.model_merge import replay
from tests.oracle import assert_same


def _load(spark, root):
    base = {r._id: r.doc for r in spark.read.parquet(f"{root}/user_docs.parquet").collect()}
    changes = [tuple(r) for r in spark.read.parquet(f"{root}/doc_changes.parquet")
               .select("change_id", "_id", "op", "doc").collect()]
    return base, changes


def _as_docs(df):
    return {r._id: json.loads(r.doc) for r in df.collect()}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("op", ["insert", "replace", "patch", "upsert"])
def test_single_op_merges(spark, data_dir, which, op):
    root = f"{data_dir}/{which}"
    base, changes = _load(spark, root)
    want, _ = replay(base, [c for c in changes if c[2] == op])
    fn = {"insert": P.doc_merge_insert, "replace": P.doc_merge_replace, "patch": P.doc_merge_patch,
          "upsert": P.doc_merge_upsert}[op]
    assert _as_docs(fn(spark, root)) == want


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_upsert_default(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    base, changes = _load(spark, root)
    want, _ = replay(base, [c for c in changes if c[2] == "upsert"], default=json.loads(P.DEFAULT_DOC))
    assert _as_docs(P.doc_merge_upsert_default(spark, root)) == want


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_apply_and_report(spark, data_dir, which, tmp_path):
    root = f"{data_dir}/{which}"
    base, changes = _load(spark, root)
    want, outcomes = replay(base, changes)
    assert _as_docs(P.doc_changes_apply(spark, root, out=str(tmp_path / "apply"))) == want
    got = {r.outcome: r.n for r in P.doc_merge_report(spark, root).collect()}
    assert got == dict(collections.Counter(outcomes.values()))
    assert (tmp_path / "apply" / "quarantine").exists() and (tmp_path / "apply" / "report.json").exists()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_delete(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    assert_same(P.doc_merge_delete(spark, root), P.DOC_MERGE_DELETE_SQL, root)


def test_update_expr(spark, sf001):
    base, _ = _load(spark, sf001)
    want = {}
    for k, v in base.items():
        d = json.loads(v)
        if d.get("region") == "月湾区":
            d["gender"] = "男"
        want[k] = d
    assert _as_docs(P.doc_merge_update_expr(spark, sf001)) == want


def test_random_logs_and_hot_id(spark):
    # Made-up documents and change requests, with one busy id spanning many scan buckets.
    rnd = random.Random(11)
    base = {f"id{i}": json.dumps({"a": i, "n": None}) for i in range(6)}
    changes = []
    for cid in range(1, 700):
        _id = "hot" if rnd.random() < 0.5 else f"id{rnd.randint(0, 9)}"
        op = rnd.choice(["insert", "replace", "patch", "upsert", "delete", "Patch"])
        doc = rnd.choice([json.dumps({"a": cid}), json.dumps({"b": None}), json.dumps({"c": [cid]}), "{bad", None])
        changes.append((cid, _id, op, doc))
    changes += changes[:40]
    want, outcomes = replay(base, changes)
    bdf = spark.createDataFrame(list(base.items()), "_id string, doc string")
    cdf = spark.createDataFrame(changes, "change_id bigint, _id string, op string, doc string").repartition(5)
    assert _as_docs(M.apply_changes(bdf, cdf, bucket_width=16)) == want
    got = {r.change_id: r.outcome for r in M.change_outcomes(bdf, cdf, bucket_width=16).collect()}
    assert got == outcomes


def test_snapshot_diff(spark):
    before = {"same": '{"a": 1, "b": {"x": 25, "y": [1, 2]}}', "gone": '{"b": 1, "a": null}', "order": '{"a": [1, 2]}',
              "fields": '{"keep": 1, "drop": 1, "kind": 25, "null": null, "text": "A"}', "untouched": '{"a": 1}'}
    after = {"same": '{"b": {"y": [1.0, 2e0], "x": 25.0}, "a": 1}', "new": "{}", "order": '{"a": [2, 1]}',
             "fields": '{"keep": 1, "add": 1, "kind": "25", "text": "a"}', "untouched": '{"a": 2}'}
    old, new = (spark.createDataFrame(list(docs.items()), "_id string, doc string") for docs in (before, after))
    touched = spark.createDataFrame([(i,) for i in ["same", "gone", "order", "fields", "new", "new", "never"]], "_id string")
    assert {r._id: (r.change, r.fields) for r in M.snapshot_diff(old, new, touched).collect()} == {
        "gone": ("removed", ["a", "b"]), "new": ("added", []), "order": ("changed", ["a"]),
        "fields": ("changed", ["add", "drop", "kind", "null", "text"])}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_snapshot_diff_of_the_change_log(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    base, changes = _load(spark, root)
    before = {i: json.loads(doc) for i, doc in base.items()}
    after = _as_docs(P.doc_changes_apply(spark, root))
    want = {}
    for i in {c[1] for c in changes}:
        old, new = before.get(i, {}), after.get(i, {})
        fields = sorted(k for k in old.keys() | new.keys() if k not in old or k not in new or old[k] != new[k]
                        or isinstance(old[k], bool) != isinstance(new[k], bool))
        if fields or (i in before) != (i in after):
            want[i] = ("added" if i not in before else "removed" if i not in after else "changed", fields)
    assert {r._id: (r.change, r.fields) for r in P.doc_snapshot_diff(spark, root).collect()} == want


def versions(base: dict[str, str], changes: list[tuple]) -> dict[tuple, tuple]:
    """The versions of every document, by applying one change after the other."""
    now = {i: json.loads(doc) for i, doc in base.items()}
    count = collections.Counter(dict.fromkeys(base, 1))
    found = {(i, 1): (None, None, doc) for i, doc in now.items()}
    for change in sorted({c[0]: c for c in reversed(changes)}.values()):
        change_id, i = change[:2]
        before = now.get(i)
        after = replay({i: json.dumps(before)} if i in now else {}, [change])[0].get(i)
        if after == before:
            continue
        if before is not None:
            found[i, count[i]] = (found[i, count[i]][0], change_id, before)
        if after is None:
            del now[i]
        else:
            count[i] += 1
            now[i], found[i, count[i]] = after, (change_id, None, after)
    return found


def _found_versions(df) -> dict[tuple, tuple]:
    rows = df.collect()
    found = {(r._id, r.version): (r.from_change, r.to_change, json.loads(r.doc)) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_version_history(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    found = _found_versions(P.doc_version_history(spark, root))
    assert found == versions(*_load(spark, root))
    assert {i: doc for (i, _), (_, end, doc) in found.items() if end is None} == _as_docs(P.doc_changes_apply(spark, root))


def test_versions_of_a_busy_document(spark):
    # Made-up documents and change requests; one id is written in many scan buckets.
    rnd = random.Random(5)
    base = {"hot": '{"a": 1}', "idle": '{"q\\"uote": 1.10, "big": 123456789012345678901}', "gone": "{}"}
    docs = ['{"a": 1}', '{"a": 1.0}', '{"a": 2, "b": null}', '{"b": null}', '{"c": {"x": [1, "z"]}}', "{}", "[1]", None]
    changes = [(i, rnd.choice(["hot", "hot", "hot", "gone", "new"]),
                rnd.choice(["insert", "replace", "patch", "patch", "upsert", "delete"]), rnd.choice(docs)) for i in range(600)]
    bdf = spark.createDataFrame(list(base.items()), "_id string, doc string")
    cdf = spark.createDataFrame(changes + changes[:30], "change_id bigint, _id string, op string, doc string").repartition(5)
    found = _found_versions(version_history(bdf, M.change_outcomes(bdf, cdf), bucket_width=16))
    assert found == versions(base, changes)
    assert version_history(bdf.limit(0), M.change_outcomes(bdf, cdf).limit(0)).collect() == []
