"""Property tests: the distributed building blocks agree with brute-force Python on
random inputs, whatever the partitioning and however small the scan buckets."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from fathom.operators import merge as M
from fathom.operators.ranking import positions_in_groups
from fathom.operators.scan import last_value_before
from tests.model_merge import replay

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.sampled_from(["hot", "hot", "hot", "k1", "k2", "k3"])


@SETTINGS
@given(rows=st.lists(st.tuples(keys, st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=60),
       width=st.integers(1, 7), parts=st.integers(1, 6))
def test_last_value_before_matches_scan(spark, rows, width, parts):
    data = [(k, i, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, o bigint, v int").repartition(parts)
    got = {(r.k, r.o): r.prev for r in last_value_before(df, "k", "o", F.col("v"), "prev", width).collect()}
    want, last = {}, {}
    for k, o, v in data:
        want[(k, o)] = last.get(k)
        if v is not None:
            last[k] = v
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(keys, st.integers(0, 20)), min_size=1, max_size=80), parts=st.integers(1, 6))
def test_positions_in_groups_match_sort(spark, rows, parts):
    data = [(k, v, i) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, v int, id int").repartition(parts)
    got = {r.id: r.pos for r in positions_in_groups(df, "k", [F.col("v").asc(), F.col("id").asc()], n_ranges=4).collect()}
    want = {}
    for k in {r[0] for r in data}:
        for pos, row in enumerate(sorted((r for r in data if r[0] == k), key=lambda r: (r[1], r[2]))):
            want[row[2]] = pos
    assert got == want


ops = st.sampled_from(["insert", "replace", "patch", "upsert", "delete", "merge"])
docs = st.sampled_from([json.dumps({"a": 1}), json.dumps({"a": None}), json.dumps({"b": [2]}), "{bad", None, "[1]"])
ids = st.sampled_from(["hot", "hot", "x", "y", "new"])


@SETTINGS
@given(log=st.lists(st.tuples(ids, ops, docs), min_size=1, max_size=40), copies=st.integers(0, 5),
       width=st.integers(1, 6), parts=st.integers(1, 5))
def test_apply_changes_matches_sequential_model(spark, log, copies, width, parts):
    # Made-up documents and change requests.
    base = {"hot": json.dumps({"a": 0, "keep": True}), "x": json.dumps({"z": "x"})}
    changes = [(i + 1, _id, op, doc) for i, (_id, op, doc) in enumerate(log)]
    changes += changes[:copies]
    want, outcomes = replay(base, changes)
    bdf = spark.createDataFrame(list(base.items()), "_id string, doc string")
    cdf = spark.createDataFrame(changes, "change_id bigint, _id string, op string, doc string").repartition(parts)
    got = {r._id: json.loads(r.doc) for r in M.apply_changes(bdf, cdf, bucket_width=width).collect()}
    assert got == want
    judged = {r.change_id: r.outcome for r in M.change_outcomes(bdf, cdf, bucket_width=width).collect()}
    assert judged == outcomes


kv_ops = st.sampled_from(["sadd", "sadd", "srem", "del", "zadd", "zrem"])
members = st.sampled_from(["m1", "m2", "M1", "m3"])
