"""Key-value log rollups against DuckDB and against a sequential replay."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F


LOG_SCHEMA = "key string, seq bigint, op string, field string, value string, score double"


def _replay(ops):
    """Sequential model of a string store, applied in seq order."""
    state = {}
    for key, _seq, op, value in sorted(set(ops), key=lambda r: r[1]):
        if op == "set":
            state[key] = value
        elif op == "append":
            state[key] = state.get(key, "") + value
        elif op == "del":
            state.pop(key, None)
    return state


def test_positions_without_exchange_reuse(spark):
    from fathom.operators.ranking import positions_in_groups

    df = spark.range(0, 300, 1, 5).select((F.col("id") % 3).cast("string").alias("g"), (F.col("id") * 7 % 300).alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = positions_in_groups(df, "g", [F.col("v").asc()], n_ranges=4).collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    for g in ("0", "1", "2"):
        rows = sorted((r.pos, r.v) for r in got if r.g == g)
        assert [p for p, _ in rows] == list(range(100))
        assert [v for _, v in rows] == sorted(v for _, v in rows)
