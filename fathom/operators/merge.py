"""Keyed document maintenance: apply a change log to a collection as a new snapshot.

A collection is ``(_id, doc)`` with ``doc`` a JSON object text. A change is
``(change_id, _id, op, doc)``; changes of one ``_id`` apply in ``change_id`` order:

========  ==========================  =========================
op        id exists                   id missing
========  ==========================  =========================
insert    failed                      inserted (doc = payload)
replace   modified (doc = payload)    inserted (doc = payload)
patch     modified (fields set)       failed
upsert    modified (fields set)       inserted (doc = payload, or a given default)
delete    deleted                     failed
========  ==========================  =========================

Whether an id exists before a change depends only on the newest earlier change that is
not a patch (insert, replace and upsert leave it existing, delete leaves it missing), or
on the base collection when there is none. That one "last value before" per change is
the only ordered computation; it runs as a two-level scan (``last_value_before``), so a
busy id is never sorted in one task. Everything else is aggregation: the newest whole
document write per id, and the newest value of every field set after it.

Documents are handled as ``map<string, variant>`` of top-level fields, which keeps a
JSON null apart from an absent field and keeps every value's JSON type.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.functions.docs import as_field_map, is_object, parse_doc
from fathom.operators.scan import last_value_before
from fathom.session import stored

OPS = ("insert", "replace", "patch", "upsert", "delete")


def classify_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` with ``reason``: null when valid, else why not."""
    distinct = changes.dropDuplicates(["change_id"])
    payload_ok = is_object(parse_doc(F.col("doc")))
    reason = (F.when(~F.coalesce(F.col("op").isin(*OPS), F.lit(False)), F.lit("unknown_op"))
              .when((F.col("op") != "delete") & ~payload_ok, F.lit("bad_payload")))
    return distinct.withColumn("reason", reason)


def change_outcomes(base: DataFrame, changes: DataFrame, bucket_width: int = 4096) -> DataFrame:
    """Every distinct change with ``outcome``: invalid, inserted, modified, deleted or failed.

    ``base`` is ``(_id, ...)``; ``changes`` is the raw log.
    """
    classified = classify_changes(changes)
    valid = classified.filter(F.col("reason").isNull())
    base_ids = base.select("_id", F.lit(True).alias("in_base"))
    exists_after = F.when(F.col("op") == "delete", F.lit(False)).when(F.col("op") != "patch", F.lit(True))
    scanned = last_value_before(valid, "_id", "change_id", exists_after, "prev_exists", bucket_width)
    scanned = scanned.join(base_ids, "_id", "left")
    exists = F.coalesce(F.col("prev_exists"), F.col("in_base"), F.lit(False))
    op = F.col("op")
    outcome = (F.when(op == "insert", F.when(exists, "failed").otherwise("inserted"))
               .when(op == "replace", F.when(exists, "modified").otherwise("inserted"))
               .when(op == "patch", F.when(exists, "modified").otherwise("failed"))
               .when(op == "upsert", F.when(exists, "modified").otherwise("inserted"))
               .when(op == "delete", F.when(exists, "deleted").otherwise("failed")))
    judged = scanned.withColumn("outcome", outcome).drop("prev_exists", "in_base")
    invalid = classified.filter(F.col("reason").isNotNull()).withColumn("outcome", F.lit("invalid"))
    return judged.unionByName(invalid)


def apply_changes(base: DataFrame, changes: DataFrame, default_doc: str | None = None,
                  bucket_width: int = 4096) -> DataFrame:
    """The collection ``(_id, doc)`` after applying every valid change in order.

    ``default_doc`` (JSON text), when given, is the document an upsert creates for a
    missing id instead of its own payload.
    """
    return apply_outcomes(base, change_outcomes(base, changes, bucket_width), default_doc)


def apply_outcomes(base: DataFrame, outcomes: DataFrame, default_doc: str | None = None) -> DataFrame:
    """The collection after the changes judged by ``change_outcomes``."""
    outcomes = outcomes.filter(F.col("outcome") != "invalid")
    fields = as_field_map(F.col("doc"))
    creates_default = (F.col("op") == "upsert") & (F.col("outcome") == "inserted") & F.lit(default_doc is not None)
    whole = outcomes.filter(F.col("outcome").isin("inserted", "deleted") | (F.col("op") == "replace")).select(
        "_id", "change_id",
        F.when(F.col("outcome") == "deleted", F.lit(None))
        .when(creates_default, as_field_map(F.lit(default_doc or "{}")))
        .otherwise(fields).alias("fields"),
        (F.col("outcome") == "deleted").alias("removed"))
    resets = whole.groupBy("_id").agg(F.max_by(F.struct("change_id", "fields", "removed"), "change_id").alias("r"))

    sets = outcomes.filter((F.col("outcome") == "modified") & F.col("op").isin("patch", "upsert"))
    reset_ids = stored(whole.groupBy("_id").agg(F.max("change_id").alias("reset_id")), "document-resets")
    sets = sets.join(reset_ids, "_id", "left").filter(
        F.col("reset_id").isNull() | (F.col("change_id") > F.col("reset_id")))
    entries = sets.select("_id", "change_id", F.explode(fields).alias("key", "value"))
    newest = entries.groupBy("_id", "key").agg(F.max_by("value", "change_id").alias("value"))
    patches = newest.groupBy("_id").agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("patch"))

    start = base.select("_id", as_field_map(F.col("doc")).alias("base_fields"))
    state = start.join(resets, "_id", "full").join(patches, "_id", "left")
    fields_now = (F.when(F.col("r").isNull(), F.col("base_fields"))
                  .when(F.col("r.removed"), F.lit(None))
                  .otherwise(F.col("r.fields")))
    merged = F.when(F.col("patch").isNull(), fields_now).otherwise(
        F.map_zip_with(fields_now, F.col("patch"), lambda k, old, new: F.coalesce(new, old)))
    alive = state.select("_id", merged.alias("m")).filter(F.col("m").isNotNull())
    return alive.select("_id", F.to_json("m").alias("doc"))


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """``(outcome, n)`` for every outcome that occurs."""
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))


def set_field_where(base: DataFrame, cond, name: str, value_json: str) -> DataFrame:
    """Set top-level field ``name`` to a JSON value on every document matching ``cond``,
    adding it where missing; other documents are unchanged."""
    update = F.create_map(F.lit(name), parse_doc(F.lit(value_json)))
    fields = as_field_map(F.col("doc"))
    changed = F.to_json(F.map_zip_with(fields, update, lambda k, old, new: F.coalesce(new, old)))
    return base.select("_id", F.when(cond, changed).otherwise(F.col("doc")).alias("doc"))


def same_value(a: object, b: object) -> bool:
    """Whether two parsed JSON values are equal; numbers, parsed as ``Decimal``, count by value."""
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same_value(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(same_value, a, b))
    return type(a) is type(b) and a == b


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def parse(text: str | None) -> dict:
        return json.loads(text, parse_int=Decimal, parse_float=Decimal) if text is not None else {}

    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            old, new = parse(row["before"]), parse(row["after"])
            fields = sorted(k for k in old.keys() | new.keys() if k not in old or k not in new or not same_value(old[k], new[k]))
            change = "added" if row["before"] is None else "removed" if row["after"] is None else "changed"
            if fields or change != "changed":
                rows.append((row["_id"], change, fields))
        ids, changes, fields = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.string()), pa.array(changes, pa.string()), pa.array(fields, pa.list_(pa.string()))],
            ["_id", "change", "fields"])


def snapshot_diff(before: DataFrame, after: DataFrame, touched: DataFrame) -> DataFrame:
    """``(_id, change, fields)``: how the documents named in ``touched(_id)`` differ between two snapshots.

    ``change`` is added, removed or changed, and ``fields`` the sorted names of the top-level fields
    that differ. Only touched documents are shuffled and parsed. The order of keys and the spelling
    of numbers do not count; an explicit null differs from an absent field.
    """
    old, new = (docs.select("_id", F.col("doc").alias(name)).join(touched, "_id", "left_semi")
                for docs, name in ((before, "before"), (after, "after")))
    return old.join(new, "_id", "full").mapInArrow(_differences, "_id string, change string, fields array<string>")
