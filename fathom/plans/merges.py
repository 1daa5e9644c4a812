"""Jobs that apply ``doc_changes`` (a change log) to ``user_docs`` (a document collection).

Each job publishes a new snapshot; the base table is never modified in place.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions import docs as D
from fathom.operators import merge as M
from fathom.operators.versions import version_history
from fathom.session import stored, work_folder
from fathom.sources.tables import read_table


def _base(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_docs")


def _changes(spark: SparkSession, root: str, op: str | None = None) -> DataFrame:
    changes = read_table(spark, root, "doc_changes").select("change_id", "_id", "op", "doc")
    return changes.filter(F.col("op") == op) if op else changes


def _apply(spark: SparkSession, root: str, op: str, default_doc: str | None = None) -> DataFrame:
    """Judge the ``op`` changes once into a work table, then build the new collection
    from it; the table cuts the plan, so its two consumers do not recompute the scan."""
    base = _base(spark, root)
    folder = work_folder(spark, f"doc_merge_{op}")
    M.change_outcomes(base, _changes(spark, root, op)).write.parquet(folder)
    return M.apply_outcomes(base, spark.read.parquet(folder), default_doc)


def doc_merge_insert(spark: SparkSession, root: str) -> DataFrame:
    """Add inserted documents; an insert of an existing or already inserted id is rejected."""
    return _apply(spark, root, "insert")


def doc_merge_replace(spark: SparkSession, root: str) -> DataFrame:
    """Replace whole documents by id (creating missing ids); the newest replace wins."""
    return _apply(spark, root, "replace")


def doc_merge_patch(spark: SparkSession, root: str) -> DataFrame:
    """Set named top-level fields of existing documents; patches to missing ids do nothing."""
    return _apply(spark, root, "patch")


def doc_merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Patch existing documents; create a missing id from the change's own document."""
    return _apply(spark, root, "upsert")


DEFAULT_DOC = '{"name": "unknown", "age": 0}'


def doc_merge_upsert_default(spark: SparkSession, root: str, default_doc: str = DEFAULT_DOC) -> DataFrame:
    """Patch existing documents; create a missing id as ``default_doc`` alone."""
    return _apply(spark, root, "upsert", default_doc)


DOC_MERGE_DELETE_SQL = """
SELECT _id, doc FROM user_docs WHERE _id NOT IN (SELECT _id FROM doc_changes WHERE op = 'delete')
"""


def doc_merge_delete(spark: SparkSession, root: str) -> DataFrame:
    """Remove every document named by a delete request; other documents are unchanged."""
    deletes = _changes(spark, root, "delete").select("_id")
    return _base(spark, root).join(deletes, "_id", "left_anti")


def doc_merge_update_expr(spark: SparkSession, root: str, region: str = "月湾区",
                          name: str = "gender", value_json: str = '"男"') -> DataFrame:
    """Set ``name`` to a JSON value on every document of a region, adding it where missing."""
    base = _base(spark, root)
    cond = D.string_equals(D.parse_doc(F.col("doc")), "region", region)
    return M.set_field_where(base, cond, name, value_json)


def doc_changes_apply(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the whole change log in order and publish the new snapshot.

    Under a new folder it writes ``outcomes`` (every distinct change with its outcome,
    written once so the steps below read it instead of recomputing it; this also cuts
    the plan's lineage), ``quarantine`` (invalid changes with their reason), ``snapshot``
    (the new collection) and ``report.json`` (changes per outcome), and returns the
    snapshot read back.
    """
    out = out or work_folder(spark, "doc_changes_apply")
    base, changes = _base(spark, root), _changes(spark, root)
    M.change_outcomes(base, changes).write.parquet(out + "/outcomes")
    outcomes = spark.read.parquet(out + "/outcomes")
    outcomes.filter(F.col("outcome") == "invalid").select("change_id", "_id", "op", "doc", "reason").write.parquet(
        out + "/quarantine")
    M.apply_outcomes(base, outcomes).write.parquet(out + "/snapshot")
    counts = {r["outcome"]: r["n"] for r in M.outcome_counts(outcomes).collect()}
    spark.createDataFrame([json.dumps(counts, sort_keys=True)], "string").coalesce(1).write.text(out + "/report.json")
    return spark.read.parquet(out + "/snapshot")


def doc_merge_report(spark: SparkSession, root: str) -> DataFrame:
    """How each distinct change of the log turned out: ``(outcome, n)``."""
    return M.outcome_counts(M.change_outcomes(_base(spark, root), _changes(spark, root)))


DOC_CHANGES_QUARANTINE_SQL = """
SELECT DISTINCT change_id, _id, op, doc,
  CASE WHEN op NOT IN ('insert', 'replace', 'patch', 'upsert', 'delete') THEN 'unknown_op'
       ELSE 'bad_payload' END AS reason
FROM doc_changes
WHERE op NOT IN ('insert', 'replace', 'patch', 'upsert', 'delete')
   OR (op <> 'delete' AND NOT coalesce(CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' END, false))
"""


def doc_changes_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Change rows that cannot be applied, once per change, with the reason:
    ``unknown_op`` or ``bad_payload`` (a non-delete whose document is not a JSON object)."""
    classified = M.classify_changes(_changes(spark, root))
    return classified.filter(F.col("reason").isNotNull()).select("change_id", "_id", "op", "doc", "reason")


def doc_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Documents that the change log added, removed or changed, with the fields that differ, so that
    copies of the collection can follow."""
    return M.snapshot_diff(_base(spark, root), doc_changes_apply(spark, root), _changes(spark, root))


def doc_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version each document went through, with the changes that began and ended it, so that the
    collection can be audited and read as it stood after any change."""
    base = _base(spark, root)
    outcomes = stored(M.change_outcomes(base, _changes(spark, root)), "change-outcomes")
    return version_history(base, outcomes)
