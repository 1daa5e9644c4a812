"""Every version a document went through, from a collection and its change log.

A document's content after a change depends on all changes before it, so the changes of one ``_id``
have to be replayed in order. A busy id is cut into buckets of consecutive changes. First each bucket
is summed up as one effect, then these few sums are replayed to find the document that every bucket
starts from, and at last all buckets are replayed in parallel. Tasks read sorted rows one after the
other and hold one document at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fathom.functions.docs import as_field_map
from fathom.operators.merge import same_value
from fathom.session import stored

# An effect on a document: the whole new document, its removal, or fields to set. Fields map names to JSON texts.
WHOLE, GONE, FIELDS = "whole", "gone", "fields"
Effect = tuple[str, dict[str, str]]
NOTHING: Effect = (FIELDS, {})

EFFECTS = "_id string, bucket bigint, change_id bigint, kind string, fields map<string,string>"
EVENTS = "_id string, change_id bigint, doc string"
BATCH_ROWS = 500


def _then(first: Effect, second: Effect) -> Effect:
    """The one effect that equals ``first`` followed by ``second``."""
    if second[0] != FIELDS:
        return second
    return first if first[0] == GONE else (first[0], first[1] | second[1])


def _same_content(old: dict[str, str], new: dict[str, str]) -> bool:
    def parse(text: str) -> object:
        return json.loads(text, parse_int=Decimal, parse_float=Decimal)

    return old.keys() == new.keys() and all(v == new[k] or same_value(parse(v), parse(new[k])) for k, v in old.items())


def _by_key(batches: Iterator[pa.RecordBatch], *key: str) -> Iterator[tuple[tuple, Iterator[dict]]]:
    rows = (row for batch in batches for part in range(0, len(batch), BATCH_ROWS)
            for row in batch.slice(part, BATCH_ROWS).to_pylist())
    return groupby(rows, lambda row: tuple(row[k] for k in key))


def _effect(row: dict) -> Effect:
    return row["kind"], dict(row["fields"] or ())


def _as_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, BATCH_ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


_EFFECT_SCHEMA = pa.schema([("_id", pa.string()), ("bucket", pa.int64()), ("change_id", pa.int64()), ("kind", pa.string()),
                            ("fields", pa.map_(pa.string(), pa.string()))])
_EVENT_SCHEMA = pa.schema([("_id", pa.string()), ("change_id", pa.int64()), ("doc", pa.string())])


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One effect for each bucket of a document."""
    def rows() -> Iterator[tuple]:
        for (key, bucket), changes in _by_key(batches, "_id", "bucket"):
            total = NOTHING
            for row in changes:
                total = _then(total, _effect(row))
            yield key, bucket, None, total[0], list(total[1].items())
    return _as_batches(rows(), _EFFECT_SCHEMA)


def _starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What stands before each bucket of a document."""
    def rows() -> Iterator[tuple]:
        for (key,), buckets in _by_key(batches, "_id"):
            state = NOTHING
            for row in buckets:
                yield key, row["bucket"], None, state[0], list(state[1].items())
                state = _then(state, _effect(row))
    return _as_batches(rows(), _EFFECT_SCHEMA)


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The changes that give a document other content, with the new document, or null if it is removed."""
    def rows() -> Iterator[tuple]:
        for (key, _), changes in _by_key(batches, "_id", "bucket"):
            state = _effect(next(changes))
            for row in changes:
                before, state = state, _then(state, _effect(row))
                if state[0] == WHOLE and not (before[0] == WHOLE and _same_content(before[1], state[1])):
                    yield key, row["change_id"], "{" + ",".join(f"{json.dumps(k)}:{v}" for k, v in state[1].items()) + "}"
                elif state[0] == GONE and before[0] == WHOLE:
                    yield key, row["change_id"], None
    return _as_batches(rows(), _EVENT_SCHEMA)


def version_history(base: DataFrame, outcomes: DataFrame, bucket_width: int = 4096) -> DataFrame:
    """``(_id, version, from_change, to_change, doc)``: every version of every document.

    ``base(_id, doc)`` is the collection before the first change and ``outcomes`` the log as judged by
    ``change_outcomes``. A version begins with ``from_change`` (null: with the collection) and ends with
    ``to_change`` (null: it still stands). A change that leaves the content equal as JSON begins none.
    Versions of an ``_id`` count from 1 and go on after a deletion.
    """
    texts = F.transform_values(as_field_map(F.col("doc")), lambda _, value: F.to_json(value))
    creates = F.col("outcome").eqNullSafe("inserted") | F.col("op").eqNullSafe("replace")
    changes = outcomes.filter(F.col("outcome").isin("inserted", "modified", "deleted")).select(
        "_id", F.floor(F.col("change_id") / bucket_width).alias("bucket"), "change_id",
        F.when(F.col("outcome") == "deleted", GONE).when(creates, WHOLE).otherwise(FIELDS).alias("kind"),
        F.when(F.col("outcome") != "deleted", texts).alias("fields"))
    # The collection itself is a bucket of one change that comes before all others.
    first = base.select("_id", F.lit(None).cast("bigint").alias("bucket"), F.lit(None).cast("bigint").alias("change_id"),
                        F.lit(WHOLE).alias("kind"), texts.alias("fields")).filter(F.col("fields").isNotNull())
    effects = stored(first.unionByName(changes), "document-effects")

    sums = (effects.repartition("_id", "bucket").sortWithinPartitions("_id", "bucket", "change_id")
            .mapInArrow(_sum_up, EFFECTS))
    starts = sums.repartition("_id").sortWithinPartitions("_id", "bucket").mapInArrow(_starts, EFFECTS)
    both = effects.withColumn("is_change", F.lit(True)).unionByName(starts.withColumn("is_change", F.lit(False)))
    events = stored(both.repartition("_id", "bucket").sortWithinPartitions("_id", "bucket", "is_change", "change_id")
                    .drop("is_change").mapInArrow(_replay, EVENTS), "document-events")

    # Numbered without the documents, so that a busy id's documents never meet in one task.
    order = Window.partitionBy("of").orderBy("from_change")
    numbers = events.select(F.col("_id").alias("of"), F.col("change_id").alias("from_change"),
                            F.col("doc").isNotNull().alias("stands"))
    numbers = numbers.select("*", F.lead("from_change").over(order).alias("to_change"),
                             F.count_if("stands").over(order).alias("version")).filter("stands")
    return (events.join(numbers, (F.col("_id") == F.col("of")) & F.col("change_id").eqNullSafe(F.col("from_change")))
            .select("_id", "version", "from_change", "to_change", "doc"))
