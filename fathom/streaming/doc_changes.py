"""Apply a document change log, arriving as a stream, to a collection snapshot.

The collection is kept in buckets by ``_id``, each with a full copy and the later versions of its
documents. A micro-batch reads only the buckets its changes fall into and writes only the documents they
touch, as they are afterwards, into its own epoch folder; a deleted document has a null ``doc``. When a
bucket has gathered ``compact_every`` such writes, the next micro-batch that touches it writes
the whole bucket instead, which bounds what has to be read. The others stay as they are.

The progress record names the epochs that make up each bucket and the highest ``change_id`` applied so
far. A replayed micro-batch starts from the same record and overwrites its own folder, so it is
applied once; a copy of an already applied change (``change_id`` not above the highest applied)
is skipped, which needs the log to arrive in ``change_id`` order.

The changes of one micro-batch are applied with the batch rules of
``fathom.operators.merge``, so the final snapshot equals applying the whole log at once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import merge as M
from fathom.streaming import sinks

CHANGE_SCHEMA = "change_id bigint, _id string, op string, doc string, changed_at timestamp"
PROGRESS_SCHEMA = "max_change_id bigint, buckets int, epochs map<int, array<bigint>>"
VERSION_SCHEMA = "_id string, doc string, epoch bigint, bucket int"
BASE_EPOCH = -1


def _with_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64("_id"), F.lit(buckets)).cast("int"))


def _state(spark: SparkSession, out: str, epoch: int) -> dict:
    """The progress record that ``epoch`` left."""
    path = sinks.epoch_path(f"{out}/{sinks.PROGRESS}", epoch)
    return spark.read.schema(PROGRESS_SCHEMA).parquet(path).first().asDict()


def save_base(base: DataFrame, out: str, buckets: int) -> None:
    """Store the starting collection as the first full copy of every bucket, unless that is done already."""
    spark = base.sparkSession
    if sinks.path_exists(spark, sinks.epoch_path(f"{out}/{sinks.PROGRESS}", BASE_EPOCH) + "/_SUCCESS"):
        return
    rows = _with_bucket(base.select("_id", "doc"), buckets)
    sinks.write_epoch(rows.hint("rebalance", "bucket"), out, BASE_EPOCH, ["bucket"])
    filled = spark.read.schema(VERSION_SCHEMA).parquet(out).filter(F.col("epoch") == BASE_EPOCH).select("bucket").distinct()
    sinks.write_progress(spark, out, BASE_EPOCH, (None, buckets, {row[0]: [BASE_EPOCH] for row in filled.collect()}), PROGRESS_SCHEMA)


def bucket_versions(spark: SparkSession, out: str, epochs: dict[int, list[int]], wanted: Iterable[int]) -> DataFrame:
    """``(_id, doc, epoch, bucket)``: the document versions that make up the ``wanted`` buckets. No other
    file is read."""
    paths = [f"{sinks.epoch_path(out, epoch)}/bucket={bucket}" for bucket in wanted for epoch in epochs.get(bucket, ())]
    if not paths:
        return spark.createDataFrame([], VERSION_SCHEMA)
    return spark.read.schema(VERSION_SCHEMA).option("basePath", out).parquet(*paths)


def _newest(versions: DataFrame) -> DataFrame:
    """The documents that exist after the newest of ``versions``."""
    newest = versions.groupBy("_id").agg(F.max_by(F.struct("doc"), "epoch").alias("newest"))
    return newest.select("_id", "newest.doc").filter("doc is not null")


def start_apply(changes: DataFrame, base: DataFrame, out: str, checkpoint: str, compact_every: int = 64,
                trigger: dict | None = None, buckets: int = 64):
    """Apply every micro-batch of ``changes`` to the snapshot under ``out``, starting from ``base`` (``_id, doc``).

    ``buckets`` counts when the snapshot is first stored; a restart keeps that number. A bucket of some
    hundred megabytes is a good size.
    """
    save_base(base, out, buckets)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        done = _state(spark, out, epoch_id - 1)
        applied, n, epochs = done["max_change_id"], done["buckets"], done["epochs"]
        fresh = batch if applied is None else batch.filter(F.col("change_id") > applied)
        fresh = fresh.select("change_id", "_id", "op", "doc").cache()
        touched = _with_bucket(fresh.select("_id").distinct(), n)
        hit = sorted(row[0] for row in touched.select("bucket").distinct().collect())
        if hit:
            current = _newest(bucket_versions(spark, out, epochs, hit).join(touched, "_id", "left_semi"))
            result = touched.join(M.apply_changes(current, fresh), "_id", "left").select("_id", "doc", "bucket")
            full = [bucket for bucket in hit if len(epochs.get(bucket, ())) > compact_every]
            if full:
                rest = _newest(bucket_versions(spark, out, epochs, full).join(touched, "_id", "left_anti"))
                result = result.unionByName(_with_bucket(rest, n))
            sinks.write_epoch(result.hint("rebalance", "bucket"), out, epoch_id, ["bucket"])
            applied = fresh.agg(F.max("change_id")).first()[0]
            epochs |= {bucket: [epoch_id] if bucket in full else [*epochs.get(bucket, ()), epoch_id] for bucket in hit}
        fresh.unpersist()
        sinks.write_progress(spark, out, epoch_id, (applied, n, epochs), PROGRESS_SCHEMA)

    return sinks.start(changes, handle, checkpoint, trigger)


def snapshot_result(spark: SparkSession, out: str) -> DataFrame:
    """The collection after every completed micro-batch."""
    epochs = sinks.newest_progress(spark, out, PROGRESS_SCHEMA)["epochs"]
    return _newest(bucket_versions(spark, out, epochs, epochs))
