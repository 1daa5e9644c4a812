"""Exactly-once sinks for ``foreachBatch``.

Spark's checkpoint makes every micro-batch replayable: after a restart the last batch
that was not committed runs again with the same input and the same ``epoch_id``. A
sink is exactly-once when re-running a batch leaves the same files as running it once.
Here every micro-batch writes its output to its own folder ``<root>/epoch=<id>`` in
overwrite mode, so a replay replaces a partial or complete earlier attempt instead of
adding to it. Small per-batch facts that later batches need (a running total, the
highest applied change) go to a progress record, written last, under
``<root>/_progress``; a batch counts as done once its record exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.sources.tables import path_exists

PROGRESS = "_progress"


def epoch_path(root: str, epoch_id: int) -> str:
    return f"{root}/epoch={epoch_id}"


def write_epoch(df: DataFrame, root: str, epoch_id: int, partition_by: list[str] | None = None) -> None:
    """Replace the output of micro-batch ``epoch_id`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(epoch_path(root, epoch_id))


def read_epochs(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Every micro-batch's output with its ``epoch`` column; empty before the first batch."""
    full = f"{schema}, epoch bigint"
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(root)


def write_progress(spark: SparkSession, root: str, epoch_id: int, values: tuple, schema: str) -> None:
    """Write the one-row progress record of micro-batch ``epoch_id`` (the batch's last write)."""
    row = spark.createDataFrame([values], schema)
    row.coalesce(1).write.mode("overwrite").parquet(epoch_path(f"{root}/{PROGRESS}", epoch_id))


def last_progress(spark: SparkSession, root: str, epoch_id: int, schema: str) -> dict | None:
    """The progress record of the micro-batch before ``epoch_id``, as a dict; None for the first one.

    Micro-batches are numbered without gaps and each writes its record before the next one starts, so
    one record is read however long the stream has run.
    """
    if epoch_id == 0:
        return None
    return spark.read.schema(schema).parquet(epoch_path(f"{root}/{PROGRESS}", epoch_id - 1)).first().asDict()


def newest_progress(spark: SparkSession, root: str, schema: str) -> dict | None:
    """The progress record of the newest completed micro-batch with its ``epoch``, or None if there is none."""
    newest = read_epochs(spark, f"{root}/{PROGRESS}", schema).orderBy(F.desc("epoch")).first()
    return newest.asDict() if newest else None


def run_to_end(query) -> None:
    """Wait for a query started with an ``availableNow`` trigger and re-raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start(stream: DataFrame, handler, checkpoint: str, trigger: dict | None = None, name: str | None = None):
    """Start ``handler(batch_df, epoch_id)`` on every micro-batch of ``stream``.

    ``trigger`` is a ``DataStreamWriter.trigger`` keyword set, for example
    ``{"processingTime": "2 seconds"}`` (the default) or ``{"availableNow": True}`` to
    process what has arrived and stop.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "2 seconds"}))
    if name:
        writer = writer.queryName(name)
    return writer.start()
