"""Shuffle a collection that exceeds memory and deal it into shards of equal row counts.

The first pass scatters the rows uniformly into buckets that fit in memory, by a seeded hash. The
second pass shuffles each bucket with the Fisher-Yates algorithm. The buckets in a row are a random
order of the whole collection, which is cut into shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, IntegerType, StructField, StructType

BUCKET_BYTES = 32 << 20


def _shuffle(starts: np.ndarray, shards: int, seed: int, key: str):
    total = int(starts[-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        rows = pa.Table.from_batches(parts)
        bucket = TaskContext.get().partitionId()
        # Rows arrive in any order; a fixed one first makes a repeated task give the same shuffle.
        order = np.argsort(rows[key].to_numpy(), kind="stable")
        np.random.default_rng([seed, bucket]).shuffle(order)
        place = int(starts[bucket]) + np.arange(len(order))
        shard = ((place + 1) * shards - 1) // total
        slot = place - shard * total // shards
        rows = rows.drop_columns(key)
        for at in range(0, len(order), 1024):
            part = rows.take(pa.array(order[at:at + 1024])).combine_chunks()
            part = part.append_column("shard", pa.array(shard[at:at + 1024], pa.int32()))
            yield from part.append_column("slot", pa.array(slot[at:at + 1024], pa.int64())).to_batches()
    return run


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0).

    Row counts of shards differ by one at most. Each shard is a run of buckets, so writing it gives
    large files that are already in order. Equal rows may lie in different shards. Columns of ``docs``
    named ``shard`` or ``slot`` are replaced. The driver holds one row count for each bucket.
    """
    rows = docs.drop("shard", "slot")
    schema = StructType([*rows.schema, StructField("shard", IntegerType()), StructField("slot", LongType())])
    # A name longer than those of all columns is free.
    key = "key".ljust(max(map(len, docs.columns)) + 1, "_")
    rows = rows.withColumn(key, F.xxhash64(F.lit(seed), "doc_id", "text"))
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0] or 0
    buckets = max(1, -(-size // bucket_bytes))
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    counts = np.zeros(buckets, np.int64)
    for number, n in rows.groupBy(bucket).agg(F.count("*")).collect():
        counts[number] = n
    starts = np.append(0, np.cumsum(counts))
    return rows.repartitionById(buckets, bucket).mapInArrow(_shuffle(starts, shards, seed, key), schema)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder for each shard; its files, in name order, hold the slots in order."""
    sharded.write.partitionBy("shard").parquet(path)
