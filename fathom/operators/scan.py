"""Ordered scans within keys that stay parallel when one key holds most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_value_before(df: DataFrame, key: str, order: str, value: Column, out: str,
                      bucket_width: int = 4096) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among earlier rows of the same ``key``
    by ``order`` (an integer, unique within the key), or null if there is none.

    A window over the whole key would sort a hot key in one task. The scan runs in two
    levels instead. Rows are cut into buckets of ``bucket_width`` consecutive ``order``
    values, so a bucket holds at most that many rows of a key; each ``(key, bucket)`` is
    scanned in parallel. A summary with the last value of every ``(key, bucket)`` then
    carries values across buckets; it has one row per bucket, so even a hot key's
    summary is ``bucket_width`` times smaller than its rows.
    """
    bucket = F.floor(F.col(order) / F.lit(bucket_width)).alias("_bucket")
    staged = df.withColumn("_bucket", bucket).withColumn("_val", value)
    inside = Window.partitionBy(key, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = staged.withColumn("_local", F.last("_val", ignorenulls=True).over(inside))
    summary = local.groupBy(key, "_bucket").agg(
        F.max_by("_val", F.when(F.col("_val").isNotNull(), F.col(order))).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(key, "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    joined = local.join(carry, [key, "_bucket"], "left")
    return joined.withColumn(out, F.coalesce("_local", "_carry")).drop("_bucket", "_val", "_local", "_carry")
