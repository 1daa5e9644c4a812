"""Writers: text pairs, bounded-size exports, partitioned and bucketed tables.

Writers default to Spark's error-if-exists mode, so a job never silently replaces
output it did not create. Every writer goes through Spark's output committer, so a
task lost with its executor is retried without leaving partial files behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_text_pairs(df: DataFrame, path: str, key: str, value: str, style: str = "tab",
                     mode: str = "errorifexists") -> None:
    """Write one text line per row: ``key<TAB>value`` or ``(key,value)``."""
    if style == "tab":
        line = F.concat_ws("\t", F.col(key), F.col(value).cast("string"))
    elif style == "tuple":
        line = F.format_string("(%s,%s)", F.col(key), F.col(value).cast("string"))
    else:
        raise ValueError(f"unknown text pair style: {style}")
    df.select(line.alias("value")).write.mode(mode).text(path, lineSep="\n")


def read_text_pairs(spark: SparkSession, path: str, key: str, value: str,
                    style: str = "tab", value_type: str = "bigint") -> DataFrame:
    """Read lines written by ``write_text_pairs`` back into two columns.

    The value is taken after the last separator, so keys may themselves hold the
    separator characters of the other style.
    """
    lines = spark.read.text(path, lineSep="\n")
    if style == "tab":
        body = F.col("value")
        sep = "\t"
    else:
        body = F.expr("substring(value, 2, length(value) - 2)")
        sep = ","
    cut = F.length(body) - F.length(F.substring_index(body, sep, -1))
    return lines.select(body.alias("v"), cut.alias("c")).select(
        F.expr("substring(v, 1, c - 1)").alias(key),
        F.expr("substring(v, c + 1)").cast(value_type).alias(value))


def write_bounded_files(df: DataFrame, path: str, max_rows: int, fmt: str = "parquet",
                        mode: str = "errorifexists") -> None:
    """Write ``df`` so that no output file holds more than ``max_rows`` rows.

    Spark rolls to a new file inside a task once the limit is reached, so the bound
    holds without a shuffle and however large a partition is.
    """
    df.write.mode(mode).option("maxRecordsPerFile", max_rows).format(fmt).save(path)


def save_bucketed(df: DataFrame, table: str, n: int, by: list[str], sort: list[str] | None = None,
                  partition_by: list[str] | None = None, fmt: str = "parquet",
                  mode: str = "errorifexists", path: str | None = None) -> None:
    """Save a catalog table hashed into ``n`` buckets by ``by``, optionally partitioned.

    Later joins and aggregations on the bucket columns read the buckets co-located and
    skip the shuffle. The rows are first gathered by bucket, so that a task writes files for few
    buckets; the number of tasks is a multiple of ``n``, and adaptive execution splits large ones.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = df.hint("rebalance", n * -(-tasks // n), *by).write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.bucketBy(n, *by)
    if sort:
        writer = writer.sortBy(*sort)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
