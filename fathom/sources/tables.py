"""Named Parquet tables under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table. Column pruning and filter pushdown happen at the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(source_file, byte_offset)``.

    A line reader can deliver the same line twice; rows equal in file and offset are
    copies, so keeping one per position restores the file. This is a shuffle on the
    position, which is close to unique, so it cannot be skewed by a hot file.
    """
    return lines.dropDuplicates(["source_file", "byte_offset"])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
