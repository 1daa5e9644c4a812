"""Catalog tables and views: lifecycle, loading, managed, external, partitioned and
bucketed tables, and views shared between sessions.

With Hive support a session can load a text file into a Hive text table (the file
moves into the table). A session on Spark's built-in catalog cannot run ``LOAD DATA``;
there the file is read and inserted instead, which copies it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def ddl(schema: StructType | str) -> str:
    """Column list DDL of a schema given as a StructType or as DDL text."""
    return schema if isinstance(schema, str) else schema.toDDL()


def has_hive(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive"


def ident(*parts: str) -> str:
    """A back-quoted, dot-joined identifier."""
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def create_table_if_absent(spark: SparkSession, table: str, schema: StructType | str, fmt: str = "parquet") -> bool:
    """Create an empty managed table with ``schema`` unless one exists; True if created."""
    if spark.catalog.tableExists(table):
        return False
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl(schema)}) USING {fmt}")
    return True


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """``(position, col_name, data_type)``: the table's columns in table order, from 1.

    The catalog's column list is metadata of a bounded size (one entry per column), so
    it is turned into a small DataFrame on the driver; no table data is read.
    """
    cols = spark.catalog.listColumns(table)
    rows = [(i + 1, c.name, c.dataType) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "position int, col_name string, data_type string")


def list_tables(spark: SparkSession, database: str | None = None) -> list[str]:
    return [t.name for t in spark.catalog.listTables(database)]


def drop_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def create_database(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {ident(name)}")


def load_text_table(spark: SparkSession, table: str, schema: StructType | str, path: str, sep: str) -> None:
    """Create a text table with ``schema`` and fill it from the ``sep``-delimited file.

    Hive: a delimited text table and ``LOAD DATA INPATH``, which moves the file into the
    table's folder. Built-in catalog: a CSV table filled by an ``INSERT`` of the parsed
    file, which leaves the file in place.
    """
    if has_hive(spark):
        spark.sql(f"CREATE TABLE {table} ({ddl(schema)}) ROW FORMAT DELIMITED "
                  f"FIELDS TERMINATED BY '{sep}' STORED AS TEXTFILE")
        spark.sql(f"LOAD DATA INPATH '{path}' INTO TABLE {table}")
        return
    spark.sql(f"CREATE TABLE {table} ({ddl(schema)}) USING csv OPTIONS (sep '{sep}')")
    spark.read.schema(schema).csv(path, sep=sep).write.insertInto(table)


def overwrite_table(df: DataFrame, table: str, fmt: str = "parquet") -> None:
    """Replace a managed table (and its files) with ``df``."""
    df.write.mode("overwrite").format(fmt).saveAsTable(table)


def create_external_table(spark: SparkSession, table: str, schema: StructType | str, path: str,
                          fmt: str = "parquet") -> None:
    """A table over files that already exist at ``path``; dropping it keeps the files."""
    spark.sql(f"CREATE TABLE {table} ({ddl(schema)}) USING {fmt} LOCATION '{path}'")


def write_dynamic_partitions(df: DataFrame, table: str, cols: list[str]) -> None:
    """Save ``df`` as a table with one partition per distinct value of ``cols``.

    Partition values come from the data (dynamic partitioning); the partition columns
    move to the end of the table schema. Rows are clustered by the partition columns
    first, so each task writes few partition folders; a very large partition is split over tasks.
    """
    spark = df.sparkSession
    fmt = "parquet"
    if has_hive(spark):
        spark.conf.set("hive.exec.dynamic.partition", "true")
        spark.conf.set("hive.exec.dynamic.partition.mode", "nonstrict")
        fmt = "hive"
    df.hint("rebalance", *cols).write.partitionBy(*cols).format(fmt).saveAsTable(table)


def share_global_view(df: DataFrame, name: str) -> str:
    """Register ``df`` as a global temporary view, visible to every session of the
    application; returns the name other sessions query it by."""
    df.createOrReplaceGlobalTempView(name)
    db = df.sparkSession.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return f"{db}.{name}"


def count_rows(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).agg(F.count(F.lit(1)).alias("n"))
