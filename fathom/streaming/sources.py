"""Streaming sources: new files in a folder, message brokers, sockets.

Files are taken as complete when they appear and each is read once; the file source
records what it has read in the checkpoint, so a restarted query neither skips nor
repeats a file. ``max_files`` bounds a micro-batch, which bounds the work of every
batch however far the stream has fallen behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = "batch_id bigint, topic string, msg_offset bigint, line string"


def message_files(spark: SparkSession, folder: str, schema: str = MESSAGE_SCHEMA, max_files: int | None = None,
                  fmt: str = "json") -> DataFrame:
    """Rows of files newly arrived in ``folder``, oldest first, with a fixed schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder)


def text_files(spark: SparkSession, folder: str, max_files: int | None = None,
               batch_pattern: str = r"([0-9]+)") -> DataFrame:
    """``(batch_id, line)`` for every line of text files newly arrived in ``folder``.

    ``batch_id`` is the first match of ``batch_pattern`` in the file name, so a producer
    that writes one file per batch keeps its batch identity however files are grouped
    into micro-batches.
    """
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lines = reader.text(folder, lineSep="\n")
    batch = F.regexp_extract(F.col("_metadata.file_name"), batch_pattern, 1).cast("bigint")
    return lines.select(batch.alias("batch_id"), F.col("value").alias("line"))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """``(line)`` of text received by connecting as a client to ``host:port``.

    A socket cannot replay, so lines that arrived before a failure and were not yet
    processed are lost on restart; use it for demonstrations, not for exact results.
    """
    lines = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return lines.select(F.col("value").alias("line"))


def broker_lines(records: DataFrame) -> DataFrame:
    """``(topic, partition, msg_offset, line)`` of message broker records, whose ``value`` is UTF-8 text."""
    return records.select("topic", "partition", F.col("offset").alias("msg_offset"), F.col("value").cast("string").alias("line"))


def broker_messages(spark: SparkSession, brokers: str, topics: list[str]) -> DataFrame:
    """``(topic, partition, msg_offset, line)`` of a Kafka topic list; keys are ignored.

    Needs the Kafka connector on the class path. Offsets are tracked in the checkpoint,
    so the source replays exactly what an unfinished batch read.
    """
    return broker_lines(spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
                        .option("subscribe", ",".join(topics)).load())
