"""A user-defined streaming source that reads a message log by offset ranges.

The log is a folder of Parquet segments, ``<path>/<topic>/<first>-<end>.parquet``, each
holding the messages of one topic with ``first <= msg_offset < end`` (columns
``msg_offset`` and ``line``). A producer appends new segments; it never changes one.

Spark drives the source through offsets, one number per topic meaning "every message
below this offset". The driver only lists segment names to learn the newest offsets
and cuts the range of each micro-batch into partitions of ``maxOffsetsPerPartition``
offsets; executors read the segment files of their own ranges with Arrow, one file at a
time. The driver keeps a record of every task and of every failed read, so a micro-batch
that would need more than ``maxPartitions`` partitions gets longer ones instead. Spark logs the planned range of each micro-batch in the checkpoint
before reading it, so after a failed read or a restart the same range is read again
from the last committed offsets, and no message is lost or repeated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SEGMENT = re.compile(r"^([0-9]+)-([0-9]+)\.parquet$")
SCHEMA = "topic string, msg_offset bigint, line string"


def list_segments(path: str) -> dict[str, list[tuple[int, int, str]]]:
    """``{topic: [(first, end, file), ...]}`` from the folder names alone."""
    from pyarrow import fs as pafs

    filesystem, root = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
    out: dict[str, list[tuple[int, int, str]]] = {}
    infos = filesystem.get_file_info(pafs.FileSelector(root, recursive=True, allow_not_found=True))
    for info in infos:
        if info.type != pafs.FileType.File:
            continue
        rel = info.path[len(root.rstrip("/")) + 1:]
        parts = rel.split("/")
        if len(parts) != 2:
            continue
        match = SEGMENT.match(parts[1])
        if match:
            out.setdefault(parts[0], []).append((int(match.group(1)), int(match.group(2)), info.path))
    return {topic: sorted(segs) for topic, segs in out.items()}


class OffsetRange(InputPartition):
    def __init__(self, topic: str, lo: int, hi: int, files: list[str]):
        super().__init__((topic, lo, hi))
        self.topic, self.lo, self.hi, self.files = topic, lo, hi, files


class MessageLogReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.per_partition = int(options.get("maxOffsetsPerPartition", 100_000))
        self.max_partitions = int(options.get("maxPartitions", 256))

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return {topic: segs[-1][1] for topic, segs in list_segments(self.path).items()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        segments = list_segments(self.path)
        waiting = sum(max(0, stop - int(start.get(topic, 0))) for topic, stop in end.items())
        # Each topic may end with a shorter range, so one range per topic is kept back for those.
        length = max(self.per_partition, -(-waiting // max(1, self.max_partitions - len(end))))
        parts: list[InputPartition] = []
        for topic, stop in sorted(end.items()):
            lo = int(start.get(topic, 0))
            while lo < stop:
                hi = min(stop, lo + length)
                files = [f for first, last, f in segments.get(topic, []) if first < hi and last > lo]
                parts.append(OffsetRange(topic, lo, hi, files))
                lo = hi
        return parts

    def read(self, partition: OffsetRange) -> Iterator:
        import pyarrow as pa
        import pyarrow.parquet as pq

        for file in partition.files:
            table = pq.read_table(file, columns=["msg_offset", "line"], filters=[
                ("msg_offset", ">=", partition.lo), ("msg_offset", "<", partition.hi)])
            topic = pa.array([partition.topic] * table.num_rows, pa.string())
            table = pa.table({"topic": topic, "msg_offset": table.column("msg_offset").cast(pa.int64()),
                              "line": table.column("line").cast(pa.string())})
            yield from table.to_batches()

    def commit(self, end: dict) -> None:
        """Nothing to release: segments are kept by the producer's retention."""


class MessageLog(DataSource):
    """``spark.readStream.format("message_log").option("path", folder).load()``."""

    @classmethod
    def name(cls) -> str:
        return "message_log"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return MessageLogReader(self.options)


def message_log_stream(spark, path: str, per_partition: int = 100_000, source: type[DataSource] = MessageLog,
                       options: dict[str, str] | None = None):
    """Register ``source`` and open a stream over the log at ``path``."""
    spark.dataSource.register(source)
    return (spark.readStream.format(source.name()).option("path", path)
            .option("maxOffsetsPerPartition", per_partition).options(**(options or {})).load())
