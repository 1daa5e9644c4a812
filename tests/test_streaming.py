"""Streaming jobs on small files built here: per-batch counts, restarts, running counts,
block lists, the change-log stream and the message-log source with failing reads."""

from __future__ import annotations

import collections
import json
import os
import sys
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from fathom.operators import merge as M
from fathom.streaming import doc_changes as DC
from fathom.streaming import message_log as ML
from fathom.streaming import sinks
from fathom.streaming import sources as SRC
from fathom.streaming import words as W

NOW = {"availableNow": True}

# Producer batches with odd lines: empty, spaces only, leading, double and trailing spaces.
BATCHES = {
    0: ["hello world", "", "a b  c"],
    1: ["   ", " hello", "Hello hello  "],
    2: ["a a a", "world"],
    3: ["b", "中文 hello"],
    4: ["   "],
    5: ["c c hello"],
}


def java_split(line: str) -> list[str]:
    """Brute-force tokenizer: cut at single spaces, drop trailing empties."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def stage(folder: str, ids, kind: str = "json") -> None:
    os.makedirs(folder, exist_ok=True)
    for bid in ids:
        path = os.path.join(folder, f"batch-{bid:06d}.{'txt' if kind == 'text' else 'json'}")
        with open(path, "w", encoding="utf-8") as out:
            for i, line in enumerate(BATCHES[bid]):
                if kind == "text":
                    out.write(line + "\n")
                else:
                    rec = {"batch_id": bid, "topic": "topic-a" if i % 2 == 0 else "topic-c",
                           "msg_offset": bid * 10 + i, "line": line}
                    out.write(json.dumps(rec, ensure_ascii=False) + "\n")
        os.utime(path, (1_700_000_000 + bid, 1_700_000_000 + bid))


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="stream-test-")


def expected_counts(ids=BATCHES):
    return sorted((b, w, n) for b in ids for w, n in collections.Counter(
        t for line in BATCHES[b] for t in java_split(line)).items())


@pytest.mark.parametrize("max_files", [1, 4])
def test_per_batch_counts_do_not_depend_on_micro_batch_size(spark, run_dir, max_files):
    src, out = f"{run_dir}/in", f"{run_dir}/out"
    stage(src, BATCHES, "text")
    lines = SRC.text_files(spark, src, max_files=max_files)
    sinks.run_to_end(W.start_batch_word_counts(lines, out, f"{run_dir}/ck", NOW))
    got = sorted(tuple(r) for r in W.batch_counts_result(spark, out).collect())
    assert got == expected_counts()


def test_running_totals_survive_restart(spark, run_dir):
    src, out, ck = f"{run_dir}/in", f"{run_dir}/out", f"{run_dir}/ck"
    seeds = W.seed_table(spark, {"hello": 1, "world": 1, "never": 5})
    stage(src, [0, 1, 2])
    sinks.run_to_end(W.start_running_totals(SRC.message_files(spark, src, max_files=1), seeds, out, ck, NOW))
    stage(src, [3, 4, 5])
    sinks.run_to_end(W.start_running_totals(SRC.message_files(spark, src, max_files=2), seeds, out, ck, NOW))
    totals = collections.Counter(t for b in BATCHES for line in BATCHES[b] for t in java_split(line))
    want = {w: n + {"hello": 1, "world": 1}.get(w, 0) for w, n in totals.items()}
    got = {r.word: r.total for r in W.running_totals_result(spark, out).collect()}
    assert got == want


def test_running_counts_one_row_per_occurrence(spark, run_dir):
    src, out, ck = f"{run_dir}/in", f"{run_dir}/out", f"{run_dir}/ck"
    seeds = W.seed_table(spark, {"hello": 1, "world": 1})
    stage(src, [0, 1, 2, 3])
    sinks.run_to_end(W.start_running_counts(SRC.message_files(spark, src, max_files=3), seeds, out, ck, NOW, chunk=2))
    stage(src, [4, 5])
    sinks.run_to_end(W.start_running_counts(SRC.message_files(spark, src, max_files=3), seeds, out, ck, NOW, chunk=2))
    count = {"hello": 1, "world": 1}
    want = []
    for b in sorted(BATCHES):
        for line in BATCHES[b]:
            for t in java_split(line):
                count[t] = count.get(t, 0) + 1
                want.append((b, t, count[t]))
    got = sorted(tuple(r) for r in W.running_counts_result(spark, out).collect())
    assert got == sorted(want)


def test_blocklist_totals_cover_every_batch(spark, run_dir):
    src, out, ck = f"{run_dir}/in", f"{run_dir}/out", f"{run_dir}/ck"
    stage(src, [0, 1, 2])
    sinks.run_to_end(W.start_blocklist_counts(SRC.message_files(spark, src, max_files=2), ["a", "b", "c"], out, ck, NOW))
    stage(src, [3, 4, 5])
    sinks.run_to_end(W.start_blocklist_counts(SRC.message_files(spark, src, max_files=2), ["a", "b", "c"], out, ck, NOW))
    rows = W.blocklist_result(spark, out).collect()
    dropped = {r.batch_id: r.n for r in rows if r.kind == "dropped"}
    # Batch 4 holds only a line of spaces and still gets its running total.
    assert dropped == {0: 3, 1: 3, 2: 6, 3: 7, 4: 7, 5: 9}
    words = sorted((r.batch_id, r.word, r.n) for r in rows if r.kind == "word")
    assert words == [c for c in expected_counts() if c[1] not in ("a", "b", "c")]


@pytest.mark.parametrize("compact_every", [1, 2, 64])
def test_change_stream_equals_batch_apply(spark, run_dir, compact_every):
    base = spark.createDataFrame([("1", '{"a": 1}'), ("2", '{"a": 2, "b": "x"}'), ("3", '{"a": 3}')], "_id string, doc string")
    log = [  # made-up changes, with a copy of change 4 split across two files
        (1, "1", "patch", '{"b": null}'), (2, "4", "insert", '{"z": 1}'), (3, "2", "delete", None),
        (4, "4", "patch", '{"z": 2}'), (4, "4", "patch", '{"z": 2}'), (5, "2", "patch", '{"a": 9}'),
        (6, "9", "Patch", '{"a": 1}'), (7, "3", "replace", "not json"), (8, "4", "upsert", '{"y": [1]}'),
        (9, "2", "upsert", '{"a": 7}'), (10, "4", "patch", '{"z": 3}')]
    src, out, ck = f"{run_dir}/in", f"{run_dir}/out", f"{run_dir}/ck"
    os.makedirs(src)
    for num, rows in enumerate([log[0:4], log[4:7], log[7:]]):
        path = f"{src}/changes-{num}.json"
        with open(path, "w") as f:
            for cid, _id, op, doc in rows:
                f.write(json.dumps({"change_id": cid, "_id": _id, "op": op, "doc": doc,
                                    "changed_at": "2024-01-01 00:00:00"}) + "\n")
        os.utime(path, (1_700_000_000 + num, 1_700_000_000 + num))
    changes = SRC.message_files(spark, src, DC.CHANGE_SCHEMA, max_files=1)
    sinks.run_to_end(DC.start_apply(changes, base, out, ck, compact_every, NOW))
    got = {r._id: json.loads(r.doc) for r in DC.snapshot_result(spark, out).collect()}
    batch = spark.createDataFrame([(c, i, o, d) for c, i, o, d in log], "change_id bigint, _id string, op string, doc string")
    want = {r._id: json.loads(r.doc) for r in M.apply_changes(base, batch).collect()}
    assert got == want == {"1": {"a": 1, "b": None}, "2": {"a": 7}, "3": {"a": 3}, "4": {"z": 3, "y": [1]}}
    # A micro-batch writes no document that it does not touch.
    assert {r._id for r in spark.read.parquet(sinks.epoch_path(out, 0)).collect()} == {"1", "2", "4"}


def test_micro_batch_reads_only_the_buckets_it_changes(spark, run_dir, monkeypatch):
    base = spark.range(200).selectExpr("cast(id as string) _id", "'{\"n\": 0}' doc")
    src, out, ck = f"{run_dir}/in", f"{run_dir}/out", f"{run_dir}/ck"
    os.makedirs(src)
    for num in range(4):
        with open(f"{src}/changes-{num}.json", "w") as f:
            f.write(json.dumps({"change_id": num, "_id": "7", "op": "patch", "doc": json.dumps({"n": num}), "changed_at": None}) + "\n")
        os.utime(f"{src}/changes-{num}.json", (1_700_000_000 + num, 1_700_000_000 + num))
    read, versions = [], DC.bucket_versions
    monkeypatch.setattr(DC, "bucket_versions", lambda *a: read.append(versions(*a)) or read[-1])
    changes = SRC.message_files(spark, src, DC.CHANGE_SCHEMA, max_files=1)
    sinks.run_to_end(DC.start_apply(changes, base, out, ck, 2, NOW, buckets=16))
    folders = {f"bucket={r.bucket}" for r in read[0].select("bucket").distinct().collect()}
    assert len(folders) == 1 and len(read) == 5
    assert {path.split("/")[-2] for df in read for path in df.inputFiles()} == folders
    # The third write to the bucket holds all of it, so the next micro-batch starts from there.
    assert {path.split("/")[-3] for path in read[-1].inputFiles()} == {"epoch=2"}
    found = {r._id: json.loads(r.doc)["n"] for r in DC.snapshot_result(spark, out).collect()}
    assert found == {str(i): 3 if i == 7 else 0 for i in range(200)}


# Python workers cannot import this test module, so its classes travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FailingReader(ML.MessageLogReader):
    """Raises once per range after its first batch, to mimic a read that dies part way."""

    def read(self, partition):
        marker = os.path.join(self.path, f".failed-{partition.topic}-{partition.lo}")
        for i, batch in enumerate(super().read(partition)):
            yield batch
            if i == 0 and not os.path.exists(marker):
                open(marker, "w").close()
                raise OSError("read failed")


class FailingLog(ML.MessageLog):
    @classmethod
    def name(cls):
        return "failing_message_log"

    def streamReader(self, schema):
        return FailingReader(self.options)


def write_segment(root, topic, first, end, rows):
    os.makedirs(f"{root}/{topic}", exist_ok=True)
    table = pa.table({"msg_offset": pa.array([r[0] for r in rows], pa.int64()),
                      "line": pa.array([r[1] for r in rows], pa.string())})
    # Row groups of two rows, so a read can fail between batches.
    pq.write_table(table, f"{root}/{topic}/{first:020d}-{end:020d}.parquet", row_group_size=2)


def test_message_log_exactly_once_after_failures(spark, run_dir):
    log, out, ck = f"{run_dir}/log", f"{run_dir}/out", f"{run_dir}/ck"
    write_segment(log, "t1", 0, 4, [(0, "a"), (1, ""), (3, "gap before")])
    write_segment(log, "t2", 0, 3, [(0, "x"), (1, "y"), (2, "z")])

    def drain():
        for _ in range(10):
            stream = ML.message_log_stream(spark, log, per_partition=2, source=FailingLog)
            query = sinks.start(stream, lambda b, e: sinks.write_epoch(b, out, e), ck, NOW)
            try:
                sinks.run_to_end(query)
                return
            except Exception:
                continue
        raise AssertionError("never finished")

    drain()
    write_segment(log, "t1", 4, 8, [(4, "late"), (7, "later")])
    drain()
    got = sorted(tuple(r) for r in sinks.read_epochs(spark, out, ML.SCHEMA).select("topic", "msg_offset", "line").collect())
    assert got == [("t1", 0, "a"), ("t1", 1, ""), ("t1", 3, "gap before"), ("t1", 4, "late"), ("t1", 7, "later"),
                   ("t2", 0, "x"), ("t2", 1, "y"), ("t2", 2, "z")]


def test_long_message_log_is_read_in_a_bounded_number_of_ranges(run_dir):
    log = f"{run_dir}/log"
    for first in range(0, 1000, 250):
        write_segment(log, "t1", first, first + 250, [(first, "a")])
    write_segment(log, "t2", 0, 30, [(0, "x")])

    def ranges(start, **options):
        reader = ML.MessageLogReader({"path": log, "maxOffsetsPerPartition": "2", **options})
        return reader.partitions(start, reader.latestOffset())

    for start in ({}, {"t1": 501}):
        parts = ranges(start, maxPartitions="10")
        assert len(parts) <= 10
        covered = [(p.topic, at) for p in parts for at in range(p.lo, p.hi)]
        assert covered == [("t1", at) for at in range(start.get("t1", 0), 1000)] + [("t2", at) for at in range(30)]
        assert all(p.files for p in parts)
    assert len(ranges({})) <= 256
    assert {p.hi - p.lo for p in ranges({"t1": 900})} == {2}


def test_occurrence_ranges_split_large_counts(spark):
    counts = spark.createDataFrame([(1, "w", 10, 7), (2, "v", 0, 1)], "batch_id bigint, word string, start bigint, k bigint")
    got = sorted(tuple(r) for r in W.occurrence_ranges(counts, 3).collect())
    assert got == [(1, "w", v) for v in range(11, 18)] + [(2, "v", 1)]


def test_union_grep_fills_batches_without_matches(spark, run_dir):
    src, out, ck = f"{run_dir}/in", f"{run_dir}/out", f"{run_dir}/ck"
    stage(src, BATCHES)
    msgs = SRC.message_files(spark, src, max_files=2)
    streams = [msgs.filter(F.col("topic") == "topic-a").select("batch_id", "line"),
               msgs.filter(F.col("topic") == "topic-c").select("batch_id", "line")]
    sinks.run_to_end(W.start_union_grep(streams, "hello", out, ck, NOW))
    every = spark.read.schema(SRC.MESSAGE_SCHEMA).json(src)
    got = {r.batch_id: r.n for r in W.union_grep_result(spark, out, every).collect()}
    assert got == {b: sum("hello" in line for line in lines) for b, lines in BATCHES.items()}


def test_topic_counts_of_a_source_without_batch_ids(spark, tmp_path):
    schema = "topic string, partition int, msg_offset bigint, line string"
    rows = [("news", 0, 0, "a b a"), ("news", 1, 0, "b"), ("other", 0, 0, "a")]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/in")
    messages = spark.readStream.schema(schema).parquet(f"{tmp_path}/in")
    query = W.start_topic_word_counts(messages, ["news"], f"{tmp_path}/out", f"{tmp_path}/ck", {"availableNow": True})
    sinks.run_to_end(query)
    got = W.batch_counts_result(spark, f"{tmp_path}/out").collect()
    assert sorted(tuple(r) for r in got) == [(0, "a", 2), (0, "b", 2)]


def test_broker_records_are_read_as_text(spark):
    rows = [(None, bytearray("é b".encode()), "news", 0, 7, None), (bytearray(b"k"), bytearray(b""), "news", 1, 8, None)]
    records = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    assert [tuple(r) for r in SRC.broker_lines(records).collect()] == [("news", 0, 7, "é b"), ("news", 1, 8, "")]


@pytest.mark.parametrize("max_files,slide", [(1, 2), (4, 2), (2, 4)])
def test_trending_words_of_sliding_windows(spark, run_dir, max_files, slide):
    src, out = f"{run_dir}/in", f"{run_dir}/out"
    for ids in ([0, 1, 2], [3, 4, 5]):
        stage(src, ids)
        sinks.run_to_end(W.start_trending_words(SRC.message_files(spark, src, max_files=max_files), out, f"{run_dir}/ck",
                                                slide, length=2, k=3, trigger=NOW))
        newest, want = ids[-1], []
        for window in range(newest // slide + 1):
            counts = collections.Counter(word for b in range(slide * (window - 1), min(slide * (window + 1), newest + 1))
                                         for line in BATCHES.get(b, []) for word in line.split(" ") if word)
            best = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:3]
            want += [(window, rank, word, n) for rank, (word, n) in enumerate(best, 1)]
        assert sorted(map(tuple, W.trending_words_result(spark, out, slide, 2, 3).collect())) == want
