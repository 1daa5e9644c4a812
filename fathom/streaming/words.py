"""Word counting over message streams: per-batch counts, SQL on each batch, topic
selection, offset buckets, substring grep over united streams, block lists, running
totals and per-occurrence running counts.

Every job keys its output by the producer's ``batch_id`` carried in the data, not by
Spark's micro-batch number, which only serves sources without one. A micro-batch may hold several producer batches (bounded by
``max_files``) without changing any result, because counts group by ``batch_id`` and
running values are assigned in ``batch_id`` order. Producer batches must arrive in
order and each whole within one micro-batch (one file per batch does that).

Results are written by exactly-once ``foreachBatch`` sinks (``fathom.streaming.sinks``)
and read back with the matching ``*_result`` function.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from fathom.functions.tokens import split_keep_inner
from fathom.operators.ranking import top_n_per_group
from fathom.streaming import sinks

COUNT_SCHEMA = "batch_id bigint, word string, n bigint"


def words_of(lines: DataFrame, sep: str = " ") -> DataFrame:
    """``(batch_id, word)`` per token: cut at each ``sep``, trailing empty tokens dropped,
    leading and inner ones kept; an empty line is one empty token."""
    return lines.select("batch_id", F.explode(split_keep_inner(F.col("line"), sep)).alias("word"))


def batch_counts(lines: DataFrame) -> DataFrame:
    """``(batch_id, word, n)``: occurrences within each producer batch only."""
    return words_of(lines).groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("n"))


def _per_batch(out: str, compute):
    """Write ``compute(batch)`` for each micro-batch, whose number stands in for a missing ``batch_id``."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        if "batch_id" not in batch.columns:
            batch = batch.withColumn("batch_id", F.lit(epoch_id).cast("bigint"))
        sinks.write_epoch(compute(batch), out, epoch_id)
    return handle


def start_batch_word_counts(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Per-batch word counts of a ``(batch_id, line)`` stream; counts restart every batch.

    The count runs inside ``foreachBatch`` as a batch aggregation, so no state is kept
    between batches and a hot word is pre-aggregated in every task before the shuffle.
    """
    return sinks.start(lines, _per_batch(out, batch_counts), checkpoint, trigger)


def batch_counts_result(spark: SparkSession, out: str, schema: str = COUNT_SCHEMA) -> DataFrame:
    names = [c.strip().split(" ")[0] for c in schema.split(",")]
    return sinks.read_epochs(spark, out, schema).select(*names)


def start_topic_word_counts(messages: DataFrame, topics: list[str], out: str, checkpoint: str,
                            trigger: dict | None = None):
    """Per-batch word counts over the messages of ``topics``; message keys are ignored."""
    chosen = messages.filter(F.col("topic").isin(*topics))
    return start_batch_word_counts(chosen, out, checkpoint, trigger)


WORD_COUNT_QUERY = "SELECT batch_id, word, count(*) AS total FROM {view} GROUP BY batch_id, word"


def start_sql_word_counts(lines: DataFrame, out: str, checkpoint: str, query: str = WORD_COUNT_QUERY,
                          view: str = "batch_words", trigger: dict | None = None):
    """Per-batch word counts computed by a SQL ``query`` over each micro-batch's words,
    registered as the temporary view ``view`` in the batch's own session."""

    def compute(batch: DataFrame) -> DataFrame:
        words_of(batch).createOrReplaceTempView(view)
        return batch.sparkSession.sql(query.format(view=view))

    return sinks.start(lines, _per_batch(out, compute), checkpoint, trigger)


def start_bucket_counts(messages: DataFrame, out: str, checkpoint: str, modulus: int = 10,
                        trigger: dict | None = None):
    """Per-batch message counts by ``msg_offset % modulus``."""

    def compute(batch: DataFrame) -> DataFrame:
        bucket = F.pmod(F.col("msg_offset"), F.lit(modulus)).cast("int").alias("bucket")
        return batch.groupBy("batch_id", bucket).agg(F.count(F.lit(1)).alias("n"))

    return sinks.start(messages, _per_batch(out, compute), checkpoint, trigger)


def start_union_grep(streams: list[DataFrame], text: str, out: str, checkpoint: str,
                     trigger: dict | None = None):
    """Unite ``streams`` of ``(batch_id, line)`` and count, per batch, the lines that
    contain ``text`` (case-sensitive); a batch with messages but no match counts 0."""
    united = streams[0]
    for other in streams[1:]:
        united = united.unionByName(other)

    def compute(batch: DataFrame) -> DataFrame:
        return batch.groupBy("batch_id").agg(F.count_if(F.col("line").contains(text)).alias("n"))

    return sinks.start(united, _per_batch(out, compute), checkpoint, trigger)


def union_grep_result(spark: SparkSession, out: str, batches: DataFrame | None = None) -> DataFrame:
    """``(batch_id, n)``; with ``batches`` (a ``batch_id`` table of every producer batch),
    batches that had no message in the united streams are listed with 0."""
    counts = sinks.read_epochs(spark, out, "batch_id bigint, n bigint").select("batch_id", "n")
    if batches is None:
        return counts
    every = batches.select("batch_id").distinct()
    return every.join(counts, "batch_id", "left").select("batch_id", F.coalesce("n", F.lit(0)).alias("n"))


# ---- most frequent words of a sliding window ------------------------------------------------

STEP_SCHEMA = "word string, n bigint, step bigint"
TREND_SCHEMA = "window_no bigint, rank int, word string, n bigint"
TREND_PROGRESS = "newest bigint"


def _window_tops(steps: DataFrame, first: int, last: int, length: int, k: int) -> DataFrame:
    """The ``k`` most frequent words of the windows ``first`` to ``last``, each of ``length`` steps."""
    mine = steps.filter(F.col("step").between(first - length + 1, last))
    windows = F.sequence(F.greatest("step", F.lit(first)), F.least(F.col("step") + length - 1, F.lit(last)))
    counts = (mine.groupBy("step", "word").agg(F.sum("n").alias("n"))
              .select(F.explode(windows).alias("window_no"), "word", "n")
              .groupBy("window_no", "word").agg(F.sum("n").alias("n")))
    return top_n_per_group(counts, ["window_no"], [F.desc("n"), F.asc("word")], k).select("window_no", "rank", "word", "n")


def start_trending_words(lines: DataFrame, out: str, checkpoint: str, slide: int = 10, length: int = 3, k: int = 10,
                         trigger: dict | None = None):
    """The ``k`` most frequent words over the last ``length * slide`` producer batches, every ``slide`` batches.

    Window ``w`` ends with batch ``slide * w + slide - 1`` and is reported in the micro-batch that brings
    it. Words are counted once for each step of ``slide`` batches, and a window adds up its steps, so no
    message is counted again as the window moves on. Ties go to the smaller word; empty tokens are no words.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        prior = sinks.last_progress(spark, out, epoch_id, TREND_PROGRESS)
        before = prior["newest"] if prior else -1
        step = F.floor(F.col("batch_id") / slide).alias("step")
        words = words_of(batch).filter("word != ''")
        sinks.write_epoch(words.groupBy(step, "word").agg(F.count(F.lit(1)).alias("n")), f"{out}/steps", epoch_id, ["step"])
        newest = batch.agg(F.greatest(F.max("batch_id"), F.lit(before))).first()[0]
        first, last = (before + 1) // slide, (newest + 1) // slide - 1
        if first <= last:
            steps = sinks.read_epochs(spark, f"{out}/steps", STEP_SCHEMA)
            sinks.write_epoch(_window_tops(steps, first, last, length, k), f"{out}/windows", epoch_id)
        sinks.write_progress(spark, out, epoch_id, (newest,), TREND_PROGRESS)

    return sinks.start(lines, handle, checkpoint, trigger)


def trending_words_result(spark: SparkSession, out: str, slide: int = 10, length: int = 3, k: int = 10) -> DataFrame:
    """``(window_no, rank, word, n)`` of all reported windows, and of the one still open as it stands."""
    done = sinks.read_epochs(spark, f"{out}/windows", TREND_SCHEMA).drop("epoch")
    progress = sinks.newest_progress(spark, out, TREND_PROGRESS)
    if progress is None or (progress["newest"] + 1) % slide == 0:
        return done
    current = progress["newest"] // slide
    steps = sinks.read_epochs(spark, f"{out}/steps", STEP_SCHEMA)
    return done.unionByName(_window_tops(steps, current, current, length, k))


# ---- block list with a persisted running total ---------------------------------------------

BLOCK_SCHEMA = "kind string, batch_id bigint, word string, n bigint"
BLOCK_PROGRESS = "dropped bigint"


def start_blocklist_counts(lines: DataFrame, blocked: list[str], out: str, checkpoint: str,
                           trigger: dict | None = None):
    """Per-batch counts of words not in ``blocked`` (kind ``word``) and, per batch, the
    number of blocked occurrences in all batches so far (kind ``dropped``).

    The dropped total is carried in the sink's progress record of each micro-batch, so
    a restart continues from the last completed batch and a replayed batch is written
    once. The block list is a literal set tested inside generated code, with no join.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        prior = sinks.last_progress(spark, out, epoch_id, BLOCK_PROGRESS)
        carried = prior["dropped"] if prior else 0
        words = words_of(batch)
        per_word = (words.filter(~F.col("word").isin(*blocked))
                    .groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("n")))
        # Counted per line, so a batch whose lines hold no token still gets its row.
        hits = F.size(F.filter(split_keep_inner(F.col("line"), " "), lambda w: w.isin(*blocked)))
        dropped = batch.groupBy("batch_id").agg(F.sum(F.coalesce(hits, F.lit(0))).alias("d"))
        # One row per producer batch of this micro-batch, so this window is small.
        running = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
        totals = dropped.select("batch_id", (F.sum("d").over(running) + F.lit(carried)).alias("n")).cache()
        rows = per_word.select(F.lit("word").alias("kind"), "batch_id", "word", "n").unionByName(
            totals.select(F.lit("dropped").alias("kind"), "batch_id", F.lit(None).cast("string").alias("word"), "n"))
        sinks.write_epoch(rows, out, epoch_id)
        newest = totals.agg(F.max("n")).first()[0]
        sinks.write_progress(spark, out, epoch_id, (newest if newest is not None else carried,), BLOCK_PROGRESS)
        totals.unpersist()

    return sinks.start(lines, handle, checkpoint, trigger)


def blocklist_result(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_epochs(spark, out, BLOCK_SCHEMA).select("kind", "batch_id", "word", "n")


# ---- cumulative totals in Spark's state store ----------------------------------------------

def start_running_totals(lines: DataFrame, seeds: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None):
    """Cumulative occurrences per word over the whole stream, plus each word's seed.

    The count is Spark's stateful streaming aggregation: partial counts per task, the
    running total per word in the checkpointed state store, and only words updated by
    a micro-batch are emitted (update mode). Seeds ``(word, n)`` are added to emitted
    totals, so a seed that never occurs produces nothing.
    """
    counts = words_of(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        seeded = batch.join(seeds.select("word", F.col("n").alias("seed")), "word", "left")
        sinks.write_epoch(seeded.select("word", (F.col("n") + F.coalesce("seed", F.lit(0))).alias("total")),
                          out, epoch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 second"})))
    return writer.start()


def running_totals_result(spark: SparkSession, out: str) -> DataFrame:
    """``(word, total)``: each word's total from the newest micro-batch that updated it."""
    rows = sinks.read_epochs(spark, out, "word string, total bigint")
    return rows.groupBy("word").agg(F.max_by("total", "epoch").alias("total"))


# ---- per-occurrence running counts in Spark's state store ------------------------------------

RUNNING_SCHEMA = "batch_id bigint, word string, running bigint"
RANGE_SCHEMA = "batch_id bigint, word string, start bigint, k bigint"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def occurrence_ranges(counts: DataFrame, chunk: int) -> DataFrame:
    """Expand ``(batch_id, word, start, k)`` into rows ``running = start+1 .. start+k``.

    A word with millions of occurrences is first cut into chunks of at most ``chunk``
    values, and the chunks are spread over tasks before they are expanded, so no task
    builds one huge array.
    """
    pieces = counts.select("batch_id", "word", "start", "k",
                           F.explode(F.sequence(F.lit(0), F.floor((F.col("k") - 1) / chunk).cast("bigint")))
                           .alias("piece"))
    lo = F.col("start") + F.col("piece") * chunk + 1
    hi = F.least(F.col("start") + F.col("k"), lo + chunk - 1)
    spread = pieces.repartition("word", "piece")
    return spread.select("batch_id", "word", F.explode(F.sequence(lo, hi)).alias("running"))


def _count_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(batch_id, word, k)``: occurrences within each record batch."""
    for batch in batches:
        counts = pa.Table.from_batches([batch]).group_by(["batch_id", "word"]).aggregate([([], "count_all")])
        yield from counts.rename_columns(["batch_id", "word", "k"]).combine_chunks().to_batches()


class RunningCount(StatefulProcessor):
    """Keeps one count per word and places each batch's occurrences after it."""

    def init(self, handle) -> None:
        self.count = handle.getValueState("count", "n bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        known = self.count.get() if self.count.exists() else (0,)
        k = pd.concat(list(rows)).groupby("batch_id")["k"].sum().sort_index()
        ends = k.cumsum() + known[0]
        self.count.update((int(ends.iloc[-1]),))
        yield pd.DataFrame({"batch_id": k.index, "word": key[0], "start": (ends - k).to_numpy(), "k": k.to_numpy()})

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.count.update((int(initialState["n"].iloc[0]),))

    def close(self) -> None:
        pass


def start_running_counts(lines: DataFrame, seeds: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None, chunk: int = 1 << 20):
    """Seeded running count per word that emits one row per occurrence: a word seen
    ``k`` times in a batch with count ``c`` before it yields ``c+1 .. c+k``.

    Words are counted in every task first, so a hot word ships few rows. Its count lives in the
    checkpointed state store, where it is looked up by key: a micro-batch costs its own size, not the
    vocabulary's. The ranges are expanded in parallel afterwards. Seeds load as the initial state.
    The state needs the RocksDB store; the session's own setting is restored once the query has
    started, since a query keeps the settings it started with.
    """
    spark = lines.sparkSession
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, ROCKSDB_PROVIDER)
    counts = words_of(lines).mapInArrow(_count_in_task, "batch_id bigint, word string, k bigint")
    ranges = counts.groupBy("word").transformWithStateInPandas(
        statefulProcessor=RunningCount(), outputStructType=RANGE_SCHEMA, outputMode="Append", timeMode="None",
        initialState=seeds.select("word", F.col("n").cast("bigint")).groupBy("word"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        sinks.write_epoch(occurrence_ranges(batch, chunk), out, epoch_id)

    try:
        return sinks.start(ranges, handle, checkpoint, trigger)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def running_counts_result(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_epochs(spark, out, RUNNING_SCHEMA).select("batch_id", "word", "running")


def seed_table(spark: SparkSession, seeds: dict[str, int]) -> DataFrame:
    """A small literal ``(word, n)`` table of initial counts."""
    return spark.createDataFrame(sorted(seeds.items()), "word string, n bigint")


def start_socket_word_counts(spark: SparkSession, host: str, port: int, out: str, checkpoint: str,
                             trigger: dict | None = None):
    """Per-batch word counts of text lines read from ``host:port`` as a client; each
    micro-batch is one batch, numbered by Spark's batch id. A socket cannot replay, so a
    restart loses lines that were received but not yet processed."""
    from fathom.streaming.sources import socket_lines

    def handle(batch: DataFrame, epoch_id: int) -> None:
        sinks.write_epoch(batch_counts(batch.withColumn("batch_id", F.lit(epoch_id).cast("bigint"))), out, epoch_id)

    return sinks.start(socket_lines(spark, host, port), handle, checkpoint, trigger or {"processingTime": "1 second"})
