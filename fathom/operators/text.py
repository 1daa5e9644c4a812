"""Text jobs over line tables: word counts, log search, top words.

All counts use Spark's two-phase aggregation: each task pre-aggregates its words before
the shuffle, so a very frequent word costs one row per task, not one row per
occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fathom.session import work_folder

from fathom.functions.tokens import split_keep_inner, whitespace_tokens


def word_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(word, n)``: occurrences of every whitespace-separated word of ``col``."""
    words = lines.select(F.explode(whitespace_tokens(F.col(col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_delimited(lines: DataFrame, sep: str, col: str = "line") -> DataFrame:
    """``(word, n)`` over tokens cut at ``sep``; inner and leading empty tokens count."""
    words = lines.select(F.explode(split_keep_inner(F.col(col), sep)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """``(rank, word, n)`` for the ``k`` most frequent words, ties to the smaller word.

    ``orderBy().limit()`` plans as a per-task top-k followed by one final merge of at
    most ``k`` rows per task (TakeOrderedAndProject).
    """
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word"))).alias("rank"),
        "word", "n")


def approx_distinct_words(lines: DataFrame, col: str = "line", rsd: float = 0.1) -> DataFrame:
    """One row with a HyperLogLog++ estimate of the number of distinct words."""
    words = lines.select(F.explode(whitespace_tokens(F.col(col))).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("n_words_approx"))


def log_search_counts(lines: DataFrame, first: str, second: str, col: str = "line") -> DataFrame:
    """Lines containing ``first``, and of those the lines also containing ``second``.

    Both counts come from one scan: the chained filters of a search become two
    conditional counts of a single aggregate.
    """
    has_first = F.col(col).contains(first)
    has_both = has_first & F.col(col).contains(second)
    return lines.agg(
        F.count_if(has_first).cast("bigint").alias("n_first"),
        F.count_if(has_both).cast("bigint").alias("n_both"))


def log_search_lines(lines: DataFrame, patterns: list[str], col: str = "line") -> DataFrame:
    """Lines containing every pattern (case-sensitive substrings), all columns kept."""
    cond = F.lit(True)
    for pattern in patterns:
        cond = cond & F.col(col).contains(pattern)
    return lines.filter(cond)


LINE_KEY = ["source_file", "byte_offset"]


def token_counts_once_per_key(lines: DataFrame, tokens, keys: list[str] = LINE_KEY, col: str = "line") -> DataFrame:
    """``(word, n)`` over ``tokens(line)``, counting each key's line once when rows equal
    in ``keys`` are copies of one line.

    Dropping copies directly shuffles every line with its text. Instead only the keys
    are shuffled, to find the keys delivered more than once; words are counted over all
    rows (pre-aggregated per task), and the words of the extra copies are subtracted.
    The repeated keys are written to a work table, whose size tells Spark whether the join
    that picks out their lines can broadcast them.
    """
    spark, folder = lines.sparkSession, work_folder(lines.sparkSession, "repeated-keys")
    (lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
     .filter(F.col("_copies") > 1).write.parquet(folder))
    repeated = spark.read.parquet(folder)
    everything = (lines.select(F.explode(tokens(F.col(col))).alias("word"))
                  .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    copies = lines.join(repeated, keys).dropDuplicates(keys)
    extra = (copies.select(F.explode(tokens(F.col(col))).alias("word"), (F.col("_copies") - 1).alias("w"))
             .groupBy("word").agg(F.sum("w").alias("extra")))
    return everything.join(extra, "word", "left").select(
        "word", (F.col("n") - F.coalesce(F.col("extra"), F.lit(0))).alias("n"))


def log_search_counts_once_per_key(lines: DataFrame, first: str, second: str, keys: list[str] = LINE_KEY,
                                   col: str = "line") -> DataFrame:
    """``(n_first, n_both)`` counting each key's line once: the filter on ``first`` runs
    in the scan, and only the keys of matching lines are shuffled to drop copies."""
    hits = lines.filter(F.col(col).contains(first)).select(*keys, F.col(col).contains(second).alias("_both"))
    once = hits.dropDuplicates(keys)
    return once.agg(F.count(F.lit(1)).alias("n_first"), F.count_if("_both").cast("bigint").alias("n_both"))
