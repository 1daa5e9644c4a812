"""Jobs over ``text_lines`` (log and note files, one row per line).

Every job counts one row per ``(source_file, byte_offset)``: a line delivered twice by
the reader counts once. Jobs drop copies as late as possible (after filters) or, for
word counts, find copies from the keys alone so the line text is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions.tokens import whitespace_tokens
from fathom.operators import text as T
from fathom.operators.ranking import top_n_per_group
from fathom.operators.relational import top_k
from fathom.session import stored, work_folder
from fathom.sources.tables import distinct_lines, path_exists, read_table
from fathom.sources.writers import read_text_pairs, write_bounded_files, write_text_pairs


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return distinct_lines(read_table(spark, root, "text_lines"))


# Whitespace word counts over the distinct lines.
WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
      FROM (SELECT DISTINCT source_file, byte_offset, line FROM text_lines))
GROUP BY word
"""


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(word, n)`` over all distinct text lines, without writing anything."""
    from fathom.functions.tokens import whitespace_tokens

    return T.token_counts_once_per_key(read_table(spark, root, "text_lines"), whitespace_tokens)


def word_count_to_text(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Count every whitespace-separated word and save ``word<TAB>n`` lines.

    Returns the counts read back from the written folder.
    """
    out = out or work_folder(spark, "word_count_to_text")
    write_text_pairs(word_counts(spark, root), out, "word", "n", style="tab")
    return read_text_pairs(spark, out, "word", "n", style="tab")


# Comma tokens: Java split rules (leading and inner empties kept, trailing ones dropped).
COMMA_WORD_COUNT_SQL = r"""
WITH l AS (SELECT DISTINCT source_file, byte_offset, line FROM text_lines),
t AS (
  SELECT CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS toks
  FROM l)
SELECT word, count(*) AS n FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word
"""


def comma_word_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Count comma-separated tokens, empty tokens included, saved as ``(token,n)`` lines.

    Returns the counts read back from the written folder.
    """
    out = out or work_folder(spark, "comma_word_count")
    from fathom.functions.tokens import split_keep_inner

    counts = T.token_counts_once_per_key(read_table(spark, root, "text_lines"), lambda c: split_keep_inner(c, ","))
    write_text_pairs(counts, out, "word", "n", style="tuple")
    return read_text_pairs(spark, out, "word", "n", style="tuple")


LOG_SEARCH_COUNTS_SQL = """
WITH l AS (SELECT DISTINCT source_file, byte_offset, line FROM text_lines)
SELECT count(*) FILTER (WHERE contains(line, 'ERROR')) AS n_error,
       count(*) FILTER (WHERE contains(line, 'ERROR') AND contains(line, 'MySQL')) AS n_error_mysql
FROM l
"""


def log_search_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines containing ERROR, and of those the lines that also contain MySQL."""
    counts = T.log_search_counts_once_per_key(read_table(spark, root, "text_lines"), "ERROR", "MySQL")
    return counts.select(F.col("n_first").alias("n_error"), F.col("n_both").alias("n_error_mysql"))


LOG_SEARCH_LINES_SQL = """
SELECT DISTINCT source_file, byte_offset, line FROM text_lines
WHERE contains(line, 'ERROR') AND contains(line, 'MySQL')
"""


def log_search_lines(spark: SparkSession, root: str) -> DataFrame:
    """The distinct lines containing both ERROR and MySQL.

    The substring filter runs before the de-duplication shuffle, so only matching lines
    are shuffled.
    """
    lines = read_table(spark, root, "text_lines")
    return distinct_lines(T.log_search_lines(lines, ["ERROR", "MySQL"]))


WORD_COUNT_TOP_K_SQL = r"""
WITH c AS (
  SELECT word, count(*) AS n
  FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
        FROM (SELECT DISTINCT source_file, byte_offset, line FROM text_lines))
  GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM c QUALIFY rank <= 20
"""


def word_count_top_k(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words with rank 1..k, ties to the smaller word."""
    return T.top_words(word_counts(spark, root), k)


def approx_distinct_words(spark: SparkSession, root: str, rsd: float = 0.1) -> DataFrame:
    """HyperLogLog estimate of the number of distinct words (target error ``rsd``).

    Copies of a line cannot change a distinct count, so no de-duplication shuffle is
    needed: the sketch is built map-side and merged once.
    """
    return T.approx_distinct_words(read_table(spark, root, "text_lines"), rsd=rsd)


EXPORT_ERROR_LINES_SQL = """
SELECT DISTINCT source_file, byte_offset, line FROM text_lines WHERE contains(line, 'ERROR')
"""


def export_error_lines(spark: SparkSession, root: str, out: str | None = None,
                       max_rows_per_file: int = 10_000) -> DataFrame:
    """Export every distinct line containing ERROR into files of at most 10,000 rows.

    Returns the rows read back from the export folder.
    """
    out = out or work_folder(spark, "export_error_lines")
    matches = distinct_lines(T.log_search_lines(read_table(spark, root, "text_lines"), ["ERROR"]))
    write_bounded_files(matches, out, max_rows_per_file)
    return spark.read.parquet(out)


WORD_FILE_INDEX_SQL = """
WITH once AS (SELECT DISTINCT source_file, byte_offset, line FROM text_lines),
w AS (SELECT source_file, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word FROM once)
SELECT word, source_file, count(*) AS n, count(*) OVER (PARTITION BY word) AS n_files FROM w GROUP BY word, source_file
"""


def word_file_index(spark: SparkSession, root: str) -> DataFrame:
    """For each word the files that hold it, with its count in each and the number of files.

    Counts are summed per task before the shuffle, so a frequent word sends one row for each
    task and file. The number of files comes from a join with a second such count.
    """
    words = _lines(spark, root).select("source_file", F.explode(whitespace_tokens(F.col("line"))).alias("word"))
    counts = words.groupBy("word", "source_file").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files")), "word").select(
        "word", "source_file", "n", "n_files")


# Date, level, component and message of a log line; thread names stand in brackets.
LOG_LINE_PATTERN = (r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}),([0-9]{3}) ([^ ]+) \[([^\]]+)\] ([^ ]+) - "
                    r"((?s:.*))\z")

LOG_ERROR_REPORT_SQL = r"""
WITH once AS (SELECT DISTINCT source_file, byte_offset, line FROM text_lines),
p AS (SELECT regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}),[0-9]{3} ([^ ]+) \[[^\]]+\] ([^ ]+) - ',
                            ['day', 'clock', 'level', 'component']) AS x FROM once)
SELECT CAST(x.day AS DATE) AS day, x.component AS component, count(*) AS n_lines, count(*) FILTER (x.level = 'ERROR') AS n_errors
FROM p WHERE try_cast(x.day || ' ' || x.clock AS TIMESTAMP) IS NOT NULL AND x.day != '' GROUP BY 1, 2
"""


def _log_part(i: int) -> Column:
    return F.regexp_extract("line", LOG_LINE_PATTERN, i)


def _logged_at() -> Column:
    """When a log line was written; null for lines of another form."""
    return F.try_to_timestamp(F.concat(_log_part(1), F.lit(" "), _log_part(2), F.lit("."), _log_part(3)),
                              F.lit("yyyy-MM-dd HH:mm:ss.SSS"))


def log_error_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Log lines and errors per day and component.

    The lines are first parsed into a table under ``out``: ``log`` holds the typed log lines and
    ``other`` all lines of another form, word for word.
    """
    out = out or work_folder(spark, "log-report")

    parsed = _lines(spark, root).withColumn("logged_at", _logged_at())
    names = {4: "level", 5: "thread", 6: "component", 7: "message"}
    typed = parsed.select(
        "source_file", "byte_offset", "logged_at", *(F.when(F.col("logged_at").isNotNull(), _log_part(i)).alias(n) for i, n in names.items()),
        F.when(F.col("logged_at").isNull(), F.col("line")).alias("line"),
        F.when(F.col("logged_at").isNull(), "other").otherwise("log").alias("form"))
    typed.write.partitionBy("form").parquet(out)
    log = spark.read.schema(typed.schema).parquet(out).filter("form = 'log'")
    return log.groupBy(F.to_date("logged_at").alias("day"), "component").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("level") == "ERROR").cast("bigint").alias("n_errors"))


LOG_WORST_DAYS_SQL = r"""
WITH once AS (SELECT DISTINCT source_file, byte_offset, line FROM text_lines),
p AS (SELECT *, regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}),[0-9]{3} ([^ ]+) \[[^\]]+\] [^ ]+ - ',
                               ['day', 'clock', 'level']) AS x FROM once),
l AS (SELECT source_file, byte_offset, CAST(x.day AS DATE) AS day, x.level AS level, line FROM p
      WHERE x.day != '' AND try_cast(x.day || ' ' || x.clock AS TIMESTAMP) IS NOT NULL),
w AS (SELECT day, count(*) AS n_errors, CAST(row_number() OVER (ORDER BY count(*) DESC, day) AS INTEGER) AS day_rank
      FROM l WHERE level = 'ERROR' GROUP BY day)
SELECT source_file, byte_offset, day, day_rank, n_errors, line FROM l JOIN w USING (day) WHERE day_rank <= 10
"""


def log_worst_days(spark: SparkSession, root: str, days: int = 10, out: str | None = None) -> DataFrame:
    """All log lines of the ``days`` days with the most errors.

    The log is kept under ``out`` as a table partitioned by day. The worst days are a table of a few
    rows; joined with the log, they let Spark read the partitions of those days alone.
    """
    out = out or work_folder(spark, "log-by-day")
    lines = _lines(spark, root).select("source_file", "byte_offset", "line", _log_part(4).alias("level"),
                                       F.to_date(_logged_at()).alias("day")).filter("day is not null")
    lines.hint("rebalance", "day").write.partitionBy("day").parquet(out)
    log = spark.read.schema(lines.schema).parquet(out)
    errors = log.filter("level = 'ERROR'").groupBy("day").agg(F.count(F.lit(1)).alias("n_errors"))
    worst = stored(top_k(errors, [F.desc("n_errors"), F.asc("day")], days, "day_rank"), "worst-days").filter(F.col("day_rank") <= days)
    return log.join(worst, "day").select("source_file", "byte_offset", "day", "day_rank", "n_errors", "line")


def summarise_new_files(lines: DataFrame, store: str) -> None:
    """Add one summary for each file of ``lines`` that has none under ``store`` yet: a sketch of its distinct words.

    The lines of files that have one are filtered out before their words are looked at.
    """
    spark = lines.sparkSession
    if path_exists(spark, store):
        lines = lines.join(spark.read.parquet(store).select("source_file"), "source_file", "left_anti")
    # An outer explode keeps files without words.
    words = lines.select("source_file", F.explode_outer(whitespace_tokens(F.col("line"))).alias("word"))
    words.groupBy("source_file").agg(F.hll_sketch_agg("word").alias("words")).write.mode("append").parquet(store)


def words_by_folder(summaries: DataFrame) -> DataFrame:
    """``(folder, n_files, n_words_approx)`` for every folder above the files of ``summaries``; the root is ``''``."""
    names = F.filter(F.split("source_file", "/"), lambda name: name != "")
    folders = F.transform(F.sequence(F.lit(0), F.greatest(F.size(names) - 1, F.lit(0))),
                          lambda depth: F.array_join(F.slice(names, 1, depth), "/"))
    return summaries.select("words", F.explode(folders).alias("folder")).groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_files"), F.hll_sketch_estimate(F.hll_union_agg("words")).alias("n_words_approx"))


def distinct_words_rollup(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Files and estimated distinct words under every folder, from one small summary for each file.

    With the ``store`` of an earlier run, only files that are new since then are read.
    """
    store = store or work_folder(spark, "file-word-sketches")
    summarise_new_files(read_table(spark, root, "text_lines"), store)
    return words_by_folder(spark.read.parquet(store))


FILE_KEYWORDS_SQL = r"""
WITH l AS (SELECT DISTINCT source_file, byte_offset, line FROM text_lines),
w AS (SELECT source_file, lower(unnest(regexp_extract_all(line, '\p{L}+'))) AS word FROM l),
c AS (SELECT source_file, word, count(*) AS n FROM w GROUP BY ALL),
f AS (SELECT word, count(*) AS n_files FROM c GROUP BY word),
s AS (SELECT source_file, word, n, round(n * ln((SELECT count(DISTINCT source_file) FROM c) / n_files), 6) AS score
      FROM c JOIN f USING (word))
SELECT source_file, CAST(row_number() OVER (PARTITION BY source_file ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, n, score
FROM s QUALIFY rank <= 10
"""


def file_keywords(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` words most typical of each text file: frequent in it, and in few other files.

    A word is a run of letters of any script, in lower case. It scores its occurrences times the
    logarithm of how many files there are for each file that holds it.
    """
    words = _lines(spark, root).select("source_file", F.explode(F.regexp_extract_all("line", F.lit(r"\p{L}+"), 0)).alias("word"))
    counts = stored(words.groupBy("source_file", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("n")), "file-words")
    spread = stored(counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files")), "word-files")
    n_files = counts.agg(F.count_distinct("source_file")).first()[0]
    scored = counts.join(spread, "word").withColumn("score", F.round(F.col("n") * F.log(F.lit(n_files) / F.col("n_files")), 6))
    best = top_n_per_group(scored, ["source_file"], [F.desc("score"), F.asc("word")], n)
    return best.select("source_file", "rank", "word", "n", "score")
