"""Jobs over ``reading_lines`` (temperature station files): parse, sort by year, peaks.

Peak and daily-maximum jobs skip the line de-duplication: a copy of a line can change
neither a maximum nor the earliest time of a maximum.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions.parse import parse_reading
from fathom.operators.ranking import top_n_per_group, write_sorted_groups
from fathom.session import work_folder
from fathom.sources.tables import distinct_lines, read_table

READING_COLUMNS = ["source_file", "byte_offset", "year", "reading_time", "reading"]


def parsed_readings(lines: DataFrame) -> DataFrame:
    """Every line with ``valid``, ``year``, ``reading_time`` and ``reading``."""
    p = lines.select("source_file", "byte_offset", parse_reading(F.col("line")).alias("p"))
    return p.select("source_file", "byte_offset", "p.valid",
                    F.year("p.reading_time").alias("year"), "p.reading_time", "p.reading")


def valid_readings(lines: DataFrame) -> DataFrame:
    return parsed_readings(lines).filter("valid").select(*READING_COLUMNS)


READINGS_SQL_CTE = r"""
WITH l AS (SELECT DISTINCT source_file, byte_offset, line FROM reading_lines),
f AS (SELECT source_file, byte_offset, string_split(regexp_replace(line, ' +$', ''), ' ') AS p FROM l),
v AS (
  SELECT source_file, byte_offset, p,
         try_strptime(p[1] || ' ' || p[2], '%Y-%m-%d %H:%M:%S') AS reading_time,
         TRY_CAST(p[3] AS INTEGER) AS reading
  FROM f
  WHERE len(p) = 3 AND regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND regexp_full_match(p[2], '[0-9]{2}:[0-9]{2}:[0-9]{2}') AND regexp_full_match(p[3], '[+-]?[0-9]+')),
r AS (SELECT source_file, byte_offset, CAST(year(reading_time) AS INTEGER) AS year, reading_time, reading
      FROM v WHERE reading_time IS NOT NULL AND reading IS NOT NULL)
"""

YEARLY_READINGS_SORTED_SQL = READINGS_SQL_CTE + "SELECT * FROM r"


def yearly_readings_sorted(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse readings, drop malformed lines and write one folder per year, hottest first.

    Next to the folders, ``_parse_report.json`` records how many distinct lines were
    read, kept and dropped. Returns the written rows read back.
    """
    out = out or work_folder(spark, "yearly_readings_sorted")
    parsed = parsed_readings(distinct_lines(read_table(spark, root, "reading_lines")))
    report = parsed.agg(F.count(F.lit(1)).alias("lines"), F.count_if("valid").alias("valid")).first()
    good = parsed.filter("valid").select(*READING_COLUMNS)
    write_sorted_groups(good, out, "year", [F.col("reading").desc(), F.col("reading_time").asc(),
                                            F.col("source_file").asc(), F.col("byte_offset").asc()])
    summary = {"lines": report["lines"], "valid": report["valid"], "dropped": report["lines"] - report["valid"]}
    spark.createDataFrame([json.dumps(summary)], "string").coalesce(1).write.text(out + "/_parse_report.json")
    back = spark.read.parquet(out)
    return back.select("source_file", "byte_offset", F.col("year").cast("int"), "reading_time", "reading")


YEARLY_PEAK_READING_SQL = READINGS_SQL_CTE + """
SELECT year, max(reading) AS peak_reading, arg_min(reading_time, (-reading, reading_time)) AS peak_time
FROM r GROUP BY year
"""


def yearly_peak_reading(spark: SparkSession, root: str) -> DataFrame:
    """Highest reading of every year and the earliest time it was taken."""
    r = valid_readings(read_table(spark, root, "reading_lines"))
    return r.groupBy("year").agg(
        F.max("reading").alias("peak_reading"),
        F.min_by("reading_time", F.struct(F.negative("reading"), F.col("reading_time"))).alias("peak_time"))


YEARLY_TOP_DAYS_SQL = READINGS_SQL_CTE + """
, d AS (SELECT year, CAST(reading_time AS DATE) AS day, max(reading) AS max_reading FROM r GROUP BY year, day)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY max_reading DESC, day) AS INTEGER) AS rank,
       day, max_reading
FROM d QUALIFY rank <= 10
"""


def yearly_top_days(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` days of every year with the highest daily maximum, ties by earlier day."""
    r = valid_readings(read_table(spark, root, "reading_lines"))
    daily = r.groupBy("year", F.to_date("reading_time").alias("day")).agg(F.max("reading").alias("max_reading"))
    top = top_n_per_group(daily, ["year"], [F.col("max_reading").desc(), F.col("day").asc()], n)
    return top.select("year", "rank", "day", "max_reading")
