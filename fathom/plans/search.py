"""Jobs over ``search_docs``: raw records mapped to typed index fields, then queried.

Every query reads the typed view from ``normalize``, so age is an integer and
birthday a timestamp whatever spelling the raw record used. The coercions are Column
expressions, so Parquet pushdown still reaches the raw columns the filters touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions import docs as D
from fathom.functions.parse import parse_flexible_timestamp, parse_loose_integer
from fathom.operators import search as S
from fathom.operators import search_index as I
from fathom.session import stored, work_folder
from fathom.sources.tables import read_table

INDEX_COLUMNS = ["_id", "id", "name", "age", "tags", "birthday", "gender", "address"]


def normalize(raw: DataFrame) -> DataFrame:
    """Typed index records: integer ``age`` and timestamp ``birthday``; other fields as given."""
    return raw.select(
        "_id", "id", "name",
        parse_loose_integer(F.col("age")).alias("age"),
        "tags",
        parse_flexible_timestamp(F.col("birthday")).alias("birthday"),
        "gender", "address",
    )


def _records(spark: SparkSession, root: str) -> DataFrame:
    return normalize(read_table(spark, root, "search_docs"))


# DuckDB reading of the same coercions, for the comparisons in tests.
_AGE_SQL = "(CASE WHEN regexp_matches(trim(age), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(age) AS INTEGER) END)"
_BIRTHDAY_SQL = """coalesce(
    CASE WHEN regexp_matches(birthday, '^[+-]?[0-9]+$') THEN make_timestamp(TRY_CAST(birthday AS BIGINT) * 1000) END,
    try_strptime(birthday, '%Y-%m-%dT%H:%M:%S.%gZ'),
    try_strptime(birthday, '%Y-%m-%d %H:%M:%S'))"""
_RECORDS_SQL = f"""(SELECT _id, id, name, {_AGE_SQL} AS age, tags, {_BIRTHDAY_SQL} AS birthday, gender, address
                    FROM search_docs)"""

SEARCH_NORMALIZE_SQL = f"SELECT * FROM {_RECORDS_SQL}"


def search_normalize(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the typed records as the index table and return it as stored."""
    out = out or work_folder(spark, "search_index")
    _records(spark, root).write.parquet(out)
    return spark.read.parquet(out)


SEARCH_TERM_SQL = """
SELECT 'name' AS term, _id FROM search_docs WHERE name = 'Mira Vex'
UNION ALL
SELECT 'tag' AS term, _id FROM search_docs WHERE list_contains(tags, 'java')
"""


def search_term(spark: SparkSession, root: str, name: str = "Mira Vex", tag: str = "java") -> DataFrame:
    """``(term, _id)``: records whose name is exactly ``name`` (term 'name') and records
    whose tags hold ``tag`` (term 'tag'), from one scan."""
    df = read_table(spark, root, "search_docs")
    return S.matching_terms(df, "_id", {"name": S.term("name", name), "tag": S.contains_term("tags", tag)})


SEARCH_WILDCARD_SQL = r"SELECT _id, name FROM search_docs WHERE name LIKE '%Vex' ESCAPE '\'"


def search_wildcard(spark: SparkSession, root: str, pattern: str = "*Vex") -> DataFrame:
    """Records whose whole name matches ``pattern`` (``*`` is any run, case-sensitive)."""
    df = read_table(spark, root, "search_docs")
    return df.filter(S.wildcard("name", pattern)).select("_id", "name")


SEARCH_AGE_RANGE_SQL = f"SELECT _id, name, age FROM {_RECORDS_SQL} WHERE age BETWEEN 23 AND 100"


def search_age_range(spark: SparkSession, root: str, gte: int = 23, lte: int = 100) -> DataFrame:
    """Records whose integer age lies in ``[gte, lte]``."""
    return _records(spark, root).filter(S.value_range("age", gte, lte)).select("_id", "name", "age")


SEARCH_BOOL_SQL = f"""
SELECT _id FROM {_RECORDS_SQL}
WHERE coalesce(name = '钱文明', false) OR (coalesce(list_contains(tags, 'redis'), false) AND coalesce(age >= 30, false))
"""


def search_bool(spark: SparkSession, root: str) -> DataFrame:
    """Records matching ``bool(should: [name = '钱文明', bool(must: [tags has 'redis',
    age >= 30], should: [gender = 'F'])])``; the inner should is ignored beside its musts."""
    inner = S.Bool(must=[S.contains_term("tags", "redis"), S.value_range("age", gte=30)],
                   should=[S.term("gender", "F")])
    query = S.Bool(should=[S.term("name", "钱文明"), inner])
    return _records(spark, root).filter(query.column()).select("_id")


SEARCH_FACETS_SQL = f"""
WITH r AS {_RECORDS_SQL},
c AS (SELECT 'age' AS facet, CAST(age AS VARCHAR) AS value, CAST(age AS DOUBLE) AS num, n
      FROM (SELECT age, count(*) AS n FROM r WHERE age IS NOT NULL GROUP BY age)
      UNION ALL
      SELECT 'name', name, NULL, n FROM (SELECT name, count(*) AS n FROM r WHERE name IS NOT NULL GROUP BY name))
SELECT facet, rank, value, n FROM (
  SELECT facet, CAST(row_number() OVER (PARTITION BY facet ORDER BY n DESC, num ASC NULLS LAST, value ASC) AS INTEGER)
         AS rank, value, n FROM c)
WHERE rank <= 10
"""


def search_facets(spark: SparkSession, root: str, size: int = 10) -> DataFrame:
    """Top ``size`` value counts of age and name, from one scan and one aggregation."""
    df = _records(spark, root)
    return S.facets(df, {"age": F.col("age"), "name": F.col("name")}, size)


SEARCH_PAGE_TOTAL_SQL = f"""
WITH m AS (SELECT _id, age FROM {_RECORDS_SQL} WHERE list_contains(tags, 'java'))
SELECT CAST(row_number() OVER (ORDER BY age DESC NULLS LAST, _id) AS INTEGER) AS pos, _id, age,
       (SELECT count(*) FROM m) AS total
FROM m ORDER BY age DESC NULLS LAST, _id LIMIT 10
"""


def search_page_total(spark: SparkSession, root: str, tag: str = "java", size: int = 10) -> DataFrame:
    """First page of records tagged ``tag`` by age descending (nulls last, ties by _id),
    every row carrying the total number of matches."""
    matches = _records(spark, root).filter(S.contains_term("tags", tag))
    order = [F.col("age").desc_nulls_last(), F.col("_id").asc()]
    return S.page_with_total(matches, order, size, ["_id", "age"])


SEARCH_POST_FILTER_SQL = f"""
WITH m AS (SELECT * FROM {_RECORDS_SQL} WHERE age BETWEEN 20 AND 40)
SELECT 'hit' AS kind, _id AS item, CAST(NULL AS BIGINT) AS n FROM m WHERE gender = 'M'
UNION ALL
SELECT * FROM (SELECT 'facet', name, count(*) AS n FROM m WHERE name IS NOT NULL GROUP BY name
               ORDER BY n DESC, name LIMIT 10)
"""


def search_post_filter(spark: SparkSession, root: str) -> DataFrame:
    """Hits with ``20 <= age <= 40`` and gender 'M'; the name facet counts every record
    of the age query, before the gender post filter."""
    df = _records(spark, root)
    return S.hits_and_facet(df, S.value_range("age", 20, 40), S.term("gender", "M"), "_id", "name")


def lookup_by_ids(spark: SparkSession, root: str, keys: DataFrame) -> DataFrame:
    """``(_id, id, name)`` of every record whose ``_id`` is in ``keys``."""
    df = read_table(spark, root, "search_docs").select("_id", "id", "name")
    return S.lookup_by_ids(df, keys, "_id")


def multi_table_lookup(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """``(source, _id, name)`` for ``(source, _id)`` requests over search_docs and user_docs.

    A user document's name is its ``name`` field when that is a JSON string.
    """
    users = read_table(spark, root, "user_docs")
    users = users.select("_id", D.string_value(D.parse_doc(F.col("doc")), "name").alias("name"))
    search = read_table(spark, root, "search_docs").select("_id", "name")
    return S.multi_table_lookup(requests, {"search_docs": search, "user_docs": users})


SEARCH_INDEX_LOAD_SQL = """
SELECT _id AS source_id, coalesce(CAST(id AS VARCHAR), 'source-' || _id) AS index_id, id IS NULL AS generated,
       name, age, tags, birthday, gender, address
FROM search_docs QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY _id DESC) = 1
"""


def load_index(records: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """``index`` with ``records`` added under their record number; of equal numbers, the largest ``_id`` stays.

    A record without a number gets an id made from its ``_id``, so loading it again replaces it.
    """
    rows = records.select(F.col("_id").alias("source_id"), F.coalesce(F.col("id").cast("string"), F.concat(F.lit("source-"), "_id")).alias("index_id"),
                          F.col("id").isNull().alias("generated"), "name", "age", "tags", "birthday", "gender", "address")
    rows = rows if index is None else index.unionByName(rows)
    newest = rows.groupBy("index_id").agg(F.max_by(F.struct(*rows.columns), "source_id").alias("r"))
    return newest.select("r.*")


def search_index_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the source records into an index table, then once more, which changes nothing."""
    records = read_table(spark, root, "search_docs")
    return stored(load_index(records, stored(load_index(records), "search-index")), "search-index")


def index_find(spark: SparkSession, root: str, keys: DataFrame, pattern: str = "*Vex") -> DataFrame:
    """``(found_by, _id, name)``: records found in a stored index by their id or by a pattern of their name.

    The index is written once; both searches then read only the row groups that can hold a match.
    """
    path = work_folder(spark, "search-index")
    I.write_search_index(_records(spark, root), path)
    index = I.read_search_index(spark, path)
    by_id = I.find_keys(index, keys).select(F.lit("id").alias("found_by"), "_id", "name")
    return by_id.unionByName(I.find_pattern(index, pattern).select(F.lit("name").alias("found_by"), "_id", "name"))
