"""Jobs over ``user_docs``: one JSON document per ``_id``.

Documents are parsed into Spark's Variant type, which keeps field types, absent fields
and JSON nulls apart. Filters compare values only within their JSON type class, so the
string ``"28"`` never equals the number 28.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions import docs as D
from fathom.operators import relational as R
from fathom.session import work_folder
from fathom.sources.tables import path_exists, read_table


def _docs(spark: SparkSession, root: str) -> DataFrame:
    """``(_id, doc, v)`` where ``v`` is the parsed Variant of ``doc``."""
    return read_table(spark, root, "user_docs").withColumn("v", D.parse_doc(F.col("doc")))


def _v() -> Column:
    return F.col("v")

# DuckDB helpers for the oracles: JSON type of a top-level field and its typed values.
NUM_TYPES = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"


def _is_num(f: str) -> str:
    return f"coalesce(json_type(doc, '$.{f}') IN {NUM_TYPES}, false)"


def _num(f: str) -> str:
    return f"(CASE WHEN {_is_num(f)} THEN CAST(json_extract(doc, '$.{f}') AS DOUBLE) END)"


def _str(f: str) -> str:
    return f"(CASE WHEN json_type(doc, '$.{f}') = 'VARCHAR' THEN json_extract_string(doc, '$.{f}') END)"


DOC_INGEST_SQL = f"""
SELECT _id, {_str('name')} AS name, {_num('age')} AS age_num,
  CASE WHEN json_type(doc, '$.age') IS NULL THEN 'absent' WHEN json_type(doc, '$.age') = 'NULL' THEN 'null'
       WHEN json_type(doc, '$.age') = 'VARCHAR' THEN 'string' WHEN {_is_num('age')} THEN 'number'
       ELSE lower(json_type(doc, '$.age')) END AS age_kind,
  {_str('region')} AS region, {_str('birthday')} AS birthday,
  TRY_CAST(CASE WHEN json_type(doc, '$.createTime."$date"') = 'VARCHAR'
                THEN json_extract_string(doc, '$.createTime."$date"') END AS TIMESTAMPTZ)::TIMESTAMP AS create_time,
  CASE WHEN json_type(doc, '$.info.sex') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(doc, '$.info.sex') AS INTEGER) END AS sex,
  CASE WHEN json_type(doc, '$.title') = 'ARRAY' THEN CAST(json_extract_string(doc, '$.title[*]') AS VARCHAR[]) END AS titles,
  {_str('email')} AS email
FROM user_docs
"""


def ingest(docs: DataFrame) -> DataFrame:
    """Typed columns of every document, beside the Variant itself (column ``v``)."""
    create_time = F.try_to_timestamp(F.try_variant_get(_v(), D.path_of("createTime.$date"), "string"))
    create_time = F.when(D.is_string(_v(), "createTime.$date"), create_time)
    titles = F.when(D.kind(D.field(_v(), "title")).startswith("ARRAY"), F.try_variant_get(_v(), "$.title", "array<string>"))
    return docs.select(
        "_id",
        D.string_value(_v(), "name").alias("name"),
        D.number_value(_v(), "age").alias("age_num"),
        D.value_kind(_v(), "age").alias("age_kind"),
        D.string_value(_v(), "region").alias("region"),
        D.string_value(_v(), "birthday").alias("birthday"),
        create_time.alias("create_time"),
        F.when(D.is_integer(_v(), "info.sex"), F.try_variant_get(_v(), "$.info.sex", "int")).alias("sex"),
        titles.alias("titles"),
        D.string_value(_v(), "email").alias("email"),
        "v",
    )


def doc_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the documents as a Parquet table with the Variant and typed columns.

    Returns the typed columns read back from the stored table.
    """
    out = out or work_folder(spark, "doc_ingest")
    ingest(_docs(spark, root)).write.parquet(out)
    return spark.read.parquet(out).drop("v")


DOC_FILTER_REGION_AGE_SQL = f"""
SELECT _id FROM user_docs WHERE {_str('region')} = '月湾区' AND {_num('age')} = 28
"""


def doc_filter_region_age(spark: SparkSession, root: str, region: str = "月湾区", age: float = 28) -> DataFrame:
    """Documents whose region is the given string and whose age is the given number."""
    cond = D.string_equals(_v(), "region", region) & D.number_equals(_v(), "age", age)
    return _docs(spark, root).filter(cond).select("_id")


DOC_FILTER_AGE_RANGE_SQL = f"""
SELECT _id, {_num('age')} AS age FROM user_docs WHERE {_num('age')} BETWEEN 25 AND 30
"""


def doc_filter_age_range(spark: SparkSession, root: str, low: float = 25, high: float = 30) -> DataFrame:
    """Documents whose numeric age lies in ``[low, high]``; text ages never match."""
    age = D.number_value(_v(), "age")
    return _docs(spark, root).filter(D.truthy(age.between(low, high))).select("_id", age.alias("age"))


DOC_FILTER_ANY_SQL = f"""
SELECT _id FROM user_docs
WHERE coalesce({_num('age')} <= 25, false) OR coalesce({_num('age')} > 28, false) OR coalesce({_str('name')} = '陈志', false)
"""


def any_of(*conds: Column) -> Column:
    out = F.lit(False)
    for cond in conds:
        out = out | D.truthy(cond)
    return out


def doc_filter_any(spark: SparkSession, root: str) -> DataFrame:
    """Documents with a numeric age of at most 25 or over 28, or the name '陈志'."""
    age = D.number_value(_v(), "age")
    cond = any_of(age <= 25, age > 28, D.string_equals(_v(), "name", "陈志"))
    return _docs(spark, root).filter(cond).select("_id")


DOC_FILTER_IN_NOT_IN_SQL = f"""
SELECT 'in' AS test, _id FROM user_docs WHERE coalesce({_str('region')} IN ('云岭区', 'Lakeside'), false)
UNION ALL
SELECT 'not_in', _id FROM user_docs WHERE NOT coalesce({_num('age')} IN (20, 30), false)
"""


def doc_filter_in_not_in(spark: SparkSession, root: str, regions: tuple = ("云岭区", "Lakeside"),
                         ages: tuple = (20, 30)) -> DataFrame:
    """Rows ``('in', _id)`` for listed regions and ``('not_in', _id)`` for ages not listed.

    ``not_in`` keeps documents whose age is absent, null, text or another number.
    """
    docs = _docs(spark, root)
    region_in = D.truthy(D.string_value(_v(), "region").isin(*regions))
    age_in = D.truthy(D.number_value(_v(), "age").isin(*[float(a) for a in ages]))
    tagged = docs.select("_id", F.explode(F.array(
        F.when(region_in, F.lit("in")), F.when(~age_in, F.lit("not_in")))).alias("test"))
    return tagged.filter(F.col("test").isNotNull()).select("test", "_id")


DOC_FIELD_CHECKS_SQL = """
SELECT 'email_exists' AS "check", _id FROM user_docs WHERE json_type(doc, '$.email') IS NOT NULL
UNION ALL
SELECT 'age_is_string', _id FROM user_docs WHERE json_type(doc, '$.age') = 'VARCHAR'
"""


def doc_field_checks(spark: SparkSession, root: str) -> DataFrame:
    """``('email_exists', _id)`` when the field exists (JSON null counts) and
    ``('age_is_string', _id)`` when the age is stored as text."""
    tagged = _docs(spark, root).select("_id", F.explode(F.array(
        F.when(D.present(_v(), "email"), F.lit("email_exists")),
        F.when(D.is_string(_v(), "age"), F.lit("age_is_string")))).alias("check"))
    return tagged.filter(F.col("check").isNotNull()).select("check", "_id")


DOC_BIRTHDAY_REGEX_SQL = f"""
SELECT _id, {_str('birthday')} AS birthday FROM user_docs WHERE regexp_matches({_str('birthday')}, '-01-02 1')
"""


def doc_birthday_regex(spark: SparkSession, root: str, pattern: str = "-01-02 1") -> DataFrame:
    """Documents whose birthday text contains a match of an unanchored regex."""
    birthday = D.string_value(_v(), "birthday")
    return _docs(spark, root).filter(D.truthy(birthday.rlike(pattern))).select("_id", birthday.alias("birthday"))


DOC_BIRTHDAY_TEXT_RANGE_SQL = f"""
SELECT _id, {_str('birthday')} AS birthday FROM user_docs
WHERE {_str('birthday')} BETWEEN '1989-01-02 11:32:33' AND '1995-01-02 11:22:33'
"""


def doc_birthday_text_range(spark: SparkSession, root: str, low: str = "1989-01-02 11:32:33",
                            high: str = "1995-01-02 11:22:33") -> DataFrame:
    """Documents whose birthday text lies in ``[low, high]`` by code points."""
    birthday = D.string_value(_v(), "birthday")
    return _docs(spark, root).filter(D.truthy(birthday.between(low, high))).select("_id", birthday.alias("birthday"))


DOC_CREATE_TIME_RANGE_SQL = """
WITH t AS (SELECT _id, TRY_CAST(CASE WHEN json_type(doc, '$.createTime."$date"') = 'VARCHAR'
                THEN json_extract_string(doc, '$.createTime."$date"') END AS TIMESTAMPTZ)::TIMESTAMP AS create_time
           FROM user_docs)
SELECT _id, create_time FROM t
WHERE create_time >= TIMESTAMP '1993-01-02 11:22:33' AND create_time < TIMESTAMP '1998-01-02 11:22:33'
"""


def doc_create_time_range(spark: SparkSession, root: str, start: str = "1993-01-02 11:22:33",
                          end: str = "1998-01-02 11:22:33") -> DataFrame:
    """Documents created in ``[start, end)`` (UTC)."""
    typed = ingest(_docs(spark, root)).select("_id", "create_time")
    cond = (F.col("create_time") >= F.to_timestamp(F.lit(start))) & (F.col("create_time") < F.to_timestamp(F.lit(end)))
    return typed.filter(D.truthy(cond))


DOC_PROJECT_FIELDS_SQL = f"SELECT _id, {_str('name')} AS name, {_str('region')} AS region FROM user_docs"


def doc_project_fields(spark: SparkSession, root: str, fields: tuple = ("name", "region")) -> DataFrame:
    """Only the chosen fields (as text when they are JSON strings) and ``_id``."""
    return _docs(spark, root).select("_id", *[D.string_value(_v(), f).alias(f) for f in fields])


def doc_project_exclude(spark: SparkSession, root: str, excluded: str = "name") -> DataFrame:
    """Every document without one top-level field; all others keep their value and type."""
    rest = F.map_filter(D.as_field_map(F.col("doc")), lambda name, _: name != excluded)
    return read_table(spark, root, "user_docs").select("_id", F.to_json(rest).alias("doc"))


DOC_FILTER_NOT_EQUAL_SQL = f"""
SELECT _id, {_str('region')} AS region FROM user_docs WHERE {_str('region')} IS DISTINCT FROM '月湾区'
"""


def doc_filter_not_equal(spark: SparkSession, root: str, region: str = "月湾区") -> DataFrame:
    """Documents whose region is not ``region``, with those that have no text there."""
    return (_docs(spark, root).filter(~D.string_equals(_v(), "region", region))
            .select("_id", D.string_value(_v(), "region").alias("region")))


DOCS_COUNT_BY_REGION_SQL = f"""
WITH c AS (SELECT {_str('region')} AS region, count(*) AS n FROM user_docs GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, region ASC NULLS LAST) AS INTEGER) AS rank, region, n FROM c
"""


def docs_count_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Documents per region, largest first; non-text regions form one null group."""
    ranked = R.ranked_group_counts(_docs(spark, root), D.string_value(_v(), "region"), "region")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "region", "n")


DOCS_PAGE_BY_ID_SQL = """
SELECT CAST(row_number() OVER (ORDER BY _id DESC) - 1 AS INTEGER) AS pos, _id, doc FROM user_docs
QUALIFY pos BETWEEN 1 AND 5
"""


def docs_page_by_id(spark: SparkSession, root: str, skip: int = 1, size: int = 5) -> DataFrame:
    """One page of documents by ``_id`` descending (text order), after ``skip`` rows."""
    docs = read_table(spark, root, "user_docs")
    return R.page(docs, [F.col("_id").desc()], skip, size).select("pos", "_id", "doc")


DOCS_PAGE_AFTER_KEY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY _id) AS INTEGER) AS pos, _id, doc FROM user_docs WHERE _id > '6'
QUALIFY pos <= 100
"""


def docs_page_after_key(spark: SparkSession, root: str, after: str = "6", size: int = 100) -> DataFrame:
    """The ``size`` documents following ``after`` in ``_id`` order, without an offset."""
    docs = read_table(spark, root, "user_docs")
    return R.page_after_key(docs, "_id", after, size).select("pos", "_id", "doc")



def docs_export_key_ranges(spark: SparkSession, root: str, n: int = 8, out: str | None = None,
                           tasks_per_range: int | None = None) -> DataFrame:
    """Export all documents as ``n`` disjoint, ascending ``_id`` ranges, each sorted.

    Range bounds come from a sample of the keys, so ranges are roughly equal in size.
    Each range is written by ``tasks_per_range`` tasks (by default enough to use the
    session's shuffle parallelism), which split it into consecutive sub-ranges: every
    task writes one sorted file, and a range's files in name order hold its rows in
    order. Output ``range_no=i`` holds range ``i``; the returned rows are read back.
    """
    out = out or work_folder(spark, "docs_export_key_ranges")
    per = tasks_per_range or max(1, -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // n))
    docs = read_table(spark, root, "user_docs")
    ranged = docs.repartitionByRange(n * per, "_id").withColumn(
        "range_no", F.floor(F.spark_partition_id() / per).cast("int"))
    # The writer keeps an existing order only when it starts with the partition column.
    ranged.sortWithinPartitions("range_no", "_id").write.partitionBy("range_no").parquet(out)
    back = spark.read.parquet(out)
    return back.select("_id", "doc", F.col("range_no").cast("int").alias("range_no"))


def document_titles(_id: str, doc: str):
    """A user-written row function: one ``(_id, pos, title)`` per element of the
    document's ``title`` array that is a JSON string; nothing for other documents."""
    import json

    try:
        parsed = json.loads(doc) if doc is not None else None
    except ValueError:
        return
    titles = parsed.get("title") if isinstance(parsed, dict) else None
    if not isinstance(titles, list):
        return
    for pos, title in enumerate(titles):
        if isinstance(title, str):
            yield _id, pos, title


UDF_FLAT_MAP_TITLES_SQL = """
SELECT _id, CAST(pos - 1 AS INTEGER) AS pos, t AS title
FROM (SELECT _id, unnest(CAST(json_extract(doc, '$.title[*]') AS JSON[])) AS e,
             generate_subscripts(CAST(json_extract(doc, '$.title[*]') AS JSON[]), 1) AS pos
      FROM user_docs WHERE json_type(doc, '$.title') = 'ARRAY') x,
     LATERAL (SELECT json_extract_string(e, '$') AS t) y
WHERE json_type(e) = 'VARCHAR'
"""


def udf_flat_map_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles of every document through the user-written ``document_titles`` function."""
    from fathom.operators.udtfs import flat_map

    return flat_map(read_table(spark, root, "user_docs"), document_titles, ["_id", "doc"],
                    "_id string, pos int, title string")


DOCS_PAGES_SQL = """
SELECT CAST((row_number() OVER (ORDER BY _id) - 1) // 100 AS INTEGER) AS page,
       CAST((row_number() OVER (ORDER BY _id) - 1) % 100 AS INTEGER) AS pos, _id
FROM user_docs
"""


def docs_pages(spark: SparkSession, root: str, size: int = 100) -> DataFrame:
    """Every document's page and position when the whole collection is read in pages of
    ``size`` by ascending ``_id``, numbered from 0.

    The rank is computed over range partitions, so no task holds the whole collection,
    and a reader can fetch page ``p`` by filtering on it instead of skipping ``p * size``
    rows.
    """
    from fathom.operators.ranking import global_rank

    ranked = global_rank(read_table(spark, root, "user_docs").select("_id"), [F.col("_id").asc()])
    index = F.col("rank") - 1
    return ranked.select(F.floor(index / size).cast("int").alias("page"), (index % size).cast("int").alias("pos"),
                         "_id")


def doc_records_inferred(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every document as a nested record of one type, which is inferred from all documents.

    Under ``out``, ``records`` is the table of typed records and ``other`` holds the documents that are
    not JSON objects. A field whose values have different types becomes a fraction or text, whichever fits all.
    """
    out = out or work_folder(spark, "document-records")
    docs = _docs(spark, root).withColumn("valid", D.is_object(_v()))
    # One object on each line, whatever the line breaks of the original.
    compact = docs.filter("valid").select("_id", F.to_json(_v()).alias("value"))
    compact.select("value").write.text(out + "/lines", lineSep="\n")
    record_type = spark.read.json(out + "/lines", lineSep="\n").schema
    docs.filter("not coalesce(valid, false)").select("_id", "doc").write.parquet(out + "/other")
    if not record_type.fields:
        return compact.select("_id", F.lit("{}").alias("record"))
    compact.select("_id", F.from_json("value", record_type).alias("record")).write.parquet(out + "/records")
    return spark.read.parquet(out + "/records").select(
        "_id", F.to_json("record", {"ignoreNullFields": "false"}).alias("record"))


def key_range_bounds(docs: DataFrame, out: str, run_no: int, n: int) -> list[str]:
    """The first ``_id`` of each of ``n`` ranges of about equal size, as the first run kept them under ``out``."""
    spark, paths = docs.sparkSession, [f"{out}/_bounds/run_no={run}" for run in range(1, run_no + 1)]
    kept = [path for path in paths if path_exists(spark, f"{path}/_SUCCESS")]
    if not kept:
        parts = docs.select("_id").repartitionByRange(n, "_id").groupBy(F.spark_partition_id().alias("range_no"))
        parts.agg(F.min("_id").alias("first")).coalesce(1).write.parquet(paths[-1])
    return [row["first"] for row in spark.read.parquet(*(kept or paths)[-1:]).orderBy("first").collect()]


def finished_ranges(spark: SparkSession, out: str, n: int, runs: int) -> dict[int, int]:
    """``{range_no: run_no}`` of the ranges that one of the first ``runs`` runs wrote to the end."""
    return {i: run for run in range(runs, 0, -1) for i in range(n) if path_exists(spark, f"{out}/run_no={run}/range_no={i}/_SUCCESS")}


def export_ranges(docs: DataFrame, out: str, run_no: int, n: int = 8, wanted: list[int] | None = None) -> None:
    """Export ``docs(_id, doc)`` as ``n`` sorted id ranges; ranges that earlier runs finished stay untouched.

    Each range is a job of its own, and its folder counts once Spark has marked it as complete. What a
    stopped run left half-written is ignored, since every run has a number of its own, from 1, and its own folder.
    ``wanted`` restricts this run to some ranges.
    """
    spark, bounds = docs.sparkSession, key_range_bounds(docs, out, run_no, n)
    done = finished_ranges(spark, out, n, run_no)
    for i, first in enumerate(bounds):
        if i in done or (wanted is not None and i not in wanted):
            continue
        part = docs.filter(F.col("_id") >= first) if i else docs
        part = part.filter(F.col("_id") < bounds[i + 1]) if i + 1 < len(bounds) else part
        part.select("_id", "doc").sort("_id").write.parquet(f"{out}/run_no={run_no}/range_no={i}")


def exported_documents(spark: SparkSession, out: str, n: int = 8, runs: int = 2) -> DataFrame:
    """``(_id, doc, range_no, run_no)`` of all finished ranges."""
    paths = [f"{out}/run_no={run}/range_no={i}" for i, run in finished_ranges(spark, out, n, runs).items()]
    schema = "_id string, doc string, range_no int, run_no int"
    return spark.read.schema(schema).option("basePath", out).parquet(*paths) if paths else spark.createDataFrame([], schema)
