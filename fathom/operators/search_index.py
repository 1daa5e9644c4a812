"""A stored search index in which a lookup reads few rows.

The rows are sorted by the reversed text, so an ending such as ``*son`` is a prefix of the sort key and
leaves only the row groups between two bounds. Each row group also has a Bloom filter of its keys and one
of its texts, so a lookup of single values skips nearly all groups although the keys lie scattered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators.search import lookup_by_ids, wildcard

# Small row groups let a lookup skip more; each costs a few hundred bytes in the footer and its Bloom filters.
GROUP_BYTES = 16 << 20
# Keys that may be passed to the scan as a filter. More of them are joined.
FILTER_KEYS = 1000


def reversed_name(text: str) -> str:
    return f"{text}_reversed"


def write_search_index(records: DataFrame, path: str, key: str = "_id", text: str = "name",
                       group_bytes: int = GROUP_BYTES) -> None:
    """Write ``records`` with a column for the reversed ``text``, which is null where the text is.

    A frequent text is spread over several files by its keys.
    """
    order = [reversed_name(text), key]
    writer = (records.withColumn(order[0], F.reverse(F.col(text).cast("string")))
              .repartitionByRange(*order).sortWithinPartitions(*order).write
              .option("parquet.block.size", group_bytes).option("parquet.bloom.filter.adaptive.enabled", "true"))
    for column in (key, text):
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.parquet(path)


def read_search_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def find_keys(index: DataFrame, keys: DataFrame, key: str = "_id", most: int = FILTER_KEYS) -> DataFrame:
    """Rows of ``index`` whose ``key`` is in the key table, once each; null keys find nothing.

    Up to ``most`` different keys become a filter of the scan. A longer key table touches most row groups
    anyway and is joined; the rows are the same.
    """
    wanted = keys.select(key).filter(F.col(key).isNotNull()).distinct()
    few = [row[0] for row in wanted.limit(most + 1).collect()]
    if len(few) > most:
        return lookup_by_ids(index, wanted, key)
    return index.filter(F.col(key).isin(few))


def find_pattern(index: DataFrame, pattern: str, text: str = "name") -> DataFrame:
    """Rows whose whole ``text`` matches ``pattern``, where ``*`` is any run of characters.

    What stands before the first and after the last star is passed to the scan as a prefix of the text
    and of the reversed text. A pattern without a star is an exact value.
    """
    first, *others = pattern.split("*")
    if not others:
        return index.filter(F.col(text) == pattern)
    found = index.filter(wildcard(text, pattern))
    if first:
        found = found.filter(F.col(text).startswith(first))
    if others[-1]:
        found = found.filter(F.col(reversed_name(text)).startswith(others[-1][::-1]))
    return found
