"""From raw documents to packed training sequences, in stages that can be resumed one by one.

Each stage takes what the one before it kept and returns it with the same columns; the last one
returns the pieces of the packed sequences. Between stages the rows are written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fathom.llm import jaccard_join, mixing, packing, quality, secrets
from fathom.session import stored
from fathom.sources.tables import read_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.keep_good_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.keep_first_of_groups(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return secrets.mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that their sources reach the target weights."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of training sequences with their token ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", hide_secrets),
    ("mixing sources to target weights", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
