"""The operators of this subpackage applied to the tables of a folder.

Every job is a function of ``(spark, root)`` that reads whole tables and returns one row for each
row, piece or hit, with digests in place of long texts and ids, so that results are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm import (chat_format, jaccard_join, licenses, main_text, mixing, packing, quality, secrets, sharding,
                        top_scores, urls)
from fathom.sources.tables import read_table

SHARDS = 40


def formatted_chats(spark: SparkSession, root: str) -> DataFrame:
    """Conversations that no longer log repeats, rendered with a chat template."""
    return chat_format.render_chats(read_table(spark, root, "conversations"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 vectors of highest integer inner product for every fiftieth vector."""
    vectors = read_table(spark, root, "embeddings")
    return top_scores.top_scores(vectors, vectors.filter("vec_id % 50 = 0"), 5)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in each document: exact phrases, their places, all labels and a score."""
    found = licenses.find_notices(read_table(spark, root, "documents"))
    exact = F.filter("matches", lambda m: m["edits"].isNull())
    starts = F.transform(exact, lambda m: m["first_word"])

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(exact).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(exact).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["likeness"])), F.lit(0.0)).alias("score"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts of the three basic kinds and the spans of all kinds."""
    found = secrets.find_secrets(read_table(spark, root, "documents"))

    def spans(rows):
        return F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(spans(base).cast("binary"), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by written rules, and by a list of gambling, adult and advertising hosts.

    The list holds hosts with such a name and hosts whose pages are full of adverts.
    """
    pages = read_table(spark, root, "pages")
    return urls.judge_pages(pages, urls.listed_hosts(pages).unionByName(urls.advert_hosts(pages)))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents repeated or left out so that small sources weigh more, in random order."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    return packing.pack_documents(read_table(spark, root, "documents")).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def shard_places(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place of each document after a full shuffle into shards of equal row counts."""
    sharded = sharding.shuffle_into_shards(read_table(spark, root, "documents").select("doc_id", "text"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each document, whether it breaks a basic rule, and whether it passes all rules."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = quality.judge_texts(read_table(spark, root, "documents"), measures)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", *measures, failed.alias("base_failed"), "kept")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its smallest id."""
    return jaccard_join.link_groups(read_table(spark, root, "documents"))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of each web page, without menus, adverts, forms, comments and the like."""
    return main_text.extract_main_text(read_table(spark, root, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("bigint"))
