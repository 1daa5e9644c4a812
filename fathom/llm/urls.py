"""Allow or block pages by the host and path of their address.

Written rules decide first. All other pages are blocked if their host is on a list. The list is
tested with a cascade of Bloom filters: the first holds the listed hosts, the next the other hosts
that the first lets through by mistake, the next the listed hosts that those mistakes hide, and so
on until no mistake is left. Since it is built over all hosts that occur, the answer is exact, and
pages are never shuffled or joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.llm.shingles import mix
from fathom.session import stored

# Host, path and verdict. A rule holds for its host and all subdomains, below its path.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
# Words that put a host on the default list: gambling, adult and advertising.
LISTED_WORDS = ["casino", "bets", "poker", "pills", "adult", "ads", "track", "spam"]
# An element that is marked as an advert, and the share of adverts that puts a host on the list.
ADVERT = r"(?i)\b(?:class|id)\s*=\s*[\"']?(?:ads?|advert\w*|sponsored)\b"
ADVERT_SHARE = 0.25
# Hosts of one cascade, and bytes of filters sent to the tasks at a time; a longer list takes more passes.
GROUP_HOSTS = 1 << 20
BROADCAST_BYTES = 64 << 20


def _places(keys: np.ndarray, level: int, hashes: int, bits: int) -> np.ndarray:
    seeds = mix(np.arange(1, hashes + 1, dtype=np.uint64) + np.uint64(level << 16))
    return (mix(keys[:, None] ^ seeds) % np.uint64(bits)).astype(np.int64)


def _passes(keys: np.ndarray, level: int, hashes: int, bits: int, data: bytes) -> np.ndarray:
    at = _places(keys, level, hashes, bits)
    return (np.frombuffer(data, np.uint8)[at >> 3] >> (at & 7) & 1).all(axis=1)


def build_cascade(listed: np.ndarray, others: np.ndarray) -> list[tuple[int, int, bytes]]:
    """Levels ``(hashes, bits, filter)`` that tell the keys ``listed`` from ``others`` without error."""
    levels, inside, outside = [], listed, others
    while len(inside):
        # The first level is tighter: it faces all other keys. Later ones let half through.
        hashes = max(1, math.ceil(math.log2(max(2, len(outside) / len(inside))))) if not levels else 1
        bits = 8 * math.ceil(len(inside) * hashes / math.log(2) / 8) + 8
        field = np.zeros(bits, dtype=bool)
        field[_places(inside, len(levels), hashes, bits)] = True
        data = np.packbits(field, bitorder="little").tobytes()
        levels.append((hashes, bits, data))
        inside, outside = outside[_passes(outside, len(levels) - 1, hashes, bits, data)], inside
    return levels


def in_cascade(keys: np.ndarray, levels: list[tuple[int, int, bytes]]) -> np.ndarray:
    """Whether each key is listed; exact for all keys the cascade was built over."""
    listed = np.zeros(len(keys), dtype=bool)
    left = np.arange(len(keys))
    for level, (hashes, bits, data) in enumerate(levels):
        left = left[_passes(keys[left], level, hashes, bits, data)]
        listed[left] = level % 2 == 0
    return listed


def host_cascades(hosts: DataFrame, parts: int) -> DataFrame:
    """``(part, levels)``: a cascade for each of ``parts`` groups of the rows of ``hosts(key, listed)``."""
    def build(rows: pa.Table) -> pa.Table:
        keys, listed = rows["key"].to_numpy().view(np.uint64), rows["listed"].to_numpy()
        levels = [dict(zip(("hashes", "bits", "data"), x)) for x in build_cascade(keys[listed], keys[~listed])]
        kind = pa.list_(pa.struct([("hashes", pa.int32()), ("bits", pa.int64()), ("data", pa.binary())]))
        return pa.table({"part": rows["part"][:1], "levels": pa.array([levels], kind)})

    return (hosts.withColumn("part", F.pmod("key", F.lit(parts)).cast("int")).groupBy("part")
            .applyInArrow(build, "part int, levels array<struct<hashes: int, bits: bigint, data: binary>>"))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty if the address is null or has no ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, letters, letters.lower()), path


def with_rule(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; both null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for host, path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def listed_hosts(pages: DataFrame, words: list[str] = LISTED_WORDS) -> DataFrame:
    """The distinct hosts of ``pages(url)`` that have one of ``words`` between dots or hyphens."""
    host, _ = split_url(F.col("url"))
    return pages.select(host.alias("host")).distinct().filter(
        F.arrays_overlap(F.split("host", "[.-]"), F.lit(words)))


def advert_hosts(pages: DataFrame, share: float = ADVERT_SHARE) -> DataFrame:
    """The hosts of ``pages(url, html)`` whose adverts are at least ``share`` of their adverts and paragraphs.

    An advert is an element whose class or id begins with a usual name for one. All pages of a host count
    together; pages without ``html`` add nothing.
    """
    host, _ = split_url(F.col("url"))
    counts = pages.select(host.alias("host"), F.regexp_count("html", F.lit(ADVERT)).alias("adverts"),
                          F.regexp_count("html", F.lit(r"(?i)<p\b")).alias("paragraphs"))
    return (counts.groupBy("host").agg(F.sum("adverts").alias("adverts"), F.sum("paragraphs").alias("paragraphs"))
            .filter((F.col("adverts") > 0) & (F.col("adverts") >= share * (F.col("adverts") + F.col("paragraphs"))))
            .select("host"))


def judge_pages(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url)``.

    ``verdict`` is the longest fitting rule's, else ``block`` for the hosts of ``listed(host)`` and
    ``allow`` for all others. Hosts are known by 64-bit hashes. Other columns are ignored.
    """
    host, path = split_url(F.col("url"))
    found = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = with_rule(rules)
    found = found.select("*", rule.alias("rule"), verdict.alias("verdict"), F.xxhash64("host").alias("key"))
    marked = listed.filter("host is not null").select(F.xxhash64("host").alias("key"), F.lit(True).alias("listed"))
    hosts = found.select("key", F.lit(False).alias("listed")).unionByName(marked)
    hosts = stored(hosts.groupBy("key").agg(F.max("listed").alias("listed")), "hosts")
    parts = max(1, -(-hosts.count() // GROUP_HOSTS))
    cascades = stored(host_cascades(hosts, parts), "host-cascades")
    sizes = dict(cascades.select("part", F.expr(
        "aggregate(levels, 0L, (sum, l) -> sum + octet_length(l.data))")).collect())

    def judged(first: int, last: int) -> DataFrame:
        rows = cascades.filter(F.col("part").between(first, last)).collect()
        levels = pages.sparkSession.sparkContext.broadcast(
            {r["part"]: [(x["hashes"], x["bits"], bytes(x["data"])) for x in r["levels"]] for r in rows})

        @F.pandas_udf("boolean")
        def is_listed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for keys in batches:
                values = keys.to_numpy()
                out = np.zeros(len(values), dtype=bool)
                for part in np.unique(values % parts).tolist():
                    mine = values % parts == part
                    out[mine] = in_cascade(values[mine].view(np.uint64), levels.value.get(part, []))
                yield pd.Series(out)

        mine = found if (first, last) == (0, parts - 1) else found.filter(F.pmod("key", F.lit(parts)).between(first, last))
        own = F.when(is_listed("key"), "block").otherwise("allow")
        return mine.select("page_id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"))

    first, held, result = 0, 0, None
    for part in range(parts):
        size = sizes.get(part, 0)
        if held and held + size > BROADCAST_BYTES:
            done = judged(first, part - 1)
            result = done if result is None else result.unionByName(done)
            first, held = part, 0
        held += size
    done = judged(first, parts - 1)
    return done if result is None else result.unionByName(done)
