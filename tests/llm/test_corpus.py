"""Chats, mixing, packing, sharding and quality rules against direct computations."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fathom.llm import chat_format, jobs, mixing, packing, quality, sharding
from tests.llm.samples import ODD_TEXTS, documents, prose


def chats(spark, logs: dict):
    rows = [(conv, turn, "user" if turn % 2 == 0 else "assistant", text, "x") for conv, texts in logs.items()
            for turn, text in enumerate(texts)]
    return spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, part string")


@pytest.mark.parametrize("part_turns", [None, 2])
def test_only_maximal_conversations_stay(spark, part_turns):
    # Chat turns made up for the test.
    logs = {1: ["hi"], 2: ["hi", "hello"], 3: ["hi", "hello", "more"], 4: ["hi", "hello", "other", "", None], 5: ["hi", "hello", "more"],
            6: ["hello"], 7: ["hello", "hi"], 8: ["more"], 9: ["hi", "hello", "other", ""], 10: ["a", "b", "c", "d", "e", "f", "g"],
            11: ["a", "b", "c", "d"], 12: ["a", "b", "c", "d", "x"]}
    turns = chats(spark, logs)
    turns = turns.unionByName(turns.filter("conv_id = 3")).unionByName(turns.filter("conv_id = 3").selectExpr(
        "cast(null as bigint) conv_id", "turn", "role", "text", "part"))
    found = defaultdict(dict)
    for row in chat_format.render_chats(turns, part_turns=part_turns).collect():
        found[row.conv_id][row.part] = row
    full = {i: [t or "" for t in texts] for i, texts in logs.items()}
    kept = {i for i, mine in full.items()
            if not any(j != i and other[:len(mine)] == mine and (len(other) > len(mine) or j < i) for j, other in full.items())}
    assert set(found) == kept == {3, 4, 7, 8, 10, 12}
    text = "".join(found[3][part].text for part in sorted(found[3]))
    assert text == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\nmore<|im_end|>\n")
    assert sum(row.n_turns for row in found[10].values()) == 7


def test_each_conversation_is_one_row(spark):
    # Chat turns made up for the test: a long log with a snapshot, turn numbers that start late, none, and ties.
    rows = [(1, i, "user", f"t{i}") for i in range(600)] + [(2, i, "user", f"t{i}") for i in range(599)]
    rows += [(3, i, "user", f"t{i}") for i in range(510, 516)]
    rows += [(4, None, "user", "b"), (4, None, "user", "a"), (4, 1, None, None), (5, None, "user", "a")]
    rows += [(6, 0, "user", "x"), (7, 0, "user", "x"), (7, 0, "user", "y"), (8, 0, "user", "x"), (8, 0, "user", "y"), (8, 1, "user", "z")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = chat_format.render_chats(turns, "", ":", ";").collect()
    texts = {r.conv_id: r.text for r in found}
    assert len(texts) == len(found) and {r.part for r in found} == {0}
    assert texts == {1: "".join(f"user:t{i};" for i in range(600)), 3: "".join(f"user:t{i};" for i in range(510, 516)),
                     4: "user:a;user:b;:;", 5: "user:a;", 6: "user:x;", 8: "user:x;user:y;user:z;"}


def test_chats_of_no_turns(spark):
    assert chat_format.render_chats(chats(spark, {1: ["a"]}).limit(0)).collect() == []


def test_mix_reaches_the_target_shares(spark):
    docs = spark.createDataFrame([(i, f"{i:09d}", "big" if i % 10 else "small") for i in range(20_000)] + [(None, None, None)] * 3,
                                 "doc_id bigint, text string, source string")
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights).collect()
    counts = Counter(r.source for r in mixed)
    assert abs(counts["big"] - 10_000) < 400 and abs(counts["small"] - 10_000) < 400
    times = Counter(r.doc_id for r in mixed if r.source == "small")
    # Mean 5: the share of documents that appear n times follows the Poisson distribution.
    for n, share in ((3, 0.1404), (5, 0.1755), (8, 0.0653)):
        assert abs(sum(v == n for v in times.values()) / 2000 - share) < 0.03
    places = [i for i, r in enumerate(mixed) if r.source == "small"]
    assert abs(np.mean(places) / len(mixed) - 0.5) < 0.03
    assert Counter(mixed) == Counter(mixing.mix_sources(docs.repartition(5), weights).collect())
    assert Counter(mixed) != Counter(mixing.mix_sources(docs, weights, seed=9).collect())


def test_mix_keeps_columns_and_large_rates(spark):
    docs = documents(spark, ODD_TEXTS)
    docs = docs.withColumns({name: F.lit(name) for name in ("sums", "order", "copy", "uniform", "doc", "rate")})
    mixed = mixing.mix_sources(docs)
    assert mixed.schema == docs.schema and set(mixed.collect()) <= set(docs.collect())
    assert mixing.mix_sources(docs.limit(0)).collect() == []
    few = spark.createDataFrame([(1, "a" * 99_999, "big"), (2, "b", "tiny")], "doc_id bigint, text string, source string")
    even = spark.createDataFrame([("big", 1), ("tiny", 1)], "source string, weight int")
    # A mean of 25,000 repeats, where exp(-mean) is zero in floating point.
    assert abs(mixing.mix_sources(few, even).filter("source = 'tiny'").count() - 25_000) < 1000


def test_mix_without_any_weight(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "c", "other")], "doc_id bigint, text string, source string")
    none = spark.createDataFrame([("x", 0.0), ("y", 0.0)], "source string, weight double")
    assert {r.source for r in mixing.mix_sources(docs, none).collect()} <= {"other"}


def plain_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


SPACED_TEXTS = ["a  b   c", " a", "a ", "  ", "it's 'll x' s", "1 2  3\n 4\n\n  five", "a \u00a0b \u2003 c", "x \u00e9t\u00e9 \u4e2d1 _a <|endoftext|> b",
                "\r\n a\tb \t c", "<|endoftext|>", "a<|endoftext|><|endoftext|> <|endof text|>", "a \u0301b \u00b2 \u0663", "don 't", "(a (b", "\x1c a \x85 b"]


def test_packed_pieces_restore_the_documents(spark):
    texts = ODD_TEXTS + SPACED_TEXTS + [prose(i, 20 + 37 * i) for i in range(60)]
    docs = documents(spark, texts).repartition(3)
    rows = packing.pack_documents(docs.unionByName(docs.filter("doc_id = 5"))).collect()
    pieces, windows = defaultdict(list), defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        pieces[row.doc_id].append((row.start, ids, row.doc_tokens))
        windows[row.sequence_id].append((row.offset, len(ids)))
    for doc, ids in enumerate(plain_ids(texts)):
        mine = sorted(pieces[doc]) if doc != 5 else sorted(pieces[doc])[:1]
        assert [x for _, part, _ in mine for x in part] == ids + [1]
        assert all(size == len(ids) + 1 for _, _, size in mine)
    for parts in windows.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at and size > 0
            at += size
        assert at <= 2048 and at & (at - 1) == 0
    assert packing.pack_documents(docs.limit(0)).collect() == []


def test_level_choice_minimises_the_squares():
    rng, packer = np.random.default_rng(0), packing.Packer(16)
    for _ in range(300):
        packer.counts[1:16] = rng.integers(0, 4, 15)
        size = int(rng.integers(1, 16))

        def after(level: int) -> int:
            counts = packer.counts.copy()
            counts[level] -= level > 0
            counts[level + size] += level + size < 16
            return int((counts[1:16] ** 2).sum())

        options = [level for level in range(17 - size) if level == 0 or packer.counts[level]]
        assert after(packer.best_level(size)) == min(map(after, options))


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_shards_are_even_and_complete(spark, shards):
    docs = documents(spark, ODD_TEXTS + [prose(i, 30) for i in range(500)]).repartition(4)
    docs = docs.unionByName(docs.filter("doc_id % 31 = 0"))
    rows = sharding.shuffle_into_shards(docs, shards, bucket_bytes=10_000).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(slots) == shards and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding.shuffle_into_shards(docs.repartition(9), shards, bucket_bytes=10_000).collect()
    assert Counter(rows) == Counter(again)
    places = {r.doc_id: r.shard / shards + r.slot / 1e6 for r in rows}
    assert shards == 1 or abs(np.corrcoef(list(places), list(places.values()))[0, 1]) < 0.2


def test_shards_written_in_order(spark, tmp_path):
    docs = documents(spark, [prose(i, 30) for i in range(100)])
    sharding.write_shards(sharding.shuffle_into_shards(docs, 3, bucket_bytes=5000), f"{tmp_path}/out")
    assert sorted(os.listdir(f"{tmp_path}/out"))[-3:] == ["shard=0", "shard=1", "shard=2"]
    assert spark.read.parquet(f"{tmp_path}/out").count() == 100
    assert sharding.shuffle_into_shards(docs.limit(0), 3).collect() == []
    named = docs.withColumns({"key": F.lit("a"), "key_": F.lit("b"), "bucket": F.lit("c"), "slot": F.lit("replaced")})
    rows = sharding.shuffle_into_shards(named, 3).collect()
    assert {(r.key, r.key_, r.bucket) for r in rows} == {("a", "b", "c")} and sorted(r.slot for r in rows)[-1] == 33


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    windows = defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i:i + 8])].append(i)
    covered = {i + j for at in windows.values() if len(at) > 1 for i in at for j in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered))


JUNK = ["\n".join(["buy now cheap pills " * 3] * 9), " ".join(f"{w}$$$ &&&" for w in prose(1, 60).split()),
        " | ".join(prose(2, 60).split()), " ".join(f"{w.upper()}!!" for w in prose(3, 60).split()), "too short",
        " ".join(f"{w} {w} {w}" for w in prose(4, 30).split())]


def test_quality_measures_and_verdicts(spark, tmp_path):
    clean = [prose(i, 40 + i) for i in range(30)]
    texts = ODD_TEXTS + JUNK + clean
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in jobs.text_quality(spark, str(tmp_path)).collect()}
    for doc, text in enumerate(texts):
        want = plain_measures(text)
        assert tuple(found[doc])[1:6] == want
        assert found[doc].base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
    kept = {doc for doc, row in found.items() if row.kept}
    first = len(ODD_TEXTS) + len(JUNK)
    assert kept == {len(ODD_TEXTS) - 1} | set(range(first, len(texts)))
    docs = documents(spark, texts)
    left = quality.keep_good_texts(docs)
    assert left.schema == docs.schema and {r.doc_id for r in left.collect()} == kept
    assert quality.keep_good_texts(docs.limit(0)).collect() == []


def test_rule_order_does_not_change_the_verdict():
    texts = ODD_TEXTS + JUNK + [prose(i, 50) for i in range(5)]
    want = quality.Measured(texts).passing(quality.RULES).tolist()
    assert quality.Measured(texts).passing(quality.RULES[::-1]).tolist() == want
    lazy = quality.Measured(texts)
    lazy.passing(quality.RULES)
    assert (lazy.values["n_dup_lines"] < 0).any()


def test_digests_of_packing(spark, tmp_path):
    documents(spark, ["some words", None]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in jobs.packed_pieces(spark, str(tmp_path)).collect()}
    ids = np.array(plain_ids(["some words"])[0] + [1], "<u4")
    assert len(rows) == 2 and rows[0].length in (len(ids), 1, 2) and rows[1].doc_tokens == 1
    if rows[0].length == len(ids):
        assert rows[0].ids_crc32 == zlib.crc32(ids.tobytes())
