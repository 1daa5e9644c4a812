"""Groups of near copies equal those of a comparison of all pairs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from fathom.llm import jaccard_join
from fathom.llm.components import connected_components
from fathom.llm.jaccard_join import keep_first_of_groups, link_groups
from tests.llm.samples import ODD_TEXTS, change_words, documents, prose


def shingles(text: str | None) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs_groups(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = [(i, shingles(text)) for i, text in rows]
    top = {i: i for i, _ in sets}

    def find(i: int) -> int:
        while top[i] != i:
            i = top[i]
        return i

    for at, (i, a) in enumerate(sets):
        for j, b in sets[:at]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((find(i), find(j)))
                top[high] = low
    return {i: (len(s), find(i)) for i, s in sets}


def texts() -> list[str | None]:
    notice = prose(7, 60)
    out = list(ODD_TEXTS)
    for seed in range(6):
        base = prose(seed, 40 + 60 * seed)
        out += [base, base, base.upper()]
        # Copies with so many changes that some reach the origin only, and some nothing.
        out += [change_words(base, copy, copy % 4 + 1) for copy in range(12)]
    out += [f"{prose(100 + i, 15 + 5 * i)} {notice}" for i in range(12)]
    chain = prose(50, 200).split()
    out += [" ".join(chain[5 * i:5 * i + 100]) for i in range(20)]
    return out


def test_groups_equal_all_pairs(spark):
    rows = texts()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_groups(documents(spark, rows), buckets=7).collect()}
    want = all_pairs_groups(list(enumerate(rows)))
    assert found == want
    assert len({c for _, c in want.values()}) < len(want) - 20


def test_more_text_takes_more_parts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BUCKET_BYTES", 5_000)
    rows = texts()[len(ODD_TEXTS):60]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_groups(documents(spark, rows)).collect()}
    assert found == all_pairs_groups(list(enumerate(rows)))


def test_odd_table_equals_all_pairs(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(300)
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect() if r.doc_id is not None]
    ids = [i for i, _ in rows]
    unique = [r for r in rows if ids.count(r[0]) == 1]
    docs = spark.createDataFrame(unique, "doc_id bigint, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_groups(docs).collect()}
    assert found == all_pairs_groups(unique)


def test_repeated_and_missing_ids(spark):
    base = prose(3, 50)
    docs = spark.createDataFrame([(5, base), (5, base), (None, base), (None, prose(4, 50)), (9, None), (2, prose(5, 50))],
                                 "doc_id bigint, text string")
    rows = sorted(((r.doc_id, r.component_id) for r in link_groups(docs).collect()), key=str)
    assert rows == sorted([(5, 5), (5, 5), (None, 5), (None, None), (9, 9), (2, 2)], key=str)


def test_rows_without_id_carry_links(spark):
    words = prose(5, 300).split()
    # Only neighbours in this chain link, and the middle one has no id.
    chain = [" ".join(words[12 * i:12 * i + 100]) for i in range(5)]
    docs = documents(spark, chain + [prose(6, 100)]).withColumn("doc_id", F.expr("case when doc_id != 2 then doc_id end"))
    assert {r.doc_id: r.component_id for r in link_groups(docs).collect()} == {0: 0, 1: 0, None: 0, 3: 0, 4: 0, 5: 5}


def test_shared_boilerplate_alone_does_not_link(spark):
    shared = prose(8, 400)
    rows = [f"{shared} {prose(200 + i, 180)}" for i in range(60)] + [f"{shared} {prose(200, 180)} end"]
    found = {r.doc_id: r.component_id for r in link_groups(documents(spark, rows)).collect()}
    assert found == {i: i if i < 60 else 0 for i in range(61)}


def test_boilerplate_is_not_compared_pair_by_pair(spark, monkeypatch):
    compared, links = [], jaccard_join._links

    def counted(pairs, sets):
        compared.append(pairs.count())
        return links(pairs, sets)

    monkeypatch.setattr(jaccard_join, "_links", counted)
    shared = prose(9, 400)
    rows = [f"{shared} {prose(300 + i, 100)}" for i in range(150)]
    assert {r.component_id for r in link_groups(documents(spark, rows)).collect()} == set(range(150))
    assert sum(compared) <= 2 * len(rows)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, texts())
    kept = keep_first_of_groups(docs)
    assert sorted(kept.columns) == sorted(docs.columns)
    want = {c for _, c in all_pairs_groups(list(enumerate(texts()))).values()}
    assert {r.doc_id for r in kept.collect()} == want


def test_empty_table(spark):
    docs = documents(spark, []).limit(0)
    assert link_groups(docs).collect() == [] and keep_first_of_groups(docs).collect() == []


@pytest.mark.parametrize("edges", [[], [(1, 1)], [(i, i + 1) for i in range(40)], [(0, i) for i in range(1, 30)],
                                   [(9, 4), (4, 7), (20, 21), (7, 30), (21, 22), (22, 20)]])
def test_components(spark, edges):
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    top = {x: x for edge in edges for x in edge}
    for _ in top:
        for a, b in edges:
            top[a] = top[b] = min(top[a], top[b])
    assert found == {x: low for x, low in top.items() if x != low}
