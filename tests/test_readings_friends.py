"""Temperature readings and friendship graph jobs."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fathom.functions.parse import parse_reading
from fathom.operators import graph as G
from fathom.operators.ranking import positions_in_groups
from fathom.plans import friends as FR
from fathom.plans import readings as RD
from fathom.session import stored
from tests.oracle import assert_same

CASES = [
    (RD.yearly_peak_reading, RD.YEARLY_PEAK_READING_SQL),
    (RD.yearly_top_days, RD.YEARLY_TOP_DAYS_SQL),
    (FR.friend_adjacency, FR.FRIEND_ADJACENCY_SQL),
    (FR.mutual_friend_counts, FR.MUTUAL_FRIEND_COUNTS_SQL),
    (FR.friend_recommendations, FR.FRIEND_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_against_duckdb(spark, data_dir, which, fn, sql):
    root = f"{data_dir}/{which}"
    assert_same(fn(spark, root), sql, root)


def test_yearly_readings_sorted(spark, sf001, tmp_path):
    out = str(tmp_path / "years")
    got = RD.yearly_readings_sorted(spark, sf001, out=out)
    assert_same(got, RD.YEARLY_READINGS_SORTED_SQL, sf001)
    year_dirs = sorted(p for p in (tmp_path / "years").iterdir() if p.name.startswith("year="))
    assert year_dirs
    for d in year_dirs:
        values = []
        for f in sorted(d.glob("*.parquet")):
            values += [r.reading for r in spark.read.parquet(str(f)).collect()]
        assert values == sorted(values, reverse=True)
    assert (tmp_path / "years" / "_parse_report.json").exists()


def test_friend_suggestions(spark, sf001, tmp_path):
    out = str(tmp_path / "fof")
    got = FR.friend_suggestions(spark, sf001, out=out)
    n = assert_same(got, FR.FRIEND_SUGGESTIONS_SQL, sf001)
    lines = sorted(r.value for r in spark.read.text(out + "/text").collect())
    assert len(lines) == n
    assert lines == sorted(f"{r.person}\t{r.candidate}" for r in got.collect())


def test_reading_rules(spark):
    lines = ["2016-10-01 12:21:05 34", "2016-10-01 12:21:05 34 ", " 2016-10-01 12:21:05 34",
             "2016-10-01  12:21:05 34", "2016-10-01 12:21:05", "2016-10-01 12:21:05 NA",
             "2016-10-01 12:21:05 23.5", "2016-10-01 12:21:05 -3", "2016-10-01\t12:21:05 3",
             "2016-02-30 12:21:05 3", "2016-10-01 12:21:05 3 4", "", "2016-10-01 12:21:05 3\r",
             "2016-10-01 12:21:05 3\u2028"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.p.valid for r in df.select(parse_reading(F.col("line")).alias("p")).collect()]
    assert got == [True, True, False, False, False, False, False, True, False, False, False, False, False, False]


def test_suggestion_shapes(spark):
    tri = spark.createDataFrame([("a\tb",), ("b\tc",), ("c\ta",), ("c\ta",), ("a\tc",)], "line string")
    assert G.neighbour_pairs(G.adjacency(tri)).count() == 6
    cyc = spark.createDataFrame([("a\tb",), ("b\tc",), ("c\td",), ("d\ta",)], "line string")
    assert G.neighbour_pairs(G.adjacency(cyc)).count() == 8
    path = spark.createDataFrame([("ann\tbea",), ("cal\tbea",), ("dee\teve",), ("cal\tfay",)], "line string")
    pairs = {(r.person, r.candidate) for r in G.neighbour_pairs(G.adjacency(path)).collect()}
    assert pairs == {("ann", "cal"), ("cal", "ann"), ("bea", "fay"), ("fay", "bea")}


def test_grid_of_a_star_matches_plain_join(spark):
    lines = [(f"star\tp{i}",) for i in range(60)] + [(f"p{i}\tp{i + 1}",) for i in range(59)]
    edges = G.adjacency(spark.createDataFrame(lines, "line string"))
    salted = sorted(G.neighbour_pairs(edges, pairs_per_task=50).collect())
    plain = sorted(G.neighbour_pairs(edges, pairs_per_task=10**9).collect())
    assert salted == plain and len(salted) == 60 * 59 + sum(
        d * (d - 1) for d in [2] + [3] * 58 + [2])


def test_recommendations_leave_out_friends_and_self_loops(spark):
    lines = [("kim\tlee",), ("lee\tmo",), ("kim\tnia",), ("nia\tmo",), ("lee\tpat",), ("kim\tkim",), ("mo\tkim",), ("nia\trex",)]
    edges = G.adjacency(spark.createDataFrame(lines, "line string"))
    found = G.recommendations(G.mutual_counts(G.neighbour_pairs(edges)), edges, 2).collect()
    assert [tuple(r)[1:] for r in sorted(found) if r.person == "lee"] == [(1, "nia", 2)]
    assert [tuple(r)[1:] for r in sorted(found) if r.person == "pat"] == [(1, "kim", 1), (2, "mo", 1)]


def test_pairs_are_counted_where_they_are_made(spark):
    lines = [(f"hub{h}\tp{i}",) for h in range(3) for i in range(40)] + [(f"p{i}\tp{i + 1}",) for i in range(39)] + [("p1\tp1",)]
    edges = stored(G.adjacency(spark.createDataFrame(lines, "line string")), "edges")
    counts = G.mutual_counts(G.neighbour_pairs(edges, pairs_per_task=200, by_cell=True))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange shufflepartitionid") > plan.rindex("HashAggregate") and "Exchange hash" not in plan
    friends = {tuple(r) for r in edges.collect()}
    want = {(*r, (r.person, r.candidate) in friends) for r in G.mutual_counts(G.neighbour_pairs(edges)).collect()}
    assert {tuple(r) for r in counts.collect()} == want
    assert (sorted(G.recommendations(counts, edges, 3).collect())
            == sorted(G.recommendations(counts.drop("friends"), edges, 3).collect()))


def test_suggestion_lines_take_little_room(spark, tmp_path):
    lines = [(f"somebody_popular\tfollower_{i:07d}",) for i in range(300)]
    spark.createDataFrame(lines, "line string").selectExpr(
        "'f' source_file", "monotonically_increasing_id() byte_offset", "line").write.parquet(f"{tmp_path}/friend_lines.parquet")
    assert FR.friend_suggestions(spark, str(tmp_path), out=f"{tmp_path}/out").count() == 300 * 299
    written = spark.read.text(f"{tmp_path}/out/text")
    assert written.count() == 300 * 299
    size = sum(f.stat().st_size for f in (tmp_path / "out" / "text").iterdir())
    assert size < written.agg(F.sum(F.length("value") + 1)).first()[0] / 4


def test_influence_is_never_broadcast(spark, monkeypatch):
    plans = []

    def seen(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(G, "stored", seen)
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c"), ("c", "b")], "src string, dst string")
    assert G.influence(edges).count() == 3
    assert "SortMergeJoin" in plans[-1] and not any("Broadcast" in plan for plan in plans)


def test_positions_in_groups(spark):
    rows = [("hot", float(i % 97), f"m{i}") for i in range(3000)] + [("cold", 1.0, "x"), ("cold", 0.5, "y")]
    df = spark.createDataFrame(rows, "k string, s double, m string")
    got = positions_in_groups(df, "k", [F.col("s"), F.col("m")], n_ranges=7).collect()
    expect = {}
    for k in ("hot", "cold"):
        ordered = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        expect.update({(k, r[2]): i for i, r in enumerate(ordered)})
    assert {(r.k, r.m): r.pos for r in got} == expect


def test_positions_of_a_list_larger_than_the_range_sample(spark):
    n = 400_000
    df = spark.range(n).select(F.when(F.col("id") % 5 == 0, F.col("id") % 1000).otherwise(-1).cast("string").alias("k"),
                               F.xxhash64("id").alias("seq"), F.repeat(F.lit("v"), 20).alias("value"))
    got = positions_in_groups(df, "k", [F.col("seq").desc()], n_ranges=16)
    sizes = got.groupBy("k").agg(F.count("*").alias("n"), F.countDistinct("pos").alias("places"), F.max("pos").alias("last"))
    assert got.count() == n
    assert sizes.filter("n != places or last != n - 1").count() == 0


def exact_influence(edges: set[tuple[str, str]]) -> dict[str, float]:
    people = sorted({a for a, _ in edges})
    place = {p: i for i, p in enumerate(people)}
    links = np.zeros((len(people), len(people)))
    for a, b in edges:
        links[place[a], place[b]] = 1
    solved = np.linalg.solve(np.eye(len(people)) - 0.85 * links / links.sum(axis=0), np.full(len(people), 0.15))
    return dict(zip(people, solved))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_influence_solves_the_equations(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    edges = {(r.src, r.dst) for r in FR.friend_adjacency(spark, root).collect() if r.src != r.dst}
    want = exact_influence(edges)
    found = {r.person: r for r in FR.friend_influence(spark, root).collect()}
    assert found.keys() == want.keys()
    assert all(abs(found[p].influence / want[p] - 1) < 1e-3 for p in want)
    assert all(found[p].n_friends == n for p, n in Counter(a for a, _ in edges).items())


def test_influence_of_stars_chains_and_nobody(spark):
    pairs = [("star", f"fan{i}") for i in range(200)] + [(f"c{i}", f"c{i + 1}") for i in range(30)] + [("c0", "star"), ("x", "y")]
    edges = {e for a, b in pairs for e in ((a, b), (b, a))}
    table = spark.createDataFrame([*edges, ("x", "x"), ("alone", "alone")], "src string, dst string")
    want = exact_influence(edges)
    found = {r.person: r.influence for r in G.influence(table).collect()}
    assert found.keys() == want.keys() and all(abs(found[p] / want[p] - 1) < 1e-3 for p in want)
    assert G.influence(table.limit(0)).collect() == []
