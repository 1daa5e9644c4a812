"""Jobs over ``friend_lines`` (tab-separated friendship edges)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import graph as G
from fathom.session import stored, work_folder
from fathom.sources.tables import read_table


def friend_edges(spark: SparkSession, root: str) -> DataFrame:
    return G.adjacency(read_table(spark, root, "friend_lines"))


def _written_edges(spark: SparkSession, root: str) -> DataFrame:
    """The edges for jobs that read them several times."""
    return stored(friend_edges(spark, root), "friend-edges")


FRIEND_EDGES_SQL_CTE = r"""
WITH p AS (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
           FROM friend_lines WHERE line <> '' AND regexp_replace(line, '\t+$', '') <> ''),
e AS (SELECT DISTINCT src, dst FROM (
        SELECT f[1] AS src, f[2] AS dst FROM p WHERE len(f) = 2
        UNION ALL SELECT f[2], f[1] FROM p WHERE len(f) = 2))
"""

FRIEND_ADJACENCY_SQL = FRIEND_EDGES_SQL_CTE + "SELECT src, dst FROM e"


def friend_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """Distinct directed edges of the friendship graph, both directions present."""
    return friend_edges(spark, root)


FRIEND_SUGGESTIONS_SQL = FRIEND_EDGES_SQL_CTE + """
SELECT a.dst AS person, b.dst AS candidate, a.src AS via
FROM e a JOIN e b ON a.src = b.src WHERE a.dst <> b.dst
"""


def friend_suggestions(spark: SparkSession, root: str, out: str | None = None,
                       pairs_per_task: int = G.DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """Friend-of-friend rows ``(person, candidate, via)``, saved as ``person<TAB>candidate`` lines.

    The pairs are written once as a Parquet table under a new folder (``pairs``), which
    also cuts the lineage; the text export (``text``) and the returned DataFrame both
    read that table instead of repeating the join. The text files are gzipped: every handle
    is repeated in as many lines as it has pairs.
    """
    out = out or work_folder(spark, "friend_suggestions")
    G.neighbour_pairs(_written_edges(spark, root), pairs_per_task).write.parquet(out + "/pairs")
    pairs = spark.read.parquet(out + "/pairs")
    pairs.select(F.concat_ws("\t", "person", "candidate").alias("value")).write.text(out + "/text", compression="gzip")
    return pairs


MUTUAL_FRIEND_COUNTS_SQL = FRIEND_EDGES_SQL_CTE + """
SELECT a.dst AS person, b.dst AS candidate, count(*) AS n_mutual
FROM e a JOIN e b ON a.src = b.src WHERE a.dst <> b.dst GROUP BY ALL
"""


def mutual_friend_counts(spark: SparkSession, root: str,
                         pairs_per_task: int = G.DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """Number of mutual friends of every suggested ordered pair."""
    return G.mutual_counts(G.neighbour_pairs(_written_edges(spark, root), pairs_per_task, by_cell=True)).drop("friends")


FRIEND_RECOMMENDATIONS_SQL = FRIEND_EDGES_SQL_CTE + """
, m AS (SELECT a.dst AS person, b.dst AS candidate, count(*) AS n_mutual
        FROM e a JOIN e b ON a.src = b.src WHERE a.dst <> b.dst GROUP BY ALL)
SELECT person, CAST(row_number() OVER (PARTITION BY person ORDER BY n_mutual DESC, candidate) AS INTEGER) AS rank,
       candidate, n_mutual
FROM m WHERE (person, candidate) NOT IN (SELECT (src, dst) FROM e) QUALIFY rank <= 10
"""


def friend_recommendations(spark: SparkSession, root: str, n: int = 10,
                           pairs_per_task: int = G.DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """Up to ``n`` new friends for every person, those with the most mutual friends first."""
    edges = _written_edges(spark, root)
    return G.recommendations(G.mutual_counts(G.neighbour_pairs(edges, pairs_per_task, by_cell=True)), edges, n)


def friend_influence(spark: SparkSession, root: str) -> DataFrame:
    """How influential each person is, where influential friends count for more."""
    return G.influence(_written_edges(spark, root))
