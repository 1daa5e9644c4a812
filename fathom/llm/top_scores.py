"""Exact top-k search by inner product, with the no-random-access threshold algorithm.

Every vector component is a list of rows sorted by value. The lists are read in step from both ends,
each row once, with stops on the way.
A value not read yet lies between the two places reached, which gives every row a lower and an upper
bound of its score. Reading stops for a query when a row that no list has shown yet cannot reach its
k best lower bounds; the rows that still can are then scored in full. A block of queries shares the
reading, and their bounds are matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows and queries of one search task: bounds its memory whatever the table's size.
BLOCK_ROWS = 8192
BLOCK_QUERIES = 1024
# Queries whose bounds are held at once.
QUERY_BATCH = 64
# Reading goes on from each of these shares of a list, counted from either end, to the next. Bounds are compared there.
STOPS = (0.25, 0.3125, 0.375, 0.4375)


def quantize(rows: pa.ChunkedArray, width: int) -> np.ndarray:
    """``floor(256 * x)`` of every component, as a matrix; shorter vectors are filled with zeros."""
    rows = rows.combine_chunks()
    values = np.floor(256 * rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
    lengths = rows.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(rows), width)
    out = np.zeros((len(rows), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


class SortedLists:
    """The sorted lists of one block of vectors."""

    def __init__(self, vectors: np.ndarray):
        self.exact, self.vectors = vectors, vectors.astype(np.float64)
        # What bounds computed in floating point can be off by, for each unit of a query's absolute sum.
        self.error = 2.0 ** -49 * vectors.shape[1] * np.abs(self.vectors).max(initial=0)
        self.order = np.argsort(vectors, axis=0, kind="stable")

    def read(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Read all lists on, from stop to stop.

        Each stop gives what is known of every row's components, as the middle and half the width of
        their range, and the same for a row that no list has shown. The first two are changed in place.
        """
        n, columns = self.vectors.shape[0], np.arange(self.vectors.shape[1])
        middle, reach, last = np.empty(self.vectors.shape), np.empty(self.vectors.shape), 0
        for share in STOPS:
            depth = int(n * share)
            for new in (self.order[last:depth], self.order[n - depth:n - last]):
                middle[new, columns], reach[new, columns] = self.vectors[new, columns], 0
            unread, last = self.order[depth:n - depth], depth
            low, high = self.vectors[unread[0], columns], self.vectors[unread[-1], columns]
            middle[unread, columns], reach[unread, columns] = (low + high) / 2, (high - low) / 2
            yield middle, reach, (low + high) / 2, (high - low) / 2

    def candidates(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """For each query, rows among which are its ``k`` best and all their ties."""
        n = len(self.vectors)
        found = [np.arange(n)] * len(queries)
        if n <= k:
            return found
        reading = np.arange(len(queries))
        for middle, reach, new_middle, new_reach in self.read():
            unsure = []
            for at in range(0, len(reading), QUERY_BATCH):
                batch = reading[at:at + QUERY_BATCH]
                asked = queries[batch].astype(np.float64)
                centre, spread = asked @ middle.T, np.abs(asked) @ reach.T
                bar = np.partition(centre - spread, n - k, axis=1)[:, n - k] - self.error * np.abs(asked).sum(axis=1)
                done = asked @ new_middle + np.abs(asked) @ new_reach < bar
                for i in np.flatnonzero(done).tolist():
                    found[batch[i]] = np.flatnonzero(centre[i] + spread[i] >= bar[i])
                unsure.append(batch[~done])
            reading = np.concatenate(unsure)
            if not len(reading):
                break
        return found


def _search(k: int):
    def run(block: pa.Table) -> pa.Table:
        width = max(1, int(np.max(block["embedding"].combine_chunks().value_lengths())))
        ids, is_query = block["vec_id"].to_numpy(), block["is_query"].to_numpy()
        vectors = quantize(block["embedding"], width)
        order = np.lexsort((*vectors.T[::-1], ids, is_query))
        ids, is_query, vectors = ids[order], is_query[order], vectors[order]
        first = np.append(True, (ids[1:] != ids[:-1]) | (is_query[1:] != is_query[:-1]))
        ids, is_query, vectors = ids[first], is_query[first], vectors[first]
        row_ids, lists = ids[~is_query], SortedLists(vectors[~is_query])
        query_ids, queries = ids[is_query], vectors[is_query]
        found = {"query_id": [], "vec_id": [], "score": []}
        # One more than asked for: the query's own row may be among the best.
        for query_id, query, rows in zip(query_ids.tolist(), queries, lists.candidates(queries, k + 1)):
            rows = rows[row_ids[rows] != query_id]
            scores = lists.exact[rows] @ query
            best = np.lexsort((row_ids[rows], -scores))[:k]
            found["query_id"] += [query_id] * len(best)
            found["vec_id"] += row_ids[rows[best]].tolist()
            found["score"] += scores[best].tolist()
        return pa.table({c: pa.array(v, pa.int64()) for c, v in found.items()})
    return run


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` rows of highest score, ties to
    the smaller ``vec_id``.

    Both tables have ``vec_id`` and ``embedding``; a row with the query's own ``vec_id`` is not a
    result. Rows take no part if the id or the vector is null, or if a component is null or not
    finite. Of rows that share a ``vec_id`` the one with the smallest vector counts. Shorter vectors
    are filled with zeros. Blocks of queries meet blocks of rows, so a task's memory is bounded and
    only ``k`` rows a query leave each task.
    """
    whole = ("vec_id is not null and embedding is not null"
             " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    vectors, queries = (t.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").filter(whole)
                        for t in (vectors, queries))
    n_rows = max(1, -(-vectors.count() // BLOCK_ROWS))
    n_queries = max(1, -(-queries.count() // BLOCK_QUERIES))

    def block(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    rows = vectors.select(block(n_rows).alias("rows"), every(n_queries).alias("asked"), "vec_id", "embedding",
                          F.lit(False).alias("is_query"))
    asked = queries.select(every(n_rows).alias("rows"), block(n_queries).alias("asked"), "vec_id", "embedding",
                           F.lit(True).alias("is_query"))
    found = (rows.unionByName(asked).groupBy("rows", "asked")
             .applyInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
