"""Exact n-gram Jaccard join: which texts share at least 3/4 of their word shingles, and the groups
that such links form.

The search is a T-occurrence search over inverted lists (shingle -> texts). A text of ``n`` shingles
must share ``T`` of them with any partner. Following the DivideSkip scheme, its lists are divided by
length: the ``T - 1`` longest may hold a partner but can never prove one alone, so they are skipped
while the remaining short lists are merged for candidates; each candidate is then looked up in the
skipped lists by binary search (in the sorted shingles of the text, which answer the same question),
and stays if it reaches ``T``.

Steps, each of them bounded per task and free of per-group collects:

1. Every shingle's list is counted in hash buckets. A text can only have a partner if 3/4 of its
   shingles occur in another text as well, which most texts fail; the others go on.
2. The short lists of the remaining texts are merged. First every text is compared with the most
   central text of each of its lists, which joins even a very large group of near copies with one
   comparison a member.
3. Only pairs that are still in different groups remain. They are compared if their places in the
   merged lists leave room for ``T`` common shingles.

Texts with equal shingle sets are handled as one text throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fathom.llm.components import connected_components
from fathom.llm.shingles import WIDTH, mix, shingle_sets
from fathom.llm.tables import text_slices
from fathom.session import stored

SLICE_BYTES = 2 << 20
# Text whose shingles one bucket counts. A task takes its buckets one after the other, so this bounds its memory.
BUCKET_BYTES = 32 << 20


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit key of a shingle set; equal sets have equal keys."""
    return int(mix(np.add.reduce(mix(shingles), keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.empty(0, np.int64)
    return starts, np.diff(np.append(starts, len(values)))


def _scatter(buckets: int, width: int):
    """Postings of each slice of documents, by bucket, with one row (bucket of the slice) on its documents.

    A shingle that several sets of the slice share goes out once and without a set, so that a list
    that a third of all texts are in still sends one posting a slice.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            sets = list(shingle_sets(batch["text"], width))
            sizes = np.array([len(s) for s in sets], np.int64)
            keys = np.array([set_key(s) if len(s) else 0 for s in sets], np.int64)
            _, first = np.unique(keys, return_index=True)
            first = first[sizes[first] > 0]
            owner = np.repeat(keys[first], sizes[first])
            shingles = np.concatenate([sets[i] for i in first]) if len(first) else np.empty(0, np.uint64)
            order = np.argsort(shingles)
            shingles, owner = shingles[order], owner[order]
            starts, lengths = _runs(shingles)
            here = np.repeat(lengths > 1, lengths)
            shared_keys, shared = np.unique(owner[here], return_counts=True)
            local = np.zeros(len(keys), np.int64)
            at = np.searchsorted(shared_keys, keys)
            found = np.append(shared_keys, 0)[at] == keys
            local[found] = np.append(shared, 0)[at[found]]
            single = starts[lengths == 1]
            common = starts[lengths > 1]
            rows = np.append(single, common)
            bucket = (shingles[rows] % np.uint64(buckets)).astype(np.int64)
            # Within a bucket the upper half of the hash is enough to tell shingles apart.
            short = (shingles[rows] >> np.uint64(32)).astype(np.uint32)
            owners = owner[single]
            order = np.argsort(bucket, kind="stable")
            bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
            out = {"bucket": [int(keys[0] % buckets)], "owners": [keys.tobytes()], "postings": [None],
                   "ids": [batch["doc_id"].cast(pa.int64())], "sizes": [sizes], "shared": [local]}
            for b in np.flatnonzero(np.diff(bounds)).tolist():
                mine = order[bounds[b]:bounds[b + 1]]
                out["bucket"].append(b)
                out["owners"].append(owners[mine[mine < len(single)]].tobytes())
                out["postings"].append(short[mine].tobytes())
                out["ids"].append(None)
                out["sizes"].append(None)
                out["shared"].append(None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["bucket"], pa.int32()), pa.array(out["owners"], pa.binary()),
                 pa.array(out["postings"], pa.binary())]
                + [pa.array([None if x is None else x.tolist() if isinstance(x, np.ndarray) else x.to_pylist()
                             for x in out[c]], pa.list_(pa.int64())) for c in ("ids", "sizes", "shared")],
                ["bucket", "owners", "postings", "ids", "sizes", "shared"])
    return run


_POSTINGS = "bucket int, owners binary, postings binary, ids array<bigint>, sizes array<bigint>, shared array<bigint>"
_COUNTS = ("doc_id bigint, set_key bigint, n_shingles bigint, shared bigint,"
           " target int, keys binary, counts binary")
_SUMS = "set_key bigint, shared bigint"


def _documents(ids, keys, sizes, shared) -> pa.RecordBatch:
    empty = [pa.nulls(len(keys), kind) for kind in (pa.int32(), pa.binary(), pa.binary())]
    return pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in (ids, keys, sizes, shared)), *empty],
                                      ["doc_id", "set_key", "n_shingles", "shared", "target", "keys", "counts"])


def _count_shared(buckets: int):
    """For each set of a bucket, how many of its shingles another set holds as well.

    The counts are packed by the task that will add them up; rows on documents pass through.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, owners, anonymous = [np.empty(0, np.uint32)], [np.empty(0, np.int64)], [np.empty(0, np.uint32)]
        for batch in batches:
            for row in batch.to_pylist():
                keys = np.frombuffer(row["owners"], np.int64)
                if row["postings"] is None:
                    yield _documents(row["ids"], keys, row["sizes"], row["shared"])
                else:
                    found = np.frombuffer(row["postings"], np.uint32)
                    shingles.append(found[:len(keys)])
                    owners.append(keys)
                    anonymous.append(found[len(keys):])
        shingle, owner, known = np.concatenate(shingles), np.concatenate(owners), np.unique(np.concatenate(anonymous))
        order = np.lexsort((owner, shingle))
        shingle, owner = shingle[order], owner[order]
        new = np.append(True, (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1]))[:len(shingle)]
        shingle, owner = shingle[new], owner[new]
        _, lengths = _runs(shingle)
        held = np.repeat(lengths > 1, lengths)
        if len(known):
            held |= np.append(known, known[-1])[np.searchsorted(known, shingle)] == shingle
        keys, counts = np.unique(owner[held], return_counts=True)
        target = keys % buckets
        order = np.argsort(target, kind="stable")
        bounds = np.searchsorted(target[order], np.arange(buckets + 1))
        rows = [(b, order[bounds[b]:bounds[b + 1]]) for b in np.flatnonzero(np.diff(bounds)).tolist()]
        empty = [pa.nulls(len(rows), pa.int64())] * 4
        yield pa.RecordBatch.from_arrays(
            [*empty, pa.array([b for b, _ in rows], pa.int32()), pa.array([keys[at].tobytes() for _, at in rows], pa.binary()),
             pa.array([counts[at].tobytes() for _, at in rows], pa.binary())],
            ["doc_id", "set_key", "n_shingles", "shared", "target", "keys", "counts"])
    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each set with the sum of its packed counts."""
    keys, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for batch in batches:
        keys += [np.frombuffer(x.as_py(), np.int64) for x in batch["keys"]]
        counts += [np.frombuffer(x.as_py(), np.int64) for x in batch["counts"]]
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(place, np.concatenate(counts), len(found)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sums)], ["set_key", "shared"])


def _with_shingles(width: int):
    """The shingles of each text whose set has the given key, or of any text if no key is given."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            sets = list(shingle_sets(batch["text"], width))
            keys = [set_key(s) if len(s) else None for s in sets]
            keep = [i for i, key in enumerate(batch["set_key"].to_pylist()) if len(sets[i]) and key in (None, keys[i])]
            if keep:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([keys[i] for i in keep], pa.int64()), pa.array([len(sets[i]) for i in keep], pa.int64()),
                     pa.array([sets[i].astype(np.int64) for i in keep], pa.list_(pa.int64()))],
                    ["set_key", "n", "shingles"])
    return run


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose common shingles, looked up by binary search, are 3/4 of their union."""
    for batch in batches:
        rows, left, right = [], batch["left"], batch["right"]
        for row in range(len(batch)):
            a, b = (np.asarray(x[row].values).view(np.uint64) for x in (left, right))
            a, b = (a, b) if len(a) < len(b) else (b, a)
            common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
            if 100 * common >= 75 * (len(a) + len(b) - common):
                rows.append(row)
        if rows:
            yield batch.select(["a", "b"]).take(pa.array(rows))


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` that link; the copies of a much-compared text ``a`` are never shuffled."""
    right = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("right"))
    left = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("left"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right").mapInArrow(_probe, "a bigint, b bigint")


def _short_lists(sets: DataFrame) -> DataFrame:
    """Each set's short lists: the rarest shingles, as many as guarantee to meet every partner.

    ``left`` is how many shingles the set has from this one on, rarest first. ``central`` is high for
    a set whose shingles are widely held, as those of the origin of many near copies are.
    """
    postings = sets.select("set_key", "n", F.explode("shingles").alias("shingle"))
    lists = postings.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    whole = Window.partitionBy("set_key")
    held = (postings.join(lists, "shingle")
            .withColumn("left", F.count("*").over(whole) + 1 - F.row_number().over(whole.orderBy("holders", "shingle")))
            .withColumn("central", F.sum("holders").over(whole) / F.col("n")))
    return held.filter("4 * left >= 3 * n").select("shingle", "set_key", "n", "left", "central")


def link_groups(docs: DataFrame, width: int = WIDTH, buckets: int | None = None) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that links lead to. A text without words, or a null,
    has no shingles and links to nothing. Rows that repeat a ``doc_id`` each get their own row; a row
    without ``doc_id`` never names a group and has a null ``component_id`` unless it belongs to one.
    Other columns are ignored. The inverted lists are counted in ``buckets`` parts, by default one for
    every ``BUCKET_BYTES`` of text and at least ``spark.sql.shuffle.partitions``.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if buckets is None:
        size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))
    counted = stored(texts.mapInArrow(_scatter(buckets, width), _POSTINGS)
                     .groupBy("bucket").applyInArrow(_count_shared(buckets), _COUNTS), "shingle-counts")
    documents = counted.filter("keys is null").select("doc_id", "set_key", "n_shingles", "shared")
    elsewhere = (counted.filter("keys is not null").select("target", "keys", "counts")
                 .groupBy("target").applyInArrow(_add_up, _SUMS))
    wanted = (documents.unionByName(elsewhere, allowMissingColumns=True).groupBy("set_key")
              .agg(F.max("n_shingles").alias("n"), F.sum("shared").alias("shared"), F.min("doc_id").alias("doc_id"))
              .filter("n > 0 and 4 * shared >= 3 * n").select("doc_id", "set_key"))
    kind = "set_key bigint, n bigint, shingles array<bigint>"
    named = texts.join(wanted, "doc_id").select("set_key", "text").mapInArrow(_with_shingles(width), kind)
    # Sets that only rows without doc_id have are found by their key.
    nameless = (texts.filter("doc_id is null").select(F.lit(None).cast("bigint").alias("set_key"), "text")
                .mapInArrow(_with_shingles(width), kind)
                .join(wanted.filter("doc_id is null").select("set_key"), "set_key", "left_semi"))
    sets = stored(named.unionByName(nameless).dropDuplicates(["set_key"]), "shingle-sets")
    lists = stored(_short_lists(sets), "short-lists")

    centre = lists.groupBy("shingle").agg(
        F.max_by(F.struct("set_key", "n"), F.struct("central", "set_key")).alias("centre"), F.count("*").alias("size"))
    near = (lists.join(centre.filter("size > 1"), "shingle")
            .filter("set_key != centre.set_key and 4 * least(n, centre.n) >= 3 * greatest(n, centre.n)")
            .select(F.col("centre.set_key").alias("a"), F.col("set_key").alias("b")).distinct())
    roots = connected_components(_links(near, sets))

    placed = (lists.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
              .select("shingle", "set_key", "n", "left", F.coalesce("root", "set_key").alias("root")))
    mixed = placed.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    placed = placed.join(mixed.select("shingle"), "shingle")
    other = placed.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("set_key", "n", "left", "root")))
    # The smaller set of a pair shares at least 6/7 of its shingles, so it needs to be looked up under few of them.
    apart = (placed.filter("7 * left >= 6 * n").join(other, "shingle")
             .filter("(n < other_n or n = other_n and set_key < other_set_key) and root != other_root"
                     " and 175 * least(left, other_left) >= 75 * (n + other_n)")
             .select(F.col("set_key").alias("a"), F.col("other_set_key").alias("b"), "root", "other_root").distinct())
    apart = stored(apart, "pairs-apart")
    late = _links(apart.select("a", "b"), sets).join(apart, ["a", "b"])
    merged = connected_components(late.select(F.col("root").alias("a"), F.col("other_root").alias("b")))

    final = merged.select(F.col("node").alias("root"), F.col("root").alias("top"))
    rooted = roots.join(final, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    rooted = rooted.unionByName(merged.join(roots, "node", "left_anti"))
    keyed = rooted.withColumnRenamed("node", "set_key")
    members = (documents.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"))
               .join(keyed, "set_key", "left").withColumn("root", F.coalesce("root", "set_key")))
    members = stored(members, "group-members")
    names = stored(members.groupBy("root").agg(F.min("first").alias("component_id")), "group-names")
    named = members.join(names, "root").select("set_key", "component_id")
    return (documents.join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def keep_first_of_groups(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs`` without the rows that link to a row of smaller ``doc_id``; all columns stay.

    Rows that repeat a kept ``doc_id`` stay, and so do rows without ``doc_id``.
    """
    copies = link_groups(docs, width).filter("doc_id != component_id").select(F.col("doc_id")).distinct()
    return docs.join(copies, "doc_id", "left_anti")
