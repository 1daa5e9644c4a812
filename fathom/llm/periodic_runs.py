"""Periodic runs of words: stretches of a text that repeat the same words over and over.

A run is a stretch whose words equal those ``period`` places before, which no neighbouring word extends.
Runs are read off a suffix automaton. Its states form a tree by suffix links; each appended word colours
the path from its state to the root with its own place (the access step of link-cut trees), so that
a path segment of another colour tells where those suffixes last ended. If that place is no further
back than the suffix is long, the suffix repeats itself: a square, whose length and distance also give
where its run begins. The last word at which a run shows is its end.

Most texts repeat no long stretch. Before that, distances between equal words show which
stretches can hold a run at all; no run is lost, and only those stretches enter an automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.llm.shingles import mix, word_hashes
from fathom.llm.tables import text_slices

SLICE_BYTES = 2 << 20
MIN_WORDS = 6
MIN_PERIODS = 4


class SuffixAutomaton:
    """States of all substrings of ``words``; ``ends[i]`` is the state of the first ``i + 1`` words. State 0 is none,
    1 the root."""

    def __init__(self, words: list):
        self.length, self.link, self.ends = [0, 0], [0, 0], []
        step: list[dict] = [{}, {}]
        last = 1
        for word in words:
            new = len(step)
            step.append({})
            self.length.append(self.length[last] + 1)
            self.link.append(1)
            at = last
            while at and word not in step[at]:
                step[at][word] = new
                at = self.link[at]
            if at:
                found = step[at][word]
                if self.length[found] > self.length[at] + 1:
                    split = len(step)
                    step.append(step[found].copy())
                    self.length.append(self.length[at] + 1)
                    self.link.append(self.link[found])
                    self.link[found] = split
                    while at and step[at].get(word) == found:
                        step[at][word] = split
                        at = self.link[at]
                    found = split
                self.link[new] = found
            self.ends.append(new)
            last = new


class ColouredPaths:
    """Paths to the root of a tree given by ``parent``. Every path has one colour, 0 at first.

    Each path is a splay tree ordered by depth; its topmost node holds the colour and leads to the
    path above it.
    """

    def __init__(self, parent: list[int]):
        self.up, self.colour = parent.copy(), [0] * len(parent)
        self.above, self.below = [0] * len(parent), [0] * len(parent)

    def _rotate(self, x: int) -> None:
        """Swap ``x`` with the node over it in its splay tree."""
        up, above, below = self.up, self.above, self.below
        p = up[x]
        g = up[p]
        if above[g] == p:
            above[g] = x
        elif below[g] == p:
            below[g] = x
        else:
            self.colour[x] = self.colour[p]
        if above[p] == x:
            above[p] = moved = below[x]
            below[x] = p
        else:
            below[p] = moved = above[x]
            above[x] = p
        if moved:
            up[moved] = p
        up[p], up[x] = x, g

    def _lift(self, x: int) -> None:
        """Make ``x`` the topmost node of its splay tree."""
        up, above, below = self.up, self.above, self.below
        while (p := up[x]) and (above[p] == x or below[p] == x):
            g = up[p]
            if g and (above[g] == p or below[g] == p):
                self._rotate(p if (above[g] == p) == (above[p] == x) else x)
            self._rotate(x)

    def recolour(self, x: int, colour: int) -> list[tuple[int, int]]:
        """Colour the path from ``x`` to the root; ``(deepest node, colour)`` of the segments it had before."""
        segments, lower, start = [], 0, x
        while x:
            self._lift(x)
            old = self.colour[x]
            if old:
                segments.append((x, old))
            if self.below[x]:
                self.colour[self.below[x]] = old
            self.below[x] = lower
            lower, x = x, self.up[x]
        self._lift(start)
        self.colour[start] = colour
        return segments


def repeated_stretches(words: list) -> dict[tuple[int, int], int]:
    """``{(start, period): end}`` of all runs of ``words`` that hold at least two periods."""
    automaton, runs = SuffixAutomaton(words), {}
    paths = ColouredPaths(automaton.link)
    for end, state in enumerate(automaton.ends, 1):
        for node, before in paths.recolour(state, end):
            period, common = end - before, automaton.length[node]
            if common >= period:
                runs[end - common - period, period] = end
    return runs


def _previous_places(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How far back each word's last occurrence in its own text is; ``len(words) + 1`` if there is none."""
    text = np.repeat(np.arange(len(starts), dtype=np.uint64), np.diff(np.append(starts, len(words))))
    key = mix(words + mix(text))
    order = np.argsort(key, kind="stable")
    distance = np.full(len(words), len(words) + 1)
    same = key[order[1:]] == key[order[:-1]]
    distance[order[1:][same]] = np.diff(order)[same]
    return distance


def possible_stretches(words: np.ndarray, starts: np.ndarray) -> list[tuple[int, int]]:
    """``(start, end)`` of disjoint stretches that hold all runs of at least 4 periods and 6 words.

    ``words`` are the hashes of all words of some texts, which begin at ``starts``. From its second period on,
    every word of a run has an equal one at most a period before. So for periods up to each power of 2,
    there are enough such words in a row.
    """
    distance, marks = _previous_places(words, starts), np.zeros(len(words) + 1, np.int64)
    reach = 1
    while reach <= 2 * len(words) // MIN_PERIODS:
        shortest = reach // 2 + 1
        needed = max(MIN_WORDS, MIN_PERIODS * shortest) - shortest
        close = np.flatnonzero(np.diff(np.concatenate([[0], distance <= reach, [0]])))
        first, end = close[::2], close[1::2]
        long = end - first >= needed
        np.add.at(marks, np.maximum(first[long] - reach, 0), 1)
        np.add.at(marks, end[long], -1)
        reach *= 2
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(marks) > 0, [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _text_runs(texts: pa.Array) -> list[list[dict]]:
    """The runs of each text as ``start, length, period``, by start, then period."""
    words, ends = word_hashes(texts, fold_case=False)
    starts = np.append(0, ends[:-1])
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    filled = np.flatnonzero(ends > starts)
    for low, high in possible_stretches(words, starts[filled]) if len(words) else ():
        # A stretch may reach from the end of one text into the next one.
        for text in range(int(np.searchsorted(ends, low, "right")), int(np.searchsorted(ends, high - 1, "right")) + 1):
            first, last = max(low, int(starts[text])), min(high, int(ends[text]))
            if last - first < MIN_WORDS:
                continue
            offset = first - int(starts[text])
            found[text] += [{"start": start + offset, "length": end - start, "period": period}
                            for (start, period), end in repeated_stretches(words[first:last].tolist()).items()
                            if end - start >= max(MIN_WORDS, MIN_PERIODS * period)]
    return [sorted(runs, key=lambda run: (run["start"], run["period"])) for runs in found]


def _collapse(text: str, runs: list[dict]) -> str:
    """The words of ``text`` joined by single spaces, without what repeats a run's first period."""
    # Bytes are split at the ASCII white space that separates words here.
    words = text.encode().split()
    if runs:
        kept, at = [], 0
        for first, end in sorted((run["start"] + run["period"], run["start"] + run["length"]) for run in runs):
            kept += words[at:first]
            at = max(at, end)
        words = kept + words[at:]
    return b" ".join(words).decode()


def find_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``docs(doc_id, text)``.

    ``runs`` lists the runs of at least 4 periods and 6 words as ``(start, length, period)``, counted in words
    from 0 and ordered by start, then period. ``collapsed`` is the text with each run cut to its first
    period. A null text counts as empty; other columns are ignored. Memory grows with the longest single
    stretch of repeated words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            found = _text_runs(batch["text"])
            collapsed = [_collapse(text or "", runs) for text, runs in zip(batch["text"].to_pylist(), found)]
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind), pa.array(collapsed, pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def summarise_runs(found: DataFrame) -> DataFrame:
    """One row of figures and digests for each row of ``find_runs``.

    ``start``, ``length`` and ``period`` belong to the run with most periods (of several, the first, then that
    of smallest period), and are null without runs. ``runs_sha256`` covers the lines ``start,length,period``.
    """
    lines = F.concat_ws("", F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))))

    def better(a, b):
        # Cross-multiplied, so that equal numbers of periods compare as equal.
        return a["period"].isNull() | (b["length"] * a["period"] > a["length"] * b["period"])

    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    return found.withColumn("top", F.aggregate("runs", none, lambda a, b: F.when(better(a, b), b).otherwise(a))).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
