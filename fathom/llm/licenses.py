"""Find license notices in texts, also with small spelling differences.

Exact phrases are matched word by word. Longer notices may differ by a few edits: each is cut into
one more piece than edits allowed, so any match holds at least one piece unchanged. One pass of an
Aho-Corasick automaton finds the pieces, and only around them is the notice matched with bounded
errors, which verifies the edits and gives the span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.llm.tables import text_slices

# Words consist of ASCII letters and digits and of all characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Phrase, and the label of the license family it stands for.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Notice, its label and the number of edits (characters added, left out or changed) it may have.
NOTICES = [
    ("licensed under cc by", "cc-by", 2),
    ("creative commons attribution", "cc-by", 3),
    ("gnu general public license", "gpl", 3),
    ("all rights reserved", "reserved", 2),
    ("released under the mit license", "mit", 3),
    ("permission is hereby granted free of charge to any person", "mit", 5),
    ("licensed under the apache license", "apache", 3),
    ("redistribution and use in source and binary forms", "bsd", 4),
    ("mozilla public license", "mpl", 2),
]
SLICE_BYTES = 8 << 20


def pieces(notice: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` pieces that make up the notice, with their places in it."""
    bounds = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, notice[a:b]) for a, b in zip(bounds, bounds[1:])]


class NoticeFinder:
    """Searches one normalized text at a time."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str, int]]):
        self.phrases = [(f" {phrase} ", label, phrase.count(" ") + 1) for phrase, label in phrases.items()]
        self.notices = [(notice, label, edits, regex.compile(f"(?b)(?<= )(?:{regex.escape(notice)}){{e<={edits}}}(?= )"))
                        for notice, label, edits in notices]
        seeds: dict[str, list[tuple[int, int]]] = {}
        for number, (notice, _, edits) in enumerate(notices):
            for place, piece in pieces(notice, edits):
                seeds.setdefault(piece, []).append((number, place + len(piece)))
        self.seeds = ahocorasick.Automaton()
        for piece, uses in seeds.items():
            self.seeds.add_word(piece, uses)
        if seeds:
            self.seeds.make_automaton()

    def find(self, text: str | None) -> tuple[int, list[dict]]:
        """Number of words, and every match with its label, first word, words, edits and likeness."""
        words = WORD.findall((text or "").encode().lower().decode())
        line = f" {' '.join(words)} "
        found = []
        for phrase, label, size in self.phrases:
            at = line.find(phrase)
            while at >= 0:
                found.append({"label": label, "first_word": line.count(" ", 0, at), "n_words": size, "edits": None,
                              "likeness": 1.0})
                at = line.find(phrase, at + 1)
        around = set()
        if len(self.seeds):
            for end, uses in self.seeds.iter(line):
                around.update((number, end + 1 - place) for number, place in uses)
        spans = set()
        for number, start in sorted(around):
            notice, label, edits, pattern = self.notices[number]
            match = pattern.search(line, max(0, start - edits - 1), start + len(notice) + edits + 1)
            if match and (label, match.start()) not in spans:
                spans.add((label, match.start()))
                changed = sum(match.fuzzy_counts)
                found.append({"label": label, "first_word": line.count(" ", 0, match.start() - 1),
                              "n_words": match.group().strip().count(" ") + 1, "edits": changed,
                              "likeness": 1 - changed / len(notice)})
        return len(words), found


_MATCH = "struct<label: string, first_word: bigint, n_words: bigint, edits: bigint, likeness: double>"
_ARROW_MATCH = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()),
                          ("edits", pa.int64()), ("likeness", pa.float64())])


def find_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                 notices: list[tuple[str, str, int]] = NOTICES) -> DataFrame:
    """``(doc_id, n_words, matches)`` for every row of ``docs(doc_id, text)``.

    A match has a label, its first word (from 0) and word count, and its edits, which are null for
    an exact phrase. Matches of different notices may overlap. A null text counts as empty; other
    columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(phrases, notices)
        for batch in text_slices(batches, "text", SLICE_BYTES):
            found = [finder.find(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([n for n, _ in found], pa.int64()),
                 pa.array([m for _, m in found], pa.list_(_ARROW_MATCH))], ["doc_id", "n_words", "matches"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, f"doc_id bigint, n_words bigint, matches array<{_MATCH}>")
