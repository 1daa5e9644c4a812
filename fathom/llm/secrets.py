"""Find and mask secrets in texts, with a trigram index in front of the patterns.

From each pattern follows a Boolean query on trigrams: every match holds all trigrams of at least
one string of each clause. Each slice of documents gets an inverted index of the trigrams that occur
in the queries. Intersecting its postings leaves few documents to verify with the pattern itself.
A pattern without mandatory trigrams is run on every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from re import _constants as ops
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.llm.tables import text_slices

SLICE_BYTES = 2 << 20
# Sets of possible strings larger than this are closed off, which only loosens a query.
MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


RULES = [
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("payment", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
]

Clause = frozenset[str]


def _strings(items: list, clauses: list[Clause]) -> set[str] | None:
    """All strings ``items`` can match, or None; what must occur on the way is added to ``clauses``."""
    run, whole = {""}, True

    def close() -> None:
        nonlocal run, whole
        if min(map(len, run)) >= 3:
            clauses.append(frozenset(run))
        run, whole = {""}, False

    for op, value in items:
        part: set[str] | None = None
        if op is ops.LITERAL:
            part = {chr(value).lower()}
        elif op is ops.IN and all(kind is ops.LITERAL for kind, _ in value):
            part = {chr(code).lower() for _, code in value}
        elif op is ops.SUBPATTERN:
            part = _strings(list(value[3]), inner := [])
            if part is None:
                clauses += inner
        elif op is ops.BRANCH:
            options = [_strings(list(branch), []) for branch in value[1]]
            part = None if None in options else set().union(*options)
        elif op is ops.MAX_REPEAT:
            least, most, repeated = value
            found = _strings(list(repeated), inner := [])
            if least:
                clauses += inner
            if found is not None and most <= 1:
                part = found | ({""} if least == 0 else set())
        if part is None or len(part) * len(run) > MOST_STRINGS:
            close()
            run = part if part is not None else {""}
        else:
            run = {a + b for a in run for b in part}
    if whole:
        return run
    close()
    return None


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses of lower-case strings, one of which each match holds; empty if nothing is mandatory."""
    clauses: list[Clause] = []
    found = _strings(list(parser.parse(pattern)), clauses)
    if found and min(map(len, found)) >= 3:
        clauses.append(frozenset(found))
    return clauses


def _trigrams(text: str) -> list[int]:
    data = text.encode()
    return [int.from_bytes(data[i:i + 3], "big") for i in range(len(data) - 2)]


class TrigramIndex:
    """Which documents of a slice hold each trigram that some query asks for."""

    def __init__(self, wanted: np.ndarray, texts: list[bytes]):
        data = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum([len(t) for t in texts])
        lower = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
        codes = lower[:-2].astype(np.int32) << 16
        codes |= lower[1:-1].astype(np.int32) << 8
        codes |= lower[2:]
        places = np.flatnonzero(wanted[codes])
        docs = np.searchsorted(ends, places, side="right")
        inside = places + 2 < ends[docs] if len(places) else np.empty(0, bool)
        pairs = np.unique(codes[places[inside]].astype(np.int64) << 32 | docs[inside])
        self.codes, self.docs, self.all = pairs >> 32, pairs & 0xFFFFFFFF, np.arange(len(texts))

    def holding(self, code: int) -> np.ndarray:
        return self.docs[slice(*np.searchsorted(self.codes, [code, code + 1]))]

    def candidates(self, query: list[Clause]) -> np.ndarray:
        found = self.all
        for clause in query:
            either = [np.empty(0, np.int64)]
            for text in clause:
                held = found
                for code in _trigrams(text):
                    held = np.intersect1d(held, self.holding(code), assume_unique=True)
                either.append(held)
            found = np.unique(np.concatenate(either))
        return found


class SecretFinder:
    def __init__(self, rules: list[Rule]):
        self.rules = [(rule, rule.compiled(), trigram_query(rule.pattern)) for rule in rules]
        self.wanted = np.zeros(1 << 24, dtype=bool)
        for _, _, query in self.rules:
            self.wanted[[code for clause in query for text in clause for code in _trigrams(text)]] = True

    def find(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """For each text its ``(kind, start, end)``, by start and then in the order of the rules."""
        index = TrigramIndex(self.wanted, [t.encode() for t in texts])
        found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
        for rule, pattern, query in self.rules:
            for doc in index.candidates(query).tolist():
                found[doc] += [(rule.kind, *m.span()) for m in pattern.finditer(texts[doc])
                               if m.end(rule.group) - m.start(rule.group) >= rule.least]
        for spans in found:
            spans.sort(key=lambda span: span[1])
        return found


def _each_slice(rules: list[Rule], make: Callable) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SecretFinder(rules)
        for batch in text_slices(batches, "text", SLICE_BYTES):
            texts = [t or "" for t in batch["text"].to_pylist()]
            yield make(batch, texts, finder.find(texts))
    return run


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``(doc_id, secrets)`` for every row of ``docs(doc_id, text)``.

    ``secrets`` lists kind, start and end (code points, end exclusive) of the matches: leftmost and
    not overlapping within a kind, by start. A null text counts as empty; other columns are ignored.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def make(batch, texts, found):
        rows = [[dict(zip(("kind", "start", "end"), span)) for span in spans] for spans in found]
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(kind))], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _each_slice(rules, make), "doc_id bigint, secrets array<struct<kind: string, start: bigint, end: bigint>>")


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each run of overlapping secrets replaced by the first one's kind in brackets."""
    out, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def mask_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked and ``n_chars``, if there, counted anew.

    All rows and columns stay; rows without secrets, and null texts, are unchanged.
    """
    def make(batch, texts, found):
        hit = [i for i, spans in enumerate(found) if spans]
        if not hit:
            return batch
        column, sizes = batch["text"].to_pylist(), batch["n_chars"].to_pylist() if "n_chars" in batch.schema.names else None
        for i in hit:
            column[i] = mask(texts[i], found[i])
            if sizes:
                sizes[i] = len(column[i])
        new = {"text": column} | ({"n_chars": sizes} if sizes else {})
        return pa.RecordBatch.from_arrays(
            [pa.array(new[f.name], f.type) if f.name in new else batch[f.name] for f in batch.schema], schema=batch.schema)

    return docs.mapInArrow(_each_slice(rules, make), docs.schema)
