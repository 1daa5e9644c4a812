"""Quality rules for texts, run as a short-circuit cascade.

A text is rejected by the first rule it breaks, so the order of the rules decides what a run costs
but never its result. Cost and selectivity of every rule are estimated on a sample, and the rules
that reject most for their cost go first.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.llm.shingles import window_hashes, word_hashes
from fathom.llm.tables import text_slices

SLICE_BYTES = 2 << 20
REPEAT_WINDOW = 8
# Texts on which costs and selectivities are estimated.
SAMPLE_ROWS = 2000

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_SHOUT = np.zeros(256, dtype=bool)
_SHOUT[list(b"!")] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
# Bytes that start a character of a word: neither white space nor the later bytes of a character.
_WORD_CHARACTER = np.ones(256, dtype=bool)
_WORD_CHARACTER[[32, 9, 10, 11, 12, 13]] = False
_WORD_CHARACTER[128:192] = False


def _count_bytes(kind: np.ndarray) -> Callable[[list[str]], np.ndarray]:
    def count(texts: list[str]) -> np.ndarray:
        return np.array([np.count_nonzero(kind[np.frombuffer(t.encode(), np.uint8)]) for t in texts], np.int64)
    return count


def count_words(texts: list[str]) -> np.ndarray:
    return np.diff(word_hashes(pa.array(texts, pa.large_string()))[1], prepend=0)


def count_duplicate_lines(texts: list[str]) -> np.ndarray:
    """Lines with a word that equal an earlier line of the text."""
    out = []
    for text in texts:
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        out.append(len(lines) - len(set(lines)))
    return np.array(out, np.int64)


def count_repeated_words(texts: list[str]) -> np.ndarray:
    """Words inside a run of ``REPEAT_WINDOW`` words that the text holds more than once."""
    words, ends = word_hashes(pa.array(texts, pa.large_string()), fold_case=False)
    windows = window_hashes(words, REPEAT_WINDOW)
    out, start = np.zeros(len(texts), np.int64), 0
    for row, end in enumerate(ends.tolist()):
        mine = windows[start:max(start, end - REPEAT_WINDOW + 1)]
        order = np.argsort(mine, kind="stable")
        same = mine[order[1:]] == mine[order[:-1]]
        if same.any():
            change = np.zeros(len(mine) + REPEAT_WINDOW + 1, np.int64)
            at = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
            change[at] += 1
            change[at + REPEAT_WINDOW] -= 1
            out[row] = np.count_nonzero(np.cumsum(change))
        start = end
    return out


def count_stutters(texts: list[str]) -> np.ndarray:
    """Words equal to the word before them."""
    words, ends = word_hashes(pa.array(texts, pa.large_string()))
    same = np.append(0, np.cumsum(np.append(False, words[1:] == words[:-1])[:len(words)]))
    starts = np.append(0, ends[:-1])
    # The first word of a text has none before it.
    return same[ends] - same[np.minimum(starts + 1, ends)]


MEASURES = {
    "n_words": count_words,
    "word_chars": _count_bytes(_WORD_CHARACTER),
    "n_symbols": _count_bytes(_SYMBOL),
    "n_dup_lines": count_duplicate_lines,
    "n_repeat_words": count_repeated_words,
    "n_shouts": _count_bytes(_SHOUT),
    "n_upper": _count_bytes(_UPPER),
    "n_letters": _count_bytes(_LETTER),
    "n_stutters": count_stutters,
}


@dataclass(frozen=True)
class Rule:
    """Rejects the texts whose ``measures`` fulfil ``breaks``."""

    name: str
    measures: tuple[str, ...]
    breaks: Callable[..., np.ndarray]


BASE_RULES = [
    Rule("few_words", ("n_words",), lambda words: words < 20),
    Rule("repetition", ("n_repeat_words", "n_words"), lambda repeated, words: 100 * repeated > 30 * words),
]
RULES = BASE_RULES + [
    Rule("symbols", ("n_symbols", "n_words"), lambda symbols, words: symbols > 0.25 * words),
    Rule("shouting", ("n_shouts", "n_words"), lambda shouts, words: shouts > 0.25 * words),
    Rule("capitals", ("n_upper", "n_letters"), lambda upper, letters: (letters > 100) & (upper > 0.5 * letters)),
    Rule("word_length", ("word_chars", "n_words"), lambda chars, words: (chars > 25 * words) | (chars < 1.5 * words)),
    Rule("stutter", ("n_stutters", "n_words"), lambda stutters, words: stutters > 0.3 * words),
    Rule("repeated_lines", ("n_dup_lines", "n_words"), lambda lines, words: lines > 0.1 * words),
]


class Measured:
    """Measures of some texts, each computed at most once and only for the texts that need it."""

    def __init__(self, texts: list[str | None]):
        self.texts = [text or "" for text in texts]
        self.values = {name: np.full(len(texts), -1, np.int64) for name in MEASURES}

    def get(self, name: str, rows: np.ndarray) -> np.ndarray:
        values = self.values[name]
        missing = rows[values[rows] < 0]
        if len(missing):
            values[missing] = MEASURES[name]([self.texts[i] for i in missing])
        return values[rows]

    def passing(self, rules: list[Rule]) -> np.ndarray:
        """Rows that no rule rejects; a rule looks only at what those before it let through."""
        rows = np.arange(len(self.texts))
        for rule in rules:
            rows = rows[~rule.breaks(*(self.get(name, rows) for name in rule.measures))]
        return rows


def order_rules(docs: DataFrame, rules: list[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejected texts per second of work, as found on about ``sample_rows`` rows of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            for number, rule in enumerate(rules):
                measured, rows = Measured(batch["text"].to_pylist()), np.arange(len(batch))
                start = time.perf_counter()
                rejected = rule.breaks(*(measured.get(name, rows) for name in rule.measures)).sum()
                yield pa.RecordBatch.from_pydict({"rule": [number], "rejected": [float(rejected)],
                                                  "seconds": [time.perf_counter() - start]})

    share = min(1.0, sample_rows / max(1, docs.count()))
    found = (docs.select("text").sample(share, seed=0).mapInArrow(run, "rule bigint, rejected double, seconds double")
             .groupBy("rule").agg((F.sum("rejected") / F.sum("seconds")).alias("worth")).collect())
    worth = {row["rule"]: row["worth"] for row in found}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -worth.get(i, 0.0))]


def judge_texts(docs: DataFrame, measures: list[str], rules: list[Rule] = RULES) -> DataFrame:
    """``(doc_id, <measures>, kept)`` for every row of ``docs(doc_id, text)``.

    ``kept`` is false if any rule rejects the text. A null text counts as one without words; other
    columns are ignored. ``measures`` are reported for every text, kept or not.
    """
    ordered = order_rules(docs, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            measured, every = Measured(batch["text"].to_pylist()), np.arange(len(batch))
            kept = np.isin(every, measured.passing(ordered))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(measured.get(name, every)) for name in measures), pa.array(kept)],
                ["doc_id", *measures, "kept"])

    columns = "".join(f"{name} bigint, " for name in measures)
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, f"doc_id bigint, {columns}kept boolean")


def keep_good_texts(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all columns."""
    ordered = order_rules(docs, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            yield batch.take(pa.array(Measured(batch["text"].to_pylist()).passing(ordered)))

    return docs.mapInArrow(run, docs.schema)
