"""Periodic runs against a comparison of every word with those each distance before."""

from __future__ import annotations

import hashlib
import random

from fathom.llm import periodic_runs
from tests.llm.samples import ODD_TEXTS, documents


def all_runs(words: list) -> set[tuple[int, int, int]]:
    """``(start, end, period)`` of every run of two periods and more."""
    found, n = set(), len(words)
    for period in range(1, n // 2 + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and words[end] == words[end + period]:
                end += 1
            run = words[at:end + period]
            if end - at >= period and not any(run[q:] == run[:-q] for q in range(1, period)):
                found.add((at, end + period, period))
            at = max(end, at + 1)
    return found


def repetitive(rng: random.Random, longest: int) -> list[str]:
    words = [f"w{rng.randrange(rng.choice([1, 2, 3, 8, 50]))}" for _ in range(rng.randrange(longest))]
    for _ in range(rng.randrange(3)):
        words += words[:rng.randrange(1, 9)] * rng.randrange(2, 8) + words[:3]
    return words


def test_automaton_finds_all_runs():
    rng = random.Random(1)
    for _ in range(400):
        words = repetitive(rng, 40)
        found = periodic_runs.repeated_stretches(words)
        assert {(start, end, period) for (start, period), end in found.items()} == all_runs(words)


def test_runs_and_collapsed_texts(spark):
    rng = random.Random(2)
    # The longest odd text has too many words for the comparison.
    texts = [rng.choice([" ", "\n", "\t "]).join(repetitive(rng, 60)) for _ in range(400)] + ODD_TEXTS[:-1]
    texts += ["a b c d e f " * 300, "x " * 5, "x " * 6, "a b " * 4, "a b " * 3 + "a", ("p q r s " * 4 + "t ") * 5] * 2
    found = {r.doc_id: r for r in periodic_runs.find_runs(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = sorted((s, e - s, q) for s, e, q in all_runs(words) if e - s >= max(6, 4 * q))
        assert [tuple(r) for r in found[i].runs] == runs
        dropped = {at for s, n, q in runs for at in range(s + q, s + n)}
        assert found[i].collapsed == " ".join(w for at, w in enumerate(words) if at not in dropped)


def test_long_repetitions(spark):
    rng = random.Random(3)
    words = [f"w{rng.randrange(4000)}" for _ in range(3000)]
    text = " ".join(["start"] + words * 5 + words[:7] + ["end"])
    run, = periodic_runs.find_runs(documents(spark, [text])).first().runs
    assert tuple(run) == (1, 15_007, 3000)


def test_summary(spark):
    rows = [(1, [(0, 8, 2), (20, 12, 3), (40, 7, 1), (50, 7, 1)], "a b"), (2, [], ""), (None, [(5, 9, 2), (5, 18, 4)], "x")]
    found = spark.createDataFrame(rows, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    one, none, tied = periodic_runs.summarise_runs(found).collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (4, 40, 7, 1, 7000)
    assert one.runs_sha256 == hashlib.sha256(b"0,8,2\n20,12,3\n40,7,1\n50,7,1\n").hexdigest()
    assert (none.n_runs, none.start, none.exponent_milli, none.collapsed_sha256) == (0, None, None, hashlib.sha256().hexdigest())
    assert (tied.start, tied.period) == (5, 2)


def test_no_documents(spark):
    assert periodic_runs.find_runs(documents(spark, ["a"]).limit(0)).collect() == []
