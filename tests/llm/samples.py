"""Small document tables made up for the tests, with odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = [a + b for a in "bcdfglmnprst" for b in ("a", "en", "ir", "o", "ul", "\u00e9s")]


def prose(seed: int, n_words: int, line: int = 12) -> str:
    """Made-up prose of ``n_words`` words."""
    rng = random.Random(seed)
    words = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n_words)]
    return "\n".join(" ".join(words[i:i + line]) for i in range(0, n_words, line))


def change_words(text: str, seed: int, n: int) -> str:
    """``text`` with ``n`` of its words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for at in rng.sample(range(len(words)), n):
        words[at] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


ODD_TEXTS = [None, "", " ", "\n\n\t ", "one", "One  two", "a b c d e", "A B C D E", "\u00e9\u00df\u4e2d \u4e2d", "x" * 300_000,
             "tab\tand\x0bvertical\x0cfeed\rreturn", "\x1cfile separator \x85 next line", prose(99, 30_000)]


def documents(spark: SparkSession, texts: list[str | None], first_id: int = 0) -> DataFrame:
    """Documents whose further columns have names that operators also use."""
    rows = [(first_id + i, text, "en", f"src{i % 3}" if i % 7 else None, None if text is None else len(text), "mine", -i)
            for i, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, shard bigint")
