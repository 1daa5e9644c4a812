"""Groups of spelling variants: words one edit apart, led by the form that texts use most.

Two words are near if they differ by one inserted, deleted or replaced letter. They are found by
pivotal grams. All pairs of adjacent letters (bigrams) are ordered from rare to common. The prefix of a
word holds its three rarest bigrams, and two of those that do not overlap are its pivots. One
edit spares at least one pivot, so of two near words, the one whose prefix ends earlier in that order has
a pivot in the prefix of the other, at the same place or one letter further. As only one side of the
shared bigram is edited, the other side and two thirds of the edited one are equal in both words: that
text joins the key, so that common bigrams do not bring all their words together. Every candidate pair is
verified. Very long words, which may repeat one bigram thousands of times, are matched by their halves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.llm.tables import text_slices
from fathom.session import stored

SLICE_BYTES = 4 << 20
# Different words that a task counts before it hands its counts on; bounds its memory.
HELD_WORDS = 500_000
LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 5
# Pieces of the edited side of a bigram, one of which differs.
PIECES = 3
# Words from this length on are matched by halves, those up to it by bigrams.
LONG_WORD = 64


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``(word, n)``: every run of at least ``min_length`` letters in ``docs(text)``, with A-Z lower-cased."""
    letters = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                          ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in text_slices(batches, "text", SLICE_BYTES):
            for text in batch["text"].to_pylist():
                if text:
                    # Bytes lower-case A-Z only.
                    counts.update(letters.findall(text.encode().lower().decode()))
            if len(counts) > HELD_WORDS:
                yield rows(counts)
                counts.clear()
        yield rows(counts)

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def gram_counts(words: DataFrame) -> dict[str, int]:
    """How many words hold each bigram. The alphabet has 90 letters, so there are at most 8,100."""
    grams = F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substr("word", i, F.lit(2)))
    found = words.select(F.explode(F.array_distinct(grams)).alias("gram")).groupBy("gram").count()
    return {row["gram"]: row["count"] for row in found.collect()}


def gram_prefix(word: str, holders: dict[str, int]) -> list[tuple[int, int]]:
    """``(place, cost)`` of the three rarest bigrams of ``word`` and all equal to the third, by place."""
    ranked = sorted((holders[word[i:i + 2]], word[i:i + 2], i) for i in range(len(word) - 1))
    return sorted((i, cost) for cost, gram, i in ranked if (cost, gram) <= ranked[2][:2])


def choose_pivots(grams: list[tuple[int, int]]) -> tuple[int, int]:
    """Places of the two bigrams that do not overlap and cost least together.

    Dynamic programming over places: the best pair that ends with a bigram extends the cheapest
    bigram that ends before it.
    """
    cheapest, pairs, behind = (float("inf"), -1), [], 0
    for place, cost in grams:
        while grams[behind][0] + 2 <= place:
            cheapest = min(cheapest, (grams[behind][1], grams[behind][0]))
            behind += 1
        pairs.append((cheapest[0] + cost, cheapest[1], place))
    return min(pairs)[1:]


def untouched_text(word: str, place: int) -> Iterator[tuple[bool, str]]:
    """What stays of ``word`` if the bigram at ``place`` is spared and one edit hits one piece of one side.

    The first value tells whether the text fits other words that are a letter shorter, or those that are
    as long or longer. The length of the shorter word fixes where pieces are cut, so each text starts with it.
    """
    n = len(word)
    for longer in (False, True):
        shorter = n - longer
        after, before = shorter - place - 2, shorter - (n - place)
        for size, left, right in ((after, place + 2, n), (before, 0, place)):
            for piece in range(min(PIECES, max(size, 1)) if size >= 0 else 0):
                first, last = size * piece // PIECES, size * (piece + 1) // PIECES
                if size < PIECES:
                    first, last = piece, min(piece + 1, size)
                yield longer, f"{shorter}{word[:left + first]}_{word[right - size + last:]}"


def index_keys(word: str, holders: dict[str, int]) -> dict[tuple[bool, str], bool]:
    """The texts under which ``word`` is found, as in ``untouched_text``, and whether they hold a pivot."""
    texts: dict[tuple[bool, str], bool] = {}
    if len(word) <= LONG_WORD:
        grams = gram_prefix(word, holders)
        pivots = choose_pivots(grams)
        for place, _ in grams:
            for text in untouched_text(word, place):
                texts[text] = texts.get(text, False) or place in pivots
    if len(word) >= LONG_WORD:
        for longer in (False, True):
            shorter = len(word) - longer
            half = shorter // 2
            texts[longer, f"{shorter}{word[:half]}_"] = texts[longer, f"{shorter}_{word[half - shorter:]}"] = True
    return texts


def _index(holders: dict[str, int]):
    order = {gram: i for i, gram in enumerate(sorted(holders, key=lambda gram: (holders[gram], gram)))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, found = [], []
            for row, word in enumerate(batch["word"].to_pylist()):
                texts = index_keys(word, holders)
                last = sorted(order[word[i:i + 2]] for i in range(len(word) - 1))[2]
                found += [(key, longer, pivotal, last) for (longer, key), pivotal in texts.items()]
                at += [row] * len(texts)
            key, longer, pivotal, last = zip(*found) if found else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch["word"].take(pa.array(at, pa.int64())), batch["n"].take(pa.array(at, pa.int64())), pa.array(key, pa.string()),
                 pa.array(longer, pa.bool_()), pa.array(pivotal, pa.bool_()), pa.array(last, pa.int32())],
                ["word", "n", "key", "longer", "pivotal", "last"])
    return run


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: for each of ``words(word, n)`` all others that are one edit away.

    Words are distinct and have at least 5 letters.
    """
    rows = words.mapInArrow(_index(gram_counts(words)),
                            "word string, n bigint, key string, longer boolean, pivotal boolean, last int")
    index = stored(rows.withColumn("key", F.xxhash64("key")), "gram-index")
    # The condition is the same from both sides, so the index is shuffled once; the dear comparison comes last.
    pairs = (index.alias("a").join(index.alias("b"), F.expr(
        "a.key = b.key and a.word < b.word and not (a.longer and b.longer)"
        " and (a.pivotal and a.last <= b.last or b.pivotal and b.last <= a.last) and levenshtein(a.word, b.word, 1) = 1"))
        .select("a.word", "a.n", F.col("b.word").alias("near"), F.col("b.n").alias("near_n")).distinct())
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"),
                                                               F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``forms(word, form)``: where following forms from each word ends.

    Every pass doubles the steps taken, and a form is at least twice as common as its word, so even
    counts of 10^12 need no more than seven passes.
    """
    reached = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-forms")
    while not reached.filter("moved").isEmpty():
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = stored(reached.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-forms")
    return reached.select("word", "root")


def group_variants(docs: DataFrame, min_count: int = 3, times: int = 2) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)`` for every word of ``docs(text)``.

    Words have at least 5 letters and occur ``min_count`` times. ``form`` is the most common near word
    (of several, the first in code-point order) if it occurs at least ``times`` as often as the word,
    which has to be 2 or more. ``root`` is where following forms ends: the word itself if it has none. Null
    texts have no words; repeated rows count again; other columns are ignored.
    """
    if times < 2:
        raise ValueError("times must be at least 2, or forms could lead in a circle")
    words = stored(count_words(docs).filter(F.col("n") >= min_count), "words")
    nearest = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("top"))
    known = (-F.col("top.rank")) >= times * F.col("n")
    found = stored(words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(known, F.col("top.near")).alias("form"),
        F.when(known, -F.col("top.rank")).alias("form_n")), "words-with-forms")
    roots = _last_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
