"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from fathom.llm import spelling
from tests.llm.samples import ODD_TEXTS, documents


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, x in enumerate(a) if x != b[i]), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def expected(texts: list) -> dict:
    counts = Counter(w for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    lowered: Counter = Counter()
    for word, n in counts.items():
        lowered[re.sub("[A-Z]", lambda m: m[0].lower(), word)] += n
    words = {w: n for w, n in lowered.items() if len(w) >= 5 and n >= 3}
    out = {}
    for word, n in words.items():
        near = sorted((-m, other) for other, m in words.items() if one_edit(word, other))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        out[word] = [n, len(near), form, words.get(form)]
    for word, row in out.items():
        root = word
        while out[root][2]:
            root = out[root][2]
        row.append(root)
    return {word: tuple(row) for word, row in out.items()}


def misspelt_texts(seed: int) -> list[str]:
    """Made-up words from few letters, so that many are near each other, with mistakes in some."""
    rng = random.Random(seed)
    base = ["".join(rng.choice("abÉé") for _ in range(rng.randrange(4, 9))) for _ in range(60)]
    base += ["".join(rng.choice("abcdefghijklmnopÿ") for _ in range(rng.randrange(5, 25))) for _ in range(60)]
    texts = []
    for _ in range(80):
        words = []
        for word in rng.choices(base, weights=[1 / (i % 60 + 1) for i in range(120)], k=60):
            at = rng.randrange(len(word))
            words.append(rng.choice([word] * 6 + [word[:at] + word[at + 1:], word[:at] + "b" + word[at:], word[:at] + "A" + word[at + 1:]]))
        texts.append(rng.choice([" ", ", ", "1"]).join(words))
    return texts


def test_equals_all_pairs(spark):
    texts = misspelt_texts(1) + misspelt_texts(2)[:20] * 2 + ODD_TEXTS[:-1]
    texts += [f"{'ab' * 32} {'ab' * 31}a {'x' * 65} {'x' * 64} {'x' * 63} {'x' * 5_000} {'x' * 4_999}"] * 3
    found = spelling.group_variants(documents(spark, texts).selectExpr("*", "lang word", "1 n")).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == expected(texts)
    assert len(found) == len({r.word for r in found})
    assert sum(r.root not in (r.word, r.form) for r in found) > 0


def test_ties_take_the_first_form_in_code_point_order(spark):
    found = {r.word: r for r in spelling.group_variants(documents(spark, ["mitten " * 3 + "kitten éitten bitten " * 6])).collect()}
    assert found["mitten"].form == "bitten" and found["mitten"].n_near == 3 and found["kitten"].form is None


def test_no_words(spark):
    for texts in ([None, "", "one two"], [None]):
        assert spelling.group_variants(documents(spark, texts)).collect() == []
    assert spelling.group_variants(documents(spark, ["a"]).limit(0)).collect() == []


def test_pivots_are_the_cheapest_pair_apart():
    rng = random.Random(3)
    for _ in range(300):
        grams = [(place, rng.randrange(1, 20)) for place in sorted(rng.sample(range(9), rng.randrange(3, 9)))]
        best = min(a[1] + b[1] for a in grams for b in grams if a[0] + 2 <= b[0])
        cost, pivots = dict(grams), spelling.choose_pivots(grams)
        assert pivots[0] + 2 <= pivots[1] and cost[pivots[0]] + cost[pivots[1]] == best
