"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from dugout.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants(counts: Counter) -> dict[str, tuple]:
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in known if one_edit(v, w)] for w in known}
    best = {w: min(near[w], key=lambda v: (-known[v], v), default=None) for w in known}
    form = {w: b if b and known[b] >= 5 * known[w] else None for w, b in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(near[w]), known.get(form[w])) for w, n in known.items()}


def made_words() -> Counter:
    """Invented words and misspellings: chains of forms, ties, anagrams and accented letters."""
    rng = random.Random(3)
    counts = Counter({"abcdef": 5, "fedcba": 9, "éclairs": 30, "èclairs": 5, "eclairs": 6, "short": 99, "rareword": 4})
    for _ in range(40):
        word = "".join(rng.choice("abcdeé") for _ in range(rng.randrange(6, 10)))
        for n in (1000, 150, 150, 25, 5, 5):
            counts[word] = n
            at = rng.randrange(len(word))
            word = rng.choice([word[:at], word[: at + 1]]) + rng.choice(["", "a", "ç"]) + word[at + 1 :]
    return counts


@pytest.mark.parametrize("cell", [5, 20_000])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "LEAF_WORDS", 4)
    counts = made_words()
    words = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, times int").selectExpr(
        "word", "explode(sequence(1, times)) AS again"
    )
    got = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(words).collect()}
    assert got == variants(counts)
    assert len({r[1] for r in got.values()}) < len(got)


def test_words_of_odd_texts(spark):
    texts = [(1, None), (2, ""), (3, "x-rayed ÀÉÎõü_letters 12345678"), (4, "Words" * 20_000), (5, "five5 sixsix")]
    found = spelling.text_words(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r[0], r[1][:20]) for r in found) == [(3, "letters"), (4, "wordswordswordswords"), (5, "sixsix")]


def test_no_words_give_no_rows(spark):
    assert spelling.group_variants(spark.createDataFrame([(None,)], "word string")).count() == 0
