"""Spelling variants of made-up words against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from firmscope.llm import spelling
from firmscope.llm.spelling import SuffixIndex, spelling_variants, words_of


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    made = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return made - {word}


def expected(words, letters=6, occurrences=5, dominance=5):
    n = {w: k for w, k in Counter(words).items() if w and len(w) >= letters and k >= occurrences}
    alphabet = set("".join(n))
    near = {w: sorted((x for x in edits(w, alphabet) if x in n), key=lambda x: (-n[x], x)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= dominance * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def got(df):
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in df.collect()}


@pytest.mark.parametrize("hot", [20_000, 30])
def test_variants_match_all_pairs(spark, monkeypatch, hot):
    monkeypatch.setattr(spelling, "HOT_WORDS", hot)
    rng = random.Random(21)
    stems = ["".join(rng.choices("abé", k=rng.randint(5, 9))) for _ in range(60)]
    words = []
    for stem in stems:
        for w in [stem, *rng.sample(sorted(edits(stem, "abéz")), 6)]:
            words += [w] * rng.choice([1, 4, 5, 6, 26, 130, 700])
    words += ["a" * 300] * 5 + ["a" * 301] * 25 + [None] * 9 + [""] * 7 + ["grün" * 3] * 5
    df = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, near string")
    want = expected(words)
    assert got(spelling_variants(df)) == want
    assert sum(v[0] is not None for v in want.values()) > 20 and any(v[1] != v[0] for v in want.values() if v[0])
    assert spelling_variants(df.limit(0)).count() == 0


def test_index_steps_through_suffixes():
    words = ["banana", "ananas", "nab"]
    index = SuffixIndex(words)
    low, high = 0, len(words)
    for letter in reversed("ana"):
        low, high = index.step(ord(letter) + 2, low, high)
    assert {words[w] for w in index.word[low:high]} == {"banana"}


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Zoë's ÉTAT, x2y"), (2, None), (3, ""), (4, "12 — 3")], "doc_id long, text string")
    assert [tuple(r) for r in words_of(docs).collect()] == [(1, "zoë"), (1, "s"), (1, "État"), (1, "x"), (1, "y")]
