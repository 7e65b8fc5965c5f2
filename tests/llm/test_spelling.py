"""Spelling variants against a search through all strings one edit away. All words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tessera.llm import spelling


def expected(counts: dict[str, int], factor: int) -> dict[str, tuple]:
    letters = sorted({c for word in counts for c in word})

    def near(word):
        cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
        edits = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
        return [w for w in edits - {word} if w in counts]

    around = {word: near(word) for word in counts}
    best = {word: min(found, key=lambda w: (-counts[w], w)) for word, found in around.items() if found}
    form = {word: other for word, other in best.items() if counts[other] >= factor * counts[word]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {w: (form.get(w), root(w), counts[w], len(around[w]), counts.get(form.get(w))) for w in counts}


def result(rows) -> dict[str, tuple]:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows.collect()}


@pytest.mark.parametrize("words_in_a_range", [100_000, 25])
def test_variants_equal_those_of_all_edits(spark, monkeypatch, words_in_a_range):
    monkeypatch.setattr(spelling, "RANGE_WORDS", words_in_a_range)
    rng = random.Random(5)
    counts = {"".join(rng.choices("abß", k=rng.randint(1, 6))): rng.choice([1, 3, 40, 900, 20_000]) for _ in range(500)}
    counts |= {"": 7, "aaaa": 5, "aaaaa": 50, "aaaaaa": 500, "aaaaaaa": 5_000, "z" * 3_000: 2, "z" * 3_001: 20}
    rows = spark.createDataFrame([*counts.items(), (None, 3)], "word string, n long")
    assert result(spelling.spelling_variants(rows, 10)) == expected(counts, 10)


def test_words_of_whole_texts(spark):
    texts = ["Spelling spelling SPELLING speling", None, "", "ÉCOLES écoles Écoles! ", "short words of it", "spelling-spellings " * 20_000, "übermäßig\nübermäßig", "spelling"]
    rows = spark.createDataFrame([(t, 3) for t in texts], "text string, n long").repartition(3)
    words = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]{7,}", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in words.items() if n >= 2}
    assert {r.word: r.n for r in spelling.word_counts(rows).collect()} == words
    assert result(spelling.document_spelling_variants(rows)) == expected(words, 10)


def test_no_words(spark):
    assert spelling.document_spelling_variants(spark.createDataFrame([], "text string")).collect() == []
