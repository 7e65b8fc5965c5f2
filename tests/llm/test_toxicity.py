"""Spelling models against plain counts, and the calibration of few texts. All words are made up for the tests."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tessera.llm import toxicity
from tessera.llm.words import ByteHasher

TOXIC = "grum grumbot grumbot grek bat".split()
ORDINARY = "bat bar bar barn grain tea été bat bat".split()


def plain_ratio(word: str) -> float:
    """Log-likelihood ratio of a word, letter by letter over dictionaries of beginnings."""

    def beginnings(words):
        return Counter(f"{w}."[:k] for w in words for k in range(len(w) + 2))

    levels = {"toxic": [TOXIC], "ordinary": [ORDINARY]}
    for own in levels.values():
        own += [TOXIC + ORDINARY, sorted({*TOXIC, *ORDINARY})]
    counts = {name: [beginnings(words) for words in own] for name, own in levels.items()}

    def leave(tables, before):
        total = tables[0][before]
        kinds = sum(len(b) == len(before) + 1 and b.startswith(before) for b in tables[0])
        return toxicity.DISCOUNT * max(kinds, 1) / total if total else 1.0

    def chance(tables, begun):
        if not tables:
            return toxicity.UNKNOWN
        total = tables[0][begun[:-1]]
        own = max(tables[0][begun] - toxicity.DISCOUNT, 0) / total if total else 0.0
        return own + leave(tables, begun[:-1]) * chance(tables[1:], begun)

    out = 0.0
    for k in range(1, len(word) + 2):
        begun = f"{word}."[:k]
        if not counts["toxic"][1][begun]:
            return out + math.log(leave(counts["toxic"], begun[:-1]) / leave(counts["ordinary"], begun[:-1])) if k > 1 else 0.0
        out += math.log(chance(counts["toxic"], begun) / chance(counts["ordinary"], begun))
    return out


def test_word_ratios_equal_those_of_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "LEAST_COUNT", 1)
    labelled = spark.createDataFrame([(" ".join(TOXIC), 1), (" ".join(ORDINARY[:4]), 0), (" ".join(ORDINARY[4:]), 0), ("", 0), (None, 1)], "text string, toxic int")
    model = toxicity.spelling_model(labelled)
    asked = ["grumbot", "grumbek", "gr", "bar", "barns", "bat", "été", "ét", "zebra", "tea"]
    found = [row[0] / toxicity.STEPS for row in model.score(ByteHasher(), [w.encode() for w in asked])]
    assert found == pytest.approx([plain_ratio(w) for w in asked], abs=0.001)
    assert found[0] > found[1] > 0 > found[3]


@pytest.mark.parametrize("toxic", [[0.05, 0.06, 0.4], [0.004, 0.05, 0.06, 0.4]])
def test_calibration_of_few_texts_stays_finite(toxic):
    ordinary = np.linspace(0, 0.008, 60)
    slope, offset = toxicity.calibrate(np.concatenate([ordinary, toxic]), np.repeat([0.0, 1.0], [60, len(toxic)]))
    score = lambda m: 1 / (1 + math.exp(-slope * math.log(m + 0.002) - offset))
    assert 0 < score(0.001) < 0.5 < score(0.1) < 1


def test_one_class_alone_scores_nothing(spark):
    labelled = spark.createDataFrame([("bar bar bar", 0)] * 5, "text string, toxic int")
    scored = toxicity.score_toxicity(spark.createDataFrame([(1, "bar"), (2, None)], "doc_id long, text string"), labelled).collect()
    assert [(r.score, r.predicted) for r in scored] == [(0.0, 0)] * 2
