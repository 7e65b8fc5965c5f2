"""Secrets of known and unknown forms. All credentials are made up for the tests."""

from __future__ import annotations

import random
import re
import string

from tessera.llm.secrets import find_secrets

KNOWN = [
    ("assign", re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[1]) >= 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
]


def found(spark, texts):
    rows = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, secrets string").repartition(2)
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in find_secrets(rows).collect()}


def test_known_forms_equal_plain_patterns(spark):
    rng = random.Random(2)
    parts = ["password", "Token", "API_KEY", "api key", "ſecret", ":", "=", " ", '"', "'", "AKIA", "ABCDEFGH1234", "abcdef", "0123456789", "é", "short", "\n", "-x_y."]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(400)] + [None, "", "f" * 100_000, "token" + " " * 100_000, "secret=" * 10_000, "password: token: abcdefgh"]
    for k, spans in found(spark, texts).items():
        want = sorted((m.start(), order, m.end(), kind) for order, (kind, p, good) in enumerate(KNOWN) for m in p.finditer(texts[k] or "") if good(m))
        assert [s for s in spans if s[0] != "novel"] == [(kind, a, b) for a, _, b, kind in want]


def test_random_values_are_novel_and_names_are_not(spark):
    rng = random.Random(4)
    frame = "The service reads its settings from a file in the home folder.\n{} \nThen it opens the connection and waits for requests."
    random_values = ["".join(rng.choices(string.ascii_letters + string.digits + "!#%&*+", k=24)) for _ in range(40)]
    plain_values = ["configuration_manager", "settings.default.value", "application/json", "ConnectionSettings", "authentication_failed", "response.headers", "international"]
    names = ["db_pwd = '{}'", "Authorization: Bearer {}", "private_key: {}", 'cookie = "{}"']
    texts = [frame.format(rng.choice(names).format(v)) for v in random_values + plain_values] + [frame.format(v) for v in random_values]
    spans = found(spark, texts)
    for k, value in enumerate(random_values):
        at = texts[k].index(value)
        assert spans[k] == [("novel", at, at + len(value))]
    assert not any(spans[k] for k in range(len(random_values), len(texts)))  # known words, and random ones without a sensitive name


def test_no_documents(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []
