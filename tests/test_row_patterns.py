"""Row patterns against Python's regular expressions, one letter per row. All rows are made up."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from tessera.operators.row_patterns import compile_pattern, match_rows
from tessera.plans.funnel import SIGNUP_PURCHASE_FUNNEL_SQL, signup_purchase_funnel_job
from tests.oracle import assert_same

PATTERNS = ["a (b | c)* d", "a+ b?", "(a b)+", "a{2,3} b", "a*? b", "(a | a b) c?", "(a b?){2,} c", "(a*)* b", "(a b | a)+? c{1,2}?"]


def regex_matches(pattern: str, text: str) -> list[tuple[int, int]]:
    compiled, found, at = re.compile(pattern.replace(" ", "")), [], 0
    while at < len(text):
        match = compiled.match(text, at)
        if match and match.end() > at:
            found.append(match.span())
            at = match.end()
        else:
            at += 1
    return found


@pytest.fixture(scope="module")
def sequences() -> dict[int, str]:
    rng = random.Random(8)
    return {k: "".join(rng.choices("abcdx", weights=[5, 4, 3, 1, 1], k=rng.randint(1, 60))) for k in range(60)} | {99: "ab" * 2_000}


@pytest.mark.parametrize("pattern", PATTERNS)
def test_matches_equal_regular_expressions(spark, sequences, pattern):
    rows = [(key, k, letter) for key, text in sequences.items() for k, letter in enumerate(text)]
    df = spark.createDataFrame(rows, "key long, k int, letter string").repartition(5)
    # Buckets of 7 rows: most matches cross from one to another.
    found = match_rows(df, ["key"], ["k"], pattern, {n: F.col("letter") == n for n in compile_pattern(pattern).names}, F.floor(F.col("k") / 7))
    spans = found.groupBy("key", "match").agg(F.min("k"), F.max("k") + 1, F.count("*"), F.count_if(F.col("matched_as") == F.col("letter"))).orderBy("key", "match").collect()
    assert all(end - start == n == named for _, _, start, end, n, named in spans)
    got = {}
    for key, match, start, end, *_ in spans:
        got.setdefault(key, []).append((start, end))
        assert match == len(got[key])
    assert got == {key: m for key, text in sequences.items() if (m := regex_matches(pattern, text))}


def test_a_row_may_meet_several_conditions(spark):
    df = spark.createDataFrame([("x", k, v) for k, v in enumerate([5, 50, None, 500, 7, 70])], "key string, k int, v int")
    found = match_rows(df, ["key"], ["k"], "start big* any", {"start": F.col("v") > 0, "big": F.col("v") > 10}, F.lit(0))
    assert [(r.k, r.match, r.matched_as) for r in found.orderBy("k").collect()] == [
        (0, 1, "start"), (1, 1, "big"), (2, 1, "any"), (3, 2, "start"), (4, 2, "any"),
    ]


def test_no_rows(spark):
    df = spark.createDataFrame([], "key string, k int")
    assert match_rows(df, ["key"], ["k"], "a", {}, F.lit(0)).collect() == []


@pytest.mark.parametrize("pattern", ["(a", "a)", "a{3,2}", "a || *", "a & b"])
def test_bad_patterns_are_refused(pattern):
    with pytest.raises(ValueError):
        compile_pattern(pattern)


def test_unknown_conditions_are_refused(spark):
    with pytest.raises(ValueError, match="do not occur"):
        match_rows(spark.range(1), ["id"], ["id"], "a", {"b": F.lit(True)}, F.lit(0))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_funnel_matches_sql(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    assert_same(signup_purchase_funnel_job(spark, path), path, SIGNUP_PURCHASE_FUNNEL_SQL)
