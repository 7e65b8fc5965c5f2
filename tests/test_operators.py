"""Generic operators on small hand-built inputs with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import core as C
from tessera.operators import windows as W

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_counts_and_folds(spark):
    words = ["tea"] * 5 + [""] * 2 + ["oak"] * 3 + ["Elm"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    counts = {r.word: r["count"] for r in df.groupBy("word").count().collect()}
    assert counts == {"tea": 5, "": 2, "oak": 3, "Elm": 1}
    v = spark.createDataFrame([(i,) for i in [7, -2, 9, 4, 12]], "v int")
    r = v.agg(F.sum("v"), F.min("v"), F.max("v"), F.avg("v")).first()
    assert tuple(r) == (30, -2, 12, 6.0)


def test_custom_fold_lifted_to_partials(spark):
    rows = [("x", 4), ("x", 5), ("y", 2), ("y", 7), ("y", 3), ("z", 11)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(3)
    sums = {r.k: r.v for r in C.fold_per_key(df, ["k"], "v", lambda s: float(s.sum()), lambda s: float(s.sum())).collect()}
    prods = {r.k: r.v for r in C.fold_per_key(df, ["k"], "v", lambda s: float(s.prod()), lambda s: float(s.prod())).collect()}
    assert sums == {"x": 9, "y": 12, "z": 11}
    assert prods == {"x": 20, "y": 42, "z": 11}


def test_cogroup_sums_and_lengths(spark):
    a = spark.createDataFrame([("p", 2), ("p", 9), ("q", 1), ("r", 5)], "k string, v int")
    b = spark.createDataFrame([("p", 4), ("s", 6), ("s", 3)], "k string, v int")
    c = spark.createDataFrame([("q", "maple"), ("s", "fir")], "k string, s string")
    g = C.cogroup("k", a=a, b=b, c=c)
    score = g.select(
        "k",
        (F.aggregate("a", F.lit(0), lambda acc, x: acc + x["v"])
         + F.aggregate("b", F.lit(0), lambda acc, x: acc + x["v"])
         + F.aggregate("c", F.lit(0), lambda acc, x: acc + F.length(x["s"]))).alias("t"),
    )
    assert {r.k: r.t for r in score.collect()} == {"p": 15, "q": 6, "r": 5, "s": 12}


def test_sort_values(spark):
    rows = [("m", "k3", 8), ("m", "k1", 5), ("n", "k2", 1), ("m", "k2", 6), ("n", "k0", 4)]
    df = spark.createDataFrame(rows, "key string, secondary string, v int")
    assert {r.key: list(r["values"]) for r in C.sort_values(df, "key", "secondary", "v").collect()} == {
        "m": [5, 6, 8], "n": [4, 1]}


def test_nested_filter_and_unknown_field(spark):
    schema = "shop struct<city:string, stock:int>"
    df = spark.createDataFrame([(("Lyon", 12),), (("Lyon", 3),), (("Bern", 40),)], schema)
    got = C.filter_fields(df, {"shop.city": lambda c: c == "Lyon", "shop.stock": lambda c: c > 5})
    assert [tuple(r.shop) for r in got.collect()] == [("Lyon", 12)]
    with pytest.raises(ValueError):
        C.filter_fields(df, {"shop.owner": lambda c: c > 0})


def test_partition_and_tagged_outputs(spark):
    df = spark.range(10)
    parts = C.partition_by(df, 3, (F.col("id") % 3).cast("int"))
    assert [sorted(r.id for r in p.collect()) for p in parts] == [[0, 3, 6, 9], [1, 4, 7], [2, 5, 8]]
    bad = C.partition_by(df, 2, F.col("id").cast("int"))
    with pytest.raises(Exception):
        bad[0].collect()
    tags = C.tagged_outputs(df, {"even": F.col("id") % 2 == 0, "big": F.col("id") > 7})
    assert tags["even"].count() == 5 and tags["big"].count() == 2


def test_widening_cast_refuses_narrowing(spark):
    df = spark.createDataFrame([(1, 2.0)], T.StructType([T.StructField("a", T.IntegerType(), False), T.StructField("b", T.FloatType(), True)]))
    ok = C.cast_widening(df, T.StructType([T.StructField("a", T.LongType(), False), T.StructField("b", T.DoubleType(), True)]))
    assert ok.schema["a"].dataType == T.LongType()
    with pytest.raises(ValueError):
        C.cast_widening(df, T.StructType([T.StructField("a", T.ShortType(), False), T.StructField("b", T.DoubleType(), True)]))
    with pytest.raises(ValueError):
        C.cast_widening(df, T.StructType([T.StructField("a", T.LongType(), False), T.StructField("b", T.DoubleType(), False)]))


def test_latest_top_diff_and_nulls(spark):
    rows = [("k", 1, T0), ("k", 2, T0 + dt.timedelta(seconds=5)), ("j", 3, T0)]
    df = spark.createDataFrame(rows, "key string, v int, ts timestamp")
    assert {r.key: r.v for r in C.latest_per_key(df, ["key"], "ts", ["v"]).collect()} == {"k": 2, "j": 3}
    assert sorted(r.v for r in C.top_per_key(df, ["key"], [F.col("v").desc()], 1).collect()) == [2, 3]
    a = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    b = spark.createDataFrame([(1,), (3,)], "x int")
    lo, both, ro = C.diff(a, b)
    assert sorted(r.x for r in lo.collect()) == [1, 2] and [r.x for r in both.collect()] == [1]
    assert [r.x for r in ro.collect()] == [3]
    n = spark.createDataFrame([("k", None, 1), ("k", 5, 2)], "key string, x int, o int")
    assert [list(r.x) for r in C.array_agg_keep_nulls(n, ["key"], "x", F.col("o")).collect()] == [[None, 5]]
    assert C.array_agg_keep_nulls(n.limit(0), [], "x").first().x is None
    f = spark.createDataFrame([(float("nan"),), (float("inf"),), (None,), (1.0,)], "x double")
    assert [(r.n, r.i) for r in f.select(C.is_nan(F.col("x")).alias("n"), C.is_inf(F.col("x")).alias("i")).collect()] == [
        (True, False), (False, True), (None, None), (False, False)]


def test_batches_at_most_n(spark):
    df = spark.range(250).select((F.col("id") % 2).alias("k"), "id")
    b = C.group_into_batches(df, ["k"], 100, ["id"]).groupBy("k", "batch").count().collect()
    sizes = sorted(r["count"] for r in b)
    assert sizes == [25, 25, 100, 100]


def test_window_specs(spark):
    rows = [("u", T0 + dt.timedelta(seconds=s)) for s in [1, 3, 9, 17]]
    df = spark.createDataFrame(rows, "user string, ts timestamp")
    fixed = W.window_into(df, "ts", W.Fixed(10_000_000)).groupBy("window_start").count().collect()
    assert sorted(r["count"] for r in fixed) == [1, 3]
    sliding = W.window_into(df, "ts", W.Sliding(10_000_000, 5_000_000)).count()
    assert sliding == 8
    sessions = W.window_into(df, "ts", W.Sessions(5_000_000, ("user",))).groupBy("window_start", "window_end").count().collect()
    assert sorted((r["count"], (r.window_end - r.window_start).total_seconds()) for r in sessions) == [(1, 5.0), (1, 5.0), (2, 7.0)]
    assert W.window_into(df, "ts", W.Global()).columns == df.columns


def test_periodic_impulse(spark):
    got = C.periodic_impulse(spark, "2026-03-02 00:00:00", "2026-03-02 00:00:10", 2_000_000).count()
    assert got == 5
