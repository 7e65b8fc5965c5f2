"""File matching, table dispositions, topic envelopes, metrics and SQL over named inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans import bids as B
from tessera.sources import files as IO
from tessera.sources.tables import read_table
from tessera.sql import sql_transform


def test_match_files_empty_policies(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        IO.match_files(spark, str(tmp_path / "none" / "*.txt"))
    assert IO.match_files(spark, str(tmp_path / "none" / "*.txt"), empty="allow_if_wildcard").count() == 0
    (tmp_path / "a.txt").write_text("x\n")
    assert IO.match_files(spark, str(tmp_path / "*.txt")).first().size == 2


def test_write_dispositions(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.range(3)
    with pytest.raises(FileNotFoundError):
        IO.write_table(df, path, create="never")
    IO.write_table(df, path)
    IO.write_table(df, path, write="append")
    assert spark.read.parquet(path).count() == 6
    IO.write_table(df, path, write="truncate")
    assert spark.read.parquet(path).count() == 3
    with pytest.raises(ValueError):
        IO.write_table(df, path, write="empty")


def test_quality_metrics_match_rows(spark, sf01):
    checks, obs = B.bid_quality_checks_with_metrics(
        read_table(spark, sf01, "bids"), read_table(spark, sf01, "auctions"), read_table(spark, sf01, "people"))
    rows = {r.check_name: r.violations for r in checks.collect()}
    assert obs.get == rows
    with pytest.raises(ValueError):
        B.enforce_thresholds(checks, {"duplicate_row": -1})


def test_sql_over_named_inputs(spark):
    c = spark.createDataFrame([(21, "Graz"), (34, "Turin"), (55, "Graz")], "id int, town string")
    o = spark.createDataFrame([(1, 34), (2, 34), (3, 90)], "no int, guest int")
    q = "SELECT id FROM guests g WHERE {} EXISTS (SELECT 1 FROM visits v WHERE v.guest = g.id)"
    assert [r.id for r in sql_transform(spark, q.format(""), {"guests": c, "visits": o}).collect()] == [34]
    assert sorted(r.id for r in sql_transform(spark, q.format("NOT"), {"guests": c, "visits": o}).collect()) == [21, 55]
    m = spark.createDataFrame([(1, {"oak": 3}), (2, {"elm": 4})], "n int, trees map<string,int>")
    got = sql_transform(spark, "SELECT try_element_at(trees, :k) AS v FROM m ORDER BY n", {"m": m}, {"k": "oak"})
    assert [r.v for r in got.collect()] == [3, None]
    s = spark.createDataFrame([("20240229",)], "day string")
    d = sql_transform(spark, "SELECT to_date(day, 'yyyyMMdd') AS d FROM s", {"s": s}).first().d
    assert d == dt.date(2024, 2, 29)
    j = spark.createDataFrame([(f'{{"dish": "d{h}", "minutes": {h}}}',) for h in [12, 25, 8, 31]], "j string")
    avg = sql_transform(spark, "SELECT CAST(avg(from_json(j, 'dish string, minutes int').minutes) AS INT) AS a FROM t", {"t": j})
    assert avg.first().a == 19
