"""Writers round-trip their input exactly and report what they wrote."""

from __future__ import annotations

import os

import pytest

from tessera.plans import archive as R
from tessera.sources.files import read_lines_with_position
from tessera.sources.tables import read_table


def _same_bag(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bids_archive_by_date(spark, sf01, tmp_path):
    bids = read_table(spark, sf01, "bids")
    out = str(tmp_path / "bids")
    manifest = R.archive_bids_by_date(bids, out).toPandas()
    assert manifest["rows"].sum() == bids.count() and (manifest["files"] >= 1).all()
    back = spark.read.parquet(out).drop("event_date")
    assert _same_bag(back.select(*bids.columns), bids)
    again = R.archive_bids_by_date(bids, out).toPandas()
    assert again["rows"].sum() == bids.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_round_trip(spark, data_dir, folder, tmp_path):
    lines = read_table(spark, os.path.join(data_dir, folder), "game_lines")
    got = R.game_lines_text_roundtrip(lines, str(tmp_path / "text")).cache()
    assert _same_bag(got.select("line"), lines.select("line"))
    per_file = got.groupBy("file").agg({"line_number": "max", "*": "count"}).toPandas()
    assert (per_file["max(line_number)"] == per_file["count(1)"]).all()
    assert all(f.endswith(".gz") for f in per_file["file"])


def test_missing_pattern_fails_unless_allowed(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_lines_with_position(spark, str(tmp_path / "nothing" / "*.gz"))
    assert read_lines_with_position(spark, str(tmp_path / "nothing" / "*.gz"), allow_empty=True).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_format_round_trip(spark, data_dir, folder, tmp_path):
    auctions = read_table(spark, os.path.join(data_dir, folder), "auctions")
    got = {r.format: (r.rows_read, r.mismatches) for r in R.format_roundtrip(auctions, str(tmp_path / "f")).collect()}
    n = auctions.count()
    assert got == {f: (n, 0) for f in ["csv", "json", "avro", "xml"]}


def test_bid_log_files(spark, sf01, tmp_path):
    bids = read_table(spark, sf01, "bids")
    index = R.write_bid_log(bids, str(tmp_path / "log")).toPandas()
    assert index["bids"].sum() == bids.count() and (index["files"] >= 1).all()
    back = spark.read.parquet(str(tmp_path / "log" / "data")).select(*bids.columns)
    assert _same_bag(back, bids)
    windows = [d for d in os.listdir(tmp_path / "log" / "index") if d.startswith("window=")]
    assert len(windows) == len(index)


def test_table_load_creates_and_truncates(spark, sf01, tmp_path):
    first = {r.table_name: r.rows_loaded for r in R.load_auction_site_tables(spark, sf01, str(tmp_path / "db"), "site_t").collect()}
    second = {r.table_name: r.rows_loaded for r in R.load_auction_site_tables(spark, sf01, str(tmp_path / "db"), "site_t").collect()}
    assert first == second
    assert spark.table("site_t.bids").count() == first["bids"]
    with pytest.raises(FileNotFoundError):
        R.load_auction_site_tables(spark, str(tmp_path / "empty"), str(tmp_path / "db2"), "site_e")
