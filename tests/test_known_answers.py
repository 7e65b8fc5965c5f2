"""Jobs on tiny hand-built inputs whose answers are known, and their streaming forms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.plans import auctions as A
from tessera.plans import bids as B
from tessera.plans import text as X
from tessera.sources.files import write_format
from tessera.sources.tables import SCHEMAS
from tessera.streaming.sources import drain_to_parquet, watch_folder

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _people(spark):
    # Made-up people 10-15.
    rows = [(10 + i, f"p{i}", None, None, f"city{i}", s, T0, None, T0) for i, s in enumerate(["OR", "TX", "CA", "ID", "NV", "OR"])]
    return spark.createDataFrame(rows, SCHEMAS["people"])


def _auctions(spark):
    # Made-up auctions (id, seller, category).
    sold = [(100, 12, 10), (101, 11, 10), (102, 10, 14), (103, 15, 10), (104, 14, 12), (105, 13, 10), (106, 12, 17), (107, 11, 10)]
    rows = [(i, f"item{i}", None, 1, 1, T0, T0 + dt.timedelta(hours=1), seller, category, None, T0) for i, seller, category in sold]
    return spark.createDataFrame(rows, SCHEMAS["auctions"])


def test_local_item_suggestion_known_answer(spark):
    got = sorted((r.state, r.id) for r in A.local_item_suggestion(_people(spark), _auctions(spark)).collect())
    assert got == [("CA", 100), ("ID", 105), ("OR", 103)]


def test_local_item_suggestion_on_two_streams(spark, tmp_path):
    p_in, a_in = str(tmp_path / "p"), str(tmp_path / "a")
    write_format(_people(spark), p_in, "parquet")
    write_format(_auctions(spark), a_in, "parquet")
    joined = A.local_item_suggestion(watch_folder(spark, p_in, SCHEMAS["people"]), watch_folder(spark, a_in, SCHEMAS["auctions"]))
    got = drain_to_parquet(joined, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert sorted((r.state, r.id) for r in got.collect()) == [("CA", 100), ("ID", 105), ("OR", 103)]


def test_highest_bid_keeps_ties(spark):
    # Made-up bids (auction, bidder, price, window index) in 10-second windows.
    rows = [(11, 1, 50, 0), (12, 2, 70, 0), (13, 3, 70, 0), (11, 4, 20, 4), (12, 1, 35, 5), (13, 2, 35, 5), (13, 9, 30, 5)]
    df = spark.createDataFrame(
        [(a, b, p, T0 + dt.timedelta(seconds=10 * w + k), None, T0) for k, (a, b, p, w) in enumerate(rows)],
        SCHEMAS["bids"],
    )
    got = sorted((r.auction, r.bidder, r.price) for r in A.highest_bid_per_window(df).collect())
    assert got == [(11, 4, 20), (12, 1, 35), (12, 2, 70), (13, 2, 35), (13, 3, 70)]


def test_tfidf_known_values(spark):
    docs = spark.createDataFrame([(1, "red oak oak"), (2, "red elm"), (3, "red"), (4, "red oak")], "doc_id long, text string")
    got = {(r.word, r.doc_id): round(r.tfidf, 6) for r in X.tfidf(docs).collect()}
    assert got[("elm", 2)] == 0.693147
    assert got[("oak", 1)] == 0.462098 and got[("oak", 4)] == 0.346574
    assert all(v == 0 for (w, _), v in got.items() if w == "red")


def test_event_log_as_one_stream(spark, tmp_path):
    p_in, a_in, b_in = str(tmp_path / "p"), str(tmp_path / "a"), str(tmp_path / "b")
    write_format(_people(spark), p_in, "parquet")
    write_format(_auctions(spark), a_in, "parquet")
    bids = spark.createDataFrame([(1, 0, 5, T0, None, T0)], SCHEMAS["bids"])
    write_format(bids, b_in, "parquet")
    log = B.auction_site_event_log(
        watch_folder(spark, p_in, SCHEMAS["people"]), watch_folder(spark, a_in, SCHEMAS["auctions"]),
        watch_folder(spark, b_in, SCHEMAS["bids"]),
    ).withWatermark("event_time", "1 hour")
    got = drain_to_parquet(log, str(tmp_path / "out"), str(tmp_path / "ck"))
    counts = {r.kind: r["count"] for r in got.groupBy("kind").count().collect()}
    assert counts == {"person": 6, "auction": 8, "bid": 1}


def test_new_sellers_join_per_window(spark):
    people = _people(spark)
    auctions = _auctions(spark).withColumn("dateTime", F.lit(T0 + dt.timedelta(seconds=3)))
    got = A.new_sellers_per_window(people, auctions).count()
    assert got == 8


def test_tfidf_finds_words_before_lowercasing(spark):
    # Made-up text: the Kelvin sign lower-cases to an ASCII k but is not an ASCII letter.
    docs = spark.createDataFrame([(1, "Kelvin ok"), (2, "ok")], "doc_id long, text string")
    got = {(r.word, r.doc_id) for r in X.tfidf(docs).collect()}
    assert got == {("elvin", 1), ("ok", 1), ("ok", 2)}


def test_new_sellers_on_two_watermarked_streams(spark, tmp_path):
    p_in, a_in = str(tmp_path / "p"), str(tmp_path / "a")
    write_format(_people(spark), p_in, "parquet")
    write_format(_auctions(spark).withColumn("dateTime", F.lit(T0 + dt.timedelta(seconds=3))), a_in, "parquet")
    people = watch_folder(spark, p_in, SCHEMAS["people"]).withWatermark("dateTime", "1 minute")
    auctions = watch_folder(spark, a_in, SCHEMAS["auctions"]).withWatermark("dateTime", "1 minute")
    got = drain_to_parquet(A.new_sellers_per_window(people, auctions), str(tmp_path / "out"), str(tmp_path / "ck"))
    assert got.count() == 8


def test_word_count_text_and_one_file_per_window(spark, sf01, tmp_path):
    import os

    from tessera.sources.tables import read_table

    counts = X.word_count(read_table(spark, sf01, "documents"))
    X.write_word_counts(counts, str(tmp_path / "wc"))
    lines = spark.read.text(str(tmp_path / "wc"))
    assert lines.count() == counts.count()
    assert lines.where(~F.col("value").rlike(r"^.+: [0-9]+$")).count() == 0

    per_window = X.windowed_comment_word_count(read_table(spark, sf01, "wiki_edits"))
    X.write_one_file_per_window(per_window, str(tmp_path / "ww"))
    folders = [d for d in os.listdir(tmp_path / "ww") if d.startswith("window_start=")]
    assert len(folders) == per_window.select("window_start").distinct().count()
    for d in folders:
        data = [f for f in os.listdir(tmp_path / "ww" / d) if f.startswith("part-")]
        assert len(data) == 1
