"""Card numbers, the stored price model and daily statements. All names, numbers and bids are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tessera.functions.cards import PASSES_CHECK_DIGIT
from tessera.plans import statements
from tessera.plans.cards import CARD_NUMBER_AUDIT_SQL, card_number_audit_job
from tessera.plans.price_model import CUTOFF, auction_price_prediction_job, held_out_error, price_auctions, train_price_model
from tessera.plans.win_training import win_training_set
from tessera.session import scratch_path
from tessera.sources.tables import read_table
from tests.oracle import assert_same


def check_digit_holds(card: str) -> bool:
    digits = "".join(card.split())
    if not (digits.isascii() and digits.isdigit() and 12 <= len(digits) <= 19):
        return False
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_check_digit_from_sql(spark):
    rng = random.Random(6)
    cards = ["", " ", "0" * 12, "0" * 11, "0" * 19, "0" * 20, "٤" * 16, "4111 1111 1111 1111", "4111 1111\t11111111", "4111-1111-1111-1111", None]
    cards += ["".join(rng.choices("0123456789", k=rng.randint(11, 20))) for _ in range(400)]
    PASSES_CHECK_DIGIT.register(spark)
    spark.createDataFrame([(c,) for c in cards], "card string").createOrReplaceTempView("cards_to_test")
    for r in spark.sql("SELECT card, passes_check_digit(card) AS passed FROM cards_to_test").collect():
        assert r.passed == (None if r.card is None else check_digit_holds(r.card)), r


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_card_audit_matches_sql(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    assert_same(card_number_audit_job(spark, path), path, CARD_NUMBER_AUDIT_SQL)


def test_prices_beat_the_mean_on_held_out_auctions(spark, data_dir):
    path = os.path.join(data_dir, "sf0.1")
    predictions = auction_price_prediction_job(spark, path).cache()
    assert predictions.count() == read_table(spark, path, "auctions").count()
    assert predictions.where("predicted_price IS NULL OR NOT predicted_price > 0").isEmpty()
    report = held_out_error(predictions).first()
    assert report.auctions >= 50 and report.error < report.mean_error


def test_bids_on_held_out_auctions_change_no_prediction(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    auctions, bids = read_table(spark, path, "auctions"), read_table(spark, path, "bids")
    later = auctions.where(F.col("expires") >= F.lit(CUTOFF)).select(F.col("id").alias("auction"))
    changed = bids.join(later, "auction", "left_anti").unionByName(bids.join(later, "auction").withColumn("price", F.col("price") * 7))
    found = []
    for table in (bids, changed):
        model = scratch_path(spark, "model")
        train_price_model(auctions, table, model)
        found.append({r.auction: r.predicted_price for r in price_auctions(auctions, table, model).collect()})
    assert found[0].keys() == found[1].keys()
    assert all(found[1][a] == pytest.approx(p, rel=1e-6) for a, p in found[0].items())


def test_bids_are_searched_for_winners_once(spark):
    """The prices come from the stored winning bids, not from the table of all bids again."""
    folder = scratch_path(spark, "listings")
    opened = (F.lit(CUTOFF) + F.make_dt_interval(F.col("id").cast("int") % 8 - 6)).alias("dateTime")
    made_up = spark.range(60).select(
        "id", F.lit("lamp").alias("itemName"), F.lit("a lamp").alias("description"), (F.col("id") + 1).alias("initialBid"), (F.col("id") + 2).alias("reserve"),
        opened, (opened + F.make_dt_interval(F.lit(1))).alias("expires"), F.lit(1).cast("long").alias("seller"), (F.col("id") % 3).alias("category"),
        F.lit("").alias("extra"), opened.alias("arrival"),
    )
    made_up.write.parquet(f"{folder}/auctions.parquet")
    bids = made_up.select(F.col("id").alias("auction"), F.explode(F.array(F.lit(1), F.lit(2)).cast("array<long>")).alias("bidder"), "reserve", "dateTime", "extra", "arrival")
    bids.withColumn("price", F.col("reserve") * F.col("bidder")).drop("reserve").write.parquet(f"{folder}/bids.parquet")
    predictions = auction_price_prediction_job(spark, folder)
    assert {r.auction: r.winning_price for r in predictions.collect()} == {k: 2 * (k + 2) for k in range(60)}
    files = predictions.inputFiles()
    assert any("winning-bids" in f for f in files) and not any("/bids.parquet" in f for f in files)


def test_training_set_reads_stored_bids(spark):
    """Bids are matched with their auctions once, not again for each column."""
    t = lambda s: dt.datetime(2026, 3, 2, 0, 0, s, tzinfo=dt.timezone.utc)
    auctions = spark.createDataFrame([(1, 5, t(0), t(9))], "id long, reserve long, dateTime timestamp, expires timestamp")
    bids = spark.createDataFrame([(1, 1, 6, t(1)), (1, 2, 8, t(2)), (1, 2, 8, t(2)), (1, 3, 9, t(9))], "auction long, bidder long, price long, dateTime timestamp")
    rows = win_training_set(bids, auctions)
    assert sorted((r.bidder, r.auction_bids, r.top_price, r.seconds_left, r.won) for r in rows.collect()) == [(1, 0, None, 8, False), (2, 1, 6, 7, True)]
    assert any("bids-on-auctions" in f for f in rows.inputFiles())


def test_no_past_auction_to_learn_from(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    with pytest.raises(ValueError, match="no auction"):
        train_price_model(read_table(spark, path, "auctions").limit(0), read_table(spark, path, "bids"), scratch_path(spark, "model"))


def test_statements_wait_for_their_day(spark):
    sales, signals, issued = (scratch_path(spark, n) for n in ("sales", "signals", "statements"))
    first, second = dt.date(2026, 3, 2), dt.date(2026, 3, 3)

    def issue():
        statements.issue_statements(spark, sales, signals, issued)
        return sorted(tuple(r) for r in statements.read_statements(spark, issued).collect())

    def sell(*rows):
        statements.store_sales(spark.createDataFrame(rows, statements.SALES), sales)

    def complete(*rows):
        statements.signal_complete(spark.createDataFrame(rows, "day date, sales int"), signals)

    assert issue() == []
    sell((1, 10, 5, first), (2, 10, 6, first), (3, 11, 7, first), (4, 10, 8, second))
    assert issue() == []  # stored, but nobody said that this is all
    complete((first, 3), (second, 2))
    assert issue() == [(10, first, 2, 11), (11, first, 1, 7)]  # the second day lacks a sale
    sell((4, 10, 8, second), (5, 12, 9, second))
    assert issue() == [(10, first, 2, 11), (10, second, 1, 8), (11, first, 1, 7), (12, second, 1, 9)]
    assert issue() == issue()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_statements_match_sql(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    assert_same(statements.daily_seller_statements_job(spark, path), path, statements.DAILY_SELLER_STATEMENTS_SQL)
