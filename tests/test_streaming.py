"""Streaming forms give the same rows as the table forms."""

from __future__ import annotations

from tessera.plans import auctions as A
from tessera.plans import bid_stream as S
from tessera.sources.tables import read_table
from tessera.streaming import jobs as J
from tests.oracle import assert_same


def test_currency_conversion_on_a_stream(spark, sf01):
    got = J.currency_conversion_stream_job(spark, sf01)
    assert_same(got, sf01, A.CURRENCY_CONVERSION_SQL)


def test_category_enrichment_on_a_stream(spark, sf01):
    assert_same(J.bids_stream_category_enrichment_job(spark, sf01), sf01, J.BIDS_STREAM_CATEGORY_ENRICHMENT_SQL)


def test_bid_ingest_replay_adds_nothing(spark, sf01, tmp_path):
    bids = read_table(spark, sf01, "bids")
    table, metrics = str(tmp_path / "t"), str(tmp_path / "m")
    batch = bids.limit(500)
    J.ingest_bid_batch(batch, 0, table, metrics)
    J.ingest_bid_batch(batch, 0, table, metrics)
    stored = spark.read.parquet(table)
    assert stored.count() == S.bid_dedup_within_watermark(batch).count()
    counted = spark.read.parquet(metrics).collect()
    assert [(r.input_rows, r.dropped_duplicates) for r in counted] == [(500, 500 - stored.count())]


def test_game_lines_hours_late_are_kept(spark, tmp_path):
    """Made-up lines: the second file holds one that arrived five hours earlier, and a repeat."""
    source, ends = str(tmp_path / "in"), [str(tmp_path / x) for x in ("events", "bad", "checkpoint")]
    noon, seven = "2026-03-02 12:00:00", "2026-03-02 07:00:00"
    for rows in ([("ann,red,4,1772452800000", noon)], [("bob,blue,7,1772434800000", seven), ("ann,red,4,1772452800000", noon), ("junk", seven)]):
        spark.createDataFrame(rows, "line string, arrival string").selectExpr("line", "timestamp(arrival) AS arrival").coalesce(1).write.mode("append").json(source)
        got = J.run_game_line_ingest(spark, source, *ends)
    assert sorted((r.user, r.score) for r in got.collect()) == [("ann", 4), ("bob", 7)]
    assert [r.line for r in spark.read.parquet(ends[1]).collect()] == ["junk"]


def test_auction_closes_from_keyed_state_survive_restart(spark, sf01, tmp_path):
    import datetime as dt

    from tessera.plans import bids as B
    from tessera.sources.files import write_format
    from tessera.streaming.sources import drain_to_parquet, watch_folder
    from tessera.streaming.state import auction_events, close_auctions, close_summary_columns, winning_bid_columns
    from tessera.sources.tables import SCHEMAS

    auctions = read_table(spark, sf01, "auctions")
    a_in, b_in = str(tmp_path / "auctions_in"), str(tmp_path / "bids_in")
    write_format(auctions, a_in, "parquet", mode="append")
    write_format(read_table(spark, sf01, "bids"), b_in, "parquet", mode="append")
    out, ckpt = str(tmp_path / "closed"), str(tmp_path / "ckpt")

    def run():
        events = auction_events(
            watch_folder(spark, a_in, SCHEMAS["auctions"]), watch_folder(spark, b_in, SCHEMAS["bids"]), auctions, "13 hours"
        )
        return drain_to_parquet(close_auctions(events), out, ckpt)

    run()
    # Made-up far-future auctions and bids: the first pair moves the watermark
    # of both inputs past every expiry; the timers fire in the next trigger,
    # which the second pair starts.
    far = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    for k in (1, 2):
        sentinel = spark.createDataFrame(
            [(-k, "sentinel", None, 1, 1, far, far + dt.timedelta(days=1), -1, 10, None, far)], SCHEMAS["auctions"]
        )
        write_format(sentinel, a_in, "parquet", mode="append")
        late_bid = spark.createDataFrame([(-k, -1, 1, far, None, far)], SCHEMAS["bids"])
        write_format(late_bid, b_in, "parquet", mode="append")
        closed = run()
    summary = close_summary_columns(closed)
    assert summary.groupBy("auction").count().where("count > 1").count() == 0
    assert_same(summary, sf01, B.AUCTION_CLOSE_SUMMARY_SQL)
    assert_same(winning_bid_columns(closed, auctions), sf01, A.WINNING_BIDS_SQL)


def test_seller_averages_follow_closes(spark, sf01, tmp_path):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tessera.sources.files import write_format
    from tessera.sources.tables import SCHEMAS
    from tessera.streaming.sources import drain_to_parquet, watch_folder
    from tessera.streaming.state import seller_averages

    winners = A.winning_bids_job(spark, sf01).select("seller", "auction", "price", "expires")
    w_in = str(tmp_path / "closed_in")
    write_format(winners, w_in, "parquet")
    schema = "seller long, auction long, price long, expires timestamp"
    out = drain_to_parquet(seller_averages(watch_folder(spark, w_in, schema)), str(tmp_path / "avg"), str(tmp_path / "ck"))
    order = Window.partitionBy("seller").orderBy(F.col("closed_at").desc(), F.col("auction").desc())
    final = out.withColumn("rn", F.row_number().over(order)).where("rn = 1").select("seller", "avg_price", "auctions")
    assert out.count() == winners.count()
    assert_same(final, sf01, A.AVG_SELLING_PRICE_BY_SELLER_SQL)


def test_inter_bid_gaps_in_event_time_order(spark, sf01, tmp_path):
    import datetime as dt

    from tessera.plans import bids as B
    from tessera.sources.files import write_format
    from tessera.sources.tables import SCHEMAS
    from tessera.streaming.sources import drain_to_parquet, watch_folder
    from tessera.streaming.state import inter_bid_gaps_in_order
    from pyspark.sql import functions as F

    b_in, out, ckpt = str(tmp_path / "bids_in"), str(tmp_path / "gaps"), str(tmp_path / "ck")
    bids = read_table(spark, sf01, "bids")
    # Bids arrive in arrival order, not event-time order: four files written
    # one after another, each the next slice of arrival time.
    lo, hi = bids.agg(F.min("arrival"), F.max("arrival")).first()
    step = (hi - lo) / 4
    for k in range(4):
        a, b = lo + step * k, (lo + step * (k + 1)) if k < 3 else hi + step
        part = bids.where((F.col("arrival") >= F.lit(a)) & (F.col("arrival") < F.lit(b)))
        write_format(part.coalesce(1).sortWithinPartitions("arrival"), b_in, "parquet", mode="append")

    def run():
        return drain_to_parquet(inter_bid_gaps_in_order(watch_folder(spark, b_in, SCHEMAS["bids"], max_files_per_trigger=1), "13 hours"), out, ckpt)

    run()
    far = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    for k in (1, 2):
        # Made-up far-future bids that move the watermark past every real bid.
        write_format(spark.createDataFrame([(-k, -k, 1, far, None, far)], SCHEMAS["bids"]), b_in, "parquet", mode="append")
        got = run()
    assert_same(got.where("bidder >= 0"), sf01, B.BIDDER_INTER_BID_GAPS_SQL)
