"""Training rows for predicting which bids win: each bid with what was known before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import DAY, SECOND, micros
from tessera.operators.scan import Prefix, running
from tessera.plans.common import BID_KEY, distinct_bids
from tessera.session import stored
from tessera.sources.tables import read_table


def win_training_set(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """One row per distinct bid on an open auction, with counts over strictly earlier bids, and whether it won.

    ``bidder_wins`` counts auctions that had expired by then.  Busy auctions and
    bidders are spread over days.  What several steps read is stored, not worked out again.
    """
    listed = auctions.select(F.col("id").alias("auction"), "reserve", "expires", F.col("dateTime").alias("opened"))
    placed = distinct_bids(bids).join(listed, "auction").where("dateTime >= opened AND dateTime < expires").drop("opened")
    placed = stored(placed, "open-bids").withColumn("at", micros("dateTime"))
    first = F.struct("price", -F.col("at"), -F.col("bidder"))
    won = placed.where("price >= reserve").groupBy("auction").agg(F.max_by(F.struct("bidder", "price", "dateTime", "expires"), first).alias("w"))
    won = won.select("auction", "w.bidder", "w.price", "w.dateTime", F.col("w.expires").alias("won_at"))
    day = F.floor(F.col("at") / DAY)
    seen = running(placed, ["auction"], [F.col("at")], day, [
        Prefix("auction_bids", "sum", F.lit(1), inclusive=False, peers=True), Prefix("top_price", "max", F.col("price"), inclusive=False, peers=True),
    ])
    rows = seen.drop("reserve").join(won.select(*BID_KEY, F.lit(True).alias("won")), BID_KEY, "left")
    rows = stored(rows.drop("at"), "bids-on-auctions").withColumns({"at": micros("dateTime"), "win": F.lit(0)})
    wins = won.select("bidder", micros("won_at").alias("at"), F.lit(1).alias("win"))
    known = running(rows.unionByName(wins, allowMissingColumns=True), ["bidder"], [F.col("at")], day, [
        Prefix("bidder_bids", "sum", 1 - F.col("win"), inclusive=False, peers=True), Prefix("bidder_wins", "sum", F.col("win"), peers=True),
    ])
    left = F.floor((micros("expires") - F.col("at")) / SECOND).alias("seconds_left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return known.where("win = 0").select(
        *BID_KEY, count("auction_bids"), "top_price", count("bidder_bids"), count("bidder_wins"), left, F.coalesce("won", F.lit(False)).alias("won")
    )


def auction_win_training_set_job(spark: SparkSession, folder: str) -> DataFrame:
    return win_training_set(read_table(spark, folder, "bids"), read_table(spark, folder, "auctions"))


AUCTION_WIN_TRAINING_SET_SQL = """
WITH b AS (SELECT DISTINCT b.auction, b.bidder, b.price, b.dateTime, a.expires, a.reserve FROM bids b JOIN auctions a ON b.auction = a.id
           WHERE b.dateTime >= a.dateTime AND b.dateTime < a.expires),
w AS (SELECT * FROM b WHERE price >= reserve QUALIFY row_number() OVER (PARTITION BY auction ORDER BY price DESC, dateTime, bidder) = 1),
s AS (SELECT *, count(*) OVER a AS auction_bids, max(price) OVER a AS top_price, count(*) OVER p AS bidder_bids FROM b WINDOW
        a AS (PARTITION BY auction ORDER BY dateTime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
        p AS (PARTITION BY bidder ORDER BY dateTime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)),
n AS (SELECT s.auction, s.bidder, s.price, s.dateTime, count(w.auction) AS bidder_wins FROM s LEFT JOIN w ON s.bidder = w.bidder AND w.expires <= s.dateTime GROUP BY ALL)
SELECT auction, bidder, price, dateTime, auction_bids, top_price, bidder_bids, bidder_wins,
       floor((epoch_us(s.expires) - epoch_us(dateTime)) / 1000000)::BIGINT AS seconds_left, w.auction IS NOT NULL AS won
FROM s JOIN n USING (auction, bidder, price, dateTime) LEFT JOIN w USING (auction, bidder, price, dateTime)
"""
