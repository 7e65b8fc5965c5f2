"""Shared building blocks of the auction-site jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.time import micros

BID_KEY = ["auction", "bidder", "price", "dateTime"]


def distinct_rows(df: DataFrame) -> DataFrame:
    """Identical rows count once (a redelivered copy is the same row)."""
    return df.distinct()


def distinct_bids(bids: DataFrame) -> DataFrame:
    """One row per distinct bid key (auction, bidder, price, dateTime)."""
    return bids.select(*BID_KEY).distinct()


def round_half_up_mean(total: Column, count: Column) -> Column:
    """Mean of integers rounded half up, in exact integer arithmetic."""
    return F.floor((F.lit(2) * total + count) / (F.lit(2) * count)).cast("bigint")


def valid_bids_for_auctions(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Bids that are valid for their auction: inside [dateTime, expires) and at or above reserve.

    The join is on the auction id; a hot auction is split by adaptive
    skew-join handling rather than sent to one task.
    """
    a = auctions.select(
        F.col("id").alias("a_id"), F.col("seller"), F.col("category"), F.col("reserve"),
        F.col("dateTime").alias("a_start"), F.col("expires"),
    )
    b = bids.select(*BID_KEY)
    return b.join(
        a,
        (b.auction == a.a_id)
        & (b.dateTime >= a.a_start)
        & (b.dateTime < a.expires)
        & (b.price >= a.reserve),
    )


def winners(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Winning bid per auction: highest price, then earliest dateTime, then smallest bidder.

    Rebalancing the joined rows frees the join from the grouping's partitioning,
    so adaptive execution can split a hot auction; each task then reduces its
    part before the second shuffle.
    """
    v = valid_bids_for_auctions(auctions, bids).hint("rebalance")
    rank_key = F.struct(F.col("price"), -micros("dateTime"), -F.col("bidder"))
    w = v.groupBy("auction", "seller", "category", "expires").agg(
        F.max_by(F.struct("bidder", "price", "dateTime"), rank_key).alias("w")
    )
    return w.select(
        "auction", "seller", "category",
        F.col("w.bidder").alias("bidder"), F.col("w.price").alias("price"),
        F.col("w.dateTime").alias("dateTime"), "expires",
    )


# DuckDB text of the winning-bid step, shared by several SQL statements.
WINNERS_CTE = """
winners AS (
  SELECT auction, seller, category, bidder, price, dateTime, expires FROM (
    SELECT b.auction, a.seller, a.category, b.bidder, b.price, b.dateTime, a.expires,
           row_number() OVER (PARTITION BY b.auction
                              ORDER BY b.price DESC, b.dateTime ASC, b.bidder ASC) AS rn
    FROM (SELECT DISTINCT auction, bidder, price, dateTime FROM bids) b
    JOIN auctions a ON b.auction = a.id
     AND b.dateTime >= a.dateTime AND b.dateTime < a.expires AND b.price >= a.reserve
  ) WHERE rn = 1
)"""


def window_start_sql(col: str, size_us: int) -> str:
    """DuckDB expression for the epoch-aligned fixed window start of ``col``."""
    return (
        f"({col} - to_microseconds(((epoch_us({col}) % {size_us}) + {size_us}) % {size_us}))"
    )
