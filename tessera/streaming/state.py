"""Keyed state with event-time timers: close each auction when the watermark passes its expiry.

The input is one stream of auction openings and bids, each bid already
carrying its auction's window and reserve (a stream-static join), keyed by
auction.  Per auction the processor keeps a running summary (bid count, top
price, current winner) in value state and the distinct bidders in map state,
registers one event-time timer at the expiry, and emits a single row when
the timer fires, then clears the state.  Rows behind the watermark are
dropped by the operator, so a closed auction is never reopened; together
with the file sink's commit log, a restart never emits an auction twice.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from tessera.functions.time import micros

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

SUMMARY_SCHEMA = (
    "seller long, start_us long, expires_us long, reserve long, bids long, top_price long, "
    "w_price long, w_us long, w_bidder long, timer_ms long"
)
CLOSE_SCHEMA = (
    "auction long, seller long, expires timestamp, bids long, bidders long, top_price long, "
    "met_reserve boolean, bidder long, price long, dateTime timestamp"
)


def auction_events(
    auctions: DataFrame, bids: DataFrame, static_auctions: DataFrame, lateness: str
) -> DataFrame:
    """One stream of auction openings and in-window bids with a common shape and event time ``t``.

    Both inputs carry a watermark ``lateness`` behind their event time; bids
    later than that are dropped and counted in the query's progress
    (``numRowsDroppedByWatermark``); earlier repeats are removed within it.
    """
    if auctions.isStreaming:
        auctions = auctions.withWatermark("dateTime", lateness)
    a = auctions.select(
        F.col("id").alias("auction"), F.lit("a").alias("kind"), "seller",
        micros("dateTime").alias("start_us"), micros("expires").alias("expires_us"), "reserve",
        F.lit(None).cast("long").alias("bidder"), F.lit(None).cast("long").alias("price"),
        F.lit(None).cast("long").alias("bid_us"), F.col("dateTime").alias("t"),
    )
    s = static_auctions.select(
        F.col("id").alias("__aid"), F.col("seller"), micros("dateTime").alias("start_us"),
        micros("expires").alias("expires_us"), F.col("reserve"),
    )
    once = bids.withWatermark("dateTime", lateness).dropDuplicatesWithinWatermark() if bids.isStreaming else bids.distinct()
    b = once.join(s, once.auction == s.__aid).where(
        (micros("dateTime") >= F.col("start_us")) & (micros("dateTime") < F.col("expires_us"))
    ).select(
        "auction", F.lit("b").alias("kind"), "seller", "start_us", "expires_us", "reserve",
        "bidder", "price", micros("dateTime").alias("bid_us"), F.col("dateTime").alias("t"),
    )
    return a.unionByName(b)


class AuctionCloser(StatefulProcessor):
    """Per-auction summary emitted once, when event time passes the auction's expiry."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.summary = handle.getValueState("summary", SUMMARY_SCHEMA)
        self.bidders = handle.getMapState("bidders", "bidder long", "seen boolean")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        s = self.summary.get() if self.summary.exists() else None
        state = dict(zip(
            ["seller", "start_us", "expires_us", "reserve", "bids", "top_price", "w_price", "w_us", "w_bidder", "timer_ms"],
            s if s is not None else [None, None, None, None, 0, None, None, None, None, None],
        ))
        for pdf in rows:
            first = pdf.iloc[0]
            for f in ("seller", "start_us", "expires_us", "reserve"):
                if state[f] is None and pd.notna(first[f]):
                    state[f] = int(first[f])
            bids = pdf[pdf["kind"] == "b"]
            if bids.empty:
                continue
            state["bids"] += len(bids)
            top = int(bids["price"].max())
            state["top_price"] = top if state["top_price"] is None else max(state["top_price"], top)
            for bidder in bids["bidder"].unique():
                self.bidders.updateValue((int(bidder),), (True,))
            ok = bids[bids["price"] >= state["reserve"]]
            if not ok.empty:
                best = ok.sort_values(["price", "bid_us", "bidder"], ascending=[False, True, True]).iloc[0]
                cand = (int(best["price"]), -int(best["bid_us"]), -int(best["bidder"]))
                cur = None if state["w_price"] is None else (state["w_price"], -state["w_us"], -state["w_bidder"])
                if cur is None or cand > cur:
                    state["w_price"], state["w_us"], state["w_bidder"] = int(best["price"]), int(best["bid_us"]), int(best["bidder"])
        if state["timer_ms"] is None and state["expires_us"] is not None:
            state["timer_ms"] = -(-state["expires_us"] // 1000)
            self.handle.registerTimer(state["timer_ms"])
        self.summary.update(tuple(state[k] for k in [
            "seller", "start_us", "expires_us", "reserve", "bids", "top_price", "w_price", "w_us", "w_bidder", "timer_ms"]))
        return iter([])

    def handleExpiredTimer(self, key, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        if not self.summary.exists():
            return
        (seller, _start, expires_us, reserve, bids, top_price, w_price, w_us, w_bidder, _t) = self.summary.get()
        n_bidders = sum(1 for _ in self.bidders.keys()) if self.bidders.exists() else 0
        self.summary.clear()
        self.bidders.clear()
        yield pd.DataFrame({
            "auction": [int(key[0])], "seller": [seller],
            "expires": [pd.Timestamp(expires_us, unit="us", tz="UTC")],
            "bids": [int(bids)], "bidders": [int(n_bidders)], "top_price": [top_price],
            "met_reserve": [top_price is not None and reserve is not None and top_price >= reserve],
            "bidder": [w_bidder], "price": [w_price],
            "dateTime": [None if w_us is None else pd.Timestamp(w_us, unit="us", tz="UTC")],
        })

    def close(self) -> None:
        pass


def _use_rocksdb(df: DataFrame) -> None:
    """Keyed state with several variables needs the RocksDB state store (set for new queries)."""
    spark = df.sparkSession
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def close_auctions(events: DataFrame) -> DataFrame:
    """Streaming auction closes: one row per auction once the watermark passes its expiry."""
    _use_rocksdb(events)
    return (
        events.groupBy("auction")
        .transformWithStateInPandas(
            statefulProcessor=AuctionCloser(), outputStructType=CLOSE_SCHEMA,
            outputMode="Append", timeMode="EventTime",
        )
    )


def close_summary_columns(closed: DataFrame) -> DataFrame:
    return closed.select("auction", "seller", "expires", "bids", "bidders", "top_price", "met_reserve")


def winning_bid_columns(closed: DataFrame, auctions: DataFrame) -> DataFrame:
    cat = auctions.select(F.col("id").alias("auction"), "category")
    return closed.where(F.col("bidder").isNotNull()).join(cat, "auction").select(
        "auction", "seller", "category", "bidder", "price", "dateTime", "expires"
    )


SELLER_AVG_SCHEMA = "seller long, auction long, closed_at timestamp, avg_price long, auctions long"


class SellerAverage(StatefulProcessor):
    """Per seller, the rounded mean of the last ``n`` winning prices, updated at each close."""

    def __init__(self, n: int = 10) -> None:
        self.n = n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.recent = handle.getListState("recent", "expires_us long, auction long, price long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        kept = [tuple(r) for r in self.recent.get()] if self.recent.exists() else []
        out = []
        new = pd.concat(list(rows), ignore_index=True)
        new = new.assign(expires_us=new["expires"].map(lambda t: int(pd.Timestamp(t).value // 1000)))
        for r in new.sort_values(["expires_us", "auction"]).itertuples(index=False):
            kept.append((int(r.expires_us), int(r.auction), int(r.price)))
            kept = sorted(kept)[-self.n:]
            total, count = sum(p for _, _, p in kept), len(kept)
            out.append((int(key[0]), int(r.auction), pd.Timestamp(r.expires_us, unit="us", tz="UTC"),
                        (2 * total + count) // (2 * count), count))
        self.recent.put(kept)
        yield pd.DataFrame(out, columns=["seller", "auction", "closed_at", "avg_price", "auctions"])

    def close(self) -> None:
        pass


def seller_averages(closed: DataFrame, n: int = 10) -> DataFrame:
    """Streaming per-seller averages over the closed auctions that have a winner."""
    _use_rocksdb(closed)
    won = closed.where(F.col("price").isNotNull()).select("seller", "auction", "price", "expires")
    return won.groupBy("seller").transformWithStateInPandas(
        statefulProcessor=SellerAverage(n), outputStructType=SELLER_AVG_SCHEMA,
        outputMode="Append", timeMode="None",
    )


GAP_SCHEMA = "bidder long, auction long, price long, dateTime timestamp, gap_sec double, same_auction boolean"


class InEventTimeOrder(StatefulProcessor):
    """Per bidder, release buffered bids in event-time order once the watermark passes them.

    Bids wait in list state with an event-time timer at their own time; when
    a timer fires, every buffered bid at or before the watermark is emitted
    in (dateTime, auction, price) order with the gap since the previous
    emitted bid, whatever order the bids arrived in.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", "t_us long, auction long, price long")
        self.last = handle.getValueState("last", "t_us long, auction long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        for pdf in rows:
            items = [(int(t), int(a), int(p)) for t, a, p in zip(pdf["t_us"], pdf["auction"], pdf["price"])]
            self.buffer.appendList(items)
            for t in {-(-t // 1000) for t, _, _ in items}:
                self.handle.registerTimer(t)
        return iter([])

    def handleExpiredTimer(self, key, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        if not self.buffer.exists():
            return
        wm_us = timerValues.getCurrentWatermarkInMs() * 1000
        items = sorted(tuple(r) for r in self.buffer.get())
        ready = [r for r in items if r[0] <= wm_us]
        if not ready:
            return
        rest = [r for r in items if r[0] > wm_us]
        prev = tuple(self.last.get()) if self.last.exists() else None
        out = []
        for t, a, p in ready:
            gap = None if prev is None else (t - prev[0]) / 1e6
            same = None if prev is None else prev[1] == a
            out.append((int(key[0]), a, p, pd.Timestamp(t, unit="us", tz="UTC"), gap, same))
            prev = (t, a)
        self.last.update(prev)
        if rest:
            self.buffer.put(rest)
        else:
            self.buffer.clear()
        yield pd.DataFrame(out, columns=["bidder", "auction", "price", "dateTime", "gap_sec", "same_auction"])

    def close(self) -> None:
        pass


def inter_bid_gaps_in_order(bids: DataFrame, lateness: str) -> DataFrame:
    """Streaming inter-bid gaps per bidder, computed in event-time order."""
    _use_rocksdb(bids)
    once = bids.withWatermark("dateTime", lateness).dropDuplicatesWithinWatermark(["auction", "bidder", "price", "dateTime"])
    keyed = once.select("bidder", "auction", "price", micros("dateTime").alias("t_us"), "dateTime")
    return keyed.groupBy("bidder").transformWithStateInPandas(
        statefulProcessor=InEventTimeOrder(), outputStructType=GAP_SCHEMA,
        outputMode="Append", timeMode="EventTime",
    )
