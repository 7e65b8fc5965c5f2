"""Order-dependent jobs over the bid stream: lateness, panes, batches and dedup.

The result of these jobs depends on the order rows arrive in, so the table
carries an ``arrival`` column and each job states its ordering.  Sequential
steps that Spark's operators cannot express run in ``applyInPandas`` only on
the rows that can change the outcome, grouped as finely as the semantics
allow (bursts of activity, or payload-bearing rows), never on a whole table.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import HOUR, SECOND, add_micros, fixed_window_start, micros
from tessera.operators.eventtime import LATE, count_panes, greedy_intervals, lateness_label, with_arrival_watermark
from tessera.operators.scan import Prefix, running
from tessera.plans.common import BID_KEY, distinct_rows, window_start_sql
from tessera.sources.tables import read_table

# The Arrow-batched folds below run in Python workers; shipping this
# module's functions by value means workers need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# ---------------------------------------------------------------- late-data labels
def _labelled(bids: DataFrame, window_us: int, delay_us: int, lateness_us: int) -> DataFrame:
    w = with_arrival_watermark(bids, "dateTime", "arrival", delay_us)
    w = w.withColumn("window_start", fixed_window_start("dateTime", window_us))
    label = lateness_label(add_micros("window_start", window_us), F.col("watermark"), lateness_us)
    return w.withColumn("label", label)


def bid_late_data_labels(
    bids: DataFrame, window_us: int = HOUR, delay_us: int = 0, lateness_us: int = HOUR
) -> DataFrame:
    """Label every bid on time, late or dropped against its window, the watermark and lateness."""
    return _labelled(bids, window_us, delay_us, lateness_us).select(
        "auction", "bidder", "price", "dateTime", "arrival", "window_start", "watermark", "label"
    )


def bid_late_data_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    return bid_late_data_labels(read_table(spark, folder, "bids"))


_WATERMARK_CTE = """
per_arrival AS (SELECT arrival, max(dateTime) AS m FROM bids GROUP BY arrival),
wm AS (SELECT arrival, max(m) OVER (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
       FROM per_arrival),
labelled AS (
  SELECT b.*, {ws} AS window_start, wm.watermark,
         CASE WHEN wm.watermark IS NULL OR {ws} + INTERVAL 1 HOUR > wm.watermark THEN 'on_time'
              WHEN {ws} + INTERVAL 2 HOUR > wm.watermark THEN 'late' ELSE 'dropped' END AS label
  FROM bids b JOIN wm USING (arrival))
""".format(ws=window_start_sql("b.dateTime", HOUR))

BID_LATE_DATA_LABELS_SQL = f"""
WITH {_WATERMARK_CTE}
SELECT auction, bidder, price, dateTime, arrival, window_start, watermark, label FROM labelled
"""


# ---------------------------------------------------------------- hourly counts with lateness
def bid_hourly_counts_with_lateness(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """Final hourly counts per category, keeping late bids within lateness and dropping the rest."""
    kept = _labelled(bids, HOUR, 0, HOUR).where(F.col("label") != "dropped").distinct()
    a = auctions.select(F.col("id").alias("__aid"), "category")
    j = kept.join(a, kept.auction == a.__aid, "left")
    return j.groupBy("category", "window_start").agg(
        F.count("*").alias("bids"),
        F.count(F.when(F.col("label") == LATE, 1)).alias("late_bids"),
        F.sum("price").alias("revenue"),
    )


def bid_hourly_counts_with_lateness_job(spark: SparkSession, folder: str) -> DataFrame:
    return bid_hourly_counts_with_lateness(read_table(spark, folder, "bids"), read_table(spark, folder, "auctions"))


BID_HOURLY_COUNTS_WITH_LATENESS_SQL = f"""
WITH {_WATERMARK_CTE},
kept AS (SELECT DISTINCT auction, bidder, price, dateTime, extra, arrival, window_start, label
         FROM labelled WHERE label <> 'dropped')
SELECT a.category, k.window_start, count(*) AS bids, count(*) FILTER (WHERE label = 'late') AS late_bids,
       sum(k.price)::BIGINT AS revenue
FROM kept k LEFT JOIN auctions a ON k.auction = a.id GROUP BY a.category, k.window_start
"""


# ---------------------------------------------------------------- count panes
def bid_count_panes(bids: DataFrame, n: int = 100, mode: str = "accumulating", window_us: int = HOUR) -> DataFrame:
    """Per-auction hourly counts in panes of at least ``n`` arrivals, accumulating or discarding."""
    if mode not in ("accumulating", "discarding"):
        raise ValueError(f"unknown pane mode {mode!r}")
    totals = bids.groupBy("auction", fixed_window_start("dateTime", window_us).alias("window_start")).agg(
        F.count("*").alias("__total")
    )
    p = count_panes(totals, "__total", n, accumulating=(mode == "accumulating"))
    return p.select("auction", "window_start", "pane_index", "is_last", "rows_in_pane", "count")


def bid_count_panes_job(spark: SparkSession, folder: str) -> DataFrame:
    return bid_count_panes(read_table(spark, folder, "bids"))


BID_COUNT_PANES_SQL = f"""
WITH r AS (
  SELECT auction, {window_start_sql('dateTime', HOUR)} AS window_start,
         row_number() OVER (PARTITION BY auction, {window_start_sql('dateTime', HOUR)}
                            ORDER BY arrival, dateTime, bidder, price) AS rk
  FROM bids),
p AS (SELECT auction, window_start, (rk - 1) // 100 AS pane_index, count(*) AS rows_in_pane, max(rk) AS upto
      FROM r GROUP BY ALL)
SELECT auction, window_start, pane_index,
       pane_index = max(pane_index) OVER (PARTITION BY auction, window_start) AS is_last,
       rows_in_pane, upto AS count
FROM p
"""


# ---------------------------------------------------------------- processing-time panes
def bidder_processing_time_counts(bids: DataFrame, delay_us: int = 10 * SECOND) -> DataFrame:
    """Bids per bidder in panes that close ``delay`` after their first arrival (arrival = processing time)."""
    b = bids.select("bidder", micros("arrival").alias("a_us"))
    panes = greedy_intervals(b, "bidder", "a_us", delay_us)
    return panes.select("bidder", F.timestamp_micros("start_us").alias("pane_start"), F.col("rows").alias("bid_count"))


def bidder_processing_time_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return bidder_processing_time_counts(read_table(spark, folder, "bids"))


# ---------------------------------------------------------------- dedup
def bid_dedup_within_watermark(bids: DataFrame) -> DataFrame:
    """One row per distinct bid: the copy that arrived first (ties: smallest extra)."""
    pick = F.min_by(F.struct("extra", "arrival"), F.struct("arrival", "extra"))
    g = bids.groupBy(*BID_KEY).agg(pick.alias("__first"))
    return g.select(*BID_KEY, "__first.extra", "__first.arrival")


def bid_dedup_within_watermark_job(spark: SparkSession, folder: str) -> DataFrame:
    return bid_dedup_within_watermark(read_table(spark, folder, "bids"))


BID_DEDUP_WITHIN_WATERMARK_SQL = """
SELECT auction, bidder, price, dateTime, extra, arrival FROM (
  SELECT *, row_number() OVER (PARTITION BY auction, bidder, price, dateTime
                               ORDER BY arrival, extra NULLS FIRST) AS rn FROM bids) WHERE rn = 1
"""


# ---------------------------------------------------------------- fixed-size batches
def bid_batches_per_auction(bids: DataFrame, n: int = 100, salt: int = 64) -> DataFrame:
    """Batches of at most ``n`` rows per auction; at most one short batch per auction.

    Each row gets a position in a fixed total order (salted so a hot auction
    is spread over ``salt`` buckets by the scan); batch = (position - 1) div n.
    """
    cols = ["dateTime", "arrival", "bidder", "price", "extra"]
    b = bids.withColumn("__salt", F.pmod(F.xxhash64(*cols), F.lit(salt)))
    order = [F.col("__salt"), *[F.col(c) for c in cols]]
    r = running(b, ["auction"], order, F.col("__salt"), [Prefix("__pos", "sum", F.lit(1))])
    r = r.withColumn("__batch", F.floor((F.col("__pos") - 1) / F.lit(n)))
    g = r.groupBy("auction", "__batch").agg(F.count("*").alias("batch_size"), F.collect_list("price").alias("prices"))
    return g.select("auction", "batch_size", "prices")


def bid_batches_per_auction_job(spark: SparkSession, folder: str) -> DataFrame:
    return bid_batches_per_auction(read_table(spark, folder, "bids"))


# ---------------------------------------------------------------- byte-limited batches
def _byte_batches(limit: int):
    """Fill batches from rows ordered by auction and position; only the open batch is kept between rows."""

    def fold(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["auction", "batch_index", "rows", "bytes"]
        done, auction, total = [], None, 0
        index = start = held = last = 0
        alone = False  # the open batch is a single row above the limit

        def close(end: int) -> None:
            nonlocal index, start, held
            done.append((auction, index, end - start, held))
            index, start, held = index + 1, end, 0

        def finish() -> None:
            if auction is not None:
                if alone and last < total:
                    close(last + 1)
                close(total + 1)

        for part in parts:
            for of, pos, size, rows in zip(*(part[c].tolist() for c in ("auction", "pos", "size", "total"))):
                if of != auction:
                    finish()
                    auction, total, index, start, held, alone = of, rows, 0, 1, 0, False
                if alone:
                    close(last + 1)
                if pos > start and held + size > limit:
                    close(pos)
                held, last, alone = held + size, pos, size > limit
            yield pd.DataFrame(done, columns=columns)
            done.clear()
        finish()
        if done:
            yield pd.DataFrame(done, columns=columns)

    return fold


def bid_extra_byte_batches(bids: DataFrame, limit: int = 65_536) -> DataFrame:
    """Greedy byte-limited batches per auction in (dateTime, arrival, bidder, price) order.

    Only rows with a payload can close a batch, so every row first gets its
    position (a bucketed running count) and only payload rows, with their
    positions and the auction's row total, enter the sequential fold.  It reads
    them in sorted order and never holds an auction in memory.
    """
    b = bids.withColumn("size", F.coalesce(F.octet_length("extra"), F.lit(0)).cast("long"))
    order = [F.col(c) for c in ["dateTime", "arrival", "bidder", "price", "extra"]]
    r = running(b, ["auction"], order, F.floor(micros("dateTime") / F.lit(HOUR)), [Prefix("pos", "sum", F.lit(1))])
    totals = bids.groupBy("auction").agg(F.count("*").alias("total"))
    payload = r.where(F.col("size") > 0).select("auction", "pos", "size").join(totals, "auction")
    in_order = payload.repartition("auction").sortWithinPartitions("auction", "pos")
    batches = in_order.mapInPandas(_byte_batches(limit), "auction long, batch_index long, rows long, bytes long")
    no_payload = totals.join(payload.select("auction").distinct(), "auction", "left_anti").select(
        "auction", F.lit(0).cast("long").alias("batch_index"), F.col("total").alias("rows"),
        F.lit(0).cast("long").alias("bytes"),
    )
    return batches.unionByName(no_payload)


def bid_extra_byte_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    return bid_extra_byte_batches(read_table(spark, folder, "bids"))
