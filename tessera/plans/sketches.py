"""Approximate aggregates: distinct counts, quantiles, heavy hitters and samples.

Sketches are built with Spark's DataSketches-backed aggregates, which merge
partial sketches map-side, so a hot key costs one small sketch per task
rather than a shuffle of its rows.  Stored sketches (per day and key) are
plain binary columns in a table; estimates over any range merge the stored
sketches without rereading the raw rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.time import utc_date
from tessera.plans.common import distinct_rows
from tessera.session import scratch_path
from tessera.sources.tables import read_table

HLL_LG_K = 14  # relative standard error about 0.8%
KLL_K = 2000  # normalised rank error well under 1%


# ---------------------------------------------------------------- distinct bidders
def distinct_bidders_per_auction_approx(bids: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    g = bids.groupBy("auction").agg(F.hll_sketch_agg("bidder", lg_k).alias("s"))
    return g.select("auction", F.hll_sketch_estimate("s").alias("bidders_estimate"))


def distinct_bidders_per_auction_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_bidders_per_auction_approx(read_table(spark, folder, "bids"))


# ---------------------------------------------------------------- daily sketches
def daily_bidder_sketches(bids: DataFrame, auctions: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One stored HLL sketch of bidders per (category, UTC day); absent auctions give category null."""
    a = auctions.select(F.col("id").alias("__aid"), "category")
    b = bids.join(a, bids.auction == a.__aid, "left")
    return b.groupBy("category", utc_date("dateTime").alias("day")).agg(
        F.hll_sketch_agg("bidder", lg_k).alias("sketch")
    )


def merge_bidder_sketches(sketches: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Estimated distinct bidders per category over [first_day, last_day], from stored sketches."""
    s = sketches
    if first_day is not None:
        s = s.where(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        s = s.where(F.col("day") <= F.lit(last_day).cast("date"))
    g = s.groupBy("category").agg(F.hll_union_agg("sketch").alias("u"))
    return g.select("category", F.hll_sketch_estimate("u").alias("bidders_estimate"))


def daily_bidder_sketches_merged_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the daily sketches as a table in the shared folder, then merge them."""
    path = scratch_path(spark, "daily_bidder_sketches")
    daily_bidder_sketches(read_table(spark, folder, "bids"), read_table(spark, folder, "auctions")).write.mode(
        "errorifexists"
    ).parquet(path)
    return merge_bidder_sketches(spark.read.parquet(path))


# ---------------------------------------------------------------- category quantiles
def category_price_quantiles_approx(bids: DataFrame, auctions: DataFrame, q: int = 5, accuracy: int = 10_000) -> DataFrame:
    """Per category: exact min, approximate inner quantiles, exact max (all actual bid prices)."""
    a = auctions.select(F.col("id").alias("__aid"), "category")
    b = distinct_rows(bids).join(a, F.col("auction") == a.__aid)
    inner = [i / (q - 1) for i in range(1, q - 1)]
    aggs = [F.min("price").alias("__lo"), F.max("price").alias("__hi")]
    if inner:
        aggs.append(F.percentile_approx("price", inner, accuracy).alias("__mid"))
    g = b.groupBy("category").agg(*aggs)
    mid = F.col("__mid") if inner else F.array().cast("array<bigint>")
    return g.select("category", F.concat(F.array("__lo"), mid, F.array("__hi")).alias("quantiles"))


def category_price_quantiles_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_price_quantiles_approx(read_table(spark, folder, "bids"), read_table(spark, folder, "auctions"))


# ---------------------------------------------------------------- quantiles from daily sketches
def daily_price_sketches(bids: DataFrame, k: int = KLL_K) -> DataFrame:
    """One stored KLL sketch of distinct-bid prices per UTC day, with its exact row count."""
    b = distinct_rows(bids)
    return b.groupBy(utc_date("dateTime").alias("day")).agg(
        F.kll_sketch_agg_bigint("price", k).alias("sketch"), F.count("*").alias("bids")
    )


def quantiles_from_sketches(sketches: DataFrame, k: int = KLL_K) -> DataFrame:
    g = sketches.agg(F.kll_merge_agg_bigint("sketch", k).alias("m"), F.sum("bids").alias("bids"))
    return g.select(
        *[F.kll_sketch_get_quantile_bigint("m", F.lit(p)).cast("double").alias(n)
          for n, p in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]],
        "bids",
    )


def bid_price_quantiles_from_daily_sketches_job(spark: SparkSession, folder: str) -> DataFrame:
    path = scratch_path(spark, "daily_price_sketches")
    daily_price_sketches(read_table(spark, folder, "bids")).write.mode("errorifexists").parquet(path)
    return quantiles_from_sketches(spark.read.parquet(path))


# ---------------------------------------------------------------- count-min heavy hitters
def count_min_dimensions(epsilon: float, confidence: float) -> tuple[int, int]:
    """(depth, width) for error epsilon*N with the given per-item confidence."""
    width = math.ceil(math.e / epsilon)
    depth = math.ceil(math.log(1.0 / (1.0 - confidence)))
    return depth, width


def frequent_bidders_count_min(
    bids: DataFrame, phi: float = 0.001, epsilon: float = 0.0001, confidence: float = 0.99
) -> DataFrame:
    """Bidders whose count-min estimate reaches phi * N.

    The sketch is a (depth, bucket, count) table of at most depth*width rows,
    a size fixed by the error parameters and not by the data, built with a
    partially aggregated groupBy.  Each distinct bidder's estimate is the
    minimum over its depth cells; estimates never undercount, so every true
    heavy hitter is returned.
    """
    depth, width = count_min_dimensions(epsilon, confidence)
    rows = ["__d", "__b"]

    def cell(who):
        return F.pmod(F.xxhash64(F.col("__d"), who), F.lit(width))

    d = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("__d")
    sketch = (
        bids.select("bidder", d)
        .withColumn("__b", cell(F.col("bidder")))
        .groupBy(*rows)
        .agg(F.count("*").alias("__n"))
    )
    total = bids.agg(F.count("*")).scalar()
    who = bids.select("bidder").distinct().select("bidder", d).withColumn("__b", cell(F.col("bidder")))
    # The sketch has at most depth * width rows whatever the input size.
    est = who.join(sketch, rows).groupBy("bidder").agg(F.min("__n").alias("bids_estimate"))
    return est.where(F.col("bids_estimate") >= F.lit(phi) * total)


def frequent_bidders_count_min_job(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_bidders_count_min(read_table(spark, folder, "bids"))


# ---------------------------------------------------------------- per-auction sample
def bid_sample_per_auction(bids: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """Uniform sample without replacement of ``n`` rows per auction (all rows if fewer).

    Rows are ranked by a hash of the seed, the row and its copy number, so the
    same rows give the same sample however they are laid out.  Spark limits each
    map partition to ``n`` rows per auction before the shuffle.
    """
    columns = bids.columns
    copies = bids.groupBy(*columns).agg(F.count("*").alias("__n")).select(*columns, F.explode(F.sequence(F.lit(1), F.col("__n"))).alias("__copy"))
    w = Window.partitionBy("auction").orderBy(F.xxhash64(F.lit(seed), *columns, "__copy"), *columns, "__copy")
    return copies.withColumn("__k", F.row_number().over(w)).where(F.col("__k") <= n).select(*columns)


def bid_sample_per_auction_job(spark: SparkSession, folder: str) -> DataFrame:
    return bid_sample_per_auction(read_table(spark, folder, "bids"))
