"""The auction benchmark's queries over people, auctions and bids.

Each query has an operator over DataFrames (usable on streams where the
query has a streaming form) and a ``*_job(spark, folder)`` that reads the
tables.  The ``*_SQL`` constants state the same result in DuckDB SQL over
views named after the tables; the test-suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.time import (
    HOUR,
    MINUTE,
    SECOND,
    add_micros,
    fixed_window_start,
    sliding_window_starts,
)
from tessera.plans.common import (
    WINNERS_CTE,
    distinct_bids,
    round_half_up_mean,
    window_start_sql,
    winners,
)
from tessera.sources.tables import read_table


# ---------------------------------------------------------------- currency
def currency_conversion(bids: DataFrame, rate_num: int = 89, rate_den: int = 100) -> DataFrame:
    """Convert dollar prices to euros with integer arithmetic; works on streams too."""
    return bids.select(
        "auction", "bidder",
        F.expr(f"(price * {rate_num}) div {rate_den}").alias("price"),
        "dateTime", "extra",
    )


def currency_conversion_job(spark: SparkSession, folder: str) -> DataFrame:
    return currency_conversion(read_table(spark, folder, "bids"))


CURRENCY_CONVERSION_SQL = """
SELECT auction, bidder, (price * 89) // 100 AS price, dateTime, extra FROM bids
"""


# ---------------------------------------------------------------- selection
def bid_selection(bids: DataFrame, skip: int = 123) -> DataFrame:
    """Bids whose auction id is a multiple of ``skip``; the filter reaches the scan."""
    return bids.where(F.col("auction") % skip == 0).select("auction", "price")


def bid_selection_job(spark: SparkSession, folder: str) -> DataFrame:
    return bid_selection(read_table(spark, folder, "bids"))


BID_SELECTION_SQL = "SELECT auction, price FROM bids WHERE auction % 123 = 0"


# ---------------------------------------------------------------- local items
def local_item_suggestion(
    people: DataFrame, auctions: DataFrame, category: int = 10,
    states: tuple[str, ...] = ("OR", "ID", "CA"),
) -> DataFrame:
    """Auctions of a category whose seller lives in one of ``states`` (exact match)."""
    p = people.where(F.col("state").isin(*states)).select(
        F.col("id").alias("pid"), "name", "city", "state"
    )
    a = auctions.where(F.col("category") == category).select("id", "seller")
    return a.join(p, a.seller == p.pid).select("name", "city", "state", "id")


def local_item_suggestion_job(spark: SparkSession, folder: str) -> DataFrame:
    return local_item_suggestion(
        read_table(spark, folder, "people"), read_table(spark, folder, "auctions")
    )


LOCAL_ITEM_SUGGESTION_SQL = """
SELECT p.name, p.city, p.state, a.id
FROM auctions a JOIN people p ON a.seller = p.id
WHERE a.category = 10 AND p.state IN ('OR', 'ID', 'CA')
"""


# ---------------------------------------------------------------- winning bids
def winning_bids(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    return winners(auctions, bids)


def winning_bids_job(spark: SparkSession, folder: str) -> DataFrame:
    return winning_bids(read_table(spark, folder, "auctions"), read_table(spark, folder, "bids"))


WINNING_BIDS_SQL = f"WITH {WINNERS_CTE} SELECT * FROM winners"


# ---------------------------------------------------------------- average price per category
def avg_winning_price_per_category(
    auctions: DataFrame, bids: DataFrame, size_us: int = HOUR, period_us: int = 10 * MINUTE
) -> DataFrame:
    """Rounded mean winning price per category over sliding windows of the expiry time."""
    w = winners(auctions, bids).select(
        "category", "price", F.explode(sliding_window_starts("expires", size_us, period_us)).alias("ws")
    )
    g = w.groupBy("category", "ws").agg(F.sum("price").alias("s"), F.count("*").alias("n"))
    return g.select(
        "category",
        F.col("ws").alias("window_start"),
        add_micros(F.col("ws"), size_us).alias("window_end"),
        round_half_up_mean(F.col("s"), F.col("n")).alias("avg_price"),
        F.col("n").alias("winners"),
    )


def avg_winning_price_per_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return avg_winning_price_per_category(
        read_table(spark, folder, "auctions"), read_table(spark, folder, "bids")
    )


AVG_WINNING_PRICE_PER_CATEGORY_SQL = f"""
WITH {WINNERS_CTE},
stamped AS (
  SELECT category, price,
         {window_start_sql('expires', 10 * MINUTE)} - to_microseconds(k * {10 * MINUTE}) AS ws
  FROM winners, range(0, 6) t(k)
)
SELECT category, ws AS window_start, ws + INTERVAL 1 HOUR AS window_end,
       CAST(floor(avg(price) + 0.5) AS BIGINT) AS avg_price, count(*) AS winners
FROM stamped GROUP BY category, ws
"""


# ---------------------------------------------------------------- hot items
def hot_items(bids: DataFrame, size_us: int = 10 * SECOND, period_us: int = 5 * SECOND) -> DataFrame:
    """Auctions with the most bids in each sliding window, ties kept."""
    b = distinct_bids_full(bids).select(
        "auction", F.explode(sliding_window_starts("dateTime", size_us, period_us)).alias("window_start")
    )
    counts = b.groupBy("window_start", "auction").agg(F.count("*").alias("num"))
    top = counts.withColumn("m", F.max("num").over(Window.partitionBy("window_start")))
    return top.where(F.col("num") == F.col("m")).select(
        "window_start",
        add_micros(F.col("window_start"), size_us).alias("window_end"),
        "auction", "num",
    )


def distinct_bids_full(bids: DataFrame) -> DataFrame:
    return bids.distinct()


def hot_items_job(spark: SparkSession, folder: str) -> DataFrame:
    return hot_items(read_table(spark, folder, "bids"))


HOT_ITEMS_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM bids),
w AS (
  SELECT auction, {window_start_sql('dateTime', 5 * SECOND)} - to_microseconds(k * {5 * SECOND}) AS window_start
  FROM b, range(0, 2) t(k)
),
c AS (SELECT window_start, auction, count(*) AS num FROM w GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, auction, num
FROM (SELECT *, max(num) OVER (PARTITION BY window_start) AS m FROM c) WHERE num = m
"""


# ---------------------------------------------------------------- average selling price by seller
def avg_selling_price_by_seller(auctions: DataFrame, bids: DataFrame, last_n: int = 10) -> DataFrame:
    """Rounded mean of each seller's last ``last_n`` winning prices (by expiry, then id).

    ``row_number() <= n`` lets Spark insert a partial per-partition group
    limit before the shuffle, so a prolific seller sends at most ``n`` rows
    per map task.
    """
    w = winners(auctions, bids)
    rn = F.row_number().over(
        Window.partitionBy("seller").orderBy(F.col("expires").desc(), F.col("auction").desc())
    )
    last = w.withColumn("rn", rn).where(F.col("rn") <= last_n)
    g = last.groupBy("seller").agg(F.sum("price").alias("s"), F.count("*").alias("auctions"))
    return g.select("seller", round_half_up_mean(F.col("s"), F.col("auctions")).alias("avg_price"), "auctions")


def avg_selling_price_by_seller_job(spark: SparkSession, folder: str) -> DataFrame:
    return avg_selling_price_by_seller(
        read_table(spark, folder, "auctions"), read_table(spark, folder, "bids")
    )


AVG_SELLING_PRICE_BY_SELLER_SQL = f"""
WITH {WINNERS_CTE},
last AS (
  SELECT seller, price FROM (
    SELECT seller, price,
           row_number() OVER (PARTITION BY seller ORDER BY expires DESC, auction DESC) AS rn
    FROM winners) WHERE rn <= 10
)
SELECT seller, CAST(floor(avg(price) + 0.5) AS BIGINT) AS avg_price, count(*) AS auctions
FROM last GROUP BY seller
"""


# ---------------------------------------------------------------- highest bid per window
def highest_bid_per_window(bids: DataFrame, size_us: int = 10 * SECOND) -> DataFrame:
    """Every distinct bid at its fixed window's maximum price, ties kept."""
    b = distinct_bids(bids).withColumn("window_start", fixed_window_start("dateTime", size_us))
    m = b.groupBy("window_start").agg(F.max("price").alias("price"))
    return b.join(m, ["window_start", "price"]).select(
        "window_start", "auction", "bidder", "price", "dateTime"
    )


def highest_bid_per_window_job(spark: SparkSession, folder: str) -> DataFrame:
    return highest_bid_per_window(read_table(spark, folder, "bids"))


HIGHEST_BID_PER_WINDOW_SQL = f"""
WITH b AS (SELECT DISTINCT auction, bidder, price, dateTime,
                  {window_start_sql('dateTime', 10 * SECOND)} AS window_start FROM bids)
SELECT window_start, auction, bidder, price, dateTime
FROM (SELECT *, max(price) OVER (PARTITION BY window_start) AS m FROM b) WHERE price = m
"""


# ---------------------------------------------------------------- new sellers
def new_sellers_per_window(people: DataFrame, auctions: DataFrame, size_us: int = 10 * SECOND) -> DataFrame:
    """People who open an account and an auction in the same fixed window (an equi-join on the window)."""
    p = people.select(
        "id", "name", fixed_window_start("dateTime", size_us).alias("window_start")
    )
    a = auctions.select(
        "seller", "reserve", F.col("id").alias("auction"),
        fixed_window_start("dateTime", size_us).alias("a_ws"),
    )
    j = p.join(a, (p.id == a.seller) & (p.window_start == a.a_ws))
    return j.select("id", "name", "reserve", "auction", "window_start")


def new_sellers_per_window_job(spark: SparkSession, folder: str) -> DataFrame:
    return new_sellers_per_window(read_table(spark, folder, "people"), read_table(spark, folder, "auctions"))


NEW_SELLERS_PER_WINDOW_SQL = f"""
SELECT p.id, p.name, a.reserve, a.id AS auction, {window_start_sql('p.dateTime', 10 * SECOND)} AS window_start
FROM people p JOIN auctions a ON a.seller = p.id
 AND {window_start_sql('p.dateTime', 10 * SECOND)} = {window_start_sql('a.dateTime', 10 * SECOND)}
"""


# ---------------------------------------------------------------- bounded side-input join
def join_side_table(bids: DataFrame, side: DataFrame, n: int) -> DataFrame:
    """Each bid joined to ``side`` (key, value) on auction mod n; every bid is kept.

    The side table has at most n rows (n is the caller's parameter), so it is
    broadcast and the bid stream is never shuffled.
    """
    s = side.select(F.col("key").alias("__k"), F.col("value").alias("side_value"))
    j = bids.join(F.broadcast(s), F.pmod(bids.auction, F.lit(n)) == s.__k, "left")
    return j.select("auction", "bidder", "price", "dateTime", "side_value")
