"""Analytics over the bid stream: statistics, rankings, rollups, ladders and sessions.

Hot auctions and bidders are the norm in this data (one auction can hold a
large share of all bids), so every per-key step here is either a partially
aggregated ``groupBy`` (reduced map-side before the shuffle), a
``row_number() <= n`` filter (Spark inserts a partial group limit before
the shuffle), or a bucketed running scan from ``tessera.operators.scan``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    add_micros,
    fixed_window_start,
    iso_weekday,
    micros,
    seconds_between,
    week_start_monday,
)
from tessera.operators.eventtime import count_panes
from tessera.operators.patterns import rise_then_drop
from tessera.operators.scan import Prefix, running
from tessera.operators.sessions import with_session_start
from tessera.plans.common import WINNERS_CTE, distinct_bids, distinct_rows, window_start_sql, winners
from tessera.sources.tables import read_table


def _category_of(bids: DataFrame, auctions: DataFrame, how: str = "inner") -> DataFrame:
    a = auctions.select(F.col("id").alias("__aid"), "category")
    return bids.join(a, bids.auction == a.__aid, how).drop("__aid")


# ---------------------------------------------------------------- category price stats
def category_price_stats(bids: DataFrame, auctions: DataFrame, min_bidders: int = 1) -> DataFrame:
    b = _category_of(distinct_rows(bids).select("auction", "bidder", "price"), auctions)
    g = b.groupBy("category").agg(
        F.count("*").alias("bids"),
        F.countDistinct("bidder").alias("bidders"),
        F.sum("price").alias("total"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
        F.stddev_samp("price").alias("stddev_price"),
    )
    return g.where(F.col("bidders") >= min_bidders)


def category_price_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_price_stats(read_table(spark, folder, "bids"), read_table(spark, folder, "auctions"))


CATEGORY_PRICE_STATS_SQL = """
SELECT a.category, count(*) AS bids, count(DISTINCT b.bidder) AS bidders, sum(b.price)::BIGINT AS total,
       min(b.price) AS min_price, max(b.price) AS max_price, avg(b.price) AS mean_price,
       stddev_samp(b.price) AS stddev_price
FROM (SELECT DISTINCT * FROM bids) b JOIN auctions a ON b.auction = a.id
GROUP BY a.category HAVING count(DISTINCT b.bidder) >= 1
"""


# ---------------------------------------------------------------- latest bid
def latest_bid_per_auction(bids: DataFrame) -> DataFrame:
    """Latest bid by event time; ties by arrival, then price, then smallest bidder."""
    order = F.struct(micros("dateTime"), micros("arrival"), F.col("price"), -F.col("bidder"))
    g = bids.groupBy("auction").agg(F.max_by(F.struct("bidder", "price", "dateTime"), order).alias("w"))
    return g.select("auction", "w.bidder", "w.price", "w.dateTime")


def latest_bid_per_auction_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_bid_per_auction(read_table(spark, folder, "bids"))


LATEST_BID_PER_AUCTION_SQL = """
SELECT auction, bidder, price, dateTime FROM (
  SELECT *, row_number() OVER (PARTITION BY auction
     ORDER BY dateTime DESC, arrival DESC, price DESC, bidder ASC) AS rn FROM bids)
WHERE rn = 1
"""


# ---------------------------------------------------------------- bidder lists
def auction_bidder_lists(bids: DataFrame) -> DataFrame:
    """Per auction: all distinct-bid prices sorted, and distinct bidders as text."""
    g = distinct_rows(bids).groupBy("auction").agg(
        F.array_sort(F.collect_list("price")).alias("prices"),
        F.array_join(F.array_sort(F.collect_set("bidder")).cast("array<string>"), ",").alias("bidders"),
    )
    return g.select("auction", "prices", "bidders", F.size("prices").cast("bigint").alias("bid_count"))


def auction_bidder_lists_job(spark: SparkSession, folder: str) -> DataFrame:
    return auction_bidder_lists(read_table(spark, folder, "bids"))


AUCTION_BIDDER_LISTS_SQL = """
SELECT auction, list_sort(list(price)) AS prices,
       array_to_string(list_sort(list(DISTINCT bidder)), ',') AS bidders, count(*) AS bid_count
FROM (SELECT DISTINCT * FROM bids) GROUP BY auction
"""


# ---------------------------------------------------------------- top bids per auction
def top_bids_per_auction(bids: DataFrame, n: int = 3) -> DataFrame:
    w = Window.partitionBy("auction").orderBy(
        F.col("price").desc(), F.col("dateTime").asc(), F.col("bidder").asc()
    )
    r = distinct_rows(bids).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return r.select("auction", "rank", "bidder", "price", "dateTime")


def top_bids_per_auction_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_bids_per_auction(read_table(spark, folder, "bids"))


TOP_BIDS_PER_AUCTION_SQL = """
SELECT auction, rank::INTEGER AS rank, bidder, price, dateTime FROM (
  SELECT *, row_number() OVER (PARTITION BY auction ORDER BY price DESC, dateTime, bidder) AS rank
  FROM (SELECT DISTINCT * FROM bids)) WHERE rank <= 3
"""


# ---------------------------------------------------------------- top auctions
def top_auctions_by_bid_count(bids: DataFrame, n: int = 10) -> DataFrame:
    """Global top ``n``: counts are aggregated first, then a bounded take-ordered."""
    c = distinct_rows(bids).groupBy("auction").agg(F.count("*").alias("bids"))
    top = c.orderBy(F.col("bids").desc(), F.col("auction").asc()).limit(n)
    w = Window.orderBy(F.col("bids").desc(), F.col("auction").asc())
    return top.select(F.row_number().over(w).alias("rank"), "auction", "bids")


def top_auctions_by_bid_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_auctions_by_bid_count(read_table(spark, folder, "bids"))


TOP_AUCTIONS_BY_BID_COUNT_SQL = """
SELECT rank::INTEGER AS rank, auction, bids FROM (
  SELECT auction, count(*) AS bids, row_number() OVER (ORDER BY count(*) DESC, auction) AS rank
  FROM (SELECT DISTINCT * FROM bids) GROUP BY auction) WHERE rank <= 10
"""


# ---------------------------------------------------------------- revenue rollup
def revenue_rollup_by_category_state(auctions: DataFrame, bids: DataFrame, people: DataFrame) -> DataFrame:
    w = winners(auctions, bids)
    p = people.select(F.col("id").alias("__pid"), F.upper(F.trim("state")).alias("seller_state"))
    j = w.join(p, w.seller == p.__pid, "left")
    g = j.rollup("category", "seller_state").agg(
        (F.grouping("category") + F.grouping("seller_state")).cast("int").alias("level"),
        F.count("*").alias("auctions"),
        F.sum("price").alias("revenue"),
    )
    return g.select("category", "seller_state", "level", "auctions", "revenue")


def revenue_rollup_by_category_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_rollup_by_category_state(
        read_table(spark, folder, "auctions"), read_table(spark, folder, "bids"),
        read_table(spark, folder, "people"),
    )


REVENUE_ROLLUP_BY_CATEGORY_STATE_SQL = f"""
WITH {WINNERS_CTE},
j AS (SELECT w.category, upper(trim(p.state)) AS seller_state, w.price
      FROM winners w LEFT JOIN people p ON w.seller = p.id)
SELECT category, seller_state, (grouping(category) + grouping(seller_state))::INTEGER AS level,
       count(*) AS auctions, sum(price)::BIGINT AS revenue
FROM j GROUP BY ROLLUP (category, seller_state)
"""


# ---------------------------------------------------------------- seller rank within state
def seller_rank_within_state(auctions: DataFrame, bids: DataFrame, people: DataFrame) -> DataFrame:
    """Bid volume per seller, ranked within the seller's state.

    Volume is summed per auction before the join, so a hot auction is one
    row by the time it meets the auctions table.
    """
    per_auction = distinct_rows(bids).groupBy("auction").agg(F.sum("price").alias("v"))
    a = auctions.select(F.col("id").alias("auction"), "seller")
    per_seller = per_auction.join(a, "auction").groupBy("seller").agg(F.sum("v").alias("volume"))
    p = people.select(F.col("id").alias("seller"), F.upper(F.trim("state")).alias("state"))
    j = per_seller.join(p, "seller")
    ws = Window.partitionBy("state")
    return j.select(
        "state", "seller", "volume",
        F.sum("volume").over(ws).alias("state_volume"),
        F.rank().over(ws.orderBy(F.col("volume").desc())).alias("rank"),
    )


def seller_rank_within_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return seller_rank_within_state(
        read_table(spark, folder, "auctions"), read_table(spark, folder, "bids"),
        read_table(spark, folder, "people"),
    )


SELLER_RANK_WITHIN_STATE_SQL = """
WITH v AS (
  SELECT a.seller, sum(b.price)::BIGINT AS volume
  FROM (SELECT DISTINCT * FROM bids) b JOIN auctions a ON b.auction = a.id GROUP BY a.seller),
j AS (SELECT upper(trim(p.state)) AS state, v.seller, v.volume FROM v JOIN people p ON v.seller = p.id)
SELECT state, seller, volume, (sum(volume) OVER (PARTITION BY state))::BIGINT AS state_volume,
       (rank() OVER (PARTITION BY state ORDER BY volume DESC))::INTEGER AS rank
FROM j
"""


# ---------------------------------------------------------------- price ladder
def auction_price_ladder(bids: DataFrame, bucket_us: int = HOUR) -> DataFrame:
    """Running highest price per auction, and whether each bid raised it.

    The running maximum is a bucketed two-level scan, so a hot auction is
    spread over its event-time buckets.
    """
    b = distinct_bids(bids)
    order = [F.col("dateTime"), F.col("bidder"), F.col("price")]
    bucket = F.floor(micros("dateTime") / F.lit(bucket_us))
    r = running(
        b, ["auction"], order, bucket,
        [
            Prefix("running_max", "max", F.col("price")),
            Prefix("__before", "max", F.col("price"), inclusive=False),
        ],
    )
    return r.select(
        "auction", "bidder", "price", "dateTime", "running_max",
        (F.col("__before").isNull() | (F.col("price") > F.col("__before"))).alias("raised"),
    )


def auction_price_ladder_job(spark: SparkSession, folder: str) -> DataFrame:
    return auction_price_ladder(read_table(spark, folder, "bids"))


AUCTION_PRICE_LADDER_SQL = """
WITH b AS (SELECT DISTINCT auction, bidder, price, dateTime FROM bids),
r AS (SELECT *,
  max(price) OVER (PARTITION BY auction ORDER BY dateTime, bidder, price
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_max,
  max(price) OVER (PARTITION BY auction ORDER BY dateTime, bidder, price
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM b)
SELECT auction, bidder, price, dateTime, running_max, (before IS NULL OR price > before) AS raised FROM r
"""


# ---------------------------------------------------------------- auctions without bids
def auctions_without_bids(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    bid_auctions = bids.select(F.col("auction").alias("id")).distinct().withColumn("has_bid", F.lit(True))
    a = auctions.select("id", "seller", "category", "reserve").join(bid_auctions, "id", "left")
    a = a.withColumn("has_bid", F.coalesce("has_bid", F.lit(False)))
    sellers = a.groupBy("seller").agg((~F.max("has_bid")).alias("seller_all_unbid"))
    return (
        a.where(~F.col("has_bid"))
        .join(sellers, "seller")
        .select("id", "seller", "category", "reserve", "seller_all_unbid")
    )


def auctions_without_bids_job(spark: SparkSession, folder: str) -> DataFrame:
    return auctions_without_bids(read_table(spark, folder, "auctions"), read_table(spark, folder, "bids"))


AUCTIONS_WITHOUT_BIDS_SQL = """
WITH a AS (SELECT id, seller, category, reserve,
                  id IN (SELECT auction FROM bids) AS has_bid FROM auctions),
s AS (SELECT seller, NOT bool_or(has_bid) AS seller_all_unbid FROM a GROUP BY seller)
SELECT a.id, a.seller, a.category, a.reserve, s.seller_all_unbid
FROM a JOIN s USING (seller) WHERE NOT a.has_bid
"""


# ---------------------------------------------------------------- above category average
def auctions_above_category_average(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    m = bids.groupBy("auction").agg(F.max("price").alias("max_price"))
    a = auctions.select("id", "category")
    j = m.join(a, m.auction == a.id).select("id", "category", "max_price")
    avg = j.groupBy("category").agg(F.avg("max_price").alias("category_avg"))
    return j.join(avg, "category").where(F.col("max_price") > F.col("category_avg")).select(
        "id", "category", "max_price", "category_avg"
    )


def auctions_above_category_average_job(spark: SparkSession, folder: str) -> DataFrame:
    return auctions_above_category_average(
        read_table(spark, folder, "auctions"), read_table(spark, folder, "bids")
    )


AUCTIONS_ABOVE_CATEGORY_AVERAGE_SQL = """
WITH m AS (SELECT a.id, a.category, max(b.price) AS max_price
           FROM bids b JOIN auctions a ON b.auction = a.id GROUP BY a.id, a.category),
c AS (SELECT *, avg(max_price) OVER (PARTITION BY category) AS category_avg FROM m)
SELECT id, category, max_price, category_avg FROM c WHERE max_price > category_avg
"""


# ---------------------------------------------------------------- hourly vs daily mean
def hourly_bids_vs_daily_mean(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """Hourly counts beside the day's mean hourly count (the day window as a side input).

    The day holding an hour's last instant is the day of its start, so the
    side value is a window sum over at most 24 hourly rows per category-day.
    """
    b = _category_of(distinct_rows(bids), auctions, "left")
    h = b.groupBy("category", fixed_window_start("dateTime", HOUR).alias("hour_start")).agg(
        F.count("*").alias("bids")
    )
    day = fixed_window_start(add_micros("hour_start", HOUR - 1), DAY)
    h = h.withColumn("__day", day)
    day_mean = F.sum("bids").over(Window.partitionBy("category", "__day")) / F.lit(24.0)
    h = h.withColumn("day_mean", day_mean)
    return h.select("category", "hour_start", "bids", "day_mean", (F.col("bids") / F.col("day_mean")).alias("ratio"))


def hourly_bids_vs_daily_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_bids_vs_daily_mean(read_table(spark, folder, "bids"), read_table(spark, folder, "auctions"))


HOURLY_BIDS_VS_DAILY_MEAN_SQL = f"""
WITH b AS (SELECT a.category, {window_start_sql('b.dateTime', HOUR)} AS hour_start
           FROM (SELECT DISTINCT * FROM bids) b LEFT JOIN auctions a ON b.auction = a.id),
h AS (SELECT category, hour_start, count(*) AS bids FROM b GROUP BY ALL),
d AS (SELECT *, (sum(bids) OVER (PARTITION BY category, {window_start_sql('hour_start', DAY)})) / 24.0 AS day_mean FROM h)
SELECT category, hour_start, bids, day_mean, bids / day_mean AS ratio FROM d
"""


# ---------------------------------------------------------------- zero-filled hourly counts
def hourly_bid_counts_zero_filled(bids: DataFrame) -> DataFrame:
    """Hourly counts for every hour between the first and last bid, zeros included.

    The calendar is generated from the min/max aggregate inside the plan;
    its size is the span in hours, independent of the bid volume.
    """
    b = distinct_rows(bids).withColumn("hour_start", fixed_window_start("dateTime", HOUR))
    stats = b.groupBy("hour_start").agg(
        F.count("*").alias("bids"), F.countDistinct("bidder").alias("bidders"), F.sum("price").alias("revenue")
    )
    span = b.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    cal = span.select(
        F.explode(F.sequence(micros("lo"), micros("hi"), F.lit(HOUR))).alias("us")
    ).select(F.timestamp_micros("us").alias("hour_start"))
    j = cal.join(stats, "hour_start", "left")
    return j.select(
        "hour_start",
        F.coalesce("bids", F.lit(0)).alias("bids"),
        F.coalesce("bidders", F.lit(0)).alias("bidders"),
        F.coalesce("revenue", F.lit(0)).alias("revenue"),
    )


def hourly_bid_counts_zero_filled_job(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_bid_counts_zero_filled(read_table(spark, folder, "bids"))


HOURLY_BID_COUNTS_ZERO_FILLED_SQL = f"""
WITH b AS (SELECT DISTINCT *, {window_start_sql('dateTime', HOUR)} AS hour_start FROM bids),
s AS (SELECT hour_start, count(*) AS bids, count(DISTINCT bidder) AS bidders, sum(price)::BIGINT AS revenue
      FROM b GROUP BY hour_start),
cal AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM b)
SELECT cal.hour_start, coalesce(bids, 0) AS bids, coalesce(bidders, 0) AS bidders,
       coalesce(revenue, 0)::BIGINT AS revenue
FROM cal LEFT JOIN s USING (hour_start)
"""


# ---------------------------------------------------------------- weekday pivot
_WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def category_weekday_pivot(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """Bid counts per category with one column per UTC weekday (conditional aggregation)."""
    b = _category_of(distinct_rows(bids), auctions).withColumn("__dow", iso_weekday("dateTime"))
    cols = [F.count(F.when(F.col("__dow") == i + 1, 1)).alias(d) for i, d in enumerate(_WEEKDAYS)]
    return b.groupBy("category").agg(*cols, F.count("*").alias("total"))


def category_weekday_pivot_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_weekday_pivot(read_table(spark, folder, "bids"), read_table(spark, folder, "auctions"))


CATEGORY_WEEKDAY_PIVOT_SQL = """
WITH b AS (SELECT a.category, isodow(b.dateTime) AS d
           FROM (SELECT DISTINCT * FROM bids) b JOIN auctions a ON b.auction = a.id)
SELECT category,
  count(*) FILTER (WHERE d = 1) AS mon, count(*) FILTER (WHERE d = 2) AS tue,
  count(*) FILTER (WHERE d = 3) AS wed, count(*) FILTER (WHERE d = 4) AS thu,
  count(*) FILTER (WHERE d = 5) AS fri, count(*) FILTER (WHERE d = 6) AS sat,
  count(*) FILTER (WHERE d = 7) AS sun, count(*) AS total
FROM b GROUP BY category
"""


# ---------------------------------------------------------------- weekly retention
def weekly_bidder_retention(bids: DataFrame) -> DataFrame:
    """Returning, new and churned bidders week over week (weeks start Monday UTC).

    Works on the distinct (bidder, week) pairs: the self-join on bidder has at
    most one row per bidder and week on each side, so no key is hot.
    """
    pairs = bids.select("bidder", week_start_monday("dateTime").alias("week_start")).distinct()
    prev = pairs.select("bidder", add_micros("week_start", 7 * DAY).alias("week_start")).withColumn(
        "was", F.lit(1)
    )
    cur = pairs.join(prev, ["bidder", "week_start"], "left").groupBy("week_start").agg(
        F.count("*").alias("bidders"), F.count("was").alias("returning")
    )
    span = pairs.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    cal = span.select(
        F.explode(F.sequence(micros("lo"), micros("hi"), F.lit(7 * DAY))).alias("us")
    ).select(F.timestamp_micros("us").alias("week_start"))
    w = cal.join(cur, "week_start", "left").fillna(0, ["bidders", "returning"])
    prev_bidders = F.lag("bidders", 1, 0).over(Window.orderBy("week_start"))
    return w.select(
        "week_start", "bidders", "returning",
        (F.col("bidders") - F.col("returning")).alias("new"),
        (prev_bidders - F.col("returning")).alias("churned"),
    )


def weekly_bidder_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_bidder_retention(read_table(spark, folder, "bids"))


WEEKLY_BIDDER_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT bidder, date_trunc('week', dateTime AT TIME ZONE 'UTC') AS wk FROM bids),
cal AS (SELECT unnest(generate_series(min(wk), max(wk), INTERVAL 7 DAY)) AS wk FROM p),
c AS (SELECT cal.wk,
        (SELECT count(*) FROM p WHERE p.wk = cal.wk) AS bidders,
        (SELECT count(*) FROM p JOIN p q ON p.bidder = q.bidder AND q.wk = p.wk - INTERVAL 7 DAY
          WHERE p.wk = cal.wk) AS ret
      FROM cal)
SELECT (wk AT TIME ZONE 'UTC') AS week_start, bidders, ret AS "returning", bidders - ret AS new,
       coalesce(lag(bidders) OVER (ORDER BY wk), 0) - ret AS churned
FROM c
"""


# ---------------------------------------------------------------- quality checks
CHECK_NAMES = [
    "duplicate_row", "unknown_auction", "unknown_bidder", "outside_auction_time",
    "below_initial_bid", "arrival_before_event", "late_over_1h",
]


def bid_quality_checks(bids: DataFrame, auctions: DataFrame, people: DataFrame) -> DataFrame:
    """Violations per data-quality check, all seven computed in one aggregate pass."""
    a = auctions.select(
        F.col("id").alias("__aid"), F.col("dateTime").alias("__a_start"),
        F.col("expires").alias("__a_end"), F.col("initialBid").alias("__init"),
    )
    p = people.select(F.col("id").alias("__pid")).distinct()
    j = bids.join(a, bids.auction == a.__aid, "left").join(p, bids.bidder == p.__pid, "left")
    known = F.col("__aid").isNotNull()
    flags = {
        "unknown_auction": ~known,
        "unknown_bidder": F.col("__pid").isNull(),
        "outside_auction_time": known & ((F.col("dateTime") < F.col("__a_start")) | (F.col("dateTime") >= F.col("__a_end"))),
        "below_initial_bid": known & (F.col("price") < F.col("__init")),
        "arrival_before_event": F.col("arrival") < F.col("dateTime"),
        "late_over_1h": F.col("arrival") > add_micros("dateTime", HOUR),
    }
    totals = j.agg(
        F.count("*").alias("rows"),
        *[F.count(F.when(c, 1)).alias(n) for n, c in flags.items()],
    )
    distinct_count = bids.distinct().agg(F.count("*")).scalar()
    t = totals.withColumn("duplicate_row", F.col("rows") - distinct_count)
    stack = ", ".join(f"'{n}', `{n}`" for n in CHECK_NAMES)
    return t.selectExpr(f"stack({len(CHECK_NAMES)}, {stack}) AS (check_name, violations)", "rows")


def bid_quality_checks_with_metrics(bids: DataFrame, auctions: DataFrame, people: DataFrame):
    """The checks plus an observation publishing the same counts as job metrics."""
    obs = Observation("bid_quality")
    checks = bid_quality_checks(bids, auctions, people)
    observed = checks.observe(obs, *[F.sum(F.when(F.col("check_name") == n, F.col("violations"))).alias(n) for n in CHECK_NAMES])
    return observed, obs


def enforce_thresholds(checks: DataFrame, thresholds: dict[str, int]) -> None:
    """Fail the run when a configured check has more violations than allowed."""
    over = checks.where(
        F.col("check_name").isin(*thresholds)
        & (F.col("violations") > F.create_map(*[x for k, v in thresholds.items() for x in (F.lit(k), F.lit(v))])[F.col("check_name")])
    ).collect()
    if over:
        detail = ", ".join(f"{r.check_name}={r.violations}" for r in over)
        raise ValueError(f"data-quality thresholds exceeded: {detail}")


def bid_quality_checks_job(spark: SparkSession, folder: str) -> DataFrame:
    return bid_quality_checks(
        read_table(spark, folder, "bids"), read_table(spark, folder, "auctions"),
        read_table(spark, folder, "people"),
    )


BID_QUALITY_CHECKS_SQL = """
WITH j AS (
  SELECT b.*, a.id AS aid, a.dateTime AS a_start, a.expires AS a_end, a.initialBid,
         b.bidder IN (SELECT id FROM people) AS known_bidder
  FROM bids b LEFT JOIN auctions a ON b.auction = a.id),
t AS (SELECT count(*) AS rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bids)) AS duplicate_row,
  count(*) FILTER (WHERE aid IS NULL) AS unknown_auction,
  count(*) FILTER (WHERE NOT known_bidder) AS unknown_bidder,
  count(*) FILTER (WHERE aid IS NOT NULL AND (dateTime < a_start OR dateTime >= a_end)) AS outside_auction_time,
  count(*) FILTER (WHERE aid IS NOT NULL AND price < initialBid) AS below_initial_bid,
  count(*) FILTER (WHERE arrival < dateTime) AS arrival_before_event,
  count(*) FILTER (WHERE arrival > dateTime + INTERVAL 1 HOUR) AS late_over_1h
  FROM j)
SELECT check_name, violations, rows FROM (
  UNPIVOT t ON duplicate_row, unknown_auction, unknown_bidder, outside_auction_time,
              below_initial_bid, arrival_before_event, late_over_1h
  INTO NAME check_name VALUE violations)
"""


# ---------------------------------------------------------------- inter-bid gaps
def bidder_inter_bid_gaps(bids: DataFrame, bucket_us: int = HOUR) -> DataFrame:
    """Time since each bidder's previous distinct bid, in (dateTime, auction, price) order.

    The previous bid is the exclusive running maximum of the order key as a
    struct, computed with the bucketed scan so a hot bidder is spread out.
    """
    b = distinct_bids(bids)
    key = F.struct(F.col("dateTime").alias("t"), F.col("auction").alias("a"), F.col("price").alias("p"))
    r = running(
        b, ["bidder"], [F.col("dateTime"), F.col("auction"), F.col("price")],
        F.floor(micros("dateTime") / F.lit(bucket_us)),
        [Prefix("__prev", "max", key, inclusive=False)],
    )
    return r.select(
        "bidder", "auction", "price", "dateTime",
        seconds_between(F.col("dateTime"), F.col("__prev.t")).alias("gap_sec"),
        F.when(F.col("__prev").isNotNull(), F.col("__prev.a") == F.col("auction")).alias("same_auction"),
    )


def bidder_inter_bid_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return bidder_inter_bid_gaps(read_table(spark, folder, "bids"))


BIDDER_INTER_BID_GAPS_SQL = """
WITH b AS (SELECT DISTINCT auction, bidder, price, dateTime FROM bids),
l AS (SELECT *, lag(dateTime) OVER w AS pt, lag(auction) OVER w AS pa FROM b
      WINDOW w AS (PARTITION BY bidder ORDER BY dateTime, auction, price))
SELECT bidder, auction, price, dateTime, (epoch_us(dateTime) - epoch_us(pt)) / 1e6 AS gap_sec,
       CASE WHEN pt IS NULL THEN NULL ELSE pa = auction END AS same_auction
FROM l
"""


# ---------------------------------------------------------------- bidder sessions
def bidder_sessions(bids: DataFrame, gap_us: int = 10 * MINUTE) -> DataFrame:
    b = distinct_rows(bids).select("bidder", "auction", "price", "dateTime")
    s = with_session_start(b, ["bidder"], "dateTime", gap_us, bucket_us=max(gap_us, HOUR))
    g = s.groupBy("bidder", "session_start").agg(
        F.max("dateTime").alias("__last"),
        F.count("*").alias("bids"),
        F.countDistinct("auction").alias("auctions"),
        F.sum("price").alias("total_price"),
    )
    return g.select(
        "bidder", "session_start", add_micros("__last", gap_us).alias("session_end"),
        "bids", "auctions", "total_price",
    )


def bidder_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    return bidder_sessions(read_table(spark, folder, "bids"))


BIDDER_SESSIONS_SQL = """
WITH b AS (SELECT DISTINCT * FROM bids),
l AS (SELECT *, CASE WHEN lag(dateTime) OVER w IS NULL
                       OR dateTime >= lag(dateTime) OVER w + INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS st
      FROM b WINDOW w AS (PARTITION BY bidder ORDER BY dateTime)),
s AS (SELECT *, sum(st) OVER (PARTITION BY bidder ORDER BY dateTime, st DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM l)
SELECT bidder, min(dateTime) AS session_start, max(dateTime) + INTERVAL 10 MINUTE AS session_end,
       count(*) AS bids, count(DISTINCT auction) AS auctions, sum(price)::BIGINT AS total_price
FROM s GROUP BY bidder, sid
"""


# ---------------------------------------------------------------- auction close summary
def auction_close_summary(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Bids within each auction's time, counted; auctions without one keep zeros.

    Only the counts are joined outward.  Bids meet their auction in an inner
    join followed by a rebalance, so that a hot auction can be split, and are
    reduced per bidder before they meet per auction.
    """
    a = auctions.select(F.col("id").alias("auction"), "seller", "expires", "reserve", F.col("dateTime").alias("__start"))
    b = distinct_rows(bids).select(F.col("auction").alias("__bid_auction"), "bidder", "price", F.col("dateTime").alias("__t"))
    spans = a.select("auction", "__start", "expires").distinct()
    inside = b.join(spans, (b.__bid_auction == spans.auction) & (b.__t >= spans.__start) & (b.__t < spans.expires))
    counts = inside.hint("rebalance").groupBy("auction", "__start", "expires").agg(
        F.count("*").alias("bids"), F.countDistinct("bidder").alias("bidders"), F.max("price").alias("top_price")
    )
    g = a.join(counts, ["auction", "__start", "expires"], "left").fillna(0, ["bids", "bidders"])
    return g.select(
        "auction", "seller", "expires", "bids", "bidders", "top_price",
        F.coalesce(F.col("top_price") >= F.col("reserve"), F.lit(False)).alias("met_reserve"),
    )


def auction_close_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return auction_close_summary(read_table(spark, folder, "auctions"), read_table(spark, folder, "bids"))


AUCTION_CLOSE_SUMMARY_SQL = """
SELECT a.id AS auction, a.seller, a.expires, count(b.auction) AS bids, count(DISTINCT b.bidder) AS bidders,
       max(b.price) AS top_price, coalesce(max(b.price) >= a.reserve, false) AS met_reserve
FROM auctions a LEFT JOIN (SELECT DISTINCT * FROM bids) b
  ON b.auction = a.id AND b.dateTime >= a.dateTime AND b.dateTime < a.expires
GROUP BY a.id, a.seller, a.expires, a.reserve
"""


# ---------------------------------------------------------------- event log
def auction_site_event_log(people: DataFrame, auctions: DataFrame, bids: DataFrame, ordered: bool = True) -> DataFrame:
    """One log of all three streams; ``ordered`` range-sorts it by event time."""
    nul = F.lit(None).cast("bigint")
    p = people.select(F.lit("person").alias("kind"), F.col("dateTime").alias("event_time"), "arrival",
                      "id", nul.alias("actor"), nul.alias("amount"))
    a = auctions.select(F.lit("auction").alias("kind"), F.col("dateTime").alias("event_time"), "arrival",
                        "id", F.col("seller").alias("actor"), F.col("reserve").alias("amount"))
    b = bids.select(F.lit("bid").alias("kind"), F.col("dateTime").alias("event_time"), "arrival",
                    F.col("auction").alias("id"), F.col("bidder").alias("actor"), F.col("price").alias("amount"))
    log = p.unionByName(a).unionByName(b)
    return log.orderBy("event_time") if ordered and not log.isStreaming else log


def auction_site_event_log_job(spark: SparkSession, folder: str) -> DataFrame:
    return auction_site_event_log(
        read_table(spark, folder, "people"), read_table(spark, folder, "auctions"),
        read_table(spark, folder, "bids"),
    )


AUCTION_SITE_EVENT_LOG_SQL = """
SELECT 'person' AS kind, dateTime AS event_time, arrival, id, NULL::BIGINT AS actor, NULL::BIGINT AS amount FROM people
UNION ALL SELECT 'auction', dateTime, arrival, id, seller, reserve FROM auctions
UNION ALL SELECT 'bid', dateTime, arrival, auction, bidder, price FROM bids
"""


# ---------------------------------------------------------------- price-rise patterns
def bid_price_rise_patterns(bids: DataFrame, min_rises: int = 3, bucket_us: int = DAY) -> DataFrame:
    """Runs of at least ``min_rises`` consecutive raises on an auction that end in a price drop.

    Rows are ordered by dateTime, bidder, price (arrival and extra only break
    ties between otherwise equal distinct rows).
    """
    b = distinct_rows(bids)
    return rise_then_drop(
        b, "auction", ["dateTime", "bidder", "price", "arrival", "extra"], "dateTime", "price",
        F.floor(micros("dateTime") / F.lit(bucket_us)), min_rises,
    )


def bid_price_rise_patterns_job(spark: SparkSession, folder: str) -> DataFrame:
    return bid_price_rise_patterns(read_table(spark, folder, "bids"))


# ---------------------------------------------------------------- session counts with early firing
def bidder_session_counts_early_firing(bids: DataFrame, gap_us: int = 10 * MINUTE, n: int = 10) -> DataFrame:
    """Bid counts per bidder session, one accumulating pane each time n more bids arrive.

    Sessions come from the gap-session operator; the panes of an 'every n
    elements' trigger follow from each session's total, so no session's rows
    are gathered anywhere.
    """
    b = distinct_rows(bids).select("bidder", "dateTime")
    s = with_session_start(b, ["bidder"], "dateTime", gap_us, bucket_us=max(gap_us, HOUR))
    totals = s.groupBy("bidder", "session_start").agg(F.count("*").alias("__total"), F.max("dateTime").alias("__last"))
    p = count_panes(totals, "__total", n, accumulating=True)
    return p.select(
        "bidder", "session_start", add_micros("__last", gap_us).alias("session_end"),
        "pane_index", "is_last", F.col("count").alias("bids"),
    )


def bidder_session_counts_early_firing_job(spark: SparkSession, folder: str) -> DataFrame:
    return bidder_session_counts_early_firing(read_table(spark, folder, "bids"))


BIDDER_SESSION_COUNTS_EARLY_FIRING_SQL = """
WITH b AS (SELECT DISTINCT * FROM bids),
l AS (SELECT *, CASE WHEN lag(dateTime) OVER w IS NULL
                       OR dateTime >= lag(dateTime) OVER w + INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS st
      FROM b WINDOW w AS (PARTITION BY bidder ORDER BY dateTime)),
s AS (SELECT *, sum(st) OVER (PARTITION BY bidder ORDER BY dateTime, st DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM l),
r AS (SELECT bidder, sid, dateTime,
             row_number() OVER (PARTITION BY bidder, sid ORDER BY dateTime) AS rk,
             min(dateTime) OVER (PARTITION BY bidder, sid) AS session_start,
             max(dateTime) OVER (PARTITION BY bidder, sid) + INTERVAL 10 MINUTE AS session_end FROM s),
p AS (SELECT bidder, session_start, session_end, (rk - 1) // 10 AS pane_index, max(rk) AS bids FROM r GROUP BY ALL)
SELECT bidder, session_start, session_end, pane_index,
       pane_index = max(pane_index) OVER (PARTITION BY bidder, session_start) AS is_last, bids
FROM p
"""
