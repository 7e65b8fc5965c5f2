"""Daily statements for sellers, issued only for days whose sales are complete.

The sales of a day are written first.  Once all of them are stored, a signal
follows: the day and how many sales it has.  Statements are made from days with a
signal that agrees with the table, so a writer that fails, or is still at work,
holds back its own days and no others.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import utc_date
from tessera.plans.common import winners
from tessera.session import scratch_path
from tessera.sources.tables import read_table

SALES = "auction bigint, seller bigint, price bigint, day date"


def daily_sales(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """The winning bid of each auction, on the UTC day on which the auction expired."""
    return winners(auctions, bids).select("auction", "seller", "price", utc_date("expires").alias("day"))


def store_sales(sales: DataFrame, path: str) -> None:
    """Write the days of ``sales`` to the table at ``path``; days written before are replaced, others stay."""
    rows = sales.select("auction", "seller", "price", "day").repartition("day", F.pmod("auction", F.lit(16)))
    rows.write.partitionBy("day").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def signal_complete(days: DataFrame, path: str) -> None:
    """Record that ``days`` (day, sales) have that many sales and no more to come; the latest signal of a day counts."""
    days.select("day", F.col("sales").cast("long"), F.current_timestamp().alias("at")).write.mode("append").parquet(path)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # nothing has been written yet
        return spark.createDataFrame([], schema)


def issue_statements(spark: SparkSession, sales: str, signals: str, statements: str) -> None:
    """Write the statements (seller, day, auctions, revenue) of all days that are complete; the others are left as they are."""
    stored = _read(spark, sales, SALES)
    promised = _read(spark, signals, "day date, sales long, at timestamp").groupBy("day").agg(F.max_by("sales", "at").alias("promised"))
    complete = stored.groupBy("day").agg(F.count("*").alias("found")).join(promised, "day").where("found = promised").select("day")
    rows = stored.join(complete, "day").groupBy("seller", "day").agg(F.count("*").alias("auctions"), F.sum("price").alias("revenue"))
    rows.write.partitionBy("day").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(statements)


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, "seller bigint, auctions bigint, revenue bigint, day date").select("seller", "day", "auctions", "revenue")


def daily_seller_statements_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store each day's sales, signal that they are complete, then issue the statements."""
    sales, signals, statements = (scratch_path(spark, f"seller-{name}") for name in ("sales", "signals", "statements"))
    store_sales(daily_sales(read_table(spark, folder, "auctions"), read_table(spark, folder, "bids")), sales)
    signal_complete(_read(spark, sales, SALES).groupBy("day").agg(F.count("*").alias("sales")), signals)
    issue_statements(spark, sales, signals, statements)
    return read_statements(spark, statements)


DAILY_SELLER_STATEMENTS_SQL = """
WITH valid AS (SELECT DISTINCT b.auction, b.bidder, b.price, b.dateTime, a.seller, a.expires FROM bids b JOIN auctions a ON b.auction = a.id
               WHERE b.dateTime >= a.dateTime AND b.dateTime < a.expires AND b.price >= a.reserve),
won AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY auction ORDER BY price DESC, dateTime, bidder) = 1)
SELECT seller, (expires AT TIME ZONE 'UTC')::DATE AS day, count(*) AS auctions, sum(price)::BIGINT AS revenue FROM won GROUP BY ALL
"""
