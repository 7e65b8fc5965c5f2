"""Paths of users through a site, from its event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.row_patterns import match_rows
from tessera.sources.tables import read_table


def signup_purchase_funnel(events: DataFrame) -> DataFrame:
    """One row per path from a sign-up to a purchase with nothing but views and clicks in between.

    Events without user or time are left out, and repeated rows count once.
    """
    known = events.where("user_id IS NOT NULL AND ts IS NOT NULL").distinct()
    kind = F.col("event_type")
    rows = match_rows(
        known.select("user_id", "ts", "event_id", "event_type", "value"), ["user_id"], ["ts", "event_id", "event_type", "value"],
        "signup (view | click)* purchase", {name: kind == name for name in ("signup", "view", "click", "purchase")},
        bucket=F.to_date("ts"),
    )
    at = lambda column, name: F.max(F.when(F.col("matched_as") == name, F.col(column)))  # a match has one row of these names
    paths = rows.groupBy("user_id", "match").agg(
        at("event_id", "signup").alias("signup_event"), at("event_id", "purchase").alias("purchase_event"),
        (F.count("*") - 2).alias("steps"), F.count_if(F.col("matched_as") == "click").alias("clicks"),
        (F.max("ts") - F.min("ts")).cast("interval second").cast("decimal(18,6)").alias("taken"), at("value", "purchase").alias("purchase_value"),
    )
    return paths.select("user_id", "signup_event", "purchase_event", "steps", "clicks", F.floor("taken").cast("long").alias("seconds"), "purchase_value")


def signup_purchase_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    return signup_purchase_funnel(read_table(spark, folder, "events"))


SIGNUP_PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
n AS (SELECT *, row_number() OVER w AS k, count(*) FILTER (event_type = 'click') OVER w AS clicks_so_far FROM e
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id NULLS FIRST, event_type NULLS FIRST, value NULLS FIRST ROWS UNBOUNDED PRECEDING)),
stops AS (SELECT *, lag({'event': event_id, 'type': event_type, 'ts': ts, 'k': k, 'clicks': clicks_so_far}) OVER (PARTITION BY user_id ORDER BY k) AS last
          FROM n WHERE event_type IS NULL OR event_type NOT IN ('view', 'click'))
SELECT user_id, last.event AS signup_event, event_id AS purchase_event, k - last.k - 1 AS steps, clicks_so_far - last.clicks AS clicks,
       floor((epoch_us(ts) - epoch_us(last.ts)) / 1e6)::BIGINT AS seconds, value AS purchase_value
FROM stops WHERE event_type = 'purchase' AND last.type = 'signup'
"""
