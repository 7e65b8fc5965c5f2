"""Page-edit jobs: calendar-month counts, anonymous networks and top editing sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.time import DAY, HOUR, add_micros, fixed_window_start, month_start, next_month_start
from tessera.operators.sessions import with_session_start
from tessera.sources.tables import read_table


# ---------------------------------------------------------------- monthly counts
def contributor_kind() -> F.Column:
    user = F.col("contributor_username")
    return (
        F.when(user.isNull(), F.lit("anonymous"))
        .when(user.endswith("Bot"), F.lit("bot"))
        .otherwise(F.lit("registered"))
    )


def wiki_monthly_edit_counts(edits: DataFrame) -> DataFrame:
    """Edits per calendar month (windows of unequal length) and contributor kind."""
    e = edits.select(
        month_start("rev_time").alias("month_start"),
        next_month_start("rev_time").alias("month_end"),
        contributor_kind().alias("kind"),
        F.coalesce("contributor_username", "contributor_ip").alias("who"),
        "is_minor",
    )
    return e.groupBy("month_start", "month_end", "kind").agg(
        F.count("*").alias("edits"),
        F.countDistinct("who").alias("contributors"),
        F.avg(F.col("is_minor").cast("double")).alias("minor_share"),
    )


def wiki_monthly_edit_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return wiki_monthly_edit_counts(read_table(spark, folder, "wiki_edits"))


WIKI_MONTHLY_EDIT_COUNTS_SQL = """
WITH e AS (
  SELECT date_trunc('month', rev_time AT TIME ZONE 'UTC') AS m,
         CASE WHEN contributor_username IS NULL THEN 'anonymous'
              WHEN suffix(contributor_username, 'Bot') THEN 'bot' ELSE 'registered' END AS kind,
         coalesce(contributor_username, contributor_ip) AS who, is_minor
  FROM wiki_edits)
SELECT (m AT TIME ZONE 'UTC') AS month_start, ((m + INTERVAL 1 MONTH) AT TIME ZONE 'UTC') AS month_end, kind,
       count(*) AS edits, count(DISTINCT who) AS contributors, avg(is_minor::DOUBLE) AS minor_share
FROM e GROUP BY ALL
"""


# ---------------------------------------------------------------- anonymous networks
_IPV4 = r"^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$"


def classify_ip(ip: F.Column) -> tuple[F.Column, F.Column]:
    """(family, network) of an address text: IPv4 /24 prefix, IPv6 prefix, or invalid."""
    parts = [F.regexp_extract(ip, _IPV4, i) for i in range(1, 5)]
    is_v4 = ip.rlike(_IPV4)
    for p in parts:
        is_v4 = is_v4 & (F.length(p) <= 3) & (p.try_cast("int") <= 255)
    v6_prefix = F.when(
        ip.contains("::"), F.substring_index(ip, "::", 1)
    ).otherwise(F.array_join(F.slice(F.split(ip, ":"), 1, 4), ":"))
    family = F.when(is_v4, F.lit("ipv4")).when(ip.contains(":"), F.lit("ipv6")).otherwise(F.lit("invalid"))
    network = (
        F.when(is_v4, F.concat_ws(".", *parts[:3]))
        .when(ip.contains(":"), F.lower(v6_prefix))
    )
    return family, network


def wiki_anonymous_edit_networks(edits: DataFrame) -> DataFrame:
    e = edits.where(F.col("contributor_ip").isNotNull())
    family, network = classify_ip(F.col("contributor_ip"))
    e = e.select(family.alias("family"), network.alias("network"), "contributor_ip")
    return e.groupBy("family", "network").agg(
        F.count("*").alias("edits"), F.countDistinct("contributor_ip").alias("addresses")
    )


def wiki_anonymous_edit_networks_job(spark: SparkSession, folder: str) -> DataFrame:
    return wiki_anonymous_edit_networks(read_table(spark, folder, "wiki_edits"))


WIKI_ANONYMOUS_EDIT_NETWORKS_SQL = r"""
WITH e AS (
  SELECT contributor_ip AS ip,
         regexp_full_match(contributor_ip, '([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})')
           AND list_max(list_transform(string_split(contributor_ip, '.'), lambda x: TRY_CAST(x AS INTEGER))) <= 255 AS v4
  FROM wiki_edits WHERE contributor_ip IS NOT NULL)
SELECT CASE WHEN v4 THEN 'ipv4' WHEN contains(ip, ':') THEN 'ipv6' ELSE 'invalid' END AS family,
       CASE WHEN v4 THEN array_to_string(string_split(ip, '.')[1:3], '.')
            WHEN contains(ip, '::') THEN lower(string_split(ip, '::')[1])
            WHEN contains(ip, ':') THEN lower(array_to_string(string_split(ip, ':')[1:4], ':')) END AS network,
       count(*) AS edits, count(DISTINCT ip) AS addresses
FROM e GROUP BY ALL
"""


# ---------------------------------------------------------------- top sessions
def top_editor_sessions(
    edits: DataFrame, gap_us: int = HOUR, window_us: int = 30 * DAY, n: int = 10
) -> DataFrame:
    """The ``n`` sessions with most edits among those ending in each epoch-aligned window."""
    e = edits.where(F.col("contributor_username").isNotNull()).select(
        F.col("contributor_username").alias("user"), "rev_time"
    )
    s = with_session_start(e, ["user"], "rev_time", gap_us, bucket_us=DAY)
    sessions = s.groupBy("user", "session_start").agg(
        F.count("*").alias("edits"), F.max("rev_time").alias("__last")
    )
    sessions = sessions.withColumn("session_end", add_micros("__last", gap_us)).withColumn(
        "window_start", fixed_window_start(add_micros("session_end", -1), window_us)
    )
    w = Window.partitionBy("window_start").orderBy(
        F.col("edits").desc(), F.col("user").asc(), F.col("session_start").asc()
    )
    r = sessions.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return r.select("window_start", "rank", "user", "session_start", "session_end", "edits")


def top_editor_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_editor_sessions(read_table(spark, folder, "wiki_edits"))


TOP_EDITOR_SESSIONS_SQL = """
WITH e AS (SELECT contributor_username AS u, rev_time AS t FROM wiki_edits WHERE contributor_username IS NOT NULL),
l AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t >= lag(t) OVER w + INTERVAL 1 HOUR THEN 1 ELSE 0 END AS st
      FROM e WINDOW w AS (PARTITION BY u ORDER BY t)),
g AS (SELECT *, sum(st) OVER (PARTITION BY u ORDER BY t, st DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM l),
s AS (SELECT u, min(t) AS session_start, max(t) + INTERVAL 1 HOUR AS session_end, count(*) AS edits FROM g GROUP BY u, sid),
w AS (SELECT *, session_end - to_microseconds(((epoch_us(session_end) - 1) % 2592000000000 + 2592000000000) % 2592000000000) - INTERVAL 1 MICROSECOND AS window_start FROM s)
SELECT window_start, rank::INTEGER AS rank, u AS "user", session_start, session_end, edits FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY edits DESC, u, session_start) AS rank FROM w)
WHERE rank <= 10
"""
