"""Streaming jobs: exactly-once ingest with dedup, game-line ingest with quarantine, stream enrichment.

Exactly once across restarts comes from two mechanisms: the file sink's
commit log (each micro-batch is committed once), and, where a batch must
also consult what is already stored, an idempotent ``foreachBatch`` whose
writes are a function of the batch and the stored table, so replaying a
batch after a crash adds nothing twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import from_millis, utc_date
from tessera.plans.auctions import currency_conversion
from tessera.plans.common import BID_KEY
from tessera.plans.game import parse_reason
from tessera.session import scratch_path
from tessera.sources.tables import SCHEMAS, read_table
from tessera.streaming.sources import drain_to_parquet, table_stream, watch_folder


# ---------------------------------------------------------------- stream-static enrichment
def enrich_bids_with_category(bids: DataFrame, auctions: DataFrame, categories: DataFrame) -> DataFrame:
    """Each bid with its auction's category and the category's name; nothing is dropped.

    Works on a streaming ``bids``: the joins are stream-static left joins.
    Spark broadcasts whichever table proves small.
    """
    a = auctions.select(F.col("id").alias("__aid"), "category")
    c = categories.select(F.col("id").alias("__cid"), F.col("name").alias("category_name"))
    j = bids.join(a, bids.auction == a.__aid, "left")
    j = j.join(c, j.category == c.__cid, "left")
    return j.select("auction", "bidder", "price", "dateTime", "category", "category_name")


def bids_stream_category_enrichment_job(spark: SparkSession, folder: str) -> DataFrame:
    stream = enrich_bids_with_category(
        table_stream(spark, folder, "bids"), read_table(spark, folder, "auctions"),
        read_table(spark, folder, "categories"),
    )
    out = scratch_path(spark, "bids_enriched")
    return drain_to_parquet(stream, f"{out}/data", f"{out}/checkpoint")


BIDS_STREAM_CATEGORY_ENRICHMENT_SQL = """
SELECT b.auction, b.bidder, b.price, b.dateTime, a.category, c.name AS category_name
FROM bids b LEFT JOIN auctions a ON b.auction = a.id LEFT JOIN categories c ON a.category = c.id
"""


def currency_conversion_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """The currency conversion run over bids read as a stream."""
    out = scratch_path(spark, "bids_in_euros")
    return drain_to_parquet(currency_conversion(table_stream(spark, folder, "bids")), f"{out}/data", f"{out}/checkpoint")


# ---------------------------------------------------------------- exactly-once bid ingest
def _stored(rows: DataFrame, table: str) -> DataFrame | None:
    """What ``table`` holds for the event dates of ``rows``; null before its first batch."""
    try:
        stored = rows.sparkSession.read.parquet(table)
    except AnalysisException:
        return None
    dates = [r.event_date for r in rows.select("event_date").distinct().collect()]  # a batch spans few days
    known = [d for d in dates if d is not None]
    return stored.where(F.col("event_date").isin(known) | F.col("event_date").isNull())


def ingest_bid_batch(batch: DataFrame, batch_id: int, table: str, metrics: str) -> None:
    """Append the batch's new distinct bids (earliest arrival per bid) and record batch metrics.

    Replaying a batch appends nothing twice, as stored bids are left out.  Each
    row keeps the id of the batch that brought it, so a replay counts the same
    new bids and duplicates as the first run.
    """
    first = F.min_by(F.struct("extra", "arrival"), F.struct("arrival", "extra"))
    b = batch.groupBy(*BID_KEY).agg(first.alias("__f")).select(
        *BID_KEY, "__f.extra", "__f.arrival", utc_date("dateTime").alias("event_date")
    )
    key, stored, before = [*BID_KEY, "event_date"], _stored(b, table), 0
    new = b
    if stored is not None:
        before = b.join(stored.where(F.col("batch_id") == batch_id), key, "left_semi").count()
        new = b.join(stored, key, "left_anti")
    new = new.withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
    added = new.count()
    if added:
        new.write.mode("append").partitionBy("event_date").parquet(table)
    new.unpersist()
    stats = batch.agg(F.count("*").alias("input_rows")).select(
        F.lit(batch_id).cast("long").alias("batch_id"), "input_rows",
        (F.col("input_rows") - F.lit(before + added)).alias("dropped_duplicates"),
    )
    stats.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(metrics)


def start_bid_ingest(spark: SparkSession, source: str, table: str, checkpoint: str, metrics: str,
                     max_files_per_trigger: int | None = None):
    """Watch ``source`` for bid files and keep ``table`` (partitioned by event_date) deduplicated."""
    stream = watch_folder(spark, source, SCHEMAS["bids"], "parquet", max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(lambda df, i: ingest_bid_batch(df, i, table, metrics))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_bid_ingest(spark: SparkSession, source: str, table: str, checkpoint: str, metrics: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest all files that are there, however long it takes, and read the table."""
    start_bid_ingest(spark, source, table, checkpoint, metrics, max_files_per_trigger).awaitTermination()
    return spark.read.parquet(table)


# ---------------------------------------------------------------- game line ingest
LINE_FILE_SCHEMA = "line string, arrival timestamp"


def typed_game_events(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events, quarantine) from a stream or table of (line, arrival); one delivery per (line, arrival)."""
    d = lines.withColumn("__reason", parse_reason(F.col("line")))
    f = F.split(F.col("line"), ",", -1)
    events = d.where(F.col("__reason").isNull()).select(
        F.trim(f.getItem(0)).alias("user"),
        F.trim(f.getItem(1)).alias("team"),
        F.trim(f.getItem(2)).try_cast("int").alias("score"),
        from_millis(F.trim(f.getItem(3)).try_cast("bigint")).alias("event_time"),
        "arrival", "line",
    ).withColumn("event_date", utc_date("event_time"))
    quarantine = d.where(F.col("__reason").isNotNull()).select("line", "arrival", F.col("__reason").alias("reason"))
    return events, quarantine


def ingest_game_lines(batch: DataFrame, events_table: str, quarantine_table: str) -> None:
    """Append the batch's lines that are not stored yet, one per (line, arrival), to the table they belong to.

    Looking at what is stored, rather than at a watermark, keeps lines however
    late they come, and makes a replayed batch add nothing.
    """
    events, quarantine = typed_game_events(batch.dropDuplicates(["line", "arrival"]))
    quarantine = quarantine.withColumn("event_date", utc_date("arrival"))
    for rows, table in ((events, events_table), (quarantine, quarantine_table)):
        stored = _stored(rows, table)
        if stored is not None:
            seen = stored.select(F.col("line").alias("__line"), F.col("arrival").alias("__arrival"))
            rows = rows.join(seen, F.col("line").eqNullSafe(F.col("__line")) & F.col("arrival").eqNullSafe(F.col("__arrival")), "left_anti")
        rows.write.mode("append").partitionBy("event_date").parquet(table)


def run_game_line_ingest(
    spark: SparkSession, source: str, events_table: str, quarantine_table: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Watch ``source`` for files of (line, arrival) rows; append typed events and quarantined lines, each delivery once."""
    raw = watch_folder(spark, source, LINE_FILE_SCHEMA, "json", max_files_per_trigger)
    sink = raw.writeStream.foreachBatch(lambda df, _: ingest_game_lines(df, events_table, quarantine_table))
    sink.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(events_table)
