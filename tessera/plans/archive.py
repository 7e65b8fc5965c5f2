"""Archiving and round-trip jobs: routed Parquet, hourly text files, formats, windowed logs, table loads.

Each job writes into a fresh folder under the session's shared checkpoint
folder and returns a manifest read back from the written files.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import HOUR, MINUTE, add_micros, fixed_window_start, format_utc, utc_date
from tessera.operators.eventtime import ON_TIME, lateness_label, with_arrival_watermark
from tessera.session import scratch_path
from tessera.sources.files import (
    file_manifest,
    read_format,
    read_lines_with_position,
    routed_parquet_write,
    write_format,
)
from tessera.sources.tables import read_table, table_path


# ---------------------------------------------------------------- bids by date
def archive_bids_by_date(bids: DataFrame, path: str, files_per_date: int = 4) -> DataFrame:
    """zstd Parquet, one folder per UTC event date; returns (event_date, rows, files)."""
    routed_parquet_write(bids.withColumn("event_date", utc_date("dateTime")), path, "event_date", files_per_date)
    back = bids.sparkSession.read.parquet(path)
    return file_manifest(back, ["event_date"]).select("event_date", "rows", "files")


def bids_partitioned_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    return archive_bids_by_date(read_table(spark, folder, "bids"), scratch_path(spark, "bids_by_date"))


# ---------------------------------------------------------------- text round trip
def write_hourly_text(game_lines: DataFrame, path: str) -> None:
    """gzip text, one file per UTC arrival hour, lines in arrival order."""
    hour = format_utc(fixed_window_start("arrival", HOUR), "yyyy-MM-dd-HH")
    df = game_lines.select(hour.alias("arrival_hour"), "line", "arrival")
    ordered = df.repartition("arrival_hour").sortWithinPartitions("arrival_hour", "arrival")
    ordered.select("arrival_hour", "line").write.mode("errorifexists").option("compression", "gzip").partitionBy(
        "arrival_hour"
    ).text(path)


def game_lines_text_roundtrip(game_lines: DataFrame, path: str) -> DataFrame:
    write_hourly_text(game_lines, path)
    return read_lines_with_position(game_lines.sparkSession, os.path.join(path, "arrival_hour=*", "*.gz"))


def game_lines_text_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    return game_lines_text_roundtrip(read_table(spark, folder, "game_lines"), scratch_path(spark, "game_lines_text"))


# ---------------------------------------------------------------- format round trip
ROUNDTRIP_FORMATS = ["csv", "json", "avro", "xml"]


def format_roundtrip(df: DataFrame, path: str, formats: list[str] = ROUNDTRIP_FORMATS) -> DataFrame:
    """Write ``df`` in each format, read it back with the declared schema, count bag mismatches.

    For CSV only, null and empty string compare equal (CSV cannot tell them apart).
    """
    spark = df.sparkSession
    schema = df.schema
    string_cols = [f.name for f in schema.fields if f.dataType.simpleString() == "string"]
    rows = []
    for fmt in formats:
        target = os.path.join(path, fmt)
        write_format(df, target, fmt)
        back = read_format(spark, target, fmt, schema)
        left, right = df, back
        if fmt == "csv":
            blank = {c: F.coalesce(F.col(c), F.lit("")) for c in string_cols}
            left, right = df.withColumns(blank), back.withColumns(blank)
        stats = back.agg(F.count("*").alias("rows_read")).withColumn(
            "mismatches", left.exceptAll(right).agg(F.count("*")).scalar()
        )
        rows.append(stats.select(F.lit(fmt).alias("format"), "rows_read", "mismatches"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def auctions_format_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    return format_roundtrip(read_table(spark, folder, "auctions"), scratch_path(spark, "auction_formats"))


# ---------------------------------------------------------------- windowed bid log
def write_bid_log(bids: DataFrame, path: str, size_us: int = 10 * MINUTE, shards: int = 1) -> DataFrame:
    """Bids archived per fixed event-time window, pane and shard, plus one index file per window.

    Pane 0 holds rows that arrived while their window was still open (by the
    arrival-order watermark); later arrivals go to pane 1 of the same window.
    Returns the index: window_start, window_end, bids, files.
    """
    w = with_arrival_watermark(bids, "dateTime", "arrival")
    ws = fixed_window_start("dateTime", size_us)
    w = w.withColumn("window_start", ws)
    on_time = lateness_label(add_micros("window_start", size_us), F.col("watermark"), 0) == ON_TIME
    w = w.withColumn("pane", F.when(on_time, F.lit(0)).otherwise(F.lit(1)))
    w = w.withColumn("shard", F.pmod(F.xxhash64("auction", "bidder", "price", "dateTime", "arrival"), F.lit(shards)))
    data = w.select(*bids.columns, "window_start", "pane", "shard").withColumn(
        "window", format_utc("window_start", "yyyyMMdd'T'HHmm")
    )
    # Repartitioning on exactly (window, pane, shard) puts each group in one
    # task, which writes it as one file: files per window = its groups.
    data.drop("window_start").repartition("window", "pane", "shard").write.mode("errorifexists").partitionBy(
        "window", "pane", "shard"
    ).parquet(os.path.join(path, "data"))
    index = data.groupBy("window_start", "window").agg(
        F.count("*").alias("bids"), F.countDistinct("pane", "shard").alias("files")
    )
    index = index.select(
        "window_start", add_micros("window_start", size_us).alias("window_end"), "bids", "files", "window"
    ).persist()
    index.repartition("window").write.mode("errorifexists").partitionBy("window").json(os.path.join(path, "index"))
    return index.drop("window")


def bid_log_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return write_bid_log(read_table(spark, folder, "bids"), scratch_path(spark, "bid_log"))


# ---------------------------------------------------------------- table load
REJECT_RULES = {
    "people": "id IS NULL",
    "categories": "id IS NULL",
    "auctions": "id IS NULL OR seller IS NULL OR dateTime IS NULL OR expires < dateTime",
    "bids": "auction IS NULL OR bidder IS NULL OR price IS NULL OR dateTime IS NULL OR price <= 0",
}


def load_auction_site_tables(spark: SparkSession, source: str, target: str, database: str = "auction_site") -> DataFrame:
    """Load the raw files with declared schemas into catalog tables, rejecting rows that break required fields.

    Tables are created if absent, else truncated and reloaded; rejected rows
    go to ``<table>_rejects``.  A missing or empty input is an error.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{target}'")
    stats = []
    for name, rule in REJECT_RULES.items():
        src = table_path(source, name)
        try:
            df = read_table(spark, source, name)
            df.schema  # resolves the path now
        except AnalysisException:
            raise FileNotFoundError(f"input {src} is missing") from None
        df = df.withColumn("__reject", F.expr(f"coalesce({rule}, true)"))
        if df.limit(1).count() == 0:
            raise ValueError(f"input {src} is empty")
        loaded, rejected = df.where(~F.col("__reject")).drop("__reject"), df.where("__reject").drop("__reject")
        for table, part in [(name, loaded), (f"{name}_rejects", rejected)]:
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {database}.{table} ({part.schema.toDDL()}) USING parquet"
            )
            part.write.mode("overwrite").insertInto(f"{database}.{table}", overwrite=True)
        counts = df.agg(
            F.count("*").alias("rows_read"),
            F.count(F.when(~F.col("__reject"), 1)).alias("rows_loaded"),
            F.count(F.when(F.col("__reject"), 1)).alias("rows_rejected"),
        )
        stats.append(counts.select(F.lit(name).alias("table_name"), "*"))
    out = stats[0]
    for s in stats[1:]:
        out = out.unionByName(s)
    return out


def auction_site_table_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_auction_site_tables(spark, folder, scratch_path(spark, "auction_site_db"))


AUCTION_SITE_TABLE_LOAD_SQL = """
SELECT 'people' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE id IS NOT NULL) AS rows_loaded,
       count(*) FILTER (WHERE id IS NULL) AS rows_rejected FROM people
UNION ALL SELECT 'categories', count(*), count(*) FILTER (WHERE id IS NOT NULL), count(*) FILTER (WHERE id IS NULL) FROM categories
UNION ALL SELECT 'auctions', count(*),
  count(*) FILTER (WHERE NOT coalesce(id IS NULL OR seller IS NULL OR dateTime IS NULL OR expires < dateTime, true)),
  count(*) FILTER (WHERE coalesce(id IS NULL OR seller IS NULL OR dateTime IS NULL OR expires < dateTime, true)) FROM auctions
UNION ALL SELECT 'bids', count(*),
  count(*) FILTER (WHERE NOT coalesce(auction IS NULL OR bidder IS NULL OR price IS NULL OR dateTime IS NULL OR price <= 0, true)),
  count(*) FILTER (WHERE coalesce(auction IS NULL OR bidder IS NULL OR price IS NULL OR dateTime IS NULL OR price <= 0, true)) FROM bids
"""

