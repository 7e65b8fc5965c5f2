"""The team leaderboard as it grows: hourly scores that are published while the hour still runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.time import from_millis
from tessera.plans.game import _fields, parse_reason


def team_score_updates(lines: DataFrame, window: str = "60 minutes", lateness: str = "120 minutes") -> DataFrame:
    """(window, team, total_score, rows) of a stream of (line, arrival); a line that is delivered again counts once.

    In update mode each firing gives the totals that changed, each including all
    rows so far.  Rows count until ``lateness`` after their window has ended.
    """
    fields = _fields(F.col("line"))
    events = lines.where(parse_reason(F.col("line")).isNull()).select(
        "line", "arrival", F.trim(fields.getItem(1)).alias("team"), F.trim(fields.getItem(2)).try_cast("int").alias("score"),
        from_millis(F.trim(fields.getItem(3)).try_cast("bigint")).alias("event_time"),
    )
    kept = events.withWatermark("event_time", lateness).dropDuplicates(["line", "arrival", "event_time"])
    return kept.groupBy(F.window("event_time", window).alias("window"), "team").agg(F.sum("score").alias("total_score"), F.count("*").alias("rows"))


def publish_team_scores(updates: DataFrame, path: str, checkpoint: str, every: str | None = "5 minutes") -> StreamingQuery:
    """Publish what changed once in ``every`` period of processing time, or all there is if that is None.

    Each firing is stored under its number.  One that is repeated after a failure
    replaces its own rows, so a restart neither counts nor publishes twice.
    """

    def store(batch: DataFrame, number: int) -> None:
        rows = batch.select("team", F.col("window.start").alias("window_start"), "total_score", "rows", F.lit(number).alias("firing"))
        rows.write.partitionBy("firing").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)

    writer = updates.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def current_scores(published: DataFrame) -> DataFrame:
    """The latest total of each team and window among everything published."""
    latest = published.groupBy("team", "window_start").agg(F.max_by(F.struct("total_score", "rows"), "firing").alias("last"))
    return latest.select("team", "window_start", "last.total_score", "last.rows")
