"""People's profiles kept from a change log: a stored table of changes, the current profiles, and every version.

Changes are stored once each, told apart by partition and offset, so applying a
log, or a part of it, again leaves the table as it is.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import HOUR, fixed_window_start
from tessera.operators.scan import Prefix, running
from tessera.plans.cdc import _DECODED_CTE, PROFILE_FIELDS, bids_with_bidder_profile_asof, decode_changes, merge_latest
from tessera.session import scratch_path
from tessera.sources.tables import read_table
from tessera.streaming.sources import table_stream

KEY = ["partition", "offset"]
OFFSETS_TOGETHER = 4096  # of one id, these are ordered by one task


def stored_changes(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table of changes at ``path``, empty before the first one."""
    try:
        return spark.read.schema(like.schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], like.schema)


def apply_changes(messages: DataFrame, path: str) -> None:
    """Add the valid changes of ``messages`` that the table at ``path`` does not hold yet."""
    changes = decode_changes(messages)[0].dropDuplicates(KEY)
    changes.join(stored_changes(changes.sparkSession, path, changes).select(*KEY), KEY, "left_anti").select(*changes.columns).write.mode("append").parquet(path)


def run_profile_log(spark: SparkSession, messages: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Apply a stream of change messages batch by batch until all are stored, and return the table.

    A batch that is repeated after a failure adds nothing twice.
    """
    query = messages.writeStream.foreachBatch(lambda batch, _: apply_changes(batch, path)).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
    return stored_changes(spark, path, decode_changes(spark.createDataFrame([], messages.schema))[0])


def profile_history(people: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each profile: (id, version, fields, valid_from, valid_to).

    The row in ``people`` is the first version; each change but a delete begins
    another, and the next change ends it.  An id with very many changes is shared by several tasks.
    """
    first = people.select("id", F.lit(-1).cast("long").alias("offset"), F.lit("r").alias("op"), F.lit(None).cast("timestamp").alias("change_time"), *PROFILE_FIELDS)
    steps = first.unionByName(changes.select("id", "offset", "op", "change_time", *PROFILE_FIELDS))
    bucket = F.floor(F.col("offset") / OFFSETS_TOGETHER)
    numbered = running(steps, ["id"], [F.col("offset")], bucket, [Prefix("version", "sum", (F.col("op") != "d").cast("long"))])
    following = Prefix("__next", "min", F.struct("offset", "change_time"), inclusive=False)
    ended = running(numbered, ["id"], [F.col("offset").desc()], -bucket, [following])
    return ended.where("op <> 'd'").select("id", "version", *PROFILE_FIELDS, F.col("change_time").alias("valid_from"), F.col("__next.change_time").alias("valid_to"))


def people_profile_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the change log as a stream, then list all versions."""
    place = scratch_path(spark, "profile-changes")
    changes = run_profile_log(spark, table_stream(spark, folder, "cdc_messages"), f"{place}/changes", f"{place}/progress")
    return profile_history(read_table(spark, folder, "people"), changes)


PEOPLE_PROFILE_HISTORY_SQL = f"""WITH {_DECODED_CTE},
steps AS (SELECT id, -1 AS "offset", 'r' AS op, NULL::TIMESTAMPTZ AS change_time, name, emailAddress, creditCard, city, state FROM people
          UNION ALL SELECT id, "offset", op, change_time, name, emailAddress, creditCard, city, state FROM changes),
v AS (SELECT *, count(*) FILTER (op <> 'd') OVER (PARTITION BY id ORDER BY "offset") AS version,
             lead(change_time) OVER (PARTITION BY id ORDER BY "offset") AS valid_to FROM steps)
SELECT id, version, name, emailAddress, creditCard, city, state, change_time AS valid_from, valid_to FROM v WHERE op <> 'd'
"""


def people_profile_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the change log as a stream, then merge the latest changes into the people table."""
    place = scratch_path(spark, "profile-changes")
    changes = run_profile_log(spark, table_stream(spark, folder, "cdc_messages"), f"{place}/changes", f"{place}/progress")
    return merge_latest(read_table(spark, folder, "people"), changes)


# ---------------------------------------------------------------- bids by their bidder's state
def run_bids_by_state(bids: DataFrame, profiles, path: str, checkpoint: str) -> None:
    """Store each bid of a stream with the state that its bidder lived in when the bid's hour began.

    ``profiles`` is called for every batch and returns (people, change messages), so
    changes that arrive while the stream runs are used.  All bids of an hour, also
    late ones, see the profiles as of its start.
    """

    def store(batch: DataFrame, number: int) -> None:
        rows = batch.withColumn("dateTime", fixed_window_start("dateTime", HOUR)).select("auction", "bidder", "price", "dateTime").distinct()
        placed = bids_with_bidder_profile_asof(rows.select("auction", "bidder", "price", "dateTime"), *profiles()).select("bidder", F.col("dateTime").alias("hour"), F.upper(F.trim("state")).alias("state")).distinct()
        known = batch.withColumn("hour", fixed_window_start("dateTime", HOUR)).join(placed, ["bidder", "hour"], "left")
        known.withColumn("batch", F.lit(number)).write.partitionBy("batch").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)

    bids.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def count_by_state(stored: DataFrame) -> DataFrame:
    """(window_start, state, bids, bidders, total_price); a bid that was delivered twice counts once."""
    rows = stored.drop("batch").distinct()
    each = rows.groupBy(F.col("hour").alias("window_start"), "state", "bidder").agg(F.count("*").alias("bids"), F.sum("price").alias("price"))
    return each.groupBy("window_start", "state").agg(F.sum("bids").alias("bids"), F.count("*").alias("bidders"), F.sum("price").alias("total_price"))


def hourly_bids_by_bidder_state_job(spark: SparkSession, folder: str) -> DataFrame:
    place = scratch_path(spark, "bids-by-state")
    profiles = lambda: (read_table(spark, folder, "people"), read_table(spark, folder, "cdc_messages"))
    run_bids_by_state(table_stream(spark, folder, "bids"), profiles, f"{place}/bids", f"{place}/progress")
    return count_by_state(spark.read.parquet(f"{place}/bids"))


HOURLY_BIDS_BY_BIDDER_STATE_SQL = f"""WITH {_DECODED_CTE},
b AS (SELECT DISTINCT *, time_bucket(INTERVAL 1 HOUR, dateTime) AS window_start FROM bids),
w AS (SELECT DISTINCT bidder, window_start FROM b),
as_of AS (SELECT w.*, (SELECT {{'op': op, 'state': state}} FROM changes c WHERE c.id = w.bidder AND c.change_time <= w.window_start
                       ORDER BY c.change_time DESC, c."offset" DESC LIMIT 1) AS last FROM w),
placed AS (SELECT a.bidder, a.window_start, upper(trim(CASE WHEN last IS NULL THEN p.state WHEN last.op <> 'd' THEN last.state END)) AS state
           FROM as_of a LEFT JOIN people p ON a.bidder = p.id)
SELECT window_start, state, count(*) AS bids, count(DISTINCT bidder) AS bidders, sum(price)::BIGINT AS total_price
FROM b JOIN placed USING (bidder, window_start) GROUP BY ALL
"""
