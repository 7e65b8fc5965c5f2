"""Stored profiles, bids by state, and the growing leaderboard. All lines are made up."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tessera.plans import cdc
from tessera.session import scratch_path
from tessera.sources.tables import read_table
from tessera.streaming import leaderboard, profiles
from tessera.streaming.sources import watch_folder
from tests.oracle import assert_same

CASES = [
    (profiles.people_profile_history_job, profiles.PEOPLE_PROFILE_HISTORY_SQL),
    (profiles.people_profile_upsert_job, cdc.PEOPLE_PROFILE_UPSERT_SQL),
    (profiles.hourly_bids_by_bidder_state_job, profiles.HOURLY_BIDS_BY_BIDDER_STATE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES)
def test_jobs_match_sql(spark, data_dir, folder, job, sql):
    path = os.path.join(data_dir, folder)
    assert_same(job(spark, path), path, sql)


def test_applying_a_log_again_changes_nothing(spark, sf01):
    messages, people = read_table(spark, sf01, "cdc_messages"), read_table(spark, sf01, "people")
    table = scratch_path(spark, "changes")
    for part in (messages.where("offset % 3 = 0"), messages, messages.where("partition = 1"), messages):
        profiles.apply_changes(part, table)
    stored = spark.read.parquet(table)
    assert stored.count() == cdc.decode_changes(messages)[0].count()
    once = cdc.profile_upsert(people, messages)
    assert cdc.merge_latest(people, stored).exceptAll(once).isEmpty() and once.exceptAll(cdc.merge_latest(people, stored)).isEmpty()
    # The open versions are the current profiles.
    current = profiles.profile_history(people, stored).where("valid_to IS NULL").select("id", *cdc.PROFILE_FIELDS)
    assert current.exceptAll(once.drop("source")).isEmpty() and current.count() == once.count()


T0 = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)


def write_lines(spark, folder, *rows):
    made = [(f"u,{team},{score},{int((T0 + dt.timedelta(minutes=m)).timestamp() * 1000)}", T0 + dt.timedelta(minutes=arrival)) for team, score, m, arrival in rows]
    spark.createDataFrame(made, "line string, arrival timestamp").coalesce(1).write.mode("append").parquet(folder)


def scores(spark, path):
    return {(r.team, (r.window_start.astimezone(dt.timezone.utc) - T0).total_seconds() / 3600): (r.total_score, r.rows) for r in leaderboard.current_scores(spark.read.parquet(path)).collect()}


def test_early_and_late_rows_come_out_and_restarts_count_once(spark):
    source, published, checkpoint = (scratch_path(spark, n) for n in ("lines", "published", "progress"))

    def run():
        lines = watch_folder(spark, source, "line string, arrival timestamp")
        leaderboard.publish_team_scores(leaderboard.team_score_updates(lines), published, checkpoint, None).awaitTermination()

    write_lines(spark, source, ("owls", 5, 1, 1), ("owls", 2, 30, 30), ("hawks", 1, 3, 3))
    run()
    assert scores(spark, published) == {("owls", 0): (7, 2), ("hawks", 0): (1, 1)}  # the hour is not over
    write_lines(spark, source, ("owls", 4, 100, 100), ("owls", 10, 59, 101), ("owls", 5, 1, 1))  # one late, one delivered again
    run()
    run()
    assert scores(spark, published) == {("owls", 0): (17, 3), ("hawks", 0): (1, 1), ("owls", 1): (4, 1)}
    write_lines(spark, source, ("hawks", 9, 400, 400))
    run()
    write_lines(spark, source, ("hawks", 50, 3, 401), ("hawks", 3, 290, 402))  # the first is too late, the second is not
    run()
    assert scores(spark, published) == {("owls", 0): (17, 3), ("hawks", 0): (1, 1), ("owls", 1): (4, 1), ("hawks", 6): (9, 1), ("hawks", 4): (3, 1)}


def test_scores_are_published_while_the_stream_runs(spark):
    source, published, checkpoint = (scratch_path(spark, n) for n in ("lines", "published", "progress"))
    write_lines(spark, source, ("owls", 5, 1, 1))
    updates = leaderboard.team_score_updates(watch_folder(spark, source, "line string, arrival timestamp"))
    query = leaderboard.publish_team_scores(updates, published, checkpoint, "1 second")
    try:
        for more in (5, 12):
            deadline = time.monotonic() + 60
            while time.monotonic() < deadline:
                time.sleep(0.5)
                if query.lastProgress and any(p.numInputRows for p in query.recentProgress) and scores(spark, published).get(("owls", 0), (0,))[0] == more:
                    break
            assert scores(spark, published)[("owls", 0)][0] == more
            write_lines(spark, source, ("owls", 7, 2, 2))
    finally:
        query.stop()
