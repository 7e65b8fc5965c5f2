"""Physical-plan guards: no job pairs every row with every other, scans prune columns, top-n limits early."""

from __future__ import annotations

import inspect

import pytest

from tessera.plans import auctions, bids, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_selection_reads_two_columns(spark, sf01):
    plan = _plan(auctions.bid_selection_job(spark, sf01))
    assert "ReadSchema: struct<auction:bigint,price:bigint>" in plan


def test_top_n_limits_before_the_shuffle(spark, sf01):
    plan = _plan(bids.top_bids_per_auction_job(spark, sf01))
    assert plan.count("WindowGroupLimit") >= 2
