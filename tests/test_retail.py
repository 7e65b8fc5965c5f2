"""Shop reports and bid training rows match DuckDB on the regular tables and on odd ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import retail as R
from tessera.plans import win_training as W
from tessera.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    (R.retail_monthly_deviation_job, R.RETAIL_MONTHLY_DEVIATION_SQL),
    (R.retail_slow_items_job, R.RETAIL_SLOW_ITEMS_SQL),
    (R.retail_sales_drilldown_job, R.RETAIL_SALES_DRILLDOWN_SQL),
    (R.retail_customer_growth_job, R.RETAIL_CUSTOMER_GROWTH_SQL),
    (R.retail_items_bought_together_job, R.RETAIL_ITEMS_BOUGHT_TOGETHER_SQL),
    (W.auction_win_training_set_job, W.AUCTION_WIN_TRAINING_SET_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES)
def test_matches_sql(spark, data_dir, folder, job, sql):
    path = os.path.join(data_dir, folder)
    assert_same(job(spark, path), path, sql)


def test_training_rows_know_nothing_of_later_bids(spark, sf01):
    bids, auctions = read_table(spark, sf01, "bids"), read_table(spark, sf01, "auctions")
    middle = bids.agg(F.percentile_approx("dateTime", 0.5)).first()[0]
    rows = W.win_training_set(bids, auctions).where(F.col("dateTime") < F.lit(middle)).drop("won")
    early = W.win_training_set(bids.where(F.col("dateTime") < F.lit(middle)), auctions).drop("won")
    # A bid later than ``middle`` may take an auction from its winner, but only after that auction has expired.
    assert rows.exceptAll(early).isEmpty() and early.exceptAll(rows).isEmpty()
