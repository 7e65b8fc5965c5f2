"""Sketch-based jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from tessera.plans import sketches as K
from tests.oracle import duckdb_result

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_bidders_within_five_percent(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    got = K.distinct_bidders_per_auction_approx_job(spark, path).toPandas().set_index("auction")["bidders_estimate"]
    exact = duckdb_result(path, "SELECT auction, count(DISTINCT bidder) AS n FROM bids GROUP BY auction").set_index("auction")["n"]
    assert set(got.index) == set(exact.index)
    err = (got - exact.loc[got.index]).abs()
    assert (err <= np.ceil(0.05 * exact.loc[got.index])).all()


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_sketches_merge_within_five_percent(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    got = K.daily_bidder_sketches_merged_job(spark, path).toPandas()
    exact = duckdb_result(path, """SELECT a.category, count(DISTINCT b.bidder) AS n
        FROM bids b LEFT JOIN auctions a ON b.auction = a.id GROUP BY a.category""")
    m = got.merge(exact, on="category", how="outer")
    assert len(m) == len(exact) == len(got)
    assert ((m.bidders_estimate - m.n).abs() <= np.ceil(0.05 * m.n)).all()


def test_daily_sketches_merge_any_range(spark, sf01):
    from tessera.sources.tables import read_table

    sk = K.daily_bidder_sketches(read_table(spark, sf01, "bids"), read_table(spark, sf01, "auctions"))
    got = K.merge_bidder_sketches(sk, "2026-03-05", "2026-03-08").toPandas()
    exact = duckdb_result(sf01, """SELECT a.category, count(DISTINCT b.bidder) AS n
        FROM bids b LEFT JOIN auctions a ON b.auction = a.id
        WHERE CAST(b.dateTime AS DATE) BETWEEN DATE '2026-03-05' AND DATE '2026-03-08' GROUP BY a.category""")
    m = got.merge(exact, on="category", how="outer")
    assert ((m.bidders_estimate - m.n).abs() <= np.ceil(0.05 * m.n)).all()


@pytest.mark.parametrize("folder", FOLDERS)
def test_category_quantiles_rank_error(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    got = K.category_price_quantiles_approx_job(spark, path).toPandas()
    prices = duckdb_result(path, """SELECT a.category, b.price FROM (SELECT DISTINCT * FROM bids) b
        JOIN auctions a ON b.auction = a.id""")
    assert len(got) == prices.category.nunique()
    for cat, qs in zip(got.category, got.quantiles):
        p = np.sort(prices[prices.category == cat].price.to_numpy())
        assert qs[0] == p[0] and qs[-1] == p[-1]
        assert list(qs) == sorted(qs)
        for i, v in enumerate(qs[1:-1], start=1):
            frac = i / (len(qs) - 1)
            assert v in set(p)
            lo, hi = np.searchsorted(p, v, "left"), np.searchsorted(p, v, "right")
            target = frac * len(p)
            slack = math.ceil(0.01 * len(p)) + 1
            assert lo - slack <= target <= hi + slack


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_from_daily_sketches(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    row = K.bid_price_quantiles_from_daily_sketches_job(spark, path).collect()[0]
    p = np.sort(duckdb_result(path, "SELECT price FROM (SELECT DISTINCT * FROM bids)").price.to_numpy())
    assert row.bids == len(p)
    for v, q in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
        lo, hi = np.searchsorted(p, v, "left"), np.searchsorted(p, v, "right")
        assert lo - 0.01 * len(p) - 1 <= q * len(p) <= hi + 0.01 * len(p) + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_count_min_heavy_hitters(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    got = K.frequent_bidders_count_min_job(spark, path).toPandas().set_index("bidder")["bids_estimate"]
    exact = duckdb_result(path, "SELECT bidder, count(*) AS n FROM bids GROUP BY bidder").set_index("bidder")["n"]
    total = exact.sum()
    heavy = set(exact[exact >= 0.001 * total].index)
    assert heavy <= set(got.index)
    assert (got >= exact.loc[got.index]).all()
    assert (got <= exact.loc[got.index] + 0.0001 * total + 1).mean() >= 0.99


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_sizes_membership_and_repeatability(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    a = K.bid_sample_per_auction_job(spark, path).toPandas()
    b = K.bid_sample_per_auction_job(spark, path).toPandas()
    counts = duckdb_result(path, "SELECT auction, count(*) AS n FROM bids GROUP BY auction").set_index("auction")["n"]
    per = a.groupby("auction").size()
    assert (per == np.minimum(5, counts.loc[per.index])).all() and len(per) == len(counts)
    key = ["auction", "bidder", "price", "dateTime", "arrival"]
    assert sorted(map(tuple, a[key].astype(str).values)) == sorted(map(tuple, b[key].astype(str).values))
