"""Row-pattern matches equal a direct left-to-right matcher over each auction's rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pandas as pd
import pytest

from tessera.plans import bids as B


def _matches(prices, times, min_rises=3):
    n = len(prices)
    cls = [0] + [1 if prices[k] > prices[k - 1] else (-1 if prices[k] < prices[k - 1] else 0) for k in range(1, n)]
    out, i = [], 0
    while i < n:
        j = i + 1
        while j < n and cls[j] == 1:
            j += 1
        if j - (i + 1) >= min_rises and j < n and cls[j] == -1:
            out.append((times[i], times[j], j - i - 1, prices[i], prices[j - 1], prices[j]))
            i = j + 1
        else:
            i += 1
    return out


def _brute(df):
    df = df.drop_duplicates().sort_values(["auction", "dateTime", "bidder", "price", "arrival", "extra"], na_position="first")
    want = Counter()
    for a, g in df.groupby("auction"):
        for m in _matches(list(g.price), list(g.dateTime)):
            want[(a, *m)] += 1
    return want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rise_patterns_match_brute_force(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    df = pd.read_parquet(os.path.join(path, "bids.parquet"))
    for c in ("dateTime", "arrival"):
        df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]").astype("int64")
    got_df = B.bid_price_rise_patterns_job(spark, path).toPandas()
    for c in ("start_time", "end_time"):
        got_df[c] = got_df[c].dt.tz_localize(None).astype("datetime64[us]").astype("int64") if got_df[c].dt.tz is None \
            else got_df[c].dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]").astype("int64")
    got = Counter(map(tuple, got_df[["auction", "start_time", "end_time", "rises", "start_price", "peak_price", "drop_price"]].values.tolist()))
    assert got == _brute(df)


def test_consumed_fall_starts_next_match(spark):
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # Made-up prices.  The fall to 0 ends the first match, so 0 cannot start
    # the next one: from 5 there are only two rises (6, 7) before the fall.
    prices = [1, 2, 3, 4, 0, 5, 6, 7, 3]
    rows = [(1, 1, p, t0 + dt.timedelta(seconds=k), None, t0) for k, p in enumerate(prices)]
    df = spark.createDataFrame(rows, "auction long, bidder long, price long, dateTime timestamp, extra string, arrival timestamp")
    got = [(r.rises, r.start_price, r.peak_price, r.drop_price) for r in B.bid_price_rise_patterns(df).collect()]
    assert got == [(3, 1, 4, 0)]
    prices2 = [1, 2, 3, 4, 0, 5, 6, 7, 8, 3]
    rows2 = [(1, 1, p, t0 + dt.timedelta(seconds=k), None, t0) for k, p in enumerate(prices2)]
    df2 = spark.createDataFrame(rows2, df.schema)
    got2 = sorted((r.rises, r.start_price, r.peak_price, r.drop_price) for r in B.bid_price_rise_patterns(df2).collect())
    assert got2 == [(3, 1, 4, 0), (3, 5, 8, 3)]


def test_chained_matches_over_buckets(spark):
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # Made-up prices: each fall begins the next run, and runs go on from one bucket to the next.
    prices = ([5, 6, 7, 8] * 6 + [4, 5, 6, 7, 8, 9, 9, 3, 4, 5, 6, 2]) * 3
    rows = [(a, 1, p, t0 + dt.timedelta(seconds=k), None, t0) for a in (1, 2) for k, p in enumerate(prices[a:])]
    df = spark.createDataFrame(rows, "auction long, bidder long, price long, dateTime timestamp, extra string, arrival timestamp")
    want = sorted(m[2:] for a in (1, 2) for m in _matches(prices[a:], range(len(prices))))
    for seconds in (1, 3, 7, 1000):
        got = B.bid_price_rise_patterns(df, bucket_us=seconds * 1_000_000).collect()
        assert sorted((r.rises, r.start_price, r.peak_price, r.drop_price) for r in got) == want


def test_rises_are_found_without_python_workers(spark):
    """A Python call per auction takes longer than all the rest."""
    df = spark.createDataFrame([], "auction long, bidder long, price long, dateTime timestamp, extra string, arrival timestamp")
    assert "Pandas" not in B.bid_price_rise_patterns(df)._jdf.queryExecution().toString()
