"""Order-dependent bid jobs checked against direct Python folds over the same rows."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest

from tessera.plans import bid_stream as S

FOLDERS = ["sf0.01", "odd"]


def _bids(data_dir, folder):
    df = pd.read_parquet(os.path.join(data_dir, folder, "bids.parquet"))
    for c in ("dateTime", "arrival"):
        df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]").astype("int64")
    return df


@pytest.mark.parametrize("folder", FOLDERS)
def test_processing_time_panes_match_greedy_fold(spark, data_dir, folder):
    bids = _bids(data_dir, folder)
    delay = 10_000_000
    want = Counter()
    for bidder, g in bids.groupby("bidder"):
        a = sorted(g["arrival"])
        i = 0
        while i < len(a):
            start = a[i]
            j = i
            while j < len(a) and a[j] < start + delay:
                j += 1
            want[(bidder, start, j - i)] += 1
            i = j
    got_df = S.bidder_processing_time_counts_job(spark, os.path.join(data_dir, folder)).toPandas()
    got_df["pane_start"] = (
        got_df["pane_start"].dt.tz_localize(None).astype("datetime64[us]").astype("int64")
        if got_df["pane_start"].dt.tz is None
        else got_df["pane_start"].dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]").astype("int64")
    )
    got = Counter(zip(got_df["bidder"], got_df["pane_start"], got_df["bid_count"]))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_byte_batches_match_greedy_fold(spark, data_dir, folder):
    bids = _bids(data_dir, folder)
    limit = 65_536
    bids["size"] = bids["extra"].map(lambda x: 0 if x is None else len(x.encode("utf-8")))
    bids = bids.sort_values(["auction", "dateTime", "arrival", "bidder", "price"], kind="stable")
    want = Counter()
    for auction, g in bids.groupby("auction", sort=False):
        idx, rows, cur = 0, 0, 0
        for s in g["size"]:
            if rows > 0 and cur + s > limit:
                want[(auction, idx, rows, cur)] += 1
                idx, rows, cur = idx + 1, 0, 0
            rows += 1
            cur += s
        want[(auction, idx, rows, cur)] += 1
    got_df = S.bid_extra_byte_batches_job(spark, os.path.join(data_dir, folder)).toPandas()
    got = Counter(zip(got_df["auction"], got_df["batch_index"], got_df["rows"], got_df["bytes"]))
    assert got == want


def test_byte_batches_continue_across_parts():
    rows = pd.DataFrame({"auction": [1, 1, 1, 1, 2, 3, 3], "pos": [2, 3, 5, 6, 1, 1, 4], "size": [30, 30, 90, 10, 70, 20, 80], "total": [7, 7, 7, 7, 1, 4, 4]})
    fold = S._byte_batches(50)
    whole = pd.concat(fold(iter([rows])))
    assert [tuple(r) for r in whole.to_numpy().tolist()] == [
        (1, 0, 2, 30), (1, 1, 2, 30), (1, 2, 1, 90), (1, 3, 2, 10), (2, 0, 1, 70), (3, 0, 3, 20), (3, 1, 1, 80),
    ]
    single = pd.concat(fold(rows.iloc[k : k + 1] for k in range(len(rows))))
    assert single.to_numpy().tolist() == whole.to_numpy().tolist()
    assert list(fold(iter([]))) == []


def test_byte_batches_oversize_row_stands_alone(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # Made-up rows: a small payload, an oversize one, then an empty and a small one.
    rows = [
        (1, 1, 10, t0 + dt.timedelta(seconds=i), extra, t0 + dt.timedelta(seconds=i))
        for i, extra in enumerate(["a" * 10, "b" * 100, None, "c" * 10])
    ]
    df = spark.createDataFrame(rows, "auction long, bidder long, price long, dateTime timestamp, extra string, arrival timestamp")
    got = sorted(tuple(r) for r in S.bid_extra_byte_batches(df, limit=50).collect())
    assert got == [(1, 0, 1, 10), (1, 1, 1, 100), (1, 2, 2, 10)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_batches_obey_size_laws(spark, data_dir, folder):
    n = 100
    got = S.bid_batches_per_auction_job(spark, os.path.join(data_dir, folder)).toPandas()
    bids = _bids(data_dir, folder)
    assert (got["batch_size"] >= 1).all() and (got["batch_size"] <= n).all()
    assert (got["prices"].map(len) == got["batch_size"]).all()
    sizes = got.groupby("auction")["batch_size"].sum()
    assert sizes.to_dict() == bids.groupby("auction").size().to_dict()
    short = got[got["batch_size"] < n].groupby("auction").size()
    assert (short <= 1).all()
    got_prices = Counter(p for ps in got["prices"] for p in ps)
    assert got_prices == Counter(bids["price"])
