"""Masking round trips, model-job sanity and the matrix power against a dense product."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from tessera.plans import documents as D
from tessera.plans import ml as L
from tessera.sources.tables import read_table
from tests.oracle import duckdb_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_masking_round_trip(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    docs = read_table(spark, path, "documents")
    masked, tokens = D.document_pii_masking(docs)
    masked = masked.cache()
    m = masked.toPandas().set_index("doc_id")
    found = duckdb_result(path, r"""SELECT doc_id, len(regexp_extract_all(text,
        '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS n FROM documents""").set_index("doc_id")["n"]
    assert len(m) == len(found)
    assert (m["emails_found"] == found.loc[m.index].fillna(0)).all()
    tok = tokens.toPandas()
    assert tok["token"].is_unique and tok["email_key"].is_unique
    back = D.reidentify(masked, tokens).toPandas().set_index("doc_id")["text"]
    orig = docs.select("doc_id", "text").toPandas().set_index("doc_id")["text"]
    same = [(a is None and b is None) or (a is not None and b is not None and a.lower() == b.lower())
            for a, b in zip(back.loc[orig.index], orig)]
    assert all(same)


def test_masking_small_example(spark):
    # Made-up documents with invented addresses.
    rows = [(1, "mail Ann@X.org or ann@x.org, not bob@y"), (2, None), (3, "c@d.io c@d.io.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked, tokens = D.document_pii_masking(docs)
    m = {r.doc_id: (r.masked_text, r.emails_found) for r in masked.collect()}
    t = {r.email_key: r.token for r in tokens.collect()}
    assert m[1] == (f"mail {t['ann@x.org']} or {t['ann@x.org']}, not bob@y", 2)
    assert m[2] == (None, 0)
    assert m[3] == (f"{t['c@d.io']} {t['c@d.io']}.", 2)


def test_anomaly_scores_flag_few(spark, sf01):
    out = L.embedding_anomaly_scores_job(spark, sf01).toPandas()
    n = duckdb_result(sf01, "SELECT count(*) AS n FROM embeddings WHERE embedding IS NOT NULL")["n"][0]
    assert len(out) == n and out["cluster"].notna().all()
    assert out["is_anomaly"].mean() < 0.1


def test_online_clusters_assign_every_vector(spark, sf01):
    out = L.embedding_online_clusters_job(spark, sf01).toPandas()
    n = duckdb_result(sf01, "SELECT count(*) AS n FROM embeddings WHERE embedding IS NOT NULL")["n"][0]
    assert len(out) == n and out["vec_id"].is_unique and out["cluster"].notna().all()


def test_label_inference_accuracy_reported(spark, sf01):
    acc = L.inference_accuracy(L.embedding_label_inference_job(spark, sf01)).collect()[0]
    assert 0.0 <= acc.accuracy <= 1.0 and acc.rows > 0


def test_feature_model_reapplies_identically(spark, sf01, tmp_path):
    auctions = read_table(spark, sf01, "auctions")
    model = L.fit_auction_features(auctions)
    model.save(str(tmp_path / "model"))
    again = L.AuctionFeatureModel.load(spark, str(tmp_path / "model"), model.buckets)
    a = L.transform_auction_features(auctions, model).toPandas().sort_values("id").reset_index(drop=True)
    b = L.transform_auction_features(auctions, again).toPandas().sort_values("id").reset_index(drop=True)
    pd.testing.assert_frame_equal(a.drop(columns="word_ids"), b.drop(columns="word_ids"))
    assert [list(x) for x in a.word_ids] == [list(x) for x in b.word_ids]


def test_quality_cascade_routes_uncertain(spark, sf01):
    out = D.document_quality_cascade_job(spark, sf01).toPandas()
    assert out["doc_id"].is_unique
    routed = out[out.routed]
    assert ((routed.cheap_score >= 0.35) & (routed.cheap_score <= 0.65)).all()
    assert out[~out.routed].second_score.isna().all()


def test_quality_cascade_judges_no_text_by_its_own_label(spark):
    texts = [(k, f"{'clear' if k % 3 else 'muddled'} words number {k % 7} in text {k}") for k in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")

    def second(changed):
        labels = spark.createDataFrame([(k, int(k % 3 > 0) ^ int(k == changed)) for k, _ in texts], "doc_id long, quality int")
        return {r.doc_id: r.second_score for r in D.document_quality_cascade(docs, labels, 0.0, 1.0).collect()}

    before, after = second(None), second(5)
    assert len(before) == 40 and before[5] == pytest.approx(after[5], abs=1e-9)
    assert any(abs(before[k] - after[k]) > 1e-6 for k in before)


def test_matrix_power_matches_dense(spark, data_dir):
    from tessera.plans import matrix as M

    path = os.path.join(data_dir, "sf0.001")
    got = M.matrix_power_job(spark, path).toPandas().set_index("row_id")["value"]
    cells = pd.read_parquet(os.path.join(path, "matrix_cells.parquet")).drop_duplicates(["row_id", "col_id"])
    vec = pd.read_parquet(os.path.join(path, "vector_cells.parquet"))
    ids = list(vec.row_id)
    pos = {i: k for k, i in enumerate(ids)}
    a = np.zeros((len(ids), len(ids)))
    for r, c, v in cells[["row_id", "col_id", "value"]].itertuples(index=False):
        if r in pos and c in pos:
            a[pos[r], pos[c]] = v
    y = vec.set_index("row_id")["value"].loc[ids].to_numpy()
    for _ in range(4):
        y = a @ y
    np.testing.assert_allclose(got.loc[ids].to_numpy(), y, rtol=1e-9, atol=1e-12)


def test_literal_tokens_are_not_addresses(spark):
    # Made-up texts that already hold what looks like a token.
    texts = ["see [EMAIL_1] and a@b.org", "see [EMAIL_99] here", "[EMAIL_000041] [EMAIL_123456789012345678901234567890] c@d.io", "[EMAIL_] [EMAIL_x]"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked, tokens = D.document_pii_masking(docs)
    assert {r.doc_id: r.text for r in D.reidentify(masked, tokens).collect()} == dict(enumerate(texts))
    assert min(int(r.token[7:-1]) for r in tokens.collect()) > 99
