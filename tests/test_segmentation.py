"""Nearest-centroid assignment and seeded k-means against a direct NumPy computation."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest

from rowsmith.operators import segmentation as SG


def points_df(spark, pts):
    return spark.createDataFrame(
        [(f"u{i}", *map(float, p)) for i, p in enumerate(pts)],
        "user_id string, recency double, frequency double, monetary double",
    )


def test_tie_goes_to_lower_cluster(spark):
    df = points_df(spark, [(0.5, 0, 0)])
    out = SG.assign_nearest(df, [(0, 0, 0, 0), (1, 1, 0, 0)]).collect()[0]
    assert out["cluster"] == 0 and out["distance"] == pytest.approx(0.5)


def direct_kmeans(pts, seeds, max_iter=15, tol=0.001):
    cents = np.array([s[1:] for s in seeds], dtype=float)
    history = []
    for r in range(1, max_iter + 1):
        d = np.sqrt(((pts[:, None, :] - cents[None, :, :]) ** 2).sum(-1))
        lab = d.argmin(1)
        new = cents.copy()
        for c in range(len(cents)):
            if (lab == c).any():
                new[c] = np.floor(pts[lab == c].mean(0) * 1e6 + 0.5) / 1e6
        move = np.sqrt(((new - cents) ** 2).sum(1))
        history.append(move)
        cents = new
        if move.max() < tol:
            break
    return cents, history


def test_seeded_kmeans_matches_direct(spark):
    rng = np.random.default_rng(3)
    pts = np.vstack([rng.normal(m, 0.05, size=(40, 3)) for m in (0.1, 0.4, 0.8)]).clip(0, 1)
    want, hist = direct_kmeans(pts, SG.SEED_CENTROIDS)
    run = SG.kmeans_seeded(points_df(spark, pts), tempfile.mkdtemp(prefix="km-"))
    got = np.array([c[1:] for c in sorted(run.centroids)])
    assert run.rounds == len(hist)
    assert np.allclose(got, want, atol=2e-6)


def test_seeded_kmeans_resumes(spark):
    rng = np.random.default_rng(5)
    pts = points_df(spark, rng.random((60, 3)))
    full = SG.kmeans_seeded(pts, tempfile.mkdtemp(prefix="km-"))
    state = tempfile.mkdtemp(prefix="km-")
    SG.kmeans_seeded(pts, state, max_iter=2)
    resumed = SG.kmeans_seeded(pts, state)
    assert resumed.rounds == full.rounds
    assert sorted(resumed.centroids) == sorted(full.centroids)
    assert resumed.history.count() == 4 * full.rounds


def test_seeded_kmeans_with_other_seeds_does_not_resume(spark):
    rng = np.random.default_rng(6)
    pts, state = points_df(spark, rng.random((60, 3))), tempfile.mkdtemp(prefix="km-")
    seeds = [(c, z, y, x) for c, x, y, z in SG.SEED_CENTROIDS]
    SG.kmeans_seeded(pts, state)
    want = SG.kmeans_seeded(pts, tempfile.mkdtemp(prefix="km-"), seeds=seeds)
    assert SG.kmeans_seeded(pts, state, seeds=seeds).centroids == want.centroids


def test_empty_cluster_keeps_seed(spark):
    df = points_df(spark, [(0.1, 0.6, 0.7)] * 3)
    step = {r["cluster"]: r for r in SG.kmeans_step(df).collect()}
    assert step[0]["users"] == 3
    assert (step[2]["users"], step[2]["recency"]) == (0, 0.70)


def test_segment_labels_by_rank(spark):
    df = spark.createDataFrame(
        [("a", 0.0, 1.0, 1.0, 0), ("b", 0.5, 0.5, 0.5, 1), ("c", 0.9, 0.1, 0.1, 2),
         ("d", 1.0, 0.0, 0.0, 3), ("e", 1.0, 0.0, 0.0, 4)],
        "user_id string, recency double, frequency double, monetary double, cluster int",
    )
    prof = {r["cluster"]: (r["rank"], r["segment"]) for r in SG.segment_profiles(df).collect()}
    assert prof[0] == (1, "Champions") and prof[1] == (2, "Potential Loyalists")
    assert prof[3] == (4, "New/Casual") and prof[4] == (5, "New/Casual")


def test_rfm_example(spark):
    from datetime import datetime

    rows = [("u1", datetime(2024, 1, 31, 10), 50.0, True)] * 60 + [
        ("u2", datetime(2024, 1, 1, 10), 2450.0, True)]
    sessions = spark.createDataFrame(
        [(u, e, r, c) for u, e, r, c in rows],
        "user_id string, end_time timestamp_ntz, total_revenue double, converted boolean",
    )
    got = {r["user_id"]: r for r in SG.rfm_features(sessions).collect()}
    assert (got["u1"]["recency"], got["u1"]["frequency"]) == (pytest.approx(0.011111), 1.0)
    assert got["u1"]["monetary"] == pytest.approx(0.6)
    alt = {r["user_id"]: r for r in SG.rfm_features_converted_only(sessions).collect()}
    assert (alt["u1"]["recency"], alt["u1"]["frequency"], alt["u1"]["monetary"]) == (0.0, 1.0, 0.6)
    assert alt["u2"]["recency"] == pytest.approx(30 / 90)


def test_empty_cluster_policy(spark):
    df = points_df(spark, [(0.1, 0.6, 0.7)] * 3)
    with pytest.raises(RuntimeError):
        SG.kmeans_seeded(df, tempfile.mkdtemp(prefix="km-"), on_empty="error")
    run = SG.kmeans_seeded(df, tempfile.mkdtemp(prefix="km-"))
    assert dict((c[0], c[1:]) for c in run.centroids)[2] == (0.70, 0.40, 0.40)


def test_library_report(spark):
    rng = np.random.default_rng(2)
    df = points_df(spark, rng.random((80, 3)))
    model, assigned = SG.fit_kmeans_library(df)
    rep = SG.library_convergence_report(spark, model).collect()
    assert len(rep) == 4 and sum(r["users"] for r in rep) == 80
    assert all(1 <= r["iterations"] <= 15 for r in rep)
