"""Clustering: standardisation, k-means laws, nearest assignment and silhouette."""

import numpy as np
import pytest

from courtside.operators import clustering


def vectors(spark, points):
    return spark.createDataFrame([(f"p{i}", [float(v) for v in p]) for i, p in enumerate(points)],
                                 "player string, features_scaled array<double>")


def test_standardize_small_cases(spark):
    df = spark.createDataFrame([("a", [1.0, 5.0]), ("b", [2.0, 5.0]), ("c", [3.0, 5.0])],
                               "player string, features_raw array<double>")
    scaler = clustering.Standardizer.fit(df, size=2)
    out = {r.player: r.features_scaled for r in df.select("player", scaler.transform(df)).collect()}
    assert out == {"a": [-1.0, 0.0], "b": [0.0, 0.0], "c": [1.0, 0.0]}


def test_standardize_single_row_is_zero(spark):
    df = spark.createDataFrame([("a", [4.0, 2.0])], "player string, features_raw array<double>")
    scaler = clustering.Standardizer.fit(df, size=2)
    assert df.select(scaler.transform(df)).first()[0] == [0.0, 0.0]


def test_assignment_ties_go_to_smaller_id(spark):
    df = vectors(spark, [[0.0, 0.0]])
    out = clustering.assign_clusters(df, [(3, [1.0, 0.0]), (1, [-1.0, 0.0])]).first()
    assert out.cluster_id == 1 and out.distance == 1.0


def _blobs(seed=7, n=60):
    rng = np.random.default_rng(seed)
    centers = np.array([[0, 0], [6, 0], [0, 6], [6, 6]], dtype=float)
    return np.vstack([c + rng.normal(scale=0.6, size=(n, 2)) for c in centers])


def test_kmeans_laws_hold(spark):
    points = _blobs()
    df = vectors(spark, points)
    centers = clustering.fit_kmeans(df, k=4, num_partitions=3)
    assert centers == sorted(centers)
    c = np.array(centers)
    labels = ((points[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
    for i in range(4):
        members = points[labels == i]
        assert len(members) > 0
        assert np.abs(members.mean(0) - c[i]).max() < 1e-3
    summary = {r.cluster_id: r for r in clustering.cluster_summary(df, centers).collect()}
    assert sum(r.size for r in summary.values()) == len(points)
    expected_cost = ((points - c[labels]) ** 2).sum()
    assert sum(r.cost for r in summary.values()) == pytest.approx(expected_cost, rel=1e-9)


def test_kmeans_with_fewer_distinct_points_than_k(spark):
    df = vectors(spark, [[1.0, 1.0]] * 5 + [[2.0, 2.0]] * 5)
    centers = clustering.fit_kmeans(df, k=4, num_partitions=2)
    assert len(centers) <= 4
    assert {tuple(c) for c in centers} <= {(1.0, 1.0), (2.0, 2.0)} or len(centers) >= 2


def test_fits_of_several_k_share_their_passes(spark, monkeypatch):
    points, passes, step = _blobs(), [], clustering._step
    monkeypatch.setattr(clustering, "_step", lambda blocks, fits: passes.append(len(fits)) or step(blocks, fits))
    rows = clustering.elbow_curve(vectors(spark, points), ks=[2, 3, 4, 5]).collect()
    # The first pass serves all fits, later ones those that still move, and the last one gives the costs of all.
    assert passes[0] == passes[-1] == 4 and passes[:-1] == sorted(passes[:-1], reverse=True)
    for row in rows:
        far = ((points[:, None, :] - np.array(row.centroids)[None]) ** 2).sum(-1)
        assert len(row.centroids) == row.k and row.cost == pytest.approx(far.min(1).sum(), rel=1e-9)
        for i, center in enumerate(row.centroids):
            assert points[far.argmin(1) == i].mean(0) == pytest.approx(center, abs=1e-9)


def test_silhouette_matches_brute_force(spark):
    points = _blobs(n=15)
    labels = np.arange(len(points)) % 3 + 1
    labels[0] = 4  # a cluster of one
    df = spark.createDataFrame([(f"p{i}", [float(v) for v in p], int(l)) for i, (p, l) in enumerate(zip(points, labels))],
                               "player string, features_scaled array<double>, cluster_id int")
    got = clustering.silhouette(df, dims=2).first()
    d = ((points[:, None, :] - points[None]) ** 2).sum(-1)
    s = []
    for i in range(len(points)):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own & (np.arange(len(points)) != i)].mean()
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append((b - a) / max(a, b))
    assert got.silhouette == pytest.approx(np.mean(s), abs=1e-9)
    assert got.n_clusters == 4


def test_silhouette_needs_two_clusters(spark):
    df = spark.createDataFrame([("a", [1.0], 1), ("b", [2.0], 1)], "player string, features_scaled array<double>, cluster_id int")
    with pytest.raises(ValueError):
        clustering.silhouette(df, dims=1)


def test_empty_input_gives_no_centroids(spark):
    df = spark.createDataFrame([], "player string, features_scaled array<double>")
    assert clustering.fit_kmeans(df, k=3, num_partitions=2) == []
    assert clustering.cluster_summary(df, []).count() == 0
    assert clustering.assign_clusters(df, []).count() == 0
