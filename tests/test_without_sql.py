"""Queries whose result is not fixed by SQL: laws, rank bounds and brute force on the real tables."""

import math
import unicodedata

import numpy as np

from courtside.columns import FEATURES
from courtside.plans import jobs, staged


def _scaled(spark, folder):
    return {r.player: np.array(r.features_scaled) for r in jobs.standardize_features(spark, folder).collect()}


def _check_laws(points: np.ndarray, centers: np.ndarray, labels: np.ndarray):
    d = ((points[:, None, :] - centers[None]) ** 2).sum(-1)
    best = d.min(1)
    assert np.allclose(d[np.arange(len(points)), labels], best, atol=1e-9)
    for i in range(len(centers)):
        members = points[labels == i]
        assert len(members) > 0
        assert np.abs(members.mean(0) - centers[i]).max() < 1e-3


def test_kmeans_fit_laws(spark, small_folder):
    fit = sorted(jobs.kmeans_fit(spark, small_folder).collect(), key=lambda r: r.cluster_id)
    points = np.array(list(_scaled(spark, small_folder).values()))
    centers = np.array([r.centroid for r in fit])
    assert [list(c) for c in centers] == sorted(list(c) for c in centers)
    labels = ((points[:, None, :] - centers[None]) ** 2).sum(-1).argmin(1)
    _check_laws(points, centers, labels)
    assert sum(r.size for r in fit) == len(points)
    assert math.isclose(sum(r.cost for r in fit), ((points - centers[labels]) ** 2).sum(), rel_tol=1e-9)


def test_player_style_clustering_laws(spark, small_folder):
    rows = jobs.player_style_clustering(spark, small_folder).collect()
    scaled = _scaled(spark, small_folder)
    features = {r.player: r for r in jobs.complete_features(spark, small_folder).collect()}
    assert {r.player for r in rows} == set(features)
    ids = np.array([r.cluster_id - 1 for r in rows])
    points = np.array([scaled[r.player] for r in rows])
    centers = np.array([points[ids == i].mean(0) for i in range(ids.max() + 1)])
    _check_laws(points, centers, ids)
    assert [list(c) for c in centers] == sorted(list(c) for c in centers)
    for r, p, i in zip(rows, points, ids):
        assert math.isclose(r.distance_to_centroid, float(np.sqrt(((p - centers[i]) ** 2).sum())), abs_tol=1e-6)
        f = features[r.player]
        assert (r.season, r.tm, r.player_id) == (f.season, f.tm, f.player_id)


def test_fitted_profiles_cover_every_player(spark, small_folder):
    profiles = jobs.fitted_cluster_profiles(spark, small_folder).collect()
    assert sum(r.num_players for r in profiles) == jobs.complete_features(spark, small_folder).count()
    assert {r.cluster_id for r in profiles} <= set(range(1, 7))


def test_staged_clustering_stages_rebuild(spark, small_folder, tmp_path):
    out = str(tmp_path / "stages")
    stage3 = jobs.staged_clustering(spark, small_folder, out_dir=out).collect()
    by_games = jobs.latest_season_by_games(spark, small_folder).dropna(subset=["player", "season", *FEATURES])
    assert sorted((r.player, r.season) for r in stage3) == sorted((r.player, r.season) for r in by_games.collect())
    assert {r.cluster_id for r in stage3} <= set(range(6))
    again = str(tmp_path / "rebuilt_metrics")
    staged.write_metrics(spark, f"{out}/{staged.CLEANED}", again)
    first = spark.read.parquet(f"{out}/{staged.METRICS}")
    assert sorted(first.collect()) == sorted(spark.read.parquet(again).select(*first.columns).collect())
    assert spark.read.parquet(f"{out}/diagnostics/elbow").count() == 13
    assert -1 <= spark.read.parquet(f"{out}/diagnostics/silhouette").first().silhouette <= 1


def test_analysis_of_the_fitted_clusters(spark, small_folder, tmp_path):
    out = str(tmp_path / "analysis")
    rows = {(r.cluster_id, r.feature): r for r in jobs.fitted_cluster_analysis(spark, small_folder, out_dir=out).collect()}
    stage = spark.read.parquet(f"{out}/{staged.CLUSTERED}").collect()
    values, ids = np.array([[r[f] for f in FEATURES] for r in stage]), np.array([r.cluster_id for r in stage])
    clusters = sorted(set(ids.tolist()))
    assert set(rows) == {(c + 1, f) for c in clusters for f in FEATURES}
    centers = np.array([[rows[c + 1, f].centroid for f in FEATURES] for c in clusters])
    _check_laws((values - values.mean(0)) / values.std(0, ddof=1), centers, ids)
    means = np.array([values[ids == c].mean(0) for c in clusters])
    scaled = (means - means.min(0)) / (means.max(0) - means.min(0))
    for c in clusters:
        for i, f in enumerate(FEATURES):
            r = rows[c + 1, f]
            assert r.num_players == (ids == c).sum()
            assert np.allclose([r.mean, r.overall_mean, r.scaled], [means[c, i], values[:, i].mean(), scaled[c, i]])

    radar = {(r.cluster_id, r.position): r.value for r in spark.read.parquet(f"{out}/radar_series").collect()}
    assert len(radar) == len(clusters) * (len(FEATURES) + 1)
    for c in clusters:
        assert radar[c + 1, 0] == radar[c + 1, len(FEATURES)] == rows[c + 1, "pts_per_36_min"].scaled
    rules = {r.id: r for r in spark.read.parquet(f"{small_folder}/cluster_labels.parquet").collect()}
    cluster_of = {(r.player, r.season): r.cluster_id + 1 for r in stage}
    lines = [r for r in spark.read.parquet(f"{out}/{staged.METRICS}").collect() if (r.player, r.season) in cluster_of]
    examples = spark.read.parquet(f"{out}/cluster_examples").collect()
    for c, rule in rules.items():
        best = sorted((r[rule.sort_column] for r in lines if cluster_of[r.player, r.season] == c), reverse=not rule.sort_ascending)
        assert [r.sort_value for r in sorted(examples, key=lambda r: r["rank"]) if r.cluster_id == c] == best[:5]
    pairs = {(r.cluster_id, r.stat): r for r in spark.read.parquet(f"{out}/cluster_vs_overall").collect()}
    assert set(pairs) == {(c, stat) for c, rule in rules.items() for stat in rule.highlight}
    for (c, stat), r in pairs.items():
        profile = rows[c, f"{stat}_per_36_min"]
        assert np.allclose([r.cluster_mean, r.overall_mean], [profile.mean, profile.overall_mean])


def _mp_ranks(spark, folder, season=2023):
    return sorted(r.mp for r in jobs.season_slice(spark, folder, season).collect())


def test_approximate_medians_keep_rank_bound(spark, small_folder):
    mps = _mp_ranks(spark, small_folder)
    n = len(mps)
    m = jobs.median_minutes(spark, small_folder).first()
    assert m.n_rows == n
    lo, hi = mps.index(m.median_mp) + 1, n - mps[::-1].index(m.median_mp)
    assert lo - 0.01 * n - 1 <= 0.5 * n <= hi + 0.01 * n + 1
    reserve = jobs.median_minutes_player(spark, small_folder).first()
    assert reserve.mp >= reserve.median_mp
    assert reserve.mp == min(v for v in mps if v >= reserve.median_mp)


def test_quartiles_keep_rank_bound(spark, small_folder):
    per_season = {}
    for r in jobs.eligible_rows(spark, small_folder).select("season", "mp").collect():
        per_season.setdefault(r.season, []).append(r.mp)
    for q in jobs.minutes_quantiles_by_season(spark, small_folder).collect():
        values = sorted(per_season[q.season])
        n = len(values)
        assert q.n_rows == n and q.q25 <= q.q50 <= q.q75
        for p, v in ((0.25, q.q25), (0.5, q.q50), (0.75, q.q75)):
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_name_variants_brute_force(spark, odd_folder):
    spellings = {}
    for r in jobs.current_totals(spark, odd_folder).select("player_id", "player").collect():
        spellings.setdefault(r.player_id, set()).add(r.player)
    expected = {pid: (sorted(names), len({unicodedata.normalize("NFC", n).strip(" ") for n in names}) == 1)
                for pid, names in spellings.items() if len(names) >= 2}
    got = {r.player_id: (r.names, r.same_when_normalized) for r in jobs.name_variants(spark, odd_folder).collect()}
    assert got == expected
