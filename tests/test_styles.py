"""Playing-style jobs: stored models, rosters, forecasts, neighbours and agreement, against independent answers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.columns import FEATURES
from courtside.operators import clustering, neighbours
from courtside.operators.agreement import adjusted_rand
from courtside.operators.styles import StyleModel
from courtside.plans import jobs, styles
from tests.conftest import duck_connection, rows_of


def test_scoring_uses_the_stored_model_only(spark, small_folder, tmp_path, monkeypatch):
    scored = styles.score_new_season(spark, small_folder, str(tmp_path)).collect()
    model = StyleModel.load(spark, f"{tmp_path}/style_model")
    metrics = {r["seas_id"]: r for r in jobs.player_metrics(spark, small_folder).where("season = 2025").collect()}
    assert {r["seas_id"] for r in scored} == set(metrics) and len(scored) == len(metrics)
    means, deviations = np.array(model.scaler.means), np.array(model.scaler.deviations)
    for r in scored:
        point = (np.array([metrics[r["seas_id"]][f] for f in FEATURES]) - means) / deviations
        far = np.linalg.norm(np.array(model.centroids) - point, axis=1)
        assert r["cluster_id"] == far.argmin() + 1 and math.isclose(r["distance"], far.min(), rel_tol=1e-9)
        assert r["centroid"] == model.centroids[r["cluster_id"] - 1]
    monkeypatch.setattr(clustering, "fit_kmeans", None)
    one = scored[0]["seas_id"]
    lines = jobs.player_metrics(spark, small_folder).where(F.col("seas_id") == one)
    assert model.assign(lines).select("seas_id", "cluster_id", "distance").collect() == \
        [(one, scored[0]["cluster_id"], scored[0]["distance"])]


def test_training_leaves_the_new_season_out(spark, small_folder, tmp_path):
    styles.fit_style_model(spark, small_folder, f"{tmp_path}/model", before=2025)
    model = StyleModel.load(spark, f"{tmp_path}/model")
    from courtside.operators import selection
    earlier = selection.complete_features(selection.latest_season(jobs.player_metrics(spark, small_folder).where("season < 2025")))
    points = np.array([[r[f] for f in FEATURES] for r in earlier.collect()])
    assert np.allclose(points.mean(axis=0), model.scaler.means) and np.allclose(points.std(axis=0, ddof=1), model.scaler.deviations)
    scaled = (points - points.mean(axis=0)) / points.std(axis=0, ddof=1)
    nearest = ((scaled[:, None] - np.array(model.centroids)) ** 2).sum(axis=2).argmin(axis=1)
    assert np.allclose([scaled[nearest == k].mean(axis=0) for k in range(6)], model.centroids, atol=1e-6)
    assert model.centroids == sorted(model.centroids)


def test_rosters_are_complete_and_add_up(spark, small_folder, odd_folder):
    for folder in (small_folder, odd_folder):
        rows = styles.roster_composition(spark, folder).collect()
        teams = {}
        for r in rows:
            teams.setdefault((r["season"], r["tm"]), []).append(r)
        assert all(sorted(r["cluster_id"] for r in own) == [1, 2, 3, 4, 5, 6] for own in teams.values())
        assert all(math.isclose(sum(r["minutes_share"] for r in own), 1) for own in teams.values())
        con = duck_connection(folder)
        from courtside.operators import advanced, metrics
        want = con.execute(f"""WITH {metrics.METRICS_CTE}, ws AS ({advanced.ADVANCED_INGEST_SQL})
            SELECT m.season, m.tm, count(*), sum(m.mp), sum(coalesce(ws.ws, 0)) FROM metrics m LEFT JOIN ws USING (seas_id)
            WHERE m.tm <> 'TOT' GROUP BY ALL""").fetchall()
        got = [(*k, sum(r["n_lines"] for r in own), sum(r["minutes"] for r in own), own[0]["team_ws"]) for k, own in teams.items()]
        assert rows_of(got) == rows_of(want)


def test_forecast_beats_the_mean_and_sees_no_later_win_shares(spark, small_folder, tmp_path):
    rows = styles.team_strength_forecast(spark, small_folder, str(tmp_path)).collect()
    earlier = {(r["season"], r["tm"]): r["team_ws"] for r in styles.roster_composition(spark, small_folder).where("season < 2020").collect()}
    mean = np.mean(list(earlier.values()))
    error = lambda guess: math.sqrt(np.mean([(r["actual_ws"] - guess(r)) ** 2 for r in rows]))
    assert error(lambda r: r["predicted_ws"]) <= 0.95 * error(lambda r: mean)
    assert all(r["season"] >= 2020 and r["predicted_ws"] is not None for r in rows)


@pytest.mark.parametrize("leaf_rows,block_rows", [(500, 1000), (20, 15)])
def test_neighbours_equal_brute_force(spark, monkeypatch, leaf_rows, block_rows):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.normal(size=(250, 7)), np.zeros((60, 7))])  # with many equal points
    df = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "player_id long, features_scaled array<double>")
    got = neighbours.nearest_neighbours(df).collect()
    far = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))
    np.fill_diagonal(far, np.inf)
    assert len(got) == 10 * len(points) and len({(r["player_id"], r["similar_id"]) for r in got}) == len(got)
    best = np.sort(far, axis=1)
    for r in got:
        assert math.isclose(r["distance"], best[r["player_id"], r["rank"] - 1], abs_tol=1e-9)
        assert math.isclose(r["distance"], far[r["player_id"], r["similar_id"]], abs_tol=1e-9)


def test_equal_points_search_once(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(neighbours, "checkpointed", lambda df: kept.append(df.localCheckpoint()) or kept[-1])
    rows = [(k, [float(max(k - 2900, 0))] * 7) for k in range(3000)]
    df = spark.createDataFrame(rows, "player_id long, features_scaled array<double>")
    got = {(r["player_id"], r["rank"]): r["similar_id"] for r in neighbours.nearest_neighbours(df).collect()}
    assert len(got) == 30_000 and [got[5, n] for n in (1, 5, 6, 10)] == [0, 4, 6, 10] and got[2999, 1] == 2998
    assert kept[-1].count() == 100


@pytest.mark.parametrize("count", [0, 1, 2, 5])
def test_few_points_list_all_others(spark, count):
    df = spark.createDataFrame([(k, [float(k)] * 7) for k in range(count)], "player_id long, features_scaled array<double>")
    assert neighbours.nearest_neighbours(df).count() == count * max(count - 1, 0)


def test_agreement_of_worked_example(spark):
    # Six rows. a: {1,2,3},{4,5,6}; b: {1,2},{3,4},{5,6}; c renames a; d puts all in one group.
    rows = [(1, 1, 9, 0), (1, 1, 9, 0), (1, 2, 9, 0), (2, 2, 7, 0), (2, 3, 7, 0), (2, 3, 7, 0)]
    got = {(r["first"], r["second"]): r["agreement"] for r in adjusted_rand(spark.createDataFrame(rows, "a int, b int, c int, d int"), list("abcd")).collect()}
    # Common pairs 2, pairs of a 6 and of b 3, expected 6 * 3 / 15 = 1.2: (2 - 1.2) / (4.5 - 1.2).
    assert math.isclose(got[1, 2], 0.8 / 3.3) and got[1, 3] == 1 and got[1, 4] == 0


def test_stability_names_every_two_fits(spark, small_folder):
    rows = styles.cluster_stability(spark, small_folder, fits=3).collect()
    assert sorted((r["fit_a"], r["fit_b"]) for r in rows) == [(1, 2), (1, 3), (2, 3)]
    assert all(-1 <= r["agreement"] <= 1 and r["n_players"] == jobs.complete_features(spark, small_folder).count() for r in rows)
    assert all((r["centroids_a"] == r["centroids_b"]) <= (r["agreement"] == 1) for r in rows)


def test_weighted_profiles_equal_plain_sums(spark, small_folder, tmp_path):
    rows = styles.minutes_weighted_profiles(spark, small_folder, str(tmp_path)).collect()
    model = StyleModel.load(spark, f"{tmp_path}/style_model")
    players = model.assign(jobs.latest_season(spark, small_folder).dropna(subset=["player", "season", "tm"])).collect()
    assert len(rows) == 42
    for r in rows:
        own = [p for p in players if p["cluster_id"] == r["cluster_id"]]
        values, minutes = np.array([p[r["feature"]] for p in own]), np.array([p["mp"] for p in own])
        assert r["num_players"] == len(own) and math.isclose(r["minutes"], minutes.sum())
        assert math.isclose(r["plain_mean"], values.mean(), abs_tol=1e-9)
        assert math.isclose(r["weighted_mean"], (values * minutes).sum() / minutes.sum(), abs_tol=1e-9)
        assert r["centroid"] == own[0]["centroid"][FEATURES.index(r["feature"])]
