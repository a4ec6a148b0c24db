"""Trends, scouting, careers, forecasts and transfers, against SQL and answers worked out in plain Python."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from courtside.operators import careers, reconcile, transfers
from courtside.operators.styles import StyleModel
from courtside.plans import careers as career_jobs
from courtside.plans import jobs, styles
from courtside.plans import transfers as transfer_jobs
from tests.conftest import assert_same_rows, duck_connection

CASES = [(career_jobs.season_trends, careers.SEASON_TRENDS_SQL), (career_jobs.scouting_percentiles, careers.SCOUTING_PERCENTILES_SQL),
         (career_jobs.source_reconciliation, reconcile.SOURCE_RECONCILIATION_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, small_folder, odd_folder, job, sql):
    for folder in (small_folder, odd_folder):
        assert_same_rows(job(spark, folder), duck_connection(folder), sql)


def test_scouting_sends_no_players_to_every_executor(spark, small_folder):
    sheet = career_jobs.scouting_percentiles(spark, small_folder)
    plan = sheet._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_names_in_another_unicode_form_agree(spark):
    columns = "seas_id long, g double, mp double, player_id long, season int, player string, tm string"
    # Made-up lines: equal but for form and spaces; other case; null against empty; one file only.
    totals = [(1, 5.0, 9.0, 1, 2000, "José ", "A"), (2, 5.0, 9.0, 2, 2000, "Ann", "A"), (3, 5.0, 9.0, 3, None, "Bo", None), (4, 0.0, 0.0, 4, 2000, "Cy", "A")]
    other = [(1, 5.0, 9.0, 1, 2000, "José", "A"), (2, 6.0, 9.0, 2, 2000, "ann", "A"), (3, 5.0, 9.0, 3, None, "Bo", ""), (5, 0.0, 0.0, 4, 2000, "Cy", "A")]
    got = reconcile.reconcile(spark.createDataFrame(totals, columns), spark.createDataFrame(other, columns)).collect()
    assert sorted(map(tuple, got)) == [(2, True, True, ["g", "player"]), (3, True, True, ["tm"]), (4, True, False, []), (5, False, True, [])]


def test_moves_count_consecutive_years_only(spark):
    rows = [(1, 2000, 1), (1, 2001, 2), (1, 2003, 2), (1, 2004, 2), (2, 2001, 1), (2, 2002, 1)]
    got = {(r[0], r[1]): (r[2], r[3]) for r in careers.style_moves(spark.createDataFrame(rows, "player_id long, season int, cluster_id int"), 3).collect()}
    assert len(got) == 9 and got[1, 2] == (1, 0.5) and got[1, 1] == (1, 0.5) and got[2, 2] == (1, 1.0)
    assert sum(n for n, _ in got.values()) == 3 and got[3, 3] == (0, 0.0)


def test_transitions_follow_the_stored_styles(spark, small_folder, tmp_path):
    rows = career_jobs.style_transitions(spark, small_folder, str(tmp_path)).collect()
    style = {(r["player_id"], r["season"]): r["cluster_id"] for r in spark.read.parquet(f"{tmp_path}/player_season_styles").collect()}
    want = Counter((c, style[p, s + 1]) for (p, s), c in style.items() if (p, s + 1) in style)
    assert len(rows) == 36 and {(r["from_style"], r["to_style"]): r["n_moves"] for r in rows if r["n_moves"]} == dict(want)
    assert rows[0]["centroids"] == StyleModel.load(spark, f"{tmp_path}/style_model").centroids


def test_player_forecast_beats_the_last_value(spark, small_folder, tmp_path):
    rows = career_jobs.player_season_forecast(spark, small_folder, str(tmp_path)).collect()
    own = defaultdict(dict)
    for r in career_jobs.season_rows(spark, small_folder).where("season <= 2025").collect():
        own[r["player_id"]][r["season"]] = r
    want = {(p, s) for p, seasons in own.items() for s in [*seasons, *([2026] if 2025 in seasons else [])] if s >= 2020 and min(seasons) < s}
    assert {(r["player_id"], r["season"]) for r in rows} == want and len(rows) == 7 * len(want)
    errors = defaultdict(list)
    for r in rows:
        seasons = own[r["player_id"]]
        assert r["last_value"] == seasons[max(s for s in seasons if s < r["season"])][r["feature"]] and r["predicted"] is not None
        assert r["actual"] == (seasons[r["season"]][r["feature"]] if r["season"] < 2026 else None)
        if r["actual"] is not None:
            errors[r["feature"]].append((r["predicted"] - r["actual"], r["last_value"] - r["actual"]))
    for found in errors.values():
        predicted, last = np.sqrt((np.array(found) ** 2).mean(axis=0))
        assert predicted <= 0.95 * last


def test_trades_move_minutes_between_styles(spark, small_folder, tmp_path):
    rows = transfer_jobs.trade_simulation(spark, small_folder, str(tmp_path)).collect()
    lines = defaultdict(list)
    for r in jobs.player_metrics(spark, small_folder).where("season >= 2020 and tm <> 'TOT'").collect():
        lines[r["season"]].append((r["seas_id"], r["tm"]))
    want = set()
    for own in lines.values():
        own.sort()
        for (a, team), (b, other) in zip(own[::2], own[1::2], strict=False):
            want |= {(a, b), (b, a)} if team != other else set()
    assert {(r["seas_id"], r["other_seas_id"]) for r in rows} == want and len(rows) == len(want)
    forecast = {(r["season"], r["tm"]): r["predicted_ws"] for r in styles.team_strength_forecast(spark, small_folder).collect()}
    per_minute = defaultdict(list)
    for r in rows:
        assert math.isclose(r["ws_before"], forecast[r["season"], r["tm"]], rel_tol=1e-6)
        assert r["style_in"] != r["style_out"] or r["ws_before"] == r["ws_after"]
        per_minute[r["style_out"], r["style_in"]].append((r["ws_after"] - r["ws_before"]) / r["mp"])
    assert all(np.ptp(found) < 1e-6 for found in per_minute.values())


def test_signings_skip_own_players(spark):
    gaps = spark.createDataFrame([("A", 1, 0.5, 0.1), ("B", 1, 0.5, 0.2), ("C", 2, 0.5, 0.2)], "tm string, cluster_id int, target_share double, minutes_share double")
    players = spark.createDataFrame([(p, 100 + p, 1, float(p // 2)) for p in range(8)], "player_id long, seas_id long, cluster_id int, ws double")
    members = spark.createDataFrame([("A", 7), ("A", 6), ("A", 4), ("B", 1)], "tm string, player_id long")
    got = transfers.suggest_signings(gaps, players, members, count=3).collect()
    assert sorted((r["tm"], r["rank"], r["player_id"]) for r in got) == [("A", 1, 5), ("A", 2, 2), ("A", 3, 3), ("B", 1, 6), ("B", 2, 7), ("B", 3, 4)]


def test_suggested_players_fill_the_gap(spark, small_folder, tmp_path):
    rows = transfer_jobs.signing_suggestions(spark, small_folder, str(tmp_path)).collect()
    teams = defaultdict(dict)
    for r in styles.roster_composition(spark, small_folder).collect():
        teams[r["season"], r["tm"]][r["cluster_id"]] = r
    best = {}
    for (season, tm), own in sorted(teams.items()):
        if season < 2025 and (season not in best or own[1]["team_ws"] > best[season][1]["team_ws"]):
            best[season] = own
    target = {k: np.mean([own[k]["minutes_share"] for own in best.values()]) for k in range(1, 7)}
    members = defaultdict(set)
    for r in jobs.player_metrics(spark, small_folder).where("season = 2025").collect():
        members[r["tm"]].add(r["player_id"])
    assert {r["tm"] for r in rows} <= {tm for season, tm in teams if season == 2025} and rows
    for r in rows:
        gap = {k: target[k] - own["minutes_share"] for k, own in teams[2025, r["tm"]].items()}
        assert math.isclose(gap[r["cluster_id"]], max(gap.values()), abs_tol=1e-9)
        assert math.isclose(r["target_share"], target[r["cluster_id"]]) and r["player_id"] not in members[r["tm"]]
