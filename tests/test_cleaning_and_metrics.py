"""Hand-written edge cases of cleaning, metrics and representative-row choice."""

import pytest

from courtside.operators import cleaning, current, metrics, selection
from tests.lines import BASE_TIME, frame, line
from datetime import timedelta


def metrics_of(df):
    return metrics.player_metrics(cleaning.eligible_rows(cleaning.coerce_numeric(current.current_totals(df))))


@pytest.fixture(scope="module")
def fixture_lines(spark):
    rows = [
        line(1, "A", "2023", "TOT", g="60", mp="1800", pts="900", fga="700", fta="200", player_id=1),
        line(2, "A", "2023", "AAA", g="40", mp="1200", pts="600", fga="450", fta="150", player_id=1),
        line(3, "A", "2023", "BBB", g="20", mp="600", pts="300", fga="250", fta="50", player_id=1),
        line(4, "A", "2022", "AAA", g="70", mp="2100", pts="700", fga="600", fta="100", player_id=1),
        line(5, "B", "2023", "AAA", g="10", mp="200", pts="80", fga="70", fta="10", player_id=2),
        line(6, "B", "1980", "AAA", g="11", mp="160", pts="3", fga="5", fta="2", player_id=2),
        line(7, "C", "1979", "AAA", g="80", mp="2400", pts="1000", fga="900", fta="200", player_id=3),
        line(8, "D", "2023", "AAA", g="20", mp="NA", pts="50", fga="40", fta="10", player_id=4),
        line(9, "E", "2023", "BBB", g="12", mp="30", pts="0", fga="0", fta="0", player_id=5),
        line(10, "F", "2023", "BBB", g="12", mp="36", pts="3", fga="1", fta="0", player_id=6),
        line(11, "G", "2023", "TOT", g="20", mp="400", pts="100", fga="100", fta="0", player_id=7),
        line(12, "G", "2023", "AAA", g="30", mp="600", pts="200", fga="200", fta="0", player_id=7),
    ]
    return frame(spark, rows)


def test_numbers_read_from_text(spark):
    # Made-up delivery text: padding, markers and junk written for the test.
    df = frame(spark, [line(1, "X", " 1998 ", "AAA", g=" 57 ", mp="1e2", pts="abc", fga="", fta=None,
                            ast="NaN", stl="-3.5", blk="+.5", tov="n/a", pf="1.", orb="?")])
    row = cleaning.coerce_numeric(df).first()
    assert row.season == 1998
    assert (row.g, row.mp, row.pts, row.fga, row.fta) == (57.0, 100.0, 0.0, 0.0, 0.0)
    assert (row.ast, row.stl, row.blk, row.tov, row.pf, row.orb) == (0.0, -3.5, 0.5, 0.0, 1.0, 0.0)


def test_unreadable_season_is_null(spark):
    # Made-up unreadable seasons.
    df = frame(spark, [line(1, "X", "19x8", "AAA"), line(2, "X", "1998.5", "AAA")])
    assert [r.season for r in cleaning.coerce_numeric(df).orderBy("seas_id").collect()] == [None, None]


def test_eligibility_boundaries(spark, fixture_lines):
    kept = {r.seas_id for r in cleaning.eligible_rows(cleaning.coerce_numeric(fixture_lines)).collect()}
    assert 5 not in kept  # exactly ten games
    assert 6 in kept  # 1980 and eleven games
    assert 7 not in kept  # 1979
    assert 8 not in kept  # minutes not recorded


def test_rates_and_rounding(spark, fixture_lines):
    by_id = {r.seas_id: r for r in metrics_of(fixture_lines).collect()}
    assert by_id[1].pts_per_36_min == 18.0
    assert by_id[6].pts_per_36_min == 0.67  # 0.6749999... rounds down
    assert by_id[1].ts_pct_calc == pytest.approx(0.571066, abs=1e-6)
    assert by_id[6].ts_pct_calc == pytest.approx(0.255102, abs=1e-6)
    assert by_id[9].ts_pct_calc == 0.0 and by_id[9].pts_per_36_min == 0.0
    assert by_id[10].ts_pct_calc == 1.5  # above one, not capped
    assert by_id[1].mp_per_game == 30.0 and by_id[1].pts_per_game == 15.0


def test_absent_columns_are_skipped(spark):
    df = spark.createDataFrame([(10.0, 100.0)], "pts double, mp double")
    out = metrics.per_36_rates(df)
    assert out.columns == ["pts", "mp", "pts_per_36_min"]
    assert metrics.per_36_rates(spark.createDataFrame([(1.0,)], "pts double")).columns == ["pts"]


def test_per_game_guards(spark):
    df = spark.createDataFrame([(0.0, 10.0, 5.0), (None, 10.0, 5.0)], "g double, mp double, pts double")
    assert [(r.mp_per_game, r.pts_per_game) for r in metrics.per_game_rates(df).collect()] == [(0.0, 0.0)] * 2


def test_representative_rows(spark, fixture_lines):
    m = metrics_of(fixture_lines)
    latest = {r.player: r.seas_id for r in selection.latest_season(m).collect()}
    by_games = {r.player: r.seas_id for r in selection.latest_season_by_games(m).collect()}
    assert latest["A"] == 1 and by_games["A"] == 1
    assert latest["B"] == 6
    assert latest["G"] == 11 and by_games["G"] == 12  # short season total loses on games
    per_season = {(r.player, r.season): r.seas_id for r in selection.one_row_per_season(m).collect()}
    assert per_season[("A", 2022)] == 4 and per_season[("A", 2023)] == 1


def test_one_row_per_season_is_idempotent(spark, fixture_lines):
    once = selection.one_row_per_season(metrics_of(fixture_lines))
    twice = selection.one_row_per_season(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_fused_choice_equals_two_steps(spark, small_folder):
    from courtside.plans import jobs
    m = jobs.player_metrics(spark, small_folder)
    fused = selection.latest_season(m)
    from pyspark.sql import functions as F
    two = selection.first_per_group(selection.one_row_per_season(m), ["player"], [F.col("season").desc()])
    assert sorted(fused.collect()) == sorted(two.collect())


def test_latest_version_wins_and_copies_collapse(spark):
    later = BASE_TIME + timedelta(days=30)
    rows = [line(1, "X", "2025", "AAA", g="20", created_at=later), line(1, "X", "2025", "AAA", g="12"),
            line(1, "X", "2025", "AAA", g="20", created_at=later), line(2, "Y", "2025", "AAA")]
    out = current.current_totals(frame(spark, rows)).orderBy("seas_id").collect()
    assert [(r.seas_id, r.g) for r in out] == [(1, "20"), (2, "20")]


def test_complete_features_drops_null_team_and_nan(spark):
    df = spark.createDataFrame(
        [(1, 1, "A", 2023, None, *([1.0] * 7)), (2, 2, "B", 2023, "AAA", float("nan"), *([1.0] * 6)),
         (3, 3, "C", 2023, "AAA", *([1.0] * 7))],
        "seas_id long, player_id long, player string, season int, tm string, " +
        ", ".join(f"{f} double" for f in selection.FEATURES))
    assert [r.player for r in selection.complete_features(df).collect()] == ["C"]


def test_header_rule(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`3P%` long, `WS/48` long, PTS long")
    assert cleaning.normalize_headers(df).columns == ["3p_pct", "ws/48", "pts"]
    twice = cleaning.normalize_headers(cleaning.normalize_headers(df))
    assert twice.columns == ["3p_pct", "ws/48", "pts"]
    with pytest.raises(ValueError):
        cleaning.normalize_headers(spark.createDataFrame([(1, 2)], "PTS long, pts long"))


def test_line_breaks_are_not_spaces(spark):
    # Made-up fields with a trailing line break and a leading tab.
    df = frame(spark, [line(1, "X", "1998\n", "AAA", g="57\n", mp="\t40", pts="12")])
    row = cleaning.coerce_numeric(df).first()
    assert (row.season, row.g, row.mp, row.pts) == (None, 0.0, 0.0, 12.0)
