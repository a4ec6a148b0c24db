"""Leaderboards and single-line picks (top-k overall, per season, per stat).

Every top-k is ``row_number() <= k`` over a window.  Spark keeps the k best
rows of each group in every input partition before the shuffle (a partial
window group limit), so a season or stat holding a third of all rows still
moves only ``k`` rows per partition.  Orders always end in player, team and
``seas_id`` so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.cleaning import DEFAULT_SEASON
from courtside.operators.metrics import METRICS_CTE

# Stats ranked by the season leaderboards.
LEADER_STATS = ("pts", "trb", "ast")
# Minimum field-goal attempts of a qualified shooter, and the board size.
MIN_ATTEMPTS = 250
BOARD_SIZE = 10


def top_n(df: DataFrame, keys: list[str], order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each ``keys`` group under ``order``, numbered 1..n in ``rank``."""
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def _line_tiebreak() -> list[Column]:
    return [F.col("player").asc(), F.col("tm").asc_nulls_last(), F.col("seas_id").asc()]


def leader_order() -> list[Column]:
    """Leaderboard order: value descending, then player, team (nulls last) and seas_id."""
    return [F.col("value").desc()] + _line_tiebreak()


def stat_leaders(rows: DataFrame, stats: tuple[str, ...] = LEADER_STATS, n: int = BOARD_SIZE,
                 by_season: bool = False) -> DataFrame:
    """Top ``n`` lines by each stat (per season when ``by_season``).

    TOT and team lines both count, so a traded player can appear twice.
    """
    ids = ["seas_id", "player", "tm"] + (["season"] if by_season else [])
    long = rows.unpivot(ids, list(stats), "stat", "value")
    keys = (["season"] if by_season else []) + ["stat"]
    ranked = top_n(long, keys, leader_order(), n)
    cols = keys + [F.col("rank").cast("int").alias("rank"), "seas_id", "player", "tm", "value"]
    return ranked.select(*cols)


def top_true_shooting(metrics: DataFrame, n: int = BOARD_SIZE) -> DataFrame:
    """The ``n`` most efficient shooting lines over all seasons, no minimum volume."""
    order = [F.col("ts_pct_calc").desc(), F.col("player").asc(), F.col("season").asc(),
             F.col("tm").asc_nulls_last(), F.col("seas_id").asc()]
    return top_n(metrics, [], order, n).select(
        F.col("rank").cast("int").alias("rank"), "seas_id", "player", "season", "tm",
        "pts_per_36_min", "ts_pct_calc")


def qualified_shooters(metrics: DataFrame, min_attempts: float = MIN_ATTEMPTS, n: int = BOARD_SIZE,
                       by_season: bool = False) -> DataFrame:
    """Top ``n`` lines by true shooting among lines with more than ``min_attempts`` attempts."""
    keys = ["season"] if by_season else []
    ranked = top_n(metrics.where(F.col("fga") > min_attempts), keys,
                   [F.col("ts_pct_calc").desc()] + _line_tiebreak(), n)
    return ranked.select(*keys, F.col("rank").cast("int").alias("rank"), "seas_id", "player", "tm",
                         "fga", "pts_per_36_min", "ts_pct_calc")


def most_minutes(season_rows: DataFrame) -> DataFrame:
    """The starter: the line with the most minutes (no row when there are none)."""
    return top_n(season_rows, [], [F.col("mp").desc()] + _line_tiebreak(), 1) \
        .select("seas_id", "player", "tm", "mp", "pts", "pts_per_36_min")


def fewest_minutes_from(season_rows: DataFrame, threshold: Column) -> DataFrame:
    """The line with the fewest minutes at or above ``threshold`` (a scalar column)."""
    return top_n(season_rows.where(F.col("mp") >= threshold), [],
                 [F.col("mp").asc()] + _line_tiebreak(), 1).drop("rank")


def approx_median(column: str, relative_error: float = 0.01) -> Column:
    """Approximate median with the given relative rank error."""
    return F.percentile_approx(column, 0.5, int(round(1 / relative_error)))


def exact_lower_median(column: str) -> Column:
    """The value at position ceil(n / 2) in ascending order."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {column})")


def median_minutes_player(season_rows: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """The reserve: fewest minutes at or above the season's approximate median.

    The median stays inside the plan as a scalar subquery; no value is
    collected to the driver.
    """
    median = season_rows.agg(approx_median("mp", relative_error)).scalar()
    return fewest_minutes_from(season_rows, median).select(
        "seas_id", "player", "tm", "mp", "pts", "pts_per_36_min", median.cast("double").alias("median_mp"))


def normalization_effect(season_rows: DataFrame) -> DataFrame:
    """Total and per-36 points of the starter and of the exact-median reserve, four rows."""
    starter = most_minutes(season_rows).withColumn("role", F.lit("starter"))
    median = season_rows.agg(exact_lower_median("mp")).scalar()
    reserve = fewest_minutes_from(season_rows, median).withColumn("role", F.lit("reserve"))
    both = starter.select("role", "seas_id", "player", "pts", "pts_per_36_min").unionByName(
        reserve.select("role", "seas_id", "player", "pts", "pts_per_36_min"))
    return both.select("role", "seas_id", "player", F.inline(F.array(
        F.struct(F.lit("total_points").alias("kind"), F.col("pts").alias("value")),
        F.struct(F.lit("points_per_36").alias("kind"), F.col("pts_per_36_min").alias("value")),
    ))).select("role", "kind", "seas_id", "player", "value")


_LINE_TIES_SQL = "player ASC, tm ASC NULLS LAST, seas_id ASC"

# DuckDB SQL bodies over the metrics common table expression.
SEASON_LEADERS_BODY = f"""SELECT stat, CAST(rank AS INTEGER) AS rank, seas_id, player, tm, value FROM (
  SELECT *, row_number() OVER (PARTITION BY stat ORDER BY value DESC, {_LINE_TIES_SQL}) AS rank
  FROM (UNPIVOT (SELECT seas_id, player, tm, pts, trb, ast FROM eligible WHERE season = {DEFAULT_SEASON})
        ON pts, trb, ast INTO NAME stat VALUE value)
) WHERE rank <= {BOARD_SIZE}"""
LEADERS_BY_SEASON_BODY = f"""SELECT season, stat, CAST(rank AS INTEGER) AS rank, seas_id, player, tm, value FROM (
  SELECT *, row_number() OVER (PARTITION BY season, stat ORDER BY value DESC, {_LINE_TIES_SQL}) AS rank
  FROM (UNPIVOT (SELECT seas_id, season, player, tm, pts, trb, ast FROM eligible)
        ON pts, trb, ast INTO NAME stat VALUE value)
) WHERE rank <= {BOARD_SIZE}"""
TOP_TRUE_SHOOTING_BODY = f"""SELECT CAST(rank AS INTEGER), seas_id, player, season, tm, pts_per_36_min, ts_pct_calc FROM (
  SELECT *, row_number() OVER (ORDER BY ts_pct_calc DESC, player, season, tm ASC NULLS LAST, seas_id) AS rank
  FROM metrics) WHERE rank <= {BOARD_SIZE}"""
TOP_QUALIFIED_BODY = f"""SELECT CAST(rank AS INTEGER), seas_id, player, tm, fga, pts_per_36_min, ts_pct_calc FROM (
  SELECT *, row_number() OVER (ORDER BY ts_pct_calc DESC, {_LINE_TIES_SQL}) AS rank
  FROM metrics WHERE season = {DEFAULT_SEASON} AND fga > {MIN_ATTEMPTS}) WHERE rank <= {BOARD_SIZE}"""
QUALIFIED_BY_SEASON_BODY = f"""SELECT season, CAST(rank AS INTEGER), seas_id, player, tm, fga, pts_per_36_min, ts_pct_calc FROM (
  SELECT *, row_number() OVER (PARTITION BY season ORDER BY ts_pct_calc DESC, {_LINE_TIES_SQL}) AS rank
  FROM metrics WHERE fga > {MIN_ATTEMPTS}) WHERE rank <= {BOARD_SIZE}"""
MOST_MINUTES_BODY = f"""SELECT seas_id, player, tm, mp, pts, pts_per_36_min FROM metrics
WHERE season = {DEFAULT_SEASON} ORDER BY mp DESC, {_LINE_TIES_SQL} LIMIT 1"""
NORMALIZATION_EFFECT_BODY = f"""s AS (SELECT * FROM metrics WHERE season = {DEFAULT_SEASON}),
m AS (SELECT quantile_disc(mp, 0.5) AS m FROM s),
starter AS (SELECT 'starter' AS role, seas_id, player, pts, pts_per_36_min FROM s
            ORDER BY mp DESC, {_LINE_TIES_SQL} LIMIT 1),
reserve AS (SELECT 'reserve' AS role, seas_id, player, pts, pts_per_36_min FROM s, m WHERE mp >= m.m
            ORDER BY mp ASC, {_LINE_TIES_SQL} LIMIT 1),
both_roles AS (SELECT * FROM starter UNION ALL SELECT * FROM reserve)
SELECT role, 'total_points' AS kind, seas_id, player, pts AS value FROM both_roles
UNION ALL SELECT role, 'points_per_36', seas_id, player, pts_per_36_min FROM both_roles"""

# DuckDB SQL statements.
SEASON_LEADERS_SQL = f"WITH {METRICS_CTE} {SEASON_LEADERS_BODY}"
LEADERS_BY_SEASON_SQL = f"WITH {METRICS_CTE} {LEADERS_BY_SEASON_BODY}"
TOP_TRUE_SHOOTING_SQL = f"WITH {METRICS_CTE} {TOP_TRUE_SHOOTING_BODY}"
TOP_QUALIFIED_SHOOTERS_SQL = f"WITH {METRICS_CTE} {TOP_QUALIFIED_BODY}"
QUALIFIED_SHOOTERS_BY_SEASON_SQL = f"WITH {METRICS_CTE} {QUALIFIED_BY_SEASON_BODY}"
MOST_MINUTES_SQL = f"WITH {METRICS_CTE} {MOST_MINUTES_BODY}"
NORMALIZATION_EFFECT_SQL = f"WITH {METRICS_CTE}, {NORMALIZATION_EFFECT_BODY}"
