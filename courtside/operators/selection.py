"""Choosing one row per player (and season) from the metrics table.

A traded player has a line per team plus a season total (``tm = 'TOT'``).
Every choice here is a ``row_number() = 1`` window; Spark plans it as a partial
top-1 before the shuffle and a final top-1 after it, so even a name carried by
a third of all rows ships only one candidate per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.columns import FEATURES, TOTAL_MARKER
from courtside.operators.metrics import METRICS_CTE


def _is_total() -> Column:
    return F.coalesce(F.col("tm") == TOTAL_MARKER, F.lit(False))


def first_per_group(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each ``keys`` group under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def _season_total_first() -> list[Column]:
    return [_is_total().desc(), F.col("g").desc(), F.col("tm").asc_nulls_last(), F.col("seas_id").asc()]


def one_row_per_season(metrics: DataFrame, entity: str = "player") -> DataFrame:
    """One row per entity and season, preferring the season total, then more games."""
    return first_per_group(metrics, [entity, "season"], _season_total_first())


def latest_season(metrics: DataFrame, entity: str = "player") -> DataFrame:
    """Each entity's season-total row of its latest eligible season.

    Fuses "one row per season" and "latest season" into one window ordered by
    season descending and then the season-total preference: one shuffle, not two.
    """
    return first_per_group(metrics, [entity], [F.col("season").desc()] + _season_total_first())


def latest_season_by_games(metrics: DataFrame, entity: str = "player") -> DataFrame:
    """Latest eligible season, then the line with the most games (a team line can beat a short total)."""
    order = [F.col("season").desc(), F.col("g").desc(), _is_total().desc(),
             F.col("tm").asc_nulls_last(), F.col("seas_id").asc()]
    return first_per_group(metrics, [entity], order)


def latest_season_by_id(metrics: DataFrame) -> DataFrame:
    """The representative row per ``player_id``, so players sharing a name stay apart."""
    return latest_season(metrics, entity="player_id")


def complete_features(representatives: DataFrame, keys: list[str] | None = None,
                      features: list[str] = FEATURES) -> DataFrame:
    """Clustering input: keys and features, without rows missing a key or feature (null or NaN)."""
    keys = keys or ["seas_id", "player_id", "player", "season", "tm"]
    required = [k for k in ("player", "season", "tm") if k in keys] + list(features)
    return representatives.select(*keys, *features).dropna(how="any", subset=required)


_TOT_FIRST_SQL = "(tm = 'TOT') IS TRUE DESC, g DESC, tm ASC NULLS LAST, seas_id ASC"

# DuckDB SQL: representative rows and clustering input as common table expressions.
SELECTION_CTE = METRICS_CTE + f""",
per_season AS (
  SELECT * FROM metrics
  QUALIFY row_number() OVER (PARTITION BY player, season ORDER BY {_TOT_FIRST_SQL}) = 1
),
latest AS (
  SELECT * FROM per_season
  QUALIFY row_number() OVER (PARTITION BY player ORDER BY season DESC) = 1
),
latest_by_games AS (
  SELECT * FROM metrics
  QUALIFY row_number() OVER (PARTITION BY player ORDER BY season DESC, g DESC,
          (tm = 'TOT') IS TRUE DESC, tm ASC NULLS LAST, seas_id ASC) = 1
),
features AS (
  SELECT seas_id, player_id, player, season, tm, {", ".join(FEATURES)}
  FROM latest
  WHERE player IS NOT NULL AND season IS NOT NULL AND tm IS NOT NULL
    AND {" AND ".join(f"{f} IS NOT NULL AND NOT isnan({f})" for f in FEATURES)}
)"""

# DuckDB SQL for one row per player and season.
ONE_ROW_PER_SEASON_SQL = f"WITH {SELECTION_CTE} SELECT * FROM per_season"
# DuckDB SQL for the latest-season representative row.
LATEST_SEASON_SQL = f"WITH {SELECTION_CTE} SELECT * FROM latest"
# DuckDB SQL for the games-first representative row.
LATEST_SEASON_BY_GAMES_SQL = f"WITH {SELECTION_CTE} SELECT * FROM latest_by_games"
# DuckDB SQL for the representative row per player id.
LATEST_SEASON_BY_ID_SQL = f"""WITH {METRICS_CTE}
SELECT * FROM metrics
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY season DESC, {_TOT_FIRST_SQL}) = 1"""
# DuckDB SQL for the clustering input.
COMPLETE_FEATURES_SQL = f"WITH {SELECTION_CTE} SELECT * FROM features"
