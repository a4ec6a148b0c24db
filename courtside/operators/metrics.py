"""Derived metrics: per-36 rates, per-game rates and true shooting."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtside.columns import METRICS_COLUMNS, PER36_STATS
from courtside.functions import rates
from courtside.operators.cleaning import ELIGIBLE_CTE


def per_36_rates(df: DataFrame, stats: list[str] = PER36_STATS, minutes: str = "mp",
                 base: float = rates.MINUTES_BASE) -> DataFrame:
    """Add ``<stat>_per_36_min`` for each present stat; unchanged without a minutes column."""
    if minutes not in df.columns:
        return df
    present = [s for s in stats if s in df.columns]
    return df.withColumns({f"{s}_per_36_min": rates.per_minutes(s, minutes, base) for s in present})


def per_game_rates(df: DataFrame, games: str = "g") -> DataFrame:
    """Add unrounded ``mp_per_game`` and ``pts_per_game``."""
    return df.withColumns({
        "mp_per_game": rates.per_game("mp", games),
        "pts_per_game": rates.per_game("pts", games),
    })


def true_shooting(df: DataFrame, points: str = "pts", fga: str = "fga", fta: str = "fta") -> DataFrame:
    """Add ``ts_pct_calc``, the true-shooting fraction."""
    return df.withColumn("ts_pct_calc", rates.true_shooting(points, fga, fta))


def player_metrics(eligible: DataFrame) -> DataFrame:
    """The metrics table: identity and volume columns, ten per-36 rates, true
    shooting and per-game minutes and points of every eligible line."""
    return per_game_rates(true_shooting(per_36_rates(eligible))).select(*METRICS_COLUMNS)


def _round_sql(expr: str, digits: int) -> str:
    # DuckDB rounds the binary value; round the shortest decimal text instead,
    # which is how Spark rounds doubles.
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,20)), {digits}) AS DOUBLE)"


# DuckDB SQL: the metrics table as a common table expression.
METRICS_CTE = ELIGIBLE_CTE + """,
metrics AS (
  SELECT seas_id, player_id, player, season, tm, pos, g, mp, pts, fga, fta,
         """ + ",\n         ".join(
    f"CASE WHEN mp <> 0 THEN {_round_sql(f'({s} / mp) * 36', 2)} ELSE 0.0 END AS {s}_per_36_min"
    for s in PER36_STATS) + """,
         CASE WHEN 2 * (fga + 0.44 * fta) <> 0 THEN pts / (2 * (fga + 0.44 * fta)) ELSE 0.0 END AS ts_pct_calc,
         CASE WHEN g > 0 THEN mp / g ELSE 0.0 END AS mp_per_game,
         CASE WHEN g > 0 THEN pts / g ELSE 0.0 END AS pts_per_game
  FROM eligible
)"""

# DuckDB SQL for the metrics table.
PLAYER_METRICS_SQL = f"WITH {METRICS_CTE} SELECT * FROM metrics"
# DuckDB SQL for the per-36 rates.
PER_36_RATES_SQL = (f"WITH {METRICS_CTE} SELECT seas_id, "
                    + ", ".join(f"{s}_per_36_min" for s in PER36_STATS) + " FROM metrics")
# DuckDB SQL for the per-game rates.
PER_GAME_RATES_SQL = f"WITH {METRICS_CTE} SELECT seas_id, mp_per_game, pts_per_game FROM metrics"
# DuckDB SQL for true shooting.
TRUE_SHOOTING_SQL = f"WITH {METRICS_CTE} SELECT seas_id, ts_pct_calc FROM metrics"
