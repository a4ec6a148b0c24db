"""Rate and efficiency metrics as column expressions.

Every division is guarded: Spark's ANSI mode raises on division by zero, and
the metrics define zero-denominator cases as 0.0.  Literals carry the ``D``
suffix so the arithmetic stays in doubles (a bare ``36.0`` is a decimal in
Spark SQL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.functions.parsing import quoted

# Minutes in the normalised playing time of a per-36 rate.
MINUTES_BASE = 36.0
# Free-throw weight in a shooting possession.
FREE_THROW_WEIGHT = 0.44


def per_minutes_sql(stat: str, minutes: str, base: float = MINUTES_BASE, scale: int = 2) -> str:
    """SQL text of ``round((stat / minutes) * base, scale)``, half up, or 0.0 without minutes.

    Spark rounds a double by its shortest decimal text, so 3 points in 160
    minutes (0.6749999...) gives 0.67.  Divide first, then multiply, then round.
    """
    s, m = quoted(stat), quoted(minutes)
    return f"CASE WHEN {m} <> 0 THEN round(try_divide({s}, {m}) * {base!r}D, {scale}) ELSE 0.0D END"


def per_game_sql(stat: str, games: str) -> str:
    """SQL text of ``stat / games``, unrounded, or 0.0 unless games is above zero (null included)."""
    s, g = quoted(stat), quoted(games)
    return f"CASE WHEN {g} > 0 THEN try_divide({s}, {g}) ELSE 0.0D END"


def true_shooting_sql(pts: str, fga: str, fta: str, weight: float = FREE_THROW_WEIGHT) -> str:
    """SQL text of points per two shooting possessions, ``pts / (2 * (fga + w * fta))``.

    A fraction, neither rounded nor capped at 1; 0.0 on a zero denominator.
    """
    d = f"(2.0D * ({quoted(fga)} + {weight!r}D * {quoted(fta)}))"
    return f"CASE WHEN {d} <> 0 THEN try_divide({quoted(pts)}, {d}) ELSE 0.0D END"


def per_minutes(stat: str, minutes: str, base: float = MINUTES_BASE, scale: int = 2) -> Column:
    """Per-``base``-minutes rate of a stat column, rounded half up to ``scale`` decimals."""
    return F.expr(per_minutes_sql(stat, minutes, base, scale))


def per_game(stat: str, games: str) -> Column:
    """Per-game rate of a stat column."""
    return F.expr(per_game_sql(stat, games))


def true_shooting(pts: str, fga: str, fta: str, weight: float = FREE_THROW_WEIGHT) -> Column:
    """True-shooting fraction from point, attempt and free-throw columns."""
    return F.expr(true_shooting_sql(pts, fga, fta, weight))
