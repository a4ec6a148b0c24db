"""Cleaning: header names, typed numbers and the eligibility filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.columns import NUMERIC_TOTALS
from courtside.functions.parsing import DECIMAL_NUMBER, SIGNED_WHOLE, number_or_zero, season_number
from courtside.operators.current import CURRENT_LINES_CTE

# Defaults of the eligibility rule: seasons from 1980 and more than ten games.
FIRST_SEASON = 1980
MIN_GAMES = 10
# Season shown by the single-season reports.
DEFAULT_SEASON = 2023


def header_name(name: str) -> str:
    """Cleaned header: lower case with every ``%`` written ``_pct``; nothing else changes."""
    return name.lower().replace("%", "_pct")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`header_name`; fail if two names collide."""
    names = [header_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for source, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {source!r} both become {name!r}")
        seen[name] = source
    return df.toDF(*names)


def header_mapping(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: its position from 1, source name and cleaned name.

    Validates by renaming ``df`` first, so a collision fails the job.
    """
    renamed = normalize_headers(df)
    rows = [(i + 1, src, dst) for i, (src, dst) in enumerate(zip(df.columns, renamed.columns))]
    schema = T.StructType([
        T.StructField("position", T.IntegerType(), False),
        T.StructField("source_name", T.StringType(), False),
        T.StructField("name", T.StringType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def coerce_numeric(df: DataFrame, columns: list[str] = NUMERIC_TOTALS,
                   season: str = "season") -> DataFrame:
    """Read stat columns as doubles (missing or junk as 0.0) and season as an integer.

    Listed columns that are absent are skipped; every other column and every
    row passes through.  One projection, so the plan stays a single codegen stage.
    """
    present = set(df.columns)
    casts = {c: number_or_zero(c) for c in columns if c in present}
    if season in present:
        casts[season] = season_number(season)
    return df.withColumns(casts)


def eligible_rows(typed: DataFrame, first_season: int = FIRST_SEASON,
                  min_games: float = MIN_GAMES) -> DataFrame:
    """Typed lines from ``first_season`` on with minutes played and more than ``min_games`` games.

    Nothing is imputed: lines whose minutes read as 0.0 are dropped.
    """
    return typed.where((F.col("season") >= first_season) & F.col("mp").isNotNull()
                       & (F.col("mp") > 0) & (F.col("g") > min_games))


def season_slice(df: DataFrame, season: int = DEFAULT_SEASON) -> DataFrame:
    """Rows of one season; on a season-partitioned stage this prunes files."""
    return df.where(F.col("season") == season)


def _number_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '{DECIMAL_NUMBER}') "
            f"THEN TRY_CAST(trim({c}) AS DOUBLE) ELSE 0.0 END AS {c}")



# DuckDB SQL: typed current lines, as common table expressions.
TYPED_LINES_CTE = CURRENT_LINES_CTE + """,
typed_lines AS (
  SELECT seas_id,
         CASE WHEN regexp_full_match(trim(season), '""" + SIGNED_WHOLE + """')
              THEN TRY_CAST(trim(season) AS INTEGER) END AS season,
         player_id, player, birth_year, pos, age, experience, lg, tm,
         """ + ",\n         ".join(_number_sql(c) for c in NUMERIC_TOTALS) + """,
         created_at
  FROM current_lines
)"""

# DuckDB SQL: eligible rows as a common table expression.
ELIGIBLE_CTE = TYPED_LINES_CTE + f""",
eligible AS (
  SELECT * FROM typed_lines WHERE season >= {FIRST_SEASON} AND mp > 0 AND g > {MIN_GAMES}
)"""

# DuckDB SQL for the typed current lines.
COERCE_NUMERIC_SQL = f"WITH {TYPED_LINES_CTE} SELECT * FROM typed_lines"
# DuckDB SQL for the eligible rows.
ELIGIBLE_ROWS_SQL = f"WITH {ELIGIBLE_CTE} SELECT * FROM eligible"
# DuckDB SQL for one season's eligible rows.
SEASON_SLICE_SQL = f"WITH {ELIGIBLE_CTE} SELECT * FROM eligible WHERE season = {DEFAULT_SEASON}"

