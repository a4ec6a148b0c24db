"""Current lines: the latest delivered version of each season-total line.

The provider re-delivers a line under the same ``seas_id`` (in-season
snapshots, late corrections, exact copies).  The current line is the version
with the greatest ``created_at``; versions that tie on it are identical copies.

Plan: ``row_number() = 1`` over ``seas_id`` by ``created_at`` descending.
Spark turns the rank filter into a partial top-1 before the shuffle, so copies
and superseded versions are dropped map-side and a hot ``seas_id`` sends at
most one row per input partition across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.columns import TOTALS_COLUMNS


def latest_versions(df: DataFrame, key: str | list[str] = "seas_id",
                    version: str = "created_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)) \
        .where(F.col("_version_rank") == 1).drop("_version_rank")


def current_totals(deliveries: DataFrame) -> DataFrame:
    """Current season-total lines, all 36 delivered columns unchanged."""
    return latest_versions(deliveries.select(*TOTALS_COLUMNS))


# DuckDB SQL for the current lines, as a common table expression.
CURRENT_LINES_CTE = """current_lines AS (
  SELECT * FROM season_totals
  QUALIFY row_number() OVER (PARTITION BY seas_id ORDER BY created_at DESC) = 1
)"""

# DuckDB SQL for the current lines.
CURRENT_TOTALS_SQL = f"WITH {CURRENT_LINES_CTE} SELECT * FROM current_lines"
