"""Ingest of the provider's advanced-metrics file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.columns import ADVANCED_METRICS, METRICS_COLUMNS
from courtside.operators.cleaning import _number_sql, coerce_numeric, normalize_headers
from courtside.functions.parsing import SIGNED_WHOLE
from courtside.operators.metrics import METRICS_CTE

# Output columns of the cleaned advanced table, in order.
ADVANCED_COLUMNS = ["seas_id", "season", "player_id", "player", "tm", *ADVANCED_METRICS, "created_at"]

# Metrics that only the advanced file has.
ADVANCED_ONLY = [c for c in ADVANCED_METRICS if c not in ("g", "mp")]


def clean_advanced(advanced: DataFrame) -> DataFrame:
    """Normalised headers, metrics as doubles, season as an integer, one row per seas_id.

    Rows that share a ``seas_id`` are copies, so ``dropDuplicates`` keeps any
    of them; the dedupe shuffles by ``seas_id`` and the split that follows
    reuses that partitioning.
    """
    typed = coerce_numeric(normalize_headers(advanced), columns=ADVANCED_METRICS)
    return typed.dropDuplicates(["seas_id"]).select(*ADVANCED_COLUMNS)


def flag_missing_totals(advanced: DataFrame, totals_ids: DataFrame) -> DataFrame:
    """Advanced lines with ``quarantined`` = no current totals line has their seas_id.

    The ids are reduced to distinct values (map-side) and left-joined once, so
    kept and quarantined lines come out of one pass.
    """
    ids = totals_ids.select("seas_id").distinct().withColumn("_has_totals", F.lit(True))
    return advanced.join(ids, "seas_id", "left").withColumn(
        "quarantined", F.col("_has_totals").isNull()).drop("_has_totals")


def split_by_totals(advanced: DataFrame, totals_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined): advanced lines with and without a current totals line.

    ``totals_ids`` needs only a ``seas_id`` column; every delivered seas_id has a
    current line, so the ids of the raw deliveries serve without a dedupe.
    """
    ids = totals_ids.select("seas_id")
    return advanced.join(ids, "seas_id", "left_semi"), advanced.join(ids, "seas_id", "left_anti")


# DuckDB SQL for the kept advanced lines.
ADVANCED_INGEST_SQL = f"""WITH a AS (SELECT DISTINCT ON (seas_id) * FROM season_advanced)
SELECT seas_id,
  CASE WHEN regexp_full_match(trim(season), '{SIGNED_WHOLE}') THEN TRY_CAST(trim(season) AS INTEGER) END AS season,
  player_id, player, tm, {", ".join(_number_sql(c) for c in ADVANCED_METRICS)}, created_at
FROM a WHERE seas_id IN (SELECT seas_id FROM season_totals)"""

# DuckDB SQL for the quarantined advanced lines.
ADVANCED_QUARANTINE_SQL = ADVANCED_INGEST_SQL.replace(
    "WHERE seas_id IN (SELECT seas_id FROM season_totals)", "WHERE seas_id NOT IN (SELECT seas_id FROM season_totals)")

# DuckDB SQL for metrics rows beside their advanced metrics.
ADVANCED_WITH_TOTALS_SQL = f"""WITH {METRICS_CTE}, cleaned AS ({ADVANCED_INGEST_SQL})
SELECT {", ".join(f"m.{c}" for c in METRICS_COLUMNS)}, {", ".join(f"c.{c}" for c in ADVANCED_ONLY)}
FROM metrics m JOIN cleaned c USING (seas_id)"""
