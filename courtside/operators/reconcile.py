"""Comparing the provider's two files line by line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.text import nfc
from courtside.operators.advanced import ADVANCED_INGEST_SQL
from courtside.operators.cleaning import TYPED_LINES_CTE

NUMBERS, TEXTS = ["g", "mp", "player_id", "season"], ["player", "tm"]


def reconcile(totals: DataFrame, advanced: DataFrame) -> DataFrame:
    """Lines that only one file has, and lines on which both disagree, by ``seas_id``; lines that agree are left out.

    Texts are compared in Unicode's NFC form, without leading and trailing spaces.  That form is worked out only for
    lines whose texts differ as delivered, so most lines never reach Python.
    """
    def side(lines: DataFrame, name: str) -> DataFrame:
        return lines.select("seas_id", F.lit(True).alias(f"in_{name}"), F.struct(*NUMBERS, *TEXTS).alias(name))

    def differ(column: str, form=lambda text: text) -> Column:
        return ~form(F.col(f"totals.{column}")).eqNullSafe(form(F.col(f"advanced.{column}")))

    both = side(totals, "totals").join(side(advanced, "advanced"), "seas_id", "full")
    one_only = F.col("in_totals").isNull() | F.col("in_advanced").isNull()
    suspects = both.where(one_only | F.greatest(*[differ(c) for c in NUMBERS + TEXTS]))
    found = {c: differ(c) for c in NUMBERS} | {c: differ(c, lambda text: F.trim(nfc(text))) for c in TEXTS}
    names = F.array_compact(F.array(*[F.when(found[c], F.lit(c)) for c in sorted(found)]))
    return suspects.select(
        "seas_id", F.coalesce("in_totals", F.lit(False)).alias("in_totals"), F.coalesce("in_advanced", F.lit(False)).alias("in_advanced"),
        F.when(one_only, F.array().cast("array<string>")).otherwise(names).alias("differences")) \
        .where(~F.col("in_totals") | ~F.col("in_advanced") | (F.size("differences") > 0))


# DuckDB SQL for the lines on which the two files differ.
SOURCE_RECONCILIATION_SQL = f"""WITH {TYPED_LINES_CTE},
other AS ({ADVANCED_INGEST_SQL.replace("WHERE seas_id IN (SELECT seas_id FROM season_totals)", "")}),
compared AS (
  SELECT coalesce(t.seas_id, a.seas_id) AS seas_id, t.seas_id IS NOT NULL AS in_totals, a.seas_id IS NOT NULL AS in_advanced,
    CASE WHEN t.seas_id IS NULL OR a.seas_id IS NULL THEN [] ELSE list_filter([
      {", ".join(f"CASE WHEN t.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in ("g", "mp"))},
      CASE WHEN trim(nfc_normalize(t.player)) IS DISTINCT FROM trim(nfc_normalize(a.player)) THEN 'player' END,
      {", ".join(f"CASE WHEN t.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in ("player_id", "season"))},
      CASE WHEN trim(nfc_normalize(t.tm)) IS DISTINCT FROM trim(nfc_normalize(a.tm)) THEN 'tm' END], lambda x: x IS NOT NULL) END AS differences
  FROM typed_lines t FULL JOIN other a ON t.seas_id = a.seas_id)
SELECT * FROM compared WHERE NOT in_totals OR NOT in_advanced OR len(differences) > 0"""
