"""Data-quality checks on delivered season-total lines.

All checks are grouped aggregations with map-side combine: copies and hot
keys collapse before the shuffle, and lists (ids, spellings) are collected
only after a first grouping has reduced them to distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.columns import COUNT_COLUMNS, TOTAL_MARKER, TOTALS_COLUMNS
from courtside.functions.parsing import UNSIGNED_WHOLE, full_match_sql, quoted, whole_number_sql
from courtside.functions.text import nfc
from courtside.operators.cleaning import TYPED_LINES_CTE
from courtside.operators.current import CURRENT_LINES_CTE
from courtside.operators.selection import SELECTION_CTE

# Rule names of the line validation, alphabetical.
RULES = ("bad_season", "blank", "made_over_attempted", "no_team", "not_number", "points_mismatch")


def _blank_spark(c: str) -> str:
    return f"({quoted(c)} IS NULL OR trim({quoted(c)}) = '')"


def _not_number_spark(c: str) -> str:
    # One pattern, which blank text matches too; null for a missing field.
    return f"(NOT {full_match_sql(f'trim({quoted(c)})', f'{UNSIGNED_WHOLE}|NA|')})"


def rule_checks(counts: list[str] = COUNT_COLUMNS) -> dict[str, str]:
    """Spark SQL text per rule; true when the line breaks it."""
    fg, fga, ft, fta, x3p, x3pa, pts = (whole_number_sql(c) for c in ("fg", "fga", "ft", "fta", "x3p", "x3pa", "pts"))
    x3p_or_na = f"(CASE WHEN trim(x3p) = 'NA' THEN 0.0D ELSE {x3p} END)"
    return {
        "bad_season": f"NOT coalesce({full_match_sql('season', '[0-9]{4}')}, false)",
        "blank": " OR ".join(_blank_spark(c) for c in counts),
        "made_over_attempted": " OR ".join(f"coalesce({a} > {b}, false)" for a, b in ((fg, fga), (ft, fta), (x3p, x3pa))),
        "no_team": "tm IS NULL",
        "not_number": " OR ".join(_not_number_spark(c) for c in counts),
        "points_mismatch": f"coalesce({pts} <> 2 * {fg} + {x3p_or_na} + {ft}, false)",
    }


def validate_lines(lines: DataFrame) -> DataFrame:
    """Each line with ``rules``: the sorted names of the rules it breaks (empty when clean)."""
    checks = rule_checks()
    rules = "array_compact(array(" + ", ".join(
        f"CASE WHEN coalesce({checks[r]}, false) THEN '{r}' END" for r in RULES) + "))"
    return lines.withColumn("rules", F.expr(rules))


def quarantine(validated: DataFrame) -> DataFrame:
    """Lines breaking at least one rule, as (seas_id, rules)."""
    return validated.where(F.size("rules") > 0).select("seas_id", "rules")


def clean_lines(validated: DataFrame) -> DataFrame:
    """Lines breaking no rule, without the rules column."""
    return validated.where(F.size("rules") == 0).drop("rules")


def late_corrections(deliveries: DataFrame) -> DataFrame:
    """Lines delivered in two or more versions, with when and which columns changed.

    Copies collapse first in a map-side combined grouping by (seas_id,
    created_at); the second grouping sees one row per version.
    """
    compared = [c for c in TOTALS_COLUMNS if c not in ("seas_id", "created_at")]
    versions = deliveries.groupBy("seas_id", "created_at").agg(
        F.first(F.struct(*compared)).alias("v"))
    grouped = versions.groupBy("seas_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
        F.min_by("v", "created_at").alias("first_v"), F.max_by("v", "created_at").alias("last_v"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col("first_v")[c].eqNullSafe(F.col("last_v")[c]), F.lit(c)) for c in sorted(compared)]))
    return grouped.where(F.col("n_versions") >= 2).select(
        "seas_id", F.col("last_v.player_id").alias("player_id"), F.col("last_v.season").alias("season"),
        "n_versions", "first_at", "last_at", changed.alias("changed"))


def shared_names(lines: DataFrame) -> DataFrame:
    """Player names carried by two or more player ids, with the ids ascending."""
    pairs = lines.select("player", "player_id").distinct()
    return pairs.groupBy("player").agg(
        F.count(F.lit(1)).alias("n_ids"), F.sort_array(F.collect_list("player_id")).alias("player_ids")) \
        .where(F.col("n_ids") >= 2)


def name_variants(lines: DataFrame) -> DataFrame:
    """Player ids whose lines carry two or more spellings of the name.

    ``same_when_normalized`` tells whether the spellings agree after Unicode
    NFC normalisation and trimming of spaces.
    """
    spellings = lines.select("player_id", "player").distinct()
    grouped = spellings.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("player")).alias("names"))
    variants = grouped.where(F.col("_n") >= 2)
    normal = variants.select("player_id", F.explode("names").alias("player")) \
        .withColumn("_norm", F.trim(nfc(F.col("player")))) \
        .groupBy("player_id").agg((F.count_distinct("_norm") == 1).alias("same_when_normalized"))
    return variants.join(normal, "player_id").select("player_id", "names", "same_when_normalized")


def natural_key_duplicates(lines: DataFrame) -> DataFrame:
    """Groups of two or more lines sharing player, season and team (null team is a group)."""
    return lines.groupBy("player", "season", "tm").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sort_array(F.collect_list("seas_id")).alias("seas_ids")) \
        .where(F.col("n_lines") >= 2)


def tot_consistency(typed: DataFrame) -> DataFrame:
    """Every TOT line beside the sums of the same player's team lines in that season.

    Team sums are a partial aggregation joined to the TOT lines on
    (player_id, season); consistent needs two or more team lines and equal
    games, minutes and points.
    """
    is_total = F.coalesce(F.col("tm") == TOTAL_MARKER, F.lit(False))
    totals = typed.where(is_total).select("seas_id", "player_id", "season", "g", "mp", "pts")
    teams = typed.where(~is_total).groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("n_team_lines"), F.sum("g").alias("g_sum"),
        F.sum("mp").alias("mp_sum"), F.sum("pts").alias("pts_sum"))
    joined = totals.join(teams, (totals.player_id == teams.player_id)
                         & totals.season.eqNullSafe(teams.season), "left")
    n = F.coalesce(teams.n_team_lines, F.lit(0)).cast("long")
    g_sum, mp_sum, pts_sum = (F.coalesce(teams[c], F.lit(0.0)) for c in ("g_sum", "mp_sum", "pts_sum"))
    consistent = (n >= 2) & (totals.g == g_sum) & (totals.mp == mp_sum) & (totals.pts == pts_sum)
    return joined.select(
        totals.seas_id, totals.player_id, totals.season, n.alias("n_team_lines"),
        totals.g.alias("g_tot"), g_sum.alias("g_sum"), totals.mp.alias("mp_tot"), mp_sum.alias("mp_sum"),
        totals.pts.alias("pts_tot"), pts_sum.alias("pts_sum"), consistent.alias("consistent"))


def career_totals(typed: DataFrame) -> DataFrame:
    """Career sums per player id, taking a traded season from its TOT lines only."""
    stats = ["g", "mp", "pts", "trb", "ast"]
    is_total = F.coalesce(F.col("tm") == TOTAL_MARKER, F.lit(False))
    seasons = typed.where(F.col("season").isNotNull()).groupBy("player_id", "season").agg(
        F.max(is_total).alias("_has_total"),
        *[F.sum(F.when(is_total, F.col(s))).alias(f"_tot_{s}") for s in stats],
        *[F.sum(s).alias(f"_all_{s}") for s in stats])
    chosen = seasons.select("player_id", "season", *[
        F.when(F.col("_has_total"), F.col(f"_tot_{s}")).otherwise(F.col(f"_all_{s}")).alias(s) for s in stats])
    return chosen.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_seasons"), F.min("season").alias("first_season"),
        F.max("season").alias("last_season"), *[F.sum(s).alias(s) for s in stats])


def stage_counts(deliveries: DataFrame, current: DataFrame, eligible: DataFrame,
                 clustering_input: DataFrame) -> DataFrame:
    """Rows kept at each stage, from delivery to clustering input."""
    stages = [("delivered", deliveries), ("current", current), ("eligible", eligible),
              ("clustering_input", clustering_input)]
    out = None
    for name, df in stages:
        counted = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows")
        out = counted if out is None else out.unionByName(counted)
    return out


def _blank_sql(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '')"


def _whole_sql(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '[0-9]+') THEN TRY_CAST(trim({c}) AS DOUBLE) END)"


_RULE_SQL = {
    "bad_season": "NOT regexp_full_match(season, '[0-9]{4}')",
    "blank": " OR ".join(_blank_sql(c) for c in COUNT_COLUMNS),
    "made_over_attempted": " OR ".join(
        f"coalesce({_whole_sql(a)} > {_whole_sql(b)}, false)" for a, b in (("fg", "fga"), ("ft", "fta"), ("x3p", "x3pa"))),
    "no_team": "tm IS NULL",
    "not_number": " OR ".join(
        f"(NOT {_blank_sql(c)} AND trim({c}) <> 'NA' AND NOT regexp_full_match(trim({c}), '[0-9]+'))"
        for c in COUNT_COLUMNS),
    "points_mismatch": (f"coalesce({_whole_sql('pts')} <> 2 * {_whole_sql('fg')} + "
                        f"(CASE WHEN trim(x3p) = 'NA' THEN 0.0 ELSE {_whole_sql('x3p')} END) + {_whole_sql('ft')}, false)"),
}

# DuckDB SQL for the quarantine of current lines breaking a rule.
TOTALS_VALIDATION_SQL = f"""WITH {CURRENT_LINES_CTE},
checked AS (SELECT seas_id, list_filter([{", ".join(
    f"CASE WHEN coalesce({_RULE_SQL[r]}, false) THEN '{r}' END" for r in RULES)}], lambda x: x IS NOT NULL) AS rules
  FROM current_lines)
SELECT seas_id, rules FROM checked WHERE len(rules) > 0"""

_COMPARED = sorted(c for c in TOTALS_COLUMNS if c not in ("seas_id", "created_at"))
# DuckDB SQL for lines delivered in more than one version.
LATE_CORRECTIONS_SQL = f"""WITH v AS (SELECT DISTINCT ON (seas_id, created_at) * FROM season_totals),
g AS (SELECT seas_id, count(*) AS n_versions, min(created_at) AS first_at, max(created_at) AS last_at,
             arg_min(v, created_at) AS f, arg_max(v, created_at) AS l
      FROM v GROUP BY seas_id HAVING count(*) >= 2)
SELECT seas_id, l.player_id, l.season, n_versions, first_at, last_at,
  list_filter([{", ".join(f"CASE WHEN f.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in _COMPARED)}],
              lambda x: x IS NOT NULL) AS changed
FROM g"""

# DuckDB SQL for names shared by several player ids.
SHARED_NAMES_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT player, count(DISTINCT player_id) AS n_ids, list_sort(list(DISTINCT player_id)) AS player_ids
FROM current_lines GROUP BY player HAVING count(DISTINCT player_id) >= 2"""

# DuckDB SQL for natural-key duplicates.
NATURAL_KEY_DUPLICATES_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT player, season, tm, count(*) AS n_lines, list_sort(list(seas_id)) AS seas_ids
FROM current_lines GROUP BY player, season, tm HAVING count(*) >= 2"""

# DuckDB SQL for the TOT consistency check.
TOT_CONSISTENCY_SQL = f"""WITH {TYPED_LINES_CTE},
t AS (SELECT * FROM typed_lines WHERE tm = 'TOT'),
s AS (SELECT player_id, season, count(*) AS n, sum(g) AS g, sum(mp) AS mp, sum(pts) AS pts
      FROM typed_lines WHERE tm IS DISTINCT FROM 'TOT' GROUP BY player_id, season)
SELECT t.seas_id, t.player_id, t.season, coalesce(s.n, 0) AS n_team_lines,
  t.g, coalesce(s.g, 0.0), t.mp, coalesce(s.mp, 0.0), t.pts, coalesce(s.pts, 0.0),
  coalesce(s.n, 0) >= 2 AND t.g = coalesce(s.g, 0.0) AND t.mp = coalesce(s.mp, 0.0) AND t.pts = coalesce(s.pts, 0.0)
FROM t LEFT JOIN s ON t.player_id = s.player_id AND t.season IS NOT DISTINCT FROM s.season"""

# DuckDB SQL for career totals.
CAREER_TOTALS_SQL = f"""WITH {TYPED_LINES_CTE},
ps AS (SELECT player_id, season, bool_or(tm = 'TOT') AS has_tot,
  {", ".join(f"sum(CASE WHEN tm = 'TOT' THEN {s} END) AS t_{s}, sum({s}) AS a_{s}" for s in ("g", "mp", "pts", "trb", "ast"))}
  FROM typed_lines WHERE season IS NOT NULL GROUP BY player_id, season)
SELECT player_id, count(*) AS n_seasons, min(season), max(season),
  {", ".join(f"sum(CASE WHEN has_tot THEN t_{s} ELSE a_{s} END)" for s in ("g", "mp", "pts", "trb", "ast"))}
FROM ps GROUP BY player_id"""

# DuckDB SQL for the stage counts.
STAGE_COUNTS_SQL_TEMPLATE = """SELECT 'delivered', count(*) FROM season_totals
UNION ALL SELECT 'current', count(*) FROM current_lines
UNION ALL SELECT 'eligible', count(*) FROM eligible
UNION ALL SELECT 'clustering_input', count(*) FROM features"""
STAGE_COUNTS_SQL = f"WITH {SELECTION_CTE} {STAGE_COUNTS_SQL_TEMPLATE}"

# DuckDB SQL for the daily delivery monitor.
DELIVERY_COUNTS_BY_DAY_SQL = """WITH d AS (SELECT seas_id, created_at, count(*) AS n FROM season_totals GROUP BY ALL),
f AS (SELECT seas_id, min(created_at) AS first_at FROM d GROUP BY seas_id)
SELECT CAST(timezone('UTC', d.created_at) AS DATE) AS day, sum(n) AS n_rows,
  count(*) FILTER (WHERE d.created_at = f.first_at) AS n_new,
  count(*) FILTER (WHERE d.created_at <> f.first_at) AS n_updates,
  sum(n) - count(*) AS n_copies
FROM d JOIN f USING (seas_id) GROUP BY 1"""

# DuckDB SQL for the current lines breaking no rule.
CLEAN_LINES_SQL = TOTALS_VALIDATION_SQL.replace(
    "SELECT seas_id, rules FROM checked WHERE len(rules) > 0",
    "SELECT c.* FROM current_lines c JOIN checked USING (seas_id) WHERE len(checked.rules) = 0")

# DuckDB SQL for the players whose name is spelled in more than one way.
NAME_VARIANTS_SQL = f"""WITH {CURRENT_LINES_CTE},
pairs AS (SELECT DISTINCT player_id, player FROM current_lines)
SELECT player_id, list_sort(list(player)) AS names,
       count(DISTINCT trim(nfc_normalize(player))) = 1 AS same_when_normalized
FROM pairs GROUP BY player_id HAVING count(*) >= 2"""
