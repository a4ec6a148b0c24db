"""Players and the league over the seasons: trends, scouting ranks and the history that a forecast learns from.

All start from season rows: one row per ``player_id`` and season, so that traded players count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.columns import FEATURES
from courtside.functions.rates import FREE_THROW_WEIGHT, MINUTES_BASE
from courtside.operators.metrics import METRICS_CTE

# Stats whose league-wide rates are followed over the seasons.
TREND_STATS = ["pts", "trb", "ast", "stl", "blk", "tov"]
# Width of the value ranges in which scouting ranks are counted.
RANK_STEP = 0.01


def season_trends(season_rows: DataFrame) -> DataFrame:
    """League-wide rates of each season, as ratios of sums, so that a player with more minutes weighs more.

    A single aggregation with map-side sums; a season's rows never meet in one task.
    """
    total = {c: F.sum(c) for c in [*TREND_STATS, "mp", "fga", "fta", "x3pa"]}

    def ratio(part: Column, whole: Column) -> Column:
        return F.when(whole != 0, F.try_divide(part, whole)).otherwise(0.0)

    return season_rows.groupBy("season").agg(
        F.count("*").alias("n_players"),
        *[ratio(total[s] * MINUTES_BASE, total["mp"]).alias(f"{s}_per_36_min") for s in TREND_STATS],
        ratio(total["x3pa"], total["fga"]).alias("x3pa_share"),
        ratio(total["pts"], 2 * (total["fga"] + FREE_THROW_WEIGHT * total["fta"])).alias("ts_pct_calc"))


def scouting_percentiles(season_rows: DataFrame) -> DataFrame:
    """Where each player stands in each feature among the others of the same season and position, from 0 to 100.

    Equal values are counted before anything is sorted.  Running totals are then taken over ranges of values, and inside
    each range over its values, so that no task has to sort all players of a large season.  All joins are shuffled: there is
    a row per player and feature, which Spark's estimates take for few enough to broadcast.
    """
    group = ["season", "position"]
    players = season_rows.withColumn("position", F.substring_index("pos", "-", 1))
    features = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES])
    long = players.select("seas_id", *group, F.inline(features))

    counted = long.groupBy(*group, "feature", "value").agg(F.count("*").alias("equal")) \
        .withColumn("range", F.floor(F.col("value") / RANK_STEP))
    ranges = counted.groupBy(*group, "feature", "range").agg(F.sum("equal").alias("size"))
    own = Window.partitionBy(*group, "feature")
    ranges = ranges.select(*group, "feature", "range", F.sum("size").over(own).alias("players"),
                           (F.sum("size").over(own.orderBy("range")) - F.col("size")).alias("before"))
    inside = Window.partitionBy(*group, "feature", "range").orderBy("value")
    counted = counted.withColumn("inside", F.sum("equal").over(inside) - F.col("equal"))
    ranks = _join(counted, ranges, [*group, "feature", "range"]).select(
        *group, "feature", "value", (F.col("players") - 1).alias("n_peers"),
        F.when(F.col("players") > 1, 100.0 * (F.col("before") + F.col("inside") + (F.col("equal") - 1) / 2)
               / F.nullif(F.col("players") - 1, F.lit(0))).alias("rank"))

    sheet = _join(long, ranks, [*group, "feature", "value"]).groupBy("seas_id").agg(
        F.first("n_peers").alias("n_peers"),
        *[F.max(F.when(F.col("feature") == f, F.col("rank"))).alias(f"{f}_rank") for f in FEATURES])
    return players.select("seas_id", "player_id", "player", *group).join(sheet.hint("merge"), "seas_id")


def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """An inner join, never a broadcast, in which null keys equal each other."""
    renamed = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(renamed.hint("merge"), same).drop(*[f"_{k}" for k in keys])


def style_moves(styled: DataFrame, styles: int) -> DataFrame:
    """How often players keep a style or change it from one season to the next, for every two of ``styles`` styles.

    ``styled`` has one row per ``player_id`` and season with its ``cluster_id``.  Only consecutive years count.
    """
    career = Window.partitionBy("player_id").orderBy("season")
    moves = (styled.select(F.lag("cluster_id").over(career).alias("from_style"), F.col("cluster_id").alias("to_style"),
                           (F.col("season") - F.lag("season").over(career)).alias("years"))
             .where("years = 1").groupBy("from_style", "to_style").agg(F.count("*").alias("found")))
    numbers = range(1, styles + 1)
    grid = styled.sparkSession.createDataFrame([(a, b) for a in numbers for b in numbers], "from_style int, to_style int")
    n_moves = F.coalesce("found", F.lit(0))
    left = F.sum(n_moves).over(Window.partitionBy("from_style"))
    return grid.join(moves, ["from_style", "to_style"], "left").select(
        "from_style", "to_style", n_moves.cast("long").alias("n_moves"),
        F.when(left > 0, n_moves / F.nullif(left, F.lit(0))).otherwise(0.0).alias("share"))


def earlier_seasons(season_rows: DataFrame, coming: int) -> DataFrame:
    """What was known of each player before each season: one row per ``player_id``, season and feature.

    ``last_value`` is the feature in the latest earlier season, ``career_value`` its mean over all earlier ones by
    minutes, and ``minutes`` their sum.  ``actual`` is the season's own value.  Players of the last season before ``coming``
    also get a row for ``coming``, without an actual value.  A first season has no row.
    """
    columns = ["player_id", "season", "mp", *FEATURES]
    asked = season_rows.where(F.col("season") == coming - 1).select(
        "player_id", F.lit(coming).alias("season"), *[F.lit(None).cast("double").alias(c) for c in ["mp", *FEATURES]])
    rows = season_rows.where(F.col("season") < coming).select(*columns).unionByName(asked)
    career = Window.partitionBy("player_id").orderBy("season")
    before = career.rowsBetween(Window.unboundedPreceding, -1)
    minutes = F.sum("mp").over(before)
    features = F.array(*[F.struct(
        F.lit(f).alias("feature"), F.lag(f).over(career).alias("last_value"),
        (F.sum(F.col(f) * F.col("mp")).over(before) / minutes).alias("career_value"), F.col(f).alias("actual")) for f in FEATURES])
    known = rows.select("player_id", "season", minutes.alias("minutes"), features.alias("features"))
    return known.where("minutes is not null").select("player_id", "season", "minutes", F.inline("features"))


_SEASON_ROW = """QUALIFY row_number() OVER (PARTITION BY player_id, season
    ORDER BY (tm = 'TOT') IS TRUE DESC, g DESC, tm ASC NULLS LAST, seas_id) = 1"""

# DuckDB SQL for the league's rates by season.
SEASON_TRENDS_SQL = f"""WITH {METRICS_CTE}, rows AS (SELECT * FROM eligible {_SEASON_ROW})
SELECT season, count(*), {", ".join(f"coalesce(36 * sum({s}) / nullif(sum(mp), 0), 0)" for s in TREND_STATS)},
  coalesce(sum(x3pa) / nullif(sum(fga), 0), 0), coalesce(sum(pts) / nullif(2 * (sum(fga) + 0.44 * sum(fta)), 0), 0)
FROM rows GROUP BY season"""


def _rank_sql(feature: str) -> str:
    return f"""100 * (rank() OVER (PARTITION BY season, position ORDER BY {feature}) - 1
    + (count(*) OVER (PARTITION BY season, position, {feature}) - 1) / 2) / nullif(n_peers, 0)"""


# DuckDB SQL for the scouting sheet.
SCOUTING_PERCENTILES_SQL = f"""WITH {METRICS_CTE}, rows AS (SELECT *, split_part(pos, '-', 1) AS position FROM metrics {_SEASON_ROW}),
peers AS (SELECT *, count(*) OVER (PARTITION BY season, position) - 1 AS n_peers FROM rows)
SELECT seas_id, player_id, player, season, position, n_peers, {", ".join(map(_rank_sql, FEATURES))} FROM peers"""
