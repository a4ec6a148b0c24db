"""Jobs on changes of players: simulated trades and suggested signings."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import advanced, selection, transfers
from courtside.operators.styles import StyleModel, roster_composition, rosters, team_lines
from courtside.operators.warehouse import key_ranks
from courtside.plans import jobs
from courtside.plans.styles import FORECAST_FROM, NEW_SEASON, fit_style_model, strength_model
from courtside.session import checkpointed, run_folder
from courtside.sources import tables


def _styles_and_teams(spark: SparkSession, folder: str, out_dir: str) -> tuple[StyleModel, DataFrame, DataFrame, DataFrame]:
    """The stored styles, the metrics, the win shares of each line, and the rosters."""
    fit_style_model(spark, folder, f"{out_dir}/style_model")
    model = StyleModel.load(spark, f"{out_dir}/style_model")
    metrics = checkpointed(jobs.player_metrics(spark, folder))
    shares = advanced.clean_advanced(tables.season_advanced(spark, folder)).select("seas_id", "ws")
    return model, metrics, shares, checkpointed(rosters(metrics, shares, model))


def trade_simulation(spark: SparkSession, folder: str, out_dir: str | None = None, since: int = FORECAST_FROM) -> DataFrame:
    """The win shares that a team would gain or lose if one of its players changed places with one of another team.

    Neighbouring lines of a season stand in for the trades asked about.  Each trade is judged alone, by the stored model of
    team strength: the partner takes over the player's minutes, so that they move from one style to the other.
    """
    out_dir = out_dir or run_folder(spark, "trades")
    model, metrics, _, teams = _styles_and_teams(spark, folder, out_dir)
    predict = strength_model(teams, f"{out_dir}/strength_model", since)
    lines = checkpointed(team_lines(metrics.where(F.col("season") >= since), model).select("seas_id", "season", "tm", "mp", "cluster_id"))
    order = F.struct("season", "seas_id")
    places = key_ranks(lines.select(order.alias("line")), "line", "place").select("line.seas_id", "place")
    trades = transfers.trades_between(lines, places).join(teams.select("season", "tm", "styles.minutes"), ["season", "tm"])

    moved = F.transform("minutes", lambda m, k: m + F.when(k + 1 == F.col("style_in"), F.col("mp")).otherwise(0.0)
                        - F.when(k + 1 == F.col("style_out"), F.col("mp")).otherwise(0.0))
    after = F.when(F.col("style_in") == F.col("style_out"), F.col("minutes")).otherwise(moved)
    before = predict(trades.withColumn("features", array_to_vector("minutes"))).withColumnRenamed("prediction", "ws_before")
    judged = predict(before.withColumn("features", array_to_vector(after))).withColumnRenamed("prediction", "ws_after")
    return judged.select("seas_id", "other_seas_id", "season", "tm", "mp", "style_out", "style_in", "ws_before", "ws_after",
                         model.all_centroids().alias("centroids"))


def signing_suggestions(spark: SparkSession, folder: str, out_dir: str | None = None, season: int = NEW_SEASON) -> DataFrame:
    """For every team of ``season``, the style it lacks most compared with winning rosters, and ten players who have it."""
    model, metrics, shares, teams = _styles_and_teams(spark, folder, out_dir or run_folder(spark, "signings"))
    gaps = transfers.style_gaps(roster_composition(teams, model), season)
    current = selection.latest_season_by_id(metrics).where(F.col("season") == season)
    candidates = model.assign(current).join(shares, "seas_id", "left") \
        .select("player_id", "seas_id", "cluster_id", F.coalesce("ws", F.lit(0.0)).alias("ws"))
    members = team_lines(metrics.where(F.col("season") == season), model).select("tm", "player_id").distinct()
    return transfers.suggest_signings(checkpointed(gaps), candidates, members).withColumn("centroids", model.all_centroids())
