"""Jobs on seasons and careers: league trends, scouting sheets, changes of style and forecasts of players' statistics."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.columns import FEATURES
from courtside.operators import advanced, careers, reconcile, selection
from courtside.operators.styles import StyleModel
from courtside.plans import jobs
from courtside.plans.styles import FORECAST_FROM, fit_style_model
from courtside.session import checkpointed, run_folder
from courtside.sources import tables

COMING_SEASON = 2026
# Minutes after which a player's own record counts half in a forecast.
HALF_KNOWN = 1000.0


def season_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One metrics row per player id and season, season totals first."""
    return selection.one_row_per_season(jobs.player_metrics(spark, folder), "player_id")


def season_trends(spark: SparkSession, folder: str) -> DataFrame:
    """League-wide scoring, rebounding, passing, defence and shooting of every season."""
    return careers.season_trends(selection.one_row_per_season(jobs.eligible_rows(spark, folder), "player_id"))


def scouting_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every player's standing in each style feature among those of the same position and season."""
    return careers.scouting_percentiles(checkpointed(season_rows(spark, folder)))


def source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that only one of the provider's two files has, and lines on which they disagree."""
    return reconcile.reconcile(jobs.coerce_numeric(spark, folder), advanced.clean_advanced(tables.season_advanced(spark, folder)))


def style_transitions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """How often players keep their style or change it from one season to the next.

    The style of every player and season is written to ``player_season_styles`` on the way.
    """
    out_dir = out_dir or run_folder(spark, "style-transitions")
    fit_style_model(spark, folder, f"{out_dir}/style_model")
    model = StyleModel.load(spark, f"{out_dir}/style_model")
    styled = model.assign(season_rows(spark, folder)).select("player_id", "season", "seas_id", "player", "cluster_id", "distance")
    tables.write_stage(styled, f"{out_dir}/player_season_styles")
    moves = careers.style_moves(tables.read_stage(spark, f"{out_dir}/player_season_styles"), len(model.centroids))
    return moves.withColumn("centroids", model.all_centroids())


def _forecast_inputs(known: DataFrame) -> DataFrame:
    """``known`` with the vector ``inputs``: for each feature, places of its own that are 0 in the rows of the others.

    One regression over all rows thus learns every feature by itself.
    """
    trust = F.col("minutes") / (F.col("minutes") + HALF_KNOWN)
    values = [F.lit(1.0), trust, F.col("last_value"), F.col("career_value"), trust * F.col("last_value"), trust * F.col("career_value")]
    own = [F.when(F.col("feature") == f, v).otherwise(0.0) for f in FEATURES for v in values]
    return known.withColumn("inputs", array_to_vector(F.array(*own)))


def fit_player_model(known: DataFrame, path: str) -> None:
    """Learn a season's statistics from the seasons before it, and store the model."""
    LinearRegression(featuresCol="inputs", labelCol="actual", fitIntercept=False, regParam=1e-6, solver="normal") \
        .fit(_forecast_inputs(known)).write().overwrite().save(path)


def player_season_forecast(spark: SparkSession, folder: str, out_dir: str | None = None, since: int = FORECAST_FROM,
                           coming: int = COMING_SEASON) -> DataFrame:
    """Each player's statistics for the ``coming`` season, and the same forecast for the seasons from ``since`` on.

    The model learns from seasons before ``since`` only.  Without any, the last value is the forecast.
    """
    path = f"{out_dir or run_folder(spark, 'player-forecast')}/player_model"
    known = checkpointed(careers.earlier_seasons(season_rows(spark, folder), coming))
    past, asked = known.where(F.col("season") < since), known.where(F.col("season") >= since)
    if past.isEmpty():
        predicted = asked.withColumn("prediction", F.col("last_value"))
    else:
        fit_player_model(past, path)
        predicted = LinearRegressionModel.load(path).transform(_forecast_inputs(asked))
    return predicted.select("player_id", "season", "feature", "last_value", F.col("prediction").alias("predicted"), "actual")
