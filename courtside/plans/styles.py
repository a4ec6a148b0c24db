"""Jobs on playing styles: scoring new seasons, rosters and their strength, similar players, and how stable styles are."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.columns import FEATURES
from courtside.operators import advanced, clustering, selection
from courtside.operators.agreement import adjusted_rand
from courtside.operators.neighbours import nearest_neighbours
from courtside.operators.styles import StyleModel, roster_composition as composition, rosters
from courtside.plans import jobs
from courtside.session import checkpointed, run_folder, shuffle_partitions
from courtside.sources import tables

NEW_SEASON = 2025
FORECAST_FROM = 2020


def fit_style_model(spark: SparkSession, folder: str, path: str, before: int | None = None) -> None:
    """Fit the styles on each player's representative row, from seasons ``before`` one if given, and store the model."""
    metrics = jobs.player_metrics(spark, folder)
    if before is not None:
        metrics = metrics.where(F.col("season") < before)
    StyleModel.fit(selection.complete_features(selection.latest_season(metrics))).save(spark, path)


def score_season(spark: SparkSession, folder: str, model_path: str, season: int = NEW_SEASON) -> DataFrame:
    """The style of every line of a season, from a stored model and without a fit."""
    lines = jobs.player_metrics(spark, folder).where(F.col("season") == season)
    return StyleModel.load(spark, model_path).assign(lines) \
        .select("seas_id", "player_id", "player", "tm", "cluster_id", "distance", "centroid")


def score_new_season(spark: SparkSession, folder: str, out_dir: str | None = None, season: int = NEW_SEASON) -> DataFrame:
    """Fit and store the styles of all earlier seasons, then score the new season's lines with them."""
    path = f"{out_dir or run_folder(spark, 'styles')}/style_model"
    fit_style_model(spark, folder, path, before=season)
    return score_season(spark, folder, path, season)


def _rosters(spark: SparkSession, folder: str, out_dir: str) -> tuple[DataFrame, StyleModel]:
    fit_style_model(spark, folder, f"{out_dir}/style_model")
    model = StyleModel.load(spark, f"{out_dir}/style_model")
    lines = advanced.clean_advanced(tables.season_advanced(spark, folder))
    return rosters(jobs.player_metrics(spark, folder), lines, model), model


def roster_composition(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """How each team of each season was made up of playing styles, beside its win shares."""
    return composition(*_rosters(spark, folder, out_dir or run_folder(spark, "rosters")))


def _style_minutes(teams: DataFrame) -> DataFrame:
    return teams.withColumn("features", array_to_vector(F.col("styles.minutes")))


def fit_strength_model(teams: DataFrame, path: str, before: int = FORECAST_FROM) -> None:
    """Learn a team's win shares from the minutes of each style, in the seasons ``before`` one, and store the model."""
    known = _style_minutes(teams.where(F.col("season") < before))
    LinearRegression(featuresCol="features", labelCol="team_ws", regParam=0.01).fit(known).write().overwrite().save(path)


def team_strength_forecast(spark: SparkSession, folder: str, out_dir: str | None = None, since: int = FORECAST_FROM) -> DataFrame:
    """Forecast the win shares of every team from the season ``since`` on, beside the actual ones.

    The model learns from earlier seasons only.  Without any, the forecast is 0.
    """
    out_dir = out_dir or run_folder(spark, "forecast")
    teams = checkpointed(_rosters(spark, folder, out_dir)[0])
    predict = strength_model(teams, f"{out_dir}/strength_model", since)
    return predict(_style_minutes(teams.where(F.col("season") >= since))) \
        .select("season", "tm", F.col("team_ws").alias("actual_ws"), F.col("prediction").alias("predicted_ws"))


def strength_model(teams: DataFrame, path: str, before: int = FORECAST_FROM) -> Callable[[DataFrame], DataFrame]:
    """Fit and store the model of team strength, and return what applies the stored one to rows with ``features``.

    Without an earlier season to learn from, every ``prediction`` is 0.
    """
    if teams.where(F.col("season") < before).isEmpty():
        return lambda asked: asked.withColumn("prediction", F.lit(0.0))
    fit_strength_model(teams, path, before)
    return LinearRegressionModel.load(path).transform


def minutes_weighted_profiles(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per style and feature, the mean over its players beside the mean weighted by their minutes."""
    path = f"{out_dir or run_folder(spark, 'profiles')}/style_model"
    fit_style_model(spark, folder, path)
    model = StyleModel.load(spark, path)
    players = jobs.latest_season(spark, folder)
    players = selection.complete_features(players, ["seas_id", "player_id", "player", "season", "tm", "mp"])
    features = F.array(*[F.struct(F.lit(name).alias("feature"), F.lit(k).alias("at"), F.col(name).alias("value"))
                         for k, name in enumerate(FEATURES)])
    return (model.assign(players).select("cluster_id", "mp", F.inline(features)).groupBy("cluster_id", "feature", "at").agg(
        F.count("*").alias("num_players"), F.sum("mp").alias("minutes"), F.avg("value").alias("plain_mean"),
        (F.sum(F.col("value") * F.col("mp")) / F.sum("mp")).alias("weighted_mean"))
        .select("cluster_id", "feature", "num_players", "minutes", F.get(model.centroid_of("cluster_id"), F.col("at")).alias("centroid"),
                "plain_mean", "weighted_mean"))


def similar_players(spark: SparkSession, folder: str) -> DataFrame:
    """For every player, the ten others whose scaled features are nearest."""
    players = jobs.latest_season_by_id(spark, folder)
    vectors = checkpointed(clustering.feature_vectors(players, FEATURES, "player_id"))
    return nearest_neighbours(clustering.standardize_features(vectors, "player_id"))


def cluster_stability(spark: SparkSession, folder: str, fits: int = 5, k: int = clustering.STYLES) -> DataFrame:
    """The agreement of k-means fits that differ in their random start and in how the players are partitioned."""
    features = checkpointed(clustering.feature_vectors(jobs.complete_features(spark, folder)))
    scaled = checkpointed(clustering.standardize_features(features))
    found = [clustering.fit_kmeans(scaled, k=k, seed=clustering.SEED + n, num_partitions=shuffle_partitions(spark) + n)
             for n in range(fits)]
    labels = [f"fit_{n}" for n in range(1, fits + 1)]
    grouped = scaled.select(*[(clustering.nearest("features_scaled", list(enumerate(centers))).getField("cluster_id") if centers
                               else F.lit(0)).alias(label) for label, centers in zip(labels, found, strict=True)])
    centroids = spark.createDataFrame(list(enumerate(found, 1)), "fit int, centroids array<array<double>>")
    first, second = (centroids.select(F.col("fit").alias(f"fit_{s}"), F.col("centroids").alias(f"centroids_{s}")) for s in "ab")
    return (adjusted_rand(grouped, labels).withColumnsRenamed({"first": "fit_a", "second": "fit_b", "n": "n_players"})
            .join(first, "fit_a").join(second, "fit_b")
            .select("fit_a", "fit_b", "centroids_a", "centroids_b", "n_players", "agreement"))
