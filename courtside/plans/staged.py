"""The staged analysis: cleaned, metrics and clustered stages, and the reports read from them.

Each stage is written as Parquet partitioned by season and each later stage
starts from the stored files of the one before, so any stage can be rebuilt
alone and the season reports prune to one season's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.columns import FEATURES
from courtside.operators import (cleaning, clustering, current, distribution, leaders, metrics, profiles,
                                 selection)
from courtside.session import checkpointed
from courtside.sources.tables import read_stage, write_stage

CLEANED, METRICS, CLUSTERED = "players_cleaned", "players_advanced_metrics", "players_clustered"


def write_cleaned(deliveries: DataFrame, path: str) -> None:
    """Stage 1: eligible typed current lines."""
    eligible = cleaning.eligible_rows(cleaning.coerce_numeric(current.current_totals(deliveries)))
    write_stage(eligible, path, partition_by=["season"])


def write_metrics(spark: SparkSession, cleaned_path: str, path: str) -> None:
    """Stage 2: the metrics table, from the stored cleaned stage."""
    write_stage(metrics.player_metrics(read_stage(spark, cleaned_path)), path, partition_by=["season"])


def clustering_rows(metrics_stage: DataFrame) -> DataFrame:
    """One row per player name (games-first rule) with complete player, season and features."""
    reps = selection.latest_season_by_games(metrics_stage)
    return reps.select("player", "season", *FEATURES).dropna(how="any", subset=["player", "season", *FEATURES])


def write_clustered(spark: SparkSession, metrics_path: str, path: str, k: int = clustering.STYLES,
                    diagnostics_path: str | None = None) -> None:
    """Stage 3: one clustered row per player, cluster ids 0..k-1 in centroid order.

    The centroids, in scaled space, are stored beside the stage.  With ``diagnostics_path``, also writes the silhouette of the fit and the
    elbow costs for k = 2..14.
    """
    rows = checkpointed(clustering_rows(read_stage(spark, metrics_path)))
    scaled = checkpointed(clustering.standardize_features(clustering.feature_vectors(rows)))
    centers = clustering.fit_kmeans(scaled, k=k)
    assigned = clustering.assign_clusters(scaled, list(enumerate(centers)))
    # Spark's estimates take checkpointed players for few enough to broadcast.
    stage = rows.join(assigned.select("player", "cluster_id").hint("merge"), "player").select(
        "player", "season", *FEATURES, F.col("cluster_id").cast("int"))
    write_stage(stage, path)
    spark.createDataFrame(list(enumerate(centers)), "cluster_id int, centroid array<double>") \
        .write.mode("overwrite").parquet(f"{path}.centroids")
    if diagnostics_path:
        quality = clustering.silhouette(assigned)
        quality.write.mode("overwrite").parquet(f"{diagnostics_path}/silhouette")
        clustering.elbow_curve(scaled).select("k", "cost").write.mode("overwrite").parquet(
            f"{diagnostics_path}/elbow")


def staged_clustering(spark: SparkSession, deliveries: DataFrame, out_dir: str,
                      diagnostics: bool = True) -> DataFrame:
    """Build the three stages under ``out_dir`` and return the clustered stage."""
    write_cleaned(deliveries, f"{out_dir}/{CLEANED}")
    write_metrics(spark, f"{out_dir}/{CLEANED}", f"{out_dir}/{METRICS}")
    write_clustered(spark, f"{out_dir}/{METRICS}", f"{out_dir}/{CLUSTERED}",
                    diagnostics_path=f"{out_dir}/diagnostics" if diagnostics else None)
    return read_stage(spark, f"{out_dir}/{CLUSTERED}")


def season_exploration(spark: SparkSession, cleaned_path: str, out_dir: str,
                       season: int = cleaning.DEFAULT_SEASON) -> DataFrame:
    """Explore one season of the stored cleaned stage.

    Writes the season's leaders, points-per-game histogram and density curve;
    returns the five-stat correlation matrix.  The season filter prunes the
    stage's partitions.
    """
    rows = cleaning.season_slice(read_stage(spark, cleaned_path), season)
    leaders.stat_leaders(rows).write.mode("overwrite").parquet(f"{out_dir}/season_leaders")
    distribution.ppg_histogram(rows).drop("season").write.mode("overwrite").parquet(f"{out_dir}/ppg_histogram")
    distribution.ppg_density(rows).write.mode("overwrite").parquet(f"{out_dir}/ppg_density")
    return distribution.correlations(rows)


def numbered_clusters(clustered_stage: DataFrame) -> DataFrame:
    """The clustered stage with cluster ids shifted from 0..k-1 to 1..k (applied once, here)."""
    return clustered_stage.withColumn("cluster_id", (F.col("cluster_id") + 1).cast("int"))


def cluster_analysis(spark: SparkSession, metrics_path: str, clustered_path: str, definitions: DataFrame,
                     out_dir: str) -> DataFrame:
    """Profile the clustered players from the stored stages.

    Writes scaled profiles, radar series and five example lines per cluster;
    returns the per-cluster profiles.
    """
    stage = numbered_clusters(read_stage(spark, clustered_path))
    prof = checkpointed(profiles.cluster_profiles(stage))
    scaled = profiles.scaled_profiles(prof)
    scaled.write.mode("overwrite").parquet(f"{out_dir}/scaled_profiles")
    profiles.radar_series(scaled).write.mode("overwrite").parquet(f"{out_dir}/radar_series")
    lines = profiles.stats_with_clusters(read_stage(spark, metrics_path), stage)
    profiles.cluster_examples(lines, definitions).write.mode("overwrite").parquet(f"{out_dir}/cluster_examples")
    return prof


def fitted_cluster_analysis(spark: SparkSession, metrics_path: str, clustered_path: str, definitions: DataFrame,
                            out_dir: str) -> DataFrame:
    """Profile the clusters of a stored fit and compare them with the average player.

    Writes what :func:`cluster_analysis` writes, and the cluster-versus-overall pairs of highlighted stats;
    returns one row per cluster and feature.
    """
    prof = cluster_analysis(spark, metrics_path, clustered_path, definitions, out_dir)
    overall = checkpointed(profiles.overall_means(read_stage(spark, clustered_path)))
    profiles.cluster_vs_overall(prof, overall, definitions).write.mode("overwrite").parquet(f"{out_dir}/cluster_vs_overall")
    centroids = numbered_clusters(spark.read.parquet(f"{clustered_path}.centroids"))
    return profiles.profile_table(prof, spark.read.parquet(f"{out_dir}/scaled_profiles"), centroids, overall)


def presentation_figures(spark: SparkSession, metrics_path: str, clustered_path: str, definitions: DataFrame,
                         out_dir: str, season: int = cleaning.DEFAULT_SEASON) -> DataFrame:
    """The data behind the presentation charts.

    Writes the per-36 normalisation example, the stage's cluster and overall
    means and the cluster-versus-overall pairs of highlighted stats; returns
    the season's ten most efficient qualified shooters.
    """
    season_rows = cleaning.season_slice(read_stage(spark, metrics_path), season)
    leaders.normalization_effect(season_rows).write.mode("overwrite").parquet(f"{out_dir}/normalization_effect")
    stage = numbered_clusters(read_stage(spark, clustered_path))
    prof = profiles.cluster_profiles(stage)
    overall = profiles.overall_means(stage)
    prof.write.mode("overwrite").parquet(f"{out_dir}/cluster_means")
    overall.write.mode("overwrite").parquet(f"{out_dir}/overall_means")
    profiles.cluster_vs_overall(spark.read.parquet(f"{out_dir}/cluster_means"),
                                spark.read.parquet(f"{out_dir}/overall_means"), definitions) \
        .write.mode("overwrite").parquet(f"{out_dir}/cluster_vs_overall")
    return leaders.qualified_shooters(season_rows)
