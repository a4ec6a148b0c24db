"""Single-result jobs over the provider's tables.

Each job takes a session and the folder holding ``season_totals``,
``season_advanced`` and ``cluster_labels`` and returns a lazy DataFrame.
The jobs only wire operators together; Catalyst prunes the columns each one
needs down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.columns import METRICS_COLUMNS, PER36_STATS
from courtside.operators import (advanced, cleaning, clustering, current, distribution, leaders, metrics,
                                 profiles, quality, selection, warehouse)
from courtside.plans import staged, upsert
from courtside.plans import warehouse as warehouse_plan
from courtside.session import checkpointed, run_folder, shuffle_partitions
from courtside.sources import tables


def current_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of every delivered season-total line."""
    return current.current_totals(tables.season_totals(spark, folder))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines with season as an integer and stats as doubles."""
    return cleaning.coerce_numeric(current_totals(spark, folder))


def eligible_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed current lines from 1980 on with minutes and more than ten games."""
    return cleaning.eligible_rows(coerce_numeric(spark, folder))


def season_slice(spark: SparkSession, folder: str, season: int = cleaning.DEFAULT_SEASON) -> DataFrame:
    """Eligible rows of one season."""
    return cleaning.season_slice(eligible_rows(spark, folder), season)


def player_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The derived metrics table of the eligible rows (lazy; see :func:`metrics_stage` for the stored stage)."""
    return metrics.player_metrics(eligible_rows(spark, folder))


def metrics_stage(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the metrics stage (partitioned by season) and return it as stored, in table column order."""
    path = f"{out_dir or run_folder(spark, 'metrics')}/{staged.METRICS}"
    tables.write_stage(player_metrics(spark, folder), path, partition_by=["season"])
    return tables.read_stage(spark, path).select(*METRICS_COLUMNS)


def metrics_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics table, with ``from_csv`` telling whether the line's current version was landed from a CSV file."""
    lines = current.latest_versions(tables.season_totals(spark, folder, from_csv="from_csv"))
    eligible = cleaning.eligible_rows(cleaning.coerce_numeric(lines))
    return metrics.per_game_rates(metrics.true_shooting(metrics.per_36_rates(eligible))).select(*METRICS_COLUMNS, "from_csv")


def totals_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every delivered version of each line with its period of validity, merged into the stored history."""
    history = upsert.HistoryTable(spark, f"{out_dir or run_folder(spark, 'history')}/season_totals_history")
    history.merge(tables.season_totals(spark, folder))
    return history.read()


def per_36_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Ten box-score stats per 36 minutes for each eligible line."""
    return metrics.per_36_rates(eligible_rows(spark, folder)) \
        .select("seas_id", *[f"{s}_per_36_min" for s in PER36_STATS])


def per_game_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes and points per game for each eligible line."""
    return metrics.per_game_rates(eligible_rows(spark, folder)).select("seas_id", "mp_per_game", "pts_per_game")


def true_shooting(spark: SparkSession, folder: str) -> DataFrame:
    """True-shooting fraction of each eligible line."""
    return metrics.true_shooting(eligible_rows(spark, folder)).select("seas_id", "ts_pct_calc")


def one_row_per_season(spark: SparkSession, folder: str) -> DataFrame:
    """One metrics row per player name and season, season totals first."""
    return selection.one_row_per_season(player_metrics(spark, folder))


def latest_season(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's representative row: season total of the latest eligible season."""
    return selection.latest_season(player_metrics(spark, folder))


def latest_season_by_games(spark: SparkSession, folder: str) -> DataFrame:
    """Alternative representative row: latest season, then most games."""
    return selection.latest_season_by_games(player_metrics(spark, folder))


def latest_season_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Representative row per player id."""
    return selection.latest_season_by_id(player_metrics(spark, folder))


def complete_features(spark: SparkSession, folder: str) -> DataFrame:
    """Clustering input: one complete feature row per player name."""
    return selection.complete_features(latest_season(spark, folder))


def _season_metrics(spark: SparkSession, folder: str, season: int) -> DataFrame:
    return cleaning.season_slice(player_metrics(spark, folder), season)


def season_leaders(spark: SparkSession, folder: str, season: int = cleaning.DEFAULT_SEASON) -> DataFrame:
    """Top ten lines of one season by points, rebounds and assists."""
    return leaders.stat_leaders(season_slice(spark, folder, season))


def leaders_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten lines by points, rebounds and assists for every season."""
    return leaders.stat_leaders(eligible_rows(spark, folder), by_season=True)


def top_true_shooting(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most efficient shooting lines over all seasons."""
    return leaders.top_true_shooting(player_metrics(spark, folder))


def top_qualified_shooters(spark: SparkSession, folder: str, season: int = cleaning.DEFAULT_SEASON) -> DataFrame:
    """The ten most efficient shooters of a season with more than 250 attempts."""
    return leaders.qualified_shooters(_season_metrics(spark, folder, season))


def qualified_shooters_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Per season, the ten most efficient shooters with more than 250 attempts."""
    return leaders.qualified_shooters(player_metrics(spark, folder), by_season=True)


def most_minutes(spark: SparkSession, folder: str, season: int = cleaning.DEFAULT_SEASON) -> DataFrame:
    """The season's line with the most minutes."""
    return leaders.most_minutes(_season_metrics(spark, folder, season))


def median_minutes_player(spark: SparkSession, folder: str, season: int = cleaning.DEFAULT_SEASON) -> DataFrame:
    """The season's line with the fewest minutes at or above the approximate median."""
    return leaders.median_minutes_player(_season_metrics(spark, folder, season))


def normalization_effect(spark: SparkSession, folder: str, season: int = cleaning.DEFAULT_SEASON) -> DataFrame:
    """Total and per-36 points of the season's starter and median-minutes reserve."""
    return leaders.normalization_effect(_season_metrics(spark, folder, season))


def median_minutes(spark: SparkSession, folder: str, season: int = cleaning.DEFAULT_SEASON) -> DataFrame:
    """Approximate median of minutes among a season's eligible lines."""
    return distribution.median_minutes(season_slice(spark, folder, season))


def median_minutes_exact(spark: SparkSession, folder: str, season: int = cleaning.DEFAULT_SEASON) -> DataFrame:
    """Exact lower median of minutes among a season's eligible lines."""
    return distribution.median_minutes(season_slice(spark, folder, season), exact=True)


def minutes_quantiles_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of minutes for every season."""
    return distribution.minutes_quantiles(eligible_rows(spark, folder))


def ppg_histogram(spark: SparkSession, folder: str, season: int = cleaning.DEFAULT_SEASON) -> DataFrame:
    """30-bin histogram of points per game in one season."""
    return distribution.ppg_histogram(season_slice(spark, folder, season)).drop("season")


def ppg_histogram_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """30-bin points-per-game histograms for every season."""
    return distribution.ppg_histogram(eligible_rows(spark, folder))


def ppg_density(spark: SparkSession, folder: str, season: int = cleaning.DEFAULT_SEASON) -> DataFrame:
    """Kernel density of points per game in one season, scaled to the histogram."""
    return distribution.ppg_density(season_slice(spark, folder, season))


def correlation_matrix(spark: SparkSession, folder: str, season: int = cleaning.DEFAULT_SEASON) -> DataFrame:
    """Pearson correlations of five box-score totals in one season."""
    return distribution.correlations(season_slice(spark, folder, season))


def correlation_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """The five-stat correlation matrix for every season."""
    return distribution.correlations(eligible_rows(spark, folder), keys=["season"])


def totals_validation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validate the current lines and write them once, split into quarantined and clean lines.

    One pass writes every validated line partitioned by ``quarantined``: the
    ``true`` partition is the quarantine (with the rules each line breaks), the
    ``false`` partition the clean lines.  Returns the quarantine as
    (seas_id, rules).
    """
    path = f"{out_dir or run_folder(spark, 'validation')}/validated_lines"
    validated = quality.validate_lines(current_totals(spark, folder))
    validated.withColumn("quarantined", F.size("rules") > 0) \
        .write.mode("overwrite").partitionBy("quarantined").parquet(path)
    stored = spark.read.parquet(path)
    return stored.where(F.col("quarantined").cast("boolean")).select("seas_id", "rules")


def late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Lines delivered in more than one version and the columns that changed."""
    return quality.late_corrections(tables.season_totals(spark, folder))


def shared_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names carried by more than one player id."""
    return quality.shared_names(current_totals(spark, folder))


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Players whose name is spelled in more than one way."""
    return quality.name_variants(current_totals(spark, folder))


def natural_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines sharing player, season and team."""
    return quality.natural_key_duplicates(current_totals(spark, folder))


def tot_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """TOT lines against the sums of their team lines."""
    return quality.tot_consistency(coerce_numeric(spark, folder))


def career_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Career totals per player id without double counting traded seasons."""
    return quality.career_totals(coerce_numeric(spark, folder))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept at each stage from delivery to clustering input."""
    deliveries = tables.season_totals(spark, folder)
    return quality.stage_counts(deliveries, current_totals(spark, folder), eligible_rows(spark, folder),
                                complete_features(spark, folder))


def advanced_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean the advanced-metrics file and write it once, split into kept and quarantined lines.

    Lines whose seas_id has a current totals line land in the ``quarantined=false``
    partition, the rest in ``quarantined=true``.  Returns the kept lines.
    """
    path = f"{out_dir or run_folder(spark, 'advanced')}/advanced_lines"
    cleaned = advanced.clean_advanced(tables.season_advanced(spark, folder))
    advanced.flag_missing_totals(cleaned, tables.season_totals(spark, folder)) \
        .write.mode("overwrite").partitionBy("quarantined").parquet(path)
    stored = spark.read.parquet(path)
    return stored.where(~F.col("quarantined").cast("boolean")).select(*advanced.ADVANCED_COLUMNS)


def advanced_with_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics row of each eligible line beside the cleaned advanced metrics of the same ``seas_id``."""
    cleaned = advanced.clean_advanced(tables.season_advanced(spark, folder))
    return player_metrics(spark, folder).join(cleaned.select("seas_id", *advanced.ADVANCED_ONLY), "seas_id") \
        .select(*METRICS_COLUMNS, *advanced.ADVANCED_ONLY)


def overall_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each clustering feature over all players kept for clustering."""
    return profiles.overall_means(complete_features(spark, folder))


def metric_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Display labels of the metric columns."""
    return profiles.metric_labels(player_metrics(spark, folder))


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each clustering row's seven features packed into an array."""
    return clustering.feature_vectors(complete_features(spark, folder))


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardized feature arrays of the players kept for clustering."""
    return clustering.standardize_features(feature_vectors(spark, folder))


def _scaled_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    # Cut the lineage twice: the clustering input once (the scaler's fit and
    # transform both read it), then the scaled rows the iterative fits re-read.
    features = checkpointed(complete_features(spark, folder))
    return checkpointed(clustering.standardize_features(clustering.feature_vectors(features)))


def kmeans_fit(spark: SparkSession, folder: str, k: int = clustering.STYLES) -> DataFrame:
    """Six playing-style centroids with member counts and costs."""
    scaled = _scaled_checkpoint(spark, folder)
    return clustering.cluster_summary(scaled, clustering.fit_kmeans(scaled, k=k))


def elbow_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Within-cluster cost of k-means fits for k = 2..14."""
    return clustering.elbow_curve(_scaled_checkpoint(spark, folder))


def player_style_clustering(spark: SparkSession, folder: str, k: int = clustering.STYLES) -> DataFrame:
    """Players grouped into six styles, clusters numbered 1..6 in centroid order."""
    features = checkpointed(complete_features(spark, folder))
    scaled = checkpointed(clustering.standardize_features(clustering.feature_vectors(features)))
    centers = clustering.fit_kmeans(scaled, k=k)
    assigned = clustering.assign_clusters(scaled, list(enumerate(centers)))
    return features.join(assigned, "player").select(
        "player", "season", "tm", "player_id", (F.col("cluster_id") + 1).cast("int").alias("cluster_id"),
        F.col("distance").alias("distance_to_centroid"))


def fitted_cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per-cluster feature means and sizes of the job's own six-style fit."""
    clusters = player_style_clustering(spark, folder).select("player", "cluster_id")
    return profiles.cluster_profiles(complete_features(spark, folder).join(clusters, "player"))


def _stored(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    # Write a warehouse table (replacing earlier content) and return it as stored.
    path = f"{out_dir or run_folder(spark, 'warehouse')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _lines_with_ids(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.current_lines_with_ids(tables.season_totals(spark, folder))


def _load_time(spark: SparkSession, folder: str):
    return warehouse_plan.latest_delivery_time(tables.season_totals(spark, folder))


def surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense, stable row ids of the current lines, by seas_id (only the key is materialised)."""
    return warehouse.key_ranks(tables.season_totals(spark, folder).select("seas_id").distinct()).select("id", "seas_id")


def raw_player_stats(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The warehouse's raw table, written and read back."""
    raw = warehouse.raw_player_stats(_lines_with_ids(spark, folder), _load_time(spark, folder))
    return _stored(spark, raw, "raw_player_stats", out_dir)


def processed_metrics(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The warehouse's metrics table keyed by raw row id, written and read back."""
    with_ids = warehouse.metrics_with_row_ids(_lines_with_ids(spark, folder))
    return _stored(spark, warehouse.processed_metrics(with_ids, _load_time(spark, folder)),
                   "processed_metrics", out_dir)


def metrics_with_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics attached to raw row ids through player, season and team, duplicates included."""
    raw = warehouse.raw_player_stats(_lines_with_ids(spark, folder), _load_time(spark, folder))
    return warehouse.metrics_by_natural_key(player_metrics(spark, folder), raw)


def cluster_definitions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The validated six-row cluster dimension, written and read back."""
    return _stored(spark, warehouse.cluster_definitions(tables.cluster_labels(spark, folder)),
                   "cluster_definitions", out_dir)


def warehouse_load(spark: SparkSession, folder: str, out_dir: str | None = None,
                   buckets: int | None = None) -> DataFrame:
    """Load the warehouse with the job's own clustering and return the analysis view.

    The id-joined tables are bucketed by row id (``buckets``, default the
    session's shuffle partition count), so the view joins them without a shuffle.
    """
    deliveries = tables.season_totals(spark, folder)
    return warehouse_plan.load(spark, deliveries, tables.cluster_labels(spark, folder),
                               out_dir or run_folder(spark, "warehouse"), _load_time(spark, folder),
                               buckets=buckets or shuffle_partitions(spark))


def staged_clustering(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned, metrics and clustered stages, each rebuilt from the previous stage's files."""
    return staged.staged_clustering(spark, tables.season_totals(spark, folder),
                                    out_dir or run_folder(spark, "staged"))


def fitted_cluster_analysis(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build the stages and analyse their fitted clusters: means, centroids and the average player beside them."""
    out_dir = out_dir or run_folder(spark, "fitted-analysis")
    staged.staged_clustering(spark, tables.season_totals(spark, folder), out_dir, diagnostics=False)
    return staged.fitted_cluster_analysis(spark, f"{out_dir}/{staged.METRICS}", f"{out_dir}/{staged.CLUSTERED}",
                                          tables.cluster_labels(spark, folder), out_dir)


def season_exploration(spark: SparkSession, folder: str, out_dir: str | None = None,
                       season: int = cleaning.DEFAULT_SEASON) -> DataFrame:
    """Write and explore the cleaned stage for one season; returns its correlations."""
    out_dir = out_dir or run_folder(spark, "exploration")
    staged.write_cleaned(tables.season_totals(spark, folder), f"{out_dir}/{staged.CLEANED}")
    return staged.season_exploration(spark, f"{out_dir}/{staged.CLEANED}", out_dir, season)


def advanced_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned advanced-metrics lines whose seas_id has no current totals line."""
    cleaned = advanced.clean_advanced(tables.season_advanced(spark, folder))
    _, quarantined = advanced.split_by_totals(cleaned, tables.season_totals(spark, folder))
    return quarantined


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines that break no validation rule, as delivered."""
    return quality.clean_lines(quality.validate_lines(current_totals(spark, folder)))
