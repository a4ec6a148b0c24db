"""Bringing the stored metrics stage up to date by rewriting only the seasons that changed."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.columns import METRICS_COLUMNS
from courtside.operators import cleaning, current, metrics
from courtside.sources.tables import read_stage, write_stage

REPORT = "season int, n_before long, n_after long, n_added long, n_removed long, n_changed long, refreshed boolean"


def write_metrics_stage(deliveries: DataFrame, path: str) -> None:
    """Store the metrics of all deliveries, partitioned by season."""
    write_stage(_metrics(deliveries), path, partition_by=["season"])


def _metrics(deliveries: DataFrame) -> DataFrame:
    lines = cleaning.coerce_numeric(current.current_totals(deliveries))
    return metrics.player_metrics(cleaning.eligible_rows(lines)).select(*METRICS_COLUMNS)


def _fingerprint() -> Column:
    """Two hashes of a row's values.  Nulls are hashed too, since a hash passes over them."""
    cells = [c for name in METRICS_COLUMNS for c in (F.col(name), F.col(name).isNull())]
    return F.struct(F.xxhash64(*cells), F.hash(*cells))


def compare_by_season(before: DataFrame, after: DataFrame) -> DataFrame:
    """How two states of the metrics differ in each season, line by line.

    Only keys, seasons and fingerprints are shuffled.  A line that moves to another season is removed from the one and
    added to the other.
    """
    old = before.select("seas_id", F.col("season").alias("old_season"), _fingerprint().alias("old"))
    new = after.select("seas_id", F.col("season").alias("new_season"), _fingerprint().alias("new"))
    moved = ~F.col("old_season").eqNullSafe(F.col("new_season"))
    changed = ~moved & (F.col("old") != F.col("new"))
    sides = F.array(
        F.struct(F.col("old_season").alias("season"), F.lit(True).alias("before"), moved.alias("moved"), F.lit(False).alias("changed")),
        F.struct(F.col("new_season").alias("season"), F.lit(False).alias("before"), moved.alias("moved"), changed.alias("changed")))
    counted = (old.join(new, "seas_id", "full").select(F.inline(sides)).where("season is not null").groupBy("season").agg(
        F.count_if("before").alias("n_before"), F.count_if(~F.col("before")).alias("n_after"),
        F.count_if(~F.col("before") & F.col("moved")).alias("n_added"),
        F.count_if(F.col("before") & F.col("moved")).alias("n_removed"), F.count_if("changed").alias("n_changed")))
    return counted.withColumn("refreshed", F.col("n_added") + F.col("n_removed") + F.col("n_changed") > 0)


def refresh_metrics_stage(spark: SparkSession, deliveries: DataFrame, path: str) -> DataFrame:
    """Make the stage at ``path`` equal to the metrics of all ``deliveries``; returns the comparison by season.

    Seasons without a difference keep their files.  If the run stops, the next one finds what is left to do.
    """
    after = _metrics(deliveries).persist(StorageLevel.DISK_ONLY)
    try:
        report = compare_by_season(read_stage(spark, path), after).collect()  # one row for each season
        seasons = [r["season"] for r in report if r["refreshed"]]
        if seasons:
            (after.where(F.col("season").isin(seasons)).repartitionByRange("season", "seas_id").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("season").parquet(path))
        for season in [r["season"] for r in report if r["refreshed"] and not r["n_after"]]:
            after.drop("season").limit(0).write.mode("overwrite").parquet(f"{path}/season={season}")
    finally:
        after.unpersist()
    return spark.createDataFrame(report, REPORT)
