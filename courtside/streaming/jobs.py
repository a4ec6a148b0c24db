"""Streaming jobs over a folder of provider tables.

Each job streams the folder's ``season_totals`` deliveries through
:func:`courtside.streaming.deliveries.run` into a fresh folder under the
shared root and returns one maintained table or report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.session import run_folder
from courtside.sources.tables import season_totals_files
from courtside.streaming import deliveries


def stream_folder(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> str:
    """Stream all deliveries of ``folder`` into a new output folder and return it."""
    out = run_folder(spark, "stream")
    deliveries.run(spark, season_totals_files(folder), out, files_per_trigger=files_per_trigger)
    return out


def totals_stream_current(spark: SparkSession, folder: str) -> DataFrame:
    """The current table maintained from the delivery stream."""
    return deliveries.current_table(spark, stream_folder(spark, folder))


def stream_player_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics table maintained from the delivery stream."""
    return deliveries.metrics_table(spark, stream_folder(spark, folder))


def stream_season_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Per-season leaderboards over the latest versions from the stream."""
    return deliveries.season_leaders(spark, stream_folder(spark, folder))


def stream_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-season counts of current and eligible lines from the stream."""
    return deliveries.stage_counts(spark, stream_folder(spark, folder))


def delivery_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily delivery monitor from the stream."""
    return deliveries.delivery_counts_by_day(spark, stream_folder(spark, folder))


def stream_validation(spark: SparkSession, folder: str) -> DataFrame:
    """The validation quarantine maintained from the stream."""
    return deliveries.quarantine_table(spark, stream_folder(spark, folder))
