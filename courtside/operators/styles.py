"""A fitted model of playing styles that can be stored, and what it tells of lines and teams."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.columns import FEATURES, TOTAL_MARKER
from courtside.operators import clustering
from courtside.session import checkpointed


@dataclass
class StyleModel:
    """The scaling of the clustering features, and the centroids of the styles in scaled space, in their order."""

    scaler: clustering.Standardizer
    centroids: list[list[float]]

    @classmethod
    def fit(cls, players: DataFrame, k: int = clustering.STYLES) -> StyleModel:
        """Learn scaling and styles from ``players``, one row each with ``player`` and the features."""
        vectors = checkpointed(clustering.feature_vectors(players))
        scaler = clustering.Standardizer.fit(vectors)
        return cls(scaler, clustering.fit_kmeans(checkpointed(vectors.select("player", scaler.transform(vectors))), k=k))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model as a Parquet table of one row, replacing an earlier one."""
        spark.createDataFrame([(self.scaler.means, self.scaler.deviations, self.centroids)],
                              "means array<double>, deviations array<double>, centroids array<array<double>>") \
            .coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StyleModel:
        row = spark.read.parquet(path).first()
        return cls(clustering.Standardizer(list(row["means"]), list(row["deviations"])), [list(c) for c in row["centroids"]])

    def assign(self, lines: DataFrame) -> DataFrame:
        """``lines`` with the nearest style's ``cluster_id`` from 1, its ``distance`` and its ``centroid``.

        A line's result depends on the line and the model only.  A model without styles gives nulls.
        """
        raw = F.array(*[F.col(c).cast("double") for c in FEATURES])
        vectors = lines.withColumn("_raw", raw)
        scaled = vectors.withColumn("_scaled", self.scaler.transform(vectors, "_raw"))
        found = clustering.assign_clusters(scaled, list(enumerate(self.centroids, 1)), "_scaled")
        return found.withColumn("centroid", self.centroid_of("cluster_id")).drop("_raw", "_scaled")

    def all_centroids(self) -> Column:
        """The centroids of all styles in their order."""
        return F.array(*[F.array(*map(F.lit, c)) for c in self.centroids]).cast("array<array<double>>")

    def centroid_of(self, cluster: str):
        """The centroid of the style whose number the column ``cluster`` holds."""
        if not self.centroids:
            return F.lit(None).cast("array<double>")
        return F.get(self.all_centroids(), F.col(cluster) - 1)


def team_lines(metrics: DataFrame, model: StyleModel) -> DataFrame:
    """The lines played for a team, with their styles.  Season totals of traded players belong to no team."""
    return model.assign(metrics.where((F.col("tm") != TOTAL_MARKER) & F.col("tm").isNotNull()))


def rosters(metrics: DataFrame, advanced: DataFrame, model: StyleModel) -> DataFrame:
    """One row for each season and team: ``styles``, ``minutes`` and ``team_ws``.

    ``styles`` has an entry for every style, with its number of lines and their minutes, also for styles that no line of
    the team has.  ``team_ws`` sums the win shares of the team's lines; a line without an advanced line counts as 0.
    All is one aggregation by season and team.
    """
    lines = team_lines(metrics, model)
    shares = advanced.select("seas_id", F.col("ws"))
    of_style = [F.col("cluster_id") == k for k in range(1, len(model.centroids) + 1)]
    styles = F.array(*[F.struct(
        F.lit(k).alias("cluster_id"), F.count_if(mine).alias("n_lines"),
        F.coalesce(F.sum(F.when(mine, F.col("mp"))), F.lit(0.0)).alias("minutes")) for k, mine in enumerate(of_style, 1)])
    return lines.join(shares, "seas_id", "left").groupBy("season", "tm").agg(
        styles.alias("styles"), F.sum("mp").alias("minutes"), F.sum(F.coalesce("ws", F.lit(0.0))).alias("team_ws"))


def roster_composition(teams: DataFrame, model: StyleModel) -> DataFrame:
    """The complete grid of teams and styles, from the rows of :func:`rosters`."""
    return teams.select("season", "tm", "team_ws", F.col("minutes").alias("_all"), F.inline("styles")).select(
        "season", "tm", "cluster_id", model.centroid_of("cluster_id").alias("centroid"), "n_lines", "minutes",
        (F.col("minutes") / F.col("_all")).alias("minutes_share"), "team_ws")
