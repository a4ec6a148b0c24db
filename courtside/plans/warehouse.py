"""The warehouse load: four tables, the analysis view and the cluster report.

Steps, all on Spark:

1. current lines of the deliveries;
2. dense row ids by ``seas_id`` (ranges, no single-task window), stored with
   the lines in the shared folder;
3. raw table, metrics table (carrying the id, no natural-key join) and the
   six-style clustering of the representative rows;
4. player clusters attached to raw ids, the validated cluster dimension;
5. integrity check of the four tables before anything is written;
6. tables written with overwrite, so a rerun replaces rather than appends;
7. the analysis view over the stored tables and the report from it.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.session import checkpointed, staged
from courtside.operators import clustering, report, selection, warehouse
from courtside.operators.metrics import player_metrics
from courtside.operators import cleaning

# Table names of the warehouse.
TABLES = ("raw_player_stats", "processed_metrics", "player_clusters", "cluster_definitions")


def fitted_clusters(features: DataFrame, k: int = clustering.STYLES) -> DataFrame:
    """Six-style clustering of the clustering input, ids 1..k in centroid order, with distances."""
    scaled = checkpointed(clustering.standardize_features(clustering.feature_vectors(features)))
    centers = clustering.fit_kmeans(scaled, k=k)
    assigned = clustering.assign_clusters(scaled, list(enumerate(centers)))
    return features.join(assigned, "player").select(
        "player", "season", "tm", "player_id", (F.col("cluster_id") + 1).cast("int").alias("cluster_id"),
        F.col("distance").alias("distance_to_centroid"))


def build_tables(deliveries: DataFrame, labels: DataFrame, load_time: Column,
                 clusters: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four warehouse tables, not yet written.

    ``clusters`` (player, season, tm, cluster_id[, distance_to_centroid]) may be
    given; otherwise the job fits its own six styles.
    """
    ided = staged(warehouse.current_lines_with_ids(deliveries))
    raw = warehouse.raw_player_stats(ided, load_time)
    with_ids = warehouse.metrics_with_row_ids(ided)
    metrics_table = warehouse.processed_metrics(with_ids, load_time)
    if clusters is None:
        eligible = cleaning.eligible_rows(cleaning.coerce_numeric(ided))
        features = selection.complete_features(selection.latest_season(player_metrics(eligible)))
        clusters = fitted_clusters(features)
    clusters_table = staged(warehouse.player_clusters(clusters, raw, load_time))
    definitions = warehouse.cluster_definitions(labels)
    return {"raw_player_stats": raw, "processed_metrics": metrics_table,
            "player_clusters": clusters_table, "cluster_definitions": definitions}


def check_integrity(tables: dict[str, DataFrame]) -> None:
    """Fail before loading when any key, reference, not-null or length rule is broken."""
    counts = warehouse.integrity_violations(*(tables[t] for t in TABLES)).collect()
    broken = {r["rule"]: r["violations"] for r in counts if r["violations"]}
    if broken:
        raise ValueError(f"warehouse tables break integrity rules: {broken}")


# Tables joined on the raw row id by the analysis view, and their id column.
ID_JOINED = {"raw_player_stats": "id", "processed_metrics": "player_id", "player_clusters": "player_id"}


def catalog_name(out_dir: str, table: str) -> str:
    """Catalog name of a bucketed warehouse table stored under ``out_dir``."""
    return f"courtside_{zlib.crc32(out_dir.encode()):08x}_{table}"


def write_tables(tables: dict[str, DataFrame], out_dir: str, buckets: int | None = None) -> dict[str, str]:
    """Write each table with overwrite; returns where each can be read.

    With ``buckets``, the three tables the view joins on the row id are stored
    bucketed and sorted by that id (one file per bucket), as external catalog
    tables at ``out_dir``: the view's joins then need no shuffle.
    """
    paths = {}
    for name in TABLES:
        path = f"{out_dir}/{name}"
        if buckets and name in ID_JOINED:
            key = ID_JOINED[name]
            table = catalog_name(out_dir, name)
            tables[name].repartition(buckets, key).write.mode("overwrite").bucketBy(buckets, key).sortBy(key) \
                .option("path", path).saveAsTable(table)
            paths[name] = f"table:{table}"
        else:
            tables[name].write.mode("overwrite").parquet(path)
            paths[name] = path
    return paths


def read_tables(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """The stored warehouse tables."""
    return {name: spark.table(where[6:]) if where.startswith("table:") else spark.read.parquet(where)
            for name, where in paths.items()}


def load(spark: SparkSession, deliveries: DataFrame, labels: DataFrame, out_dir: str,
         load_time: Column, clusters: DataFrame | None = None, write_report_text: bool = True,
         buckets: int | None = None) -> DataFrame:
    """Build, check and write the warehouse, write the report, and return the analysis view.

    The integrity check and the writes read the stored lines and player clusters again.
    """
    built = build_tables(deliveries, labels, load_time, clusters)
    check_integrity(built)
    stored = read_tables(spark, write_tables(built, out_dir, buckets))
    view = warehouse.analysis_view(stored["raw_player_stats"], stored["processed_metrics"],
                                   stored["player_clusters"], stored["cluster_definitions"])
    if write_report_text:
        reps = report.cluster_representatives(view, stored["cluster_definitions"])
        report.write_report(report.report_lines(reps, stored["cluster_definitions"]), f"{out_dir}/cluster_report")
    return view


def latest_delivery_time(deliveries: DataFrame) -> Column:
    """Default load time: the newest delivery, so reruns on the same input stamp the same time."""
    return deliveries.agg(F.max("created_at")).scalar()
