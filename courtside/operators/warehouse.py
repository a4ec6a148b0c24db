"""Warehouse tables: raw lines with dense ids, metrics, player clusters, cluster dimension.

The warehouse keeps four tables and an analysis view over them.  Dense row
ids are computed without a global single-task window: ids are ranks of
``seas_id``, so the keys alone are range-partitioned, each range is counted, and
a key's id is its range's offset plus its rank inside the range.  The lines then
take their ids by a join on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.columns import TOTALS_COLUMNS
from courtside.functions.parsing import season_number
from courtside.operators import cleaning, current, metrics
from courtside.session import checkpointed, shuffle_partitions

# Version stamp of the metrics table and the length limits of the schema.
PROCESSING_VERSION = "1.0"
VERSION_MAX_LENGTH = 10
LABEL_MAX_LENGTH = 100
# Stored metrics of the metrics table, in column order.
STORED_METRICS = ["pts_per_36_min", "ast_per_36_min", "trb_per_36_min", "tov_per_36_min",
                  "stl_per_36_min", "blk_per_36_min", "mp_per_game", "pts_per_game", "ts_pct_calc"]
# Metrics shown by the analysis view.
VIEW_METRICS = ["pts_per_36_min", "ast_per_36_min", "trb_per_36_min", "tov_per_36_min",
                "stl_per_36_min", "blk_per_36_min", "mp_per_game", "ts_pct_calc"]


def key_ranks(keys: DataFrame, key: str = "seas_id", id_col: str = "id", ranges: int | None = None) -> DataFrame:
    """``key`` and ``id``: its rank ascending, 1..n without gaps (``key`` must be unique).

    The result does not depend on partitioning: ranges (by default as many as shuffle partitions) only decide
    which task ranks which keys.  Their sizes, one row per range, are summed up and broadcast.
    """
    ranges = ranges or shuffle_partitions(keys.sparkSession)
    # Range bounds are sampled, so the ranges are stored before they are read twice.
    ranged = checkpointed(keys.select(key).repartitionByRange(ranges, key).withColumn("_range", F.spark_partition_id()))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_range", (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_offset"))
    ranked = ranged.withColumn("_rank", F.row_number().over(Window.partitionBy("_range").orderBy(key)))
    return ranked.join(F.broadcast(offsets), "_range") \
        .select(key, (F.col("_offset") + F.col("_rank")).cast("long").alias(id_col))


def dense_ids(lines: DataFrame, key: str = "seas_id", id_col: str = "id", ranges: int | None = None,
              keys: DataFrame | None = None) -> DataFrame:
    """``lines`` with the ``id`` that :func:`key_ranks` gives their ``key``; only the keys are materialised.

    ``keys`` may hold the same keys where they are cheaper to read than from ``lines``.
    """
    return lines.join(key_ranks(lines if keys is None else keys, key, id_col, ranges), key)


def current_lines_with_ids(deliveries: DataFrame) -> DataFrame:
    """The current lines of ``deliveries`` with dense ids by ``seas_id``.

    Every delivered ``seas_id`` has one current line, so the ids rank the different keys of the deliveries.  That reads a
    single column, and the versions of the lines are compared only once.
    """
    return dense_ids(current.current_totals(deliveries), keys=deliveries.select("seas_id").distinct())


def raw_player_stats(lines_with_ids: DataFrame, load_time: Column) -> DataFrame:
    """Raw table: id, the 35 delivered columns as text, and the load time as ``created_at``."""
    delivered = [c for c in TOTALS_COLUMNS if c != "created_at"]
    return lines_with_ids.select("id", *delivered, load_time.cast("timestamp").alias("created_at"))


def metrics_with_row_ids(lines_with_ids: DataFrame) -> DataFrame:
    """Metrics of the eligible lines, carrying the raw row id (no join needed)."""
    eligible = cleaning.eligible_rows(cleaning.coerce_numeric(lines_with_ids))
    return metrics.per_game_rates(metrics.true_shooting(metrics.per_36_rates(eligible)))


def processed_metrics(metrics_with_ids: DataFrame, load_time: Column,
                      version: str = PROCESSING_VERSION) -> DataFrame:
    """Metrics table keyed by the raw row id, stamped with processing time and version."""
    return metrics_with_ids.select(
        F.col("id").alias("player_id"), *STORED_METRICS,
        load_time.cast("timestamp").alias("processing_date"), F.lit(version).alias("processing_version"))


def metrics_by_natural_key(metrics_df: DataFrame, raw: DataFrame) -> DataFrame:
    """Raw row ids attached through player, season and team, duplicates multiplied.

    A null team matches a null team.  A key shared by k metrics rows and j raw
    rows gives k * j rows, as a load keyed on these columns would.
    """
    r = raw.select(F.col("id").alias("_rid"), F.col("player").alias("_rp"),
                   season_number("season").alias("_rs"), F.col("tm").alias("_rt"))
    joined = metrics_df.join(r, (metrics_df.player == r._rp) & (metrics_df.season == r._rs)
                             & metrics_df.tm.eqNullSafe(r._rt), "inner")
    return joined.select(F.col("_rid").alias("player_id"), *STORED_METRICS)


def player_clusters(clusters: DataFrame, raw: DataFrame, load_time: Column) -> DataFrame:
    """Cluster table: 1-based cluster of each clustered player, attached to raw row ids.

    ``clusters`` holds player, season, tm, cluster_id and optionally
    ``distance_to_centroid``; matching is on player, season (raw text as an
    integer) and team.
    """
    distance = (F.col("distance_to_centroid") if "distance_to_centroid" in clusters.columns
                else F.lit(None)).cast("double")
    c = clusters.select("player", "season", "tm", "cluster_id", distance.alias("distance_to_centroid"))
    r = raw.select("id", "player", season_number("season").alias("season"), "tm")
    return r.join(c, ["player", "season", "tm"], "inner").select(
        F.col("id").alias("player_id"), F.col("cluster_id").cast("int"), "distance_to_centroid",
        load_time.cast("timestamp").alias("created_at"))


def definition_problems(labels: DataFrame) -> dict[str, int]:
    """Counts of repeated or null ids, null labels and labels over the length limit."""
    per_id = labels.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    repeated = per_id.where(F.col("id").isNull() | (F.col("n") > 1)).agg(F.sum("n")).first()[0] or 0
    rest = labels.agg(F.count_if(F.col("label").isNull()).alias("label_null"),
                      F.count_if(F.char_length("label") > LABEL_MAX_LENGTH).alias("label_too_long")).first()
    return {"definition_id_repeated": int(repeated), **{k: int(v) for k, v in rest.asDict().items()}}


def cluster_definitions(labels: DataFrame) -> DataFrame:
    """The cluster dimension, validated: fails if an id repeats or is null, or a label is null or too long."""
    broken = {k: v for k, v in definition_problems(labels).items() if v}
    if broken:
        raise ValueError(f"cluster definitions break their rules: {broken}")
    return labels.select(F.col("id").cast("int"), "label", "description", "sort_column", "sort_ascending")


def analysis_view(raw: DataFrame, metrics_table: DataFrame, clusters_table: DataFrame,
                  definitions: DataFrame) -> DataFrame:
    """Every raw line with its metrics, cluster and label where they exist.

    Raw, metrics and clusters are joined on the row id, so Spark shuffles each
    once by id and the second join reuses the first one's partitioning; the
    dimension is small and broadcast by the adaptive planner.
    """
    m = metrics_table.select(F.col("player_id").alias("id"), *VIEW_METRICS)
    c = clusters_table.select(F.col("player_id").alias("id"), "cluster_id")
    d = definitions.select(F.col("id").alias("cluster_id"), F.col("label").alias("cluster_label"))
    return raw.select("id", "player", "season", "tm", "pos").join(m, "id", "left").join(c, "id", "left") \
        .join(d, "cluster_id", "left").select("player", "season", "tm", "pos", *VIEW_METRICS,
                                              "cluster_id", "cluster_label")


def integrity_violations(raw: DataFrame, metrics_table: DataFrame, clusters_table: DataFrame,
                         definitions: DataFrame) -> DataFrame:
    """Rows breaking each key, reference, not-null and length rule, zero counts included."""
    spark = raw.sparkSession

    def repeated(df: DataFrame, key: str) -> DataFrame:
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        return per_key.agg(F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))),
                                      F.lit(0)).cast("long").alias("violations"))

    def orphans(df: DataFrame) -> DataFrame:
        ids = raw.select(F.col("id").alias("player_id")).where(F.col("player_id").isNotNull())
        return df.select("player_id").join(ids, "player_id", "left_anti") \
            .agg(F.count(F.lit(1)).cast("long").alias("violations"))

    def count_if(df: DataFrame, cond: Column) -> DataFrame:
        return df.agg(F.count_if(cond).cast("long").alias("violations"))

    parts = [
        ("raw_id_repeated", repeated(raw, "id")),
        ("definition_id_repeated", repeated(definitions, "id")),
        ("metrics_orphan", orphans(metrics_table)),
        ("clusters_orphan", orphans(clusters_table)),
        ("cluster_id_null", count_if(clusters_table, F.col("cluster_id").isNull())),
        ("label_null", count_if(definitions, F.col("label").isNull())),
        ("label_too_long", count_if(definitions, F.char_length("label") > LABEL_MAX_LENGTH)),
        ("version_too_long", count_if(metrics_table, F.char_length("processing_version") > VERSION_MAX_LENGTH)),
    ]
    out = None
    for rule, df in parts:
        row = df.select(F.lit(rule).alias("rule"), F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out


_DELIVERED = ", ".join(c for c in TOTALS_COLUMNS if c != "created_at")
_IDS_CTE = """ids AS (SELECT row_number() OVER (ORDER BY seas_id) AS id, * FROM current_lines)"""
_LOAD_TIME_SQL = "(SELECT max(created_at) FROM season_totals)"

# DuckDB SQL for the dense row ids.
SURROGATE_IDS_SQL = f"WITH {cleaning.CURRENT_LINES_CTE}, {_IDS_CTE} SELECT id, seas_id FROM ids"
# DuckDB SQL for the raw table, loaded at the newest delivery time.
RAW_PLAYER_STATS_SQL = (f"WITH {cleaning.CURRENT_LINES_CTE}, {_IDS_CTE} "
                        f"SELECT id, {_DELIVERED}, {_LOAD_TIME_SQL} AS created_at FROM ids")
# DuckDB SQL for the metrics table keyed by raw row id.
PROCESSED_METRICS_SQL = (f"WITH {metrics.METRICS_CTE}, {_IDS_CTE} SELECT ids.id AS player_id, "
                         + ", ".join(f"m.{c}" for c in STORED_METRICS)
                         + f", {_LOAD_TIME_SQL} AS processing_date, '{PROCESSING_VERSION}' AS processing_version "
                         "FROM metrics m JOIN ids ON ids.seas_id = m.seas_id")
# DuckDB SQL for metrics attached through the natural key, duplicates multiplied.
METRICS_WITH_IDS_SQL = (f"WITH {metrics.METRICS_CTE}, {_IDS_CTE} SELECT r.id AS player_id, "
                        + ", ".join(f"m.{c}" for c in STORED_METRICS)
                        + " FROM metrics m JOIN ids r ON m.player = r.player AND m.tm IS NOT DISTINCT FROM r.tm"
                        " AND m.season = (CASE WHEN regexp_full_match(trim(r.season), '[+-]?[0-9]+')"
                        " THEN TRY_CAST(trim(r.season) AS INTEGER) END)")
# DuckDB SQL for the cluster dimension.
CLUSTER_DEFINITIONS_SQL = "SELECT id, label, description, sort_column, sort_ascending FROM cluster_labels"
