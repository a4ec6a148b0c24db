"""Warehouse tables: dense ids, integrity rules, the view and the report text."""

import pytest
from pyspark.sql import functions as F

from courtside.operators import current, warehouse
from courtside.plans import jobs
from courtside.session import checkpointed
from courtside.sources import tables


def test_dense_ids_do_not_depend_on_partitioning(spark):
    keys = [7, 3, 100, 55, 12, 8, 999, 41, 2, 64, 13, 5]
    df = spark.createDataFrame([(k,) for k in keys], "seas_id long")
    expected = {k: i + 1 for i, k in enumerate(sorted(keys))}
    for parts, ranges in [(1, 1), (3, 4), (5, 7)]:
        out = warehouse.dense_ids(df.repartition(parts), ranges=ranges).collect()
        assert {r.seas_id: r.id for r in out} == expected


def test_id_ranges_stay_balanced_when_there_are_many(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(warehouse, "checkpointed", lambda df: stored.append(checkpointed(df)) or stored[-1])
    ids = warehouse.key_ranks(spark.range(100_000).select((F.col("id") * 7).alias("seas_id")), ranges=1000)
    assert ids.where("seas_id <> 7 * (id - 1)").count() == 0
    sizes = [r["count"] for r in stored[0].groupBy("_range").count().collect()]
    assert len(sizes) > 950 and max(sizes) < 1000


def test_dense_ids_on_current_lines(spark, small_folder):
    out = jobs.surrogate_ids(spark, small_folder).collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(1, len(out) + 1))
    by_key = sorted(out, key=lambda r: r.seas_id)
    assert [r.id for r in by_key] == ids


def test_ids_from_delivered_keys_are_those_of_current_lines(spark, small_folder):
    deliveries = tables.season_totals(spark, small_folder)
    repeated = deliveries.unionByName(deliveries)
    one, other = warehouse.current_lines_with_ids(repeated), warehouse.dense_ids(current.current_totals(deliveries))
    assert one.count() == other.count() > 0 and one.exceptAll(other).count() == 0


def _tables(spark):
    raw = spark.createDataFrame([(1, "A", "2023", "AAA", "PG"), (2, "B", "2023", "BBB", "C"), (2, "C", "2022", None, "C")],
                                "id long, player string, season string, tm string, pos string")
    metrics = spark.createDataFrame([(1, *[1.0] * 9, "1.0"), (9, *[1.0] * 9, "1.0"), (None, *[1.0] * 9, "1.0")],
                                    "player_id long, " + ", ".join(f"{m} double" for m in warehouse.STORED_METRICS)
                                    + ", processing_version string").withColumn("processing_date", F.current_timestamp())
    clusters = spark.createDataFrame([(1, 2, None), (7, None, None)], "player_id long, cluster_id int, distance_to_centroid double")
    definitions = spark.createDataFrame([(1, "x" * 101, "d", "pts_per_36_min", False), (1, None, "d", "mp_per_game", True),
                                         (2, "Two", "d", "mp_per_game", True)],
                                        "id int, label string, description string, sort_column string, sort_ascending boolean")
    return raw, metrics, clusters, definitions


def test_integrity_violations_count_each_rule(spark):
    out = {r.rule: r.violations for r in warehouse.integrity_violations(*_tables(spark)).collect()}
    assert out == {"raw_id_repeated": 2, "definition_id_repeated": 2, "metrics_orphan": 2, "clusters_orphan": 1,
                   "cluster_id_null": 1, "label_null": 1, "label_too_long": 1, "version_too_long": 0}


def test_cluster_definitions_reject_bad_rows(spark):
    _, _, _, definitions = _tables(spark)
    with pytest.raises(ValueError):
        warehouse.cluster_definitions(definitions)


def test_cluster_definitions_pass_clean_labels(spark, small_folder):
    assert jobs.cluster_definitions(spark, small_folder).count() == 6


def test_player_clusters_are_joined_once(spark, small_folder):
    from courtside.plans import jobs, warehouse as plan
    from courtside.sources import tables
    clusters = jobs.complete_features(spark, small_folder).withColumn("cluster_id", F.lit(1))
    built = plan.build_tables(tables.season_totals(spark, small_folder), tables.cluster_labels(spark, small_folder),
                              F.current_timestamp(), clusters=clusters)["player_clusters"]
    assert "Join" not in built._jdf.queryExecution().executedPlan().toString() and built.count() >= clusters.count() > 0
