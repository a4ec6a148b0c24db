"""Plan shapes that matter at scale."""

from courtside.plans import jobs, staged
from courtside.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_lines_limit_before_the_shuffle(spark, small_folder):
    text = jobs.current_totals(spark, small_folder)._jdf.queryExecution().sparkPlan().toString()
    assert "Partial" in text and "WindowGroupLimit" in text


def test_no_python_udf_in_core_plans(spark, small_folder):
    for job in (jobs.player_metrics, jobs.leaders_by_season, jobs.totals_validation, jobs.correlation_by_season,
                jobs.ppg_histogram_by_season, jobs.complete_features, jobs.late_corrections):
        text = plan_text(job(spark, small_folder))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__


def test_season_filter_prunes_a_stored_stage(spark, small_folder, tmp_path):
    path = str(tmp_path / "cleaned")
    staged.write_cleaned(tables.season_totals(spark, small_folder), path)
    from courtside.operators import cleaning
    df = cleaning.season_slice(spark.read.parquet(path), 2023)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season" in text and "(season#" in text
    assert df.count() > 0


def test_scan_reads_only_needed_columns(spark, small_folder):
    text = plan_text(jobs.correlation_by_season(spark, small_folder))
    assert "ReadSchema" in text


def test_csv_delivery_is_read_as_text(spark, tmp_path):
    path = tmp_path / "deliveries.csv"
    path.write_text("seas_id,season,player,g,mp\n1,2023,Made Up,NA, 57 \n", encoding="utf-8")
    df = tables.read_totals_csv(spark, str(path))
    row = df.first()
    assert dict(df.dtypes) == {c: "string" for c in df.columns}
    assert row.g == "NA" and row.mp == " 57 "


def test_view_joins_bucketed_tables_without_shuffle(spark, small_folder, tmp_path):
    import re
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        view = jobs.warehouse_load(spark, small_folder, out_dir=str(tmp_path / "wh"), buckets=4)
        view.count()
        plan = view._jdf.queryExecution().executedPlan().toString()
        exchanged = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
        assert "SortMergeJoin [id#" in plan
        assert all(key == "cluster_id" for key in exchanged), exchanged
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_csv_delivery_lands_with_the_delivered_schema(spark, tmp_path):
    from datetime import datetime
    from courtside.plans import ingest
    from courtside.sources.tables import TOTALS_SCHEMA
    # A made-up two-line delivery in the provider's CSV style, upper-case headers included.
    csv = tmp_path / "delivery.csv"
    csv.write_text("SEAS_ID,SEASON,PLAYER_ID,PLAYER,TM,G,MP,PTS,FG%\n"
                   "7,2023 ,3,Made Up,AAA, 57 ,NA,100,0.5\n"
                   "x,2022,4,Other Name,,12,300,90,NA\n", encoding="utf-8")
    when = datetime(2025, 1, 2, 3, 4, 5)
    df = ingest.csv_deliveries(spark, str(csv), when)
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in TOTALS_SCHEMA]
    rows = sorted(df.collect(), key=lambda r: r.player)
    assert rows[0].seas_id == 7 and rows[0].season == "2023 " and rows[0].g == " 57 " and rows[0].mp == "NA"
    assert rows[1].seas_id is None and rows[1].tm is None
    assert all(r.created_at == when for r in rows)
