"""Delivery streaming and batch upserts: order, batch size and restarts do not change the result."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from courtside.operators import current, quality
from courtside.plans import jobs, upsert
from courtside.streaming import deliveries
from tests.conftest import duck_connection, rows_of
from tests.lines import BASE_TIME, frame, line


def _landing(spark, small_folder, path, pieces=5):
    # Deliveries cut into files by a hash of the row, so versions of a line
    # arrive out of order across files.
    df = spark.read.parquet(f"{small_folder}/season_totals.parquet")
    part = F.pmod(F.xxhash64(*df.columns), F.lit(pieces))
    for i in range(pieces):
        df.where(part == i).coalesce(1).write.mode("overwrite").parquet(f"{path}/delivery={i:02d}")


def test_stream_with_restart_equals_batch(spark, small_folder, tmp_path, monkeypatch):
    land = str(tmp_path / "landing")
    _landing(spark, small_folder, land)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    expected_current = rows_of(jobs.current_totals(spark, small_folder).collect())
    merges = []

    def stop_at_second(*args):
        merges.append(args)
        if len(merges) == 2:
            raise RuntimeError("stopped by the test")
        return upsert.merge_batch(*args)

    with monkeypatch.context() as patch:
        patch.setattr(deliveries, "merge_batch", stop_at_second)
        with pytest.raises(StreamingQueryException):
            deliveries.run(spark, f"{land}/*", out, checkpoint=ck, files_per_trigger=2, buckets=8)
    # Resumes in the middle of the stopped batch, with a file still unread.
    deliveries.run(spark, f"{land}/*", out, checkpoint=ck, files_per_trigger=2)
    # A new checkpoint reads every file again, in other batches.
    deliveries.run(spark, f"{land}/*", out, checkpoint=str(tmp_path / "ck2"), files_per_trigger=4)
    assert rows_of(deliveries.current_table(spark, out).collect()) == expected_current
    assert rows_of(deliveries.metrics_table(spark, out).collect()) == rows_of(jobs.player_metrics(spark, small_folder).collect())
    assert rows_of(deliveries.quarantine_table(spark, out).collect()) == rows_of(jobs.totals_validation(spark, small_folder).collect())
    assert rows_of(deliveries.season_leaders(spark, out).collect()) == rows_of(jobs.leaders_by_season(spark, small_folder).collect())
    con = duck_connection(small_folder)
    assert rows_of(deliveries.stage_counts(spark, out).collect()) == rows_of(
        con.execute(deliveries.STREAM_STAGE_COUNTS_SQL).fetchall())
    assert rows_of(deliveries.delivery_counts_by_day(spark, out).collect()) == rows_of(
        con.execute(quality.DELIVERY_COUNTS_BY_DAY_SQL).fetchall())
    counts = deliveries.delivery_counts_by_day(spark, out).collect()
    assert sum(r.n_rows for r in counts) == spark.read.parquet(f"{small_folder}/season_totals.parquet").count()


def test_tables_with_a_row_per_line_are_written_where_lines_are_read(spark, small_folder, tmp_path, monkeypatch):
    moves, write = {}, deliveries._write_buckets

    def noted(session, df, path, mode):
        moves[path.rsplit("/", 1)[1]] = df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        return write(session, df, path, mode)

    monkeypatch.setattr(deliveries, "_write_buckets", noted)
    deliveries.run(spark, f"{small_folder}/season_totals.parque[t]", str(tmp_path / "out"), buckets=4)
    assert moves[deliveries.METRICS] == moves[deliveries.QUARANTINE] == 0


def test_buckets_left_without_rows_are_emptied(spark, tmp_path):
    land, out = tmp_path / "landing", str(tmp_path / "out")
    later = BASE_TIME + timedelta(days=9)
    for k, rows in enumerate([[line(1, "X", "2025", "AAA", fg="50")], [line(1, "X", "2025", "AAA", g="5", fg="50", created_at=later)],
                              [line(1, "X", "2025", "AAA", fg="50", fga="80", created_at=later + timedelta(days=1))]]):
        frame(spark, rows).coalesce(1).write.parquet(str(land / f"delivery={k}"))
        deliveries.run(spark, f"{land}/*", out, buckets=2)
        assert deliveries.metrics_table(spark, out).count() == deliveries.season_leaders(spark, out).count() / 3 == (k != 1)
        assert [tuple(r) for r in deliveries.stage_counts(spark, out).collect()] == [(2025, 1, int(k != 1))]


def test_daily_counts_move_arrivals_once(spark):
    log = spark.createDataFrame([], "bucket int, source_file string, seas_id long, created_at timestamp, n long")
    plan = deliveries.daily_counts(log.union(log.sparkSession.range(5).selectExpr(
        "0", "'a'", "id", "timestamp'2024-07-01'", "1L")))._jdf.queryExecution().executedPlan().toString()
    # Once by line, and the counts of each bucket and day.
    assert plan.count("Exchange") == 2


def test_first_delivery_is_not_cached(spark, small_folder, tmp_path, monkeypatch):
    def stop(*args):
        raise AssertionError("cached")

    with monkeypatch.context() as patch:
        patch.setattr(type(spark.range(1)), "persist", stop)
        deliveries.run(spark, f"{small_folder}/season_totals.parque[t]", str(tmp_path / "out"), buckets=4)
    assert deliveries.current_table(spark, str(tmp_path / "out")).count() == jobs.current_totals(spark, small_folder).count()


def test_upsert_any_order_and_resent_batches(spark, small_folder, tmp_path):
    df = spark.read.parquet(f"{small_folder}/season_totals.parquet")
    part = F.pmod(F.xxhash64("seas_id", "created_at"), F.lit(3))
    batches = [df.where(part == i) for i in range(3)]
    table = str(tmp_path / "current")
    out = upsert.upsert_batches(spark, [batches[2], batches[0], batches[2], batches[1], batches[0]], table, buckets=4)
    assert rows_of(out.collect()) == rows_of(current.current_totals(df).collect())


def test_late_older_version_never_overwrites(spark, tmp_path):
    newer = frame(spark, [line(1, "X", "2025", "AAA", g="30", created_at=BASE_TIME + timedelta(days=9))])
    older = frame(spark, [line(1, "X", "2025", "AAA", g="12")])
    table = str(tmp_path / "current")
    out = upsert.upsert_batches(spark, [newer, older], table, buckets=2)
    assert [r.g for r in out.collect()] == ["30"]


def test_changed_shuffle_partitions_keep_the_layout(spark, small_folder, tmp_path):
    df = spark.read.parquet(f"{small_folder}/season_totals.parquet").limit(40)
    table, before = str(tmp_path / "current"), spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("4", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            out = upsert.upsert_batches(spark, [df], table)
        assert out.count() == df.select("seas_id").distinct().count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("step", ["_publish", "arranged"])
def test_merge_that_stops_leaves_the_table_as_it_was(spark, small_folder, tmp_path, monkeypatch, step):
    df = spark.read.parquet(f"{small_folder}/season_totals.parquet")
    first, second = df.where("seas_id % 2 = 0"), df.where("seas_id % 2 = 1")
    path = str(tmp_path / "current")
    upsert.upsert_batches(spark, [first], path, buckets=2)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(upsert.SnapshotTable, step, stop)
        with pytest.raises(KeyboardInterrupt):
            upsert.upsert_batches(spark, [second], path)
    assert rows_of(upsert.read_current(spark, path).collect()) == rows_of(current.current_totals(first).collect())
    out = upsert.upsert_batches(spark, [second], path)
    assert rows_of(out.collect()) == rows_of(current.current_totals(df).collect())


def test_copies_and_old_versions_write_nothing(spark, small_folder, tmp_path):
    df = spark.read.parquet(f"{small_folder}/season_totals.parquet")
    table = upsert.SnapshotTable(spark, str(tmp_path / "current"), 4)
    assert table.merge(df) == [0, 1, 2, 3] and table.merge(df) == [] and table.merge(df.limit(30)) == []
    assert len(table.made) == 1 and table.newest()[0] == 1
    one = df.orderBy("seas_id").limit(1).withColumn("created_at", F.lit("2030-01-01").cast("timestamp"))
    assert len(table.merge(one)) == 1


@pytest.mark.parametrize("kind", [upsert.SnapshotTable, upsert.HistoryTable])
def test_first_delivery_is_moved_once(spark, small_folder, tmp_path, monkeypatch, kind):
    calls, arranged = [], kind.arranged

    def noted(table, rows):
        calls.append(arranged(table, rows))
        return calls[-1]

    monkeypatch.setattr(kind, "arranged", noted)
    kind(spark, str(tmp_path / "table"), 4).merge(spark.read.parquet(f"{small_folder}/season_totals.parquet"))
    plans = [c._jdf.queryExecution().executedPlan().toString() for c in calls]
    assert len(plans) == 1 and plans[0].count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("kind", [upsert.SnapshotTable, upsert.HistoryTable])
def test_new_lines_leave_stored_ones_in_place(spark, small_folder, tmp_path, monkeypatch, kind):
    monkeypatch.setattr(upsert, "MAX_FOLDERS", 2)
    df = spark.read.parquet(f"{small_folder}/season_totals.parquet")
    table, part = kind(spark, str(tmp_path / "table"), 1), F.pmod("seas_id", F.lit(3))
    for k, held in enumerate([[0], [0, 1], [2]]):
        assert table.merge(df.where(part == k)) == [0]
        assert sorted(table.made.index(f) for f in table.newest()[1][0]) == held
    whole = kind(spark, str(tmp_path / "whole"), 1)
    whole.merge(df)
    assert rows_of(table.read().collect()) == rows_of(whole.read().collect())


def test_replaced_folders_are_removed(spark, small_folder, tmp_path):
    df = spark.read.parquet(f"{small_folder}/season_totals.parquet")
    path = tmp_path / "current"
    later = df.withColumn("created_at", F.expr("created_at + interval 1 year"))
    upsert.upsert_batches(spark, [df, later, later], str(path), buckets=2)
    assert len(list((path / "data").iterdir())) == 1


def test_history_gives_the_lines_of_any_instant(spark, small_folder, tmp_path):
    df = spark.read.parquet(f"{small_folder}/season_totals.parquet")
    part = F.pmod(F.xxhash64(*df.columns), F.lit(3))
    history = upsert.HistoryTable(spark, str(tmp_path / "history"), 3)
    for k in (2, 0, 1):
        history.merge(df.where(part == k))
    assert history.merge(df) == []
    con = duck_connection(small_folder)
    assert rows_of(history.read().collect()) == rows_of(con.execute(upsert.TOTALS_HISTORY_SQL).fetchall())
    times = [r[0] for r in df.select("created_at").distinct().orderBy("created_at").collect()]
    for instant in (times[0], times[len(times) // 2], times[-20], times[-1]):
        then = current.current_totals(df.where(F.col("created_at") <= F.lit(instant)))
        assert rows_of(history.as_of(instant).collect()) == rows_of(then.collect())


def test_batch_steps_read_only_the_columns_in_use(spark, small_folder, tmp_path, monkeypatch):
    # A folder whose name holds pattern and escape characters.
    land, plans, log = tmp_path / "a b%20[c]{d}", [], deliveries._log_arrivals
    spark.read.parquet(f"{small_folder}/season_totals.parquet").write.parquet(str(land / "day=1"))

    def noted(session, batch, path, buckets):
        plans.append(batch.select("seas_id", "created_at")._jdf.queryExecution().executedPlan().toString())
        return log(session, batch, path, buckets)

    monkeypatch.setattr(deliveries, "_log_arrivals", noted)
    deliveries.run(spark, f"{tmp_path}/a*/*", str(tmp_path / "out"), buckets=2)
    assert len(plans) == 1 and "ReadSchema: struct<seas_id:bigint,created_at:timestamp" in plans[0]
    assert deliveries.current_table(spark, str(tmp_path / "out")).count() == jobs.current_totals(spark, small_folder).count()
