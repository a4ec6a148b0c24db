"""Landing CSV deliveries beside a stored table, and refreshing the stored metrics stage."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from courtside.operators import metrics
from courtside.plans import ingest, jobs, refresh
from courtside.sources import tables
from courtside.streaming import jobs as stream_jobs
from tests.conftest import duck_connection, rows_of
from tests.lines import BASE_TIME, frame, line

WHEN = datetime(2025, 1, 2, 3, 4, 5)
# Made-up deliveries in the provider's CSV style; the second has quotes, a line break and an unreadable id.
FIRST = "SEAS_ID,SEASON,PLAYER_ID,PLAYER,TM,G,MP,PTS,FG%\n7,2023 ,3,Made Up,AAA, 57 ,400,100,0.5\n"
SECOND = 'SEAS_ID,SEASON,PLAYER\n8,2022,"Made ""Up"", \nTwice "\nx,2022,Other Name\n'


@pytest.fixture(params=["folder", "file", "none"])
def provider(request, spark, tmp_path):
    """A provider's folder with stored lines, as a table of several files, as one file, or not yet there."""
    folder, rows = tmp_path / "provider", frame(spark, [line(k, f"P{k}", "2020", "AAA") for k in range(1, 6)])
    if request.param == "folder":
        rows.write.parquet(str(folder / "season_totals.parquet"))
    elif request.param == "file":
        rows.coalesce(1).write.parquet(str(tmp_path / "made"))
        folder.mkdir()
        os.rename(next((tmp_path / "made").glob("part-*")), folder / "season_totals.parquet")
    return str(folder), 0 if request.param == "none" else 5


def test_landed_lines_stand_beside_the_stored_ones(spark, tmp_path, provider):
    folder, stored = provider
    for name, text in (("a.csv", FIRST), ("b.csv", SECOND)):
        (tmp_path / name).write_text(text, encoding="utf-8")
        ingest.land_csv(spark, str(tmp_path / name), folder, WHEN)
    # The first file again: later, and from another place.
    (tmp_path / "c.csv").write_text(FIRST, encoding="utf-8")
    for name in ("a.csv", "c.csv"):
        ingest.land_csv(spark, str(tmp_path / name), folder, WHEN + timedelta(days=1))
    rows = tables.season_totals(spark, folder).collect()
    assert len(rows) == stored + 2
    assert {(r["seas_id"], r["player"], r["created_at"]) for r in rows if r["seas_id"] > 5} == {
        (7, "Made Up", WHEN), (8, 'Made "Up", \nTwice ', WHEN)}
    assert [(r["seas_id"], r["player"]) for r in ingest.unreadable_lines(spark, folder).collect()] == [("x", "Other Name")]
    assert jobs.current_totals(spark, folder).count() == stored + 2
    assert rows_of(stream_jobs.totals_stream_current(spark, folder).collect()) == rows_of(jobs.current_totals(spark, folder).collect())
    assert {r["seas_id"]: r["from_csv"] for r in jobs.metrics_by_source(spark, folder).collect()} == {
        **{k: False for k in range(1, stored + 1)}, 7: True}


def test_delivery_that_stopped_half_way_is_landed_again(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text(FIRST, encoding="utf-8")
    folder = str(tmp_path / "provider")

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(ingest, "csv_deliveries", stop)
        with pytest.raises(KeyboardInterrupt):
            ingest.land_csv(spark, str(tmp_path / "a.csv"), folder, WHEN)
    assert tables.landed_totals(spark, folder).count() == 0
    ingest.land_csv(spark, str(tmp_path / "a.csv"), folder, WHEN)
    assert tables.landed_totals(spark, folder).count() == 1


def test_refresh_rewrites_changed_seasons_only(spark, tmp_path):
    later = BASE_TIME + timedelta(days=400)
    before = [line(1, "A", "2019", "AAA"), line(2, "B", "2020", "AAA"), line(3, "C", "2021", "AAA"), line(4, "D", "2022", "AAA")]
    news = [line(2, "B", "2020", "AAA", pts="150", created_at=later), line(3, "C", "2023", "AAA", created_at=later),
            line(5, "E", "2022", "BBB", created_at=later), line(1, "A", "2019", "AAA")]
    path = tmp_path / "stage"
    refresh.write_metrics_stage(frame(spark, before), str(path))
    files = lambda season: sorted(p.name for p in (path / f"season={season}").glob("part-*"))
    untouched = files(2019)
    got = refresh.refresh_metrics_stage(spark, frame(spark, before + news), str(path)).collect()
    assert sorted(tuple(r) for r in got) == [
        (2019, 1, 1, 0, 0, 0, False), (2020, 1, 1, 0, 0, 1, True), (2021, 1, 0, 0, 1, 0, True),
        (2022, 1, 2, 1, 0, 0, True), (2023, 0, 1, 1, 0, 0, True)]
    assert files(2019) == untouched
    stored = tables.read_stage(spark, str(path))
    assert {(r["seas_id"], r["season"], r["pts"]) for r in stored.collect()} == {
        (1, 2019, 100), (2, 2020, 150), (3, 2023, 100), (4, 2022, 100), (5, 2022, 100)}
    again = refresh.refresh_metrics_stage(spark, frame(spark, before + news), str(path)).collect()
    assert not any(r["refreshed"] for r in again)


def test_refreshed_stage_equals_the_metrics_of_all_lines(spark, small_folder, tmp_path):
    rows, path = tables.season_totals(spark, small_folder), str(tmp_path / "stage")
    refresh.write_metrics_stage(rows.where(F.col("created_at") < F.lit("2025-07-01").cast("timestamp")), path)
    refresh.refresh_metrics_stage(spark, rows, path)
    stored = tables.read_stage(spark, path).select(*metrics.METRICS_COLUMNS)
    assert rows_of(stored.collect()) == rows_of(duck_connection(small_folder).execute(metrics.PLAYER_METRICS_SQL).fetchall())
