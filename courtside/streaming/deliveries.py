"""Maintaining the current tables from the delivery stream.

Deliveries arrive as Parquet files in a landing folder, only roughly in
``created_at`` order: in-season snapshots, late corrections and re-sent
copies.  One streaming query reads them and, in ``foreachBatch``:

1. merges the micro-batch into the bucketed current table (latest version per
   ``seas_id`` wins, so a late older version never overwrites a newer one, and
   a batch of copies changes nothing);
2. rewrites the changed buckets of the metrics table, the validation
   quarantine, the per-bucket leaderboard candidates (top ten per season and
   stat within the bucket) and the per-bucket season counts from the merged
   current lines, so a line whose latest version is ineligible or clean leaves
   those tables;
3. logs the batch's arrivals per (source file, seas_id, created_at).  A file read
   again, by a replayed batch or from a new checkpoint, logs the same counts and is
   counted once.  Then it recounts the touched buckets' daily deliveries (rows, new
   lines, updates, copies per UTC day of ``created_at``), so a late row lands in its
   own day whenever it arrives.

Progress is checkpointed in the shared folder; a restarted query resumes after
the last committed batch, and every write above is idempotent, so a batch
replayed after a crash leaves the same tables.  The read-side functions turn
the maintained tables into the reports: the season leaderboards merge the
bucket candidates (the global top ten is always among the per-bucket top
tens) and the stage counts sum the bucket counts, so neither rescans the
current table.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.operators import cleaning, leaders, metrics, quality
from courtside.plans.upsert import BUCKET, SnapshotTable, _exists, bucket_files, bucket_of, merge_batch, read_current, table_buckets
from courtside.sources.tables import TOTALS_SCHEMA, read_stage, write_schema

CURRENT, METRICS, QUARANTINE, ARRIVALS, FOLLOWED = "current", "metrics", "quarantine", "arrivals", "followed"
SOURCE_FILE = "source_file"
LEADER_CANDIDATES, SEASON_COUNTS, DAILY_COUNTS = "leader_candidates", "season_counts", "daily_counts"


def delivery_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of delivered lines, with their ``source_file``, from a landing folder or glob."""
    reader = spark.readStream.schema(TOTALS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source).select("*", F.col("_metadata.file_path").alias(SOURCE_FILE))


def delivered_lines(spark: SparkSession, names: DataFrame) -> DataFrame:
    """The lines of the files that ``names`` lists in ``source_file``, with that column.

    A micro-batch hands every column to each step that reads it; a table of the same files hands over only those in use.
    """
    # Names come URL-encoded, and a reader takes them as patterns.
    files = [re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(r[0])) for r in names.select(SOURCE_FILE).distinct().collect()]
    if not files:
        return spark.createDataFrame([], TOTALS_SCHEMA).withColumn(SOURCE_FILE, F.lit(""))
    lines = spark.read.schema(TOTALS_SCHEMA).option("recursiveFileLookup", True).parquet(*files)
    return lines.select("*", F.col("_metadata.file_path").alias(SOURCE_FILE))


def _side_by_side(spark: SparkSession, *steps: Callable[[], None]) -> None:
    """Run steps that do not need each other at the same time: one uses the cores that another leaves free."""
    with ThreadPoolExecutor(len(steps)) as pool:
        for running in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]:
            running.result()


def apply_batch(spark: SparkSession, batch: DataFrame, out_dir: str, buckets: int) -> None:
    """Apply one micro-batch to the maintained tables under ``out_dir`` (idempotent).

    The batch is read from its files twice, for the log and for the merge: that costs less than caching its wide rows.
    """
    def merge() -> None:
        merge_batch(spark, batch, f"{out_dir}/{CURRENT}", buckets)
        _follow_current(spark, out_dir, buckets)

    _side_by_side(spark, merge, lambda: _count_arrivals(spark, batch, out_dir, buckets))


def _count_arrivals(spark: SparkSession, batch: DataFrame, out_dir: str, buckets: int) -> None:
    """Log the batch's arrivals and recount the days of their buckets."""
    arrived = _log_arrivals(spark, batch, f"{out_dir}/{ARRIVALS}", buckets)
    if arrived:
        logged = spark.read.parquet(f"{out_dir}/{ARRIVALS}").where(F.col(BUCKET).isin(arrived))
        _rewrite_with_empty(spark, daily_counts(logged).repartition(F.col(BUCKET)), f"{out_dir}/{DAILY_COUNTS}", arrived)


def _write_buckets(spark: SparkSession, df: DataFrame, path: str, mode: str) -> list[int]:
    """Write ``df`` by bucket and return the buckets that got rows, told by their new files.

    ``overwrite`` replaces those buckets only.
    """
    before = bucket_files(spark, path)
    df.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)
    return sorted(b for b, files in bucket_files(spark, path).items() if files - before.get(b, set()))


def _log_arrivals(spark: SparkSession, batch: DataFrame, path: str, buckets: int) -> list[int]:
    """Add the batch's arrivals to the log at ``path``; returns their buckets."""
    keys = [BUCKET, SOURCE_FILE, "seas_id", "created_at"]
    moved = batch.withColumn(BUCKET, bucket_of("seas_id", buckets)).select(*keys).repartition(F.col(BUCKET))
    return _write_buckets(spark, moved.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")), path, "append")


def _follow_current(spark: SparkSession, out_dir: str, buckets: int) -> None:
    """Bring the derived tables up to the newest snapshot of the current table.

    The snapshot they follow is noted once they are written, so a batch that stopped in between is made good.
    """
    table, noted = SnapshotTable(spark, f"{out_dir}/{CURRENT}", buckets), f"{out_dir}/{FOLLOWED}"
    followed = spark.read.parquet(noted).agg(F.max("snapshot")).first()[0] if _exists(spark, noted) else 0
    changed = table.changed_since(followed)
    if not changed:
        return
    _derive(spark, table.read(changed).withColumn(BUCKET, bucket_of("seas_id", buckets)), out_dir, changed, buckets)
    spark.range(1).select(F.lit(table.newest()[0]).alias("snapshot")).coalesce(1).write.mode("append").parquet(noted)


def _derive(spark: SparkSession, lines: DataFrame, out_dir: str, touched: list[int], buckets: int) -> None:
    """Rewrite the touched buckets of every table derived from the current lines.

    Each table reads only the columns that it needs.  Lines are stored by bucket, so tables with a row per line are written
    where the lines are read; only the small grouped tables are moved.
    """
    typed = cleaning.coerce_numeric(lines)
    eligible = cleaning.eligible_rows(typed)
    flagged = quality.quarantine(quality.validate_lines(lines))
    candidates = leaders.top_n(
        eligible.unpivot(["seas_id", "season", "player", "tm", BUCKET], list(leaders.LEADER_STATS), "stat", "value"),
        [BUCKET, "season", "stat"], leaders.leader_order(), leaders.BOARD_SIZE).drop("rank")
    is_eligible = (F.col("season") >= cleaning.FIRST_SEASON) & (F.col("mp") > 0) & (F.col("g") > cleaning.MIN_GAMES)
    counts = typed.groupBy(BUCKET, "season").agg(
        F.count(F.lit(1)).alias("n_current"), F.count_if(F.coalesce(is_eligible, F.lit(False))).alias("n_eligible"))
    tables = {METRICS: metrics.player_metrics(eligible).withColumn(BUCKET, bucket_of("seas_id", buckets)),
              QUARANTINE: flagged.withColumn(BUCKET, bucket_of("seas_id", buckets)),
              LEADER_CANDIDATES: candidates.repartition(F.col(BUCKET)),
              SEASON_COUNTS: counts.repartition(F.col(BUCKET))}
    _side_by_side(spark, *[partial(_rewrite_with_empty, spark, df, f"{out_dir}/{name}", touched) for name, df in tables.items()])


def _rewrite_with_empty(spark: SparkSession, df: DataFrame, path: str, touched: list[int]) -> None:
    # Dynamic overwrite replaces only buckets that receive rows; a touched
    # bucket left with no rows must be emptied explicitly.
    present = _write_buckets(spark, df, path, "overwrite")
    if not _exists(spark, f"{path}.schema"):
        write_schema(df, path)
    for b in sorted((set(touched) - set(present)) & set(bucket_files(spark, path))):
        df.drop(BUCKET).limit(0).write.mode("overwrite").parquet(f"{path}/{BUCKET}={b}")


def run(spark: SparkSession, source: str, out_dir: str, checkpoint: str | None = None,
        files_per_trigger: int | None = None, buckets: int | None = None) -> None:
    """Process every delivery available now, then stop (resumes from ``checkpoint`` on rerun).

    ``buckets`` fixes the layout of the maintained tables when they are first
    written; later runs against the same folder use the stored count.
    """
    buckets = table_buckets(spark, f"{out_dir}/{CURRENT}", buckets)
    names = delivery_stream(spark, source, files_per_trigger).select(SOURCE_FILE)
    query = (names.writeStream
             .foreachBatch(lambda df, _: apply_batch(spark, delivered_lines(spark, df), out_dir, buckets))
             .option("checkpointLocation", checkpoint or f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The maintained current lines, all 36 columns."""
    return read_current(spark, f"{out_dir}/{CURRENT}")


def metrics_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The maintained metrics rows of lines whose latest version is eligible."""
    return read_stage(spark, f"{out_dir}/{METRICS}").drop(BUCKET)


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The maintained quarantine: (seas_id, rules) of latest versions breaking a rule."""
    return read_stage(spark, f"{out_dir}/{QUARANTINE}").drop(BUCKET)


def season_leaders(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-season leaderboards of the latest versions, merged from the bucket candidates."""
    candidates = read_stage(spark, f"{out_dir}/{LEADER_CANDIDATES}")
    ranked = leaders.top_n(candidates, ["season", "stat"], leaders.leader_order(), leaders.BOARD_SIZE)
    return ranked.select("season", "stat", F.col("rank").cast("int").alias("rank"), "seas_id", "player", "tm", "value")


def stage_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per season: current lines and how many of them are eligible, summed over buckets."""
    counts = read_stage(spark, f"{out_dir}/{SEASON_COUNTS}")
    return counts.groupBy("season").agg(F.sum("n_current").cast("long").alias("n_current"),
                                         F.sum("n_eligible").cast("long").alias("n_eligible"))


def daily_counts(arrivals: DataFrame) -> DataFrame:
    """Per bucket and UTC day: rows, new lines, updates and copies among logged arrivals.

    A distinct row is new when its ``created_at`` is the first of its
    ``seas_id``; every other distinct row is an update; repeats are copies.  Counts
    that one source file logged more than once are the same and count once.
    All of a line's arrivals are moved to one place first, and every step works there.
    """
    line = [BUCKET, "seas_id"]
    moved = arrivals.where("seas_id is not null").repartition(*line)
    once = moved.groupBy(*line, "created_at", SOURCE_FILE).agg(F.max("n").alias("n"))
    distinct = once.groupBy(*line, "created_at").agg(F.sum("n").alias("n"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    first = F.min("created_at").over(Window.partitionBy(*line))
    tagged = distinct.select(BUCKET, day.alias("day"), "n", (F.col("created_at") == first).alias("_new"))
    return tagged.groupBy(BUCKET, "day").agg(
        F.sum("n").cast("long").alias("n_rows"), F.count_if("_new").cast("long").alias("n_new"),
        F.count_if(~F.col("_new")).cast("long").alias("n_updates"))


def delivery_counts_by_day(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per UTC day of delivery: rows, new lines, updates and re-sent copies, summed over buckets."""
    counts = read_stage(spark, f"{out_dir}/{DAILY_COUNTS}")
    return counts.groupBy("day").agg(*[F.sum(c).cast("long").alias(c) for c in ("n_rows", "n_new", "n_updates")]) \
        .withColumn("n_copies", F.col("n_rows") - F.col("n_new") - F.col("n_updates"))


# DuckDB SQL for the per-season counts of current and eligible lines.
STREAM_STAGE_COUNTS_SQL = f"""WITH {cleaning.ELIGIBLE_CTE}
SELECT t.season, count(*) AS n_current, count(e.seas_id) AS n_eligible
FROM typed_lines t LEFT JOIN eligible e USING (seas_id) GROUP BY t.season"""
