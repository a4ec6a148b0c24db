"""Stored tables that take deliveries in any order: the current season-total lines, and the history of all versions.

A table is cut into hash buckets of ``seas_id``.  A merge writes into a folder of its own and then adds a snapshot: the list
of the folders that hold each bucket now.  A bucket that only gets new lines keeps its folders and has one more; it is written
anew if a stored line changes or its folders become many.  Readers follow the newest snapshot, so they see
a merge as a whole or not at all, and a merge that stops half-way leaves the table as it was.

Rows that the table has already are dropped before anything is written, so a delivery of copies rewrites nothing.

The number of buckets is stored with the table when it is first written, and every later merge uses it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.columns import TOTALS_COLUMNS
from courtside.operators.current import latest_versions
from courtside.session import shuffle_partitions
from courtside.sources.tables import TOTALS_SCHEMA

# Partition column holding a line's hash bucket.
BUCKET = "bucket"
KEY, VERSION = "seas_id", "created_at"
# A bucket in this many folders is written anew by the next merge that changes it.
MAX_FOLDERS = 8


def bucket_of(key: str, buckets: int):
    """Stable hash bucket of a key column."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table exists at ``path``."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def bucket_files(spark: SparkSession, path: str) -> dict[int, set[str]]:
    """The files of each bucket of the table at ``path``, from the file listing."""
    found: dict[int, set[str]] = {}
    for name in spark.read.parquet(path).inputFiles() if _exists(spark, path) else ():
        if match := re.search(rf"/{BUCKET}=(\d+)/", name):
            found.setdefault(int(match.group(1)), set()).add(name)
    return found


def table_buckets(spark: SparkSession, table_path: str, buckets: int | None = None) -> int:
    """The bucket count stored with the table; a new table gets ``buckets`` or the shuffle partition count.

    Raises ValueError if ``buckets`` differs from the stored count.
    """
    path = f"{table_path}/layout"
    if not _exists(spark, path):
        spark.range(1).selectExpr(f"{buckets or shuffle_partitions(spark)} AS buckets").write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path).first()["buckets"]
    if buckets and buckets != stored:
        raise ValueError(f"{table_path} has {stored} buckets, not {buckets}")
    return stored


class SnapshotTable:
    """The newest version of every season-total line.

    ``made`` lists the folders that this object wrote; :meth:`tidy` removes those of them that were replaced since.
    """

    schema = TOTALS_SCHEMA

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self.path = spark, path
        self.buckets = table_buckets(spark, path, buckets)
        self.made: list[str] = []

    def known(self, rows: DataFrame, stored: DataFrame) -> DataFrame:
        """``rows`` without those that the ``stored`` keys and versions make superfluous."""
        held = stored.select(bucket_of(KEY, self.buckets).alias("_bucket"), F.col(KEY).alias("_key"), F.col(VERSION).alias("_version"))
        same = (F.col(BUCKET) == F.col("_bucket")) & (F.col(KEY) == F.col("_key"))
        return rows.join(held, same & (F.col("_version") >= F.col(VERSION)), "left_anti")

    def arranged(self, rows: DataFrame) -> DataFrame:
        """The rows that a bucket keeps of all its ``rows``."""
        return latest_versions(rows, [BUCKET, KEY], VERSION)

    def snapshots(self) -> DataFrame:
        """All snapshots: ``snapshot`` numbers, with the ``folder`` of each bucket."""
        if not _exists(self.spark, f"{self.path}/snapshots"):
            return self.spark.createDataFrame([], f"snapshot int, {BUCKET} int, folder string")
        return self.spark.read.parquet(f"{self.path}/snapshots")

    def newest(self, snapshot: int | None = None) -> tuple[int, dict[int, list[str]]]:
        """The number of the newest snapshot, or of the one asked for, and its folders by bucket; 0 for a new table."""
        all_ = self.snapshots()
        number = snapshot if snapshot is not None else all_.agg(F.max("snapshot")).first()[0] or 0
        folders: dict[int, list[str]] = {}
        for r in all_.where(F.col("snapshot") == number).orderBy(BUCKET, "folder").collect():
            folders.setdefault(r[BUCKET], []).append(r["folder"])
        return number, folders

    def _rows(self, folders: dict[int, list[str]]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/data/{f}/{BUCKET}={b}" for b, held in folders.items() for f in held])

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """The table, or some of its buckets, as of the newest snapshot."""
        folders = self.newest()[1]
        return self._rows(folders if buckets is None else {b: folders[b] for b in buckets if b in folders})

    def merge(self, batch: DataFrame) -> list[int]:
        """Merge a delivery and return the buckets that changed; without news nothing is written."""
        number, folders = self.newest()
        incoming = batch.select(*TOTALS_COLUMNS).withColumn(BUCKET, bucket_of(KEY, self.buckets))
        if not folders:
            return self._write(self._by_bucket(incoming), number, folders)
        stored = self._rows(folders)
        news = self.known(self.arranged(incoming), stored).persist()
        try:
            touched = {r[0] for r in news.select(BUCKET).distinct().collect()}
            if not touched:
                return []
            changed = {r[0] for r in news.join(stored.select(KEY), KEY, "left_semi").select(BUCKET).distinct().collect()}
            anew = {b: f for b, f in folders.items() if b in changed or b in touched and len(f) >= MAX_FOLDERS}
            old = self._rows(anew).select(*TOTALS_COLUMNS).withColumn(BUCKET, bucket_of(KEY, self.buckets))
            return self._write(self._by_bucket(old.unionByName(news.select(*old.columns))), number,
                               {b: f for b, f in folders.items() if b not in anew})
        finally:
            news.unpersist()

    def _write(self, rows: DataFrame, number: int, folders: dict[int, list[str]]) -> list[int]:
        """Write ``rows`` beside the ``folders`` that stay, as the snapshot after ``number``; returns their buckets."""
        folder = uuid.uuid4().hex
        self.made.append(folder)
        rows.write.partitionBy(BUCKET).parquet(f"{self.path}/data/{folder}")
        written = sorted(bucket_files(self.spark, f"{self.path}/data/{folder}"))
        if written:
            self._publish(number + 1, folders | {b: [*folders.get(b, []), folder] for b in written})
        return written

    def _by_bucket(self, rows: DataFrame) -> DataFrame:
        """The arranged ``rows``, moved once: a bucket's rows are compared and written where they meet."""
        return self.arranged(rows.repartition(F.col(BUCKET)))

    def _publish(self, number: int, folders: dict[int, list[str]]) -> None:
        # One file, so the snapshot appears as a whole.
        rows = [(number, b, f) for b, held in sorted(folders.items()) for f in held]
        self.spark.createDataFrame(rows, f"snapshot int, {BUCKET} int, folder string") \
            .coalesce(1).write.mode("append").parquet(f"{self.path}/snapshots")

    def changed_since(self, snapshot: int) -> list[int]:
        """Buckets that are held by other folders than in an earlier ``snapshot``."""
        before, now = self.newest(snapshot)[1] if snapshot else {}, self.newest()[1]
        return sorted(b for b, f in now.items() if before.get(b) != f)

    def tidy(self) -> list[str]:
        """Remove the folders written by this object that no bucket of the newest snapshot is in; returns their names."""
        used = {f for held in self.newest()[1].values() for f in held}
        replaced = [f for f in self.made if f not in used]
        for folder in replaced:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/data/{folder}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self.made = [f for f in self.made if f in used]
        return replaced


class HistoryTable(SnapshotTable):
    """Every delivered version of each season-total line, with the time from which the next one replaced it.

    A version is one ``created_at`` of a ``seas_id``; copies collapse.  It is valid from then up to, but not at,
    ``valid_to``, which is null for the current line.  Versions may arrive in any order.
    """

    schema = T.StructType([*TOTALS_SCHEMA.fields, T.StructField("version", T.IntegerType()), T.StructField("valid_to", T.TimestampType())])

    def known(self, rows: DataFrame, stored: DataFrame) -> DataFrame:
        return rows.join(stored.select(KEY, VERSION), [KEY, VERSION], "left_anti").select(*rows.columns)

    def arranged(self, rows: DataFrame) -> DataFrame:
        along = Window.partitionBy(BUCKET, KEY).orderBy(VERSION)
        return rows.dropDuplicates([BUCKET, KEY, VERSION]).withColumns({
            "version": F.row_number().over(along).cast("int"), "valid_to": F.lead(VERSION).over(along)})

    def as_of(self, instant) -> DataFrame:
        """The lines that were current at ``instant``, a timestamp column or value."""
        at = F.lit(instant)
        return self.read().where((F.col(VERSION) <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))) \
            .select(*TOTALS_COLUMNS)


def merge_batch(spark: SparkSession, batch: DataFrame, table_path: str, buckets: int) -> list[int]:
    """Merge one delivery into the current table at ``table_path``; returns the buckets that changed."""
    return SnapshotTable(spark, table_path, buckets).merge(batch)


def upsert_batches(spark: SparkSession, batches: Iterable[DataFrame], table_path: str,
                   buckets: int | None = None) -> DataFrame:
    """Apply delivery batches in the given order and return the stored current table.

    ``buckets`` is only needed for a new table; see :func:`table_buckets`.
    """
    table = SnapshotTable(spark, table_path, buckets)
    for batch in batches:
        table.merge(batch)
        table.tidy()
    return table.read()


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored current table as of its newest snapshot."""
    return SnapshotTable(spark, table_path).read()


# DuckDB SQL for the history of all versions.
TOTALS_HISTORY_SQL = """SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(created_at) OVER w AS valid_to
FROM (SELECT DISTINCT ON (seas_id, created_at) * FROM season_totals)
WINDOW w AS (PARTITION BY seas_id ORDER BY created_at)"""
