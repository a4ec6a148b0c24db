"""Scans and sinks: the provider's tables, CSV deliveries and Parquet stages."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.columns import TOTALS_COLUMNS

_LONG_COLUMNS = {"seas_id", "player_id"}

# Schema of a delivered season-total line: ids are longs, the delivery time a
# timestamp and every other field text, exactly as the provider writes it.
TOTALS_SCHEMA = T.StructType([
    T.StructField(name,
                  T.LongType() if name in _LONG_COLUMNS
                  else T.TimestampType() if name == "created_at" else T.StringType())
    for name in TOTALS_COLUMNS
])


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of the provider's folder."""
    return spark.read.parquet(table_path(folder, name))


def _missing(error: AnalysisException) -> bool:
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def landed_path(folder: str) -> str:
    """Where CSV deliveries of season totals are kept inside ``folder``."""
    return f"{folder.rstrip('/')}/season_totals_landed"


def landed_deliveries(spark: SparkSession, folder: str) -> list[str]:
    """The names of the CSV deliveries that were landed completely."""
    try:
        noted = spark.read.parquet(f"{landed_path(folder)}/complete")
    except AnalysisException as error:
        if not _missing(error):
            raise
        return []
    return sorted({r["name"] for r in noted.select("name").collect()})


def landed_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the landed CSV deliveries, as often as it was delivered."""
    paths = [f"{landed_path(folder)}/lines/{name}" for name in landed_deliveries(spark, folder)]
    return spark.read.schema(TOTALS_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], TOTALS_SCHEMA)


def season_totals(spark: SparkSession, folder: str, from_csv: str | None = None) -> DataFrame:
    """All delivered season-total lines, copies and versions included: the folder's table and landed CSV deliveries.

    ``from_csv`` names an extra column that tells whether a line was landed.
    """
    landed = landed_totals(spark, folder) if landed_deliveries(spark, folder) else None
    try:
        stored = read_table(spark, folder, "season_totals")
    except AnalysisException as error:
        if landed is None or not _missing(error):
            raise
        stored = landed.limit(0)
    if from_csv:
        stored = stored.withColumn(from_csv, F.lit(False))
        landed = landed.withColumn(from_csv, F.lit(True)) if landed is not None else None
    return stored if landed is None else stored.select(*landed.columns).unionByName(landed)


def season_totals_files(folder: str) -> str:
    """A path pattern for the files of :func:`season_totals`, to be read as a stream."""
    return f"{folder.rstrip('/')}/{{season_totals.parque[t],season_totals_landed/lines/*}}"


def season_advanced(spark: SparkSession, folder: str) -> DataFrame:
    """The provider's advanced-metrics lines."""
    return read_table(spark, folder, "season_advanced")


def cluster_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The playing-style dimension: ids, labels, descriptions and sort rules."""
    return read_table(spark, folder, "cluster_labels")


def read_totals_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV delivery with a header, every column as text.

    No type inference: the literal ``NA`` and stray text stay strings so the
    cleaning step decides what reads as a number.
    """
    return (spark.read.option("header", True).option("inferSchema", False).option("multiLine", True)
            .option("escape", '"').option("nullValue", None).csv(path))


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None,
                order_key: str | None = "seas_id") -> None:
    """Write a stage as Parquet, replacing what the path held before.

    With ``partition_by``, rows are first range-partitioned on the partition
    columns and ``order_key``: each task then holds a contiguous slice and
    writes few folders, instead of every task writing a small file into every
    folder, and a large partition value still spreads over several tasks.
    """
    writer = df
    if partition_by:
        keys = list(partition_by) + ([order_key] if order_key and order_key in df.columns else [])
        writer = df.repartitionByRange(*keys)
    out = writer.write.mode("overwrite")
    if partition_by:
        out = out.partitionBy(*partition_by)
    out.parquet(path)
    write_schema(df, path)


def write_schema(df: DataFrame, path: str) -> None:
    """Keep the columns of the stage at ``path`` beside it: a partitioned stage without rows has no files to tell them."""
    df.limit(0).coalesce(1).write.mode("overwrite").parquet(f"{path}.schema")


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a stage written by :func:`write_stage`, types included; one without rows is empty.

    A stage that has no schema beside it tells its columns by its files.
    """
    try:
        schema = spark.read.parquet(f"{path}.schema").schema
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)
