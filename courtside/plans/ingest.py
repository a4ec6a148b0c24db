"""Turning a provider CSV of season totals into Parquet deliveries.

The CSV carries a header and text fields (``NA`` stays literal text).  Headers
are normalised (lower case, ``%`` as ``_pct``), the provider ids become longs,
and every line is stamped with the delivery time, so the result has the same
shape as the delivered table that every job and the delivery stream read.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.cleaning import normalize_headers
from courtside.sources.tables import TOTALS_SCHEMA, landed_deliveries, landed_path, read_totals_csv


def csv_deliveries(spark: SparkSession, csv_path: str, delivered_at: datetime) -> DataFrame:
    """Delivered lines from a CSV, typed like the provider's Parquet table.

    Columns of the delivered table that the CSV lacks are added as nulls; extra
    CSV columns are dropped.  Ids that are not whole numbers become null, and so does empty text.
    """
    raw = normalize_headers(read_totals_csv(spark, csv_path))
    present = set(raw.columns)
    cols = []
    for field in TOTALS_SCHEMA.fields:
        name = field.name
        if name == "created_at":
            value = F.col(name).try_cast("timestamp") if name in present else F.lit(delivered_at)
        elif name in present:
            value = F.trim(F.col(name)).try_cast("long") if name in ("seas_id", "player_id") \
                else F.nullif(F.col(name), F.lit(""))
        else:
            value = F.lit(None)
        cols.append(value.cast(field.dataType).alias(name))
    return raw.select(*cols)


def _content_name(raw: DataFrame) -> str:
    """A name for what a delivery holds: equal for the same lines in any order, wherever and whenever they are landed."""
    cells = [F.coalesce(F.concat(F.lit("="), F.col(f"`{c}`")), F.lit("")) for c in sorted(raw.columns)]
    found = raw.agg(F.count("*").alias("n"), *[F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(38,0)")).alias(f"sum_{seed}")
                                               for seed in (1, 2)]).first()
    return "-".join(f"{int(v or 0) % 2**64:016x}" for v in found)


def land_csv(spark: SparkSession, csv_path: str, folder: str, delivered_at: datetime) -> str:
    """Add one CSV delivery to the season totals of a provider ``folder``; returns the name it is kept under.

    Landed lines are kept beside the folder's table, which stays as it is, and :func:`courtside.sources.tables.season_totals`
    reads both.  Deliveries are named by their content and noted when complete.  So files that share a delivery time
    stand side by side, a file that is landed again, also later, adds nothing, and one that stopped half-way is
    not read before it is landed again.  Lines whose ``seas_id`` is not a whole number are kept apart with all their text.
    """
    raw = normalize_headers(read_totals_csv(spark, csv_path))
    name, root = _content_name(raw), landed_path(folder)
    if name in landed_deliveries(spark, folder):
        return name
    raw.where(F.trim("seas_id").try_cast("long").isNull()).write.mode("overwrite").parquet(f"{root}/unreadable/{name}")
    csv_deliveries(spark, csv_path, delivered_at).where("seas_id is not null") \
        .write.mode("overwrite").parquet(f"{root}/lines/{name}")
    spark.createDataFrame([(name, csv_path, delivered_at)], "name string, source string, delivered_at timestamp") \
        .coalesce(1).write.mode("append").parquet(f"{root}/complete")
    return name


def unreadable_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All landed lines whose ``seas_id`` is not a whole number, as delivered."""
    return spark.read.option("mergeSchema", True).parquet(
        *[f"{landed_path(folder)}/unreadable/{name}" for name in landed_deliveries(spark, folder)])
