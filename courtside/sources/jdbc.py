"""Exporting warehouse tables over JDBC and reading query results back.

The warehouse is built as Parquet; a relational database is only a
destination.  Writes run from the executors in parallel partitions; a reload
truncates and refills a table, so a rerun adds no duplicates; reads can split a
numeric key range across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 batch_size: int = 10_000) -> None:
    """Append rows to ``table`` by column name; errors propagate."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties or {})


def reload_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 batch_size: int = 10_000) -> None:
    """Empty ``table`` (keeping its definition) and load ``df`` into it."""
    df.write.option("truncate", True).option("batchsize", batch_size) \
        .jdbc(url, table, mode="overwrite", properties=properties or {})


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The result of a SQL query run by the database."""
    return spark.read.format("jdbc").option("url", url).option("query", query) \
        .options(**(properties or {})).load()


def read_table_split(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                     partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """A table read in ``partitions`` parallel ranges of a numeric column."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
