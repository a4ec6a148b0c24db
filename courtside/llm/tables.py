"""Reading the corpus tables, and storing intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.session import run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the files, so neither a second use nor a lost executor repeats the work
    before them.  An empty table keeps its schema.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def long_texts(df: DataFrame, rows: int = 500) -> DataFrame:
    """``df``, to be passed to Python functions in batches of ``rows`` rows.

    Spark's default of 10,000 suits numbers.  With whole documents, one such batch can outgrow a worker's memory.
    The setting holds for the session; a smaller one is left as it is.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(df.sparkSession.conf.get(name)) <= rows:
        df.sparkSession.conf.set(name, str(rows))
    return df
