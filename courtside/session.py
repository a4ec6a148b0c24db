"""Session and shared-folder helpers.

Jobs cut long lineages and keep stages in the shared folder that the cluster
names in ``spark.checkpoint.dir``.  The folder is read from the running session;
it is never invented here, so a job on a cluster cannot fall back to a
machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "courtside", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Adaptive execution re-plans joins and coalesces partitions at run time,
    skew-join splitting handles hot keys, and the session time zone is UTC so
    delivery days and timestamps mean the same on every executor.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: callers must configure it (tests set
    their own scratch folder).
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for stages")
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised into the shared folder, with its lineage cut.

    A lost executor then costs a re-read of the checkpoint files, not a
    recomputation from the start.  The session's ``spark.checkpoint.dir`` is
    applied to the context when it was set after start-up.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """``df`` stored once as Parquet in the shared folder, for wide rows that later steps read by some of their columns."""
    path = run_folder(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size bucketed steps."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
