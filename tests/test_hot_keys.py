"""Hot keys: one player name on a third of all lines and one line delivered hundreds of times.

The skewed tables are derived with Spark from the small tables; results must
still equal the DuckDB SQL over the same files.
"""

import duckdb
import pytest
from pyspark.sql import functions as F

from courtside.operators import current, leaders, quality, selection
from courtside.plans import jobs
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def skewed_folder(spark, small_folder, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    deliveries = spark.read.parquet(f"{small_folder}/season_totals.parquet")
    hot = F.pmod(F.xxhash64("player_id"), F.lit(3)) == 0
    # A made-up shared name for a third of the lines, and 400 copies of one delivered line.
    renamed = deliveries.withColumn("player", F.when(hot, F.lit("Hot Name")).otherwise(F.col("player")))
    one_line = renamed.orderBy("seas_id", "created_at").limit(1)
    copies = one_line.select(*renamed.columns, F.explode(F.sequence(F.lit(1), F.lit(400))).alias("_copy")) \
        .drop("_copy")
    renamed.unionByName(copies).repartition(7).write.parquet(f"{folder}/season_totals.parquet")
    for table in ("season_advanced", "cluster_labels"):
        spark.read.parquet(f"{small_folder}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    return folder


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("season_totals", "season_advanced", "cluster_labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet/*.parquet')")
    return con


@pytest.mark.parametrize("job,sql", [
    (jobs.current_totals, current.CURRENT_TOTALS_SQL),
    (jobs.latest_season, selection.LATEST_SEASON_SQL),
    (jobs.one_row_per_season, selection.ONE_ROW_PER_SEASON_SQL),
    (jobs.leaders_by_season, leaders.LEADERS_BY_SEASON_SQL),
    (jobs.late_corrections, quality.LATE_CORRECTIONS_SQL),
    (jobs.natural_key_duplicates, quality.NATURAL_KEY_DUPLICATES_SQL),
    (jobs.shared_names, quality.SHARED_NAMES_SQL),
], ids=lambda v: getattr(v, "__name__", "sql"))
def test_hot_keys_give_exact_results(spark, skewed_folder, job, sql):
    assert_same_rows(job(spark, skewed_folder), _duck(skewed_folder), sql)
