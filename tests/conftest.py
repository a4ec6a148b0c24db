import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from courtside.session import build_session

# Python workers import the package from here.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [os.path.dirname(os.path.dirname(os.path.abspath(__file__))), os.environ.get("PYTHONPATH", "")])

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(app_name="courtside-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        import tempfile
        folder = tempfile.mkdtemp(prefix="courtside-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def small_folder() -> str:
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd_folder() -> str:
    path = os.path.join(DATA_DIR, "odd")
    if not os.path.exists(path):
        pytest.skip("no odd tables")
    return path


def duck_connection(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("season_totals", "season_advanced", "cluster_labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same_rows(df, con, sql):
    got = rows_of(df.collect())
    expected = rows_of(con.execute(sql).fetchall())
    assert len(got) == len(expected)
    assert got == expected
