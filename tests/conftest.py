import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "quote_log",
    "leverage_log",
    "window_count_log",
    "quote_json",
    "leverage_json",
    "interval_requests",
    "trailing_requests",
    "leverage_lookups",
    "route_rules",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("quoteflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="quoteflow-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def duck_factory():
    cache = {}

    def make(folder: str):
        if folder not in cache:
            con = duckdb.connect()
            con.execute("SET TimeZone='UTC'")
            for t in TABLES:
                path = os.path.join(folder, f"{t}.parquet")
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
            cache[folder] = con
        return cache[folder]

    return make
