import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from climagrid.session import DEFAULT_CONF

TABLES = ["cube_rows", "gcm_rows", "pctl_rows", "dataset_catalog", "grid_cells",
          "stored_facts", "tile_feats", "source_lines", "addresses", "gazetteer",
          "points", "map_layers", "global_facts"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="climagrid-test-")
    builder = (SparkSession.builder.master("local[*]").appName("climagrid-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.driver.memory", "4g"))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con
