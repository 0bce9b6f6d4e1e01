import contextlib
import os
from pathlib import Path

import pytest

from cartloom.session import build_session
from cartloom.sources.store import Store
from tests import shops


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Start Spark outside the repository so that, as on a cluster, Python workers cannot import this package.
    with contextlib.chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return shops.write_parquet(
        shops.generate_edge_case_tables(), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def blank_shop(tmp_path_factory):
    return shops.write_parquet(
        shops.generate_null_heavy_tables(), tmp_path_factory.mktemp("blank")
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return shops.write_parquet({}, tmp_path_factory.mktemp("empty"))
