"""Shared fixtures: a Spark session, sample datasets and an empty lakehouse."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import DataFrame, SparkSession

from tests.building import STORE_ROWS, make_df, setting
from tillhouse.lakehouse import Lakehouse
from tillhouse.schemas import STORES
from tillhouse.session import build_session
from tillhouse.sources.storage import unique_name

# Each Hypothesis example runs several Spark jobs, so use a few large examples and skip shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=[*HealthCheck],
    phases=[Phase.explicit, Phase.generate],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        # Retry a failed task once to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # DST skips the first hour of 2026-09-06 here, so relying on this zone would shift rows.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    with build_session("tests", spark_conf) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return sample_folder("sf0.1")


@pytest.fixture
def house(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "house"), namespace=unique_name())


@pytest.fixture(scope="session")
def stores(spark) -> DataFrame:
    return make_df(spark, STORE_ROWS, STORES)


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def either_join(spark, request) -> Iterator[None]:
    """Run a test twice, with automatic broadcast joins enabled and disabled."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", request.param):
        yield
