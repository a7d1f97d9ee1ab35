import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.made_up import SMALL_SHOP, generate_dirty_tables
from tests.support import LARGE_DATA_CONF, configured, create_lines_df, write_warehouse
from tillworth.session import build_session


def sample_warehouse_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with daylight saving, which must not affect any result."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_warehouse_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_warehouse_path("sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("dirty"), **generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def small_shop(spark: SparkSession) -> DataFrame:
    return create_lines_df(spark, SMALL_SHOP)
