import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lakeconform import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import small_crowds


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # The suite runs thousands of tiny queries, so compilation time dominates execution time.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "4000",
    }
    session = build_session("lakeconform tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder of sf0.001 and sf0.01"
    )


@pytest.fixture(scope="session")
def small_dir(sample_tables: str) -> str:
    return os.path.join(sample_tables, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_tables: str) -> str:
    return os.path.join(sample_tables, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def crowded() -> Iterator[None]:
    with small_crowds():
        yield


@pytest.fixture
def thin_slices(spark: SparkSession) -> Iterator[None]:
    """Use many uncoalesced shuffle partitions so that keys span partition boundaries even on small inputs."""
    settings = {
        "spark.sql.shuffle.partitions": "48",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)
