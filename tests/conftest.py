import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.rows import write_edge_case_tables
from tillbook.operators.cuts import ROWS_PER_SLICE_SETTING
from tillbook.operators.joins import BROADCAST_BYTES_SETTING
from tillbook.session import build_session
from tillbook.sources.warehouse import Warehouse

TEST_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}
# Force small inputs through the large-input code paths, which slice sequences and salt joins.
FORCED_SLICING_SETTINGS = {ROWS_PER_SLICE_SETTING: 20, BROADCAST_BYTES_SETTING: 0}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides session settings, and restore the original values after the test."""
    original_settings = {}

    def set_for_test(key: str, value: object) -> None:
        original_settings.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_for_test
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def sliced(configure: Callable[[str, object], None]) -> None:
    for key, value in FORCED_SLICING_SETTINGS.items():
        configure(key, value)


@pytest.fixture(scope="session")
def sliced_spark(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in FORCED_SLICING_SETTINGS.items():
        session.conf.set(key, value)
    return session
