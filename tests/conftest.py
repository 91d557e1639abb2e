import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from larder.session import get_session
from tests.odd_catalogue import write_catalogue
from tests.support import LARGE_SCALE_SETTINGS, settings

DEFAULT_CATALOGUES = "sf0.01,handmade"


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--catalogues",
        default=DEFAULT_CATALOGUES,
        help="the tables that the jobs are tested on: handmade, empty, or folders in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "data_dir" in metafunc.fixturenames:
        names = metafunc.config.getoption("catalogues", DEFAULT_CATALOGUES).split(",")
        metafunc.parametrize("data_dir", names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = get_session(
        "larder-tests",
        # Retry failed tasks once to mimic a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(name: str) -> str:
    """Return the path of the named subdirectory of ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of a sample dataset large enough for model training."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def built_catalogues(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    return {
        "handmade": write_catalogue(tmp_path_factory.mktemp("handmade"), n_rows=600),
        "empty": write_catalogue(tmp_path_factory.mktemp("empty"), n_rows=0),
    }


@pytest.fixture
def data_dir(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    built_catalogues: dict[str, str],
) -> Iterator[str]:
    """Yield a catalogue directory. The handmade one runs with large-scale settings and a time zone far from UTC."""
    name = request.param
    overrides = (
        {**LARGE_SCALE_SETTINGS, "spark.sql.session.timeZone": "Pacific/Kiritimati"}
        if name == "handmade"
        else {}
    )
    with settings(spark, overrides):
        yield built_catalogues.get(name) or get_test_data_dir(name)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield
