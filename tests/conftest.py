import sys
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from quotemill import build_session
from tests import odd_tables
from tests.support import get_test_data_dir, write_tables

JAVA_OPTIONS = "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=VFORK"


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="sf0.001,made-up",
        help="table sets to run every query on: folders in TEST_DATA_DIR, 'made-up' and 'empty'",
    )
    parser.addoption(
        "--spark", action="append", default=[], help="a Spark setting, as NAME=VALUE"
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(
    pytestconfig: pytest.Config, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[SparkSession]:
    """Yield a session in a daylight-saving time zone; results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # On tiny tables, checksum files, file listing and chmod subprocesses dominate runtime.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.driver.extraJavaOptions": (
                JAVA_OPTIONS if sys.platform == "linux" else ""
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            **dict(
                setting.split("=", 1) for setting in pytestconfig.getoption("--spark")
            ),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    if request.param == "made-up":
        return write_tables(
            tmp_path_factory.mktemp("made-up"), **odd_tables.generate_tables()
        )
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"))
    return get_test_data_dir(request.param)


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing to mimic large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
