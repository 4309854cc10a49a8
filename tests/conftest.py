import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from backtrail.session import build_session
from backtrail.settings import TASK_ROWS_KEY
from backtrail.sources.schemas import schema_ddl
from tests.fleet import Fleet, arrow_table, write_tables
from tests.physical import physical_plan

pytest.register_assert_rewrite("tests.compare")

# The tests run many tiny jobs, so startup cost matters more than peak throughput.
FAST_STARTUP_CONF = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn256m"
        " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
    "spark.sql.shuffle.partitions": "2",
    "spark.default.parallelism": "2",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
    # Fail on implicit cross joins.
    "spark.sql.crossJoin.enabled": "false",
    # Use a zone with daylight saving time; results must not depend on the session time zone.
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


def pytest_addoption(parser):
    parser.addoption(
        "--every-dataset",
        action="store_true",
        help="hold every job to its SQL on every dataset",
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*,2]", FAST_STARTUP_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """Return a session with a low per-task row limit, so small inputs use the large-input paths."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, 32)
    return session


@pytest.fixture
def unhinted(spark) -> SparkSession:
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 2_000)
    return session


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write, in order."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def fleet() -> Fleet:
    return Fleet(seed=3)


@pytest.fixture(scope="session")
def fleet_dir(fleet, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("fleet"), **fleet.tables)


@pytest.fixture(scope="session")
def table(spark) -> Callable[[str, list[dict]], DataFrame]:
    return lambda name, rows: spark.createDataFrame(
        arrow_table(name, rows), schema_ddl(name)
    )


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
