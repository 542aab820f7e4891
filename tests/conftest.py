import os
from pathlib import Path

import pytest

from pulseloom.operators.skew import MIN_SLICE_ROWS_SETTING
from pulseloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Create a local session with a large UTC offset to expose time zone dependencies."""
    session = build_session(
        "pulseloom-tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # The tests run many short queries, which gain nothing from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def slice_rows(spark):
    """Yield a function that sets the row count at which a key is treated as skewed."""
    yield lambda min_rows: spark.conf.set(MIN_SLICE_ROWS_SETTING, str(min_rows))
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)
