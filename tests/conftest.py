from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dealflow import build_session
from dealflow.operators.skew import GROUP_LIMIT_SETTING
from dealflow.sources.outputs import OutputDirectory
from tests.support import FORCE_SKEW_HANDLING_CONF, settings, write_tables
from tests.untidy import generate_dirty_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Retry failed tasks, as a cluster would.
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Test tables are tiny, so favor fast JIT compilation over highly optimized code.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "TEST_DATA_DIR must name the folder that holds the sample deliveries"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def untidy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("untidy"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def deliver(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes the given rows as input tables in a new directory and returns its path."""
    delivery_ids = count()
    return lambda **tables: write_tables(
        tmp_path / f"delivery-{next(delivery_ids)}", **tables
    )


@pytest.fixture
def out(spark: SparkSession, tmp_path: Path) -> OutputDirectory:
    return OutputDirectory(spark, str(tmp_path / "out"))


@pytest.fixture(params=["gathered", "spread"])
def either_plan(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with the query plans for small groups, and with skew handling forced on."""
    with settings(
        spark,
        (
            FORCE_SKEW_HANDLING_CONF
            if request.param == "spread"
            else {GROUP_LIMIT_SETTING: 100_000}
        ),
    ):
        yield
