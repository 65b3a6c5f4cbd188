"""Shared fixtures. TEST_DATA_DIR points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from placewords.session import build_session
from tests.odd_tables import ThemedRowGenerator, write_tables

# Small jobs end before the JVM's optimising compiler would pay off.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to expose any dependency on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.driver.memory": "3g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def made_up_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("themed"), ThemedRowGenerator(1))
