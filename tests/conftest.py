"""Shared pytest fixtures for the Spark session, stores and archives."""

import pytest

from reelmart.session import build_session
from reelmart.sources.store import Store
from tests import odd_rows
from tests.support import data_folder, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "6g",
        # The suite's many short queries run faster without the optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
            f"-Dderby.stream.error.file={base_dir / 'derby.log'}"
        ),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "2",
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.checkpoint.dir": str(base_dir / "shared"),
    }
    session = build_session("tests", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def store(spark) -> Store:
    return Store.temporary(spark)


@pytest.fixture(scope="session")
def archives(tmp_path_factory) -> dict[str, str]:
    """Return the paths of the sample, handwritten edge-case and empty archives."""
    return {
        "sample": data_folder("sf0.001"),
        "odd": write_archive(tmp_path_factory.mktemp("odd"), **odd_rows.tables()),
        "empty": write_archive(tmp_path_factory.mktemp("empty")),
    }
