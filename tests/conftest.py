import os
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tallyhouse.sources.lakehouse import Lakehouse
from tests.rows import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession with task retries and a daylight saving time zone to expose time zone dependencies."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    """The folder that holds the sample tables in three sizes."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake_with(spark, tmp_path):
    """Return a factory for a Lakehouse whose input tables contain only the given rows."""

    def make_lakehouse(**tables):
        return Lakehouse(
            spark, write_inputs(tmp_path / "inputs", tables), str(tmp_path / "lake")
        )

    return make_lakehouse
