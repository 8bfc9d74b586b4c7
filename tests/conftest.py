import os
import time

import pytest

from leaksieve.session import build_session
from leaksieve.sources import merged_table
from leaksieve.sources.outputs import Output
from tests import made_up
from tests.brute_force.folder import DataFolder

# PySpark converts collected timestamps to the Python process's local time zone.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """SparkSession configured to expose bugs, with a non-UTC time zone and AQE partition coalescing disabled."""
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """Synthetic tables covering edge cases."""
    return DataFolder(
        made_up.write_tables(
            tmp_path_factory.mktemp("odd"), **made_up.generate_edge_case_tables()
        )
    )


@pytest.fixture(scope="session")
def delivered():
    """Realistic tables with enough rows for model training."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return DataFolder(f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "out"))


@pytest.fixture
def eager_combining(monkeypatch):
    """Compact stored tables every two loads, so a few loads are enough to exercise their merge logic."""
    monkeypatch.setattr(merged_table, "FAN_IN", 2)
