import os
from pathlib import Path

import pytest

from tests.hostile_tables import write_adversarial_tables
from tillbook.session import create_session


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a non-UTC time zone to expose any dependence on the session time zone."""
    session = create_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Queries on small tables finish too quickly to benefit from the JVM's optimizing compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> Path:
    return write_adversarial_tables(tmp_path_factory.mktemp("hostile"), seed=1)
