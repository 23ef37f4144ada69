import logging
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from growthcast.session import configure_session
from tests.made_up import write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the session time zone, so run the tests in an unusual one.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure_session(session)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a data directory with realistic volume and data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a small data directory covering every kind of edge-case row."""
    return write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a data directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def reports(caplog):
    """Provide a function that returns the payloads of all reports logged with a given title."""
    caplog.set_level(logging.INFO, "growthcast")

    def get_reports(title: str) -> list[dict]:
        return [r.report for r in caplog.records if getattr(r, "title", None) == title]

    return get_reports
