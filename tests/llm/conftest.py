from pathlib import Path

import pytest


@pytest.fixture
def small_batches(spark):
    """Reduce the Arrow batch size so tasks receive multiple batches, as they do on large tables."""
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, 7)
    yield
    spark.conf.unset(config_key)


@pytest.fixture(scope="session")
def larger_sample_dir(sample_dir) -> str:
    """Return a data directory with enough labels to evaluate a classifier."""
    return str(Path(sample_dir).with_name("sf0.1"))
