"""Tests that fits reuse the split's row count instead of recomputing features to count rows."""

import pytest

from growthcast.models import regressor
from growthcast.queries import models

JOBS = [
    models.train_boosted_subsampled,
    models.model_comparison,
    models.train_ensemble,
]


class StopWithRowCounts(Exception):
    """Raised to abort a job before fitting. Carries the provided and actual row counts."""


def test_partition_sizing_skips_scan_when_row_count_is_known(spark):
    unreadable_df = spark.range(1).filter("assert_true(id < 0) IS NULL")
    assert regressor.training_parts(unreadable_df, 5_000_001) == 6


@pytest.mark.parametrize("job", JOBS)
def test_jobs_size_partitions_from_split_row_count(spark, odd_dir, monkeypatch, job):
    def fake_training_parts(df, row_count=None):
        raise StopWithRowCounts(row_count, df.count())

    monkeypatch.setattr(regressor, "training_parts", fake_training_parts)
    with pytest.raises(StopWithRowCounts) as exc_info:
        job(spark, odd_dir)
    provided_count, actual_count = exc_info.value.args
    assert provided_count == actual_count
