"""Tests that CSV columns declared as numeric are read without a type inference scan."""

import pytest

from growthcast.plans import hits
from growthcast.queries import jobs, streams
from growthcast.sources.matrix_csv import open_matrix, publish_csv
from tests.compare import assert_same_rows

HIT_JOBS = [
    jobs.hit_classifier,
    jobs.predict_hits,
    streams.stream_hit_alerts,
]


class StopBeforeFit(Exception):
    """Raised to abort a job after it has read its matrix."""


def test_declared_numeric_columns_match_inferred_schema_and_rows(
    spark, tmp_path, reports
):
    growth_expr = "try_divide(1e-9, id % 7) AS growth"
    matrix = spark.range(50).selectExpr(
        "id AS video_id", "id AS ts", growth_expr, "id < 9 AS is_new"
    )
    publish_csv(matrix, str(tmp_path))
    inferred_df = open_matrix(spark, str(tmp_path))
    declared_df = open_matrix(spark, str(tmp_path), numbers=["growth"])
    assert [r["columns"] for r in reports("Extra columns")] == [
        ["growth", "is_new"],
        ["is_new"],
    ]
    assert declared_df.dtypes == inferred_df.dtypes
    assert_same_rows(declared_df, inferred_df, relative=0, absolute=0)


@pytest.mark.parametrize("job", HIT_JOBS)
def test_hit_jobs_skip_type_inference_for_known_columns(
    spark, odd_dir, monkeypatch, reports, job
):
    def abort_fit(*args):
        raise StopBeforeFit

    monkeypatch.setattr(hits, "fit_model", abort_fit)
    with pytest.raises(StopBeforeFit):
        job(spark, odd_dir)
    assert reports("Class balance") and not reports("Extra columns")
