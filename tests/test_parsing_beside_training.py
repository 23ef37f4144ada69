"""Tests that the main job parses inference files concurrently with model training."""

import time

from pyspark.sql.functions import udf

from growthcast.models.linear import RidgeRegressor
from growthcast.plans.forecasting import Recipe, forecast_files, train_and_forecast
from growthcast.sources.tables import read_documents, read_matrix
from tests.compare import assert_same_rows


def test_files_load_during_fit_without_changing_forecasts(spark, odd_dir, tmp_path):
    read_marker = tmp_path / "was_read"

    class BlockingRegressor(RidgeRegressor):
        def _fit(self, dataset):
            deadline = time.monotonic() + 120
            while not read_marker.exists():
                assert time.monotonic() < deadline, "No file was read during the fit"
                time.sleep(0.1)
            return super()._fit(dataset)

    matrix_df = read_matrix(spark, odd_dir)
    documents_df = read_documents(spark, odd_dir)
    instrumented_df = documents_df.withColumn(
        "body", udf(lambda body: read_marker.touch() or body)("body")
    )
    run = train_and_forecast(
        matrix_df, instrumented_df, f"{tmp_path}/run", Recipe(BlockingRegressor())
    )
    sequential_result = forecast_files(
        documents_df, run.training.forecaster, f"{tmp_path}/afterwards"
    )
    assert_same_rows(run.forecasts, sequential_result.matrix)
    assert_same_rows(run.unscored, sequential_result.quarantine)
