"""Tests of forecast and classifier metrics against hand-computed values."""

import pytest

from growthcast.frames import create_local_df
from growthcast.operators import forecast_metrics, hit_metrics
from growthcast.queries.evaluation import approx_error_quantiles
from growthcast.queries.evaluation_sql import RESIDUALS
from tests.brute_force import quantile_tolerance_bounds
from tests.compare import run_sql
from tests.made_up import INF, NAN


def forecasts(spark, pairs):
    rows = [("a", *pair) for pair in pairs]
    return create_local_df(spark, rows, "model STRING, actual DOUBLE, predicted DOUBLE")


def test_error_metrics_match_hand_computed_values(spark):
    valid_pairs = [(10e6, 11e6), (20e6, 15e6), (30e6, 36e6), (40e6, 40e6)]
    forecasts_df = forecasts(spark, [*valid_pairs, (None, 1), (1, NAN), (1, -INF)])
    assert forecast_metrics.compute_error_metrics(
        forecasts_df
    ).first() == pytest.approx((4, 3e6, 3.937004e6, 0.876, 50, 75, 100))


@pytest.mark.parametrize(
    ("pairs", "r2"),
    [([(1, 1)], None), ([(0.1, 0.1)] * 3, 1), ([(0.1, 0.1), (0.1, 0.2)], 0)],
)
def test_r2_with_zero_variance(spark, pairs, r2):
    assert (
        forecast_metrics.compute_error_metrics(forecasts(spark, pairs)).first().r2 == r2
    )


@pytest.mark.parametrize(
    ("residuals", "filled"),
    [([0, 5, 10], {1: 1, 11: 1, 20: 1}), ([3e15, 3e15], {11: 2})],
)
def test_histogram_edges(spark, residuals, filled):
    forecasts_df = forecasts(spark, [(residual, 0) for residual in residuals])
    histogram_df = forecast_metrics.compute_error_histogram(
        forecasts_df, ["model"]
    ).select("bin_no", "row_count")
    assert dict(histogram_df.collect()) == dict.fromkeys(range(1, 21), 0) | filled


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_approx_error_quantiles_are_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    residuals = run_sql(RESIDUALS, data_dir).to_pandas().groupby("model_name").residual
    rows = approx_error_quantiles(spark, data_dir).collect()
    assert {row.model_name: row.row_count for row in rows} == dict(residuals.size())
    for model_name, _, *estimates in rows:
        bounds = quantile_tolerance_bounds(
            residuals.get_group(model_name).abs(), [0.5, 0.9, 0.99]
        )
        assert all(
            low <= estimate <= high for estimate, (low, high) in zip(estimates, bounds)
        )


def test_hit_threshold_is_inclusive_unless_strict(spark):
    pairs = [
        (True, 0.95),
        (True, 0.6),
        (True, 0.4),
        (False, 0.55),
        (False, 0.1),
        (None, 1.0),
    ]
    scores_df = create_local_df(spark, pairs, "is_hit BOOLEAN, probability DOUBLE")
    assert hit_metrics.compute_confusion_counts(
        scores_df, [0.55, 0.6, 0.65]
    ).collect() == [
        (0.55, 1, 1, 1, 2),
        (0.6, 2, 0, 1, 2),
        (0.65, 2, 0, 2, 1),
    ]
    assert hit_metrics.compute_confusion_counts(
        scores_df, [0.6], strict=True
    ).first() == (0.6, 2, 0, 2, 1)
