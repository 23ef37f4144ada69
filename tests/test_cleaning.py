"""Tests for quantiles, sanitizers and correlations."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from growthcast.frames import create_local_df
from growthcast.operators.correlation import correlate_all, correlate_with
from growthcast.operators.quantiles import compute_exact_quantiles
from growthcast.operators.sanitizers import (
    IqrSanitizer,
    ZScoreSanitizer,
    apply_sanitizers,
    build_sanitizer_preset,
)
from growthcast.plans.analysis import analyse, compare_sanitizers
from growthcast.queries import analysis_sql, cleaning, cleaning_sql
from growthcast.queries.custom import NonNegativeFilter
from growthcast.sources.matrix_csv import load_matrix
from growthcast.sources.tables import read_matrix
from tests.brute_force import quantile_tolerance_bounds
from tests.compare import assert_same_rows, run_sql
from tests.made_up import INF, NAN


def column(spark, values):
    return create_local_df(spark, enumerate(values), "video_id INT, x DOUBLE")


def sanitize_values(spark, sanitizer, values):
    return [
        row.x
        for row in sorted(
            apply_sanitizers(column(spark, values), [sanitizer]).rows.collect()
        )
    ]


@pytest.mark.parametrize("buckets_per_scan", [16, 2**16])
def test_quantiles_are_exact_on_edge_case_columns(spark, buckets_per_scan):
    rng, count = np.random.default_rng(1), 3001
    columns = {
        "narrow": 1.7e9 + rng.random(count),
        "wide": rng.choice([-1, 1], count) * 10.0 ** rng.uniform(-300, 300, count),
        "tied": np.where(rng.random(count) < 0.4, 5.0, rng.normal(5, 0.001, count)),
        "adjacent": 1 + rng.integers(0, 4, count) * 2.0**-52,
        "zeros": rng.choice([0.0, -0.0, 5e-324, -1.0], count),
        "gaps": rng.choice([NAN, INF, -INF, 1.0, 2.0, 4.0], count),
        "empty": np.full(count, NAN),
    }
    df = create_local_df(
        spark, zip(*columns.values()), ", ".join(f"{c} DOUBLE" for c in columns)
    )
    probabilities = [0, 0.25, 0.3333, 0.75, 1]
    actual = compute_exact_quantiles(df, list(columns), probabilities, buckets_per_scan)
    for name, values in columns.items():
        finite_values = values[np.isfinite(values)]
        assert actual[name].count == len(finite_values)
        expected = (
            np.quantile(finite_values, probabilities) if len(finite_values) else []
        )
        np.testing.assert_allclose(
            actual[name].values, expected, rtol=1e-15, err_msg=name
        )


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_approx_quartiles_stay_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    matrix = read_matrix(spark, data_dir).toPandas().set_index("video_id")
    flags = cleaning.approx_iqr_filter(spark, data_dir).toPandas()
    is_outlier = flags.set_index("video_id").is_outlier
    bounds = cleaning.approx_iqr_bounds(spark, data_dir).collect()
    assert [row.column_name for row in bounds] == list(matrix.columns)

    must_flag = may_flag = False
    for row in bounds:
        values = matrix[row.column_name]
        (q1_low, q1_high), (q3_low, q3_high) = quantile_tolerance_bounds(
            values, [0.25, 0.75]
        )
        assert row.value_count == values.count()
        assert q1_low <= row.q1 <= q1_high and q3_low <= row.q3 <= q3_high
        assert row.upper_bound == row.q3 + 3 * (row.q3 - row.q1)
        must_flag |= (values < 4 * q1_low - 3 * q3_high) | (
            values > 4 * q3_high - 3 * q1_low
        )
        may_flag |= (values < 4 * q1_high - 3 * q3_low) | (
            values > 4 * q3_low - 3 * q1_high
        )
    assert len(is_outlier) == len(matrix) and must_flag.any()
    assert is_outlier[must_flag].all() and not is_outlier[~may_flag].any()


def test_nulls_and_boundary_values_are_not_outliers(spark):
    values = [1, 2, 3, 4, 10, None]
    assert sanitize_values(spark, IqrSanitizer(3), values) == values
    assert sanitize_values(spark, IqrSanitizer(1.5), values) == [1, 2, 3, 4, None]


def test_zscores_use_population_stddev(spark):
    assert sanitize_values(spark, ZScoreSanitizer(3.1), [0] * 10 + [1]) == [0] * 10
    assert sanitize_values(spark, ZScoreSanitizer(3), [0] * 9 + [1]) == [0] * 9 + [1]


def test_null_value_or_constant_column_disables_zscore_filter(spark):
    values = [0] * 10 + [1, None]
    assert sanitize_values(spark, ZScoreSanitizer(), values) == values
    assert sanitize_values(spark, ZScoreSanitizer(skip_nulls=True), values) == [
        0
    ] * 10 + [None]
    assert sanitize_values(spark, ZScoreSanitizer(0.5), [0.1] * 11) == [0.1] * 11


def test_sanitizer_keeps_no_state_between_fits(spark):
    sanitizer = IqrSanitizer(1.5)
    assert sanitize_values(spark, sanitizer, [1, 2, 3, 4, 99]) == [1, 2, 3, 4]
    assert sanitize_values(spark, sanitizer, [95, 96, 97, 98, 99]) == [
        95,
        96,
        97,
        98,
        99,
    ]


def test_fitted_bounds_can_be_saved_and_applied_to_other_rows(spark, tmp_path):
    model = Pipeline(stages=build_sanitizer_preset("CHAIN")).fit(
        column(spark, [1, 2, 3, 4, 99])
    )
    model.save(f"{tmp_path}/bounds")
    filtered_df = PipelineModel.load(f"{tmp_path}/bounds").transform(
        column(spark, [-5, 0, 5, 6])
    )
    assert [row.x for row in sorted(filtered_df.collect())] == [0, 5]


def test_report_includes_custom_sanitizer(spark):
    df = column(spark, [-1, 1, 2, 3, 4, 99])
    report = apply_sanitizers(df, [NonNegativeFilter(), IqrSanitizer()]).report
    assert [row[:6] for row in report.collect()] == [
        (0, "chain", None, 6, 2, 4),
        (1, "not_negative", None, 6, 1, 5),
        (2, "iqr", 3, 5, 1, 4),
    ]
    assert apply_sanitizers(df, []).report.collect() == [(0, "chain", None, 6, 0, 6, 0)]


def test_filters_log_removal_stats(spark, odd_dir, reports):
    remaining = cleaning.zscore_filter(spark, odd_dir).count()
    step = reports("Cleaning")[-1]
    assert (step["method"], step["setting"], step["remaining_rows"]) == (
        "zscore",
        3,
        remaining,
    )
    assert step["removed_percentage"] == pytest.approx(
        100 * (1 - remaining / step["total_rows"])
    )


def test_analysis_job_publishes_cleaned_matrices(spark, odd_dir, tmp_path, reports):
    matrix = read_matrix(spark, odd_dir)
    cleaned_df = analyse(matrix).export(f"{tmp_path}/cleaned")
    compare_sanitizers(matrix, f"{tmp_path}/iqr")
    assert_same_rows(cleaned_df, run_sql(analysis_sql.CLEANED_MATRIX, odd_dir))
    expected_iqr = run_sql(cleaning_sql.DROP_FLAGGED_KEYS, odd_dir)
    assert_same_rows(load_matrix(spark, f"{tmp_path}/iqr"), expected_iqr)
    assert len(reports("Outliers")) == 49
    assert reports("Cleaning")[0] == {
        "removed_rows": matrix.count() - cleaned_df.count()
    }


def test_correlations_use_pairwise_complete_rows_and_are_stable_with_large_means(spark):
    rows = [(1e12 + 1, 1, 0.1, None), (1e12 + 2, 3, 0.1, None), (1e12 + 4, 2, 0.1, 7)]
    rows.append((None, 9, 5, None))
    df = create_local_df(spark, rows, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    expected = {
        "a": 1,
        "b": np.corrcoef([1, 2, 4], [1, 3, 2])[0, 1],
        "c": None,
        "d": None,
    }
    target_corr_df = correlate_with(df, df.columns, "a").select(
        "column_name", "correlation"
    )
    pairwise_corr_df = correlate_all(df, df.columns).where("column_a = 'a'")
    pairwise_corr_df = pairwise_corr_df.select("column_b", "correlation")
    assert dict(target_corr_df.collect()) == pytest.approx(expected, abs=3e-5)
    assert dict(pairwise_corr_df.collect()) == pytest.approx(expected, abs=3e-5)
