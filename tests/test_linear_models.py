"""Tests of all linear model queries against normal equations solved at 90-digit precision."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from growthcast.frames import create_local_df
from growthcast.models.linear import RidgeRegressor
from growthcast.plans.forecasting import Recipe, train_and_forecast
from growthcast.queries import (
    cleaning_sql,
    files_sql,
    jobs,
    models,
    series_sql,
    streams,
)
from growthcast.queries.features_sql import REGRESSION_FEATURES
from growthcast.queries.sql_parts import HOUR_COLUMNS, MATRIX, TARGET_COLUMN
from growthcast.sources.tables import read_documents, read_matrix
from tests.brute_force import compute_error_metrics, predict, ridge, split
from tests.compare import run_sql
from tests.made_up import DAY, WEEK, videos

ERROR_METRICS = ["mae", "rmse", "tolerance_5m_accuracy"]


def build_regression_features(matrix_sql: str, data_dir: str) -> pd.DataFrame:
    """Compute regression features for the given matrix query, indexed by video_id."""
    features_query = REGRESSION_FEATURES.replace("view_matrix", "given")
    features_pdf = run_sql(
        f"WITH given AS ({matrix_sql}) {features_query}", data_dir
    ).to_pandas()
    return features_pdf.set_index(features_pdf.video_id.to_numpy())


def build_unlabelled_features(
    source_sql: str, key_col: str, data_dir: str
) -> pd.DataFrame:
    select_list = (
        f"{key_col} AS video_id, * EXCLUDE ({key_col}), 0.0::DOUBLE AS {TARGET_COLUMN}"
    )
    return build_regression_features(
        f"SELECT {select_list} FROM ({source_sql})", data_dir
    )


def fit(train_pdf: pd.DataFrame, alpha: float = 60) -> pd.Series:
    return ridge(train_pdf, train_pdf.columns[2:-1], TARGET_COLUMN, alpha)


def result(query, spark, data_dir: str) -> pd.DataFrame:
    """Run a query and return a pandas DataFrame indexed and sorted by its first column."""
    result_pdf = query(spark, data_dir).toPandas()
    return result_pdf.set_index(result_pdf.columns[0]).sort_index()


def assert_close(
    actual: pd.Series, expected: pd.Series | dict, absolute: float = 0.01
) -> None:
    assert actual.index.is_unique
    assert dict(actual) == pytest.approx(dict(expected), rel=1e-8, abs=absolute)


@pytest.fixture(scope="module")
def sides(odd_dir):
    return split(build_regression_features("FROM view_matrix", odd_dir))


@pytest.fixture(scope="module")
def hourly_sides(odd_dir):
    matrix_pdf = run_sql(f"FROM {MATRIX}", odd_dir).to_pandas()
    return split(matrix_pdf.set_index(matrix_pdf.video_id.to_numpy()))


@pytest.fixture(scope="module")
def weights(sides):
    return fit(sides[0])


def test_least_squares(spark, odd_dir, hourly_sides):
    reference_weights = ridge(hourly_sides[0], HOUR_COLUMNS, TARGET_COLUMN, alpha=0)
    result_pdf = result(models.train_linear, spark, odd_dir)
    assert_close(
        result_pdf.predicted, predict(reference_weights, pd.concat(hourly_sides))
    )


def test_ridge_forecasts_and_logged_metrics(spark, odd_dir, sides, weights, reports):
    train_pdf, test_pdf = sides
    result_pdf = result(models.train_ridge, spark, odd_dir)
    assert list(result_pdf.columns) == ["split_name", "actual", "predicted"]
    assert_close(result_pdf.predicted, predict(weights, pd.concat(sides)))
    assert_close(
        result_pdf.actual[result_pdf.split_name == "test"], test_pdf[TARGET_COLUMN]
    )
    metrics_pdf = pd.DataFrame(reports("Forecast errors")).set_index("split_name")
    assert dict(metrics_pdf.row_count) == {
        "train": len(train_pdf),
        "test": len(test_pdf),
    }
    assert_close(
        metrics_pdf.loc["test", ERROR_METRICS],
        compute_error_metrics(test_pdf[TARGET_COLUMN], predict(weights, test_pdf)),
    )


def test_coefficients(spark, odd_dir, weights):
    result_pdf = result(models.linear_coefficients, spark, odd_dir)
    assert dict(result_pdf.coefficient) == pytest.approx(
        dict(weights), rel=1e-6, abs=1e-9
    )
    assert result_pdf.coefficient["derivative_ts_hour"] == 0
    assert (result_pdf.is_negative == (result_pdf.coefficient < 0)).all()


def test_prediction_breakdown(spark, odd_dir, sides, weights):
    test_pdf = sides[1]
    result_pdf = result(models.prediction_breakdown, spark, odd_dir)
    assert_close(
        result_pdf.set_index("feature", append=True).feature_value,
        test_pdf.iloc[:, 2:-1].stack(),
    )
    assert_close(
        result_pdf.residual.groupby(level=0).max(),
        test_pdf[TARGET_COLUMN] - predict(weights, test_pdf),
    )


def test_ridge_penalty_search(spark, odd_dir, sides):
    train_pdf, validation_pdf = split(sides[0])
    result_pdf = result(models.ridge_penalty_search, spark, odd_dir)
    assert len(result_pdf) == 7 and list(result_pdf.index[result_pdf.is_best]) == [
        result_pdf.rmse.idxmin()
    ]
    for alpha, row in result_pdf.iterrows():
        expected = compute_error_metrics(
            validation_pdf[TARGET_COLUMN],
            predict(fit(train_pdf, alpha), validation_pdf),
        )
        assert (row.fit_rows, row.validation_rows) == (
            len(train_pdf),
            len(validation_pdf),
        )
        assert (row.mae, row.rmse) == pytest.approx(
            (expected["mae"], expected["rmse"]), rel=1e-9
        )


def test_rolling_backtest(spark, odd_dir, sides):
    examples_pdf = pd.concat(sides)
    quarters = (
        pd.to_datetime(examples_pdf.ts, unit="s")
        .dt.to_period("Q")
        .dt.start_time.dt.date
    )
    result_pdf = result(models.rolling_backtest, spark, odd_dir)
    assert list(result_pdf.index) == [
        q for q in quarters.unique() if (quarters < q).sum() >= 100
    ]
    for quarter, row in result_pdf.iterrows():
        train_pdf = examples_pdf[quarters < quarter]
        test_pdf = examples_pdf[quarters == quarter]
        assert (row.train_rows, row.test_rows) == (len(train_pdf), len(test_pdf))
        assert_close(
            row[ERROR_METRICS],
            compute_error_metrics(
                test_pdf[TARGET_COLUMN], predict(fit(train_pdf), test_pdf)
            ),
        )


def test_accuracy_by_hours(spark, odd_dir, hourly_sides):
    train_pdf, test_pdf = hourly_sides
    result_pdf = result(models.accuracy_by_hours_observed, spark, odd_dir)
    assert (
        list(result_pdf.index) == list(range(1, 25))
        and result_pdf.train_rmse.is_monotonic_decreasing
    )
    for hours, row in result_pdf.iterrows():
        reference_weights = ridge(
            train_pdf, HOUR_COLUMNS[:hours], TARGET_COLUMN, alpha=0
        )
        assert row.train_rmse == pytest.approx(
            compute_error_metrics(
                train_pdf[TARGET_COLUMN], predict(reference_weights, train_pdf)
            )["rmse"]
        )
        assert_close(
            row[ERROR_METRICS],
            compute_error_metrics(
                test_pdf[TARGET_COLUMN], predict(reference_weights, test_pdf)
            ),
        )


def test_metrics_for_each_sanitizer(spark, odd_dir):
    sql_by_sanitizer = {
        "none": "FROM view_matrix",
        "iqr": cleaning_sql.IQR_FILTER,
        "zscore": cleaning_sql.ZSCORE_FILTER,
        "chain": cleaning_sql.SANITIZER_CHAIN,
    }
    result_pdf = result(models.fit_and_evaluate, spark, odd_dir)
    assert sorted(result_pdf.index) == sorted(sql_by_sanitizer)
    for sanitizer, row in result_pdf.iterrows():
        cleaned_pdf = build_regression_features(sql_by_sanitizer[sanitizer], odd_dir)
        train_pdf, test_pdf = split(cleaned_pdf)
        assert (row.kept_rows, row.train_rows, row.test_rows) == (
            len(cleaned_pdf),
            len(train_pdf),
            len(test_pdf),
        )
        assert_close(
            row[ERROR_METRICS],
            compute_error_metrics(
                test_pdf[TARGET_COLUMN], predict(fit(train_pdf), test_pdf)
            ),
        )
        assert row.r2 == pytest.approx(
            1 - row.rmse**2 / test_pdf[TARGET_COLUMN].var(ddof=0)
        )


def test_saved_model_scores_tracked_videos(spark, odd_dir, weights):
    features_pdf = build_unlabelled_features(
        series_sql.INFERENCE_MATRIX, "video_id", odd_dir
    )
    statuses = dict.fromkeys(videos(), "rejected") | dict.fromkeys(
        features_pdf.index, "incomplete"
    )
    result_pdf = result(jobs.predict_series, spark, odd_dir)
    assert dict(result_pdf.status) == statuses | dict.fromkeys(
        features_pdf.dropna().index, "scored"
    )
    assert_close(result_pdf.predicted.dropna(), predict(weights, features_pdf.dropna()))


def test_saved_model_scores_streamed_files(spark, odd_dir, weights):
    complete_pdf = build_unlabelled_features(
        files_sql.FILE_INFERENCE_ROWS, "file_name", odd_dir
    ).dropna()
    result_pdf = result(streams.stream_forecasts, spark, odd_dir)
    assert dict(result_pdf.ts) == dict(complete_pdf.ts)
    assert_close(result_pdf.predicted, predict(weights, complete_pdf))


def test_rebuild_from_raw_files(spark, odd_dir):
    matrix_sql = (
        f"SELECT file_name AS video_id, * FROM ({files_sql.FILE_TRAINING_ROWS})"
    )
    filtered_sql = f"WITH built AS ({matrix_sql}) {cleaning_sql.IQR_FILTER.replace('view_matrix', 'built')}"
    train_pdf, test_pdf = split(build_regression_features(filtered_sql, odd_dir))
    complete_pdf = build_unlabelled_features(
        files_sql.FILE_INFERENCE_ROWS, "file_name", odd_dir
    ).dropna()
    split_by_file = dict.fromkeys(train_pdf.index, "train") | dict.fromkeys(
        test_pdf.index, "test"
    )
    result_pdf = result(jobs.rebuild_train_forecast, spark, odd_dir)
    assert dict(result_pdf.split_name) == {
        name: split_by_file.get(name, "unused") for name in complete_pdf.index
    }
    assert_close(result_pdf.predicted, predict(fit(train_pdf), complete_pdf))


def test_fit_handles_collinear_and_constant_features(spark):
    rows = [(x, 2 * x, 0.1, 3 * x + 1) for x in range(9)]
    df = create_local_df(spark, rows, "a DOUBLE, b DOUBLE, c DOUBLE, label DOUBLE")
    model = RidgeRegressor(0, feature_cols=["a", "b", "c"]).fit(df)
    assert model.get("weights")["c"] == 0
    for row in model.transform(df).collect():
        assert row.predicted == pytest.approx(row.label)


def test_forecast_outcomes(spark, odd_dir, weights):
    features_pdf = build_unlabelled_features(
        series_sql.INFERENCE_MATRIX, "video_id", odd_dir
    ).dropna()
    audit_pdf = run_sql(series_sql.TARGET_EXTRAPOLATION_AUDIT, odd_dir).to_pandas()
    residuals = audit_pdf.set_index("video_id").interpolated - predict(
        weights, features_pdf
    )
    months = (
        pd.to_datetime(features_pdf.ts - 3600, unit="s")
        .dt.to_period("M")
        .dt.start_time.dt.date
    )
    result_pdf = result(jobs.forecast_outcomes, spark, odd_dir)
    assert list(result_pdf.index) == sorted(set(months))
    for month, month_residuals in residuals[features_pdf.index].groupby(months):
        known_residuals = month_residuals.dropna()
        counts = {
            "settled_videos": len(known_residuals),
            "pending_videos": month_residuals.isna().sum(),
        }
        expected = pd.Series(
            counts
            | {"mean_error": known_residuals.mean()}
            | compute_error_metrics(known_residuals, 0)
        )
        assert_close(result_pdf.loc[month].dropna(), expected.dropna())


def test_extra_columns_become_features(spark, sample_dir):
    readings_sql = "SELECT *, floor(epoch(observed_at)) AS ts FROM view_snapshots WHERE ts IS NOT NULL"
    readings_pdf = run_sql(readings_sql, sample_dir).to_pandas()
    readings_pdf["age"] = readings_pdf.ts - readings_pdf.groupby(
        "video_id"
    ).ts.transform("min")
    grouped_readings = readings_pdf[readings_pdf.age < WEEK].groupby(
        ["video_id", "age"]
    )

    def interpolate_at_24h(points: pd.Series) -> float:
        ages = points.index.get_level_values("age")
        values = points.to_numpy()
        end = min(max(ages.searchsorted(DAY), 1), len(ages) - 1)
        slope = (
            (values[end] - values[end - 1]) / (ages[end] - ages[end - 1])
            if end
            else np.nan
        )
        return values[end] + slope * (DAY - ages[end])

    features_pdf = build_regression_features(series_sql.TRAINING_MATRIX, sample_dir)
    previous_col = "views_86400"
    for counter in ("likes", "comments"):
        points = grouped_readings[counter].max().dropna()
        features_pdf.insert(
            2, f"{counter}_86400", points.groupby("video_id").apply(interpolate_at_24h)
        )
    for column in ("likes_86400", "comments_86400", "ts_dayofweek"):
        growth_rate = (features_pdf[column] / features_pdf[previous_col] - 1).where(
            features_pdf[previous_col] > 100, 0
        )
        features_pdf = features_pdf.drop(
            columns=f"derivative_{column}", errors="ignore"
        )
        features_pdf.insert(2, f"derivative_{column}", growth_rate)
        previous_col = column

    result_pdf = result(jobs.train_with_extra_columns, spark, sample_dir)
    assert len(features_pdf.columns[2:-1]) == 60
    assert_close(result_pdf.comments_86400, features_pdf.dropna().comments_86400)
    assert_close(
        result_pdf.predicted,
        predict(fit(split(features_pdf)[0]), features_pdf.dropna()),
        absolute=1,
    )


def test_published_run_report(spark, odd_dir):
    train_pdf, test_pdf = split(
        build_regression_features(cleaning_sql.SANITIZER_CHAIN, odd_dir)
    )
    reference_weights = fit(train_pdf)
    report = (
        jobs.publish_run_report(spark, odd_dir)
        .toPandas()
        .set_index(["section", "item"])
        .value
    )
    assert len(report) == 88 and report.index.is_unique
    assert (report["rows", "train"], report["rows", "test"]) == (
        len(train_pdf),
        len(test_pdf),
    )
    assert dict(report["coefficient"]) == pytest.approx(
        dict(reference_weights[:-1]), rel=1e-6, abs=1e-9
    )
    expected = compute_error_metrics(
        test_pdf[TARGET_COLUMN], predict(reference_weights, test_pdf)
    )
    assert list(report["metric"][["mae", "rmse", "within_5m"]]) == pytest.approx(
        [*expected.values()]
    )
    bin_counts, _ = np.histogram(
        test_pdf[TARGET_COLUMN] - predict(reference_weights, test_pdf), 20
    )
    assert dict(report["histogram"]) == {
        f"bin_{n}": count for n, count in enumerate(bin_counts, start=1)
    }


def test_main_job_accepts_custom_features_and_target(spark, odd_dir, tmp_path):
    feature_cols = ["views_10800", "views_43200"]
    target_col = "views_86400"
    matrix_df = read_matrix(spark, odd_dir).selectExpr(
        "*", "double(video_id % 7) AS subscribers"
    )
    documents_df = read_documents(spark, odd_dir)
    recipe = Recipe.preset("ridge", enrichers=())

    def run_job(**overrides):
        return train_and_forecast(
            matrix_df, documents_df, str(tmp_path), replace(recipe, **overrides)
        )

    matrix_pdf = run_sql(f"FROM {MATRIX}", odd_dir).to_pandas()[
        ["video_id", "ts", *feature_cols, target_col]
    ]
    reference_weights = ridge(split(matrix_pdf)[0], feature_cols, target_col, 60)
    files_pdf = (
        run_sql(files_sql.FILE_INFERENCE_ROWS, odd_dir)
        .to_pandas()
        .set_index("file_name")
    )
    result_pdf = (
        run_job(features=feature_cols, target=target_col)
        .outcomes.toPandas()
        .set_index("file_name")
    )
    assert_close(
        result_pdf.predicted[result_pdf.status == "scored"],
        predict(reference_weights, files_pdf).dropna(),
    )
    assert set(result_pdf.index[result_pdf.status != "rejected"]) == set(
        files_pdf.index
    )

    with pytest.raises(ValueError, match="Missing columns: views_1"):
        run_job(features=["views_1"])
    with pytest.raises(ValueError, match="don't give subscribers"):
        run_job()
