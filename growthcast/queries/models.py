"""Queries that train regressors on the earliest 80% of view_matrix and compare them."""

from pyspark.sql import DataFrame, SparkSession

from growthcast.functions.times import to_epoch_seconds
from growthcast.models.linear import RidgeRegressor
from growthcast.models.presets import ENSEMBLE_MEMBERS, MODEL_PRESETS, create_regressor
from growthcast.models.support_vector import SupportVectorRegressor
from growthcast.operators.enrichers import build_regression_enrichers
from growthcast.plans import selection
from growthcast.plans.training import Examples, Training, prepare_examples, train
from growthcast.sources.tables import read_matrix, read_table

_ERRORS = ("mae", "rmse", "tolerance_5m_accuracy")


def _prepare_hourly_examples(spark: SparkSession, data_dir: str) -> Examples:
    return prepare_examples(read_matrix(spark, data_dir))


def _prepare_enriched_examples(spark: SparkSession, data_dir: str) -> Examples:
    return prepare_examples(read_matrix(spark, data_dir), build_regression_enrichers())


def train_preset(spark: SparkSession, data_dir: str, preset: str) -> Training:
    """Fit a model preset on the 56 enriched features."""
    return train(_prepare_enriched_examples(spark, data_dir), create_regressor(preset))


def train_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ordinary least squares on the 24 hourly values and score both splits."""
    return (
        train(_prepare_hourly_examples(spark, data_dir), RidgeRegressor(alpha=0))
        .evaluate()
        .forecasts
    )


def train_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge regression with an L2 penalty of 60 and score both splits."""
    return train_preset(spark, data_dir, "ridge").evaluate().forecasts


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest of 100 trees and score both splits."""
    return train_preset(spark, data_dir, "random_forest").evaluate().forecasts


def train_boosted_leaf_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default preset (200 boosted trees with a leaf limit) and score both splits."""
    return train_preset(spark, data_dir, "boosted_leaf_limited").evaluate().forecasts


def train_boosted_subsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 150 boosted trees with row and feature subsampling and score both splits."""
    return train_preset(spark, data_dir, "boosted_subsampled").evaluate().forecasts


def train_kernel_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit support vector regression with a Gaussian (RBF) kernel and score both splits."""
    return train_preset(spark, data_dir, "kernel_regression").evaluate().forecasts


def train_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two boosted models and the kernel model; score both splits with each and their blend."""
    return train_preset(spark, data_dir, "ensemble").evaluate().forecasts


def train_linear_insensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear SVR, which is robust to outliers, and return its standardised coefficients."""
    training = train(
        _prepare_hourly_examples(spark, data_dir),
        SupportVectorRegressor(kernel="linear"),
    )
    return training.forecaster.model.standardised_line().coefficients(spark)


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge model's coefficients and intercept, flagging negative values."""
    forecaster = train_preset(spark, data_dir, "ridge").forecaster
    return forecaster.coefficients(spark).selectExpr(
        "*", "coefficient < 0 AS is_negative"
    )


def prediction_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test video's feature values, ridge forecast and forecast error."""
    return train_preset(spark, data_dir, "ridge").breakdown()


def fit_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ridge model's test metrics across sanitizer presets."""
    metrics_df = selection.compare_cleanings(
        read_matrix(spark, data_dir), create_regressor("ridge")
    )
    count_columns = ("kept_rows", "train_rows", "test_rows")
    return metrics_df.select(
        "sanitizer", *count_columns, "mae", "rmse", "r2", "tolerance_5m_accuracy"
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all six presets on the same split and rank them by test MAE."""
    regressors = {
        name: create_regressor(name) for name in MODEL_PRESETS if name != "ensemble"
    }
    ensembles = {"ensemble": dict(ENSEMBLE_MEMBERS.values())}
    ranking_df = selection.compare_models(
        _prepare_enriched_examples(spark, data_dir), regressors, ensembles
    )
    return ranking_df.select(
        "model_name", "train_rows", "test_rows", *_ERRORS, "model_rank"
    )


def ridge_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate seven ridge penalties on the latest training rows to avoid test set leakage."""
    return selection.search_ridge_penalty(_prepare_enriched_examples(spark, data_dir))


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the ridge preset by quarter with an expanding training window."""
    metrics_df = selection.backtest_quarters(
        _prepare_enriched_examples(spark, data_dir)
    )
    return metrics_df.select("quarter_start", "train_rows", "test_rows", *_ERRORS)


def accuracy_by_hours_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one linear model per number of hours observed and report its day-7 forecast errors."""
    metrics_df = selection.accuracy_by_steps(_prepare_hourly_examples(spark, data_dir))
    return metrics_df.selectExpr(
        "steps_observed AS hours_observed", "train_rmse", *_ERRORS
    )


def recalibrate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct logged forecasts for model and split bias estimated from earlier forecasts."""
    log_df = read_table(spark, data_dir, "forecast_log")
    timestamped_df = log_df.selectExpr(
        "*", f"{to_epoch_seconds(log_df, 'scored_at')} AS ts"
    )
    features = ["predicted", "model_name", "split_name"]
    examples = prepare_examples(
        timestamped_df, features=features, target="actual", key="forecast_id"
    )
    return train(examples, create_regressor("ridge")).evaluate().forecasts
