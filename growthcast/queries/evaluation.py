"""Queries that evaluate model predictions logged in forecast_log and hit_scores."""

from pyspark.sql import DataFrame, SparkSession

from growthcast.models.presets import ENSEMBLE_MEMBERS
from growthcast.operators import forecast_metrics, hit_metrics
from growthcast.operators.hit_metrics import (
    DEFAULT_THRESHOLD,
    FINAL_THRESHOLD,
    SWEEP_THRESHOLDS,
)
from growthcast.sources.tables import read_table

# Maps each ensemble member to its model_name in forecast_log.
_LOGGED_AS = {"leaf": "boosted_leaf", "sampled": "boosted_sampled", "kernel": "kernel"}
_PER_MODEL = ["model_name"]


def _read_test_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_log").filter("split_name = 'test'")


def _read_hit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hit_scores")


def blend_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the ensemble members' latest forecasts for each video, without retraining."""
    weights = {
        _LOGGED_AS[member]: weight for member, (_, weight) in ENSEMBLE_MEMBERS.items()
    }
    blended_df = forecast_metrics.blend_latest_forecasts(
        read_table(spark, data_dir, "forecast_log"), weights
    )
    return blended_df.withColumnsRenamed(
        {model_name: f"{member}_predicted" for member, model_name in _LOGGED_AS.items()}
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and R-squared for each model and split."""
    group_cols = [*_PER_MODEL, "split_name"]
    metrics = forecast_metrics.compute_error_metrics(
        read_table(spark, data_dir, "forecast_log"), group_cols
    )
    return metrics.select(*group_cols, "row_count", "mae", "rmse", "r2")


def train_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train and test row counts and R-squared, one row per model, to reveal overfitting."""
    return forecast_metrics.compare_train_test(
        read_table(spark, data_dir, "forecast_log"), _PER_MODEL
    )


def tolerance_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each model's test forecasts within 1, 5 and 10 million views."""
    return forecast_metrics.compute_tolerance_accuracy(
        _read_test_forecasts(spark, data_dir), _PER_MODEL
    )


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the residual of every test forecast, for diagnostic scatter plots."""
    output_cols = ("forecast_id", "video_id", "model_name", "actual", "predicted")
    return forecast_metrics.with_residuals(
        _read_test_forecasts(spark, data_dir).select(*output_cols)
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's test residuals in 20 equal-width bins."""
    return forecast_metrics.compute_error_histogram(
        _read_test_forecasts(spark, data_dir), _PER_MODEL
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each model's absolute test error in one scan."""
    return forecast_metrics.compute_error_quantiles(
        _read_test_forecasts(spark, data_dir), _PER_MODEL
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's confusion matrix, predicting a hit when probability > 0.5."""
    counts = hit_metrics.compute_confusion_counts(
        _read_hit_scores(spark, data_dir), [DEFAULT_THRESHOLD], _PER_MODEL, strict=True
    )
    return hit_metrics.with_class_counts(counts).drop("threshold")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's actual and predicted class counts at the default threshold."""
    return hit_metrics.compute_class_distribution(
        confusion_matrix(spark, data_dir), _PER_MODEL
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class and average precision, recall and F1 at the final threshold."""
    counts = hit_metrics.compute_confusion_counts(
        _read_hit_scores(spark, data_dir), [FINAL_THRESHOLD], _PER_MODEL
    )
    return hit_metrics.build_classification_report(counts).drop("threshold")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's confusion counts and metrics at five thresholds in one scan."""
    counts = hit_metrics.compute_confusion_counts(
        _read_hit_scores(spark, data_dir), SWEEP_THRESHOLDS, _PER_MODEL
    )
    return hit_metrics.with_classification_metrics(counts)


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binarize each logged probability: 1 if at least 0.9, 0 if lower, and null if invalid."""
    decision_expr = (
        f"int({hit_metrics.predicted_hit_expr(FINAL_THRESHOLD)}) AS decision"
    )
    return _read_hit_scores(spark, data_dir).selectExpr(
        "score_id", "video_id", "model_name", decision_expr
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's precision and recall at every threshold, for threshold tuning."""
    return hit_metrics.compute_threshold_curve(
        _read_hit_scores(spark, data_dir), _PER_MODEL
    )
