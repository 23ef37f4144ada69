"""Queries that run a streaming job over an entire input table and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from growthcast.grid import DEFAULT_GRID
from growthcast.operators.enrichers import CHECKPOINT_HOURS
from growthcast.operators.resample import resample_points_by_age
from growthcast.operators.sanitizers import IqrSanitizer
from growthcast.queries.jobs import save_hit_classifiers
from growthcast.queries.models import train_preset
from growthcast.sources.tables import (
    read_matrix,
    stream_documents,
    stream_forecast_log,
    stream_readings,
)
from growthcast.streaming.files import alert_on_outliers, forecast_arrivals
from growthcast.streaming.hits import alert_on_hits
from growthcast.streaming.monitoring import monitor_accuracy
from growthcast.streaming.readings import maintain_points, maintain_rows, track_progress
from growthcast.workspace import new_work_folder

EARLY_WARNING_HOURS = (1, 2, 3)


def stream_first_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's first-day row, updated incrementally from the readings stream."""
    output = new_work_folder(spark, "first-day")
    return maintain_rows(stream_readings(spark, data_dir), output).wait().table()


def stream_resampled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's hourly and day-7 views from incrementally updated bucketed points."""
    job = maintain_points(
        stream_readings(spark, data_dir), new_work_folder(spark, "points")
    )
    return resample_points_by_age(job.wait().table())


def stream_series_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's latest view count and whether it is ready for scoring or training."""
    output = new_work_folder(spark, "progress")
    return track_progress(stream_readings(spark, data_dir), output).wait().table()


def stream_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a ridge model, then forecast day-7 views for each incoming file."""
    model_path = new_work_folder(spark, "model")
    output = new_work_folder(spark, "forecasts")
    train_preset(spark, data_dir, "ridge").forecaster.save(spark, model_path)
    return (
        forecast_arrivals(stream_documents(spark, data_dir), model_path, output)
        .wait()
        .table()
    )


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each hour where an incoming file is outside the historical IQR bounds."""
    iqr_model = IqrSanitizer(columns=DEFAULT_GRID.step_columns).fit(
        read_matrix(spark, data_dir)
    )
    output = new_work_folder(spark, "alerts")
    return (
        alert_on_outliers(stream_documents(spark, data_dir), iqr_model, output)
        .wait()
        .table()
    )


def stream_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's daily test metrics, updated incrementally from the forecast log."""
    output = new_work_folder(spark, "accuracy")
    daily_df = (
        monitor_accuracy(stream_forecast_log(spark, data_dir), output).wait().table()
    )
    metric_columns = ("mae", "rmse", "tolerance_5m_accuracy")
    return daily_df.select("model_name", "scored_on", "row_count", *metric_columns)


def stream_hit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's 3- and 12-hour hit predictions from streaming with saved classifiers."""
    classifiers = save_hit_classifiers(
        spark, data_dir, [EARLY_WARNING_HOURS, CHECKPOINT_HOURS]
    )
    output = new_work_folder(spark, "hit-alerts")
    return (
        alert_on_hits(stream_readings(spark, data_dir), classifiers, output)
        .wait()
        .table()
    )
