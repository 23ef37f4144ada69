"""Queries on the long-format readings in view_snapshots: profiling, resampling and matrices."""

from pyspark.sql import DataFrame, SparkSession

from growthcast.frames import union_all
from growthcast.functions.times import to_epoch_seconds
from growthcast.grid import DAY_SEC, HOUR_SEC, Grid
from growthcast.operators import diagnostics, resample
from growthcast.operators.matrix import pivot_by_age
from growthcast.plans.datasets import (
    build_inference_set_from_readings,
    build_training_set_from_readings,
)
from growthcast.plans.refresh import StoredMatrix
from growthcast.sources.stored_points import load_points, store_points
from growthcast.sources.tables import read_readings, read_table
from growthcast.workspace import new_work_folder

HALF_HOURS_TO_DAY_3 = Grid(steps=12, step_sec=HOUR_SEC // 2, target_sec=3 * DAY_SEC)


def series_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's first and last timestamps, hourly grid end and day-7 timestamp."""
    bounds_df = resample.compute_grid_bounds(read_readings(spark, data_dir))
    return bounds_df.withColumnRenamed("grid_steps", "grid_hours")


def time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each video's time grid: its start, hourly steps before its last reading, and day 7."""
    return resample.build_time_grid(read_readings(spark, data_dir))


def align_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each timestamped reading's age, to compare videos with different start dates."""
    aligned_df = resample.with_age(read_readings(spark, data_dir))
    return aligned_df.select("video_id", "ts", "offset_sec", "views")


def horizon_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings eligible for training: those strictly before their video's day 7."""
    filtered_df = resample.filter_before_target(read_readings(spark, data_dir))
    return filtered_df.select("video_id", "ts", "offset_sec", "views")


def series_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each video for resampling issues: nulls, conflicting readings, decreases and gaps."""
    return diagnostics.profile_series(read_readings(spark, data_dir))


def target_extrapolation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each training target was extrapolated and its value using later readings."""
    return diagnostics.audit_targets(read_readings(spark, data_dir))


def interpolation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare interpolation methods by leave-one-out error."""
    return diagnostics.leave_one_out_errors(read_readings(spark, data_dir))


def resample_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample views at each hour of the first day and on day 7 using linear interpolation."""
    return resample.resample_by_age(read_readings(spark, data_dir), method="linear")


def resample_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample views to the default grid using the nearest reading; ties use the earlier one."""
    return resample.resample_by_age(read_readings(spark, data_dir), method="nearest")


def resample_nearest_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample views to the default grid using the nearest reading; ties use the later one."""
    return resample.resample_by_age(read_readings(spark, data_dir), method="nearest_up")


def resample_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample views to the default grid using forward fill, which avoids look-ahead bias."""
    return resample.resample_by_age(read_readings(spark, data_dir), method="hold")


def resample_quadratic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample views to the default grid using a quadratic spline over the full series."""
    return resample.resample_by_age(read_readings(spark, data_dir), method="quadratic")


def resample_cubic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample views to the default grid using a not-a-knot cubic spline over the full series."""
    return resample.resample_by_age(read_readings(spark, data_dir), method="cubic")


def resample_stored_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample views to the default grid with four methods, shuffling and storing points once."""
    points_dir = new_work_folder(spark, "points")
    store_points(read_readings(spark, data_dir), points_dir)
    points = load_points(spark, points_dir)
    return union_all(
        resample.resample_points_by_age(points, method=method).selectExpr(
            f"'{method}' AS method", "*"
        )
        for method in ("linear", "nearest", "nearest_up", "hold")
    )


def resample_daily_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample views, likes and comments at every UTC midnight in each video's tracking period."""
    counters = ["views", "likes", "comments"]
    readings_df = read_readings(spark, data_dir, counters)
    return resample.resample_by_calendar(readings_df, counters=counters)


def resample_at_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate views for each video and timestamp in lookup_requests."""
    requests_df = read_table(spark, data_dir, "lookup_requests")
    ts_expr = f"{to_epoch_seconds(requests_df, 'wanted_at')} AS ts"
    lookups_df = requests_df.selectExpr("request_id", "video_id", ts_expr)
    return resample.resample_at(read_readings(spark, data_dir), lookups_df)


def pivot_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot `resample_linear` to one row per video. Unlike training, day 7 uses later readings."""
    return pivot_by_age(resample_linear(spark, data_dir))


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 24 hourly values and the day-7 target per video. Invalid series are quarantined."""
    output_dir = new_work_folder(spark, "training")
    return build_training_set_from_readings(
        read_readings(spark, data_dir), output_dir
    ).matrix


def training_matrix_custom_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix with 12 half-hour steps and a day-3 target."""
    readings_df = read_readings(spark, data_dir)
    output_dir = new_work_folder(spark, "training")
    return build_training_set_from_readings(
        readings_df, output_dir, grid=HALF_HOURS_TO_DAY_3
    ).matrix


def inference_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 24 hourly values per video for scoring. Invalid series are quarantined."""
    output_dir = new_work_folder(spark, "inference")
    return build_inference_set_from_readings(
        read_readings(spark, data_dir), output_dir
    ).matrix


def stored_matrix_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the training matrix by key and fetch the rows for the videos in lookup_requests."""
    stored_matrix = StoredMatrix(spark, new_work_folder(spark, "stored"), training=True)
    stored_matrix.merge(read_readings(spark, data_dir), "all")
    return stored_matrix.matrix(only=read_table(spark, data_dir, "lookup_requests"))
