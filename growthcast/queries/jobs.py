"""Queries that run end-to-end jobs, from source tables to forecasts or hit predictions."""

from collections.abc import Sequence
from operator import call

from pyspark.sql import DataFrame, SparkSession

from growthcast.concurrency import map_concurrently
from growthcast.grid import DAY_SEC
from growthcast.models.forecaster import Forecaster
from growthcast.operators.enrichers import CHECKPOINT_HOURS
from growthcast.operators.resample import interpolate_counters_at_age
from growthcast.operators.sanitizers import IqrSanitizer, apply_sanitizers
from growthcast.plans.analysis import analyse
from growthcast.plans.forecasting import (
    Recipe,
    forecast_readings,
    rebuild_and_forecast,
    train_and_evaluate,
)
from growthcast.plans.hits import (
    HitClassifier,
    build_checkpoint_rows,
    train_hit_classifier,
    train_hit_classifiers,
)
from growthcast.plans.summaries import compute_errors_by_month, build_run_summary
from growthcast.queries.models import train_preset
from growthcast.queries.series import training_matrix
from growthcast.sources.matrix_csv import load_matrix, open_matrix, publish_csv
from growthcast.sources.tables import read_documents, read_matrix, read_readings
from growthcast.workspace import materialize, new_work_folder


def clean_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix (first day and day 7) from raw readings and drop IQR outliers."""
    return apply_sanitizers(training_matrix(spark, data_dir), [IqrSanitizer()]).rows


def rebuild_train_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matrix from the raw files, clean it, fit ridge regression, and forecast each file.

    split_name indicates whether the file was in the train split, in the test split, or unused.
    """
    documents_df = read_documents(spark, data_dir)
    output_dir = new_work_folder(spark, "rebuild")
    run = rebuild_and_forecast(documents_df, output_dir, Recipe.preset("ridge", "iqr"))
    return run.forecasts_by_side().select("file_name", "split_name", "predicted")


def predict_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ridge regression on the archive, save it, and forecast each tracked video with it."""
    model_path = new_work_folder(spark, "model")
    train_preset(spark, data_dir, "ridge").forecaster.save(spark, model_path)
    return forecast_readings(
        read_readings(spark, data_dir), Forecaster.load(spark, model_path)
    )


def forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the archive-trained ridge model on tracked videos by month to detect model drift."""
    forecaster = train_preset(spark, data_dir, "ridge").forecaster
    return compute_errors_by_month(read_readings(spark, data_dir), forecaster)


def train_with_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge on a CSV matrix extended with first-day likes and comments; score both splits."""
    counters = ["likes", "comments"]
    csv_dir = new_work_folder(spark, "widened")
    matrix_df = training_matrix(spark, data_dir)
    engagement_df = interpolate_counters_at_age(
        read_readings(spark, data_dir, counters), counters, DAY_SEC
    )
    columns = [
        *matrix_df.columns[:-1],
        *engagement_df.columns[1:],
        matrix_df.columns[-1],
    ]
    publish_csv(
        matrix_df.join(engagement_df, "video_id", "left").select(columns), csv_dir
    )
    run = train_and_evaluate(load_matrix(spark, csv_dir), Recipe.preset("ridge"))
    return run.training.scored.select(
        "video_id", "split_name", *engagement_df.columns[1:], "actual", "predicted"
    )


def publish_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two-stage cleaning, fit ridge regression, publish the tables, and return a summary."""
    run = train_and_evaluate(
        read_matrix(spark, data_dir), Recipe.preset("ridge", "pipeline")
    )
    return build_run_summary(run.publish(new_work_folder(spark, "run")))


def _build_cleaned_csv_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    analysis = analyse(read_matrix(spark, data_dir))
    csv_dir = new_work_folder(spark, "cleaned")
    publish_csv(analysis.cleaned, csv_dir)
    return open_matrix(spark, csv_dir, numbers=analysis.growth_columns)


def save_hit_classifiers(
    spark: SparkSession, data_dir: str, checkpoints: Sequence[Sequence[int]]
) -> list[str]:
    """Fit and save one classifier per list of hours on the cleaned archive; return the paths."""
    model_paths = [new_work_folder(spark, "classifier") for _ in checkpoints]
    train_hit_classifiers(
        _build_cleaned_csv_matrix(spark, data_dir), checkpoints, save_to=model_paths
    )
    return model_paths


def hit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a hit classifier on the analysis job's cleaned CSV and classify the latest videos."""
    return train_hit_classifier(_build_cleaned_csv_matrix(spark, data_dir)).decisions


def predict_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict hits from each tracked video's first 12 hours using a saved classifier.

    Resampling runs concurrently with training to use otherwise idle cores.
    """

    def train_classifier() -> HitClassifier:
        (model_path,) = save_hit_classifiers(spark, data_dir, [CHECKPOINT_HOURS])
        return HitClassifier.load(spark, model_path)

    def resample_readings() -> DataFrame:
        return materialize(
            build_checkpoint_rows(read_readings(spark, data_dir), CHECKPOINT_HOURS)
        )

    classifier, resampled_df = map_concurrently(
        spark, call, [train_classifier, resample_readings]
    )
    return classifier.decide_checked(resampled_df)
