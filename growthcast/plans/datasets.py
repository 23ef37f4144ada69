"""Build matrices from raw files or readings, and quarantine invalid series.

Each job publishes `quarantine` under its output directory, plus `matrix` for training files.
A rerun replaces both; an interrupted or failed run leaves the previous matrix in place.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from growthcast.grid import DEFAULT_GRID, Grid
from growthcast.operators.matrix import (
    accepted,
    get_rejected_rows,
    build_rows_from_readings,
    build_rows_from_series,
)
from growthcast.reporting import report_values
from growthcast.sources.matrix_csv import publish_csv
from growthcast.sources.outputs import publish_table
from growthcast.sources.series_json import parse_series
from growthcast.workspace import materialize


@dataclass(frozen=True)
class Dataset:
    """The accepted rows, the key and reason of each rejected series, and all validated rows."""

    matrix: DataFrame
    quarantine: DataFrame
    checked: DataFrame


def validate_documents(
    documents: DataFrame,
    grid: Grid = DEFAULT_GRID,
    *,
    training: bool,
    free_form_times: bool = False,
) -> DataFrame:
    """Parse a batch or stream of raw JSON documents into validated rows."""
    series = parse_series(documents, [grid.counter], free_form_times)
    return build_rows_from_series(series, grid, training=training)


def quarantine_rejected_rows(
    validated: DataFrame, key: str, output: str, require_rows: bool = False
) -> Dataset:
    """Materialize validated rows and publish the rejected ones to `<output>/quarantine`."""
    validated = materialize(validated)
    quarantine = publish_table(
        get_rejected_rows(validated, key).hint("rebalance"), f"{output}/quarantine"
    )
    outcome_counts = dict(
        validated.groupBy("reason").count().fillna("accepted").collect()
    )
    report_values(validated.sparkSession, "Series", **outcome_counts)
    if require_rows and "accepted" not in outcome_counts:
        raise ValueError(f"No series is usable for training; see {output}/quarantine")
    return Dataset(accepted(validated), quarantine, validated)


def publish_training_set(validated: DataFrame, key: str, output: str) -> Dataset:
    """Publish accepted rows as the CSV backing the returned matrix. Raises if there are none."""
    dataset = quarantine_rejected_rows(validated, key, output, require_rows=True)
    return replace(dataset, matrix=publish_csv(dataset.matrix, f"{output}/matrix"))


def training_set_from_files(
    documents: DataFrame,
    output: str,
    grid: Grid = DEFAULT_GRID,
    free_form_times: bool = False,
) -> Dataset:
    """Build a training matrix from raw files and publish it as CSV. Raises if no file is valid."""
    validated = validate_documents(
        documents, grid, training=True, free_form_times=free_form_times
    )
    return publish_training_set(validated, "file_name", output)


def inference_set_from_files(
    documents: DataFrame,
    output: str,
    grid: Grid = DEFAULT_GRID,
    free_form_times: bool = False,
) -> Dataset:
    """Build inference rows from raw files, with no cutoff or target."""
    validated = validate_documents(
        documents, grid, training=False, free_form_times=free_form_times
    )
    return quarantine_rejected_rows(validated, "file_name", output)


def build_training_set_from_readings(
    readings: DataFrame, output: str, key: str = "video_id", grid: Grid = DEFAULT_GRID
) -> Dataset:
    """Build a training matrix from long-format readings. Raises if no series is valid."""
    validated = build_rows_from_readings(readings, key, grid, training=True)
    return quarantine_rejected_rows(validated, key, output, require_rows=True)


def build_inference_set_from_readings(
    readings: DataFrame, output: str, key: str = "video_id", grid: Grid = DEFAULT_GRID
) -> Dataset:
    """Build inference rows from long-format readings, with no cutoff or target."""
    return quarantine_rejected_rows(
        build_rows_from_readings(readings, key, grid, training=False), key, output
    )
