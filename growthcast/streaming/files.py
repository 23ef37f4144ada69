"""Streaming jobs over raw JSON documents (file_name and body), such as from `watch_folder`.

Each file contains a complete series, so these jobs need no per-video state or shuffle of readings.
"""

from pyspark.sql import DataFrame

from growthcast.functions.sql import array, quoted
from growthcast.grid import DEFAULT_GRID, Grid
from growthcast.models.forecaster import Forecaster
from growthcast.operators.matrix import accepted
from growthcast.operators.outliers import flag_outlier_cells
from growthcast.operators.sanitizers import OutlierFilter
from growthcast.plans.datasets import validate_documents
from growthcast.plans.forecasting import score_validated_rows
from growthcast.streaming.sinks import StreamJob, append, append_with_quarantine


def ingest_files(
    documents: DataFrame,
    output_dir: str,
    grid: Grid = DEFAULT_GRID,
    every: str | None = None,
    free_form_times: bool = False,
) -> StreamJob:
    """Append each file's training row to the matrix table, or quarantine it with a reason."""
    validated_df = validate_documents(
        documents, grid, training=True, free_form_times=free_form_times
    )
    return append_with_quarantine(validated_df, "file_name", output_dir, every)


def forecast_arrivals(
    documents: DataFrame,
    model_path: str,
    output_dir: str,
    grid: Grid | None = None,
    every: str | None = None,
    free_form_times: bool = False,
) -> StreamJob:
    """Score each file with the forecaster at `model_path` and append file_name, ts and predicted.

    The model is loaded once at job startup, and `grid` defaults to the model's grid. Files that
    can't be scored are quarantined.
    """
    forecaster = Forecaster.load(documents.sparkSession, model_path)
    grid = grid or forecaster.grid
    validated_df = validate_documents(
        documents, grid, training=False, free_form_times=free_form_times
    )
    forecasts = score_validated_rows(validated_df, forecaster).select(
        "file_name", "reason", "ts", "predicted"
    )
    return append_with_quarantine(forecasts, "file_name", output_dir, every)


def alert_on_outliers(
    documents: DataFrame,
    outlier_filter: OutlierFilter,
    output_dir: str,
    grid: Grid = DEFAULT_GRID,
    every: str | None = None,
    free_form_times: bool = False,
) -> StreamJob:
    """Append an alert for each grid step where a file's value is outside the pre-fitted bounds.

    Each alert contains file_name, offset_sec, the counter, the direction and the violated bound.
    """
    validated_df = validate_documents(
        documents, grid, training=False, free_form_times=free_form_times
    )
    offsets = array(f"{offset}L" for offset in grid.offsets)
    alerts = (
        flag_outlier_cells(
            accepted(validated_df),
            outlier_filter,
            grid.step_columns,
            keep=["file_name"],
        )
        .filter("direction IS NOT NULL")
        .selectExpr(
            "file_name",
            f"{offsets}[column_no] AS offset_sec",
            f"value AS {quoted(grid.counter)}",
            "direction",
            "bound",
        )
    )
    return append(alerts, output_dir, every)
