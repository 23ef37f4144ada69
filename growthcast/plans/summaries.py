"""Summarize a run's output tables and aggregate its forecast errors by month."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from growthcast.frames import union_all
from growthcast.functions.sql import text
from growthcast.functions.times import utc_date
from growthcast.grid import DEFAULT_GRID, Grid
from growthcast.models.forecaster import Forecaster
from growthcast.operators.diagnostics import audit_targets
from growthcast.operators.forecast_metrics import TOLERANCES
from growthcast.operators.matrix import accepted, build_rows_from_readings
from growthcast.plans.forecasting import score_validated_rows


def build_run_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build (section, item, value) rows from the tables returned by `TrainingRun.publish`."""

    def build_section(
        name: str, df: DataFrame, *item_exprs: tuple[str, str]
    ) -> DataFrame:
        stack_args = ", ".join(f"{item}, double({value})" for item, value in item_exprs)
        stack_expr = f"stack({len(item_exprs)}, {stack_args}) AS (item, value)"
        return df.selectExpr(f"{text(name)} AS section", stack_expr)

    cleaning = tables["cleaning"]
    metrics = tables["metrics"]
    metric_items = [(text(name), name) for name in ("mae", "rmse", "r2")]
    for millions in (tolerance // 10**6 for tolerance in TOLERANCES):
        metric_items.append(
            (f"'within_{millions}m'", f"tolerance_{millions}m_accuracy")
        )
    coefficients = tables["coefficients"].filter("feature != 'intercept'")
    cleaning_steps = cleaning.filter("step_no > 0")
    test_bins = tables["histogram"].filter("split_name = 'test'")
    return union_all(
        [
            build_section(
                "rows", cleaning.filter("step_no = 0"), ("'total'", "total_rows")
            ),
            build_section(
                "rows", cleaning_steps, ("'after_' || method", "remaining_rows")
            ),
            build_section("rows", metrics, ("split_name", "row_count")),
            build_section(
                "metric", metrics.filter("split_name = 'test'"), *metric_items
            ),
            build_section(
                "metric", metrics.filter("split_name = 'train'"), ("'train_r2'", "r2")
            ),
            build_section("coefficient", coefficients, ("feature", "coefficient")),
            build_section("histogram", test_bins, ("'bin_' || bin_no", "row_count")),
        ]
    )


def compute_errors_by_month(
    readings: DataFrame,
    forecaster: Forecaster,
    key: str = "video_id",
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Forecast each series and aggregate the errors by the UTC month in which the series started.

    A series is settled once it has readings on both sides of the target age, and pending until
    then. Error metrics cover settled series only, and are null for a month that has none.
    """
    validated_df = build_rows_from_readings(readings, key, grid, training=False)
    forecasts = accepted(score_validated_rows(validated_df, forecaster)).select(
        key, "ts", "predicted"
    )
    month_expr = f"trunc({utc_date(f'(ts - {grid.step_sec})')}, 'month') AS month_start"
    agg_exprs = (
        "count(error) AS settled_videos",
        "count_if(error IS NULL) AS pending_videos",
        "avg(error) AS mean_error",
        "avg(abs(error)) AS mae",
        "sqrt(avg(error * error)) AS rmse",
        "100 * avg(double(abs(error) <= 5e6)) AS tolerance_5m_accuracy",
    )
    return (
        forecasts.join(audit_targets(readings, key, grid), key, "left")
        .selectExpr(month_expr, "interpolated - predicted AS error")
        .groupBy("month_start")
        .agg(*map(expr, agg_exprs))
    )
