"""Forecast evaluation metrics for DataFrames with `actual` and `predicted` columns.

Rows where either is null or non-finite are excluded. All metrics use partial aggregation, so they
tolerate data that is skewed towards one model.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from growthcast.frames import coalesce_for_aggregation
from growthcast.functions.sql import (
    array,
    double,
    percentage,
    quoted,
    ratio_or_zero,
    sum_of,
    text,
)
from growthcast.operators.columns import is_complete
from growthcast.operators.joins import join_lookup, key_rows

# Maximum absolute errors, in views, for a forecast to count as accurate.
TOLERANCES = (1_000_000, 5_000_000, 10_000_000)
HISTOGRAM_BINS = 20

_ERROR = "(actual - predicted)"
_MEAN_SQUARED_ERROR = f"avg({_ERROR} * {_ERROR})"


def _filter_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    return forecasts.filter(is_complete(forecasts, ["actual", "predicted"]))


def _count_within_tolerance(tolerance: float) -> str:
    return f"count_if(abs({_ERROR}) <= {double(tolerance)})"


def with_residuals(forecasts: DataFrame) -> DataFrame:
    """Add residual (positive when the forecast is too low) and error_percentage."""
    return _filter_valid_forecasts(forecasts).selectExpr(
        "*",
        f"{_ERROR} AS residual",
        f"{percentage(_ERROR, 'actual')} AS error_percentage",
    )


def compute_error_metrics(forecasts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row_count, mae, rmse, r2 and the percentages within 1, 5 and 10 million per group.

    r2 is null for fewer than two rows. If actual is constant, r2 is 1 for a perfect fit, else 0.
    """
    r2_expr = f"""CASE
        WHEN count(*) < 2 THEN NULL
        WHEN min(actual) = max(actual) THEN IF(bool_and(actual = predicted), 1D, 0D)
        ELSE 1 - try_divide({_MEAN_SQUARED_ERROR}, var_pop(actual))
    END"""
    accuracy_exprs = (
        f"{percentage(_count_within_tolerance(tol), 'count(*)')} AS tolerance_{tol // 1_000_000}m_accuracy"
        for tol in TOLERANCES
    )
    metric_exprs = (
        "count(*) AS row_count",
        f"avg(abs({_ERROR})) AS mae",
        f"sqrt({_MEAN_SQUARED_ERROR}) AS rmse",
        f"{r2_expr} AS r2",
        *accuracy_exprs,
    )
    return _filter_valid_forecasts(forecasts).groupBy(*by).agg(*map(expr, metric_exprs))


def compare_train_test(forecasts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count and r2 per group, pivoted on split_name (`train` and `test`)."""
    agg_exprs = []
    for split in ("train", "test"):
        split_filter = f"FILTER (WHERE split_name = '{split}')"
        agg_exprs.append(f"coalesce(sum(row_count) {split_filter}, 0) AS {split}_rows")
        agg_exprs.append(f"max(r2) {split_filter} AS {split}_r2")
    return (
        compute_error_metrics(forecasts, [*by, "split_name"])
        .groupBy(*by)
        .agg(*map(expr, agg_exprs))
    )


def compute_tolerance_accuracy(
    forecasts: DataFrame, by: Sequence[str] = (), tolerances: Sequence[int] = TOLERANCES
) -> DataFrame:
    """Compute the count and percentage of forecasts within each allowed_error, per group."""
    counts_expr = array(
        f"""struct({tol}L AS allowed_error,
            count(*) AS row_count, {_count_within_tolerance(tol)} AS within_count)"""
        for tol in tolerances
    )
    return (
        _filter_valid_forecasts(forecasts)
        .groupBy(*by)
        .agg(expr(f"{counts_expr} AS counts"))
        .selectExpr(*map(quoted, by), "inline(counts)")
        .selectExpr(
            "*", f"{percentage('within_count', 'row_count')} AS accuracy_percentage"
        )
    )


def compute_error_quantiles(
    forecasts: DataFrame,
    by: Sequence[str] = (),
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute row_count and approximate absolute error percentiles (`p<percentile>`) per group.

    The rank error is at most n / accuracy.
    """
    quantiles_expr = array(double(percentile / 100) for percentile in percentiles)
    return (
        coalesce_for_aggregation(_filter_valid_forecasts(forecasts))
        .groupBy(*by)
        .agg(
            expr("count(*) AS row_count"),
            expr(
                f"percentile_approx(abs({_ERROR}), {quantiles_expr}, {accuracy}) AS estimates"
            ),
        )
        .selectExpr(
            *map(quoted, by),
            "row_count",
            *(
                f"estimates[{i}] AS p{percentile}"
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def compute_error_histogram(
    forecasts: DataFrame, by: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram over each group's residual range, including empty bins.

    Returns bin_no (1-based), lower_edge, upper_edge and row_count. Bins include their lower edge;
    the last also includes its upper edge. A zero-width range is first widened by 0.5 on each side.
    """
    group_cols = [quoted(column) for column in by]
    residuals_df = _filter_valid_forecasts(forecasts).selectExpr(
        *group_cols, f"{_ERROR} AS residual"
    )
    bounds_df = residuals_df.groupBy(*by).agg(
        expr("min(residual) AS smallest"), expr("max(residual) AS largest"), key_rows()
    )

    def bin_edge_expr(index: str) -> str:
        return f"""CASE
            WHEN smallest = largest THEN smallest + (({index}) / {bins} - 0.5D)
            WHEN {index} = {bins} THEN largest
            ELSE smallest + ({index}) * ((largest - smallest) / {bins})
        END"""

    # The division can be off by one bin for a residual on an edge, so correct it against the edges.
    relative_position = (
        "coalesce(try_divide(residual - smallest, largest - smallest), 0.5D)"
    )
    bin_correction = f"""CASE
        WHEN smallest = largest THEN 0
        WHEN residual < {bin_edge_expr("guess")} THEN -1
        WHEN guess < {bins - 1} AND residual >= {bin_edge_expr("guess + 1")} THEN 1
        ELSE 0
    END"""
    counts_expr = array(f"count_if(bin = {index})" for index in range(bins))
    return (
        join_lookup(residuals_df, bounds_df, by)
        .selectExpr(
            "*", f"least(floor({relative_position} * {bins}), {bins - 1}) AS guess"
        )
        .selectExpr("*", f"guess + {bin_correction} AS bin")
        .groupBy(*by, "smallest", "largest")
        .agg(expr(f"{counts_expr} AS counts"))
        .selectExpr("*", "posexplode(counts) AS (bin, row_count)")
        .selectExpr(
            *group_cols,
            "bin + 1 AS bin_no",
            f"{bin_edge_expr('bin')} AS lower_edge",
            f"{bin_edge_expr('bin + 1')} AS upper_edge",
            "row_count",
        )
    )


def blend_latest_forecasts(
    log_df: DataFrame, weights: Mapping[str, float], key: str = "video_id"
) -> DataFrame:
    """Compute the weighted mean of the given models' latest finite forecasts for each series.

    `log_df` contains the key, forecast_id, model_name, scored_at and predicted. Ties on scored_at
    are broken by the highest forecast_id. Returns the key, one column per model and predicted,
    only for series that have a forecast from every model.
    """
    ordering_key = "struct(scored_at, forecast_id)"
    latest_exprs = (
        expr(
            f"max_by(predicted, IF(model_name = {text(model)}, {ordering_key}, NULL))"
        ).alias(model)
        for model in weights
    )
    latest_df = (
        log_df.filter(is_complete(log_df, ["predicted"]))
        .filter(col("model_name").isin(*weights))
        .groupBy(key)
        .agg(*latest_exprs)
    )
    weighted_sum = sum_of(
        f"{double(weight)} * {quoted(model)}" for model, weight in weights.items()
    )
    weighted_mean = ratio_or_zero(weighted_sum, double(sum(weights.values())))
    return latest_df.dropna().selectExpr("*", f"{weighted_mean} AS predicted")
