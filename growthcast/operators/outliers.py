"""Outlier diagnostics: flag, count and score outliers without removing them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from growthcast.frames import create_local_df, union_all
from growthcast.functions.sql import array, double, percentage, quoted, text
from growthcast.operators.columns import column_name_expr, unpivot_columns
from growthcast.operators.sanitizers import Bounds, OutlierFilter, ZScoreSanitizer

# Absolute z-score thresholds for the warning and extreme severity levels.
WARNING_ZSCORE = 2.0
EXTREME_ZSCORE = 3.0

_UNBOUNDED = (float("-inf"), float("inf"))


def _bound_arrays(bounds: Bounds, columns: Sequence[str]) -> tuple[str, str]:
    """Build SQL arrays of the columns' lower and upper bounds."""
    lower, upper = zip(*(bounds.get(column, _UNBOUNDED) for column in columns))
    return array(map(double, lower)), array(map(double, upper))


def _cell_values_expr(columns: Sequence[str]) -> str:
    return array(f"double({quoted(column)})" for column in columns)


def flag_outlier_cells(
    df: DataFrame,
    outlier_filter: OutlierFilter,
    columns: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Unpivot `columns` and add column_name, plus each outlier's direction and violated bound.

    direction is `low` or `high`. Both direction and bound are null for non-outliers.
    """
    lower, upper = (
        f"{bound_array}[column_no]"
        for bound_array in _bound_arrays(outlier_filter.get("bounds"), columns)
    )
    return unpivot_columns(df, columns, keep).selectExpr(
        "*",
        f"{column_name_expr(columns)} AS column_name",
        f"CASE WHEN value < {lower} THEN 'low' WHEN value > {upper} THEN 'high' END AS direction",
        f"CASE WHEN value < {lower} THEN {lower} WHEN value > {upper} THEN {upper} END AS bound",
    )


def count_outliers(
    df: DataFrame, outlier_filter: OutlierFilter, columns: Sequence[str]
) -> DataFrame:
    """Count flagged cells and rows per column, with an `all` row for the columns combined."""
    names = [*columns, "all"]
    flags = array(
        f"int({outlier_filter.cell_is_outlier(column)})" for column in columns
    )
    row_flags_df = df.selectExpr(f"{flags} AS flags").selectExpr(
        "posexplode(array_append(flags, size(array_remove(flags, 0)))) AS (column_no, cells)"
    )
    # Add a placeholder row per name so that empty input still produces a complete report.
    placeholders_df = create_local_df(
        df.sparkSession, zip(range(len(names))), "column_no INT"
    )
    return (
        row_flags_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("column_no")
        .agg(
            expr("coalesce(sum(cells), 0) AS flagged_cells"),
            expr("count_if(cells > 0) AS flagged_rows"),
            expr("count(cells) AS total_rows"),
        )
        .selectExpr(
            f"{column_name_expr(names)} AS column_name",
            "flagged_cells",
            "flagged_rows",
            f"{percentage('flagged_rows', 'total_rows')} AS flagged_percentage",
        )
    )


def with_zscore(
    df: DataFrame,
    column: str,
    warning_threshold: float = WARNING_ZSCORE,
    extreme_threshold: float = EXTREME_ZSCORE,
) -> DataFrame:
    """Add abs_z (the absolute z-score of `column`) and severity (normal, warning or extreme).

    abs_z is null for every row if the column is constant or has any missing value.
    """
    abs_z = "double(NULL)"
    if moments := ZScoreSanitizer(columns=[column]).moments(df):
        mean = double(moments[column].mean)
        stddev = double(moments[column].deviation)
        abs_z = f"abs(try_divide({quoted(column)} - {mean}, {stddev}))"
    severity = f"""CASE
        WHEN abs_z > {double(extreme_threshold)} THEN 'extreme'
        WHEN abs_z > {double(warning_threshold)} THEN 'warning'
        ELSE 'normal'
    END"""
    return df.selectExpr("*", f"{abs_z} AS abs_z").selectExpr(
        "*", f"{severity} AS severity"
    )


def flag_outliers_iteratively(
    df: DataFrame,
    columns: Sequence[str],
    threshold: float = EXTREME_ZSCORE,
    max_passes: int = 20,
    output_col: str = "removed_in_pass",
) -> DataFrame:
    """Repeat z-score filtering on the remaining rows to find outliers masked by larger ones.

    Adds `output_col`: the 1-based pass that removes the row, or null if it is retained. Stops when
    a pass removes nothing. The remaining rows are those within the intersection of all previous
    bounds, so each pass is a single filtered scan of `df` and the lineage does not grow.
    """
    sanitizer = ZScoreSanitizer(threshold, skip_nulls=True, columns=columns)
    bounds_per_pass: list[Bounds] = []
    cumulative_bounds = dict.fromkeys(columns, _UNBOUNDED)
    for _ in range(max_passes):
        moments = sanitizer.moments(OutlierFilter(cumulative_bounds).transform(df))
        bounds = {column: sanitizer.limits(stats) for column, stats in moments.items()}
        if all(
            bounds[c][0] <= m.lowest and m.highest <= bounds[c][1]
            for c, m in moments.items()
        ):
            break
        bounds_per_pass.append(bounds)
        for column, (lower, upper) in bounds.items():
            cumulative_bounds[column] = max(lower, cumulative_bounds[column][0]), min(
                upper, cumulative_bounds[column][1]
            )

    if not bounds_per_pass:
        return df.selectExpr("*", f"int(NULL) AS {quoted(output_col)}")
    bounds_expr = array(
        "struct({} AS lower, {} AS upper)".format(*_bound_arrays(b, columns))
        for b in bounds_per_pass
    )
    outlier_values = f"filter({_cell_values_expr(columns)}, (v, i) -> v < pass.lower[i] OR v > pass.upper[i])"
    first_pass = f"int(array_position(transform({bounds_expr}, pass -> size({outlier_values}) > 0), true))"
    removal_pass = (
        f"IF({OutlierFilter(cumulative_bounds).row_is_outlier()}, {first_pass}, NULL)"
    )
    return df.selectExpr("*", f"{removal_pass} AS {quoted(output_col)}")


def describe_target(stages: dict[str, DataFrame], target_col: str) -> DataFrame:
    """Return the row count and the target's mean, sample stddev, min and max per cleaning stage."""
    quoted_target = quoted(target_col)
    summaries = [
        stage_df.selectExpr(
            f"{text(stage_name)} AS stage",
            "count(*) AS row_count",
            f"avg({quoted_target}) AS target_mean",
            f"stddev_samp({quoted_target}) AS target_stddev",
            f"min({quoted_target}) AS target_min",
            f"max({quoted_target}) AS target_max",
        )
        for stage_name, stage_df in stages.items()
    ]
    return union_all(summaries)
