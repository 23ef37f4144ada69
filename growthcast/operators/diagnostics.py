"""Data quality and accuracy diagnostics for resampling a table of readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from growthcast.functions.interpolation import LOCAL_METHODS, Segment
from growthcast.functions.sql import array, over, quoted
from growthcast.grid import DEFAULT_GRID, Grid
from growthcast.operators.points import time_block_expr, with_neighbours, to_points


def profile_series(
    readings: DataFrame, key: str = "video_id", counter: str = "views"
) -> DataFrame:
    """Profile each series: null times and values, conflicting seconds, decreases and longest gap.

    Aggregates in stages, from seconds to time blocks to series. Each stage adds the decreases and
    gaps between adjacent intervals, so no task processes more than one block of points.
    """
    value_col = quoted(counter)
    null_count_col = quoted(f"null_{counter}")
    count_cols = [
        "readings",
        "null_times",
        null_count_col,
        "points",
        "conflicting_seconds",
    ]
    is_valid_point = f"ts IS NOT NULL AND {value_col} IS NOT NULL"

    def aggregate_intervals(
        intervals_df: DataFrame, group_cols: list[str]
    ) -> DataFrame:
        window = over(group_cols, "head_ts")
        lagged_df = intervals_df.selectExpr(
            "*",
            f"head_ts - lag(tail_ts) {window} AS gap",
            f"head_value < lag(tail_value) {window} AS fell",
        )
        return lagged_df.groupBy(*group_cols).agg(
            *(expr(f"sum({column}) AS {column}") for column in count_cols),
            expr("sum(falls) + count_if(fell) AS falls"),
            expr("greatest(max(longest_gap_sec), max(gap)) AS longest_gap_sec"),
            expr("min(head_ts) AS head_ts"),
            expr("min_by(head_value, head_ts) AS head_value"),
            expr("max(tail_ts) AS tail_ts"),
            expr("max_by(tail_value, tail_ts) AS tail_value"),
        )

    per_second_df = (
        readings.groupBy(key, expr(f"IF({is_valid_point}, ts, NULL) AS second"))
        .agg(
            expr("count(*) AS readings"),
            expr("count_if(ts IS NULL) AS null_times"),
            expr(f"count_if({value_col} IS NULL) AS {null_count_col}"),
            expr(f"min(IF({is_valid_point}, {value_col}, NULL)) AS lowest"),
            expr(f"max(IF({is_valid_point}, {value_col}, NULL)) AS highest"),
        )
        .selectExpr(
            "*",
            f"{time_block_expr('second')} AS block",
            "int(second IS NOT NULL) AS points",
            "IF(lowest < highest, 1, 0) AS conflicting_seconds",
            "0 AS falls",
            "bigint(NULL) AS longest_gap_sec",
            "second AS head_ts",
            "highest AS head_value",
            "second AS tail_ts",
            "highest AS tail_value",
        )
    )
    per_series_df = aggregate_intervals(
        aggregate_intervals(per_second_df, [key, "block"]), [key]
    )
    return per_series_df.selectExpr(
        quoted(key), *count_cols, "falls", "longest_gap_sec"
    )


def audit_targets(
    readings: DataFrame, key: str = "video_id", grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Compare each extrapolated target with the value interpolated across the target age.

    Returns the key, last_offset_sec (the age of the last point before the target), extrapolated,
    and interpolated (null without a later point). Only series with at least two points before the
    target are included.
    """
    target_ts = f"begin_ts + {grid.target_sec}"
    next_segment = Segment("ts", "value", "next_ts", "next_value")
    return (
        with_neighbours(to_points(readings, key, grid.counter), [key])
        .filter(
            f"prev_ts IS NOT NULL AND ts < {target_ts} AND coalesce(next_ts >= {target_ts}, true)"
        )
        .selectExpr(
            quoted(key),
            "ts - begin_ts AS last_offset_sec",
            f"{Segment().value_at(target_ts)} AS extrapolated",
            f"{next_segment.value_at(target_ts)} AS interpolated",
        )
    )


def leave_one_out_errors(
    readings: DataFrame, key: str = "video_id", counter: str = "views"
) -> DataFrame:
    """Compute each local method's error when interpolating interior points from their neighbours."""
    segment = Segment("prev_ts", "prev_value", "next_ts", "next_value")
    errors_df = (
        with_neighbours(to_points(readings, key, counter), [key])
        .filter("prev_ts IS NOT NULL AND next_ts IS NOT NULL")
        .selectExpr(
            *(f"abs(value - {segment.value_at('ts', m)}) AS {m}" for m in LOCAL_METHODS)
        )
    )
    summaries_expr = array(
        f"""struct('{m}' AS method, count(*) AS points, avg({m}) AS mae,
            sqrt(avg({m} * {m})) AS rmse, max({m}) AS max_error)"""
        for m in LOCAL_METHODS
    )
    return errors_df.selectExpr(f"{summaries_expr} AS summaries").selectExpr(
        "inline(summaries)"
    )
