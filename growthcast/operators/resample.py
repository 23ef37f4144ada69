"""Resample irregular time series by age, on a calendar grid, or at requested timestamps.

Series are split into segments between consecutive points. On a regular grid each segment computes
the grid timestamps it covers, which avoids both a join against the grid and a range join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from growthcast.functions.interpolation import SPLINE_METHODS, Segment, resolve_method
from growthcast.functions.sql import all_of, array, over, quoted, sum_of
from growthcast.grid import DAY_SEC, DEFAULT_GRID, Grid
from growthcast.operators.columns import require_columns, unpivot_columns
from growthcast.operators.joins import join_lookup, key_rows
from growthcast.operators.points import (
    time_block_expr,
    with_neighbours,
    deduplicate_per_second,
    to_points,
)
from growthcast.operators.splines import build_spline_segments
from growthcast.workspace import materialize

_DAWN_OF_TIME = -(2**62)


def to_segments(
    points: DataFrame,
    keys: Sequence[str],
    method: str = "linear",
    with_starts: bool = False,
) -> DataFrame:
    """Build one row per pair of consecutive points, with the columns `method` needs to interpolate.

    Returns the `Segment` columns plus the keys, begin_ts, last_ts and is_final. Series with too
    few points for the method produce no segments. `with_starts` adds a row with a null prev_ts to
    every series, including those.
    """
    if resolve_method(method) in SPLINE_METHODS:
        segments = build_spline_segments(points, keys, method)
        if with_starts:
            extent_exprs = expr("min(ts) AS begin_ts"), expr("max(ts) AS last_ts")
            starts_df = points.groupBy(*keys).agg(*extent_exprs)
            segments = segments.unionByName(starts_df, allowMissingColumns=True)
    else:
        neighbours_df = with_neighbours(points, keys).drop("next_ts", "next_value")
        segments = (
            neighbours_df
            if with_starts
            else neighbours_df.filter("prev_ts IS NOT NULL")
        )
    return segments.selectExpr("*", "ts = last_ts AS is_final")


def _steps(first: str, last: str) -> str:
    """Build SQL for the integers from `first` to `last` inclusive; null if the range is empty."""
    return f"IF({first} <= {last}, sequence({first}, {last}), NULL)"


def _steps_at_or_before_expr(age_expr: str, grid: Grid) -> str:
    """Build SQL for the number of grid steps at or before a non-negative age."""
    if grid.uneven:
        return sum_of(f"bigint({age_expr} >= {offset})" for offset in grid.offsets)
    return f"least({age_expr} DIV {grid.step_sec}, {grid.steps})"


def _steps_before_expr(end: str, grid: Grid) -> str:
    """Build SQL for the number of grid steps strictly before the timestamp `end`."""
    return _steps_at_or_before_expr(f"greatest({end} - begin_ts - 1, 0)", grid)


def _step_offset_expr(step_no: str, grid: Grid) -> str:
    """Build SQL for a step's age in seconds. The target counts as the step after the final one."""
    if grid.uneven:
        return f"get({array(f'{age}L' for age in [0, *grid.ages])}, int({step_no}))"
    return f"IF({step_no} > {grid.steps}, {grid.target_sec}L, {step_no} * {grid.step_sec}L)"


def sample_at_grid_ages(
    segments: DataFrame, grid: Grid, method: str = "linear"
) -> DataFrame:
    """Explode each segment into one row per grid age it covers, adding offset_sec and sample.

    A segment covers the ages in (start, end]; the final segment also covers all later ages.
    Segments covering none, and non-target steps at or after last_ts, are kept with a null sample.
    """
    target_step_no = grid.steps + 1

    def last_step_expr(ts_col: str) -> str:
        steps = _steps_at_or_before_expr(f"({ts_col} - begin_ts)", grid)
        return (
            f"IF({ts_col} - begin_ts >= {grid.target_sec}, {target_step_no}, {steps})"
        )

    covered_steps = _steps(
        f"{last_step_expr('prev_ts')} + 1",
        f"IF(is_final, {target_step_no}, {last_step_expr('ts')})",
    )
    should_sample = f"offset_sec = {grid.target_sec} OR begin_ts + offset_sec < last_ts"
    sample_expr = Segment().value_at("begin_ts + offset_sec", method)
    return (
        segments.selectExpr("*", f"explode_outer({covered_steps}) AS step_no")
        .selectExpr("*", f"{_step_offset_expr('step_no', grid)} AS offset_sec")
        .selectExpr("*", f"IF({should_sample}, {sample_expr}, NULL) AS sample")
    )


def resample_by_age(
    readings: DataFrame,
    key: str = "video_id",
    grid: Grid = DEFAULT_GRID,
    method: str = "linear",
) -> DataFrame:
    """Resample each series at the grid steps before its last reading and at the target age.

    Returns the key, offset_sec, ts and the counter. Uses all readings, including those after the
    target age. A series that ends before the target age is extrapolated to it.
    """
    return resample_points_by_age(
        to_points(readings, key, grid.counter), key, grid, method
    )


def resample_points_by_age(
    points: DataFrame,
    key: str = "video_id",
    grid: Grid = DEFAULT_GRID,
    method: str = "linear",
) -> DataFrame:
    """Resample the output of `to_points` or `load_points` as in `resample_by_age`."""
    return (
        sample_at_grid_ages(to_segments(points, [key], method), grid, method)
        .filter("sample IS NOT NULL")
        .selectExpr(
            quoted(key),
            "offset_sec",
            "begin_ts + offset_sec AS ts",
            f"sample AS {quoted(grid.counter)}",
        )
    )


def compute_series_extents(readings: DataFrame, key: str = "video_id") -> DataFrame:
    """Return each series' key and its first and last timestamps as begin_ts and last_ts."""
    timestamped_df = readings.filter("ts IS NOT NULL")
    return timestamped_df.groupBy(key).agg(
        expr("min(ts) AS begin_ts"), expr("max(ts) AS last_ts")
    )


def compute_grid_bounds(
    readings: DataFrame, key: str = "video_id", grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Extend `compute_series_extents` with each grid's end time, target time and step count.

    The grid ends half a step after its final step or at the last reading, whichever is earlier.
    """
    return compute_series_extents(readings, key).selectExpr(
        "*",
        f"least(last_ts, begin_ts + {grid.span_sec + (grid.step_sec + 1) // 2}) AS end_ts",
        f"begin_ts + {grid.target_sec} AS target_ts",
        f"int({_steps_before_expr('last_ts', grid)}) AS grid_steps",
    )


def build_time_grid(
    readings: DataFrame, key: str = "video_id", grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Build each series' grid: its start, the steps before its last reading and its target time."""
    steps = f"array_append(sequence(0, grid_steps), {grid.steps + 1})"
    return (
        compute_grid_bounds(readings, key, grid)
        .selectExpr("*", f"explode({steps}) AS step_no")
        .selectExpr(
            quoted(key),
            f"{_step_offset_expr('step_no', grid)} AS offset_sec",
            f"begin_ts + {_step_offset_expr('step_no', grid)} AS ts",
            f"step_no > {grid.steps} AS is_target",
        )
    )


def with_age(readings: DataFrame, key: str = "video_id") -> DataFrame:
    """Add offset_sec, the seconds since the series' first reading. Drops rows with a null ts."""
    timestamped_df = readings.filter("ts IS NOT NULL")
    starts_df = timestamped_df.groupBy(key).agg(expr("min(ts) AS begin_ts"), key_rows())
    joined_df = join_lookup(timestamped_df, starts_df, [key])
    return joined_df.selectExpr("*", "ts - begin_ts AS offset_sec").drop("begin_ts")


def filter_before_target(
    readings: DataFrame, key: str = "video_id", grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Return the `with_age` rows usable for training: those strictly before the target age."""
    return with_age(readings, key).filter(f"offset_sec < {grid.target_sec}")


def interpolate_counters_at_age(
    readings: DataFrame,
    counters: Sequence[str],
    age_sec: int,
    key: str = "video_id",
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Return the key and `<counter>_<age_sec>` per counter, using readings before the target age.

    Each counter is linearly interpolated from its own values, and is null if it has fewer than two.
    """
    by_age_df = (
        filter_before_target(readings, key, grid)
        .drop("ts")
        .withColumnRenamed("offset_sec", "ts")
    )
    unpivoted_df = unpivot_columns(
        deduplicate_per_second(by_age_df, key, counters), counters, keep=[key, "ts"]
    )
    segments = to_segments(unpivoted_df.filter("value IS NOT NULL"), [key, "column_no"])
    covers_age = (
        f"(prev_ts < {age_sec} OR prev_ts = begin_ts) AND (ts >= {age_sec} OR is_final)"
    )
    sample_expr = Segment().value_at(str(age_sec))
    pivot_exprs = (
        expr(f"max(IF(column_no = {column_no}, {sample_expr}, NULL))").alias(
            f"{counter}_{age_sec}"
        )
        for column_no, counter in enumerate(counters)
    )
    return segments.filter(covers_age).groupBy(key).agg(*pivot_exprs)


def resample_by_calendar(
    readings: DataFrame,
    key: str = "video_id",
    counters: Sequence[str] = ("views",),
    step_sec: int = DAY_SEC,
    method: str = "linear",
) -> DataFrame:
    """Resample counters at every multiple of `step_sec` between a series' first and last reading.

    Returns the key, ts and the counters. Each counter is interpolated from its own non-null
    values and extrapolated beyond them. A counter with too few values is null.
    """
    # All-null readings still extend the series' time range, so track them in a placeholder column.
    all_counters_null = all_of(f"{quoted(counter)} IS NULL" for counter in counters)
    placeholder_expr = f"IF({all_counters_null}, 0, NULL) AS blank"
    deduplicated_df = deduplicate_per_second(readings, key, counters).selectExpr(
        "*", placeholder_expr
    )
    unpivoted_df = unpivot_columns(
        deduplicated_df, [*counters, "blank"], keep=[key, "ts"]
    )
    points = unpivoted_df.filter("value IS NOT NULL")
    keys = [key, "column_no"]
    segments = to_segments(points, keys, method, with_starts=True)

    # This filter keeps only about one segment per step, so the join on the key is not skewed.
    first_step_expr = f"floor(prev_ts / {step_sec}) + 1"
    last_step_expr = f"floor(ts / {step_sec})"
    is_required = f"prev_ts IS NULL OR prev_ts = begin_ts OR is_final OR {first_step_expr} <= {last_step_expr}"
    required_segments = materialize(segments.filter(is_required))
    step_ranges_df = required_segments.groupBy(key).agg(
        expr(f"ceil(min(begin_ts) / {step_sec}) AS first_step"),
        expr(f"floor(max(last_ts) / {step_sec}) AS last_step"),
    )
    covered_steps = _steps(
        f"IF(prev_ts = begin_ts, first_step, {first_step_expr})",
        f"IF(is_final, last_step, {last_step_expr})",
    )
    sample_expr = Segment().value_at(f"step_no * {step_sec}", method)
    samples_df = (
        required_segments.filter("prev_ts IS NOT NULL")
        .join(step_ranges_df, key)
        .selectExpr("*", f"explode({covered_steps}) AS step_no")
        .selectExpr(quoted(key), "step_no", "column_no", f"{sample_expr} AS sample")
    )

    all_steps = _steps("first_step", "last_step")
    calendar_df = step_ranges_df.selectExpr(
        quoted(key), f"explode({all_steps}) AS step_no"
    )
    pivot_exprs = (
        expr(f"max(IF(column_no = {column_no}, sample, NULL)) AS {quoted(counter)}")
        for column_no, counter in enumerate(counters)
    )
    return (
        calendar_df.unionByName(samples_df, allowMissingColumns=True)
        .groupBy(key, expr(f"step_no * {step_sec} AS ts"))
        .agg(*pivot_exprs)
    )


def _asof_join_segments(
    requests: DataFrame, segments: DataFrame, key: str
) -> DataFrame:
    """As-of join each request (key, asked_ts, key_rows) to the segment covering its timestamp.

    Requests and segment starts are unioned and sorted by time within blocks. A request that
    precedes every segment start in its block falls back to the last segment of the earlier blocks.
    """
    segment_fields = ", ".join(
        quoted(column) for column in segments.columns if column != key
    )
    starts_df = segments.selectExpr(
        quoted(key),
        f"IF(prev_ts = begin_ts, {_DAWN_OF_TIME}, prev_ts) AS asked_ts",
        f"struct({segment_fields}) AS segment",
    )
    timeline_df = (
        starts_df.unionByName(requests, allowMissingColumns=True)
        .selectExpr("*", f"{time_block_expr('asked_ts')} AS block")
        .repartition(key, "block")
    )

    running_window = over(
        [key, "block"], "asked_ts, segment IS NULL", "ROWS UNBOUNDED PRECEDING"
    )
    matched_df = timeline_df.selectExpr(
        "*", f"last(segment, true) {running_window} AS nearby"
    )

    prior_blocks_window = over(
        [key], "block", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    fallback_df = (
        timeline_df.groupBy(key, "block")
        .agg(expr("max_by(segment, IF(key_rows IS NULL, asked_ts, NULL)) AS closing"))
        .selectExpr(
            quoted(key),
            "block",
            f"last(closing, true) {prior_blocks_window} AS carried",
        )
    )
    return (
        matched_df.filter("segment IS NULL")
        .join(fallback_df, [key, "block"])
        .selectExpr(
            *map(quoted, requests.columns), "coalesce(nearby, carried) AS segment"
        )
        .select(*requests.columns, "segment.*")
    )


def resample_at(
    readings: DataFrame,
    requests: DataFrame,
    key: str = "video_id",
    counter: str = "views",
    method: str = "linear",
) -> DataFrame:
    """Add the resampled counter and is_extrapolated to `requests`, which must have the key and ts.

    All request rows are preserved. Both columns are null if the key or ts is null, or if the series
    is unknown or has too few points for the method. Duplicate requests are computed only once.
    """
    return resample_points_at(
        to_points(readings, key, counter), requests, key, counter, method
    )


def resample_points_at(
    points: DataFrame,
    requests: DataFrame,
    key: str = "video_id",
    counter: str = "views",
    method: str = "linear",
) -> DataFrame:
    """Resample the output of `to_points` or `load_points` as in `resample_at`."""
    require_columns(requests, [key, "ts"])
    distinct_requests = (
        requests.filter(f"{quoted(key)} IS NOT NULL AND ts IS NOT NULL")
        .groupBy(key, col("ts").alias("asked_ts"))
        .agg(key_rows())
    )
    segments = to_segments(points, [key], method)
    samples_df = _asof_join_segments(distinct_requests, segments, key).selectExpr(
        quoted(key),
        "asked_ts AS ts",
        "key_rows",
        f"{Segment().value_at('asked_ts', method)} AS {quoted(counter)}",
        "asked_ts < begin_ts OR asked_ts > last_ts AS is_extrapolated",
    )
    joined_df = join_lookup(requests, samples_df, [key, "ts"], "left")
    return joined_df.select(*requests.columns, counter, "is_extrapolated")
