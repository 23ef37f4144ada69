"""Turn series into a matrix with one row per series and one column per age.

The builders return *checked rows*: the key, reason, ts and the value columns, for every series.
reason is null for a usable series and says what is wrong with any other, whose values are null.
`accepted` and `refused` take the two apart.

For training, readings at or after the target age are out of scope, so the target is always
extrapolated from the final two points before it. For inference all readings are in scope and
there is no target. A step at or after a series' last reading is null. ts is the time of the
row's first value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from growthcast.functions.interpolation import Segment
from growthcast.functions.sql import array, pushdown_barrier, quoted
from growthcast.grid import DEFAULT_GRID, Grid
from growthcast.operators.points import with_neighbours
from growthcast.operators.resample import sample_at_grid_ages
from growthcast.workspace import materialize

_EXPLODE_MODES = "explode(array(true, false))"

# The early ones of `_deciding_points`, and one example of a missing value: at most one per second
# of the grid, however long or busy the series is.
_RETAINED_READINGS_EXPR = """array_compact(concat(
    collect_list(struct(ts, nanvl(value, NULL) AS value)) FILTER (WHERE is_early),
    array(IF(bool_or(isnan(value)),
        struct(min(ts) FILTER (WHERE isnan(value)) AS ts, double(NULL) AS value), NULL))
))"""


def accepted(checked: DataFrame) -> DataFrame:
    """The matrix: the usable ones among checked rows."""
    return checked.filter("reason IS NULL").drop("reason")


def get_rejected_rows(checked: DataFrame, key: str) -> DataFrame:
    """The key and reason of every other checked row."""
    return checked.filter("reason IS NOT NULL").select(key, "reason")


def _in_scope_expr(time: str, grid: Grid) -> str:
    return f"(NOT is_training OR {time} < begin_ts + {grid.target_sec})"


def _rejection_reason_expr(
    bad_time: str, missing_value: str, too_short: str, grid: Grid
) -> str:
    return f"""CASE
        WHEN {bad_time} THEN 'bad_timestamp'
        WHEN {missing_value} THEN 'missing_{grid.counter}'
        WHEN {too_short} THEN 'too_few_points'
    END"""


def _build_validated_rows(
    rows: DataFrame, key: str, grid: Grid, training: bool, *extra: str
) -> DataFrame:
    """Checked rows from the key, reason, begin_ts, last_ts and the value columns."""
    first_step = f"begin_ts + {grid.step_sec}"
    fallback = f"begin_ts + {grid.target_sec}" if training else "NULL"
    cells = {"ts": f"IF({first_step} < last_ts, {first_step}, {fallback})"}
    cells |= {
        c: quoted(c) for c in (grid.value_columns if training else grid.step_columns)
    }
    if_usable = (
        f"IF(reason IS NULL, {sql}, NULL) AS {quoted(c)}" for c, sql in cells.items()
    )
    return rows.selectExpr(quoted(key), "reason", *if_usable, *extra)


def _pivot_columns(value: str, grid: Grid) -> list[Column]:
    return [
        expr(
            f"max(IF(offset_sec = {age}, {value}, NULL)) AS {quoted(grid.column(age))}"
        )
        for age in grid.ages
    ]


def pivot_by_age(
    samples: DataFrame, key: str = "video_id", grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """A matrix from the long rows of `resample_by_age`, by whichever method they were made."""
    return samples.groupBy(key).agg(
        expr("min(ts) AS ts"), *_pivot_columns(quoted(grid.counter), grid)
    )


def _select_relevant_points(
    readings: DataFrame, key: str, grid: Grid, training: bool
) -> DataFrame:
    """The linked points that can decide a series' row, now or after any further readings.

    More readings can only move the start earlier. So what counts is the defects, and what
    is_early: the points up to the final age that is sampled, and the first one beyond it. A
    second in which any reading lacks its value has the value NaN.
    """
    # NaN is the largest double, so it wins over any value in the same second.
    value = f"max(coalesce(double({quoted(grid.counter)}), double('nan'))) AS value"
    horizon = f"begin_ts + {grid.target_sec if training else grid.span_sec}"
    is_early = f"ts IS NULL OR coalesce(prev_ts, ts) <= {horizon}"
    return (
        with_neighbours(readings.groupBy(key, "ts").agg(expr(value)), [key])
        .selectExpr("*", f"{is_early} AS is_early", f"{training} AS is_training")
        .filter("is_early OR isnan(value)")
    )


def build_rows_from_readings(
    readings: DataFrame,
    key: str = "video_id",
    grid: Grid = DEFAULT_GRID,
    *,
    training: bool,
    with_evidence: bool = False,
) -> DataFrame:
    """Checked rows from a long table of readings, in one scan.

    `with_evidence` adds a column of the (ts, value) readings that must be kept in order to
    update the row when more arrive.
    """
    in_scope = _in_scope_expr("ts", grid)
    is_final = f"next_ts IS NULL OR NOT {_in_scope_expr('next_ts', grid)} AS is_final"
    points = _select_relevant_points(readings, key, grid, training).selectExpr(
        "*", is_final
    )
    reason = _rejection_reason_expr(
        "bool_or(ts IS NULL)",
        f"bool_or({in_scope} AND isnan(value))",
        f"NOT bool_or({in_scope} AND ts > begin_ts)",
        grid,
    )
    extra = {"evidence": _RETAINED_READINGS_EXPR} if with_evidence else {}
    summary = {
        "begin_ts": "min(begin_ts)",
        "last_ts": "max(last_ts)",
        "reason": reason,
    } | extra
    rows = (
        sample_at_grid_ages(points, grid)
        .selectExpr("*", f"IF({in_scope}, sample, NULL) AS visible")
        .groupBy(key)
        .agg(
            *(expr(sql).alias(name) for name, sql in summary.items()),
            *_pivot_columns("visible", grid),
        )
    )
    return _build_validated_rows(rows, key, grid, training, *extra)


def _validate_series(
    series: DataFrame, grid: Grid, is_training: bool | str
) -> DataFrame:
    """The rows of `parse_series` with begin_ts, last_ts, is_training and reason."""
    in_scope = _in_scope_expr("r.ts", grid)
    defect = _rejection_reason_expr(
        "exists(readings, r -> r.ts IS NULL)",
        f"exists(readings, r -> r.{quoted(grid.counter)} IS NULL AND {in_scope})",
        f"NOT exists(readings, r -> r.ts > begin_ts AND {in_scope})",
        grid,
    )
    extent = ("array_min(readings.ts) AS begin_ts", "array_max(readings.ts) AS last_ts")
    return series.selectExpr("*", *extent, f"{is_training} AS is_training").selectExpr(
        "*", f"{pushdown_barrier(f'coalesce(problem, {defect})')} AS reason"
    )


def _resample_files(verdicts: DataFrame, grid: Grid) -> DataFrame:
    """The rows of `_verdicts` with the value columns in place of their readings."""
    pair = f"struct(r.ts AS ts, r.{quoted(grid.counter)} AS value)"
    ordered = f"sort_array(transform(readings, r -> {pair}))"
    is_largest = "NOT p.ts <=> get(ordered, i + 1).ts"
    points = (
        f"filter(ordered, (p, i) -> {_in_scope_expr('p.ts', grid)} AND {is_largest})"
    )
    times = array(f"begin_ts + {age}" for age in grid.ages)

    # Where a grid time stands among all times tells how many points come before it.
    timeline = "sort_array(concat(times, points.ts))"
    ends = "transform(times, (t, i) -> least(array_position(timeline, t) - i, size(points)) - 1)"
    line = Segment(
        "points[i - 1].ts", "points[i - 1].value", "points[i].ts", "points[i].value"
    )
    is_due = f"t < last_ts OR t = begin_ts + {grid.target_sec}"
    samples = (
        f"zip_with(times, {ends}, (t, i) -> IF({is_due}, {line.value_at('t')}, NULL))"
    )
    values = (
        f"samples[{i}] AS {quoted(column)}"
        for i, column in enumerate(grid.value_columns)
    )
    return (
        verdicts.selectExpr("*", f"{ordered} AS ordered")
        .selectExpr("*", f"{points} AS points", f"{times} AS times")
        .selectExpr("*", f"{pushdown_barrier(timeline)} AS timeline")
        .selectExpr(
            "*",
            f"{pushdown_barrier(f'IF(reason IS NULL, {samples}, NULL)')} AS samples",
        )
        .selectExpr(
            "file_name", "is_training", "reason", "begin_ts", "last_ts", *values
        )
    )


def build_rows_from_series(
    series: DataFrame, grid: Grid = DEFAULT_GRID, *, training: bool
) -> DataFrame:
    """Checked rows from `parse_series`, keyed by file_name.

    A file holds its whole series, so this needs no shuffle and runs on streams as it is.
    """
    rows = _resample_files(_validate_series(series, grid, training), grid)
    return _build_validated_rows(rows, "file_name", grid, training)


def build_training_and_inference_rows(
    series: DataFrame, grid: Grid = DEFAULT_GRID
) -> list[DataFrame]:
    """`rows_from_series` for training and then for inference, from one reading of the files."""
    rows = materialize(
        _resample_files(_validate_series(series, grid, _EXPLODE_MODES), grid)
    )
    return [
        _build_validated_rows(
            rows.filter(f"is_training = {training}"), "file_name", grid, training
        )
        for training in (True, False)
    ]


def get_rejections_by_mode(series: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """file_name, mode and reason for each file that training or inference would refuse."""
    mode = "IF(is_training, 'training', 'inference') AS mode"
    refusals = _validate_series(series, grid, _EXPLODE_MODES).filter(
        "reason IS NOT NULL"
    )
    return refusals.selectExpr("file_name", mode, "reason")
