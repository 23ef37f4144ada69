"""Deduplicate readings to one point per second and add each point's previous and next points.

A single series may hold a large share of all readings, so to avoid skew no step processes a whole
series in one task. Readings are first aggregated per second, which Spark does map-side before the
shuffle. Points are then sorted within time blocks, limiting each window to `BLOCK_SEC` rows.
Neighbours across block boundaries come from a summary table with one row per block.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthcast.functions.sql import over, quoted
from growthcast.functions.times import to_epoch_seconds
from growthcast.grid import WEEK_SEC
from growthcast.operators.columns import require_columns, finite_value_exprs

BLOCK_SEC = 2 * WEEK_SEC


def time_block_expr(ts_expr: str) -> str:
    """Build SQL for the time block of a timestamp in seconds. Null timestamps map to block 0."""
    return f"coalesce(floor({ts_expr} / {BLOCK_SEC}), 0)"


def to_readings(
    df: DataFrame, key: str, time_col: str, counters: Sequence[str] = ("views",)
) -> DataFrame:
    """Convert to the series operators' input schema: the key, ts (epoch seconds) and counters."""
    require_columns(df, [key, time_col, *counters])
    counter_exprs = zip(finite_value_exprs(df, counters), counters)
    return df.selectExpr(
        quoted(key),
        f"{to_epoch_seconds(df, time_col)} AS ts",
        *(f"{expr} AS {quoted(counter)}" for expr, counter in counter_exprs),
    )


def deduplicate_per_second(
    readings: DataFrame, key: str, counters: Sequence[str]
) -> DataFrame:
    """Return one row per key and non-null ts, with the maximum of each counter."""
    max_exprs = (F.expr(f"double(max({quoted(c)})) AS {quoted(c)}") for c in counters)
    return readings.filter("ts IS NOT NULL").groupBy(key, "ts").agg(*max_exprs)


def to_points(readings: DataFrame, key: str, counter: str = "views") -> DataFrame:
    """Return the key, ts and value: the per-second maximum of a counter's non-null readings."""
    non_null_df = readings.filter(f"{quoted(counter)} IS NOT NULL")
    return deduplicate_per_second(non_null_df, key, [counter]).withColumnRenamed(
        counter, "value"
    )


def partition_by_block(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add block and repartition by series and block. No-op if block exists, as in stored points."""
    if "block" in points.columns:
        return points
    return points.selectExpr("*", f"{time_block_expr('ts')} AS block").repartition(
        *keys, "block"
    )


def with_block_neighbours(
    df: DataFrame, partitioned_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join the boundary points of neighbouring blocks to rows derived from `partition_by_block`.

    Adds the series' nearest point on each side of the block as before_ts, before_value, after_ts
    and after_value (null at the ends of the series), and its time range as begin_ts and last_ts.
    """
    boundaries_df = partitioned_df.groupBy(*keys, "block").agg(
        F.expr("min(ts) AS head_ts"),
        F.expr("min_by(value, ts) AS head_value"),
        F.expr("max(ts) AS tail_ts"),
        F.expr("max_by(value, ts) AS tail_value"),
    )
    series_window = over(keys, "block")
    full_series_window = over(
        keys, "block", "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    block_neighbours_df = boundaries_df.selectExpr(
        *map(quoted, keys),
        "block",
        f"lag(tail_ts) {series_window} AS before_ts",
        f"lag(tail_value) {series_window} AS before_value",
        f"lead(head_ts) {series_window} AS after_ts",
        f"lead(head_value) {series_window} AS after_value",
        f"min(head_ts) {full_series_window} AS begin_ts",
        f"max(tail_ts) {full_series_window} AS last_ts",
    )
    # `df` is already partitioned for a sort-merge join, so only the block summary is shuffled.
    return df.join(block_neighbours_df.hint("merge"), [*keys, "block"])


def with_neighbours(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each point's previous and next points and the time range of its series.

    Returns the keys, ts and value, then prev_ts, prev_value, next_ts and next_value (null at the
    ends of a series), and begin_ts and last_ts.
    """
    partitioned_df = partition_by_block(points, keys)
    block_window = over([*keys, "block"], "ts")
    neighbours_df = partitioned_df.selectExpr(
        "*",
        f"lag(ts) {block_window} AS prev_ts",
        f"lag(value) {block_window} AS prev_value",
        f"lead(ts) {block_window} AS next_ts",
        f"lead(value) {block_window} AS next_value",
    )
    return with_block_neighbours(neighbours_df, partitioned_df, keys).selectExpr(
        *map(quoted, keys),
        "ts",
        "value",
        "coalesce(prev_ts, before_ts) AS prev_ts",
        "coalesce(prev_value, before_value) AS prev_value",
        "coalesce(next_ts, after_ts) AS next_ts",
        "coalesce(next_value, after_value) AS next_value",
        "begin_ts",
        "last_ts",
    )
