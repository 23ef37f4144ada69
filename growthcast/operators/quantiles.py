"""Compute quantiles for multiple columns at once.

Spark's exact `percentile` holds all of a column's distinct values in one task. Instead,
`compute_exact_quantiles` builds a histogram and subdivides the few buckets that contain a target
rank until each rank resolves to one value. Only counts are shuffled, and each additional scan
narrows the search about 65,000-fold, so two to four scans are enough at any data size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from growthcast.frames import coalesce_for_aggregation, create_local_df
from growthcast.functions.sql import any_of, double
from growthcast.operators.columns import unpivot_columns

_BUCKETS_PER_SCAN = 2**16
# Log-scale buckets, about 1% wide, work without knowing a column's range in advance.
_LOG_BUCKET = "signum(value) * floor((ln(abs(value)) + 750) * 100)"
_RANGE_SCHEMA = "column_no INT, total BIGINT, skipped BIGINT, inside BIGINT, start DOUBLE, stop DOUBLE"


@dataclass(frozen=True)
class Quantiles:
    """A column's count of finite values and its quantiles (empty if the count is zero)."""

    count: int = 0
    values: tuple[float, ...] = ()


def _collect_rank_buckets(
    bucketed_df: DataFrame, total_expr: str, probabilities: Sequence[float]
) -> list[Row]:
    """Count values per bucket and collect the buckets containing a rank needed for any quantile."""
    histogram_df = bucketed_df.groupBy(
        *(column for column in bucketed_df.columns if column != "value")
    ).agg(
        expr("count(*) AS size"), expr("min(value) AS low"), expr("max(value) AS high")
    )
    cumulative_count = "sum(size) OVER (PARTITION BY column_no, skipped ORDER BY low)"
    positions = [f"{double(p)} * (total - 1)" for p in probabilities]
    return (
        histogram_df.selectExpr(
            "column_no",
            f"{total_expr} AS total",
            f"skipped + {cumulative_count} - size AS below",
            *("size", "low", "high"),
        )
        .filter(
            any_of(
                f"below <= ceil({p}) AND floor({p}) < below + size" for p in positions
            )
        )
        .collect()
    )


def _get_value_at_rank(bucket: Row, rank: int) -> float | None:
    """Return the value at `rank` if the bucket's min and max determine it, otherwise None."""
    if rank == bucket.below or bucket.low == bucket.high:
        return bucket.low
    return bucket.high if rank == bucket.below + bucket.size - 1 else None


def compute_exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    buckets_per_scan: int = _BUCKETS_PER_SCAN,
) -> dict[str, Quantiles]:
    """Compute quantiles of each column's finite values, interpolating linearly at p * (n - 1)."""
    values_df = unpivot_columns(df, columns).filter("value IS NOT NULL")
    coarse_df = values_df.selectExpr("*", "0L AS skipped", f"{_LOG_BUCKET} AS bucket")
    buckets = _collect_rank_buckets(
        coarse_df, "sum(size) OVER (PARTITION BY column_no, skipped)", probabilities
    )
    totals = {bucket.column_no: bucket.total for bucket in buckets}

    values_by_rank: dict[tuple[int, int], float] = {}
    while True:
        unresolved_buckets = set()
        for bucket in buckets:
            positions = [p * (bucket.total - 1) for p in probabilities]
            for rank in {
                round_fn(p) for p in positions for round_fn in (math.floor, math.ceil)
            }:
                if bucket.below <= rank < bucket.below + bucket.size:
                    value = values_by_rank[bucket.column_no, rank] = _get_value_at_rank(
                        bucket, rank
                    )
                    if value is None:
                        unresolved_buckets.add(bucket)
        if not unresolved_buckets:
            break
        ranges_df = create_local_df(df.sparkSession, unresolved_buckets, _RANGE_SCHEMA)
        sub_bucket_expr = (
            f"floor((value - start) / (stop - start) * {buckets_per_scan})"
        )
        refined_df = (
            values_df.join(broadcast(ranges_df), "column_no")
            .filter("value >= start AND value <= stop")
            .selectExpr(
                *("column_no", "value", "total", "skipped"),
                f"IF(inside <= {buckets_per_scan}, value, {sub_bucket_expr}) AS bucket",
            )
        )
        buckets = _collect_rank_buckets(refined_df, "total", probabilities)

    def interpolate_quantile(column_no: int, probability: float) -> float:
        position = probability * (totals[column_no] - 1)
        low, high = (
            values_by_rank[column_no, round_fn(position)]
            for round_fn in (math.floor, math.ceil)
        )
        return low + (high - low) * (position - math.floor(position))

    quantiles_by_column = {
        columns[column_no]: Quantiles(
            total, tuple(interpolate_quantile(column_no, p) for p in probabilities)
        )
        for column_no, total in totals.items()
    }
    return {column: quantiles_by_column.get(column, Quantiles()) for column in columns}


def compute_approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    relative_error: float,
) -> dict[str, Quantiles]:
    """Estimate quantiles in one scan, with a rank error of at most `relative_error` * n."""
    probabilities_sql = ", ".join(map(double, probabilities))
    percentile_expr = f"percentile_approx(value, array({probabilities_sql}), {math.ceil(1 / relative_error)})"
    rows = (
        unpivot_columns(coalesce_for_aggregation(df), columns)
        .filter("value IS NOT NULL")
        .groupBy("column_no")
        .agg(expr("count(*) AS total"), expr(f"{percentile_expr} AS estimates"))
        .collect()
    )
    quantiles_by_column = {
        columns[row.column_no]: Quantiles(row.total, tuple(row.estimates))
        for row in rows
    }
    return {column: quantiles_by_column.get(column, Quantiles()) for column in columns}
