"""Spline interpolation over entire series, solved block by block.

The curvatures of a spline at the points of a series are the solution of one tridiagonal system. The
SPIKE algorithm (Polizzi and Sameh, 2006) solves it exactly without collecting the whole series:

1. Each time block expresses its two boundary curvatures in terms of those just outside the block.
2. These six coefficients per block form a reduced per-series system for all boundary curvatures.
3. Given the curvatures on both sides, each block solves for its own curvatures independently.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from growthcast.functions.sql import quoted
from growthcast.operators.points import partition_by_block, with_block_neighbours
from growthcast.workspace import materialize

Batches = Iterator[pa.RecordBatch]

# Off-diagonal coefficients this small have no effect at double precision.
_NEGLIGIBLE_THRESHOLD = 1e-60
_EDGE_TERMS = [
    f"{edge}_{term}" for edge in ("head", "tail") for term in ("base", "left", "right")
]
_SEGMENT_SCHEMA = (
    "prev_ts BIGINT, prev_value DOUBLE, prev_curvature DOUBLE, "
    "ts BIGINT, value DOUBLE, curvature DOUBLE"
)


class _BlockBatch:
    """A batch of blocks flattened into arrays of time-ordered points and their neighbours."""

    def __init__(self, batch: pa.RecordBatch, method: str) -> None:
        self.batch = batch
        self.is_cubic = method == "cubic"
        block_sizes = batch["points"].value_lengths().to_numpy()
        self.block_no = np.repeat(np.arange(len(block_sizes)), block_sizes)
        self.tails = np.cumsum(block_sizes) - 1
        self.heads = self.tails - block_sizes + 1

        times, values = (
            np.asarray(field, float) for field in batch["points"].flatten().flatten()
        )
        sort_order = np.lexsort((times, self.block_no))
        self.times = self._around(times[sort_order], "ts")
        self.values = self._around(values[sort_order], "value")
        self.gaps = np.diff(self.times, axis=0)
        self.slope_change = np.diff(np.diff(self.values, axis=0) / self.gaps, axis=0)[0]

        # Only interior points have an equation. The first and last spline pieces each span two
        # segments, which determines the curvature at the endpoints.
        self.is_first = self.times[0] == self._per_point("begin_ts")
        self.is_last = self.times[2] == self._per_point("last_ts")
        too_short = self.is_cubic & self.is_first & self.is_last
        self.is_inner = ~np.isnan(self.gaps).any(axis=0) & ~too_short

    def _per_point(self, column: str) -> np.ndarray:
        return np.asarray(self.batch[column])[self.block_no]

    def _around(self, values: np.ndarray, name: str) -> np.ndarray:
        """Stack each point's previous, current and next value as three rows, NaN where missing."""
        stacked = np.stack([np.roll(values, 1), values, np.roll(values, -1)])
        stacked[0, self.heads] = np.asarray(self.batch[f"before_{name}"], float)
        stacked[2, self.tails] = np.asarray(self.batch[f"after_{name}"], float)
        return stacked

    def _equations(self) -> np.ndarray:
        """Build the continuity equations: lower * previous + current + upper * next = rhs."""
        prev_gap, next_gap = self.gaps
        lower = prev_gap * ~self.is_first
        upper = next_gap * ~self.is_last
        if self.is_cubic:
            diagonal = prev_gap + next_gap + lower + upper
            rhs = 6 * self.slope_change * (lower + upper) / (prev_gap + next_gap)
            lower = lower - next_gap * self.is_last
            upper = upper - prev_gap * self.is_first
        else:
            diagonal = 4 * (prev_gap + next_gap) - lower - upper
            rhs = 8 * self.slope_change
        return np.where(self.is_inner, np.stack([lower, upper, rhs]) / diagonal, 0.0)

    def _solve(self) -> np.ndarray:
        """Return the (base, left, right) coefficients of each point's curvature.

        A curvature equals base + left * (curvature before the block) + right * (curvature after).
        Cyclic reduction solves all blocks at once and is stable as they are diagonally dominant.
        """
        lower, upper, rhs = self._equations()
        terms = np.zeros((3, len(rhs)))
        terms[0] = rhs
        terms[1, self.heads], terms[2, self.tails] = (
            -lower[self.heads],
            -upper[self.tails],
        )
        lower[self.heads] = upper[self.tails] = 0.0

        stride = 1
        while max(np.abs(lower).max(), np.abs(upper).max()) > _NEGLIGIBLE_THRESHOLD:
            diagonal = (
                1.0 - lower * np.roll(upper, stride) - upper * np.roll(lower, -stride)
            )
            terms -= lower * np.roll(terms, stride, 1) + upper * np.roll(
                terms, -stride, 1
            )
            terms /= diagonal
            lower = -lower * np.roll(lower, stride) / diagonal
            upper = -upper * np.roll(upper, -stride) / diagonal
            stride *= 2
        return terms

    def edges(self, passthrough_cols: Sequence[str]) -> pa.RecordBatch:
        """Return the curvature coefficients at the first and last point of each block."""
        terms = self._solve()
        edge_terms = dict(
            zip(_EDGE_TERMS, [*terms[:, self.heads], *terms[:, self.tails]])
        )
        return pa.record_batch(
            {name: self.batch[name] for name in passthrough_cols} | edge_terms
        )

    def segments(self, passthrough_cols: Sequence[str]) -> Batches:
        """Yield the segment ending at each interior point, plus each series' final segment."""
        base, left, right = self._solve()
        before, after = (
            self._per_point(f"{side}_curvature") for side in ("before", "after")
        )
        curvatures = self._around(base + left * before + right * after, "curvature")
        for side, is_end in ((0, self.is_first), (2, self.is_last)):
            end_curvature = curvatures[1]
            if self.is_cubic:
                end_curvature = (
                    6 * self.slope_change / self.gaps.sum(0)
                    - end_curvature
                    - curvatures[2 - side]
                )
            curvatures[side, is_end] = end_curvature[is_end]

        for start, mask in ((0, self.is_inner), (1, self.is_inner & self.is_last)):
            columns = {
                name: self.batch[name].take(self.block_no[mask])
                for name in passthrough_cols
            }
            for prefix, row in (("prev_", start), ("", start + 1)):
                columns[f"{prefix}ts"] = self.times[row, mask].astype(np.int64)
                columns[f"{prefix}value"] = self.values[row, mask]
                columns[f"{prefix}curvature"] = curvatures[row, mask]
            yield pa.record_batch(columns)


def _solve_boundary_curvatures(series: pa.Array) -> pa.Array:
    """Solve each series' reduced system for the curvatures just before and after each block.

    A single sweep handles all series because the coefficients coupling adjacent series are 0.
    """
    edges = series.flatten()
    # Forward sweep: tail = p + q * (next head) and head = u + v * (next head).
    p, q, sweep = 0.0, 0.0, []
    for terms in zip(*(edges.field(name).to_numpy().tolist() for name in _EDGE_TERMS)):
        head_base, head_left, head_right, tail_base, tail_left, tail_right = terms
        u = (head_base + head_left * p) / (1 - head_left * q)
        v = head_right / (1 - head_left * q)
        sweep.append((p, q, u, v))
        p = tail_base + tail_left * (p + q * u)
        q = tail_right + tail_left * q * v

    next_head, boundaries = 0.0, []
    for p, q, u, v in reversed(sweep):
        head = u + v * next_head
        boundaries.append([p + q * head, next_head])
        next_head = head
    offsets = pa.array(np.append(0, np.cumsum(series.value_lengths())), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.array(boundaries[::-1], pa.list_(pa.float64()))
    )


def build_spline_segments(
    points: DataFrame, keys: Sequence[str], method: str
) -> DataFrame:
    """Return the segments of each series with the spline curvature at both endpoints.

    `quadratic` places knots midway between points and requires three points; `cubic` is the
    not-a-knot spline and requires four. Shorter series produce no segments.
    """
    block_keys = [*keys, "block"]
    extent_cols = [*keys, "begin_ts", "last_ts"]
    partitioned = partition_by_block(points, keys)
    grouped = partitioned.groupBy(*block_keys).agg(
        expr("collect_list(struct(ts, value)) AS points")
    )
    blocks = materialize(with_block_neighbours(grouped, partitioned, keys))

    def compute_edges(batches: Batches) -> Batches:
        return (_BlockBatch(batch, method).edges(block_keys) for batch in batches)

    def compute_segments(batches: Batches) -> Batches:
        return (
            segments
            for batch in batches
            for segments in _BlockBatch(batch, method).segments(extent_cols)
        )

    def build_schema(passthrough_cols: Sequence[str], *extra_fields: str) -> str:
        return ", ".join(
            [blocks.select(*passthrough_cols).schema.toDDL(), *extra_fields]
        )

    edge_struct = f"struct(block, {', '.join(_EDGE_TERMS)})"
    boundaries = (
        blocks.mapInArrow(
            compute_edges,
            build_schema(block_keys, *(f"{t} DOUBLE" for t in _EDGE_TERMS)),
        )
        .groupBy(*keys)
        .agg(expr(f"sort_array(collect_list({edge_struct})) AS edges"))
        .withColumn(
            "sides",
            arrow_udf(_solve_boundary_curvatures, "array<array<double>>")("edges"),
        )
        .selectExpr(
            *map(quoted, keys),
            "inline(arrays_zip(edges.block, sides)) AS (block, side)",
        )
        .selectExpr(
            "* EXCEPT (side)",
            "side[0] AS before_curvature",
            "side[1] AS after_curvature",
        )
    )
    return blocks.join(boundaries.hint("merge"), block_keys).mapInArrow(
        compute_segments, build_schema(extent_cols, _SEGMENT_SCHEMA)
    )
