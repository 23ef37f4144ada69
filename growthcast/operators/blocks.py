"""Aggregate numeric rows with NumPy, for summaries that are matrices rather than scalars."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from growthcast.functions.sql import quoted

Summary = TypeVar("Summary")
Batches = Iterable[pa.RecordBatch]

_FAN_IN = 64
_SUMMARY_SCHEMA = "summary BINARY"


def as_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` in order and cast them to double, as input for `reduce_blocks`."""
    return df.selectExpr(
        *(f"double({quoted(c)}) AS c{i}" for i, c in enumerate(columns))
    )


def to_block(columns: Sequence[pa.Array]) -> np.ndarray:
    """Convert Arrow columns to a NumPy array of shape (rows, columns), with NaN for nulls."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], float
    ).T


def reduce_blocks(
    doubles_df: DataFrame,
    summarise: Callable[[np.ndarray], Summary],
    merge: Callable[[Summary, Summary], Summary],
    fan_in: int = _FAN_IN,
) -> Summary | None:
    """Summarise each Arrow batch and merge the results. Return None for empty input.

    Summaries consist of tuples, dicts and arrays, and their size must not grow with the row count.
    Each task merges its own batches, then the partial results are combined in a tree reduction so
    that each process receives at most about `fan_in` of them.
    """

    def merge_all(summaries: Iterable[Summary]) -> Summary | None:
        acc = None
        for summary in summaries:
            acc = summary if acc is None else merge(acc, summary)
        return acc

    def serialise(summary: Summary | None) -> Iterator[pa.RecordBatch]:
        if summary is not None:
            yield pa.record_batch({"summary": [pickle.dumps(summary)]})

    def reduce_rows(batches: Batches) -> Summary | None:
        return merge_all(
            summarise(to_block(batch.columns)) for batch in batches if batch.num_rows
        )

    def reduce_partials(batches: Batches) -> Summary | None:
        return merge_all(
            pickle.loads(blob.as_py()) for batch in batches for blob in batch["summary"]
        )

    partitions = doubles_df.rdd.getNumPartitions()
    partials = doubles_df.mapInArrow(
        lambda batches: serialise(reduce_rows(batches)), _SUMMARY_SCHEMA
    )
    while partitions > fan_in:
        partitions = math.ceil(partitions / fan_in)
        partials = partials.repartition(partitions).mapInArrow(
            lambda b: serialise(reduce_partials(b)), _SUMMARY_SCHEMA
        )
    return merge_all(pickle.loads(row.summary) for row in partials.collect())
