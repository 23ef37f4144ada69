"""Exact chronological split into an earlier training set and a later test set.

No global sort or row numbering is needed. A selection algorithm finds the (time, key) pair of the
last training row, and each row is then assigned to a split by comparing it with that pair.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, lit, when

from growthcast.functions.sql import quoted
from growthcast.functions.times import to_epoch_seconds
from growthcast.operators.columns import require_columns
from growthcast.workspace import materialize

# Fraction of rows held out for testing, taken from the most recent.
TEST_FRACTION = 0.2

# Maximum number of keys to sort on a single node; also the sample size for choosing pivots.
_MAX_SORT_ROWS = 50_000


@dataclass(frozen=True)
class TrainTestSplit:
    """Rows labelled `train` or `test` in a split_name column, with the row count of each split."""

    rows: DataFrame
    train_rows: int
    test_rows: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split_name = 'train'").drop("split_name")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split_name = 'test'").drop("split_name")


def _is_at_or_before(time: Column, key: Column, pivot: Row) -> Column:
    return (time < pivot.time) | ((time == pivot.time) & (key <= pivot.key))


def _sample_pivots(
    keys: DataFrame, rank: int, count: int, sample_size: int, seed: int
) -> list[Row]:
    """Sample two pivots that bracket `rank` with high probability; none if the sample is empty."""
    sample = (
        keys.sample(sample_size / count, seed)
        .orderBy("time", "key")
        .limit(2 * sample_size)
        .toArrow()
    )
    if not len(sample):
        return []
    centre = rank / count * len(sample)
    margin = 2 * math.sqrt(len(sample))
    indices = [
        min(max(int(centre + sign * margin), 0), len(sample) - 1) for sign in (-1, 1)
    ]
    return [Row(**pivot) for pivot in sample.take(indices).to_pylist()]


def find_key_at_rank(
    keys: DataFrame, rank: int, count: int, sort_rows: int = _MAX_SORT_ROWS
) -> Row:
    """Return the row at zero-based `rank` among `count` rows in ascending (time, key) order.

    Sampled pivots divide the rows into buckets, exact counts identify the bucket containing the
    rank, and the search repeats on that bucket, which is about fifty times smaller. Sampling
    affects only the running time, never the result.
    """
    time, key = col("time"), col("key")
    iteration = 0
    while count > sort_rows:
        iteration += 1
        pivots = _sample_pivots(keys, rank, count, sort_rows, iteration)
        # Even buckets are the open ranges around the pivots; odd buckets hold rows equal to a pivot.
        bucket = lit(2 * len(pivots))
        for i, pivot in reversed(list(enumerate(pivots))):
            is_pivot = (time == pivot.time) & (key == pivot.key)
            bucket = (
                when(is_pivot, 2 * i + 1)
                .when(_is_at_or_before(time, key, pivot), 2 * i)
                .otherwise(bucket)
            )
        for bucket_id, count in sorted(keys.groupBy(bucket).count().collect()):
            if rank < count:
                break
            rank -= count
        if bucket_id % 2:
            return pivots[bucket_id // 2]
        keys = materialize(keys.filter(bucket == bucket_id).hint("rebalance"))
    return keys.orderBy("time", "key").offset(rank).first()


def _validate_test_fraction(test_share: float) -> None:
    if not 0 < test_share < 1:
        raise ValueError(
            f"The test share must lie strictly between 0 and 1, not {test_share}"
        )


def _split_by_time(
    frame: DataFrame, key_col: str, time_col: str, get_train_size: Callable[[int], int]
) -> TrainTestSplit:
    require_columns(frame, [time_col, key_col])
    time = expr(to_epoch_seconds(frame, time_col))
    key = expr(quoted(key_col))
    valid_rows = frame.filter(time.isNotNull())
    keys = materialize(valid_rows.select(time.alias("time"), key.alias("key")))
    count = keys.count()
    train_count = get_train_size(count)
    is_train = lit(False)
    if train_count > 0:
        is_train = _is_at_or_before(
            time, key, find_key_at_rank(keys, train_count - 1, count)
        )
    rows = valid_rows.withColumn(
        "split_name", when(is_train, "train").otherwise("test")
    )
    return TrainTestSplit(rows, train_count, count - train_count)


def split_by_time(
    frame: DataFrame,
    test_share: float = TEST_FRACTION,
    key: str = "video_id",
    time_col: str = "ts",
    allow_empty: bool = False,
) -> TrainTestSplit:
    """Assign the first floor(n * (1 - test_share)) rows by (time, key) to train, the rest to test.

    `key` must be unique and non-null. Rows with a missing or unparseable timestamp are dropped.
    Raises ValueError if either split is empty, unless `allow_empty` is set.
    """
    _validate_test_fraction(test_share)
    split = _split_by_time(
        frame, key, time_col, lambda n: math.floor(n * (1 - test_share))
    )
    if not allow_empty and not (split.train_rows and split.test_rows):
        valid_count = split.train_rows + split.test_rows
        raise ValueError(
            f"{valid_count} usable rows are too few for both a train and a test side"
        )
    return split


def hold_out_latest(
    frame: DataFrame,
    test_share: float = TEST_FRACTION,
    key: str = "video_id",
    time_col: str = "ts",
) -> TrainTestSplit:
    """Like `split_by_time`, but hold out the last ceil(n * test_share) rows; allow empty splits."""
    _validate_test_fraction(test_share)
    return _split_by_time(frame, key, time_col, lambda n: n - math.ceil(n * test_share))
