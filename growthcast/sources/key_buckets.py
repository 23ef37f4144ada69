"""A hash-bucketed Parquet layout that supports point lookups without a full scan.

Lookups are pruned at two levels. The key's hash selects its *bucket*, a single file of bounded
size, and the bucket count scales with the row count. Within a file, each small row group has a
Bloom filter on its keys. A lookup thus reads about one row group per key, whatever the data size.

When there are too many keys to push down as a filter, they are shuffled to their buckets instead.
Files are sorted, so footer statistics find the same row groups without collecting to the driver.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    collect_set,
    concat,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from growthcast.frames import create_local_df, union_all
from growthcast.functions.sql import quoted, text
from growthcast.operators.joins import MAX_BROADCAST_ROWS
from growthcast.session import get_shuffle_partitions
from growthcast.sources.filesystem import list_names, read_text, write_text
from growthcast.sources.row_groups import is_arrow_readable, fetch_rows
from growthcast.workspace import materialize

BUCKET = "key_bucket"
# Maximum number of keys to probe against the Bloom filters. Larger sets are shuffled by bucket.
LISTED_KEYS = 50_000

# A scan probes every row group with all of its keys, so large key sets are split across scans.
_SCAN_KEYS = 512
_MAX_SCANS = 16
# If the keys may hit more than this fraction of the row groups, a fetch has little left to prune.
_FETCHED_SHARE = 0.5
_LAYOUT_FILE = "_layout.json"
# With so many probes, the false positive rate must be very low. This costs 16 bytes per key.
_FALSE_ALARMS = 1e-9


@dataclass(frozen=True)
class BucketSizing:
    """Approximate row limits per bucket and per row group. The defaults suit rows of about 1 KB."""

    bucket_rows: int = 32_768
    group_rows: int = 128

    def __post_init__(self) -> None:
        if min(self.bucket_rows, self.group_rows) < 1:
            raise ValueError("Buckets and row groups need at least one row")

    def buckets(self, rows: int) -> int:
        """Return a power-of-two bucket count, so bucket IDs map to smaller counts by modulo."""
        return _next_power_of_two(rows / self.bucket_rows)


def _next_power_of_two(value: float) -> int:
    return 2 ** max(math.ceil(value) - 1, 0).bit_length()


def _bucket_id(keys: Sequence[str], buckets: int) -> Column:
    return pmod(xxhash64(*map(quoted, keys)), lit(buckets)).cast("int")


def _supports_row_group_pruning(keys_df: DataFrame) -> bool:
    """Return whether the type of the first key column supports row group pruning."""
    return isinstance(keys_df.schema[0].dataType, (IntegralType, StringType))


@dataclass(frozen=True)
class Lookup:
    """Distinct lookup `keys` and their `buckets`, which map to SQL key literals if `are_listed`."""

    keys: DataFrame
    buckets: Mapping[int, Sequence[str]]
    are_listed: bool
    count: int

    @classmethod
    def of(cls, requested_df: DataFrame, buckets: int) -> "Lookup":
        """Build a lookup of the requested keys for folders with at most `buckets` buckets."""
        keys_df = materialize(requested_df.dropna().distinct())
        first_key = requested_df.schema[0]
        count = keys_df.count()
        is_string = isinstance(first_key.dataType, StringType)
        can_push_down = count <= LISTED_KEYS and _supports_row_group_pruning(keys_df)
        values_expr = collect_set(quoted(first_key.name)) if can_push_down else array()
        bucket_keys = (
            keys_df.groupBy(_bucket_id(keys_df.columns, buckets))
            .agg(values_expr)
            .collect()
        )
        literals = {
            bucket: list(map(text if is_string else str, values))
            for bucket, values in bucket_keys
        }
        keys_df = broadcast(keys_df) if count <= MAX_BROADCAST_ROWS else keys_df
        return cls(keys_df, literals, can_push_down, count)

    def scans(self, buckets: int) -> Iterator[tuple[set[int], str]]:
        """Yield the bucket IDs and filter for each scan of a folder. Bucket sets are disjoint."""
        target_scans = _next_power_of_two(
            sum(map(len, self.buckets.values())) / _SCAN_KEYS
        )
        buckets_by_scan = defaultdict(list)
        for bucket in self.buckets:
            buckets_by_scan[bucket % min(target_scans, _MAX_SCANS, buckets)].append(
                bucket
            )
        for bucket_ids in buckets_by_scan.values():
            in_list = ", ".join(
                literal for bucket in bucket_ids for literal in self.buckets[bucket]
            )
            condition = f"{quoted(self.keys.columns[0])} IN ({in_list})"
            yield {bucket % buckets for bucket in bucket_ids}, (
                condition if self.are_listed else "true"
            )


@dataclass(frozen=True)
class KeyBuckets:
    """A bucketed folder: an upper bound on `rows`, the number of `buckets` and the `empty` ones.

    A folder without layout metadata has 0 buckets and is fully scanned. `group_rows` is 0 if unknown.
    """

    path: str
    rows: int = 0
    buckets: int = 0
    empty: Sequence[int] = ()
    group_rows: int = 0

    @classmethod
    def write(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        path: str,
        sizing: BucketSizing,
        rows: int = 0,
    ) -> "KeyBuckets":
        """Write a new folder. Without an upper bound on `rows`, materialize and count `df` first."""
        spark = df.sparkSession
        if not rows:
            df = materialize(df)
            rows = df.count()
        buckets = sizing.buckets(rows)
        options = {
            "parquet.block.row.count.limit": sizing.group_rows,
            f"parquet.bloom.filter.enabled#{keys[0]}": True,
            f"parquet.bloom.filter.expected.ndv#{keys[0]}": min(
                sizing.group_rows, max(rows, 1)
            ),
            f"parquet.bloom.filter.fpp#{keys[0]}": _FALSE_ALARMS,
        }
        bucketed_df = df.withColumn(BUCKET, _bucket_id(keys, buckets))
        partitioned_df = bucketed_df.repartitionById(
            min(buckets, get_shuffle_partitions(spark)), BUCKET
        )
        sorted_df = partitioned_df.sortWithinPartitions(BUCKET, *map(quoted, keys))
        sorted_df.write.options(**options).partitionBy(BUCKET).parquet(path)

        written = set(list_names(spark, path))
        empty = [
            bucket for bucket in range(buckets) if f"{BUCKET}={bucket}" not in written
        ]
        layout = {
            "rows": rows,
            "buckets": buckets,
            "empty": empty,
            "group_rows": sizing.group_rows,
        }
        write_text(spark, f"{path}/{_LAYOUT_FILE}", json.dumps(layout))
        return cls(path, **layout)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyBuckets":
        return cls(
            path, **json.loads(read_text(spark, f"{path}/{_LAYOUT_FILE}") or "{}")
        )

    def scan(
        self, spark: SparkSession, columns: str, lookup: Lookup | None = None
    ) -> DataFrame:
        """Read `columns` for all rows, or for a superset of the rows that match `lookup`.

        Only the lookup's buckets are listed, so planning time doesn't grow with the folder size.
        """
        if (
            lookup
            and self._is_worth_fetching(lookup)
            and is_arrow_readable(spark, self.path)
        ):
            return self._fetch(columns, lookup.keys)
        buckets = max(self.buckets, 1)
        scan_specs = lookup.scans(buckets) if lookup else [(range(buckets), "true")]
        scans = [
            spark.read.schema(columns).parquet(*paths).drop(BUCKET).filter(condition)
            for bucket_ids, condition in scan_specs
            if (paths := self._paths(bucket_ids))
        ]
        return union_all(scans or [create_local_df(spark, [], columns)])

    def _is_worth_fetching(self, lookup: Lookup) -> bool:
        is_selective = 0 < lookup.count * self.group_rows <= _FETCHED_SHARE * self.rows
        return (
            is_selective
            and not lookup.are_listed
            and _supports_row_group_pruning(lookup.keys)
        )

    def _fetch(self, columns: str, keys_df: DataFrame) -> DataFrame:
        bucket = _bucket_id(keys_df.columns, self.buckets)
        first_key = keys_df.columns[0]
        folder = concat(lit(f"{BUCKET}="), bucket.cast("string"))
        requested_df = keys_df.filter(~bucket.isin(*self.empty)).select(
            folder, quoted(first_key)
        )
        # Deduplicate, since composite keys may share the value of their first column.
        distinct_df = (
            requested_df.distinct() if len(keys_df.columns) > 1 else requested_df
        )
        return fetch_rows(distinct_df, self.path, first_key, columns)

    def _paths(self, buckets: Iterable[int]) -> list[str]:
        non_empty = sorted(set(buckets).difference(self.empty))
        is_full_scan = non_empty and len(non_empty) >= self.buckets - len(self.empty)
        return (
            [self.path]
            if is_full_scan
            else [f"{self.path}/{BUCKET}={bucket}" for bucket in non_empty]
        )
