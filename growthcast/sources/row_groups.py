"""Look up rows by key in sorted Parquet files using row group pruning.

Predicate pushdown can only skip row groups using literals in the query plan, which limits the
number of keys. Here the keys stay in a DataFrame. Each is shuffled to the task that reads its
directory, and that task reads only row groups whose min/max statistics cover one of its keys.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from growthcast.session import get_shuffle_partitions
from growthcast.sources.filesystem import resolve_arrow_path, to_uri

_KEYS_AT_ONCE = 2**16
_GROUPS_AT_ONCE = 32


def is_arrow_readable(spark: SparkSession, root: str) -> bool:
    """Check whether Arrow supports the filesystem of `root`. Some are readable only by Spark."""
    try:
        resolve_arrow_path(to_uri(spark, root))
    except (pa.ArrowException, OSError):
        return False
    return True


def prune_row_groups(footer: pq.FileMetaData, column: str, keys: Sequence) -> list[int]:
    """Return row groups that may contain any of the sorted `keys` or lack min/max statistics."""
    column_index = [field.path for field in footer.schema].index(column)

    def may_contain_keys(group_index: int) -> bool:
        stats = footer.row_group(group_index).column(column_index).statistics
        if stats is None or not stats.has_min_max:
            return True
        return bisect_left(keys, stats.min) < bisect_right(keys, stats.max)

    return list(filter(may_contain_keys, range(footer.num_row_groups)))


def fetch_rows(keys_df: DataFrame, root: str, column: str, columns: str) -> DataFrame:
    """Read `columns` (a DDL schema) from the rows under `root` whose `column` matches a key.

    `keys_df` holds distinct pairs of a subdirectory, which must exist, and an integer or string key.
    """
    schema = StructType.fromDDL(columns)
    uri = to_uri(keys_df.sparkSession, root)
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_arrow_path(uri)
        pairs = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
        for folder, folder_pairs in groupby(pairs, itemgetter(0)):
            for keys in batched(map(itemgetter(1), folder_pairs), _KEYS_AT_ONCE):
                for table in _read_matching_rows(
                    filesystem, f"{base_path}/{folder}", column, sorted(keys)
                ):
                    yield from table.select(schema.names).cast(
                        arrow_schema
                    ).to_batches()

    # Fix the partition count, since the size of the keys doesn't reflect the cost of the reads.
    partitioned_df = keys_df.toDF("folder", "key").repartition(
        get_shuffle_partitions(keys_df.sparkSession), "folder"
    )
    return partitioned_df.sortWithinPartitions("folder", "key").mapInArrow(
        fetch_partition, schema
    )


def _read_matching_rows(
    filesystem: FileSystem, folder: str, column: str, keys: Sequence
) -> Iterator[pa.Table]:
    for entry in filesystem.get_file_info(FileSelector(folder)):
        if entry.base_name.startswith(("_", ".")):
            continue
        with filesystem.open_input_file(entry.path) as source:
            file = pq.ParquetFile(
                source, pre_buffer=True, coerce_int96_timestamp_unit="us"
            )
            for row_groups in batched(
                prune_row_groups(file.metadata, column, keys), _GROUPS_AT_ONCE
            ):
                table = file.read_row_groups(row_groups, use_threads=False)
                is_match = pc.is_in(table[column], pa.array(keys, table[column].type))
                yield table.filter(is_match).combine_chunks()
