"""Pack many small records into a few binary values to reduce shuffle overhead.

One Spark row per n-gram would cost several times the size of the n-gram itself. Each binary payload
(a *parcel*) holds all of one batch's fixed-width records for one destination.
"""

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from growthcast.llm.arrays import lengths_to_offsets
from growthcast.session import get_shuffle_partitions


def pack(records: np.ndarray, lengths: np.ndarray | list[int]) -> pa.BinaryArray:
    """Serialize consecutive slices of `records` with the given lengths, one binary value each."""
    offsets = pa.array(lengths_to_offsets(lengths) * records.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def unpack(
    payloads: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize non-null binary or string values into records and a record count per value."""
    payloads = payloads.cast(pa.large_binary())
    if isinstance(payloads, pa.ChunkedArray):
        payloads = payloads.combine_chunks()
    if not len(payloads):
        return np.empty(0, dtype), np.empty(0, np.int64)
    _, offsets, data = payloads.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(payloads) + 1, 8 * payloads.offset)
    records = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype)
    return records, np.diff(offsets) // records.itemsize


def make_records(dtype: DTypeLike, **fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def group_by_address(df: DataFrame, address_col: str) -> GroupedData:
    """Repartition and group rows by a zero-based destination address.

    Addresses are assigned to partitions round-robin. There are often about as many addresses as
    partitions, so hash partitioning would leave some tasks idle and give others four times the load.
    """
    casted_df = df.withColumn(address_col, col(address_col).cast("int"))
    return casted_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), address_col
    ).groupBy(address_col)
