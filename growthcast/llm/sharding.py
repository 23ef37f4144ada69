"""Deal records to weighted shards by rendezvous hashing, with built-in functions only.

Every shard bids `weight / -ln(u)` for a record, where u is a hash of the record's key and the
shard's number, and the highest bid wins (Schindelhauer and Schomaker, 2005). So shards fill in
proportion to their weights. No bid depends on the other shards: a new or heavier shard takes
records only into itself, and a retired one gives up only its own.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    floor,
    lit,
    log,
    row_number,
    struct,
    transform,
)

from growthcast.llm.columns import hash_uniform, unique_column_name
from growthcast.session import get_shuffle_partitions

_RANGES_PER_TASK = 8


def shard_for_key(key_col: str, weights: Sequence[float], seed: int = 0) -> Column:
    """The shard that wins the key. `weights[i]` belongs to shard i, and 0 retires it.

    Keys are hashed as text, so widening their type moves nothing. Null is a key like any other.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive"
        )
    key = col(key_col).cast("string")

    def bid(weight: Column, shard: Column) -> Column:
        price = weight / -log(hash_uniform(key, shard, lit(seed)))
        return struct(price.alias("price"), shard.alias("shard"))

    return array_max(transform(lit([float(weight) for weight in weights]), bid))[
        "shard"
    ]


def assign_shards(
    rows: DataFrame,
    weights: Sequence[float],
    key_col: str = "doc_id",
    id_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Every row with its `shard`, and its `slot` there: 0, 1, 2 and so on, in a shuffled order.

    Rows with equal keys share a shard. Slots follow a hash of the id, whatever the partitioning.
    They are numbered in many ranges of that hash at once, so no task sorts a whole shard or key.

    Null keys and ids are placed like others, repeated rows get neighbouring slots, and no rows
    give no rows. Columns already named `shard` or `slot` are replaced; all others pass through.
    `rows` is read twice, the first time only for its key and id.
    """
    ranges = math.ceil(
        _RANGES_PER_TASK * get_shuffle_partitions(rows.sparkSession) / len(weights)
    )
    position = hash_uniform(lit(seed), col(id_col).cast("string"))
    cell = unique_column_name(rows, "cell")
    before = unique_column_name(rows, "before")
    shard = shard_for_key(key_col, weights, seed).alias("shard")
    placed = rows.withColumn(
        cell, struct(shard, floor(position * ranges).alias("range"))
    )

    # One row for each shard and range, however many records there are.
    in_shard = Window.partitionBy(f"{cell}.shard").orderBy(f"{cell}.range")
    earlier = F.sum("count").over(in_shard) - col("count")
    offsets = placed.groupBy(cell).count().select(cell, earlier.alias(before))

    slot = col(before) + row_number().over(
        Window.partitionBy(cell).orderBy(position, id_col)
    )
    numbered = placed.join(broadcast(offsets), cell)
    return numbered.withColumns({"shard": col(cell).shard, "slot": slot - 1}).drop(
        cell, before
    )


def write_shards(
    assigned: DataFrame, folder: str, rows_per_task: int = 100_000
) -> None:
    """Write the result of `assign_shards` as Parquet under `folder/shard=N`, which must be new."""
    stretch = floor(col("slot") / rows_per_task)
    ordered = assigned.repartition("shard", stretch).sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)
