"""Skew-tolerant joins against lookup tables with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from growthcast.functions.sql import any_of, quoted
from growthcast.workspace import materialize

# Maximum row count for broadcasting a narrow lookup table.
MAX_BROADCAST_ROWS = 1_000_000
# Hot keys are salted into buckets of roughly this many rows.
HOT_KEY_ROW_THRESHOLD = 1_000_000


def key_rows() -> Column:
    """Return the per-key row count aggregate that `join_lookup` requires in its lookup table."""
    return count("*").alias("key_rows")


def broadcast_if_small(
    lookup: DataFrame, broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow table and add a broadcast hint if it has at most `broadcast_rows` rows."""
    lookup = materialize(lookup)
    return broadcast(lookup) if lookup.count() <= broadcast_rows else lookup


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_rows: int = MAX_BROADCAST_ROWS,
    hot_key_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Join `rows` to a narrow `lookup` that is unique on `keys` (inner, left, semi or anti).

    The lookup must include `key_rows`, the row count per key in `rows`. The aggregation that builds
    the lookup can compute this at no extra cost, so `rows` is scanned only once here. The lookup
    must contain every non-null hot key.

    A small lookup is broadcast to avoid shuffling `rows`. Otherwise hot keys are salted: their
    lookup entries are replicated, and their rows are distributed across the salt values.
    """
    keys = list(keys)
    lookup = materialize(lookup)
    if lookup.count() <= broadcast_rows:
        return rows.join(broadcast(lookup.drop("key_rows")), keys, how)

    hot_keys_df = lookup.filter(col("key_rows") > hot_key_rows)
    top_keys_df = hot_keys_df.orderBy(desc("key_rows"), *keys).limit(broadcast_rows)
    hot_key_salt_count = ceil(col("key_rows") / hot_key_rows).cast("int")
    salt_counts_df = broadcast(
        materialize(top_keys_df.select(*keys, hot_key_salt_count.alias("key_parts")))
    )

    salt_count = coalesce("key_parts", lit(1))
    partition_id = spark_partition_id()
    # Null join keys never match, so those rows can be spread across any partitions.
    has_null_key = expr(any_of(f"{quoted(key)} IS NULL" for key in keys))
    salted_df = rows.join(salt_counts_df, keys, "left").withColumn(
        "key_part",
        when(has_null_key, partition_id).otherwise(partition_id % salt_count),
    )
    replicated_df = lookup.join(salt_counts_df, keys, "left").withColumn(
        "key_part", explode(sequence(lit(0), salt_count - 1))
    )
    joined_df = salted_df.join(
        replicated_df.drop("key_rows", "key_parts"), [*keys, "key_part"], how
    )
    return joined_df.drop("key_part", "key_parts")
