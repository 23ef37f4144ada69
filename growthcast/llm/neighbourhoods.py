"""Blocking for a similarity join: co-locate all candidate pairs, and few other pairs.

Two rows are candidates if they share a prefix column and have similar sizes. One group per column
would replicate a row hundreds of times, and transitively merging overlapping groups would chain
unrelated texts together through quoted passages. Groups are therefore merged by one hop only: each
column selects one of its rows as *anchor*, and a *neighbourhood* holds the rows of all columns with
the same anchor. All of them are candidates of that row, so the work scales with the candidates.

The row with the longest prefix becomes the anchor. Near-duplicates then mostly share a primary
neighbourhood (`home`), and their other neighbourhoods are dropped if it already covers every pair.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    count,
    least,
    lit,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from growthcast.llm.arrays import (
    mix,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from growthcast.llm.columns import with_group_minimum, with_group_aggregates
from growthcast.llm.incidence import ENTRY_DTYPE
from growthcast.llm.parcels import unpack
from growthcast.llm.texts import Batches, text_slices
from growthcast.workspace import materialize

_HASH_BITS = 48


def assign_neighbourhoods(classes: DataFrame, threshold: Fraction) -> DataFrame:
    """Replicate each row per assigned `neighbourhood`, listing its preceding ones in `earlier`.

    `classes` has twins, size, prefix and entries. Every candidate pair shares a neighbourhood.
    """

    def explode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _explode_prefixes(batch[rows], threshold)
                for rows in text_slices(batch["entries"])
            )

    ranked = classes.withColumn("rank", _prefix_rank())
    projected = ranked.select("rank", "size", "prefix", "entries")
    prefixes = materialize(
        projected.mapInArrow(explode_batches, "place BIGINT, rank BIGINT")
    )
    anchored = with_group_minimum(prefixes, "place", "rank", "anchor")
    memberships = _collect_anchors(anchored).selectExpr(
        "rank", "tour[0] AS home", "explode(tour) AS anchor"
    )

    # Keep an anchor's own `home`, so the first neighbourhood that two rows share is never dropped.
    is_redundant = (F.min("home") == F.max("home")) & bool_and(
        col("home") != col("anchor")
    )
    is_needed = (F.sum("rows") > 1) & ~is_redundant
    with_counts = memberships.join(
        ranked.groupBy("rank").agg(count("*").alias("rows")), "rank"
    )
    flagged = with_group_aggregates(
        materialize(with_counts), "anchor", "rank", is_needed=is_needed
    )
    assigned = materialize(
        ranked.join(_collect_anchors(flagged.filter("is_needed")), "rank")
    )
    exploded = assigned.selectExpr("*", "posexplode(tour) AS (stop, neighbourhood)")
    return exploded.selectExpr(
        *classes.columns, "neighbourhood", "slice(tour, 1, stop) AS earlier"
    )


def _prefix_rank() -> Column:
    """Rank by descending prefix length, then by hash. Ties only cause extra replication."""
    length = least("prefix", lit(2 ** (62 - _HASH_BITS)))
    return (
        shiftrightunsigned(xxhash64("twins"), 64 - _HASH_BITS) - length * 2**_HASH_BITS
    )


def _collect_anchors(memberships: DataFrame) -> DataFrame:
    return memberships.groupBy("rank").agg(
        sort_array(collect_set("anchor")).alias("tour")
    )


def _explode_prefixes(batch: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch:
    """Emit each row's `rank` once per blocking key (`place`): a prefix column and a size band.

    Bands start at powers of 4. A row is also assigned to the bands of all smaller sizes that could
    match it, so every candidate pair shares a band.
    """
    entries, entry_counts = unpack(batch["entries"], ENTRY_DTYPE)
    ranks, sizes, prefix_lengths = (
        batch[name].to_numpy() for name in ("rank", "size", "prefix")
    )
    min_sizes = np.maximum(sizes * threshold.numerator // threshold.denominator, 1)
    first, last = ((np.frexp(size)[1] - 1) // 2 for size in (min_sizes, sizes))
    row_indices = lengths_to_row_indices(last - first + 1)
    bands = concat_ranges(first, last - first + 1)
    columns = entries["column"][
        concat_ranges(
            lengths_to_offsets(entry_counts)[row_indices], prefix_lengths[row_indices]
        )
    ]
    blocking_keys = mix(columns).view(np.int64) ^ np.repeat(
        bands, prefix_lengths[row_indices]
    )
    return pa.record_batch(
        {
            "place": blocking_keys,
            "rank": np.repeat(ranks[row_indices], prefix_lengths[row_indices]),
        }
    )
