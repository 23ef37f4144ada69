"""Allocate a corpus's word budget by weight across any number of sources.

Each source is a row with `source_size` and `stratum`, a struct that wraps the source name to make
it a null-safe join key.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from growthcast.frames import create_local_df
from growthcast.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# monotonically_increasing_id stores the row index in these low bits and the partition id above.
_POSITION_BITS = 33


def with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add a `weight` column from a mapping (missing sources get 0) or from a sequence.

    A sequence is cycled over the sources in code point order, with nulls last.
    """
    spark = sources.sparkSession
    if isinstance(weights, Mapping):
        rows = [
            ({"source": source}, float(weight)) for source, weight in weights.items()
        ]
        weights_df = create_local_df(
            spark, rows, "stratum STRUCT<source: STRING>, weight DOUBLE"
        )
        return materialize(
            sources.join(weights_df, "stratum", "left").fillna({"weight": 0})
        )

    ordered = sources.orderBy(asc_nulls_last("stratum.source"))
    numbered = materialize(ordered.withColumn("number", monotonically_increasing_id()))
    partition_id = shiftright("number", _POSITION_BITS).cast("int")
    counts = dict(numbered.groupBy(partition_id).count().collect())
    offsets = [0, *accumulate(counts.get(i, 0) for i in range(max(counts, default=0)))]
    row_idx = lit(offsets)[partition_id] + col("number") % 2**_POSITION_BITS
    weight = lit([float(weight) for weight in weights])[
        (row_idx % len(weights)).cast("int")
    ]
    return numbered.withColumn("weight", weight).drop("number")


def with_targets(sources: DataFrame, fraction: float, max_repeats: int) -> DataFrame:
    """Add a `target` word count by allocating `fraction` of all words by weight.

    Each source is capped at `max_repeats` times its size, and the excess is redistributed.
    """
    cap = max_repeats * col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * weight
        cols = col("source_size"), when(is_capped, cap), when(~is_capped, weight)
        total, capped, uncapped_weight = (
            x or 0 for x in sources.agg(*map(F.sum, cols)).first()
        )
        required_rate = (
            (fraction * total - capped) / uncapped_weight if uncapped_weight else 0
        )
        if required_rate <= words_per_weight * (1 + 1e-14):
            return sources.withColumn("target", least(cap, words_per_weight * weight))
        words_per_weight = required_rate
