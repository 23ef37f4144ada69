"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size first gets two guaranteed copies of every document. The
remaining 0.4 is sampled without replacement. Each document has an inclusion probability p and a
uniform draw u, and is ranked by the odds of u divided by the odds of p. The sample is the n lowest
ranks, with n chosen so that the word count is closest to the target.

Planning reads one narrow row per document and produces one row per source. The plan is broadcast
unless there are over a million sources, so texts are not shuffled. Each task processes only a
small fraction of a source.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    lit,
    log,
    log1p,
    regexp_count,
    signum,
    struct,
    try_divide,
    when,
)

from growthcast.llm.columns import hash_uniform
from growthcast.llm.source_targets import Weights, with_targets, with_weights
from growthcast.llm.texts import WORD_PATTERN, text_or_empty
from growthcast.operators.joins import join_lookup, key_rows
from growthcast.workspace import materialize

# Log ranks have a density of at most 1/4, so a bin holds about 1/4096 of a source at most.
_BINS_PER_UNIT = 1024
# Stand-in for infinite log odds, large enough that no random draw can offset it.
_CERTAIN = 100.0


@dataclass(frozen=True)
class SourceMixer:
    """Samples a `share` of a corpus's words, allocated across its sources by `weights`.

    `weights` is either a mapping, where missing sources have weight 0, or a sequence cycled over
    the sources in code point order. No document appears more than `max_repeats` times. Within a
    source, inclusion probabilities are proportional to `size ** size_exponent`, capped at 1. Each
    source is within half a document of its target, and results are deterministic for a given seed.

    Null is treated as its own source. A null or empty text has size 0 and gets only its source's
    guaranteed copies. Rows with the same id, including null, share one draw, so duplicates are
    included or excluded together. Long texts are counted and sampled without truncation. Empty
    input gives empty output, and other columns may have any name.
    """

    weights: Weights = (5, 2, 1)
    share: float = 1.0
    max_repeats: int = 3
    size_exponent: float = 0.5
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not any(weights)
            or min(*weights, self.share, self.max_repeats, self.size_exponent) < 0
        ):
            raise ValueError(
                "A mix needs a positive weight, and no setting may be negative"
            )

    def allocate(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, size, source_size, target, taken (in words), copies and source."""
        doc_sizes = self._sized(docs)
        planned = join_lookup(doc_sizes, self._plan(doc_sizes), ["stratum"])
        copies = self._copies()
        return planned.select(
            col("id").alias(self.id_col),
            "size",
            "source_size",
            "target",
            (copies * col("size")).alias("taken"),
            copies.alias("copies"),
            "stratum.source",
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return the input rows unchanged, each repeated as many times as `allocate` specifies."""
        rows = docs.select(*self._described(), struct("*").alias("row"))
        planned = join_lookup(rows, self._plan(self._sized(docs)), ["stratum"])
        return planned.select(inline(array_repeat("row", self._copies())))

    def _described(self) -> list[Column]:
        size = regexp_count(text_or_empty(self.text_col), lit(WORD_PATTERN)).cast(
            "bigint"
        )
        stratum = struct(col(self.source_col).cast("string").alias("source"))
        return [
            col(self.id_col).alias("id"),
            stratum.alias("stratum"),
            size.alias("size"),
        ]

    def _sized(self, docs: DataFrame) -> DataFrame:
        return materialize(docs.select(*self._described()))

    def _log_rank(self) -> Column:
        """Return the log ratio of a document's random odds to its inclusion odds."""
        draw = hash_uniform(col("id").cast("string"), lit("mix"), lit(self.seed))
        prob = col("level") * F.pow("size", self.size_exponent) * signum("size")
        clamped = when(prob >= 1, _CERTAIN).when(prob <= 0, -_CERTAIN)
        return log(draw) - log1p(-draw) - clamped.otherwise(log(prob) - log1p(-prob))

    def _copies(self) -> Column:
        return col("whole") + (self._log_rank() < col("cut")).cast("int")

    def _plan(self, doc_sizes: DataFrame) -> DataFrame:
        """Split each source's target into full copies (`whole`) and words to sample (`rest`).

        The sample is defined by a probability scale factor (`level`) and a rank cutoff (`cut`).
        """
        sources = doc_sizes.groupBy("stratum").agg(
            F.sum("size").alias("source_size"), key_rows()
        )
        targets = with_targets(
            with_weights(sources, self.weights), self.share, self.max_repeats
        )
        full_copies = floor(col("target") / greatest("source_size", lit(1))).cast("int")
        remainder = col("target") - full_copies * col("source_size")
        quotas = targets.withColumns({"whole": full_copies, "rest": remainder})
        plan = materialize(quotas.join(self._levels(doc_sizes, quotas), "stratum"))
        ranked = join_lookup(doc_sizes, plan, ["stratum"]).withColumn(
            "rank", self._log_rank()
        )
        return plan.join(_compute_rank_cutoffs(ranked), "stratum", "left").fillna(
            {"cut": -math.inf}
        )

    def _levels(self, doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
        """Find the probability scale factor at which a source's expected word count equals `rest`.

        Each size gives a candidate factor by assuming that exactly the longer documents have
        probability 1. A wrong assumption overestimates the word count, so the largest is correct.
        """
        histogram = doc_sizes.groupBy("stratum", "size").agg(
            F.sum("size").alias("words")
        )
        size_window = Window.partitionBy("stratum").orderBy("size")
        words = F.sum("words")
        guaranteed_words = words.over(Window.partitionBy("stratum")) - words.over(
            size_window
        )
        weighted_words = F.sum(col("words") * F.pow("size", self.size_exponent)).over(
            size_window
        )
        candidates = histogram.join(quotas, "stratum").select(
            "stratum",
            try_divide(col("rest") - guaranteed_words, weighted_words).alias("level"),
        )
        scale_factor = coalesce(F.max("level"), lit(0.0))
        return candidates.groupBy("stratum").agg(scale_factor.alias("level"))


def _compute_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find the rank cutoff that brings each source's sampled word count closest to `rest`.

    Word counts are first aggregated into narrow rank bins. Only the boundary bin is sorted.
    """
    binned = ranked.withColumn("bin", floor(col("rank") * _BINS_PER_UNIT))
    bins = binned.groupBy("stratum", "rest", "bin").agg(
        F.sum("size").alias("words"), key_rows()
    )
    running_total = F.sum("words").over(Window.partitionBy("stratum").orderBy("bin"))
    shortfalls = bins.withColumn(
        "lacking", col("rest") - (running_total - col("words"))
    )
    boundary_bins = shortfalls.filter("lacking > 0 AND lacking <= words").drop(
        "rest", "words"
    )

    boundary_docs = join_lookup(binned, boundary_bins, ["stratum", "bin"])
    midpoint = (
        F.sum("size").over(Window.partitionBy("stratum").orderBy("rank"))
        - col("size") / 2
    )
    bin_end = (col("bin") + 1) / _BINS_PER_UNIT
    cutoff = when(midpoint >= col("lacking"), col("rank")).otherwise(bin_end)
    return (
        boundary_docs.withColumn("cut", cutoff)
        .groupBy("stratum")
        .agg(F.min("cut").alias("cut"))
    )
