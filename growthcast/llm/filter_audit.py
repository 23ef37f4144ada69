"""Audit filter overlap: the rows each filter removes in any order, and its Shapley attribution.

The input is scanned once and aggregated by the set of filters each row fails. This gives the
removal counts for every coalition (subset) of filters within each `part`. Filters are never re-run
for an ordering: per-step counts are differences between two coalitions, and Shapley values are
weighted sums over all coalitions.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit, when

from growthcast.functions.sql import array, quoted, text
from growthcast.llm.shapley import shapley_weights
from growthcast.workspace import materialize

# With n filters, each part has 2**n coalitions and the default step report has n * n! rows.
MAX_FILTERS = 10
MAX_PERMUTED_FILTERS = 7


@dataclass(frozen=True)
class FilterAudit:
    """Holds each `part`'s row count (`rows`) and per-coalition removal and loss counts (`removals`).

    A null filter result counts as a pass, a null loss condition counts as no loss, and a null
    `part` forms its own group. Duplicate rows are each counted, empty input produces no parts, and
    input columns may have any name.
    """

    table: DataFrame
    filters: Sequence[str]
    losses: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        fails: Mapping[str, Column],
        part: Column,
        losses: Mapping[str, Column] | None = None,
    ) -> "FilterAudit":
        """Build an audit from a mapping of filter names to failure conditions.

        `losses` defines extra row categories, such as good rows, whose removals are also counted.
        """
        if not 0 < len(fails) <= MAX_FILTERS:
            raise ValueError(f"An audit takes from 1 to {MAX_FILTERS} filters")
        losses = losses or {}
        bitmask = sum(
            when(cond, 2**bit).otherwise(0) for bit, cond in enumerate(fails.values())
        )
        categories = [lit(True), *losses.values()]
        counts = [f"count{i}" for i in range(len(categories))]
        flagged = df.select(part, bitmask, *categories).toDF("part", "failed", *counts)
        by_mask = flagged.groupBy("part", "failed").agg(
            *(count_if(c).alias(c) for c in counts)
        )

        removed = array(
            f"sum(IF(failed & coalition = 0, 0, {count}))" for count in counts
        )
        coalitions = (
            by_mask.selectExpr(
                "*", f"explode(sequence(0, {2 ** len(fails) - 1})) AS coalition"
            )
            .groupBy("part", "coalition")
            .agg(F.sum(counts[0]).alias("rows"), expr(removed).alias("removed"))
        )
        sorted_removals = (
            "sort_array(collect_list(struct(coalition, removed))).removed AS removals"
        )
        table = coalitions.groupBy("part", "rows").agg(expr(sorted_removals))
        return cls(materialize(table), tuple(fails), tuple(losses))

    def coalitions(self) -> DataFrame:
        """Return the kept, removed and loss counts for each part and subset of `filters`."""
        names = f"filter({self._names}, (name, bit) -> getbit(coalition, bit) = 1)"
        losses = (
            f"counts[{n}] AS {quoted(name)}" for n, name in enumerate(self.losses, 1)
        )
        return self.table.selectExpr(
            "*", "posexplode(removals) AS (coalition, counts)"
        ).selectExpr(
            "part",
            f"{names} AS filters",
            "rows - counts[0] AS kept",
            "counts[0] removed",
            *losses,
        )

    def shares(self) -> DataFrame:
        """Return fails, unique_fails and the Shapley value (`share`) for each part and filter.

        Within a part, the shares sum to the total number of removed rows.
        """
        bits = f"explode(sequence(0, {len(self.filters) - 1})) AS bit"
        return (
            self._with_shapley()
            .selectExpr("*", bits)
            .selectExpr(
                "part",
                f"{self._names}[bit] AS filter",
                "removals[shiftleft(1, bit)][0] AS fails",
                f"{self._unique_fails} AS unique_fails",
                f"shapley[bit] / {factorial(len(self.filters))} AS share",
            )
        )

    def overlaps(self) -> DataFrame:
        """Count the rows failing `filter` with and without `other`, for each part and filter pair.

        If `without_other` is 0, `other` makes `filter` redundant.
        """
        bits = f"explode(sequence(0, {len(self.filters) - 1}))"
        pairs = self.table.selectExpr("*", f"{bits} AS bit").selectExpr(
            "*", f"{bits} AS other_bit"
        )
        filter_mask = "shiftleft(1, bit)"
        other_mask = "shiftleft(1, other_bit)"
        without_other = (
            f"removals[{filter_mask} | {other_mask}][0] - removals[{other_mask}][0]"
        )
        return pairs.filter("bit != other_bit").selectExpr(
            "part",
            f"{self._names}[bit] AS filter",
            f"{self._names}[other_bit] AS other",
            f"removals[{filter_mask}][0] - ({without_other}) AS with_other",
            f"{without_other} AS without_other",
        )

    def steps(
        self, orders: Iterable[Sequence[str]] | None = None, separator: str = ""
    ) -> DataFrame:
        """Return funnel counts for each part, filter_order and 1-based step, including zeros.

        `orders` defaults to all permutations. `kept` counts rows remaining after the step,
        `removed` rows dropped by it, and `redundant` rows that fail its filter but were already
        dropped. `unique_fails` counts rows that fail only this filter. Loss columns count subsets
        of `removed`. `shapley` is the filter's removals summed over all permutations.
        """
        bits = array(array(map(str, order)) for order in self._numbered(orders))
        order_label = (
            f"array_join(transform(bits, bit -> {self._names}[bit]), {text(separator)})"
        )
        prior_mask = (
            "aggregate(slice(bits, 1, place), 0, (set, bit) -> set | shiftleft(1, bit))"
        )
        losses = (
            f"after[{n}] - before[{n}] AS {quoted(c)}"
            for n, c in enumerate(self.losses, 1)
        )
        return (
            self._with_shapley()
            .selectExpr("*", f"explode({bits}) AS bits")
            .selectExpr(
                "*",
                f"{order_label} AS filter_order",
                "posexplode(bits) AS (place, bit)",
            )
            .selectExpr("*", f"{prior_mask} AS earlier", "shiftleft(1, bit) AS own")
            .selectExpr(
                "*", "removals[earlier] AS before", "removals[earlier | own] AS after"
            )
            .selectExpr(
                "part",
                "filter_order",
                "place + 1 AS step",
                "rows - after[0] AS kept",
                "after[0] - before[0] AS removed",
                "removals[own][0] - (after[0] - before[0]) AS redundant",
                f"{self._unique_fails} AS unique_fails",
                *losses,
                "shapley[bit] AS shapley",
            )
        )

    @property
    def _names(self) -> str:
        return array(map(text, self.filters))

    @property
    def _unique_fails(self) -> str:
        full_mask = 2 ** len(self.filters) - 1
        return (
            f"removals[{full_mask}][0] - removals[{full_mask} - shiftleft(1, bit)][0]"
        )

    def _numbered(self, orders: Iterable[Sequence[str]] | None) -> list[list[int]]:
        if orders is None and len(self.filters) > MAX_PERMUTED_FILTERS:
            raise ValueError(
                f"With over {MAX_PERMUTED_FILTERS} filters, name the orders"
            )
        orders = list(permutations(self.filters) if orders is None else orders)
        if not orders or not all(
            order and set(order) <= set(self.filters) for order in orders
        ):
            raise ValueError(f"Each order must name some of the filters {self.filters}")
        return [[self.filters.index(name) for name in order] for order in orders]

    def _with_shapley(self) -> DataFrame:
        """Add each filter's Shapley value, scaled by the permutation count to keep it integral."""
        n_permutations = factorial(len(self.filters))
        factors = array(
            array(f"{weight * n_permutations}L" for weight in weights)
            for weights in shapley_weights(len(self.filters))
        )
        terms = "zip_with(factors, removals, (factor, removed) -> factor * removed[0])"
        values = (
            f"transform({factors}, factors -> aggregate({terms}, 0L, (a, b) -> a + b))"
        )
        return self.table.selectExpr("*", f"{values} AS shapley")
