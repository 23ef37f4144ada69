"""Analysis job: add growth rates, drop rows at outlier timestamps, and rank the features."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from growthcast.concurrency import map_concurrently
from growthcast.frames import union_all
from growthcast.functions.sql import text
from growthcast.grid import DEFAULT_GRID, Grid
from growthcast.operators.columns import require_columns
from growthcast.operators.correlation import correlate_with, top_correlations
from growthcast.operators.enrichers import SmoothedGrowthEnricher
from growthcast.operators.outliers import count_outliers, describe_target
from growthcast.operators.sanitizers import (
    SANITIZER_PRESETS,
    IqrSanitizer,
    OutlierFilter,
    apply_sanitizers,
    build_sanitizer_preset,
)
from growthcast.reporting import report, report_values
from growthcast.sources.matrix_csv import publish_csv


@dataclass(frozen=True)
class OutlierAnalysis:
    """A matrix enriched with growth rates, plus the outlier bounds for its counts and rates."""

    rows: DataFrame
    outliers: OutlierFilter
    growth_columns: list[str]
    grid: Grid

    @property
    def columns(self) -> list[str]:
        """The columns checked for outliers: all counts and growth rates."""
        return [*self.grid.value_columns, *self.growth_columns]

    @cached_property
    def cleaned(self) -> DataFrame:
        """The rows that don't share a timestamp with any outlier."""
        return self.outliers.transform(self.rows)

    def outlier_counts(self) -> DataFrame:
        return count_outliers(self.rows, self.outliers, self.columns)

    def target_shift(self) -> DataFrame:
        """Summarize the target distribution before and after outlier removal."""
        stages = {"before": self.rows, "after": self.cleaned}
        return describe_target(stages, self.grid.target_column)

    def target_correlations(self, columns: list[str]) -> DataFrame:
        """Compute each given column's correlation with the target over the cleaned rows."""
        return correlate_with(self.cleaned, columns, self.grid.target_column)

    def ranking(self) -> DataFrame:
        """Rank all non-target counts and growth rates by their correlation with the target."""
        features = [*self.grid.step_columns, *self.growth_columns]
        return top_correlations(self.target_correlations(features), len(features))

    def export(self, output_path: str) -> DataFrame:
        """Report cleaning statistics, publish the cleaned rows as CSV, and read them back."""
        report("Outliers", self.outlier_counts())
        row_counts = dict(
            report("Target", self.target_shift()).select("stage", "row_count").collect()
        )
        removed_count = row_counts["before"] - row_counts["after"]
        report_values(self.rows.sparkSession, "Cleaning", removed_rows=removed_count)
        return publish_csv(self.cleaned, output_path)


def analyse(
    matrix: DataFrame, grid: Grid = DEFAULT_GRID, multiplier: float = 3.0
) -> OutlierAnalysis:
    """Add smoothed growth rates to a matrix and fit IQR outlier bounds for all counts and rates."""
    require_columns(matrix, ["ts", *grid.value_columns])
    enricher = SmoothedGrowthEnricher(grid.counter, grid.target_sec)
    growth_columns = list(enricher.expressions(matrix))
    enriched = enricher.transform(matrix)
    columns_to_check = [*grid.value_columns, *growth_columns]
    outlier_filter = IqrSanitizer(
        multiplier, columns=columns_to_check, remove_by="ts"
    ).fit(enriched)
    return OutlierAnalysis(enriched, outlier_filter, growth_columns, grid)


def compare_sanitizers(
    matrix: DataFrame, output_path: str, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Count the rows each sanitizer preset removes when outliers are dropped by timestamp.

    The rows retained by the IQR preset are published as CSV at `output_path`.
    """

    def evaluate_preset(name: str) -> DataFrame:
        sanitizers = build_sanitizer_preset(
            name, columns=grid.value_columns, remove_by="ts"
        )
        result = apply_sanitizers(matrix, sanitizers)
        if name == "iqr":
            publish_csv(result.rows, output_path)
        metric_columns = (
            "total_rows",
            "removed_rows",
            "remaining_rows",
            "removed_percentage",
        )
        return result.report.filter("step_no = 0").selectExpr(
            f"{text(name)} AS method", *metric_columns
        )

    return union_all(
        map_concurrently(matrix.sparkSession, evaluate_preset, SANITIZER_PRESETS)
    )
