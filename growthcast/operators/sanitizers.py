"""Sanitizers that remove outlier rows.

Each is a `pyspark.ml` estimator. Fitting learns a lower and upper bound per column and returns an
`OutlierFilter`, which stores those bounds and can be saved or applied to other DataFrames.
No state is shared between fits.
"""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import bool_or, expr

from growthcast.frames import create_local_df, union_all
from growthcast.functions.sql import (
    any_of,
    double,
    pushdown_barrier,
    percentage,
    quoted,
)
from growthcast.operators.columns import (
    filter_without_pushdown,
    numeric_columns,
    require_columns,
    unpivot_columns,
)
from growthcast.operators.joins import HOT_KEY_ROW_THRESHOLD, join_lookup, key_rows
from growthcast.operators.quantiles import (
    Quantiles,
    compute_approx_quantiles,
    compute_exact_quantiles,
)
from growthcast.reporting import report
from growthcast.stages import Stage, param

Bounds = dict[str, tuple[float, float]]

SANITIZER_PRESETS = ("none", "iqr", "zscore", "chain")
SANITIZER_ALIASES = {"pipeline": "chain"}

_QUARTILES = (0.25, 0.75)
# Prevents floating-point error from flagging a value that lies exactly on a z-score bound.
_TIE_TOLERANCE_FACTOR = 1 + 1e-13


class OutlierFilter(Model, Stage):
    """Drops rows with a value strictly outside its column's bounds. Nulls are never outliers."""

    bounds = param("bounds", "the lower and upper bound of each checked column")
    remove_by = param(
        "remove_by", "also drop clean rows that share this column with an outlier"
    )

    def __init__(
        self, bounds: Bounds | None = None, remove_by: str | None = None
    ) -> None:
        super().__init__(bounds=bounds or {}, remove_by=remove_by)

    def cell_is_outlier(self, column: str) -> str:
        """Build a SQL predicate for whether `column` is out of bounds. Never evaluates to null."""
        if column not in self.get("bounds"):
            return "false"
        lower, upper = map(double, self.get("bounds")[column])
        return f"({quoted(column)} < {lower} OR {quoted(column)} > {upper}) IS TRUE"

    def row_is_outlier(self, columns: Sequence[str] | None = None) -> str:
        """Build a SQL predicate for whether any of `columns` (default: all) is out of bounds."""
        checked_columns = self.get("bounds") if columns is None else columns
        return any_of(map(self.cell_is_outlier, checked_columns))

    def flagged_keys(self, df: DataFrame, key: str) -> DataFrame:
        """Return the distinct values of `key` among outlier rows."""
        return filter_without_pushdown(df, self.row_is_outlier()).select(key).distinct()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.get("bounds"))
        key = self.get("remove_by")
        if key is not None:
            row_flags_df = dataset.selectExpr(
                quoted(key), f"{pushdown_barrier(self.row_is_outlier())} AS is_outlier"
            )
            key_stats_df = row_flags_df.groupBy(key).agg(
                bool_or("is_outlier").alias("is_flagged"), key_rows()
            )
            flagged_or_hot_keys_df = key_stats_df.filter(
                f"is_flagged OR key_rows > {HOT_KEY_ROW_THRESHOLD}"
            )
            retained_df = join_lookup(
                dataset, flagged_or_hot_keys_df, [key], "left"
            ).filter("is_flagged IS NOT TRUE")
            return retained_df.selectExpr(*map(quoted, dataset.columns))
        return filter_without_pushdown(dataset, f"NOT {self.row_is_outlier()}")


class Sanitizer(Estimator, Stage):
    """Base class. Subclasses implement `find_bounds` and set `method` and `setting` for reports."""

    columns = param(
        "columns", "the columns to check; None for all numeric ones but the key"
    )
    key = param("key", "the row key, which is never checked")
    remove_by = param(
        "remove_by", "also drop clean rows that share this column with an outlier"
    )

    method: str = "custom"

    def __init__(
        self,
        columns: Sequence[str] | None = None,
        key: str = "video_id",
        remove_by: str | None = None,
        **params: object,
    ) -> None:
        super().__init__(columns=columns, key=key, remove_by=remove_by, **params)

    @property
    def setting(self) -> float | None:
        """The parameter value that controls how strict the sanitizer is."""
        return None

    def checked_columns(self, df: DataFrame) -> list[str]:
        if self.get("columns") is not None:
            return list(self.get("columns"))
        return numeric_columns(df, exclude=[self.get("key"), self.get("remove_by")])

    @abstractmethod
    def find_bounds(self, df: DataFrame) -> Bounds:
        """Compute the bounds of each checked column. Omitted columns are never flagged."""

    def _fit(self, dataset: DataFrame) -> OutlierFilter:
        bounds = self.find_bounds(dataset) if self.checked_columns(dataset) else {}
        return OutlierFilter(bounds, self.get("remove_by"))


class IqrSanitizer(Sanitizer):
    """Fits bounds `multiplier` interquartile ranges below Q1 and above Q3.

    Quartiles are exact by default. A nonzero `relative_error` approximates them in a single scan.
    """

    multiplier = param(
        "multiplier", "interquartile ranges between a quartile and its bound"
    )
    relative_error = param(
        "relative_error", "the allowed rank error as a share; 0 for exact"
    )

    method = "iqr"

    def __init__(
        self, multiplier: float = 3.0, relative_error: float = 0.0, **scope
    ) -> None:
        super().__init__(
            multiplier=float(multiplier), relative_error=relative_error, **scope
        )

    @property
    def setting(self) -> float:
        return self.get("multiplier")

    def _quartiles(self, df: DataFrame) -> dict[str, Quantiles]:
        columns = self.checked_columns(df)
        relative_error = self.get("relative_error")
        if relative_error:
            return compute_approx_quantiles(df, columns, _QUARTILES, relative_error)
        return compute_exact_quantiles(df, columns, _QUARTILES)

    def _fences(self, q1: float, q3: float) -> tuple[float, float]:
        margin = self.setting * (q3 - q1)
        return q1 - margin, q3 + margin

    def find_bounds(self, df: DataFrame) -> Bounds:
        quartiles = self._quartiles(df).items()
        return {
            column: self._fences(*stats.values)
            for column, stats in quartiles
            if stats.count
        }

    def describe(self, df: DataFrame) -> DataFrame:
        """Return each checked column's value count, plus quartiles and bounds (null if empty)."""
        rows = [
            (
                (column, stats.count, *stats.values, *self._fences(*stats.values))
                if stats.count
                else (column, 0, None, None, None, None)
            )
            for column, stats in self._quartiles(df).items()
        ]
        schema = (
            "column_name STRING, value_count BIGINT, q1 DOUBLE, q3 DOUBLE, "
            "lower_bound DOUBLE, upper_bound DOUBLE"
        )
        return create_local_df(df.sparkSession, rows, schema)


class ZScoreSanitizer(Sanitizer):
    """Fits bounds `threshold` population standard deviations from the mean.

    Constant columns are skipped. Columns with missing values have undefined z-scores and are also
    skipped, unless `skip_nulls` is set to compute the statistics from the non-null values.
    """

    threshold = param(
        "threshold", "standard deviations between the mean and each bound"
    )
    skip_nulls = param(
        "skip_nulls", "whether a column with missing cells is still checked"
    )

    method = "zscore"

    def __init__(
        self, threshold: float = 3.0, skip_nulls: bool = False, **scope
    ) -> None:
        super().__init__(threshold=float(threshold), skip_nulls=skip_nulls, **scope)

    @property
    def setting(self) -> float:
        return self.get("threshold")

    def moments(self, df: DataFrame) -> dict[str, Row]:
        """Compute the mean, stddev, min and max of each column whose z-scores are defined."""
        columns = self.checked_columns(df)
        rows = (
            unpivot_columns(df, columns)
            .groupBy("column_no")
            .agg(
                expr("avg(value) AS mean"),
                expr("stddev_pop(value) AS deviation"),
                expr("min(value) AS lowest"),
                expr("max(value) AS highest"),
                expr("bool_or(value IS NULL) AS has_nulls"),
            )
            .filter("lowest < highest AND abs(mean) + deviation < double('inf')")
            .collect()
        )
        return {
            columns[row.column_no]: row
            for row in sorted(rows)
            if self.get("skip_nulls") or not row.has_nulls
        }

    def limits(self, moments: Row) -> tuple[float, float]:
        """Compute a column's lower and upper bounds from its moments."""
        margin = self.setting * _TIE_TOLERANCE_FACTOR * moments.deviation
        return moments.mean - margin, moments.mean + margin

    def find_bounds(self, df: DataFrame) -> Bounds:
        return {
            column: self.limits(stats) for column, stats in self.moments(df).items()
        }


def build_sanitizer_preset(name: str, **scope) -> list[Sanitizer]:
    """Build a preset (none, iqr, zscore or chain/pipeline), passing `scope` to each sanitizer."""
    presets = {
        "none": [],
        "iqr": [IqrSanitizer(3.0, **scope)],
        "zscore": [ZScoreSanitizer(3.0, **scope)],
        "chain": [IqrSanitizer(1.5, **scope), ZScoreSanitizer(2.5, **scope)],
    }
    preset = SANITIZER_ALIASES.get(name.lower(), name.lower())
    if preset not in presets:
        raise ValueError(
            f"Unknown sanitizer {name!r}; choose from {', '.join(presets)}"
        )
    return presets[preset]


@dataclass(frozen=True)
class Cleaning:
    """The result of a sanitizer chain. `stages` holds the input followed by each step's output."""

    sanitizers: Sequence[Estimator | Transformer]
    stages: Sequence[DataFrame]

    @property
    def rows(self) -> DataFrame:
        """The rows remaining after the final step."""
        return self.stages[-1]

    def log(self) -> "Cleaning":
        """Log the report."""
        report("Cleaning", self.report)
        return self

    @cached_property
    def report(self) -> DataFrame:
        """Input, removed and remaining row counts per step. Step 0 covers the whole chain."""
        tagged_dfs = (
            stage_df.selectExpr(f"{i} AS stage")
            for i, stage_df in enumerate(self.stages)
        )
        counts_by_stage = dict(union_all(tagged_dfs).groupBy("stage").count().collect())
        counts = [counts_by_stage.get(i, 0) for i in range(len(self.stages))]
        rows = [(0, "chain", None, counts[0], counts[-1])]
        for step_no, sanitizer in enumerate(self.sanitizers, start=1):
            if isinstance(sanitizer, Sanitizer):
                label = sanitizer.method, sanitizer.setting
            else:
                label = type(sanitizer).__name__, None
            rows.append((step_no, *label, counts[step_no - 1], counts[step_no]))
        schema = "step_no INT, method STRING, setting DOUBLE, total_rows BIGINT, remaining_rows BIGINT"
        return create_local_df(self.rows.sparkSession, rows, schema).selectExpr(
            *("step_no", "method", "setting", "total_rows"),
            "total_rows - remaining_rows AS removed_rows",
            "remaining_rows",
            f"{percentage('total_rows - remaining_rows', 'total_rows')} AS removed_percentage",
        )


def apply_sanitizers(
    df: DataFrame, sanitizers: Sequence[Estimator | Transformer]
) -> Cleaning:
    """Apply sanitizers in order, fitting each on the output of the previous step.

    Any estimator or transformer that drops rows can be a step.
    """
    stages = [df]
    for sanitizer in sanitizers:
        transformer = (
            sanitizer.fit(stages[-1]) if isinstance(sanitizer, Estimator) else sanitizer
        )
        stages.append(transformer.transform(stages[-1]))
    return Cleaning(tuple(sanitizers), tuple(stages))
