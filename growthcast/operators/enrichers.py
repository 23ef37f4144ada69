"""Enrichers that add row-level features to the feature matrix.

Enrichers are `pyspark.ml` transformers: they run in sequence, are saved with a model, support
streaming, and can be combined with any other transformer. None of them reads the target, so the
same pipeline works for training and scoring. Missing values must be null, not NaN.
"""

from abc import abstractmethod
from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame

from growthcast.functions import growth
from growthcast.functions.sql import quoted
from growthcast.functions.times import to_epoch_seconds, utc_date, utc_hour
from growthcast.grid import DEFAULT_GRID, HOUR_SEC, Grid
from growthcast.operators.columns import (
    counter_columns,
    deduplicate_names,
    numeric_columns,
    require_columns,
    with_columns,
)
from growthcast.stages import Stage, param

CALENDAR_COLUMNS = ("ts_dayofweek", "ts_month", "ts_day", "ts_hour")
# The hours whose counts are used as inputs to the hit classifier.
CHECKPOINT_HOURS = (3, 6, 9, 12)


class Enricher(Transformer, Stage):
    """Base class for transformers that add columns, or replace them when `in_place` is set."""

    renamed = param("renamed", "other names for the new columns whose own are taken")

    in_place = False

    def __init__(self, **params: object) -> None:
        super().__init__(renamed={}, **params)

    @abstractmethod
    def expressions(self, df: DataFrame) -> dict[str, str]:
        """Return a mapping from output column name to SQL expression."""

    def clear_of(self, df: DataFrame) -> "Enricher":
        """Return a copy that adds a suffix to output names that collide with columns in `df`.

        The copy uses the resolved names for any input and retains them when saved.
        """
        if self.in_place:
            return self
        names = list(self.expressions(df))
        unique_names = deduplicate_names(
            (self.get("renamed").get(name, name) for name in names), df.columns
        )
        return self.copy(
            {
                self.renamed: {
                    old: new for old, new in zip(names, unique_names) if old != new
                }
            }
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        renamed = self.get("renamed")
        exprs = self.expressions(dataset)
        return with_columns(
            dataset, {renamed.get(name, name): sql for name, sql in exprs.items()}
        )


class _TimeEnricher(Enricher):
    time_col = param("time_col", "epoch seconds, a timestamp, a date or timestamp text")

    def __init__(self, time_col: str = "ts") -> None:
        super().__init__(time_col=time_col)

    def _seconds(self, df: DataFrame) -> str:
        require_columns(df, [self.get("time_col")])
        return to_epoch_seconds(df, self.get("time_col"))


class CalendarEnricher(_TimeEnricher):
    """Adds the UTC weekday (Monday is 0), month, day of the month and hour."""

    def expressions(self, df: DataFrame) -> dict[str, str]:
        seconds = self._seconds(df)
        date = utc_date(seconds)
        calendar_exprs = (
            f"weekday({date})",
            f"month({date})",
            f"day({date})",
            utc_hour(seconds),
        )
        return dict(zip(CALENDAR_COLUMNS, calendar_exprs))


class RawTimeEnricher(_TimeEnricher):
    """Adds raw_timestamp. The time column is never a feature, but this copy of it can be."""

    def expressions(self, df: DataFrame) -> dict[str, str]:
        return {"raw_timestamp": self._seconds(df)}


class AdjacentGrowthEnricher(Enricher):
    """Adds `derivative_<column>`, each column's guarded growth rate over the previous column.

    Defaults to all numeric columns not in `exclude`, in schema order, even if they are unrelated.
    """

    columns = param("columns", "the columns to line up; None for table order")
    exclude = param("exclude", "columns to leave out of the table order")
    min_base = param("min_base", "growth from this value or less is 0")

    def __init__(
        self,
        columns: Sequence[str] | None = None,
        exclude: Sequence[str] = ("video_id", DEFAULT_GRID.target_column),
        min_base: float = growth.MIN_BASE,
    ) -> None:
        super().__init__(columns=columns, exclude=exclude, min_base=min_base)

    def expressions(self, df: DataFrame) -> dict[str, str]:
        input_cols = self.get("columns") or numeric_columns(df, self.get("exclude"))
        require_columns(df, input_cols)
        min_base = self.get("min_base")
        return {
            f"derivative_{curr_col}": growth.guarded_growth(
                quoted(prev_col), quoted(curr_col), min_base
            )
            for prev_col, curr_col in pairwise(input_cols)
        }


class _StepGrowthEnricher(Enricher):
    counter = param("counter", "the prefix of the counter's columns")
    target_sec = param("target_sec", "the offset of the target, which takes no part")

    def __init__(
        self,
        counter: str = DEFAULT_GRID.counter,
        target_sec: int = DEFAULT_GRID.target_sec,
    ) -> None:
        super().__init__(counter=counter, target_sec=target_sec)

    def _steps(self, df: DataFrame) -> dict[int, str]:
        steps = counter_columns(df, self.get("counter"))
        steps.pop(self.get("target_sec"), None)
        return steps


class ClippedGrowthEnricher(_StepGrowthEnricher):
    """Adds `deriv_<a>_to_<b>`, the growth between adjacent steps: guarded, clipped and never null."""

    def expressions(self, df: DataFrame) -> dict[str, str]:
        steps = self._steps(df)
        return {
            f"deriv_{a}_to_{b}": growth.clipped_growth(
                quoted(steps[a]), quoted(steps[b])
            )
            for a, b in pairwise(steps)
        }


class SmoothedGrowthEnricher(_StepGrowthEnricher):
    """Adds `<column>_deriv`, the smoothed growth from each step to the next."""

    def expressions(self, df: DataFrame) -> dict[str, str]:
        return {
            f"{prev_col}_deriv": growth.smoothed_growth(
                quoted(prev_col), quoted(curr_col)
            )
            for prev_col, curr_col in pairwise(self._steps(df).values())
        }


class CheckpointEnricher(Enricher):
    """Adds differences between checkpoint hours. The first output is the count at that hour.

    Mode `chained` adds `d<hour>`: the count minus the previous *difference*. Mode `delta` adds
    `gain<hour>`: the count minus the previous count.
    """

    hours = param("hours", "the checkpoint hours, ascending")
    mode = param("mode", "chained or delta")
    counter = param("counter", "the prefix of the counter's columns")

    def __init__(
        self,
        hours: Sequence[int] = CHECKPOINT_HOURS,
        mode: str = "chained",
        counter: str = DEFAULT_GRID.counter,
    ) -> None:
        if mode not in ("chained", "delta"):
            raise ValueError(f"Unknown mode {mode!r}; choose chained or delta")
        if not hours or any(a >= b for a, b in pairwise([0, *hours])):
            raise ValueError(
                f"Checkpoint hours must be positive and ascend, unlike {hours}"
            )
        super().__init__(hours=list(hours), mode=mode, counter=counter)

    @property
    def inputs(self) -> dict[int, str]:
        """The input column name for each checkpoint hour."""
        return {
            hour: f"{self.get('counter')}_{hour * HOUR_SEC}"
            for hour in self.get("hours")
        }

    def expressions(self, df: DataFrame) -> dict[str, str]:
        require_columns(df, self.inputs.values())
        is_chained = self.get("mode") == "chained"
        diff_exprs, prev_expr = {}, "0D"
        for hour, count_col in self.inputs.items():
            diff_expr = f"({quoted(count_col)} - {prev_expr})"
            diff_exprs[f"d{hour}" if is_chained else f"gain{hour}"] = diff_expr
            prev_expr = diff_expr if is_chained else quoted(count_col)
        return diff_exprs


def build_regression_enrichers(
    grid: Grid = DEFAULT_GRID,
    input_cols: Sequence[str] | None = None,
    taken: Sequence[str] = (),
) -> list[Transformer]:
    """Build the enrichers for the regression presets: calendar features, then adjacent growth rates.

    `input_cols` defaults to the grid's step columns. The default grid yields 56 features: 24 hourly
    counts, 4 calendar features and 28 growth rates. Calendar columns are renamed if they collide
    with `input_cols` or `taken`.
    """
    input_cols = grid.step_columns if input_cols is None else input_cols
    calendar = CalendarEnricher()
    calendar_cols = deduplicate_names(CALENDAR_COLUMNS, [*input_cols, *taken])
    calendar = calendar.copy(
        {calendar.renamed: dict(zip(CALENDAR_COLUMNS, calendar_cols))}
    )
    return [calendar, AdjacentGrowthEnricher(["ts", *input_cols, *calendar_cols])]


def apply_enrichers(df: DataFrame, enrichers: Sequence[Transformer]) -> DataFrame:
    """Apply enrichers in order, so each can use the columns added by earlier ones."""
    return PipelineModel(list(enrichers)).transform(df)


def apply_enrichers_without_overwrite(
    df: DataFrame, enrichers: Sequence[Transformer]
) -> tuple[DataFrame, list[Transformer]]:
    """Apply enrichers like `apply_enrichers`, renaming `Enricher` outputs that would collide.

    Returns the enriched DataFrame and the stages that reproduce it.
    """
    stages = []
    for enricher in enrichers:
        stages.append(
            enricher.clear_of(df) if isinstance(enricher, Enricher) else enricher
        )
        df = stages[-1].transform(df)
    return df, stages
