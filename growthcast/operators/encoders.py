"""Encode boolean, datetime and categorical columns as numeric features.

Booleans become 0 or 1 and datetimes become epoch seconds; both preserve nulls. Strings are one-hot
encoded over their most frequent values, called *levels*. A null string is treated as empty, and a
rare or unseen value has 0 in all indicators, so encoding never drops a row.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from growthcast.functions.sql import array, over, quoted, text
from growthcast.functions.times import to_epoch_seconds
from growthcast.operators.columns import deduplicate_names, require_columns
from growthcast.operators.enrichers import Enricher
from growthcast.stages import Stage, param

MAX_LEVELS = 32

_SCALAR_TYPES = (
    NumericType,
    BooleanType,
    StringType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
# Longer strings are treated as free text rather than categories.
_MAX_LEVEL_LENGTH = 200
# Up to this rank, Spark applies a window's top-k limit within each task before the shuffle.
_MAX_LEVELS_RANKED_PER_TASK = 1000


def feature_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the numeric, boolean, datetime and string columns in schema order."""
    excluded = set(exclude)
    scalar_cols = (
        field.name for field in df.schema if isinstance(field.dataType, _SCALAR_TYPES)
    )
    return [column for column in scalar_cols if column not in excluded]


class ColumnEncoding(Enricher):
    """Applies the encoding fitted by a `ColumnEncoder` to a batch or streaming DataFrame."""

    outputs = param(
        "outputs", "each new column's source, and its level if the source is text"
    )

    def __init__(
        self, outputs: Mapping[str, Sequence[str | None]] | None = None
    ) -> None:
        super().__init__(outputs=dict(outputs or {}))

    def outputs_of(self, column: str) -> list[str]:
        """Return the output columns for a source column. A string column without levels has none."""
        return [
            name
            for name, (source, _) in self.get("outputs").items()
            if source == column
        ]

    def expressions(self, df: DataFrame) -> dict[str, str]:
        outputs = self.get("outputs")
        require_columns(df, dict.fromkeys(source for source, _ in outputs.values()))

        def encode_column(source: str, level: str | None) -> str:
            if level is not None:
                return f"{_category_expr(source)} = {text(level)}"
            is_boolean = isinstance(df.schema[source].dataType, BooleanType)
            return quoted(source) if is_boolean else to_epoch_seconds(df, source)

        return {
            name: f"double({encode_column(*output)})"
            for name, output in outputs.items()
        }


class ColumnEncoder(Estimator, Stage):
    """Chooses the numbers for some columns: `genre=music`, `is_live=true`, `uploaded (seconds)`.

    The levels of a text are its `max_levels` most common values that are in at least `min_rows`
    rows; of equally common ones, the first in byte order. One scan counts them for all columns,
    and only the chosen levels are collected, however many values there are.
    """

    columns = param("columns", "the columns of flags, times or text")
    max_levels = param("max_levels", "the most indicators of one column")
    min_rows = param("min_rows", "the rows that a value needs to get an indicator")

    def __init__(
        self,
        columns: Sequence[str] = (),
        max_levels: int = MAX_LEVELS,
        min_rows: int = 2,
    ) -> None:
        if not 0 < max_levels <= _MAX_LEVELS_RANKED_PER_TASK:
            raise ValueError(
                f"A column takes from 1 to {_MAX_LEVELS_RANKED_PER_TASK} levels"
            )
        super().__init__(
            columns=list(columns), max_levels=max_levels, min_rows=min_rows
        )

    def _fit(self, df: DataFrame) -> ColumnEncoding:
        columns = self.get("columns")
        require_columns(df, columns)
        if unsupported_cols := sorted(set(columns) - set(feature_columns(df))):
            raise ValueError(
                f"No feature can be made of the type of {', '.join(unsupported_cols)}"
            )
        types = {column: df.schema[column].dataType for column in columns}
        levels = self._levels(
            df, [c for c in columns if isinstance(types[c], StringType)]
        )
        outputs = []
        for column in columns:
            if column in levels:
                outputs += [
                    (f"{column}={level}", column, level) for level in levels[column]
                ]
            else:
                suffix = (
                    "=true" if isinstance(types[column], BooleanType) else " (seconds)"
                )
                outputs.append((column + suffix, column, None))
        names = deduplicate_names((name for name, *_ in outputs), df.columns)
        return ColumnEncoding(
            {name: output for name, (_, *output) in zip(names, outputs)}
        )

    def _levels(self, df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
        if not columns:
            return {}
        long_df = df.selectExpr(
            f"posexplode({array(map(_category_expr, columns))}) AS (place, level)"
        )
        counts_df = (
            long_df.filter(f"length(level) <= {_MAX_LEVEL_LENGTH}")
            .groupBy("place", "level")
            .count()
        )
        top_levels = (
            counts_df.filter(f"count >= {self.get('min_rows')}")
            .selectExpr(
                "*", f"row_number() {over(['place'], 'count DESC, level')} AS rank"
            )
            .filter(f"rank <= {self.get('max_levels')}")
            .collect()
        )
        return {
            column: sorted(row.level for row in top_levels if row.place == column_index)
            for column_index, column in enumerate(columns)
        }


def _category_expr(column: str) -> str:
    return f"coalesce(string({quoted(column)}), '')"
