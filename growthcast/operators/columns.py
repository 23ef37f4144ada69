"""Validate, select and reshape DataFrame columns."""

import re
from collections.abc import Iterable, Sequence
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, NumericType

from growthcast.functions.sql import (
    all_of,
    array,
    finite_or_null,
    is_finite,
    pushdown_barrier,
    quoted,
    text,
)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ValueError listing any required columns that are missing from `df`."""
    existing = set(df.columns)
    missing = [column for column in columns if column not in existing]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}")


def deduplicate_names(names: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Make names unique, resolving collisions with the first free suffix (`__2`, `__3`, ...).

    Names are compared case-insensitively, as in Spark.
    """
    seen = {name.lower() for name in reserved}
    unique_names = []
    for name in names:
        candidates = chain([name], (f"{name}__{suffix}" for suffix in count(2)))
        unique_names.append(
            next(candidate for candidate in candidates if candidate.lower() not in seen)
        )
        seen.add(unique_names[-1].lower())
    return unique_names


def select_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` in order, replacing NaN and infinite values with null."""
    require_columns(df, columns)
    named_exprs = zip(finite_value_exprs(df, columns), columns)
    return df.selectExpr(
        *(f"{expr} AS {quoted(column)}" for expr, column in named_exprs)
    )


def _floating_columns(df: DataFrame) -> set[str]:
    return {
        f.name for f in df.schema if isinstance(f.dataType, (FloatType, DoubleType))
    }


def finite_value_exprs(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return a SQL expression per column that replaces NaN and infinite values with null."""
    float_cols = _floating_columns(df)
    return [
        finite_or_null(quoted(column)) if column in float_cols else quoted(column)
        for column in columns
    ]


def with_columns(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    """Add or replace columns from SQL strings, preserving order like `DataFrame.withColumns`."""
    aliased_exprs = {
        name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()
    }
    if aliased_exprs.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *aliased_exprs.values())
    select_exprs = {column: quoted(column) for column in df.columns} | aliased_exprs
    return df.selectExpr(*select_exprs.values())


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    excluded = set(exclude)
    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [column for column in numeric_cols if column not in excluded]


def counter_columns(df: DataFrame, counter: str = "views") -> dict[int, str]:
    """Return the `<counter>_<offset>` column names, keyed by offset in ascending order."""
    pattern = re.compile(rf"{re.escape(counter)}_(0|[1-9][0-9]*)")
    matches = filter(None, map(pattern.fullmatch, df.columns))
    return dict(sorted((int(match[1]), match[0]) for match in matches))


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter rows without predicate pushdown, to avoid recomputing derived columns in `condition`."""
    (flag_col,) = deduplicate_names(["is_kept"], df.columns)
    return (
        df.selectExpr("*", f"{pushdown_barrier(condition)} AS {flag_col}")
        .filter(flag_col)
        .drop(flag_col)
    )


def is_complete(df: DataFrame, columns: Sequence[str]) -> str:
    """Return a SQL predicate that is true only when all `columns` are finite and non-null."""
    require_columns(df, columns)
    float_cols = _floating_columns(df)
    return all_of(
        (
            is_finite(quoted(column))
            if column in float_cols
            else f"{quoted(column)} IS NOT NULL"
        )
        for column in columns
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of `columns`."""
    return filter_without_pushdown(df, is_complete(df, columns))


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format: the `keep` columns, column_no (the index in `columns`) and value.

    In long format, statistics for many columns need only one small grouped aggregation, which
    compiles and runs faster than an aggregation with hundreds of buffers. Non-finite values become null.
    """
    require_columns(df, [*keep, *columns])
    id_cols = [quoted(column) for column in keep]
    values = array(f"double({quoted(column)})" for column in columns)
    long_df = df.selectExpr(*id_cols, f"posexplode({values}) AS (column_no, value)")
    return long_df.selectExpr(
        *id_cols, "column_no", f"{finite_or_null('value')} AS value"
    )


def column_name_expr(columns: Sequence[str]) -> str:
    """Return a SQL expression for the source column name of an `unpivot_columns` row."""
    return f"{array(map(text, columns))}[column_no]"
