"""Infer the types of extra CSV columns from all their values: number, flag, time or text.

Exports are dirty, so one malformed value must not make a numeric column categorical. Each column
gets the most common type among its values, ignoring null placeholders.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from growthcast.functions.sql import array, finite_or_null, quoted, text
from growthcast.functions.times import parse_epoch
from growthcast.operators.columns import with_columns
from growthcast.reporting import report_values

DECIMAL_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"

# Common placeholders for missing or non-finite numbers, matched case-insensitively.
_NULL_NUMERIC_TOKENS = (
    "",
    "na",
    "n/a",
    "nan",
    "null",
    "none",
    "inf",
    "-inf",
    "infinity",
    "-infinity",
)


def _parse_number_sql(field: str) -> str:
    return f"IF({field} RLIKE r'{DECIMAL_PATTERN}', {finite_or_null(f'try_cast({field} AS DOUBLE)')}, NULL)"


def _parse_boolean_sql(field: str) -> str:
    return f"CASE lower({field}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def _parse_timestamp_sql(field: str) -> str:
    datetime_sql = f"IF(length({field}) = 10, {field} || 'T00:00:00', {field})"
    return f"timestamp_seconds({parse_epoch(datetime_sql)})"


def _parse_string_sql(field: str) -> str:
    return f"nullif({field}, '')"


# In precedence order: a value gets the first type that parses it, and earlier types win ties.
_PARSERS_BY_TYPE = {
    "number": _parse_number_sql,
    "flag": _parse_boolean_sql,
    "time": _parse_timestamp_sql,
    "text": _parse_string_sql,
}


def infer_column_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer each string column's type in one scan. All-missing columns default to number.

    Reports the inferred types and mismatch counts so that malformed values can be spotted.
    """
    if not columns:
        return {}
    cases = (
        f"WHEN {parse('field')} IS NOT NULL THEN '{type_name}'"
        for type_name, parse in _PARSERS_BY_TYPE.items()
    )
    trimmed = array(f"trim({quoted(column)})" for column in columns)
    counts_df = (
        df.selectExpr(f"posexplode({trimmed}) AS (place, field)")
        .filter(f"lower(field) NOT IN ({', '.join(map(text, _NULL_NUMERIC_TOKENS))})")
        .selectExpr("place", f"CASE {' '.join(cases)} END AS kind")
        .groupBy("place", "kind")
        .count()
    )
    type_counts = {column: Counter() for column in columns}
    for position, type_name, count in counts_df.collect():
        type_counts[columns[position]][type_name] = count
    types = {
        column: max(_PARSERS_BY_TYPE, key=type_counts[column].__getitem__)
        for column in columns
    }
    mismatches = [
        0 if t == "text" else type_counts[c].total() - type_counts[c][t]
        for c, t in types.items()
    ]
    summary = {
        "columns": list(types),
        "kinds": list(types.values()),
        "misfits": mismatches,
    }
    report_values(df.sparkSession, "Extra columns", **summary)
    return types


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns, preserving column order. Empty or unparseable values become null."""
    return with_columns(
        df, {c: _PARSERS_BY_TYPE[t](quoted(c)) for c, t in types.items()}
    )
