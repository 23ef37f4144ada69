"""Convert strings and Spark datetime types to epoch seconds, and extract UTC dates and hours."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from growthcast.functions.sql import finite_or_null, quoted
from growthcast.grid import DAY_SEC, HOUR_SEC

# Collectors write two timestamp formats: 2024-03-05T14:00:00.250+03:00 and Mar 5 2024 14:00:00.
_YEAR = r"(?!0000)\d{4}"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_MONTH_NAME = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_ISO_PATTERN = rf"\A{_YEAR}-\d\d-\d\d[T ]{_HOUR_MINUTE}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE})?\z"
_NAMED_MONTH_PATTERN = rf"\A{_MONTH_NAME} \d\d? {_YEAR} {_HOUR_MINUTE}:[0-5]\d\z"

# Supported range: 0001-01-01T00:00:00Z to 9999-12-31T23:59:59Z.
_MIN_EPOCH_SEC = -62135596800
_MAX_EPOCH_SEC = 253402300799


def parse_epoch(expr: str) -> str:
    """Epoch seconds of ISO 8601 text, or of text like `Mar 5 2024 14:00:00`; otherwise null.

    A fraction of a second is dropped, and text without a zone is UTC.
    """
    local_seconds = (
        f"unix_seconds(try_cast(concat(left({expr}, 19), 'Z') AS TIMESTAMP))"
    )
    abs_offset = (
        f"(int(substr({expr}, -5, 2)) * {HOUR_SEC} + int(substr({expr}, -2)) * 60)"
    )
    utc_offset = f"CASE substr({expr}, -6, 1) WHEN '+' THEN {abs_offset} WHEN '-' THEN -{abs_offset} ELSE 0 END"
    named_month_epoch = (
        f"unix_seconds(try_to_timestamp(concat({expr}, 'Z'), 'MMM d yyyy HH:mm:ssX'))"
    )
    return f"""CASE
        WHEN {expr} RLIKE r'{_ISO_PATTERN}' THEN {local_seconds} - {utc_offset}
        WHEN {expr} RLIKE r'{_NAMED_MONTH_PATTERN}' THEN {named_month_epoch}
    END"""


def to_epoch_seconds(df: DataFrame, column: str) -> str:
    """Floor a time column to epoch seconds. Numbers are read as seconds, and naive times as UTC."""
    expr = quoted(column)
    match df.schema[column].dataType:
        case TimestampType():
            return f"unix_seconds({expr})"
        case TimestampNTZType():
            second_of_day = (
                f"hour({expr}) * {HOUR_SEC} + minute({expr}) * 60 + second({expr})"
            )
            return f"(unix_date(date({expr})) * {DAY_SEC}L + {second_of_day})"
        case DateType():
            return f"(unix_date({expr}) * {DAY_SEC}L)"
        case StringType():
            return parse_epoch(expr)
        case IntegralType():
            return f"bigint({expr})"
        case NumericType():
            return f"try_cast(floor({finite_or_null(expr)}) AS BIGINT)"
        case data_type:
            raise TypeError(
                f"Column {column!r} of type {data_type.simpleString()} is not a time"
            )


def _if_valid_epoch(seconds: str, expr: str) -> str:
    return f"IF({seconds} >= {_MIN_EPOCH_SEC} AND {seconds} <= {_MAX_EPOCH_SEC}, {expr}, NULL)"


def utc_date(seconds: str) -> str:
    """Convert epoch seconds to a Gregorian date in UTC; null outside the years 1 to 9999."""
    return _if_valid_epoch(
        seconds, f"date_from_unix_date(int(floor({seconds} / {DAY_SEC})))"
    )


def utc_hour(seconds: str) -> str:
    """Extract the UTC hour of day from epoch seconds; null outside the years 1 to 9999."""
    return _if_valid_epoch(seconds, f"int(pmod({seconds}, {DAY_SEC}) DIV {HOUR_SEC})")
