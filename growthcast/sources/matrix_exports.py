"""Parse legacy matrix exports: `;`-separated files with varying headers and possibly dirty values.

Lines end in LF or CRLF. Empty lines are skipped, and the first non-empty line is the header. There
is no quoting or trimming. Columns are matched by name per file, using the leftmost match. Fields
that are missing or not finite decimal numbers become null. Only `load_exports` also parses
booleans, timestamps and strings, in columns other than the timestamp and views.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from growthcast.functions.sql import (
    array,
    finite_or_null,
    pushdown_barrier,
    quoted,
    text,
)
from growthcast.grid import DEFAULT_GRID, Grid
from growthcast.operators.columns import require_columns
from growthcast.reporting import report_values
from growthcast.sources.field_kinds import (
    DECIMAL_PATTERN,
    infer_column_types,
    cast_columns,
)
from growthcast.sources.filesystem import is_folder
from growthcast.sources.folders import read_first_lines, read_in_splits
from growthcast.sources.matrix_headers import (
    Layout,
    age_of,
    build_export_layout,
    views_field_aliases,
)
from growthcast.workspace import materialize

SEPARATOR = ";"

# Maximum number of unreadable files listed in a report.
_MAX_REPORTED_FILES = 100
_SPLIT_BYTES = 2**21


def _split_fields_sql(line: str) -> str:
    return f"split({line}, {text(SEPARATOR)})"


def _column_positions_sql(layout: Layout) -> str:
    """Build SQL for each column's 1-based position in `header`, or null if it is missing."""
    aliases = array(array(map(text, names)) for names in layout.values())
    matches = (
        "array_remove(transform(names, name -> int(array_position(header, name))), 0)"
    )
    return f"transform({aliases}, names -> array_min({matches}))"


def _parse_lines(
    lines: DataFrame, value_columns: Sequence[str], as_text: Sequence[str]
) -> DataFrame:
    """Parse rows of file_name, row_id, line and column positions into a matrix."""
    decimal = f"IF(field RLIKE r'{DECIMAL_PATTERN}', field, NULL)"
    # Floor as a decimal for exactness; the range check on the double excludes extreme exponents.
    exact_floor = "try_cast(floor(try_cast(texts[0] AS DECIMAL(38, 18))) AS BIGINT)"
    seconds = f"""CASE
        WHEN abs(numbers[0]) < 0.5 THEN floor(numbers[0])
        WHEN abs(numbers[0]) < 1e19 THEN {exact_floor}
    END"""
    value_exprs = (
        f"{f'picked[{i}]' if column in as_text else finite_or_null(f'numbers[{i}]')} AS {quoted(column)}"
        for i, column in enumerate(value_columns, start=1)
    )
    return (
        lines.selectExpr(
            "*", f"{pushdown_barrier(_split_fields_sql('line'))} AS fields"
        )
        .selectExpr(
            "file_name",
            "row_id",
            "transform(positions, p -> get(fields, p - 1)) picked",
        )
        .selectExpr("*", f"transform(picked, field -> {decimal}) AS texts")
        .selectExpr("*", "try_cast(texts AS ARRAY<DOUBLE>) AS numbers")
        .selectExpr("file_name", "row_id", f"{seconds} AS ts", *value_exprs)
    )


def _extract_headers(files: DataFrame, layout: Layout) -> DataFrame:
    """Add the header fields, column positions and data lines parsed from each file body."""
    require_columns(files, ["file_name", "body"])
    lines = r"array_remove(split(replace(coalesce(body, ''), '\r\n', '\n'), '\n'), '')"
    header = _split_fields_sql("coalesce(get(lines, 0), '')")
    return (
        files.selectExpr("*", f"{pushdown_barrier(lines)} AS lines")
        .selectExpr(
            "*",
            f"{pushdown_barrier(header)} AS header",
            "slice(lines, 2, size(lines)) AS data",
        )
        .selectExpr("*", f"{_column_positions_sql(layout)} AS positions")
    )


def _parse_splits(
    splits: DataFrame,
    layout: Layout,
    as_text: Sequence[str] = (),
    mark_unreadable: bool = False,
) -> DataFrame:
    """Parse splits into rows. With `mark_unreadable`, a null body yields a row with no row_id."""
    row_id = "IF(line_no >= 0, format_string('%s:%015d:%010d', file_name, start, line_no), NULL)"
    unreadable_flag = f"{mark_unreadable} AND body IS NULL AS is_marked"
    lines = (
        _extract_headers(splits, layout)
        .selectExpr("file_name", "start", "positions", unreadable_flag, "data")
        .selectExpr("*", "posexplode_outer(data) AS (line_no, line)")
        .filter("line_no IS NOT NULL OR is_marked")
        .selectExpr("*", f"{row_id} AS row_id")
    )
    return _parse_lines(lines, list(layout)[1:], as_text)


def parse_exports(files: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Parse rows of file_name and body into a single typed matrix.

    Returns file_name, row_id (the lines have no natural key), ts and the value columns.
    """
    return _parse_splits(files.withColumn("start", lit(0)), build_export_layout(grid))


def _to_glob_pattern(spark: SparkSession, path: str) -> str:
    return f"{path}/*" if is_folder(spark, path) else path


def read_exports(
    spark: SparkSession,
    path: str,
    grid: Grid = DEFAULT_GRID,
    extra_fields: Sequence[str] = (),
    split_bytes: int = _SPLIT_BYTES,
    manifest: str | None = None,
) -> DataFrame:
    """Like `parse_exports`, but read a file, directory or glob, splitting large files across tasks.

    Header fields in `extra_fields` become additional columns. Missing files yield no rows.
    """
    splits = read_in_splits(spark, _to_glob_pattern(spark, path), split_bytes, manifest)
    return _parse_splits(splits, build_export_layout(grid, extra_fields))


def load_exports(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Like `read_exports`, but materialize the result and report unreadable files and directories.

    Each extra column's type is inferred from the majority of its values.
    """
    extra_columns = [
        name
        for name, (field, *_) in layout.items()
        if name != "ts" and age_of(field) is None
    ]
    splits = read_in_splits(spark, _to_glob_pattern(spark, path), _SPLIT_BYTES)
    df = materialize(
        _parse_splits(splits, layout, as_text=extra_columns, mark_unreadable=True)
    )
    unreadable_df = df.filter("row_id IS NULL").select("file_name").distinct()
    if count := unreadable_df.count():
        file_names = [
            row.file_name
            for row in unreadable_df.orderBy("file_name").take(_MAX_REPORTED_FILES)
        ]
        report_values(
            spark, "Unreadable files", path=path, count=count, first_names=file_names
        )
    df = df.filter("row_id IS NOT NULL")
    return (
        materialize(cast_columns(df, infer_column_types(df, extra_columns)))
        if extra_columns
        else df
    )


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return file_name and the `header` fields of each non-empty file."""
    first_lines = read_first_lines(spark, _to_glob_pattern(spark, path))
    parsed_df = _extract_headers(first_lines, build_export_layout(None))
    return parsed_df.filter("size(lines) > 0").select("file_name", "header")


def check_exports(files: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Profile each file: columns present, whether the target is last, and ragged line count."""
    target_names = array(map(text, views_field_aliases(grid.target_sec)))
    is_ragged = f"size({_split_fields_sql('line')}) != size(header)"
    return _extract_headers(files, build_export_layout(grid)).selectExpr(
        "file_name",
        "positions[0] IS NOT NULL AS has_timestamp",
        "element_at(positions, -1) IS NOT NULL AS has_target",
        f"array_contains({target_names}, element_at(header, -1)) AS target_is_last",
        f"size(array_compact(slice(positions, 2, {grid.steps}))) AS hour_columns",
        "bigint(size(data)) AS data_lines",
        f"bigint(size(filter(data, line -> {is_ragged}))) AS ragged_lines",
    )
