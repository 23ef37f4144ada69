"""Read and write matrices as `;`-separated CSV with a header, without loss of precision."""

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from growthcast.grid import DEFAULT_GRID, Grid
from growthcast.operators.columns import counter_columns, select_finite
from growthcast.reporting import report_values
from growthcast.sources.field_kinds import infer_column_types, cast_columns
from growthcast.sources.matrix_exports import SEPARATOR, load_exports, read_headers
from growthcast.sources.matrix_headers import (
    TIME_HEADER,
    Headers,
    age_of,
    column_names,
    build_export_layout,
)
from growthcast.sources.outputs import VersionedOutput
from growthcast.workspace import materialize

_CSV_OPTIONS = {
    "sep": SEPARATOR,
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Types of the built-in columns that aren't doubles.
_COLUMN_TYPES = {
    "video_id": LongType(),
    "file_name": StringType(),
    "row_id": StringType(),
    "ts": LongType(),
}


def write_csv(matrix: DataFrame, path: str, views_prefix: str = "views_") -> None:
    """Write part files with headers to a new directory. Set `views_prefix` for legacy tools."""
    renames = {
        column: f"{views_prefix}{age}"
        for age, column in counter_columns(matrix).items()
    }
    matrix.withColumnsRenamed(renames).write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output using the schema's names, replacing NaN and infinity with null.

    A row that doesn't match the schema fails the job.
    """
    # Only string columns can contain line breaks. Files without them stay splittable.
    has_strings = StringType() in (field.dataType for field in schema)
    reader = spark.read.options(**_CSV_OPTIONS, mode="FAILFAST")
    # Spark reads an empty key as null, but keys are never null.
    return select_finite(
        reader.csv(path, schema, multiLine=has_strings).fillna(""), schema.names
    )


def publish_csv(
    matrix: DataFrame, root: str, views_prefix: str = "views_"
) -> DataFrame:
    """Publish the matrix as a new CSV version of the output at `root` and read it back."""
    spark = matrix.sparkSession
    path = VersionedOutput(spark, root).publish(
        lambda folder: write_csv(matrix, folder, views_prefix)
    )
    return read_csv(spark, path, matrix.schema)


def _read_keyed_csv(
    spark: SparkSession, path: str, numbers: Collection[str]
) -> DataFrame:
    names = column_names(
        spark.read.options(**_CSV_OPTIONS | {"header": False}).csv(path).first()
    )
    builtin_columns = [name for name in names if name in _COLUMN_TYPES]
    extra_columns = [
        name
        for name in names
        if name not in (*builtin_columns, *numbers) and age_of(name) is None
    ]

    def build_schema(string_columns: Iterable[str]) -> StructType:
        types = _COLUMN_TYPES | dict.fromkeys(string_columns, StringType())
        return StructType(
            [StructField(name, types.get(name, DoubleType())) for name in names]
        )

    # Type inference reads in splits, so drop multiline continuations, which lack a key and ts.
    inference_df = (
        spark.read.options(**_CSV_OPTIONS)
        .csv(path, build_schema(extra_columns))
        .dropna(subset=builtin_columns)
    )
    non_numeric_types = {
        name: dtype
        for name, dtype in infer_column_types(inference_df, extra_columns).items()
        if dtype != "number"
    }
    return cast_columns(
        read_csv(spark, path, build_schema(non_numeric_types)), non_numeric_types
    )


def _is_keyed_header(fields: list[str]) -> bool:
    """Check for this library's header format. A legacy export may also have a column named ts."""
    has_key = bool(fields) and fields[0] in _COLUMN_TYPES.keys() - {"ts"}
    return "ts" in fields and (has_key or TIME_HEADER not in fields)


def _read_matrix(
    spark: SparkSession,
    path: str,
    grid: Grid | None,
    keep: Callable[[DataFrame], DataFrame],
    numbers: Collection[str] = (),
) -> DataFrame:
    if published := VersionedOutput(spark, path).latest():
        return keep(_read_keyed_csv(spark, published.path, numbers))
    headers = Headers.of(read_headers(spark, path))
    if not headers.files:
        raise FileNotFoundError(f"There is no CSV file with a header at {path}")
    if not _is_keyed_header(headers.usable):
        if headers.partial:
            report_values(
                spark, "Columns left out", path=path, not_in_all_files=headers.partial
            )
        return load_exports(
            spark, path, build_export_layout(grid, headers.usable)
        ).drop("file_name")
    if headers.has_underscored_files:
        raise ValueError(
            f"Spark would skip the keyed files in {path} whose names start with _"
        )
    if not headers.are_equal:
        raise ValueError(f"The keyed files in {path} have different headers")
    return keep(_read_keyed_csv(spark, path, numbers))


def open_matrix(
    spark: SparkSession,
    path: str,
    grid: Grid | None = DEFAULT_GRID,
    numbers: Collection[str] = (),
) -> DataFrame:
    """Read a CSV matrix, with the key as its first column and views columns named `views_<age>`.

    `path` is a versioned output or plain CSV files, either in this library's format or legacy
    exports, which are keyed by row_id. Exports yield views for every age in any header or the grid,
    plus the other columns common to all files. Dropped columns and missing files are reported.
    Columns other than the key, timestamp and views are inferred as numeric, boolean, timestamp or
    string from the majority of their values.

    Type inference requires a scan. In this library's files, columns listed in `numbers` skip it:
    like the views, they are read as doubles, and a non-numeric value fails the job.
    """
    return _read_matrix(spark, path, grid, keep=lambda df: df, numbers=numbers)


def load_matrix(
    spark: SparkSession, path: str, grid: Grid | None = DEFAULT_GRID
) -> DataFrame:
    """Like `open_matrix`, but materialize the result for jobs that scan it repeatedly."""
    return _read_matrix(spark, path, grid, keep=materialize)
