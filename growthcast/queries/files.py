"""Queries on raw files: the JSON documents in series_files and the CSV files in matrix_exports."""

from pyspark.sql import DataFrame, SparkSession

from growthcast.frames import union_all
from growthcast.operators.matrix import get_rejections_by_mode
from growthcast.sources.matrix_csv import publish_csv
from growthcast.sources.matrix_exports import check_exports
from growthcast.sources.outputs import publish_table
from growthcast.sources.series_json import flatten_series, parse_series
from growthcast.sources.tables import (
    read_documents,
    read_imported_documents,
    read_matrix,
    read_table,
)
from growthcast.workspace import new_work_folder


def read_series_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON documents into one typed row per reading, timestamped in epoch seconds."""
    series_df = parse_series(
        read_documents(spark, data_dir), ["views", "likes", "comments"]
    )
    return flatten_series(series_df).drop("timestamp")


def parse_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's timestamp string and epoch seconds (null for non-standard formats)."""
    return flatten_series(parse_series(read_documents(spark, data_dir))).drop("views")


def parse_free_form_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each reading's timestamp to epoch seconds, accepting common human-readable formats.

    `source` is series_files or imported_files; `file_key` is its file_name or file_id respectively.
    """
    readers = {
        "series_files": read_documents,
        "imported_files": read_imported_documents,
    }
    return union_all(
        flatten_series(
            parse_series(reader(spark, data_dir), free_form_times=True)
        ).selectExpr(
            f"'{source}' AS source", "file_name AS file_key", "reading_no", "ts"
        )
        for source, reader in readers.items()
    )


def rejected_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each file rejected for training or inference, with the mode and reason."""
    rejections_df = get_rejections_by_mode(
        parse_series(read_documents(spark, data_dir))
    )
    return publish_table(
        rejections_df.hint("rebalance"), new_work_folder(spark, "quarantine")
    )


def matrix_export_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each CSV file for expected columns, field count mismatches and a trailing target."""
    return check_exports(read_table(spark, data_dir, "matrix_exports"))


def write_matrix_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived matrix as semicolon-delimited CSV and read it back."""
    return publish_csv(read_matrix(spark, data_dir), new_work_folder(spark, "matrix"))
