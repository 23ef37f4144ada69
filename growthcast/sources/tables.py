"""Batch and streaming readers for the tables in a data directory, stored as `<name>.parquet`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from growthcast.frames import ensure_parallelism
from growthcast.grid import DEFAULT_GRID
from growthcast.operators.columns import select_finite
from growthcast.operators.points import to_readings
from growthcast.session import get_shuffle_partitions

# Explicit schemas for the tables that can also be read as streams.
SNAPSHOTS_SCHEMA = (
    "video_id BIGINT, observed_at TIMESTAMP, views BIGINT, likes BIGINT, comments BIGINT, "
    "received_at TIMESTAMP"
)
FILES_SCHEMA = "file_name STRING, body STRING"
FORECAST_LOG_SCHEMA = (
    "forecast_id BIGINT, video_id BIGINT, model_name STRING, split_name STRING, "
    "scored_at TIMESTAMP, actual DOUBLE, predicted DOUBLE"
)
# Cap the micro-batch size so that little work is lost if a query stops partway through a backlog.
_MAX_BATCH_BYTES = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Stream the table's existing files, then new files as they arrive."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", _MAX_BATCH_BYTES
    )
    # A glob pattern lets the path match either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def snapshots_to_readings(
    snapshots: DataFrame, counters: Sequence[str] = ("views",)
) -> DataFrame:
    """Convert batch or streaming snapshots to readings: video_id, ts (epoch seconds), counters."""
    return to_readings(snapshots, "video_id", "observed_at", counters)


def read_readings(
    spark: SparkSession, data_dir: str, counters: Sequence[str] = ("views",)
) -> DataFrame:
    """Read view_snapshots and convert it to readings."""
    return snapshots_to_readings(
        read_table(spark, data_dir, "view_snapshots"), counters
    )


def stream_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots_to_readings(
        _stream_table(spark, data_dir, "view_snapshots", SNAPSHOTS_SCHEMA)
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read file_name and body from series_files, which stores one raw JSON file per row."""
    return ensure_parallelism(
        read_table(spark, data_dir, "series_files").select("file_name", "body")
    )


def read_imported_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read other collectors' raw JSON files from imported_files, using file_id as file_name."""
    imported_df = read_table(spark, data_dir, "imported_files")
    return ensure_parallelism(
        imported_df.selectExpr("string(file_id) AS file_name", "body")
    )


def stream_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    # Repartition: a micro-batch is often one file, and shuffling is far cheaper than parsing.
    documents = _stream_table(spark, data_dir, "series_files", FILES_SCHEMA)
    return documents.repartition(get_shuffle_partitions(spark), "file_name")


def stream_forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_table(spark, data_dir, "forecast_log", FORECAST_LOG_SCHEMA)


def read_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read view_matrix with columns in offset order, replacing NaN and infinity with null."""
    matrix = read_table(spark, data_dir, "view_matrix")
    return select_finite(matrix, ["video_id", "ts", *DEFAULT_GRID.value_columns])
