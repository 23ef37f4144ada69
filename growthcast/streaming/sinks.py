"""Streaming table sinks that can be stopped at any point without losing or duplicating rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from growthcast.operators.matrix import accepted, get_rejected_rows
from growthcast.sources.key_buckets import BucketSizing
from growthcast.sources.keyed_table import KeyedTable

# Aggregate rows are narrow, and full scans are far more common than key lookups.
_TOTALS_SIZING = BucketSizing(bucket_rows=2**22, group_rows=2**16)


@dataclass(frozen=True)
class StreamJob:
    """Running streaming queries, with readers for their output and quarantine tables."""

    queries: Sequence[StreamingQuery]
    table: Callable[[], DataFrame]
    quarantine: Callable[[], DataFrame] | None = None

    def wait(self) -> "StreamJob":
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self

    def checked(self) -> DataFrame:
        """Return the union of accepted and quarantined rows. Accepted rows have a null reason."""
        return self.table().unionByName(self.quarantine(), allowMissingColumns=True)

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def create_stream_writer(
    stream: DataFrame, output_dir: str, every: str | None
) -> DataStreamWriter:
    """Create a stream writer that resumes from `<output_dir>/checkpoint`.

    If `every` is a trigger interval such as `5 minutes`, the query runs until stopped. Otherwise
    it processes the available data and terminates, which suits a scheduled job.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream.writeStream.options(
        checkpointLocation=f"{output_dir}/checkpoint"
    ).trigger(**trigger)


def append(
    stream: DataFrame,
    output_dir: str,
    every: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamJob:
    """Append to Parquet in `<output_dir>/table`. The file sink commits each batch exactly once."""
    path = f"{output_dir}/table"
    query = (
        create_stream_writer(stream, output_dir, every)
        .partitionBy(*partition_by)
        .start(path, "parquet")
    )
    return StreamJob(
        [query], lambda: stream.sparkSession.read.schema(stream.schema).parquet(path)
    )


def append_with_quarantine(
    validated_df: DataFrame, key: str, output_dir: str, every: str | None = None
) -> StreamJob:
    """Append accepted rows to a table and rejected rows to its quarantine.

    Both are partitions of the same sink, so the input is read once and they commit atomically.
    """
    outcomes_df = validated_df.selectExpr(
        "*", "IF(reason IS NULL, 'accepted', 'quarantined') AS outcome"
    )
    job = append(outcomes_df, output_dir, every, partition_by=["outcome"])

    def read_partition(outcome: str) -> DataFrame:
        return job.table().filter(f"outcome = '{outcome}'").drop("outcome")

    return StreamJob(
        job.queries,
        table=lambda: accepted(read_partition("accepted")),
        quarantine=lambda: get_rejected_rows(read_partition("quarantined"), key),
    )


def upsert(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    every: str | None = None,
) -> StreamJob:
    """Upsert a streaming aggregate into `<output_dir>/table`, writing only the changed groups.

    Writes are idempotent: a batch replayed after a restart upserts the same rows again.
    """
    spark = aggregated_df.sparkSession
    table = KeyedTable(
        spark, f"{output_dir}/table", keys, aggregated_df.schema, sizing=_TOTALS_SIZING
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, f"batch-{batch_id}")
        table.expire()

    query = (
        create_stream_writer(aggregated_df, output_dir, every)
        .outputMode("update")
        .foreachBatch(upsert_batch)
        .start()
    )
    return StreamJob([query], table.read)
