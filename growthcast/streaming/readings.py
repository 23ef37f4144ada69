"""Streaming jobs over readings: rows with a key, ts in epoch seconds, and a counter."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from growthcast.frames import create_local_df
from growthcast.functions.sql import quoted
from growthcast.grid import DEFAULT_GRID, Grid
from growthcast.plans.refresh import StoredMatrix
from growthcast.sources.stored_points import POINTS_PER_BUCKET, PointWriter, load_points
from growthcast.streaming.sinks import StreamJob, append, upsert, create_stream_writer


def maintain_rows(
    readings: DataFrame,
    output_dir: str,
    key: str = "video_id",
    grid: Grid = DEFAULT_GRID,
    every: str | None = None,
    *,
    training: bool = False,
    extend: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamJob:
    """Maintain one matrix row per series, updating or retracting it when late readings arrive.

    Each micro-batch is merged into a `StoredMatrix` with the batch operators. A per-key stateful
    function would instead send all readings for a hot key through a single task.
    """
    spark = readings.sparkSession
    key_type = dict(readings.dtypes)[key]
    stored_matrix = StoredMatrix(
        spark,
        f"{output_dir}/table",
        grid,
        training=training,
        key=key,
        key_type=key_type,
        extend=extend,
    )
    query = (
        create_stream_writer(readings, output_dir, every)
        .foreachBatch(
            lambda batch_df, batch_id: stored_matrix.merge(
                batch_df, f"batch-{batch_id}"
            )
        )
        .start()
    )
    return StreamJob([query], stored_matrix.matrix, stored_matrix.quarantine)


def maintain_points(
    readings: DataFrame,
    output_dir: str,
    key: str = "video_id",
    counter: str = "views",
    every: str | None = None,
    bucket_points: int = POINTS_PER_BUCKET,
) -> StreamJob:
    """Maintain bucketed points in `<output_dir>/points` for resampling with any method or grid.

    The stream is stateless, accepts arbitrarily late readings, and is idempotent on batch replay.
    """
    spark = readings.sparkSession
    points_path = f"{output_dir}/points"
    writer = PointWriter(spark, points_path, key, counter, bucket_points=bucket_points)
    if not writer.output.settled():
        writer.add(create_local_df(spark, [], readings.schema.toDDL()))

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        writer.add(batch_df)
        writer.expire()

    query = (
        create_stream_writer(readings, output_dir, every)
        .foreachBatch(write_batch)
        .start()
    )
    return StreamJob([query], lambda: load_points(spark, points_path))


def compute_series_progress(
    readings: DataFrame, key: str = "video_id", grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Compute begin_ts, last_ts, the latest count and the stage per series, for a batch or stream.

    The stage starts as `collecting`, becomes `day_done` once the series exceeds the grid span and
    can be scored, and `week_done` once it reaches the target age and can be used for training.
    """
    counter = quoted(grid.counter)
    stage_expr = f"""CASE
        WHEN latest.ts - begin_ts >= {grid.target_sec} THEN 'week_done'
        WHEN latest.ts - begin_ts > {grid.span_sec} THEN 'day_done'
        ELSE 'collecting'
    END"""
    return (
        readings.filter(f"ts IS NOT NULL AND {counter} IS NOT NULL")
        .groupBy(key)
        .agg(expr("min(ts) AS begin_ts"), expr(f"max(struct(ts, {counter})) AS latest"))
        .selectExpr(
            quoted(key),
            "begin_ts",
            "latest.ts AS last_ts",
            f"latest.{counter} AS {quoted(f'latest_{grid.counter}')}",
            f"{stage_expr} AS stage",
        )
    )


def track_progress(
    readings: DataFrame,
    output_dir: str,
    key: str = "video_id",
    grid: Grid = DEFAULT_GRID,
    every: str | None = None,
) -> StreamJob:
    """Upsert `compute_series_progress` results and quarantine readings with a null ts or count."""
    reason_expr = f"""CASE
        WHEN ts IS NULL THEN 'bad_timestamp'
        WHEN {quoted(grid.counter)} IS NULL THEN 'missing_{grid.counter}'
    END"""
    rejected_df = readings.selectExpr("*", f"{reason_expr} AS reason").filter(
        "reason IS NOT NULL"
    )
    progress_job = upsert(
        compute_series_progress(readings, key, grid), [key], output_dir, every
    )
    quarantine_job = append(rejected_df, f"{output_dir}/quarantine", every)
    return StreamJob(
        [*progress_job.queries, *quarantine_job.queries],
        progress_job.table,
        quarantine_job.table,
    )
