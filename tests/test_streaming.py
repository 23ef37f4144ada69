"""Streaming and incremental results match batch results across input splits and restarts."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from growthcast.frames import create_local_df
from growthcast.grid import DEFAULT_GRID
from growthcast.models.forecaster import Forecaster
from growthcast.models.linear import LinearModel
from growthcast.operators.sanitizers import IqrSanitizer
from growthcast.plans.refresh import StoredMatrix
from growthcast.queries import files_sql, series_sql, streams_sql
from growthcast.sources import outputs, tables
from growthcast.sources.folders import Rotation, watch_folder
from growthcast.streaming.files import (
    alert_on_outliers,
    forecast_arrivals,
    ingest_files,
)
from growthcast.streaming.monitoring import monitor_accuracy
from growthcast.streaming.readings import maintain_rows, track_progress
from tests import made_up
from tests.compare import assert_same_rows, run_sql
from tests.made_up import DAY, HOUR, START_TS, WEEK, document, write_files


def split_shuffled_table(table_name: str, num_parts: int = 3) -> list[pa.Table]:
    table = made_up.build_tables()[table_name]
    indices = random.Random(5).sample(range(len(table)), len(table))
    return [table.take(indices[i::num_parts]) for i in range(num_parts)]


def write_input_part(part: pa.Table, data_dir: Path, table_name: str) -> str:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(part, path)
    return str(path)


def delete_last_commit(output_dir: Path) -> None:
    """Simulate each query crashing after writing its last batch but before committing it."""
    for commits_dir in output_dir.glob("**/checkpoint/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for file_name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / file_name).unlink(missing_ok=True)


def run_with_restarts(tmp_path: Path, table_name: str, start_job):
    """Write a table in shuffled parts. After each, restart the job and replay its last batch."""
    for part in split_shuffled_table(table_name):
        write_input_part(part, tmp_path / "in", table_name)
        delete_last_commit(tmp_path / "out")
        job = start_job(f"{tmp_path}/in", f"{tmp_path}/out").wait()
    return job


def test_streaming_inference_matrix_matches_batch(spark, odd_dir, tmp_path):
    def start_job(data_dir, output_dir):
        return maintain_rows(tables.stream_readings(spark, data_dir), output_dir)

    job = run_with_restarts(tmp_path, "view_snapshots", start_job)
    assert_same_rows(job.table(), run_sql(series_sql.INFERENCE_MATRIX, odd_dir))
    assert job.table().count() + job.quarantine().count() == len(made_up.videos())


def test_streaming_progress_matches_batch(spark, odd_dir, tmp_path):
    def start_job(data_dir, output_dir):
        return track_progress(tables.stream_readings(spark, data_dir), output_dir)

    job = run_with_restarts(tmp_path, "view_snapshots", start_job)
    assert_same_rows(job.table(), run_sql(streams_sql.STREAM_SERIES_PROGRESS, odd_dir))
    invalid_df = tables.read_readings(spark, odd_dir).filter(
        "ts IS NULL OR views IS NULL"
    )
    assert_same_rows(job.quarantine().drop("reason"), invalid_df)


def assert_accuracy_matches_batch(job, data_dir):
    expected = run_sql(streams_sql.STREAM_FORECAST_ACCURACY, data_dir)
    assert_same_rows(job.table().select(expected.column_names), expected)


def test_streaming_daily_accuracy_matches_batch(spark, odd_dir, tmp_path):
    def start_job(data_dir, output_dir):
        return monitor_accuracy(tables.stream_forecast_log(spark, data_dir), output_dir)

    job = run_with_restarts(tmp_path, "forecast_log", start_job)
    assert_accuracy_matches_batch(job, odd_dir)


def test_streaming_outlier_alerts_match_batch(spark, odd_dir, tmp_path):
    bounds = IqrSanitizer(columns=DEFAULT_GRID.step_columns).fit(
        tables.read_matrix(spark, odd_dir)
    )

    def start_job(data_dir, output_dir):
        return alert_on_outliers(
            tables.stream_documents(spark, data_dir), bounds, output_dir
        )

    alerts_df = run_with_restarts(tmp_path, "series_files", start_job).table()
    assert {row.direction for row in alerts_df.collect()} == {"low", "high"}
    assert_same_rows(alerts_df, run_sql(streams_sql.STREAM_OUTLIER_ALERTS, odd_dir))


def test_watch_folder_ingests_each_file_exactly_once(spark, odd_dir, tmp_path):
    files = list(made_up.files().items())
    for file_batch in ([], files[:60], files[60:]):
        pattern = write_files(tmp_path / "raw", dict(file_batch))
        delete_last_commit(tmp_path / "out")
        job = ingest_files(watch_folder(spark, pattern), f"{tmp_path}/out").wait()
        assert job.table().isEmpty() == (not file_batch)
    assert_same_rows(job.table(), run_sql(files_sql.FILE_TRAINING_ROWS, odd_dir))
    assert job.table().count() + job.quarantine().count() == len(files)


def test_listing_rotation_scans_subset_of_old_folders_without_missing_files(
    spark, tmp_path
):
    days = [f"{day:02}" for day in range(12)]
    for day in days:
        write_files(tmp_path / "raw" / day, {"late": ""})
    seen_days = []
    for _ in range(2):
        stream_df = watch_folder(
            spark, f"{tmp_path}/raw/*/*", Rotation(recent=2, turns=2)
        )
        quarantined_rows = (
            ingest_files(stream_df, f"{tmp_path}/out").wait().quarantine().collect()
        )
        seen_days.append(sorted(row.file_name[:2] for row in quarantined_rows))
    assert (
        seen_days[0][-2:] == days[-2:]
        and len(seen_days[0]) < 10
        and seen_days[1] == days
    )


def test_running_job_forecasts_new_files(spark, tmp_path):
    forecaster = Forecaster([], ["views_86400"], LinearModel({"views_86400": 2.0}))
    forecaster.save(spark, f"{tmp_path}/model")
    stream_df = watch_folder(spark, write_files(tmp_path / "raw", {}) + "/*")
    job = forecast_arrivals(
        stream_df, f"{tmp_path}/model", f"{tmp_path}/out", every="1 second"
    )
    file_contents = {
        "_long": document([(START_TS, 0), (START_TS + 2 * DAY, 100)]),
        "short": document([(START_TS, 0), (START_TS + 2 * HOUR, 100)]),
        "empty": "",
    }
    write_files(tmp_path / "new", file_contents)
    (tmp_path / "new").rename(tmp_path / "raw" / "day")
    try:
        for _ in range(60):
            job.queries[0].awaitTermination(1)
            if not job.table().isEmpty():
                break
    finally:
        job.stop()
    assert job.table().collect() == [("day/_long", START_TS + HOUR, 100)]
    reasons = dict(job.quarantine().collect())
    assert reasons == {"day/short": "incomplete", "day/empty": "unreadable"}


def test_failed_batch_raises_and_recovers_on_restart(
    spark, odd_dir, tmp_path, monkeypatch
):
    def start_job():
        return monitor_accuracy(
            tables.stream_forecast_log(spark, odd_dir), str(tmp_path)
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(outputs, "create_marker")
        start_job().wait()
    assert_accuracy_matches_batch(start_job().wait(), odd_dir)


def test_stored_matrix_matches_full_rebuild_after_each_merge(spark, tmp_path):
    for delivery_id, part in enumerate(split_shuffled_table("view_snapshots", 4)):
        path = write_input_part(part, tmp_path / "in", "view_snapshots")
        readings_df = tables.snapshots_to_readings(spark.read.parquet(path))
        stored = StoredMatrix(spark, f"{tmp_path}/matrix", training=True)
        stored.merge(readings_df, str(delivery_id))
        assert_same_rows(
            stored.matrix(), run_sql(series_sql.TRAINING_MATRIX, f"{tmp_path}/in")
        )


def test_late_readings_move_row_between_matrix_and_quarantine(
    spark, tmp_path, monkeypatch
):
    def create_readings(*rows):
        schema = "video_id INT, ts BIGINT, views BIGINT"
        return create_local_df(spark, [(1, *row) for row in rows], schema)

    stored = StoredMatrix(spark, str(tmp_path), training=True)

    def get_state():
        rows = stored.matrix().select("ts", "views_604800").collect()
        return [
            *map(tuple, rows),
            *(row.reason for row in stored.quarantine().collect()),
        ]

    stored.merge(
        create_readings((DAY, 10), (2 * DAY, 20), (WEEK, None), (30 * DAY, 99)), "a"
    )
    assert get_state() == ["missing_views"]

    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(outputs, "create_marker")
        stored.merge(create_readings((0, 0)), "b")
    assert get_state() == ["missing_views"]

    for delivery_id in ("b", "b", "again"):
        stored.merge(create_readings((0, 0)), delivery_id)
        assert get_state() == [(HOUR, 70)]
    assert len(stored.table.output.versions()) == 3

    stored.merge(create_readings((None, 5)), "c")
    assert get_state() == ["bad_timestamp"]

    with pytest.raises(ValueError, match="other columns"):
        StoredMatrix(spark, str(tmp_path), training=False)
