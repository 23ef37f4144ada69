"""Tests for building matrices, quarantine tables and CSV output from raw files and readings."""

import json
from pathlib import Path

import pytest

from growthcast import Grid
from growthcast.frames import create_local_df
from growthcast.operators.matrix import build_rows_from_readings
from growthcast.plans import datasets
from growthcast.queries import files_sql
from growthcast.sources.folders import read_folder
from growthcast.sources.matrix_csv import load_matrix
from growthcast.sources.outputs import VersionedOutput
from growthcast.sources.series_json import flatten_series, parse_series
from growthcast.sources.tables import FILES_SCHEMA, read_documents, read_readings
from tests.compare import assert_same_rows, run_sql
from tests.made_up import (
    DAY,
    HOUR,
    START_TS,
    VIEW_COLUMNS,
    document,
    files,
    videos,
    write_files,
)

SHORT_DOCUMENT = document(
    [(START_TS, 0), (START_TS + 5400, 900), (START_TS + 3 * HOUR, 1440)]
)


def documents(spark, **bodies):
    return create_local_df(spark, bodies.items(), FILES_SCHEMA)


def test_short_series_has_null_late_hours_and_extrapolated_target(spark):
    row = datasets.validate_documents(
        documents(spark, a=SHORT_DOCUMENT), training=True
    ).first()
    assert (row.ts, row.views_3600, row.views_7200) == (START_TS + HOUR, 600, 1080)
    assert (row.views_10800, row.views_604800) == (None, 60840)


@pytest.mark.parametrize(
    ("job", "mode", "sql"),
    [
        (datasets.training_set_from_files, "training", files_sql.FILE_TRAINING_ROWS),
        (datasets.inference_set_from_files, "inference", files_sql.FILE_INFERENCE_ROWS),
    ],
    ids=["training", "inference"],
)
def test_each_file_is_accepted_or_quarantined(spark, odd_dir, tmp_path, job, mode, sql):
    dataset = job(
        read_folder(spark, write_files(tmp_path / "raw", files())), f"{tmp_path}/out"
    )
    rejected_sql = f"SELECT file_name, reason FROM ({files_sql.REJECTED_SERIES}) WHERE mode = '{mode}'"
    assert_same_rows(dataset.matrix, run_sql(sql, odd_dir))
    assert_same_rows(dataset.quarantine, run_sql(rejected_sql, odd_dir))


@pytest.mark.parametrize("training", [True, False])
def test_documents_and_long_format_readings_match_on_custom_grid(
    spark, odd_dir, training
):
    grid = Grid(steps=7, step_sec=1801, target_sec=2 * DAY)
    raw_df = read_documents(spark, odd_dir)
    readings = flatten_series(parse_series(raw_df))
    from_readings = build_rows_from_readings(
        readings, "file_name", grid, training=training
    )
    from_documents = datasets.validate_documents(raw_df, grid, training=training)
    assert_same_rows(
        from_readings,
        from_documents.filter("coalesce(reason, '') NOT IN ('unreadable', 'no_data')"),
    )


def test_each_video_is_accepted_or_quarantined(spark, odd_dir, tmp_path, reports):
    dataset = datasets.build_training_set_from_readings(
        read_readings(spark, odd_dir), str(tmp_path)
    )
    reason_counts = {"bad_timestamp": 2, "missing_views": 3, "too_few_points": 3}
    assert dict(dataset.quarantine.groupBy("reason").count().collect()) == reason_counts
    assert reports("Series") == [reason_counts | {"accepted": len(videos()) - 8}]
    assert dataset.matrix.count() == len(videos()) - 8


def test_csv_header_is_in_offset_order(spark, tmp_path):
    datasets.training_set_from_files(documents(spark, a=SHORT_DOCUMENT), str(tmp_path))
    part_file = next(
        Path(VersionedOutput(spark, f"{tmp_path}/matrix").current()).glob("*.csv")
    )
    assert part_file.read_text().splitlines()[0].split(";") == [
        "file_name",
        "ts",
        *VIEW_COLUMNS,
    ]


def test_rerun_replaces_matrix_only_on_success(spark, tmp_path):
    datasets.training_set_from_files(
        documents(spark, a=SHORT_DOCUMENT, b=SHORT_DOCUMENT), str(tmp_path)
    )
    datasets.training_set_from_files(documents(spark, c=SHORT_DOCUMENT), str(tmp_path))
    with pytest.raises(ValueError, match="No series is usable"):
        datasets.training_set_from_files(documents(spark, d="{}"), str(tmp_path))
    assert [
        row.file_name for row in load_matrix(spark, f"{tmp_path}/matrix").collect()
    ] == ["c"]


def test_custom_counter_with_free_form_times(spark):
    data = [
        {"timestamp": "1 January 2024, 12:00 am", "likes": 0},
        {"timestamp": "Mon, 01 Jan 2024 04:00:00 +0200", "likes": 10},
    ]
    raw_df = documents(spark, a=json.dumps({"data": data}))
    grid = Grid(counter="likes")
    assert (
        datasets.validate_documents(raw_df, grid, training=False).first().reason
        == "bad_timestamp"
    )
    lenient_df = datasets.validate_documents(
        raw_df, grid, training=False, free_form_times=True
    )
    assert lenient_df.first().likes_3600 == 5
