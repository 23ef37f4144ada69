"""Test timestamp parsing, folder and CSV sources, versioned outputs and keyed tables."""

import gzip
from datetime import date, datetime

import pyarrow as pa
import pytest

from growthcast.frames import create_local_df
from growthcast.functions.free_form_times import parse_free_form
from growthcast.functions.times import to_epoch_seconds
from growthcast.plans.datasets import training_set_from_files
from growthcast.queries import files
from growthcast.sources import folders, outputs
from growthcast.sources.folders import read_folder, read_in_splits
from growthcast.sources.key_buckets import BucketSizing
from growthcast.sources.keyed_table import KeyedTable
from growthcast.sources.matrix_csv import load_matrix, publish_csv
from growthcast.sources.matrix_exports import parse_exports, read_exports
from growthcast.sources.outputs import VersionedOutput, load_table, publish_table
from growthcast.sources.tables import FILES_SCHEMA
from tests.compare import assert_same_rows, get_executed_plan
from tests.made_up import (
    EXPORTS,
    FREE_FORM_TIMES,
    MARCH_5_TS,
    NAN,
    START_TS,
    document,
    to_datetime,
    write_files,
)


def seconds_of(spark, values, data_type):
    df = create_local_df(spark, zip(values), f"time {data_type}")
    return [row[0] for row in df.selectExpr(to_epoch_seconds(df, "time")).collect()]


def test_parses_only_standard_timestamp_formats(spark):
    expected = {
        "2024-03-05T14:00:00Z": MARCH_5_TS,
        "2024-03-05 14:00:00": MARCH_5_TS,
        "2024-03-05T14:00:00.999999999999": MARCH_5_TS,
        "2024-03-05T17:00:00.5+03:00": MARCH_5_TS,
        "2024-03-05 10:30:00-03:30": MARCH_5_TS,
        "Mar 5 2024 14:00:00": MARCH_5_TS,
        "Mar 05 2024 14:00:00": MARCH_5_TS,
        "1969-12-31T23:59:59.5Z": -1,
        "2024-03-10 02:30:00": 1_710_037_800,
    } | dict.fromkeys(
        [
            *(
                None,
                "",
                "now",
                "2024-03-05",
                "2024-03-05T14:00",
                " 2024-03-05 14:00:00",
            ),
            *("2024-03-05t14:00:00z", "2024-03-05T14:00:00Z\n", "2024-03-05T24:00:00Z"),
            *("2023-02-29T00:00:00Z", "2024-13-01T00:00:00Z", "2024-03-05T14:00:60Z"),
            *("MAR 5 2024 14:00:00", "March 5 2024 14:00:00", "Feb 30 2024 14:00:00"),
        ]
    )
    assert dict(zip(expected, seconds_of(spark, expected, "STRING"))) == expected


@pytest.mark.parametrize(
    ("kind", "values", "expected"),
    [
        ("TIMESTAMP", [to_datetime(START_TS + 0.9), to_datetime(-0.5)], [START_TS, -1]),
        ("TIMESTAMP_NTZ", [datetime(2024, 3, 5, 14, 0, 0, 900)], [MARCH_5_TS]),
        ("DATE", [date(2024, 1, 1)], [START_TS]),
        ("DOUBLE", [START_TS + 0.9, -0.5, NAN], [START_TS, -1, None]),
    ],
)
def test_time_columns_are_floored_to_utc_seconds(spark, kind, values, expected):
    assert seconds_of(spark, values, kind) == expected


def test_free_form_times_are_parsed_without_python_udfs(spark, odd_dir):
    readings_df = files.parse_free_form_times(spark, odd_dir)
    imported_df = readings_df.filter(
        "source = 'imported_files' AND file_key = '1'"
    ).orderBy("reading_no")
    assert (
        dict(zip(FREE_FORM_TIMES, (row.ts for row in imported_df.collect())))
        == FREE_FORM_TIMES
    )
    standard_df = files.parse_epoch(spark, odd_dir).dropna().drop("timestamp")
    assert standard_df.exceptAll(
        readings_df.filter("source = 'series_files'").drop("source")
    ).isEmpty()
    assert "Python" not in get_executed_plan(readings_df)


def test_day_first_only_affects_ambiguous_dates(spark):
    timestamps = [
        "05.03.2024 14:00",
        "2024/03/05 14:00",
        "Mar 5 2024 14:00",
        "03/25/2024 14:00",
    ]
    df = create_local_df(spark, zip(timestamps), "time STRING")
    actual = [
        row[0]
        for row in df.selectExpr(parse_free_form("time", day_first=True)).collect()
    ]
    assert actual == [
        MARCH_5_TS,
        MARCH_5_TS,
        MARCH_5_TS,
        FREE_FORM_TIMES["25.03.2024 14:00:00"],
    ]


def test_glob_includes_underscore_files_and_skips_hidden_files(spark, tmp_path):
    expected = {"_a.json": "1", "-b.json": "é\n2", "C d%20.json": ""}
    folder = tmp_path / "raw files"
    write_files(
        folder, expected | {".partial.json": "3", "notes.txt": "4", "e.JSON": "5"}
    )
    (folder / "binary.json").write_bytes(b"\xff\xfe")
    (folder / "nested.json").mkdir()
    assert dict(read_folder(spark, f"{folder}/*.json").collect()) == expected | {
        "binary.json": None
    }
    assert dict(read_folder(spark, f"{folder}/_a.json").collect()) == {"_a.json": "1"}
    with pytest.raises(FileNotFoundError):
        read_folder(spark, f"{tmp_path}/elsewhere/*.json")


def test_files_in_several_folders_keep_distinct_names(spark, tmp_path):
    for month in ("2024-01", "2024-02", "2023-12"):
        write_files(tmp_path / month, {"a.json": month})
    actual = dict(read_folder(spark, f"{tmp_path}/2024-*/*.json").collect())
    assert actual == {"2024-01/a.json": "2024-01", "2024-02/a.json": "2024-02"}


def test_missing_file_is_quarantined_without_failing_job(spark, tmp_path):
    pattern = write_files(
        tmp_path / "raw", {"here": document([(START_TS, 1), (START_TS + 9000, 2)])}
    )
    (tmp_path / "raw" / "gone").symlink_to(tmp_path / "nowhere")
    dataset = training_set_from_files(read_folder(spark, pattern), f"{tmp_path}/out")
    assert [row.file_name for row in dataset.matrix.collect()] == ["here"]
    assert dataset.quarantine.collect() == [("gone", "unreadable")]


def test_flat_folder_is_listed_in_bounded_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "_BATCH_NAMES", 10)
    write_files(tmp_path, dict.fromkeys(map(str, range(25))))
    root_batches = [pa.record_batch({"file_name": [""], "tick": [0]})]
    batches = folders._list_level(tmp_path.as_uri(), "*", True, None, root_batches)
    assert [batch.num_rows for batch in batches] == [10, 10, 5]


def test_exports_are_parsed_with_per_file_headers(spark):
    matrix_df = parse_exports(
        create_local_df(spark, EXPORTS.items(), FILES_SCHEMA)
    ).orderBy("row_id")
    rows = matrix_df.select(
        "file_name", "ts", "views_3600", "views_7200", "views_604800"
    ).collect()
    assert [tuple(row) for row in rows] == [
        ("out_1.csv", 1634660608, 1.5, 2, 3),
        ("out_2.csv", -1, 4711650, None, 9),
        ("out_2.csv", None, 0.5, None, 9),
        ("out_3.csv", 5, 7, None, None),
        ("out_3.csv", 5, 7, None, None),
        ("out_3.csv", 5, None, None, None),
        ("out_3.csv", 1, 3, None, None),
        *[("out_4.csv", None, None, None, None)] * 3,
    ]


def test_split_export_reads_match_whole_file_parsing(spark, tmp_path):
    large_csv = "views7200;timestamp\r\n" + "".join(
        f"{i}.5;{i}\r\n" for i in range(5000)
    )
    exports = EXPORTS | {"_out 8+.csv": large_csv}
    expected_df = parse_exports(create_local_df(spark, exports.items(), FILES_SCHEMA))
    matrix_df = read_exports(spark, write_files(tmp_path, exports), split_bytes=23)
    partition_ids_df = matrix_df.filter("file_name = '_out 8+.csv'").selectExpr(
        "spark_partition_id()"
    )
    assert partition_ids_df.distinct().count() == 8
    assert_same_rows(matrix_df.drop("row_id"), expected_df.drop("row_id"))
    assert matrix_df.select("row_id").distinct().count() == expected_df.count()


def test_each_line_is_read_once_regardless_of_split_size(spark, tmp_path):
    pattern = write_files(tmp_path, {"a": "\n\r\nhead\né\n\nlong line\r\n1\n2\nend"})
    (tmp_path / "b.gz").write_bytes(gzip.compress((tmp_path / "a").read_bytes()))
    for split_bytes in (1, 2, 7):
        splits = sorted(read_in_splits(spark, pattern, split_bytes).collect())
        assert all(split.body.startswith("head\n") for split in splits)
        assert (
            "".join(split.body[5:] for split in splits)
            == 2 * "é\n\nlong line\r\n1\n2\nend"
        )


def test_load_matrix_keeps_underscore_files_and_common_extra_columns(spark, tmp_path):
    bodies = {
        "_a.csv": "timestamp;subscribers;CN.VIEWS3600_DERIV;rare;views604800\n1;2;3;4;5",
        "b.csv": "views604800;subscribers;CN.VIEWS3600_DERIV;timestamp\n9;n/a;7;6",
    }
    write_files(tmp_path, bodies | {"_SUCCESS": ""})
    matrix_df = load_matrix(spark, str(tmp_path))
    assert matrix_df.columns[26:] == [
        "subscribers",
        "CN.VIEWS3600_DERIV",
        "views_604800",
    ]
    rows = sorted((row.ts, *row[26:]) for row in matrix_df.collect())
    assert rows == [(1, 2, 3, 5), (6, None, 7, 9)]


def test_legacy_export_loads_as_keyed_matrix(spark, tmp_path):
    write_files(tmp_path, EXPORTS)
    matrix_df = load_matrix(spark, f"{tmp_path}/out_1.csv")
    assert matrix_df.columns[:2] == ["row_id", "ts"]
    assert matrix_df.select("ts", matrix_df.columns[-1]).collect() == [(1634660608, 3)]


def test_csv_round_trip_preserves_precision_and_special_characters(spark, tmp_path):
    rows = [
        ('a;"b"\\', -1, 0.1 + 0.2),
        (" two\nlines ", 2**62, 5e-324),
        ("", None, None),
        ("#ü", 0, -1.7976931348623157e308),
    ]
    matrix_df = create_local_df(
        spark, rows, "file_name STRING, ts BIGINT, views_3600 DOUBLE"
    )
    assert_same_rows(
        publish_csv(matrix_df, str(tmp_path)), matrix_df, relative=0, absolute=0
    )
    assert_same_rows(
        load_matrix(spark, str(tmp_path)), matrix_df, relative=0, absolute=0
    )


def test_interrupted_write_keeps_previous_version_current(spark, tmp_path):
    output = VersionedOutput(spark, f"{tmp_path}/./first, second/")
    with pytest.raises(FileNotFoundError):
        output.current()
    publish_table(spark.range(1), output.root)

    def write_then_fail(path):
        spark.range(2).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        output.publish(write_then_fail)
    assert load_table(spark, output.root).count() == 1
    publish_table(spark.range(3), output.root)
    assert load_table(spark, output.root).count() == 3


def test_upserts_match_dict_updates_across_compactions(spark, tmp_path):
    def make_df(entries):
        return create_local_df(spark, entries.items(), "id INT, value INT")

    table = KeyedTable(spark, str(tmp_path), ["id"], make_df({}).schema, fan_in=2)
    expected = {}
    assert table.read().collect() == []
    for i, updates in enumerate(
        [{1: 1, 2: 2}, {2: None, 3: 3}, {}, {1: 4}, {4: 5}, {2: 6}]
    ):
        assert not table.has_applied(str(i))
        table.upsert(make_df(updates), str(i))
        expected |= updates
        assert dict(table.read().collect()) == expected
        assert len(table.live_versions()) == (i + 1).bit_count()
    assert table.has_applied("0")
    assert dict(table.read(only=make_df({2: 0, 3: 0, 9: 0})).collect()) == {2: 6, 3: 3}
    assert dict(KeyedTable(spark, str(tmp_path), ["id"]).read().collect()) == expected


def test_single_key_lookup_prunes_buckets_and_row_groups(spark, tmp_path):
    session = spark.newSession()
    df = session.range(100_000).selectExpr("id", "-id AS value")
    table = KeyedTable(
        session, str(tmp_path), ["id"], df.schema, sizing=BucketSizing(8192)
    )
    table.upsert(df, "all")
    # Disable AQE because an adaptive plan would hide the scan node.
    session.conf.set("spark.sql.adaptive.enabled", False)
    result_df = table.read(only=create_local_df(session, [(77_777,)], "id INT"))
    assert result_df.collect() == [(77_777, -77_777)]
    metrics = (
        result_df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    )
    assert len(list(tmp_path.glob("data/*/*/*.parquet"))) == 16
    assert (
        metrics.apply("numFiles").value() == 1
        and metrics.apply("numOutputRows").value() <= 1000
    )


def test_update_avoids_log_listing_and_expire_retains_earlier_runs(
    spark, tmp_path, monkeypatch
):
    def open_table():
        return KeyedTable(spark, str(tmp_path), ["id"], spark.range(1).schema, fan_in=2)

    def list_versions_on_disk():
        return sorted(int(path.name[:10]) for path in (tmp_path / "data").iterdir())

    open_table().upsert(spark.range(1), "earlier-run")
    table = open_table()
    list_calls = []
    list_names = outputs.list_names
    monkeypatch.setattr(
        outputs,
        "list_names",
        lambda *args: list_calls.append(args) or list_names(*args),
    )
    for batch_id in (1, 2, 3):
        table.update(
            lambda read: read(None).selectExpr("max(id) + 1 AS id"), str(batch_id)
        )
    assert list_calls == []

    table.expire(grace=1)
    assert list_versions_on_disk() == [1, 3, 4, 5, 6]
    table.expire(grace=0)
    assert list_versions_on_disk() == [1, 6] and sorted(table.read().collect()) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert [version.number for version in table.superseded_versions()] == [
        1,
        2,
        3,
        4,
        5,
    ]
