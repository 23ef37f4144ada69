"""Test stored tables: lookup pruning, concurrent writes and shuffle-free bucketed point reads."""

import re
import threading

import pytest
from pyspark.sql import DataFrame

from growthcast.concurrency import map_concurrently
from growthcast.frames import create_local_df
from growthcast.operators import resample
from growthcast.plans.refresh import StoredMatrix
from growthcast.queries import series_sql
from growthcast.sources import key_buckets, outputs
from growthcast.sources.filesystem import create_if_absent, read_text
from growthcast.sources.key_buckets import KeyBuckets, BucketSizing
from growthcast.sources.keyed_table import KeyedTable
from growthcast.sources.outputs import (
    ConcurrentWriteError,
    VersionedOutput,
    load_table,
    publish_table,
)
from growthcast.sources.stored_points import add_points, load_points, store_points
from growthcast.sources.tables import read_readings
from tests.compare import assert_same_rows, get_executed_plan, run_sql


@pytest.fixture
def static(spark):
    """Return a session with AQE disabled so that plans expose their scans and shuffles."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def sum_scan_metric(df: DataFrame, metric: str) -> int:
    """Sum a metric over the file scans of a DataFrame that has already been collected."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    leaf_metrics = (leaves.apply(i).metrics() for i in range(leaves.size()))
    return sum(
        metrics.apply(metric).value()
        for metrics in leaf_metrics
        if metrics.contains("numFiles")
    )


def test_sparse_lookup_reads_about_one_row_group_per_key(static, tmp_path):
    df = static.range(2_000_000).selectExpr("id", "-id AS value")
    table = KeyedTable(
        static, str(tmp_path), ["id"], df.schema, sizing=BucketSizing(group_rows=32)
    )
    table.upsert(df, "all")
    result_df = table.read(only=static.range(7, 2_000_000, 400))
    assert sorted(result_df.collect()) == [
        (key, -key) for key in range(7, 2_000_000, 400)
    ]
    assert sum_scan_metric(result_df, "numOutputRows") <= 5000 * 32 == 0.08 * 2_000_000


def test_bucket_count_scales_with_version_size_and_lookups_span_versions(
    static, tmp_path, monkeypatch
):
    def make_df(keys: range, value: int) -> DataFrame:
        return create_local_df(
            static, [(f"it's {key}", value) for key in keys], "id STRING, value INT"
        )

    sizing = BucketSizing(bucket_rows=10, group_rows=4)
    table = KeyedTable(
        static, str(tmp_path), ["id"], make_df([], 0).schema, fan_in=4, sizing=sizing
    )
    expected = {}
    keys_df = make_df([3, 40, 150, 999], 0)
    for batch_id, keys in enumerate(
        [range(300), range(5), range(30, 60), range(300, 400)]
    ):
        table.upsert(make_df(keys, batch_id), str(batch_id))
        expected |= {f"it's {key}": batch_id for key in keys if key in (3, 40, 150)}
        result_df = table.read(only=keys_df)
        assert dict(result_df.collect()) == expected
        assert sum_scan_metric(result_df, "numFiles") <= 4 * len(table.live_versions())
    layouts = [
        KeyBuckets.open(static, version.path) for version in table.output.versions()
    ]
    assert [layout.buckets for layout in layouts] == [32, 1, 4, 16, 64]
    assert table.read().count() == 400 and table.read(only=make_df([], 0)).isEmpty()
    monkeypatch.setattr(key_buckets, "LISTED_KEYS", 2)
    assert dict(table.read(only=keys_df).collect()) == expected


def test_lookup_handles_empty_buckets_and_missing_layout_metadata(spark, tmp_path):
    legacy_df = spark.range(50).selectExpr(
        "id", "0L AS value", "int(id % 16) AS key_bucket"
    )
    VersionedOutput(spark, str(tmp_path)).publish(
        legacy_df.write.partitionBy("key_bucket").parquet, "upsert-a"
    )
    table = KeyedTable(spark, str(tmp_path), ["id"], sizing=BucketSizing(bucket_rows=1))
    table.upsert(spark.range(9).selectExpr("id", "1L AS value"), "b")
    assert KeyBuckets.open(spark, table.output.current()).empty
    result_df = table.read(
        only=spark.range(0, 60, 4).selectExpr("nullif(id, 56) AS id")
    )
    assert dict(result_df.collect()) == {key: int(key < 9) for key in range(0, 50, 4)}


def test_incremental_multi_bucket_matrix_matches_full_rebuild(spark, odd_dir, tmp_path):
    store = StoredMatrix(spark, str(tmp_path), training=True)
    store.table.sizing = BucketSizing(bucket_rows=50, group_rows=4)
    readings_df = read_readings(spark, odd_dir)
    is_late = "video_id % 9 = 0 AND hash(ts) % 2 = 0"
    store.merge(readings_df.filter(f"NOT ({is_late})"), "most")
    store.merge(readings_df.filter(is_late), "late")
    assert_same_rows(store.matrix(), run_sql(series_sql.TRAINING_MATRIX, odd_dir))


def test_exactly_one_concurrent_writer_commits(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    write_barrier = threading.Barrier(4, timeout=120)

    def try_publish(num_rows: int) -> int | None:
        def write(path: str) -> None:
            spark.range(num_rows).write.parquet(path)
            write_barrier.wait()

        try:
            output.publish(write)
        except ConcurrentWriteError:
            return None
        return num_rows

    (committed_count,) = filter(
        None, map_concurrently(spark, try_publish, [1, 2, 3, 4])
    )
    assert load_table(spark, output.root).count() == committed_count
    assert len(output.versions()) == len(list(tmp_path.glob("data/*"))) == 1
    assert [path.name for path in tmp_path.glob("claims/*")] == ["0000000001"]


def test_create_if_absent_is_exclusive_without_hard_links(spark, tmp_path, monkeypatch):
    def raise_permission_error(*_):
        raise PermissionError

    monkeypatch.setattr("os.link", raise_permission_error)
    path = f"{tmp_path}/a claim"
    assert [create_if_absent(spark, path, content) for content in "ab"] == [True, False]
    assert read_text(spark, path) == "a"


def test_conflicting_update_fails_and_can_be_retried(spark, tmp_path):
    initial_df = spark.range(1).selectExpr("id", "0 AS total")
    writer, other_writer = (
        KeyedTable(spark, str(tmp_path), ["id"], initial_df.schema) for _ in "ab"
    )
    writer.upsert(initial_df, "first")

    def increment(read):
        return read(None).selectExpr("id", "total + 1 AS total")

    def increment_with_conflict(read):
        other_writer.update(increment, "theirs")
        return increment(read)

    with pytest.raises(ConcurrentWriteError):
        writer.update(increment_with_conflict, "mine")
    assert not writer.has_applied("mine")
    writer.update(increment, "mine")
    assert other_writer.read().collect() == [(0, 2)]


def test_crash_after_claiming_version_does_not_block_later_writes(
    spark, tmp_path, monkeypatch
):
    output = VersionedOutput(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(outputs, "create_marker")
        publish_table(spark.range(1), output.root)
    assert output.versions() == []
    publish_table(spark.range(2), output.root)
    assert [
        spark.read.parquet(version.path).count() for version in output.versions()
    ] == [1, 2]


@pytest.fixture(scope="module")
def points_root(spark, odd_dir, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("points") / "it's here")
    store_points(read_readings(spark, odd_dir), root, buckets=5)
    return root


@pytest.mark.parametrize("method", ["linear", "cubic"])
def test_stored_points_match_readings_when_resampled_by_age(
    spark, odd_dir, points_root, method
):
    readings_df = read_readings(spark, odd_dir)
    points_df = load_points(spark, points_root)
    expected_df = resample.resample_by_age(readings_df, method=method)
    assert_same_rows(
        resample.resample_points_by_age(points_df, method=method), expected_df
    )


def test_stored_points_match_readings_when_resampled_at_timestamps(
    spark, odd_dir, points_root
):
    readings_df = read_readings(spark, odd_dir)
    points_df = load_points(spark, points_root)
    requests_df = readings_df.selectExpr("video_id", "ts + 777 AS ts")
    expected_df = resample.resample_at(readings_df, requests_df)
    assert_same_rows(resample.resample_points_at(points_df, requests_df), expected_df)


def get_shuffle_keys(df: DataFrame) -> list[str]:
    shuffle_keys = re.findall(
        r"- Exchange hashpartitioning\((.*?), \d+\)", get_executed_plan(df)
    )
    return sorted(re.sub(r"#\d+L?", "", keys) for keys in shuffle_keys)


def test_stored_points_avoid_both_full_shuffles(static, odd_dir, points_root):
    points_df = load_points(static, points_root)
    summary_shuffle_keys = ["video_id", "video_id, block"]
    assert (
        get_shuffle_keys(resample.resample_points_by_age(points_df))
        == summary_shuffle_keys
    )
    readings_shuffle_keys = get_shuffle_keys(
        resample.resample_by_age(read_readings(static, odd_dir))
    )
    assert readings_shuffle_keys == [
        *summary_shuffle_keys,
        "video_id, block",
        "video_id, ts",
    ]
    assert static.catalog.listTables() == []


def test_incremental_points_match_full_load_without_extra_shuffles(
    static, odd_dir, points_root, tmp_path
):
    readings_df = read_readings(static, odd_dir)
    root = f"{tmp_path}/it's here"
    # Readings with the same timestamp land in different batches, and one batch is replayed.
    batches = [
        readings_df.filter(f"pmod(hash(ts, views), 4) = {batch_id}")
        for batch_id in (0, 3, 1, 3, 2)
    ]
    store_points(batches[0], root, buckets=3)
    for batch_df in batches[1:]:
        add_points(batch_df, root, fan_in=3)
    assert "merged-since-1" in [
        version.label for version in VersionedOutput(static, root).versions()
    ]

    points_df = load_points(static, root)
    assert_same_rows(points_df, load_points(static, points_root))
    resampled_df = resample.resample_points_by_age(points_df)
    assert get_shuffle_keys(points_df) == [] and get_shuffle_keys(resampled_df) == [
        "video_id",
        "video_id, block",
    ]
    assert_same_rows(resampled_df, run_sql(series_sql.RESAMPLE_LINEAR, odd_dir))


def test_add_points_handles_empty_batches_and_key_casts_and_store_points_overwrites(
    spark, tmp_path
):
    def make_df(key_type: str, *rows: tuple) -> DataFrame:
        return create_local_df(
            spark, rows, f"video_id {key_type}, ts BIGINT, views DOUBLE"
        )

    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        load_points(spark, root)
    add_points(make_df("BIGINT"), root)
    assert load_points(spark, root).isEmpty()
    add_points(make_df("BIGINT", *((key, 5, 2.0) for key in range(9))), root)
    add_points(
        make_df("INT", *((key, 5, float(key)) for key in range(9)), (1, None, 9.0)),
        root,
    )
    expected = [(key, 5, max(key, 2), 0) for key in range(9)]
    assert sorted(load_points(spark, root).collect()) == expected

    with pytest.raises(ValueError, match="views by video_id"):
        add_points(
            make_df("BIGINT").withColumnRenamed("views", "likes"), root, counter="likes"
        )
    store_points(make_df("BIGINT", (3, 5, 1.0)), root, buckets=2)
    add_points(make_df("BIGINT", (4, 6, 1.0)), root)
    assert sorted(load_points(spark, root).collect()) == [(3, 5, 1, 0), (4, 6, 1, 0)]
