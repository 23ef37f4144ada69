"""Tests for manifests, missing inputs and folder watcher state. All files are synthetic."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from growthcast.sources import folders
from growthcast.sources.folders import (
    read_folder,
    update_manifest,
    watch_folder,
    watch_manifest,
)
from growthcast.sources.matrix_exports import read_exports
from growthcast.sources.sightings import SEEN_FILE_DTYPE, compact_seen_files
from growthcast.streaming.files import ingest_files
from growthcast.streaming.sinks import append
from tests.compare import assert_same_rows
from tests.made_up import START_TS, document, write_files


def test_manifest_distributes_flat_folder_across_tasks(spark, tmp_path, monkeypatch):
    bodies = {f"_{i}.json": str(i) for i in range(400)}
    pattern = write_files(tmp_path / "raw", bodies) + ".json"
    manifest = f"{tmp_path}/names.txt"
    bad_entries = [
        "",
        "_0.json",
        "a.txt",
        "../names.json",
        "sub/_1.json",
        ".hidden.json",
        "gone.json",
    ]
    write_files(
        tmp_path,
        {"names.txt": "\n".join([*bodies, *bad_entries]), "names.json": "outside"},
    )

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    original_named_in = folders._named_in
    partition_counts = []

    def record_partition_count(lines, levels):
        partition_counts.append(lines.select(spark_partition_id()).distinct().count())
        return original_named_in(lines, levels)

    monkeypatch.setattr(folders, "_named_in", record_partition_count)
    monkeypatch.delattr(folders, "_list_level")
    documents = read_folder(session, pattern, manifest)
    assert sorted(documents.collect()) == sorted((bodies | {"gone.json": None}).items())
    assert partition_counts[0] >= 8
    assert documents._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() > 2**40


def test_manifest_stream_emits_each_file_once_without_state(spark, tmp_path):
    manifest = tmp_path / "manifest"
    for batch in ({}, {"_a": "1", "b": "2"}, {"late": "3"}):
        pattern = write_files(tmp_path / "raw", batch)
        existing_parts = set(manifest.glob("part-*"))
        update_manifest(spark, pattern, str(manifest))
        if "late" in batch:
            for path in set(manifest.glob("part-*")) - existing_parts:
                os.utime(path, (START_TS, START_TS))
        job = append(
            watch_manifest(spark, pattern, str(manifest)), f"{tmp_path}/out"
        ).wait()
    assert_same_rows(job.table(), read_folder(spark, pattern))
    assert job.table().count() == 3 and not (tmp_path / "out/checkpoint/state").exists()


def test_missing_folder_is_quarantined_without_blocking_others(spark, tmp_path):
    write_files(
        tmp_path / "raw/here", {"a": document([(START_TS, 1), (START_TS + 9000, 2)])}
    )

    class RotationWithMissingFolder(folders.Rotation):
        def __call__(self, listed, tick):
            return [*listed, "gone/"]

    file_stream = watch_folder(
        spark, f"{tmp_path}/raw/*/*", RotationWithMissingFolder(recent=1)
    )
    job = ingest_files(file_stream, f"{tmp_path}/out").wait()
    assert [row.file_name for row in job.table().collect()] == ["here/a"]
    assert job.quarantine().collect() == [("gone/", "unreadable")]


def test_missing_root_raises_file_not_found(tmp_path):
    root_batches = [pa.record_batch({"file_name": [""], "tick": [0]})]
    with pytest.raises(FileNotFoundError):
        list(
            folders._list_level(
                (tmp_path / "gone").as_uri(), "*", True, None, root_batches
            )
        )


def test_missing_csv_file_does_not_block_others(spark, tmp_path):
    pattern = write_files(tmp_path / "raw", {"a.csv": "timestamp;views3600\n1;2\n"})
    write_files(tmp_path, {"names.txt": "a.csv\ngone.csv\ngone.csv.gz\n"})
    matrix = read_exports(spark, pattern, manifest=f"{tmp_path}/names.txt")
    assert matrix.select("file_name", "ts", "views_3600").collect() == [("a.csv", 1, 2)]


def test_watcher_evicts_deleted_files_and_detects_late_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("growthcast.sources.sightings._SHARDS", 1)
    pattern = write_files(tmp_path / "raw", {"stays": ""})
    state_sizes = []
    for day in range(4):
        names = [f"{day}-{i}" for i in range(20)]
        write_files(tmp_path / "raw", dict.fromkeys(names))
        os.utime(tmp_path / "raw" / names[0], (0, 0))
        job = append(
            watch_folder(spark, pattern, forget_after=1), f"{tmp_path}/out"
        ).wait()
        state = spark.read.load(f"{tmp_path}/out/checkpoint", "statestore")
        state_sizes.append(
            len(state.first().value.groupState.sightings) // SEEN_FILE_DTYPE.itemsize
        )
        for name in names:
            (tmp_path / "raw" / name).unlink()
    assert state_sizes == [21, 41, 41, 41]
    assert job.table().count() == job.table().distinct().count() == 81


@pytest.mark.parametrize("forget_after", [1, 3])
def test_compact_seen_files_matches_reference_dict(forget_after):
    rng, seen_files, last_seen = (
        np.random.default_rng(0),
        np.empty(0, SEEN_FILE_DTYPE),
        {},
    )
    digests = [bytes([i, *[0] * 15]) for i in range(30)]
    for tick in range(200):
        listed = [digest for digest in digests if rng.random() < 0.3]
        seen_files, is_new = compact_seen_files(
            seen_files, np.array(listed, "S16"), tick, forget_after
        )
        assert list(is_new) == [
            tick - last_seen.get(digest, -9) > forget_after for digest in listed
        ]
        last_seen |= dict.fromkeys(listed, tick)
        assert len(seen_files) == sum(
            tick - seen_at <= forget_after for seen_at in last_seen.values()
        )
