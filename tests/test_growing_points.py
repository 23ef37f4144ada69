"""Bucket scaling of the point store under batch and streaming writes, using synthetic readings."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from growthcast.sources import stored_points
from growthcast.sources.stored_points import (
    PointWriter,
    add_points,
    load_points,
    store_points,
)
from growthcast.streaming.readings import maintain_points
from tests.compare import get_executed_plan


def readings(spark, day_range: range) -> DataFrame:
    """Generate one reading per day, skewed so that every third has the same video_id."""
    days_df = spark.range(day_range.start, day_range.stop, numPartitions=1)
    return days_df.selectExpr(
        "IF(id % 3 = 0, -1, id) AS video_id", "id * 86400 AS ts", "id AS views"
    )


def values(points_df: DataFrame) -> list[float]:
    return sorted(row.value for row in points_df.collect())


def buckets(writer: PointWriter) -> int:
    return stored_points._Layout.open(
        writer.output.spark, writer.output.latest()
    ).buckets


def test_bucket_count_scales_to_keep_task_size_bounded(spark, tmp_path):
    root, bucket_counts = str(tmp_path), []
    store_points(readings(spark, range(150)), root, buckets=2)
    initial_df = load_points(spark, root)
    writer = PointWriter(spark, root, bucket_points=100)
    for batch_range in (range(150, 200), range(190, 300), range(300, 1500)):
        writer.add(readings(spark, batch_range))
        writer.expire(grace=0)
        bucket_counts.append(buckets(writer))
        assert values(load_points(spark, root)) == list(range(batch_range.stop))
    assert bucket_counts == [2, 4, 16]

    blocks_df = load_points(spark, root).groupBy("video_id", "block").count()
    assert "Exchange" not in get_executed_plan(blocks_df)
    counts_by_task = (
        blocks_df.withColumn("task", spark_partition_id())
        .toPandas()
        .groupby("task")["count"]
    )
    assert len(counts_by_task) == 16 and counts_by_task.sum().max() < 150
    # Expiration must not delete data written by another run.
    assert len(list(tmp_path.glob("data/*"))) == 2 and values(initial_df) == list(
        range(150)
    )


def test_concurrent_write_during_rebucketing_is_preserved(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    original_merge = stored_points._Layout.merge
    store_points(readings(spark, range(10)), root, buckets=1)
    writer = PointWriter(spark, root, bucket_points=20)

    def merge_with_concurrent_write(*args) -> None:
        original_merge(*args)
        add_points(readings(spark, range(30, 35)), root)

    with monkeypatch.context() as patch:
        patch.setattr(stored_points._Layout, "merge", merge_with_concurrent_write)
        writer.add(readings(spark, range(10, 30)))
    assert buckets(writer) == 1 and values(load_points(spark, root)) == list(range(35))
    writer.add(readings(spark, range(35, 36)))
    assert buckets(writer) == 2 and values(load_points(spark, root)) == list(range(36))


def test_batch_replay_after_stream_failure_is_idempotent(spark, tmp_path, monkeypatch):
    def ingest_batch(day_range: range) -> DataFrame:
        batch_df = readings(spark, day_range)
        batch_df.write.parquet(f"{tmp_path}/in", "append")
        stream_df = spark.readStream.schema(batch_df.schema).parquet(f"{tmp_path}/in")
        return (
            maintain_points(stream_df, f"{tmp_path}/out", bucket_points=20)
            .wait()
            .table()
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="expire"
    ):
        patch.delattr(PointWriter, "expire")
        ingest_batch(range(100, 150))
    assert values(ingest_batch(range(100))) == list(range(150))
    assert values(ingest_batch(range(150, 160))) == list(range(160))
