"""Test cluster scalability: query plans, data skew and tolerance of executor loss."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from growthcast.operators import resample
from growthcast.operators.blocks import as_doubles, reduce_blocks
from growthcast.operators.joins import join_lookup
from growthcast.operators.matrix import build_rows_from_readings
from growthcast.operators.points import with_neighbours, to_points
from growthcast.queries import cleaning, evaluation, features, files, models, series
from growthcast.workspace import materialize, new_work_folder, get_shared_folder
from tests.compare import assert_same_rows, get_executed_plan
from tests.made_up import DAY


@pytest.mark.parametrize(
    "query",
    [files.read_series_json, features.regression_features, evaluation.residuals],
    ids=lambda query: query.__name__,
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, odd_dir, query):
    session = spark.newSession()
    # Simulate a large table by reading more partitions than there are cores.
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    assert not re.search(
        "Exchange|Python|Arrow", get_executed_plan(query(session, odd_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        series.resample_linear,
        series.resample_daily_counters,
        series.series_quality,
        evaluation.precision_recall_curve,
        evaluation.residual_histogram,
        features.time_split,
    ],
    ids=lambda query: query.__name__,
)
def test_ordered_queries_stay_partitioned_and_in_jvm(spark, odd_dir, query):
    plan = get_executed_plan(query(spark, odd_dir))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_scans_prune_columns_and_push_down_filters(spark, odd_dir):
    assert "<video_id:bigint,ts:bigint>" in get_executed_plan(
        features.calendar_features(spark, odd_dir)
    )
    assert "EqualTo(split_name,test)" in get_executed_plan(
        evaluation.tolerance_accuracy(spark, odd_dir)
    )
    assert "likes" not in get_executed_plan(series.resample_linear(spark, odd_dir))


def test_daily_counters_scan_readings_once(spark, odd_dir, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        resample,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    assert "FileScan" not in get_executed_plan(
        series.resample_daily_counters(spark, odd_dir)
    )
    final_plans = [
        get_executed_plan(df).split("== Initial Plan ==")[0] for df in materialized_dfs
    ]
    assert "".join(final_plans).count("FileScan") == 1


def test_reading_table_does_not_change_session_config(spark, odd_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    features.regression_features(session, odd_dir)
    assert session.conf.getAll == original_conf


def test_forecast_filter_does_not_push_down_model_expression(spark, odd_dir):
    run = models.train_preset(spark, odd_dir, "ridge")
    plan = get_executed_plan(run.scored.filter("predicted > 0"))
    assert not re.search(r"Filter .*derivative|Filter .* \* ", plan)


@pytest.fixture
def skewed(spark):
    """Return readings where video 0 has a third of the rows (one every five minutes for a year)."""
    session = spark.newSession()
    # AQE would otherwise coalesce the small partitions whose row distribution these tests check.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session.range(300_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000 + 1) AS video_id", "id * 100 AS ts", "id AS views"
    )


def largest_partition_fraction(df) -> float:
    """Return the largest fraction of video 0's rows in any single partition."""
    hot_key_df = df.withColumn("task", spark_partition_id()).filter("video_id = 0")
    partition_sizes = [
        row["count"] for row in hot_key_df.groupBy("task").count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_hot_series_is_sorted_across_multiple_partitions(skewed):
    assert (
        largest_partition_fraction(
            with_neighbours(to_points(skewed, "video_id"), ["video_id"])
        )
        < 0.6
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_avoids_hot_key_skew(skewed, how):
    lookup_df = skewed.sparkSession.range(0, 5000, 2).selectExpr(
        "id AS video_id", "-id AS label"
    )
    lookup_with_counts_df = lookup_df.selectExpr(
        "*", "IF(video_id = 0, 100000, 40) AS key_rows"
    )
    joined_df = join_lookup(
        skewed,
        lookup_with_counts_df,
        ["video_id"],
        how,
        broadcast_rows=10,
        hot_key_rows=1000,
    )
    assert get_executed_plan(joined_df).count("Range (0, 300000") == 1
    assert_same_rows(joined_df, skewed.join(lookup_df, "video_id", how))
    assert how == "left_anti" or largest_partition_fraction(joined_df) < 0.6


def test_large_lookup_join_avoids_null_key_skew(skewed):
    df = skewed.selectExpr("*", "nullif(video_id, 0) AS wanted")
    lookup_df = skewed.sparkSession.range(5000).selectExpr(
        "id AS wanted", "-id AS label"
    )
    lookup_df = lookup_df.selectExpr("*", "40 AS key_rows")
    joined_df = join_lookup(
        df, lookup_df, ["wanted"], "left", broadcast_rows=10, hot_key_rows=1000
    )
    assert joined_df.count() == df.count()
    assert largest_partition_fraction(joined_df) < 0.6


def test_state_size_is_bounded_for_long_series(skewed):
    matrix_df = build_rows_from_readings(skewed, training=False, with_evidence=True)
    assert matrix_df.selectExpr("max(size(evidence))").first()[0] == DAY // 300 + 2


def test_tree_reduce_combines_partial_aggregates(spark):
    doubles_df = as_doubles(spark.range(1000, numPartitions=11), ["id"])
    assert reduce_blocks(doubles_df, np.sum, np.add, fan_in=3) == 499_500


def test_intermediate_results_use_shared_storage(spark):
    assert new_work_folder(spark, "trial").startswith(get_shared_folder(spark))
    rdd = materialize(spark.range(3))._jdf.queryExecution().analyzed().child().rdd()
    assert rdd.isReliablyCheckpointed()
    assert get_shared_folder(spark) in rdd.getCheckpointFile().get()


@pytest.mark.parametrize(
    "query",
    [cleaning.drop_flagged_keys, series.resample_cubic, series.resample_at_times],
    ids=lambda query: query.__name__,
)
def test_results_do_not_depend_on_session_config(spark, odd_dir, query):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.ansi.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    assert_same_rows(query(session, odd_dir), query(spark, odd_dir))
