"""Tests for enrichers, feature and target selection, and train/test splits."""

import random

import pytest

from growthcast.frames import create_local_df
from growthcast.operators import enrichers
from growthcast.operators.split import hold_out_latest, find_key_at_rank, split_by_time
from growthcast.plans.training import prepare_examples
from growthcast.sources.tables import read_matrix
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    ("enricher", "expected"),
    [
        (enrichers.ClippedGrowthEnricher, [0, 0.5, 100, -10, 0, 0, 0]),
        (enrichers.AdjacentGrowthEnricher, [0, 0.5, 200, -16, None, 0, 0]),
        (
            enrichers.SmoothedGrowthEnricher,
            [0.990099, 0.497512, 198.039216, -15.920398, None, None, None],
        ),
    ],
)
def test_growth_rates_match_hand_computed_values(spark, enricher, expected):
    pairs = [
        (100, 200),
        (200, 300),
        (101, 20301),
        (200, -3000),
        (200, None),
        (None, 200),
        (-1, 5),
    ]
    df = enricher().transform(
        create_local_df(spark, pairs, "views_3600 DOUBLE, views_7200 DOUBLE")
    )
    assert [row[2] for row in df.collect()] == pytest.approx(expected, abs=1e-6)


def test_steps_are_paired_by_offset_regardless_of_column_order(spark):
    schema = "views_604800 DOUBLE, views_10800 DOUBLE, views_3600 DOUBLE"
    df = enrichers.ClippedGrowthEnricher().transform(
        create_local_df(spark, [(9, 400, 200)], schema)
    )
    assert df.columns[3:] == ["deriv_3600_to_10800"]
    assert df.first()[3] == 1


def test_calendar_enricher_accepts_epoch_and_string_timestamps(spark):
    df = create_local_df(
        spark, [(1710510300, "2024-03-15T16:45:00+03:00")], "ts BIGINT, at STRING"
    )
    for column in df.columns:
        assert enrichers.CalendarEnricher(column).transform(df).first()[2:] == (
            4,
            3,
            15,
            13,
        )
    with pytest.raises(ValueError, match="Missing columns: ts"):
        enrichers.CalendarEnricher().transform(df.drop("ts"))


def test_enrichers_produce_same_features_without_target_column(spark, odd_dir):
    matrix = read_matrix(spark, odd_dir)
    stages = enrichers.build_regression_enrichers()
    features_df = enrichers.apply_enrichers(matrix.drop("views_604800"), stages)
    assert_same_rows(
        features_df, enrichers.apply_enrichers(matrix, stages).drop("views_604800")
    )


def test_target_defaults_to_last_column_before_enrichment(spark, odd_dir):
    matrix = read_matrix(spark, odd_dir)
    examples = prepare_examples(matrix, [enrichers.RawTimeEnricher()])
    assert examples.target == "views_604800"
    assert examples.features == (*matrix.columns[2:-1], "raw_timestamp")
    with pytest.raises(ValueError, match="Missing columns: ts, likes"):
        prepare_examples(matrix.drop("ts"), target="likes")


def make_timeline_df(spark, count):
    return spark.range(count).selectExpr("id AS video_id", "id DIV 7 AS ts")


@pytest.mark.parametrize(
    ("splitter", "count", "share", "train_rows"),
    [
        (split_by_time, 257, 0.2, 205),
        (split_by_time, 90, 0.3, 62),
        (hold_out_latest, 90, 0.3, 63),
    ],
)
def test_split_sizes_use_floating_point_arithmetic(
    spark, splitter, count, share, train_rows
):
    split = splitter(make_timeline_df(spark, count), share)
    assert (split.train_rows, split.test_rows) == (train_rows, count - train_rows)
    assert sorted(row.video_id for row in split.train.collect()) == list(
        range(train_rows)
    )


@pytest.mark.parametrize(
    ("count", "share"), [(9, 0), (9, 1), (9, -0.1), (1, 0.2), (9, 0.95)]
)
def test_split_rejects_empty_train_or_test_set(spark, count, share):
    with pytest.raises(ValueError):
        split_by_time(make_timeline_df(spark, count), share)


@pytest.mark.parametrize("rank", [0, 1700, 2399, 2999])
def test_finds_key_at_rank_when_row_count_exceeds_sort_limit(spark, rank):
    rng = random.Random(rank)
    pairs = [
        (500 if i % 3 == 0 else rng.randrange(1000), f"é{rng.random()}")
        for i in range(3000)
    ]
    keys = create_local_df(spark, pairs, "time BIGINT, key STRING")
    assert (
        tuple(find_key_at_rank(keys, rank, len(pairs), sort_rows=200))
        == sorted(pairs)[rank]
    )
