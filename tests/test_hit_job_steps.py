"""Tests that the hit jobs avoid redundant work and run independent steps concurrently."""

import threading
import time

import pytest
from pyspark.sql.functions import udf

from growthcast.models import regressor, trees
from growthcast.plans import hits
from growthcast.plans.hits import HitClassifier, train_hit_classifier
from growthcast.queries import jobs, streams
from growthcast.sources.tables import read_matrix, read_readings
from tests.compare import assert_same_rows

BARRIER_TIMEOUT_SEC = 120


@pytest.fixture(autouse=True)
def few_trees(monkeypatch):
    """Use only two trees, since step ordering doesn't depend on the tree count."""
    monkeypatch.setattr(hits, "boosted_classifier", lambda: trees.boosted_classifier(2))


def patch_with_barrier(monkeypatch, *targets: tuple[object, str]) -> None:
    """Patch the target functions to block on a shared two-party barrier, failing on timeout."""
    barrier = threading.Barrier(2, timeout=BARRIER_TIMEOUT_SEC)

    def with_barrier(func):
        def wrapper(*args):
            barrier.wait()
            return func(*args)

        return wrapper

    for owner, name in targets:
        monkeypatch.setattr(owner, name, with_barrier(getattr(owner, name)))


def test_readings_load_during_fit_without_changing_decisions(
    spark, odd_dir, tmp_path, monkeypatch
):
    read_marker = tmp_path / "was_read"
    original_fit = hits.fit_model

    def blocking_fit(*args):
        deadline = time.monotonic() + BARRIER_TIMEOUT_SEC
        while not read_marker.exists():
            assert time.monotonic() < deadline, "No reading was read during the fit"
            time.sleep(0.1)
        return original_fit(*args)

    readings_df = read_readings(spark, odd_dir)
    instrumented_df = readings_df.withColumn(
        "ts", udf(lambda ts: read_marker.touch() or ts, "long")("ts")
    )
    monkeypatch.setattr(jobs, "read_readings", lambda *args: instrumented_df)
    monkeypatch.setattr(hits, "fit_model", blocking_fit)
    decisions_df = jobs.predict_hits(spark, odd_dir)
    reference_classifier = train_hit_classifier(
        jobs._build_cleaned_csv_matrix(spark, odd_dir)
    ).classifier
    assert_same_rows(decisions_df, reference_classifier.decide_readings(readings_df))


def test_classifier_is_saved_and_evaluated_concurrently(
    spark, odd_dir, monkeypatch, reports
):
    patch_with_barrier(monkeypatch, (HitClassifier, "save"), (hits, "_score_decisions"))
    (path,) = jobs.save_hit_classifiers(spark, odd_dir, [[2, 4]])
    assert HitClassifier.load(spark, path).hours == [2, 4]
    assert len(reports("Hit decisions")) == 7


def test_partition_sizing_reuses_class_counts(spark, odd_dir, monkeypatch):
    row_counts = []

    def fake_training_parts(df, row_count=None):
        row_counts.append((row_count, df.count()))
        return 4

    monkeypatch.setattr(regressor, "training_parts", fake_training_parts)
    matrix_df = read_matrix(spark, odd_dir)
    train_hit_classifier(matrix_df.union(matrix_df).union(matrix_df))
    ((provided_count, actual_count),) = row_counts
    assert provided_count == actual_count


def test_classifiers_share_one_split_and_match_standalone_training(
    spark, odd_dir, monkeypatch
):
    split_calls = []
    original_split = hits.hold_out_latest
    monkeypatch.setattr(
        hits,
        "hold_out_latest",
        lambda *args: split_calls.append(args) or original_split(*args),
    )
    checkpoint_hours = [[1, 2, 3], [3, 6, 9, 12]]
    paths = jobs.save_hit_classifiers(spark, odd_dir, checkpoint_hours)
    assert len(split_calls) == 1
    matrix_df = jobs._build_cleaned_csv_matrix(spark, odd_dir)
    for hours, path in zip(checkpoint_hours, paths, strict=True):
        reference_classifier = train_hit_classifier(matrix_df, hours=hours).classifier
        assert_same_rows(
            HitClassifier.load(spark, path).decide(matrix_df),
            reference_classifier.decide(matrix_df),
        )


def test_hit_alerts_load_classifiers_concurrently(spark, odd_dir, monkeypatch):
    patch_with_barrier(monkeypatch, (hits, "load_stages"))
    alerts_df = streams.stream_hit_alerts(spark, odd_dir)
    assert {row.hours_observed for row in alerts_df.collect()} == {3, 12}
